"""What scores would be if an input column arrived empty, for every input in one scan.

Rows are never repeated. Beside its features a row carries those that change when an input is
missing, and only the trees that read the input, directly or through a derived feature, are
evaluated again on them; all others keep their value. Each row then has one probability per input.

Probabilities are ranked exactly: each task sorts those of its labelled rows and cuts them at fixed
edges, so that a range of one input's probabilities travels and is merged as a few packed arrays.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewell import config
from scorewell.functions import features
from scorewell.functions.trees import TreeModel
from scorewell.operators import metrics, packed, scoring
from scorewell.operators.validation import checked_label

INPUTS = [config.DATE, *config.NUMERIC_COLUMNS]
#: Ascending probabilities, 64 per unit of log-odds, that cut the ranking into ranges.
EDGES = np.unique(1.0 / (1.0 + np.exp(-np.arange(-36 * 64, 36 * 64 + 1) / 64)))
SUMS = ["row_count", "probability_sum", "predicted", "changed", "change"]
RANGE_SCHEMA = "input long, bucket long, codes binary, counts binary, " + ", ".join(f"{name} double" for name in SUMS)
TOTAL_SCHEMA = "input long, bucket long, pos long, neg long, pairs double, " + ", ".join(f"{name} double" for name in SUMS)


def tree_inputs(model: TreeModel) -> list[set[str]]:
    """Per tree, the inputs that its splits read."""
    split_on = [{node.feature for node in model.trees[t].values() if node.feature} for t in model.tree_ids]
    return [{i for feature in found for i in features.DERIVED_FROM.get(feature, [feature])} for found in split_on]


def _without(feature: str, name: str) -> str:
    """Column that holds `feature` as it is when input `name` is missing."""
    return f"__{feature}_without_{name}" if name in features.DERIVED_FROM.get(feature, [feature]) else feature


def features_without_inputs(whole: DataFrame) -> dict[str, Column]:
    """For each input, the features that change when it is missing, named by `_without`."""
    types = {f.name: f.dataType for f in whole.schema.fields}
    found = {}
    for name in INPUTS:

        def column(wanted: str, lost: str = name) -> Column:
            return F.lit(None).cast(types[lost]) if wanted == lost else F.col(wanted)

        changed = {name: column(name), **features.derived_features(types, column)}
        found |= {_without(f, name): c for f, c in changed.items() if _without(f, name) != f}
    return found


def score_outages(rows: DataFrame, model: TreeModel, label: str = config.LABEL) -> DataFrame:
    """Per row the label, `probability_before`, and for each input the probability without it, named as the input.

    `rows` are typed inputs or feature rows.
    """
    whole = features.build_features(rows.select(*INPUTS, label))
    scoring.require_model_features(whole, model)
    whole = whole.withColumns(features_without_inputs(whole))
    # One ensemble of the model's own trees, followed by those that an outage changes.
    every = replace(model, feature_names=[], trees={k: model.trees[t] for k, t in enumerate(model.tree_ids)})
    places = {name: list(range(len(every.trees))) for name in INPUTS}
    for k, reads in enumerate(tree_inputs(model)):
        for name in sorted(reads & set(INPUTS)):
            places[name][k] = len(every.trees)
            every.trees[len(every.trees)] = {
                n: replace(node, feature=node.feature and _without(node.feature, name)) for n, node in every.trees[k].items()
            }
    scored, values, _ = scoring.tree_columns(whole, every, "__tree")

    def probability(trees: list[int]) -> Column:
        return scoring.probability_from_margin(scoring.margin_sum(model, [values[k] for k in trees]))

    return scored.select(
        label,
        probability(list(range(len(model.trees)))).alias("probability_before"),
        *[probability(places[name]).alias(name) for name in INPUTS],
    )


def _sorted_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per input, sums over a block of rows (bucket -1), and the labelled rows' probabilities by range.

    A code is the bits of a probability followed by the label: codes sort like probabilities.
    """
    edges = EDGES.view(np.int64) << 1
    names = ["input", "bucket", "codes", "counts", *SUMS]
    for block in packed.blocks(batches):
        label = block["label"].to_numpy()
        labelled = label >= 0
        label = label[labelled].astype(np.int64)
        before = block["probability_before"].to_numpy()
        for k, name in enumerate(INPUTS):
            p = block[name].to_numpy()
            predicted = p >= config.DEFAULT_THRESHOLD
            changed = predicted != (before >= config.DEFAULT_THRESHOLD)
            sums = [len(p), p.sum(), predicted.sum(), changed.sum(), np.abs(p - before).sum()]
            codes, counts = np.unique(p[labelled].view(np.int64) << 1 | label, return_counts=True)
            ends = np.append(np.searchsorted(codes, edges), len(codes))
            some = np.flatnonzero(np.diff(ends, prepend=0))
            # The sums' own row has no codes.
            ends = np.concatenate([[0], ends[some]])
            columns = [np.full(len(ends), k), np.concatenate([[-1], some])]
            columns += [packed.pack(codes, ends), packed.pack(counts.astype(np.int64), ends)]
            columns += [np.concatenate([[total], np.zeros(len(some))]) for total in sums]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)


def _merged_range(part: pa.Table) -> pa.Table:
    """Labels of one range of an input's probabilities, and its pairs of a positive above a negative, ties half."""
    codes, place = np.unique(packed.unpack(part["codes"]), return_inverse=True)
    counts = np.bincount(place, packed.unpack(part["counts"]), len(codes))
    positive = (codes & 1).astype(bool)
    negatives = np.where(positive, 0.0, counts)
    # The negatives of a positive's own probability, if any, come right before it.
    tied = np.where(np.diff(codes, prepend=-2) == 1, np.concatenate([[0.0], negatives])[:-1], 0.0)
    pairs = (counts * (np.cumsum(negatives) - tied / 2))[positive].sum()
    row = {"input": part["input"][0].as_py(), "bucket": part["bucket"][0].as_py(), "pairs": float(pairs)}
    row |= {"pos": int(counts[positive].sum()), "neg": int(negatives.sum())}
    row |= {name: float(part[name].to_numpy().sum()) for name in SUMS}
    return pa.Table.from_pylist([row]).select(["input", "bucket", "pos", "neg", "pairs", *SUMS])


def outage_impact(rows: DataFrame, model: TreeModel, label: str = config.LABEL) -> DataFrame:
    """Per input: mean probability, prediction rate and ROC AUC without it, and how much it changes single rows."""
    scored = score_outages(rows, model, label)
    y = F.coalesce(checked_label(F.col(label)), F.lit(-1)).alias("label")
    ranges = scored.select(y, "probability_before", *INPUTS).mapInArrow(_sorted_ranges, RANGE_SCHEMA)
    totals = ranges.groupBy("input", "bucket").applyInArrow(_merged_range, TOTAL_SCHEMA)
    found = metrics.auc_from_buckets(totals, ["input"], SUMS)
    every = rows.sparkSession.createDataFrame(list(enumerate(INPUTS)), "input long, input_column string")

    def mean(total: str) -> Column:
        return F.col(total) / F.col("row_count")

    return every.join(found, "input", "left").select(
        "input_column",
        mean("probability_sum").alias("mean_probability"),
        mean("predicted").alias("prediction_rate"),
        F.coalesce("changed", F.lit(0)).cast("long").alias("changed_predictions"),
        mean("change").alias("mean_abs_change"),
        "roc_auc",
    )
