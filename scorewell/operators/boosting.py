"""Train a boosted tree ensemble on Spark and hand it over as a node table.

The training rows are cut once into at most BINS ranges per feature and written as one byte
per feature. Trees grow a few at a time, level by level, and a level takes one pass: each task
adds up the gradients of its rows by node, feature and range, Spark sums these histograms, and
only the sums (nodes x features x ranges) reach the driver, which picks the splits. Tasks work
out a row's margin from the trees so far, so no state is kept between passes and a lost
executor costs the lost tasks alone.

Gradients are added as whole numbers (GRADIENT_UNITS per unit) and cuts depend on value counts
alone, so the model does not depend on how rows are ordered or spread over tasks.

A row goes left when its value is below the threshold; ties and missing values go right, as in
scoring.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorewell import session
from scorewell.functions.trees import Node

BINS = 64
#: Leading bits of a double that tell values apart when cuts are chosen: sign, exponent and 10 bits of fraction.
KEY_SHIFT = 42
GRADIENT_UNITS = 1 << 24
LEAST_GAIN = 1e-9


@dataclass(frozen=True)
class BoostingParams:
    """Size of the ensemble and how cautiously it learns."""

    trees: int = 100
    depth: int = 3
    #: Trees that are fitted in the same passes over the data; their mean makes one step.
    trees_per_round: int = 5
    #: Share of the features that each of them may use.
    feature_share: float = 0.5
    learning_rate: float = 0.3
    leaf_penalty: float = 1.0
    least_weight: float = 5.0
    seed: int = 1


@dataclass
class BinnedTree:
    """A full tree of `depth` levels over ranges, nodes numbered from the root as 0 with children 2k + 1 and 2k + 2.

    A row goes left at node k when its range number of feature[k] is at most last[k]; -1 sends
    every row right. `leaf` has the values of the lowest level.
    """

    feature: np.ndarray
    last: np.ndarray
    leaf: np.ndarray


def _ordered_keys(values: np.ndarray) -> np.ndarray:
    """Leading bits of doubles as integers that sort like the values."""
    bits = (values + 0.0).view(np.int64)
    return np.where(bits < 0, bits ^ np.iinfo(np.int64).max, bits) >> KEY_SHIFT


def _lowest_value(keys: np.ndarray) -> np.ndarray:
    """The lowest double with each key, the reverse of `_ordered_keys`."""
    bits = keys.astype(np.int64) << KEY_SHIFT
    return np.where(bits < 0, bits ^ np.iinfo(np.int64).max, bits).view(np.float64)


def _feature_matrix(batch: pa.RecordBatch, features: list[str]) -> np.ndarray:
    """One row per feature; missing values are NaN."""
    return np.stack([batch[f].cast(pa.float64()).to_numpy(zero_copy_only=False) for f in features])


def feature_cuts(rows: DataFrame, features: list[str], bins: int = BINS) -> list[np.ndarray]:
    """Ascending thresholds per feature that cut its present values into at most `bins` ranges of like size."""

    def count_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, values in enumerate(_feature_matrix(batch, features)):
                keys, counts = np.unique(_ordered_keys(values[~np.isnan(values)]), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(keys), k, np.int32)), pa.array(keys), pa.array(counts)], ["feature", "key", "n"]
                )

    counted = rows.select(*[F.col(f).cast("double") for f in features]).mapInArrow(count_keys, "feature int, key long, n long")
    keys = counted.groupBy("feature", "key").agg(F.sum("n").alias("n"))
    # A feature has a few thousand keys at most, however many rows there are.
    of_feature = Window.partitionBy("feature")
    below = F.coalesce(F.sum("n").over(of_feature.orderBy("key").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranges = keys.withColumn("range", F.floor(below * bins / F.sum("n").over(of_feature)))
    first = ranges.groupBy("feature", "range").agg(F.min("key").alias("key")).collect()
    found: list[list[int]] = [[] for _ in features]
    for row in first:
        found[row["feature"]].append(row["key"])
    # Nothing lies below the lowest key, so it is no cut.
    return [_lowest_value(np.array(sorted(keys)[1:], np.int64)) for keys in found]


def binned_rows(rows: DataFrame, features: list[str], cuts: list[np.ndarray], label: str) -> DataFrame:
    """Label and range numbers (one byte per feature) of every row, written once."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = _feature_matrix(batch, features)
            # NaN sorts above all cuts and so falls into the last range.
            numbers = np.stack([np.searchsorted(c, v, "right") for c, v in zip(cuts, matrix, strict=True)]).astype(np.uint8)
            offsets = np.arange(batch.num_rows + 1, dtype=np.int32) * len(features)
            ranges = pa.Array.from_buffers(
                pa.binary(), batch.num_rows, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(numbers.T))]
            )
            yield pa.RecordBatch.from_arrays([batch["__label"], ranges], ["label", "ranges"])

    columns = [F.col(label).cast("double").alias("__label"), *[F.col(f).cast("double") for f in features]]
    return session.materialize(rows.select(*columns).mapInArrow(cut, "label double, ranges binary"), "training-rows")


def _unpacked(batch: pa.RecordBatch, width: int) -> np.ndarray:
    """Range numbers with one row per feature."""
    column = batch["ranges"]
    _, offsets, data = column.buffers()
    start = np.frombuffer(offsets, np.int32)[column.offset]
    numbers = np.frombuffer(data, np.uint8, batch.num_rows * width, start)
    return np.ascontiguousarray(numbers.reshape(-1, width).T)


def node_of_rows(tree: BinnedTree, ranges: np.ndarray, depth: int | None = None) -> np.ndarray:
    """Position within level `depth` that every row reaches; by default its leaf."""
    depth = len(tree.leaf).bit_length() - 1 if depth is None else depth
    # Narrow numbers make each comparison many times faster.
    place = np.zeros(ranges.shape[1], np.min_scalar_type((1 << depth) - 1))
    for level in range(depth):
        right = np.zeros(ranges.shape[1], bool)
        for k in range(1 << level):
            node = (1 << level) - 1 + k
            here = place == k
            right |= here & (ranges[tree.feature[node]] > int(tree.last[node])) if tree.last[node] >= 0 else here
        place = 2 * place + right
    return place


def _gradient_sums(
    rows: DataFrame, width: int, base_margin: float, trees: list[BinnedTree], grown: list[BinnedTree], choices: np.ndarray, level: int
) -> np.ndarray:
    """Gradients and their slopes summed by growing tree, its node of `level`, its choice of feature, and range."""
    per_tree = (1 << level, choices.shape[1], BINS)
    size = math.prod(per_tree)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, len(grown), *per_tree))
        for batch in batches:
            if not batch.num_rows:
                continue
            ranges = _unpacked(batch, width)
            margin = np.full(batch.num_rows, base_margin)
            for tree in trees:
                margin += tree.leaf[node_of_rows(tree, ranges)]
            p = 1.0 / (1.0 + np.exp(-margin))
            # Whole numbers in doubles stay exact in one batch.
            parts = [np.rint(x * GRADIENT_UNITS) for x in (p - batch["label"].to_numpy(), p * (1.0 - p))]
            summed: dict[int, list[np.ndarray]] = {}
            for t, (tree, chosen) in enumerate(zip(grown, choices, strict=True)):
                cell = node_of_rows(tree, ranges, level).astype(np.int64) * BINS
                for j, feature in enumerate(chosen):
                    # All rows are at the root, so there trees share the sums of a feature.
                    if level or feature not in summed:
                        cells = cell + ranges[feature]
                        summed[feature] = [np.bincount(cells, part, BINS << level).reshape(-1, BINS) for part in parts]
                    for k, found in enumerate(summed[feature]):
                        total[k, t, :, j] += found
        total = total.reshape(2, -1)
        some = np.flatnonzero(total.any(axis=0))
        yield pa.RecordBatch.from_arrays(
            [pa.array(some.astype(np.int32)), *(pa.array(t[some].astype(np.int64)) for t in total)], ["cell", "gradient", "slope"]
        )

    parts = rows.mapInArrow(add_up, "cell int, gradient long, slope long")
    summed = parts.groupBy("cell").agg(F.sum("gradient").alias("gradient"), F.sum("slope").alias("slope")).toArrow()
    sums = np.zeros((2, len(grown) * size))
    for k, name in enumerate(("gradient", "slope")):
        sums[k, summed["cell"].to_numpy()] = summed[name].to_numpy() / GRADIENT_UNITS
    return sums.reshape(2, len(grown), *per_tree)


def best_split(sums: np.ndarray, cut_counts: np.ndarray, params: BoostingParams) -> tuple[int, int, np.ndarray] | None:
    """Feature, last range that goes left and (gradient, slope) sums of both sides for one node; None if no split gains.

    `sums` holds gradients and slopes by feature and range.
    """
    left = np.cumsum(sums, axis=2)
    right = left[:, :, -1:] - left

    def worth(side: np.ndarray) -> np.ndarray:
        return side[0] ** 2 / (side[1] + params.leaf_penalty)

    possible = (left[1] >= params.least_weight) & (right[1] >= params.least_weight)
    possible &= np.arange(left.shape[2]) < cut_counts[:, None]
    gain = np.where(possible, worth(left) + worth(right) - worth(left[:, :1, -1:]), 0.0)
    feature, last = np.unravel_index(int(np.argmax(gain)), gain.shape)
    if gain[feature, last] <= LEAST_GAIN:
        return None
    return int(feature), int(last), np.stack([left[:, feature, last], right[:, feature, last]])


def grow_trees(rows: DataFrame, features: list[str], base_margin: float, cuts: list[np.ndarray], params: BoostingParams) -> list[BinnedTree]:
    """Fit the trees to binned `rows`, a few at a time."""
    trees: list[BinnedTree] = []
    cut_counts = np.array([len(c) for c in cuts])
    draw = np.random.default_rng(params.seed)
    inner = (1 << params.depth) - 1
    while len(trees) < params.trees:
        count = min(params.trees_per_round, params.trees - len(trees))
        # Trees of one round see the same gradients, so each gets features of its own choice.
        width = math.ceil(params.feature_share * len(features)) if count > 1 else len(features)
        choices = np.stack([np.sort(draw.permutation(len(features))[:width]) for _ in range(count)])
        grown = [BinnedTree(np.zeros(inner, np.int64), np.full(inner, -1), np.zeros(inner + 1)) for _ in range(count)]
        values = np.zeros((count, 1))
        for level in range(params.depth):
            sums = _gradient_sums(rows, len(features), base_margin, trees, grown, choices, level)
            values = np.repeat(values, 2, axis=1)
            for t, tree in enumerate(grown):
                for k in range(1 << level):
                    split = best_split(sums[:, t, k], cut_counts[choices[t]], params)
                    if split:
                        node = (1 << level) - 1 + k
                        tree.feature[node], tree.last[node] = choices[t][split[0]], split[1]
                        steps = [-g / (h + params.leaf_penalty) for g, h in split[2]]
                        values[t, 2 * k : 2 * k + 2] = np.array(steps) * params.learning_rate / count
        for tree, leaf in zip(grown, values, strict=True):
            tree.leaf = leaf
        trees += grown
    return trees


def tree_nodes(tree_id: int, tree: BinnedTree, features: list[str], cuts: list[np.ndarray]) -> list[Node]:
    """Node rows of a tree, without nodes that split nothing."""
    nodes: list[Node] = []

    def add(k: int) -> int:
        """Add the part of the tree below place `k`, children first, and return its number."""
        while k < len(tree.last) and tree.last[k] < 0:
            k = 2 * k + 2
        if k >= len(tree.last):
            nodes.append(Node(tree_id, len(nodes) + 1, None, None, None, None, float(tree.leaf[k - len(tree.last)])))
        else:
            left, right = add(2 * k + 1), add(2 * k + 2)
            threshold = float(cuts[tree.feature[k]][tree.last[k]])
            nodes.append(Node(tree_id, len(nodes) + 1, features[tree.feature[k]], threshold, left, right, None))
        return nodes[-1].node_id

    add(0)
    # The root comes last and is node 0.
    return [*nodes[:-1], replace(nodes[-1], node_id=0)]


def train_ensemble(rows: DataFrame, features: list[str], label: str, params: BoostingParams = BoostingParams()) -> tuple[float, list[Node]]:
    """Base score and nodes of an ensemble that predicts `label` (0 or 1) from `features`.

    The base score is the share of 1, or 0.5 without rows. If the labels do not have both values,
    nothing can be learnt: all trees are a single leaf of 0.
    """
    cuts = feature_cuts(rows, features)
    binned = binned_rows(rows, features, cuts, label)
    share = binned.agg(F.avg("label")).first()[0]
    if share is None or not 0.0 < share < 1.0:
        nodes = [Node(t, 0, None, None, None, None, 0.0) for t in range(params.trees)]
        return 0.5 if share is None else share, nodes
    trees = grow_trees(binned, features, math.log(share / (1.0 - share)), cuts, params)
    return share, [node for t, tree in enumerate(trees) for node in tree_nodes(t, tree, features, cuts)]
