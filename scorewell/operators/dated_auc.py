"""Exact ROC AUC on many dates at once, for rows that each count on several dates.

Rows are sorted by probability once and never repeated per date: a task walks through its range
of probabilities with one running count per date.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorewell.operators.validation import checked_label

_RANGE = "day int, label int, first double, n long, pos long, neg long, pairs double"


def _walk(batches: Iterator[pa.RecordBatch], days: int, labels: int) -> Iterator[pa.RecordBatch]:
    """Per date and label of one sorted range: rows, positives, negatives and pairs ranked rightly, ties half."""
    first, last, n = None, None, np.zeros(days, np.int64)
    # Axis 0 is the label, axis 1 the date. The last probability stays open: the next batch may go on with it.
    pos, neg, open_pos, open_neg = (np.zeros((labels, days), np.int64) for _ in range(4))
    pairs = np.zeros((labels, days))

    def close(k: int, group_pos: np.ndarray, group_neg: np.ndarray) -> None:
        lower = neg[k] + np.cumsum(group_neg, axis=0) - group_neg
        pairs[k] += (group_pos * (lower + 0.5 * group_neg)).sum(axis=0)
        pos[k] += group_pos.sum(axis=0)
        neg[k] += group_neg.sum(axis=0)

    for batch in batches:
        if not batch.num_rows:
            continue
        p, on = batch.column(0).to_numpy(), batch.column(1)
        counts = np.zeros((len(p), days), np.int64)
        counts[np.repeat(np.arange(len(p)), on.value_lengths().to_numpy()), on.flatten().to_numpy()] = 1
        n += counts.sum(axis=0)
        starts = np.flatnonzero(np.append(True, p[1:] != p[:-1]))
        for k in range(labels):
            y = batch.column(2 + k).fill_null(-1).to_numpy()[:, None]
            group_pos, group_neg = (np.add.reduceat(counts * (y == value), starts, axis=0) for value in (1, 0))
            if p[0] == last:
                group_pos[0] += open_pos[k]
                group_neg[0] += open_neg[k]
            else:
                close(k, open_pos[k][None], open_neg[k][None])
            close(k, group_pos[:-1], group_neg[:-1])
            open_pos[k], open_neg[k] = group_pos[-1], group_neg[-1]
        first, last = p[0] if first is None else first, p[-1]
    if first is None:
        return
    for k in range(labels):
        close(k, open_pos[k][None], open_neg[k][None])
        columns = [np.arange(days, dtype=np.int32), np.full(days, k, np.int32), np.full(days, first), n, pos[k], neg[k], pairs[k]]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["day", "label", "first", "n", "pos", "neg", "pairs"])


def auc_by_date(rows: DataFrame, dates: list[dt.date], labels: list[str]) -> DataFrame:
    """Per date and label column: rows, positives, negatives and roc_auc (null unless both classes occur).

    `rows` has `probability`, `run_dates` (the dates on which the row counts, all among `dates`) and the
    label columns. Dates without rows are left out.
    """
    days = F.array(*[F.lit(d) for d in dates])
    on = F.transform("run_dates", lambda d: (F.array_position(days, d) - 1).cast("int"))
    narrow = rows.select("probability", on.alias("on"), *[checked_label(F.col(c)).alias(f"y{k}") for k, c in enumerate(labels)])
    # Equal probabilities always share a range.
    ranges = narrow.repartitionByRange("probability").sortWithinPartitions("probability")
    n_days, n_labels = len(dates), len(labels)
    found = ranges.mapInArrow(lambda batches: _walk(batches, n_days, n_labels), _RANGE)
    below = Window.partitionBy("day", "label").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    across = F.col("pos").cast("double") * F.coalesce(F.sum("neg").over(below), F.lit(0)).cast("double")
    total = found.withColumn("pairs", F.col("pairs") + across).groupBy("day", "label").agg(
        F.sum("n").alias("rows"), F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"), F.sum("pairs").alias("pairs")
    )
    both = F.col("positives").cast("double") * F.col("negatives").cast("double")
    return total.where(F.col("rows") > 0).select(
        F.get(days, F.col("day")).alias("run_date"),
        F.get(F.array(*[F.lit(c) for c in labels]), F.col("label")).alias("label"),
        "rows",
        "positives",
        "negatives",
        F.when(both > 0, F.col("pairs") / both).alias("roc_auc"),
    )
