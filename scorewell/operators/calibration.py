"""Calibrate probabilities to observed responses by exact isotonic regression.

The fit is the non-decreasing function of probability with the least squared distance from the
labels. Neighbouring probabilities whose response rates fall are pooled until none does; pooling
may start anywhere, so ranges of probabilities are pooled in parallel and the blocks that are
left are pooled once more. Rates of blocks rise strictly, which keeps their number near the cube
root of the number of rows. All comparisons use whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorewell import config, session
from scorewell.operators import metrics, scoring

#: Slices of the probability scale through which rows find their part of the curve.
SLICES = 1024
BLOCK = "low double, high double, positives long, n long"


def pool_rates(blocks: Iterator[tuple[float, float, int, int]]) -> list[list]:
    """Pool ascending (low, high, positives, rows) blocks until response rates rise strictly."""
    pooled: list[list] = []
    for low, high, positives, n in blocks:
        pooled.append([low, high, positives, n])
        while len(pooled) > 1 and pooled[-2][2] * pooled[-1][3] >= pooled[-1][2] * pooled[-2][3]:
            _, high, positives, n = pooled.pop()
            pooled[-1][1:] = [high, pooled[-1][2] + positives, pooled[-1][3] + n]
    return pooled


def _pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pooled = pool_rates(row for batch in batches for row in zip(*batch.to_pydict().values(), strict=True))
    if pooled:
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*pooled, strict=True)], ["low", "high", "positives", "n"])


def isotonic_blocks(scored: DataFrame, label: str = config.LABEL) -> DataFrame:
    """Blocks of equal calibrated probability: low, high (probabilities), positives and n (labelled rows)."""
    counts = metrics.label_value_counts(scored, label, score=None, prediction=None)
    rates = counts.select(F.col("p").alias("low"), F.col("p").alias("high"), F.col("pos").alias("positives"), (F.col("pos") + F.col("neg")).alias("n"))
    rates = session.materialize(rates.where("n > 0"), "response-rates")
    ranges = rates.repartitionByRange("low").sortWithinPartitions("low").mapInArrow(_pool, BLOCK)
    whole = ranges.repartition(1).sortWithinPartitions("low").mapInArrow(_pool, BLOCK)
    return session.materialize(whole, "calibration-blocks")


def calibration_curve(blocks: DataFrame) -> DataFrame:
    """The curve as pieces: from `start` to below `end` it runs straight from `value` to `next_value`."""
    ordered = Window.orderBy("low")
    value = F.col("positives").cast("double") / F.col("n").cast("double")
    ends = blocks.select("low", "high", value.alias("value")).withColumns(
        {
            "before": F.lag("high").over(ordered),
            "next_low": F.coalesce(F.lead("low").over(ordered), F.lit(float("inf"))),
            "next_value": F.coalesce(F.lead("value").over(ordered), F.col("value")),
        }
    )
    start = F.when(F.col("before").isNull(), F.lit(float("-inf"))).otherwise(F.col("low"))
    level = F.struct(start.alias("start"), F.col("high").alias("end"), "value", F.col("value").alias("next_value"))
    slope = F.struct(F.col("high").alias("start"), F.col("next_low").alias("end"), "value", "next_value")
    return ends.select(F.inline(F.array(level, slope))).where("start < end")


def _slice(p: Column) -> Column:
    return F.floor(F.greatest(F.lit(0.0), F.least(F.lit(1.0), p)) * SLICES).cast("int")


def calibrate(scored: DataFrame, curve: DataFrame) -> DataFrame:
    """Add calibrated_probability and calibrated_score to every row; both are null if the curve is empty.

    Rows meet the pieces of the curve in their slice of the probability scale, so Spark can
    broadcast a short curve and shuffle by slice for a long one.
    """
    pieces = curve.withColumn("slice", F.explode(F.sequence(_slice(F.col("start")), _slice(F.col("end")))))
    p, start, end, value, next_value = (F.col(c) for c in ("probability", "start", "end", "value", "next_value"))
    met = scored.join(pieces, (_slice(p) == F.col("slice")) & (p >= start) & (p < end), "left")
    between = F.least(value + (next_value - value) * ((p - start) / (end - start)), next_value)
    calibrated = F.when(value == next_value, value).otherwise(between)
    return met.select(
        *[scored[c] for c in scored.columns],
        calibrated.alias("calibrated_probability"),
        scoring.score_from_probability(calibrated).alias("calibrated_score"),
    )
