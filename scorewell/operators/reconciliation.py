"""Compare two tables that describe the same keys, column by column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

OUTCOMES = ["same", "different", "only_left", "only_right", "neither"]


def _value(name: str, data_type: T.DataType) -> Column:
    """The column with NaN read as missing."""
    c = F.col(name)
    return F.when(~F.isnan(c), c) if isinstance(data_type, (T.DoubleType, T.FloatType)) else c


def compare_columns(left: DataFrame, right: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Per column, how many of the keys in both tables have the same value, different ones, or a missing one.

    Both tables have at most one row per key and the same types. NaN is missing; null keys never
    match. Returns column_name, keys and the counts of OUTCOMES, whose sum is `keys`.
    """
    sides = [
        df.select(key, *[_value(c, df.schema[c].dataType).alias(f"{side}_{c}") for c in columns])
        for side, df in (("left", left), ("right", right))
    ]
    counts = [F.count(F.lit(1)).alias("keys")]
    for c in columns:
        a, b = F.col(f"left_{c}"), F.col(f"right_{c}")
        tests = [a == b, a != b, a.isNotNull() & b.isNull(), a.isNull() & b.isNotNull(), a.isNull() & b.isNull()]
        counts += [F.count_if(test).alias(f"{outcome}_{c}") for outcome, test in zip(OUTCOMES, tests, strict=True)]
    wide = sides[0].join(sides[1], key).agg(*counts)
    rows = [F.struct(F.lit(c).alias("column_name"), "keys", *[F.col(f"{o}_{c}").alias(o) for o in OUTCOMES]) for c in columns]
    return wide.select(F.inline(F.array(*rows)))
