"""Campaign target lists from scored rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorewell import config

#: Pieces in which a group is ranked before its leaders meet.
PARTS = 256


def top_k_per_group(
    scored: DataFrame,
    group: str = "customer_segment",
    k: int = 100,
    key: str = config.KEY,
    probability: str = "probability",
) -> DataFrame:
    """The k highest-probability customers per group, ties to the smaller id, ranked 1..k.

    A customer's probability in a group is its best over its rows there. Groups are ranked in
    PARTS pieces first, of which k rows each remain, so no task gets a large group whole.
    """
    best = scored.groupBy(group, key).agg(F.max(probability).alias(probability))
    order = F.col(probability).desc(), F.col(key).asc()
    part = F.pmod(F.xxhash64(key), F.lit(PARTS))
    within = Window.partitionBy(group, part).orderBy(*order)
    best = best.withColumn("rank", F.row_number().over(within)).where(F.col("rank") <= k).drop("rank")
    w = Window.partitionBy(group).orderBy(*order)
    ranked = best.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(group, F.col("rank").cast("int"), F.col(key).cast("long"), probability)
