"""A training table without leaks: what was known when a campaign began, and how it ended.

A customer row can be loaded again months after its campaign, with refreshed amounts and a
response that was still open before. Training on such a row would show the model the future.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewell import config, session
from scorewell.plans import inputs

LOADED_AT = "loaded_at"


def contacts(rows: DataFrame, loaded_at: str = LOADED_AT) -> DataFrame:
    """One row per customer and campaign date: features as first loaded, response as last known.

    `rows` are feature rows with their load time; those without a campaign date or a load time take
    no part. A contact needs a response of 0 or 1. It is left out if rows with different features
    share its first load time, or different responses the last one. One aggregation finds both ends,
    so a placeholder id with very many rows is reduced before the shuffle.
    """
    keys = [config.KEY, config.DATE]
    features = [c for c in config.FEATURE_ROW_COLUMNS if c not in (*keys, config.LABEL)]
    time, back = F.col(loaded_at), -F.unix_micros(loaded_at)
    known = F.col(config.LABEL).isin(0.0, 1.0)

    def end(choose, moment: Column, value: Column, name: str) -> Column:
        return choose(F.struct(moment.alias("at"), value.alias("value"))).alias(name)

    row = F.struct(*features)
    # Of each end, the lowest and the highest value at that time; they differ where rows disagree.
    ends = (
        rows.where(F.col(config.DATE).isNotNull() & time.isNotNull())
        .groupBy(*keys)
        .agg(
            end(F.min, time, row, "first"),
            end(F.max, back, row, "first_too"),
            F.max(F.when(known, F.struct(time.alias("at"), F.col(config.LABEL).alias("value")))).alias("last"),
            F.min(F.when(known, F.struct(back.alias("at"), F.col(config.LABEL).alias("value")))).alias("last_too"),
        )
    )
    agreed = F.col("first.value").eqNullSafe(F.col("first_too.value")) & (F.col("last.value") == F.col("last_too.value"))
    named = {config.LABEL: F.col("last.value")} | {c: F.col(f"first.value.{c}") for c in features}
    return ends.where(agreed).select(
        *[F.col(c) if c in keys else named[c].alias(c) for c in config.FEATURE_ROW_COLUMNS],
        F.col("first.at").alias("features_loaded_at"),
        F.col("last.at").alias("response_loaded_at"),
    )


def build_training_set(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Write the training table of all answered contacts below `root` and return it as written."""
    target = f"{root or session.new_work_dir(spark, 'training')}/training_set"
    contacts(inputs.feature_rows(spark, source_dir, keep_extra=True)).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)
