"""A feature store keyed by customer: every customer keeps its latest-loaded feature row.

The store is split into parts by a hash of the customer id, and a merge rewrites only the parts
its rows belong to. Two datasets lie below the store's folder, both split alike:

    customers/    one row per customer, with `versions_seen`, its number of distinct load times
    load_times/   each distinct load time of each customer

The load times make merges repeatable: rows that were merged before add nothing. Late batches and
any cut into batches give the same store, since the latest row and the set of load times do not
depend on order. A merge that stops is completed by the next one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewell import config, session
from scorewell.operators import dedup
from scorewell.operators.profiling import utc_date
from scorewell.plans import inputs
from scorewell.sources.replacement import Replacement, finish_replacements, read_if_written

PART = "store_part"
#: Parts of a new store; a store keeps the number it began with.
PARTS = 32


def merge_rows(rows: DataFrame, store: str, parts: int = PARTS, key: str = config.KEY, ts: str = "loaded_at") -> None:
    """Merge rows into the store: a customer's row gives way to one with a later `ts`. Null keys are left out.

    `rows` are read three times, twice only for key and `ts`; write them first if they are costly to derive.
    """
    spark = rows.sparkSession
    finish_replacements(spark, store)
    new = rows.where(F.col(key).isNotNull()).withColumn(PART, F.pmod(F.xxhash64(key), F.lit(parts)).cast("int"))
    touched = sorted(r[PART] for r in new.select(PART).distinct().collect())
    if not touched:
        return
    change = Replacement(spark, store)

    def with_stored(dataset: str, df: DataFrame) -> DataFrame:
        old = read_if_written(spark, f"{store}/{dataset}")
        return df if old is None else df.unionByName(old.where(F.col(PART).isin(touched)).select(*df.columns))

    times = change.stage(with_stored("load_times", new.select(key, ts, PART)).distinct(), "load_times", PART, touched)
    seen = times.groupBy(PART, key).agg(F.count(ts).alias("versions_seen"))
    latest = dedup.keep_one_per_key(with_stored("customers", new), [PART, key], prefer_latest=ts)
    change.stage(latest.join(seen, [PART, key]).select(*rows.columns, "versions_seen", PART), "customers", PART, touched)
    change.apply()


def read_store(spark: SparkSession, store: str) -> DataFrame:
    """The stored table, one row per customer."""
    return spark.read.parquet(f"{store}/customers").drop(PART)


def upsert_feature_store(spark: SparkSession, source_dir: str, root: str | None = None, daily: int = 2) -> DataFrame:
    """Build the store from the customer table's feature rows and return it.

    The history goes in as one batch, then each of the last `daily` load dates (UTC) as a batch of
    its own, as a daily job merges them; the last date is merged twice, as when that job is run again.
    """
    store = root or session.new_work_dir(spark, "feature-store")
    rows = inputs.feature_rows(spark, source_dir, keep_extra=True).select(*config.FEATURE_ROW_COLUMNS, "loaded_at")
    days = rows.select(utc_date(F.col("loaded_at")).alias("day")).distinct().orderBy(F.desc("day")).limit(daily).collect()
    starts = sorted(dt.datetime.combine(r["day"], dt.time(), tzinfo=dt.timezone.utc) for r in days if r["day"])
    loaded = F.col("loaded_at")
    if not starts:
        return rows.where("false").withColumn("versions_seen", F.lit(0).cast("long"))
    merge_rows(rows.where(loaded.isNull() | (loaded < F.lit(starts[0]))), store)
    for start in [*starts, starts[-1]]:
        merge_rows(rows.where((loaded >= F.lit(start)) & (loaded < F.lit(start + dt.timedelta(days=1)))), store)
    return read_store(spark, store)
