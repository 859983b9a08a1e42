"""Data-quality and drift reports over raw customer rows and feature rows.

Each report is a single aggregation (partial aggregation map-side, then one small
shuffle); per-feature and per-check reports compute all columns in one wide
aggregation and unpivot the one result row with `inline`, so the data is read once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorewell import config
from scorewell.functions import cleaning
from scorewell.operators import packed
from scorewell.operators.validation import clean_label


def _col(df: DataFrame, name: str) -> Column:
    actual = cleaning.find_column(df, name)
    if actual is None:
        raise ValueError(f"Column {name!r} not found")
    return F.col(f"`{actual}`")


def _unpivot(df: DataFrame, keys: list[str], entries: list[tuple[str, dict[str, Column]]], name_col: str) -> DataFrame:
    """Turn one row of wide columns into one row per entry (keys repeated)."""
    structs = [F.struct(F.lit(name).alias(name_col), *[c.alias(k) for k, c in cols.items()]) for name, cols in entries]
    return df.select(*keys, F.inline(F.array(*structs)))


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def month_start(date: Column) -> Column:
    """First day of the date's month."""
    return F.trunc(date, "month")


def duplicate_key_report(raw: DataFrame, key: str = config.KEY, loaded_at: str = "loaded_at") -> DataFrame:
    """Customer ids found in more than one row: row and distinct-row counts and load-time span.

    Distinct rows compare every column (null equal to null, NaN equal to NaN, text exact).
    The first aggregation groups by all columns, so a hot id spreads over many tasks.
    """
    k = cleaning.find_column(raw, key)
    ts = cleaning.find_column(raw, loaded_at)
    by_row = raw.where(F.col(f"`{k}`").isNotNull()).groupBy(*[F.col(f"`{c}`") for c in raw.columns]).agg(
        F.count(F.lit(1)).alias("__copies")
    )
    out = by_row.groupBy(F.col(f"`{k}`").alias("customer_id")).agg(
        F.sum("__copies").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct_rows"),
        F.min(F.col(f"`{ts}`")).alias("first_loaded_at"),
        F.max(F.col(f"`{ts}`")).alias("last_loaded_at"),
    )
    return out.where(F.col("n_rows") > 1).select(
        F.col("customer_id").cast("long"), "n_rows", "n_distinct_rows", "first_loaded_at", "last_loaded_at"
    )


def source_row_profile(tables: dict[str, DataFrame], key: str = config.KEY) -> DataFrame:
    """Per source table: total, distinct and copied rows, null keys and distinct keys."""
    parts = []
    for name, df in tables.items():
        k = F.col(f"`{cleaning.find_column(df, key)}`")
        by_row = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("__copies"))
        per_table = by_row.agg(
            F.sum("__copies").alias("total_rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.sum(F.when(k.isNull(), F.col("__copies")).otherwise(0)).alias("null_key_rows"),
            F.count_distinct(k).alias("distinct_keys"),
        )
        parts.append(
            per_table.select(
                F.lit(name).alias("table_name"),
                F.coalesce(F.col("total_rows"), F.lit(0)).cast("long").alias("total_rows"),
                F.col("distinct_rows").cast("long"),
                (F.coalesce(F.col("total_rows"), F.lit(0)) - F.col("distinct_rows")).cast("long").alias("copy_rows"),
                F.coalesce(F.col("null_key_rows"), F.lit(0)).cast("long").alias("null_key_rows"),
                F.col("distinct_keys").cast("long"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def required_column_check(tables: dict[str, DataFrame]) -> DataFrame:
    """Per source table and required input name: is a column with that normalised name present?

    Reads only the schemas; the result is built from metadata, not data.
    """
    spark = next(iter(tables.values())).sparkSession
    rows = []
    for name, df in tables.items():
        have = {cleaning.normalized_name(c) for c in df.columns}
        rows += [(name, col, col in have) for col in config.REQUIRED_COLUMNS]
    schema = "table_name string, column_name string, present boolean"
    return spark.createDataFrame(rows, schema)


def _date_check(text: Column) -> tuple[Column, Column]:
    parsed = F.when(text.rlike(cleaning.ISO_DATE_PATTERN), text.try_cast("date"))
    return text.isNull(), text.isNotNull() & parsed.isNull()


def raw_quality_report(raw: DataFrame) -> DataFrame:
    """Rows failing each data-quality check on the raw table; a null value fails only null checks."""
    date_type = raw.schema[cleaning.find_column(raw, config.DATE)].dataType
    date_text = _col(raw, config.DATE).cast("string")
    if isinstance(date_type, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        null_date, bad_date = date_text.isNull(), F.lit(False)
    else:
        null_date, bad_date = _date_check(date_text)
    label = _col(raw, config.LABEL).cast("double")
    income = _col(raw, "annual_income").cast("double")
    spend = _col(raw, "monthly_spend").cast("double")
    balance = _col(raw, "avg_monthly_balance").cast("double")
    tenure = _col(raw, "tenure_months").cast("double")
    util = _col(raw, "credit_utilization").cast("double")
    checks = [
        ("null_customer_id", _col(raw, config.KEY).isNull()),
        ("null_campaign_date", null_date),
        ("bad_campaign_date", bad_date),
        ("null_label", label.isNull()),
        ("non_binary_label", label.isNotNull() & ~label.isin(0.0, 1.0)),
        ("income_above_cap", income > F.lit(250000.0)),
        ("income_below_floor", income < F.lit(18000.0)),
        ("spend_outside_caps", (spend < F.lit(100.0)) | (spend > F.lit(20000.0))),
        ("balance_above_cap", balance > F.lit(100000.0)),
        ("balance_log_undefined", balance <= F.lit(-1.0)),
        ("negative_tenure", tenure < F.lit(0.0)),
        ("utilization_above_one", util > F.lit(1.0)),
    ]
    wide = raw.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(F.coalesce(cond, F.lit(False))).alias(f"__c{i}") for i, (_, cond) in enumerate(checks)],
    )
    long = _unpivot(
        wide, ["__rows"], [(name, {"rows_failing": F.col(f"__c{i}")}) for i, (name, _) in enumerate(checks)], "check"
    )
    return long.select(
        "check",
        F.col("rows_failing").cast("long"),
        F.try_divide(F.col("rows_failing").cast("double"), F.col("__rows").cast("double")).alias("share"),
    )


def _is_missing(c: Column, dt: T.DataType) -> Column:
    if isinstance(dt, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


#: Parts, by a hash, into which a feature's distinct values are spread; a power of 2.
VALUE_PARTS = 128
PROFILE_SCHEMA = "feature long, part long, rows long, nulls long, nans long, min_value double, max_value double, total double"


def _distinct_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per feature, figures of a block of rows (part -1), and its distinct valid values by part."""
    for block in packed.blocks(batches):
        for k, column in enumerate(block.columns):
            present = column.drop_null().to_numpy()
            # Adding zero turns -0.0 into 0.0.
            valid = present[~np.isnan(present)] + 0.0
            bits = np.unique(valid).view(np.int64)
            part = (bits.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(65 - VALUE_PARTS.bit_length())
            order = np.argsort(part, kind="stable")
            counts = np.bincount(part.astype(np.int64), minlength=VALUE_PARTS)
            some = np.flatnonzero(counts)
            none = [None] * len(some)
            lowest, highest = (float(valid.min()), float(valid.max())) if len(valid) else (None, None)
            yield pa.RecordBatch.from_pydict(
                {
                    "feature": pa.array(np.full(len(some) + 1, k)),
                    "part": pa.array(np.append(-1, some)),
                    "rows": pa.array([len(column), *none], pa.int64()),
                    "nulls": pa.array([column.null_count, *none], pa.int64()),
                    "nans": pa.array([len(present) - len(valid), *none], pa.int64()),
                    "min_value": pa.array([lowest, *none], pa.float64()),
                    "max_value": pa.array([highest, *none], pa.float64()),
                    "total": pa.array([float(valid.sum()) if len(valid) else None, *none], pa.float64()),
                    "distinct": packed.pack(bits[order], np.append(0, np.cumsum(counts)[some])),
                }
            )


def _merged_part(part: pa.Table) -> pa.Table:
    """Figures of one part of a feature's values, with the number of distinct ones."""
    figures = {name: pc.sum(part[name]).as_py() for name in ("rows", "nulls", "nans", "total")}
    figures |= {"min_value": pc.min(part["min_value"]).as_py(), "max_value": pc.max(part["max_value"]).as_py()}
    figures |= {"feature": part["feature"][0].as_py(), "part": part["part"][0].as_py()}
    figures["distinct"] = len(np.unique(packed.unpack(part["distinct"])))
    types = {"min_value": pa.float64(), "max_value": pa.float64(), "total": pa.float64()}
    return pa.table({name: pa.array([value], types.get(name, pa.int64())) for name, value in figures.items()})


def feature_profile(features: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Per model feature: nulls, NaN, min, max, mean and distinct count of the valid values.

    Tasks find the distinct values of a block of rows at a time and pass them on packed, 8 bytes
    each, so no task keeps a table of all values it has seen.
    """
    names = names or config.MODEL_FEATURES
    values = features.select(*[F.col(n).cast("double").alias(f"v{i}") for i, n in enumerate(names)])
    parts = values.mapInArrow(_distinct_parts, f"{PROFILE_SCHEMA}, distinct binary")
    out = parts.groupBy("feature", "part").applyInArrow(_merged_part, f"{PROFILE_SCHEMA}, distinct long").groupBy("feature").agg(
        *[F.sum(c).alias(c) for c in ("rows", "nulls", "nans", "total", "distinct")],
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
    )
    return out.select(
        F.element_at(F.array(*[F.lit(n) for n in names]), F.col("feature").cast("int") + 1).alias("feature"),
        "rows",
        "nulls",
        "nans",
        "min_value",
        "max_value",
        F.try_divide("total", (F.col("rows") - F.col("nulls") - F.col("nans")).cast("double")).alias("mean_value"),
        F.col("distinct").alias("distinct_values"),
    )


def feature_drift_by_month(features: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Per campaign month and model feature: rows, share missing (null or NaN) and mean of the rest."""
    names = names or config.MODEL_FEATURES
    dated = features.where(F.col(config.DATE).isNotNull()).withColumn("campaign_month_start", month_start(F.col(config.DATE)))
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, n in enumerate(names):
        c = F.col(n).cast("double")
        missing = _is_missing(c, T.DoubleType())
        aggs += [F.count_if(missing).alias(f"__m{i}"), F.avg(F.when(~missing, c)).alias(f"__v{i}")]
    wide = dated.groupBy("campaign_month_start").agg(*aggs)
    long = _unpivot(
        wide,
        ["campaign_month_start", "__rows"],
        [(n, {"missing": F.col(f"__m{i}"), "mean_value": F.col(f"__v{i}")}) for i, n in enumerate(names)],
        "feature",
    )
    return long.select(
        "campaign_month_start",
        "feature",
        F.col("__rows").cast("long").alias("rows"),
        F.try_divide(F.col("missing").cast("double"), F.col("__rows").cast("double")).alias("missing_share"),
        "mean_value",
    )


def categorical_value_counts(raw: DataFrame) -> DataFrame:
    """Rows per exact raw spelling of each categorical column, with the cleaned value."""
    pairs = [
        F.struct(F.lit(n).alias("column_name"), _col(raw, n).cast("string").alias("raw_value"))
        for n in config.CATEGORICAL_COLUMNS
    ]
    long = raw.select(F.inline(F.array(*pairs)))
    out = long.groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("rows"))
    return out.select("column_name", "raw_value", cleaning.clean_text(F.col("raw_value")).alias("cleaned_value"), "rows")


def late_arrival_report(raw: DataFrame, late_after_days: int = 7, loaded_at: str = "loaded_at") -> DataFrame:
    """Per campaign month: rows, rows loaded more than `late_after_days` after the campaign, max lag."""
    date_type = raw.schema[cleaning.find_column(raw, config.DATE)].dataType
    date = cleaning.parse_campaign_date(_col(raw, config.DATE), date_type)
    loaded_day = utc_date(_col(raw, loaded_at))
    base = raw.select(date.alias("d"), loaded_day.alias("ld")).where(F.col("d").isNotNull())
    lag = F.datediff(F.col("ld"), F.col("d"))
    out = base.groupBy(month_start(F.col("d")).alias("campaign_month_start")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(lag > F.lit(late_after_days)).alias("late_rows"),
        F.max(lag).alias("max_lag_days"),
    )
    return out.select(
        "campaign_month_start",
        "rows",
        "late_rows",
        F.try_divide(F.col("late_rows").cast("double"), F.col("rows").cast("double")).alias("late_share"),
        F.col("max_lag_days").cast("int"),
    )


def segment_response_rates(features: DataFrame) -> DataFrame:
    """Observed response per cleaned (segment, channel) pair; null values form their own groups."""
    y = clean_label(F.col(config.LABEL).cast("double"))
    out = features.groupBy("customer_segment", "acquisition_channel").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(y.isin(0.0, 1.0)).alias("labelled_rows"),
        F.count_if(y == 1.0).alias("positives"),
    )
    return out.select(
        "customer_segment",
        "acquisition_channel",
        "rows",
        "labelled_rows",
        "positives",
        F.try_divide(F.col("positives").cast("double"), F.col("labelled_rows").cast("double")).alias("response_rate"),
    )
