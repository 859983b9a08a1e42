"""Shared query inputs: extracted customer rows, feature rows and scored rows.

These are the starting points of most reports: the warehouse customer table with null
keys dropped (every other row kept, copies included), its feature rows, and those rows
scored with a registry model. All are lazy plans over the source tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewell import config
from scorewell.functions import cleaning, features
from scorewell.operators import scoring
from scorewell.operators.validation import require_input_columns
from scorewell.sources import tables


def drop_null_keys(df: DataFrame, key: str = config.KEY) -> DataFrame:
    """Rows whose key (matched by normalised name) is not null."""
    actual = cleaning.find_column(df, key) or key
    return df.where(F.col(actual).isNotNull())


def extracted_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """campaign_customers rows with a customer id, every one, names as in the source."""
    return drop_null_keys(tables.campaign_customers(spark, source_dir))


def feature_rows_from(raw: DataFrame, keep_extra: bool = False) -> DataFrame:
    """Feature rows for a raw customer table: normalised names, typed inputs, 23 features.

    One output row per input row. With `keep_extra`, columns beyond the 44 pass through
    after them in source order.
    """
    df = cleaning.normalize_column_names(raw)
    require_input_columns(df)
    df = features.build_features(cleaning.typed_inputs(df))
    cols = list(config.FEATURE_ROW_COLUMNS)
    if keep_extra:
        cols += [c for c in df.columns if c not in set(cols)]
    return df.select(*cols)


def feature_rows(spark: SparkSession, source_dir: str, keep_extra: bool = False) -> DataFrame:
    """Feature rows of every extracted campaign_customers row, copies included."""
    return feature_rows_from(extracted_customers(spark, source_dir), keep_extra)


def load_model(spark: SparkSession, source_dir: str, model_id: int | None = None):
    """A registry model (production by default) with its node table."""
    return scoring.load_model(tables.model_registry(spark, source_dir), tables.model_nodes(spark, source_dir), model_id)


def scored_rows(
    spark: SparkSession,
    source_dir: str,
    model_id: int | None = None,
    keep_extra: bool = False,
    threshold: float = config.DEFAULT_THRESHOLD,
) -> DataFrame:
    """Feature rows scored with a registry model, every input column kept."""
    model = load_model(spark, source_dir, model_id)
    return scoring.score_dataframe(feature_rows(spark, source_dir, keep_extra), model, threshold)
