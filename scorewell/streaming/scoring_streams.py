"""Structured Streaming jobs over a landing folder of customer rows.

The warehouse drops new customer rows as Parquet files into a landing folder. Each job
reads that folder as a stream, derives features and scores each row with the compiled
model (the same projection as the batch scorer), and keeps its progress in a
checkpoint folder, so a restart resumes exactly where the last committed micro-batch
ended: no row is skipped or counted twice.

- `incremental_scoring` appends scored rows to a Parquet sink (exactly-once file sink).
- `daily_monitor` keeps per-campaign-day figures in streaming state; late rows update
  their day whenever they arrive (no watermark drops them; the state holds one row per
  campaign day, bounded by the calendar).
- `latest_scores` merges each micro-batch into a table keyed by customer; merging a
  replayed micro-batch again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scorewell import config
from scorewell.functions.trees import TreeModel
from scorewell.operators import scoring
from scorewell.operators.validation import clean_label
from scorewell.plans import feature_store, inputs


def read_landing(spark: SparkSession, landing: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """The landing folder as a stream of raw customer rows (any depth, Parquet files)."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def scored_rows(raw: DataFrame, model: TreeModel) -> DataFrame:
    """Feature rows (extra columns kept) scored with `model`; rows without a customer id dropped."""
    feats = inputs.feature_rows_from(inputs.drop_null_keys(raw), keep_extra=True)
    return scoring.score_dataframe(feats, model)


def _run(query_builder, available_now: bool = True):
    writer = query_builder.trigger(availableNow=True) if available_now else query_builder
    query = writer.start()
    query.awaitTermination()
    return query


def incremental_scoring(
    spark: SparkSession,
    landing: str,
    schema: StructType,
    model: TreeModel,
    output: str,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> None:
    """Score every row that has landed since the last run and append it to `output`."""
    scored = scored_rows(read_landing(spark, landing, schema, files_per_batch), model).select(
        config.KEY, "loaded_at", *config.SCORE_COLUMNS
    )
    _run(scored.writeStream.format("parquet").option("path", output).option("checkpointLocation", checkpoint).outputMode("append"))


def daily_monitor(
    spark: SparkSession,
    landing: str,
    schema: StructType,
    model: TreeModel,
    output: str,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> None:
    """Keep per-campaign-day counts, response and probability figures up to date in `output`."""
    scored = scored_rows(read_landing(spark, landing, schema, files_per_batch), model)
    y = clean_label(F.col(config.LABEL))
    daily = scored.groupBy(config.DATE).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(y.isin(0.0, 1.0), F.lit(1))).alias("labelled_rows"),
        F.count(F.when(y == 1.0, F.lit(1))).alias("positives"),
        F.avg("probability").alias("mean_probability"),
        F.avg(F.col("prediction").cast("double")).alias("prediction_rate"),
        F.max("loaded_at").alias("last_loaded_at"),
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        # Complete mode hands over the whole table each time, so overwriting is idempotent.
        batch.write.mode("overwrite").parquet(output)

    _run(daily.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(publish))


def latest_scores(
    spark: SparkSession,
    landing: str,
    schema: StructType,
    model: TreeModel,
    store: str,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> None:
    """Score each micro-batch and merge it into a store keyed by customer (latest load wins)."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        feature_store.merge_rows(scored_rows(batch, model).select(config.KEY, "loaded_at", *config.SCORE_COLUMNS), store)

    landed = read_landing(spark, landing, schema, files_per_batch)
    _run(landed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge))


def latest_scores_view(spark: SparkSession, store: str) -> DataFrame:
    """The live table: one row per customer with versions_seen and its latest scores."""
    return feature_store.read_store(spark, store).select(config.KEY, "loaded_at", "versions_seen", *config.SCORE_COLUMNS)
