"""Decide whether a staging model takes over from the production model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewell import config, session
from scorewell.operators import ranking_test, scoring
from scorewell.plans import inputs
from scorewell.sources import tables

MIN_Z = 1.96
MICROS_PER_DAY = 86_400_000_000


def paired_probabilities(spark: SparkSession, source_dir: str, production: int, staging: list[int]) -> DataFrame:
    """Answered rows of campaigns later than both models, scored by a staging model and by production.

    Returns model_id, label, probability and baseline. All models score in one pass over the rows.
    """
    registry = tables.model_registry(spark, source_dir)
    day = F.floor(F.unix_micros("created_at") / MICROS_PER_DAY).cast("int")
    created = {r["model_id"]: r["day"] for r in registry.select("model_id", day.alias("day")).collect()}
    rows = inputs.feature_rows(spark, source_dir).where(F.col(config.LABEL).isin(0.0, 1.0))
    for model_id in [production, *staging]:
        model = inputs.load_model(spark, source_dir, model_id)
        scoring.require_model_features(rows, model)
        rows, temps = scoring.margin_column(rows, model, f"margin_{model_id}")
        rows = rows.drop(*temps)

    def probability(model_id: int):
        return scoring.probability_from_margin(F.col(f"margin_{model_id}"))

    entries = [
        F.struct(
            F.lit(m).cast("long").alias("model_id"),
            probability(m).alias("probability"),
            probability(production).alias("baseline"),
            (F.unix_date(config.DATE) > max(created[m], created[production])).alias("later"),
        )
        for m in staging
    ]
    scored = rows.select(F.col(config.LABEL).cast("int").alias("label"), F.inline(F.array(*entries)))
    return scored.where("later").drop("later")


def promote_model(spark: SparkSession, source_dir: str, min_z: float = MIN_Z, root: str | None = None) -> DataFrame:
    """Test every staging model against production, and write the registry anew below `root`.

    The staging model with the greatest z above `min_z` (the higher id among equals) becomes production
    and the former one is archived; without such a model all stages stay. Returns one row per staging model.
    """
    root = root or session.new_work_dir(spark, "promotion")
    registry = tables.model_registry(spark, source_dir)
    production = scoring.production_model_id(registry)
    staging = scoring.models_in_stages(registry, [config.STAGE_STAGING])
    found = {}
    if staging:
        # One row per staging model.
        tested = ranking_test.ranking_difference(paired_probabilities(spark, source_dir, production, staging))
        found = {r["model_id"]: r for r in tested.collect()}
    able = [(r["z"], m) for m, r in found.items() if r["z"] is not None and r["z"] > min_z]
    winner = max(able)[1] if able else None

    figures = ["roc_auc", "baseline_roc_auc", "standard_error", "z"]
    rows = []
    for m in staging:
        known = found[m].asDict() if m in found else {"positives": 0, "negatives": 0}
        rows.append((m, production, known["positives"], known["negatives"], *[known.get(f) for f in figures], m == winner))
    stage = F.col("stage")
    if winner is not None:
        stage = (
            F.when(F.col("model_id") == winner, config.STAGE_PRODUCTION)
            .when(F.col("model_id") == production, config.STAGE_ARCHIVED)
            .otherwise(stage)
        )
    registry.withColumn("stage", stage).write.mode("overwrite").parquet(tables.table_path(root, tables.MODEL_REGISTRY))
    return spark.createDataFrame(
        rows,
        "model_id long, production_model_id long, positives long, negatives long, roc_auc double, "
        "production_roc_auc double, standard_error double, z double, promoted boolean",
    )
