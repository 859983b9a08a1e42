"""Retrain the response model on answered campaigns and hand it over for scoring.

Campaigns before the split date train the new model, later ones test it against the
production model. The new model joins the registry as staging; which model is in production
does not change.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewell import config, session
from scorewell.functions.trees import TreeModel
from scorewell.operators import boosting, metrics, scoring
from scorewell.plans import inputs
from scorewell.sources import tables

SPLIT_DATE = "2026-07-01"
NODE_SCHEMA = "tree_id int, node_id int, feature string, threshold double, left_id int, right_id int, leaf_value double"


def register_model(spark: SparkSession, source_dir: str, model: TreeModel, nodes: DataFrame, target: str) -> None:
    """Write registry and node tables to `target`: those of `source_dir` with `model` added in stage staging."""
    registry, known = tables.model_registry(spark, source_dir), tables.model_nodes(spark, source_dir)
    fields = {
        "model_id": F.lit(model.model_id),
        "model_name": F.lit(model.name),
        "model_version": F.lit(model.version),
        "model_type": F.lit(model.model_type),
        "stage": F.lit(config.STAGE_STAGING),
        "n_trees": F.lit(model.n_trees),
        "base_score": F.lit(model.base_score),
        "feature_names": F.array(*[F.lit(f) for f in model.feature_names]),
        "created_at": F.current_timestamp(),
    }
    types = dict(registry.dtypes)
    entry = spark.range(1).select(*[value.cast(types[name]).alias(name) for name, value in fields.items() if name in types])
    registry.unionByName(entry, allowMissingColumns=True).write.mode("overwrite").parquet(
        tables.table_path(target, tables.MODEL_REGISTRY)
    )
    own = nodes.withColumn("model_id", F.lit(model.model_id))
    known.unionByName(own, allowMissingColumns=True).write.mode("overwrite").parquet(tables.table_path(target, tables.MODEL_NODES))


def compare_models(rows: DataFrame, models: list[TreeModel], label: str = config.LABEL) -> DataFrame:
    """Per model: model_id, evaluation_rows, roc_auc and log_loss over the labelled `rows`."""
    scored = scoring.score_models_long(rows, models, [label])
    return metrics.evaluation(scored, label, ["model_id"]).select("model_id", "evaluation_rows", "roc_auc", "log_loss")


def retrain_model(
    spark: SparkSession,
    source_dir: str,
    split_date: str = SPLIT_DATE,
    root: str | None = None,
    params: boosting.BoostingParams = boosting.BoostingParams(),
) -> DataFrame:
    """Train on campaigns before `split_date`, test on later ones, and return the new model's node table.

    Rows without a response or a campaign date take no part. Below `root` are written
    `model_registry.parquet` and `model_nodes.parquet`, ready for scoring, and
    `model_evaluation` with roc_auc and log_loss of both models on the test rows. A training set
    without both responses gives a model that cannot score; only production is then evaluated.
    """
    root = root or session.new_work_dir(spark, "retraining")
    production = inputs.load_model(spark, source_dir)
    answered = inputs.feature_rows(spark, source_dir).where(F.col(config.LABEL).isin(0.0, 1.0))
    split = F.lit(dt.date.fromisoformat(split_date))
    share, nodes = boosting.train_ensemble(
        answered.where(F.col(config.DATE) < split), production.feature_names, config.LABEL, params
    )
    last_id = tables.model_registry(spark, source_dir).agg(F.max("model_id")).first()[0]
    model = TreeModel(
        model_id=int(last_id) + 1,
        base_score=share,
        feature_names=production.feature_names,
        name=production.name,
        version=f"before {split_date}",
        model_type=production.model_type,
        n_trees=params.trees,
    )
    for node in nodes:
        model.trees.setdefault(node.tree_id, {})[node.node_id] = node
    rows = [(n.tree_id, n.node_id, n.feature, n.threshold, n.left_id, n.right_id, n.leaf_value) for n in nodes]
    table = spark.createDataFrame(rows, NODE_SCHEMA)
    register_model(spark, source_dir, model, table, root)
    able = [production, model] if 0.0 < share < 1.0 else [production]
    compare_models(answered.where(F.col(config.DATE) >= split), able).write.mode("overwrite").parquet(f"{root}/model_evaluation")
    written = tables.model_nodes(spark, root).where(F.col("model_id") == model.model_id)
    return written.select(*table.columns)
