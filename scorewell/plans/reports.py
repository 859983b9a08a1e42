"""Ready-made reports over a folder of source tables.

Every function takes `(spark, source_dir, ...)`, reads the tables it needs from that
folder, and returns a lazy DataFrame; nothing runs until the caller acts on it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewell import config, session
from scorewell.functions import cleaning, features
from scorewell.operators import (
    approx,
    calibration,
    dedup,
    metrics,
    model_tables,
    outages,
    profiling,
    reconciliation,
    scoring,
    targeting,
)
from scorewell.plans import inputs, jobs
from scorewell.sources import tables

# ---------------------------------------------------------------- feature rows


def feature_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 44-column feature row of every extracted customer row, copies kept."""
    return inputs.feature_rows(spark, source_dir)


def _feature_subset(spark: SparkSession, source_dir: str, cols: list[str]) -> DataFrame:
    return inputs.feature_rows(spark, source_dir).select(config.KEY, *cols)


def categorical_cleanup(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three categorical columns with outer spaces removed and lower-cased."""
    return _feature_subset(spark, source_dir, config.CATEGORICAL_COLUMNS)


def calendar_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Campaign date and its month, quarter, weekday, weekend flag and cyclic month."""
    return _feature_subset(spark, source_dir, [config.DATE] + config.DERIVED_FEATURES[:6])


def amount_caps_and_logs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Capped income, spend and balance and the four log(1 + x) features."""
    return _feature_subset(
        spark, source_dir, list(config.AMOUNT_CAPS) + ["log_income", "log_monthly_spend", "log_avg_balance", "log_web_visits"]
    )


def ratio_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spend and balance to income, product penetration, delinquency and contact rates."""
    return _feature_subset(
        spark,
        source_dir,
        ["spend_to_income", "balance_to_income", "product_penetration", "delinquency_rate", "contact_pressure"],
    )


def engagement_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digital engagement score and channel engagement count."""
    return _feature_subset(spark, source_dir, ["digital_engagement", "channel_engagement"])


def risk_and_value_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """High-value, digital and credit-risk 0/1 flags."""
    return _feature_subset(spark, source_dir, ["high_value_customer", "digital_customer", "credit_risk_flag"])


def interaction_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Income x credit score, digital ratio x spend, tenure x products."""
    return _feature_subset(spark, source_dir, ["income_x_credit_score", "digital_x_spend", "tenure_x_products"])


# ---------------------------------------------------------------- scoring


def score_rows(spark: SparkSession, source_dir: str, model_id: int | None = None) -> DataFrame:
    """Every feature row scored with a registry model (production by default)."""
    return inputs.scored_rows(spark, source_dir, model_id).select(config.KEY, *config.SCORE_COLUMNS)


def _stage_models(spark: SparkSession, source_dir: str) -> list:
    registry = tables.model_registry(spark, source_dir)
    nodes = tables.model_nodes(spark, source_dir)
    prod = scoring.production_model_id(registry)
    others = [m for m in scoring.models_in_stages(registry, [config.STAGE_PRODUCTION, config.STAGE_STAGING]) if m != prod]
    return [scoring.load_model(registry, nodes, m) for m in [prod] + others]


def score_all_models(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every feature row scored with each production and staging model."""
    models = _stage_models(spark, source_dir)
    long = scoring.score_models_long(inputs.feature_rows(spark, source_dir), models, [config.KEY])
    return long.select("model_id", config.KEY, *config.SCORE_COLUMNS)


def champion_challenger_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Production against staging models on the same rows: ranking, calibration, classification, agreement."""
    models = _stage_models(spark, source_dir)
    long = scoring.score_models_long(inputs.feature_rows(spark, source_dir), models, [config.LABEL])
    agreeing = {"agreeing": F.col("agrees_with_first").cast("long")}
    ev = metrics.evaluation(long, config.LABEL, ["model_id"], extra_sums=agreeing)
    out = ev.withColumn("agreement", F.try_divide(F.col("agreeing").cast("double"), F.col("row_count").cast("double")))
    has_labels = F.col("evaluation_rows") > 0
    return out.select(
        "model_id",
        "evaluation_rows",
        "roc_auc",
        "log_loss",
        *[F.when(has_labels, F.col(c)).alias(c) for c in ("accuracy", "precision", "recall", "f1")],
        F.col("probability_mean").alias("mean_probability"),
        "agreement",
    )


def score_mixed_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both customer sources aligned by normalised name, then scored with the production model."""
    aligned = union_extract_sources(spark, source_dir).where(F.col(config.KEY).isNotNull())
    model = inputs.load_model(spark, source_dir)
    feats = features.build_features(aligned)
    return scoring.score_dataframe(feats, model).select("source", config.KEY, *config.SCORE_COLUMNS)


# ---------------------------------------------------------------- evaluation


def _scored_with_label(spark: SparkSession, source_dir: str) -> DataFrame:
    return inputs.scored_rows(spark, source_dir)


def metrics_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The one-row run report over every scored row with its own label."""
    return metrics.metrics_report(_scored_with_label(spark, source_dir))


def score_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score and probability statistics and the positive prediction rate."""
    return metrics.score_distribution(_scored_with_label(spark, source_dir))


def classification_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Confusion cells, accuracy, precision, recall and F1 over labelled rows."""
    return metrics.classification_metrics(_scored_with_label(spark, source_dir))


def roc_auc_exact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact ROC AUC of probability against label (one row, also without labelled rows)."""
    out = metrics.roc_auc(_scored_with_label(spark, source_dir))
    return out.select(
        F.coalesce(F.col("positives"), F.lit(0)).cast("long").alias("positives"),
        F.coalesce(F.col("negatives"), F.lit(0)).cast("long").alias("negatives"),
        "roc_auc",
    )


def log_loss(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean negative log-likelihood over labelled rows."""
    return metrics.log_loss(_scored_with_label(spark, source_dir))


def ks_statistic(spark: SparkSession, source_dir: str) -> DataFrame:
    """Kolmogorov-Smirnov separation between responders and non-responders."""
    return metrics.ks_statistic(_scored_with_label(spark, source_dir))


def decile_lift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lift and cumulative gain by probability decile."""
    return metrics.decile_lift(_scored_with_label(spark, source_dir))


def calibration_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted against observed response in ten probability bins."""
    return metrics.calibration_table(_scored_with_label(spark, source_dir))


def threshold_sweep(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classification metrics at thresholds 0.05 to 0.95."""
    return metrics.threshold_sweep(_scored_with_label(spark, source_dir))


def score_band_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, labels and response rate per hundred-point score band."""
    return metrics.score_band_summary(_scored_with_label(spark, source_dir))


def calibrate_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every feature row's production probability, and the same calibrated to observed responses."""
    scored = _scored_with_label(spark, source_dir).select(config.KEY, "probability", config.LABEL)
    # Fit and output both read the scores, so the trees run once.
    scored = session.materialize(scored, "scores")
    curve = calibration.calibration_curve(calibration.isotonic_blocks(scored))
    return calibration.calibrate(scored.drop(config.LABEL), curve)


def input_outage_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """How production scores, predictions and ranking would change if one input column arrived empty."""
    rows = cleaning.typed_inputs(cleaning.normalize_column_names(inputs.extracted_customers(spark, source_dir)))
    return outages.outage_impact(rows, inputs.load_model(spark, source_dir))


def metrics_by_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Model evaluation per cleaned customer segment."""
    ev = metrics.evaluation(_scored_with_label(spark, source_dir), config.LABEL, ["customer_segment"])
    has_labels = F.col("evaluation_rows") > 0
    return ev.select(
        "customer_segment",
        F.col("row_count").alias("rows"),
        "evaluation_rows",
        F.col("probability_mean").alias("mean_probability"),
        "prediction_rate",
        "actual_response_rate",
        F.when(has_labels, F.col("precision")).alias("precision"),
        F.when(has_labels, F.col("recall")).alias("recall"),
        "roc_auc",
    )


def metrics_by_campaign_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Model performance per campaign month (null dates form one group)."""
    scored = _scored_with_label(spark, source_dir).withColumn(
        "campaign_month_start", profiling.month_start(F.col(config.DATE))
    )
    ev = metrics.evaluation(scored, config.LABEL, ["campaign_month_start"])
    return ev.select(
        "campaign_month_start",
        F.col("row_count").alias("rows"),
        "evaluation_rows",
        F.col("probability_mean").alias("mean_probability"),
        "prediction_rate",
        "actual_response_rate",
        "roc_auc",
        "log_loss",
    )


def score_psi_by_month(spark: SparkSession, source_dir: str, baseline_month: str = "2025-07") -> DataFrame:
    """Population stability index of each month's score bands against a baseline month."""
    scored = _scored_with_label(spark, source_dir)
    return metrics_psi(scored, baseline_month)


def metrics_psi(scored: DataFrame, baseline_month: str = "2025-07", floor_share: float = 0.0001) -> DataFrame:
    """PSI per campaign month over the nine hundred-point score bands, in one aggregation.

    Band counts per month come from one grouped pass; the baseline month's shares reach
    every month through a window over the (small, one row per month) result.
    """
    from pyspark.sql import Window

    from scorewell.operators.validation import with_valid_labels

    bands = list(range(100, 1000, 100))
    band = F.least((F.floor(F.col("score") / F.lit(100)) * F.lit(100)).cast("long"), F.lit(900))
    base = with_valid_labels(scored).where(F.col(config.DATE).isNotNull()).select(
        profiling.month_start(F.col(config.DATE)).alias("campaign_month_start"), band.alias("band")
    )
    wide = base.groupBy("campaign_month_start").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col("band") == F.lit(b)).alias(f"__b{b}") for b in bands],
    )
    everything = Window.partitionBy()
    is_base = F.col("campaign_month_start") == F.lit(dt.date.fromisoformat(baseline_month + "-01"))

    def share(c):
        raw = F.col(c).cast("double") / F.col("rows").cast("double")
        return F.when(raw == 0.0, F.lit(floor_share)).otherwise(raw)

    terms = []
    for b in bands:
        a = share(f"__b{b}")
        e = F.max(F.when(is_base, share(f"__b{b}"))).over(everything)
        terms.append((a - e) * F.log(a / e))
    psi = terms[0]
    for t in terms[1:]:
        psi = psi + t
    return wide.select("campaign_month_start", F.col("rows").cast("long"), psi.alias("psi"))


def approx_score_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Probability quantiles within a 0.1% rank error."""
    return approx.approx_quantiles(inputs.scored_rows(spark, source_dir).select("probability"))


def approx_distinct_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct customers per campaign month within a few percent."""
    return approx.approx_distinct_by_month(inputs.feature_rows(spark, source_dir))


def approx_binned_auc(spark: SparkSession, source_dir: str) -> DataFrame:
    """ROC AUC from per-class probability histograms."""
    return approx.binned_auc(_scored_with_label(spark, source_dir))


def top_k_targets(spark: SparkSession, source_dir: str, k: int = 100) -> DataFrame:
    """The k highest-probability customers per cleaned segment."""
    scored = inputs.scored_rows(spark, source_dir).select(config.KEY, "customer_segment", "probability")
    return targeting.top_k_per_group(scored, "customer_segment", k)


# ---------------------------------------------------------------- model reports


def _production(spark: SparkSession, source_dir: str):
    return inputs.load_model(spark, source_dir)


def leaf_occupancy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows ending at each leaf of each production tree."""
    return model_tables.leaf_occupancy(inputs.feature_rows(spark, source_dir), _production(spark, source_dir))


def node_missing_routing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per production split: visits, left, right and missing-value routing."""
    return model_tables.node_missing_routing(inputs.feature_rows(spark, source_dir), _production(spark, source_dir))


def tree_contribution_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per production tree: mean, range and count of leaf values reached."""
    return model_tables.tree_contribution_summary(inputs.feature_rows(spark, source_dir), _production(spark, source_dir))


def model_split_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per model and feature: splits, trees and threshold range."""
    return model_tables.model_split_counts(tables.model_registry(spark, source_dir), tables.model_nodes(spark, source_dir))


def validate_model_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shape checks of every model's node table against the registry."""
    return model_tables.validate_model_table(tables.model_registry(spark, source_dir), tables.model_nodes(spark, source_dir))


# ---------------------------------------------------------------- data quality


def duplicate_key_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer ids found in more than one row."""
    return profiling.duplicate_key_report(tables.campaign_customers(spark, source_dir))


def _sources(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return {
        tables.CAMPAIGN_CUSTOMERS: tables.campaign_customers(spark, source_dir),
        tables.LEGACY_EXPORT: tables.legacy_export(spark, source_dir),
    }


def source_row_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total, distinct, copied, null-key rows and distinct keys per source."""
    return profiling.source_row_profile(_sources(spark, source_dir))


def required_column_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Presence of each required input column per source."""
    return profiling.required_column_check(_sources(spark, source_dir))


def raw_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw rows failing each data-quality check."""
    return profiling.raw_quality_report(tables.campaign_customers(spark, source_dir))


def categorical_value_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per raw categorical spelling with its cleaned value."""
    return profiling.categorical_value_counts(inputs.extracted_customers(spark, source_dir))


def feature_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nulls, NaN, range, mean and distinct values of the 38 model features."""
    return profiling.feature_profile(inputs.feature_rows(spark, source_dir))


def feature_drift_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month and feature: missing share and mean."""
    return profiling.feature_drift_by_month(inputs.feature_rows(spark, source_dir))


def late_arrival_report(spark: SparkSession, source_dir: str, late_after_days: int = 7) -> DataFrame:
    """How late rows arrive after their campaign date, per campaign month."""
    return profiling.late_arrival_report(inputs.extracted_customers(spark, source_dir), late_after_days)


def segment_response_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Observed response per cleaned segment and channel."""
    return profiling.segment_response_rates(inputs.feature_rows(spark, source_dir))


def stage_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows at each stage of a run, each counted on that stage's own rows: source, extracted, deduplicated and scored."""
    raw = tables.campaign_customers(spark, source_dir)
    snapshot = jobs.build_feature_snapshot(inputs.drop_null_keys(raw))
    scored = scoring.score_dataframe(snapshot, inputs.load_model(spark, source_dir))
    before = raw.agg(F.count(F.lit(1)).alias("source"), F.count(f"`{cleaning.find_column(raw, config.KEY)}`").alias("extracted"))
    after = scored.agg(F.count(F.lit(1)).alias("deduplicated"), F.count("score").alias("scored"))
    stages = [("source", "extracted"), ("deduplicated", "scored")]
    parts = [
        counts.select(F.inline(F.array(*[F.struct(F.lit(n).alias("stage"), F.col(n).alias("row_count")) for n in names])))
        for counts, names in zip((before, after), stages, strict=True)
    ]
    return parts[0].unionByName(parts[1]).select("stage", F.col("row_count").cast("long"))


# ---------------------------------------------------------------- mixed sources


def align_customer_source(df: DataFrame, source: str) -> DataFrame:
    """A customer table's 21 required columns under normalised names and common types."""
    norm = cleaning.normalize_column_names(df)
    types = {f.name: f.dataType for f in norm.schema.fields}
    cols = [F.lit(source).alias("source")]
    for name in config.REQUIRED_COLUMNS:
        if name not in types:
            target = "long" if name == config.KEY else ("date" if name == config.DATE else "double")
            if name in config.CATEGORICAL_COLUMNS:
                target = "string"
            cols.append(F.lit(None).cast(target).alias(name))
            continue
        c, t = F.col(name), types[name]
        if name == config.KEY:
            cols.append(cleaning.as_long(c, t).cast("long").alias(name))
        elif name == config.DATE:
            cols.append(cleaning.parse_campaign_date(c, t).alias(name))
        elif name in config.CATEGORICAL_COLUMNS:
            cols.append(c.cast("string").alias(name))
        else:
            cols.append(cleaning.as_double(c, t).alias(name))
    return norm.select(*cols)


def union_extract_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both customer exports as one input: columns matched by normalised name, common types."""
    parts = [align_customer_source(df, name) for name, df in _sources(spark, source_dir).items()]
    return parts[0].unionByName(parts[1])


def source_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per required column, where the latest rows of customers in both exports agree, differ or lack a value.

    Customers with several different latest rows in either export are left out.
    """
    latest = []
    for (name, df), loaded in zip(_sources(spark, source_dir).items(), ("loaded_at", "exported_at"), strict=True):
        rows = cleaning.normalize_column_names(inputs.drop_null_keys(df))
        latest.append(cleaning.clean_categoricals(align_customer_source(dedup.latest_unique_rows(rows, [config.KEY], loaded), name)))
    found = reconciliation.compare_columns(*latest, config.KEY, config.REQUIRED_COLUMNS[1:])
    return found.withColumnsRenamed({"keys": "customers", "only_left": "only_warehouse", "only_right": "only_legacy"})


# ---------------------------------------------------------------- report outputs


def metrics_json_report(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """The run report written as one JSON object (keys by evaluation status), read back."""
    from scorewell.operators import reporting
    from scorewell.sources import files

    root = root or session.new_work_dir(spark, "report")
    report = metrics.metrics_report(_scored_with_label(spark, source_dir))
    path = files.dated_path(root, "metrics", "latest")
    files.write_json_object(reporting.report_json(report), path)
    return files.read_json_object(spark, path)


def score_explanations(spark: SparkSession, source_dir: str, top: int = 3) -> DataFrame:
    """Per scored row: path-based feature contributions to the margin and the top reason codes."""
    from scorewell.operators import explanations

    feats = inputs.feature_rows(spark, source_dir)
    return explanations.explain(feats, _production(spark, source_dir), top)


def reason_code_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often each feature is a scored row's first reason code, per cleaned segment.

    Rows without a positive contribution have no first reason and count under a null
    feature; shares are of the segment's rows.
    """
    from pyspark.sql import Window

    from scorewell.operators import explanations

    feats = inputs.feature_rows(spark, source_dir)
    explained = explanations.explain(feats.withColumn("__segment", F.col("customer_segment")), _production(spark, source_dir), 1, keep=["__segment"])
    counts = explained.groupBy(F.col("__segment").alias("customer_segment"), F.col("reason_1").alias("feature")).agg(
        F.count(F.lit(1)).alias("rows"), F.avg("contribution_1").alias("mean_contribution")
    )
    per_segment = Window.partitionBy("customer_segment")
    return counts.select(
        "customer_segment",
        "feature",
        "rows",
        (F.col("rows").cast("double") / F.sum("rows").over(per_segment).cast("double")).alias("share"),
        "mean_contribution",
    )
