"""Exact evaluation of scored rows: distribution statistics, classification counts,
ROC AUC, log loss, KS, lift, calibration and threshold sweeps.

Design for scale: every report starts from one aggregation of the scored rows by
(group keys, probability, score, prediction) with label counts. Partial aggregation
collapses repeated values map-side, so a hot key or a repeated customer never reaches
one task as raw rows. Rank-based metrics (AUC, KS, deciles) then need cumulative label
counts over sorted probabilities; instead of one global window, probabilities are cut
into buckets of log-odds: the few bucket totals get a running sum, and a window partitioned
by (group, bucket) finishes the running count. All counts are exact; nothing is binned or
sampled.

Labels are 0/1; null (and NaN) means unlabelled; any other value fails the job through
`raise_error` inside the aggregation, with no extra pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorewell import config, session
from scorewell.operators.validation import checked_label, with_valid_labels

# Buckets per unit of log-odds that split the running sums.
BUCKETS_PER_UNIT = 1 << 11

_EPS = config.LOG_LOSS_EPS


def _keys(keys: list[str] | None) -> list[str]:
    return list(keys or [])


def _safe_ratio(num: Column, den: Column) -> Column:
    return F.try_divide(num.cast("double"), den.cast("double"))


def _zero_if_null_ratio(num: Column, den: Column) -> Column:
    return F.coalesce(_safe_ratio(num, den), F.lit(0.0))


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on `keys` treating null keys as equal (a null group is a group of its own).

    Without keys both sides are single rows, joined on a constant key.
    """
    if not keys:
        l2 = left.withColumn("__join_one", F.lit(1))
        r2 = F.broadcast(right.withColumn("__join_one", F.lit(1)))
        return l2.join(r2, "__join_one", how).drop("__join_one")
    r = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"__r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*[f"__r_{k}" for k in keys])


def label_value_counts(
    scored: DataFrame,
    label: str | None = config.LABEL,
    keys: list[str] | None = None,
    probability: str = "probability",
    score: str | None = "score",
    prediction: str | None = "prediction",
    extra_sums: dict[str, Column] | None = None,
) -> DataFrame:
    """One row per (keys, probability, score, prediction): rows, positives and negatives.

    `extra_sums` adds per-row quantities summed alongside. The label is checked here:
    anything but 0, 1, null or NaN fails the job.
    """
    keys = _keys(keys)
    has_label = label is not None and label in scored.columns
    y = checked_label(F.col(label)) if has_label else F.lit(None).cast("int")
    cols = [F.col(k) for k in keys] + [
        F.col(probability).alias("p"),
        (F.col(score) if score else F.lit(None).cast("long")).alias("s"),
        (F.col(prediction) if prediction else F.lit(None).cast("long")).alias("pred"),
        y.alias("y"),
    ] + [c.alias(f"__x_{n}") for n, c in (extra_sums or {}).items()]
    return (
        scored.select(*cols)
        .groupBy(*keys, "p", "s", "pred")
        .agg(
            F.count(F.lit(1)).alias("cnt"),
            F.count_if(F.col("y") == 1).alias("pos"),
            F.count_if(F.col("y") == 0).alias("neg"),
            *[F.sum(f"__x_{n}").alias(n) for n in (extra_sums or {})],
        )
    )


def probability_bucket(p: Column) -> Column:
    """Ascending bucket of a probability by its log-odds, so that scores crowded near 0 or 1 still spread."""
    odds = F.log(F.greatest(p, F.lit(1e-15))) - F.log(F.greatest(F.lit(1.0) - p, F.lit(1e-15)))
    return F.floor(odds * F.lit(float(BUCKETS_PER_UNIT))).cast("long")


def cumulative_by_probability(counts: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Per (keys, p): cnt, pos, neg and the counts of rows with a strictly lower probability.

    Adds pos_below, neg_below, cnt_below and the group totals total_pos, total_neg, total_rows.
    """
    keys = _keys(keys)
    bucket = probability_bucket(F.col("p"))
    by_p = session.materialize(
        counts.withColumn("bucket", bucket)
        .repartition(*[F.col(c) for c in keys + ["bucket"]])
        .groupBy(*keys, "bucket", "p")
        .agg(F.sum("cnt").alias("cnt"), F.sum("pos").alias("pos"), F.sum("neg").alias("neg")),
        "probability-counts",
    )
    totals = by_p.groupBy(*keys, "bucket").agg(
        F.sum("cnt").alias("b_cnt"), F.sum("pos").alias("b_pos"), F.sum("neg").alias("b_neg")
    )
    before = Window.partitionBy(*keys).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*keys)
    offsets = totals.select(
        *keys,
        "bucket",
        F.coalesce(F.sum("b_cnt").over(before), F.lit(0)).alias("o_cnt"),
        F.coalesce(F.sum("b_pos").over(before), F.lit(0)).alias("o_pos"),
        F.coalesce(F.sum("b_neg").over(before), F.lit(0)).alias("o_neg"),
        F.sum("b_cnt").over(whole).alias("total_rows"),
        F.sum("b_pos").over(whole).alias("total_pos"),
        F.sum("b_neg").over(whole).alias("total_neg"),
    )
    joined = null_safe_join(by_p, offsets, keys + ["bucket"])
    inside = Window.partitionBy(*keys, "bucket").orderBy("p").rowsBetween(Window.unboundedPreceding, -1)
    return joined.select(
        *keys,
        "p",
        "cnt",
        "pos",
        "neg",
        (F.col("o_cnt") + F.coalesce(F.sum("cnt").over(inside), F.lit(0))).alias("cnt_below"),
        (F.col("o_pos") + F.coalesce(F.sum("pos").over(inside), F.lit(0))).alias("pos_below"),
        (F.col("o_neg") + F.coalesce(F.sum("neg").over(inside), F.lit(0))).alias("neg_below"),
        "total_rows",
        "total_pos",
        "total_neg",
    )


def _ranked_in_buckets(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Counts with their `bucket` and `pairs`: positives times the bucket's lower-ranked negatives, ties half."""
    bucket = [*keys, "bucket"]
    upto = Window.partitionBy(*bucket).orderBy("p").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    lower = F.sum("neg").over(upto) - F.lit(0.5) * F.sum("neg").over(Window.partitionBy(*bucket, "p"))
    cut = counts.withColumn("bucket", probability_bucket(F.col("p"))).repartition(*bucket)
    return cut.withColumn("pairs", F.col("pos").cast("double") * lower)


def _with_lower_buckets(totals: DataFrame, keys: list[str]) -> DataFrame:
    """Bucket totals whose `pairs` also count the negatives of all lower buckets."""
    before = Window.partitionBy(*keys).orderBy("bucket").rangeBetween(Window.unboundedPreceding, -1)
    lower = F.coalesce(F.sum("neg").over(before), F.lit(0)).cast("double")
    return totals.withColumn("pairs", F.col("pairs") + F.col("pos").cast("double") * lower)


def _auc(pairs: Column) -> Column:
    """Share of (positive, negative) pairs ranked rightly; null unless both classes occur."""
    positives, negatives = F.col("positives"), F.col("negatives")
    return F.when((positives > 0) & (negatives > 0), pairs / (positives.cast("double") * negatives.cast("double")))


def roc_auc_from_counts(counts: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Exact ROC AUC per group: pairs where the positive ranks higher, ties counting half.

    Output: keys, positives, negatives, roc_auc (null unless both classes occur).
    """
    keys = _keys(keys)
    # Pairs inside a bucket come from a running count there; pairs across buckets need only
    # the bucket totals, a few thousand rows.
    ranked = _ranked_in_buckets(counts.where((F.col("pos") + F.col("neg")) > 0), keys)
    totals = ranked.groupBy(*keys, "bucket").agg(*[F.sum(c).alias(c) for c in ("pos", "neg", "pairs")])
    return auc_from_buckets(totals, keys)


def auc_from_buckets(totals: DataFrame, keys: list[str], extra: list[str] | None = None) -> DataFrame:
    """Exact ROC AUC per group from `pos`, `neg` and `pairs` of each bucket of probabilities; `extra` columns are added up."""
    extra = extra or []
    agg = _with_lower_buckets(totals, keys).groupBy(*keys).agg(
        F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"), F.sum("pairs").alias("pairs"), *[F.sum(c).alias(c) for c in extra]
    )
    return agg.select(*keys, "positives", "negatives", _auc(F.col("pairs")).alias("roc_auc"), *extra)


def _clip(p: Column) -> Column:
    return F.least(F.greatest(p, F.lit(_EPS)), F.lit(1.0 - _EPS))


def _probability_terms(counts: DataFrame) -> DataFrame:
    """Counts with the probability figures that a summary adds up."""
    cnt, pos, neg, p = F.col("cnt"), F.col("pos"), F.col("neg"), F.col("p")
    likelihood = pos.cast("double") * F.log(_clip(p)) + neg.cast("double") * F.log(F.lit(1.0) - _clip(p))
    return counts.withColumns(
        {"p_min": p, "p_max": p, "p_sum": p * cnt.cast("double"), "likelihood": F.when(pos + neg > 0, likelihood)}
    )


def summary_from_counts(counts: DataFrame, keys: list[str] | None = None, extra: list[str] | None = None) -> DataFrame:
    """Per group: distribution statistics over all rows and classification counts over labelled rows."""
    return _summary(_probability_terms(counts), _keys(keys), extra or [])


def _summary(counts: DataFrame, keys: list[str], extra: list[str]) -> DataFrame:
    cnt, pos, neg = F.col("cnt"), F.col("pos"), F.col("neg")
    predicted = F.col("pred") == 1
    not_predicted = F.col("pred") == 0
    return counts.groupBy(*keys).agg(
        F.sum(cnt).alias("row_count"),
        F.min("s").cast("double").alias("score_min"),
        F.max("s").cast("double").alias("score_max"),
        F.sum(F.col("s") * cnt).alias("score_sum"),
        F.expr("percentile(s, 0.5, cnt)").alias("score_median"),
        F.min("p_min").alias("probability_min"),
        F.max("p_max").alias("probability_max"),
        F.sum("p_sum").alias("probability_sum"),
        F.sum(F.col("pred") * cnt).alias("predicted_positive"),
        F.sum(pos + neg).alias("evaluation_rows"),
        F.sum(F.when(not_predicted, neg).otherwise(0)).alias("true_negative"),
        F.sum(F.when(predicted, neg).otherwise(0)).alias("false_positive"),
        F.sum(F.when(not_predicted, pos).otherwise(0)).alias("false_negative"),
        F.sum(F.when(predicted, pos).otherwise(0)).alias("true_positive"),
        F.sum(pos).alias("positives"),
        F.sum(neg).alias("negatives"),
        F.sum("likelihood").alias("log_likelihood"),
        *[F.sum(c).alias(c) for c in extra],
    )


def classification_columns() -> dict[str, Column]:
    """Ratios from the four cells; accuracy is null without labelled rows, the others 0 on a zero divisor."""
    tp, fp, fn, tn = (F.col(c) for c in ("true_positive", "false_positive", "false_negative", "true_negative"))
    return {
        "accuracy": _safe_ratio(tp + tn, F.col("evaluation_rows")),
        "precision": _zero_if_null_ratio(tp, tp + fp),
        "recall": _zero_if_null_ratio(tp, tp + fn),
        "f1": _zero_if_null_ratio(F.lit(2) * tp, F.lit(2) * tp + fp + fn),
    }


def evaluation(
    scored: DataFrame,
    label: str | None = config.LABEL,
    keys: list[str] | None = None,
    with_auc: bool = True,
    extra_sums: dict[str, Column] | None = None,
) -> DataFrame:
    """Per group: every statistic of the metrics report as flat columns.

    Columns: keys, row_count, score_*, probability_*, prediction_rate, evaluation_rows,
    the four confusion cells, accuracy, precision, recall, f1, positives, negatives,
    roc_auc, log_loss, actual_response_rate.
    """
    keys = _keys(keys)
    extra = list(extra_sums or {})
    counts = _probability_terms(label_value_counts(scored, label, keys, extra_sums=extra_sums))
    if with_auc:
        # Reduced to a few rows per bucket, the counts hold all that the report and the AUC need.
        sums = ["cnt", "pos", "neg", "p_sum", "likelihood", "pairs", *extra]
        totals = _ranked_in_buckets(counts, keys).groupBy(*keys, "bucket", "s", "pred").agg(
            F.min("p_min").alias("p_min"), F.max("p_max").alias("p_max"), *[F.sum(c).alias(c) for c in sums]
        )
        summary = _summary(_with_lower_buckets(totals, keys), keys, [*extra, "pairs"])
    else:
        summary = _summary(counts.withColumn("pairs", F.lit(None).cast("double")), keys, [*extra, "pairs"])
    n = F.col("row_count")
    labelled = F.col("evaluation_rows")
    has_labels = labelled > 0
    both = (F.col("positives") > 0) & (F.col("negatives") > 0)
    out = summary.select(
        *keys,
        "row_count",
        "score_min",
        "score_max",
        _safe_ratio(F.col("score_sum"), n).alias("score_mean"),
        F.col("score_median").cast("double").alias("score_median"),
        "probability_min",
        "probability_max",
        F.try_divide(F.col("probability_sum"), n.cast("double")).alias("probability_mean"),
        _safe_ratio(F.col("predicted_positive"), n).alias("prediction_rate"),
        "evaluation_rows",
        "true_negative",
        "false_positive",
        "false_negative",
        "true_positive",
        "positives",
        "negatives",
        _auc(F.col("pairs")).alias("roc_auc"),
        F.when(both, -F.col("log_likelihood") / labelled.cast("double")).alias("log_loss"),
        F.when(has_labels, _safe_ratio(F.col("positives"), labelled)).alias("actual_response_rate"),
        *[F.col(c) for c in (extra_sums or {})],
    ).withColumns(classification_columns())
    return out


REPORT_FIELDS = [
    "row_count",
    "score_min",
    "score_max",
    "score_mean",
    "score_median",
    "probability_min",
    "probability_max",
    "probability_mean",
    "prediction_rate",
    "evaluation_rows",
    "accuracy",
    "precision",
    "recall",
    "f1",
    "roc_auc",
    "log_loss",
    "confusion_matrix",
    "actual_response_rate",
    "evaluation_status",
]

# Report fields that exist only when the evaluation completed.
EVALUATION_FIELDS = [
    "evaluation_rows",
    "accuracy",
    "precision",
    "recall",
    "f1",
    "roc_auc",
    "log_loss",
    "confusion_matrix",
    "actual_response_rate",
]


def metrics_report(
    scored: DataFrame, target_column: str | None = config.LABEL, keys: list[str] | None = None
) -> DataFrame:
    """The run report: score statistics over all rows, classification metrics over labelled rows.

    One row, or one per group of `keys`.
    Without the target column, or with no labelled row, the evaluation fields are null and
    `evaluation_status` says why. An empty input gives nulls, never NaN.
    """
    has_target = target_column is not None and target_column in scored.columns
    ev = evaluation(scored, target_column if has_target else None, keys, with_auc=has_target)
    completed = F.col("evaluation_rows") > 0
    if has_target:
        status = F.when(completed, F.lit(config.STATUS_COMPLETED)).otherwise(F.lit(config.STATUS_EMPTY_TARGET))
    else:
        status = F.lit(config.STATUS_NO_TARGET)
    cm = F.struct(
        F.col("true_negative").alias("true_negative"),
        F.col("false_positive").alias("false_positive"),
        F.col("false_negative").alias("false_negative"),
        F.col("true_positive").alias("true_positive"),
    )
    cols = {
        "row_count": F.coalesce(F.col("row_count"), F.lit(0)).cast("long"),
        "confusion_matrix": cm,
        "evaluation_status": status,
    }
    ev = ev.withColumns(cols)
    eval_ok = completed if has_target else F.lit(False)
    selected = []
    for name in REPORT_FIELDS:
        c = F.col(name)
        if name in EVALUATION_FIELDS:
            c = F.when(eval_ok, c)
        selected.append(c.alias(name))
    return ev.select(*_keys(keys), *selected)


def score_distribution(scored: DataFrame) -> DataFrame:
    """Score and probability statistics and the positive prediction rate over every row."""
    report = metrics_report(with_valid_labels(scored), None)
    return report.select(*REPORT_FIELDS[:9])


def classification_metrics(scored: DataFrame, label: str = config.LABEL) -> DataFrame:
    """Confusion cells, accuracy, precision, recall and F1 over labelled rows."""
    counts = label_value_counts(scored, label)
    cells = ["evaluation_rows", "true_negative", "false_positive", "false_negative", "true_positive"]
    s = summary_from_counts(counts).withColumns({c: F.coalesce(F.col(c), F.lit(0)).cast("long") for c in cells})
    s = s.withColumns(classification_columns())
    return s.select(*cells, "accuracy", "precision", "recall", "f1")


def roc_auc(scored: DataFrame, label: str = config.LABEL, keys: list[str] | None = None) -> DataFrame:
    """Exact ROC AUC of probability against label (positives, negatives, roc_auc)."""
    return roc_auc_from_counts(label_value_counts(scored, label, keys), keys)


def log_loss(scored: DataFrame, label: str = config.LABEL) -> DataFrame:
    """Mean negative log-likelihood with probabilities clipped to [eps, 1 - eps]; null for one class."""
    s = summary_from_counts(label_value_counts(scored, label))
    both = (F.col("positives") > 0) & (F.col("negatives") > 0)
    return s.select(
        F.coalesce(F.col("evaluation_rows"), F.lit(0)).cast("long").alias("evaluation_rows"),
        F.when(both, -F.col("log_likelihood") / F.col("evaluation_rows").cast("double")).alias("log_loss"),
    )


def ks_statistic(scored: DataFrame, label: str = config.LABEL) -> DataFrame:
    """Largest gap between the cumulative probability distributions of the two classes."""
    counts = label_value_counts(scored, label)
    cum = cumulative_by_probability(counts.where((F.col("pos") + F.col("neg")) > 0))
    f1 = F.try_divide((F.col("pos_below") + F.col("pos")).cast("double"), F.col("total_pos").cast("double"))
    f0 = F.try_divide((F.col("neg_below") + F.col("neg")).cast("double"), F.col("total_neg").cast("double"))
    gap = F.abs(f1 - f0)
    best = cum.groupBy().agg(
        F.sum("pos").alias("positives"),
        F.sum("neg").alias("negatives"),
        F.min(F.struct((-gap).alias("neg_gap"), F.col("p").alias("p"))).alias("best"),
    )
    both = (F.col("positives") > 0) & (F.col("negatives") > 0)
    return best.select(
        F.coalesce(F.col("positives"), F.lit(0)).alias("positives"),
        F.coalesce(F.col("negatives"), F.lit(0)).alias("negatives"),
        F.when(both, -F.col("best.neg_gap")).alias("ks"),
        F.when(both, F.col("best.p")).alias("ks_probability"),
    )


def decile_lift(scored: DataFrame, label: str = config.LABEL) -> DataFrame:
    """Lift and cumulative gain by probability decile over labelled rows (ties share a decile)."""
    counts = label_value_counts(scored, label)
    cum = cumulative_by_probability(counts.where((F.col("pos") + F.col("neg")) > 0).withColumn("cnt", F.col("pos") + F.col("neg")))
    higher = F.col("total_rows") - F.col("cnt_below") - F.col("cnt")
    decile = F.ceil(F.lit(10) * (F.lit(1) + higher) / F.col("total_rows")).cast("int")
    by_decile = (
        cum.withColumn("decile", decile)
        .groupBy("decile")
        .agg(F.sum("cnt").alias("rows"), F.sum("pos").alias("positives"), F.first("total_pos").alias("total_pos"), F.first("total_rows").alias("total_rows"))
    )
    upto = Window.orderBy("decile").rowsBetween(Window.unboundedPreceding, 0)
    rate = F.col("positives").cast("double") / F.col("rows").cast("double")
    overall = F.try_divide(F.col("total_pos").cast("double"), F.col("total_rows").cast("double"))
    cum_pos = F.sum("positives").over(upto)
    return by_decile.select(
        "decile",
        "rows",
        "positives",
        rate.alias("response_rate"),
        F.try_divide(rate, overall).alias("lift"),
        cum_pos.alias("cumulative_positives"),
        F.try_divide(cum_pos.cast("double"), F.col("total_pos").cast("double")).alias("cumulative_gain"),
    )


def calibration_table(scored: DataFrame, label: str = config.LABEL, bins: int = 10) -> DataFrame:
    """Mean predicted probability against observed response rate in equal-width probability bins."""
    y = checked_label(F.col(label))
    b = F.least(F.floor(F.col("probability") * F.lit(float(bins))).cast("int"), F.lit(bins - 1))
    labelled = scored.select(F.col("probability"), y.alias("y")).where(F.col("y").isNotNull())
    out = labelled.groupBy(b.alias("bin")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("probability").alias("mean_probability"),
        F.avg(F.col("y").cast("double")).alias("observed_rate"),
    )
    return out.withColumn("gap", F.col("observed_rate") - F.col("mean_probability"))


def threshold_sweep(scored: DataFrame, label: str = config.LABEL, steps: int = 20) -> DataFrame:
    """Classification counts and ratios at thresholds k/steps for k = 1..steps-1, in one pass."""
    y = checked_label(F.col(label))
    base = scored.select(F.col("probability").alias("p"), y.alias("y"))
    thresholds = [k / steps for k in range(1, steps)]
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, t in enumerate(thresholds):
        at = F.col("p") >= F.lit(t)
        aggs += [
            F.count_if(at & (F.col("y") == 1)).alias(f"tp{i}"),
            F.count_if(at & (F.col("y") == 0)).alias(f"fp{i}"),
            F.count_if(~at & (F.col("y") == 1)).alias(f"fn{i}"),
            F.count_if(~at & (F.col("y") == 0)).alias(f"tn{i}"),
            F.count_if(at).alias(f"pp{i}"),
        ]
    wide = base.agg(*aggs)
    rows = [
        F.struct(
            F.lit(t).alias("threshold"),
            F.col(f"tp{i}").alias("true_positive"),
            F.col(f"fp{i}").alias("false_positive"),
            F.col(f"fn{i}").alias("false_negative"),
            F.col(f"tn{i}").alias("true_negative"),
            F.col(f"pp{i}").alias("pp"),
        )
        for i, t in enumerate(thresholds)
    ]
    long = wide.select(F.col("rows"), F.inline(F.array(*rows)))
    tp, fp, fn = F.col("true_positive"), F.col("false_positive"), F.col("false_negative")
    return long.select(
        "threshold",
        "true_positive",
        "false_positive",
        "false_negative",
        "true_negative",
        _zero_if_null_ratio(tp, tp + fp).alias("precision"),
        _zero_if_null_ratio(tp, tp + fn).alias("recall"),
        _zero_if_null_ratio(F.lit(2) * tp, F.lit(2) * tp + fp + fn).alias("f1"),
        _safe_ratio(F.col("pp"), F.col("rows")).alias("predicted_positive_rate"),
    )


def score_band_summary(scored: DataFrame, label: str = config.LABEL) -> DataFrame:
    """Rows, labels and response rate per hundred-point score band (999 falls in 900)."""
    y = checked_label(F.col(label))
    band = (F.floor(F.col("score") / F.lit(100)) * F.lit(100)).cast("long")
    out = scored.select(band.alias("band_low"), y.alias("y"), F.col("probability")).groupBy("band_low").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("y").alias("labelled_rows"),
        F.count_if(F.col("y") == 1).alias("positives"),
        F.avg("probability").alias("mean_probability"),
    )
    return out.select(
        "band_low",
        "rows",
        "labelled_rows",
        "positives",
        F.when(F.col("labelled_rows") > 0, _safe_ratio(F.col("positives"), F.col("labelled_rows"))).alias("response_rate"),
        "mean_probability",
    )
