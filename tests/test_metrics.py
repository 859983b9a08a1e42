import math
import random

import pytest
from pyspark.sql import functions as F

from scorewell import config
from scorewell.operators import approx, metrics, scoring


def scored_frame(spark, n=400, seed=1, with_nulls=True):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        p = round(rng.random(), 2)  # coarse values make plenty of ties
        y = None if (with_nulls and rng.random() < 0.1) else (1 if rng.random() < p else 0)
        rows.append((i, p, int(p >= 0.5), int(min(999, max(100, round(100 + 899 * p)))), None if y is None else float(y)))
    df = spark.createDataFrame(rows, "customer_id long, probability double, prediction long, score long, campaign_response double")
    return df, rows


def pairwise_auc(rows):
    pos = [r[1] for r in rows if r[4] == 1.0]
    neg = [r[1] for r in rows if r[4] == 0.0]
    total = 0.0
    for p in pos:
        for q in neg:
            total += 1.0 if p > q else 0.5 if p == q else 0.0
    return total / (len(pos) * len(neg))


def test_auc_matches_pairwise_counting(spark):
    df, rows = scored_frame(spark)
    got = metrics.roc_auc(df).collect()[0]
    assert got["roc_auc"] == pytest.approx(pairwise_auc(rows), abs=1e-12)
    flipped = df.withColumn("probability", F.lit(1.0) - F.col("probability"))
    assert metrics.roc_auc(flipped).collect()[0]["roc_auc"] == pytest.approx(1 - got["roc_auc"], abs=1e-12)


def test_report_matches_brute_force(spark):
    df, rows = scored_frame(spark)
    rep = metrics.metrics_report(df).collect()[0]
    scores = sorted(r[3] for r in rows)
    n = len(scores)
    median = (scores[n // 2 - 1] + scores[n // 2]) / 2 if n % 2 == 0 else scores[n // 2]
    labelled = [r for r in rows if r[4] is not None]
    tp = sum(1 for r in labelled if r[2] == 1 and r[4] == 1)
    fp = sum(1 for r in labelled if r[2] == 1 and r[4] == 0)
    fn = sum(1 for r in labelled if r[2] == 0 and r[4] == 1)
    tn = sum(1 for r in labelled if r[2] == 0 and r[4] == 0)
    eps = config.LOG_LOSS_EPS
    ll = -sum(
        math.log(min(max(r[1], eps), 1 - eps)) if r[4] == 1 else math.log(1 - min(max(r[1], eps), 1 - eps)) for r in labelled
    ) / len(labelled)
    assert rep["row_count"] == n
    assert rep["score_median"] == median
    assert rep["score_mean"] == pytest.approx(sum(scores) / n)
    assert rep["evaluation_rows"] == len(labelled)
    cm = rep["confusion_matrix"]
    assert (cm["true_positive"], cm["false_positive"], cm["false_negative"], cm["true_negative"]) == (tp, fp, fn, tn)
    assert rep["accuracy"] == pytest.approx((tp + tn) / len(labelled))
    assert rep["precision"] == pytest.approx(tp / (tp + fp))
    assert rep["recall"] == pytest.approx(tp / (tp + fn))
    assert rep["f1"] == pytest.approx(2 * tp / (2 * tp + fp + fn))
    assert rep["log_loss"] == pytest.approx(ll, rel=1e-12)
    assert rep["roc_auc"] == pytest.approx(pairwise_auc(rows), abs=1e-12)
    assert rep["evaluation_status"] == config.STATUS_COMPLETED


def test_report_statuses_and_empty_input(spark):
    df, _ = scored_frame(spark, n=20)
    no_target = metrics.metrics_report(df.drop("campaign_response")).collect()[0]
    assert no_target["evaluation_status"] == config.STATUS_NO_TARGET
    assert no_target["roc_auc"] is None and no_target["confusion_matrix"] is None
    unlabeled = metrics.metrics_report(df.withColumn("campaign_response", F.lit(None).cast("double"))).collect()[0]
    assert unlabeled["evaluation_status"] == config.STATUS_EMPTY_TARGET
    assert unlabeled["evaluation_rows"] is None
    empty = metrics.metrics_report(df.where(F.lit(False))).collect()[0]
    assert empty["row_count"] == 0
    assert empty["score_mean"] is None and empty["probability_mean"] is None


def test_one_class_gives_null_auc_and_log_loss(spark):
    df, _ = scored_frame(spark, n=50, with_nulls=False)
    one = metrics.metrics_report(df.withColumn("campaign_response", F.lit(1.0))).collect()[0]
    assert one["roc_auc"] is None and one["log_loss"] is None
    assert one["recall"] == pytest.approx(one["accuracy"])


def test_bad_label_fails_the_job(spark):
    df, _ = scored_frame(spark, n=20, with_nulls=False)
    bad = df.withColumn("campaign_response", F.when(F.col("customer_id") == 3, F.lit(2.0)).otherwise(F.col("campaign_response")))
    with pytest.raises(Exception, match="Label outside 0/1"):
        metrics.metrics_report(bad).collect()


def test_nan_label_is_unlabelled(spark):
    df, rows = scored_frame(spark, n=30, with_nulls=False)
    nan = df.withColumn("campaign_response", F.when(F.col("customer_id") < 5, F.lit(float("nan"))).otherwise(F.col("campaign_response")))
    assert metrics.metrics_report(nan).collect()[0]["evaluation_rows"] == 25


def test_ks_deciles_calibration_sweep(spark):
    df, rows = scored_frame(spark, n=300, seed=5)
    labelled = [r for r in rows if r[4] is not None]
    pos = [r[1] for r in labelled if r[4] == 1]
    neg = [r[1] for r in labelled if r[4] == 0]
    best, best_t = -1.0, None
    for t in sorted({r[1] for r in labelled}):
        gap = abs(sum(p <= t for p in pos) / len(pos) - sum(q <= t for q in neg) / len(neg))
        if gap > best + 1e-15:
            best, best_t = gap, t
    ks = metrics.ks_statistic(df).collect()[0]
    assert ks["ks"] == pytest.approx(best, abs=1e-12) and ks["ks_probability"] == best_t

    n = len(labelled)
    dec = {}
    for r in labelled:
        rank = 1 + sum(1 for o in labelled if o[1] > r[1])
        d = math.ceil(10 * rank / n)
        rows_, pos_ = dec.get(d, (0, 0))
        dec[d] = (rows_ + 1, pos_ + int(r[4] == 1))
    got = {r["decile"]: (r["rows"], r["positives"]) for r in metrics.decile_lift(df).collect()}
    assert got == dec
    lift = metrics.decile_lift(df).orderBy("decile").collect()
    assert lift[-1]["cumulative_gain"] == pytest.approx(1.0)

    cal = {r["bin"]: r["rows"] for r in metrics.calibration_table(df).collect()}
    expect = {}
    for r in labelled:
        b = min(int(math.floor(10 * r[1])), 9)
        expect[b] = expect.get(b, 0) + 1
    assert cal == expect

    sweep = {r["threshold"]: r for r in metrics.threshold_sweep(df).collect()}
    assert len(sweep) == 19
    for k in range(1, 20):
        t = k / 20
        tp = sum(1 for r in labelled if r[1] >= t and r[4] == 1)
        assert sweep[t]["true_positive"] == tp
        assert sweep[t]["predicted_positive_rate"] == pytest.approx(sum(1 for r in rows if r[1] >= t) / len(rows))


def test_grouped_auc_treats_null_group_as_a_group(spark):
    df, rows = scored_frame(spark, n=200, seed=9)
    grouped = df.withColumn("g", F.when(F.col("customer_id") % 2 == 0, F.lit("even")))
    got = {r["g"]: r["roc_auc"] for r in metrics.roc_auc(grouped, keys=["g"]).collect()}
    assert got["even"] == pytest.approx(pairwise_auc([r for r in rows if r[0] % 2 == 0]), abs=1e-12)
    assert got[None] == pytest.approx(pairwise_auc([r for r in rows if r[0] % 2 == 1]), abs=1e-12)


def test_binned_auc_and_quantiles_within_bounds(spark):
    df, rows = scored_frame(spark, n=500, seed=11)
    exact = metrics.roc_auc(df).collect()[0]["roc_auc"]
    est = approx.binned_auc(df).collect()[0]["roc_auc_estimate"]
    assert abs(est - exact) <= 0.005
    qs = {r["quantile"]: r["probability_value"] for r in approx.approx_quantiles(df).collect()}
    values = sorted(r[1] for r in rows)
    for q, v in qs.items():
        lo = values.index(v)
        hi = len(values) - 1 - values[::-1].index(v)
        assert lo - 0.001 * len(values) - 1 <= q * len(values) <= hi + 1 + 0.001 * len(values)


def test_multi_model_scoring_agreement(spark):
    from test_scoring import random_model

    m1, m2 = random_model(1, 4), random_model(2, 4)
    df = spark.createDataFrame([(i, i / 10 - 1, 0.3, -0.2, 1.0) for i in range(20)], "customer_id long, a double, b double, c double, campaign_response double")
    long = scoring.score_models_long(df, [m1, m2], ["customer_id"])
    assert long.count() == 40
    first = {r["customer_id"]: r["prediction"] for r in scoring.score_dataframe(df, m1).collect()}
    for r in long.where(F.col("model_id") == m2.model_id).collect():
        assert r["agrees_with_first"] == (r["prediction"] == first[r["customer_id"]])


def test_monitoring_reports_on_small_tables(spark, sf_small):
    from scorewell.plans import reports

    scored = reports.score_rows(spark, sf_small)
    n = scored.count()
    bands = reports.score_band_summary(spark, sf_small).collect()
    assert sum(r["rows"] for r in bands) == n
    assert all(r["band_low"] in range(100, 1000, 100) for r in bands)
    psi = {str(r["campaign_month_start"]): r["psi"] for r in reports.score_psi_by_month(spark, sf_small).collect()}
    assert psi["2025-07-01"] == pytest.approx(0.0, abs=1e-12)
    assert all(v >= -1e-12 for v in psi.values())
    feats = reports.feature_rows(spark, sf_small).where(F.col("campaign_date").isNotNull())
    exact = {
        r["m"]: r["c"]
        for r in feats.groupBy(F.trunc("campaign_date", "month").alias("m")).agg(F.countDistinct("customer_id").alias("c")).collect()
    }
    for r in reports.approx_distinct_customers(spark, sf_small).collect():
        assert abs(r["customers_estimate"] - exact[r["campaign_month_start"]]) <= 0.05 * exact[r["campaign_month_start"]]
    lift = reports.decile_lift(spark, sf_small).orderBy("decile").collect()
    assert lift[-1]["cumulative_gain"] == pytest.approx(1.0)


def test_multi_source_and_multi_model_laws(spark, sf_small):
    from scorewell.plans import reports

    cols = ["customer_id", "prediction_margin", "probability", "prediction", "score"]
    base = sorted(map(tuple, reports.score_rows(spark, sf_small).select(*cols).collect()))
    mixed = reports.score_mixed_sources(spark, sf_small)
    assert sorted(map(tuple, mixed.where(F.col("source") == "campaign_customers").select(*cols).collect())) == base
    every = reports.score_all_models(spark, sf_small)
    prod = every.groupBy("model_id").count().collect()
    assert all(r["count"] == len(base) for r in prod)
    ids = [r["model_id"] for r in prod]
    matches = [m for m in ids if sorted(map(tuple, every.where(F.col("model_id") == m).select(*cols).collect())) == base]
    assert len(matches) == 1
    cc = {r["model_id"]: r for r in reports.champion_challenger_metrics(spark, sf_small).collect()}
    assert cc[matches[0]]["agreement"] == 1.0
    assert all(0.0 <= r["agreement"] <= 1.0 for r in cc.values())
