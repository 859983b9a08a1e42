"""Plan shape checks: what each operator costs in shuffles, Python and single-task steps."""

import re

from pyspark.sql import functions as F

from scorewell.operators import metrics, scoring
from scorewell.plans import inputs
from test_scoring import random_model


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _frame(spark):
    rows = [(i, (i % 97) / 97, int(i % 3 == 0), 100 + i % 900, float(i % 2)) for i in range(500)]
    return spark.createDataFrame(rows, "customer_id long, probability double, prediction long, score long, campaign_response double")


def test_feature_rows_push_filters_and_prune_columns(spark, sf_small):
    df = inputs.feature_rows(spark, sf_small).select("customer_id", "log_income")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(CUSTOMER_ID)]" in plan
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert "NOTES" not in schema and "CUSTOMER_SEGMENT" not in schema
    assert "Exchange" not in plan


def test_scoring_is_a_projection(spark):
    model = random_model(3, n_trees=20)
    df = spark.createDataFrame([(1, 0.1, 0.2, 0.3)], "customer_id long, a double, b double, c double")
    plan = _plan(scoring.score_dataframe(df, model))
    assert "Exchange" not in plan and "Python" not in plan and "BatchEvalPython" not in plan


def test_rank_windows_never_run_over_row_level_data_in_one_task(spark):
    plan = _plan(metrics.roc_auc(_frame(spark), keys=None))
    windows = re.findall(r"Window \[[^\]]*\], \[([^\]]*)\], \[([^\]]*)\]", plan)
    assert windows
    for partition, order in windows:
        if not partition.strip():
            # Only the bucket totals (at most BUCKETS rows) are ordered in a single task.
            assert order.strip().startswith("bucket")
        else:
            assert "bucket" in partition


def test_summary_metrics_need_one_shuffle_of_counts(spark):
    plan = _plan(metrics.classification_metrics(_frame(spark)))
    assert "Python" not in plan
    assert plan.count("Exchange hashpartitioning") <= 1


def test_the_run_report_reads_its_rows_once_and_orders_only_bucket_totals_in_one_task(spark, sf_small):
    scored = inputs.scored_rows(spark, sf_small)
    plan = _plan(metrics.metrics_report(scored))
    assert len(re.findall(r"FileScan parquet", plan)) == 1
    assert "probability-counts" not in plan and "BatchEvalPython" not in plan


def test_top_k_limits_each_group_before_the_shuffle(spark):
    from scorewell.operators import targeting

    df = _frame(spark).withColumn("customer_segment", (F.col("customer_id") % 7).cast("string"))
    plan = _plan(targeting.top_k_per_group(df, "customer_segment", 5))
    assert "WindowGroupLimit" in plan
