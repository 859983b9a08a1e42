"""Replayed runs and reports against results worked out by hand for a made-up warehouse of four customers."""

import datetime as dt
import math
import os

import pytest
from helpers import RAW_SCHEMA, raw_row

from scorewell import config
from scorewell.plans import reports

RUN_1, RUN_2, RUN_3 = dt.date(2026, 2, 1), dt.date(2026, 3, 1), dt.date(2026, 4, 1)
LOW, HIGH = 1 / (1 + math.exp(1)), 1 / (1 + math.exp(-1))


def loaded(month, day):
    return dt.datetime(2026, month, day, 12)


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    """Model 1 scores customers from 50 years on higher, model 2 lower."""
    folder = str(tmp_path_factory.mktemp("warehouse"))
    customers = [
        raw_row(1, "2026-01-05", None, AGE=30, LOADED_AT=loaded(1, 10)),
        raw_row(1, "2026-01-05", 1, AGE=60, LOADED_AT=loaded(3, 15)),  # its response came late
        raw_row(2, "2026-01-05", 0, AGE=40, LOADED_AT=loaded(1, 2)),
        raw_row(2, "2026-01-05", 0, AGE=60, LOADED_AT=loaded(1, 20)),
        raw_row(3, "2026-01-05", 1, AGE=30, LOADED_AT=loaded(1, 25)),  # two different rows at once
        raw_row(3, "2026-01-05", 1, AGE=60, LOADED_AT=loaded(1, 25)),
        raw_row(4, "2026-02-05", 1, AGE=60, LOADED_AT=loaded(2, 10)),
        raw_row(4, "2026-02-05", 1, AGE=60, LOADED_AT=loaded(2, 10)),  # an exact copy
        raw_row(None, "2026-01-05", 1, LOADED_AT=loaded(1, 1)),
    ]
    models = [(m, f"made-up {m}", "1", "binary_logistic", stage, 1, 0.5, ["age"], loaded(1, 1)) for m, stage in ((1, "production"), (2, "test"))]
    nodes = []
    for m, sign in ((1, 1.0), (2, -1.0)):
        nodes += [(m, 0, 0, "age", 50.0, 1, 2, None), (m, 0, 1, None, None, None, None, -sign), (m, 0, 2, None, None, None, None, sign)]
    label = config.LABEL
    requests = [
        (1, RUN_1, 1, label, 0.5, "scheduled", loaded(2, 1)),
        (2, RUN_2, 2, None, 0.5, "manual", loaded(3, 1)),
        (3, RUN_3, 2, None, 0.5, "scheduled", loaded(4, 1)),
        (4, RUN_3, 1, label, 0.9, "retry", loaded(4, 2)),
    ]
    frames = {
        "campaign_customers": spark.createDataFrame(customers, RAW_SCHEMA),
        "legacy_customer_export": spark.createDataFrame([raw_row(1), raw_row(1)], RAW_SCHEMA),
        "model_registry": spark.createDataFrame(
            models,
            "model_id long, model_name string, model_version string, model_type string, stage string, n_trees int,"
            " base_score double, feature_names array<string>, created_at timestamp",
        ),
        "model_nodes": spark.createDataFrame(
            nodes,
            "model_id long, tree_id int, node_id int, feature string, threshold double, left_id int, right_id int, leaf_value double",
        ),
        "run_requests": spark.createDataFrame(
            requests,
            "request_id long, run_date date, model_id long, target_column string, threshold double, trigger string, requested_at timestamp",
        ),
    }
    for name, df in frames.items():
        df.write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def test_source_row_profile(spark, warehouse):
    got = {r["table_name"]: tuple(r)[1:] for r in reports.source_row_profile(spark, warehouse).collect()}
    assert got == {"campaign_customers": (9, 8, 1, 1, 4), "legacy_customer_export": (2, 1, 1, 0, 1)}


def test_feature_profile_and_drift(spark, warehouse):
    profile = {r["feature"]: tuple(r)[1:] for r in reports.feature_profile(spark, warehouse).collect()}
    assert len(profile) == 38 and profile["age"] == (8, 0, 0, 30.0, 60.0, 50.0, 3)
    drift = {(r[0].month, r[1]): tuple(r)[2:] for r in reports.feature_drift_by_month(spark, warehouse).collect()}
    assert len(drift) == 2 * 38
    assert drift[1, "age"] == (6, 0.0, pytest.approx(280 / 6)) and drift[2, "age"] == (2, 0.0, 60.0)


def test_metrics_by_campaign_month(spark, warehouse):
    got = {r["campaign_month_start"].month: r.asDict() for r in reports.metrics_by_campaign_month(spark, warehouse).collect()}
    # January: responses 1, 1, 0 above the threshold and 1, 0 below; February has one class only.
    assert got[1]["roc_auc"] == pytest.approx(3.5 / 6) and got[2]["roc_auc"] is None


def test_top_k_targets_ranks_each_customer_once(spark, warehouse):
    rows = reports.top_k_targets(spark, warehouse, k=3).orderBy("rank").collect()
    assert [(r["rank"], r["customer_id"], r["probability"]) for r in rows] == [(k, k, pytest.approx(HIGH)) for k in (1, 2, 3)]
