"""Outages of single inputs against separate runs with that column emptied."""

import pytest
from helpers import raw_frame, raw_row
from pyspark.sql import functions as F

from scorewell import config
from scorewell.functions import cleaning, features
from scorewell.functions.trees import Node, TreeModel
from scorewell.operators import metrics, outages, scoring


@pytest.fixture(scope="module")
def model():
    """One made-up tree per feature, and one that reads nothing."""
    found = TreeModel(1, 0.4, list(config.MODEL_FEATURES))
    cuts = {"campaign_month": 3.5, "annual_income": 70000.0, "age": 45.0, "credit_score": 650.0, "log_income": 11.1, "digital_customer": 0.5}
    for t, feature in enumerate(config.MODEL_FEATURES):
        split = Node(t, 0, feature, cuts.get(feature, 1.0), 1, 2, None)
        leaves = [Node(t, k, None, None, None, None, value) for k, value in ((1, -0.1 - t / 50), (2, 0.12 + t / 70))]
        found.trees[t] = {node.node_id: node for node in (split, *leaves)}
    found.trees[99] = {0: Node(99, 0, None, None, None, None, 0.05)}
    return found


@pytest.fixture(scope="module")
def rows(spark):
    made_up = [
        raw_row(k, f"2026-0{k % 6 + 1}-1{k % 7}", None if k % 5 == 0 else k % 2, income=30000.0 * (k % 6), AGE=20 + 3 * k, CREDIT_SCORE=550 + 10 * k,
                DIGITAL_TXN_RATIO=k / 20, TENURE_MONTHS=k, EXISTING_PRODUCTS=k % 4, DELINQUENCY_12M=k % 3, MARKETING_CONTACTS_90D=k % 5)
        for k in range(20)
    ]
    return cleaning.typed_inputs(cleaning.normalize_column_names(raw_frame(spark, made_up + made_up[:3])))


def test_equals_separate_runs(spark, rows, model):
    got = {r["input_column"]: r for r in outages.outage_impact(rows, model).collect()}
    assert list(got) and set(got) == set(outages.INPUTS) and len(got) == 16

    def run(df):
        scored = scoring.score_dataframe(features.build_features(df), model)
        auc = metrics.roc_auc(scored).first()["roc_auc"]
        return scored.select("customer_id", "campaign_response", "probability", "prediction").orderBy("customer_id", "probability").collect(), auc

    before, _ = run(rows)
    for name in outages.INPUTS:
        after, auc = run(rows.withColumn(name, F.lit(None).cast(rows.schema[name].dataType)))
        pairs = list(zip(before, after, strict=True))
        assert got[name]["mean_probability"] == pytest.approx(sum(r["probability"] for r in after) / len(after))
        assert got[name]["prediction_rate"] == pytest.approx(sum(r["prediction"] for r in after) / len(after))
        assert got[name]["changed_predictions"] == sum(a["prediction"] != b["prediction"] for a, b in pairs)
        assert got[name]["mean_abs_change"] == pytest.approx(sum(abs(a["probability"] - b["probability"]) for a, b in pairs) / len(after))
        assert got[name]["roc_auc"] == pytest.approx(auc)


def test_derived_features_read_the_listed_inputs(rows):
    """Emptying an input changes just the features that list it."""
    base = features.build_features(rows).select(config.DERIVED_FEATURES).collect()
    for name in outages.INPUTS:
        empty = features.build_features(rows.withColumn(name, F.lit(None).cast(rows.schema[name].dataType))).select(config.DERIVED_FEATURES).collect()
        changed = {f for f in config.DERIVED_FEATURES if [r[f] for r in base] != [r[f] for r in empty]}
        assert changed <= {f for f, inputs in features.DERIVED_FROM.items() if name in inputs}
    assert list(features.DERIVED_FROM) == config.DERIVED_FEATURES


def test_no_rows(rows, model):
    found = outages.outage_impact(rows.where("false"), model).collect()
    assert len(found) == 16 and {tuple(r)[1:] for r in found} == {(None, None, 0, None, None)}


def test_a_row_is_scored_for_all_inputs_without_being_repeated(rows, model):
    scored = outages.score_outages(rows, model)
    assert scored.count() == rows.count()
    assert set(outages.INPUTS) < set(scored.columns)
