"""Results that must not depend on the size of a model, a group or a rerun."""

import os

import pytest
from pyspark.sql import functions as F

from scorewell.functions import cleaning
from scorewell.functions.trees import Node, TreeModel
from scorewell.operators import approx, metrics, model_tables, scoring, targeting
from scorewell.plans import reports

LABELLED = "customer_id long, probability double, prediction long, score long, campaign_response double"


def chain_model(depth: int) -> TreeModel:
    """One tree whose only long path goes right `depth` times and ends in leaf 5.0."""
    nodes = {}
    for k in range(depth):
        nodes[2 * k] = Node(0, 2 * k, "a", -1.0 - k, 2 * k + 1, 2 * k + 2, None)
        nodes[2 * k + 1] = Node(0, 2 * k + 1, None, None, None, None, 0.0)
    nodes[2 * depth] = Node(0, 2 * depth, None, None, None, None, 5.0)
    return TreeModel(model_id=1, base_score=0.5, feature_names=["a"], trees={0: nodes})


def test_a_tree_of_seventy_splits_scores_its_last_leaf_and_reports_every_level(spark):
    model = chain_model(70)
    df = spark.createDataFrame([(1, 0.0), (2, None)], "customer_id long, a double")
    margins = [r[0] for r in scoring.score_dataframe(df, model).select("prediction_margin").collect()]
    assert margins == [5.0, 5.0]
    routing = model_tables.node_missing_routing(df, model).collect()
    assert len(routing) == 70
    assert all((r["visits"], r["went_right"], r["missing"]) == (2, 2, 1) for r in routing)


def test_top_k_beyond_the_group_limit_matches_a_sort(spark):
    rows = [(i, (i * 7919 % 10007) / 10007, "a") for i in range(4000)]
    df = spark.createDataFrame(rows, "customer_id long, probability double, customer_segment string")
    got = [(r["rank"], r["customer_id"]) for r in targeting.top_k_per_group(df, k=1500).orderBy("rank").collect()]
    want = sorted(rows, key=lambda r: (-r[1], r[0]))[:1500]
    assert got == [(k + 1, r[0]) for k, r in enumerate(want)]


def test_labels_outside_zero_and_one_fail_reports_that_ignore_them(spark):
    bad = spark.createDataFrame([(1, 0.5, 1, 500, 2.0)], LABELLED).withColumn("campaign_date", F.lit("2026-01-01").cast("date"))
    for report in (metrics.score_distribution, reports.metrics_psi):
        with pytest.raises(Exception, match="Label outside 0/1"):
            report(bad).collect()


def test_crowded_probabilities_keep_exact_and_estimated_auc_right(spark):
    rows = [(i, (i * 31 % 997) * 5e-8, 0, 100, float(i * 31 % 997 + i % 400 > 700)) for i in range(3000)]
    df = spark.createDataFrame(rows, LABELLED)
    pos, neg = ([r[1] for r in rows if r[4] == y] for y in (1.0, 0.0))
    want = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    assert metrics.roc_auc(df).first()["roc_auc"] == pytest.approx(want, abs=1e-12)
    assert approx.binned_auc(df).first()["roc_auc_estimate"] == pytest.approx(want, abs=0.005)


def problems(spark, nodes) -> int:
    table = spark.createDataFrame(
        [(1, 0, *n) for n in nodes],
        "model_id long, tree_id int, node_id int, feature string, threshold double, left_id int, right_id int, leaf_value double",
    )
    registry = spark.createDataFrame([(1, 1, ["a"])], "model_id long, n_trees int, feature_names array<string>")
    return model_tables.validate_model_table(registry, table).first()["problems"]


def test_only_nodes_that_break_a_rule_are_counted(spark):
    def leaf(n):
        return (n, None, None, None, None, 1.0)

    whole = [(0, "a", 0.5, 1, 2, None), leaf(1), leaf(2)]
    assert problems(spark, whole) == 0
    # A detached subtree has one node without a parent; its children are in order.
    assert problems(spark, [*whole, (3, "a", 0.5, 4, 5, None), leaf(4), leaf(5)]) == 1
    # Two nodes that are each other's ancestors.
    assert problems(spark, [(0, "a", 0.5, 1, 2, None), (1, "a", 0.5, 0, 3, None), leaf(2), leaf(3)]) == 2


def test_damaged_model_tables_have_the_known_number_of_problems(spark, data_root):
    folder = os.path.join(data_root, "odd")
    found = {r["model_id"]: r["problems"] for r in reports.validate_model_table(spark, folder).collect()}
    assert [found[m] for m in (7002, 7003, 7004)] == [66, 88, 50]


def test_texts_that_only_look_like_dates_or_numbers_are_null(spark):
    df = spark.createDataFrame([("2026-01-01\n", "700d"), ("2026-01-01", " 5e2 "), (None, "5f")], "day string, n string")
    types = dict((f.name, f.dataType) for f in df.schema)
    out = df.select(cleaning.parse_campaign_date(F.col("day"), types["day"]).isNotNull(), cleaning.as_double(F.col("n"), types["n"]))
    assert [tuple(r) for r in out.collect()] == [(False, None), (True, 500.0), (False, None)]
