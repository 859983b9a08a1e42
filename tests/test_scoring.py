import math
import random

import pytest
from pyspark.sql import functions as F

from scorewell import config
from scorewell.functions.trees import Node, TreeModel
from scorewell.operators import scoring
from scorewell.operators.validation import MissingColumnsError


def two_tree_model():
    """The two-tree fixture: credit score, then delinquency rate; credit utilisation."""
    t0 = {
        0: Node(0, 0, "credit_score", 700.0, 1, 2, None),
        1: Node(0, 1, None, None, None, None, -1.0),
        2: Node(0, 2, "delinquency_rate", 0.16666667, 3, 4, None),
        3: Node(0, 3, None, None, None, None, 1.0),
        4: Node(0, 4, None, None, None, None, 0.0),
    }
    t1 = {
        0: Node(1, 0, "credit_utilization", 0.5, 1, 2, None),
        1: Node(1, 1, None, None, None, None, 0.5),
        2: Node(1, 2, None, None, None, None, 0.0),
    }
    return TreeModel(1, 0.5, ["credit_score", "delinquency_rate", "credit_utilization"], {0: t0, 1: t1})


def walk(tree, row):
    node = tree[0]
    while node.leaf_value is None:
        v = row.get(node.feature)
        go_left = v is not None and not (isinstance(v, float) and math.isnan(v)) and v < node.threshold
        node = tree[node.left_id if go_left else node.right_id]
    return node.leaf_value


def brute_margin(model, row):
    m = math.log(model.base_score / (1 - model.base_score))
    for t in model.tree_ids:
        m += walk(model.trees[t], row)
    return m


def test_two_tree_routing(spark):
    model = two_tree_model()
    rows = [
        (1, 650.0, 0.1, 0.2),  # left, then left
        (2, 700.0, 2 / 12, 0.5),  # ties go right; 2/12 < 0.16666667 in double precision
        (3, None, None, None),  # missing goes right everywhere
        (4, float("nan"), float("nan"), float("nan")),
        (5, 800.0, 0.2, 0.9),
    ]
    df = spark.createDataFrame(rows, "customer_id long, credit_score double, delinquency_rate double, credit_utilization double")
    out = {r["customer_id"]: r for r in scoring.score_dataframe(df, model).collect()}
    assert out[1]["prediction_margin"] == -1.0 + 0.5
    assert out[2]["prediction_margin"] == 1.0 + 0.0
    assert out[3]["prediction_margin"] == 0.0 + 0.0
    assert out[4]["prediction_margin"] == 0.0
    assert out[5]["prediction_margin"] == 0.0
    assert out[3]["probability"] == 0.5 and out[3]["prediction"] == 1 and out[3]["score"] == 550
    for r in out.values():
        assert r["probability"] == pytest.approx(1 / (1 + math.exp(-r["prediction_margin"])), rel=1e-15)


def test_score_rounds_half_to_even(spark):
    df = spark.createDataFrame([(0.5,), (0.0,), (1.0,), (448.5 / 899,)], "p double")
    got = [r[0] for r in df.select(scoring.score_from_probability(F.col("p"))).collect()]
    assert got[0] == round(100 + 899 * 0.5)
    assert got[1] == 100 and got[2] == 999
    assert got[3] == round(100 + 899 * (448.5 / 899))


def random_model(seed, n_trees=12, features=("a", "b", "c")):
    rng = random.Random(seed)
    trees = {}
    for t in range(n_trees):
        nodes = {}
        next_id = [1]

        def grow(node_id, depth):
            if depth == 3 or (depth > 0 and rng.random() < 0.2):
                nodes[node_id] = Node(t, node_id, None, None, None, None, round(rng.uniform(-0.1, 0.1), 6))
                return
            left, right = next_id[0], next_id[0] + 1
            next_id[0] += 2
            nodes[node_id] = Node(t, node_id, rng.choice(features), round(rng.uniform(-1, 1), 3), left, right, None)
            grow(left, depth + 1)
            grow(right, depth + 1)

        grow(0, 0)
        trees[t] = nodes
    return TreeModel(9, 0.45, list(features), trees)


def test_compiled_trees_match_a_python_walker(spark):
    model = random_model(7)
    rng = random.Random(3)
    rows = []
    for i in range(300):
        vals = []
        for _ in range(3):
            u = rng.random()
            vals.append(None if u < 0.05 else float("nan") if u < 0.08 else round(rng.uniform(-1.2, 1.2), 3))
        rows.append((i, *vals))
    df = spark.createDataFrame(rows, "customer_id long, a double, b double, c double")
    got = {r["customer_id"]: r["prediction_margin"] for r in scoring.score_dataframe(df, model).collect()}
    for i, a, b, c in rows:
        assert got[i] == pytest.approx(brute_margin(model, {"a": a, "b": b, "c": c}), abs=1e-12)


def test_missing_features_are_all_named(spark):
    model = two_tree_model()
    df = spark.createDataFrame([(1, 0.3)], "customer_id long, credit_utilization double")
    with pytest.raises(MissingColumnsError) as err:
        scoring.score_dataframe(df, model)
    assert err.value.missing == ["credit_score", "delinquency_rate"]


def test_scoring_keeps_rows_and_columns_and_does_not_shuffle(spark):
    model = two_tree_model()
    df = spark.createDataFrame(
        [(1, 650.0, 0.1, 0.2, "x"), (1, 650.0, 0.1, 0.2, "x")],
        "customer_id long, credit_score double, delinquency_rate double, credit_utilization double, note string",
    )
    out = scoring.score_dataframe(df, model)
    assert out.count() == 2
    assert out.columns == df.columns + config.SCORE_COLUMNS
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_text_feature_values_are_coerced_for_scoring_only(spark):
    model = two_tree_model()
    df = spark.createDataFrame(
        [(1, "650", 0.1, 0.2), (2, "n/a", 0.1, 0.2)],
        "customer_id long, credit_score string, delinquency_rate double, credit_utilization double",
    )
    out = {r["customer_id"]: r for r in scoring.score_dataframe(df, model).collect()}
    assert out[1]["credit_score"] == "650" and out[1]["prediction_margin"] == -0.5
    assert out[2]["prediction_margin"] == 1.0 + 0.5  # unparseable counts as missing: right, then left


def test_broken_node_table_scores_without_failing(spark):
    model = two_tree_model()
    model.trees[0][2] = Node(0, 2, "delinquency_rate", None, 3, None, None)
    df = spark.createDataFrame([(1, 800.0, 0.1, 0.9)], "customer_id long, credit_score double, delinquency_rate double, credit_utilization double")
    row = scoring.score_dataframe(df, model).collect()[0]
    assert row["prediction_margin"] == 0.0
