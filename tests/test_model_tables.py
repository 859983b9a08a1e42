from pyspark.sql import functions as F

from scorewell.operators import model_tables, scoring
from test_scoring import random_model, two_tree_model

NODE_SCHEMA = "model_id long, tree_id int, node_id int, feature string, threshold double, left_id int, right_id int, leaf_value double"
REG_SCHEMA = "model_id long, model_name string, model_version string, model_type string, stage string, n_trees int, base_score double, feature_names array<string>, created_at timestamp"


def _tables(spark, model, extra_nodes=(), drop=()):
    rows = [
        (model.model_id, n.tree_id, n.node_id, n.feature, n.threshold, n.left_id, n.right_id, n.leaf_value)
        for t in model.trees.values()
        for n in t.values()
        if (n.tree_id, n.node_id) not in drop
    ]
    nodes = spark.createDataFrame(rows + list(extra_nodes), NODE_SCHEMA)
    reg = spark.createDataFrame(
        [(model.model_id, "m", "1", "binary_logistic", "production", len(model.trees), model.base_score, model.feature_names, None)],
        REG_SCHEMA,
    )
    return reg, nodes


def test_validate_good_and_broken_tables(spark):
    model = two_tree_model()
    reg, nodes = _tables(spark, model)
    good = model_tables.validate_model_table(reg, nodes).collect()[0]
    assert good["valid"] and good["problems"] == 0 and good["max_depth"] == 2 and good["leaves"] == 5
    # Made-up defects: a split whose right child is missing, and an orphan leaf of another model.
    broken_nodes = nodes.withColumn("right_id", F.when((F.col("tree_id") == 0) & (F.col("node_id") == 2), F.lit(None)).otherwise(F.col("right_id")))
    orphan = spark.createDataFrame([(99, 0, 0, None, None, None, None, 0.1)], NODE_SCHEMA)
    out = {r["model_id"]: r for r in model_tables.validate_model_table(reg, broken_nodes.unionByName(orphan)).collect()}
    assert out[1]["problems"] >= 2 and not out[1]["valid"] and out[1]["max_depth"] is None
    assert out[99]["registry_match"] is False and out[99]["valid"] is False


def test_cycle_and_unlisted_feature_are_problems(spark):
    model = two_tree_model()
    reg, nodes = _tables(spark, model)
    looped = nodes.withColumn("left_id", F.when((F.col("tree_id") == 1) & (F.col("node_id") == 0), F.lit(0)).otherwise(F.col("left_id")))
    out = model_tables.validate_model_table(reg, looped).collect()[0]
    assert out["problems"] >= 1 and not out["valid"]
    renamed = nodes.withColumn("feature", F.when(F.col("feature") == "credit_utilization", F.lit("other")).otherwise(F.col("feature")))
    assert model_tables.validate_model_table(reg, renamed).collect()[0]["problems"] == 1


def test_leaf_counts_routing_and_contributions_are_consistent(spark):
    model = random_model(4, n_trees=6)
    rows = [(i, (i % 13) / 6 - 1, None if i % 7 == 0 else (i % 5) / 2 - 1, float("nan") if i % 11 == 0 else (i % 3) - 1.0) for i in range(120)]
    df = spark.createDataFrame(rows, "customer_id long, a double, b double, c double")
    occ = model_tables.leaf_occupancy(df, model).collect()
    for t in model.tree_ids:
        assert sum(r["rows"] for r in occ if r["tree_id"] == t) == 120
    scored = scoring.score_dataframe(df, model).agg(F.sum("prediction_margin")).collect()[0][0]
    assert sum(r["rows"] * r["leaf_value"] for r in occ) == __import__("pytest").approx(scored - 120 * model.base_margin, abs=1e-9)
    routing = {(r["tree_id"], r["node_id"]): r for r in model_tables.node_missing_routing(df, model).collect()}
    for (t, nid), r in routing.items():
        assert r["visits"] == r["went_left"] + r["went_right"]
        assert r["missing"] <= r["went_right"]
        node = model.trees[t][nid]
        if nid == 0:
            assert r["visits"] == 120
        for child, side in ((node.left_id, "went_left"), (node.right_id, "went_right")):
            if (t, child) in routing:
                assert routing[(t, child)]["visits"] == r[side]
    summary = model_tables.tree_contribution_summary(df, model).collect()
    mean_margin = scoring.score_dataframe(df, model).agg(F.avg("prediction_margin")).collect()[0][0]
    assert model.base_margin + sum(r["mean_leaf_value"] for r in summary) == __import__("pytest").approx(mean_margin, abs=1e-9)


def test_reason_codes_add_up_to_the_margin(spark):
    from scorewell.operators import explanations

    model = random_model(5, n_trees=5)
    df = spark.createDataFrame([(i, i / 20 - 1, (i % 7) / 3 - 1, None) for i in range(40)], "customer_id long, a double, b double, c double")
    for r in explanations.explain(df, model).collect():
        assert r["bias"] + sum(r["contributions"].values()) == __import__("pytest").approx(r["prediction_margin"], abs=1e-9)
        if r["reason_1"] is not None:
            assert r["contribution_1"] == max(r["contributions"].values())


def test_split_counts(spark):
    model = two_tree_model()
    reg, nodes = _tables(spark, model)
    out = {(r["model_id"], r["feature"]): r for r in model_tables.model_split_counts(reg, nodes).collect()}
    assert out[(1, "credit_score")]["splits"] == 1 and out[(1, "credit_score")]["in_feature_names"]
    assert sum(r["splits"] for r in out.values()) == 3
