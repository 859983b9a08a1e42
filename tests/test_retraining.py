"""Boosted trees against results worked out without Spark, and the retraining job end to end."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from scorewell.operators import boosting, model_tables
from scorewell.plans import inputs, reports, retraining
from scorewell.sources import tables


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up rows whose label depends on x and on z being present."""
    draw = np.random.default_rng(5)
    data = []
    for k in range(3000):
        x, z = float(draw.normal()), None if k % 3 == 0 else float(k % 7)
        data.append((x, float("nan") if k % 11 == 0 else -x * x, z, float(draw.random() < (0.8 if x > 0.3 or z is None else 0.2))))
    return spark.createDataFrame(data, "x double, y double, z double, label double")


def test_cuts_part_values_into_like_shares(rows):
    cuts = boosting.feature_cuts(rows, ["x", "y", "z"], bins=8)
    x = np.array([r["x"] for r in rows.collect()])
    shares = np.diff(np.searchsorted(np.sort(x), [-np.inf, *cuts[0], np.inf])) / len(x)
    assert len(cuts[0]) == 7 and shares.max() < 0.14 and shares.min() > 0.11
    assert (np.diff(cuts[1]) > 0).all() and cuts[2].tolist() == [1.0, 2.0, 3.0, 4.0, 5.0, 6.0]


def test_first_split_has_the_best_gain_of_all(rows):
    features = ["x", "y", "z"]
    params = boosting.BoostingParams(trees=1, depth=1, learning_rate=1.0, trees_per_round=1)
    share, nodes = boosting.train_ensemble(rows, features, "label", params)
    table = np.array([[np.nan if v is None else v for v in r] for r in rows.collect()], float)
    label = table[:, 3]
    assert share == pytest.approx(label.mean())

    def side(of):
        gradient, slope = (share - label[of]).sum(), share * (1 - share) * of.sum()
        return gradient**2 / (slope + 1.0), -gradient / (slope + 1.0), slope

    best = max(
        (side(left)[0] + side(~left)[0], features[f], cut)
        for f, cuts in enumerate(boosting.feature_cuts(rows, features))
        for cut in cuts
        for left in [table[:, f] < cut]
        if min(side(left)[2], side(~left)[2]) >= params.least_weight
    )
    root = next(n for n in nodes if n.node_id == 0)
    assert (root.feature, root.threshold) == best[1:]
    left = table[:, features.index(root.feature)] < root.threshold
    values = {n.node_id: n.leaf_value for n in nodes}
    assert values[root.left_id] == pytest.approx(side(left)[1], rel=1e-4)
    assert values[root.right_id] == pytest.approx(side(~left)[1], rel=1e-4)


def test_trees_do_not_depend_on_the_order_of_rows(rows):
    params = boosting.BoostingParams(trees=4, trees_per_round=2)
    first = boosting.train_ensemble(rows, ["x", "y", "z"], "label", params)
    dealt = boosting.train_ensemble(rows.repartition(5, "y").sort("x"), ["x", "y", "z"], "label", params)
    assert first == dealt


@pytest.mark.parametrize("only", [None, 0.0, 1.0])
def test_nothing_to_learn_gives_single_leaves(rows, only):
    some = rows.where(F.lit(False)) if only is None else rows.withColumn("label", F.lit(only))
    share, nodes = boosting.train_ensemble(some, ["x", "y"], "label", boosting.BoostingParams(trees=3))
    assert share == (0.5 if only is None else only)
    assert [(n.tree_id, n.node_id, n.leaf_value) for n in nodes] == [(0, 0, 0.0), (1, 0, 0.0), (2, 0, 0.0)]


def test_the_new_model_beats_production_on_later_campaigns(spark, data_root, workdir):
    source = f"{data_root}/sf0.01"
    nodes = retraining.retrain_model(spark, source, root=workdir)
    assert nodes.select("tree_id").distinct().count() == 100
    registry = tables.model_registry(spark, workdir)
    new = registry.where("stage = 'staging'").orderBy(F.desc("model_id")).first()
    check = model_tables.validate_model_table(registry, tables.model_nodes(spark, workdir))
    found = {r["model_id"]: r for r in check.collect()}[new["model_id"]]
    assert found["valid"] and found["max_depth"] <= 3
    production = inputs.load_model(spark, workdir)
    assert production == inputs.load_model(spark, source)
    figures = {r["model_id"]: r for r in spark.read.parquet(f"{workdir}/model_evaluation").collect()}
    assert figures[new["model_id"]]["roc_auc"] > figures[production.model_id]["roc_auc"]

    # The written model scores as any other, and better than its base score alone.
    later = F.col("campaign_date") >= F.lit(dt.date.fromisoformat(retraining.SPLIT_DATE))
    rate = inputs.feature_rows(spark, source).where(later & F.col("campaign_response").isin(0.0, 1.0)).agg(F.avg("campaign_response")).first()[0]
    b = new["base_score"]
    assert figures[new["model_id"]]["log_loss"] < -(rate * np.log(b) + (1 - rate) * np.log(1 - b))


def test_test_rows_do_not_change_the_model(spark, sf_small, workdir):
    raw = tables.campaign_customers(spark, sf_small)
    late = F.col("CAMPAIGN_DATE") >= retraining.SPLIT_DATE
    changed = raw.withColumn("AGE", F.when(late, F.lit(99)).otherwise(F.col("AGE"))).repartition(3)
    changed.write.parquet(tables.table_path(workdir, tables.CAMPAIGN_CUSTOMERS))
    for name in (tables.MODEL_REGISTRY, tables.MODEL_NODES):
        tables.read_table(spark, sf_small, name).write.parquet(tables.table_path(workdir, name))
    params = boosting.BoostingParams(trees=5)
    same = [set(retraining.retrain_model(spark, folder, params=params).collect()) for folder in (sf_small, workdir)]
    assert same[0] == same[1] and len(same[0]) > 5
    assert reports.score_rows(spark, sf_small).count() > 0


def test_rows_find_their_leaf_in_narrow_numbers():
    """Every pass over the training rows walks all trees, so places take one byte where they fit."""
    draw = np.random.default_rng(0)
    ranges = draw.integers(0, 64, (4, 500)).astype(np.uint8)
    for depth in (1, 3, 9):
        inner = (1 << depth) - 1
        tree = boosting.BinnedTree(draw.integers(0, 4, inner), draw.integers(-1, 63, inner), np.zeros(inner + 1))
        places = boosting.node_of_rows(tree, ranges)
        assert places.dtype.itemsize == (1 if depth <= 8 else 2)
        for row, place in zip(ranges.T, places.tolist(), strict=True):
            node = 0
            while node < inner:
                node = 2 * node + (1 if row[tree.feature[node]] <= tree.last[node] else 2)
            assert place == node - inner
