"""The ranking test against a direct count, and promotions on copies of the small tables."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from scorewell.operators import ranking_test
from scorewell.plans import promotion
from scorewell.sources import tables


def test_ranking_difference_matches_a_direct_count(spark):
    draw = np.random.default_rng(4)
    rows = [(1, int(y), float(a), float(b)) for y, a, b in zip(draw.integers(0, 2, 80), draw.integers(1, 9, 80) / 10, draw.integers(1, 9, 80) / 10, strict=True)]
    # Equal rankings, one label only, and a single row of a label.
    rows += [(2, y, a, a) for _, y, a, _ in rows] + [(3, 1, 0.5, 0.4)] * 3 + [(4, 1, 0.5, 0.4), (4, 0, 0.1, 0.6), (4, 0, 0.2, 0.3)]
    got = {r["model_id"]: r for r in ranking_test.ranking_difference(spark.createDataFrame(rows, "model_id long, label int, probability double, baseline double")).collect()}

    table = np.array([r[1:] for r in rows if r[0] == 1])
    positive, negative = table[table[:, 0] == 1], table[table[:, 0] == 0]
    right = [(positive[:, k, None] > negative[None, :, k]) + 0.5 * (positive[:, k, None] == negative[None, :, k]) for k in (1, 2)]
    d = right[0] - right[1]
    error = np.sqrt(d.mean(1).var(ddof=1) / len(positive) + d.mean(0).var(ddof=1) / len(negative))
    assert tuple(got[1])[1:] == pytest.approx((len(positive), len(negative), right[0].mean(), right[1].mean(), error, d.mean() / error))
    assert got[2]["roc_auc"] == got[2]["baseline_roc_auc"] and got[2]["standard_error"] == 0 and got[2]["z"] is None
    assert tuple(got[3])[1:] == (3, 0, None, None, None, None)
    assert got[4]["roc_auc"] == 1.0 and got[4]["baseline_roc_auc"] == 0.5 and got[4]["z"] is None


def test_only_a_better_model_is_promoted(spark, data_root, workdir):
    source = f"{data_root}/sf0.01"
    stages = {r["model_id"]: r["stage"] for r in tables.model_registry(spark, source).collect()}
    rows = promotion.promote_model(spark, source, min_z=-1e9, root=f"{workdir}/any").collect()
    winner = max(rows, key=lambda r: (r["z"], r["model_id"]))
    assert [r["model_id"] for r in rows if r["promoted"]] == [winner["model_id"]]
    after = {r["model_id"]: r["stage"] for r in tables.model_registry(spark, f"{workdir}/any").collect()}
    assert after == stages | {winner["model_id"]: "production", winner["production_model_id"]: "archived"}
    promotion.promote_model(spark, source, min_z=1e9, root=f"{workdir}/none")
    kept = tables.model_registry(spark, f"{workdir}/none")
    assert {r["model_id"]: r["stage"] for r in kept.collect()} == stages
    assert kept.where(F.col("stage") == "production").count() == 1
