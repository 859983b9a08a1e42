import datetime as dt
import glob
import json
import os

import pytest
from pyspark.sql import functions as F

from helpers import raw_frame, raw_row
from scorewell import config, session
from scorewell.plans import feature_store
from test_scoring import two_tree_model


def _model():
    m = two_tree_model()
    m.feature_names = ["credit_score", "delinquency_rate", "credit_utilization"]
    m.name, m.version, m.model_type, m.n_trees = "fixture", "1", "binary_logistic", 2
    return m


def _raw(spark):
    t = dt.datetime(2026, 3, 15, 2, 0, 0)
    rows = [
        raw_row(1, loaded_at=t),
        raw_row(1, loaded_at=t + dt.timedelta(days=3), monthly_spend=999.0),  # refreshed later
        raw_row(2, label=None),
        raw_row(2, label=None),  # exact copy
        raw_row(None),  # no customer id
        raw_row(3, credit_score=None, label=0),
    ]
    return raw_frame(spark, rows)


def test_feature_store_merges_in_any_batching(spark, workdir):
    day = dt.datetime(2026, 3, 1)
    rows = spark.createDataFrame(
        [(k % 40 if k % 3 else 7, day + dt.timedelta(hours=k * 7 % 101), k) for k in range(300)] + [(None, day, 0), (50, day, 1), (50, day, 1)],
        "customer_id long, loaded_at timestamp, content long",
    )
    expected = {}
    for r in rows.where("customer_id is not null").collect():
        times, latest = expected.setdefault(r["customer_id"], (set(), []))
        times.add(r["loaded_at"])
        latest.append((r["loaded_at"], r["content"]))
    step, once = f"{workdir}/step", f"{workdir}/once"
    for batch in (2, 0, 1, 1):  # out of order, and one twice
        feature_store.merge_rows(rows.where(F.coalesce(F.col("content") % 3, F.lit(0)) == batch), step, parts=4)
        keys = [r["customer_id"] for r in feature_store.read_store(spark, step).collect()]
        assert len(keys) == len(set(keys))
    feature_store.merge_rows(rows, once, parts=4)
    for store in (step, once):
        got = {r["customer_id"]: (r["versions_seen"], (r["loaded_at"], r["content"])) for r in feature_store.read_store(spark, store).collect()}
        assert got == {c: (len(times), max(latest)) for c, (times, latest) in expected.items()}


def test_a_merge_rewrites_only_the_parts_it_touches(spark, workdir):
    rows = spark.range(200).select(F.col("id").alias("customer_id"), F.timestamp_seconds(F.col("id")).alias("loaded_at"))
    feature_store.merge_rows(rows, workdir, parts=8)

    def written():
        parts = glob.glob(f"{workdir}/customers/{feature_store.PART}=*")
        return {part: sorted(os.listdir(part)) for part in parts}

    before = written()
    feature_store.merge_rows(rows.where("customer_id = 5"), workdir, parts=8)
    after = written()
    assert len(after) == 8 and sum(after[part] != before[part] for part in after) == 1
    assert feature_store.read_store(spark, workdir).count() == 200


def test_a_merge_keeps_no_extra_copy_of_its_batch(spark, workdir, monkeypatch):
    def no_copy(*args):
        raise AssertionError("the batch was written beside the store")

    monkeypatch.setattr(session, "materialize", no_copy)
    rows = spark.createDataFrame([(1, 10, 1), (1, 11, 2), (2, 12, 1)], "customer_id long, v long, loaded_at long")
    feature_store.merge_rows(rows, workdir, parts=2)
    assert sorted((r["customer_id"], r["v"]) for r in feature_store.read_store(spark, workdir).collect()) == [(1, 11), (2, 12)]
