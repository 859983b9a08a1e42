"""ROC AUC on many dates from one pass, against counting every pair."""

import datetime as dt
import random

import pytest

from scorewell.operators.dated_auc import auc_by_date

DAYS = [dt.date(2026, 1, d) for d in (1, 2, 3, 4)]


@pytest.mark.parametrize("batch", [3, 10000])
def test_equals_counting_pairs_with_ties_across_batches(spark, batch):
    rng = random.Random(5)
    rows = [
        (rng.randrange(12) / 12, rng.sample(DAYS[:3], rng.randrange(4)), rng.choice([0.0, 1.0, None]), rng.choice([0.0, 1.0]))
        for _ in range(300)
    ]
    df = spark.createDataFrame(rows, "probability double, run_dates array<date>, before double, now double")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        got = {(r["run_date"], r["label"]): r for r in auc_by_date(df, DAYS, ["before", "now"]).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert set(got) == {(day, label) for day in DAYS[:3] for label in ("before", "now")}
    for (day, label), r in got.items():
        on = [(row[0], row[2 if label == "before" else 3]) for row in rows if day in row[1]]
        pos, neg = ([p for p, y in on if y == value] for value in (1.0, 0.0))
        want = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
        assert (r["rows"], r["positives"], r["negatives"]) == (len(on), len(pos), len(neg))
        assert r["roc_auc"] == pytest.approx(want, abs=1e-12)


def test_one_class_has_no_auc(spark):
    df = spark.createDataFrame([(0.5, DAYS[:1], 1.0)], "probability double, run_dates array<date>, now double")
    assert [(r["positives"], r["roc_auc"]) for r in auc_by_date(df, DAYS, ["now"]).collect()] == [(1, None)]
