"""Calibration against a brute-force isotonic fit in exact fractions."""

import random
from fractions import Fraction

import pytest
from helpers import RAW_SCHEMA
from pyspark.sql import functions as F

from scorewell import config
from scorewell.operators import calibration
from scorewell.plans import reports
from scorewell.sources import tables

SCHEMA = "customer_id long, probability double, campaign_response double"


def isotonic(points):
    """Fitted value per distinct probability: the largest mean from at or before it, least over ends at or after it."""
    groups = {}
    for p, y in points:
        groups.setdefault(p, []).append(int(y))
    ordered = sorted(groups)

    def mean(i, j):
        labels = [y for p in ordered[i : j + 1] for y in groups[p]]
        return Fraction(sum(labels), len(labels))

    return {p: max(min(mean(i, j) for j in range(k, len(ordered))) for i in range(k + 1)) for k, p in enumerate(ordered)}


def expected(p, fit):
    known = sorted(fit)
    below, above = [q for q in known if q <= p], [q for q in known if q >= p]
    if not below or not above:
        return float(fit[known[0] if not below else known[-1]])
    low, high = below[-1], above[0]
    way = 0.0 if low == high else (p - low) / (high - low)
    return float(fit[low]) + float(fit[high] - fit[low]) * way


@pytest.mark.parametrize("seed", range(4))
def test_equals_brute_force_fit(spark, seed):
    draw = random.Random(seed)
    grid = [k / 23 for k in range(24)]
    rows = []
    for k in range(160):
        p = draw.choice(grid) if seed % 2 else draw.random()
        rows.append((k, p, draw.choice([None, float("nan"), float(draw.random() < p), float(draw.random() < p)])))
    points = [(p, y) for _, p, y in rows if y is not None and y == y]
    scored = spark.createDataFrame(rows, SCHEMA).repartition(3)
    curve = calibration.calibration_curve(calibration.isotonic_blocks(scored))
    got = {r["customer_id"]: r for r in calibration.calibrate(scored, curve).collect()}
    fit = isotonic(points)
    assert len(got) == len(rows)
    for cid, p, _ in rows:
        value = got[cid]["calibrated_probability"]
        assert value == pytest.approx(expected(p, fit), abs=1e-12)
        assert got[cid]["calibrated_score"] == round(100 + 899 * value)
    ranked = sorted((r["probability"], r["calibrated_probability"]) for r in got.values())
    assert all(a[1] <= b[1] for a, b in zip(ranked, ranked[1:]))


def test_without_labels_nothing_is_calibrated(spark):
    scored = spark.createDataFrame([(1, 0.2, None), (2, 0.9, None)], SCHEMA)
    curve = calibration.calibration_curve(calibration.isotonic_blocks(scored))
    assert [tuple(r)[3:] for r in calibration.calibrate(scored, curve).collect()] == [(None, None)] * 2


def test_other_labels_fail(spark):
    with pytest.raises(Exception, match="Label outside 0/1"):
        calibration.isotonic_blocks(spark.createDataFrame([(1, 0.2, 2.0)], SCHEMA))


def test_calibrated_mean_equals_response_rate(spark, sf_small):
    out = reports.calibrate_scores(spark, sf_small)
    assert out.columns == ["customer_id", "probability", "calibrated_probability", "calibrated_score"]
    scored = reports.score_rows(spark, sf_small)
    assert out.count() == scored.count()
    # Equal probabilities have equal calibrated values, so labelled rows can be looked up by them.
    value = {r["probability"]: r["calibrated_probability"] for r in out.collect()}
    labelled = reports.inputs.scored_rows(spark, sf_small).where(F.col(config.LABEL).isin(0.0, 1.0)).collect()
    mean = sum(r[config.LABEL] for r in labelled) / len(labelled)
    assert sum(value[r["probability"]] for r in labelled) / len(labelled) == pytest.approx(mean, abs=1e-12)


def test_empty_table(spark, sf_small, workdir):
    spark.createDataFrame([], RAW_SCHEMA).write.parquet(tables.table_path(workdir, tables.CAMPAIGN_CUSTOMERS))
    for name in (tables.MODEL_REGISTRY, tables.MODEL_NODES):
        tables.read_table(spark, sf_small, name).write.parquet(tables.table_path(workdir, name))
    assert reports.calibrate_scores(spark, workdir).collect() == []
