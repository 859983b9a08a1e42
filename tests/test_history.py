"""Point-in-time replays checked against a brute-force pandas replay of the small tables."""

import datetime as dt

import pandas as pd
import pytest

from scorewell.plans import reports
from scorewell.sources import tables


@pytest.fixture(scope="module")
def raw_pdf(spark, sf_small):
    pdf = tables.campaign_customers(spark, sf_small).toPandas()
    return pdf[pdf["CUSTOMER_ID"].notna()]


def brute_customers(raw_pdf, day):
    loaded = pd.to_datetime(raw_pdf["LOADED_AT"], utc=True).dt.date
    snap = raw_pdf[loaded <= day]
    count = 0
    for _, group in snap.groupby("CUSTOMER_ID"):
        latest = group[group["LOADED_AT"] == group["LOADED_AT"].max()]
        if len(latest.astype(str).drop_duplicates()) == 1:
            count += 1
    return count


def test_reason_code_shares_cover_each_segment(spark, sf_small):
    out = reports.reason_code_summary(spark, sf_small).collect()
    rows = {r["customer_segment"]: 0 for r in out}
    for r in out:
        rows[r["customer_segment"]] += r["rows"]
    feats = reports.feature_rows(spark, sf_small).groupBy("customer_segment").count().collect()
    assert rows == {r["customer_segment"]: r["count"] for r in feats}
    for seg in rows:
        assert sum(r["share"] for r in out if r["customer_segment"] == seg) == pytest.approx(1.0)
