"""The training table on made-up rows worked out by hand, and its laws on the small tables."""

import datetime as dt

from helpers import raw_frame, raw_row
from pyspark.sql import functions as F

from scorewell.plans import inputs, training_set


def loaded(day, cid, label, **fields):
    return raw_row(cid=cid, label=label, LOADED_AT=dt.datetime(2026, 4, day), **fields)


def test_features_are_the_first_and_responses_the_last_known(spark):
    rows = [
        # Answered late, with refreshed spend, then loaded once more without a response.
        loaded(1, 1, None, spend=1000.0),
        loaded(5, 1, 1, spend=2000.0),
        loaded(9, 1, None, spend=3000.0),
        # A correction of the response counts; another campaign is another contact.
        loaded(1, 2, 0),
        loaded(2, 2, 1),
        loaded(3, 2, 0, date="2026-05-01"),
        # Exact copies, with NaN and null fields.
        *[loaded(1, 3, 1, income=float("nan"), AGE=None)] * 3,
        # Different features at the first time, different responses at the last.
        loaded(1, 4, 1, spend=1000.0),
        loaded(1, 4, 1, spend=1001.0),
        loaded(1, 5, 1),
        loaded(1, 5, 0),
        # A disagreement between the two ends changes nothing.
        loaded(1, 6, 1),
        loaded(2, 6, None, spend=1.0),
        loaded(2, 6, None, spend=2.0),
        # Never answered; no campaign date.
        loaded(1, 7, None),
        loaded(1, 8, 1, date="n/a"),
    ]
    table = training_set.contacts(inputs.feature_rows_from(raw_frame(spark, rows), keep_extra=True))
    got = sorted(
        (r["customer_id"], r["campaign_date"].month, r["campaign_response"], r["monthly_spend"], r["features_loaded_at"].day, r["response_loaded_at"].day)
        for r in table.collect()
    )
    assert got == [
        (1, 3, 1.0, 1000.0, 1, 5),
        (2, 3, 1.0, 1500.0, 1, 2),
        (2, 5, 0.0, 1500.0, 3, 3),
        (3, 3, 1.0, 1500.0, 1, 1),
        (6, 3, 1.0, 1500.0, 1, 1),
    ]


def test_later_loads_never_change_features(spark, sf_small):
    rows = inputs.feature_rows(spark, sf_small, keep_extra=True)
    early = training_set.contacts(rows.where("loaded_at < '2026-09-01'"))
    full = training_set.build_training_set(spark, sf_small)
    assert full.where("response_loaded_at < features_loaded_at").count() == 0
    assert full.groupBy("customer_id", "campaign_date").count().where("count > 1").count() == 0
    keys = ["customer_id", "campaign_date"]
    features = [c for c in full.columns if c not in (*keys, "campaign_response", "response_loaded_at")]
    both = early.select(*keys, F.struct(*features).alias("was")).join(full.select(*keys, F.struct(*features).alias("now")), keys)
    assert both.count() > 100 and both.where(~F.col("was").eqNullSafe(F.col("now"))).count() == 0
