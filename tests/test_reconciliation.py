"""Two made-up exports of the same customers, compared by hand."""

import datetime as dt

import pytest
from helpers import RAW_SCHEMA, raw_row
from pyspark.sql import functions as F

from scorewell.plans import reports
from scorewell.sources import tables

EARLY, LATE = dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 1)


@pytest.fixture(scope="module")
def exports(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("exports"))
    warehouse = [
        raw_row(1, AGE=10, LOADED_AT=EARLY),
        raw_row(1, AGE=40, LOADED_AT=LATE),
        raw_row(1, AGE=40, LOADED_AT=LATE),  # an exact copy
        raw_row(2, AGE=None, CUSTOMER_SEGMENT=" MASS ", LOADED_AT=EARLY),
        raw_row(3, REGION_CODE="R1", LOADED_AT=LATE),  # two different latest rows
        raw_row(3, REGION_CODE="R2", LOADED_AT=LATE),
        raw_row(4, income=float("nan")),
        raw_row(5),
        raw_row(None),
    ]
    legacy = [
        raw_row(1, AGE=40, LOADED_AT=EARLY),
        raw_row(2, AGE=None, income=1.0, LOADED_AT=EARLY),
        raw_row(3),
        raw_row(4, income=None, AGE=41),
        raw_row(None),
    ]
    spark.createDataFrame(warehouse, RAW_SCHEMA).write.parquet(tables.table_path(folder, tables.CAMPAIGN_CUSTOMERS))
    old = spark.createDataFrame(legacy, RAW_SCHEMA).withColumnRenamed("LOADED_AT", "exported_at").drop("DAYS_SINCE_LAST_TXN")
    old.withColumn("AGE", F.col("AGE").cast("decimal(38,0)")).write.parquet(tables.table_path(folder, tables.LEGACY_EXPORT))
    return folder


def test_counts_worked_out_by_hand(spark, exports):
    found = reports.source_reconciliation(spark, exports)
    assert found.columns == ["column_name", "customers", "same", "different", "only_warehouse", "only_legacy", "neither"]
    got = {r["column_name"]: tuple(r)[1:] for r in found.collect()}
    assert len(got) == 20 and all(sum(counts[1:]) == counts[0] == 3 for counts in got.values())
    assert got["age"] == (3, 1, 1, 0, 0, 1)
    assert got["annual_income"] == (3, 1, 1, 0, 0, 1)
    assert got["days_since_last_txn"] == (3, 0, 0, 3, 0, 0)
    assert got["customer_segment"] == got["campaign_date"] == got["campaign_response"] == (3, 3, 0, 0, 0, 0)


def test_given_tables(spark, sf_small):
    rows = reports.source_reconciliation(spark, sf_small).collect()
    assert len(rows) == 20 and len({r["customers"] for r in rows}) == 1 and rows[0]["customers"] > 0
