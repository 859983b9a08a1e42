"""Distinct values of features that are spread over tasks."""

import pyarrow as pa
from pyspark.sql import functions as F

from scorewell.operators import profiling


def test_values_met_in_several_tasks_count_once(spark):
    ids = spark.range(0, 12000, 1, 6)
    df = ids.select(
        (F.col("id") % 5000 - 2500.0).alias("a"),
        F.when(F.col("id") % 3 == 0, F.lit(float("nan"))).when(F.col("id") % 3 == 1, F.lit(-0.0)).otherwise(F.lit(0.0)).alias("b"),
        F.lit(None).cast("int").alias("c"),
    )
    found = {r["feature"]: tuple(r)[1:] for r in profiling.feature_profile(df, ["a", "b", "c"]).collect()}
    assert found["a"] == (12000, 0, 0, -2500.0, 2499.0, sum(i % 5000 - 2500 for i in range(12000)) / 12000, 5000)
    assert found["b"] == (12000, 0, 4000, 0.0, 0.0, 0.0, 1)
    assert found["c"] == (12000, 12000, 0, None, None, None, 0)


def test_a_task_hands_on_few_rows_however_many_values_it_meets():
    batch = pa.RecordBatch.from_pydict({"v0": pa.array([k / 7 for k in range(50000)])})
    handed_on = sum(b.num_rows for b in profiling._distinct_parts(iter([batch])))
    assert handed_on <= profiling.VALUE_PARTS + 1
