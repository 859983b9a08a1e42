"""Reading the warehouse customer table through any Spark data source.

The warehouse extract is a plain `spark.read`: the format and its options come from the
caller, so the same job reads a JDBC database, a Parquet or Delta export, or a vendor
connector available on the cluster. For JDBC, a `query` runs at the source (filters in
it are pushed down as written); a `dbtable` with `partition_column` and bounds is read by
`num_partitions` parallel range queries instead of one connection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def warehouse_scan(
    spark: SparkSession,
    source_format: str,
    options: dict[str, str] | None = None,
    query: str | None = None,
    path: str | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """The warehouse table as a DataFrame; all columns as the source defines them."""
    reader = spark.read.format(source_format).options(**(options or {}))
    if query is not None:
        reader = reader.option("query", query)
    if partition_column is not None:
        if None in (lower_bound, upper_bound, num_partitions):
            raise ValueError("A partitioned read needs lower_bound, upper_bound and num_partitions")
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    return reader.load(path) if path is not None else reader.load()
