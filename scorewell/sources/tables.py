"""Readers for the customer, model and run-request tables.

Tables are Parquet datasets named `<folder>/<name>.parquet`. Readers only build plans;
Catalyst pushes later filters and column choices into the scans.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from scorewell.sources.warehouse import warehouse_scan

CAMPAIGN_CUSTOMERS = "campaign_customers"
LEGACY_EXPORT = "legacy_customer_export"
MODEL_REGISTRY = "model_registry"
MODEL_NODES = "model_nodes"
RUN_REQUESTS = "run_requests"


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One named Parquet table from `folder`."""
    return spark.read.parquet(table_path(folder, name))


def campaign_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The warehouse customer table, read from its Parquet export."""
    return warehouse_scan(spark, "parquet", path=table_path(folder, CAMPAIGN_CUSTOMERS))


def legacy_export(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, LEGACY_EXPORT)


def model_registry(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, MODEL_REGISTRY)


def model_nodes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, MODEL_NODES)


def run_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, RUN_REQUESTS)
