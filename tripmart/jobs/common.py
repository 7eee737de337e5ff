"""Shared helpers of the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.sources.tables import Warehouse, prior_star, read_parquet_table


def staged(spark: SparkSession, folder: str) -> DataFrame:
    """The staged trip rows (raw text times)."""
    return read_parquet_table(spark, folder, "trip_records")


def stored(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The stored star of an earlier load, by warehouse table name."""
    return prior_star(spark, folder)


def warehouse_with_prior(spark: SparkSession, folder: str) -> Warehouse:
    """A new warehouse holding a copy of the stored star, ready for loads."""
    wh = Warehouse.scratch(spark)
    wh.create_star()
    wh.import_tables(stored(spark, folder))
    return wh


def empty_warehouse(spark: SparkSession) -> Warehouse:
    wh = Warehouse.scratch(spark)
    wh.create_star()
    return wh
