"""Relational database tables over JDBC.

Reads are split on a numeric or time column so that every executor reads a
slice; writes go in batches. Connection options (URL, driver, user, password)
come from the caller.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def jdbc_read(
    spark: SparkSession,
    url: str,
    table: str,
    options: Mapping[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: str | None = None,
    upper_bound: str | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read a table; zone-less timestamps come back as ``timestamp_ntz``."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).option("preferTimestampNTZ", "true")
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    if partition_column:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", str(num_partitions or 8))
        )
    return reader.load()


def jdbc_append(df: DataFrame, url: str, table: str, options: Mapping[str, str] | None = None, batch_size: int = 10000) -> None:
    """Append rows in batches; the table is created with the default type mapping if absent."""
    writer = df.write.format("jdbc").mode("append").option("url", url).option("dbtable", table).option("batchsize", str(batch_size))
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save()
