"""Counting, ordering and top-k reports."""

from __future__ import annotations

from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


def group_count(df: DataFrame, keys: Sequence[str], name: str = "trips") -> DataFrame:
    """Rows per group; NULL is a group of its own (a partial and a final hash aggregate)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def order_desc(df: DataFrame, measure: str, keys: Sequence[str]) -> DataFrame:
    """Sort by ``measure`` descending, ties by the keys ascending, NULL last."""
    return df.orderBy(F.col(measure).desc(), *[F.col(k).asc_nulls_last() for k in keys])


def top_k(df: DataFrame, measure: str, keys: Sequence[str], k: int = 10) -> DataFrame:
    """The ``k`` largest groups, ties broken on the keys ascending, NULL last.

    ``orderBy`` followed by ``limit`` plans as ``TakeOrderedAndProject``: each
    task keeps its own top ``k`` and only those rows reach the final merge.
    """
    return order_desc(df, measure, keys).limit(k)


def count_rows(df: DataFrame) -> DataFrame:
    """One row with the number of rows."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def observed(seen: Observation, name: str) -> int:
    """A number counted while rows were written; 0 if there were none.

    Where Spark finds out ahead that nothing is to be written, no task counts,
    and the observation has no row to give.
    """
    try:
        return seen.get[name] or 0
    except Py4JJavaError as error:
        if "AssertionError" not in str(error.java_exception.getClass()):
            raise
        return 0
