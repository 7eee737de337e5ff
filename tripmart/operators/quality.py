"""Integrity checks that return the violating rows instead of rejecting a write.

Parquet tables cannot declare keys, so uniqueness, primary, foreign key,
not-null and length constraints become jobs that run before an append.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Values of ``col`` held by more than one row; NULLs never conflict."""
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
    )


def check_primary_key(df: DataFrame, cols: Sequence[str], distinct_of: str | None = None) -> DataFrame:
    """Key combinations held by more than one row, plus every combination with a NULL."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    if distinct_of:
        aggs.append(F.countDistinct(distinct_of).alias("rides"))
    has_null = None
    for c in cols:
        cond = F.col(c).isNull()
        has_null = cond if has_null is None else has_null | cond
    return df.groupBy(*cols).agg(*aggs).where((F.col("rows") > 1) | has_null)


def check_foreign_keys(fact: DataFrame, references: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Non-NULL fact keys with no dimension row: ``(key_column, key_value, orphan_rows)``.

    Each key is first counted per value in the fact (a partial aggregate), so
    the anti join only sees one row per distinct key value.
    """
    parts = []
    for fk, (dim, pk) in references.items():
        counted = fact.where(F.col(fk).isNotNull()).groupBy(F.col(fk).alias("key_value")).agg(
            F.count(F.lit(1)).alias("orphan_rows")
        )
        keys = dim.select(F.col(pk).alias("key_value")).where(F.col("key_value").isNotNull()).distinct()
        orphans = counted.join(keys, "key_value", "left_anti")
        parts.append(orphans.select(F.lit(fk).alias("key_column"), "key_value", "orphan_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_not_null(df: DataFrame, cols: Sequence[str], id_cols: Sequence[str]) -> DataFrame:
    """One row per (row id, column) where a required column is NULL."""
    stacked = df.select(
        *id_cols,
        F.inline(F.array(*[F.struct(F.lit(c).alias("key_column"), F.col(c).isNull().alias("missing")) for c in cols])),
    )
    return stacked.where("missing").select(*id_cols, "key_column")


def check_length(df: DataFrame, limits: Mapping[str, int]) -> DataFrame:
    """Distinct ``(column_name, value, max_length, length)`` longer than the limit, in characters."""
    stacked = df.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col(c).cast("string").alias("value"),
                        F.lit(n).alias("max_length"),
                    )
                    for c, n in limits.items()
                ]
            )
        )
    )
    return (
        stacked.withColumn("length", F.char_length("value"))
        .where(F.col("length") > F.col("max_length"))
        .distinct()
    )
