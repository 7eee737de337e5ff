"""Key lookups: swap business values for surrogate keys, and membership tests.

A dimension's distinct values are stored first and counted. Up to
``BROADCAST_ROWS`` of them are broadcast, so rows are looked up where they are:
a batch is not shuffled on a handful of values, nor do its NULLs meet in one
task. Larger dimensions are left to the planner and adaptive execution.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


BROADCAST_ROWS = 50_000
# Lists of ids are narrow, and rows much wider: up to so many ids are broadcast.
BROADCAST_IDS = 1_000_000


def broadcast_if_small(keys: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Store narrow lookup rows, and mark them for broadcast if there are few."""
    stored = keys.checkpoint()
    return F.broadcast(stored) if stored.limit(rows + 1).count() <= rows else stored


def ids_of(rows: DataFrame, col: str = "ride_id") -> DataFrame:
    """The distinct ids of ``rows``, stored, and marked for broadcast unless there are very many."""
    return broadcast_if_small(rows.select(col).distinct(), BROADCAST_IDS)


def lowest_key(dim: DataFrame, value: str, key: str) -> DataFrame:
    """One row per business value with its lowest key (a value stored twice uses the first)."""
    return dim.groupBy(value).agg(F.min(key).alias(key))


def stored_keys(dim: DataFrame, value: str, key: str) -> DataFrame:
    """The lowest key of each value of a dimension, ready for any number of lookups."""
    return broadcast_if_small(lowest_key(dim, value, key))


def lookup(
    df: DataFrame,
    dim: DataFrame,
    left_on: str,
    right_on: str,
    key: str,
    out: str,
    how: str = "left",
    null_matches: bool = True,
) -> DataFrame:
    """Add ``out``, the key of the dimension row whose ``right_on`` equals ``left_on``.

    ``null_matches=True`` pairs NULL with a NULL member (``<=>``);
    ``False`` uses SQL equality, so NULL never finds a member. ``how`` is
    ``left`` (unmatched rows get NULL) or ``inner`` (unmatched rows drop out).
    """
    return lookup_stored(df, stored_keys(dim, right_on, key), left_on, out, how, null_matches)


def lookup_stored(df: DataFrame, keys: DataFrame, left_on: str, out: str, how: str = "left", null_matches: bool = True) -> DataFrame:
    """As :func:`lookup`, with what :func:`stored_keys` returned for the dimension."""
    tmp = f"__{out}_value"
    keys = keys.toDF(tmp, out)
    cond = F.col(left_on).eqNullSafe(F.col(tmp)) if null_matches else F.col(left_on) == F.col(tmp)
    return df.join(keys, cond, how).drop(tmp)


def null_member_key(dim: DataFrame, value: str, key: str) -> Column:
    """The lowest key of the NULL member of a dimension, as a literal (NULL if absent)."""
    k = dim.where(F.col(value).isNull()).agg(F.min(key)).first()[0]
    return F.lit(k).cast("long")


def lookup_large(
    df: DataFrame,
    dim: DataFrame,
    left_on: str,
    right_on: str,
    key: str,
    out: str,
    null_key: Column,
) -> DataFrame:
    """Null-safe left lookup against a fact-sized dimension such as time.

    Non-NULL values take part in a shuffle join on plain equality. NULL values
    get ``null_key`` from a literal instead of joining, so they neither meet a
    build side nor skew one join partition with every NULL row.
    """
    tmp = f"__{out}_value"
    keys = lowest_key(dim.where(F.col(right_on).isNotNull()), right_on, key).select(
        F.col(right_on).alias(tmp), F.col(key).alias(out)
    )
    joined = df.join(keys, F.col(left_on) == F.col(tmp), "left").drop(tmp)
    return joined.withColumn(out, F.when(F.col(left_on).isNull(), null_key).otherwise(F.col(out)))


def anti_join_new(df: DataFrame, existing: DataFrame, left_on: str, right_on: str | None = None, null_matches: bool = True) -> DataFrame:
    """Rows of ``df`` whose value is not in ``existing`` (NULL equal to NULL by default)."""
    r = right_on or left_on
    tmp = "__existing_value"
    ex = existing.select(F.col(r).alias(tmp)).distinct()
    cond = F.col(left_on).eqNullSafe(F.col(tmp)) if null_matches else F.col(left_on) == F.col(tmp)
    return df.join(ex, cond, "left_anti")


def present_in(df: DataFrame, big: DataFrame, col: str) -> DataFrame:
    """Distinct values of ``df.col`` that occur in ``big.col``.

    The batch side is the build side of a semi join, so a batch much smaller
    than ``big`` is broadcast and ``big`` is scanned once without a shuffle.
    """
    batch = df.select(col).where(F.col(col).isNotNull()).distinct()
    return big.select(col).join(batch, col, "left_semi").distinct()


def skip_present(df: DataFrame, big: DataFrame, col: str) -> DataFrame:
    """Rows of ``df`` whose ``col`` value does not occur in ``big``."""
    return df.join(present_in(df, big, col), col, "left_anti")


def value_range(df: DataFrame, cols: list[str]) -> tuple | None:
    """The smallest and largest non-NULL value over ``cols`` (one aggregate), or None if all are NULL."""
    lows, highs = [F.min(c) for c in cols], [F.max(c) for c in cols]
    low = lows[0] if len(cols) == 1 else F.least(*lows)
    high = highs[0] if len(cols) == 1 else F.greatest(*highs)
    row = df.agg(low, high).first()
    return None if row[0] is None else (row[0], row[1])


def _literal(v) -> Column:
    if isinstance(v, datetime.datetime):
        return F.lit(v.isoformat(sep=" ")).cast("timestamp_ntz")
    return F.lit(v)


def within(col: str, bounds: tuple | None, keep_null: bool = False) -> Column:
    """``col`` between the bounds (a filter Spark pushes down to the Parquet scan), optionally or NULL."""
    cond = F.lit(False) if bounds is None else F.col(col).between(_literal(bounds[0]), _literal(bounds[1]))
    return cond | F.col(col).isNull() if keep_null else cond
