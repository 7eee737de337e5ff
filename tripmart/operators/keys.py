"""Dense surrogate keys that continue across loads.

A key is ``base + n`` with ``n = 1, 2, ...`` over the rows in business-key
order, NULL last. For dimensions with a bounded domain (rider, bike, station)
a global window is cheap. For fact-sized inputs (instants, fact rows) a global
window would run in one task, so rows are range-partitioned on the order,
numbered within each partition, and offset by the counts of the partitions
before them. The numbered rows are checkpointed to the session's checkpoint
directory first, so the counts and the numbering see exactly the same
partitions even if tasks are retried or executors are lost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_POS_BITS = 33


def _order(cols: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in cols]


def base_key(stored: DataFrame | None, key: str) -> Column:
    """The largest stored key, or 0 for an empty or absent table, as a literal."""
    if stored is None:
        return F.lit(0).cast("long")
    top = stored.agg(F.max(key)).first()[0]
    return F.lit(int(top or 0)).cast("long")


def dense_keys(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    base: Column | int = 0,
    scalable: bool = False,
    partitions: int | None = None,
) -> DataFrame:
    """Number the rows of ``df`` ``base + 1, base + 2, ...`` in ``order`` (ascending, NULL last).

    ``order`` must be a total order on the rows (for example a business key),
    so that the numbering is repeatable. ``scalable=True`` avoids the
    single-task window; use it when ``df`` can grow with the fact.
    """
    b = F.lit(base).cast("long") if isinstance(base, int) else base
    if not scalable:
        w = Window.orderBy(*_order(order))
        return df.withColumn(key, b + F.row_number().over(w).cast("long"))

    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    numbered = (
        df.repartitionByRange(n, *_order(order))
        .sortWithinPartitions(*_order(order))
        .withColumn("__mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright(F.col("__mid"), _POS_BITS)
    pos = F.col("__mid").bitwiseAND(F.lit((1 << _POS_BITS) - 1))
    numbered = numbered.withColumn("__part", part).withColumn("__pos", pos)
    counts = numbered.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per range partition: the size is bounded by ``n``.
    offsets = counts.select("__part", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off"))
    return (
        numbered.join(F.broadcast(offsets), "__part")
        .withColumn(key, b + F.col("__off") + F.col("__pos") + F.lit(1))
        .drop("__mid", "__part", "__pos", "__off")
    )
