"""Telling rows apart when ids can be null or repeat."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.operators.keys import dense_keys

# The key column that operators add while they work, on columns with names of their own.
ROW = "_row"


def own_names(docs: DataFrame, *names: str) -> tuple[DataFrame, list[str], Callable[[DataFrame], DataFrame]]:
    """The rows under column names that clash with none an operator adds.

    Returns them, what the given columns are called now, and a function that
    gives a result's columns the input's names back.
    """
    now = [f"c{i}" for i in range(len(docs.columns))]
    before = dict(zip(now, docs.columns))
    return docs.toDF(*now), [now[docs.columns.index(n)] for n in names], lambda out: out.toDF(*(before.get(c, c) for c in out.columns))


def row_key(row_id: str, text: str) -> Column:
    """The id and a hash of the text in one struct.

    A struct is never null itself, and its null fields compare as equal, so
    plain joins and groupings on it lose no row.
    """
    return F.struct(F.col(f"`{row_id}`").alias("id"), F.xxhash64(F.col(f"`{text}`")).alias("hash")).alias(ROW)


def small(table: DataFrame, rows: int = 100_000) -> DataFrame:
    """Mark a stored table of narrow rows for broadcast if it has at most so many; larger ones are joined as the planner sees fit."""
    return F.broadcast(table) if table.limit(rows + 1).count() <= rows else table


def look_up(rows: DataFrame, table: DataFrame, by: list[str], spread_by: list[str], total: int) -> DataFrame:
    """Join rows to a table with one row per key, evenly even where one key has a third of the rows.

    ``table`` holds in ``_n`` how many of the ``total`` rows have its key. Keys
    with over a ten-thousandth of them are ten thousand at most, so those are
    broadcast, and their rows are dealt out by ``spread_by``; the rest is joined
    by key. Rows without a match drop out.
    """
    often = max(100, total // 10_000)
    found = F.struct(*(c for c in table.columns if c not in (*by, "_n")))
    hot = table.where(F.col("_n") > often).select(*by, found.alias("_hot"))
    # Always 0, but not a literal: Spark would drop that from the join's keys, and deal rows out by ``by`` alone.
    cold = table.where(F.col("_n") <= often).select(*by, F.least("_n", F.lit(0)).cast("int").alias("_deal"), found.alias("_cold"))
    deal = F.when(F.col("_hot").isNull(), 0).otherwise(1 + F.pmod(F.hash(*spread_by), F.lit(1_000_000)))
    joined = rows.join(F.broadcast(hot), by, "left").withColumn("_deal", deal).join(cold, [*by, "_deal"], "left")
    return joined.withColumn("_found", F.coalesce("_hot", "_cold")).where("_found IS NOT NULL").select(*rows.columns, "_found.*")


def tell_apart(docs: DataFrame, row_id: str, text: str) -> DataFrame:
    """The same rows with a key of their own in ``ROW``: id, hash of the text, and ``copy``.

    ``copy`` is 0 where no other row shares id and text. Rows that do are
    numbered and stored, so each keeps its number however often it is read; the
    rest need no storing.
    """
    keyed = docs.withColumn(ROW, row_key(row_id, text))
    shared = keyed.groupBy(ROW).count().where("count > 1").select(ROW).checkpoint()
    numbered = lambda rows, copy: rows.withColumn(ROW, F.struct(f"{ROW}.id", f"{ROW}.hash", copy.cast("long").alias("copy")))
    if shared.isEmpty():
        return numbered(keyed, F.lit(0))
    shared = small(shared)
    copies = keyed.join(shared, ROW, "left_semi").withColumn("_at", F.monotonically_increasing_id())
    copies = dense_keys(copies, "_copy", [f"{ROW}.id", f"{ROW}.hash", "_at"], scalable=True)
    alone = numbered(keyed.join(shared, ROW, "left_anti"), F.lit(0))
    return alone.unionByName(numbered(copies, F.col("_copy")).select(*alone.columns))


TEXTS_PER_BATCH = 500


def in_small_batches(docs: DataFrame) -> DataFrame:
    """The same rows, with at most ``TEXTS_PER_BATCH`` of them sent to Python at once from now on.

    Spark's own bound of 10,000 rows suits narrow rows; so many long texts would
    fill a task's memory several times over. A smaller bound of the session stays.
    """
    conf, name = docs.sparkSession.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(conf.get(name)) <= TEXTS_PER_BATCH:
        conf.set(name, str(TEXTS_PER_BATCH))
    return docs
