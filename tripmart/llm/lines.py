"""Removal of repeated runs of lines, through a suffix array of line numbers.

Lines get numbers, and suffixes (what follows from a line to its document's end)
are ranked by prefix doubling: the rank over ``2 n`` lines is the order of the
pairs of ranks over ``n`` lines, here and ``n`` lines on. Suffixes of one rank
are an interval of the suffix array whose common prefix is at least that long.
A suffix that is alone in its interval repeats nothing and drops out, so each
round handles repeated text only.

A run counts from ``MIN_WORDS`` words on. The shortest such run from each line,
and to each line, lies within two overlapping prefixes whose ranks name it; of
equal runs the first in order of ids stays, and the lines of later copies go.
Together these shortest runs cover every longer repeated run to its last line.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.llm.rows import ROW, in_small_batches, look_up, own_names, tell_apart
from tripmart.operators.keys import dense_keys

MIN_WORDS = 25


def run_lengths(words: list[int], min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Lines in the shortest run of ``min_words`` words from each line on, and up to it; 0 if there is none.

    A line without words counts as one word, so no run is longer than ``min_words`` lines.
    """
    ends = np.cumsum(np.maximum(words, 1))
    starts, lines = ends - np.maximum(words, 1), np.arange(len(ends))
    stop = np.searchsorted(ends, starts + min_words)
    begin = np.searchsorted(starts, ends - min_words, side="right") - 1
    return np.where(stop < len(ends), stop - lines + 1, 0), np.where(begin >= 0, lines - begin + 1, 0)


def numbered_lines(keyed: DataFrame, text: str, min_words: int) -> DataFrame:
    """One row per line: the row key, ``at``, two hashes of the line, and the runs from and to it."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, texts = batch.column(0), batch.column(1).to_pylist()
            for i in range(0, len(texts), 500):
                lines = [(t or "").split("\n") for t in texts[i : i + 500]]
                flat = [x.encode() for doc in lines for x in doc]
                lengths = [run_lengths([len(x.split()) for x in doc], min_words) for doc in lines]
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.take(pa.array(np.repeat(np.arange(i, i + len(lines)), [len(x) for x in lines]))),
                        pa.array(np.concatenate([np.arange(len(x)) for x in lines]), pa.int32()),
                        pa.array(np.array([xxhash.xxh64_intdigest(x, 1) for x in flat], dtype="u8").view("i8")),
                        pa.array(np.array([xxhash.xxh64_intdigest(x, 2) for x in flat], dtype="u8").view("i8")),
                        pa.array(np.concatenate([a for a, _ in lengths]), pa.int32()),
                        pa.array(np.concatenate([b for _, b in lengths]), pa.int32()),
                    ],
                    [ROW, "at", "hash_1", "hash_2", "run_from", "run_to"],
                )

    keyed = in_small_batches(keyed).select(ROW, F.col(text))
    kind = keyed.schema[ROW].dataType.simpleString()
    return keyed.mapInArrow(split, f"{ROW} {kind}, at int, hash_1 long, hash_2 long, run_from int, run_to int")


def rank_repeated(rows: DataFrame, by: list[str], total: int) -> DataFrame:
    """Add ``rank``, the order of ``by`` among its distinct values; rows whose values occur once drop out.

    There are at most ``total`` rows.
    """
    repeated = rows.groupBy(*by).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    return look_up(rows, dense_keys(repeated, "rank", by, scalable=True), by, [ROW, "at"], total).drop(*by)


def suffix_ranks(lines: DataFrame, most_lines: int, total: int) -> DataFrame:
    """``level``, ``rank`` per line that starts a repeated run of ``2 ** level`` lines, up to ``most_lines``."""
    along = Window.partitionBy(ROW).orderBy("at")
    ranks = lines.select(ROW, "at", "rank")
    every, level = ranks.withColumn("level", F.lit(0)), 0
    while 2 ** (level + 1) <= most_lines:
        on = F.max("rank").over(along.rangeBetween(2**level, 2**level))
        pairs = ranks.withColumn("next", on).where("next IS NOT NULL").withColumnRenamed("rank", "this")
        level += 1
        ranks = rank_repeated(pairs, ["this", "next"], total).checkpoint()
        every = every.union(ranks.select(ROW, "at", "rank", F.lit(level)))
    return every


def repeated_runs(docs: DataFrame, row_id: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """Later copies of runs of lines: the row key, ``begin`` and ``end`` (exclusive), from line 0.

    Copies within one document count too; where a copy overlaps its original,
    only the lines after the original belong to it.
    """
    plain, (row_id, text), _ = own_names(docs, row_id, text)
    return repeated_runs_by_key(tell_apart(plain, row_id, text), text, min_words)


def repeated_runs_by_key(keyed: DataFrame, text: str, min_words: int) -> DataFrame:
    """The same for rows that have a key already."""
    lines = numbered_lines(keyed, text, min_words).checkpoint()
    total = lines.count()
    repeated = rank_repeated(lines, ["hash_1", "hash_2"], total).checkpoint()
    ranks = suffix_ranks(repeated, min_words, total)

    runs = repeated.select(ROW, F.col("at").alias("begin"), F.col("run_from").alias("n")).union(
        repeated.select(ROW, F.col("at") - F.col("run_to") + 1, "run_to")
    )
    runs = runs.where("n > 0").distinct().withColumn("level", F.floor(F.log2("n")).cast("int"))
    head = ranks.select(ROW, F.col("at").alias("begin"), "level", F.col("rank").alias("head"))
    tail = ranks.select(ROW, F.col("at").alias("tail_at"), "level", F.col("rank").alias("tail"))
    named = runs.join(head, [ROW, "begin", "level"]).withColumn("tail_at", F.expr("begin + n - CAST(power(2, level) AS INT)"))
    named = named.join(tail, [ROW, "tail_at", "level"]).select(ROW, "begin", "n", "head", "tail").checkpoint()

    first = named.groupBy("n", "head", "tail").agg(F.min(F.struct(ROW, "begin")).alias("first"), F.count(F.lit(1)).alias("_n"))
    later = look_up(named, first.where("_n > 1"), ["n", "head", "tail"], [ROW, "begin"], total)
    same = F.col(ROW) == F.col(f"first.{ROW}")
    begin = F.when(same, F.greatest("begin", F.col("first.begin") + F.col("n"))).otherwise(F.col("begin"))
    return later.select(ROW, begin.alias("begin"), (F.col("begin") + F.col("n")).alias("end")).where("begin < end")


@F.pandas_udf(T.StructType().add("text", "string").add("removed_lines", "integer"))
def without_lines(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
    """The text without the lines in the given ranges, and their number."""
    for texts, cuts in batches:
        out = []
        for text, ranges in zip(texts, cuts):
            if ranges is None or text is None:
                out.append((text, 0))
                continue
            lines = text.split("\n")
            keep = np.ones(len(lines), dtype=bool)
            for r in ranges:
                keep[r["begin"] : r["end"]] = False
            out.append(("\n".join(x for x, k in zip(lines, keep) if k), int((~keep).sum())))
        yield pd.DataFrame(out, columns=["text", "removed_lines"])


def remove_repeated_lines(docs: DataFrame, row_id: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS, removed: str | None = None) -> DataFrame:
    """The documents without later copies of repeated runs, all rows and columns kept.

    Null texts stay null, and a text may end up empty. ``removed`` names a
    column to add for the number of lines removed. Rows that share both id and
    text are copies like any others: one keeps its lines.
    """
    plain, (row_id, text), named = own_names(docs, row_id, text)
    keyed = tell_apart(plain, row_id, text)
    cuts = repeated_runs_by_key(keyed, text, min_words).groupBy(ROW).agg(F.collect_set(F.struct("begin", "end")).alias("_cuts"))
    joined = keyed.join(cuts.hint("shuffle_hash"), ROW, "left").withColumn("_cleaned", without_lines(F.col(text), F.col("_cuts")))
    columns = [F.col("_cleaned.text").alias(text) if c == text else F.col(f"`{c}`") for c in plain.columns]
    added = [F.col("_cleaned.removed_lines").alias(removed)] if removed else []
    return named(joined.select(*columns, *added))
