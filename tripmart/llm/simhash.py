"""Near-duplicate groups by SimHash, found through anchor points.

Two fingerprints within ``distance`` bits meet at an anchor. Anchors are the
words of a covering code: every fingerprint has a home anchor within the code's
covering radius, so anything within ``distance`` of it lies within radius plus
``distance`` of the same anchor. Each fingerprint is sent to its home anchor
once, and replicated to every anchor that may be the home of a neighbour; then
homes and replicas are compared per anchor.

The code is a product of perfect codes over separate bits. A neighbour's bits
differ by ``distance`` over all parts together, which keeps the replicas few.
Only distinct fingerprints are compared; equal ones form a group at once,
however many documents share them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.components import components
from tripmart.llm.rows import ROW, in_small_batches, own_names, row_key, tell_apart

SEED = 42

# Perfect codes as (bits, covering radius, generator polynomial): every word lies within the radius of exactly one codeword.
GOLAY = (23, 3, 0b101011100011)
HAMMING = (15, 1, 0b10011)

# Two Golay codes make 2^24 anchors. Beyond about 10^9 distinct fingerprints, add HAMMING: 2^35 anchors, more replicas.
ANCHOR_CODE = (GOLAY, GOLAY)


def simhash(text: str | None, shingle: int = 3) -> int:
    """The 64-bit fingerprint of a text, as a signed integer.

    Words are lower-cased (A-Z) and split at ASCII white space. A shorter text
    is one shingle; one without words, or null, has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    last = ends[shingle - 1 :].tolist() or [len(joined)]
    first = [0, *(ends[: len(last) - 1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[i:j], SEED) for i, j in zip(first, last)), dtype="<u8", count=len(last))
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(last), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, row_id: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """The row key and ``fingerprint`` (signed 64 bits) of every document."""
    return fingerprints_by_key(docs.select(row_key(row_id, text), F.col(f"`{text}`").alias("text")), "text", shingle)


def fingerprints_by_key(keyed: DataFrame, text: str, shingle: int) -> DataFrame:
    """The same for rows that have a key already."""

    @F.pandas_udf("long")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([simhash(t, shingle) for t in batch], dtype="int64")

    return in_small_batches(keyed).select(ROW, of(F.col(text)).alias("fingerprint"))


@cache
def error_patterns(code: tuple[int, int, int], distance: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """What leads from a word to the codewords near it, by the word's syndrome.

    Returns the syndrome of each single bit, and the patterns of at most radius
    plus ``distance`` bits sorted by syndrome, with their excess over the radius
    and, per syndrome and allowed excess, their ranges.
    """
    bits, radius, polynomial = code
    check = polynomial.bit_length() - 1
    single = []
    for b in range(bits):
        rest = 1 << b
        while rest.bit_length() > check:
            rest ^= polynomial << (rest.bit_length() - 1 - check)
        single.append(rest)
    rows = []
    for weight in range(radius + distance + 1):
        for places in combinations(range(bits), weight):
            pattern = syndrome = 0
            for b in places:
                pattern, syndrome = pattern | 1 << b, syndrome ^ single[b]
            rows.append((syndrome, max(0, weight - radius), pattern))
    table = np.array(sorted(rows), dtype=np.int64)
    bounds = np.array([np.searchsorted(table[:, 0] * 64 + table[:, 1], s * 64 + e) for s in range(1 << check) for e in range(distance + 2)])
    return np.array(single), table[:, 2], table[:, 1], bounds.reshape(-1, distance + 2)


def anchors(words: np.ndarray, distance: int, code: tuple = ANCHOR_CODE) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and anchors: all anchors that may be home to a word within ``distance`` of a row's; 0 gives the home."""
    row, anchor = np.arange(len(words)), np.zeros(len(words), dtype=np.int64)
    left, low = np.full(len(words), distance), 0
    for part in code:
        single, patterns, excess, bounds = error_patterns(part, distance)
        own = (words >> low) & ((1 << part[0]) - 1)
        syndrome = np.zeros(len(words), dtype=np.int64)
        for b, s in enumerate(single.tolist()):
            syndrome ^= ((own >> b) & 1) * s
        begin = bounds[syndrome[row], 0]
        many = bounds[syndrome[row], left + 1] - begin
        at = np.repeat(begin - np.cumsum(many) + many, many) + np.arange(many.sum())
        row, anchor, left = np.repeat(row, many), np.repeat(anchor, many), np.repeat(left, many) - excess[at]
        anchor |= (own[row] ^ patterns[at]) << low
        low += part[0]
    return row, anchor


def at_anchors(distinct: DataFrame, distance: int, code: tuple = ANCHOR_CODE) -> DataFrame:
    """``anchor`` and ``fingerprint`` for each anchor within covering radius plus ``distance``."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            every = batch.column(0).to_numpy()
            for i in range(0, len(every), 5000):
                words = every[i : i + 5000]
                row, anchor = anchors(words, distance, code)
                yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(words[row])], ["anchor", "fingerprint"])

    return distinct.select("fingerprint").mapInArrow(send, "anchor long, fingerprint long")


def fingerprint_links(distinct: DataFrame, distance: int = 2, code: tuple = ANCHOR_CODE) -> DataFrame:
    """``a`` < ``b``: every pair of distinct fingerprints within ``distance`` bits, once."""
    homes = at_anchors(distinct, 0, code).select(F.col("anchor").alias("home"), F.col("fingerprint").alias("a"))
    replicas = at_anchors(distinct, distance, code).select("anchor", F.col("fingerprint").alias("b"))
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance
    # There are many replicas to a home, so the homes are what each task holds in memory.
    return replicas.join(homes.hint("shuffle_hash"), (F.col("anchor") == F.col("home")) & (F.col("a") < F.col("b")) & close).select("a", "b")


def near_duplicate_groups(docs: DataFrame, row_id: str = "doc_id", text: str = "text", shingle: int = 3, distance: int = 2) -> DataFrame:
    """The row key, ``fingerprint``, ``root`` and ``component_id`` of every document.

    ``component_id`` is the smallest id reachable over links of at most
    ``distance`` bits; it is null only where no document of the group has an id.
    ``root`` names the group by its smallest fingerprint. Texts without words
    all have fingerprint 0, so they belong to one group.
    """
    return grouped(fingerprints(docs, row_id, text, shingle), distance)


def grouped(marked: DataFrame, distance: int) -> DataFrame:
    """The groups of rows with a key and a fingerprint."""
    marked = marked.checkpoint()
    distinct = marked.groupBy("fingerprint").agg(F.min(f"{ROW}.id").alias("first")).checkpoint()
    linked = components(fingerprint_links(distinct, distance))
    roots = distinct.join(linked, F.col("fingerprint") == F.col("node"), "left").select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    smallest = roots.groupBy("root").agg(F.min("first").alias("component_id"))
    named = roots.join(smallest, "root").select("fingerprint", "root", "component_id")
    return marked.join(named, "fingerprint").select(ROW, "fingerprint", "root", "component_id")


def keep_one_per_group(docs: DataFrame, row_id: str = "doc_id", text: str = "text", shingle: int = 3, distance: int = 2) -> DataFrame:
    """The documents without near duplicates: of each group, the one with the smallest id stays.

    A document without an id stays only where its whole group has none. Of rows
    that share both id and text, one stays at most.
    """
    plain, (row_id, text), named = own_names(docs, row_id, text)
    keyed = tell_apart(plain, row_id, text)
    groups = grouped(fingerprints_by_key(keyed, text, shingle), distance)
    first = F.min(F.struct(F.col(f"{ROW}.id").isNull(), F.col(ROW))).alias("first")
    stay = groups.groupBy("root").agg(first).select(f"first.{ROW}")
    return named(keyed.join(stay, ROW, "left_semi").drop(ROW))
