"""Importance resampling: draw the documents that look most like a target.

A text's features are its runs of words, dealt to buckets by their checksums.
Each bucket's gain is how much commoner it is in the target than in the corpus,
and a document weighs the sum of its features' gains. Gumbel noise on top makes
the best scores a random draw in proportion to the weights.

Checksums of all runs come from one scan of a text whose words are separated by
single spaces: the scan stores the running CRC at each word. A CRC is linear
over GF(2), so moving the CRC of what comes before a run along by the run's
length and cancelling it leaves the CRC of the run alone.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.rows import in_small_batches
from tripmart.operators.keys import dense_keys

BUCKETS = 10_000
# What is not part of a word becomes a space; only A-Z are lower-cased.
PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def zero_shift(power: int) -> np.ndarray:
    """Tables (one per byte of a CRC) that move a CRC along by ``2 ** power`` zero bytes."""
    bits = np.uint32(1) << np.arange(32, dtype=np.uint32)
    moved = bits.copy()
    for _ in range(8):
        moved = (moved >> np.uint32(1)) ^ np.where(moved & np.uint32(1), np.uint32(0xEDB88320), np.uint32(0))
    # Twice as far is the same linear map applied to its own images.
    for _ in range(power):
        moved = np.bitwise_xor.reduce(np.where(moved[:, None] & bits, moved, np.uint32(0)), axis=1)
    return np.array([np.bitwise_xor.reduce(np.where(np.arange(256)[:, None] >> np.arange(8) & 1, moved[i : i + 8], np.uint32(0)), axis=1) for i in (0, 8, 16, 24)])


SHIFTS = [zero_shift(p) for p in range(32)]


def move(crc: np.ndarray, by: np.ndarray) -> np.ndarray:
    """Each CRC moved along by so many bytes."""
    crc = crc.copy()
    for power in range(int(by.max(initial=0)).bit_length()):
        at = np.flatnonzero(by >> power & 1)
        c, tables = crc[at], SHIFTS[power]
        crc[at] = tables[0][c & 255] ^ tables[1][c >> 8 & 255] ^ tables[2][c >> 16 & 255] ^ tables[3][c >> 24]
    return crc


def run_checksums(texts: list[str | None], longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """CRC-32 of every run of 1 to ``longest`` words, the number of its text, and the words per text."""
    words = [(t or "").encode().translate(PLAIN).split() for t in texts]
    counts = np.fromiter(map(len, words), "i8", len(words))
    flat = [w + b" " for doc in words for w in doc]
    # Running CRCs over all texts in a row; a run lies within one text, so what comes before it cancels out alike.
    starts = np.fromiter(accumulate(flat, lambda crc, w: zlib.crc32(w, crc), initial=0), "u4", len(flat) + 1)
    ends = np.fromiter(accumulate(map(len, flat), initial=0), "i8", len(flat) + 1)
    text_of = np.repeat(np.arange(len(texts)), counts)
    found, owner = [], []
    for n in range(1, longest + 1):
        first = np.flatnonzero(text_of[: len(flat) - n + 1] == text_of[n - 1 :]) if len(flat) >= n else np.zeros(0, dtype="i8")
        # The running CRC includes the space after the run.
        with_space = starts[first + n] ^ move(starts[first], ends[first + n] - ends[first])
        found.append(without_last_space(with_space))
        owner.append(text_of[first])
    return np.concatenate(found), np.concatenate(owner), counts


def without_last_space(crc: np.ndarray) -> np.ndarray:
    """The CRC of the same bytes without the space at their end."""
    state = ~crc
    index = BY_TOP[state >> 24]
    return ~(((state ^ BYTE_TABLE[index]) << np.uint32(8)) | (index ^ np.uint32(32)))


BYTE_TABLE = SHIFTS[0][0]
BY_TOP = np.argsort(BYTE_TABLE >> 24).astype("u4")


def importance_scores(
    docs: DataFrame,
    target: DataFrame,
    row_id: str = "doc_id",
    text: str = "text",
    target_text: str = "text",
    longest: int = 1,
    buckets: int = BUCKETS,
    min_words: int = 20,
    percent: int = 10,
    seed: int = 2024,
) -> DataFrame:
    """Every document's id, ``n_features``, ``weight``, ``score`` and ``rank``.

    ``rank`` counts from 1, best score first, ties to smaller ids, over the drawn
    ``percent`` of the documents with ``min_words`` words or more; the others
    have none. Null texts have no words and weigh nothing. Null ids share one
    chance and come last among ties; repeated rows are ranked one by one. An
    empty target counts as one that has every bucket equally often.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, dtype="i8")
        for batch in batches:
            total += np.bincount(run_checksums(batch["text"].tolist(), longest)[0] % buckets, minlength=buckets)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": used, "n": total[used]})

    def features(rows: DataFrame, column: str) -> np.ndarray:
        """Features per bucket: the driver gets one number for each bucket."""
        table = rows.select(F.col(f"`{column}`").alias("text")).mapInPandas(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
        out = np.zeros(buckets)
        for r in table.collect():
            out[r.bucket] = r.n
        return out

    docs = in_small_batches(docs)
    s, t = features(docs, text), features(target, target_text)
    gains = np.floor(1000 * np.log((t + 1) * (s.sum() + buckets) / ((s + 1) * (t.sum() + buckets)))).astype("i8")

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found, owner, counts = run_checksums(batch["text"].tolist(), longest)
            weight = np.zeros(len(batch), dtype="i8")
            np.add.at(weight, owner, gains[found % buckets])
            yield pd.DataFrame({"id": batch["id"], "n_words": counts, "n_features": np.bincount(owner, minlength=len(batch)), "weight": weight})

    kind = docs.select(F.col(f"`{row_id}`").alias("id"))
    texts = docs.select(F.col(f"`{row_id}`").cast("string").alias("id"), F.col(f"`{text}`").alias("text"))
    weighed = texts.mapInPandas(weigh, "id string, n_words long, n_features long, weight long")
    part = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce("id", F.lit(""))), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((part + 0.5) / 4294967296.0)))
    scored = weighed.select(F.col("id").cast(kind.schema["id"].dataType).alias("id"), "n_words", "n_features", "weight", (F.col("weight") + noise).alias("score")).checkpoint()

    drawn = scored.where(F.col("n_words") >= min_words).count() * percent // 100
    able = dense_keys(scored.where(F.col("n_words") >= min_words).withColumn("falling", -F.col("score")), "rank", ["falling", "id", "n_features"], scalable=True)
    ranked = able.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank"))).drop("falling")
    others = scored.where(F.col("n_words") < min_words).withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(others).select(F.col("id").alias(row_id), "n_features", "weight", "score", "rank")
