"""Quality rules kept as a ledger of bits.

Each rule is evaluated once per document. The ledger stores the measurements and
one bit per failed rule, so a policy (a named set of rules) is applied, changed
or compared later without reading a text again. Policies are versioned: a new
one gets a new name and old ones stay.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.llm.rows import in_small_batches

WHITE_SPACE = " \t\n\r\x0b\x0c"
SYMBOLS = "#*$%&|<>"
WINDOW = 8

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper_words", "n_lines"]

# Rule name: the condition under which a document fails it. A rule's bit is its place here; new rules go last.
RULES: dict[str, Column | str] = {
    "few_words": "n_words < 20",
    "repeated_windows": "100 * n_repeat_words > 30 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "upper_case": "100 * n_upper_words > 50 * n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
}

POLICIES: dict[str, list[str]] = {
    "base-1": ["few_words", "repeated_windows"],
    "web-1": ["few_words", "repeated_windows", "symbols", "upper_case", "repeated_lines", "word_length"],
}


def repeated_window_words(words: list[bytes], window: int = WINDOW) -> int:
    """How many words lie in a run of ``window`` words that the text holds twice or more.

    Runs are named exactly: words get numbers, then each pair of neighbouring
    runs gets the number of the run twice as long. ``window`` is a power of two.
    """
    if len(words) <= window:
        return 0
    numbers: dict[bytes, int] = {}
    names = np.array([numbers.setdefault(w, len(numbers)) for w in words], dtype=np.int64)
    step = 1
    while step < window:
        pairs = names[:-step] * (names.max() + 1) + names[step:]
        distinct, names = np.unique(pairs, return_inverse=True)
        if len(distinct) == len(pairs):
            return 0
        step *= 2
    repeated = np.bincount(names)[names] > 1
    return int(np.count_nonzero(np.convolve(repeated, np.ones(window, dtype=np.int64))))


def measure_text(text: str | None) -> tuple[int, ...]:
    """The measurements of one text, in the order of ``MEASURES``; null counts as empty."""
    text = text or ""
    words = text.encode().split()
    lines = [x for x in text.split("\n") if x.strip(WHITE_SPACE)]
    return (
        len(words),
        len(text) - sum(map(text.count, WHITE_SPACE)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_window_words(words),
        sum(w.isupper() and len(w) > 1 for w in words),
        len(lines),
    )


@F.pandas_udf(T.StructType([T.StructField(m, T.LongType()) for m in MEASURES]))
def measure(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for batch in texts:
        yield pd.DataFrame([measure_text(t) for t in batch], columns=MEASURES, dtype="int64")


def rule_bits(names: list[str]) -> int:
    """The bits of the named rules."""
    order = list(RULES)
    return sum(1 << order.index(n) for n in names)


def quality_ledger(docs: DataFrame, row_id: str = "doc_id", text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The ledger: id, measurements and ``failed_rules``, one row per document.

    ``keep`` names input columns to carry along; they must not bear the name of
    a measurement. Null and empty texts have zero words and fail ``few_words``.
    """
    kept = keep if keep is not None else [row_id]
    measured = in_small_batches(docs).select(*(F.col(f"`{c}`") for c in kept), measure(F.col(text)).alias("_measured")).select(*(F.col(f"`{c}`") for c in kept), "_measured.*")
    bits = F.lit(0).cast("long")
    for name, fails in RULES.items():
        bits = bits.bitwiseOR(F.when(F.expr(fails), F.lit(rule_bits([name]))).otherwise(F.lit(0)).cast("long"))
    return measured.withColumn("failed_rules", bits)


def fails_policy(policy: str) -> Column:
    """Whether a ledger row fails any rule of the policy."""
    return F.col("failed_rules").bitwiseAND(F.lit(rule_bits(POLICIES[policy]))) != 0


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """Per rule of a policy: documents that fail it, and those that only it rejects.

    The ledger shrinks to a count per set of failed rules first, so every rule
    reads a few rows.
    """
    bits = F.col("failed_rules").bitwiseAND(F.lit(rule_bits(POLICIES[policy])))
    sets = ledger.groupBy(bits.alias("bits")).agg(F.count(F.lit(1)).alias("n"))
    rules = F.explode(F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(rule_bits([r])).cast("long").alias("bit")) for r in POLICIES[policy])))
    failed = F.col("bits").bitwiseAND(F.col("r.bit")) != 0
    return sets.select("bits", "n", rules.alias("r")).groupBy("r.rule").agg(
        F.coalesce(F.sum(F.when(failed, F.col("n"))), F.lit(0)).alias("failed"),
        F.coalesce(F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n"))), F.lit(0)).alias("rejected_by_it_alone"),
    )


def filter_by_policy(docs: DataFrame, policy: str = "web-1", text: str = "text") -> DataFrame:
    """The documents that pass every rule of the policy, with the input's columns."""
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("_row")
    ledger = quality_ledger(docs.select(row, F.col(text).alias("_text")), text="_text", keep=["_row"])
    return ledger.where(~fails_policy(policy)).select("_row.*")
