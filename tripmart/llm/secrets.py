"""Secret scan with a random forest that removes false positives.

Long tokens with a digit in them are candidates, and so are passwords in URLs and
whatever is assigned to a credential's name, however short. Most are harmless:
card or order numbers, checksums, names with numbers. A random forest tells
secrets from the rest by the candidate's length, how its characters change kind,
how much of it dictionary words cover, the path it was found under, and the words
beside it. It is trained from findings that people have labelled, or that
``evidence`` labels where the text around them leaves no doubt.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.rows import in_small_batches

CANDIDATE = re.compile(r"[A-Za-z0-9_\-/+=]{16,}")
# A name before a long value, as in session=0123456789abcdef; "=" at the end is padding.
LEADING_NAME = re.compile(r"[A-Za-z_][\w-]*=(?=[^=].{15})")
# A credential's name and what stands between it and its value.
ASSIGNED = (
    r"(?i)(?:token|secret|password|passwd|pwd|passphrase|credentials?|(?:api|access|private|secret)[_-]?key)"
    r"[\"']?[ \t]*(?:=>|=+|:=?(?!:))[ \t]*"
)
# The part of a URL before the password in it, as in postgres://user:password@host.
URL_USER = r"(?<![A-Za-z0-9+.-])[A-Za-z][A-Za-z0-9+.-]*://[^\s:/@\"']*:"
URL_PASSWORD = r"[^\s/?#\"']+"
# A sentence that goes on, or ends, after a colon: "Forgot your password: click here."
SENTENCE = r"(?<=:[ \t])[^\W\d_]++(?:[.!?](?!\S)|,?[ \t]+[^\W\d_]++(?![\w-]*[ \t]*[:=]))"
VALUE = rf"""(?:"([^"\n]+)"|'([^'\n]+)'|(?!{SENTENCE})([^\s"']\S*))"""
NAMED = re.compile(ASSIGNED + VALUE)
# The same, and passwords in URLs; slower, so only for texts that hold a URL.
NAMED_OR_IN_URL = re.compile(rf"""{ASSIGNED}(?!["']?{URL_USER}{URL_PASSWORD}@){VALUE}|{URL_USER}({URL_PASSWORD})@""")
WORD = re.compile(r"[^\W\d_]+")

# What stands in place of a value: a literal of a programming language, a placeholder, a call or an index.
CODE = r"(?i)^(?:null|none|true|false|[$<{].*|.*[(\[].*[)\]]?)$"
PLAIN_WORDS = r"^(?:\p{Lu}?\p{Ll}+|\p{Lu}+)(?:[ '-]\p{L}+)*[.!?]?$"
HARMLESS_NAME = r"(?i)\b(?:checksum|sha\d*|md5|digest|commit|uuid|order|invoice|card|phone|isbn)\b[^\n]{0,12}$"

CONTEXT = 48
KINDS = 5
HASHED_WORDS = 32
HASHED_PATHS = 8

# A forest needs no more labelled findings than this; a sample of so many is drawn from larger sets.
MOST_LABELLED = 20_000
# Words of the dictionary: the most frequent ones beside the labelled findings.
DICTIONARY_WORDS = 5_000


def spans(text: str) -> Iterator[tuple[int, int]]:
    """Where the candidates of a text begin and end, in order."""
    done = 0
    for m in [*(NAMED_OR_IN_URL if "://" in text else NAMED).finditer(text), None]:
        for c in CANDIDATE.finditer(text, done, m.start() if m else len(text)):
            if any(map(str.isdigit, c[0])):
                name = LEADING_NAME.match(c[0])
                yield c.start() + (name.end() if name else 0), c.end()
        if m:
            value = m[3].rstrip(",;.)]}\"'") if m.lastindex == 3 else m[m.lastindex]
            done = m.start(m.lastindex) + len(value)
            if value:
                yield m.start(m.lastindex), done


def find_candidates(docs: DataFrame, row_id: str = "doc_id", text: str = "text", path: str = "source") -> DataFrame:
    """One row per candidate: ``id``, ``path``, ``start`` (character, from 0), ``candidate``, ``before`` and ``after``.

    Null and empty texts have none. Equal candidates in one text are separate rows.
    """
    chosen = in_small_batches(docs).select(F.col(row_id).alias("id"), F.col(path).cast("string").alias("path"), F.col(text).alias("text"))
    kind = chosen.schema["id"].dataType.simpleString()

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [
                (i, p, start, t[start:end], t[max(0, start - CONTEXT) : start], t[end : end + CONTEXT])
                for i, p, t in zip(batch["id"], batch["path"], batch["text"]) if t
                for start, end in spans(t)
            ]
            yield pd.DataFrame(rows, columns=["id", "path", "start", "candidate", "before", "after"])

    return chosen.mapInPandas(scan, f"id {kind}, path string, start int, candidate string, before string, after string")


def evidence() -> Column:
    """1 for secrets, 0 for harmless findings, null where the text around a finding does not tell.

    Values of a credential's name and passwords in URLs are secrets, but for code
    and placeholders in their place. Ordinary words there may be either, so they
    get no label. Plain numbers are harmless, and so is what follows the name of
    a checksum or number.
    """
    found, before = F.col("candidate"), F.col("before")
    named = before.rlike(ASSIGNED + r"[\"']?$") | (before.rlike(URL_USER + "$") & F.col("after").startswith("@"))
    quoted = before.rlike(r"[\"']$")
    return (
        F.when(named & found.rlike(PLAIN_WORDS) & (quoted | ~found.rlike(CODE)), None)
        .when(named & (quoted | ~found.rlike(CODE)), 1)
        .when(named | found.rlike(r"^[0-9-]+$") | before.rlike(HARMLESS_NAME), 0)
    )


def character_kind(c: str) -> int:
    return 0 if c.isdigit() else 1 if c in "abcdefABCDEF" else 2 if c.islower() else 3 if c.isupper() else 4


def covered(candidate: str, dictionary: frozenset[str]) -> float:
    """The share of a candidate's characters that dictionary words of three letters or more cover."""
    low, at, held = candidate.lower(), 0, 0
    while at < len(low):
        word = next((n for n in range(min(12, len(low) - at), 2, -1) if low[at : at + n] in dictionary), 0)
        held += word
        at += word or 1
    return held / len(low)


def features(candidate: str, before: str, after: str, path: str | None, dictionary: frozenset[str]) -> list[float]:
    """The numbers that the forest sees of one finding."""
    kinds = np.array([character_kind(c) for c in candidate])
    changes = np.bincount(kinds[:-1] * KINDS + kinds[1:], minlength=KINDS * KINDS) / max(1, len(kinds) - 1)
    beside = np.zeros(HASHED_WORDS)
    for word in [*WORD.findall(before.lower())[-2:], *WORD.findall(after.lower())[:1]]:
        beside[crc32(word.encode()) % HASHED_WORDS] = 1
    place = np.zeros(HASHED_PATHS)
    place[crc32((path or "").encode()) % HASHED_PATHS] = 1
    return [float(len(candidate)), len(set(candidate)) / len(candidate), covered(candidate, dictionary), *changes, *beside, *place]


def with_features(findings: DataFrame, dictionary: list[str]) -> DataFrame:
    """Add ``features``; ``dictionary`` is bounded by ``DICTIONARY_WORDS``."""
    known = frozenset(dictionary)

    @F.pandas_udf("array<double>")
    def describe(candidate: pd.Series, before: pd.Series, after: pd.Series, path: pd.Series) -> pd.Series:
        return pd.Series([features(c, b or "", a or "", p, known) for c, b, a, p in zip(candidate, before, after, path)], dtype=object)

    return findings.withColumn("features", array_to_vector(describe("candidate", "before", "after", "path")))


class SecretFilter:
    """A forest with the dictionary that its features need."""

    def __init__(self, model: RandomForestClassificationModel | None, dictionary: list[str]):
        self.model, self.dictionary = model, dictionary

    @classmethod
    def train(cls, labelled: DataFrame, most: int = MOST_LABELLED, seed: int = 7) -> SecretFilter:
        """Fit on findings with a ``label``, 1 for secrets and 0 for the rest; rows without a label are ignored.

        Without examples of both labels there is nothing to learn, and every candidate counts as a secret.
        """
        known = labelled.where(F.col("label").isNotNull() & F.col("candidate").isNotNull())
        count = known.count()
        share = F.pmod(F.xxhash64("candidate", "before", F.lit(seed)), F.lit(1_000_000)) < int(1_000_000 * min(1.0, most / max(1, count)))
        sample = known.where(share).checkpoint()
        words = sample.select(F.explode(F.split(F.lower(F.concat_ws(" ", "before", "after")), r"[\P{L}]+")).alias("w")).where(F.length("w") >= 3)
        dictionary = [r.w for r in words.groupBy("w").count().where("count > 1").orderBy(F.desc("count"), "w").limit(DICTIONARY_WORDS).collect()]
        if sample.select("label").distinct().count() < 2:
            return cls(None, dictionary)
        forest = RandomForestClassifier(numTrees=30, maxDepth=7, seed=seed, labelCol="label", featuresCol="features")
        return cls(forest.fit(with_features(sample, dictionary).select(F.col("label").cast("double"), "features")), dictionary)

    def judge(self, candidates: DataFrame) -> DataFrame:
        """Add ``probability`` and ``is_secret`` to every candidate."""
        if self.model is None:
            judged = candidates.withColumn("probability", F.lit(1.0))
        else:
            scored = self.model.transform(with_features(candidates, self.dictionary))
            judged = scored.select(*candidates.columns, vector_to_array("probability")[1].alias("probability"))
        return judged.withColumn("is_secret", F.col("probability") >= 0.5)
