import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np

from tripmart.llm import resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text, longest):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return len(words), [zlib.crc32(" ".join(words[i : i + n]).encode()) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def plain_scores(rows, target, longest, buckets, min_words, percent):
    s = Counter(f % buckets for _, text in rows for f in features(text, longest)[1])
    t = Counter(f % buckets for text in target for f in features(text, longest)[1])
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets))))
    out = []
    for doc, text in rows:
        words, found = features(text, longest)
        weight = sum(gain(f % buckets) for f in found)
        h = int(hashlib.sha256(f"2024:{'' if doc is None else doc}".encode()).hexdigest()[:8], 16)
        out.append([doc, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None, words >= min_words])
    able = sorted((r for r in out if r[5]), key=lambda r: (-r[3], r[0] is None, r[0] or 0, r[1]))
    for rank, row in enumerate(able[: len(able) * percent // 100], 1):
        row[4] = rank
    return sorted((tuple(r[:5]) for r in out), key=repr)


def test_checksums_of_runs_need_no_second_scan():
    texts = ["One two-three  FOUR é5 ÀB", None, "", "a", "x" * 5000 + " yy " + "z" * 300, "q w e r t y"]
    found, owner, words = resampling.run_checksums(texts, 4)
    got = sorted(zip(owner.tolist(), found.tolist()))
    assert got == sorted((i, f) for i, t in enumerate(texts) for f in features(t, 4)[1])
    assert words.tolist() == [features(t, 1)[0] for t in texts]


def test_scores_equal_a_plain_computation(spark, make_docs, odd_docs):
    rng = np.random.default_rng(3)
    vocabulary = ["alpha", "Beta", "gamma", "delta", "épsilon", "zeta9", "eta"]
    rows = [(i, " ".join(rng.choice(vocabulary, rng.integers(1, 12)))) for i in range(60)] + [(r.doc_id, r.text) for r in odd_docs.collect()]
    target = ["alpha alpha, gamma", None, "ETA eta"]
    goal = spark.createDataFrame([(t,) for t in target], "item string")
    for longest in (1, 3):
        found = resampling.importance_scores(make_docs(rows), goal, target_text="item", longest=longest, buckets=50, min_words=4, percent=30)
        assert sorted(map(tuple, found.collect()), key=repr) == plain_scores(rows, target, longest, 50, 4, 30)


def test_empty_tables(make_docs, no_docs):
    assert resampling.importance_scores(no_docs, no_docs).count() == 0
    assert resampling.importance_scores(make_docs([(1, "a b")]), no_docs, min_words=1, percent=100).first()["rank"] == 1
