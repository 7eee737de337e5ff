import numpy as np
import pytest

from tripmart.llm import passages


def plain_removal(rows, length):
    """Rows of (id, text) in order; every string is looked up among all earlier ones."""
    seen, out = set(), []
    for doc, text in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data), dtype=bool)
        for p in range(len(data) - length + 1):
            part = data[p : p + length]
            gone[p : p + length] |= part in seen
            seen.add(part)
        spans = int((np.diff(np.r_[0, gone.astype(int)]) == 1).sum())
        out.append((doc, len(data), int(gone.sum()), spans, bytes(np.frombuffer(data, "u1")[~gone])))
    return out


def found(docs, **options):
    return sorted((tuple(r[:4]) + (bytes(r.kept),) for r in passages.remove_repeated_passages(docs, **options).collect()), key=repr)


@pytest.mark.parametrize("length", [8, 30, 100])
def test_removal_equals_a_plain_search(make_docs, length):
    rng = np.random.default_rng(length)
    words = ["ab", "ba", "aba ", "é", "x\n", "lorem ", "ipsum", "\x00"]
    pieces = ["".join(rng.choice(words, rng.integers(3, 60))) for _ in range(25)]
    rows = [(i, "".join(rng.choice(pieces, rng.integers(1, 6)))) for i in range(60)] + [(100, "a" * 700), (101, None), (102, ""), (103, "ab" * 300 + "a" * 200)]
    assert found(make_docs(rows).repartition(6), length=length) == sorted(plain_removal(rows, length), key=repr)


def test_steps_and_shards_do_not_show(make_docs, monkeypatch):
    rng = np.random.default_rng(1)
    passage = "".join(rng.choice(list("abcdefgh"), 150))
    strings = [("".join(rng.choice(list("ijkl"), 40)) + passage + "".join(rng.choice(list("ijkl"), 40))).encode() for _ in range(50)]
    start = np.arange(50) << 32
    whole = set(zip(*map(np.ndarray.tolist, passages.later_starts(strings, start, 100))))
    monkeypatch.setattr(passages, "SHARD", 300)
    assert set(zip(*map(np.ndarray.tolist, passages.later_starts(strings, start, 100)))) == whole
    assert {s for s, _ in whole} == set(range(1, 50)) and len(whole) >= 49 * 51


def test_rows_that_share_an_id_and_odd_rows(make_docs, odd_docs, no_docs):
    text = "".join(np.random.default_rng(2).choice(list("abcdefgh"), 300))
    got = found(make_docs([(None, text), (None, text), (7, text), (7, "x" + text)]))
    assert sorted(r[2] for r in got) == [0, 300, 300, 300]
    odd = found(odd_docs)
    assert len(odd) == 7 and all(r[2] == 0 for r in odd if r[0] != 5)
    assert found(no_docs) == []


def test_short_runs_of_one_pattern_repeat_themselves(make_docs):
    rng = np.random.default_rng(3)
    rows = []
    for i in range(80):
        around = "".join(rng.choice(list("abcdefghijklmnop"), rng.integers(0, 150)))
        unit = "".join(rng.choice(list("-=*xyz"), rng.integers(1, 40)))
        rows.append((i, around + (unit * 200)[: rng.integers(100, 100 + 3 * len(unit))] + around[::-1]))
    assert found(make_docs(rows)) == sorted(plain_removal(rows, 100), key=repr)


def test_shards_are_merged_two_bytes_a_round(monkeypatch):
    strings = [(str(i) + "".join(np.random.default_rng(i % 2).choice(list("abcdefgh"), 300))).encode() for i in range(6)]
    sort, sorts = np.argsort, []
    monkeypatch.setattr(passages.np, "argsort", lambda *a, **k: sorts.append(1) or sort(*a, **k))
    for length in (99, 100):
        sorts.clear()
        later, _ = passages.later_starts(strings, np.arange(6) << 32, length)
        assert len(later) == 4 * (301 - length) and len(sorts) < 1.5 * length
