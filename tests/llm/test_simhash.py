import random

import xxhash

from tripmart.llm import jobs, simhash
from tripmart.llm.rows import ROW


def brute_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_groups(rows):
    group = list(range(len(rows)))
    prints = [brute_fingerprint(t) for _, t in rows]
    for i in range(len(rows)):
        for j in range(i):
            if bin(prints[i] ^ prints[j]).count("1") <= 2 and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    ids = {g: min((r[0] for r, x in zip(rows, group) if x == g and r[0] is not None), default=None) for g in set(group)}
    return sorted(((r[0], p, ids[g]) for r, p, g in zip(rows, prints, group)), key=str)


def test_groups_equal_comparing_all_pairs(make_docs, odd_docs, spark, small_dir):
    rnd = random.Random(5)
    base = [f"w{rnd.randrange(900)}" for _ in range(400)]
    near = [(i, " ".join(base[: 400 - i % 7] + [f"end{i}"])) for i in range(40)]
    for docs in (make_docs(near), odd_docs, jobs.documents(spark, small_dir)):
        got = simhash.near_duplicate_groups(docs).collect()
        rows = [(r.doc_id, r.text) for r in docs.collect()]
        assert sorted(((r[ROW].id, r.fingerprint % 2**64, r.component_id) for r in got), key=str) == brute_groups(rows)


def test_all_close_pairs_are_linked_whatever_the_code(spark):
    rnd = random.Random(9)
    prints = {rnd.getrandbits(64) for _ in range(200)}
    prints |= {p ^ 1 << rnd.randrange(64) ^ 1 << rnd.randrange(64) for p in prints for _ in range(3)}
    signed = sorted(p - (p >> 63 << 64) for p in prints)
    want = {(a, b) for i, a in enumerate(signed) for b in signed[i + 1 :] if bin((a ^ b) % 2**64).count("1") <= 2}
    table = spark.createDataFrame([(p,) for p in signed], "fingerprint long")
    for code in (simhash.ANCHOR_CODE, (*simhash.ANCHOR_CODE, simhash.HAMMING)):
        links = [tuple(r) for r in simhash.fingerprint_links(table, 2, code).collect()]
        assert len(links) == len(want) and set(links) == want


def test_one_document_of_each_group_stays(make_docs, no_docs):
    same, other = "one two three four five", "six seven eight nine ten"
    kept = simhash.keep_one_per_group(make_docs([(3, same, "s", 1), (2, same, "t", 2), (None, same), (4, other), (5, None), (6, "")]))
    assert sorted(r.doc_id for r in kept.collect()) == [2, 4, 5]
    assert simhash.keep_one_per_group(no_docs).count() == 0


def test_one_of_the_rows_sharing_id_and_text_stays(make_docs):
    same, other = "one two three four five", "six seven eight nine ten"
    kept = simhash.keep_one_per_group(make_docs([(None, same)] * 5 + [(4, other, "s", 1), (4, other, "t", 2)]))
    assert sorted((r.text for r in kept.collect())) == [same, other]
