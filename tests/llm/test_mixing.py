import re

from pyspark.sql import functions as F

from tripmart.llm import jobs, mixing


def brute_targets(sizes):
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    target, free, left = {}, set(names), sum(sizes.values())
    while True:
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        full = {s for s in free if share[s] > 3 * sizes[s]}
        if not full:
            return target | share
        target |= {s: 3 * sizes[s] for s in full}
        left -= sum(3 * sizes[s] for s in full)
        free -= full


def test_targets_and_taken_words(spark, small_dir, make_docs, odd_docs):
    uneven = make_docs([(i, "w " * (1 + i % 9), "a" if i < 900 else "b" if i < 910 else None) for i in range(1000)])
    for docs in (uneven, odd_docs, jobs.documents(spark, small_dir)):
        sizes, longest = {}, {}
        for r in docs.collect():
            n = len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))
            sizes[r.source] = sizes.get(r.source, 0) + n
            longest[r.source] = max(longest.get(r.source, 0), n)
        want = brute_targets(sizes)
        plan = mixing.mix_plan(docs.withColumn("source_2", F.col("source")), source="source_2").join(docs.select("doc_id", "source").distinct(), F.col("_row.id").eqNullSafe(F.col("doc_id"))).collect()
        assert all(0 <= r.copies <= 3 for r in plan) and len(plan) >= docs.count()
        for s, t in want.items():
            mine = [r for r in plan if r.source == s]
            assert all(abs(r.target - t) <= 1e-6 * max(1, t) and r.source_size == sizes[s] for r in mine)
            assert abs(sum(r.size * r.copies for r in mine) - t) <= longest[s] / 2 + 1e-6


def test_mix_repeats_rows_and_reruns_agree(make_docs, no_docs):
    docs = make_docs([(i, f"text {i}", "abc"[i % 3], i) for i in range(90)])
    once, again = (sorted(map(tuple, mixing.mix(docs).collect())) for _ in range(2))
    assert once == again and set(once) <= set(map(tuple, docs.collect())) and 85 <= len(once) <= 95
    assert mixing.mix(no_docs).count() == 0


def test_each_document_keeps_its_expected_share(make_docs, spark):
    docs = spark.range(20_000).select(F.struct(F.col("id"), F.col("id").alias("hash")).alias("_row"), F.lit("s").alias("source"), (F.col("id") % 50 + 1).alias("size"), F.lit(0.3).alias("share"))
    taken = mixing.round_shares(docs).groupBy(F.col("_row.id") % 50 > 24).agg(F.avg("extra").alias("p")).collect()
    assert all(abs(r.p - 0.3) < 0.03 for r in taken)
