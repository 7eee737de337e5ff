import zlib


from tripmart.llm import jobs, sharding


def test_shards_are_even_and_their_places_gapless(spark, small_dir):
    rows = jobs.shard_documents(spark, small_dir).collect()
    total = [sum(r.size for r in rows if r.shard == s) for s in range(8)]
    assert max(total) - min(total) <= 0.02 * sum(total)
    for s in range(8):
        assert sorted(r.slot for r in rows if r.shard == s) == list(range(sum(r.shard == s for r in rows)))
    assert sorted(r.doc_id for r in rows) == sorted(r.doc_id for r in jobs.documents(spark, small_dir).collect())


def test_size_checksum_and_places_equal_a_plain_computation(spark, small_dir):
    texts = {r.doc_id: (r.text or "").encode() for r in jobs.documents(spark, small_dir).collect()}
    for r in jobs.shard_documents(spark, small_dir).collect():
        assert (r.size, r.text_crc32) == (len(texts[r.doc_id]) + 1, zlib.crc32(texts[r.doc_id]))


def test_rows_without_an_id_are_dealt_out_evenly(spark):
    rows = spark.range(20_000).selectExpr("IF(id % 2 = 0, NULL, id) AS doc_id", "100L AS size", "'x' AS shard", "1 AS _place")
    got = sharding.shard_by_bytes(rows, 8)
    total = [r[1] for r in got.groupBy("shard").sum("size").collect()]
    assert max(total) <= 1.02 * min(total) and got.columns == ["virtual_slot", "doc_id", "size", "_place", "shard", "slot"]


def test_a_second_run_edits_the_stored_map(spark, tmp_path):
    rows, path = spark.range(5000).selectExpr("id AS doc_id", "id % 50 + 1 AS size"), f"{tmp_path}/maps"
    first = {r.doc_id: r.shard for r in sharding.shard_by_bytes(rows, 4, slots=256, maps=path).collect()}
    second = {r.doc_id: r.shard for r in sharding.shard_by_bytes(rows, 5, slots=256, maps=path).collect()}
    moved = [i for i in first if first[i] != second[i]]
    assert {r.version for r in spark.read.parquet(path).collect()} == {1, 2, 3}
    assert sum(second[i] == 4 for i in moved) > 0.9 * len(moved) and len(moved) < 0.25 * len(first)


def test_odd_rows_and_no_rows(odd_docs, no_docs):
    assert sharding.shard_by_bytes(odd_docs.drop("slot").fillna(0, ["size"]), 3).count() == 7
    assert sharding.shard_by_bytes(no_docs, 3).count() == 0


def test_rebalancing_adds_a_version_and_moves_few_slots(spark):
    load = {s: 100 + s % 7 for s in range(64)}
    maps = sharding.slot_map(spark, 1, {s: s % 4 for s in range(64)})
    grown = sharding.rebalance(maps, spark.createDataFrame(list(load.items()), "slot int, bytes long"), 5)
    version, shard_of = sharding.latest(maps.union(grown))
    moved = [s for s in range(64) if shard_of[s] != s % 4]
    assert version == 2 and {shard_of[s] for s in moved} == {4} and 11 <= len(moved) <= 14
