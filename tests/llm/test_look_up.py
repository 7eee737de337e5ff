from tripmart.llm.components import components
from tripmart.llm.rows import look_up


def test_frequent_and_rare_keys_find_their_rows(spark):
    rows = spark.range(3000).selectExpr("id", "IF(id % 3 = 0, 7, id) AS k")
    table = rows.groupBy("k").count().withColumnRenamed("count", "_n").where("k % 2 = 1").selectExpr("k", "_n", "k * 10 AS ten")
    got = sorted(map(tuple, look_up(rows, table, ["k"], ["id"], 3000).collect()))
    keys = [(i, 7 if i % 3 == 0 else i) for i in range(3000)]
    assert got == [(i, k, k * 10) for i, k in keys if k % 2]


def test_components_with_a_hub_and_a_chain(spark):
    links = [(0, i) for i in range(1, 400)] + [(i, i + 1) for i in range(1000, 1040)]
    got = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(400)}, **{i: 1000 for i in range(1000, 1041)}}
