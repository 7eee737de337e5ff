import numpy as np
import pytest

from tripmart.llm import vptree


@pytest.fixture(scope="module")
def vectors(spark):
    rnd = np.random.default_rng(2)
    rows = [(i, rnd.normal(size=6).tolist()) for i in range(600)]
    rows += [(600 + i, rows[5][1]) for i in range(300)]  # one vector many times
    rows += [(1000, None), (1001, [0.0] * 6), (1002, [float("nan")] * 6), (1003, [None] * 6), (None, [1.0] * 6), (1004, [1.0, 2.0]), (1005, [])]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>")


def test_exact_search_equals_comparing_all(vectors):
    rows = {r.vec_id: np.array(r.embedding) for r in vectors.where("vec_id < 1000").collect()}
    got = vptree.nearest(vptree.tree_index(vectors, most=7), vectors.where("vec_id % 20 = 0"), k=7).collect()
    for q in (i for i in rows if i % 20 == 0):
        want = sorted((-round(float((rows[q] * v).sum()), 9), i) for i, v in rows.items() if i != q)[:7]
        mine = sorted((r for r in got if r.query_id == q), key=lambda r: r.rank)
        assert [(-round(r.score, 9), r.vec_id) for r in mine] == want and [r.rank for r in mine] == list(range(1, 8))
    assert {r.query_id for r in got} == {i for i in rows if i % 20 == 0}


def test_equal_scores_go_to_the_smaller_id(spark):
    rnd = np.random.default_rng(3)
    bits = rnd.integers(0, 2, (900, 5)).astype(float)
    rows = {i: v for i, v in zip(rnd.permutation(900).tolist(), bits) if v.any()}
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in rows.items()], "vec_id long, embedding array<double>")
    index = vptree.tree_index(vectors, most=6)
    got = vptree.nearest(index, vectors.where("vec_id % 20 = 0"), k=6).orderBy("query_id", "rank").collect()
    want = [(q, i) for q in sorted(rows) if q % 20 == 0 for _, i in sorted((-float(rows[q] @ v), i) for i, v in rows.items() if i != q)[:6]]
    assert [(r.query_id, r.vec_id) for r in got] == want
    with pytest.raises(ValueError):
        vptree.nearest(index, vectors, k=7)


def test_relaxed_search_finds_most_and_no_vectors_find_none(vectors):
    index = vptree.tree_index(vectors, most=7)
    exact, relaxed = ({(r.query_id, r.vec_id) for r in vptree.nearest(index, vectors.where("vec_id % 20 = 0"), k=7, factor=f).collect()} for f in (1, 1.3))
    assert len(exact & relaxed) >= 0.9 * len(exact)
    assert vptree.nearest(vptree.tree_index(vectors.limit(0)), vectors.limit(0)).count() == 0
