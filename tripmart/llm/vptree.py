"""Nearest neighbours by inner product, with vantage-point trees per shard.

A tree halves its vectors by their distance from a vantage point, again and
again. A search goes down the nearer half first; by the triangle inequality, the
other half can hold nothing better than the neighbours at hand if it lies far
enough from the query. ``factor`` relaxes that rule: at 1 the search is exact,
above it halves that might hold little are passed over.

The largest inner product is the smallest distance once every vector gets one
more component that brings all to one length. Equal vectors stand in the tree
once, with the smallest of their ids, so copies neither unbalance a tree nor
crowd out results. Trees are built once; then blocks of queries visit each tree.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SHARD_VECTORS = 8192
BLOCK_QUERIES = 2048
LEAF = 128


def usable(vectors: DataFrame, row_id: str, vector: str) -> DataFrame:
    """``id`` and ``v`` (doubles) of the rows with an id and a finite vector other than zero."""
    v = F.col(vector).cast("array<double>")
    fine = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
    return vectors.where(F.col(row_id).isNotNull() & F.coalesce(fine, F.lit(False))).select(F.col(row_id).alias("id"), v.alias("v")).distinct()


def grow(vectors: np.ndarray, length: float) -> dict:
    """A tree over the rows of ``vectors``, none longer than ``length``."""
    lifted = np.c_[vectors, np.sqrt(np.maximum(0, length**2 - (vectors**2).sum(axis=1)))]

    def node(rows: np.ndarray) -> tuple:
        if len(rows) <= LEAF:
            return (rows,)
        # The point farthest from the middle sees the others at the most varied distances.
        centre = lifted[rows].mean(axis=0)
        vantage = rows[np.argmax(((lifted[rows] - centre) ** 2).sum(axis=1))]
        far = np.sqrt(((lifted[rows] - lifted[vantage]) ** 2).sum(axis=1))
        order = np.argsort(far, kind="stable")
        halves = np.split(order, [len(order) // 2])
        return (vantage, *((far[h[0]], far[h[-1]], node(rows[h])) for h in halves))

    return {"vectors": vectors, "length": length, "root": node(np.arange(len(vectors)))}


def search(tree: dict, queries: np.ndarray, k: int, factor: float = 1.0) -> tuple[np.ndarray, np.ndarray]:
    """Scores and row numbers of each query's ``k`` nearest found; rows are -1 where there are fewer."""
    vectors, length = tree["vectors"], tree["length"]
    scale = length / np.sqrt((queries**2).sum(axis=1))
    best, rows = np.full((len(queries), k), -np.inf), np.full((len(queries), k), -1)
    distance = lambda score, q: np.sqrt(np.maximum(0, 2 * length * length - 2 * score * scale[q]))

    def visit(node: tuple, q: np.ndarray) -> None:
        if not len(q):
            return
        if len(node) == 1:
            found = queries[q] @ vectors[node[0]].T
            some = found.max(axis=1) >= best[q, -1]
            q, found = q[some], found[some]
            score = np.c_[best[q], found]
            row = np.c_[rows[q], np.broadcast_to(node[0], found.shape)]
            # Vectors stand in the order of their smallest ids, so equal scores go to the smaller id.
            top = np.lexsort((row, -score), axis=1)[:, :k]
            best[q], rows[q] = np.take_along_axis(score, top, 1), np.take_along_axis(row, top, 1)
            return
        vantage, *halves = node
        d = distance(queries[q] @ vectors[vantage], q)
        inner = d < (halves[0][1] + halves[1][0]) / 2
        for half, near in ((0, inner), (1, ~inner), (1, inner), (0, ~inner)):
            low, high, child = halves[half]
            gap = np.maximum(d[near] - high, low - d[near])
            reach = distance(np.maximum(best[q[near], -1], -length / scale[q[near]] * length), q[near])
            visit(child, q[near][gap * factor <= reach + 1e-9 * length])

    visit(tree["root"], np.arange(len(queries)))
    return best, rows


def tree_index(vectors: DataFrame, row_id: str = "vec_id", vector: str = "embedding", most: int = 20) -> DataFrame:
    """One tree per row, with ``size`` (of its vectors), ``shard``, ``shards`` and ``most``.

    ``most`` bounds the neighbours that a search may ask for: of equal vectors,
    the smallest ids answer, so one more than that many are kept.
    """
    kept = F.row_number().over(Window.partitionBy("v").orderBy("id"))
    distinct = (
        usable(vectors, row_id, vector).withColumn("n", kept).where(F.col("n") <= most + 1)
        .groupBy("v").agg(F.sort_array(F.collect_list("id")).alias("ids")).checkpoint()
    )
    count, longest = distinct.agg(F.count(F.lit(1)), F.max(F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x))).first()
    shards = max(1, -(-count // SHARD_VECTORS))
    length = float(longest or 0.0) ** 0.5

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.iloc[np.argsort(rows["ids"].str[0].to_numpy(), kind="stable")]
        tree = grow(np.stack(rows["v"].to_numpy()), length) | {"ids": rows["ids"].tolist()}
        return pd.DataFrame({"size": [rows["size"].iloc[0]], "shard": [rows["shard"].iloc[0]], "shards": [shards], "most": [most], "tree": [pickle.dumps(tree)]})

    placed = distinct.select("v", "ids", F.size("v").alias("size"), F.pmod(F.xxhash64("v"), F.lit(shards)).cast("int").alias("shard"))
    return placed.groupBy("size", "shard").applyInPandas(build, "size int, shard int, shards int, most int, tree binary").checkpoint()


def searcher(k: int, factor: float, id_type: str) -> tuple[Callable, str]:
    """The function that takes a block of queries through one tree, and its result's schema."""

    def run(trees: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if trees.empty or queries.empty:
            return pd.DataFrame(columns=["id", "ids", "score"], dtype=object)
        tree = pickle.loads(trees["tree"].iloc[0])
        score, row = search(tree, np.stack(queries["v"].to_numpy()), k + 1, factor)
        found = row >= 0
        return pd.DataFrame(
            {"id": np.repeat(queries["id"].to_numpy(), found.sum(axis=1)), "ids": [tree["ids"][r] for r in row[found].tolist()], "score": score[found]}
        )

    return run, f"id {id_type}, ids array<{id_type}>, score double"


def nearest(index: DataFrame, queries: DataFrame, row_id: str = "vec_id", vector: str = "embedding", k: int = 20, factor: float = 1.0) -> DataFrame:
    """``query_id``, ``rank`` (from 1), the neighbour's id and ``score``, the inner product.

    A query's own id is no neighbour of it; ties go to the smaller id. Vectors
    of another size are no neighbours. Rows without an id, and vectors that are
    null, zero or not finite, are left out on both sides. Ids are unique.
    """
    asked = usable(queries, row_id, vector).checkpoint()
    blocks = max(1, -(-asked.count() // BLOCK_QUERIES))
    shards, most = index.agg(F.max("shards"), F.min("most")).first()
    if most is not None and k > most:
        raise ValueError(f"this index answers for up to {most} neighbours, not {k}")
    shards = (shards or 1) - 1
    every = lambda last, name: F.explode(F.sequence(F.lit(0), F.lit(last))).alias(name)
    place = ["size", "shard", "block"]
    trees = index.select("size", "shard", "tree", every(blocks - 1, "block"))
    sent = asked.select("id", "v", F.size("v").alias("size"), F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"), every(shards, "shard"))
    run, schema = searcher(k, factor, asked.schema["id"].dataType.simpleString())
    found = trees.groupBy(*place).cogroup(sent.groupBy(*place)).applyInPandas(run, schema)
    each = found.select(F.col("id").alias("query_id"), F.explode("ids").alias(row_id), "score").where(F.col(row_id) != F.col("query_id"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), row_id))
    return each.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", row_id, "score")
