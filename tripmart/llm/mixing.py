"""Mixing sources to target weights by pivotal rounding.

A source's target divided by its size says how often each of its documents is
to be taken: a whole number of copies and a fraction. Pivotal rounding settles
the fractions in pairs. Of two documents, one passes words of its fraction to
the other until either is taken wholly or not at all; chance picks the direction
so that each document keeps its expected share, and the pair's words stay the
same. The one still open meets the next document.

Documents are settled in small groups, and each group's open document goes up to
the next level, so a source of any size is a tree of small reductions. Only the
last open document of a source is rounded, to the nearer side, so a source
misses its target by half a document at most. Chance comes from hashes of ids:
a rerun takes the same documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.rows import ROW, own_names, small, tell_apart
from tripmart.operators.keys import dense_keys

WEIGHTS = (5.0, 2.0, 1.0)
MOST_COPIES = 3
GROUP = 48
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """Targets per source: ``source``, ``source_size`` and ``target``, in words.

    Sources in order of their names, null last, have the weights in turn and
    share all words by weight. No target exceeds ``most`` times its source; what
    is above is shared anew among the others. The driver reads one row of sums
    per round, and each round but the last settles a source or more.
    """
    ordered = dense_keys(sizes, "turn", ["source"], scalable=True)
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.col("turn") - 1, F.lit(len(weights))) + 1).cast("int"))
    table = ordered.select("source", "source_size", weight.alias("weight"), (F.col("source_size") * most).alias("ceiling")).checkpoint()
    level, ahead = 0.0, True
    while ahead:
        full = F.col("weight") * level >= F.col("ceiling")
        total, settled, rest = table.agg(
            F.sum("source_size"), F.coalesce(F.sum(F.when(full, F.col("ceiling"))), F.lit(0)), F.sum(F.when(~full, F.col("weight")))
        ).first()
        ahead = rest is not None and (total - settled) / rest > level
        level = (total - settled) / rest if ahead else level
    return table.select("source", "source_size", F.least(F.col("weight") * level, F.col("ceiling").cast("double")).alias("target"))


def chance(*of: Column) -> Column:
    """A number from 0 to below 1 that depends on the given values alone."""
    return F.shiftrightunsigned(F.xxhash64(*of), 11) / F.lit(float(1 << 53))


def settle(state: Column, nxt: Column) -> Column:
    """One pivot: the open document of the state meets the next; at least one of them is settled."""
    a, b = state["open"], nxt
    a_words, b_words = a["size"] * a["share"], b["size"] * b["share"]
    give, take = F.least(a_words, b["size"] - b_words), F.least(b_words, a["size"] - a_words)
    gives = chance(a[ROW], b[ROW]) * (give + take) < take
    # Where the pair exchanges exactly what one side can bear, that side becomes 0 or 1 without rounding errors.
    a_share = F.when(gives, F.when(a_words <= b["size"] - b_words, 0.0).otherwise((a_words - give) / a["size"])).otherwise(
        F.when(a["size"] - a_words <= b_words, 1.0).otherwise((a_words + take) / a["size"])
    )
    b_share = F.when(gives, F.when(b["size"] - b_words <= a_words, 1.0).otherwise((b_words + give) / b["size"])).otherwise(
        F.when(b_words <= a["size"] - a_words, 0.0).otherwise((b_words - take) / b["size"])
    )
    after = lambda doc, share: F.struct(doc["size"].alias("size"), doc[ROW].alias(ROW), share.alias("share"))
    moved = F.struct(after(a, a_share).alias("a"), after(b, b_share).alias("b"))
    return F.when(a.isNull(), F.struct(b.alias("open"), state["done"].alias("done"))).otherwise(
        F.element_at(
            F.transform(
                F.array(moved),
                lambda m: F.struct(
                    F.when(m["a"]["share"].isin(0.0, 1.0), m["b"]).otherwise(m["a"]).alias("open"),
                    F.concat(state["done"], F.array(F.when(m["a"]["share"].isin(0.0, 1.0), m["a"]).otherwise(m["b"]))).alias("done"),
                ),
            ),
            1,
        )
    )


def round_shares(docs: DataFrame, group: int = GROUP) -> DataFrame:
    """Round ``share`` (from 0 to 1) to 0 or 1, keeping each source's words.

    ``docs`` has the row key, ``source``, ``size`` above 0 and ``share``.
    Returns ``extra``, 0 or 1, once per row key.
    """
    kind = f"struct<size:double,{ROW}:{docs.schema[ROW].dataType.simpleString()},share:double>"
    start = F.struct(F.lit(None).cast(kind).alias("open"), F.array().cast(f"array<{kind}>").alias("done"))
    doc = F.struct(F.col("size").cast("double").alias("size"), ROW, F.col("share").cast("double").alias("share"))
    still_open = docs.select("source", doc.alias("doc"))
    groups = docs.groupBy("source").count().agg(F.max("count")).first()[0] or 1
    done = None
    while done is None or groups > 1:
        groups = -(-groups // group)
        # Large documents first: the small ones after them settle them, and leave little open.
        reduced = (
            still_open.groupBy("source", F.pmod(F.xxhash64(f"doc.{ROW}", F.lit(groups)), F.lit(groups)).alias("group"))
            .agg(F.sort_array(F.collect_list("doc"), asc=False).alias("docs"))
            .select("source", F.aggregate("docs", start, settle).alias("r"))
            .checkpoint()
        )
        settled = reduced.select(F.explode("r.done").alias("doc"))
        done = settled if done is None else done.union(settled)
        still_open = reduced.select("source", F.col("r.open").alias("doc"))
    rounded = done.union(still_open.select("doc"))
    return rounded.groupBy(f"doc.{ROW}").agg(F.max(F.col("doc.share") >= 0.5).cast("int").alias("extra"))


def mix_plan(docs: DataFrame, row_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """How often the mix takes each document.

    Returns the row key, ``size`` (words), ``source_size``, ``target`` (the
    source's, in words) and ``copies``, from 0 to ``MOST_COPIES``. Texts without
    words, null ones too, weigh nothing and get their source's whole copies.
    Rows that share id and text are settled one by one, like any others.
    """
    plain, (row_id, text, source), _ = own_names(docs, row_id, text, source)
    return plan_by_key(tell_apart(plain, row_id, text), text, source)


def plan_by_key(keyed: DataFrame, text: str, source: str) -> DataFrame:
    """The same for rows that have a key already."""
    size = F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")
    sized = keyed.select(ROW, F.col(source).alias("source"), size.alias("size")).checkpoint()
    sources = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")))
    wanted = small(sources.select(F.struct("source").alias("name"), "source_size", "target").checkpoint())
    copies = F.coalesce(F.try_divide("target", F.col("source_size").cast("double")), F.lit(0.0))
    planned = sized.withColumn("name", F.struct("source")).join(wanted, "name").withColumn("whole", F.floor(copies)).withColumn("share", copies - F.col("whole"))
    extra = round_shares(planned.where("size > 0 AND share > 0"))
    return planned.join(extra, ROW, "left").select(
        ROW, "size", "source_size", "target", (F.col("whole") + F.coalesce("extra", F.lit(0))).cast("int").alias("copies")
    )


def mix(docs: DataFrame, row_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """The mixed corpus: each document as often as its plan says, with the input's columns."""
    plain, (row_id, text, source), named = own_names(docs, row_id, text, source)
    keyed = tell_apart(plain, row_id, text)
    copies = plan_by_key(keyed, text, source).select(ROW, F.col("copies").alias("_copies")).where("_copies > 0")
    taken = keyed.join(copies, ROW)
    return named(taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).drop(ROW, "_copies", "_copy"))
