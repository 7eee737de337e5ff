"""Removal of repeated passages, byte by byte, by merging Burrows-Wheeler transforms.

A byte goes if a string of ``length`` bytes around it also starts earlier. Only
text that repeats somewhere needs sorting, so it is sought first. Of all short
grams in a string of that length, the one with the smallest hash names the
string; strings in a row with one name form a segment. Equal strings have equal
names, so a name that occurs once repeats nothing, and of equal segments the
later ones go as a whole.

What is left are different segments under one name: text around the ends of
copies, mostly. Small shards of them get transforms of their own. These are
merged by refining how they interleave: each round takes every suffix to the one
that starts two bytes earlier, so after ``n`` rounds the suffixes of all shards
are in the order of their first ``2 * n`` bytes, without being sorted together.
Suffixes that are still alike after ``length`` bytes are an interval of repeats,
and all but its earliest start go.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.llm.rows import ROW, in_small_batches, tell_apart

LENGTH = 100
# Strings per step of the hashing, segments that a task compares before sending them on, and suffixes per merge, shard and task.
STEP, HELD, MERGED, SHARD, TASK = 1 << 19, 1 << 20, 1 << 18, 1 << 15, 1 << 23
# Part of no UTF-8 text, so it can end strings.
END = 0xFF

MIX = np.uint64(0x9E3779B97F4A7C15)
SPREAD = np.uint64(0xBF58476D1CE4E5B9)
with np.errstate(over="ignore"):
    POWERS = np.cumprod(np.full(STEP + 4096, MIX))
    INVERSE = np.cumprod(np.full(STEP + 4096, np.uint64(pow(int(MIX), -1, 1 << 64))))


def gram_size(length: int) -> int:
    """Bytes per gram: long ones seldom recur by chance, short ones make fewer segments."""
    return 8 * max(1, length // 24)


def gram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` bytes, a multiple of 8."""
    eights = np.lib.stride_tricks.as_strided(data, (len(data) - 7, 8), (1, 1)).copy().view("<u8").ravel()
    count, out = len(data) - size + 1, np.uint64(size)
    for i in range(0, size, 8):
        out = (out ^ eights[i : i + count]) * MIX
        out ^= out >> np.uint64(29)
    out *= SPREAD
    return out ^ (out >> np.uint64(32))


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` values in a row."""
    padded = np.full(-(-len(values) // width) * width, np.iinfo("u8").max, dtype="u8")
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[: len(values) - width + 1], ahead[width - 1 : len(values)])


def segments(data: np.ndarray, bounds: np.ndarray, length: int) -> np.ndarray:
    """Rows of text number, ``at`` (its first string), ``n`` (strings), name, hash and ``recurs`` of each segment.

    ``recurs`` is 1 if the segment may repeat a string of its own: the gram that names it is in it more than once.
    ``data`` holds all texts in a row and ``bounds`` where they begin and end.
    """
    gram, out = gram_size(length), [np.zeros((6, 0), dtype="i8")]
    width = length - gram + 1
    last = np.maximum(bounds[1:] - length + 1, bounds[:-1])
    for first in range(0, len(data) - length + 1, STEP):
        part = data[first : first + STEP + length - 1]
        hashes = gram_hashes(part, gram)
        names = sliding_minimum(hashes, width)
        cuts = np.r_[bounds, last] - first
        begins = np.unique(np.r_[0, np.flatnonzero(names[1:] != names[:-1]) + 1, cuts[(cuts > 0) & (cuts < len(names))]])
        ends = np.r_[begins[1:], len(names)]
        text = np.searchsorted(bounds, begins + first, side="right") - 1
        whole = begins + first < last[np.minimum(text, len(last) - 1)]
        begins, ends, text = begins[whole], ends[whole], text[whole]
        # A string that begins with the gram is the last to hold it, unless the gram comes again.
        leads = np.r_[0, np.cumsum(hashes[: len(names)] == names)]
        recurs = leads[ends - 1] > leads[begins]
        sums = np.r_[np.uint64(0), np.cumsum(hashes * POWERS[: len(hashes)])]
        content = (sums[ends + width - 1] - sums[begins]) * INVERSE[begins]
        content = (content ^ (content >> np.uint64(31))) * SPREAD + (ends - begins).astype("u8")
        out.append(np.stack([text, begins + first - bounds[text], ends - begins, names[begins].view("i8"), content.view("i8"), recurs]))
    return np.concatenate(out, axis=1)


def table_rows(ids: pa.Array, copies: pa.Array, found: np.ndarray) -> tuple[pa.Table, np.ndarray]:
    """The segments of many texts as a table; ``known`` marks those that a segment of an earlier start equals."""
    place = np.empty(len(ids), dtype="i8")
    place[pc.sort_indices(pa.table([ids, copies], ["id", "copy"]), [("id", "ascending"), ("copy", "ascending")], null_placement="at_start")] = np.arange(len(ids))
    text, at, n, name, content, recurs = found
    order = np.lexsort([at, place[text], content, name])
    text, at, n, name, content, recurs = found[:, order]
    known = np.zeros(len(text), dtype=bool)
    known[1:] = (name[1:] == name[:-1]) & (content[1:] == content[:-1])
    # Their name has served; any other spreads them over the tasks ahead.
    name = np.where(known, content ^ (at * 31 + text), name)
    columns = [ids.take(pa.array(text)), copies.take(pa.array(text)), at.astype("i4"), n.astype("i4"), name, content, recurs.astype(bool), known]
    return pa.table(columns, ["id", "copy", "at", "n", "name", "content", "recurs", "known"])


def named_segments(texts: DataFrame, length: int) -> DataFrame:
    """The segments of all texts; ``texts`` has ``id``, ``copy`` and ``data``, the text as bytes."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, copies, held, texts_held = [], [], [], 0

        def flush() -> Iterator[pa.RecordBatch]:
            if ids:
                yield from table_rows(pa.concat_arrays(ids), pa.concat_arrays(copies), np.concatenate(held, axis=1)).to_batches(max_chunksize=1 << 16)

        for batch in batches:
            data = batch.column(2).cast(pa.large_binary()).fill_null(b"")
            bounds = np.frombuffer(data.buffers()[1], "i8")[data.offset : data.offset + len(data) + 1]
            if not len(data) or bounds[-1] - bounds[0] < length:
                continue
            found = segments(np.frombuffer(data.buffers()[2], "u1")[bounds[0] : bounds[-1]], bounds - bounds[0], length)
            found[0] += texts_held
            ids.append(batch.column(0))
            copies.append(batch.column(1))
            held.append(found)
            texts_held += len(batch)
            if sum(x.shape[1] for x in held) >= HELD:
                yield from flush()
                ids, copies, held, texts_held = [], [], [], 0
        yield from flush()

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(scan, f"id {kind}, copy long, at int, n int, name long, content long, recurs boolean, known boolean")


def transform(strings: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The order of all rotations of different strings, each with an end, and the two bytes before each rotation."""
    data = np.frombuffer(b"".join(s + bytes([END]) for s in strings), "u1")
    sizes = np.array([len(s) + 1 for s in strings])
    ends = np.cumsum(sizes)
    step, before = np.arange(1, len(data) + 1), np.arange(-1, len(data) - 1)
    step[ends - 1], before[ends - sizes] = ends - sizes, ends - 1
    # Eight bytes of a rotation fit in one number.
    key, jump = data.astype("u8"), step
    for bits in (8, 16, 32):
        key, jump = (key << np.uint64(bits)) | key[jump], jump[jump]
    rank = np.empty(len(data), dtype="i8")
    for _ in range(64):
        order = np.argsort(key)
        new = np.r_[False, key[order[1:]] != key[order[:-1]]].cumsum()
        rank[order] = new
        if new[-1] == len(data) - 1:
            break
        # Ranks over twice as many bytes, until all rotations differ.
        key, jump = rank * len(data) + rank[jump], jump[jump]
    nearest = before[order]
    return order, data[before[nearest]].astype("u2") << 8 | data[nearest]


def interleave(transforms: list[np.ndarray], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Merge transforms: which of them each place of the merged order comes from, and the interval that it is in.

    Places in one interval have their first ``length`` bytes in common.
    """
    source = np.repeat(np.arange(len(transforms), dtype="u1"), [len(t) for t in transforms])
    bytes_before, interval = np.concatenate(transforms), np.zeros(len(source), dtype="i4")
    new = np.zeros(len(source), dtype=bool)
    # An odd length begins with a round of one byte.
    for taken in [1] * (length % 2) + [2] * (length // 2):
        before = np.empty_like(bytes_before)
        before[np.argsort(source, kind="stable")] = bytes_before
        if taken == 1:
            before = before.astype("u1")
        order = np.argsort(before, kind="stable")
        source, interval, first = source[order], interval[order], before[order]
        np.not_equal(interval[1:], interval[:-1], out=new[1:])
        new[1:] |= first[1:] != first[:-1]
        np.cumsum(new, out=interval)
        if interval[-1] == len(interval) - 1:
            break
    return source, interval


def later_starts(strings: list[bytes], start: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """String number and offset of every ``length`` bytes that also start earlier; ``start`` orders the strings' first bytes."""
    sizes = np.array([len(s) + 1 for s in strings])
    per_shard = max(SHARD, int(sizes.sum()) // 200)
    shard = np.cumsum(sizes) // per_shard
    groups = np.split(np.arange(len(strings)), np.flatnonzero(np.diff(shard)) + 1)
    parts = [transform([strings[i] for i in g]) for g in groups]
    source, interval = interleave([t for _, t in parts], length)
    firsts = np.cumsum([0] + [len(o) for o, _ in parts])
    place = np.empty(len(source), dtype="i8")
    place[np.argsort(source, kind="stable")] = np.concatenate([o + f for (o, _), f in zip(parts, firsts)])

    string, begin = np.repeat(np.arange(len(strings)), sizes), np.cumsum(sizes) - sizes
    owner = string[place]
    offset = place - begin[owner]
    when = np.where(offset <= sizes[owner] - 1 - length, start[owner] + offset, np.iinfo("i8").max)
    earliest = np.minimum.reduceat(when, np.flatnonzero(np.r_[True, interval[1:] != interval[:-1]]))
    later = (when > earliest[interval]) & (when < np.iinfo("i8").max)
    return owner[later], offset[later]


def merged_repeats(strings: DataFrame, length: int) -> DataFrame:
    """``id``, ``copy``, ``begin`` and ``end`` of repeats among the segments; each partition holds whole names, in order."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None
        for batch in batches:
            held = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
            if pc.sum(pc.binary_length(held["data"])).as_py() < MERGED:
                continue
            names = held["name"].to_numpy()
            # The last name may go on in the next batch.
            whole = int(np.searchsorted(np.flatnonzero(np.diff(names)) + 1, len(names) - 1, side="right"))
            cut = int((np.flatnonzero(np.diff(names)) + 1)[whole - 1]) if whole else 0
            if cut:
                yield from repeats(held.slice(0, cut))
                held = held.slice(cut)
        if held is not None and len(held):
            yield from repeats(held)

    def repeats(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        rows = rows.combine_chunks()
        keys = [("id", "ascending"), ("copy", "ascending")]
        order = pc.sort_indices(rows, keys, null_placement="at_start").to_numpy()
        ids, copies = rows["id"].take(pa.array(order)), rows["copy"].to_numpy()[order]
        same = pc.fill_null(pc.equal(ids[1:], ids[:-1]), False).to_numpy() | (pc.is_null(ids[1:]).to_numpy() & pc.is_null(ids[:-1]).to_numpy())
        text = np.empty(len(rows), dtype="i8")
        text[order] = np.r_[0, (~same | (copies[1:] != copies[:-1])).cumsum()]
        at = rows["at"].to_numpy().astype("i8")
        string, offset = later_starts(rows["data"].to_pylist(), (text << 32) + at, length)
        if not len(string):
            return
        order = np.lexsort([offset, string])
        string, offset = string[order], offset[order]
        first = np.flatnonzero(np.r_[True, (np.diff(string) != 0) | (np.diff(offset) != 1)])
        last = np.r_[first[1:], len(string)] - 1
        row, begin = string[first], at[string[first]] + offset[first]
        end = begin + offset[last] - offset[first] + length
        picked = rows.take(pa.array(row))
        out = pa.table([picked["id"], picked["copy"], begin.astype("i4"), end.astype("i4")], ["id", "copy", "begin", "end"])
        yield from out.to_batches()

    kind = strings.schema["id"].dataType.simpleString()
    return strings.mapInArrow(merge, f"id {kind}, copy long, begin int, end int")


@F.pandas_udf(T.StructType().add("kept", "binary").add("n_removed", "long").add("n_spans", "long"))
def without_bytes(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
    """The bytes outside the given spans, how many are inside, and how many runs these form."""
    for data, cuts in batches:
        out = []
        for text, spans in zip(data, cuts):
            if spans is None or not len(spans):
                out.append((text, 0, 0))
                continue
            edges = np.zeros(len(text) + 1, dtype="i4")
            np.add.at(edges, [s["begin"] for s in spans], 1)
            np.add.at(edges, [s["end"] for s in spans], -1)
            gone = edges.cumsum()[:-1] > 0
            out.append((np.frombuffer(text, "u1")[~gone].tobytes(), int(gone.sum()), int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())))
        yield pd.DataFrame(out, columns=["kept", "n_removed", "n_spans"])


def remove_repeated_passages(docs: DataFrame, row_id: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """One row per document: its id, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, the bytes that stay.

    Removed is every byte inside ``length`` bytes that also start earlier, in a
    document with a smaller id or further up in the same one. Null ids come
    first; rows that share an id follow each other in any one order. Null texts
    are empty. Cuts may fall inside a character, so ``kept`` is binary.
    """
    keyed = tell_apart(in_small_batches(docs.select(F.col(f"`{row_id}`").alias("id"), F.col(f"`{text}`").alias("text"))), "id", "id")
    texts = keyed.select("id", F.col(f"{ROW}.copy").alias("copy"), F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("data"))

    by_name = Window.partitionBy("name")
    first = F.row_number().over(Window.partitionBy("name", "content").orderBy("id", "copy", "at")) == 1
    # Dealt by name alone, so that both windows find their rows together.
    found = named_segments(texts, length).repartition("name").withColumn("known", F.col("known") | ~first)
    found = found.withColumn("different", F.sum(F.when(F.col("known"), 0).otherwise(1)).over(by_name))
    found = found.where(F.col("known") | (F.col("different") > 1) | F.col("recurs")).drop("content", "different", "recurs").checkpoint()
    alike = found.where("known").select("id", "copy", F.col("at").alias("begin"), (F.col("at") + F.col("n") + length - 1).alias("end"))

    unsure = found.where("NOT known")
    suffixes = unsure.agg(F.sum(F.col("n") + length)).first()[0] or 0
    wanted = unsure.groupBy("id", "copy").agg(F.collect_list(F.struct("name", "at", "n")).alias("wanted"))
    cut = F.transform("wanted", lambda w: w.withField("data", F.substring("data", w["at"] + 1, w["n"] + length - 1)))
    strings = with_spans(texts, wanted, "inner").select("id", "copy", F.inline(cut))
    tasks = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-suffixes // TASK))
    dealt = strings.repartition(tasks, "name").sortWithinPartitions("name")
    spans = alike.union(merged_repeats(dealt, length)).groupBy("id", "copy").agg(F.collect_list(F.struct("begin", "end")).alias("spans"))

    cleaned = with_spans(texts, spans, "left").withColumn("cleaned", without_bytes("data", "spans"))
    return cleaned.select(F.col("id").alias(row_id), F.octet_length("data").cast("long").alias("n_bytes"), "cleaned.n_removed", "cleaned.n_spans", "cleaned.kept")


def with_spans(texts: DataFrame, spans: DataFrame, how: str) -> DataFrame:
    """Join by id, null or not, and copy."""
    other = spans.withColumnsRenamed({"id": "_id", "copy": "_copy"})
    return texts.join(other, texts["id"].eqNullSafe(other["_id"]) & (texts["copy"] == other["_copy"]), how).drop("_id", "_copy")
