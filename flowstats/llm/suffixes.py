"""Removing byte strings that occur more than once in a corpus, with suffix arrays.

A string of ``LENGTH`` bytes is keyed by the least hash among its ``GRAM``-byte
pieces. Equal strings have equal keys, and neighbouring strings mostly share one, so
texts fall into short segments of strings with one key. Only segments whose key
occurs elsewhere, or in the segment twice, can hold repeated strings. Where all segments of a key are equal,
every string in them repeats. The others are brought together by key, one copy of
each distinct segment, and a suffix array of their bytes shows which strings repeat.
A group too large for one task is divided again in the same way by longer pieces. Each
division separates more of the strings that differ, and pieces as long as the strings
leave only equal ones together, so every group becomes small enough to sort.

The suffix array is built in two stages: suffixes smaller than their successors are
sorted directly, all others are placed by scanning the buckets of first bytes in
order. Suffixes with a common prefix end up side by side.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowstats.llm.blocks import Block, binary_view, blocks, ragged
from flowstats.session import cut_lineage, ship_package

LENGTH = 200
GRAM = 64
# Long runs of one key are cut into segments of at most this many strings.
LONGEST_SEGMENT = 4096
# Groups of more distinct segments than this are divided before they are sorted.
LARGE_GROUP = 2000
SORTED_BYTES = 1 << 20


def segments(block: Block, length: int = LENGTH, gram: int = GRAM) -> tuple[np.ndarray, ...]:
    """(document, start, number of strings, key, looped) of all segments; each string of
    ``length`` bytes of a document lies in exactly one. Keys are hashes of ``gram`` bytes.

    Only a looped segment, which holds its key's piece twice, can repeat a string itself.
    """
    n, gram = len(block.data), min(gram, length)
    if n < length:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64), np.zeros(0, bool))
    at = np.arange(n - gram + 1)
    pieces = block.hashes(at, at + gram)
    least, width, span = pieces, 1, length - gram + 1
    while width < span:                                    # minima over ever wider windows
        step = min(width, span - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    change = np.ones(len(least), bool)
    np.not_equal(least[1:], least[:-1], out=change[1:])
    bounds = block.bounds
    change[bounds[:-1][bounds[:-1] < len(least)]] = True
    start = np.flatnonzero(change)
    document = block.documents_of(start)
    end = np.minimum(np.append(start[1:], len(least)), bounds[document + 1] - length + 1)
    real = end > start
    start, end, document = start[real], end[real], document[real]
    parts = -(-(end - start) // LONGEST_SEGMENT)
    if len(parts) and parts.max() > 1:
        piece = ragged(np.zeros(len(parts), np.int64), parts)
        start, end, document = (np.repeat(x, parts) for x in (start, end, document))
        start = start + piece * LONGEST_SEGMENT
        end = np.minimum(end, start + LONGEST_SEGMENT)
    key, inside = least[start], np.arange(span)
    first = (pieces[start[:, None] + inside] == key[:, None]).argmax(axis=1) + start
    last = end - 1 + span - 1 - (pieces[(end - 1)[:, None] + inside[::-1]] == key[:, None]).argmax(axis=1)
    return document, start, end - start, key, first != last


def suffix_order(text: np.ndarray, wanted: np.ndarray, depth: int) -> np.ndarray:
    """Positions marked in ``wanted``, ordered by the ``depth`` bytes that follow."""
    text = np.concatenate([text, np.array([0, 255], np.uint8)])       # ends in a small suffix
    n = len(text)
    run_last = np.flatnonzero(np.append(text[1:] != text[:-1], True))
    rises = np.append(text[run_last[:-1]] < text[run_last[:-1] + 1], False)
    small = np.repeat(rises, np.diff(np.concatenate([[-1], run_last])))   # smaller than its successor
    next_small = np.minimum.accumulate(np.where(small, np.arange(n), n)[::-1])[::-1]
    # A large suffix is placed through its successors, up to the next small one.
    asked = np.flatnonzero(wanted)
    cover = np.zeros(n + 1, np.int64)
    np.add.at(cover, asked, 1)
    np.add.at(cover, next_small[asked] + 1, -1)
    needed = np.cumsum(cover[:n]) > 0
    induced = needed & ~small

    raw = text.tobytes()
    direct = np.flatnonzero(needed & small).tolist()
    direct.sort(key=lambda i: raw[i:i + depth])
    direct = np.array(direct, np.int64)
    first = np.searchsorted(text[direct], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    order = []
    for byte in range(256):
        large = waiting[byte]
        fresh = np.concatenate(large) if large else np.zeros(0, np.int64)
        while len(fresh):                                   # runs of one byte, shortest first
            fresh = fresh[fresh > 0] - 1
            fresh = fresh[induced[fresh] & (text[fresh] == byte)]
            if len(fresh):
                large.append(fresh)
        bucket = np.concatenate([*large, direct[first[byte]:first[byte + 1]]])
        if not len(bucket):
            continue
        order.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[induced[before] & (text[before] > byte)]
        by_byte = np.argsort(text[before], kind="stable")
        before = before[by_byte]
        cuts = np.flatnonzero(np.diff(text[before])) + 1
        for part in np.split(before, cuts) if len(before) else ():
            waiting[text[part[0]]].append(part)
    order = np.concatenate(order) if order else np.zeros(0, np.int64)
    return order[np.append(wanted, [False, False])[order]]


def common_prefix(text: np.ndarray, left: np.ndarray, right: np.ndarray, depth: int) -> np.ndarray:
    """Whether the ``depth`` bytes from each left and right position are equal."""
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    eight = np.ndarray(len(text) + 1, np.uint64, padded, strides=(1,))
    alike = np.ones(len(left), bool)
    active = np.arange(len(left))
    for offset in [*range(0, depth - 7, 8), max(0, depth - 8)]:
        same = eight[left[active] + offset] == eight[right[active] + offset]
        alike[active[~same]] = False
        active = active[same]
    return alike


def repeated_positions(text: np.ndarray, wanted: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """Marks the wanted positions whose next ``length`` bytes follow another wanted one too."""
    order = suffix_order(text, wanted, length)
    alike = common_prefix(text, order[:-1], order[1:], length)
    out = np.zeros(len(text), bool)
    out[order[:-1][alike]] = True
    out[order[1:][alike]] = True
    return out


def runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values."""
    edge = np.diff(np.concatenate([[0], flags.astype(np.int8), [0]]))
    return np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)


def _segment_batches(batches: Iterator[pa.RecordBatch], length: int, gram: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        names = batch.column("doc").to_numpy()
        for block in blocks(batch.column("text"), size=1 << 18):
            document, start, count, key, looped = segments(block, length, gram)
            content = block.hashes(start, start + count + length - 1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(names[block.first + document]), pa.array((start - block.bounds[document]).astype(np.int32)),
                 pa.array(count.astype(np.int32)), pa.array(key.view(np.int64)), pa.array(content.view(np.int64)),
                 pa.array(looped)], ["doc", "start", "strings", "key", "content", "looped"])


_SPAN = "array<struct<start:int,end:int>>"


def _cut_batches(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Bytes of the segments listed for each text."""
    for batch in batches:
        raw, bounds = binary_view(batch.column("text"))
        held = batch.column("held")
        which = np.repeat(np.arange(batch.num_rows), np.diff(held.offsets.to_numpy()))
        fields = held.flatten()
        start, count = fields.field("start").to_numpy(), fields.field("strings").to_numpy()
        low = bounds[which] + start
        cut = [raw[a:b].tobytes() for a, b in zip(low.tolist(), (low + count + length - 1).tolist(), strict=True)]
        yield pa.RecordBatch.from_arrays([fields.field("key"), fields.field("content"), pa.array(cut, pa.binary())],
                                         ["key", "content", "bytes"])


def _sort_batches(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Runs of repeated strings in each distinct segment; rows come ordered by key."""
    def solve(rows: pa.Table) -> pa.RecordBatch:
        raw, bounds = binary_view(rows["bytes"])
        text = raw[bounds[0]:bounds[-1]]
        sizes, low = np.diff(bounds), bounds[:-1] - bounds[0]
        wanted = np.zeros(len(text), bool)
        wanted[ragged(low, sizes - length + 1)] = True
        found = repeated_positions(text, wanted, length)
        found[ragged(*(x[rows["copies"].to_numpy() > 1] for x in (low, sizes - length + 1)))] = True
        start, end = runs(found)
        row = np.searchsorted(low, start, "right") - 1
        spans = pa.StructArray.from_arrays([pa.array((start - low[row]).astype(np.int32)),
                                            pa.array((end - low[row]).astype(np.int32))], ["start", "end"])
        lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(len(low) + 1)).astype(np.int32)), spans)
        return pa.RecordBatch.from_arrays(
            [rows["key"].combine_chunks(), rows["content"].combine_chunks(), lists], ["key", "content", "spans"])

    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        while batch.num_rows:
            keys, ends = batch.column("key").to_numpy(), binary_view(batch.column("bytes"))[1]
            enough = int(np.searchsorted(ends - ends[0], SORTED_BYTES - size))
            later = np.flatnonzero(keys[max(enough, 1):] != keys[max(enough, 1) - 1:-1]) + max(enough, 1)
            last = held[-1].column("key")[-1].as_py() if held else None
            if held and size >= SORTED_BYTES and keys[0] != last:
                yield solve(pa.Table.from_batches(held))
                held, size = [], 0
                continue
            cut = int(later[0]) if len(later) else batch.num_rows
            held.append(batch.slice(0, cut))
            size += int(ends[cut] - ends[0])
            batch = batch.slice(cut)
    if held:
        yield solve(pa.Table.from_batches(held))


def _remove_batches(batches: Iterator[pa.RecordBatch], length: int, carried: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        raw, bounds = binary_view(batch.column("text"))
        spans = batch.column("spans").to_pylist()
        kept, removed = [], []
        for i, found in enumerate(spans):
            text = raw[bounds[i]:bounds[i + 1]]
            if not found:
                kept.append(text.tobytes())
                removed.append([])
                continue
            cover = np.zeros(len(text) + 1, np.int64)
            np.add.at(cover, [s["start"] for s in found], 1)
            np.add.at(cover, [s["end"] + length - 1 for s in found], -1)
            gone = np.cumsum(cover[:-1]) > 0
            kept.append(text[~gone].tobytes())
            removed.append([{"start": a, "end": b} for a, b in zip(*(x.tolist() for x in runs(gone)), strict=True)])
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:carried], pa.array(kept, pa.binary()),
             pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
            [*batch.schema.names[:carried], "kept", "removed"])


def repeated_runs(texts: DataFrame, length: int = LENGTH, gram: int = GRAM) -> DataFrame:
    """``(doc, start, end)``: the positions in each text at which strings start that also start elsewhere.

    ``texts`` has ``doc``, a unique key, and ``text``. Runs of one text may overlap.
    """
    spark = texts.sparkSession
    found = texts.select("doc", "text").mapInArrow(lambda b: _segment_batches(b, length, gram),
                                                   "doc long, start int, strings int, key long, content long, looped boolean")
    groups = found.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("content").alias("p"),
                                      F.max("content").alias("q"), F.max("looped").alias("looped"))
    shared = cut_lineage(spark, found.drop("looped").join(
        groups.where("n > 1 or looped").selectExpr("key", "n = 1 or p != q as mixed"), "key"), "strings")

    held = shared.where("mixed").groupBy("doc").agg(F.collect_list(F.struct("start", "strings", "key", "content")).alias("held"))
    distinct = cut_lineage(spark, texts.select("doc", "text").join(held, "doc").select("text", "held").mapInArrow(
        lambda b: _cut_batches(b, length), "key long, content long, bytes binary")
        .groupBy("key", "content").agg(F.first("bytes").alias("bytes"), F.count(F.lit(1)).alias("copies")), "strings")
    large = cut_lineage(spark, distinct.groupBy("key").count().where(F.col("count") > LARGE_GROUP).select("key"), "strings")
    solved = (distinct.join(large, "key", "left_anti").repartition("key").sortWithinPartitions("key")
              .mapInArrow(lambda b: _sort_batches(b, length), f"key long, content long, spans {_SPAN}"))
    if gram < length and not large.isEmpty():
        parts = distinct.join(large, "key").select(F.xxhash64("key", "content").alias("doc"), "key", "content",
                                                   F.col("bytes").alias("text"), "copies")
        copied = parts.where("copies > 1").select("doc", F.lit(0).alias("start"), (F.octet_length("text") - length + 1).alias("end"))
        inside = repeated_runs(parts, length, length - (length - gram) // 8).union(copied)
        solved = solved.union(parts.select("doc", "key", "content").join(inside, "doc").groupBy("key", "content").agg(
            F.collect_list(F.struct("start", "end")).alias("spans")))

    mixed = (shared.where("mixed").join(solved, ["key", "content"])
             .select("doc", F.col("start").alias("from"), F.explode("spans").alias("s"))
             .select("doc", (F.col("from") + F.col("s.start")).alias("start"), (F.col("from") + F.col("s.end")).alias("end")))
    plain = shared.where("not mixed").select("doc", "start", (F.col("start") + F.col("strings")).alias("end"))
    return mixed.union(plain)


def remove_repeated_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                            length: int = LENGTH) -> DataFrame:
    """``(id, n_bytes, kept, removed)`` for each document.

    ``removed`` lists the byte ranges covered by strings of ``length`` bytes that also
    start anywhere else, in the same text too; ``kept`` holds the other bytes, which may
    split a character. Matches never cross documents. A null text is empty. Repeated
    rows are copies of each other and lose all their strings.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    texts = texts.withColumn("doc", F.xxhash64("id", "text"))
    kind = texts.schema["id"].dataType.simpleString()
    spans = repeated_runs(texts, length).groupBy("doc").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    return (texts.join(spans, "doc", "left").select("id", F.octet_length("text").cast("long").alias("n_bytes"), "text", "spans")
            .mapInArrow(lambda b: _remove_batches(b, length, 2),
                        f"id {kind}, n_bytes long, kept binary, removed array<struct<start:long,end:long>>"))
