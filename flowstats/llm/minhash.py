"""Near-duplicate documents by weighted MinHash.

A text is a multiset of five-word shingles. Every unit of a shingle's count owns a
Poisson process of points in time, each of which falls on one signature slot; a
slot keeps its earliest point. Two texts agree on a slot with probability equal to
the weighted Jaccard similarity of their multisets. Counts above two share a
hierarchy of processes, which is only opened where it can still bring an early
point, so a shingle repeated a thousand times costs about as much as one.

Signatures are cut into bands, and texts that share a band are compared exactly. Texts of
one template can share bands by the thousand. One lead text a band links most of them; those
that it leaves in other classes are then held against the whole band, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowstats.llm.blocks import Block, blocks, mix, ragged, windows
from flowstats.llm.components import connected
from flowstats.operators.sketch import keep_likely
from flowstats.operators.skew import hot_keys, salted_join
from flowstats.session import cut_lineage, ship_package

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# A pair at the threshold misses all 25 bands of 5 slots once in 20,000 times.
BANDS, BAND_SLOTS = 25, 5
SLOTS = BANDS * BAND_SLOTS
# Bands of up to this many texts are compared pair by pair, larger ones in blocks: so many
# texts are held while so many others pass by.
SMALL_GROUP = 16
HELD, PASSING = 256, 4096
MATCHES_AT_ONCE = 1 << 22
SIGNED_AT_ONCE = 1024
_TICK = float(1 << 32)                     # time is counted in these parts, so sums are exact
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def shingle_counts(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles as (document, 44-bit hash, count), sorted by both."""
    hashes, document, _ = windows(*block.word_hashes(), SHINGLE_WORDS)
    keys = np.sort((document.astype(np.uint64) << np.uint64(44)) | (hashes >> np.uint64(20)))
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    distinct = keys[first]
    return ((distinct >> np.uint64(44)).astype(np.int64), distinct & np.uint64((1 << 44) - 1),
            np.diff(np.append(first, len(keys))))


def _wait(random: np.ndarray, rate: np.ndarray | float = 1.0) -> np.ndarray:
    """Exponential waiting times from the upper bits of random values."""
    u = ((random >> np.uint64(20)).astype(np.float64) + 0.5) / float(1 << 44)
    return (np.log(u) * (-_TICK / rate)).astype(np.int64) + 1


def _units(document: np.ndarray, shingle: np.ndarray, count: np.ndarray,
           horizon: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Processes of single count units with a first point before their document's horizon.

    Returns (document, seed, time of the first point). Units 1 and 2 stand alone;
    above them, units (2^k, 2^(k+1)] share a process that is split in halves: one
    half keeps the earliest point, the other waits on from there.
    """
    base = mix(shingle + _GOLDEN)
    done: list[tuple] = []
    k = 0
    while True:
        low = 0 if k == 0 else 1 << (k - 1)
        index = np.flatnonzero(count > low)
        if not len(index):
            break
        width = 1 if k < 2 else 1 << (k - 1)
        seed = mix(base[index] + np.uint64(k))
        start, time = np.full(len(index), low), _wait(seed, width)
        while True:
            near = time <= horizon[document[index]]
            index, seed, start, time = index[near], seed[near], start[near], time[near]
            if width == 1:
                done.append((document[index], seed, time))
                break
            width //= 2
            coin = mix(seed ^ np.uint64(0x5851F42D4C957F2D))
            later = time + _wait(mix(coin), width)
            left_first = (coin & np.uint64(1)) == 0
            left = np.where(left_first, time, later)
            right = np.where(left_first, later, time)
            open_right = start + width < count[index]
            time = np.concatenate([left, right[open_right]])
            seed = np.concatenate([mix(seed + np.uint64(1)), mix(seed[open_right] + np.uint64(2))])
            start = np.concatenate([start, start[open_right] + width])
            index = np.concatenate([index, index[open_right]])
        k += 1
    return tuple(np.concatenate(c) for c in zip(*done, strict=True)) if done else (
        np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64))


def _nth(seed: np.ndarray, step: int) -> np.ndarray:
    """Random values of each process's point number ``step``."""
    return mix(seed + np.uint64((step + 7) * int(_GOLDEN) & ((1 << 64) - 1)))


def signatures(n: int, document: np.ndarray, shingle: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The signature of each of ``n`` documents: the earliest time on every slot."""
    weight = np.maximum(np.bincount(document, count, n), 1)
    # By then all slots but one in 3,000 documents have a point.
    horizon = (SLOTS * (np.log(SLOTS) + 8) / weight * _TICK).astype(np.int64)
    earliest = np.full(n * SLOTS, np.iinfo(np.int64).max)
    document, seed, time = _units(document, shingle, count, horizon)
    step = 0
    while len(time):
        draw = _nth(seed, step)
        slot = ((draw & np.uint64(0xFFFFF)) * np.uint64(SLOTS)) >> np.uint64(20)
        np.minimum.at(earliest, document * SLOTS + slot.astype(np.int64), time)
        step += 1
        expected = float((horizon[document] - time).sum()) / _TICK / len(time)
        if expected > 8:
            # Few processes with many points each: draw a run of points at once.
            run = int(expected) + 8
            draws = mix(seed[:, None] + (np.arange(run, dtype=np.uint64) + np.uint64(step + 7)) * _GOLDEN)
            times = time[:, None] + np.cumsum(_wait(mix(draws)), axis=1)
            slots = (((draws & np.uint64(0xFFFFF)) * np.uint64(SLOTS)) >> np.uint64(20)).astype(np.int64)
            inside = times <= horizon[document][:, None]
            np.minimum.at(earliest, (document[:, None] * SLOTS + slots)[inside], times[inside])
            step += run
            time = times[:, -1]
        time = time + _wait(mix(_nth(seed, step)))
        near = time <= horizon[document]
        document, seed, time = document[near], seed[near], time[near]
    return earliest.reshape(n, SLOTS)


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One hash for each band of each signature, with the band's number in its last five bits."""
    parts = signature.reshape(len(signature), BANDS, BAND_SLOTS).astype(np.uint64)
    keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64) * _GOLDEN, parts.shape[:2])
    for k in range(BAND_SLOTS):
        keys = mix(keys ^ parts[..., k]) + _GOLDEN
    return ((keys & np.uint64(~31 & (1 << 64) - 1)) | np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def shingle_sets(block: Block) -> Iterator[np.ndarray]:
    """Each document's multiset as sorted distinct 32-bit hashes of (shingle, occurrence)."""
    document, shingle, count = shingle_counts(block)
    occurrence = ragged(np.zeros(len(count), np.int64), count).astype(np.uint64)
    member = mix(np.repeat(shingle, count) + occurrence * _GOLDEN) >> np.uint64(32)
    keys = np.sort((np.repeat(document, count).astype(np.uint64) << np.uint64(32)) | member)
    bounds = np.searchsorted(keys, np.arange(len(block) + 1, dtype=np.uint64) << np.uint64(32))
    flat = keys.astype(np.uint32)
    return (flat[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True))


def _sign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        # However short, a document takes about SLOTS * (log(SLOTS) + 8) points, so their number is bounded.
        for block in blocks(batch.column("text"), most=SIGNED_AT_ONCE):
            document, shingle, count = shingle_counts(block)
            keys = band_keys(signatures(len(block), document, shingle, count))
            rows = batch.slice(block.first, len(block))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(block) + 1) * BANDS, pa.int32()), pa.array(keys.reshape(-1)))
            yield pa.RecordBatch.from_arrays([rows.column("id"), rows.column("same"), lists], ["id", "same", "bands"])


def _set_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        members = [m.view(np.int32) for block in blocks(batch.column("text")) for m in shingle_sets(block)]
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(members, pa.list_(pa.int32()))], ["id", "members"])


def _compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        (left, at), (right, to) = ((c.values.to_numpy(), c.offsets.to_numpy()) for c in map(batch.column, ("members_a", "members_b")))
        similar = np.zeros(batch.num_rows)
        for i in range(batch.num_rows):
            a, b = left[at[i]:at[i + 1]], right[to[i]:to[i + 1]]
            if min(len(a), len(b)) >= SIMILARITY * max(len(a), len(b)) > 0:
                both = np.sort(np.concatenate([a, b]), kind="stable")
                shared = int((both[1:] == both[:-1]).sum())
                similar[i] = shared / (len(a) + len(b) - shared)
        yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(similar)], ["a", "b", "similarity"])


class _Held:
    """Texts of a band that others are compared with: their members in order, and whose they are."""

    def __init__(self, rows: pa.Table):
        rows = rows.combine_chunks()
        self.ids, self.kind = (pa.concat_arrays(rows[c].chunks) for c in ("id", "kind"))
        members = pa.concat_arrays(rows["members"].chunks)
        self.kind, self.size = self.kind.to_numpy(), np.diff(members.offsets.to_numpy())
        flat = members.flatten().to_numpy()
        order = np.argsort(flat, kind="stable")
        self.member, self.owner = flat[order], np.repeat(np.arange(len(self.size)), self.size)[order]

    def links(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Similar texts of other classes: for each held text, one of each class in a part of the batch."""
        members, kind = batch["members"], batch["kind"].to_numpy()
        size, flat, n = np.diff(members.offsets.to_numpy()), members.flatten().to_numpy(), len(self.size)
        low = np.searchsorted(self.member, flat)
        found = np.searchsorted(self.member, flat, "right") - low
        ends = np.append(0, np.cumsum(size))
        upto = np.append(0, np.cumsum(found))[ends]
        first = 0
        while first < len(size):
            last = max(first + 1, int(np.searchsorted(upto, upto[first] + MATCHES_AT_ONCE, "right")) - 1)
            last = min(last, first + MATCHES_AT_ONCE // n)
            part = slice(ends[first], ends[last])
            text = np.repeat(np.arange(last - first), size[first:last])
            shared = np.bincount(np.repeat(text, found[part]) * n + self.owner[ragged(low[part], found[part])],
                                 minlength=(last - first) * n).reshape(-1, n)
            either = size[first:last, None] + self.size - shared
            a, b = np.nonzero((shared >= SIMILARITY * either) & (shared > 0) & (kind[first:last, None] != self.kind))
            _, one = np.unique(np.stack([kind[first + a], b]), axis=1, return_index=True)
            yield pa.RecordBatch.from_arrays([batch["id"].take(pa.array(first + a[one])), self.ids.take(pa.array(b[one]))], ["a", "b"])
            first = last


def _crowd_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links in each block of a band. Its rows follow one another, those to hold first."""
    block, rows, held = None, [], None
    for batch in batches:
        keys = np.stack([batch[c].to_numpy() for c in ("band", "row", "column", "passing")])
        starts = np.flatnonzero(np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0)))
        for start, end in zip(starts, np.append(starts[1:], batch.num_rows), strict=True):
            *key, passing = keys[:, start].tolist()
            if key != block:
                block, rows, held = key, [], None
            if not passing:
                rows.append(batch.slice(start, end - start))
            elif rows:
                held = held or _Held(pa.Table.from_batches(rows))
                yield from held.links(batch.slice(start, end - start))


def _crowd_links(crowd: DataFrame, sets: DataFrame, kind: str) -> DataFrame:
    """Links ``(a, b)`` between the classes of each band of ``crowd(band, id, class, n, most, main)``.

    ``main`` is the band's largest class, with ``most`` of its ``n`` texts. Every text of
    another class is held against all texts of the band, so no two classes are left out.
    """
    def blocks_of(count: Column, size: int) -> Column:
        return F.ceil(count / size).cast("int")

    def dealt(count: Column) -> Column:
        return F.array(F.pmod(F.xxhash64("id", "band"), count).cast("int"))

    def each(count: Column) -> Column:
        return F.sequence(F.lit(0), count - 1)

    down, across = blocks_of(F.col("n") - F.col("most"), HELD), blocks_of(F.col("n"), PASSING)
    texts = crowd.join(sets, "id").withColumn("kind", F.xxhash64("class"))
    held = texts.where("class != main").select("*", dealt(down).alias("rows"), each(across).alias("columns"), F.lit(0).alias("passing"))
    passing = texts.select("*", each(down).alias("rows"), dealt(across).alias("columns"), F.lit(1).alias("passing"))
    rows = held.union(passing).withColumn("row", F.explode("rows")).withColumn("column", F.explode("columns"))
    return rows.select("band", "row", "column", "passing", "id", "kind", "members").repartition("band", "row", "column").sortWithinPartitions(
        "band", "row", "column", "passing").mapInArrow(_crowd_batches, f"a {kind}, b {kind}")


def _classes(ids: DataFrame, links: DataFrame) -> DataFrame:
    """``ids`` with the least id that the links connect each to."""
    return ids.join(connected(links), "id", "left").select("id", *[c for c in ids.columns if c != "id"],
                                                            F.coalesce("root", "id").alias("class"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, class, copies)``: every document with the least id of its near-duplicate class.

    Documents are linked when the weighted Jaccard similarity of their five-word
    shingles is at least ``SIMILARITY``, and classes are what the links connect. A
    text of fewer than five words is one shingle. Equal texts always share a class,
    null and empty ones included. A null id gives a null class. ``copies`` is the
    number of rows with the very same text.

    Equal texts are linked through their least id and take no further part. In each band
    all texts are first compared with the one that meets the most others in all bands.
    Where the rest of a band still falls into several classes, its texts are compared with
    all those of other classes: in pairs if they are few, else block by block in the tasks.
    """
    spark = docs.sparkSession
    ship_package(spark)
    text = F.coalesce(F.col(text_col), F.lit(""))
    plain = docs.select(F.col(id_col).alias("id"), text.alias("text"))
    kind = plain.schema["id"].dataType.simpleString()
    same = F.struct(F.xxhash64("text").alias("x"), F.xxhash64("text", F.lit(1)).alias("y"))
    signed = cut_lineage(spark, plain.withColumn("same", same).mapInArrow(
        _sign_batches, f"id {kind}, same struct<x:long,y:long>, bands array<long>"), "minhash")

    groups = signed.groupBy("same").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"))
    # Rows equal in id and text are dropped before the bands multiply them.
    firsts = signed.join(groups, "same").where("id = first").dropDuplicates(["id", "same"]).select("id", F.explode("bands").alias("band"))
    crowded = firsts.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    members = cut_lineage(spark, firsts.join(crowded, "band"), "minhash")

    wanted = cut_lineage(spark, members.select("id").distinct(), "minhash")
    sets = cut_lineage(spark, keep_likely(plain, wanted, "id").join(wanted, "id").mapInArrow(
        _set_batches, f"id {kind}, members array<int>").groupBy("id").agg(F.max("members").alias("members")), "minhash")
    company = members.groupBy("id").agg(F.sum("n").alias("company"))
    members = cut_lineage(spark, members.join(company, "id").drop("n"), "minhash")
    first_lead = F.min(F.struct((-F.col("company")).alias("less"), "id")).alias("lead")

    def links_among(pairs: DataFrame) -> DataFrame:
        """The pairs ``(a, b)`` that are similar. Many may share one b."""
        pairs = cut_lineage(spark, pairs.distinct(), "minhash")
        sides = [sets.select(F.col("id").alias(x), F.col("members").alias(f"members_{x}")) for x in "ab"]
        paired = salted_join(pairs.join(sides[0], "a"), sides[1], ["b"], hot_keys(pairs, ["b"]), F.col("a"))
        return cut_lineage(spark, paired.select("a", "b", "members_a", "members_b").mapInArrow(
            _compare_batches, f"a {kind}, b {kind}, similarity double").where(F.col("similarity") >= SIMILARITY).select("a", "b"), "minhash")

    leads = members.groupBy("band").agg(first_lead).select("band", F.col("lead.id").alias("lead"))
    led = cut_lineage(spark, members.join(leads, "band").where("id != lead").select("band", "id", "lead"), "minhash")
    links = links_among(led.select(F.col("id").alias("a"), F.col("lead").alias("b")))

    # All but the leads, which have met every text of their band.
    rest = cut_lineage(spark, _classes(led.select("band", "id"), links), "minhash")
    sizes = rest.groupBy("band", "class").agg(F.count(F.lit(1)).alias("size")).groupBy("band").agg(
        F.sum("size").alias("n"), F.max(F.struct("size", "class")).alias("largest")).where("n > largest.size")
    mixed = cut_lineage(spark, rest.join(sizes.select("band", "n", F.col("largest.size").alias("most"), F.col("largest.class").alias("main")), "band"), "minhash")
    small = mixed.where(F.col("n") <= SMALL_GROUP)
    sides = [small.select("band", F.col("id").alias(x), F.col("class").alias(f"class_{x}")) for x in "ab"]
    near = sides[0].join(sides[1], "band").where("class_a < class_b").select("a", "b")
    crowd = cut_lineage(spark, _crowd_links(mixed.where(F.col("n") > SMALL_GROUP), sets, kind), "minhash")
    links = links.union(links_among(near)).union(crowd)

    alike = signed.select("id", "same").join(groups, "same").select("id", "first", "copies")
    classes = connected(links.union(alike.where("id != first").select(F.col("id").alias("a"), F.col("first").alias("b"))))
    return alike.join(classes, "id", "left").select("id", F.coalesce("root", "id").alias("class"), "copies")
