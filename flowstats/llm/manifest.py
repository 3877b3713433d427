"""A Merkle manifest of a dataset: one digest for all of it, and a proof for every row.

Each part of the dataset (a source, say) is a hash tree over its rows in order, and the
parts' tops are the leaves of one more tree. Every 16 neighbours on a level become the
digest of their digests. Trees are built from aligned segments of 4,096 leaves, each by
itself: a builder appends a node as soon as the last leaf below it has come, so the place
of any node in its log follows from the sizes of the subtrees before it. Proofs read
their siblings at those places; no index is kept.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowstats.session import cut_lineage, ship_package

FAN_BITS = 4                               # 16 children a node
SEGMENT_LEVELS = 3                         # levels above the leaves of a segment
SEGMENT_BITS = FAN_BITS * SEGMENT_LEVELS
_DIGEST = 32
_LOG = "tree string, items long, segment long, nodes binary, top binary"
_PROOF = "place long, id {}, digest binary, path binary, subroot binary, root binary, folded binary"


def field_text(value: Column) -> Column:
    """A value with its length before it, so fields can be joined without doubt; null is ``-``."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def row_digest(*values: Column) -> Column:
    """SHA-256 digest of a row's values."""
    return F.unhex(F.sha2(F.concat(*map(field_text, values)), 256))


def node_place(level: int, index: np.ndarray | int, leaves: int, levels: int) -> np.ndarray | int:
    """Where node ``index`` of a level stands in the log of a tree with ``levels`` above its leaves.

    Before it come the nodes below it and below its earlier neighbours, those neighbours,
    and the nodes above that had all their leaves before its first one.
    """
    last = np.minimum((index + 1) << (FAN_BITS * level), leaves)
    below = sum(-(-last >> (FAN_BITS * k)) for k in range(level))
    return below + index + sum(index >> (FAN_BITS * (k - level)) for k in range(level + 1, levels + 1))


def levels_above(items: int) -> int:
    """Levels above the leaves of one segment of a tree of that many items."""
    if items > 1 << SEGMENT_BITS:
        return SEGMENT_LEVELS
    return next(k for k in range(SEGMENT_LEVELS + 1) if items <= 1 << (FAN_BITS * k))


def _width(leaves: int, level: int) -> int:
    return -(-leaves >> (FAN_BITS * level))


def _build_segment(key: tuple, rows: pa.Table) -> pa.Table:
    """Append a segment's leaves and every node they complete to its log."""
    tree, items, segment = key
    rows = rows.sort_by("place")
    leaves, levels = rows.num_rows, levels_above(items.as_py())
    nodes = np.zeros((node_place(levels, 0, leaves, levels) + 1, _DIGEST), np.uint8)
    level = [d.as_py() for d in rows.column("digest")]
    for k in range(levels + 1):
        nodes[node_place(k, np.arange(len(level)), leaves, levels)] = np.frombuffer(b"".join(level), np.uint8).reshape(-1, _DIGEST)
        if k < levels:
            joined = b"".join(level).hex().encode()
            run = 2 * _DIGEST << FAN_BITS
            level = [sha256(joined[i:i + run]).digest() for i in range(0, len(joined), run)]
    return pa.table({"tree": [tree], "items": [items], "segment": [segment],
                     "nodes": pa.array([nodes.tobytes()], pa.binary()), "top": pa.array([level[0]], pa.binary())})


def _read_path(path: bytes) -> Iterator[tuple[bytes, bytes]]:
    """The digests before and after a node on every level, as hex text. A path is a list of
    (count before, count after, digests)."""
    at = 0
    while at < len(path):
        before, after = path[at], path[at + 1]
        text = path[at + 2:at + 2 + (before + after) * _DIGEST].hex().encode()
        yield text[:2 * _DIGEST * before], text[2 * _DIGEST * before:]
        at += 2 + (before + after) * _DIGEST


def _prove_segment(rows: pa.Table, log: pa.Table, last: bool) -> pa.Table:
    """The path from each of a segment's items to the root, or with ``last`` the digest of its
    digests and the root that the item's claim leads to."""
    rows, log = rows.sort_by("place"), log.to_pylist()[0]
    leaves, levels = rows.num_rows, levels_above(log["items"])
    above = log["path"]
    higher = list(_read_path(above))
    higher_text = b"".join(x for pair in higher for x in pair)
    runs = []
    for k in range(levels):
        places = node_place(k, np.arange(_width(leaves, k)), leaves, levels)
        nodes = np.frombuffer(log["nodes"], np.uint8).reshape(-1, _DIGEST)[places].tobytes()
        run = _DIGEST << FAN_BITS
        runs.append([nodes[i:i + run] for i in range(0, len(nodes), run)])
    texts = [[run.hex().encode() for run in level] for level in runs] if last else []
    claims = rows.column("claim").to_pylist()
    paths, folded = [], []
    for i in range(leaves):
        if not last:
            path = b""
            for level in runs:
                i, at = i >> FAN_BITS, i % (1 << FAN_BITS)
                run = level[i]
                path += bytes([at, len(run) // _DIGEST - 1 - at]) + run[:at * _DIGEST] + run[(at + 1) * _DIGEST:]
            paths.append(path + above)
            continue
        digest, siblings = claims[i].hex().encode(), []
        for level in texts:
            i, at = i >> FAN_BITS, 2 * _DIGEST * (i % (1 << FAN_BITS))
            before, after = level[i][:at], level[i][at + 2 * _DIGEST:]
            siblings += [before, after]
            digest = sha256(before + digest + after).hexdigest().encode()
        for before, after in higher:
            digest = sha256(before + digest + after).hexdigest().encode()
        paths.append(sha256(b"".join(siblings) + higher_text).digest())
        folded.append(bytes.fromhex(digest.decode()))
    return pa.table({
        "place": rows.column("place"), "id": rows.column("id"), "digest": rows.column("digest"),
        "path": pa.array(paths, pa.binary()), "subroot": pa.array([log["subroot"]] * leaves, pa.binary()),
        "root": pa.array([log["root"]] * leaves, pa.binary()), "folded": pa.array(folded or [None] * leaves, pa.binary())})


def _prover(last: bool) -> Callable[[pa.Table, pa.Table], pa.Table]:
    return lambda rows, log: _prove_segment(rows, log, last)


def number_rows(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` with ``place``, their number from 0 within ``group``, and ``items``, the group's size.

    Rows are sorted over all tasks, so a large group is spread over several. What each
    task holds of a group is one row of a small table, which gives the later ones their start.
    """
    spark = rows.sparkSession
    keys = [group, *order]
    laid = cut_lineage(spark, rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn(
        "_at", F.monotonically_increasing_id()), "manifest").withColumn("_task", F.shiftright("_at", 33))
    held = laid.groupBy(group, "_task").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    tasks = Window.partitionBy(group)
    earlier = tasks.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = held.select(group, "_task", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_move"),
                         F.sum("_n").over(tasks).alias("items"))
    return laid.join(starts, [group, "_task"]).withColumn("place", F.col("_at") + F.col("_move")).drop("_at", "_task", "_move")


def _grow(items: DataFrame) -> list[tuple[DataFrame, DataFrame]]:
    """(items, log) of every tier: the segments' tops are the next tier's items, until each tree has one."""
    spark, tiers = items.sparkSession, []
    while True:
        items = items.withColumn("segment", F.shiftright("place", SEGMENT_BITS))
        log = cut_lineage(spark, items.select("tree", "items", "segment", "place", "digest").groupBy(
            "tree", "items", "segment").applyInArrow(_build_segment, _LOG), "manifest")
        tiers.append((items, log))
        split = log.where(F.col("items") > 1 << SEGMENT_BITS)
        if split.isEmpty():
            return tiers
        size = F.shiftright(F.col("items") + ((1 << SEGMENT_BITS) - 1), SEGMENT_BITS)
        items = split.select("tree", size.alias("items"), F.col("segment").alias("place"), F.col("top").alias("digest"))


def _prove(tiers: list[tuple[DataFrame, DataFrame]], tops: DataFrame, last: bool) -> DataFrame:
    """The paths of the lowest tier's items. ``tops`` holds each tree's own path, subroot and root."""
    columns = ["tree", "segment", "items", "nodes", "path", "subroot", "root"]
    above = None
    for tier, (items, log) in reversed(list(enumerate(tiers))):
        known = log.where(F.col("items") <= 1 << SEGMENT_BITS).join(tops, "tree").select(columns)
        if above is not None:
            known = known.union(log.join(above, ["tree", "segment"]).select(columns))
        if tier:
            items = items.withColumn("id", F.col("tree")).withColumn("claim", F.col("digest"))
        proved = items.select("tree", "segment", "place", "id", "digest", "claim").groupBy("tree", "segment").cogroup(
            known.groupBy("tree", "segment")).applyInArrow(
            _prover(last and not tier), _PROOF.format(items.schema["id"].dataType.simpleString()))
        if tier:
            above = cut_lineage(tops.sparkSession, proved.select(F.col("id").alias("tree"), F.col("place").alias("segment"),
                                                                 "path", "subroot", "root"), "manifest")
    return proved


def prove_rows(rows: DataFrame) -> DataFrame:
    """``(id, leaf, subroot, root, proof, folded)`` for every row of ``rows(id, part, leaf, claim)``.

    ``leaf`` and ``claim`` are digests: the one that enters the manifest, and the one that is
    checked against it. Rows are in order of id within their part, parts in order of their
    names; nulls come first, and rows of equal id go by digest. ``subroot`` is the top of
    the part's tree and ``root`` that of all parts; ``proof`` is the digest of all siblings
    on the way to the root, and ``folded`` the root that the claim leads to: ``root`` if the
    claim is right. All digests are hex text. Without rows there is no root and no result.
    """
    spark = rows.sparkSession
    ship_package(spark)
    # A prefix keeps the order of names and tells a null part from an empty name.
    tree = F.coalesce(F.concat(F.lit(":"), F.col("part")), F.lit(""))
    leaves = number_rows(rows.select(tree.alias("tree"), "id", F.col("leaf").alias("digest"), F.coalesce("claim", "leaf").alias("claim"),
                                     F.monotonically_increasing_id().alias("row")), "tree", ["id", "digest", "row"])
    parts = _grow(leaves)
    subroots = parts[0][1].where(F.col("items") <= 1 << SEGMENT_BITS).select("tree", "top")
    for _, log in parts[1:]:
        subroots = subroots.union(log.where(F.col("items") <= 1 << SEGMENT_BITS).select("tree", "top"))
    whole = number_rows(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("id"), F.col("top").alias("digest"),
                                        F.col("top").alias("claim")), "tree", ["id"])
    forest = _grow(whole)
    none = F.lit(b"")
    root = forest[-1][1].select("tree", none.alias("path"), none.alias("subroot"), F.col("top").alias("root"))
    tops = cut_lineage(spark, _prove(forest, root, False).select(F.col("id").alias("tree"), "path", F.col("digest").alias("subroot"), "root"), "manifest")
    return _prove(parts, tops, True).select("id", *[F.lower(F.hex(c)).alias(n) for c, n in (
        ("digest", "leaf"), ("subroot", "subroot"), ("root", "root"), ("path", "proof"), ("folded", "folded"))])
