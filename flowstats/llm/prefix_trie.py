"""The trie of all prefixes that conversations share, without writing conversations out.

A run of turns has a fingerprint: a product in which each turn multiplies what came
before by a fixed base and adds its own digest. Fingerprints of two runs combine to that
of both, and the fingerprint of a run's rest follows from those of the whole and its
start. So a conversation made of one's first turns and another's rest gets the fingerprint
of every prefix from two stored runs. Prefixes of equal length and fingerprint are a node;
that their last turns are equal is checked on the stored turns they refer to, and with it,
from node to node, that the whole prefixes are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowstats.operators.ordered import running_total
from flowstats.session import cut_lineage, ship_package

PRIME = (1 << 127) - 1
BASE = int.from_bytes(sha256(b"prefix").digest()[:15], "big")
_EMPTY = bytes(16)
Batches = Iterator[pa.RecordBatch]


def combined(first: int, second: int, turns: int, base: int) -> int:
    """The fingerprint of a run followed by one of ``turns`` turns."""
    return (first * pow(base, turns, PRIME) + second) % PRIME


def _number(data: bytes | None) -> int:
    return int.from_bytes(data or b"", "big") % PRIME


def _scan_batches(batches: Batches, base: int) -> Batches:
    """Number the turns of each conversation and add the fingerprint up to each, as far as this task goes."""
    last, count, value = None, 0, 0
    for batch in batches:
        numbers, values = [], []
        for conv, digest in zip(batch.column("conv").to_pylist(), batch.column("digest").to_pylist(), strict=True):
            if conv != last:
                last, count, value = conv, 0, 0
            count += 1
            value = (value * base + _number(digest)) % PRIME
            numbers.append(count)
            values.append(value.to_bytes(16, "big"))
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(numbers, pa.int64()), pa.array(values, pa.binary())],
                                         [*batch.schema.names, "n", "value"])


def _carried(tasks: list, base: int) -> dict[int, tuple]:
    """For each task that starts inside a conversation: its id, and the number of turns and
    the fingerprint that earlier tasks hold of it. ``tasks`` has a row for each task."""
    carried, before = {}, None
    for row in sorted(tasks, key=lambda r: r["task"]):
        conv, count, value = row["last"]["conv"], row["last"]["n"], _number(row["last"]["value"])
        if before and before[0] == row["first"]:
            carried[row["task"]] = before
            if conv == before[0]:
                count, value = before[1] + count, combined(before[2], value, count, base)
        before = conv, count, value
    return carried


def _continue_batches(batches: Batches, carried: dict[int, tuple], base: int) -> Batches:
    """Add what earlier tasks hold of a conversation."""
    for batch in batches:
        rows = batch.to_pydict()
        for i, task in enumerate(rows["task"]):
            if task in carried and carried[task][0] == rows["conv"][i]:
                _, count, value = carried[task]
                rows["value"][i] = combined(value, _number(rows["value"][i]), rows["n"][i], base).to_bytes(16, "big")
                rows["n"][i] += count
        yield pa.RecordBatch.from_pydict(rows, batch.schema)


def _rebuild_batches(batches: Batches, base: int) -> Batches:
    """Fingerprints of rebuilt prefixes, and of those without their last turn: ``rest`` turns
    stored after a start of fingerprint ``own`` now follow one of fingerprint ``head``."""
    back = pow(base, -1, PRIME)
    for batch in batches:
        nodes, parents = [], []
        columns = [batch.column(c).to_pylist() for c in ("depth", "value", "head", "own", "rest", "digest")]
        for depth, value, head, own, rest, digest in zip(*columns, strict=True):
            node = _number(value)
            if head != own:
                node = combined(_number(head) - _number(own), node, rest, base)
            nodes.append(node.to_bytes(16, "big"))
            parents.append(((node - _number(digest)) * back % PRIME).to_bytes(16, "big") if depth else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column(c) for c in ("conv", "depth", "ends", "stored", "digest", "size")] + [pa.array(nodes, pa.binary()), pa.array(parents, pa.binary())],
            ["conv", "depth", "ends", "stored", "digest", "size", "node", "parent"])


def _join_batches(batches: Batches) -> Batches:
    """Sorted ids of each node, joined by commas as far as one batch goes."""
    for batch in batches:
        runs: dict[tuple, list[int]] = {}
        for depth, node, conv in zip(*[batch.column(c).to_pylist() for c in ("depth", "node", "conv")], strict=True):
            runs.setdefault((depth, node), []).append(conv)
        yield pa.RecordBatch.from_pydict({
            "depth": pa.array([k[0] for k in runs], pa.int64()), "node": pa.array([k[1] for k in runs], pa.binary()),
            "first": pa.array([r[0] for r in runs.values()], pa.int64()), "ids": [",".join(map(str, r)) for r in runs.values()]})


def _hash_batches(batches: Batches) -> Batches:
    """The digest of each node's joined ids; only the running digest is held."""
    last, state = None, None
    for batch in batches:
        done = []
        for depth, node, ids in zip(*[batch.column(c).to_pylist() for c in ("depth", "node", "ids")], strict=True):
            if (depth, node) == last:
                state.update(b"," + ids.encode())
                continue
            if state:
                done.append((*last, state.hexdigest()))
            last, state = (depth, node), sha256(ids.encode())
        yield _hashed(done)
    if state:
        yield _hashed([(*last, state.hexdigest())])


def _hashed(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"depth": pa.int64(), "node": pa.binary(), "ends": pa.string()}
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds.values())], list(kinds))


def _stored_turns(turns: DataFrame, base: int) -> DataFrame:
    """``(conv, n, value, digest, size)``: every stored turn with its number from 1 and the fingerprint up to it.

    Turns are sorted over all tasks, so a long conversation is spread over several. What
    a task passes on to the next is one row, so the driver holds a row for each task.
    """
    order = ["conv", "turn", "role", "digest"]
    scanned = cut_lineage(turns.sparkSession, turns.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "conv", "digest", "size", F.spark_partition_id().alias("task")).mapInArrow(
        lambda b: _scan_batches(b, base), "conv long, digest binary, size long, task int, n long, value binary"), "trie")
    tasks = scanned.groupBy("task").agg(F.min("conv").alias("first"), F.max(F.struct("conv", "n", "value")).alias("last")).collect()
    carried = _carried(tasks, base)
    return scanned.mapInArrow(lambda b: _continue_batches(b, carried, base), scanned.schema).drop("task")


def _prefixes(stored: DataFrame, head_of: Column, head_turns: Column, longest_head: int, base: int) -> DataFrame:
    """Every prefix of every rebuilt conversation, the empty one included, as a reference to its last stored turn."""
    heads = stored.groupBy("conv").agg(F.max("n").alias("turns"), F.sort_array(F.collect_list(F.when(
        F.col("n") <= longest_head, F.struct("n", "value", "digest", "size")))).alias("start"))
    heads = cut_lineage(stored.sparkSession, heads, "trie")
    empty = F.lit(_EMPTY)

    def after(start: str, turns: Column) -> Column:
        """The fingerprint of the first ``turns`` turns."""
        return F.when(turns > 0, F.get(start, turns - 1)["value"]).otherwise(empty)

    taken = F.least("h", F.size("head"))
    rebuilt = (heads.withColumn("h", head_turns.cast("int")).withColumn("of", head_of)
               .join(heads.select(F.col("conv").alias("of"), F.col("start").alias("head")), "of", "left")
               .withColumn("head", F.coalesce("head", F.array().cast(heads.schema["start"].dataType)))
               .select("conv", "h", "of", taken.alias("k"), "turns", F.slice("head", F.lit(1), taken).alias("turn"),
                       after("head", taken).alias("head"), F.when(F.col("turns") > F.col("h"), after("start", F.col("h"))).alias("own"))
               .withColumn("length", F.col("k") + F.greatest(F.col("turns") - F.col("h"), F.lit(0))))
    none = F.lit(None)

    def reference(rows: DataFrame, depth: Column, conv: Column, n: Column, value: Column, head: Column, own: Column,
                  digest: Column, size: Column) -> DataFrame:
        return rows.select("conv", depth.cast("long").alias("depth"), (depth == F.col("length")).alias("ends"),
                           F.struct(conv.cast("long").alias("conv"), n.cast("long").alias("n")).alias("stored"), digest.cast("binary").alias("digest"),
                           size.cast("long").alias("size"), value.alias("value"), head.alias("head"), own.alias("own"),
                           (n - F.col("h")).cast("long").alias("rest"))

    turn = F.col("t")
    own = stored.join(rebuilt.drop("turn"), "conv").where("n > h")
    parts = [
        reference(rebuilt, F.lit(0), none, none, empty, empty, empty, none, F.lit(0)),
        reference(rebuilt.select("*", F.explode("turn").alias("t")), turn["n"], F.col("of"), turn["n"], turn["value"], empty, empty, turn["digest"], turn["size"]),
        reference(own, F.col("k") + F.col("n") - F.col("h"), F.col("conv"), F.col("n"), F.col("value"), F.col("head"), F.col("own"), F.col("digest"), F.col("size")),
    ]
    return parts[0].union(parts[1]).union(parts[2]).mapInArrow(
        lambda b: _rebuild_batches(b, base), "conv long, depth long, ends boolean, stored struct<conv:long,n:long>, digest binary, "
        "size long, node binary, parent binary")


def shared_prefixes(turns: DataFrame, head_of: Callable[[Column], Column], head_turns: Callable[[Column], Column],
                    longest_head: int, base: int = BASE) -> DataFrame:
    """One row for every distinct prefix of rebuilt conversations, with sums over the trie below it.

    ``turns`` has conv_id, turn, role and text. Every conversation is rebuilt as the first
    ``head_turns(conv_id)`` turns, at most ``longest_head``, of conversation
    ``head_of(conv_id)``, none if there is no such one, and its own turns after as many.
    Turns go by number, nulls first, then by role and digest; a null role or text counts as
    empty, repeated rows are turns of their own, and rows without a conv_id are left out.

    A prefix has ``depth`` turns, ``n_convs`` conversations that start with it and
    ``conv_id``, the least of them; the empty prefix is the root. ``stored`` tells where its
    last turn is stored. ``n_leaves`` counts childless prefixes that start with it, itself
    included, and ``saved_bytes`` what is saved by storing those below it once. ``ends``
    is the SHA-256 of the sorted ids, joined by commas, of conversations that end there.
    """
    spark = turns.sparkSession
    ship_package(spark)
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256))
    plain = turns.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv"), "turn", role.alias("role"),
                                                      digest.alias("digest"), F.octet_length(text).cast("long").alias("size"))
    conv = F.col("conv")
    refs = cut_lineage(spark, _prefixes(_stored_turns(plain, base), head_of(conv), head_turns(conv), longest_head, base), "trie")
    key = ["depth", "node"]
    found = cut_lineage(spark, refs.groupBy(*key).agg(
        F.min("conv").alias("conv"), F.count(F.lit(1)).alias("n_convs"), F.min("size").alias("size"), F.min("stored").alias("stored"),
        F.min("parent").alias("parent"), F.min("digest").alias("digest"),
        F.coalesce((F.min("digest") != F.max("digest")) | (F.min("parent") != F.max("parent")), F.lit(False)).alias("mixed")), "trie")
    if not found.where("mixed").isEmpty():
        # Different prefixes met in one fingerprint: take another base.
        return shared_prefixes(turns, head_of, head_turns, longest_head, (base * base + 1) % PRIME)
    children = found.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("parent").alias("node")).agg(
        F.count(F.lit(1)).alias("n_children"))
    nodes = cut_lineage(spark, found.join(children, key, "left").select(
        *key, "parent", "conv", "n_convs", "stored", F.coalesce("n_children", F.lit(0).cast("long")).alias("n_children"),
        ((F.col("n_convs") - 1) * F.col("size")).alias("saved"), F.struct("conv", "depth").alias("at")), "trie")

    # Each node belongs to its least conversation, which also owns the nodes after it on its
    # own way down. So the nodes below one are those its conversations own, without
    # those that its least conversation owns further up.
    owned = nodes.groupBy("conv").agg(F.sum("saved").alias("saved"), F.sum(F.when(F.col("n_children") == 0, 1).otherwise(0)).alias("leaves"))
    below = refs.select("conv", *key).join(owned, "conv", "left").groupBy(*key).agg(
        F.sum("saved").alias("all_saved"), F.sum("leaves").alias("n_leaves"))
    counted = running_total(nodes.select(*key, "conv", "saved", "at"), "at", "saved").withColumn("before", F.col("total") - F.col("saved"))
    counted = cut_lineage(spark, counted, "trie")
    above = counted.join(counted.groupBy("conv").agg(F.min("before").alias("start")), "conv").select(
        *key, (F.col("before") - F.col("start")).alias("above"))

    order = [*key, "conv"]
    joined = refs.where("ends").select(*order).repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        _join_batches, "depth long, node binary, first long, ids string")
    ends = joined.repartition(*key).sortWithinPartitions(*key, "first").mapInArrow(_hash_batches, "depth long, node binary, ends string")
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("node").alias("parent"), F.col("conv").alias("parent_conv_id"))
    return (nodes.join(below, key).join(above, key).join(ends, key, "left").join(parents, ["depth", "parent"], "left")
            .select(F.col("conv").alias("conv_id"), "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                    (F.col("all_saved") - F.col("above")).alias("saved_bytes"),
                    F.coalesce("ends", F.lit(sha256(b"").hexdigest())).alias("ends"), "stored"))
