"""The dataset manifest against a plain hash tree held in memory."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowstats.llm.manifest import levels_above, node_place, prove_rows, row_digest


def _hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _leaf(values: tuple) -> str:
    return _hash("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def _tree(nodes: list[str]) -> tuple[str, list[list]]:
    """The top of a tree, and for each leaf the siblings before and after it on every level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, at, strict=True):
            run = nodes[i // 16 * 16:i // 16 * 16 + 16]
            path.append((run[:i % 16], run[i % 16 + 1:]))
        at = [i // 16 for i in at]
        nodes = [_hash("".join(nodes[i:i + 16])) for i in range(0, len(nodes), 16)]
    return nodes[0], paths


def _expected(rows: list[tuple]) -> list[tuple]:
    """(id, leaf, subroot, root, proof, folded) of rows (id, part, text, claimed text)."""
    parts: dict = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0], _leaf(r[:3]))):
        parts.setdefault(row[1], []).append(row)
    names = sorted(parts, key=lambda p: (p is not None, (p or "").encode()))
    trees = {p: _tree([_leaf(r[:3]) for r in parts[p]]) for p in names}
    root, tops = _tree([trees[p][0] for p in names])
    out = []
    for name, above in zip(names, tops, strict=True):
        for row, path in zip(parts[name], trees[name][1], strict=True):
            whole, folded = path + above, _leaf((*row[:2], row[3]))
            for before, after in whole:
                folded = _hash("".join([*before, folded, *after]))
            proof = _hash("".join(x for pair in whole for side in pair for x in side))
            out.append((row[0], _leaf(row[:3]), trees[name][0], root, proof, folded))
    return out


def _proved(spark, rows: list[tuple]) -> list[tuple]:
    table = spark.createDataFrame(rows, "id long, part string, text string, claimed string").withColumn("leaf", F.lit("taken"))
    digests = [row_digest(F.col("id"), F.col("part"), F.col(c)) for c in ("text", "claimed")]
    return [tuple(r) for r in prove_rows(table.select("id", "part", digests[0].alias("leaf"), digests[1].alias("claim"))).collect()]


def _key(row: tuple) -> str:
    return repr(row)


@pytest.mark.parametrize("leaves", [1, 2, 16, 17, 40, 256, 257, 300])
def test_places_follow_the_order_of_completion(leaves):
    """Appending leaves one by one completes nodes in the order of their places."""
    levels, log = levels_above(leaves), []
    for leaf in range(leaves):
        log.append((0, leaf))
        for level in range(1, levels + 1):
            if (leaf + 1) % 16 ** level == 0 or leaf + 1 == leaves:
                log.append((level, leaf // 16 ** level))
    assert [int(node_place(k, np.int64(i), leaves, levels)) for k, i in log] == list(range(len(log)))


def test_small_parts_nulls_and_repeated_rows(spark):
    rows = [(i, p, f"Text {i}", f"Text {i}" if i % 3 else f"text {i}") for p, n in
            ((None, 3), ("", 1), ("b", 17), ("é", 2), ("a", 40)) for i in range(n)]
    rows += [(4, "a", None, None), (None, "a", "x", "x"), (7, "b", "Text 7", "Text 7")]
    assert sorted(_proved(spark, rows), key=_key) == sorted(_expected(rows), key=_key)


def test_part_of_several_segments(spark):
    rows = [(i, "only", str(i), str(i) if i % 7 else "changed") for i in range(4096 + 30)] + [(1, "other", "x", "x")]
    proved = _proved(spark, rows)
    assert sorted(proved, key=_key) == sorted(_expected(rows), key=_key)
    assert sum(folded != root for *_, root, _, folded in proved) == sum(r[2] != r[3] for r in rows)


def test_many_parts_of_one_row(spark):
    rows = [(i, f"part {i}", "x", "x") for i in range(4200)]
    assert sorted(_proved(spark, rows), key=_key) == sorted(_expected(rows), key=_key)


def test_no_rows(spark):
    assert _proved(spark, []) == []
