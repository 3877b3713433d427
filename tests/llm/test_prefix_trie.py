"""The trie of shared prefixes against one that holds all rebuilt conversations in memory."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from flowstats.llm.prefix_trie import BASE, PRIME, _carried, combined, shared_prefixes

SCHEMA = "turn int, role string, conv_id long, text string, depth string"


def _expected(rows: list[tuple]) -> list[tuple]:
    turns: dict = {}
    for turn, role, conv, text, _ in rows:
        if conv is not None:
            role, text = role or "", text or ""
            digest = hashlib.sha256(f"{len(role.encode())}:{role}{text}".encode()).digest()
            turns.setdefault(conv, []).append((turn is not None, turn or 0, role, digest, text))
    stored = {c: [(t[2], t[4]) for t in sorted(v)] for c, v in turns.items()}
    members: dict = {}
    for conv, own in stored.items():
        head = conv % 4
        rebuilt = stored.get(conv - conv % 3, [])[:head] + own[head:]
        for depth in range(len(rebuilt) + 1):
            members.setdefault(tuple(rebuilt[:depth]), []).append((conv, depth == len(rebuilt)))
    out = []
    for prefix, held in members.items():
        below = [p for p in members if p[:len(prefix)] == prefix]
        children = [p for p in below if len(p) == len(prefix) + 1]
        leaves = [p for p in below if not any(q[:-1] == p for q in below if q)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p)
        ends = ",".join(str(c) for c, end in sorted(held) if end)
        out.append((min(held)[0], len(prefix), min(members[prefix[:-1]])[0] if prefix else None, len(held), len(children),
                    len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return out


def _found(spark, rows: list[tuple], **options) -> list[tuple]:
    frame = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = shared_prefixes(frame, lambda c: c - c % 3, lambda c: c % 4, 3, **options)
    return [tuple(r)[:8] for r in found.collect()]


def _rows() -> list[tuple]:
    """Made-up turns: few different texts, so that many prefixes are shared."""
    rng = random.Random(7)
    rows = [(t, rng.choice(["user", "assistant"]), c, rng.choice(["yes", "no", "é?", ""]), "x")
            for c in range(60) if c % 7 for t in range(rng.randrange(1, 6))]
    rows += [(None, "user", 5, "first", "x"), (2, None, 5, None, "x"), (2, "user", 5, "tie", "x"), (0, "user", None, "lost", "x")]
    rows += [(t, "user", 61, "long", "x") for t in range(150)] + [(t, "user", 64, "long", "x") for t in range(140)]
    return rows + rows[:20]


def test_every_prefix_of_rebuilt_conversations(spark):
    rows = _rows()
    assert sorted(_found(spark, rows), key=repr) == sorted(_expected(rows), key=repr)


def test_equal_fingerprints_of_different_prefixes_are_told_apart(spark):
    """With base 1 a fingerprint does not depend on the order of turns, so some meet."""
    rows = [(t, "user", c, text, "x") for c, texts in enumerate(["ab", "ba", "ab", "bb"]) for t, text in enumerate(texts)]
    assert sorted(_found(spark, rows, base=1), key=repr) == sorted(_expected(rows), key=repr)


def test_no_turns(spark):
    assert _found(spark, []) == []


@pytest.mark.parametrize("cuts", [[], [1], [3, 4], [2, 5, 6, 9]])
def test_tasks_continue_a_conversation(cuts):
    """However turns are spread over tasks, the last one knows all that came before."""
    turns = [(0, 5), (1, 3), (1, 4), (1, 9), (1, 2), (1, 7), (1, 1), (2, 6), (2, 8), (2, 2)]

    def value(run: list) -> int:
        total = 0
        for _, turn in run:
            total = combined(total, turn, 1, BASE)
        return total

    tasks, starts = [], [0, *cuts]
    for task, (a, b) in enumerate(zip(starts, [*cuts, len(turns)], strict=True)):
        last = [t for t in turns[a:b] if t[0] == turns[b - 1][0]]
        tasks.append({"task": task, "first": turns[a][0],
                      "last": {"conv": turns[b - 1][0], "n": len(last), "value": value(last).to_bytes(16, "big")}})
    expected = {}
    for task, a in enumerate(starts):
        before = [t for t in turns[:a] if t[0] == turns[a][0]]
        if before:
            expected[task] = turns[a][0], len(before), value(before) % PRIME
    assert _carried(tasks, BASE) == expected


def test_where_a_turn_is_stored(spark):
    frame = spark.createDataFrame([(0, "user", 0, "a", "x"), (1, "user", 0, "b", "x"), (0, "user", 1, "c", "x"), (1, "user", 1, "d", "x")], SCHEMA)
    found = shared_prefixes(frame, lambda c: c * 0, lambda c: F.least(c, F.lit(1)), 1).where("depth > 0")
    assert {(r.conv_id, r.depth, *r.stored) for r in found.collect()} == {(0, 1, 0, 1), (0, 2, 0, 2), (1, 2, 1, 2)}
