"""Item components, walk ranks, rater counts and the rating model against plain versions."""

from __future__ import annotations

import random

import numpy as np
import pytest

from flowstats.operators import graph
from flowstats.operators import recommend as C
from flowstats.operators.factors import fit_predict


@pytest.fixture(scope="module")
def ratings():
    rng = random.Random(2)
    pairs = {(user, f"i{rng.randrange(12) + 12 * (user % 3)}") for user in range(60) for _ in range(rng.randint(1, 3))}
    return [(user, item, float(rng.randint(1, 5))) for user, item in sorted(pairs)] + [(99, "alone", 3.0)]


def _frame(spark, rows):
    return spark.createDataFrame(rows, "user_id long, item_id string, rating double")


def test_items_with_a_common_rater_are_connected(spark, ratings):
    label = {item: item for _, item, _ in ratings}
    for _ in label:
        for user in {u for u, *_ in ratings}:
            least = min(label[i] for u, i, _ in ratings if u == user)
            label |= {i: least for u, i, _ in ratings if u == user}
    sizes = {c: list(label.values()).count(c) for c in label.values()}
    found = {r["item_id"]: (r["component"], r["size"]) for r in graph.item_components(_frame(spark, ratings)).collect()}
    assert found == {i: (c, sizes[c]) for i, c in label.items()}


def test_ranks_solve_the_walk(spark, ratings):
    weights = C.normalise_rows(C.cooccurrence(C.item_pairs(_frame(spark, ratings))))
    items = sorted({i for _, i, _ in ratings})
    step = np.zeros((len(items), len(items)))
    for r in weights.collect():
        step[items.index(r["item_a"]), items.index(r["item_b"])] = r["weight"]
    expected = np.linalg.solve(np.eye(len(items)) - 0.85 * step.T, np.full(len(items), 0.15 / len(items)))
    found = {r["item_id"]: r["rank"] for r in graph.item_rank(weights).collect()}
    assert [found[i] for i in items] == pytest.approx(expected.tolist(), rel=1e-6)


def test_ranks_settle_within_forty_steps(spark, ratings):
    """Also where parts of the graph are not connected, so that plain steps settle slowly."""
    weights = C.normalise_rows(C.cooccurrence(C.item_pairs(_frame(spark, ratings))))
    ranks = [r["rank"] for r in graph.item_rank(weights, max_iterations=40).collect()]
    assert sum(ranks) == pytest.approx(1, rel=1e-9)


def test_few_raters_are_counted_exactly(spark, ratings):
    found = {r["item_id"]: r["raters_estimate"] for r in graph.distinct_raters_approx(_frame(spark, ratings + ratings[:9])).collect()}
    assert found == {item: sum(i == item for _, i, _ in ratings) for _, item, _ in ratings}


def test_model_learns_users_and_items(spark):
    """Made-up ratings are a user's mood plus an item's quality, so they can be predicted."""
    rng = random.Random(5)
    mood, quality = [rng.uniform(-1, 1) for _ in range(60)], [rng.uniform(-1, 1) for _ in range(25)]
    rows = [(u, f"i{i}", 3 + mood[u] + quality[i]) for u in range(60) for i in range(25)]
    rng.shuffle(rows)
    _, metrics = fit_predict(_frame(spark, rows[300:]), _frame(spark, rows[:300]))
    row = metrics.first()
    assert row["test_rows"] == 300 and row["rmse"] < 0.5 * row["baseline_rmse"]
