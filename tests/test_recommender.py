"""Recommender chain: hand-checked small matrix, properties, skew salting, and
agreement with the reference SQL on the test tables."""

import glob
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F
from flowstats.operators import ratings as R
from flowstats.operators import recommend as C

# The 21 ratings of the small hand-checkable matrix: user, item, rating.
SMALL = [
    (1, "10001", 5.0), (1, "10002", 3.0), (1, "10003", 2.5),
    (2, "10001", 2.0), (2, "10002", 2.5), (2, "10003", 5.0), (2, "10004", 2.0),
    (3, "10001", 2.0), (3, "10004", 4.0), (3, "10005", 4.5), (3, "10007", 5.0),
    (4, "10001", 5.0), (4, "10003", 3.0), (4, "10004", 4.5), (4, "10006", 4.0),
    (5, "10001", 4.0), (5, "10002", 3.0), (5, "10003", 2.0), (5, "10004", 4.0), (5, "10005", 3.5),
    (5, "10006", 4.0),
]
ITEMS = ["10001", "10002", "10003", "10004", "10005", "10006", "10007"]
SCORES = {
    1: [2.095238, 2.423077, 2.294118, 1.861111, 1.550000, 1.800000, 1.250000],
    2: [2.166667, 2.500000, 2.441176, 2.000000, 1.550000, 2.050000, 1.000000],
    3: [1.904762, 1.423077, 1.441176, 2.111111, 2.600000, 1.650000, 3.875000],
    4: [3.000000, 2.846154, 3.147059, 3.055556, 2.600000, 3.300000, 2.375000],
    5: [3.238095, 3.269231, 3.323529, 3.277778, 3.200000, 3.450000, 2.875000],
}
MEAN_FILLED = {
    1: [3.595238, 3.500000, 3.529412, 3.611111, 3.650000, 3.550000, 3.875000],
    2: [2.851190, 2.942308, 2.948529, 2.798611, 2.700000, 2.912500, 2.437500],
    3: [3.565476, 3.509615, 3.492647, 3.618056, 3.762500, 3.587500, 3.875000],
    4: [4.178571, 4.115385, 4.117647, 4.201389, 4.250000, 4.125000, 4.437500],
    5: [3.400794, 3.269231, 3.323529, 3.467593, 3.541667, 3.450000, 3.729167],
}


@pytest.fixture(scope="module")
def small_ratings(spark):
    lines = spark.createDataFrame(
        [(i + 1, "userRating.txt", i + 1, f"{u},{item},{r}") for i, (u, item, r) in enumerate(SMALL)],
        "line_id long, source_file string, line_no int, line string")
    return R.latest_ratings(R.parse_rating_lines(lines))


def _grid(df, value="score"):
    got = {}
    for row in df.collect():
        got[(row["user_id"], row["item_id"])] = row[value]
    return got


def test_small_matrix_scores(small_ratings):
    got = _grid(C.item_cf_scores(small_ratings))
    assert len(got) == 35
    for user, row in SCORES.items():
        for item, want in zip(ITEMS, row):
            assert abs(got[(user, item)] - want) < 5e-7, (user, item)


def test_small_matrix_stage_sizes(small_ratings):
    pairs = C.item_pairs(small_ratings)
    cooc = C.cooccurrence(pairs)
    weights = C.normalise_rows(cooc)
    assert pairs.count() == 93
    assert cooc.count() == 43
    assert C.partial_scores(weights, small_ratings).count() == 135
    totals = {r["item_a"]: r["row_total"] for r in weights.select("item_a", "row_total").distinct().collect()}
    assert totals == {"10001": 21, "10002": 13, "10003": 17, "10004": 18, "10005": 10, "10006": 10, "10007": 4}


def test_small_matrix_mean_filled_and_top_unseen(small_ratings):
    got = _grid(C.mean_filled_scores(small_ratings))
    for user, row in MEAN_FILLED.items():
        for item, want in zip(ITEMS, row):
            assert abs(got[(user, item)] - want) < 5e-7, (user, item)
    top = C.top_unseen(C.item_cf_scores(small_ratings), small_ratings, 2)
    picks = {}
    for r in top.orderBy("user_id", "rank").collect():
        picks.setdefault(r["user_id"], []).append(r["item_id"])
    assert picks == {1: ["10004", "10006"], 2: ["10006", "10005"], 3: ["10006", "10003"],
                     4: ["10002", "10005"], 5: ["10007"]}


def test_parse_and_rejects_cover_every_line(spark, odd_dir):
    lines = spark.read.parquet(f"{odd_dir}/rating_lines.parquet")
    ok = R.parse_rating_lines(lines).count()
    bad = R.rating_line_rejects(lines)
    assert ok + bad.count() == lines.count()
    assert bad.where(F.col("reason").isNull() | (F.col("reason") == "")).count() == 0


def test_few_scores_are_ranked(small_ratings):
    """Only items that can be among a user's best unseen ones leave the tasks."""
    few = C.item_cf_scores(small_ratings, unseen=1)
    assert few.join(small_ratings, ["user_id", "item_id"]).count() == 0
    assert few.count() == 5 and C.top_unseen(few, small_ratings, 1).count() == 5
