"""Item-based collaborative filtering.

score(u, a) = sum over items b rated by u of n(a, b) * rating(u, b) / total(a), where
n(a, b) counts users who rated both items and total(a) sums row a of that matrix.
The matrix is never materialised densely: it is a long table of non-zero cells.
Hot users (many items) and hot items (many raters) are salted before the joins
that would otherwise put all their pairs in one task. Scores are made task by task
from blocks of the matrix (``products.py``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowstats.operators.products import multiply
from flowstats.operators.skew import HOT_MIN_ROWS, HOT_SHARE, hot_keys, salted_join


def user_histories(ratings: DataFrame) -> DataFrame:
    """One row per user with every ``(item_id, rating)`` once, sorted by item id.

    The list of one user is bounded by the item catalogue.
    """
    return (ratings.groupBy("user_id")
            .agg(F.sort_array(F.collect_list(F.struct("item_id", "rating"))).alias("items"))
            .withColumn("n_items", F.size("items")))


def item_pairs(ratings: DataFrame, hot_share: float = HOT_SHARE,
               hot_min_rows: int = HOT_MIN_ROWS) -> DataFrame:
    """Every ordered pair of items of each user, each item paired with itself too.

    A self join on ``user_id``; a user with many items is spread over salted tasks
    so no task builds all of that user's k*k pairs.
    """
    left = ratings.select("user_id", F.col("item_id").alias("item_a"))
    right = ratings.select("user_id", F.col("item_id").alias("item_b"))
    hot = hot_keys(left, ["user_id"], hot_share, hot_min_rows)
    return salted_join(left, right, ["user_id"], hot, spread_by=F.col("item_a"))


def cooccurrence(pairs: DataFrame) -> DataFrame:
    """Users per ordered item pair. Symmetric; the diagonal counts an item's raters."""
    return pairs.groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("n"))


def normalise_rows(cooc: DataFrame) -> DataFrame:
    """Divide each cell by its ``item_a`` row total (diagonal included).

    The totals, one row per item, are summed before the shuffle and joined back, so a
    popular item's row need not sit in one task.
    """
    totals = cooc.groupBy("item_a").agg(F.sum("n").alias("row_total"))
    return (cooc.join(totals, "item_a")
            .withColumn("weight", F.col("n") / F.col("row_total")))


def partial_scores(weights: DataFrame, ratings: DataFrame, hot_share: float = HOT_SHARE,
                   hot_min_rows: int = HOT_MIN_ROWS) -> DataFrame:
    """``weight(a, b) * rating(u, b)`` for every user u who rated b, in key order (see ``multiply``)."""
    return multiply(weights, ratings, "single", hot_share, hot_min_rows)


def scores_from_weights(weights: DataFrame, ratings: DataFrame, hot_share: float = HOT_SHARE,
                        hot_min_rows: int = HOT_MIN_ROWS, unseen: int = 0) -> DataFrame:
    """Score of every item reachable from each user's ratings, in key order (see ``multiply``).

    ``n * rating`` is exact for whole and half ratings, so the sum does not depend on the
    order of a user's ratings; dividing once by the row total keeps scores stable. With
    ``unseen``, only items that can be among that many best ones not rated yet.
    """
    return multiply(weights, ratings, "unseen" if unseen else "summed", hot_share, hot_min_rows, unseen)


def item_cf_scores(ratings: DataFrame, hot_share: float = HOT_SHARE,
                   hot_min_rows: int = HOT_MIN_ROWS, unseen: int = 0) -> DataFrame:
    """Scores for every user and every item reachable from the user's ratings.

    ``ratings`` must hold one rating per user and item (see ``latest_ratings``). For
    ``unseen`` see ``scores_from_weights``.
    """
    weights = normalise_rows(cooccurrence(item_pairs(ratings, hot_share, hot_min_rows)))
    return scores_from_weights(weights, ratings, hot_share, hot_min_rows, unseen)


def strongest_reasons(picks: DataFrame, weights: DataFrame, ratings: DataFrame) -> DataFrame:
    """For each recommended item, the rated item that adds most to its score, and how much
    (ties by item id bytes). Each pick only meets its own user's ratings."""
    rated = ratings.select("user_id", F.col("item_id").alias("reason_item"), "rating")
    cells = weights.select(F.col("item_a").alias("item_id"), F.col("item_b").alias("reason_item"), "n", "row_total")
    parts = picks.join(rated, "user_id").join(cells, ["item_id", "reason_item"])
    best = F.min(F.struct((-F.col("n") * F.col("rating")).alias("less"), "reason_item", "row_total"))
    return (parts.groupBy("user_id", "rank", "item_id").agg(best.alias("best"))
            .select("user_id", "rank", "item_id", "best.reason_item",
                    (-F.col("best.less") / F.col("best.row_total")).alias("partial")))


def mean_filled_scores(ratings: DataFrame, hot_share: float = HOT_SHARE,
                       hot_min_rows: int = HOT_MIN_ROWS) -> DataFrame:
    """Scores where unrated items count as the user's mean rating instead of zero.

    ``mean_u + sum_b weight(a, b) * (rating(u, b) - mean_u)``; rows of the weight
    matrix sum to one, so this equals the product with a mean-filled rating vector.
    """
    weights = normalise_rows(cooccurrence(item_pairs(ratings, hot_share, hot_min_rows)))
    return multiply(weights, ratings, "filled", hot_share, hot_min_rows)


def top_unseen(scores: DataFrame, ratings: DataFrame, n: int = 10) -> DataFrame:
    """Each user's ``n`` best-scored items not rated yet (ties by item id bytes)."""
    unseen = scores.join(ratings.select("user_id", "item_id"), ["user_id", "item_id"], "left_anti")
    order = Window.partitionBy("user_id").orderBy(F.col("score").desc(), F.col("item_id"))
    return (unseen.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= n)
            .select("user_id", F.col("rank").cast("int"), "item_id", "score"))


def split_latest_per_user(ratings: DataFrame, order: str = "line_id"):
    """Hold out each user's latest rating, for users with at least two ratings.

    Returns ``(train, test)``. An aggregation finds each user's latest ``order`` and a
    join on the unique ``(user_id, order)`` picks the row, so a user with many
    ratings never sits in one task.
    """
    last = (ratings.groupBy("user_id")
            .agg(F.max(order).alias(order), F.count(F.lit(1)).alias("_k"))
            .where(F.col("_k") >= 2).drop("_k"))
    test = ratings.join(last, ["user_id", order], "left_semi")
    train = ratings.join(last, ["user_id", order], "left_anti")
    return train, test


def holdout_evaluation(ratings: DataFrame, order: str = "line_id", hot_share: float = HOT_SHARE,
                       hot_min_rows: int = HOT_MIN_ROWS) -> DataFrame:
    """Coverage, MAE and RMSE of mean-filled scores against each user's latest rating.

    Only the held-out items are scored: each meets its own user's other ratings.
    """
    train, test = split_latest_per_user(ratings, order)
    weights = normalise_rows(cooccurrence(item_pairs(train, hot_share, hot_min_rows)))
    cells = weights.select(F.col("item_a").alias("item_id"), "item_b", "n", "row_total")
    known = train.select("user_id", F.col("item_id").alias("item_b"), F.col("rating").alias("known"))
    parts = (test.select("user_id", "item_id").join(known, "user_id").join(cells, ["item_id", "item_b"])
             .groupBy("user_id", "item_id", "row_total")
             .agg(F.sum(F.col("n") * F.col("known")).alias("n_rating"), F.sum("n").alias("n_sum")))
    means = train.groupBy("user_id").agg(F.avg("rating").alias("user_mean"))
    score = F.col("user_mean") + (F.col("n_rating") - F.col("user_mean") * F.col("n_sum")) / F.col("row_total")
    scored = (test.select("user_id", "item_id", "rating")
              .join(parts, ["user_id", "item_id"], "left")
              .join(means, "user_id", "left")
              .withColumn("score", score)
              .withColumn("prediction", F.coalesce("score", "user_mean"))
              .withColumn("err", F.col("prediction") - F.col("rating")))
    return (scored.agg(F.count(F.lit(1)).alias("n"),
                       F.count("score").alias("covered"),
                       F.avg(F.abs("err")).alias("mae"),
                       F.sqrt(F.avg(F.col("err") * F.col("err"))).alias("rmse"))
            .select("n", "covered", F.try_divide("covered", "n").alias("coverage"), "mae", "rmse"))


def neighbours_topk(weights: DataFrame, k: int = 20) -> DataFrame:
    """Each item's ``k`` most co-rated other items (ties by item id bytes)."""
    order = Window.partitionBy("item_a").orderBy(F.col("n").desc(), F.col("item_b"))
    return (weights.where(F.col("item_a") != F.col("item_b"))
            .withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k)
            .select("item_a", F.col("rank").cast("int"), "item_b", "n", "weight"))
