"""Iterative jobs over the item graph: connected components and a damped random
walk. Each iteration is a join and an aggregation; the state between iterations
is written to the shared folder so a lost executor re-reads it instead of
recomputing every earlier iteration."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowstats.operators.skew import HOT_MIN_ROWS, HOT_SHARE, hot_keys, salted_join
from flowstats.session import cut_lineage


def item_components(ratings: DataFrame, hot_share: float = HOT_SHARE,
                    hot_min_rows: int = HOT_MIN_ROWS) -> DataFrame:
    """Connected components of the co-rating graph, labelled by the smallest item id.

    Items rated by one user are all connected, so each user's items are linked to
    the user's smallest item only (a star: k edges instead of k*k pairs). Labels
    then spread by minimum over the edges, with pointer jumping (an item takes the
    label of its label) so long chains collapse in few rounds.
    """
    spark = ratings.sparkSession
    items = ratings.select("user_id", "item_id")
    hubs = items.groupBy("user_id").agg(F.min("item_id").alias("hub"))
    hot = hot_keys(items, ["user_id"], hot_share, hot_min_rows)
    star = (salted_join(items, hubs, ["user_id"], hot, spread_by=F.col("item_id"))
            .where(F.col("item_id") != F.col("hub")).select(F.col("item_id").alias("a"), F.col("hub").alias("b")))
    edges = cut_lineage(spark, star.unionByName(star.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(),
                        "components_edges")
    labels = cut_lineage(spark, items.select("item_id").distinct().withColumn("label", F.col("item_id")),
                         "components_labels")
    while True:
        offered = edges.join(labels.withColumnRenamed("item_id", "b"), "b").select(
            F.col("a").alias("item_id"), "label")
        best = labels.unionByName(offered).groupBy("item_id").agg(F.min("label").alias("label"))
        jumped = (best.join(best.select(F.col("item_id").alias("label"), F.col("label").alias("label2")), "label")
                  .select("item_id", F.least("label", "label2").alias("label")))
        jumped = cut_lineage(spark, jumped, "components_labels")
        changed = (jumped.join(labels.withColumnRenamed("label", "old"), "item_id")
                   .where(F.col("label") != F.col("old")).count())
        labels = jumped
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select("item_id", F.col("label").alias("component"), "size")


def item_rank(weights: DataFrame, damping: float = 0.85, tolerance: float = 1e-9,
              max_iterations: int = 400, check_every: int = 10) -> DataFrame:
    """Stationary distribution of a walk that follows ``weight(a, b)`` with
    probability ``damping`` and jumps to a uniformly random item otherwise.

    The ranks solve rank(b) = (1 - damping) / N + damping * sum_a rank(a) * weight(a, b).
    Rows of ``weights`` sum to one and every item has a self cell, so no rank is
    lost and every item receives some. The walk without jumps is reversible with
    stationary distribution proportional to the row totals, which is the starting
    vector. Reversible also means that all its eigenvalues are real, so Chebyshev's
    method applies: each step goes beyond the plain one by a known factor, seen from the
    state before, and a third of the steps of a power iteration are enough. Every ``check_every``
    iterations the state is written to the shared folder, and iteration stops once no
    rank moves by more than ``tolerance`` relative to its value.
    """
    spark = weights.sparkSession
    cells = cut_lineage(spark, weights.select("item_a", "item_b", "weight", "row_total"), "rank_cells")
    rows = cells.select("item_a", "row_total").distinct()
    n = rows.count()
    grand = rows.select(F.sum("row_total")).first()[0]
    start = F.col("row_total") / F.lit(float(grand or 1))
    rank = cut_lineage(spark, rows.select(F.col("item_a").alias("item_id"), start.alias("rank"), start.alias("before")), "rank_state")
    if not n:
        return rank.select("item_id", "rank")
    step = cells.select("item_a", "item_b", "weight")
    beyond = 1.0
    for i in range(1, max_iterations + 1):
        own = F.col("item_a") == F.col("item_b")
        plain = F.lit((1 - damping) / n) + F.lit(damping) * F.sum(F.col("rank") * F.col("weight"))
        before = F.max(F.when(own, F.col("before")))
        rank = (step.join(rank.withColumnRenamed("item_id", "item_a"), "item_a")
                .groupBy(F.col("item_b").alias("item_id"))
                .agg((before + F.lit(beyond) * (plain - before)).alias("rank"), F.max(F.when(own, F.col("rank"))).alias("before")))
        beyond = 1 / (1 - damping ** 2 * beyond / (2 if i == 1 else 4))
        if i % check_every:
            continue
        rank = cut_lineage(spark, rank, "rank_state")
        moved = rank.select(F.max(F.abs(F.col("rank") - F.col("before")) / F.abs("rank"))).first()[0]
        if moved is None or moved <= tolerance:
            break
    else:
        raise RuntimeError(f"ranks still move by {moved} after {max_iterations} iterations")
    return rank.select("item_id", "rank")


def distinct_raters_approx(ratings: DataFrame, lg_entries: int = 14) -> DataFrame:
    """Distinct raters per item from a theta sketch (exact below 2**lg_entries raters)."""
    return (ratings.groupBy("item_id")
            .agg(F.theta_sketch_estimate(F.theta_sketch_agg("user_id", lg_entries)).alias("raters_estimate")))
