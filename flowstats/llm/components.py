"""Connected components of a link table, by rounds of star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowstats.session import cut_lineage


def _toward_least(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Links of every vertex's neighbours to the least of them.

    ``edges`` holds (a, b) with a > b. With ``larger_only``, each vertex links its
    larger neighbours to its least neighbour or itself; otherwise each vertex links
    itself and its smaller neighbours to the least of them. Minima are combined
    before the shuffle, and a vertex of many links is split by the join.
    """
    if larger_only:
        both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).union(
            edges.select(F.col("b").alias("u"), F.col("a").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        joined = both.where("v > u").join(least, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    else:
        near = edges.select(F.col("a").alias("u"), F.col("b").alias("v"))
        least = near.groupBy("u").agg(F.min("v").alias("m"))
        joined = near.join(least, "u").where("v != m").select(F.col("v").alias("a"), F.col("m").alias("b")).union(
            least.select(F.col("u").alias("a"), F.col("m").alias("b")))
    return joined.where("a != b").distinct()


def connected(links: DataFrame) -> DataFrame:
    """``(id, root)`` for every id in ``links(a, b)`` but the roots: the least id it is connected to.

    Each round at least halves the paths, so a few rounds do; every round's links are
    a table in the shared folder. Links of an id to itself or with a null are ignored.
    """
    spark = links.sparkSession
    edges = cut_lineage(spark, links.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "components")
    last = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.hash("a", "b").cast("long"))).first()
        if tuple(state) == last or not state[0]:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("root"))
        last = tuple(state)
        edges = cut_lineage(spark, _toward_least(_toward_least(edges, True), False), "components")
