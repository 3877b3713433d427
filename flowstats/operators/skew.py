"""Helpers that keep a hot key from landing in one task.

A key may hold a large share of all rows (one user, course, word or symbol). The
helpers find such keys with an exact, map-side-combined count, bound how many can
be called hot (so the list is small enough to broadcast), and spread each hot key
over several salted tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Keys holding at least this share of the rows are split; at most 1/share keys can
# qualify, which bounds the broadcast list.
HOT_SHARE = 0.001
# Keys below this many rows are never split: they already fit one task.
HOT_MIN_ROWS = 10_000
SALT_BUCKETS = 32


def hot_keys(df: DataFrame, keys: list[str], share: float = HOT_SHARE,
             min_rows: int = HOT_MIN_ROWS) -> DataFrame:
    """Keys holding at least ``share`` of the rows and at least ``min_rows`` rows.

    The result has at most ``1 / share`` rows, so it may be broadcast. One pass
    counts the rows (partial aggregation folds each hot key per map task).
    """
    total = df.count()
    threshold = max(min_rows, int(math.ceil(total * share)))
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
            .where(F.col("_rows") >= threshold).select(*keys))


def salted_join(big: DataFrame, small: DataFrame, keys: list[str], hot: DataFrame,
                spread_by: Column, buckets: int = SALT_BUCKETS, how: str = "inner", multiplies: bool = False) -> DataFrame:
    """Equi-join ``big`` to ``small`` on ``keys``, splitting hot keys ``buckets`` ways.

    Rows of ``big`` with a hot key get a salt from a hash of ``spread_by``; rows of
    ``small`` with a hot key are copied once per salt. Other keys keep salt 0, so
    only hot keys pay for the copies. ``hot`` must be small (see ``hot_keys``).

    Spark sizes a join's tasks by its input. Where few rows give very many
    (``multiplies``), both sides are spread over all shuffle partitions instead.
    """
    flag = "_hot"
    marked = F.broadcast(hot.select(*keys).withColumn(flag, F.lit(True)))
    big_s = (big.join(marked, keys, "left")
             .withColumn("_salt", F.when(F.col(flag), F.pmod(F.xxhash64(spread_by), F.lit(buckets)))
                         .otherwise(F.lit(0)))
             .drop(flag))
    small_s = (small.join(marked, keys, "left")
               .withColumn("_salt", F.explode(
                   F.when(F.col(flag), F.sequence(F.lit(0), F.lit(buckets - 1)))
                   .otherwise(F.array(F.lit(0)))))
               .drop(flag))
    if multiplies:
        tasks = int(big.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        big_s, small_s = (side.repartition(tasks, *keys, "_salt") for side in (big_s, small_s))
    return big_s.join(small_s, keys + ["_salt"], how).drop("_salt")
