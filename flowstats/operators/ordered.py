"""Order-dependent operators (running totals, running counts, trailing windows,
gap sessions) that stay balanced when one key holds a large share of the rows.

A plain window partitioned by a hot key, or by nothing, runs in one task. Here
the rows are first range-partitioned on the order itself, and each range is a
bucket. Work is done per (key, bucket); what a bucket needs from earlier buckets
(a starting total, the last few rows, the previous timestamp) comes from a small
per-bucket summary, which has at most one row per bucket and key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowstats.session import cut_lineage


def _bucket_count(df: DataFrame, buckets: int | None) -> int:
    if buckets:
        return buckets
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def range_buckets(df: DataFrame, order: list, buckets: int | None = None) -> DataFrame:
    """Add ``_bucket``: the index of the contiguous range of ``order`` a row falls in.

    Range partitioning samples the order to pick balanced bounds, and partition
    ids follow the order, so ``_bucket`` is monotone in ``order``. The samples, and so
    the bounds, differ each time a plan runs; the rows are therefore written down with
    their bucket, and every later step reads the same ones.
    """
    n = _bucket_count(df, buckets)
    placed = df.repartitionByRange(n, *order).withColumn("_bucket", F.spark_partition_id())
    return cut_lineage(df.sparkSession, placed, "ordered")


def running_total(df: DataFrame, order: str, value: str, out: str = "total",
                  buckets: int | None = None) -> DataFrame:
    """Sum of ``value`` over all rows at or before each row in ``order`` (nulls add 0).

    ``order`` must be unique. Each bucket sums its own rows; the sums of earlier
    buckets (one row per bucket, broadcast) give its starting total.
    """
    b = range_buckets(df, [order], buckets)
    sums = b.groupBy("_bucket").agg(F.coalesce(F.sum(value), F.lit(0)).alias("_s"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("_bucket", F.coalesce(F.sum("_s").over(before), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy("_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return (b.join(F.broadcast(offsets), "_bucket")
            .withColumn(out, (F.col("_offset") + F.coalesce(F.sum(value).over(inside), F.lit(0)))
                        .cast("bigint"))
            .drop("_bucket", "_offset"))


def running_count(df: DataFrame, key: str, order: list, out: str = "running_count",
                  buckets: int | None = None) -> DataFrame:
    """Number of rows with the same ``key`` at or before each row in ``order``.

    ``order`` must be unique. A hot key is spread over all buckets; each
    (key, bucket) starts from the counts of that key in earlier buckets.
    """
    b = range_buckets(df, order, buckets)
    counts = b.groupBy(key, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(key, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy(key, "_bucket").orderBy(*order)
    return (b.join(offsets, [key, "_bucket"])
            .withColumn(out, (F.col("_offset") + F.row_number().over(inside)).cast("bigint"))
            .drop("_bucket", "_offset"))


def trailing_mean(df: DataFrame, key: str, order: list, value: str, preceding: int,
                  buckets: int | None = None) -> DataFrame:
    """Add ``_mean`` and ``_used``: mean and count of ``value`` over each row and up
    to ``preceding`` earlier rows of the same ``key`` in ``order`` (unique per key).

    The first rows of a bucket see the last ``preceding`` rows of their key from
    earlier buckets, copied in as context rows and dropped afterwards.
    """
    b = range_buckets(df, [key] + order, buckets).withColumn("_ctx", F.lit(False))
    fields = order + [value]
    last_first = Window.partitionBy(key, "_bucket").orderBy(*[F.col(c).desc() for c in order])
    tails = (b.withColumn("_rd", F.row_number().over(last_first)).where(F.col("_rd") <= preceding)
             .groupBy(key, "_bucket")
             .agg(F.sort_array(F.collect_list(F.struct(*fields))).alias("_tail")))
    by_bucket = Window.partitionBy(key).orderBy("_bucket")
    empty = F.array().cast(tails.schema["_tail"].dataType)
    earlier = F.concat(*[F.coalesce(F.lag("_tail", i).over(by_bucket), empty)
                         for i in range(preceding, 0, -1)])
    context = (tails.withColumn("_prev", earlier)
               .select(key, "_bucket", F.explode(F.slice(
                   "_prev", F.greatest(F.size("_prev") - preceding + 1, F.lit(1)), preceding)).alias("_r"))
               .select(key, *[F.col("_r")[c].alias(c) for c in fields], "_bucket",
                       F.lit(True).alias("_ctx")))
    rows = b.select(key, *fields, "_bucket", "_ctx")
    frame = Window.partitionBy(key, "_bucket").orderBy(*order).rowsBetween(-preceding, 0)
    means = (rows.unionByName(context)
             .withColumn("_mean", F.avg(value).over(frame))
             .withColumn("_used", F.count(value).over(frame))
             .where(~F.col("_ctx"))
             .select(*order, key, "_mean", "_used"))
    return b.drop("_ctx").join(means, [key] + order).drop("_bucket")


def gap_sessions(df: DataFrame, key: str, ts: str, gap_seconds: int,
                 buckets: int | None = None) -> DataFrame:
    """Add ``session_start``: rows of a key split into sessions wherever the time to
    the previous row exceeds ``gap_seconds`` (an equal gap stays in the session).

    The first row of a bucket compares with the last time of its key in an earlier
    bucket; rows before the bucket's first session start inherit the latest start
    from earlier buckets.
    """
    b = range_buckets(df, [key, ts], buckets)
    by_bucket = Window.partitionBy(key).orderBy("_bucket")
    last_times = (b.groupBy(key, "_bucket").agg(F.max(ts).alias("_last"))
                  .select(key, "_bucket", F.lag("_last").over(by_bucket).alias("_prev_bucket_last")))
    inside = Window.partitionBy(key, "_bucket").orderBy(ts)
    prev = F.coalesce(F.lag(ts).over(inside), F.col("_prev_bucket_last"))
    gap = F.unix_micros(F.col(ts)) - F.unix_micros(prev)
    flagged = (b.join(last_times, [key, "_bucket"])
               .withColumn("_new", prev.isNull() | (gap > F.lit(gap_seconds * 1_000_000)))
               .withColumn("_start_here", F.max(F.when(F.col("_new"), F.col(ts)))
                           .over(inside.rowsBetween(Window.unboundedPreceding, 0))))
    carried = (flagged.groupBy(key, "_bucket").agg(F.max(F.when(F.col("_new"), F.col(ts))).alias("_bucket_start"))
               .select(key, "_bucket", F.last("_bucket_start", ignorenulls=True)
                       .over(by_bucket.rowsBetween(Window.unboundedPreceding, -1)).alias("_carried")))
    return (flagged.join(carried, [key, "_bucket"])
            .withColumn("session_start", F.coalesce(F.col("_start_here"), F.col("_carried")))
            .drop("_bucket", "_prev_bucket_last", "_new", "_start_here", "_carried"))


def with_previous(df: DataFrame, keys: list, order: list, columns: list,
                  buckets: int | None = None) -> DataFrame:
    """Add ``previous``: the ``columns`` of the row before in ``order`` among rows with the
    same ``keys``, as a struct; null for the first one. Rows with a null key are left out.

    The first row of a bucket takes the last row of its keys in an earlier bucket.
    """
    b = range_buckets(df, keys + order, buckets)
    row = F.struct(*columns)
    by_bucket = Window.partitionBy(*keys).orderBy("_bucket")
    carried = (b.groupBy(*keys, "_bucket").agg(F.max_by(row, F.struct(*order)).alias("_last"))
               .select(*keys, "_bucket", F.lag("_last").over(by_bucket).alias("_carried")))
    inside = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    return (b.join(carried, keys + ["_bucket"])
            .withColumn("previous", F.coalesce(F.lag(row).over(inside), F.col("_carried")))
            .drop("_bucket", "_carried"))
