"""Message-log bookkeeping: arrival batches, offset ranges and start positions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def arrival_batches(messages: DataFrame, seconds: int = 10) -> DataFrame:
    """Messages per ``seconds``-long arrival interval (aligned to the epoch)."""
    w = F.window("timestamp", f"{seconds} seconds")
    return (messages.groupBy(w.start.alias("window_start"), w.end.alias("window_end"))
            .agg(F.count(F.lit(1)).alias("messages")))


def dense_arrival_batches(messages: DataFrame, seconds: int = 10) -> DataFrame:
    """As ``arrival_batches`` with a 0 row for every idle interval between the first
    and the last message.

    The intervals are generated by ``spark.range`` (distributed), sized from one
    min/max aggregate, and left-joined to the counts.
    """
    spark = messages.sparkSession
    step = seconds * 1_000_000
    bounds = messages.agg(F.min(F.unix_micros("timestamp")).alias("lo"),
                          F.max(F.unix_micros("timestamp")).alias("hi")).first()
    if bounds["lo"] is None:
        return arrival_batches(messages, seconds).limit(0)
    first = (bounds["lo"] // step) * step
    n = (bounds["hi"] - first) // step + 1
    grid = spark.range(n).select(F.timestamp_micros(F.lit(first) + F.col("id") * step).alias("window_start"))
    counts = arrival_batches(messages, seconds).drop("window_end")
    return (grid.join(counts, "window_start", "left")
            .select("window_start",
                    (F.col("window_start") + F.expr(f"interval {seconds} seconds")).alias("window_end"),
                    F.coalesce("messages", F.lit(0)).cast("bigint").alias("messages")))


def offset_ranges(messages: DataFrame, by: list | None = None) -> DataFrame:
    """Half-open offset range and message count per topic partition (and ``by``)."""
    keys = (by or []) + ["topic", "partition"]
    return (messages.groupBy(*keys)
            .agg(F.min("offset").alias("from_offset"), (F.max("offset") + 1).alias("until_offset"),
                 F.count(F.lit(1)).alias("messages")))


def committed_starts(messages: DataFrame, commits: DataFrame, group_id: str) -> DataFrame:
    """Start offset per topic partition of the log: the group's latest commit (by
    ``commit_id``) or, with none, the partition's smallest offset.

    One row per partition, so the table is small and is broadcast to the log.
    """
    latest = (commits.where(F.col("group_id") == group_id)
              .groupBy("topic", "partition")
              .agg(F.max_by("until_offset", "commit_id").alias("committed")))
    earliest = messages.groupBy("topic", "partition").agg(F.min("offset").alias("earliest"))
    return (earliest.join(latest, ["topic", "partition"], "left")
            .select("topic", "partition", F.coalesce("committed", "earliest").alias("start_offset")))


def read_from(messages: DataFrame, starts: DataFrame) -> DataFrame:
    """Messages at or after their partition's start offset."""
    return (messages.join(F.broadcast(starts), ["topic", "partition"])
            .where(F.col("offset") >= F.col("start_offset")).drop("start_offset"))


def group_lags(log: DataFrame, commits: DataFrame) -> DataFrame:
    """Per consumer group and partition of the topics it reads: its committed offset, the
    messages still waiting from there on, and the time of the oldest.

    The committed offsets of all groups cut a partition into stretches. Messages are folded
    to one row per stretch in one pass, whatever the number of groups. Only the offsets,
    one per group and partition, are broadcast.
    """
    place = ["topic", "partition"]
    committed = commits.groupBy("group_id", *place).agg(F.max_by("until_offset", "commit_id").alias("committed_offset"))
    marks = committed.groupBy(*place).agg(F.sort_array(F.collect_set("committed_offset")).alias("marks"))
    passed = F.coalesce(F.size(F.filter("marks", lambda m: m <= F.col("offset"))), F.lit(0))
    stretches = (log.join(F.broadcast(marks), place, "left")
                 .groupBy(*place, F.when(F.col("marks").isNull(), 0).otherwise(passed).alias("stretch"))
                 .agg(F.count(F.lit(1)).alias("n"), F.min("timestamp").alias("oldest")))
    first = F.coalesce(F.array_position("marks", F.col("committed_offset")), F.lit(0))
    waits = F.col("stretch") >= F.col("first")
    return (commits.select("group_id", "topic").distinct().join(stretches, "topic")
            .join(committed.join(marks, place).withColumn("first", first).drop("marks"), ["group_id", *place], "left")
            .fillna(0, ["first"]).groupBy("group_id", *place, "committed_offset")
            .agg(F.coalesce(F.sum(F.when(waits, F.col("n"))), F.lit(0)).alias("waiting"),
                 F.min(F.when(waits, F.col("oldest"))).alias("oldest_waiting")))
