"""Streaming clickstream jobs: durable daily counters, sessions and sliding
visitor windows over the access-log topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType, DateType, IntegerType, LongType, StringType, StructField, StructType, TimestampType,
)

from flowstats.operators import clickstream as K
from flowstats.operators.ordered import gap_sessions
from flowstats.operators.rows import stop_at_reject
from flowstats.streaming.runner import (
    batches_to, merge_increments, read_batches, read_increments, run_available, write_batch,
)

COURSE_COUNTS = StructType([StructField("day", DateType()), StructField("course_id", IntegerType()),
                            StructField("click_count", LongType())])
REFERRER_COUNTS = StructType([StructField("day", DateType()), StructField("host", StringType()),
                              StructField("course_id", IntegerType()), StructField("click_count", LongType())])
ARCHIVE = StructType([
    StructField("topic", StringType()), StructField("partition", IntegerType()), StructField("offset", LongType()),
    StructField("ip", StringType()), StructField("ts", TimestampType()), StructField("url", StringType()),
    StructField("course_id", IntegerType()), StructField("status_code", IntegerType()),
    StructField("referer", StringType()), StructField("arrived_at", TimestampType()), StructField("key", BinaryType()),
    StructField("value", BinaryType()), StructField("copies", LongType()), StructField("day", DateType())])
CLICKS = StructType([StructField("ip", StringType()), StructField("ts", TimestampType()),
                     StructField("course_id", IntegerType())])


def counter_totals(spark: SparkSession, table: str, schema: StructType, keys: list[str]) -> DataFrame:
    """Current value of every counter: the last snapshot and all increments landed since."""
    return (read_increments(spark, table, schema).groupBy(*keys)
            .agg(F.sum("click_count").cast("bigint").alias("click_count")))


def run_click_counters(spark: SparkSession, messages: DataFrame, out: str, preview: int = 10) -> None:
    """Parse each micro-batch once and land its rejects and its increments to the
    daily course counters and the daily referrer-host counters.

    The counters count by log day, so a late click adds to its own day whenever it
    arrives. Each table is batch-keyed, so a retried batch adds nothing twice; the
    batch is persisted while its three outputs are written. At the end of a run its
    increments are merged.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        classified = K.classify_access_log(batch).persist()
        try:
            rejected = classified.where(F.col("reason").isNotNull())
            write_batch(rejected.select("topic", "partition", "offset", "line", "reason"),
                        f"{out}/rejects", batch_id)
            clicks = classified.where(F.col("reason").isNull()).select(*K.CLICK_COLUMNS)
            daily = K.course_daily_counts(clicks)
            write_batch(daily, f"{out}/course_counts", batch_id)
            write_batch(K.referrer_daily_counts(clicks), f"{out}/referrer_counts", batch_id)
            if preview:
                daily.show(preview, truncate=False)
        finally:
            classified.unpersist()

    run_available(messages.writeStream.foreachBatch(handle), f"{out}/checkpoint")
    merge_increments(spark, f"{out}/course_counts", COURSE_COUNTS, "click_count")
    merge_increments(spark, f"{out}/referrer_counts", REFERRER_COUNTS, "click_count")


def course_counter_totals(spark: SparkSession, out: str) -> DataFrame:
    return counter_totals(spark, f"{out}/course_counts", COURSE_COUNTS, ["day", "course_id"])


def referrer_counter_totals(spark: SparkSession, out: str) -> DataFrame:
    return counter_totals(spark, f"{out}/referrer_counts", REFERRER_COUNTS, ["day", "host", "course_id"])


def run_click_archive(spark: SparkSession, messages: DataFrame, out: str, strict: bool = False) -> None:
    """Archive every micro-batch's requests by log day, copies counted instead of kept.

    Messages with equal key and value are copies of one request. Each batch lands one
    row per request with the copy that arrived first, below ``archive/`` in folders by
    batch and day, and its rejected messages below ``rejects/``; with ``strict`` the
    first rejected message stops the job. Started again on the same ``out``, the job
    archives only messages that are new.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        if strict:
            batch = stop_at_reject(K.classify_access_log(batch), "line").select(*batch.columns)
        else:
            write_batch(K.access_log_rejects(batch), f"{out}/rejects", batch_id)
        requests = K.parse_access_log(K.distinct_messages(batch), columns=[*K.CLICK_COLUMNS, "key", "value", "copies"])
        by_day = requests.withColumn("day", F.to_date("ts")).hint("rebalance", "day")
        write_batch(by_day, f"{out}/archive", batch_id, ["day"])

    run_available(messages.writeStream.foreachBatch(handle), f"{out}/checkpoint")


def archived_clicks(spark: SparkSession, out: str) -> DataFrame:
    """One row per archived request over all batches. A filter on ``day`` reads only
    that day's folders."""
    landed = read_batches(spark, f"{out}/archive", ARCHIVE)
    first = F.min(F.struct("arrived_at", "topic", "partition", "offset", "ip", "ts", "url", "course_id", "status_code",
                           "referer")).alias("c")
    merged = landed.groupBy("day", "key", "value").agg(first, F.sum("copies").alias("copies"))
    return merged.select("c.topic", "c.partition", "c.offset", "day", "c.ip", "c.ts", "c.url", "c.course_id",
                         "c.status_code", "c.referer", "c.arrived_at", "copies")


def run_click_landing(spark: SparkSession, messages: DataFrame, out: str) -> None:
    """Land the accepted course clicks of every micro-batch (batch-keyed)."""
    def build(batch: DataFrame, batch_id: int) -> DataFrame:
        return K.course_clicks(K.parse_access_log(batch)).select("ip", "ts", "course_id")

    run_available(messages.writeStream.foreachBatch(batches_to(f"{out}/clicks", build)), f"{out}/checkpoint")


def sessions_from_landed(spark: SparkSession, out: str, gap_minutes: int = 30) -> DataFrame:
    """Sessions of each client over all landed clicks: a gap of more than
    ``gap_minutes`` starts a new session.

    Sessions are recomputed from the landed clicks rather than closed by a
    watermark, so a click arriving days late still joins, splits or bridges the
    right sessions.
    """
    clicks = read_batches(spark, f"{out}/clicks", CLICKS)
    sessions = gap_sessions(clicks, "ip", "ts", gap_minutes * 60)
    return (sessions.groupBy("ip", "session_start")
            .agg(F.max("ts").alias("session_end"), F.count(F.lit(1)).alias("clicks"),
                 F.count_distinct("course_id").alias("courses")))


def run_sliding_visitors(spark: SparkSession, messages: DataFrame, out: str,
                         size_seconds: int = 3, slide_seconds: int = 2) -> None:
    """Land, per micro-batch, the distinct (window, client) pairs and the click
    counts of every sliding window the batch's course clicks fall in."""
    def build(batch: DataFrame, batch_id: int) -> DataFrame:
        clicks = K.course_clicks(K.parse_access_log(batch))
        w = F.window("ts", f"{size_seconds} seconds", f"{slide_seconds} seconds")
        return (clicks.groupBy(w.start.alias("window_start"), w.end.alias("window_end"), "ip")
                .agg(F.count(F.lit(1)).alias("clicks")))

    run_available(messages.writeStream.foreachBatch(batches_to(f"{out}/window_clients", build)),
                  f"{out}/checkpoint")


def sliding_visitor_totals(spark: SparkSession, out: str) -> DataFrame:
    """Distinct visitors and clicks per sliding window over all landed batches."""
    schema = StructType([StructField("window_start", TimestampType()), StructField("window_end", TimestampType()),
                         StructField("ip", StringType()), StructField("clicks", LongType())])
    pairs = read_batches(spark, f"{out}/window_clients", schema)
    return (pairs.groupBy("window_start", "window_end")
            .agg(F.count_distinct("ip").alias("visitors"), F.sum("clicks").cast("bigint").alias("clicks")))
