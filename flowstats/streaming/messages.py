"""Streaming jobs over message logs: arrival-batch counts that survive restarts,
ingest from stored offsets with offset bookkeeping, and replay from the start."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from flowstats.operators import messages as M
from flowstats.streaming.runner import batches_to, read_batches, run_available, write_batch

log = logging.getLogger("flowstats.streaming.messages")

BATCH_COUNTS = StructType([StructField("window_start", TimestampType()), StructField("window_end", TimestampType()),
                           StructField("messages", LongType())])
RANGES = StructType([StructField("topic", StringType()), StructField("partition", IntegerType()),
                     StructField("from_offset", LongType()), StructField("until_offset", LongType()),
                     StructField("messages", LongType())])


def run_arrival_counts(spark: SparkSession, messages: DataFrame, out: str, seconds: int = 10) -> None:
    """Land each micro-batch's message counts per arrival interval (batch-keyed, so
    a replayed batch is not counted twice; progress is in the checkpoint)."""
    def build(batch: DataFrame, batch_id: int) -> DataFrame:
        return M.arrival_batches(batch, seconds)

    run_available(messages.writeStream.foreachBatch(batches_to(f"{out}/counts", build)), f"{out}/checkpoint")


def arrival_count_totals(spark: SparkSession, out: str) -> DataFrame:
    counts = read_batches(spark, f"{out}/counts", BATCH_COUNTS)
    return (counts.groupBy("window_start", "window_end")
            .agg(F.sum("messages").cast("bigint").alias("messages")))


def stored_positions(spark: SparkSession, out: str, before_batch: int) -> DataFrame:
    """Next offset to read per partition: the end of the last range stored before a batch."""
    ranges = read_batches(spark, f"{out}/offsets", RANGES).where(F.col("batch_id") < before_batch)
    return ranges.groupBy("topic", "partition").agg(F.max("until_offset").alias("start_offset"))


def run_offset_tracking(spark: SparkSession, messages: DataFrame, commits: DataFrame, log_table: DataFrame,
                        group_id: str, out: str) -> None:
    """Consume from stored positions, count each batch, and store the batch's offset
    ranges only after its output is written.

    Start positions: the ranges this job stored earlier, else the group's latest
    committed offsets, else the earliest offset of the partition. ``log_table`` is
    the log as a batch table, used to find each partition's earliest offset.

    The first batch after a restart may be one whose ranges are stored but whose
    progress is not. Only ranges of batches before it count, so it is read in full
    again and replaces its own output.
    """
    committed = M.committed_starts(log_table, commits, group_id)
    known: list[DataFrame] = []

    def starts(batch_id: int) -> DataFrame:
        """Where this run began, settled at its first batch."""
        if not known:
            stored = stored_positions(spark, out, batch_id).withColumnRenamed("start_offset", "_stored")
            found = committed.join(stored, ["topic", "partition"], "left").select(
                "topic", "partition", F.coalesce("_stored", "start_offset").alias("start_offset"))
            known.append(spark.createDataFrame(found.collect(), found.schema))  # one row per partition
        return known[0]

    def handle(batch: DataFrame, batch_id: int) -> None:
        consumed = M.read_from(batch, starts(batch_id)).persist()
        try:
            ranges = M.offset_ranges(consumed)
            write_batch(ranges, f"{out}/consumed", batch_id)
            n = consumed.count()
            if n:
                log.warning("batch %d consumed %d messages", batch_id, n)
            write_batch(ranges, f"{out}/offsets", batch_id)
        finally:
            consumed.unpersist()

    run_available(messages.writeStream.foreachBatch(handle), f"{out}/checkpoint")


def consumed_ranges(spark: SparkSession, out: str) -> DataFrame:
    """Per partition: messages consumed, first offset and the next offset to read."""
    ranges = read_batches(spark, f"{out}/consumed", RANGES)
    return (ranges.groupBy("topic", "partition")
            .agg(F.sum("messages").cast("bigint").alias("messages"), F.min("from_offset").alias("from_offset"),
                 F.max("until_offset").alias("until_offset")))


def run_replay(spark: SparkSession, messages: DataFrame, out: str) -> None:
    """Read the whole log from its start, with a checkpoint used by this run only,
    and land per-partition summaries of every micro-batch."""
    def build(batch: DataFrame, batch_id: int) -> DataFrame:
        return (batch.groupBy("topic", "partition")
                .agg(F.count(F.lit(1)).alias("messages"), F.min("offset").alias("first_offset"),
                     F.max("offset").alias("last_offset")))

    run_available(messages.writeStream.foreachBatch(batches_to(f"{out}/summary", build)), f"{out}/checkpoint")


def replay_summary(spark: SparkSession, out: str) -> DataFrame:
    schema = StructType([StructField("topic", StringType()), StructField("partition", IntegerType()),
                         StructField("messages", LongType()), StructField("first_offset", LongType()),
                         StructField("last_offset", LongType())])
    rows = read_batches(spark, f"{out}/summary", schema)
    return (rows.groupBy("topic", "partition")
            .agg(F.sum("messages").cast("bigint").alias("messages"), F.min("first_offset").alias("first_offset"),
                 F.max("last_offset").alias("last_offset")))
