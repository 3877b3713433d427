"""Streaming quote jobs: mean price per symbol per interval published as JSON
messages, the price history store, the relay to a channel, and the join of ticks
and records."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType, DateType, DoubleType, IntegerType, LongType, StringType, StructField, StructType, TimestampType,
)

from flowstats.functions import utc_date
from flowstats.operators import quotes as Q
from flowstats.streaming.runner import read_batches, run_available, write_batch

SUMS = StructType([StructField("window_end", TimestampType()), StructField("symbol", StringType()),
                   StructField("price_sum", DoubleType()), StructField("ticks", LongType()),
                   StructField("day", DateType())])


MESSAGES = StructType([StructField("partition", IntegerType()), StructField("offset", LongType()),
                       StructField("symbol", StringType()), StructField("price", DoubleType()),
                       StructField("timestamp", TimestampType()), StructField("day", DateType())])
PAIRS = StructType([StructField("tick_partition", IntegerType()), StructField("tick_offset", LongType()),
                    StructField("record_partition", IntegerType()), StructField("record_offset", LongType()),
                    StructField("symbol", StringType()), StructField("tick_price", DoubleType()),
                    StructField("record_price", DoubleType())])
HISTORY = StructType([StructField("symbol", StringType()), StructField("trade_time", TimestampType()),
                      StructField("price", DoubleType()), StructField("timestamp", TimestampType()),
                      StructField("partition", IntegerType()), StructField("offset", LongType()),
                      StructField("trade_date", DateType())])


def _averages(sums: DataFrame) -> DataFrame:
    return (sums.groupBy("window_end", "symbol")
            .agg(F.sum("price_sum").alias("s"), F.sum("ticks").alias("n"))
            .select("symbol", (F.unix_micros("window_end") / F.lit(1_000_000.0)).alias("timestamp"),
                    (F.col("s") / F.col("n")).cast("double").alias("average")))


def run_average_publisher(spark: SparkSession, messages: DataFrame, out: str, seconds: int = 5) -> None:
    """Per micro-batch: quarantine unparseable ticks, land price sums
    and counts per interval and symbol, and publish the updated mean of every
    interval the batch touched as a JSON message ``{symbol, timestamp, average}``.

    The published topic is ``<out>/averages`` (``key``, ``value`` as on a broker);
    an interval cut by two micro-batches is published again with the full mean. The sums
    are landed by day, and a batch reads back only the days it touched.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        classified = Q.classify_ticks(batch).persist()
        try:
            write_batch(classified.where(F.col("reason").isNotNull())
                        .select("topic", "partition", "offset", "line", "reason"), f"{out}/rejects", batch_id)
            ticks = classified.where(F.col("reason").isNull())
            sums = (ticks.groupBy(F.window("timestamp", f"{seconds} seconds").end.alias("window_end"), "symbol")
                    .agg(F.sum("price").alias("price_sum"),
                         F.count(F.lit(1)).alias("ticks")))
            write_batch(sums.withColumn("day", utc_date(F.col("window_end"))), f"{out}/sums", batch_id, ["day"])
            sums = read_batches(batch.sparkSession, f"{out}/sums", SUMS)
            days = [r["day"] for r in sums.where(F.col("batch_id") == batch_id).select("day").distinct().collect()]
            landed = sums.where(F.col("day").isin(days))
            touched = landed.where(F.col("batch_id") == batch_id).select("window_end", "symbol").distinct()
            updated = _averages(landed.join(touched, ["window_end", "symbol"], "left_semi"))
            payload = F.to_json(F.struct("symbol", "timestamp", "average"))
            write_batch(updated.select(F.lit(None).cast("binary").alias("key"),
                                       payload.cast("binary").alias("value")), f"{out}/averages", batch_id)
        finally:
            classified.unpersist()

    run_available(messages.writeStream.foreachBatch(handle), f"{out}/checkpoint")


def published_averages(spark: SparkSession, out: str) -> DataFrame:
    """The averages as published, parsed back; the last publication of each
    (symbol, interval) wins."""
    schema = "symbol string, timestamp double, average double"
    msgs = read_batches(spark, f"{out}/averages",
                        StructType([StructField("key", BinaryType()), StructField("value", BinaryType())]))
    parsed = msgs.select("batch_id", F.from_json(F.col("value").cast("string"), schema).alias("m"))
    return (parsed.groupBy("m.symbol", "m.timestamp")
            .agg(F.max_by("m.average", "batch_id").alias("average"))
            .select("symbol", "timestamp", "average"))


def run_history_store(spark: SparkSession, messages: DataFrame, out: str) -> None:
    """Append each micro-batch's accepted records to the history log, partitioned by
    trade date, with arrival order kept; rejects go to their own table.

    Reading the history keeps the last arrival per (symbol, trade_time), so the
    append is an upsert and replaying messages leaves the history unchanged.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        classified = Q.classify_records(batch).persist()
        try:
            write_batch(classified.where(F.col("reason").isNotNull())
                        .select("topic", "partition", "offset", "line", "reason"), f"{out}/rejects", batch_id)
            ok = classified.where(F.col("reason").isNull())
            rows = ok.select("symbol", "trade_time", "price", "timestamp", "partition", "offset",
                             utc_date(F.col("trade_time")).alias("trade_date"))
            (rows.write.mode("overwrite").partitionBy("trade_date")
             .parquet(f"{out}/history_log/batch_id={batch_id}"))
        finally:
            classified.unpersist()

    run_available(messages.writeStream.foreachBatch(handle), f"{out}/checkpoint")


def current_history(spark: SparkSession, out: str) -> DataFrame:
    """One price per (symbol, trade_time) from the latest arrival, rounded to 6 places."""
    log = read_batches(spark, f"{out}/history_log", HISTORY)
    return Q.latest_prices(log).select("symbol", "trade_time", "price")


def run_price_board(spark: SparkSession, messages: DataFrame, out: str) -> None:
    """Land every micro-batch's last tick per symbol and day, and its rejects. The board is
    read from these few rows, so it is current after each batch and replays change nothing."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        classified = Q.classify_ticks(batch).persist()
        try:
            write_batch(classified.where(F.col("reason").isNotNull())
                        .select("topic", "partition", "offset", "line", "reason"), f"{out}/rejects", batch_id)
            write_batch(Q.daily_last_ticks(classified.where(F.col("reason").isNull())), f"{out}/last_ticks", batch_id)
        finally:
            classified.unpersist()

    run_available(messages.writeStream.foreachBatch(handle), f"{out}/checkpoint")


def current_board(spark: SparkSession, out: str) -> DataFrame:
    """Each symbol's current price and the last one of its trading day before."""
    tick = StructType([StructField("timestamp", TimestampType()), StructField("partition", IntegerType()),
                       StructField("offset", LongType()), StructField("price", DoubleType())])
    return Q.price_board(read_batches(spark, f"{out}/last_ticks", StructType([
        StructField("symbol", StringType()), StructField("day", DateType()), StructField("last", tick)])))


def folder_channel(folder: str) -> Callable[[DataFrame, int], None]:
    """A publish-subscribe channel kept as JSON lines in a folder of any file system.

    Stands in for a broker channel where none is reachable. A batch that is sent again
    replaces its first delivery.
    """
    def publish(messages: DataFrame, batch_id: int) -> None:
        (messages.select("partition", "offset", F.base64("value").alias("payload"))
         .write.mode("overwrite").json(f"{folder}/batch_id={batch_id}"))
    return publish


def run_relay(spark: SparkSession, messages: DataFrame, out: str,
              publish: Callable[[DataFrame, int], None]) -> None:
    """Hand every message of every micro-batch unchanged to ``publish``, at least once."""
    run_available(messages.writeStream.foreachBatch(
        lambda batch, batch_id: publish(batch.select("partition", "offset", "value"), batch_id)), f"{out}/checkpoint")


def channel_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Messages found on a folder channel, one per (partition, offset)."""
    rows = spark.read.schema("partition int, offset long, payload string").json(folder)
    return (rows.dropDuplicates(["partition", "offset"])
            .select("partition", "offset", F.unbase64("payload").alias("payload")))


def run_tick_record_join(spark: SparkSession, messages: DataFrame, symbols: DataFrame, out: str, seconds: int = 5) -> None:
    """Match ticks and records of the same listed stock within ``seconds``, however late one arrives.

    Both sides are landed by day. A batch's new messages meet the landed ones of the days
    they touch, so nothing is kept in stream state, and each pair is written with the
    batch that completes it. A repeated batch writes the same pairs again in their place.
    """
    parsers = {"ticks": ("stock-ticks", Q.parse_ticks), "records": ("stock-records", Q.parse_records)}
    bound = F.expr(f"interval {seconds} seconds")

    def handle(batch: DataFrame, batch_id: int) -> None:
        landed, new = {}, {}
        for side, (topic, parse) in parsers.items():
            rows = parse(batch.where(F.col("topic") == topic)).select("partition", "offset", "symbol", "price", "timestamp")
            write_batch(rows.withColumn("day", utc_date(F.col("timestamp"))), f"{out}/{side}", batch_id, ["day"])
            landed[side] = read_batches(batch.sparkSession, f"{out}/{side}", MESSAGES)
            new[side] = landed[side].where(F.col("batch_id") == batch_id)

        def near(side: str, others: str) -> DataFrame:
            """Landed rows of the days that the other side's new ones can match."""
            edges = F.array(*[utc_date(t) for t in (F.col("timestamp") - bound, F.col("timestamp") + bound)])
            days = [r["day"] for r in new[others].select(F.explode(edges).alias("day")).distinct().collect()]
            return landed[side].where(F.col("day").isin(days))

        earlier = near("ticks", "records").where(F.col("batch_id") < batch_id)
        known = near("records", "ticks").where(F.col("batch_id") <= batch_id)
        pairs = Q.tick_record_pairs(new["ticks"], known, symbols, seconds).union(
            Q.tick_record_pairs(earlier, new["records"], symbols, seconds))
        write_batch(pairs, f"{out}/pairs", batch_id)

    run_available(messages.writeStream.foreachBatch(handle), f"{out}/checkpoint")


def tick_record_pairs(spark: SparkSession, out: str) -> DataFrame:
    """All pairs that the join has found so far."""
    return read_batches(spark, f"{out}/pairs", PAIRS).drop("batch_id")
