"""Streaming word jobs: per-interval counts to the console, a SQL view or a
relational table; cumulative totals in checkpointed state; running totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from flowstats.operators import ordered as O
from flowstats.operators import words as W
from flowstats.sources.tables import stream_text_files
from flowstats.streaming.runner import batches_to, print_rows, read_batches, run_available, write_batch

# Sequence numbers summed together; one task orders the events of one range.
SEQ_RANGE = 1_000_000
# Batches whose word counts are read one by one before a snapshot adds them up.
SNAPSHOT_EVERY = 20
# The setting for the most tasks that list files, and how many of them a core gets.
LISTING_TASKS, LISTINGS_A_CORE = "spark.sql.sources.parallelPartitionDiscovery.parallelism", 3

WINDOW_WORDS = StructType([StructField("window_end", TimestampType()), StructField("word", StringType()),
                           StructField("count", LongType())])
WORD_COUNTS = StructType([StructField("word", StringType()), StructField("count", LongType())])
COUNTED_WORDS = StructType([StructField("line_id", LongType()), StructField("word", StringType()),
                            StructField("position", IntegerType()), StructField("reported", LongType())])


def run_window_word_counts(spark: SparkSession, lines: DataFrame, ts: str, out: str, seconds: int = 5,
                           sep: str = " ", preview: int | None = 20) -> None:
    """Land, per micro-batch, word counts per ``seconds``-long interval of ``ts`` and
    print the first ``preview`` of them, or all if it is None. ``lines`` is a stream
    with ``line`` and ``ts``."""
    def build(batch: DataFrame, batch_id: int) -> DataFrame:
        return W.window_word_counts(W.words(batch, sep, keep=[ts]), ts, seconds)

    run_available(lines.writeStream.foreachBatch(batches_to(f"{out}/counts", build, preview)),
                  f"{out}/checkpoint")


def window_word_totals(spark: SparkSession, out: str, name: str = "count") -> DataFrame:
    """Occurrences per interval and word over all landed batches (an interval cut by
    two micro-batches is summed)."""
    counts = read_batches(spark, f"{out}/counts", WINDOW_WORDS)
    return counts.groupBy("window_end", "word").agg(F.sum("count").cast("bigint").alias(name))


def run_sql_window_totals(spark: SparkSession, lines: DataFrame, ts: str, out: str, seconds: int = 5,
                          view: str = "batch_words", preview: int = 20) -> None:
    """Expose each micro-batch's words as a view and total them with SQL."""
    query = (f"SELECT window(ts, '{seconds} seconds').end AS window_end, word, count(*) AS count "
             f"FROM {view} GROUP BY 1, 2")

    def build(batch: DataFrame, batch_id: int) -> DataFrame:
        W.words(batch, " ", keep=[F.col(ts).alias("ts")]).createOrReplaceTempView(view)
        return batch.sparkSession.sql(query)

    run_available(lines.writeStream.foreachBatch(batches_to(f"{out}/counts", build, preview)),
                  f"{out}/checkpoint")


def run_window_counts_to_jdbc(spark: SparkSession, lines: DataFrame, ts: str, out: str, url: str,
                              table: str, seconds: int = 5, properties: dict | None = None) -> None:
    """Append each micro-batch's ``(window_end, word, wordcount, batch_id)`` rows to a
    relational table through Spark's JDBC writer, which binds values as
    parameters (quotes and tabs in words are stored as they are). Words go into the
    database's type for text of any length."""
    props = dict(properties or {})

    def handle(batch: DataFrame, batch_id: int) -> None:
        counts = (W.window_word_counts(W.words(batch, " ", keep=[ts]), ts, seconds, "wordcount")
                  .withColumn("batch_id", F.lit(batch_id).cast("bigint")))
        counts.write.jdbc(url, table, mode="append", properties=props)

    run_available(lines.writeStream.foreachBatch(handle), f"{out}/checkpoint")


def jdbc_window_totals(spark: SparkSession, url: str, table: str, properties: dict | None = None) -> DataFrame:
    """Read the relational table back, keeping one delivery of each batch."""
    rows = spark.read.jdbc(url, table, properties=dict(properties or {}))
    one_delivery = rows.dropDuplicates(["batch_id", "window_end", "word"])
    return (one_delivery.groupBy("window_end", "word")
            .agg(F.sum("wordcount").cast("bigint").alias("wordcount")))


def run_cumulative_counts(spark: SparkSession, tokens: DataFrame, key: str, out: str, whole: bool = False,
                          preview: int | None = 20) -> None:
    """Running totals per ``key`` kept in the query's checkpointed state; they never expire.

    After every micro-batch the keys it changed are printed with their new totals, or
    with ``whole`` the full table: its first ``preview`` rows, all if ``preview`` is None.
    Nothing but the state is stored; read it with ``cumulative_totals``.
    """
    def report(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            batch.write.format("noop").mode("overwrite").save()      # only partitions that are read update their state
            if preview != 0:
                print_rows(batch, preview)
        finally:
            batch.unpersist()

    counts = tokens.groupBy(key).agg(F.count(F.lit(1)).alias("count"))
    run_available(counts.writeStream.outputMode("complete" if whole else "update").foreachBatch(report), f"{out}/checkpoint")


def cumulative_totals(spark: SparkSession, out: str, key: str) -> DataFrame:
    """Every key's total as of the last finished micro-batch, read from the query's state."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{out}/checkpoint/state")
    if not path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        return spark.createDataFrame([], StructType([StructField(key, StringType()), StructField("count", LongType())]))
    state = spark.read.format("statestore").load(f"{out}/checkpoint")
    return state.select(F.col(f"key.{key}").alias(key), F.col("value.count").cast("bigint").alias("count"))


def run_running_sum(spark: SparkSession, numbers: DataFrame, out: str, width: int = SEQ_RANGE) -> None:
    """Land every event, and the sum of each range of ``width`` sequence numbers that a batch touches.

    Nothing depends on the order in which events or batches arrive, and a repeated batch
    replaces what it landed before. Read the totals with ``running_totals``.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        ranged = batch.select("seq", "num", F.floor(F.col("seq") / width).alias("range"))
        write_batch(ranged, f"{out}/events", batch_id)
        write_batch(ranged.groupBy("range").agg(F.coalesce(F.sum("num"), F.lit(0)).cast("bigint").alias("sum")),
                    f"{out}/range_sums", batch_id)

    run_available(numbers.writeStream.foreachBatch(handle), f"{out}/checkpoint")


def running_totals(spark: SparkSession, out: str) -> DataFrame:
    """``(seq, num, total)``: the sum of all landed numbers up to each event, in order of ``seq``.

    A range starts from the landed sums of the ranges before it, so a late event only
    changes its own range and the starting totals of later ones.
    """
    def landed(name: str, *columns: str) -> DataFrame:
        return read_batches(spark, f"{out}/{name}", StructType([StructField(c, LongType()) for c in columns]))

    ranges = landed("range_sums", "range", "sum").groupBy("range").agg(F.sum("sum").alias("sum"))
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.select("range", F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("start"))
    inside = Window.partitionBy("range").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    return landed("events", "seq", "num", "range").join(starts, "range").select(
        "seq", "num", (F.col("start") + F.coalesce(F.sum("num").over(inside), F.lit(0))).cast("bigint").alias("total"))


def run_blacklist_filter(spark: SparkSession, lines: DataFrame, blacklist: DataFrame, out: str) -> None:
    """Drop lines whose second field is blacklisted; lines without a second field
    go to a rejects table. The blacklist is a static table joined to each batch."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        keyed = W.second_field_keys(batch).persist()
        try:
            write_batch(keyed.where(F.col("key").isNull())
                        .select("line_id", "line", F.lit("no second field").alias("reason")),
                        f"{out}/rejects", batch_id)
            kept = W.drop_blacklisted(keyed.where(F.col("key").isNotNull()), blacklist)
            write_batch(kept.select("line_id", "line", "key"), f"{out}/kept", batch_id)
        finally:
            keyed.unpersist()

    run_available(lines.writeStream.foreachBatch(handle), f"{out}/checkpoint")


def run_text_ingest(spark: SparkSession, root: str, out: str) -> None:
    """Land the lines of the ``.txt`` files below ``root`` and archive the files read in
    ``<out>/read``. A restart with the same ``out`` reads only files that are new.

    Spark lists every folder and every new file in a task of its own unless told otherwise.
    Here a few tasks a core list them all.
    """
    lines = stream_text_files(spark, root, f"{out}/read")
    before = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, str(LISTINGS_A_CORE * spark.sparkContext.defaultParallelism))
    try:
        run_available(lines.writeStream.foreachBatch(
            lambda batch, batch_id: write_batch(batch, f"{out}/lines", batch_id)), f"{out}/checkpoint")
    finally:
        spark.conf.set(LISTING_TASKS, before)


def ingested_lines(spark: SparkSession, out: str) -> DataFrame:
    schema = StructType([StructField("path", StringType()), StructField("line", StringType())])
    return read_batches(spark, f"{out}/lines", schema).select("path", "line")


def _counts_before(spark: SparkSession, out: str, batch_id: int) -> DataFrame:
    """Each word's occurrences in the batches before ``batch_id``.

    Every ``SNAPSHOT_EVERY`` batches the counts so far are added up in a snapshot, so at
    most that many batches are read. A repeated batch writes the same snapshot again.
    """
    def counts(first: int, end: int) -> DataFrame:
        snapshot = read_batches(spark, f"{out}/snapshots", WORD_COUNTS).where(F.col("batch_id") == first)
        later = read_batches(spark, f"{out}/counts", WORD_COUNTS).where((F.col("batch_id") >= first) & (F.col("batch_id") < end))
        return snapshot.union(later).groupBy("word").agg(F.sum("count").alias("count"))

    first = batch_id - batch_id % SNAPSHOT_EVERY
    if first == batch_id > 0:
        write_batch(counts(first - SNAPSHOT_EVERY, first), f"{out}/snapshots", first)
    return counts(first, batch_id)


def run_counts_at_each_word(spark: SparkSession, lines: DataFrame, out: str) -> None:
    """Land every word with its line, its position and ``reported``, its count at that moment.

    The count covers all earlier batches and, in order of line and position, the words
    before it in its own. It is landed with the batch, and goes on after a restart.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        counted = O.running_count(W.positioned_words(batch, " ", ["line_id"]), "word", ["line_id", "position"])
        before = _counts_before(spark, out, batch_id)
        write_batch(counted.join(before, "word", "left").select(
            "line_id", "word", "position", (F.col("running_count") + F.coalesce("count", F.lit(0))).alias("reported")),
            f"{out}/words", batch_id)
        landed = read_batches(spark, f"{out}/words", COUNTED_WORDS).where(F.col("batch_id") == batch_id)
        write_batch(landed.groupBy("word").agg(F.count(F.lit(1)).alias("count")), f"{out}/counts", batch_id)

    run_available(lines.writeStream.foreachBatch(handle), f"{out}/checkpoint")


def reported_counts(spark: SparkSession, out: str) -> DataFrame:
    """Every landed word with the count reported when it arrived."""
    return read_batches(spark, f"{out}/words", COUNTED_WORDS)


def counts_at_each_word(spark: SparkSession, out: str) -> DataFrame:
    """Every landed word with its count so far in order of line and position.

    Differs from the reported counts only where lines arrived out of order.
    """
    return O.running_count(reported_counts(spark, out), "word", ["line_id", "position"]).select(
        "line_id", "position", "word", "running_count")
