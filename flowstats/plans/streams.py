"""Streaming jobs run over the archived tables, end to end.

Each job reads its table as a stream (files already present first), keeps its
checkpoint and result tables in a new run folder below ``spark.checkpoint.dir``,
runs until the input is exhausted, and returns its final result as a batch
DataFrame read from what it landed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowstats.functions import decode_utf8, strip_control
from flowstats.operators import words as W
from flowstats.plans.text import txt_files
from flowstats.session import run_dir
from flowstats.sources import read_table, stream_table
from flowstats.streaming import clickstream as SC
from flowstats.streaming import messages as SM
from flowstats.streaming import quotes as SQ
from flowstats.streaming import words as SW


def clickstream_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Access-log topics to durable daily course and referrer-host counters; returns
    the course counters. Run twice on one checkpoint to see the restart add nothing."""
    out = run_dir(spark, "clickstream_counters")
    SC.run_click_counters(spark, stream_table(spark, folder, "access_messages"), out)
    SC.run_click_counters(spark, stream_table(spark, folder, "access_messages"), out)
    return SC.course_counter_totals(spark, out)


def click_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Both access topics as typed requests by log day, each with its number of copies.
    The job runs twice; the second run finds nothing new."""
    out = run_dir(spark, "click_archive")
    for _ in range(2):
        SC.run_click_archive(spark, stream_table(spark, folder, "access_messages"), out)
    return SC.archived_clicks(spark, out)


def visit_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions of course clicks per client, split by 30 minutes of inactivity."""
    out = run_dir(spark, "visit_sessions")
    SC.run_click_landing(spark, stream_table(spark, folder, "access_messages"), out)
    return SC.sessions_from_landed(spark, out, 30)


def sliding_visitor_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct visitors and clicks per 3-second window sliding every 2 seconds."""
    out = run_dir(spark, "sliding_visitors")
    SC.run_sliding_visitors(spark, stream_table(spark, folder, "access_messages"), out, 3, 2)
    return SC.sliding_visitor_totals(spark, out)


def _socket_lines(spark: SparkSession, folder: str) -> DataFrame:
    return stream_table(spark, folder, "socket_lines")


def network_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Socket lines to word counts per 5-second arrival interval; each batch's counts are printed whole."""
    out = run_dir(spark, "network_word_count")
    SW.run_window_word_counts(spark, _socket_lines(spark, folder), "arrived_at", out, 5, preview=None)
    return SW.window_word_totals(spark, out)


def sql_batch_word_totals(spark: SparkSession, folder: str) -> DataFrame:
    """As ``network_word_count``, each batch totalled by SQL over a view of its words."""
    out = run_dir(spark, "sql_word_totals")
    SW.run_sql_window_totals(spark, _socket_lines(spark, folder), "arrived_at", out, 5)
    return SW.window_word_totals(spark, out, "total")


def word_count_to_database(spark: SparkSession, folder: str, url: str | None = None) -> DataFrame:
    """Per-batch socket word counts appended to a relational table, read back.

    Without ``url`` an in-memory Derby database inside this Spark process is used,
    which only this process can see.
    """
    out = run_dir(spark, "word_count_db")
    url = url or f"jdbc:derby:memory:wordcounts_{out.rsplit('/', 1)[-1]};create=true"
    props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    SW.run_window_counts_to_jdbc(spark, _socket_lines(spark, folder), "arrived_at", out, url, "word_counts",
                                 5, props)
    return SW.jdbc_window_totals(spark, url, "word_counts", props)


def cumulative_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running word totals across batches, kept in checkpointed state."""
    out = run_dir(spark, "cumulative_words")
    SW.run_cumulative_counts(spark, W.words(_socket_lines(spark, folder)), "word", out)
    return SW.cumulative_totals(spark, out, "word")


def cumulative_char_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running totals of characters (spaces included) across batches."""
    out = run_dir(spark, "cumulative_chars")
    SW.run_cumulative_counts(spark, W.chars(_socket_lines(spark, folder)), "chr", out)
    return SW.cumulative_totals(spark, out, "chr")


def topic_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts over access-log payloads per 5-second broker-time interval."""
    out = run_dir(spark, "topic_word_count")
    msgs = stream_table(spark, folder, "access_messages")
    lines = msgs.where(F.col("value").isNotNull()).select("timestamp", decode_utf8(F.col("value")).alias("line"))
    SW.run_window_word_counts(spark, lines, "timestamp", out, 5)
    return SW.window_word_totals(spark, out)


def agent_event_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts over log-agent event bodies per 5-second interval."""
    out = run_dir(spark, "agent_word_count")
    events = stream_table(spark, folder, "agent_events")
    lines = events.select("received_at", strip_control(decode_utf8(F.col("body"))).alias("line"))
    SW.run_window_word_counts(spark, lines, "received_at", out, 5)
    return SW.window_word_totals(spark, out)


def word_count_per_event(spark: SparkSession, folder: str) -> DataFrame:
    """Every occurrence of a word in the socket lines with its count so far, which each
    batch also reports as it arrives."""
    out = run_dir(spark, "word_count_per_event")
    SW.run_counts_at_each_word(spark, _socket_lines(spark, folder), out)
    return SW.counts_at_each_word(spark, out)


def file_stream_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts over landed files per 5-second interval of file arrival."""
    out = run_dir(spark, "file_stream_word_count")
    SW.run_window_word_counts(spark, stream_table(spark, folder, "text_files"), "modified_at", out, 5)
    return SW.window_word_totals(spark, out)


def file_word_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Running counts of comma-separated words over landed ``.txt`` files, with the
    full table shown after each update; a restart resumes without recounting."""
    out = run_dir(spark, "file_word_totals")
    for _ in range(2):
        tokens = W.words(txt_files(stream_table(spark, folder, "text_files")), ",")
        SW.run_cumulative_counts(spark, tokens, "word", out, whole=True, preview=None)
    return SW.cumulative_totals(spark, out, "word")


def running_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Global running total reported after every emitted number."""
    out = run_dir(spark, "running_sum")
    SW.run_running_sum(spark, stream_table(spark, folder, "number_ticks"), out)
    return SW.running_totals(spark, out)


def blacklist_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Visit lines without blacklisted names; lines without a name quarantined."""
    out = run_dir(spark, "blacklist_filter")
    SW.run_blacklist_filter(spark, stream_table(spark, folder, "visit_lines"),
                            read_table(spark, folder, "blocked_names"), out)
    return spark.read.parquet(f"{out}/kept").select("line_id", "line", "key")


def offset_tracking_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Consume both access topics from stored offsets of group ``offset-demo``; a
    second start resumes from the stored ranges and reads nothing again."""
    out = run_dir(spark, "offset_tracking")
    log_table = read_table(spark, folder, "access_messages")
    commits = read_table(spark, folder, "offset_commits")
    for _ in range(2):
        SM.run_offset_tracking(spark, stream_table(spark, folder, "access_messages"), commits, log_table,
                               "offset-demo", out)
    return SM.consumed_ranges(spark, out)


def replay_from_earliest(spark: SparkSession, folder: str) -> DataFrame:
    """Every start rereads the whole log: two runs, each with its own fresh
    checkpoint, summarised per partition (the second run's result is returned)."""
    for _ in range(2):
        out = run_dir(spark, "replay")
        SM.run_replay(spark, stream_table(spark, folder, "access_messages"), out)
    return SM.replay_summary(spark, out)


def _topic_stream(spark: SparkSession, folder: str, topic: str) -> DataFrame:
    return stream_table(spark, folder, "quote_messages").where(F.col("topic") == topic)


def quote_average_publisher(spark: SparkSession, folder: str) -> DataFrame:
    """Tick messages to mean price per symbol per 5-second interval, published as JSON."""
    out = run_dir(spark, "quote_averages")
    SQ.run_average_publisher(spark, _topic_stream(spark, folder, "stock-ticks"), out, 5)
    return SQ.published_averages(spark, out)


def quote_history_store(spark: SparkSession, folder: str) -> DataFrame:
    """Price history keyed by symbol and trade time, latest arrival wins."""
    out = run_dir(spark, "quote_history")
    SQ.run_history_store(spark, _topic_stream(spark, folder, "stock-records"), out)
    return SQ.current_history(spark, out)


def latest_price_board(spark: SparkSession, folder: str) -> DataFrame:
    """Current price and previous close of every stock, for live display."""
    out = run_dir(spark, "price_board")
    SQ.run_price_board(spark, _topic_stream(spark, folder, "stock-ticks"), out)
    return SQ.current_board(spark, out)


def quote_relay(spark: SparkSession, folder: str) -> DataFrame:
    """Every stock-ticks payload forwarded unchanged to a channel; returns what the
    channel received, one row per (partition, offset)."""
    out = run_dir(spark, "quote_relay")
    channel_dir = f"{out}/channel"
    SQ.run_relay(spark, _topic_stream(spark, folder, "stock-ticks"), out, SQ.folder_channel(channel_dir))
    return SQ.channel_messages(spark, channel_dir)


def tick_record_join(spark: SparkSession, folder: str) -> DataFrame:
    """Ticks and records of the same listed stock within five seconds, joined as streams."""
    out = run_dir(spark, "tick_record_join")
    SQ.run_tick_record_join(spark, stream_table(spark, folder, "quote_messages"), read_table(spark, folder, "listed_symbols"), out)
    return SQ.tick_record_pairs(spark, out)


# Reference SQL (DuckDB dialect) for the final results of the streams above.
def _split_sql(text: str, sep: str) -> str:
    stripped = f"regexp_replace({text}, '[{sep}]+$', '')"
    return (f"CASE WHEN {text} = '' THEN [''] WHEN {stripped} = '' THEN []::VARCHAR[] "
            f"ELSE string_split({stripped}, '{sep}') END")


def _window_words_sql(source: str, ts: str, name: str) -> str:
    return f"""
SELECT timezone('UTC', to_timestamp((floor(epoch_us({ts}) / 5000000) + 1) * 5)) AS window_end, word,
       count(*)::BIGINT AS {name}
FROM (SELECT {ts}, unnest({_split_sql('line', ' ')}) AS word FROM ({source})) GROUP BY ALL"""


SQL_BATCH_WORD_TOTALS_SQL = _window_words_sql("SELECT arrived_at, line FROM socket_lines", "arrived_at", "total")

WORD_COUNT_TO_DATABASE_SQL = _window_words_sql("SELECT arrived_at, line FROM socket_lines", "arrived_at",
                                               "wordcount")

TOPIC_WORD_COUNT_SQL = _window_words_sql(
    "SELECT \"timestamp\", decode(value, 'replace') AS line FROM access_messages WHERE value IS NOT NULL",
    '"timestamp"', "count")

AGENT_EVENT_WORD_COUNT_SQL = _window_words_sql(
    r"SELECT received_at, regexp_replace(decode(body, 'replace'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS line "
    "FROM agent_events", "received_at", "count")

FILE_STREAM_WORD_COUNT_SQL = _window_words_sql("SELECT modified_at, line FROM text_files", "modified_at", "count")

QUOTE_AVERAGE_PUBLISHER_SQL = """
SELECT symbol, (floor(epoch_us("timestamp") / 5000000) + 1) * 5.0 AS "timestamp", avg(price) AS average
FROM ticks GROUP BY ALL"""

VISIT_SESSIONS_SQL = """
, g AS (SELECT ip, ts, course_id,
               CASE WHEN lag(ts) OVER (PARTITION BY ip ORDER BY ts) IS NULL
                      OR epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY ip ORDER BY ts)) > 1800000000
                    THEN 1 ELSE 0 END AS new_session FROM course),
s AS (SELECT *, sum(new_session) OVER (PARTITION BY ip ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT ip, min(ts) AS session_start, max(ts) AS session_end, count(*)::BIGINT AS clicks,
       count(DISTINCT course_id)::BIGINT AS courses
FROM s GROUP BY ip, sid"""

CLICK_ARCHIVE_SQL = """
, copies AS (
  SELECT c.*, m.key, m.value FROM clicks c
  JOIN access_messages m ON c.topic = m.topic AND c."partition" = m."partition" AND c."offset" = m."offset")
SELECT topic, "partition", "offset", day, ip, ts, url, course_id, status_code, referer, arrived_at, copies FROM (
  SELECT *, count(*) OVER (PARTITION BY key, value)::BIGINT AS copies,
         row_number() OVER (PARTITION BY key, value ORDER BY arrived_at, topic, "partition", "offset") AS place
  FROM copies)
WHERE place = 1"""

SLIDING_VISITOR_COUNTS_SQL = """
, w AS (SELECT ip, floor(epoch_us(ts) / 2000000)::BIGINT * 2 AS s FROM course
        UNION ALL
        SELECT ip, floor(epoch_us(ts) / 2000000)::BIGINT * 2 - 2 AS s FROM course
        WHERE epoch_us(ts) < (floor(epoch_us(ts) / 2000000)::BIGINT * 2 - 2 + 3) * 1000000)
SELECT timezone('UTC', to_timestamp(s)) AS window_start, timezone('UTC', to_timestamp(s + 3)) AS window_end,
       count(DISTINCT ip)::BIGINT AS visitors, count(*)::BIGINT AS clicks
FROM w GROUP BY s"""


WORD_COUNT_PER_EVENT_SQL = f"""
SELECT line_id, position::INTEGER AS position, word,
       row_number() OVER (PARTITION BY word ORDER BY line_id, position)::BIGINT AS running_count
FROM (SELECT line_id, unnest(w) AS word, unnest(range(1, len(w) + 1)) AS position
      FROM (SELECT line_id, {_split_sql('line', ' ')} AS w FROM socket_lines))"""
