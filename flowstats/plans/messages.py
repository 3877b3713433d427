"""Message-log jobs over the archived access topics (batch forms): arrival-batch
counts, offset ranges and reading from committed offsets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowstats.operators import messages as M
from flowstats.sources import read_table


def _log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "access_messages")


def batch_message_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Messages per 10-second arrival interval, 0 for idle intervals in between."""
    return M.dense_arrival_batches(_log(spark, folder), 10)


def nonempty_batch_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Messages per 10-second arrival interval that holds any."""
    return M.arrival_batches(_log(spark, folder), 10)


def batch_offset_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Offset range read from every topic partition in each 10-second arrival batch."""
    log = _log(spark, folder).withColumn("window_start", F.window("timestamp", "10 seconds").start)
    return M.offset_ranges(log, ["window_start"]).select(
        "window_start", "topic", "partition", "from_offset", "until_offset", "messages")


def resume_from_committed_offsets(spark: SparkSession, folder: str, group_id: str = "click-stats") -> DataFrame:
    """The log from each partition's latest committed offset of ``group_id`` on."""
    log = _log(spark, folder)
    starts = M.committed_starts(log, read_table(spark, folder, "offset_commits"), group_id)
    return M.read_from(log, starts).select("topic", "partition", "offset", "value", "timestamp")


def consumer_group_lag(spark: SparkSession, folder: str) -> DataFrame:
    """How many messages each consumer group has still to read, and since when."""
    columns = ["topic", "partition", "offset", "timestamp"]
    log = _log(spark, folder).select(*columns).unionByName(read_table(spark, folder, "quote_messages").select(*columns))
    return M.group_lags(log, read_table(spark, folder, "offset_commits"))


# Reference SQL (DuckDB dialect) over ``access_messages`` and ``offset_commits``.
NONEMPTY_BATCH_COUNTS_SQL = """
SELECT timezone('UTC', to_timestamp(floor(epoch_us("timestamp") / 10000000) * 10)) AS window_start,
       timezone('UTC', to_timestamp(floor(epoch_us("timestamp") / 10000000) * 10 + 10)) AS window_end,
       count(*)::BIGINT AS messages
FROM access_messages GROUP BY 1, 2"""

BATCH_MESSAGE_COUNTS_SQL = """
WITH c AS (SELECT floor(epoch_us("timestamp") / 10000000)::BIGINT AS w, count(*) AS n FROM access_messages GROUP BY 1),
g AS (SELECT unnest(range((SELECT min(w) FROM c), (SELECT max(w) FROM c) + 1)) AS w)
SELECT timezone('UTC', to_timestamp(g.w * 10)) AS window_start, timezone('UTC', to_timestamp(g.w * 10 + 10)) AS window_end,
       coalesce(c.n, 0)::BIGINT AS messages
FROM g LEFT JOIN c USING (w)"""

BATCH_OFFSET_RANGES_SQL = """
SELECT timezone('UTC', to_timestamp(floor(epoch_us("timestamp") / 10000000) * 10)) AS window_start, topic, "partition",
       min("offset") AS from_offset, max("offset") + 1 AS until_offset, count(*)::BIGINT AS messages
FROM access_messages GROUP BY ALL"""

RESUME_FROM_COMMITTED_OFFSETS_SQL = """
WITH c AS (SELECT topic, "partition", arg_max(until_offset, commit_id) AS committed FROM offset_commits
           WHERE group_id = 'click-stats' GROUP BY ALL),
s AS (SELECT m.topic, m."partition", coalesce(c.committed, min(m."offset")) AS start
      FROM access_messages m LEFT JOIN c USING (topic, "partition") GROUP BY m.topic, m."partition", c.committed)
SELECT m.topic, m."partition", m."offset", m.value, timezone('UTC', m."timestamp") AS "timestamp"
FROM access_messages m JOIN s USING (topic, "partition") WHERE m."offset" >= s.start"""

REPLAY_FROM_EARLIEST_SQL = """
SELECT topic, "partition", count(*)::BIGINT AS messages, min("offset") AS first_offset, max("offset") AS last_offset
FROM access_messages GROUP BY ALL"""

OFFSET_TRACKING_INGEST_SQL = """
WITH c AS (SELECT topic, "partition", arg_max(until_offset, commit_id) AS committed FROM offset_commits
           WHERE group_id = 'offset-demo' GROUP BY ALL),
s AS (SELECT m.topic, m."partition", coalesce(c.committed, min(m."offset")) AS start
      FROM access_messages m LEFT JOIN c USING (topic, "partition") GROUP BY m.topic, m."partition", c.committed)
SELECT m.topic, m."partition", count(*)::BIGINT AS messages, min(m."offset") AS from_offset,
       max(m."offset") + 1 AS until_offset
FROM access_messages m JOIN s USING (topic, "partition") WHERE m."offset" >= s.start GROUP BY ALL"""


CONSUMER_GROUP_LAG_SQL = """
WITH m AS (SELECT topic, "partition", "offset", timezone('UTC', "timestamp") AS t FROM access_messages
           UNION ALL SELECT topic, "partition", "offset", timezone('UTC', "timestamp") FROM quote_messages),
c AS (SELECT group_id, topic, "partition", arg_max(until_offset, commit_id) AS committed_offset
      FROM offset_commits GROUP BY ALL)
SELECT g.group_id, m.topic, m."partition", c.committed_offset,
       count(*) FILTER (WHERE m."offset" >= coalesce(c.committed_offset, m."offset"))::BIGINT AS waiting,
       min(m.t) FILTER (WHERE m."offset" >= coalesce(c.committed_offset, m."offset")) AS oldest_waiting
FROM (SELECT DISTINCT group_id, topic FROM offset_commits) g JOIN m USING (topic)
LEFT JOIN c ON c.group_id = g.group_id AND c.topic = m.topic AND c."partition" = m."partition" GROUP BY ALL"""
