"""Clickstream jobs over the archived access-log topics (batch forms).

The streaming job that keeps the same counters up to date is
``flowstats.streaming.clickstream``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowstats.operators import clickstream as K
from flowstats.operators import recommend as C
from flowstats.session import cut_lineage
from flowstats.sources import read_table


def _clicks(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return K.parse_access_log(read_table(spark, folder, "access_messages"), columns=list(columns) or None)


def parse_access_log(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted access-log messages as typed click rows."""
    return _clicks(spark, folder)


def access_log_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Messages that cannot be parsed, with their text and the reason."""
    return K.access_log_rejects(read_table(spark, folder, "access_messages"))


def course_daily_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Course clicks per log day and course."""
    return K.course_daily_counts(_clicks(spark, folder, "ts", "course_id"))


def referrer_daily_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Course clicks per log day, referring host and course."""
    return K.referrer_daily_counts(_clicks(spark, folder, "ts", "course_id", "referer")).select("day", "host", "course_id", "click_count")


def course_counter_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Daily course counters over a dense grid of days and courses, 0 where absent."""
    daily = cut_lineage(spark, K.course_daily_counts(_clicks(spark, folder, "ts", "course_id")), "course_days")
    return K.counter_lookup(K.dense_day_course_grid(daily), daily, ["day", "course_id"])


def late_click_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per log day: clicks, clicks that arrived after the day ended, longest delay."""
    return K.late_click_profile(_clicks(spark, folder, "ts", "course_id", "arrived_at"))


def top_courses_daily(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most clicked courses of each day."""
    return K.top_courses_daily(K.course_daily_counts(_clicks(spark, folder, "ts", "course_id")), 10)


def hourly_status_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted requests per hour and status class."""
    return K.hourly_status_counts(_clicks(spark, folder, "ts", "status_code", "course_id"))


def daily_course_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct visitors and clicks per day and course."""
    return K.daily_course_visitors(_clicks(spark, folder, "ts", "course_id", "ip"))


def daily_course_visitors_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Sketched distinct visitors (exact clicks) per day and course."""
    return K.daily_course_visitors_approx(_clicks(spark, folder, "ts", "course_id", "ip"))


def search_term_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Course clicks per day, referring host and search term."""
    return K.search_term_clicks(_clicks(spark, folder, "ts", "course_id", "referer"))


def heavy_client_ips(spark: SparkSession, folder: str) -> DataFrame:
    """Client addresses producing at least one percent of accepted requests."""
    return K.heavy_clients(_clicks(spark, folder, "ip", "ts", "course_id"), 0.01)


def masked_click_export(spark: SparkSession, folder: str) -> DataFrame:
    """Course clicks with address and referrer masked to their last four characters."""
    return K.masked_course_clicks(_clicks(spark, folder))


def course_cf_from_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Item-CF course scores per client address, from one implicit rating per click pair."""
    ratings = cut_lineage(spark, K.click_ratings(_clicks(spark, folder, "ip", "course_id")), "click_ratings")
    scores = C.item_cf_scores(ratings)
    return scores.select(F.col("user_id").alias("ip"), F.col("item_id").alias("course_id"), "score")


def referrer_session_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Per visit session: the host its first click came from and the courses it covered."""
    return K.session_referrers(_clicks(spark, folder, "ip", "ts", "course_id", "referer", *K.ARRIVAL))


def next_course_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Which course visitors open next after each course, to suggest where to continue."""
    return K.course_moves(_clicks(spark, folder, "ip", "ts", "course_id", *K.ARRIVAL))


def stream_lag_profile(spark: SparkSession, folder: str) -> DataFrame:
    """How far messages arrive behind their log time, the basis for watermark delays."""
    return K.arrival_lags(_clicks(spark, folder, "topic", "partition", "ts", "course_id", "arrived_at"))


# Reference SQL (DuckDB dialect) over the raw ``access_messages`` table.
ACCESS_LOG_SQL = r"""
WITH m AS (
  SELECT topic, "partition", "offset", timezone('UTC', "timestamp") AS arrived_at, value,
         decode(value, 'replace') AS line
  FROM access_messages),
f AS (SELECT *, string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS f FROM m),
p AS (
  SELECT topic, "partition", "offset", arrived_at, value, line, len(f) AS nf,
         f[1] AS ip, f[2] AS time_text, f[3] AS request, f[4] AS status_text, f[5] AS referer,
         string_split(regexp_replace(f[3], ' +$', ''), ' ')[2] AS url
  FROM f),
typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(time_text, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(time_text, '%Y-%m-%d %H:%M:%S') END AS ts,
    CASE WHEN regexp_full_match(status_text, '[+-]?[0-9]+') THEN TRY_CAST(status_text AS INTEGER) END
      AS status_code,
    CASE WHEN starts_with(url, '/class')
         THEN TRY_CAST(regexp_extract(string_split(regexp_replace(url, '/+$', ''), '/')[3],
                                      '^([+-]?[0-9]+)\.[^.]*$', 1) AS INTEGER)
         ELSE 0 END AS course_id
  FROM p),
clicks AS (
  SELECT topic, "partition", "offset", ip, ts, url, course_id, status_code, referer, arrived_at,
         CAST(ts AS DATE) AS day
  FROM typed
  WHERE value IS NOT NULL AND nf >= 5 AND ts IS NOT NULL AND status_code IS NOT NULL
    AND url IS NOT NULL AND course_id IS NOT NULL),
course AS (SELECT * FROM clicks WHERE course_id <> 0),
parts AS (
  SELECT *, string_split(regexp_replace(replace(referer, '//', '/'), '/+$', ''), '/') AS rp FROM course),
hosted AS (
  SELECT *, CASE WHEN len(rp) > 2 THEN rp[2] END AS host FROM parts),
referred AS (SELECT * FROM hosted WHERE host IS NOT NULL AND host <> ''),
daily AS (
  SELECT day, course_id, count(*)::BIGINT AS click_count FROM course GROUP BY day, course_id)
"""

PARSE_ACCESS_LOG_SQL = ACCESS_LOG_SQL + """
SELECT topic, "partition", "offset", ip, ts, url, course_id, status_code, referer, arrived_at FROM clicks"""

ACCESS_LOG_REJECTS_SQL = ACCESS_LOG_SQL + """
SELECT t.topic, t."partition", t."offset", t.line, 'rejected' AS reason FROM typed t
ANTI JOIN clicks c ON t.topic = c.topic AND t."partition" = c."partition" AND t."offset" = c."offset" """

COURSE_DAILY_CLICKS_SQL = ACCESS_LOG_SQL + "SELECT day, course_id, click_count FROM daily"

REFERRER_DAILY_CLICKS_SQL = ACCESS_LOG_SQL + """
SELECT day, host, course_id, count(*)::BIGINT AS click_count FROM referred GROUP BY day, host, course_id"""

COURSE_COUNTER_LOOKUP_SQL = ACCESS_LOG_SQL + """
SELECT CAST(g.day AS DATE) AS day, c.course_id, coalesce(d.click_count, 0)::BIGINT AS click_count
FROM (SELECT DISTINCT course_id FROM daily) c
CROSS JOIN generate_series((SELECT min(day) FROM daily)::TIMESTAMP, (SELECT max(day) FROM daily)::TIMESTAMP,
                           INTERVAL 1 DAY) g(day)
LEFT JOIN daily d ON d.day = CAST(g.day AS DATE) AND d.course_id = c.course_id"""

LATE_CLICK_PROFILE_SQL = ACCESS_LOG_SQL + """
SELECT day, count(*)::BIGINT AS clicks,
       count(*) FILTER (WHERE CAST(arrived_at AS DATE) > day)::BIGINT AS late_clicks,
       max(floor((epoch_us(arrived_at) - epoch_us(ts)) / 1000000.0))::BIGINT AS max_delay_seconds
FROM course GROUP BY day"""

TOP_COURSES_DAILY_SQL = ACCESS_LOG_SQL + """
SELECT day, rank::INTEGER AS rank, course_id, click_count FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY click_count DESC, course_id) AS rank FROM daily)
WHERE rank <= 10"""

HOURLY_STATUS_CLICKS_SQL = ACCESS_LOG_SQL + """
SELECT date_trunc('hour', ts) AS hour, (status_code // 100 + CASE WHEN status_code < 0
         AND status_code % 100 <> 0 THEN 1 ELSE 0 END)::INTEGER AS status_class,
       count(*)::BIGINT AS requests, count(*) FILTER (WHERE course_id <> 0)::BIGINT AS course_requests
FROM clicks GROUP BY ALL"""

DAILY_COURSE_VISITORS_SQL = ACCESS_LOG_SQL + """
SELECT day, course_id, count(DISTINCT ip)::BIGINT AS visitors, count(*)::BIGINT AS clicks
FROM course GROUP BY day, course_id"""

SEARCH_TERM_CLICKS_SQL = ACCESS_LOG_SQL + r"""
SELECT day, host, term, count(*)::BIGINT AS clicks, count(DISTINCT course_id)::BIGINT AS courses FROM (
  SELECT day, host, course_id,
         lower(regexp_replace(regexp_extract(referer, '[?&]q=([^&]*)', 1), '^\s+|\s+$', '', 'g')) AS term
  FROM referred)
WHERE term <> '' GROUP BY day, host, term"""

HEAVY_CLIENT_IPS_SQL = ACCESS_LOG_SQL + """
SELECT ip, requests, requests / total AS share, course_requests, days_active FROM (
  SELECT ip, count(*)::BIGINT AS requests, count(*) FILTER (WHERE course_id <> 0)::BIGINT AS course_requests,
         count(DISTINCT day)::BIGINT AS days_active, (SELECT count(*) FROM clicks) AS total
  FROM clicks GROUP BY ip)
WHERE requests >= 0.01 * total"""

MASKED_CLICK_EXPORT_SQL = ACCESS_LOG_SQL + """
SELECT topic, "partition", "offset",
       CASE WHEN length(ip) > 4 THEN '...' || right(ip, 4) ELSE ip END AS ip_masked, ts, course_id, status_code,
       CASE WHEN length(referer) > 4 THEN '...' || right(referer, 4) ELSE referer END AS referer_masked
FROM course"""

COURSE_CF_FROM_CLICKS_SQL = ACCESS_LOG_SQL + """,
r AS (SELECT DISTINCT ip, course_id FROM course),
cooc AS (SELECT a.course_id AS a, b.course_id AS b, count(*) AS n FROM r a JOIN r b USING (ip) GROUP BY ALL),
tot AS (SELECT a, sum(n) AS total FROM cooc GROUP BY a)
SELECT r.ip, c.a AS course_id, sum(c.n) / t.total AS score
FROM cooc c JOIN r ON c.b = r.course_id JOIN tot t ON t.a = c.a
GROUP BY r.ip, c.a, t.total"""


SESSIONS_SQL = ACCESS_LOG_SQL + """,
g AS (SELECT *, CASE WHEN epoch_us(ts) - epoch_us(lag(ts) OVER w) <= 1800000000 THEN 0 ELSE 1 END AS opens,
             lag(course_id) OVER w AS from_course
      FROM course WINDOW w AS (PARTITION BY ip ORDER BY ts, arrived_at, topic, "partition", "offset")),
s AS (SELECT *, sum(opens) OVER (PARTITION BY ip ORDER BY ts, arrived_at, topic, "partition", "offset"
                                 ROWS UNBOUNDED PRECEDING) AS sid FROM g)
"""

REFERRER_SESSION_PATHS_SQL = SESSIONS_SQL + """
SELECT s.ip, min(s.ts) AS session_start, count(DISTINCT s.course_id)::BIGINT AS courses,
       min(h.host) FILTER (WHERE s.opens = 1 AND h.host <> '') AS host
FROM s LEFT JOIN (SELECT DISTINCT topic, "partition", "offset", host FROM hosted) h
  ON s.topic = h.topic AND s."partition" = h."partition" AND s."offset" = h."offset"
GROUP BY s.ip, s.sid"""

NEXT_COURSE_MOVES_SQL = SESSIONS_SQL + """
SELECT from_course, course_id AS to_course, count(*)::BIGINT AS moves, count(DISTINCT (ip, sid))::BIGINT AS sessions
FROM s WHERE opens = 0 AND from_course <> course_id GROUP BY from_course, course_id"""

STREAM_LAG_PROFILE_SQL = ACCESS_LOG_SQL + """
SELECT topic, "partition", date_trunc('hour', arrived_at) AS hour, count(*)::BIGINT AS messages,
       min(lag) / 1e6 AS min_lag, quantile_disc(lag, 0.5) / 1e6 AS median_lag,
       quantile_disc(lag, 0.99) / 1e6 AS p99_lag, max(lag) / 1e6 AS max_lag
FROM (SELECT *, epoch_us(arrived_at) - epoch_us(ts) AS lag FROM clicks) GROUP BY ALL"""
