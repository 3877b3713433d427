"""Access-log messages to typed clicks, rejects, and the daily click counters.

A message value is a tab-separated line ``ip, time, request, status, referer``.
Parsing is one projection of built-in expressions, so it runs in the scan's
whole-stage code and the counters are plain aggregations with map-side combine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowstats.functions import (
    decode_utf8, mask_tail, parse_int, parse_log_time, split_fields, split_keep_inner, utc_date,
)
from flowstats.operators.ordered import gap_sessions, running_count, with_previous
from flowstats.operators.rows import select_where
from flowstats.session import cut_lineage

# The course id: an optionally signed integer, a dot, then no further dot. That is
# "the text before the segment's last dot is an integer".
COURSE_SEGMENT = r"(?s)^([+-]?[0-9]+)\.[^.]*\z"

CLICK_COLUMNS = ["topic", "partition", "offset", "ip", "ts", "url", "course_id",
                 "status_code", "referer", "arrived_at"]
# Orders clicks of the same second: by arrival.
ARRIVAL = ["arrived_at", "topic", "partition", "offset"]


def classify_access_log(messages: DataFrame, course_prefix: str = "/class") -> DataFrame:
    """Add the parsed click columns, the decoded ``line`` and ``reason`` (null when accepted).

    Rules: a null value is rejected; fewer than five fields after dropping trailing
    empty ones is rejected; the time must be exactly ``yyyy-MM-dd HH:mm:ss`` and a
    real UTC instant; the status a decimal integer; the request must have a second
    space-separated word (the url). A url starting with ``course_prefix`` must have
    a third ``/``-separated part whose text before its last dot is an optionally
    signed integer, the course id; other urls get course 0.
    """
    fields = split_fields(decode_utf8(F.col("value")), "\t")
    staged = (messages
              .withColumn("line", decode_utf8(F.col("value")))
              .withColumn("_f", fields)
              .withColumn("ip", F.get(F.col("_f"), 0))
              .withColumn("_time", F.get(F.col("_f"), 1))
              .withColumn("_request", F.get(F.col("_f"), 2))
              .withColumn("_status", F.get(F.col("_f"), 3))
              .withColumn("referer", F.get(F.col("_f"), 4))
              .withColumn("url", F.get(split_fields(F.col("_request"), " "), 1)))
    segment = F.get(split_fields(F.col("url"), "/"), 2)
    course = F.regexp_extract(segment, COURSE_SEGMENT, 1).try_cast("int")
    staged = (staged
              .withColumn("ts", parse_log_time(F.col("_time")))
              .withColumn("status_code", parse_int(F.col("_status")))
              .withColumn("course_id", F.when(F.col("url").startswith(course_prefix), course)
                          .otherwise(F.lit(0)))
              .withColumn("arrived_at", F.col("timestamp")))
    reason = (F.when(F.col("value").isNull(), F.lit("null value"))
              .when(F.size("_f") < 5, F.lit("fewer than 5 fields"))
              .when(F.col("ts").isNull(), F.lit("bad time"))
              .when(F.col("status_code").isNull(), F.lit("bad status"))
              .when(F.col("url").isNull(), F.lit("request without url"))
              .when(F.col("course_id").isNull(), F.lit("bad course id")))
    return staged.withColumn("reason", reason).drop("_f", "_time", "_request", "_status")


def _accepted(classified: DataFrame) -> Column:
    return (F.col("referer").isNotNull() & F.col("ts").isNotNull() & F.col("status_code").isNotNull()
            & F.col("url").isNotNull() & F.col("course_id").isNotNull())


def parse_access_log(messages: DataFrame, course_prefix: str = "/class",
                     columns: list[str] | None = None) -> DataFrame:
    """Accepted messages as typed click rows; ``columns`` keeps only those the caller
    needs, so the scan reads nothing more."""
    classified = classify_access_log(messages, course_prefix)
    return select_where(classified, _accepted(classified), columns or CLICK_COLUMNS)


def access_log_rejects(messages: DataFrame, course_prefix: str = "/class") -> DataFrame:
    """Rejected messages with their decoded text and the reason."""
    classified = classify_access_log(messages, course_prefix)
    return select_where(classified, ~_accepted(classified), ["topic", "partition", "offset", "line", "reason"])


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per key and value (two null keys are equal) with the place and time of
    the copy that arrived first, and the number of ``copies``."""
    first = F.min(F.struct("timestamp", "topic", "partition", "offset")).alias("first")
    return messages.groupBy("key", "value").agg(first, F.count(F.lit(1)).alias("copies")).select(
        "key", "value", "first.*", "copies")


def course_clicks(clicks: DataFrame) -> DataFrame:
    """Clicks on a course page (course id not 0), whatever the HTTP status."""
    return clicks.where(F.col("course_id") != 0)


def referring_host(referer: Column) -> Column:
    """The host that a referrer names, null when it names none.

    Each ``//`` becomes ``/`` in one left-to-right pass, the text is split on ``/``
    with trailing empty parts dropped, and the second part is the host when more
    than two parts remain. The host keeps its port and case.
    """
    parts = split_keep_inner(F.replace(referer, F.lit("//"), F.lit("/")), "/")
    return F.when((F.size(parts) > 2) & (F.get(parts, 1) != ""), F.get(parts, 1))


def with_host(clicks: DataFrame) -> DataFrame:
    """Add the referring ``host`` and drop clicks without one."""
    return clicks.withColumn("host", referring_host(F.col("referer"))).where(F.col("host").isNotNull())


def course_daily_counts(clicks: DataFrame) -> DataFrame:
    """Clicks per UTC log day and course."""
    return (course_clicks(clicks).groupBy(utc_date(F.col("ts")).alias("day"), "course_id")
            .agg(F.count(F.lit(1)).alias("click_count")))


def referrer_daily_counts(clicks: DataFrame) -> DataFrame:
    """Course clicks per UTC log day, referring host and course."""
    return (with_host(course_clicks(clicks))
            .groupBy(utc_date(F.col("ts")).alias("day"), "host", "course_id")
            .agg(F.count(F.lit(1)).alias("click_count")))


def counter_lookup(keys: DataFrame, counters: DataFrame, on: list[str]) -> DataFrame:
    """Stored counter for every key, 0 where none is stored."""
    return (keys.join(counters, on, "left")
            .withColumn("click_count", F.coalesce(F.col("click_count"), F.lit(0).cast("bigint"))))


def dense_day_course_grid(counts: DataFrame) -> DataFrame:
    """Every day from the first to the last counted day, for every counted course.

    Built by exploding a day sequence per course (no join); the bounds come from
    scalar subqueries, so the plan stays lazy.
    """
    first = counts.select(F.min("day")).scalar()
    last = counts.select(F.max("day")).scalar()
    return (counts.select("course_id").distinct()
            .select(F.explode(F.sequence(first, last, F.expr("interval 1 day"))).alias("day"),
                    "course_id"))


def late_click_profile(clicks: DataFrame) -> DataFrame:
    """Per log day: course clicks, those that arrived after the day ended, and the
    longest arrival delay in whole seconds (rounded down)."""
    day = utc_date(F.col("ts"))
    delay = F.floor((F.unix_micros("arrived_at") - F.unix_micros("ts")) / F.lit(1_000_000))
    return (course_clicks(clicks)
            .groupBy(day.alias("day"))
            .agg(F.count(F.lit(1)).alias("clicks"),
                 F.count(F.when(utc_date(F.col("arrived_at")) > day, 1)).alias("late_clicks"),
                 F.max(delay).cast("bigint").alias("max_delay_seconds")))


def top_courses_daily(daily: DataFrame, n: int = 10) -> DataFrame:
    """Each day's ``n`` most clicked courses (ties by smaller course id)."""
    order = Window.partitionBy("day").orderBy(F.col("click_count").desc(), F.col("course_id"))
    return (daily.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
            .select("day", F.col("rank").cast("int"), "course_id", "click_count"))


def hourly_status_counts(clicks: DataFrame) -> DataFrame:
    """Requests per UTC hour and status class (status div 100, toward zero)."""
    return (clicks.groupBy(F.window("ts", "1 hour").start.alias("hour"),
                           F.expr("status_code div 100").cast("int").alias("status_class"))
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count(F.when(F.col("course_id") != 0, 1)).alias("course_requests")))


def daily_course_visitors(clicks: DataFrame) -> DataFrame:
    """Exact distinct client addresses and clicks per day and course."""
    return (course_clicks(clicks).groupBy(utc_date(F.col("ts")).alias("day"), "course_id")
            .agg(F.count_distinct("ip").alias("visitors"), F.count(F.lit(1)).alias("clicks")))


def daily_course_visitors_approx(clicks: DataFrame, lg_entries: int = 14) -> DataFrame:
    """Distinct visitors per day and course from a theta sketch of bounded size.

    A sketch keeps at most 2**lg_entries hashes per group, so memory per group is
    fixed; below that many visitors it is exact, above it the relative standard
    error is about 2**(-lg_entries / 2). Sketches skip empty strings, hence the prefix.
    """
    return (course_clicks(clicks).groupBy(utc_date(F.col("ts")).alias("day"), "course_id")
            .agg(F.theta_sketch_estimate(F.theta_sketch_agg(F.concat(F.lit("ip:"), F.col("ip")), lg_entries)).alias("visitors_estimate"),
                 F.count(F.lit(1)).alias("clicks")))


def search_term_clicks(clicks: DataFrame) -> DataFrame:
    """Course clicks per day, referring host and search term (the referrer's ``q``).

    The term follows the first ``q=`` that comes right after ``?`` or ``&`` and runs
    to the next ``&``; it is trimmed and lower-cased, never percent-decoded.
    """
    raw = F.regexp_extract(F.col("referer"), r"[?&]q=([^&]*)", 1)
    term = F.lower(F.regexp_replace(raw, r"^\s+|\s+\z", ""))
    return (with_host(course_clicks(clicks))
            .withColumn("term", term).where(F.col("term") != "")
            .groupBy(utc_date(F.col("ts")).alias("day"), "host", "term")
            .agg(F.count(F.lit(1)).alias("clicks"), F.count_distinct("course_id").alias("courses")))


def heavy_clients(clicks: DataFrame, share: float = 0.01) -> DataFrame:
    """Client addresses with at least ``share`` of all accepted requests."""
    per_ip = (clicks.groupBy("ip")
              .agg(F.count(F.lit(1)).alias("requests"),
                   F.count(F.when(F.col("course_id") != 0, 1)).alias("course_requests"),
                   F.count_distinct(utc_date(F.col("ts"))).alias("days_active")))
    per_ip = cut_lineage(clicks.sparkSession, per_ip, "clients")
    total = per_ip.select(F.sum("requests")).scalar()
    return (per_ip.where(F.col("requests") >= total * F.lit(share))
            .select("ip", "requests", (F.col("requests") / total).alias("share"),
                    "course_requests", "days_active"))


def masked_course_clicks(clicks: DataFrame) -> DataFrame:
    """Course clicks with client address and referrer masked to their last four
    characters; time, course and status are exempt."""
    return course_clicks(clicks).select(
        "topic", "partition", "offset", mask_tail(F.col("ip")).alias("ip_masked"), "ts",
        "course_id", "status_code", mask_tail(F.col("referer")).alias("referer_masked"))


def click_ratings(clicks: DataFrame) -> DataFrame:
    """One rating of 1.0 per distinct (client address, course)."""
    return (course_clicks(clicks).select(F.col("ip").alias("user_id"), F.col("course_id").alias("item_id"))
            .distinct().withColumn("rating", F.lit(1.0)))


def session_referrers(clicks: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Per visit session: the referring host of its first click (null if that click has
    none) and the number of distinct courses."""
    sessions = gap_sessions(course_clicks(clicks), "ip", "ts", gap_minutes * 60)
    return (sessions.groupBy("ip", "session_start")
            .agg(F.min_by(referring_host(F.col("referer")), F.struct("ts", *ARRIVAL)).alias("host"),
                 F.count_distinct("course_id").alias("courses")))


def course_moves(clicks: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """How often visitors go from one course straight to another within a session, and in
    how many sessions."""
    sessions = gap_sessions(course_clicks(clicks), "ip", "ts", gap_minutes * 60)
    steps = with_previous(sessions, ["ip"], ["ts", *ARRIVAL], ["session_start", "course_id"])
    moved = steps.where((F.col("previous.session_start") == F.col("session_start"))
                        & (F.col("previous.course_id") != F.col("course_id")))
    return (moved.groupBy(F.col("previous.course_id").alias("from_course"), F.col("course_id").alias("to_course"))
            .agg(F.count(F.lit(1)).alias("moves"), F.count_distinct("ip", "session_start").alias("sessions")))


def arrival_lags(clicks: DataFrame) -> DataFrame:
    """Per topic partition and arrival hour: messages, and the least, median, 99th
    percentile and greatest lag in seconds between log time and arrival.

    Percentiles are exact: each is the first lag, in ascending order, whose position
    reaches that share of the group. Positions come from ``running_count``, so a busy
    partition's hour is spread over tasks.
    """
    group = ["topic", "partition", "hour"]
    lags = clicks.select("topic", "partition", F.window("arrived_at", "1 hour").start.alias("hour"),
                         (F.unix_micros("arrived_at") - F.unix_micros("ts")).alias("lag"))
    placed = running_count(lags.withColumn("_group", F.struct(*group)), "_group", [*group, "lag"], "position")
    sizes = placed.groupBy(*group).agg(F.count(F.lit(1)).alias("messages"))

    def seconds(micros: Column) -> Column:
        return micros / F.lit(1_000_000)

    def reaches(percent: int) -> Column:
        return F.min(F.when(F.col("position") * 100 >= F.col("messages") * percent, F.col("lag")))

    return (placed.join(sizes, group).groupBy(*group, "messages")
            .agg(seconds(F.min("lag")).alias("min_lag"), seconds(reaches(50)).alias("median_lag"),
                 seconds(reaches(99)).alias("p99_lag"), seconds(F.max("lag")).alias("max_lag")))
