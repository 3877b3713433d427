"""Word, character and number jobs over landed text, socket lines, agent events
and counter ticks (batch forms).

The streaming jobs over the same inputs are in ``flowstats.streaming.words``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowstats.functions import decode_utf8, strip_control
from flowstats.operators import ordered as O
from flowstats.operators import words as W
from flowstats.sources import read_table

# Terms censored in landed text, applied in this order before upper-casing.
CENSORED_TERMS = [("kafka", "k***a"), ("stream", "s****m")]


def txt_files(lines: DataFrame) -> DataFrame:
    """Rows of files whose path ends exactly in ``.txt`` (case-sensitive)."""
    return lines.where(F.col("path").endswith(".txt"))


def file_words(lines: DataFrame) -> DataFrame:
    """Comma-separated words of ``.txt`` files with path, line and position."""
    return W.positioned_words(txt_files(lines), ",", ["path", "line_no", "modified_at"])


def file_word_totals_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of comma-separated words over all ``.txt`` files."""
    return (file_words(read_table(spark, folder, "text_files"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("count")))


def running_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Each word's count so far at every occurrence, in landing order."""
    occurrences = file_words(read_table(spark, folder, "text_files"))
    return (O.running_count(occurrences, "word", ["modified_at", "path", "line_no", "position"])
            .select("path", "line_no", "position", "word", "running_count"))


def running_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Global running total of emitted numbers in emission order."""
    ticks = read_table(spark, folder, "number_ticks").select("seq", "num")
    return O.running_total(ticks, "seq", "num", "total").select("seq", "num", "total")


def censor_text_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed text line with banned terms replaced, then upper-cased."""
    lines = read_table(spark, folder, "text_files").select("path", "line_no", "line")
    return W.censor(lines, CENSORED_TERMS, upper=True)


def frequent_words_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Words making up at least one percent of all socket words."""
    return W.frequent_words(W.words(read_table(spark, folder, "socket_lines")), 0.01, 0.001)


def socket_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per 5-second arrival interval, occurrences of each socket word."""
    lines = read_table(spark, folder, "socket_lines")
    return W.window_word_counts(W.words(lines, keep=["arrived_at"]), "arrived_at", 5)


def agent_body_lines(events: DataFrame) -> DataFrame:
    """Event bodies decoded as UTF-8 and stripped of U+0000-U+0020 at both ends."""
    return events.select("received_at", strip_control(decode_utf8(F.col("body"))).alias("line"))


def topic_payload_lines(messages: DataFrame) -> DataFrame:
    """Message payloads decoded as UTF-8; null payloads contribute nothing."""
    return messages.where(F.col("value").isNotNull()).select(
        "timestamp", decode_utf8(F.col("value")).alias("line"))


def blacklist_filter_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Visit lines whose name is not blacklisted (lines without a name dropped)."""
    keyed = W.second_field_keys(read_table(spark, folder, "visit_lines"))
    kept = W.drop_blacklisted(keyed.where(F.col("key").isNotNull()), read_table(spark, folder, "blocked_names"))
    return kept.select("line_id", "line", "key")


# Reference SQL (DuckDB dialect). ``words_of(text, sep)`` below splits like the
# jobs: leading and inner empty tokens kept, trailing ones dropped.
def _split_sql(text: str, sep: str) -> str:
    stripped = f"regexp_replace({text}, '[{sep}]+$', '')"
    return (f"CASE WHEN {text} = '' THEN [''] WHEN {stripped} = '' THEN []::VARCHAR[] "
            f"ELSE string_split({stripped}, '{sep}') END")


SOCKET_WORDS_SQL = f"""
WITH w AS (
  SELECT line_id, arrived_at, unnest({_split_sql('line', ' ')}) AS word FROM socket_lines)
"""

NETWORK_WORD_COUNT_SQL = SOCKET_WORDS_SQL + """
SELECT timezone('UTC', to_timestamp((floor(epoch_us(arrived_at) / 5000000) + 1) * 5)) AS window_end, word,
       count(*)::BIGINT AS count
FROM w GROUP BY ALL"""

FILE_WORD_TOTALS_SQL = f"""
SELECT word, count(*)::BIGINT AS count FROM (
  SELECT unnest({_split_sql('line', ',')}) AS word FROM text_files WHERE suffix(path, '.txt'))
GROUP BY word"""

RUNNING_WORD_COUNT_SQL = f"""
WITH w AS (
  SELECT path, line_no, modified_at, generate_subscripts(p, 1) AS position, unnest(p) AS word
  FROM (SELECT *, {_split_sql('line', ',')} AS p FROM text_files WHERE suffix(path, '.txt')))
SELECT path, line_no, position::INTEGER AS position, word,
       row_number() OVER (PARTITION BY word ORDER BY modified_at, path, line_no, position)::BIGINT AS running_count
FROM w"""

RUNNING_SUM_SQL = """
SELECT seq, num, (coalesce(sum(num) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0))::BIGINT
       AS total
FROM number_ticks"""

CENSOR_TEXT_LINES_SQL = """
SELECT path, line_no, upper(replace(replace(line, 'kafka', 'k***a'), 'stream', 's****m')) AS line FROM text_files"""

BLACKLIST_FILTER_SQL = f"""
WITH k AS (SELECT line_id, line, ({_split_sql('line', ',')})[2] AS key FROM visit_lines)
SELECT line_id, line, key FROM k
WHERE key IS NOT NULL AND key NOT IN (SELECT name FROM blocked_names WHERE name IS NOT NULL)"""

CUMULATIVE_WORD_COUNTS_SQL = SOCKET_WORDS_SQL + "SELECT word, count(*)::BIGINT AS count FROM w GROUP BY word"

CUMULATIVE_CHAR_COUNTS_SQL = """
SELECT chr, count(*)::BIGINT AS count FROM (
  SELECT unnest(regexp_extract_all(line, '(?s).')) AS chr FROM socket_lines) GROUP BY chr"""
