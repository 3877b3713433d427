"""Stock quote jobs over the archived quote topics (batch forms).

Streaming jobs over the same topics (the average publisher, the history store,
the relay and the tick-record join) are in ``flowstats.streaming.quotes``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowstats.operators import quotes as Q
from flowstats.operators.rows import select_where
from flowstats.sources import read_table


def _topic(spark: SparkSession, folder: str, topic: str) -> DataFrame:
    return read_table(spark, folder, "quote_messages").where(F.col("topic") == topic)


def ticks(spark: SparkSession, folder: str) -> DataFrame:
    return Q.parse_ticks(_topic(spark, folder, "stock-ticks"))


def parse_quote_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted tick messages as symbol and price."""
    return ticks(spark, folder)


def parse_quote_records(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted record messages as code, trade time and price."""
    return Q.parse_records(_topic(spark, folder, "stock-records"))


def quote_message_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Tick and record messages that cannot be parsed, with the reason."""
    cols = ["topic", "partition", "offset", "line", "reason"]
    bad_ticks = Q.classify_ticks(_topic(spark, folder, "stock-ticks"))
    bad_records = Q.classify_records(_topic(spark, folder, "stock-records"))
    return (select_where(bad_ticks, F.col("reason").isNotNull(), cols)
            .unionByName(select_where(bad_records, F.col("reason").isNotNull(), cols)))


def symbol_average_price(spark: SparkSession, folder: str) -> DataFrame:
    """Tick count, mean, minimum and maximum price per symbol."""
    return Q.symbol_summary(ticks(spark, folder))


def price_history(spark: SparkSession, folder: str) -> DataFrame:
    """One price per symbol and trade time, from the record that arrived last."""
    return Q.latest_prices(Q.parse_records(_topic(spark, folder, "stock-records")))


def record_price_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Records sent again with a corrected price, per code and trade date."""
    return Q.price_corrections(Q.parse_records(_topic(spark, folder, "stock-records")))


def quote_feed_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Tick and record prices of each listed stock side by side per day, to find gaps and drift."""
    return Q.compare_feeds(ticks(spark, folder), price_history(spark, folder),
                           read_table(spark, folder, "listed_symbols"))


def daily_price_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Daily open, high, low and close per code from the price history."""
    return Q.daily_ohlc(price_history(spark, folder))


def quote_text_classify(spark: SparkSession, folder: str) -> DataFrame:
    """Plain-text quote lines sorted into lookups, prices and invalid lines."""
    from flowstats.functions import decode_utf8
    lines = _topic(spark, folder, "stock-text").withColumn("line", decode_utf8(F.col("value")))
    return Q.classify_quote_text(lines, read_table(spark, folder, "listed_symbols"))


def price_moving_average(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing five-tick moving average of price per symbol."""
    return Q.moving_average(ticks(spark, folder), 5)


def price_median_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate daily median tick price per symbol."""
    return Q.daily_median_approx(ticks(spark, folder))


# Reference SQL (DuckDB dialect) over ``quote_messages`` and ``listed_symbols``.
QUOTES_SQL = r"""
WITH m AS (
  SELECT topic, "partition", "offset", timezone('UTC', "timestamp") AS "timestamp",
         decode(value, 'replace') AS line FROM quote_messages),
tj AS (
  SELECT *, CASE WHEN regexp_matches(line, '^\s*[\[{]') AND regexp_matches(line, '[\]}]\s*$')
                  AND json_valid(line) THEN line::JSON END AS doc
  FROM m WHERE topic = 'stock-ticks'),
te AS (
  SELECT *, CASE json_type(doc) WHEN 'ARRAY' THEN doc->'$[0]' WHEN 'OBJECT' THEN doc END AS el FROM tj),
tv AS (
  SELECT *, CASE WHEN json_type(el) = 'OBJECT' THEN el->>'$.StockSymbol' END AS symbol,
         CASE WHEN json_type(el) = 'OBJECT' THEN el->>'$.LastTradePrice' END AS price_text FROM te),
ticks AS (
  SELECT "partition", "offset", symbol, TRY_CAST(trim(price_text) AS DOUBLE) AS price, "timestamp" FROM tv
  WHERE symbol IS NOT NULL
    AND regexp_full_match(price_text, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*')),
rj AS (
  SELECT *, CASE WHEN regexp_matches(line, '^\s*[\[{]') AND regexp_matches(line, '[\]}]\s*$')
                  AND json_valid(line) AND json_type(line::JSON) = 'OBJECT' THEN line::JSON END AS doc
  FROM m WHERE topic = 'stock-records'),
rv AS (
  SELECT *, doc->>'$.code' AS symbol, doc->>'$.price' AS price_text,
         try_strptime(concat(doc->>'$.date', ' ', doc->>'$.time'), '%Y-%m-%d %H:%M:%S') AS trade_time,
         regexp_full_match(concat(doc->>'$.date', ' ', doc->>'$.time'),
                           '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AS time_ok
  FROM rj),
records AS (
  SELECT "partition", "offset", symbol, trade_time, TRY_CAST(trim(price_text) AS DOUBLE) AS price, "timestamp"
  FROM rv
  WHERE symbol IS NOT NULL AND time_ok AND trade_time IS NOT NULL
    AND regexp_full_match(price_text, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*')),
history AS (
  SELECT symbol, trade_time, round(arg_max(price, ("timestamp", "partition", "offset")), 6) AS price
  FROM records GROUP BY symbol, trade_time)
"""

PARSE_QUOTE_TICKS_SQL = QUOTES_SQL + 'SELECT "partition", "offset", symbol, price, "timestamp" FROM ticks'

PARSE_QUOTE_RECORDS_SQL = QUOTES_SQL + """
SELECT "partition", "offset", symbol, trade_time, price, "timestamp" FROM records"""

SYMBOL_AVERAGE_PRICE_SQL = QUOTES_SQL + """
SELECT symbol, count(*)::BIGINT AS ticks, avg(price) AS average, min(price) AS min_price, max(price) AS max_price
FROM ticks GROUP BY symbol"""

DAILY_PRICE_SUMMARY_SQL = QUOTES_SQL + """
SELECT symbol, CAST(trade_time AS DATE) AS trade_date, arg_min(price, trade_time) AS open, max(price) AS high,
       min(price) AS low, arg_max(price, trade_time) AS close, count(*)::BIGINT AS trades
FROM history GROUP BY ALL"""

QUOTE_TEXT_CLASSIFY_SQL = QUOTES_SQL + r""",
lines AS (SELECT "partition", "offset", line, position(':' IN line) > 0 AS has_colon,
                 CASE WHEN position(':' IN line) > 0 THEN split_part(line, ':', 1) ELSE line END AS k,
                 split_part(line, ':', 2) AS after
          FROM m WHERE topic = 'stock-text'),
j AS (SELECT l.*, s.symbol AS listed,
             CASE WHEN regexp_full_match(after, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*')
                  THEN TRY_CAST(trim(after) AS DOUBLE) END AS p
      FROM lines l LEFT JOIN (SELECT DISTINCT symbol FROM listed_symbols) s ON s.symbol = l.k),
c AS (SELECT *, CASE WHEN listed IS NULL THEN 'invalid' WHEN NOT has_colon THEN 'lookup'
                     WHEN p IS NOT NULL THEN 'price' ELSE 'invalid' END AS kind FROM j)
SELECT "partition", "offset", line, kind, CASE WHEN kind <> 'invalid' THEN k END AS symbol,
       CASE WHEN kind = 'price' THEN p END AS price FROM c"""

PRICE_MOVING_AVERAGE_SQL = QUOTES_SQL + """
SELECT "partition", "offset", symbol, price,
       avg(price) OVER w AS moving_average, (count(*) OVER w)::INTEGER AS ticks_used
FROM ticks
WINDOW w AS (PARTITION BY symbol ORDER BY "timestamp", "partition", "offset" ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)"""

TICK_RECORD_JOIN_SQL = QUOTES_SQL + """
SELECT t."partition" AS tick_partition, t."offset" AS tick_offset, r."partition" AS record_partition,
       r."offset" AS record_offset, t.symbol, t.price AS tick_price, r.price AS record_price
FROM ticks t JOIN listed_symbols s ON s.symbol = t.symbol
JOIN records r ON r.symbol = s.code AND abs(epoch_us(r."timestamp") - epoch_us(t."timestamp")) <= 5000000"""

QUOTE_HISTORY_STORE_SQL = QUOTES_SQL + "SELECT symbol, trade_time, price FROM history"


RECORD_PRICE_CORRECTIONS_SQL = QUOTES_SQL + """
SELECT symbol, CAST(trade_time AS DATE) AS trade_date, count(*) FILTER (WHERE change > 0)::BIGINT AS corrections,
       round(coalesce(max(change), 0), 6) AS largest_change
FROM (SELECT *, abs(round(price, 6) - lag(round(price, 6)) OVER (
        PARTITION BY symbol, trade_time ORDER BY "timestamp", "partition", "offset")) AS change FROM records)
GROUP BY ALL"""

QUOTE_FEED_COMPARISON_SQL = QUOTES_SQL + """,
l AS (SELECT DISTINCT symbol, code FROM listed_symbols),
t AS (SELECT symbol, CAST("timestamp" AS DATE) AS day, count(*) AS n, avg(price) AS a
      FROM ticks WHERE symbol IN (SELECT symbol FROM l) GROUP BY ALL),
r AS (SELECT l.symbol, CAST(trade_time AS DATE) AS day, count(*) AS n, avg(price) AS a
      FROM history h JOIN l ON h.symbol = l.code GROUP BY ALL)
SELECT symbol, day, coalesce(t.n, 0)::BIGINT AS ticks, t.a AS tick_average, coalesce(r.n, 0)::BIGINT AS records,
       r.a AS record_average
FROM t FULL JOIN r USING (symbol, day)"""

LATEST_PRICE_BOARD_SQL = QUOTES_SQL + """,
o AS (SELECT *, CAST("timestamp" AS DATE) AS day, max(CAST("timestamp" AS DATE)) OVER (PARTITION BY symbol) AS today
      FROM ticks)
SELECT symbol, arg_max(price, ("timestamp", "partition", "offset")) AS price, max("timestamp") AS updated_at,
       arg_max(price, ("timestamp", "partition", "offset")) FILTER (WHERE day < today) AS previous_close
FROM o GROUP BY symbol"""
