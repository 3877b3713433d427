"""Stock quote messages: ticks and records parsed from JSON, price history, and
per-symbol summaries.

JSON is parsed once per message into a VARIANT (``try_parse_json``) and fields
are read from it, so no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowstats.functions import decode_utf8, parse_decimal, parse_log_time, utc_date
from flowstats.operators.ordered import trailing_mean, with_previous
from flowstats.operators.rows import select_where

# Text that starts like a JSON array or object and ends like one.
JSON_CONTAINER = r"(?s)^\s*[\[{].*[\]}]\s*\z"


def _json(text: Column) -> Column:
    """The text as one JSON array or object, else null.

    The parser stops after a first value and ignores what follows. Inside a larger
    object with a field behind it, anything but a single value breaks that object.
    """
    whole = F.try_parse_json(F.concat(F.lit('{"body":'), text, F.lit(',"complete":true}')))
    return F.when(text.rlike(JSON_CONTAINER) & F.try_variant_get(whole, "$.complete", "boolean"),
                  F.try_variant_get(whole, "$.body", "variant"))


def _price(doc: Column, path: str) -> Column:
    """A JSON number, in any notation, or a string holding a plain decimal number."""
    text = parse_decimal(F.try_variant_get(doc, path, "string"), allow_padding=True)
    kind = F.schema_of_variant(F.try_variant_get(doc, path, "variant"))
    return F.when(kind.rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)"), F.try_variant_get(doc, path, "double")).otherwise(text)


def classify_ticks(messages: DataFrame) -> DataFrame:
    """Tick messages with ``symbol``, ``price``, the decoded ``line`` and ``reason``.

    The value is a JSON array whose first element is used, or a bare object. The
    price is a JSON number or a string holding a decimal number, padding allowed.
    """
    doc = _json(decode_utf8(F.col("value")))
    staged = (messages.withColumn("line", decode_utf8(F.col("value")))
              .withColumn("_doc", doc)
              .withColumn("_el", F.coalesce(F.try_variant_get(F.col("_doc"), "$[0]", "variant"), F.col("_doc"))))
    staged = (staged
              .withColumn("symbol", F.try_variant_get(F.col("_el"), "$.StockSymbol", "string"))
              .withColumn("_price", F.try_variant_get(F.col("_el"), "$.LastTradePrice", "string"))
              .withColumn("price", _price(F.col("_el"), "$.LastTradePrice")))
    reason = (F.when(F.col("_doc").isNull(), F.lit("not json"))
              .when(F.col("symbol").isNull(), F.lit("no symbol"))
              .when(F.col("_price").isNull(), F.lit("no price"))
              .when(F.col("price").isNull(), F.lit("price not a number")))
    return staged.withColumn("reason", reason).drop("_doc", "_el", "_price")


def parse_ticks(messages: DataFrame) -> DataFrame:
    """Accepted ticks: ``(partition, offset, symbol, price, timestamp)``."""
    classified = classify_ticks(messages)
    return select_where(classified, F.col("reason").isNull(),
                        ["partition", "offset", "symbol", "price", "timestamp"])


def classify_records(messages: DataFrame) -> DataFrame:
    """Record messages with ``symbol`` (the code), ``trade_time``, ``price`` and ``reason``.

    The value must be a JSON object with ``code``, ``price``, ``date`` and ``time``;
    date and time are read strictly as ``yyyy-MM-dd HH:mm:ss`` in UTC.
    """
    doc = _json(decode_utf8(F.col("value")))
    staged = messages.withColumn("line", decode_utf8(F.col("value"))).withColumn("_doc", doc)

    def field(name):
        return F.try_variant_get(F.col("_doc"), f"$.{name}", "string")

    staged = (staged
              .withColumn("symbol", field("code"))
              .withColumn("_price", field("price"))
              .withColumn("_date", field("date"))
              .withColumn("_time", field("time"))
              .withColumn("price", _price(F.col("_doc"), "$.price"))
              .withColumn("trade_time", parse_log_time(F.concat_ws(" ", "_date", "_time"))))
    missing = (F.col("symbol").isNull() | F.col("_price").isNull() | F.col("_date").isNull()
               | F.col("_time").isNull())
    reason = (F.when(F.col("_doc").isNull(), F.lit("not json"))
              .when(missing, F.lit("missing field"))
              .when(F.col("price").isNull(), F.lit("price not a number"))
              .when(F.col("trade_time").isNull(), F.lit("bad date or time")))
    return staged.withColumn("reason", reason).drop("_doc", "_price", "_date", "_time")


def parse_records(messages: DataFrame) -> DataFrame:
    """Accepted records: ``(partition, offset, symbol, trade_time, price, timestamp)``."""
    classified = classify_records(messages)
    return select_where(classified, F.col("reason").isNull(), ["partition", "offset", "symbol", "trade_time", "price", "timestamp"])


def latest_prices(records: DataFrame, decimals: int = 6) -> DataFrame:
    """One price per ``(symbol, trade_time)``: the record that arrived last (greatest
    broker timestamp, then partition, then offset), rounded to ``decimals`` places.

    An aggregation, so replaying records changes nothing and a busy symbol is
    folded map-side before the shuffle.
    """
    arrival = F.struct("timestamp", "partition", "offset")
    return (records.groupBy("symbol", "trade_time")
            .agg(F.max_by("price", arrival).alias("price"))
            .withColumn("price", F.round("price", decimals)))


def price_corrections(records: DataFrame, decimals: int = 6) -> DataFrame:
    """Per symbol and UTC trade date: how often a record was sent again with another
    price, and the largest such change (0 when nothing was corrected).

    Each version of a (symbol, trade_time) is compared with the one that arrived before it.
    """
    versions = with_previous(records.withColumn("price", F.round("price", decimals)), ["symbol", "trade_time"],
                             ["timestamp", "partition", "offset"], ["price"])
    change = F.abs(F.col("price") - F.col("previous.price"))
    return (versions.groupBy("symbol", utc_date(F.col("trade_time")).alias("trade_date"))
            .agg(F.count(F.when(change > 0, 1)).alias("corrections"),
                 F.round(F.coalesce(F.max(change), F.lit(0.0)), decimals).alias("largest_change")))


def compare_feeds(ticks: DataFrame, history: DataFrame, symbols: DataFrame) -> DataFrame:
    """Per listed symbol and UTC day: number and mean price of its ticks beside those of
    its stored records. A day that only one feed covers has 0 and null for the other.

    Both feeds are folded to one row per name and day before they meet the listing.
    """
    listing = symbols.select("symbol", "code").distinct()

    def daily(rows: DataFrame, time: str, name: str) -> DataFrame:
        return rows.groupBy(F.col("symbol").alias(name), utc_date(F.col(time)).alias("day")).agg(
            F.count(F.lit(1)).alias("n"), F.sum("price").alias("total"))

    tick_days = daily(ticks, "timestamp", "symbol").join(listing.select("symbol").distinct(), "symbol")
    record_days = daily(history, "trade_time", "code").join(listing, "code")
    both = tick_days.select("symbol", "day", F.col("n").alias("t"), F.col("total").alias("t_total")).unionByName(
        record_days.select("symbol", "day", F.col("n").alias("r"), F.col("total").alias("r_total")),
        allowMissingColumns=True)
    return both.groupBy("symbol", "day").agg(
        F.coalesce(F.sum("t"), F.lit(0)).alias("ticks"), (F.sum("t_total") / F.sum("t")).alias("tick_average"),
        F.coalesce(F.sum("r"), F.lit(0)).alias("records"), (F.sum("r_total") / F.sum("r")).alias("record_average"))


def daily_last_ticks(ticks: DataFrame) -> DataFrame:
    """Each symbol's last tick of every UTC day, as ``last(timestamp, partition, offset, price)``."""
    return ticks.groupBy("symbol", utc_date(F.col("timestamp")).alias("day")).agg(
        F.max(F.struct("timestamp", "partition", "offset", "price")).alias("last"))


def price_board(last_ticks: DataFrame) -> DataFrame:
    """Current price of each symbol and the last price of its trading day before.

    ``last_ticks`` holds rows of ``daily_last_ticks``, a day's possibly several times.
    """
    days = last_ticks.groupBy("symbol", "day").agg(F.max("last").alias("last"))
    current = days.groupBy("symbol").agg(F.max("last").alias("now"))
    before = F.when(F.col("last.timestamp") < F.col("now.timestamp"), F.col("last"))
    return (days.join(current, "symbol").groupBy("symbol", "now").agg(F.max(before).alias("before"))
            .select("symbol", F.col("now.price").alias("price"), F.col("now.timestamp").alias("updated_at"),
                    F.col("before.price").alias("previous_close")))


def daily_ohlc(history: DataFrame) -> DataFrame:
    """Open, high, low, close and trade count per symbol and UTC trade date."""
    return (history.groupBy("symbol", utc_date(F.col("trade_time")).alias("trade_date"))
            .agg(F.min_by("price", "trade_time").alias("open"), F.max("price").alias("high"),
                 F.min("price").alias("low"), F.max_by("price", "trade_time").alias("close"),
                 F.count(F.lit(1)).alias("trades")))


def symbol_summary(ticks: DataFrame) -> DataFrame:
    """Tick count, mean, minimum and maximum price per symbol."""
    return (ticks.groupBy("symbol")
            .agg(F.count(F.lit(1)).alias("ticks"), F.avg("price").alias("average"),
                 F.min("price").alias("min_price"), F.max("price").alias("max_price")))


def classify_quote_text(lines: DataFrame, symbols: DataFrame) -> DataFrame:
    """Sort plain quote lines into ``lookup``, ``price`` and ``invalid``.

    ``SYM`` is a lookup when it is a listed symbol; ``SYM:price`` is a price when
    ``SYM`` is listed and the text up to any further ``:`` is a decimal number
    (padding allowed). ``symbols`` is a listing of any size.
    """
    has_colon = F.instr(F.col("line"), ":") > 0
    key = F.when(has_colon, F.substring_index(F.col("line"), ":", 1)).otherwise(F.col("line"))
    after = F.substring_index(F.expr("substring(line, instr(line, ':') + 1)"), ":", 1)
    listed = symbols.select(F.col("symbol").alias("_listed")).distinct()
    joined = (lines.withColumn("_key", key)
              .join(listed, F.col("_key") == F.col("_listed"), "left")
              .withColumn("_price", F.when(has_colon, parse_decimal(after, allow_padding=True))))
    kind = (F.when(F.col("_listed").isNull(), F.lit("invalid"))
            .when(~has_colon, F.lit("lookup"))
            .when(F.col("_price").isNotNull(), F.lit("price"))
            .otherwise(F.lit("invalid")))
    return (joined.withColumn("kind", kind)
            .select("partition", "offset", "line", "kind",
                    F.when(F.col("kind") != "invalid", F.col("_key")).alias("symbol"),
                    F.when(F.col("kind") == "price", F.col("_price")).alias("price")))


def moving_average(ticks: DataFrame, size: int = 5) -> DataFrame:
    """Mean of each tick's price and up to ``size - 1`` ticks before it, per symbol,
    in order of broker timestamp, partition and offset."""
    return (trailing_mean(ticks, "symbol", ["timestamp", "partition", "offset"], "price", size - 1)
            .select("partition", "offset", "symbol", "price",
                    F.col("_mean").alias("moving_average"), F.col("_used").cast("int").alias("ticks_used")))


def daily_median_approx(ticks: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median tick price per symbol and UTC day of the broker timestamp.

    ``percentile_approx`` keeps a bounded summary per group; its rank error is at
    most n / accuracy.
    """
    return (ticks.groupBy("symbol", utc_date(F.col("timestamp")).alias("day"))
            .agg(F.percentile_approx("price", 0.5, accuracy).alias("median_price"),
                 F.count(F.lit(1)).alias("ticks")))


def tick_record_pairs(ticks: DataFrame, records: DataFrame, symbols: DataFrame,
                      within_seconds: int = 5) -> DataFrame:
    """Ticks and records of the same listed stock whose broker timestamps are at
    most ``within_seconds`` apart.

    Ticks name the symbol and records the code; the listing maps one to the other.
    Time is cut into slots as wide as the bound: a record in slot s can only match
    ticks from slots s-1, s and s+1, so the equi-join on (code, slot) keeps every
    group small even for a busy stock, and the exact bound is checked after.
    """
    listing = symbols.select(F.col("symbol").alias("_sym"), F.col("code").alias("_code"))
    width = within_seconds * 1_000_000
    t = (ticks.join(listing, ticks.symbol == F.col("_sym"))
         .select(F.col("partition").alias("tick_partition"), F.col("offset").alias("tick_offset"),
                 "symbol", F.col("price").alias("tick_price"), F.col("timestamp").alias("tick_ts"), "_code")
         .withColumn("_slot", F.explode(F.sequence(
             F.floor(F.unix_micros("tick_ts") / width) - 1, F.floor(F.unix_micros("tick_ts") / width) + 1))))
    r = (records.select(F.col("partition").alias("record_partition"), F.col("offset").alias("record_offset"),
                        F.col("symbol").alias("code"), F.col("price").alias("record_price"),
                        F.col("timestamp").alias("record_ts"))
         .withColumn("_slot", F.floor(F.unix_micros("record_ts") / width)))
    bound = F.expr(f"interval {within_seconds} seconds")
    cond = ((t._code == r.code) & (t._slot == r._slot)
            & (r.record_ts >= t.tick_ts - bound) & (r.record_ts <= t.tick_ts + bound))
    return t.join(r, cond).select("tick_partition", "tick_offset", "record_partition", "record_offset",
                                  "symbol", "tick_price", "record_price")
