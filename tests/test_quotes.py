"""Quote parsing, history, summaries and the tick-record join."""

import datetime as dt

import pytest

from flowstats.operators import quotes as Q
from flowstats.plans import quotes as P
from tests.conftest import compare_with_sql


def _messages(spark, topic, values):
    at = dt.datetime(2017, 3, 1, 9, 30, tzinfo=dt.timezone.utc)
    rows = [(topic, 0, i, None, bytearray(v.encode()), at + dt.timedelta(seconds=i)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "topic string, partition int, offset long, key binary, value binary, "
                                       "timestamp timestamp")


def test_tick_examples(spark):
    ticks = _messages(spark, "stock-ticks", [
        '[{"StockSymbol":"AAA","LastTradePrice":"10.00"}]',
        '[{"StockSymbol":"AAA","LastTradePrice":20},{"StockSymbol":"BBB","LastTradePrice":"99"}]',
        '[{"StockSymbol":"BBB","LastTradePrice":"7.50"}]',
        '[{"StockSymbol":"BBB"}]',
        'not json'])
    means = {r["symbol"]: r["average"] for r in Q.symbol_summary(Q.parse_ticks(ticks)).collect()}
    assert means == {"AAA": 15.0, "BBB": 7.5}
    assert Q.classify_ticks(ticks).where("reason is not null").count() == 2


def test_record_examples_latest_arrival_wins(spark):
    records = _messages(spark, "stock-records", [
        '{"code":"000001","price":"10.00","date":"2017-03-01","time":"09:30:00"}',
        '{"code":"000001","price":"10.1234567","date":"2017-03-01","time":"09:30:00"}',
        '{"code":"000001","price":"1","date":"2017/03/01","time":"09:30:00"}'])
    history = Q.latest_prices(Q.parse_records(records)).collect()
    assert len(history) == 1 and history[0]["price"] == 10.123457


def test_text_examples(spark):
    lines = spark.createDataFrame([(0, i, s) for i, s in enumerate(["GOOG", "GOOG:310.84", "GOOG:BUY", "ERR:12.21",
                                                                     "IBM: 12 :x", "goog"])],
                                  "partition int, offset long, line string")
    symbols = spark.createDataFrame([("GOOG", "000001"), ("IBM", "000002")], "symbol string, code string")
    kinds = [r["kind"] for r in Q.classify_quote_text(lines, symbols).orderBy("offset").collect()]
    assert kinds == ["lookup", "price", "invalid", "invalid", "price", "invalid"]


def test_rejects_and_accepted_cover_each_topic(spark, odd_dir):
    for topic, classify in (("stock-ticks", Q.classify_ticks), ("stock-records", Q.classify_records)):
        msgs = spark.read.parquet(f"{odd_dir}/quote_messages.parquet").where(f"topic = '{topic}'")
        c = classify(msgs)
        assert c.where("reason is null").count() + c.where("reason is not null").count() == msgs.count()


@pytest.mark.parametrize("name", [
    "parse_quote_ticks", "parse_quote_records", "symbol_average_price", "daily_price_summary",
    "quote_text_classify", "price_moving_average"])
def test_matches_reference_sql(spark, odd_dir, name):
    compare_with_sql(spark, odd_dir, getattr(P, name), getattr(P, name.upper() + "_SQL"))


def test_moving_average_many_buckets(spark, odd_dir):
    from tests.conftest import assert_same_rows, duck
    got = Q.moving_average(P.ticks(spark, odd_dir), 5)
    from flowstats.operators.ordered import trailing_mean
    many = (trailing_mean(P.ticks(spark, odd_dir), "symbol", ["timestamp", "partition", "offset"], "price", 4, 64)
            .selectExpr("partition", "offset", "symbol", "price", "_mean as moving_average",
                        "cast(_used as int) as ticks_used"))
    expected = duck(odd_dir).sql(P.PRICE_MOVING_AVERAGE_SQL).df()
    assert_same_rows(got.toPandas(), expected)
    assert_same_rows(many.toPandas(), expected)


def test_median_within_rank_bound(spark, small_dir):
    import math
    ticks = P.ticks(spark, small_dir).toPandas()
    ticks["day"] = ticks["timestamp"].dt.date
    med = P.price_median_approx(spark, small_dir).toPandas()
    for row in med.itertuples():
        prices = sorted(ticks[(ticks.symbol == row.symbol) & (ticks.day == row.day)]["price"])
        n = len(prices)
        assert n == row.ticks
        ranks = [i + 1 for i, p in enumerate(prices) if p == row.median_price]
        assert any(abs(r - math.ceil(n / 2)) <= 0.01 * n + 1 for r in ranks)


@pytest.mark.parametrize("name", ["record_price_corrections", "quote_feed_comparison"])
def test_feed_checks_match_reference_sql(spark, small_dir, name):
    assert len(compare_with_sql(spark, small_dir, getattr(P, name), getattr(P, name.upper() + "_SQL")))


def test_price_board_matches_reference_sql(spark, small_dir):
    from flowstats.plans.streams import latest_price_board
    assert len(compare_with_sql(spark, small_dir, latest_price_board, P.LATEST_PRICE_BOARD_SQL))
