"""Streaming jobs: results equal their batch forms however the input is cut,
restarts and replays add nothing twice."""

import datetime as dt
import os
import random
import tempfile

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from flowstats.sources.tables import stream_folder
from flowstats.streaming import clickstream as SC
from flowstats.streaming import messages as SM
from flowstats.streaming import quotes as SQ
from flowstats.streaming import words as SW
from flowstats.streaming.runner import merge_increments, packed_lines, print_rows, read_increments, write_batch


def _run_dir():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _land(spark, df, folder, i):
    df.coalesce(1).write.parquet(f"{folder}/part={i:03d}")


def _socket(spark, rows):
    return spark.createDataFrame(rows, "line_id long, arrived_at timestamp, line string")


T0 = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)


def test_window_counts_over_two_landings_and_a_restart(spark):
    out, land = _run_dir(), _run_dir()
    _land(spark, _socket(spark, [(0, T0, "a b a"), (1, T0 + dt.timedelta(seconds=1), "")]), land, 0)
    SW.run_window_word_counts(spark, stream_folder(spark, land, "socket_lines", 1), "arrived_at", out, preview=0)
    _land(spark, _socket(spark, [(2, T0 + dt.timedelta(seconds=3), "b c"), (3, T0 + dt.timedelta(seconds=6), " ")]),
          land, 1)
    for _ in range(2):
        SW.run_window_word_counts(spark, stream_folder(spark, land, "socket_lines", 1), "arrived_at", out, preview=0)
    got = {(r["window_end"].second, r["word"]): r["count"] for r in SW.window_word_totals(spark, out).collect()}
    assert got == {(5, "a"): 2, (5, "b"): 2, (5, "c"): 1, (5, ""): 1}


def test_whole_batches_are_printed(spark, capsys):
    out, land = _run_dir(), _run_dir()
    _land(spark, _socket(spark, [(i, T0, f"w{i}") for i in range(50)]), land, 0)
    SW.run_window_word_counts(spark, stream_folder(spark, land, "socket_lines", 1), "arrived_at", out, preview=None)
    printed = capsys.readouterr().out.splitlines()
    assert {line.split("\t")[1] for line in printed if "\tw" in line} == {"word", *(f"w{i}" for i in range(50))}


@pytest.mark.parametrize("snapshot_every", [20, 2])
def test_each_batch_reports_counts_that_go_on_after_a_restart(spark, monkeypatch, snapshot_every):
    monkeypatch.setattr(SW, "SNAPSHOT_EVERY", snapshot_every)
    out, land = _run_dir(), _run_dir()
    lines = ["a b a", "", "b a", "c  a", "a"]
    for i in (0, 1, 2, 4, 3):                                # the last two arrive out of order
        _land(spark, _socket(spark, [(i, T0, lines[i])]), land, len(os.listdir(land)))
        SW.run_counts_at_each_word(spark, stream_folder(spark, land, "socket_lines", 1), out)

    def counts(order):
        seen, expected = {}, set()
        for i in order:
            for position, word in enumerate(lines[i].split(" "), 1):
                seen[word] = seen.get(word, 0) + 1
                expected.add((i, position, word, seen[word]))
        return expected

    reported = SW.reported_counts(spark, out).select("line_id", "position", "word", "reported")
    assert set(map(tuple, reported.collect())) == counts((0, 1, 2, 4, 3))
    assert set(map(tuple, SW.counts_at_each_word(spark, out).collect())) == counts(range(5))


def test_replayed_batch_adds_nothing(spark):
    out = _run_dir()
    inc = spark.createDataFrame([(dt.date(2018, 11, 11), 19, 2), (dt.date(2018, 11, 11), 30, 12),
                                 (dt.date(2018, 11, 11), 1, 112)], "day date, course_id int, click_count long")
    write_batch(inc, f"{out}/course_counts", 0)
    write_batch(inc, f"{out}/course_counts", 1)
    write_batch(inc, f"{out}/course_counts", 1)
    got = {r["course_id"]: r["click_count"] for r in SC.course_counter_totals(spark, out).collect()}
    assert got == {19: 4, 30: 24, 1: 224}


def test_click_counters_equal_batch_counts_after_restart(spark, small_dir):
    from flowstats.plans.clickstream import course_daily_clicks
    from tests.conftest import assert_same_rows
    out, land = _run_dir(), _run_dir()
    log = spark.read.parquet(f"{small_dir}/access_messages.parquet")
    half = log.select(F.percentile_approx(F.unix_micros("timestamp"), 0.5)).first()[0]
    _land(spark, log.where(F.unix_micros("timestamp") <= half), land, 0)
    SC.run_click_counters(spark, stream_folder(spark, land, "access_messages", 1), out, 0)
    _land(spark, log.where(F.unix_micros("timestamp") > half), land, 1)
    SC.run_click_counters(spark, stream_folder(spark, land, "access_messages", 1), out, 0)
    assert_same_rows(SC.course_counter_totals(spark, out).toPandas(),
                     course_daily_clicks(spark, small_dir).toPandas())
    from flowstats.operators.clickstream import access_log_rejects
    assert spark.read.parquet(f"{out}/rejects").count() == access_log_rejects(log).count()


def test_merged_counters_survive_an_interrupted_merge(spark):
    table, schema = f"{_run_dir()}/counts", StructType([StructField("key", StringType()), StructField("n", LongType())])

    def totals() -> dict:
        return {r["key"]: r["total"] for r in read_increments(spark, table, schema).groupBy("key").agg(F.sum("n").alias("total")).collect()}

    merge_increments(spark, table, schema, "n")
    for batch, rows in enumerate([[("a", 1), ("b", 2)], [("a", 10)], [("b", 20), ("c", 5)]]):
        write_batch(spark.createDataFrame(rows, schema), table, batch)
        if batch == 1:
            merge_increments(spark, table, schema, "n")
    # Made up: a merge that stopped before its end leaves part of its rows and no mark.
    (spark.createDataFrame([("a", 11)], schema).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
     .parquet(f"{table}_merged/through=2"))
    expected = {"a": 11, "b": 22, "c": 5}
    assert totals() == expected
    merge_increments(spark, table, schema, "n")
    assert totals() == expected and read_increments(spark, table, schema).count() == 3


def test_arrival_counts_after_restart(spark, small_dir):
    from flowstats.plans.messages import nonempty_batch_counts
    from tests.conftest import assert_same_rows
    out, land = _run_dir(), _run_dir()
    log = spark.read.parquet(f"{small_dir}/access_messages.parquet")
    _land(spark, log.where("partition < 3"), land, 0)
    SM.run_arrival_counts(spark, stream_folder(spark, land, "access_messages", 1), out)
    _land(spark, log.where("partition >= 3"), land, 1)
    SM.run_arrival_counts(spark, stream_folder(spark, land, "access_messages", 1), out)
    assert_same_rows(SM.arrival_count_totals(spark, out).toPandas(),
                     nonempty_batch_counts(spark, small_dir).toPandas())


def test_running_sum_does_not_depend_on_the_order_of_batches(spark):
    rng = random.Random(1)
    numbers = [(seq, rng.choice([None, -5, 7, 1 << 40]), T0) for seq in rng.sample(range(-50, 5000), 300)]
    out, land = _run_dir(), _run_dir()
    for i in range(0, 300, 60):
        _land(spark, spark.createDataFrame(numbers[i:i + 60], "seq long, num long, emitted_at timestamp"), land, i)
        if i in (60, 240):
            SW.run_running_sum(spark, stream_folder(spark, land, "number_ticks", 1), out, 100)
    expected, total = [], 0
    for seq, num, _ in sorted(numbers, key=lambda n: n[0]):
        total += num or 0
        expected.append((seq, num, total))
    assert sorted(map(tuple, SW.running_totals(spark, out).collect()), key=lambda r: r[0]) == expected


def test_average_of_very_large_and_very_small_prices(spark):
    def tick(symbol: str, price: str) -> bytearray:
        return bytearray(f'[{{"StockSymbol": "{symbol}", "LastTradePrice": "{price}", "LastTradeDateTime": "x"}}]'.encode())

    ticks = [("A", "1" + "0" * 30), ("A", "3" + "0" * 30), ("B", "0.00000000000012")]
    rows = [("stock-ticks", 0, i, None, tick(*t), T0) for i, t in enumerate(ticks)]
    out, land = _run_dir(), _run_dir()
    _land(spark, spark.createDataFrame(rows, "topic string, partition int, offset long, key binary, value binary, timestamp timestamp"), land, 0)
    SQ.run_average_publisher(spark, stream_folder(spark, land, "quote_messages", 1), out)
    averages = {r["symbol"]: r["average"] for r in SQ.published_averages(spark, out).collect()}
    assert averages == pytest.approx({"A": 2e30, "B": 1.2e-13}, abs=0)


def test_relay_delivers_every_payload(spark, small_dir):
    out, land = _run_dir(), _run_dir()
    msgs = spark.read.parquet(f"{small_dir}/quote_messages.parquet").where("topic = 'stock-ticks'")
    _land(spark, msgs, land, 0)
    channel = os.path.join(out, "channel")
    SQ.run_relay(spark, stream_folder(spark, land, "quote_messages", 1), out, SQ.folder_channel(f"file:{channel}"))
    got = SQ.channel_messages(spark, channel)
    assert got.count() == msgs.count()
    assert got.join(msgs.select("partition", "offset", "value"), ["partition", "offset"]).where(
        ~F.col("payload").eqNullSafe(F.col("value"))).count() == 0


def test_jdbc_stores_words_unchanged(spark):
    out, land = _run_dir(), _run_dir()
    # Made-up words with quotes, tabs and non-ASCII text.
    _land(spark, _socket(spark, [(0, T0, "it's a\ttab \"q\" café café")]), land, 0)
    url = f"jdbc:derby:memory:test_{os.path.basename(out)};create=true"
    props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    for _ in range(2):
        SW.run_window_counts_to_jdbc(spark, stream_folder(spark, land, "socket_lines", 1), "arrived_at", out, url,
                                     "word_counts", 5, props)
    got = {r["word"]: r["wordcount"] for r in SW.jdbc_window_totals(spark, url, "word_counts", props).collect()}
    assert got == {"it's": 1, "a\ttab": 1, '"q"': 1, "café": 2}


def test_whole_tables_are_printed_from_compressed_lines(spark, capsys):
    ends = "timestamp_seconds(1741000000 + id div 100 * 5)"
    counts = spark.range(5000).selectExpr(f"{ends} AS window_end", "if(id = 7, null, concat('wörd', id % 50)) AS word", "id % 9 AS count")
    print_rows(counts, None)
    expected = [f"{r[0]}\t{r[1]}\t{r[2]}" for r in counts.selectExpr("cast(window_end AS string)", "word", "count").collect()]
    printed = capsys.readouterr().out.splitlines()
    assert printed[0] == "window_end\tword\tcount" and printed[1:] == expected
    table = pa.table({c: [line.split("\t")[i] for line in expected] for i, c in enumerate(counts.columns)})
    packed = [p for batch in packed_lines(iter(table.to_batches())) for p in batch["lines"].to_pylist()]
    assert sum(map(len, packed)) < sum(map(len, expected)) / 4
