"""Order-dependent operators on many rows, tables in part files, replays, and the
strict parsing rules, on small invented inputs."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from flowstats.operators import ordered as O
from flowstats.operators import quotes as Q
from flowstats.plans import streams
from flowstats.sources.tables import stream_folder, stream_table
from flowstats.streaming import clickstream as SC
from flowstats.streaming import messages as SM
from flowstats.streaming import quotes as SQ
from flowstats.streaming import words as SW


@pytest.mark.parametrize("partitions", [8, 32])
def test_ordered_operators_are_exact_on_many_rows(spark, partitions):
    n = 200_000
    rows = spark.range(n).select("id", F.lit(1).alias("one"), (F.col("id") % 3).alias("k"), F.rand(1).alias("extra"))
    total = O.running_total(rows, "id", "one", buckets=partitions)
    assert total.where(F.col("total") != F.col("id") + 1).count() == 0 and total.count() == n
    count = O.running_count(rows, "k", ["id"], buckets=partitions)
    assert count.where(F.col("running_count") != F.floor(F.col("id") / 3) + 1).count() == 0 and count.count() == n
    timed = rows.withColumn("ts", F.timestamp_seconds(F.col("id")))
    sessions = O.gap_sessions(timed, "k", "ts", 60, partitions)
    assert sessions.count() == n and sessions.select("k", "session_start").distinct().count() == 3


def test_streams_read_a_table_in_part_files(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table = spark.read.parquet(f"{small_dir}/socket_lines.parquet")
    table.repartition(3).write.parquet(f"{folder}/socket_lines.parquet")
    whole = streams.network_word_count(spark, small_dir)
    parts = streams.network_word_count(spark, folder)
    assert whole.count() > 0 and whole.exceptAll(parts).count() == parts.exceptAll(whole).count() == 0


def test_offsets_of_a_replayed_batch_are_read_again(spark, small_dir):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    log = spark.read.parquet(f"{small_dir}/access_messages.parquet")
    commits = spark.read.parquet(f"{small_dir}/offset_commits.parquet").where("false")

    def run():
        SM.run_offset_tracking(spark, stream_table(spark, small_dir, "access_messages"), commits, log, "g", out)
        return sorted(map(tuple, SM.consumed_ranges(spark, out).collect()))

    first = run()
    commits_folder = os.path.join(out, "checkpoint", "commits")
    os.rename(commits_folder, commits_folder + "-lost")      # as if stopped before the first commit
    assert first and run() == first


def _records(spark, *values):
    return spark.createDataFrame([("stock-records", 0, i, v.encode()) for i, v in enumerate(values)],
                                 "topic string, partition int, offset long, value binary").withColumn(
        "timestamp", F.timestamp_seconds(F.col("offset")))


def test_records_are_accepted_or_rejected_never_both(spark):
    # Made-up records; only the first two are right.
    good = '{"code":"000001","price":%s,"date":"2025-03-03","time":"09:30:00"}'
    messages = _records(spark, good % '"10.50"', good % "1.5e1", good % "1" + " " + good % "2",
                        good % '"1e5"', '{"code":"000001","price":"1","date":"2025-03-03 09:30:00"}',
                        '{"code":"000001","price":"1","date":"+12025-03-03","time":"09:30:00"}')
    accepted = {r["offset"]: r["price"] for r in Q.parse_records(messages).collect()}
    rejected = {r["offset"] for r in Q.classify_records(messages).where("reason is not null").collect()}
    assert accepted == {0: 10.5, 1: 15.0} and rejected == {2, 3, 4, 5}


def test_pairs_match_however_late(spark):
    """Messages that match arrive in different batches, in either order and across midnight."""
    out, land = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    symbols = spark.createDataFrame([("AAA", "000001")], "symbol string, code string")
    tick = b'[{"StockSymbol":"AAA","LastTradePrice":"1.0"}]'
    record = b'{"code":"000001","price":"1","date":"2025-03-03","time":"09:30:00"}'
    arrivals = [("stock-ticks", tick, "2025-03-30 23:59:58"), ("stock-records", record, "2025-03-30 10:00:00"),
                ("stock-records", record, "2025-03-31 00:00:03"), ("stock-ticks", tick, "2025-03-30 10:00:05"),
                ("stock-ticks", tick, "2025-03-30 10:00:06"), ("stock-records", record, "2025-03-31 00:00:02")]
    for offset, (topic, value, time) in enumerate(arrivals):
        spark.createDataFrame([(topic, 0, offset, value, time)], "topic string, partition int, offset long, value binary, t string").select(
            "topic", "partition", "offset", F.lit(None).cast("binary").alias("key"), "value",
            F.col("t").cast("timestamp").alias("timestamp")).coalesce(1).write.mode("append").parquet(land)
        if offset % 2:
            SQ.run_tick_record_join(spark, stream_folder(spark, land, "quote_messages", 1), symbols, out)
    assert {(r["tick_offset"], r["record_offset"]) for r in SQ.tick_record_pairs(spark, out).collect()} == {(0, 2), (3, 1), (0, 5)}
    assert SQ.tick_record_pairs(spark, out).count() == 3


def test_archive_counts_copies_across_runs(spark):
    out, land = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    # Made-up requests.
    line = b"10.0.0.1\t2025-03-03 10:00:00\tGET /class/7.html HTTP/1.1\t200\t-"

    def archive(*rows, **options):
        spark.createDataFrame([("t", 0, o, k, v, s) for o, k, v, s in rows],
                              "topic string, partition int, offset long, key binary, value binary, s long").select(
            "topic", "partition", "offset", "key", "value", F.timestamp_seconds("s").alias("timestamp")
        ).coalesce(1).write.mode("append").parquet(land)
        SC.run_click_archive(spark, stream_folder(spark, land, "access_messages"), out, **options)
        return sorted((r["offset"], r["copies"]) for r in SC.archived_clicks(spark, out).collect())

    assert archive((0, None, b"", 1)) == []
    assert archive((1, None, line, 50), (2, None, line, 40), (3, b"", line, 60), (4, None, b"broken", 1)) == [(2, 2), (3, 1)]
    assert archive((5, None, line, 30)) == [(3, 1), (5, 3)]
    assert sorted(r["offset"] for r in spark.read.parquet(f"{out}/rejects").collect()) == [0, 4]
    with pytest.raises(Exception, match="rejected"):
        archive((6, None, None, 1), strict=True)


def test_text_files_are_read_once_and_archived(spark):
    root, out = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))

    def land(name: str, data: bytes, age: int = 0):
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as file:
            file.write(data)
        os.utime(path, (1_700_000_000 - age, 1_700_000_000 - age))

    land("a/b c+d%41.txt", b"x\r\n\r\n y \rz")
    land("a/b.TXT", b"no\n")
    land("a/c.txt1", b"no\n")
    SW.run_text_ingest(spark, root, out)
    land("late.txt", b"old\n", age=100 * 86400)
    SW.run_text_ingest(spark, root, out)
    land("last.txt", b"new\n")
    SW.run_text_ingest(spark, root, out)
    rows = sorted(map(tuple, SW.ingested_lines(spark, out).collect()))
    assert rows == sorted([("a/b c+d%41.txt", x) for x in ("x", "", " y ", "z")] + [("late.txt", "old"), ("last.txt", "new")])
    left = sorted(name for _, _, names in os.walk(root) for name in names if not name.startswith("."))
    assert left == ["b.TXT", "c.txt1", "last.txt"]           # the last batch's files move with the next batch


def test_many_folders_are_listed_in_few_tasks(spark, monkeypatch):
    root, out = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    for i in range(60):
        os.makedirs(os.path.join(root, str(i)))
        with open(os.path.join(root, str(i), "a.txt"), "w") as file:
            file.write(f"line {i}\n")
    queries, run = [], SW.run_available
    monkeypatch.setattr(SW, "run_available", lambda *given: queries.append(run(*given)))
    before = spark.conf.get(SW.LISTING_TASKS)
    SW.run_text_ingest(spark, root, out)
    assert spark.conf.get(SW.LISTING_TASKS) == before
    assert SW.ingested_lines(spark, out).distinct().count() == 60
    status = spark.sparkContext.statusTracker()
    stages = [status.getStageInfo(s) for job in status.getJobIdsForGroup(str(queries[0].runId)) for s in status.getJobInfo(job).stageIds]
    tasks = [stage.numTasks for stage in stages if stage]
    assert 0 < max(tasks) <= SW.LISTINGS_A_CORE * spark.sparkContext.defaultParallelism
