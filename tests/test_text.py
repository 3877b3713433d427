"""Words, running counts, running totals, sessions and frequent words."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from flowstats.operators import ordered as O
from flowstats.plans import streams
from flowstats.plans import text as P
from tests.conftest import assert_same_rows, compare_with_sql


def test_running_word_count_example(spark):
    lines = spark.createDataFrame([("f.txt", 1, "a,b,c,d"), ("f.txt", 2, "a,d"), ("f.txt", 3, "d,d,c")],
                                  "path string, line_no int, line string").withColumn("modified_at", F.current_timestamp())
    occ = P.file_words(lines)
    got = O.running_count(occ, "word", ["modified_at", "path", "line_no", "position"], buckets=3)
    counts = [r["running_count"] for r in got.orderBy("line_no", "position").collect()]
    assert counts == [1, 1, 1, 1, 2, 2, 3, 4, 2]


def test_running_total_example(spark):
    ticks = spark.createDataFrame([(i, i) for i in range(1, 65537)] + [(70000, None)], "seq long, num long")
    got = O.running_total(ticks, "seq", "num", buckets=16).orderBy("seq").toPandas()
    assert got["total"].head(5).tolist() == [1, 3, 6, 10, 15]
    assert got[got.seq == 65536]["total"].item() == 2_147_516_416
    assert got[got.seq == 70000]["total"].item() == 2_147_516_416


@pytest.mark.parametrize("name", ["running_word_count", "running_sum", "censor_text_lines"])
def test_matches_reference_sql(spark, odd_dir, name):
    compare_with_sql(spark, odd_dir, getattr(P, name), getattr(P, name.upper() + "_SQL"))


def test_batch_forms_match_reference_sql(spark, odd_dir):
    compare_with_sql(spark, odd_dir, P.socket_word_counts, P.NETWORK_WORD_COUNT_SQL)
    compare_with_sql(spark, odd_dir, P.file_word_totals_batch, P.FILE_WORD_TOTALS_SQL)
    compare_with_sql(spark, odd_dir, streams.file_word_totals, P.FILE_WORD_TOTALS_SQL)
    compare_with_sql(spark, odd_dir, P.blacklist_filter_batch, P.BLACKLIST_FILTER_SQL)


def test_running_count_many_buckets(spark, odd_dir):
    from tests.conftest import duck
    occ = P.file_words(spark.read.parquet(f"{odd_dir}/text_files.parquet"))
    got = (O.running_count(occ, "word", ["modified_at", "path", "line_no", "position"], buckets=50)
           .select("path", "line_no", "position", "word", "running_count"))
    assert_same_rows(got.toPandas(), duck(odd_dir).sql(P.RUNNING_WORD_COUNT_SQL).df())


def test_gap_sessions_against_brute_force(spark):
    import datetime as dt
    base = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
    minutes = [0, 10, 40, 70, 101, 131, 200, 200, 230, 500, 531]
    rows = [("hot", base + dt.timedelta(minutes=m), 1) for m in minutes] + [("cold", base, 2)]
    df = spark.createDataFrame(rows, "ip string, ts timestamp, course_id int")
    got = O.gap_sessions(df, "ip", "ts", 30 * 60, buckets=5).toPandas()
    starts = got[got.ip == "hot"].sort_values("ts")["session_start"].dt.tz_localize(None)
    expected = []
    start = None
    prev = None
    for m in minutes:
        if prev is None or m - prev > 30:
            start = m
        expected.append(base.replace(tzinfo=None) + dt.timedelta(minutes=start))
        prev = m
    assert starts.tolist() == expected


def test_word_count_per_event_matches_reference_sql(spark, small_dir):
    from flowstats.plans import streams
    assert len(compare_with_sql(spark, small_dir, streams.word_count_per_event, streams.WORD_COUNT_PER_EVENT_SQL))


def test_consumer_group_lag_matches_reference_sql(spark, small_dir):
    from flowstats.plans import messages
    assert len(compare_with_sql(spark, small_dir, messages.consumer_group_lag, messages.CONSUMER_GROUP_LAG_SQL))
