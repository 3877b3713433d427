"""Access-log parsing and the click counters."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from flowstats.operators import clickstream as K
from flowstats.plans import clickstream as P
from tests.conftest import compare_with_sql

# Invented access-log rows: time, url, status, referrer.
ROWS = [
    ("2018-11-13 17:44:06", "/class/112.html", "200", "https://www.alpha.example/s?q=Spark SQL"),
    ("2018-11-13 18:00:00", "/class/112.html", "404", "-"),
    ("2018-11-13 23:59:59", "/class/128.html", "500", "https://www.beta.example/"),
    ("2018-11-14 00:00:00", "/class/112.html", "200", "http://www.beta.example:8080/web?q=x"),
    ("2018-11-14 01:00:00", "/learn/821", "200", "https://www.alpha.example/s?q=y"),
    ("2018-11-14 02:00:00", "/class/0.html", "200", "-"),
    ("2018-11-14 03:00:00", "/classic/7.html", "200", "https://www.alpha.example"),
    ("2018-11-14 04:00:00", "/class/list", "200", "-"),
    ("yesterday", "/learn/821", "200", "-"),
]


@pytest.fixture(scope="module")
def messages(spark):
    arrived = dt.datetime(2018, 11, 15, tzinfo=dt.timezone.utc)
    rows = [("web-access", 0, i, None,
             bytearray("\t".join([f"192.0.2.{i + 1}", t, f'"GET {u} HTTP/1.1"'.strip('"'), s, r]).encode()), arrived)
            for i, (t, u, s, r) in enumerate(ROWS)]
    return spark.createDataFrame(rows, "topic string, partition int, offset long, key binary, value binary, "
                                       "timestamp timestamp")


def test_parse_examples(messages):
    clicks = {r["offset"]: r for r in K.parse_access_log(messages).collect()}
    assert sorted(clicks) == [0, 1, 2, 3, 4, 5, 6]
    assert clicks[6]["course_id"] == 7 and clicks[4]["course_id"] == 0 and clicks[5]["course_id"] == 0
    rejects = {r["offset"]: r["reason"] for r in K.access_log_rejects(messages).collect()}
    assert rejects == {7: "bad course id", 8: "bad time"}


def test_counter_examples(messages):
    clicks = K.parse_access_log(messages)
    daily = {(str(r["day"]), r["course_id"]): r["click_count"] for r in K.course_daily_counts(clicks).collect()}
    assert daily == {("2018-11-13", 112): 2, ("2018-11-13", 128): 1, ("2018-11-14", 112): 1, ("2018-11-14", 7): 1}
    hosts = {(str(r["day"]), r["host"], r["course_id"]): r["click_count"]
             for r in K.referrer_daily_counts(clicks).collect()}
    assert hosts == {("2018-11-13", "www.alpha.example", 112): 1, ("2018-11-14", "www.beta.example:8080", 112): 1}


def test_accepted_plus_rejected_is_everything(spark, odd_dir):
    log = spark.read.parquet(f"{odd_dir}/access_messages.parquet")
    assert K.parse_access_log(log).count() + K.access_log_rejects(log).count() == log.count()


def test_referrer_counts_never_exceed_course_counts(spark, odd_dir):
    daily = P.course_daily_clicks(spark, odd_dir)
    hosts = P.referrer_daily_clicks(spark, odd_dir).groupBy("day", "course_id").agg(
        F.sum("click_count").alias("referred"))
    over = hosts.join(daily, ["day", "course_id"]).where(F.col("referred") > F.col("click_count"))
    assert over.count() == 0


@pytest.mark.parametrize("name", [
    "course_daily_clicks", "referrer_daily_clicks", "course_counter_lookup", "late_click_profile",
    "top_courses_daily", "hourly_status_clicks", "daily_course_visitors", "search_term_clicks", "heavy_client_ips",
    "parse_access_log", "masked_click_export"])
def test_matches_reference_sql(spark, odd_dir, name):
    compare_with_sql(spark, odd_dir, getattr(P, name), getattr(P, name.upper() + "_SQL"))


def test_course_cf_matches_reference_sql(spark, small_dir):
    compare_with_sql(spark, small_dir, P.course_cf_from_clicks, P.COURSE_CF_FROM_CLICKS_SQL)


def test_approximate_visitors_are_close(spark, odd_dir):
    exact = P.daily_course_visitors(spark, odd_dir)
    approx = P.daily_course_visitors_approx(spark, odd_dir)
    both = exact.join(approx.withColumnRenamed("clicks", "clicks_approx"), ["day", "course_id"]).toPandas()
    assert len(both) == exact.count() == approx.count()
    assert (both["clicks"] == both["clicks_approx"]).all()
    small = both[both["visitors"] <= 100]
    assert (small["visitors"] == small["visitors_estimate"]).all()
    rel = (both["visitors_estimate"] - both["visitors"]).abs() / both["visitors"]
    assert (rel <= 0.15).all() and (rel <= 0.05).mean() >= 0.95


@pytest.mark.parametrize("name", ["referrer_session_paths", "next_course_moves", "stream_lag_profile"])
def test_session_and_lag_jobs_match_reference_sql(spark, small_dir, name):
    assert len(compare_with_sql(spark, small_dir, getattr(P, name), getattr(P, name.upper() + "_SQL")))


def test_course_scores_are_not_shuffled(spark, small_dir):
    """No step joins, sums or moves the course scores after the tasks have made them."""
    plan = P.course_cf_from_clicks(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    after, made, _ = plan.partition("MapInArrow")
    assert made and not any(step in after for step in ("Join", "Aggregate", "Repartition", "Sort"))
