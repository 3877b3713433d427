"""Column rules: splitting, trimming, decoding, masking, strict numbers and times."""

import datetime as dt

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from flowstats.functions import (
    characters, decode_utf8, mask_tail, parse_decimal, parse_int, parse_log_time, split_keep_inner, strip_control,
)
from flowstats.session import ship_package

# Splitting on a space the way java.lang.String.split does.
SPLIT_CASES = [
    ("a b", ["a", "b"]),
    ("a  b", ["a", "", "b"]),
    (" a", ["", "a"]),
    ("a b  ", ["a", "b"]),
    ("", [""]),
    (" ", []),
    ("a\tb", ["a\tb"]),
]


def test_split_keep_inner(spark):
    df = spark.createDataFrame([(s,) for s, _ in SPLIT_CASES], "s string")
    got = [r[0] for r in df.select(split_keep_inner("s", " ")).collect()]
    assert got == [want for _, want in SPLIT_CASES]


def test_split_on_comma_and_null(spark):
    df = spark.createDataFrame([("a,b,c,d",), ("d,d,c,,",), (",,",), (None,)], "s string")
    got = [r[0] for r in df.select(split_keep_inner("s", ",")).collect()]
    assert got == [["a", "b", "c", "d"], ["d", "d", "c"], [], None]


def test_strip_control_and_characters(spark):
    df = spark.createDataFrame([("\t 12,x \r\n",), ("ab c",)], "s string")
    rows = df.select(strip_control("s").alias("t"), characters("s").alias("c")).collect()
    assert rows[0]["t"] == "12,x"
    assert rows[1]["c"] == ["a", "b", " ", "c"]


def test_decode_replaces_invalid_bytes(spark):
    df = spark.createDataFrame([(bytearray(b"ok\xff!"),), (None,)], "b binary")
    got = [r[0] for r in df.select(decode_utf8("b")).collect()]
    assert got == ["ok�!", None]


def test_mask_tail(spark):
    # Made-up account number and code for the test.
    df = spark.createDataFrame([("5550001234",), ("42",), ("abcd",), ("abcde",)], "s string")
    got = [r[0] for r in df.select(mask_tail("s")).collect()]
    assert got == ["...1234", "42", "abcd", "...bcde"]


@pytest.mark.parametrize("text,want", [
    ("200", 200), ("+5", 5), ("-3", -3), (" 12", None), ("-", None), ("99999999999", None), ("", None)])
def test_parse_int(spark, text, want):
    assert spark.createDataFrame([(text,)], "s string").select(parse_int(F.col("s"))).first()[0] == want


@pytest.mark.parametrize("text,padded,want", [
    ("4", False, 4.0), ("4.", False, 4.0), (".5", False, 0.5), ("3.5", False, 3.5), (" 7.50 ", False, None),
    (" 7.50 ", True, 7.5), ("1e3", False, None), ("NaN", False, None), ("1,234.50", True, None), ("", True, None)])
def test_parse_decimal(spark, text, padded, want):
    got = spark.createDataFrame([(text,)], "s string").select(parse_decimal(F.col("s"), padded)).first()[0]
    assert got == want


def test_parse_log_time_is_strict_and_utc(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
    try:
        df = spark.createDataFrame([("2018-11-13 17:44:06",), ("2025-02-30 10:00:00",), ("2025-3-01 10:00:00",),
                                    ("2025-03-01T10:00:00",), ("2025-03-01 10:00:00x",), ("yesterday",)], "t string")
        got = [r[0] for r in df.select(F.unix_seconds(parse_log_time(F.col("t")))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    want = int(dt.datetime(2018, 11, 13, 17, 44, 6, tzinfo=dt.timezone.utc).timestamp())
    assert got == [want, None, None, None, None, None]


def test_python_workers_get_long_texts_in_small_batches(spark):
    ship_package(spark)
    texts = spark.range(0, 3000, 1, 1).select(F.repeat(F.lit("word "), 2000).alias("text"))

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows]), pa.array([batch.nbytes])], ["rows", "bytes"])

    rows, most = texts.mapInArrow(sizes, "rows long, bytes long").agg(F.sum("rows"), F.max("bytes")).first()
    assert rows == 3000 and most < 5 << 20
