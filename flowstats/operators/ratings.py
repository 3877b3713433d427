"""Rating export lines to typed ratings, rejects, and one rating per user and item."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowstats.functions import split_keep_inner, strip_control
from flowstats.functions.numbers import DECIMAL_TEXT, INTEGER_TEXT
from flowstats.operators.rows import select_where

# A valid line after trimming: user, item and rating fields, then anything. The
# three groups are exactly the first three comma-separated fields.
RATING_LINE = (r"(?s)^([+-]?[0-9]+),([^,]*),([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))(?:,.*)?\z")


def classify_rating_lines(lines: DataFrame) -> DataFrame:
    """Add ``user_id``, ``item_id``, ``rating`` and ``reason`` (null when valid).

    A line is trimmed of U+0000-U+0020 at both ends and split on commas with
    trailing empty fields dropped. It is valid with at least three fields, a signed
    64-bit integer user and a finite decimal rating. The item is kept exactly as
    written (``010001`` and ``10001`` differ); later fields are ignored.
    """
    text = strip_control(F.col("line"))
    staged = lines.withColumn("_t", text)
    ok = F.col("_t").rlike(RATING_LINE)

    def field(i):
        return F.regexp_extract(F.col("_t"), RATING_LINE, i)

    user = F.when(ok, field(1).try_cast("bigint"))
    rating = F.when(ok, field(3).try_cast("double"))
    fields = split_keep_inner(F.col("_t"), ",")
    return (staged
            .withColumn("user_id", user)
            .withColumn("item_id", F.when(ok, field(2)))
            .withColumn("rating", F.when(F.abs(rating) != F.lit(float("inf")), rating))
            .withColumn("reason",
                        F.when(F.col("line").isNull(), F.lit("null line"))
                        .when(F.size(fields) < 3, F.lit("fewer than 3 fields"))
                        .when(~F.get(fields, 0).rlike(INTEGER_TEXT), F.lit("user id not an integer"))
                        .when(~F.get(fields, 2).rlike(DECIMAL_TEXT), F.lit("rating not a number"))
                        .when(F.col("user_id").isNull(), F.lit("user id out of range"))
                        .when(F.col("rating").isNull(), F.lit("rating out of range")))
            .drop("_t"))


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Valid lines as ``(line_id, user_id, item_id, rating)``; repeats all kept."""
    classified = classify_rating_lines(lines)
    return select_where(classified, F.col("user_id").isNotNull() & F.col("rating").isNotNull(),
                        ["line_id", "user_id", "item_id", "rating"])


def rating_line_rejects(lines: DataFrame) -> DataFrame:
    """Every line that is not valid, untouched, with the reason."""
    return select_where(classify_rating_lines(lines), F.col("reason").isNotNull(),
                        ["line_id", "source_file", "line_no", "line", "reason"])


def latest_ratings(ratings: DataFrame, order: str = "line_id") -> DataFrame:
    """One rating per user and item: the one with the greatest ``order``.

    A plain aggregation: map-side partial aggregation folds repeats of a hot pair
    before the shuffle.
    """
    return (ratings.groupBy("user_id", "item_id")
            .agg(F.max_by("rating", order).alias("rating"), F.max(order).alias(order)))
