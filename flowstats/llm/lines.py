"""Removing passages of repeated lines.

Every three consecutive lines form a window. A window that occurs more than once in
the corpus stays where it comes first and its later occurrences are removed; later
windows that overlap are removed as one passage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW_LINES = 3


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once per row."""
    return F.transform(F.array(value), use)[0]


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          size: int = WINDOW_LINES) -> DataFrame:
    """``docs`` with later occurrences of repeated line windows cut out of ``text_col``.

    Lines end at a line feed and are compared exactly. The first occurrence is the one
    with the least id, then the least position; rows equal in id and text are one
    document and stay equal. Windows of blank lines never count, and a text of fewer
    lines than a window is left alone. A null text stays null; a text repeated as a
    whole becomes empty. Two columns are added, replacing any of the same name:
    ``n_lines``, and ``n_removed_lines``.
    """
    others = [c for c in docs.columns if c not in ("n_lines", "n_removed_lines")]
    rows = docs.select(F.struct(*[c for c in others if c != text_col], F.lit(0).alias("_")).alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                       F.xxhash64(id_col, text_col).alias("x"), F.xxhash64(text_col, id_col, F.lit(size)).alias("y"))
    hashes = F.transform(F.split("text", "\n"), lambda line: F.when(F.trim(line) != "", F.xxhash64(line)))
    windows = _let(hashes, lambda h: F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(h) - size, F.lit(0))),
        lambda i: F.when(F.exists(F.slice(h, i + 1, size), lambda x: x.isNotNull()) & (F.size(h) >= size),
                         F.xxhash64(*[F.coalesce(F.get(h, i + k), F.lit(0).cast("long")) for k in range(size)]))))
    placed = (rows.select("id", "x", "y", F.posexplode(windows).alias("at", "window")).where("window is not null")
              .select("window", F.struct("id", "x", "y", "at").alias("place")))
    first = placed.groupBy("window").agg(F.min("place").alias("first"), F.max("place").alias("last")).where("first != last")
    later = (placed.join(first.select("window", "first"), "window").where("place != first")
             .groupBy(F.col("place.x").alias("x"), F.col("place.y").alias("y"))
             .agg(F.sort_array(F.collect_set("place.at")).alias("later")))

    def kept(lines: Column, later: Column) -> Column:
        """The lines between the removed windows, in order."""
        count = F.size(later)
        return F.flatten(F.transform(F.sequence(F.lit(0), count), lambda i: _let(
            F.when(i == 0, 0).otherwise(F.get(later, i - 1) + size), lambda start: F.slice(
                lines, start + 1, F.greatest(F.coalesce(F.get(later, i), F.size(lines)) - start, F.lit(0))))))

    joined = rows.join(later, ["x", "y"], "left")
    done = joined.select("row", "text", F.when(F.col("later").isNotNull(), _let(
        F.struct(F.split("text", "\n").alias("lines"), "later"), lambda s: kept(s["lines"], s["later"]))).alias("left"),
        (F.length("text") - F.length(F.translate("text", "\n", "")) + 1).alias("n_lines"))
    return done.select(*[
        F.when(F.col("left").isNull(), F.col("text")).otherwise(F.array_join("left", "\n")).alias(c)
        if c == text_col else F.col("row").getField(c).alias(c) for c in others],
        F.coalesce("n_lines", F.lit(0)).cast("long").alias("n_lines"),
        F.when(F.col("left").isNull(), 0).otherwise(F.col("n_lines") - F.size("left")).cast("long").alias("n_removed_lines"))
