"""Splitting parsed rows into accepted and rejected ones without re-parsing, or
stopping at the first rejected one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def select_where(df: DataFrame, condition: Column, columns: list) -> DataFrame:
    """Rows of ``df`` meeting ``condition``, projected to ``columns``.

    A filter on derived columns is pushed below the projection that derives them,
    with every derived expression copied into the filter, so a parser would run
    twice per row (or more, when checks build on each other). Passing each row
    through a generator instead (``inline`` of a one-element array, or of null
    when the row is dropped) keeps the parse to a single evaluation.
    """
    return df.select(F.inline(F.when(condition, F.array(F.struct(*columns)))))


def stop_at_reject(classified: DataFrame, shown: str) -> DataFrame:
    """``classified`` unchanged, but a job that reads it fails at the first row with a
    ``reason``; the error gives the reason and the column ``shown``."""
    error = F.concat(F.lit("rejected: "), "reason", F.lit(": "), F.coalesce(F.col(shown).cast("string"), F.lit("null")))
    return classified.where(F.when(F.col("reason").isNull(), True).otherwise(F.raise_error(error).cast("boolean")))
