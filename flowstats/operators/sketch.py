"""A small stand-in for a long list of keys, to drop most other rows before a shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# One other row in 32 is kept by chance. A page is one bitmap as Spark makes them.
BITS_A_KEY, PAGE_BITS = 32, 32_768


def keep_likely(rows: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """All ``rows`` whose ``column`` is among the distinct ``keys``, and few of the others.

    Every key sets one bit. The bits, four bytes a key, go to all tasks, so that a join
    that follows only has to move the rows left. They are too few to serve as its result.
    """
    pages = max(1, -(-keys.count() * BITS_A_KEY // PAGE_BITS))
    bit = F.pmod(F.xxhash64(column), F.lit(pages * PAGE_BITS))
    page, place = F.floor(bit / PAGE_BITS).alias("_page"), bit % PAGE_BITS
    bitmaps = keys.select(page, place.alias("_place")).groupBy("_page").agg(F.bitmap_construct_agg("_place").alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (rows.withColumn("_page", page).join(F.broadcast(bitmaps), "_page")
            .where(F.getbit(byte, (place % 8).cast("int")) == 1).select(*rows.columns))
