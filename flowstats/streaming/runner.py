"""Running a streaming query to the end of its input, and sinks that make
micro-batch output idempotent.

Batch-keyed tables: micro-batch N of a query writes ``<table>/batch_id=N`` in
overwrite mode, so a retried batch replaces its own rows and never adds twice.
The table belongs to one checkpoint (both live in the same run folder), because
batch ids restart at 0 with a new checkpoint.
"""

from __future__ import annotations

import logging
import zlib
from collections.abc import Iterator
from typing import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from flowstats.session import ship_package

log = logging.getLogger("flowstats.streaming")


def run_available(writer: DataStreamWriter, checkpoint: str, name: str | None = None) -> StreamingQuery:
    """Start a query that reads everything available now, then stops; wait for it.

    Progress (files read, offsets, state) is kept in ``checkpoint``; starting again
    with the same checkpoint resumes after the last committed batch.
    """
    if name:
        writer = writer.queryName(name)
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")
    return query


def write_batch(df: DataFrame, table: str, batch_id: int, partition_by: list | None = None) -> None:
    """Write one micro-batch's rows to ``<table>/batch_id=<id>``, replacing any rows a
    failed earlier attempt of the same batch left there."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{table}/batch_id={batch_id}")


def packed_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of each batch of text columns as tab-separated lines, compressed together."""
    for batch in batches:
        rows = zip(*(column.to_pylist() for column in batch.columns), strict=True)
        lines = "".join("\t".join(row) + "\n" for row in rows)
        yield pa.RecordBatch.from_arrays([pa.array([zlib.compress(lines.encode())], pa.binary())], ["lines"])


def print_rows(df: DataFrame, rows: int | None) -> None:
    """Print the first ``rows`` rows, or all of them if ``rows`` is None.

    A whole table is fetched one partition after another, so the driver never holds more,
    and as compressed text, which is a fraction of the rows' size.
    """
    if rows is not None:
        df.show(rows, truncate=False)
        return
    ship_package(df.sparkSession)
    print(*df.columns, sep="\t")
    text = df.select(*[F.coalesce(df[c].cast("string"), F.lit("None")).alias(c) for c in df.columns])
    for packed in text.mapInArrow(packed_lines, "lines binary").toLocalIterator():
        print(zlib.decompress(packed["lines"]).decode(), end="")


def read_batches(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """All rows of a batch-keyed table (``batch_id`` included); empty if none landed."""
    columns = StructType(schema.fields + [StructField("batch_id", LongType())])
    path = spark._jvm.org.apache.hadoop.fs.Path(table)
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        return spark.read.schema(columns).parquet(table)
    return spark.createDataFrame([], columns)


def _merged_through(spark: SparkSession, table: str) -> int:
    """The last batch in the newest complete snapshot of a table; -1 if there is none."""
    marks = spark._jvm.org.apache.hadoop.fs.Path(f"{table}_merged/through=*/_SUCCESS")
    found = marks.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marks) or []
    return max((int(f.getPath().getParent().getName().removeprefix("through=")) for f in found), default=-1)


def read_increments(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """Rows that add up to a table's counters: its newest snapshot and the batches after it."""
    through = _merged_through(spark, table)
    later = read_batches(spark, table, schema).where(F.col("batch_id") > through).drop("batch_id")
    return later if through < 0 else spark.read.schema(schema).parquet(f"{table}_merged/through={through}").union(later)


def merge_increments(spark: SparkSession, table: str, schema: StructType, value: str) -> None:
    """Add all landed batches up in one snapshot, so that readers need not.

    Only a snapshot that was written to the end counts, so a merge that is interrupted
    changes no total. Call it between runs of the query that writes the table.
    """
    newest = read_batches(spark, table, schema).agg(F.max("batch_id")).first()[0]
    if newest is None or newest <= _merged_through(spark, table):
        return
    keys = [c for c in schema.names if c != value]
    sums = read_increments(spark, table, schema).groupBy(*keys).agg(F.sum(value).alias(value))
    sums.select(*schema.names).write.mode("overwrite").parquet(f"{table}_merged/through={newest}")


def batches_to(table: str, build: Callable[[DataFrame, int], DataFrame],
               show: int | None = 0) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing ``build(batch, id)`` to a batch-keyed table,
    and printing its first ``show`` rows, none by default and all if ``show`` is None."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            out = build(batch, batch_id)
            write_batch(out, table, batch_id)
            if show != 0:
                print_rows(batch.sparkSession.read.schema(out.schema).parquet(f"{table}/batch_id={batch_id}"), show)
        finally:
            batch.unpersist()
    return handle
