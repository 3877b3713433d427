"""Batch and streaming readers for the Parquet tables the jobs start from.

A table is ``<folder>/<name>.parquet`` (one file or a folder of part files). The
streaming reader watches the folder and admits only that table's files, so a new
part file landing later becomes a new micro-batch.
"""

from __future__ import annotations

from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType, BinaryType, DateType, IntegerType, LongType, StringType, StructField,
    StructType, TimestampType,
)

_MESSAGES = StructType([
    StructField("topic", StringType()), StructField("partition", IntegerType()),
    StructField("offset", LongType()), StructField("key", BinaryType()),
    StructField("value", BinaryType()), StructField("timestamp", TimestampType()),
])

# Column layout of every raw table, fixed in code so streams need no inference.
SCHEMAS: dict[str, StructType] = {
    "access_messages": _MESSAGES,
    "quote_messages": _MESSAGES,
    "rating_lines": StructType([
        StructField("line_id", LongType()), StructField("source_file", StringType()),
        StructField("line_no", IntegerType()), StructField("line", StringType())]),
    "text_files": StructType([
        StructField("path", StringType()), StructField("line_no", IntegerType()),
        StructField("line", StringType()), StructField("modified_at", TimestampType())]),
    "socket_lines": StructType([
        StructField("line_id", LongType()), StructField("arrived_at", TimestampType()),
        StructField("line", StringType())]),
    "visit_lines": StructType([
        StructField("line_id", LongType()), StructField("arrived_at", TimestampType()),
        StructField("line", StringType())]),
    "agent_events": StructType([
        StructField("event_id", LongType()), StructField("received_at", TimestampType()),
        StructField("headers", ArrayType(StructType([
            StructField("key", StringType()), StructField("value", StringType())]))),
        StructField("body", BinaryType())]),
    "number_ticks": StructType([
        StructField("seq", LongType()), StructField("num", LongType()),
        StructField("emitted_at", TimestampType())]),
    "offset_commits": StructType([
        StructField("commit_id", LongType()), StructField("group_id", StringType()),
        StructField("topic", StringType()), StructField("partition", IntegerType()),
        StructField("until_offset", LongType()), StructField("committed_at", TimestampType())]),
    "listed_symbols": StructType([
        StructField("symbol", StringType()), StructField("code", StringType()),
        StructField("company", StringType()), StructField("listed_on", DateType())]),
    "blocked_names": StructType([
        StructField("name", StringType()), StructField("reason", StringType()),
        StructField("added_at", TimestampType())]),
}


def table_schema(name: str) -> StructType:
    return SCHEMAS[name]


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table as a batch DataFrame (column pruning and filters reach the scan)."""
    return spark.read.parquet(table_path(folder, name))


# A micro-batch takes in about this much at most, so an archive is read in several.
BATCH_BYTES = str(64 << 30)


def stream_table(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one table, a file or a folder of part files, as a stream.

    Files already present are read first; the checkpoint of the query that
    consumes the stream records which files were read, so each is read once.
    """
    # A stream takes a single file only by a pattern, here one that fits just this table.
    pattern = table_path(folder, name).removesuffix("t") + "[t]"
    return stream_folder(spark, pattern, name, max_files_per_trigger)


def stream_text_files(spark: SparkSession, root: str, archive: str | None = None) -> DataFrame:
    """Lines of the ``.txt`` files landing at any depth below ``root``, as ``path``
    (relative to ``root``) and ``line``.

    A line ends at LF, CR LF or CR. Each file is read once, however old it is when it
    lands. With ``archive``, a folder outside ``root``, files move there when the next
    batch begins after the one that read them; those of the last batch stay until then. Names that start with ``_`` or ``.`` mark files still
    being written and are left alone.
    """
    reader = (spark.readStream.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.txt")
              .option("maxFileAge", "36500d").option("maxBytesPerTrigger", BATCH_BYTES))
    if archive:
        reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", archive)
    top = urlsplit(root).path.rstrip("/") + "/"
    full = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    return reader.text(root).select(F.substring(full, F.instr(full, top) + len(top), F.length(full)).alias("path"),
                                    F.col("value").alias("line"))


def stream_folder(spark: SparkSession, path: str, name: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Read every Parquet file landing in ``path`` as a stream with the layout of ``name``."""
    reader = spark.readStream.schema(SCHEMAS[name]).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    return reader.parquet(path)
