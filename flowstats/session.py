"""Session settings the jobs rely on, and the run folders streaming jobs write to."""

from __future__ import annotations

import os
import re
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

# Settings every job assumes. UTC makes log times and calendar days agree with the
# text they were parsed from; AQE re-plans joins and coalesces shuffle partitions at
# run time and splits skewed join partitions.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}

# Rows reach Python workers in batches. Spark closes one at 10,000 rows or 64 MB, which each
# task then holds several times over, on both sides; small batches are as fast.
BATCH_BYTES, SPARK_BATCH_BYTES = "4194304b", "67108864b"
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def build_session(app_name: str = "flowstats", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings above."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints, landed tables and lineage cuts all go below it, so they
    survive the loss of any executor. The setting belongs to the deployment. Only a
    session in local mode, where one machine runs everything, gets a temporary
    folder when it names none.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder and re.match(r"local(\[|$)", spark.sparkContext.master):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="flowstats-"))
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder (HDFS, S3, ...) "
            "that every executor and the driver can reach")
    return folder.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of a job below the shared folder."""
    return f"{shared_dir(spark)}/flowstats/{job}/{uuid.uuid4().hex}"


def cut_lineage(spark: SparkSession, df, job: str):
    """Write ``df`` to a table in the shared folder and read it back.

    Used where a plan is reused by several later stages or iterations, so a lost
    executor re-reads a durable table instead of recomputing the whole lineage.
    """
    path = f"{run_dir(spark, job)}/table"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers of every executor, once per session.

    The session also sends them batches of about 4 MB from now on, unless it has a limit of its own.
    """
    if spark.conf.get(BATCH_SETTING) == SPARK_BATCH_BYTES:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)
    context = spark.sparkContext
    if getattr(context, "_flowstats_shipped", False):
        return
    package = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="flowstats-")
    archive = os.path.join(folder, "flowstats.zip")
    with zipfile.ZipFile(archive, "w") as out:
        for top, _, names in os.walk(package):
            for name in names:
                if name.endswith(".py"):
                    path = os.path.join(top, name)
                    out.write(path, os.path.relpath(path, os.path.dirname(package)))
    context.addPyFile(archive)
    context._flowstats_shipped = True
