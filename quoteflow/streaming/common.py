"""Shared streaming helpers: sources, per-batch output folders and run control."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quoteflow.sources.tables import TABLE_SCHEMAS, table_path


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a landed table as a file stream under its declared schema.

    A table is ``<folder>/<name>.parquet``: either a folder of part files, in
    which case new files are picked up as they land, or a single file, read
    from its folder through a file-name filter.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(folder, name)
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(place):
        raise FileNotFoundError(path)
    if files.getFileStatus(place).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    When a local session names none, a fresh local folder is taken and recorded
    in the session, so later calls agree; on a cluster it must be set.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="quoteflow-", dir=tempfile.gettempdir())
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job, under the shared root."""
    return f"{shared_root(spark)}/quoteflow/{job}/{uuid.uuid4().hex}"


def batch_path(out: str, table: str, batch_id: int) -> str:
    return f"{out}/{table}/batch_id={batch_id}"


def write_batch(df: DataFrame, out: str, table: str, batch_id: int) -> None:
    """Overwrite this batch's folder of ``table`` (replay-safe)."""
    df.write.mode("overwrite").parquet(batch_path(out, table, batch_id))


def read_batches(spark: SparkSession, out: str, table: str, schema: str | None = None) -> DataFrame:
    """All batches written to ``table``, with their batch_id column."""
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    return reader.parquet(f"{out}/{table}")


def run_available(query: StreamingQuery) -> StreamingQuery:
    """Wait for an availableNow query to drain its source, surfacing failures."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
