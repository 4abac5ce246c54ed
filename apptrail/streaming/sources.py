"""Message streams and the folders a streaming job writes to.

A message stream has Spark's Kafka columns (``topic``, ``partition``, ``offset``,
``timestamp``, ``key``, ``value``). In production it is ``readStream.format('kafka')``; the
same jobs run over a folder of Parquet files with those columns, which is how they are tested
here (no broker is available).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..session import new_work_dir
from ..sources.tables import read_table, table_path


def file_stream(spark: SparkSession, folder: str, schema: StructType, pattern: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``folder`` (optionally only names matching ``pattern``).

    ``max_files_per_trigger`` rate-limits each micro-batch, as ``maxOffsetsPerTrigger`` does for
    a Kafka source.
    """
    reader = spark.readStream.schema(schema)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def kafka_stream(spark: SparkSession, servers: str, topics: str,
                 max_offsets_per_trigger: int | None = None, **options: str) -> DataFrame:
    """Stream Kafka topics (needs the Kafka connector on the classpath)."""
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topics))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load()


def table_stream(spark: SparkSession, folder: str, table: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream one warehouse table stored as ``<folder>/<table>.parquet``, a file or a folder of files."""
    path = table_path(folder, table)
    schema = spark.read.parquet(path).schema
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(target).isDirectory():
        return file_stream(spark, path, schema, max_files_per_trigger=max_files_per_trigger)
    return file_stream(spark, folder, schema, pattern=f"{table}.parquet",
                       max_files_per_trigger=max_files_per_trigger)


def ordered_stream(spark: SparkSession, folder: str, table: str, order: Sequence[str],
                   batches: int = 3) -> DataFrame:
    """Replay a stored message table in order, in ``batches`` rate-limited micro-batches.

    The files of a stored table are in no order, but a file source reads the oldest first. So the
    messages are written once to files that each hold a range of the order, and the files are dated
    in that order. (Object stores that cannot date files need a live source.) A micro-batch has a
    file for every core, as a file is read by one task.
    """
    replay = new_work_dir(spark, f"{table}_replay")
    messages = read_table(spark, folder, table)
    ranges = batches * spark.sparkContext.defaultParallelism
    messages.repartitionByRange(ranges, *order).sortWithinPartitions(*order).write.parquet(replay)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(replay)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = sorted(status.getPath().getName() for status in files.listStatus(path)
                   if status.getPath().getName().startswith("part-"))
    for i, name in enumerate(names):
        files.setTimes(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path, name), 1_000_000_000_000 + 1000 * i, -1)
    return file_stream(spark, replay, messages.schema, max_files_per_trigger=max(1, -(-len(names) // batches)))


def triggered(writer, interval: str | None = None):
    """Set when a query starts its micro-batches.

    With an interval such as ``'60 seconds'`` it runs on and starts one that often. Without, it
    handles what has arrived, in batches of the source's limit, and ends.
    """
    return writer.trigger(processingTime=interval) if interval else writer.trigger(availableNow=True)


def write_batch(rows: DataFrame, table: str, batch_id: int, by: str) -> None:
    """Write a micro-batch's rows to ``<table>/<by>=…/batch_id=<id>``, replacing only those folders.

    A batch that is replayed after a failure holds the same rows, so it replaces its own output.
    """
    (rows.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(by, "batch_id").parquet(table))


def read_written(spark: SparkSession, table: str, by: str, values: Sequence, schema: str) -> DataFrame:
    """Rows that micro-batches wrote for the given values of ``by``; no other folder is listed.

    ``schema`` names all columns, ``by`` and ``batch_id`` included.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    files = path(table).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    folders = [folder for folder in (f"{table}/{by}={value}" for value in values) if files.exists(path(folder))]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", table).parquet(*folders)


@dataclass
class StreamPaths:
    """Output and checkpoint folders of one streaming job."""

    output: str
    checkpoint: str

    @classmethod
    def fresh(cls, spark: SparkSession, name: str) -> "StreamPaths":
        root = new_work_dir(spark, name)
        return cls(output=f"{root}/out", checkpoint=f"{root}/checkpoint")


def run_available(query) -> None:
    """Wait for a query started with ``trigger(availableNow=True)`` and surface its failure."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err
