"""Files as named binary blobs.

Ingest reads every file of a folder with Spark's ``binaryFile`` source (one row per file, the
bytes exactly as stored). Extraction writes each selected blob as a file of exactly its bytes
from the executors, through ``pyarrow.fs`` so any file system with a pyarrow driver works;
each task writes only its own rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def empty_files(spark: SparkSession, folder: str) -> list[str]:
    """Names of the zero-length files directly in ``folder``.

    Spark's file scans skip zero-length files, so these are listed from the file system
    (metadata only, the same listing Spark's own file index does on the driver).
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isFile() and status.getLen() == 0 and not name.startswith((".", "_")):
            names.append(name)
    return names


def read_blobs(spark: SparkSession, folder: str) -> DataFrame:
    """``(name, myfile)`` for every file of ``folder``; empty files give empty binary."""
    files = spark.read.format("binaryFile").load(folder)
    stored = files.select(F.regexp_extract("path", r"([^/]*)$", 1).alias("name"),
                          F.col("content").alias("myfile"))
    empty = spark.createDataFrame([(n, bytearray()) for n in empty_files(spark, folder)],
                                  "name string, myfile binary")
    return stored.unionByName(empty)


def _fs_and_root(folder: str):
    from pyarrow import fs as pafs
    if "://" in folder:
        return pafs.FileSystem.from_uri(folder)
    local = folder[5:] if folder.startswith("file:") else folder
    return pafs.LocalFileSystem(), local


def write_blob_files(blobs: DataFrame, folder: str, name_col: str = "name",
                     bytes_col: str = "myfile") -> None:
    """Write each row's bytes to ``<folder>/<name>``."""
    def write_partition(rows):
        fs, root = _fs_and_root(folder)
        fs.create_dir(root, recursive=True)
        for row in rows:
            with fs.open_output_stream(f"{root.rstrip('/')}/{row[name_col]}") as out:
                out.write(bytes(row[bytes_col] or b""))

    blobs.select(name_col, bytes_col).foreachPartition(write_partition)


def extract_blobs(spark: SparkSession, blobs: DataFrame, names: DataFrame, folder: str) -> DataFrame:
    """Write the blobs whose ``name`` is in ``names`` as files; one row per file written with
    its ``name`` and length in ``bytes``. Names without a blob write nothing."""
    chosen = blobs.join(names.select("name").distinct(), "name", "left_semi")
    write_blob_files(chosen, folder)
    written = spark.read.format("binaryFile").load(folder).select("path", "length")
    empty = spark.createDataFrame([(n, 0) for n in empty_files(spark, folder)],
                                  "name string, bytes bigint")
    return written.select(F.regexp_extract("path", r"([^/]*)$", 1).alias("name"),
                          F.col("length").cast("bigint").alias("bytes")).unionByName(empty)
