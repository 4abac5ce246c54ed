"""Writing results and reading them back."""

from __future__ import annotations

import weakref
from collections.abc import Sequence

from pyspark.sql import DataFrame

from ..session import new_work_dir

#: Folder of each table that `materialize` wrote in this process, by the frame that reads it.
_WRITTEN: dict[int, tuple[weakref.ref, str]] = {}


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                  mode: str = "overwrite", sort_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as Parquet and return a DataFrame over what was written.

    Reading the written files back, instead of returning ``df``, keeps a caller from recomputing
    the whole plan and shows exactly what a downstream reader sees. ``sort_by`` orders rows inside
    each file so Parquet min/max statistics can skip files on key lookups. With ``partition_by``,
    rows are first rebalanced by those columns, so that each folder gets few files of even size.
    """
    out = df.hint("rebalance", *partition_by) if partition_by else df
    if sort_by:
        out = out.sortWithinPartitions(*sort_by)
    writer = out.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path).select(*df.columns)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a fresh folder under the checkpoint root and read it back.

    This cuts the lineage like ``checkpoint()``, but computes the input only once (a reliable
    RDD checkpoint runs its input a second time to save it), and the files live in the shared
    folder the cluster names, so a lost executor never forces recomputation of the input.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    out = df.sparkSession.read.parquet(path)
    _WRITTEN[id(out)] = (weakref.ref(out), path)
    return out


def release(*tables: DataFrame) -> None:
    """Delete the files of tables that `materialize` returned, once nothing reads them any more.

    Frames that come from elsewhere are left alone, so callers need not know where one is from.
    """
    for df in tables:
        made, path = _WRITTEN.pop(id(df), (None, None))
        if made is not None and made() is df:
            target = df.sparkSession._jvm.org.apache.hadoop.fs.Path(path)
            conf = df.sparkSession._jsc.hadoopConfiguration()
            target.getFileSystem(conf).delete(target, True)
