"""Publishing daily results as numbered runs.

A run id is the day ``yyyyMMdd`` plus a counter that restarts every day: zero-padded to three
digits (``style='padded'``) or unpadded (``style='plain'``). Ids of one service are ordered by
``(day, integer counter)``, so ``…10`` correctly follows ``…9`` in both styles.

Publishing writes the result as the partition ``task_id=<id>`` of the output table (replacing
only that partition), refuses an empty result, and appends the ledger row last: readers that
trust only runs listed in the ledger never see a half-written run.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..config import RunConfig, days_before
from ..operators.cohorts import cohort_flags
from ..session import new_work_dir
from ..sources.tables import read_table
from . import push_audience

LEDGER_SCHEMA = ("service_id int, table_name string, task_id string, start_time string, "
                 "end_time string")
RESULT_SCHEMA = "service_id int, table_name string, task_id string, rows bigint, status string"


def run_day_of(task_id) -> F.Column:
    """The run's day: the first eight characters of its id as an int."""
    return F.substring(task_id, 1, 8).try_cast("int")


def next_run_id(ledger: DataFrame, service_id: int, run_day: int, style: str = "padded") -> str:
    """The id of the next run of ``service_id`` on ``run_day``.

    Only that service's ledger rows count. If its greatest id is dated ``run_day`` the counter
    goes up by one, otherwise it starts at 1. The aggregate returns one row to the driver.
    """
    own = ledger.where(F.col("service_id") == service_id).select(
        run_day_of(F.col("task_id")).alias("day"),
        F.substring(F.col("task_id"), 9, 1 << 20).try_cast("int").alias("counter"))
    top = own.agg(F.max(F.struct("day", "counter")).alias("m")).first()["m"]
    counter = top["counter"] + 1 if top is not None and top["day"] == run_day else 1
    suffix = f"{counter:03d}" if style == "padded" else str(counter)
    return f"{run_day}{suffix}"


def _now() -> str:
    return datetime.now(timezone.utc).strftime("%Y-%m-%d %H:%M:%S")


def _remove_own_folder(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hpath, True)


def create_run_table(spark: SparkSession, folder: str, name: str, columns: str) -> str:
    """A managed table ``name`` for numbered runs, one partition each; returns its full name.

    Its files lie in ``<folder>/<name>``, in a database of the folder's own. As the catalog manages
    them, dropping a run's partition deletes its files.
    """
    database = f"runs_{re.sub('[^0-9a-zA-Z]', '_', folder.rstrip('/').rsplit('/', 1)[-1])}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{folder}'")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{name} ({columns}, task_id string) USING parquet "
              "PARTITIONED BY (task_id)")
    return f"{database}.{name}"


def write_run(result: DataFrame, *, ledger: DataFrame, table_path: str, service_id: int,
              run_day: int, style: str = "padded", table: str | None = None) -> dict:
    """Write ``result`` as partition ``task_id=<next id>`` (replacing only that partition).

    The row count is observed while writing, so the result is computed once. An empty result
    leaves no partition behind; any other is registered in the catalog table ``table``, if one is
    named. Returns the run's ``task_id``, ``rows`` and ``start_time``.
    """
    spark = result.sparkSession
    task_id = next_run_id(ledger, service_id, run_day, style)
    start = _now()
    partition = f"{table_path.rstrip('/')}/task_id={task_id}"
    obs = Observation(f"publish_{service_id}_{task_id}")
    result.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(partition)
    rows = obs.get["rows"]
    if rows == 0:
        _remove_own_folder(spark, partition)
    elif table is not None:
        register_partition(spark, table, task_id, partition)
    return {"task_id": task_id, "rows": rows, "start_time": start}


def record_run(spark: SparkSession, ledger_path: str, service_id: int, table_name: str,
               run: dict) -> None:
    """Append the completed run's ledger row; readers trust only runs listed here."""
    spark.createDataFrame([(service_id, table_name, run["task_id"], run["start_time"], _now())],
                          LEDGER_SCHEMA).write.mode("append").parquet(ledger_path)


def run_outcome(spark: SparkSession, service_id: int, table_name: str, run: dict) -> DataFrame:
    """The one-row outcome of a run: service, table, run id, rows and status."""
    status = "published" if run["rows"] else "empty"
    return spark.createDataFrame([(service_id, table_name, run["task_id"], run["rows"], status)],
                                 RESULT_SCHEMA)


def publish_run(result: DataFrame, *, ledger: DataFrame, ledger_path: str, table_path: str,
                service_id: int, table_name: str, run_day: int,
                style: str = "padded") -> DataFrame:
    """Publish ``result`` as the next run and return its outcome as one row.

    An empty result reports status ``'empty'`` and writes neither a partition nor a ledger row.
    """
    spark = result.sparkSession
    run = write_run(result, ledger=ledger, table_path=table_path, service_id=service_id,
                    run_day=run_day, style=style)
    if run["rows"]:
        record_run(spark, ledger_path, service_id, table_name, run)
    return run_outcome(spark, service_id, table_name, run)


def register_partition(spark: SparkSession, table: str, task_id: str, location: str) -> None:
    """Add the run's partition to a catalog table if absent (needs a catalog that manages
    partitions of file-source tables, such as a Hive metastore)."""
    spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS PARTITION (task_id='{task_id}') "
              f"LOCATION '{location}'")


def expired_runs(ledger: DataFrame, run_day: int, keep_days: int = 3) -> DataFrame:
    """Every ledger row with ``expired`` true when its day is ``run_day - keep_days`` or earlier.

    Every earlier day counts, so a day missed by an earlier retention is still expired.
    """
    cutoff = days_before(run_day, keep_days)
    return ledger.select("service_id", "table_name", "task_id",
                         (run_day_of(F.col("task_id")) <= cutoff).alias("expired"))


def drop_expired_partitions(spark: SparkSession, table: str, expired: DataFrame) -> int:
    """Remove expired runs of a catalog table with ``ALTER TABLE … DROP PARTITION``.

    Only partitions the catalog lists are touched; a managed table loses their files as well. The
    list of expired ids is small (one per run) and is read on the driver to issue the statement.
    """
    name = table.rsplit(".", 1)[-1].strip("`")
    ids = [r.task_id for r in expired.where(F.col("expired") & (F.col("table_name") == name))
           .select("task_id").distinct().collect()]
    if ids:
        runs = ", ".join(f"PARTITION (task_id='{task_id}')" for task_id in sorted(ids))
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {runs}")
    return len(ids)


# --- jobs ---------------------------------------------------------------------------------------

def retain_runs_job(spark: SparkSession, folder: str, config: RunConfig = RunConfig(),
                    tables: Sequence[str] = ()) -> DataFrame:
    """Every ledger row with its expiry flag; expired runs are removed from the given catalog tables.

    Runs dated three days before the run day or earlier expire. A table holds the runs that the
    ledger lists under its name.
    """
    flagged = expired_runs(read_table(spark, folder, "run_ledger"), config.run_day)
    for table in tables:
        drop_expired_partitions(spark, table, flagged)
    return flagged


def publish_push_labels(spark: SparkSession, folder: str, ledger_path: str, table_path: str,
                        config: RunConfig = RunConfig(), table: str | None = None,
                        rules=push_audience.CODED_RULES) -> DataFrame:
    """Publish the day's push labels as a run of service 1, table ``push_labels``.

    The partition is written, then registered in the catalog table ``table`` when one is
    named, and the ledger row is appended last.
    """
    labels = push_audience.push_labels(push_audience.device_cohort_flags_job(spark, folder, config),
                                       rules)
    run = write_run(labels, ledger=spark.read.parquet(ledger_path), table_path=table_path,
                    service_id=1, run_day=config.run_day, style="padded", table=table)
    if run["rows"]:
        record_run(spark, ledger_path, 1, "push_labels", run)
    return run_outcome(spark, 1, "push_labels", run)


def _labels_of_new_run(spark: SparkSession, folder: str, config: RunConfig, rules) -> DataFrame:
    """Publish a run over a copy of the ledger and read it back from the catalog table."""
    work = new_work_dir(spark, "push_labels_run")
    read_table(spark, folder, "run_ledger").write.parquet(f"{work}/run_ledger")
    table = create_run_table(spark, work, "push_labels", "did string, label int")
    run = publish_push_labels(spark, folder, f"{work}/run_ledger", f"{work}/push_labels", config,
                              table, rules).first()
    return spark.table(table).where(F.col("task_id") == run.task_id).select("did", "label")


def push_labels_run_job(spark: SparkSession, folder: str, config: RunConfig = RunConfig()) -> DataFrame:
    """The day's push labels as a numbered run: the rows of the partition it wrote."""
    return _labels_of_new_run(spark, folder, config, push_audience.CODED_RULES)


def push_labels_commented_run_job(spark: SparkSession, folder: str,
                                  config: RunConfig = RunConfig()) -> DataFrame:
    """The same run under the documented rule set."""
    return _labels_of_new_run(spark, folder, config, push_audience.COMMENTED_RULES)


def published_labels(spark: SparkSession, table_path: str, task_id: str) -> DataFrame:
    """The labels `(did, label)` of one published run; a run that wrote nothing has no rows."""
    table = spark.read.schema("did string, label int, task_id string").parquet(table_path)
    return table.where(F.col("task_id") == task_id).select("did", "label")


def label_transitions(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Devices whose label differs between two runs; null is the label of an absent device."""
    return (earlier.select("did", F.col("label").alias("old_label"))
            .join(later.select("did", F.col("label").alias("new_label")), "did", "full")
            .where(~F.col("old_label").eqNullSafe(F.col("new_label"))))


def push_label_transitions_job(spark: SparkSession, folder: str,
                               earlier: RunConfig = RunConfig(20240313),
                               later: RunConfig = RunConfig()) -> DataFrame:
    """Publish the push labels of two days as runs and compare them.

    The earlier run must not see what happened after its clock, so later sign-ins are left out.
    """
    work = new_work_dir(spark, "push_label_transitions")
    ledger, table = f"{work}/run_ledger", f"{work}/push_labels"
    read_table(spark, folder, "run_ledger").select(
        *(F.col(c.split()[0]) for c in LEDGER_SCHEMA.split(", "))).write.parquet(ledger)
    now = push_audience.cohort_inputs(spark, folder)
    then = replace(now, sign_ins=now.sign_ins.where(F.col("last_modify_time") <= earlier.now))
    runs = []
    for config, inputs in ((earlier, then), (later, now)):
        labels = push_audience.push_labels(cohort_flags(inputs, config))
        run = write_run(labels, ledger=spark.read.parquet(ledger), table_path=table, service_id=1,
                        run_day=config.run_day)
        if run["rows"]:
            record_run(spark, ledger, 1, "push_labels", run)
        runs.append(published_labels(spark, table, run["task_id"]))
    return label_transitions(*runs)


# --- reference SQL (DuckDB) -----------------------------------------------------------------------

RETAIN_RUNS_SQL = """
SELECT service_id, table_name, task_id, TRY_CAST(substr(task_id, 1, 8) AS INTEGER) <= 20240311 AS expired
FROM run_ledger
"""
