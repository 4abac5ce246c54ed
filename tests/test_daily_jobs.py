import os

import pytest

from apptrail.plans import devices, log_reports, publish, regions, validation
from tests.compare import assert_same, duck_rows


@pytest.mark.parametrize("job,sql", [
    (log_reports.daily_active_devices_job, log_reports.DAILY_ACTIVE_DEVICES_SQL),
    (log_reports.log_quality_report_job, log_reports.LOG_QUALITY_REPORT_SQL),
    (log_reports.dedupe_app_log_job, log_reports.DEDUPE_APP_LOG_SQL),
    (log_reports.hash_ids_job, log_reports.HASH_IDS_SQL),
    (regions.region_targets_job, regions.REGION_TARGETS_SQL),
    (regions.region_audience_sizes_job, regions.REGION_AUDIENCE_SIZES_SQL),
    (devices.roll_device_snapshot_job, devices.ROLL_DEVICE_SNAPSHOT_SQL),
    (devices.set_membership_job, devices.SET_MEMBERSHIP_SQL),
    (devices.update_rows_job, devices.UPDATE_ROWS_SQL),
    (validation.validate_risk_results_job, validation.VALIDATE_RISK_RESULTS_SQL),
    (validation.coerce_to_schema_job, validation.COERCE_TO_SCHEMA_SQL),
    (validation.replace_table_job, validation.REPLACE_TABLE_SQL),
    (publish.retain_runs_job, publish.RETAIN_RUNS_SQL),
])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_daily_jobs_match_sql(spark, data_root, sf, job, sql):
    folder = f"{data_root}/{sf}"
    assert assert_same(job(spark, folder), folder, sql) > 0


def test_approx_reach_within_five_percent(spark, sf_mid):
    got = {(r.dt, r.city): r.devices for r in log_reports.approx_daily_reach_job(spark, sf_mid).collect()}
    _, exact = duck_rows(sf_mid, log_reports.EXACT_DAILY_REACH_SQL)
    for dt, city, n in exact:
        if n:
            assert abs(got[(dt, city)] - n) <= 0.05 * n


def test_union_coercion_and_booleans(spark):
    from pyspark.sql import functions as F
    df = spark.createDataFrame([("null",), ("x",), ("7",), ("yes",), ("TRUE",), (" 6 ",), (None,)],
                               "v string")
    out = df.select("v", *[c.alias(n) for n, c in zip(
        ["s", "s_err"], validation.coerce_value(F.col("v"), "string"))],
        *[c.alias(n) for n, c in zip(["i", "i_err"], validation.coerce_value(F.col("v"), "int"))],
        *[c.alias(n) for n, c in zip(["b", "b_err"], validation.coerce_value(F.col("v"), "boolean"))],
        *[c.alias(n) for n, c in zip(["u", "u_err"],
                                     validation.coerce_value(F.col("v"), ["int", "string"]))])
    got = {r.v: r for r in out.collect()}
    assert got["null"].s == "null" and got["null"].i is None and not got["null"].i_err
    assert got["yes"].b is False and got["TRUE"].b is True
    assert got[" 6 "].i is None and got[" 6 "].i_err
    assert got["x"].u is None and got["x"].u_err
    assert got["7"].u == "7" and not got["7"].u_err


def test_run_ids_and_empty_runs(spark, scratch):
    ledger = spark.createDataFrame(
        [(1, "push_labels", "20240129007", "s", "e"), (2, "region_targets", "202401309", "s", "e"),
         (2, "region_targets", "2024013010", "s", "e")],
        "service_id int, table_name string, task_id string, start_time string, end_time string")
    assert publish.next_run_id(ledger, 1, 20240130) == "20240130001"
    assert publish.next_run_id(ledger, 2, 20240130, style="plain") == "2024013011"
    assert publish.next_run_id(ledger.limit(0), 1, 20240130) == "20240130001"
    path = f"{scratch}/ledger"
    ledger.write.parquet(path)
    empty = spark.createDataFrame([], "did string, label int")
    out = publish.publish_run(empty, ledger=spark.read.parquet(path), ledger_path=path,
                              table_path=f"{scratch}/t", service_id=1, table_name="push_labels",
                              run_day=20240130).first()
    assert out.status == "empty" and out.rows == 0
    assert spark.read.parquet(path).count() == 3
    rows = spark.createDataFrame([("d1", 1), ("d2", 0)], "did string, label int")
    for expected in ("20240130001", "20240130002"):
        out = publish.publish_run(rows, ledger=spark.read.parquet(path), ledger_path=path,
                                  table_path=f"{scratch}/t", service_id=1,
                                  table_name="push_labels", run_day=20240130).first()
        assert out.task_id == expected and out.rows == 2 and out.status == "published"
    assert spark.read.parquet(f"{scratch}/t").count() == 4


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_new_device_retention_matches_sql(spark, data_root, sf):
    folder = f"{data_root}/{sf}"
    assert assert_same(devices.new_device_retention_job(spark, folder), folder,
                       devices.NEW_DEVICE_RETENTION_SQL) > 0


def test_region_rules_by_hand(spark):
    from pyspark.sql import functions as F
    from apptrail.config import RunConfig

    def log(seq, did, adid, city, submit):
        return (seq, did, adid, city, submit, 20240313)
    # made-up devices: d1 and d2 share advertising id a1 (d1 is earlier); d3 has two ids;
    # d4 appears only in the snapshot with a six-digit city
    rows = [log(1, "d1", "a1", "110101", 100), log(2, "d2", "a1", "220202", 200),
            log(3, "d3", "a2", "330303", 50), log(4, "d3", "a3", "440404", 60)]
    app_log = spark.createDataFrame(rows, "seq long, did string, adid string, city string, "
                                          "submit long, dt int").select(
        "seq", F.struct(F.col("did"), F.col("adid")).alias("uid"),
        F.struct(F.col("city")).alias("geo_info"), F.struct(F.col("submit")).alias("log_time"), "dt")
    snap = spark.createDataFrame([("d2", "550505"), ("d4", "660606"), ("d5", "unknown")],
                                 "did string, city string").select(
        F.struct("did").alias("uid"), F.struct("city").alias("geo_info"),
        F.lit(20240312).alias("dt"))
    clients = spark.createDataFrame(
        [("c1", "d1", "1", "0"), ("c2", "d2", "1", "0"), ("c3", "d3", "2", "1"),
         ("c4", "d4", "2", "2"), ("c5", "d5", "1", "0")], "cid string, did string, os string, cid_type string")
    got = sorted((r.cid, r.tag) for r in regions.region_targets(app_log, snap, clients,
                                                                 RunConfig()).collect())
    assert got == [("c1", "1101"), ("c2", "550505"), ("c3", "3303"), ("c3", "4404"),
                   ("c4", "660606")]


def test_registered_runs_expire_from_the_catalog(spark, scratch):
    import uuid
    table = f"runs_{uuid.uuid4().hex[:8]}"
    path = f"{scratch}/runs"
    for day in ("20240101001", "20240105001"):
        spark.createDataFrame([("d1", 1)], "did string, label int").write.parquet(
            f"{path}/task_id={day}")
    spark.sql(f"CREATE TABLE {table} (did string, label int, task_id string) USING parquet "
              f"PARTITIONED BY (task_id) LOCATION '{path}'")
    for day in ("20240101001", "20240105001"):
        publish.register_partition(spark, table, day, f"{path}/task_id={day}")
    assert spark.table(table).count() == 2
    ledger = spark.createDataFrame(
        [(1, table, "20240101001", "s", "e"), (1, table, "20240105001", "s", "e")],
        "service_id int, table_name string, task_id string, start_time string, end_time string")
    dropped = publish.drop_expired_partitions(spark, table, publish.expired_runs(ledger, 20240106))
    assert dropped == 1
    assert [r.task_id for r in spark.table(table).select("task_id").collect()] == ["20240105001"]


def test_md5_digests_match_known_vectors(spark):
    import hashlib
    from pyspark.sql import functions as F
    from apptrail.functions.text import md5_hex
    # RFC 1321 test vectors, plus made-up ids with non-ASCII text and a trailing space
    ids = ["", "a", "abc", "message digest", "ÄÖ-设备", "HuaWei "]
    got = {r.i: r.d for r in spark.createDataFrame([(i,) for i in ids], "i string")
           .select("i", md5_hex(F.col("i")).alias("d")).collect()}
    assert got[""] == "d41d8cd98f00b204e9800998ecf8427e"
    assert got["abc"] == "900150983cd24fb0d6963f7d28e17f72"
    assert got["message digest"] == "f96b697d7cb7938d525a2f31aaf161d0"
    assert all(got[i] == hashlib.md5(i.encode("utf-8")).hexdigest() for i in ids)


def test_first_located_with_hot_adid_matches_brute_force(spark):
    import random
    from pyspark.sql import functions as F
    rnd = random.Random(9)
    zero = "00000000-0000-0000-0000-000000000000"
    # made-up log rows: a third carry the tracking-off id, some adids and dids are null
    rows = []
    for seq in range(1200):
        adid = zero if seq % 3 == 0 else rnd.choice([None, "a1", "a2", "a3", f"x{seq % 40}"])
        did = rnd.choice([None, f"d{rnd.randint(0, 80)}"])
        city = rnd.choice(["", "110101", "220202", "330303", None])
        rows.append((seq, did, adid, city, rnd.choice([None, rnd.randint(0, 50)]), 20240313))
    df = spark.createDataFrame(rows, "seq long, did string, adid string, city string, "
                                     "submit long, dt int").select(
        "seq", F.struct("did", "adid").alias("uid"), F.struct("city").alias("geo_info"),
        F.struct("submit").alias("log_time"), "dt")
    got = sorted((r.did or "", r.city) for r in regions.first_located(df, 20240313).collect())
    best = {}
    for seq, did, adid, city, submit, _ in rows:
        if city in (None, ""):
            continue
        key = ((submit is not None, submit or 0), (did is not None, did or ""), city)
        if adid not in best or key < best[adid][0]:
            best[adid] = (key, did, city[:4])
    assert got == sorted((d or "", c) for _, d, c in best.values())


@pytest.mark.parametrize("job, name", [(publish.publish_push_labels, "push_labels"),
                                       (regions.publish_region_targets, "region_targets")])
def test_a_run_is_registered_and_old_regional_runs_expire(spark, sf_small, scratch, job, name):
    columns = {"push_labels": "did string, label int", "region_targets": "cid string, cid_type string, os string, tag string"}
    table = publish.create_run_table(spark, scratch, name, columns[name])
    ledger = spark.createDataFrame([(2, name, day, "s", "e") for day in ("202403112", "202403121")], publish.LEDGER_SCHEMA)
    ledger.write.parquet(f"{scratch}/ledger")
    for run in ledger.collect():
        spark.createDataFrame([(run.task_id,)], "cid string").write.parquet(f"{scratch}/{name}/task_id={run.task_id}")
        publish.register_partition(spark, table, run.task_id, f"{scratch}/{name}/task_id={run.task_id}")
    run = job(spark, sf_small, f"{scratch}/ledger", f"{scratch}/{name}", table=table).first()
    listed = {row.partition.removeprefix("task_id=") for row in spark.sql(f"SHOW PARTITIONS {table}").collect()}
    assert listed == {"202403121", run.task_id} | ({"202403112"} if name == "push_labels" else set())
    assert {entry.removeprefix("task_id=") for entry in os.listdir(f"{scratch}/{name}") if "=" in entry} == listed
    assert spark.table(table).where(f"task_id = '{run.task_id}'").count() == run.rows > 0


def test_a_failed_write_leaves_the_old_table(spark, scratch):
    from pyspark.errors import PySparkException
    from pyspark.sql import functions as F
    spark.sql(f"CREATE DATABASE replaced LOCATION '{scratch}'")
    schema = [("n", "int")]
    rows = spark.createDataFrame([("1",), (" 2",), ("x",)], "n string")
    assert sorted(row.n or 0 for row in validation.replace_table(spark, rows, "replaced.t", schema).collect()) == [0, 1, 2]
    with pytest.raises(PySparkException):
        validation.replace_table(spark, rows.select(F.raise_error(F.lit("broken")).cast("string").alias("n")), "replaced.t", schema)
    assert spark.table("replaced.t").count() == 3
    own = spark.table("replaced.t").where("n is not null").select(F.col("n").cast("string"))
    assert validation.replace_table(spark, own, "replaced.t", schema).count() == 2
