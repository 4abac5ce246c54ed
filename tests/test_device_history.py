import pytest
from pyspark.sql import functions as F

from apptrail.plans import device_history
from apptrail.sources.tables import read_table
from tests.compare import assert_same


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_history_matches_sql(spark, data_root, sf):
    folder = f"{data_root}/{sf}"
    assert assert_same(device_history.device_history_job(spark, folder), folder, device_history.DEVICE_HISTORY_SQL) > 0


def test_history_gives_back_every_snapshot(spark, sf_small):
    snapshots = read_table(spark, sf_small, "device_daily")
    # Without one day in the middle, which must break no run.
    snapshots = snapshots.where("dt != 20240307")
    history = device_history.device_history(snapshots).cache()
    for day in [row.dt for row in snapshots.select("dt").distinct().collect()]:
        whole = snapshots.where(F.col("dt") == day).select("uid.did", "geo_info.city", "last_date", "is_new").distinct()
        assert sorted(device_history.snapshot_of(history, day).collect(), key=str) == sorted(whole.collect(), key=str)
    assert history.where("valid_from < 20240307 and valid_to > 20240307").count() > 0
    assert device_history.device_history(snapshots.limit(0)).count() == 0


def test_runs_break_where_a_state_pauses(spark):
    # Made-up snapshots: state x on days 1, 2, 5 and 9, and a state of nulls on day 5, twice.
    rows = [("d", "x", 1, True, day) for day in (1, 2, 5, 9)] + [(None, None, None, None, 5)] * 2 + [("e", "y", 1, False, 7)]
    flat = spark.createDataFrame(rows, "did string, city string, last_date int, is_new boolean, dt int")
    history = device_history.device_history(
        flat.select(F.struct("did").alias("uid"), F.struct("city").alias("geo_info"), "last_date", "is_new", "dt"))
    assert {(row.did, row.valid_from, row.valid_to) for row in history.collect()} == {
        ("d", 1, 5), ("d", 9, 9), (None, 5, 5), ("e", 7, 7)}
