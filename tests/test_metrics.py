import os

import pytest

from apptrail.plans import metrics
from apptrail.sources import cell_store
from apptrail.sources.tables import read_table
from tests.compare import assert_same


@pytest.mark.parametrize("job,sql", [
    (metrics.ad_click_rate_job, metrics.AD_CLICK_RATE_SQL),
    (metrics.user_risk_daily_job, metrics.USER_RISK_DAILY_SQL),
    (metrics.user_risk_backfill_job, metrics.USER_RISK_BACKFILL_SQL),
    (metrics.user_metrics_job, metrics.USER_METRICS_SQL),
    (metrics.user_metrics_rows_job, metrics.USER_METRICS_ROWS_SQL),
    (metrics.ad_daily_summary_job, metrics.AD_DAILY_SUMMARY_SQL),
])
def test_metrics_match_sql(spark, sf_mid, job, sql):
    assert assert_same(job(spark, sf_mid), sf_mid, sql) > 0


def test_click_rate_rounding(spark):
    from pyspark.sql import functions as F
    rows = []
    # (exposures, clicks) per user, from the rounding rules: 3/1, 2/0, 1/2, 0/4, 400/201
    for user, x, k in [("a", 3, 1), ("b", 2, 0), ("c", 1, 2), ("d", 0, 4), ("e", 400, 201)]:
        rows += [(user, "36")] * x + [(user, "37")] * k
    rows += [(None, "36"), (None, "37")]
    df = spark.createDataFrame(rows, "uuid string, event string").select(
        F.struct(F.col("uuid")).alias("uid"), "event", F.lit(20240314).alias("dt"))
    got = {r.userid: r.ad_click_rate for r in metrics.ad_click_rate(df, 20240314).collect()}
    assert got == {"a": 0.333, "b": 0.0, "c": 2.0, "e": 0.503, None: 0.0}


def test_a_day_rewrites_only_its_own_part_of_the_store(spark, sf_small, scratch):
    tables = {name: read_table(spark, sf_small, name) for name in ("user_daily", "risk_results", "app_log", "user_cells")}
    cell_store.create_store(tables.pop("user_cells"), scratch)
    files = lambda: {(part, name) for part in os.listdir(scratch) if "=" in part for name in os.listdir(f"{scratch}/{part}")}
    before = files()
    assert metrics.merge_user_metrics(spark, scratch, **tables, run_day=20240314) == ["20240314"]
    merged = {tuple(row)[:4] for row in cell_store.read_store(spark, scratch).collect()}
    assert before < files() and {part for part, _ in files() - before} == {"part=20240314"}
    # A rerun of the day wins over the first run with the same values; an earlier day replaces its own part.
    metrics.merge_user_metrics(spark, scratch, **tables, run_day=20240314)
    assert {tuple(row)[:4] for row in cell_store.read_store(spark, scratch).collect()} == merged
    assert metrics.merge_user_metrics(spark, scratch, **tables, run_day=20240313) == ["20240313"]
    assert cell_store.merge_puts(spark, scratch, cell_store.read_store(spark, scratch).limit(0)) == []
