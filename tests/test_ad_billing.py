import datetime as dt

import pytest
from pyspark.sql import functions as F

from apptrail.plans import ad_billing
from tests.compare import assert_same


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_clicks_match_sql(spark, data_root, sf):
    folder = f"{data_root}/{sf}"
    assert assert_same(ad_billing.ad_click_check_job(spark, folder), folder, ad_billing.AD_CLICK_CHECK_SQL) > 0


def test_first_click_within_a_day_is_valid(spark):
    start = dt.datetime(2024, 3, 1, 23, 59, 59)
    # Made-up rows: (seq, device, event, time after start in microseconds).
    rows = [(1, "a", "37", 0), (2, "a", "36", 1), (3, "a", "37", 1), (4, "a", "37", 2), (5, "a", "36", 3),
            (6, "a", "37", 3 + 86_400_000_000), (7, "a", "37", 4 + 86_400_000_000), (8, "b", "37", 5), (9, None, "37", 5),
            (10, "c", "36", 0), (11, "c", "1", 1), (12, "c", "37", 7_200_000_000), (13, "c", "37", 7_200_000_000)]
    log = spark.createDataFrame([(seq, did, event, start + dt.timedelta(microseconds=after)) for seq, did, event, after in
                                 [*rows, rows[2], rows[11]]], "seq long, did string, event string, arrival_ts timestamp")
    checked = ad_billing.ad_click_check(log.select("seq", F.struct("did").alias("uid"), "event", "arrival_ts")).collect()
    assert len(checked) == 8
    assert {row.seq: (row.exposure_seq, row.status) for row in checked} == {
        1: (None, "orphan"), 3: (2, "valid"), 4: (2, "repeat"), 6: (5, "valid"), 7: (None, "orphan"), 8: (None, "orphan"),
        12: (10, "valid"), 13: (10, "repeat")}
