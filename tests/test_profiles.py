import datetime as dt

import pytest
from pyspark.sql import functions as F

from apptrail.plans import profiles
from tests.compare import assert_same


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_profiles_match_sql(spark, data_root, sf):
    folder = f"{data_root}/{sf}"
    assert assert_same(profiles.user_profiles_job(spark, folder), folder, profiles.USER_PROFILES_SQL) > 0


def test_only_real_times_have_a_date(spark):
    texts = ["2024-02-29 23:59:59", "2023-02-29 00:00:00", "0000-00-00 00:00:00", "2024-03-01", "2024-03-01 24:00:00",
             "2024-03-01 00:00:00 ", "2024-3-1 00:00:00", "", None]
    rows = spark.createDataFrame([(text,) for text in texts], "t string").select(profiles.date_of_time(F.col("t"))).collect()
    assert [row[0] for row in rows] == [dt.date(2024, 2, 29)] + [None] * 8


def test_home_is_the_city_on_most_rows(spark):
    # Made-up rows: (seq, user, day, event, city); seq 1 is there three times and counts once.
    rows = [(1, "u", 1, "36", "b")] * 3 + [(2, "u", 1, "37", "a"), (3, "u", 2, "36", ""), (4, "u", 2, "1", None),
                                           (5, "u", 3, "1", ""), (6, "", 1, "36", "a"), (7, None, 1, "36", "a"), (8, "v", 1, "1", None)]
    log = spark.createDataFrame(rows, "seq long, uuid string, dt int, event string, city string").select(
        "seq", F.struct("uuid").alias("uid"), "dt", "event", F.struct("city").alias("geo_info"))
    assert {tuple(row) for row in profiles.account_activity(log).collect()} == {("u", 3, 2, 1, "a"), ("v", 1, 0, 0, None)}
