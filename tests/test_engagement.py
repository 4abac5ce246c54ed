import datetime as dt
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from apptrail.plans import engagement
from apptrail.sources.tables import read_table
from tests.compare import assert_same


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_sessions_match_sql(spark, data_root, sf):
    folder = f"{data_root}/{sf}"
    assert assert_same(engagement.app_sessions_job(spark, folder), folder, engagement.APP_SESSIONS_SQL) > 0


def test_a_pause_of_exactly_the_gap_starts_a_session(spark):
    start = dt.datetime(2024, 3, 1, 23, 50)
    # Made-up rows of one device: pauses of 29:59.999999 and of 30:00, over midnight; one row twice.
    times = [start, start + dt.timedelta(seconds=1799, microseconds=999_999)]
    times += [times[1] + dt.timedelta(minutes=30), times[1] + dt.timedelta(minutes=30)]
    rows = [(i, "d", ("u", "", None, "v")[i], ("36", "37", "1", "2")[i], at) for i, at in enumerate(times)]
    log = spark.createDataFrame([*rows, rows[0]], "seq long, did string, uuid string, event string, arrival_ts timestamp").select(
        "seq", F.struct("did", "uuid").alias("uid"), "event", "arrival_ts")
    got = sorted(tuple(row) for row in engagement.app_sessions(log).collect())
    assert got == [("d", times[0], times[1], 2, 1, 1, 1), ("d", times[2], times[2], 2, 0, 0, 1)]


def session_log(spark, rows):
    return spark.createDataFrame(rows, "seq long, did string, uuid string, event string, arrival_ts timestamp").select(
        "seq", F.struct("did", "uuid").alias("uid"), "event", "arrival_ts")


def test_sessions_of_any_length_and_users_are_put_together(spark):
    # Made-up devices: rows at random over four days, from one visit of all days to many of one row; some rows twice.
    rng, start, rows = random.Random(7), dt.datetime(2024, 3, 1), []
    for did, n in [("a", 1500), ("b", 300), ("c", 300), ("d", 100), ("e", 20), ("f", 1), (None, 5), ("", 5)]:
        users = rng.choice([["u"], ["u", None, ""], ["u", "v", "w", None]])
        rows += [(len(rows) + i, did, rng.choice(users), rng.choice(["36", "37", "1"]),
                  start + dt.timedelta(minutes=rng.randrange(4 * 24 * 60))) for i in range(n)]
    by_device, wanted = defaultdict(list), []
    for row in sorted(rows, key=lambda row: row[4]):
        if row[1]:
            by_device[row[1]].append(row)
    for did, own in by_device.items():
        visits = []
        for row in own:
            if not visits or row[4] - visits[-1][-1][4] >= dt.timedelta(minutes=30):
                visits.append([])
            visits[-1].append(row)
        wanted += [(did, visit[0][4], visit[-1][4], len(visit), sum(row[3] == "36" for row in visit),
                    sum(row[3] == "37" for row in visit), len({row[2] for row in visit} - {None, ""})) for visit in visits]
    got = engagement.app_sessions(session_log(spark, rows + rows[::7])).collect()
    assert sorted(map(tuple, got)) == sorted(wanted)
    assert engagement.app_sessions(session_log(spark, rows[:0])).count() == 0


def test_whole_sessions_are_not_shuffled_again(spark):
    # Made-up rows: one visit at noon lies within its span, one goes on over midnight.
    times = [dt.datetime(2024, 3, 1, 9, 0), dt.datetime(2024, 3, 1, 23, 50), dt.datetime(2024, 3, 2, 0, 10)]
    sessions = engagement.app_sessions(session_log(spark, [(i, "d", "u", "1", at) for i, at in enumerate(times)]))
    whole = sessions._jdf.queryExecution().optimizedPlan().children().head().toString()
    assert "Relation" in whole and "Aggregate" not in whole and "Join" not in whole
    assert sorted(row.events for row in sessions.collect()) == [1, 2]


def test_scores_rank_devices_that_stay_away(spark, data_root):
    rows = engagement.lapse_risk_job(spark, f"{data_root}/sf0.1").toPandas()
    assert len(rows) == rows.did.nunique() > 1000 and not rows.isna().any().any()
    ranks, n = rows.score.rank(), int(rows.lapsed.sum())
    better = (ranks[rows.lapsed].sum() - n * (n + 1) / 2) / (n * (len(rows) - n))
    assert better >= 0.77 and abs(rows.score.mean() - rows.lapsed.mean()) <= 0.03


def test_later_rows_change_no_score(spark, sf_mid):
    log = read_table(spark, sf_mid, "app_log")
    scores = lambda log: {row.did: (row.score, row.lapsed) for row in engagement.lapse_risk(log, 20240311).collect()}
    whole, cut = scores(log), scores(log.where("dt <= 20240311"))
    assert whole.keys() == cut.keys() and all(lapsed for _, lapsed in cut.values())
    assert np.allclose([whole[did][0] for did in whole], [cut[did][0] for did in whole], atol=1e-9)
    assert not all(lapsed for _, lapsed in whole.values())
    assert engagement.lapse_risk(log.limit(0), 20240311).count() == 0
    one = log.where("dt = 20240311")
    assert {row.score for row in engagement.lapse_risk(one, 20240311).collect()} == {0.5}


def test_scores_in_a_session_that_observed_a_query(spark):
    observed = Observation()
    spark.range(3).observe(observed, F.count("*").alias("n")).collect()
    assert observed.get == {"n": 3}
    # Made-up activity: devices of an even number come every day, the others on the first day of each week.
    rows = [(f"d{i}", 20240300 + day) for i in range(20) for day in range(1, 12) if i % 2 == 0 or day % 7 == 1]
    log = spark.createDataFrame(rows, "did string, dt int").select(F.struct("did").alias("uid"), "dt")
    scores = {row.did: row.score for row in engagement.lapse_risk(log, 20240311).collect()}
    assert len(scores) == 20 and max(scores[f"d{i}"] for i in range(0, 20, 2)) < min(scores[f"d{i}"] for i in range(1, 20, 2))
