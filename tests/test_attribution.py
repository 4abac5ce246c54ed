import pytest

from apptrail.plans import attribution
from tests.compare import assert_same


@pytest.mark.parametrize("job,sql", [
    (attribution.channel_attribution_backfill_job, attribution.CHANNEL_ATTRIBUTION_BACKFILL_SQL),
    (attribution.channel_new_devices_job, attribution.CHANNEL_NEW_DEVICES_SQL),
    (attribution.channel_quality_job, attribution.CHANNEL_QUALITY_SQL),
])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_attribution_matches_sql(spark, data_root, sf, job, sql):
    folder = f"{data_root}/{sf}"
    assert assert_same(job(spark, folder), folder, sql) > 0


def test_backfill_insert_is_idempotent(spark, sf_mid, scratch):
    from apptrail.sources.tables import read_table
    facts = attribution.backfill_facts(read_table(spark, sf_mid, "app_log"))
    target = f"{scratch}/facts"
    first = attribution.insert_facts(spark, facts, target).count()
    again = attribution.insert_facts(spark, facts, target).count()
    assert first == again == facts.count()


def test_first_touch_hot_device_matches_sequential_rule(spark):
    import random
    from apptrail.operators.first_touch import first_touch_batch
    rnd = random.Random(5)
    # made-up events: device "hot" holds a third of them; channels are mostly unknown
    rows = []
    for seq in range(1500):
        did = "hot" if seq % 3 == 0 else f"d{rnd.randint(0, 60)}"
        channel = rnd.choice(["-1", "-1", "-1", "a", "b"])
        rows.append((did, f"2024031400{seq % 60:02d}", "1", channel, "1", rnd.randint(0, 10**6), seq))
    events = spark.createDataFrame(rows, "did string, create_time string, os string, "
                                         "channel string, app_name string, t long, seq long")
    got = sorted((r.userdid, r.channel, r.create_time)
                 for r in first_touch_batch(events, ["t", "seq"]).collect())
    stored, expected = {}, []
    for did, ctime, _, channel, _, t, seq in sorted(rows, key=lambda r: (r[5], r[6])):
        if did not in stored or (stored[did] == "-1" and channel != "-1"):
            stored[did] = channel
            expected.append((did, channel, ctime))
    assert got == sorted(expected)
