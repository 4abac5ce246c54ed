import os
import shutil

from apptrail.records import wire
from apptrail.sources.tables import read_table
from apptrail.streaming import risk_alerts
from apptrail.streaming.sources import StreamPaths, file_stream, run_available


def test_each_user_is_reported_once_a_day(spark, sf_mid, scratch):
    messages = read_table(spark, sf_mid, "log_messages")
    seen = {}
    for row in messages.select("timestamp", "value").collect():
        for record in wire.decode_log_value(bytes(row.value))[0] if row.value else ():
            seen.setdefault((int(row.timestamp.strftime("%Y%m%d")), record["uuid"]), set()).add((record["did"], row.timestamp))
    users = sorted({user for _, user in seen} - {""})
    # Made-up levels: every other user is watched, the rest lie below the limit or have no level.
    levels = spark.createDataFrame([(user, (3, 2, 5, None)[i % 4]) for i, user in enumerate(users)] + [("", 9), ("absent", 9)],
                                   "userid string, black_level int")
    wanted = {key for key in seen if key[1] in set(users[::2])}
    watched = risk_alerts.watched_users(levels)

    # Five files in no order of time, so most users are seen on the same day by several batches.
    messages.repartition(5).write.parquet(f"{scratch}/live")
    stream = file_stream(spark, f"{scratch}/live", messages.schema, max_files_per_trigger=1)
    paths = StreamPaths(f"{scratch}/out", f"{scratch}/checkpoint")

    def alerts():
        rows = risk_alerts.raised_alerts(spark, paths).collect()
        assert all((row.did, row.seen_ts) in seen[row.day, row.userid] and row.black_level in (3, 5) for row in rows)
        found = [(row.day, row.userid) for row in rows]
        assert len(set(found)) == len(found)
        return set(found)

    running = risk_alerts.watch(stream, watched, paths, interval="1 second")
    while not running.lastProgress or running.lastProgress["batchId"] < 1:
        running.processAllAvailable()
    assert alerts() <= wanted
    running.stop()
    run_available(risk_alerts.watch(stream, watched, paths))
    assert alerts() == wanted
    # Without the record of the last batch's commit, a restart handles that batch again.
    commits = f"{paths.checkpoint}/commits"
    last = max(int(name) for name in os.listdir(commits) if name.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(f"{commits}/{name}"):
            shutil.move(f"{commits}/{name}", f"{scratch}/replayed-{name}")
    run_available(risk_alerts.watch(stream, watched, paths))
    assert alerts() == wanted


def test_stored_stream(spark, sf_mid):
    rows = risk_alerts.live_risk_alerts_job(spark, sf_mid).collect()
    assert rows and all(row.black_level >= 3 and row.userid for row in rows)
