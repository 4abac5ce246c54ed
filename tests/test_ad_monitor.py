import datetime as dt
import os
import shutil
from collections import Counter, defaultdict

from apptrail.records import wire
from apptrail.sources.tables import read_table
from apptrail.streaming import ad_monitor
from apptrail.streaming.sources import StreamPaths, file_stream, run_available


def expected(messages):
    """Counts by window and channel, record by record."""
    counts, devices = defaultdict(Counter), defaultdict(set)
    for row in messages.select("timestamp", "value").collect():
        seconds = int(row.timestamp.replace(tzinfo=dt.timezone.utc).timestamp())
        for record in wire.decode_log_value(bytes(row.value))[0] if row.value else ():
            if record["event"] in (36, 37):
                key = (seconds // 600 * 600, record["channel"] or "-1")
                counts[key][record["event"]] += 1
                devices[key] |= {record["did"]} - {""}
    return {key: (n[36], n[37], len(devices[key])) for key, n in counts.items()}


def result(spark, paths):
    rows = ad_monitor.current_counts(spark, paths).collect()
    assert len({(row.window_start, row.channel) for row in rows}) == len(rows)
    return {(int(row.window_start.replace(tzinfo=dt.timezone.utc).timestamp()), row.channel):
            (row.exposures, row.clicks, row.devices) for row in rows}


def test_counts_do_not_depend_on_batches_or_restarts(spark, sf_mid, scratch):
    messages = read_table(spark, sf_mid, "log_messages")
    wanted = expected(messages)
    # Five files in no order of time: most windows are touched by several batches, some late.
    messages.repartition(5).write.parquet(f"{scratch}/live")
    stream = file_stream(spark, f"{scratch}/live", messages.schema, max_files_per_trigger=1)
    paths = StreamPaths(f"{scratch}/out", f"{scratch}/checkpoint")
    running = ad_monitor.monitor(stream, paths, interval="1 second")
    while not running.lastProgress or running.lastProgress["batchId"] < 2:
        running.processAllAvailable()
    open_counts = result(spark, paths)
    running.stop()
    assert open_counts and set(open_counts) <= set(wanted)
    run_available(ad_monitor.monitor(stream, paths))
    assert result(spark, paths) == wanted
    # Without the record of the last batch's commit, a restart handles that batch again.
    commits = f"{paths.checkpoint}/commits"
    last = max(int(name) for name in os.listdir(commits) if name.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(f"{commits}/{name}"):
            shutil.move(f"{commits}/{name}", f"{scratch}/replayed-{name}")
    run_available(ad_monitor.monitor(stream, paths))
    assert result(spark, paths) == wanted


def test_stored_stream_in_order(spark, sf_mid):
    rows = ad_monitor.live_ad_monitor_job(spark, sf_mid).collect()
    wanted = expected(read_table(spark, sf_mid, "log_messages"))
    assert len(rows) == len(wanted) > 0
    assert sum(row.exposures for row in rows) == sum(n for n, _, _ in wanted.values())
