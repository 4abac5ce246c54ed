import os
import shutil
import time

from pyspark.sql import Window
from pyspark.sql import functions as F

from apptrail.operators.first_touch import STREAM_ORDER, eligible_events, first_touch_batch
from apptrail.records import wire
from apptrail.records.unpack import unpack_log_messages
from apptrail.sources.tables import read_table
from apptrail.streaming import log_stream, relay
from apptrail.streaming.sources import StreamPaths, file_stream, ordered_stream, run_available


def _split_by_time(spark, df, folder, parts):
    """Write ``df`` as ``parts`` files in timestamp order, with increasing modification times."""
    ordered = df.withColumn("__b", F.ntile(parts).over(
        Window.orderBy("timestamp", "topic", "partition", "offset")))
    os.makedirs(folder, exist_ok=True)
    work = folder + "-parts"
    for b in range(1, parts + 1):
        out = os.path.join(work, f"p{b}")
        ordered.where(F.col("__b") == b).drop("__b").coalesce(1).write.parquet(out)
        (name,) = [f for f in os.listdir(out) if f.endswith(".parquet")]
        shutil.copyfile(os.path.join(out, name), os.path.join(folder, f"part-{b:03d}.parquet"))
        time.sleep(0.05)


def _expected_facts(spark, messages):
    decoded = unpack_log_messages(messages).where(F.col("error").isNull())
    return first_touch_batch(eligible_events(decoded, "timestamp"), STREAM_ORDER, True)


def test_attribution_stream_equals_batch_across_restart(spark, sf_mid, scratch):
    messages = read_table(spark, sf_mid, "log_messages")
    src = os.path.join(scratch, "src")
    _split_by_time(spark, messages, src, 4)
    files = sorted(os.listdir(src))
    live = os.path.join(scratch, "live")
    os.makedirs(live)
    paths = StreamPaths(output=os.path.join(scratch, "out"), checkpoint=os.path.join(scratch, "ck"))
    schema = messages.schema
    # first run sees half of the files, one per micro-batch
    for f in files[:2]:
        shutil.copyfile(os.path.join(src, f), os.path.join(live, f))
    run_available(log_stream.attribution(file_stream(spark, live, schema, max_files_per_trigger=1),
                                         paths))
    # restart from the same checkpoint after the rest arrives
    for f in files[2:]:
        shutil.copyfile(os.path.join(src, f), os.path.join(live, f))
    run_available(log_stream.attribution(file_stream(spark, live, schema, max_files_per_trigger=1),
                                         paths))
    got = log_stream.attribution_facts(spark, paths)
    expected = _expected_facts(spark, messages)
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_replayed_batch_does_not_double_facts(spark, sf_mid, scratch):
    messages = read_table(spark, sf_mid, "log_messages")
    src = os.path.join(scratch, "src")
    _split_by_time(spark, messages, src, 2)
    paths = StreamPaths(output=os.path.join(scratch, "out"), checkpoint=os.path.join(scratch, "ck"))
    run_available(log_stream.attribution(file_stream(spark, src, messages.schema, max_files_per_trigger=1), paths))
    before = log_stream.attribution_facts(spark, paths).count()
    # drop the record of the last committed batch so the restart replays it
    commits = os.path.join(paths.checkpoint, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            shutil.move(os.path.join(commits, name), os.path.join(scratch, "replayed-" + name))
    run_available(log_stream.attribution(file_stream(spark, src, messages.schema, max_files_per_trigger=1), paths))
    assert log_stream.attribution_facts(spark, paths).count() == before


def _record(did, event, submit, channel):
    def field(num, wt, payload):
        return wire.write_varint(num << 3 | wt) + payload

    def string(num, text):
        raw = text.encode()
        return field(num, 2, wire.write_varint(len(raw)) + raw)
    uid = string(1, did)
    body = field(1, 2, wire.write_varint(len(uid)) + uid) + field(2, 0, wire.write_varint(event))
    lt = field(1, 0, wire.write_varint(submit))
    body += field(4, 2, wire.write_varint(len(lt)) + lt)
    if channel:
        app = string(1, channel)
        body += field(6, 2, wire.write_varint(len(app)) + app)
    return wire.write_varint(len(body)) + body


def test_first_touch_rules_across_batches(spark, scratch):
    import datetime as dt
    base = dt.datetime(2024, 3, 14, 8, 0, tzinfo=dt.timezone.utc)
    t0 = int(base.timestamp())
    # made-up devices: x sees '', '', a, b over two batches; y sees a, '', b;
    # z only has an event dated the day before, a non-eligible code 10, then 'a,b'
    batches = [
        [("x", 5, t0, ""), ("y", 5, t0, "a"), ("z", 5, t0 - 86400, "q"), ("z", 10, t0, "r")],
        [("x", 6, t0 + 60, ""), ("x", 7, t0 + 120, "a"), ("x", 8, t0 + 180, "b"),
         ("y", 6, t0 + 60, ""), ("y", 7, t0 + 120, "b"), ("z", 9, t0 + 60, "a,b")],
    ]
    live = os.path.join(scratch, "live")
    os.makedirs(live)
    schema = "topic string, partition int, offset long, timestamp timestamp, key binary, value binary"
    paths = StreamPaths(output=os.path.join(scratch, "out"), checkpoint=os.path.join(scratch, "ck"))
    offset = 0
    for i, batch in enumerate(batches):
        rows = []
        for did, event, submit, channel in batch:
            rows.append(("t", 0, offset, base + dt.timedelta(seconds=offset), None,
                         bytearray(_record(did, event, submit, channel))))
            offset += 1
        out = os.path.join(scratch, "parts", f"w{i}")
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(out)
        (name,) = [f for f in os.listdir(out) if f.endswith(".parquet")]
        shutil.copyfile(os.path.join(out, name), os.path.join(live, f"part-{i}.parquet"))
        stream = file_stream(spark, live, spark.createDataFrame([], schema).schema)
        run_available(log_stream.attribution(stream, paths))
    got = sorted((r.userdid, r.channel) for r in log_stream.attribution_facts(spark, paths).collect())
    assert got == [("x", "-1"), ("x", "a"), ("y", "a"), ("z", "a,b")]


def test_ordered_replay_spreads_each_batch_over_the_cores(spark, sf_mid):
    stream = ordered_stream(spark, sf_mid, "log_messages", log_stream.MESSAGE_ORDER)
    seen = []

    def look(batch, batch_id):
        seen.append((batch.rdd.getNumPartitions(), *batch.agg(F.min("timestamp"), F.max("timestamp"), F.count("*")).first()))

    run_available(stream.writeStream.foreachBatch(look).trigger(availableNow=True).start())
    assert len(seen) == 3 and sum(n for *_, n in seen) == read_table(spark, sf_mid, "log_messages").count()
    assert all(parts >= min(4, spark.sparkContext.defaultParallelism) for parts, *_ in seen)
    assert all(before[2] <= after[1] for before, after in zip(seen, seen[1:]))


def test_batch_rule_corrects_unknown_channel_once(spark):
    import datetime as dt
    ts = dt.datetime(2024, 3, 14, 1, 0)
    rows = [("d", "202403140100", "1", ch, "1", ts + dt.timedelta(seconds=i), "t", 0, i, 0)
            for i, ch in enumerate(["-1", "-1", "k", "m"])]
    events = spark.createDataFrame(rows, "did string, create_time string, os string, channel string, "
                                         "app_name string, timestamp timestamp, topic string, "
                                         "partition int, offset long, record_index int")
    batch = first_touch_batch(events, STREAM_ORDER, True)
    assert sorted(r.channel for r in batch.collect()) == ["-1", "k"]


def test_relay_stats_zero_rows_and_last_message(spark, scratch):
    import datetime as dt
    base = dt.datetime(2024, 3, 1, 0, 0, 1)
    rows = [("m1", "a", 0, 1, bytearray(b"xx"), 0, 0, base),
            ("m2", "a", 0, 2, bytearray(b"yyy"), 500, 900, base + dt.timedelta(seconds=2)),
            ("m3", "b", 1, 5, bytearray(b""), 0, 0, base + dt.timedelta(seconds=25))]
    df = spark.createDataFrame(rows, "msg_id string, topic string, queue_id int, queue_offset long, "
                                     "body binary, born_ms long, store_ms long, arrival_ts timestamp")
    stats = relay.traffic_stats(relay.traffic_partials(df)).orderBy("topic", "time").collect()
    assert [(r.topic, r["count"], r.bytes) for r in stats] == [
        ("a", 2, 5), ("a", 0, 0), ("a", 0, 0), ("b", 0, 0), ("b", 0, 0), ("b", 1, 0)]
    first = stats[0]
    arrival_ms = int((base + dt.timedelta(seconds=2)).replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    assert first.borngap == arrival_ms - 500 and first.storegap == arrival_ms - 900
    assert stats[1].borngap is None


def test_landing_and_archive_survive_restart(spark, sf_mid, scratch):
    messages = read_table(spark, sf_mid, "log_messages")
    src = os.path.join(scratch, "src")
    _split_by_time(spark, messages, src, 3)
    files = sorted(os.listdir(src))
    live = os.path.join(scratch, "live")
    os.makedirs(live)
    landing = StreamPaths(output=os.path.join(scratch, "land"), checkpoint=os.path.join(scratch, "ck1"))
    archive = StreamPaths(output=os.path.join(scratch, "arch"), checkpoint=os.path.join(scratch, "ck2"))
    for step in (files[:1], files[1:]):
        for f in step:
            shutil.copyfile(os.path.join(src, f), os.path.join(live, f))
        stream = file_stream(spark, live, messages.schema, max_files_per_trigger=1)
        run_available(log_stream.landing(stream, landing))
        run_available(log_stream.archive(stream, archive))
    landed = log_stream.landed_rows(spark, landing)
    expected = log_stream.decode_stream(messages).select(*log_stream.LANDED_COLUMNS)
    assert landed.count() == expected.count()
    assert landed.exceptAll(expected).count() == 0 and expected.exceptAll(landed).count() == 0
    archived = spark.read.parquet(archive.output)
    assert archived.count() == messages.count()
    assert archived.select("topic", "partition", "offset").distinct().count() == messages.count()
