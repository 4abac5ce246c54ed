from urllib.parse import quote_plus

import pytest
from pyspark.sql import functions as F

from apptrail.plans import netflow, partner_exports as pe
from apptrail.records import wire
from apptrail.records.unpack import NETFLOW_SCHEMA, unpack_avro, unpack_log_messages
from apptrail.sources.tables import read_table
from apptrail.streaming import offsets, relay
from tests.compare import assert_same


def _pb_varint(n):
    return wire.write_varint(n)


def _pb_field(num, wire_type, payload):
    return _pb_varint(num << 3 | wire_type) + payload


def _pb_string(num, text):
    raw = text.encode()
    return _pb_field(num, 2, _pb_varint(len(raw)) + raw)


def _log_record(did, event, submit, channel="", city=""):
    uid = _pb_string(1, did)
    body = _pb_field(1, 2, _pb_varint(len(uid)) + uid) + _pb_field(2, 0, _pb_varint(event))
    if city:
        geo = _pb_string(1, city)
        body += _pb_field(3, 2, _pb_varint(len(geo)) + geo)
    lt = _pb_field(1, 0, _pb_varint(submit))
    body += _pb_field(4, 2, _pb_varint(len(lt)) + lt)
    if channel:
        app = _pb_string(1, channel)
        body += _pb_field(6, 2, _pb_varint(len(app)) + app)
    return _pb_varint(len(body)) + body


def test_avro_byte_vector():
    records, err = wire.decode_avro_body(bytes.fromhex("046E3000046E3102"),
                                         [("s", "string"), ("i", "int")])
    assert err is None and records == [{"s": "n0", "i": 0}, {"s": "n1", "i": 1}]


def test_avro_truncated_and_bad_records():
    schema = [("s", "string"), ("i", "int")]
    good = wire.encode_avro_record({"s": "ab", "i": -3}, schema)
    records, err = wire.decode_avro_body(good + good[:-1], schema)
    assert len(records) == 1 and err[0] == 1
    # a length of -1 (zigzag 1) is malformed
    records, err = wire.decode_avro_body(bytes([1]), schema)
    assert records == [] and err[0] == 0
    # an int beyond 32 bits is malformed
    big = wire.encode_avro_record({"s": "", "i": 0}, [("s", "string"), ("i", "long")])
    big = big[:1] + wire.write_varint(wire.zigzag_encode(1 << 40))
    assert wire.decode_avro_body(big, schema)[1][0] == 0
    # bytes that are not UTF-8
    assert wire.decode_avro_body(bytes([4, 0xFF, 0xFE, 0]), schema)[1][0] == 0


def test_log_value_decoding():
    value = _log_record("d1", 36, 1710374400, "huawei", "110000") + _log_record("d2", 5, 0)
    records, err = wire.decode_log_value(value)
    assert err is None
    assert records[0]["did"] == "d1" and records[0]["channel"] == "huawei"
    assert records[0]["city"] == "110000" and records[1]["channel"] == ""
    assert records[1]["submit"] == 0 and records[1]["event"] == 5
    # truncated last record: the first record survives, then one error at index 1
    records, err = wire.decode_log_value(value[:-2])
    assert len(records) == 1 and err[0] == 1
    # a known string field sent as a varint is malformed
    bad = _pb_field(1, 0, _pb_varint(7))
    records, err = wire.decode_log_value(_pb_varint(len(bad)) + bad)
    assert records == [] and err[0] == 0
    # unknown fields are skipped
    extra = _pb_field(15, 0, _pb_varint(9)) + _pb_string(16, "x")
    rec = _log_record("d3", 4, 5)
    body = rec[1:] + extra
    records, err = wire.decode_log_value(_pb_varint(len(body)) + body)
    assert err is None and records[0]["did"] == "d3"
    assert wire.decode_log_value(b"") == ([], None)


def test_unpack_log_messages_spark(spark):
    # made-up messages: a good record followed by a deliberately truncated one, an empty value
    rows = [("t", 0, 0, _log_record("a", 4, 1710374400) + b"\x05\x01"),
            ("t", 0, 1, b""), ("t", 1, 2, _log_record("b", 9, 1))]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, value binary") \
        .withColumn("timestamp", F.current_timestamp())
    out = unpack_log_messages(df).orderBy("offset", "record_index").collect()
    assert [(r.offset, r.record_index, r.did, r.error is None) for r in out] == [
        (0, 0, "a", True), (0, 1, None, False), (2, 0, "b", True)]


def test_pack_then_unpack_round_trip(spark, sf_mid):
    relay_df = read_table(spark, sf_mid, "relay_messages")
    rows = unpack_avro(relay_df, keys=("msg_id", "topic", "queue_id", "queue_offset"))
    good = rows.where(F.col("error").isNull())
    packed = netflow.pack_batches(good, max_records=7, max_bytes=5_000_000)
    back = unpack_avro(packed.select(F.concat_ws("#", "topic", F.col("batch_no").cast("string"))
                                     .alias("msg_id"), "topic", "body"))
    names = [n for n, _ in NETFLOW_SCHEMA]
    assert back.where(F.col("error").isNotNull()).count() == 0
    assert back.select("topic", *names).exceptAll(good.select("topic", *names)).count() == 0
    assert good.select("topic", *names).exceptAll(back.select("topic", *names)).count() == 0
    sizes = packed.groupBy("topic").agg(F.max("records").alias("m")).collect()
    assert all(r.m <= 7 for r in sizes)
    # order within a topic is preserved: batch numbers then record positions follow the input
    first = packed.orderBy("topic", "batch_no").first()
    records, _ = wire.decode_avro_body(bytes(first.body), NETFLOW_SCHEMA)
    expected = (good.where(F.col("topic") == first.topic)
                .orderBy("queue_id", "queue_offset", "record_index").limit(len(records)).collect())
    assert [r["C_DOMAIN"] for r in records] == [r.C_DOMAIN for r in expected]


def test_greedy_byte_cap(spark):
    # Records larger than the average budget force the exact greedy cut.
    rows = [("t", i, 0, "x" * size) for i, size in enumerate([10, 10, 30, 5, 40, 1])]
    df = spark.createDataFrame(rows, "topic string, queue_id int, record_index int, s string")
    packed = netflow.pack_batches(df, order=["queue_id", "record_index"], max_records=3,
                                  max_bytes=45, schema=[("s", "string")])
    got = [r.records for r in packed.orderBy("batch_no").collect()]
    # encoded sizes are length + 1: 11, 11, 31, 6, 41, 2. Greedy under 45 bytes and 3 records:
    # [11, 11] (31 would pass 45), [31, 6] (41 would pass), [41, 2].
    assert got == [2, 2, 2]


def test_callbacks_form_encoding(spark, sf_mid):
    acts = pe.activations(read_table(spark, sf_mid, "device_daily"),
                          read_table(spark, sf_mid, "app_log"), 20240314)
    # made-up advertising ids that need encoding
    extra = spark.createDataFrame([("dx", 1, 1, "a b~é/*_.-"), ("dy", 2, 1, None)],
                                  "did string, submit long, os int, adid string")
    urls = {r.did: r.url for r in pe.callback_urls(acts.unionByName(extra)).collect()}
    expected = {}
    for r in acts.unionByName(extra).collect():
        if r.adid is None or r.adid == "00000000-0000-0000-0000-000000000000":
            continue
        cb = quote_plus(r.adid, safe="*").replace("~", "%7E")
        expected[r.did] = (f"https://conv.example/track?event_type=7&event_time={r.submit * 1000}"
                           f"&callback={cb}")
    assert urls == expected and "dx" in urls


@pytest.mark.parametrize("job,sql", [
    (relay.relay_forward_job, relay.RELAY_FORWARD_SQL),
    (relay.relay_traffic_stats_job, relay.RELAY_TRAFFIC_STATS_SQL),
    (offsets.stream_offset_bounds_job, offsets.STREAM_OFFSET_BOUNDS_SQL),
    (pe.pack_screening_requests_job, pe.PACK_SCREENING_REQUESTS_SQL),
    (pe.pack_json_batches_job, pe.PACK_JSON_BATCHES_SQL),
    (pe.build_callbacks_job, pe.BUILD_CALLBACKS_SQL),
])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_exports_match_sql(spark, data_root, sf, job, sql):
    folder = f"{data_root}/{sf}"
    assert assert_same(job(spark, folder), folder, sql) > 0


def test_offset_repair_cases(spark):
    bounds = spark.createDataFrame([("t", p, 10, 20) for p in range(5)],
                                   "topic string, partition int, earliest long, latest long")
    saved = spark.createDataFrame([("t", 0, 5), ("t", 1, 15), ("t", 2, 20), ("t", 3, 25)],
                                  "topic string, partition int, offset long")
    got = {r.partition: r.start for r in offsets.start_offsets(bounds, saved).collect()}
    assert got == {0: 10, 1: 15, 2: 20, 3: 10, 4: 10}
    latest = {r.partition: r.start for r in offsets.start_offsets(bounds, saved, "latest").collect()}
    assert latest == {0: 20, 1: 15, 2: 20, 3: 20, 4: 20}


def _sequential_cut(sizes, max_records, max_bytes):
    out, batch, n, used = [], 0, 0, 0
    for size in sizes:
        if n and (n + 1 > max_records or used + size > max_bytes):
            batch, n, used = batch + 1, 0, 0
        out.append(batch)
        n += 1
        used += size
    return out


@pytest.mark.parametrize("chunk", [3, 4, 7, 1000])
def test_distributed_greedy_matches_sequential_cut(spark, chunk):
    import random
    rnd = random.Random(chunk)
    rows = []
    for topic in ("t1", "t2"):
        for i in range(rnd.randint(20, 60)):
            rows.append((topic, i, "x" * rnd.choice([1, 2, 5, 9, 14, 30])))
    df = spark.createDataFrame(rows, "topic string, queue_id int, s string")
    df = df.withColumn("record_index", F.lit(0))
    packed = netflow.pack_batches(df, order=["queue_id", "record_index"], max_records=3,
                                  max_bytes=25, schema=[("s", "string")], chunk=chunk)
    got = {}
    for r in packed.collect():
        got.setdefault(r.topic, {})[r.batch_no] = r.records
    for topic in ("t1", "t2"):
        sizes = [len(s) + 1 for t, _, s in sorted(x for x in rows if x[0] == topic)]
        cut = _sequential_cut(sizes, 3, 25)
        expected = {b: cut.count(b) for b in set(cut)}
        assert got[topic] == expected


def test_native_and_python_avro_encoders_agree(spark):
    import random
    from apptrail.records.unpack import encode_avro
    rnd = random.Random(7)
    schema = [("s", "string"), ("i", "int"), ("l", "long")]
    edge_longs = [0, -1, 1, 63, 64, -64, -65, 2**31 - 1, -2**31, 2**62, -2**63, 2**63 - 1]
    rows = []
    for n in range(200):
        text = "".join(rnd.choice(["a", "é", "中", "\u0000", " ", "😀"]) for _ in range(rnd.randint(0, 9)))
        rows.append((text, rnd.randint(-2**31, 2**31 - 1),
                     edge_longs[n] if n < len(edge_longs) else rnd.randint(-2**63, 2**63 - 1)))
    df = spark.createDataFrame(rows, "s string, i int, l long")
    got = [bytes(r.record) for r in encode_avro(df, schema).orderBy("l", "i", "s").collect()]
    ordered = sorted(rows, key=lambda r: (r[2], r[1], r[0]))
    expected = [wire.encode_avro_record({"s": s, "i": i, "l": v}, schema) for s, i, v in ordered]
    assert got == expected
    body = b"".join(expected)
    records, err = wire.decode_avro_body(body, schema)
    assert err is None and [(r["s"], r["i"], r["l"]) for r in records] == ordered


def _log_record_class():
    from google.protobuf import descriptor_pb2, descriptor_pool, message_factory
    fd = descriptor_pb2.FileDescriptorProto(name="applog_test.proto", package="applogtest",
                                            syntax="proto3")
    T = descriptor_pb2.FieldDescriptorProto

    def message(name, fields):
        m = fd.message_type.add(name=name)
        for fname, num, ftype, tname in fields:
            f = m.field.add(name=fname, number=num, type=ftype, label=T.LABEL_OPTIONAL)
            if tname:
                f.type_name = f".applogtest.{tname}"
    message("Uid", [("did", 1, T.TYPE_STRING, None), ("uuid", 2, T.TYPE_STRING, None),
                    ("adid", 3, T.TYPE_STRING, None)])
    message("Geo", [("city", 1, T.TYPE_STRING, None)])
    message("LogTime", [("submit", 1, T.TYPE_INT64, None)])
    message("Phone", [("os", 1, T.TYPE_INT32, None)])
    message("App", [("channel", 1, T.TYPE_STRING, None), ("app_name", 2, T.TYPE_INT32, None)])
    message("Record", [("uid", 1, T.TYPE_MESSAGE, "Uid"), ("event", 2, T.TYPE_INT32, None),
                       ("geo_info", 3, T.TYPE_MESSAGE, "Geo"),
                       ("log_time", 4, T.TYPE_MESSAGE, "LogTime"),
                       ("phone_meta", 5, T.TYPE_MESSAGE, "Phone"),
                       ("app_meta", 6, T.TYPE_MESSAGE, "App")])
    pool = descriptor_pool.DescriptorPool()
    pool.Add(fd)
    return message_factory.GetMessageClass(pool.FindMessageTypeByName("applogtest.Record"))


def test_log_decoder_agrees_with_protobuf_library():
    import random
    Record = _log_record_class()
    rnd = random.Random(11)
    expected, value = [], b""
    for _ in range(300):
        rec = Record()
        fields = dict(wire.LOG_DEFAULTS)
        if rnd.random() < 0.9:
            fields["did"] = rec.uid.did = rnd.choice(["", "3ce5b2c8f15c2a30", "ÄÖ-é", "A" * 40])
            fields["adid"] = rec.uid.adid = rnd.choice(["", "00000000-0000-0000-0000-000000000000"])
        fields["event"] = rec.event = rnd.choice([0, 4, 37, -5, 2**31 - 1])
        if rnd.random() < 0.7:
            fields["city"] = rec.geo_info.city = rnd.choice(["", "110101"])
        fields["submit"] = rec.log_time.submit = rnd.choice([0, 1710374400, -1, 2**62])
        fields["os"] = rec.phone_meta.os = rnd.choice([0, 1, 2, -2**31])
        fields["channel"] = rec.app_meta.channel = rnd.choice(["", "huawei", "promo,spring", "HuaWei "])
        fields["app_name"] = rec.app_meta.app_name = rnd.choice([0, 1, 3])
        body = rec.SerializeToString()
        value += wire.write_varint(len(body)) + body
        expected.append(fields)
    records, err = wire.decode_log_value(value)
    assert err is None and records == expected


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_archive_matches_sql(spark, data_root, sf):
    from apptrail.streaming import log_stream
    folder = f"{data_root}/{sf}"
    assert assert_same(log_stream.archive_messages_job(spark, folder), folder,
                       log_stream.ARCHIVE_MESSAGES_SQL) > 0


def test_decoders_never_raise_on_garbage():
    import random
    rnd = random.Random(3)
    good = _log_record("d1", 36, 1710374400, "huawei", "110000")
    avro_good = wire.encode_avro_record(
        {"C_TIME": "2024-03-01 00:00:00", "C_PCODE": "11", "C_NODEIP": 1, "C_PROTOCOL": 6,
         "C_SIP": 2, "C_DIP": 3, "C_DOMAIN": "a.example"}, NETFLOW_SCHEMA)
    # made-up corrupt values: random bytes, truncations and single-byte flips of good records
    samples = [bytes(rnd.getrandbits(8) for _ in range(rnd.randint(0, 64))) for _ in range(3000)]
    for base in (good, avro_good):
        samples += [base[:k] for k in range(len(base))]
        for _ in range(500):
            b = bytearray(base * 2)
            b[rnd.randrange(len(b))] = rnd.getrandbits(8)
            samples.append(bytes(b))
    for value in samples:
        records, err = wire.decode_log_value(value)
        assert err is None or isinstance(err[1], str)
        records, err = wire.decode_avro_body(value, NETFLOW_SCHEMA)
        assert err is None or isinstance(err[1], str)


def test_positions_with_a_hot_key(spark):
    from apptrail.operators.ranking import row_positions
    # a third of the rows share one order key
    df = spark.range(3000).select(
        F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id")).alias("k"),
        (F.col("id") % 2).cast("string").alias("g"))
    ranked = row_positions(df, ["k"], partition_by=["g"], slices=5)
    for r in ranked.groupBy("g").agg(F.count("*").alias("n"), F.count_distinct("pos").alias("d"),
                                     F.min("pos").alias("lo"), F.max("pos").alias("hi")).collect():
        assert r.n == r.d == r.hi + 1 and r.lo == 0
    # positions follow the order: every row of key 7 sits between smaller and larger keys
    rows = ranked.where(F.col("g") == "0").orderBy("pos").select("k").collect()
    keys = [r.k for r in rows]
    assert keys == sorted(keys)


def test_many_records_in_few_messages_come_in_small_batches():
    import tracemalloc

    import pyarrow as pa

    from apptrail.records import unpack
    # Made-up bodies: two messages of 500,000 one-byte records and a third that breaks off.
    batch = pa.record_batch({"id": [1, 2, 3], "body": [b"\x02" * 500_000, b"\x04" * 500_000, b"\x02\x80"]})
    schema = pa.schema([("id", pa.int64()), ("record_index", pa.int32()), ("n", pa.int64()), ("error", pa.string())])
    tracemalloc.start()
    rows = errors = 0
    for part in unpack._expand(iter([batch]), ["id"], "body", lambda body: wire.iter_avro_body(body, [("n", "long")]), ["n"], schema):
        assert part.num_rows <= unpack.BATCH_RECORDS
        rows += part.num_rows
        errors += part.num_rows - part.column("error").null_count
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (rows, errors) == (1_000_002, 1) and peak < 8 << 20
