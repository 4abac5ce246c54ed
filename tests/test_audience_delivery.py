import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from apptrail.plans import identity, metrics, netflow, push_delivery
from apptrail.records import wire
from apptrail.records.unpack import NETFLOW_SCHEMA
from apptrail.sources.tables import read_table
from tests.compare import assert_same


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, sql", [
    (identity.linked_account_risk_job, identity.LINKED_ACCOUNT_RISK_SQL),
    (push_delivery.push_send_list_job, push_delivery.PUSH_SEND_LIST_SQL),
    (push_delivery.push_send_times_job, push_delivery.PUSH_SEND_TIMES_SQL),
])
def test_jobs_match_sql(spark, data_root, sf, job, sql):
    folder = f"{data_root}/{sf}"
    assert assert_same(job(spark, folder), folder, sql) > 0


def test_worst_level_is_that_of_the_others(spark):
    # Made-up accounts: a to d share group g, where only a has the greatest level; e and f tie in h; i is alone.
    levels = {"a": 9, "b": 4, "c": None, "d": 4, "e": 7, "f": 7, "i": 3}
    groups = {"a": "g", "b": "g", "c": "g", "d": "g", "e": "h", "f": "h", "i": "i"}
    devices = spark.createDataFrame([(user, f"d{user}") for user in levels] * 2 + [("a", "NULL"), ("z", None)],
                                    "userid string, did string")
    linked = identity.linked_account_risk(
        devices, spark.createDataFrame([(f"d{user}", group) for user, group in groups.items()], "did string, group_id string"),
        spark.createDataFrame(list(levels.items()), "userid string, black_level int"))
    got = {row.userid: (row.devices, row.linked_users, row.linked_level) for row in linked.collect()}
    assert got == {"a": (4, 3, 4), "b": (4, 3, 9), "c": (4, 3, 9), "d": (4, 3, 9), "e": (2, 1, 7), "f": (2, 1, 7),
                   "i": (1, 0, None)}


def test_users_without_a_phone_stay_out_of_the_join(spark):
    users = spark.createDataFrame([(f"u{i}", None if i % 3 else f"p{i}", 1, 1) for i in range(9)],
                                  "userid string, phone_number string, last_date int, dt int")
    answers = spark.createDataFrame([("p0", '{"riskScore":5}'), (None, '{"riskScore":6}')], "mobile string, callresult string")
    risk = metrics.user_risk(users, answers, 1)
    joined = [line for line in risk._jdf.queryExecution().optimizedPlan().toString().splitlines()]
    below = joined[next(i for i, line in enumerate(joined) if "Join LeftOuter" in line) + 1:]
    assert "isnotnull(phone_number" in "".join(below[:3])
    assert Counter(row.risk_score for row in risk.collect()) == {None: 8, "5": 1}


def test_area_traffic_counts_every_record(spark, sf_mid):
    messages = read_table(spark, sf_mid, "relay_messages")
    counts, seen = Counter(), defaultdict(lambda: defaultdict(set))
    for row in messages.select("body").collect():
        for record in wire.decode_avro_body(bytes(row.body), NETFLOW_SCHEMA)[0] if row.body else ():
            key = (record["C_TIME"][:10], record["C_PCODE"], record["C_PROTOCOL"])
            counts[key] += 1
            for name in ("C_SIP", "C_DIP", "C_NODEIP"):
                seen[key][name].add(record[name])
            # bytes.lower() changes A to Z alone.
            seen[key]["C_DOMAIN"].add(record["C_DOMAIN"].encode().lower())
    wanted = {key: (n, *(len(seen[key][name]) for name in ("C_SIP", "C_DIP", "C_NODEIP", "C_DOMAIN")))
              for key, n in counts.items()}
    got = {tuple(row)[:3]: tuple(row)[3:] for row in netflow.netflow_area_traffic_job(spark, sf_mid).collect()}
    assert got == wanted


def test_send_times_without_a_log(spark, sf_small):
    clients, log = (read_table(spark, sf_small, name) for name in ("push_clients", "app_log"))
    rows = push_delivery.push_send_times(clients, log.limit(0)).collect()
    assert rows and all(row.send_hour is None and row.own_habit is False for row in rows)


def test_send_times_read_the_log_once(spark, sf_small):
    clients, log = (read_table(spark, sf_small, name) for name in ("push_clients", "app_log"))
    assert not set(log.inputFiles()) & set(push_delivery.push_send_times(clients, log).inputFiles())


def test_send_times_of_repeated_and_missing_devices(spark):
    # Made-up rows: a is used at 9 on two days and often at 7 on one; b once at 5 and once at 3; others have no id.
    hours = [("a", 1, 9), ("a", 2, 9), *[("a", 1, 7)] * 5, ("b", 1, 5), ("b", 2, 3), *[(None, 1, 1)] * 3, *[("", 1, 1)] * 3]
    log = spark.createDataFrame([(did, dt.datetime(2024, 3, day, hour, 30)) for did, day, hour in hours * 2],
                                "did string, arrival_ts timestamp").select(F.struct("did").alias("uid"), "arrival_ts")
    clients = spark.createDataFrame([("1", "a"), ("2", "a"), ("3", "b"), ("4", "c"), ("5", None), ("6", "")],
                                    "cid string, did string")
    got = {row.cid: (row.did, row.send_hour, row.own_habit) for row in push_delivery.push_send_times(clients, log).collect()}
    assert got == {"1": ("a", 9, True), "2": ("a", 9, True), "3": ("b", 3, True), "4": ("c", 9, False),
                   "5": (None, 9, False), "6": ("", 9, False)}


def test_new_domains_are_those_of_later_first_days(spark, sf_mid):
    days = defaultdict(lambda: defaultdict(list))
    for row in read_table(spark, sf_mid, "relay_messages").select("body").collect():
        for record in wire.decode_avro_body(bytes(row.body), NETFLOW_SCHEMA)[0] if row.body else ():
            days[record["C_DOMAIN"].encode().lower().decode()][record["C_TIME"][:10]].append(record)
    start = min(min(by_day) for by_day in days.values())
    wanted = {}
    for domain, by_day in days.items():
        day, records = min(by_day.items())
        if domain and day != start:
            wanted[domain] = (day, min(r["C_TIME"] for r in records), len(records),
                              len({r["C_SIP"] for r in records}), len({r["C_PCODE"] for r in records}))
    got = {tuple(row)[0]: tuple(row)[1:] for row in netflow.new_domains_job(spark, sf_mid).collect()}
    assert got == wanted and max(n for _, _, n, _, _ in got.values()) > 1
