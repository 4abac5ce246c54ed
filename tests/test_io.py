import os
from collections import Counter

import duckdb
import pytest

from apptrail.operators.components import min_label_components
from apptrail.plans import identity
from apptrail.sources import blobs, catalog, delimited, jdbc
from tests.compare import assert_same


@pytest.mark.parametrize("job,sql", [
    (identity.identity_groups_job, identity.IDENTITY_GROUPS_SQL),
    (identity.screen_blacklist_job, identity.SCREEN_BLACKLIST_SQL),
    (catalog.sql_query_job, catalog.DAILY_EVENTS_SQL),
    (delimited.export_delimited_job, delimited.EXPORT_DELIMITED_SQL),
])
def test_io_jobs_match_sql(spark, sf_mid, job, sql):
    assert assert_same(job(spark, sf_mid), sf_mid, sql) > 0


def test_components_chain_and_star(spark):
    # a long chain, a star and a lone node
    chain = [(f"c{i:02d}", f"h{i}") for i in range(20)] + [(f"c{i + 1:02d}", f"h{i}") for i in range(20)]
    star = [(f"s{i}", "hub") for i in range(30)]
    edges = spark.createDataFrame(chain + star, "did string, hub string")
    nodes = edges.select("did").union(spark.createDataFrame([("z",)], "did string"))
    got = {r.did: r.group_id for r in min_label_components(nodes, edges).collect()}
    assert all(got[f"c{i:02d}"] == "c00" for i in range(21))
    assert all(got[f"s{i}"] == "s0" for i in range(30))
    assert got["z"] == "z"


def test_delimited_round_trip_with_odd_fields(spark, scratch):
    # made-up rows: empty text, a null, a trailing space, a non-ASCII name
    rows = [("u1", "", 1, 20240301), ("u2", None, None, 20240302), ("u3", "138 ", -5, 20240303),
            ("ü", "x\\y", 0, 1)]
    schema = [("userid", "string"), ("phone_number", "string"), ("last_date", "int"), ("dt", "int")]
    df = spark.createDataFrame(rows, "userid string, phone_number string, last_date int, dt int")
    path = os.path.join(scratch, "text")
    lines = sorted(r.line for r in delimited.export_delimited(df, path).collect())
    assert "u2\t\\N\t\\N\t20240302" in lines and "u1\t\t1\t20240301" in lines
    back = delimited.load_delimited(spark, path, schema, output=os.path.join(scratch, "loaded"))
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


def test_load_fails_on_bad_number(spark, scratch):
    path = os.path.join(scratch, "bad")
    spark.createDataFrame([("a\t1",), ("b\t 2",)], "value string").write.text(path)
    out = os.path.join(scratch, "out")
    with pytest.raises(Exception):
        delimited.load_delimited(spark, path, [("k", "string"), ("n", "int")], output=out)
    assert not os.path.exists(os.path.join(out, "_SUCCESS"))


def test_extra_and_missing_fields(spark):
    lines = spark.createDataFrame([("a\t1\textra",), ("b",)], "line string")
    got = delimited.parse_lines(lines, [("k", "string"), ("n", "int")]).collect()
    assert [tuple(r) for r in got] == [("a", 1), ("b", None)]


def test_blob_round_trip(spark, scratch):
    src = os.path.join(scratch, "files")
    data = [("empty.bin", b""), ("a.bin", bytes(range(256))), ("b.bin", b"\x00" * 5)]
    blobs.write_blob_files(spark.createDataFrame(data, "name string, myfile binary"), src)
    table = blobs.read_blobs(spark, src)
    assert {r.name: bytes(r.myfile) for r in table.collect()} == dict(data)
    names = spark.createDataFrame([("a.bin",), ("missing.bin",), ("empty.bin",)], "name string")
    out = os.path.join(scratch, "out")
    written = {r.name: r.bytes for r in blobs.extract_blobs(spark, table, names, out).collect()}
    assert written == {"a.bin": 256, "empty.bin": 0}
    with open(os.path.join(out, "a.bin"), "rb") as f:
        assert f.read() == bytes(range(256))


def test_range_predicates_cover_every_row_once(spark, sf_mid):
    clients = spark.read.parquet(f"{sf_mid}/push_clients.parquet")
    clients.createOrReplaceTempView("clients_src")
    total = clients.count()
    for bounds in ([], ["8"], ["4", "8", "C", "c"], ["0", "5", "9", "A", "F", "a", "f"]):
        parts = [spark.sql(f"SELECT * FROM clients_src WHERE {p}")
                 for p in jdbc.range_predicates("did", bounds)]
        union = parts[0]
        for p in parts[1:]:
            union = union.unionByName(p)
        assert union.count() == total
        assert union.exceptAll(clients).count() == 0 and clients.exceptAll(union).count() == 0


@pytest.mark.parametrize("order", ["BINARY", "NOCASE"])
def test_ranges_are_disjoint_in_the_database_s_own_order(order):
    # Made-up keys; sorted by bytes, the boundaries are in another order than without regard to case.
    keys = ["a1", "A1", "B", "b", "c", "Cc", "z", "", "'", None, "é"]
    with duckdb.connect() as db:
        db.execute(f"CREATE TABLE src (k VARCHAR{'' if order == 'BINARY' else ' COLLATE NOCASE'})")
        db.executemany("INSERT INTO src VALUES (?)", [(key,) for key in keys])
        for bounds in ([], ["B", "a"], ["B", "a", "b", "'", "C"]):
            found = [row[0] for p in jdbc.range_predicates("k", bounds) for row in db.execute(f"SELECT k FROM src WHERE {p}").fetchall()]
            assert Counter(found) == Counter(keys)


def test_caller_sql_leaves_the_session_s_views_alone(spark):
    spark.range(3).createOrReplaceTempView("mine")
    rows = catalog.run_sql(spark, "SELECT count(*) AS n FROM mine JOIN theirs USING (id) WHERE id >= :least",
                           {"mine": spark.range(9), "theirs": spark.range(7)}, {"least": 2})
    assert rows.first().n == 5 and spark.table("mine").count() == 3
    assert not spark.catalog.tableExists("theirs")
    with pytest.raises(Exception, match="absent"):
        catalog.run_sql(spark, "SELECT absent FROM mine", {"mine": spark.range(9)})
    assert spark.table("mine").count() == 3


def test_census_lists_chosen_tables(spark, scratch):
    spark.sql(f"CREATE DATABASE census_test LOCATION '{scratch}/db'")
    for name, rows, chosen in (("few", 3, "yes"), ("none", 0, "yes"), ("other", 5, "no"), ("broken", 4, "yes")):
        spark.range(rows).union(spark.range(rows)).write.parquet(f"{scratch}/{name}")
        spark.sql(f"CREATE TABLE census_test.{name} (id LONG) USING parquet LOCATION '{scratch}/{name}' "
                  f"TBLPROPERTIES ('listed' = '{chosen}')")
    files = {name: [f"{scratch}/{name}/{f}" for f in os.listdir(f"{scratch}/{name}") if f.startswith("part-")]
             for name in ("few", "none", "broken")}
    for path in files["broken"]:
        with open(path, "wb") as f:  # made-up damage: no Parquet file, so counting fails
            f.write(b"x" * 100)
    stale = spark.createDataFrame([("census_test.few", 99, 99), ("elsewhere.t", 1, 2)], catalog.CENSUS_SCHEMA)
    census = catalog.update_census(spark, stale, "census_test", f"{scratch}/census", key="listed", value="yes")
    size = {name: sum(os.path.getsize(path) for path in paths) for name, paths in files.items()}
    assert sorted(tuple(row) for row in census.collect()) == [
        ("census_test.broken", -1, size["broken"]), ("census_test.few", 6, size["few"]),
        ("census_test.none", 0, size["none"]), ("elsewhere.t", 1, 2)]
