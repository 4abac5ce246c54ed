import pytest

from apptrail.plans import store
from tests.compare import assert_same


@pytest.mark.parametrize("job,sql", [
    (store.compact_cells_job, store.COMPACT_CELLS_SQL),
    (store.cells_to_rows_job, store.CELLS_TO_ROWS_SQL),
    (store.lookup_rows_json_job, store.LOOKUP_ROWS_JSON_SQL),
    (store.lookup_cells_job, store.LOOKUP_CELLS_SQL),
    (store.scan_cells_job, store.SCAN_CELLS_SQL),
    (store.delete_cells_job, store.DELETE_CELLS_SQL),
    (store.delete_matching_job, store.DELETE_MATCHING_SQL),
])
def test_store_jobs_match_sql(spark, sf_mid, job, sql):
    assert assert_same(job(spark, sf_mid), sf_mid, sql) > 0


def test_put_get_delete_scenario(spark):
    from pyspark.sql import functions as F
    from apptrail.operators import cells
    # Two users put, a third added then deleted; the newest put of a cell wins.
    puts = [("user-001", "information", "username", "ann", 1),
            ("user-001", "contact", "phone", "111", 1),
            ("user-002", "information", "username", "bob", 1),
            ("user-001", "information", "username", "anna", 2),
            ("user-003", "information", "username", "tmp", 3)]
    st = spark.createDataFrame(puts, "row_key string, family string, qualifier string, "
                                     "value string, version long")
    after = cells.delete_rows(st, spark.createDataFrame([("user-003",)], "row_key string"))
    view = {r.row_key: r.json for r in cells.rows_as_json(
        after, spark.createDataFrame([("user-001",), ("user-003",), ("user-009",)], "row_key string"))
        .collect()}
    assert view["user-001"] == '{"id":"user-001","phone":"111","username":"anna","isHit":"true"}'
    assert view["user-003"] == '{"id":"user-003","isHit":"false"}'
    assert view["user-009"] == '{"id":"user-009","isHit":"false"}'
    scanned = [r.row_key for r in cells.scan(st, "user-001", "user-003").collect()]
    assert scanned == ["user-001", "user-001", "user-002"]
    compacted = cells.compact(st)
    assert cells.compact(compacted).exceptAll(compacted).count() == 0
    assert compacted.where(F.col("qualifier") == "username").count() == 3


def test_lookup_miss_forms(spark):
    from apptrail.operators import cells
    store = spark.createDataFrame([("user-1", "information", "age", "30", 1),
                                   ("user-1", "contact", "age", "31", 1)],
                                  "row_key string, family string, qualifier string, "
                                  "value string, version long")
    keys = spark.createDataFrame([("user-1",), ("user-2",)], "row_key string")

    def view(**kw):
        return {r.row_key: r.json for r in cells.rows_as_json(store, keys, **kw).collect()}
    # the same qualifier in two families: the greater family name wins
    assert view()["user-1"] == '{"id":"user-1","age":"30","isHit":"true"}'
    assert view(miss="null")["user-2"] is None
    assert view(miss="id")["user-2"] == '{"id":"user-2"}'
    assert view(hit_field=None)["user-1"] == '{"id":"user-1","age":"30"}'
