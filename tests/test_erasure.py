from pyspark.sql import functions as F

from apptrail.plans.erasure import PERSONAL_TABLES, erase_users
from apptrail.sources.tables import read_table


def made_up_tables(spark):
    """Users 1 and 2 ask for erasure, 3 does not; device d1 is theirs alone, d2 is shared with 3."""
    def table(schema, *rows):
        return spark.createDataFrame(list(rows), schema)

    def nested(df, **structs):
        return df.select(*(F.struct(*fields).alias(name) for name, fields in structs.items()), "n")

    return {
        "registrations": table("id string, create_time string", ("1", "t"), ("2", "t"), ("3", "t"), ("", "t")),
        "user_daily": table("userid string, phone_number string", ("1", "100 "), ("2", "100"), ("2", "200"), ("3", " +86200"),
                            ("3", None), ("2", "+86"), ("1", None)),
        "sign_ins": table("userid string", ("1",), ("3",), ("3",)),
        "account_devices": table("userid string, did string", ("1", "d1"), ("2", "d1"), ("2", "d2"), ("3", "d2"), ("1", "NULL"),
                                 ("1", None), ("3", "d3")),
        "device_daily": nested(table("did string, n int", ("d1", 1), ("d1", 1), ("d2", 2), (None, 3), ("NULL", 4)), uid=["did"]),
        "push_clients": table("cid string, did string", ("a", "d1"), ("b", "d2"), ("c", None), ("d", "NULL")),
        # Erased: 1 and 2, by their user; 3 and 4, logged out on d1. A user that did not ask keeps row 5 on d1.
        "app_log": nested(table("uuid string, did string, n int", ("1", "d2", 1), ("2", None, 2), ("", "d1", 3), (None, "d1", 4),
                                ("3", "d1", 5), ("", "d2", 6), (None, None, 7), (None, None, 7)), uid=["uuid", "did"]),
        "risk_results": table("mobile string", ("100",), ("+86100",), (" +86100 ",), ("+86+86100",), ("200",), ("",), ("+86",), (None,)),
        "user_cells": table("row_key string", ("user-1",), ("1_20240301",), ("user-3",), ("3_20240301",), ("1_2024030",),
                            ("user-1_20240301",), ("user-",), ("_20240301",), ("1",)),
    }


def test_only_what_the_users_own_is_erased(spark, scratch):
    tables = made_up_tables(spark)
    ids = spark.createDataFrame([("1",), ("2",), ("2",), ("",)], "userid string")
    report = {row.table_name: (row.erased, row.kept) for row in erase_users(tables, ids, f"{scratch}/once").collect()}
    assert report == {"registrations": (2, 2), "user_daily": (5, 2), "sign_ins": (1, 2), "account_devices": (5, 2),
                      "device_daily": (2, 3), "push_clients": (1, 3), "app_log": (4, 4), "risk_results": (3, 5),
                      "user_cells": (2, 7)}
    left = {name: read_table(spark, f"{scratch}/once", name) for name in PERSONAL_TABLES}
    assert sorted(row.n for row in left["app_log"].collect()) == [5, 6, 7, 7]
    assert {row.row_key for row in left["user_cells"].collect()} == {
        "user-3", "3_20240301", "1_2024030", "user-1_20240301", "user-", "_20240301", "1"}
    assert all(left[name].schema == tables[name].schema for name in PERSONAL_TABLES if name not in ("device_daily", "app_log"))
    again = erase_users(left, ids, f"{scratch}/twice").collect()
    assert {row.table_name: (row.erased, row.kept) for row in again} == {name: (0, kept) for name, (_, kept) in report.items()}


def test_nobody_asked(spark, scratch):
    ids = spark.createDataFrame([], "userid string")
    assert all(row.erased == 0 for row in erase_users(made_up_tables(spark), ids, scratch).collect())
