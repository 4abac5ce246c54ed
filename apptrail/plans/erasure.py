"""Privacy erasure: what the warehouse holds about users who asked to be forgotten.

Each table is written anew without the rows to erase, by an anti join on the one id that tells whose
a row is. Devices and phones that a user shares with somebody who did not ask are kept.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.sinks import materialize
from ..sources.tables import valid_id

#: Tables that hold data about users, all of which an erasure covers.
PERSONAL_TABLES = ("registrations", "user_daily", "sign_ins", "account_devices", "device_daily", "push_clients",
                   "app_log", "risk_results", "user_cells")


def plain_phone(phone: Column) -> Column:
    """A phone number without surrounding spaces and then without one leading ``+86``; null when nothing is left."""
    return F.nullif(F.regexp_replace(F.trim(phone), r"^\+86", ""), F.lit(""))


def only_theirs(links: DataFrame, ids: DataFrame, name: str) -> DataFrame:
    """Values of ``name`` in ``links`` (with ``userid``) that belong to the given ids and to nobody else."""
    asked = ids.select("userid", F.lit(True).alias("asked"))
    return (links.distinct().join(asked, "userid", "left").groupBy(name)
            .agg(F.every(F.coalesce("asked", F.lit(False))).alias("asked")).where("asked").select(name))


def remaining_rows(tables: Mapping[str, DataFrame], ids: DataFrame) -> dict[str, DataFrame]:
    """The rows of each personal table that stay when the users of ``ids`` (column ``userid``) are erased."""
    ids = materialize(ids.select("userid").where(F.col("userid") != "").distinct(), "erased_users")
    bound = tables["account_devices"].where(valid_id(F.col("did"))).select("userid", "did")
    devices = materialize(only_theirs(bound, ids, "did"), "erased_devices")
    numbers = tables["user_daily"].select("userid", plain_phone(F.col("phone_number")).alias("phone"))
    phones = only_theirs(numbers.where("phone is not null"), ids, "phone")

    def without(name: str, owner: Column, erased: DataFrame) -> DataFrame:
        return tables[name].join(erased.toDF("erased_key"), owner == F.col("erased_key"), "left_anti")

    # A log row belongs to the user that was logged in, or else to the device.
    user, device = F.col("uid.uuid"), F.col("uid.did")
    log_owner = F.when(user != "", F.concat(F.lit("user:"), user)).otherwise(F.concat(F.lit("device:"), device))
    log_owners = ids.select(F.concat(F.lit("user:"), "userid")).union(devices.select(F.concat(F.lit("device:"), "did")))
    # A store key may be read both ways, so each is tried.
    profile_owner = F.when(F.col("row_key").startswith("user-"), F.substring("row_key", 6, 2**31 - 1))
    metric_owner = F.nullif(F.regexp_extract("row_key", r"(?s)^(.*)_[0-9]{8}\z", 1), F.lit(""))
    no_profile = without("user_cells", profile_owner, ids)
    return {
        "registrations": without("registrations", F.col("id"), ids),
        "user_daily": without("user_daily", F.col("userid"), ids),
        "sign_ins": without("sign_ins", F.col("userid"), ids),
        "account_devices": without("account_devices", F.col("userid"), ids),
        "device_daily": without("device_daily", device, devices),
        "push_clients": without("push_clients", F.col("did"), devices),
        "app_log": without("app_log", log_owner, log_owners),
        "risk_results": without("risk_results", plain_phone(F.col("mobile")), phones),
        "user_cells": no_profile.join(ids.toDF("erased_key"), metric_owner == F.col("erased_key"), "left_anti"),
    }


def erase_users(tables: Mapping[str, DataFrame], ids: DataFrame, output: str) -> DataFrame:
    """Write what remains of each personal table to ``<output>/<table>.parquet``; returns the numbers of rows.

    ``output`` must hold none of these tables yet. The result has ``(table_name, erased, kept)`` for every
    table. Both numbers come from the files themselves, so a repeated task cannot change them. Erasing
    the same users again from what was written erases nothing.
    """
    spark = ids.sparkSession
    report = []
    for name, rows in remaining_rows(tables, ids).items():
        path = f"{output}/{name}.parquet"
        rows.write.parquet(path)
        kept = spark.read.schema(rows.schema).parquet(path).count()
        report.append((name, tables[name].count() - kept, kept))
    return spark.createDataFrame(report, "table_name string, erased long, kept long")
