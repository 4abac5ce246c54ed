"""Wide-column store as a table of cell puts.

A store is a DataFrame ``(row_key, family, qualifier, value, version)``: one row per put.
A cell is ``(row_key, family, qualifier)``; its value is the put with the greatest version,
ties broken by the greatest value as text. Every operation here is a bulk DataFrame transform
that returns a new store or a view of one; Spark's writers persist the result.

Compaction is a ``groupBy`` on the cell with a ``max`` over ``struct(version, value)``: the
aggregate is partial (map-side), so a row with very many puts is combined before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import json_string

CELL = ["row_key", "family", "qualifier"]
STORE_COLUMNS = ["row_key", "family", "qualifier", "value", "version"]


def compact(store: DataFrame) -> DataFrame:
    """Keep only the winning put of every cell."""
    winner = F.max(F.struct(F.col("version"), F.col("value"))).alias("w")
    return (store.groupBy(*CELL).agg(winner)
            .select(*CELL, F.col("w.value").alias("value"), F.col("w.version").alias("version")))


def put(store: DataFrame, puts: DataFrame) -> DataFrame:
    """Merge new puts into a store; the newest put of each cell wins."""
    return compact(store.select(*STORE_COLUMNS).unionByName(puts.select(*STORE_COLUMNS)))


def rows_to_cells(rows: DataFrame, row_key: Column, family: str,
                  qualifiers: Mapping[str, Column], version: Column) -> DataFrame:
    """Turn columns of a row table into text cells under one family.

    Null keys and null values write no cell, so merging the result never erases a stored value.
    """
    entries = F.array(*[F.struct(F.lit(q).alias("qualifier"), c.cast("string").alias("value"))
                        for q, c in qualifiers.items()])
    return (rows.select(row_key.alias("row_key"), version.alias("version"),
                        F.explode(entries).alias("e"))
            .where(F.col("row_key").isNotNull() & F.col("e.value").isNotNull())
            .select("row_key", F.lit(family).alias("family"), F.col("e.qualifier").alias("qualifier"),
                    F.col("e.value").alias("value"), "version"))


def pivot_cells(cells: DataFrame, columns: Mapping[str, tuple[str, str]]) -> DataFrame:
    """One row per ``row_key`` with chosen cells as columns; absent cells give null.

    ``columns`` maps an output name to ``(family, qualifier)``. The input must already be
    compacted (one value per cell). The pivot is a conditional aggregate, which Spark combines
    map-side, instead of a ``pivot`` that would first collect the distinct qualifiers.
    Every row of the input gives a row, even when none of the chosen cells is present.
    """
    aggs = [F.max(F.when((F.col("family") == fam) & (F.col("qualifier") == q), F.col("value")))
            .alias(name) for name, (fam, q) in columns.items()]
    return cells.groupBy("row_key").agg(*aggs)


def lookup(store: DataFrame, requests: DataFrame) -> DataFrame:
    """Latest value of each requested ``(row_key, family, qualifier)``, null when absent."""
    wanted = requests.select(*CELL)
    hits = compact(store.join(wanted.distinct(), CELL, "left_semi"))
    return wanted.join(hits.select(*CELL, "value"), CELL, "left")


def scan(store: DataFrame, start: str | None = None, end: str | None = None,
         ordered: bool = True) -> DataFrame:
    """Latest cells of rows with ``start <= row_key < end``, compared as bytes.

    Spark compares strings by their UTF-8 bytes, so the bounds behave like a byte-ordered
    key range. With ``ordered`` the result is sorted by ``(row_key, family, qualifier)``.
    """
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("row_key") >= F.lit(start))
    if end is not None:
        cond = cond & (F.col("row_key") < F.lit(end))
    out = compact(store.where(cond))
    return out.orderBy(*CELL) if ordered else out


def delete_rows(store: DataFrame, keys: DataFrame) -> DataFrame:
    """Remove every put of the rows whose ``row_key`` is in ``keys``."""
    return store.join(keys.select("row_key").where(F.col("row_key").isNotNull()), "row_key",
                      "left_anti")


def delete_columns(store: DataFrame, columns: Iterable[tuple[str, str]]) -> DataFrame:
    """Remove every put of the given ``(family, qualifier)`` columns from all rows."""
    drop = F.lit(False)
    for fam, q in columns:
        drop = drop | ((F.col("family") == fam) & (F.col("qualifier") == q))
    return store.where(~F.coalesce(drop, F.lit(False)))


def rows_as_json(store: DataFrame, keys: DataFrame, id_field: str = "id",
                 hit_field: str | None = "isHit", miss: str = "flag") -> DataFrame:
    """Each key's row as one flat JSON object.

    Families are dropped; when one qualifier appears under two families the greater family
    name wins. Members are the key as ``id_field``, the qualifiers in ascending order with their
    latest values, then ``hit_field`` as the text ``"true"`` (omitted when ``hit_field`` is
    None). A key with no cells gives, by ``miss``: ``'flag'`` the id and ``"false"``,
    ``'null'`` a null, or ``'id'`` an object holding only the id.
    """
    wanted = keys.select("row_key").distinct()
    cells = compact(store.join(wanted, "row_key", "left_semi"))
    by_qualifier = (cells.groupBy("row_key", "qualifier")
                    .agg(F.max(F.struct("family", "value")).alias("w"))
                    .select("row_key", "qualifier", F.col("w.value").alias("value")))
    members = (by_qualifier
               .select("row_key", F.struct("qualifier", "value").alias("m"))
               .groupBy("row_key")
               .agg(F.array_sort(F.collect_list("m")).alias("members")))
    body = F.array_join(F.transform(
        F.col("members"),
        lambda m: F.concat(json_string(m["qualifier"]), F.lit(":"), json_string(m["value"]))), ",")
    key_json = F.concat(F.lit('{"%s":' % id_field), json_string(F.col("row_key")))
    hit_tail = F.lit(',"%s":"true"}' % hit_field if hit_field else "}")
    if miss == "flag":
        missed = F.concat(key_json, F.lit(',"%s":"false"}' % (hit_field or "isHit")))
    elif miss == "null":
        missed = F.lit(None).cast("string")
    elif miss == "id":
        missed = F.concat(key_json, F.lit("}"))
    else:
        raise ValueError("miss must be 'flag', 'null' or 'id'")
    json = F.when(F.col("members").isNull(), missed).otherwise(
        F.concat(key_json, F.lit(","), body, hit_tail))
    return wanted.join(members, "row_key", "left").select("row_key", json.alias("json"))


def metric_key(user: Column, day: Column | str) -> Column:
    """Row key ``<userid>_<yyyyMMdd>`` of a metric row."""
    day_col = F.lit(str(day)) if isinstance(day, (str, int)) else day.cast("string")
    return F.concat(user, F.lit("_"), day_col)


def profile_key(user: Column) -> Column:
    """Row key ``user-<userid>`` of a profile row."""
    return F.concat(F.lit("user-"), user)
