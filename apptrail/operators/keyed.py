"""Keyed-table operations as DataFrame transforms.

Parquet tables have no in-place ``UPDATE``/``DELETE``/``MERGE``; each operation returns the new
table as a DataFrame, which the caller writes to a new location. All are joins on the declared
key, so Spark shuffles both sides on the key (or broadcasts a side it has measured as small).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def upsert(target: DataFrame, changes: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Replace target rows whose key appears in ``changes`` and add the new keys."""
    keys = _keys(key)
    kept = target.join(changes.select(*keys), keys, "left_anti")
    return kept.unionByName(changes.select(*target.columns))


def insert_ignore(target: DataFrame, rows: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Rows to append: the first row per new key, skipping keys already in ``target``.

    Returns only the rows to append, so the caller can append them to the target table.
    """
    keys = _keys(key)
    return rows.dropDuplicates(keys).join(target.select(*keys), keys, "left_anti")


def update_columns(target: DataFrame, changes: DataFrame, key: str,
                   columns: Mapping[str, str]) -> DataFrame:
    """Set chosen columns on rows whose key has a change; insert nothing.

    ``changes`` holds one row per key; ``columns`` maps a target column to the change column
    that replaces it. Rows with a null key or without a change keep their values.
    """
    renamed = changes.select(F.col(key).alias("__key"),
                             *[F.col(src).alias(f"__new_{dst}") for dst, src in columns.items()],
                             F.lit(True).alias("__hit"))
    joined = target.join(renamed, target[key] == renamed["__key"], "left")
    out = []
    for c in target.columns:
        if c in columns:
            out.append(F.when(F.col("__hit"), F.col(f"__new_{c}")).otherwise(target[c]).alias(c))
        else:
            out.append(target[c])
    return joined.select(*out)


def like_match(c: Column, pattern: str, escape: str = "\\") -> Column:
    """Case-sensitive SQL ``LIKE`` over the whole text, with an explicit escape character."""
    return F.like(c, F.lit(pattern), F.lit(escape))


def delete_matching(table: DataFrame, key: str, pattern: str, escape: str = "\\") -> DataFrame:
    """Drop rows whose key matches a ``LIKE`` pattern; a null key never matches and stays."""
    return table.where(~F.coalesce(like_match(F.col(key), pattern, escape), F.lit(False)))


def membership(ids: DataFrame, sets: DataFrame, names: Sequence[str],
               id_col: str = "did") -> DataFrame:
    """Test every id against every named set.

    ``sets`` holds ``(set_name, <id_col>)`` rows. The result has one row per id and name in
    ``names`` with ``member`` true when the id is in that set. The names are spread over the ids
    with ``explode`` of an array rather than a cross join, and membership is one left join on
    ``(set_name, id)``.
    """
    pairs = ids.select(id_col).distinct().select(
        id_col, F.explode(F.array(*[F.lit(n) for n in names])).alias("set_name"))
    members = sets.select("set_name", id_col).distinct().withColumn("member", F.lit(True))
    return (pairs.join(members, ["set_name", id_col], "left")
            .select(id_col, "set_name", F.coalesce("member", F.lit(False)).alias("member")))
