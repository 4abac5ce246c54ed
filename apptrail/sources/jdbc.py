"""Relational database import and export over JDBC.

Imports read in parallel: a numeric split column uses Spark's ``column/lowerBound/
upperBound/numPartitions``; a text split column, which Spark's JDBC reader does not accept as
a partition column, is split with one predicate per key range. Rows whose split column is null
get their own predicate, so no row is lost whatever the number of splits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def _quote(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def range_predicates(column: str, boundaries: Sequence[str]) -> list[str]:
    """Predicates covering every row exactly once: ranges split at ``boundaries``, plus the null rows.

    Databases order text in their own ways, often without regard to case. So a range is what lies
    below its boundary and not below any earlier one, which no order can make overlap or leave gaps.
    """
    bounds = sorted(set(boundaries))
    above = [f"{column} >= {_quote(bound)}" for bound in bounds]
    preds = [" AND ".join([*above[:i], f"{column} < {_quote(bound)}"]) for i, bound in enumerate(bounds)]
    return [*preds, " AND ".join(above) or f"{column} IS NOT NULL", f"{column} IS NULL"]


def import_table(spark: SparkSession, url: str, table: str, columns: Sequence[str],
                 split_column: str, boundaries: Sequence[str], properties: dict) -> DataFrame:
    """Read ``columns`` of ``table`` in parallel ranges of a text ``split_column``."""
    cols = ", ".join(columns)
    query = f"(SELECT {cols} FROM {table}) src"
    return spark.read.jdbc(url, query, predicates=range_predicates(split_column, boundaries),
                           properties=properties)


def import_query(spark: SparkSession, url: str, query: str, properties: dict,
                 split_column: str | None = None, bounds_query: str | None = None,
                 partitions: int = 4) -> DataFrame:
    """Import the result of a source-side query, split on a numeric column whose bounds come
    from ``bounds_query`` (``SELECT min, max``). The bounds only split the work."""
    src = f"({query}) q"
    if split_column is None or bounds_query is None:
        return spark.read.jdbc(url, src, properties=properties)
    lo, hi = spark.read.jdbc(url, f"({bounds_query}) b", properties=properties).first()
    return spark.read.jdbc(url, src, column=split_column, lowerBound=int(lo),
                           upperBound=int(hi) + 1, numPartitions=partitions,
                           properties=properties)


def append_table(df: DataFrame, url: str, table: str, properties: dict) -> None:
    """Append rows to a database table (created by the writer when missing)."""
    df.write.jdbc(url, table, mode="append", properties=properties)
