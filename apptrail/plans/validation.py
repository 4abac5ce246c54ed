"""Typed views of text data: screening-answer validation, strict text coercion and table
replacement from a column list.

Strict coercion differs from a Spark ``CAST``: a cast accepts ``' 6 '`` as 6 and ``'yes'`` as
true, while the rules here accept only an optional sign followed by digits for integers and
only ``true`` (any case) as true, and report every other value as a failure.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.json_fields import is_object, top_level_int
from ..session import new_work_dir
from ..sources.sinks import write_parquet
from ..sources.tables import read_table

INT_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def validate_answers(risk_results: DataFrame) -> DataFrame:
    """Each answer with ``valid`` (a JSON object) and its integer risk score and black level."""
    valid = is_object(F.col("callresult"))
    return risk_results.select(
        "mobile", valid.alias("valid"),
        F.when(valid, top_level_int(F.col("callresult"), "riskScore")).alias("risk_score"),
        F.when(valid, top_level_int(F.col("callresult"), "blackLevel")).alias("black_level"))


def coerce_value(text: Column, type_name: str) -> tuple[Column, Column]:
    """``(value, failed)`` of strict text-to-type conversion.

    ``type_name`` is a type name or, for a union, a list of member type names (the value of a
    union is returned as text). Null stays null. For string and binary, ``''`` and ``'null'`` stay text; for other types
    they become null. A value that does not parse is null with ``failed`` true.
    """
    if isinstance(type_name, (list, tuple)):
        return _coerce_union(text, type_name)
    t = type_name.lower()
    if t in ("string", "str"):
        return text, F.lit(False)
    if t in ("binary", "bytes"):
        return F.encode(text, "UTF-8"), F.lit(False)
    empty = text.isNull() | text.isin("", "null")
    if t in ("int", "integer", "long", "bigint"):
        spark_type = "int" if t in ("int", "integer") else "bigint"
        parsed = F.when(text.rlike(INT_PATTERN), text.try_cast(spark_type))
    elif t in ("float", "double"):
        parsed = F.when(text.rlike(DECIMAL_PATTERN), text.try_cast(t))
    elif t in ("boolean", "bool"):
        parsed = F.lower(text) == "true"
    else:
        raise ValueError(f"unsupported type {type_name}")
    value = F.when(~empty, parsed)
    failed = ~empty & parsed.isNull()
    return value, failed


def _coerce_union(text: Column, members) -> tuple[Column, Column]:
    """A union takes its first member with a non-null result; a member whose parse fails
    stops the search with a failure instead of falling through to the next member."""
    value, failed = F.lit(None), F.lit(False)
    decided = F.lit(False)
    for member in members:
        if str(member).lower() == "null":
            continue
        v, f = coerce_value(text, member)
        take = ~decided & (v.isNotNull() | f)
        value = F.when(take & ~f, v.cast("string")).otherwise(value)
        failed = F.when(take, f).otherwise(failed)
        decided = decided | v.isNotNull() | f
    return value, failed


def coerce_to_schema(df: DataFrame, schema: Sequence[tuple[str, str]]) -> DataFrame:
    """Convert text columns to schema types; ``error`` is true when any field failed."""
    cols, failures = [], []
    for name, type_name in schema:
        value, failed = coerce_value(F.col(name), type_name)
        cols.append(value.alias(name))
        failures.append(failed)
    error = F.lit(False)
    for f in failures:
        error = error | f
    return df.select(*cols, error.alias("error"))


def cast_text(text: Column, type_name: str, time_format: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Lenient conversion used when replacing a table: trimmed numbers, UTC timestamps,
    null when the text does not parse."""
    t = type_name.lower()
    if t == "timestamp":
        return F.try_to_timestamp(F.concat(text, F.lit(" +00:00")), F.lit(time_format + " XXX"))
    if t in ("int", "bigint", "long", "double", "float", "boolean", "date"):
        return F.trim(text).try_cast(t)
    return text.cast(t)


def replace_table(spark: SparkSession, df: DataFrame, table: str,
                  schema: Sequence[tuple[str, str]], fmt: str = "parquet") -> DataFrame:
    """Recreate ``table``, if present or not, from ``df`` cast to the given columns.

    The rows are first written to a table beside it, ``<table>_new``, which then takes its place. A
    failed write leaves the old table as it was, and ``df`` may read from it.
    """
    typed = df.select(*[cast_text(F.col(n), t).alias(n) for n, t in schema])
    typed.write.format(fmt).mode("overwrite").saveAsTable(f"{table}_new")
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(f"ALTER TABLE {table}_new RENAME TO {table}")
    return spark.table(table)


# --- jobs ---------------------------------------------------------------------------------------

def validate_risk_results_job(spark: SparkSession, folder: str) -> DataFrame:
    """Screening answers validated and parsed; valid rows and quarantined rows are written apart."""
    checked = validate_answers(read_table(spark, folder, "risk_results"))
    out = new_work_dir(spark, "risk_results_checked")
    clean = write_parquet(checked.where(F.col("valid")), f"{out}/clean")
    quarantine = write_parquet(checked.where(~F.col("valid")), f"{out}/quarantine")
    return clean.unionByName(quarantine)


SIGN_IN_TEXT_SCHEMA = [("userid", "string"), ("last_modify_time", "string"), ("sign_count", "int")]
SIGN_IN_TABLE_SCHEMA = [("userid", "string"), ("last_modify_time", "timestamp"),
                        ("sign_count", "int")]


def coerce_to_schema_job(spark: SparkSession, folder: str) -> DataFrame:
    """Sign-ins with the streak converted strictly to an int and a failure flag."""
    return coerce_to_schema(read_table(spark, folder, "sign_ins"), SIGN_IN_TEXT_SCHEMA)


def replace_table_job(spark: SparkSession, folder: str, database: str = "apptrail_work") -> DataFrame:
    """Sign-ins cast to a typed columnar table that replaces any table of that name."""
    location = new_work_dir(spark, "warehouse")
    db = f"{database}_{location.rsplit('-', 1)[-1]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{location}'")
    return replace_table(spark, read_table(spark, folder, "sign_ins"), f"{db}.sign_ins",
                         SIGN_IN_TABLE_SCHEMA)


# --- reference SQL (DuckDB) -----------------------------------------------------------------------

_INT_MEMBER = """
CASE WHEN json_type(callresult, '$.{m}') IN ('UBIGINT', 'BIGINT')
       THEN TRY_CAST(json_extract_string(callresult, '$.{m}') AS INTEGER)
     WHEN json_type(callresult, '$.{m}') = 'VARCHAR'
          AND regexp_full_match(json_extract_string(callresult, '$.{m}'), '[0-9]+')
       THEN TRY_CAST(json_extract_string(callresult, '$.{m}') AS INTEGER) END
"""

VALIDATE_RISK_RESULTS_SQL = f"""
WITH p AS (SELECT mobile, CASE WHEN json_valid(callresult) THEN callresult END AS j
           FROM risk_results),
v AS (SELECT mobile, CASE WHEN json_type(j) = 'OBJECT' THEN j END AS callresult,
             coalesce(json_type(j) = 'OBJECT', false) AS ok
      FROM p)
SELECT mobile, ok AS valid,
       CASE WHEN ok THEN {_INT_MEMBER.format(m='riskScore')} END AS risk_score,
       CASE WHEN ok THEN {_INT_MEMBER.format(m='blackLevel')} END AS black_level
FROM v
"""

COERCE_TO_SCHEMA_SQL = """
SELECT userid, last_modify_time,
       CASE WHEN sign_count IS NULL OR sign_count IN ('', 'null') THEN NULL
            WHEN regexp_full_match(sign_count, '[+-]?[0-9]+') THEN TRY_CAST(sign_count AS INTEGER)
       END AS sign_count,
       CASE WHEN sign_count IS NULL OR sign_count IN ('', 'null') THEN false
            WHEN regexp_full_match(sign_count, '[+-]?[0-9]+')
                 AND TRY_CAST(sign_count AS INTEGER) IS NOT NULL THEN false
            ELSE true END AS error
FROM sign_ins
"""

REPLACE_TABLE_SQL = """
SELECT userid, CAST(TRY_STRPTIME(last_modify_time, '%Y-%m-%d %H:%M:%S') AS TIMESTAMPTZ)
         AS last_modify_time,
       TRY_CAST(trim(sign_count) AS INTEGER) AS sign_count
FROM sign_ins
"""
