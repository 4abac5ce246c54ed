"""Tab-delimited text export and typed load.

Lines are the fields in column order joined by one tab, with ``\\N`` for null, numbers as
plain decimal and text as is: no header, quoting or escaping. Loading splits on every tab
(keeping empty fields), ignores fields beyond the schema, reads missing trailing fields as
null, and fails the whole load on an integer field that is not a plain decimal integer. The
failure is raised inside the write job, so the commit protocol leaves no rows behind.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

NULL_MARK = "\\N"
INT_TEXT = r"^-?[0-9]+\z"
#: Lines end here alone, so a carriage return inside a field stays text.
LINE_END = "\n"


def to_lines(df: DataFrame) -> DataFrame:
    """One ``line`` per row."""
    fields = [F.coalesce(F.col(c).cast("string"), F.lit(NULL_MARK)) for c in df.columns]
    return df.select(F.concat_ws("\t", *fields).alias("line"))


def export_delimited(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as text lines under ``path`` (replacing it) and return the lines."""
    to_lines(df).write.mode("overwrite").text(path)
    return df.sparkSession.read.text(path, lineSep=LINE_END).select(F.col("value").alias("line"))


def _typed(field: Column, type_name: str, name: str) -> Column:
    value = F.when(field != NULL_MARK, field)
    t = type_name.lower()
    if t in ("string", "str"):
        return value
    if t in ("int", "integer", "bigint", "long"):
        spark_type = "int" if t in ("int", "integer") else "bigint"
        parsed = value.try_cast(spark_type)
        ok = value.isNull() | (value.rlike(INT_TEXT) & parsed.isNotNull())
        return F.when(ok, parsed).otherwise(
            F.raise_error(F.concat(F.lit(f"malformed {type_name} in column {name}: "), value))
        ).cast(spark_type)
    raise ValueError(f"unsupported column type {type_name}")


def parse_lines(lines: DataFrame, schema: Sequence[tuple[str, str]],
                line_col: str = "line") -> DataFrame:
    """Typed rows from delimited lines (see the module rules)."""
    parts = F.split(F.col(line_col), "\t", -1)
    cols = [_typed(F.try_element_at(parts, F.lit(i + 1)), t, n).alias(n)
            for i, (n, t) in enumerate(schema)]
    return lines.select(*cols)


def load_delimited(spark: SparkSession, path: str, schema: Sequence[tuple[str, str]],
                   table: str | None = None, output: str | None = None) -> DataFrame:
    """Load text files under ``path`` into ``table`` (``insertInto``) or a Parquet ``output``."""
    rows = parse_lines(spark.read.text(path, lineSep=LINE_END).withColumnRenamed("value", "line"), schema)
    if table is not None:
        rows.write.insertInto(table)
        return spark.table(table)
    if output is None:
        raise ValueError("give a target table or an output path")
    rows.write.mode("errorifexists").parquet(output)
    return spark.read.parquet(output)


def export_delimited_job(spark: SparkSession, folder: str) -> DataFrame:
    """The user snapshot table exported as tab-separated lines."""
    from ..session import new_work_dir
    from .tables import read_table
    return export_delimited(read_table(spark, folder, "user_daily"),
                            new_work_dir(spark, "user_daily_text"))


EXPORT_DELIMITED_SQL = r"""
SELECT concat_ws(chr(9), coalesce(userid, '\N'), coalesce(phone_number, '\N'),
                 coalesce(CAST(last_date AS VARCHAR), '\N'), coalesce(CAST(dt AS VARCHAR), '\N'))
       AS line
FROM user_daily
"""
