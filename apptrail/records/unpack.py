"""Record-format jobs as Spark operators: expand binary messages into rows and pack rows
into multi-record messages.

Expansion runs in ``mapInArrow``: Spark splits the message table into partitions, and each
task decodes its Arrow batches value by value and emits one row per record, plus one error
row for a value that stops on a malformed record. Only the columns needed are projected before
the Python stage, so Spark ships just ids and bytes to the Python worker.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (BinaryType, BooleanType, DoubleType, FloatType, IntegerType,
                               LongType, StringType, StructField, StructType)

from . import wire

_TYPES = {"string": StringType(), "binary": BinaryType(), "int": IntegerType(),
          "bigint": LongType(), "boolean": BooleanType(), "float": FloatType(),
          "double": DoubleType()}


def struct_of(fields: Sequence[tuple[str, str]]) -> StructType:
    """A StructType from ``(name, type)`` pairs, built without a running session."""
    return StructType([StructField(n, _TYPES[t], True) for n, t in fields])


LOG_RECORD_SCHEMA = struct_of([
    ("record_index", "int"), ("did", "string"), ("uuid", "string"), ("adid", "string"),
    ("event", "int"), ("city", "string"), ("submit", "bigint"), ("os", "int"),
    ("channel", "string"), ("app_name", "int"), ("error", "string")])

# The network record carried by relay bodies, in field order.
NETFLOW_SCHEMA = [("C_TIME", "string"), ("C_PCODE", "string"), ("C_NODEIP", "long"),
                  ("C_PROTOCOL", "int"), ("C_SIP", "long"), ("C_DIP", "long"),
                  ("C_DOMAIN", "string")]

_SPARK_TYPES = {"string": "string", "bytes": "binary", "int": "int", "long": "bigint",
                "boolean": "boolean", "float": "float", "double": "double"}


#: Records in one output batch at most, however many a message holds.
BATCH_RECORDS = 4096


def _expand(batches: Iterator[pa.RecordBatch], keys: Sequence[str], value_col: str,
            decode, field_names: Sequence[str], out_schema: pa.Schema):
    """Decode values record by record, so that memory follows one message's bytes, not its rows."""
    out = {name: [] for name in out_schema.names}
    for batch in batches:
        columns = [batch.column(k) for k in keys]
        for i, value in enumerate(batch.column(value_col)):
            data = value.as_py()
            if not data:
                continue
            key = [column[i].as_py() for column in columns]
            for index, (record, reason) in enumerate(decode(data)):
                for k, v in zip(keys, key):
                    out[k].append(v)
                out["record_index"].append(index)
                for f in field_names:
                    out[f].append(None if record is None else record[f])
                out["error"].append(reason)
                if len(out["error"]) == BATCH_RECORDS:
                    yield pa.RecordBatch.from_pydict(out, schema=out_schema)
                    out = {name: [] for name in out_schema.names}
    yield pa.RecordBatch.from_pydict(out, schema=out_schema)


def spread_for_decoding(messages: DataFrame) -> DataFrame:
    """Spread a batch input over all cores before a Python decode when it arrives in fewer
    partitions than there are cores (one small file is a single task). Large inputs already
    have many splits and are left as they are; streams are left to their source's partitioning.
    """
    if messages.isStreaming:
        return messages
    cores = messages.sparkSession.sparkContext.defaultParallelism
    if messages.rdd.getNumPartitions() < cores:
        return messages.repartition(cores)
    return messages


def _arrow_schema(df_schema: StructType) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema
    return to_arrow_schema(df_schema)


def unpack_log_messages(messages: DataFrame, keys: Sequence[str] = (
        "topic", "partition", "offset", "timestamp")) -> DataFrame:
    """One row per length-delimited log record of each message value.

    Output: the key columns, ``record_index`` (from 0 within the value), the flat record fields
    (absent fields read ``''`` or 0) and ``error``, null for good rows. A value that stops on a
    malformed record adds one row with that record's index, null fields and the reason.
    """
    keys = list(keys)
    src = spread_for_decoding(messages.select(*keys, "value"))
    out_schema = StructType(src.select(*keys).schema.fields + LOG_RECORD_SCHEMA.fields)
    arrow_schema = _arrow_schema(out_schema)
    fields = list(wire.LOG_COLUMNS)

    def run(batches):
        return _expand(batches, keys, "value", wire.iter_log_value, fields, arrow_schema)

    return src.mapInArrow(run, out_schema)


def unpack_avro(messages: DataFrame, keys: Sequence[str] = ("msg_id", "topic"),
                body_col: str = "body",
                schema: Sequence[tuple[str, str]] = NETFLOW_SCHEMA) -> DataFrame:
    """One row per headerless Avro record of each body, with an error row where decoding stops."""
    keys = list(keys)
    src = spread_for_decoding(messages.select(*keys, body_col))
    rec_fields = [(n, _SPARK_TYPES[t]) for n, t in schema]
    out_schema = StructType(src.select(*keys).schema.fields + struct_of(
        [("record_index", "int")] + rec_fields + [("error", "string")]).fields)
    arrow_schema = _arrow_schema(out_schema)
    names = [n for n, _ in schema]
    schema = list(schema)

    def run(batches):
        return _expand(batches, keys, body_col, lambda b: wire.iter_avro_body(b, schema),
                       names, arrow_schema)

    return src.mapInArrow(run, out_schema)


def avro_varint(n: Column) -> Column:
    """Avro's zigzag varint of a long, as binary, built from native shifts.

    The zigzag value ``(n << 1) ^ (n >> 63)`` is cut into 7-bit groups, low group first; every
    group but the last carries the continuation bit. Only the groups needed are emitted, so
    the encoding is minimal.
    """
    z = F.shiftleft(n.cast("bigint"), 1).bitwiseXOR(F.shiftright(n.cast("bigint"), 63))
    parts = []
    for k in range(10):
        rest = F.shiftrightunsigned(z, 7 * k)
        # shift distances are taken modulo 64, so the tenth group is tested without a shift:
        # nothing follows it
        more = F.lit(False) if 7 * (k + 1) >= 64 else F.shiftrightunsigned(z, 7 * (k + 1)) != 0
        byte = rest.bitwiseAND(0x7F).bitwiseOR(F.when(more, F.lit(0x80)).otherwise(F.lit(0)))
        keep = F.lit(True) if k == 0 else rest != 0
        parts.append(F.when(keep, F.lpad(F.hex(byte), 2, "0")).otherwise(F.lit("")))
    return F.unhex(F.concat(*parts))


def avro_field(c: Column, kind: str) -> Column:
    """Avro binary encoding of one field as a native expression."""
    if kind == "string":
        raw = F.encode(c, "UTF-8")
        return F.concat(avro_varint(F.octet_length(raw)), raw)
    if kind == "bytes":
        return F.concat(avro_varint(F.octet_length(c)), c)
    if kind in ("int", "long"):
        return avro_varint(c)
    if kind == "boolean":
        return F.unhex(F.when(c, F.lit("01")).otherwise(F.lit("00")))
    raise ValueError(f"unsupported Avro type {kind}")


def encode_avro(records: DataFrame, schema: Sequence[tuple[str, str]] = NETFLOW_SCHEMA,
                out_col: str = "record") -> DataFrame:
    """Add the Avro binary encoding of each row's record fields as a binary column.

    The encoding is a native column expression (no Python worker), so it stays inside
    whole-stage code generation.
    """
    return records.withColumn(out_col, F.concat(*[avro_field(F.col(n), t) for n, t in schema]))
