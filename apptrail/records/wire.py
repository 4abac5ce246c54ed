"""Decoders for the two binary record formats carried by the message tables.

Both are small pure-Python helpers applied to one message value at a time inside an Arrow
batch (see ``records.unpack``); Spark partitions the messages and the decoders never see more
than one value.

Log records use the protobuf wire format behind a varint length prefix; relay bodies are
headerless Avro binary records concatenated back to back.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator, Sequence


class Malformed(Exception):
    """A record that cannot be decoded; decoding of its value stops there."""


# --- varints ------------------------------------------------------------------------------------

def read_varint(buf: bytes, pos: int, end: int) -> tuple[int, int]:
    """Unsigned varint at ``pos``; at most ten bytes."""
    result = 0
    shift = 0
    for i in range(10):
        if pos >= end:
            raise Malformed("truncated varint")
        b = buf[pos]
        pos += 1
        result |= (b & 0x7F) << shift
        if not b & 0x80:
            return result, pos
        shift += 7
    raise Malformed("varint longer than ten bytes")


def write_varint(n: int) -> bytes:
    """Minimal unsigned varint of a non-negative int."""
    out = bytearray()
    while True:
        b = n & 0x7F
        n >>= 7
        if n:
            out.append(b | 0x80)
        else:
            out.append(b)
            return bytes(out)


def zigzag_decode(n: int) -> int:
    """Signed value of a zigzag-encoded integer."""
    return (n >> 1) ^ -(n & 1)


def zigzag_encode(n: int) -> int:
    """Zigzag encoding of a signed 64-bit integer."""
    return (n << 1) ^ (n >> 63)


def _to_signed64(n: int) -> int:
    n &= (1 << 64) - 1
    return n - (1 << 64) if n >= 1 << 63 else n


def _to_int32(n: int) -> int:
    n &= (1 << 32) - 1
    return n - (1 << 32) if n >= 1 << 31 else n


def _utf8(raw: bytes) -> str:
    try:
        return raw.decode("utf-8")
    except UnicodeDecodeError as exc:
        raise Malformed("string is not UTF-8") from exc


# --- protobuf wire format -----------------------------------------------------------------------

VARINT, FIXED64, LENGTH, START_GROUP, END_GROUP, FIXED32 = 0, 1, 2, 3, 4, 5

# Log record layout: field number -> (name, kind). A message kind maps to its own layout.
# Kinds: "string", "int32", "int64", or a nested layout dict.
UID_FIELDS = {1: ("did", "string"), 2: ("uuid", "string"), 3: ("adid", "string")}
LOG_RECORD_FIELDS = {
    1: ("uid", UID_FIELDS),
    2: ("event", "int32"),
    3: ("geo_info", {1: ("city", "string")}),
    4: ("log_time", {1: ("submit", "int64")}),
    5: ("phone_meta", {1: ("os", "int32")}),
    6: ("app_meta", {1: ("channel", "string"), 2: ("app_name", "int32")}),
}


def _skip_field(buf: bytes, pos: int, end: int, wire: int, field: int) -> int:
    if wire == VARINT:
        return read_varint(buf, pos, end)[1]
    if wire == FIXED64:
        pos += 8
    elif wire == FIXED32:
        pos += 4
    elif wire == LENGTH:
        n, pos = read_varint(buf, pos, end)
        pos += n
    elif wire == START_GROUP:
        while True:
            key, pos = read_varint(buf, pos, end)
            inner_wire, inner_field = key & 7, key >> 3
            if inner_wire == END_GROUP:
                if inner_field != field:
                    raise Malformed("unmatched end group")
                return pos
            if inner_field == 0:
                raise Malformed("field number 0")
            pos = _skip_field(buf, pos, end, inner_wire, inner_field)
    else:
        raise Malformed(f"invalid wire type {wire}")
    if pos > end:
        raise Malformed("field overruns its message")
    return pos


def parse_message(buf: bytes, pos: int, end: int, layout: dict, out: dict) -> None:
    """Parse fields in ``buf[pos:end]`` into ``out`` (flat names); unknown fields are skipped."""
    while pos < end:
        key, pos = read_varint(buf, pos, end)
        wire, field = key & 7, key >> 3
        if field == 0:
            raise Malformed("field number 0")
        spec = layout.get(field)
        if spec is None:
            pos = _skip_field(buf, pos, end, wire, field)
            continue
        name, kind = spec
        if isinstance(kind, dict) or kind == "string":
            if wire != LENGTH:
                raise Malformed(f"field {name} has wire type {wire}")
            n, pos = read_varint(buf, pos, end)
            if pos + n > end:
                raise Malformed(f"field {name} overruns its message")
            if isinstance(kind, dict):
                parse_message(buf, pos, pos + n, kind, out)
            else:
                out[name] = _utf8(bytes(buf[pos:pos + n]))
            pos += n
        else:
            if wire != VARINT:
                raise Malformed(f"field {name} has wire type {wire}")
            v, pos = read_varint(buf, pos, end)
            out[name] = _to_int32(v) if kind == "int32" else _to_signed64(v)


LOG_DEFAULTS = {"did": "", "uuid": "", "adid": "", "event": 0, "city": "", "submit": 0, "os": 0,
                "channel": "", "app_name": 0}
LOG_COLUMNS = tuple(LOG_DEFAULTS)


def iter_log_value(value: bytes) -> Iterator[tuple[dict | None, str | None]]:
    """Records of one log message value, one by one; the last may be ``(None, reason)`` instead,
    when decoding stops on a malformed record."""
    pos, end = 0, len(value)
    while pos < end:
        try:
            n, body = read_varint(value, pos, end)
            if body + n > end:
                raise Malformed("record length overruns the value")
            rec = dict(LOG_DEFAULTS)
            parse_message(value, body, body + n, LOG_RECORD_FIELDS, rec)
        except Malformed as exc:
            yield None, str(exc)
            return
        yield rec, None
        pos = body + n


def _gathered(decoded: Iterator[tuple[dict | None, str | None]]) -> tuple[list[dict], tuple[int, str] | None]:
    records = []
    for record, reason in decoded:
        if reason is not None:
            return records, (len(records), reason)
        records.append(record)
    return records, None


def decode_log_value(value: bytes) -> tuple[list[dict], tuple[int, str] | None]:
    """Records of one log message value, and ``(index, reason)`` of the record it stopped at."""
    return _gathered(iter_log_value(value))


# --- Avro binary --------------------------------------------------------------------------------

INT_MIN, INT_MAX = -(1 << 31), (1 << 31) - 1


def _read_avro_long(buf: bytes, pos: int, end: int) -> tuple[int, int]:
    raw, pos = read_varint(buf, pos, end)
    return _to_signed64(zigzag_decode(raw)), pos


def decode_avro_record(buf: bytes, pos: int, end: int,
                       schema: Sequence[tuple[str, str]]) -> tuple[dict, int]:
    """One record at ``pos``; returns the record and the position after it."""
    rec = {}
    for name, kind in schema:
        if kind in ("string", "bytes"):
            n, pos = _read_avro_long(buf, pos, end)
            if n < 0:
                raise Malformed(f"negative length in {name}")
            if pos + n > end:
                raise Malformed(f"{name} overruns the body")
            raw = bytes(buf[pos:pos + n])
            rec[name] = _utf8(raw) if kind == "string" else raw
            pos += n
        elif kind in ("int", "long"):
            v, pos = _read_avro_long(buf, pos, end)
            if kind == "int" and not INT_MIN <= v <= INT_MAX:
                raise Malformed(f"{name} is out of int range")
            rec[name] = v
        elif kind == "boolean":
            if pos >= end:
                raise Malformed(f"{name} overruns the body")
            if buf[pos] not in (0, 1):
                raise Malformed(f"{name} is not a boolean")
            rec[name] = buf[pos] == 1
            pos += 1
        elif kind in ("float", "double"):
            size = 4 if kind == "float" else 8
            if pos + size > end:
                raise Malformed(f"{name} overruns the body")
            rec[name] = struct.unpack("<f" if size == 4 else "<d", bytes(buf[pos:pos + size]))[0]
            pos += size
        else:
            raise ValueError(f"unsupported Avro type {kind}")
    return rec, pos


def iter_avro_body(body: bytes, schema: Sequence[tuple[str, str]]) -> Iterator[tuple[dict | None, str | None]]:
    """Records of one headerless Avro body, one by one; the last may be ``(None, reason)``."""
    pos, end = 0, len(body)
    while pos < end:
        try:
            rec, pos = decode_avro_record(body, pos, end, schema)
        except Malformed as exc:
            yield None, str(exc)
            return
        yield rec, None


def decode_avro_body(body: bytes, schema: Sequence[tuple[str, str]]):
    """Records of one headerless Avro body, and ``(index, reason)`` of the record it stopped at."""
    return _gathered(iter_avro_body(body, schema))


def encode_avro_record(rec: dict, schema: Sequence[tuple[str, str]]) -> bytes:
    """Avro binary encoding of one record with minimal varints."""
    out = bytearray()
    for name, kind in schema:
        v = rec[name]
        if kind in ("string", "bytes"):
            raw = v.encode("utf-8") if kind == "string" else bytes(v)
            out += write_varint(zigzag_encode(len(raw)))
            out += raw
        elif kind in ("int", "long"):
            out += write_varint(zigzag_encode(int(v)) & ((1 << 64) - 1))
        elif kind == "boolean":
            out.append(1 if v else 0)
        elif kind in ("float", "double"):
            out += struct.pack("<f" if kind == "float" else "<d", v)
        else:
            raise ValueError(f"unsupported Avro type {kind}")
    return bytes(out)
