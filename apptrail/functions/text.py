"""Text column helpers: hashing, stable ids and URL building."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_hex(c: Column) -> Column:
    """Lower-case 32-digit MD5 of the UTF-8 bytes of a string."""
    return F.md5(c.cast("binary"))


def uuid_of(*cols: Column) -> Column:
    """A UUID-shaped id determined by the given columns.

    Each column's UTF-8 bytes are written as hex (null as ``-``) and joined with ``|``, which
    is unambiguous for any text, then hashed with MD5. Equal inputs always give the same id, so
    rewriting a row is harmless where the id is the sink key.
    """
    parts = [F.coalesce(F.hex(c.cast("string")), F.lit("-")) for c in cols]
    h = F.md5(F.concat_ws("|", *parts))
    return F.concat_ws("-", h.substr(1, 8), h.substr(9, 4), h.substr(13, 4), h.substr(17, 4),
                       h.substr(21, 12))


def form_encode(c: Column) -> Column:
    """``application/x-www-form-urlencoded`` encoding of UTF-8 text.

    Letters, digits and ``- _ . *`` are kept, a space becomes ``+`` and every other byte is
    ``%XX`` in upper-case hex.
    """
    return F.url_encode(c)


def json_string(c: Column) -> Column:
    """The text as a JSON string literal, quotes and escapes included."""
    listed = F.to_json(F.array(c))
    return F.substr(listed, F.lit(2), F.length(listed) - 2)
