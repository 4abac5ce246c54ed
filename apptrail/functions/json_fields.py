"""Fields of JSON answers kept as text columns."""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def _wrapped(text: Column) -> Column:
    """The text as the only element of a JSON array, where anything after the value is an error."""
    listed = F.concat(F.lit("["), text, F.lit("]"))
    return F.when(F.json_array_length(listed) == 1, listed)


def parsed(text: Column) -> Column:
    """The JSON text as a VARIANT, or null when it is empty, null or malformed."""
    return F.try_variant_get(F.try_parse_json(_wrapped(text)), "$[0]", "variant")


@F.pandas_udf(StringType())
def _number_text(texts: pd.Series, names: pd.Series) -> pd.Series:
    """Top-level numbers exactly as the JSON text writes them."""
    return pd.Series([None if text is None else str(json.loads(text, parse_float=str)[name])
                      for text, name in zip(texts, names)], dtype=object)


def is_object(text: Column) -> Column:
    """True when the text is a JSON object."""
    return _wrapped(text).isNotNull() & F.json_object_keys(text).isNotNull()


def top_level_text(text: Column, name: str) -> Column:
    """Top-level member ``name`` as text: a number as written, a string without its quotes.

    Null when the member is missing or the text is not valid JSON.
    """
    value = F.try_variant_get(parsed(text), f"$.{name}", "variant")
    fraction = F.coalesce(F.schema_of_variant(value).rlike("^(DECIMAL|DOUBLE|FLOAT)"), F.lit(False))
    # Only numbers with a fraction or exponent lose their form in a VARIANT; the rest stay native.
    return F.coalesce(_number_text(F.when(fraction, text), F.lit(name)),
                      F.try_variant_get(value, "$", "string"))


def top_level_int(text: Column, name: str) -> Column:
    """Top-level member ``name`` as an int when it is a JSON integer or a string of digits."""
    v = F.try_variant_get(parsed(text), f"$.{name}", "variant")
    kind = F.schema_of_variant(v)
    as_text = F.try_variant_get(v, "$", "string")
    return (F.when(kind == "BIGINT", F.try_variant_get(v, "$", "int"))
            .when((kind == "STRING") & as_text.rlike(r"^[0-9]+\z"), as_text.try_cast("int")))
