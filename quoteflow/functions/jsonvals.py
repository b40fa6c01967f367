"""Typed reads of JSON values held as VARIANT.

Provider bodies are untrusted: a price can be text, a whole number or
missing.  Parsing elements as VARIANT keeps every element and lets each field
be read only when its JSON type is the expected one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_kind(v: Column) -> Column:
    """JSON type name of a variant value: STRING, BIGINT, DECIMAL(p,s), DOUBLE, OBJECT<..>, ..."""
    return F.schema_of_variant(v)


def json_at(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "variant")


def json_text(v: Column) -> Column:
    """The value when it is a JSON string, else null."""
    return F.when(json_kind(v) == "STRING", F.try_variant_get(v, "$", "string"))


def json_double(v: Column) -> Column:
    """The value as double when it is a JSON number (whole numbers too), else null."""
    k = json_kind(v)
    numeric = k.isin("BIGINT", "DOUBLE", "FLOAT") | k.startswith("DECIMAL")
    return F.when(numeric, F.try_variant_get(v, "$", "double"))


def json_bigint(v: Column) -> Column:
    """The value as bigint when it is a whole JSON number, else null."""
    k = json_kind(v)
    whole = (k == "BIGINT") | k.rlike(r"^DECIMAL\([0-9]+,0\)$")
    return F.when(whole, F.try_variant_get(v, "$", "bigint"))


def is_json_object(text: Column) -> Column:
    """True when the text parses as a JSON object (null text gives false)."""
    return F.coalesce(F.json_object_keys(text).isNotNull(), F.lit(False))
