"""Typed values from JSON text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _wrapped(text: Column) -> Column:
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))


def is_malformed_json(text: Column) -> Column:
    """Whether text is anything but one complete JSON value; false for NULL.

    Spark's parser stops after the first value and ignores what follows. Within brackets, and as
    the value of a key, the rest has to fit too. An object that gives a key twice counts as
    malformed.
    """
    as_value = F.try_parse_json(F.concat(F.lit('{"value":'), text, F.lit("}")))
    return text.isNotNull() & (_wrapped(text).isNull() | as_value.isNull())


def whole_number_property(text: Column, key: str) -> Column:
    """The 64-bit whole number under a top-level key of a JSON object, else NULL.

    Fractions, texts, booleans and nulls are not numbers here; ``69.0`` and ``6.9e1`` are
    fractions. Malformed text gives NULL and never raises.
    """
    name = key.replace("\\", "\\\\").replace("'", "\\'")
    value = F.try_variant_get(_wrapped(text), f"$[0]['{name}']", "variant")
    whole = F.schema_of_variant(value) == "BIGINT"
    return F.when(~is_malformed_json(text) & whole, F.try_variant_get(value, "$", "long"))
