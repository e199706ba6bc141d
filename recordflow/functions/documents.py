"""Typed fields out of JSON document text, keeping text that is not JSON."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.functions.json_values import json_kind, parse_strict

#: A decimal number written as a string: optional sign, digits, optional fraction.
DECIMAL_TEXT = "^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)\\z"


def string_field(variant: Column, path: str) -> Column:
    """The field's string value; null when missing, null or not a string."""
    sub = F.try_variant_get(variant, path, "variant")
    return F.when(json_kind(sub) == "string", F.try_variant_get(sub, "$", "string"))


def number_field(variant: Column, path: str) -> Column:
    """The field's numeric value, given as a JSON number or as a decimal string."""
    sub = F.try_variant_get(variant, path, "variant")
    kind = json_kind(sub)
    text = F.try_variant_get(sub, "$", "string")
    return (F.when(kind == "number", F.try_variant_get(sub, "$", "double"))
            .when((kind == "string") & F.regexp_like(text, F.lit(DECIMAL_TEXT)),
                  text.try_cast("double")))


def decode_documents(df: DataFrame, documents: Mapping[str, tuple[str, Mapping[str, tuple[str, str]]]]
                     ) -> DataFrame:
    """Add typed columns from document text columns.

    ``documents`` maps a text column to ``(flag_name, {output: (path, kind)})``
    where kind is ``string`` or ``number``.  The flag is true for a JSON
    object, false for other non-null text (invalid JSON or another JSON type)
    and null for null.  Fields of a document that is not an object are null.
    """
    staged = df
    for column in documents:
        staged = staged.withColumn(f"__doc_{column}", parse_strict(F.col(column)))
    extra = {}
    for column, (flag, fields) in documents.items():
        v = F.col(f"__doc_{column}")
        is_object = json_kind(v) == "object"
        extra[flag] = F.when(F.col(column).isNotNull(), F.coalesce(is_object, F.lit(False)))
        for name, (path, kind) in fields.items():
            getter = string_field if kind == "string" else number_field
            extra[name] = F.when(is_object, getter(v, path))
    return staged.withColumns(extra).drop(*[f"__doc_{c}" for c in documents])


def coerce_flag(col: Column, dtype: str) -> Column:
    """Booleans pass; integers are true when non-zero; anything else is false."""
    if dtype == "boolean":
        return F.coalesce(col, F.lit(False))
    if dtype in ("tinyint", "smallint", "int", "bigint"):
        return F.coalesce(col != 0, F.lit(False))
    return F.lit(False)
