"""JSON text checks built on Spark's Variant type.

``try_parse_json`` refuses duplicate keys and ``NaN`` but accepts trailing
text after a complete value (``'1 2'`` parses as 1); parsing the text again
wrapped in ``[...]`` rejects that.  Variant normalises ``1.0`` to an integral
decimal, so integer-versus-float is decided from the JSON text itself.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Characters JSON allows around a value.
JSON_BLANKS = "[ \\t\\n\\r]"
JSON_INTEGER = "^-?(0|[1-9][0-9]*)\\z"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_strict(text: Column | str) -> Column:
    """The text as a Variant, or null when it is null, empty, malformed, has
    trailing text, repeats a key or holds NaN."""
    t = _c(text)
    whole = F.try_parse_json(F.concat(F.lit("["), t, F.lit("]")))
    return F.when(whole.isNotNull(), F.try_parse_json(t))


def json_kind(variant: Column) -> Column:
    """``null``, ``boolean``, ``number``, ``string``, ``object`` or ``array``."""
    schema = F.schema_of_variant(variant)
    return (F.when(variant.isNull(), F.lit(None).cast("string"))
            .when(schema == "VOID", F.lit("null"))
            .when(schema == "BOOLEAN", F.lit("boolean"))
            .when(schema == "STRING", F.lit("string"))
            .when(schema.startswith("OBJECT"), F.lit("object"))
            .when(schema.startswith("ARRAY"), F.lit("array"))
            .otherwise(F.lit("number")))


def trimmed_json_text(text: Column | str) -> Column:
    return F.regexp_replace(_c(text), f"^{JSON_BLANKS}+|{JSON_BLANKS}+\\z", "")


def is_json_integer_text(text: Column | str) -> Column:
    """True when the (trimmed) JSON text is an integer literal, not a float."""
    return F.regexp_like(trimmed_json_text(text), F.lit(JSON_INTEGER))


def variant_string(variant: Column) -> Column:
    return F.try_variant_get(variant, "$", "string")


def variant_boolean(variant: Column) -> Column:
    return F.try_variant_get(variant, "$", "boolean")
