"""Validation, current values and widening of key/value settings.

Values arrive as JSON text with a key.  Each key has a rule (boolean,
bounded integer, non-empty text or optional text); a value that passes is
canonicalised to the stored text form.  Rules are a small fixed table, so
they become literal expressions in the plan rather than a join.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordflow.functions.json_values import (is_json_integer_text, json_kind, parse_strict,
                                              trimmed_json_text, variant_boolean, variant_string)

_INT_TEXT = "^\\s*[+-]?[0-9]+\\s*\\z"


@dataclass(frozen=True)
class KeyRule:
    """``kind`` is ``boolean``, ``integer``, ``text`` (non-empty) or ``optional_text``."""

    kind: str
    min_value: int | None = None
    max_value: int | None = None


def _canonical_integer(kind: Column, variant: Column, text: Column) -> Column:
    """Digits of a JSON integer or of a string of digits, of any length, else null."""
    from_number = F.when((kind == "number") & is_json_integer_text(text), trimmed_json_text(text))
    s = variant_string(variant)
    from_string = F.when((kind == "string") & F.regexp_like(s, F.lit(_INT_TEXT)), s)
    digits = F.regexp_replace(F.coalesce(from_number, from_string), r"^\s*\+?(-?)0*([0-9]+)\s*\z", "$1$2")
    return F.when(digits == "-0", "0").otherwise(digits)


def _scalar_text(kind: Column, variant: Column, text: Column) -> Column:
    """Strings as they are, numbers as their JSON text, booleans as True/False."""
    b = variant_boolean(variant)
    return (F.when(kind == "string", variant_string(variant))
            .when(kind == "number", trimmed_json_text(text))
            .when(kind == "boolean", F.when(b, F.lit("True")).otherwise(F.lit("False"))))


def validate_key_values(df: DataFrame, rules: Mapping[str, KeyRule], key: str = "key",
                        text: str = "value_json") -> DataFrame:
    """Add ``value`` (canonical text, null when rejected) and ``reason``.

    Reasons, first failing check first: ``unknown_key`` (key not exactly a rule
    key), ``invalid_json`` (null or not JSON), ``bad_value`` (JSON null, object,
    array, or a value its rule refuses).
    """
    k, t = F.col(key), F.col(text)
    # Parse once; later stages refer to the parsed columns, not the expressions.
    staged = df.withColumn("__v", parse_strict(t))
    staged = staged.withColumn("__kind", json_kind(F.col("__v")))
    variant, kind = F.col("__v"), F.col("__kind")
    staged = staged.withColumns({
        "__int": _canonical_integer(kind, variant, t),
        "__text": _scalar_text(kind, variant, t),
        "__lower": F.lower(variant_string(variant)),
        "__bool": variant_boolean(variant),
    })
    integer, as_text, lowered = F.col("__int"), F.col("__text"), F.col("__lower")
    scalar = kind.isin("boolean", "number", "string")

    # Rule lookups are literal maps, so the expression size does not grow with the key count.
    def lookup(values: dict) -> Column:
        pairs = []
        for name, v in values.items():
            pairs += [F.lit(name), F.lit(v)]
        return F.try_element_at(F.create_map(*pairs), k) if pairs else F.lit(None)

    rule_kind = lookup({n: r.kind for n, r in rules.items()})
    low = lookup({n: r.min_value for n, r in rules.items() if r.min_value is not None})
    high = lookup({n: r.max_value for n, r in rules.items() if r.max_value is not None})
    boolean_value = (F.when(kind == "boolean",
                            F.when(F.col("__bool"), F.lit("true")).otherwise(F.lit("false")))
                     .when((kind == "string") & lowered.isin("true", "false"), lowered))
    # Beyond 38 digits only the sign matters, as every bound is far smaller.
    number, negative = integer.try_cast("decimal(38,0)"), integer.startswith("-")
    in_range = (integer.isNotNull() & (low.isNull() | F.coalesce(number >= low, ~negative))
                & (high.isNull() | F.coalesce(number <= high, negative)))
    value = (F.when(rule_kind == "boolean", boolean_value)
             .when(rule_kind == "integer", F.when(in_range, integer))
             .when(rule_kind == "text", F.when(as_text != "", as_text))
             .when(rule_kind == "optional_text", as_text))
    known = k.isin(list(rules))
    staged = staged.withColumn("__value", value)
    reason = (F.when(~F.coalesce(known, F.lit(False)), F.lit("unknown_key"))
              .when(variant.isNull(), F.lit("invalid_json"))
              .when(~scalar | F.col("__value").isNull(), F.lit("bad_value")))
    out = staged.withColumn("reason", reason)
    out = out.withColumn("value", F.when(F.col("reason").isNull(), F.col("__value")))
    return out.drop("__v", "__kind", "__int", "__text", "__lower", "__bool", "__value")


def latest_valid(validated: DataFrame, entity: str, key: str = "key",
                 order: Sequence[str] = ("received_at", "update_id")) -> DataFrame:
    """The latest accepted value per (entity, key), by ``order`` descending.

    ``max_by`` over a struct of the order columns picks the winner in one
    aggregation.  Every task combines its own rows before the shuffle, so a busy
    ``(entity, key)`` sends one row per task.
    """
    # Rejected rows get a null ordering, which max_by skips; filtering on the
    # computed reason instead would inline the whole validation into the filter.
    accepted = F.col("reason").isNull()
    ok = validated.select(entity, key, "value", *order, "reason")
    winner = F.max_by(F.when(accepted, F.struct("value", *order)),
                      F.when(accepted, F.struct(*order)))
    return (ok.groupBy(entity, key).agg(winner.alias("__w"))
            .where(F.col("__w").isNotNull())
            .select(entity, key, F.col("__w.value").alias("value"),
                    *[F.col(f"__w.{c}").alias(c) for c in order]))


def upserts_by_period(validated: DataFrame, period: str, entity: str, key: str = "key",
                      order: Sequence[str] = ("received_at", "update_id")) -> DataFrame:
    """What each period's accepted updates did to a store of ``(entity, key)`` rows that starts empty.

    Periods apply in ascending order; within one, only a pair's latest update by
    ``order`` counts.  ``status`` is ``created`` in a pair's first period and
    ``updated`` later, so no pass per period is needed.  Periods without an
    accepted update of a pair give no row.
    """
    accepted = F.col("reason").isNull()
    winner = F.max_by(F.when(accepted, F.struct("value", *order)), F.when(accepted, F.struct(*order)))
    latest = (validated.select(period, entity, key, "value", *order, "reason")
              .groupBy(period, entity, key).agg(winner.alias("__w")).where(F.col("__w").isNotNull()))
    first = F.min(period).over(Window.partitionBy(entity, key))
    return latest.select(period, entity, key,
                         F.when(F.col(period) == first, "created").otherwise("updated").alias("status"),
                         F.col("__w.value").alias("value"), F.col(f"__w.{order[0]}").alias("updated_at"))


def current_values(entities: DataFrame, defaults: DataFrame, latest: DataFrame, entity: str,
                   key: str = "key", sensitive: Sequence[str] = (),
                   updated: str = "received_at") -> DataFrame:
    """Every entity times every default key: the latest accepted value, else the default.

    The defaults table is small and keyed, so it is gathered into one array by
    a scalar subquery and exploded per entity; no join pairs the tables.
    """
    catalog = defaults.agg(F.collect_list(F.struct(
        F.col(key).alias("k"), F.col("value").alias("v"),
        F.try_to_timestamp(F.col("updated_at")).alias("u")))).scalar()
    grid = entities.select(entity, F.explode(catalog).alias("__d")).select(
        entity, F.col("__d.k").alias(key), F.col("__d.v").alias("__dv"),
        F.col("__d.u").alias("__du"))
    joined = grid.join(latest.select(entity, key, F.col("value").alias("__uv"),
                                     F.col(updated).alias("__uu")), [entity, key], "left")
    is_update = F.col("__uv").isNotNull() | F.col("__uu").isNotNull()
    value = F.when(is_update, F.col("__uv")).otherwise(F.col("__dv"))
    if sensitive:
        value = F.when(F.col(key).isin(list(sensitive)), F.lit("***")).otherwise(value)
    return joined.select(
        entity, key, value.alias("value"),
        F.when(is_update, F.col("__uu")).otherwise(F.col("__du")).alias("updated_at"),
        F.when(is_update, F.lit("update")).otherwise(F.lit("default")).alias("source"))


def pivot_values(current: DataFrame, entity: str, columns: Mapping[str, tuple[str, Column]],
                 key: str = "key") -> DataFrame:
    """One row per entity; ``columns`` maps an output name to (key, conversion of ``value``).

    A conditional aggregate per key, the same plan ``pivot`` produces for a
    fixed list of keys, computed in one pass.
    """
    aggs = [F.max(F.when(F.col(key) == k, conv)).alias(name)
            for name, (k, conv) in columns.items()]
    return current.groupBy(entity).agg(*aggs)

