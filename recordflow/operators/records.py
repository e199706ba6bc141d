"""Record-level helpers: lenient conforming, key checks, upserts, previews, masking."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordflow.functions.text import preview
from recordflow.model import Relation, TableSpec


def conform_records(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Map loosely shaped records onto the table schema, leniently.

    A row without a key makes the job fail when it runs; missing fields become null, a missing flag
    false; fields the table does not declare are dropped; documents given as
    structs or maps become JSON text, and empty documents (``{}``, ``[]``,
    empty text) become null.
    """
    present = set(df.columns)
    cols = []
    for field in spec.schema.fields:
        name = field.name
        if name not in present:
            default = F.lit(False) if name in spec.flag_columns else F.lit(None)
            cols.append(default.cast(field.dataType).alias(name))
            continue
        src = F.col(name)
        if name in spec.json_columns:
            if not isinstance(df.schema[name].dataType, T.StringType):
                src = F.to_json(src)
            src = F.when(~F.trim(src).isin("", "{}", "[]"), src)
        elif name in spec.flag_columns:
            src = F.coalesce(src.cast("boolean"), F.lit(False))
        cols.append(src.cast(field.dataType).alias(name))
    keyed = F.coalesce(F.col(spec.key), F.raise_error(F.lit(f"a record of {spec.name} has no {spec.key}")))
    return df.withColumn(spec.key, keyed).select(*cols)


def check_unique(rows: DataFrame, existing: DataFrame, column: str, order: str = "seq") -> DataFrame:
    """Add ``unique_ok``: the row's non-null value is held neither by an existing
    row nor by an earlier (lower ``order``) row of the batch.  Nulls never conflict."""
    held = (existing.where(F.col(column).isNotNull()).select(F.col(column).alias("__v")).distinct()
            .withColumn("__held", F.lit(True)))
    firsts = (rows.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("__v2"))
              .agg(F.min(order).alias("__first")))
    out = (rows.join(held, rows[column] == held["__v"], "left").drop("__v")
           .join(firsts, rows[column] == firsts["__v2"], "left").drop("__v2"))
    ok = F.col(column).isNull() | (F.col("__held").isNull() & (F.col(order) == F.col("__first")))
    return out.withColumn("unique_ok", ok).drop("__held", "__first")


def check_foreign_keys(rows: DataFrame, parents: DataFrame, relation: Relation) -> DataFrame:
    """Add ``fk_ok``: the foreign key is null or names an existing parent row."""
    keys = (parents.select(F.col(relation.parent_key).alias("__pk")).distinct()
            .withColumn("__hit", F.lit(True)))
    out = rows.join(keys, rows[relation.foreign_key] == keys["__pk"], "left").drop("__pk")
    return out.withColumn("fk_ok", F.col(relation.foreign_key).isNull() | F.col("__hit").isNotNull()) \
        .drop("__hit")


def upsert_by_key(table: DataFrame, changes: DataFrame, key: str, value: str, now: Column,
                  updated: str = "updated_at", new_defaults: Mapping[str, Column] | None = None,
                  order: str = "seq") -> tuple[DataFrame, DataFrame]:
    """Set ``value`` (and ``updated``) for each changed key, inserting unknown keys.

    The last change per key (highest ``order``) wins, also when it sets null.  Returns
    the new table and one row per changed key with ``action`` ``updated`` or ``created``.
    """
    latest = changes.groupBy(key).agg(F.max_by(F.struct(F.col(value).alias("v")), F.col(order)).alias("__new"))
    joined = table.withColumn("__exists", F.lit(True)).join(latest, key, "full_outer")
    exists = F.col("__exists").isNotNull()
    cols = []
    for f in table.schema.fields:
        if f.name == key:
            cols.append(F.col(key))
        elif f.name == value:
            cols.append(F.when(F.col("__new").isNotNull(), F.col("__new.v")).otherwise(F.col(value)).alias(value))
        elif f.name == updated:
            cols.append(F.when(F.col("__new").isNotNull() | ~exists, now.cast(f.dataType))
                        .otherwise(F.col(updated)).alias(updated))
        else:
            default = (new_defaults or {}).get(f.name, F.lit(None))
            cols.append(F.when(exists, F.col(f.name)).otherwise(default.cast(f.dataType)).alias(f.name))
    new_table = joined.select(*cols)
    report = joined.where(F.col("__new").isNotNull()).select(
        key, F.when(exists, F.lit("updated")).otherwise(F.lit("created")).alias("action"))
    return new_table, report


def encode_json_columns(df: DataFrame) -> DataFrame:
    """Nested (struct, map, array, variant) columns become JSON text; scalars pass."""
    nested = (T.StructType, T.MapType, T.ArrayType, T.VariantType)
    return df.select(*[
        F.to_json(F.col(f.name), {"ignoreNullFields": "false"}).alias(f.name)
        if isinstance(f.dataType, nested) else F.col(f.name) for f in df.schema.fields])


def preview_columns(df: DataFrame, columns: Mapping[str, str], widths: Mapping[str, int]) -> DataFrame:
    """Select and rename columns (``{source: alias}``), cutting text to ``widths[source]``."""
    return df.select(*[(preview(c, widths[c]) if c in widths else F.col(c)).alias(a)
                       for c, a in columns.items()])


def mask_sensitive(df: DataFrame, key_col: str, value_col: str, keys: Sequence[str],
                   mask: str = "***") -> DataFrame:
    """Replace the value by ``mask`` where the key is exactly one of ``keys``,
    even when the stored value is empty."""
    return df.withColumn(value_col, F.when(F.col(key_col).isin(list(keys)), F.lit(mask))
                         .otherwise(F.col(value_col)))
