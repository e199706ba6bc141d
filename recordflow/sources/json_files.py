"""JSON collections in and out: files of JSON arrays, and JSON-lines export."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordflow.functions.json_values import parse_strict
from recordflow.model import TableSpec
from recordflow.operators.records import conform_records


def read_json_collection(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows of files whose root is a JSON array of objects, typed by ``schema``.

    Each file is read whole (an array cannot be split, so one file must fit
    in a task); many files spread over many tasks.  A file whose root is not
    an array makes the job fail when it runs.  A field missing from an
    element is null; one of another type than ``schema`` says makes the job fail
    too.  For large collections prefer JSON lines (:func:`read_json_lines`), which
    Spark splits freely.
    """
    files = spark.read.text(path, wholetext=True)
    parsed = F.from_json(F.col("value"), T.ArrayType(schema), {"mode": "FAILFAST"})
    is_array = F.regexp_like(F.col("value"), F.lit("^[ \\t\\r\\n]*\\[")) & parse_strict("value").isNotNull()
    checked = files.select(
        F.when(is_array, parsed)
        .otherwise(F.raise_error(F.lit("a collection file's root is not a JSON array")))
        .alias("__rows"))
    return checked.select(F.explode("__rows").alias("__r")).select("__r.*")


def read_json_lines(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Rows of a collection with one loosely shaped JSON object per line.

    Every field is read as text (nested documents as their JSON text) and then mapped
    onto the table by :func:`conform_records`.  A line that is no JSON object, a record
    without a key or a value that does not fit its column makes the job fail when it runs.
    """
    as_text = T.StructType([T.StructField(c, T.StringType()) for c in spec.columns])
    return conform_records(spark.read.schema(as_text).json(path, mode="FAILFAST"), spec)


def documents_as_json(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace document text columns by Variants: parsed JSON when the text is
    valid JSON, else the original text as a JSON string; null stays null."""
    return df.withColumns({
        c: F.coalesce(parse_strict(F.col(c)), F.col(c).cast("variant")) for c in columns})


def export_json(df: DataFrame, document_columns: Sequence[str], path: str | None = None,
                key: str = "id") -> DataFrame:
    """One JSON object per row with every field present (nulls as JSON null)
    and documents nested.  Written as JSON lines to ``path`` when given.

    Returns ``key, json``.
    """
    nested = documents_as_json(df, document_columns)
    out = nested.select(F.col(key), F.to_json(F.struct(*[F.col(c) for c in df.columns]),
                                              {"ignoreNullFields": "false"}).alias("json"))
    if path is not None:
        out.select("json").write.text(path)
    return out
