"""Reading a database from its SQL text dump.

A dump is one or more text files of statements.  Each statement starts on a new line and
ends with a semicolon at a line's end, but quoted text may hold line breaks, semicolons and
whole statements.  Whether a line starts inside quoted text depends on all lines before it,
so quotes are counted per part of a file first, and a large file is still read in parallel.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from recordflow.operators.running import look_around
from recordflow.session import fresh_path
from recordflow.sources.tables import save_table

_INSERT = r"^\s*INSERT\s+INTO\s+[`\"]?(\w+)[`\"]?\s+VALUES\s*\("
# Quoted text, or a bare word or number.  The possessive loops need no stack for long texts.
_VALUE = r"'[^']*+(?:''[^']*+)*+'|[^\s,()';]++"


def _follow_quotes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add to lines in file order whether each ``ends`` a statement, and is one ``alone``.

    The first line of a block never counts as alone, as the line before it is not known.
    """
    place, quoted, ended = None, False, False
    for batch in batches:
        places, inside, odd, closing = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("place", "inside", "odd", "closing"))
        ends, alone = np.zeros(len(odd), bool), np.zeros(len(odd), bool)
        bounds = [0, *(np.flatnonzero(np.diff(places)) + 1), len(odd)]
        for own in (slice(a, b) for a, b in zip(bounds, bounds[1:]) if a < b):
            if places[own.start] != place:
                place, quoted, ended = places[own.start], inside[own.start], False
            after = np.logical_xor.accumulate(odd[own]) ^ quoted
            ends[own] = closing[own] & ~after
            alone[own] = np.append(ended, ends[own][:-1]) & ends[own]
            quoted, ended = after[-1], ends[own][-1]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("file", "block", "line", "value")), pa.array(ends.astype("int32")),
                                          pa.array(alone)], names=["file", "block", "line", "value", "ends", "alone"])


def read_statements(spark: SparkSession, path: str) -> DataFrame:
    """One row ``statement`` for each statement of a dump, as written.

    Comments must not hold single quotes.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"), "value",
        ((F.length("value") - F.length(F.replace("value", F.lit("'"), F.lit("")))) % 2 == 1).alias("odd"))
    # One row per block of a file: whether it starts inside quoted text.
    blocks = lines.groupBy("file", "block").agg(F.sum(F.col("odd").cast("int")).alias("quotes"))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("file", "block", (F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2 == 1).alias("inside"))
    lines = lines.join(F.broadcast(blocks), ["file", "block"]).withColumns({
        "closing": F.col("value").rlike(r";\s*\z"), "place": F.xxhash64("file", "block")}).mapInArrow(
        _follow_quotes, "file string, block bigint, line bigint, value string, ends int, alone boolean")

    # Only statements over several lines have to be put together.
    parts = save_table(lines.where("NOT alone").drop("alone"), fresh_path(spark, "sql-lines"))
    parts = parts.withColumn("place", F.struct("block", "line"))
    parts = look_around(parts, ["file"], "place", F.col("block"), before={"number": ("sum", F.col("ends"))})
    own = F.array_sort(F.collect_list(F.struct("place", "value")))
    joined = (parts.groupBy("file", F.coalesce("number", F.lit(0)).alias("number"))
              .agg(F.array_join(F.transform(own, lambda line: line["value"]), "\n").alias("statement")).select("statement"))
    return lines.where("alone").select(F.col("value").alias("statement")).unionByName(joined)


def _typed(value: Column, kind) -> Column:
    """A value as written, in its column's type; a flag is true for any number except 0."""
    if isinstance(kind, BooleanType):
        return F.coalesce(value.cast("double") != 0, F.lit(False))
    return value.cast(kind)


def read_sql_dump(spark: SparkSession, path: str, schemas: dict[str, StructType]) -> dict[str, DataFrame]:
    """The tables ``schemas`` from the ``INSERT INTO name VALUES(...)`` statements of a dump.

    Values stand in column order.  Other statements, and other tables, load nothing.  Text
    is kept exactly.  ``NULL`` becomes null, but in a flag false.  A row with too few or too many
    values, or one of the wrong type, fails the load.
    """
    written = F.transform(F.regexp_extract_all(F.regexp_replace("statement", _INSERT, ""), F.lit(_VALUE), F.lit(0)), lambda v: F.when(
        v.startswith("'"), F.replace(v.substr(F.lit(2), F.length(v) - 2), F.lit("''"), F.lit("'"))).when(F.upper(v) != "NULL", v))
    inserts = read_statements(spark, path).where(F.col("statement").rlike(_INSERT)).select(
        F.lower(F.regexp_extract("statement", _INSERT, 1)).alias("table_name"), written.alias("written"))
    inserts = save_table(inserts, fresh_path(spark, "sql-inserts"))
    tables = {}
    for name, schema in schemas.items():
        right = F.size("written") == len(schema)
        values = F.when(right, F.col("written")).otherwise(F.raise_error(F.lit(f"wrong number of values for {name}")))
        rows = inserts.where(F.col("table_name") == name.lower()).select(values.alias("written"))
        tables[name] = rows.select(*(_typed(F.col("written")[i], field.dataType).alias(field.name) for i, field in enumerate(schema)))
    return tables
