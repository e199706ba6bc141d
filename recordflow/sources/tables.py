"""Reading stored tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recordflow.model import SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def save_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to the new Parquet table ``path`` and return that table."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def scan_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a registered table from ``root`` with its declared schema.

    The declared schema is applied at the scan, so column pruning and filter
    pushdown reach the Parquet reader; an unregistered name is an error.
    """
    if name not in SCHEMAS:
        raise KeyError(f"unknown table: {name!r}")
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
