"""Dense row positions over a total order without a single-partition window.

``Window.orderBy(...)`` without ``partitionBy`` moves every row into one task.
Instead the rows are range-partitioned and sorted, the result is checkpointed
(so partition contents are fixed even if a task is re-run), each row takes its
index within its partition, and a tiny table of per-partition row counts gives
the offset of every partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordflow.session import work_dir

_INDEX_MASK = (1 << 33) - 1


def _partitions(df: DataFrame) -> int:
    spark = df.sparkSession
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "8")))


def dense_positions(df: DataFrame, order: Sequence[Column], name: str = "position",
                    start: int = 1, partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 0- or 1-based position of each row in ``order``.

    ``order`` must be a total order over distinct rows; exact copies of a row
    receive consecutive positions in arbitrary order among themselves.
    """
    n = partitions or _partitions(df)
    work_dir(df.sparkSession)
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order).checkpoint(eager=True)
    indexed = ranged.select("*", F.spark_partition_id().alias("__part"),
                            (F.monotonically_increasing_id().bitwiseAND(F.lit(_INDEX_MASK)))
                            .alias("__idx"))
    sizes = indexed.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    # One row per partition: bounded by the partition count, safe to broadcast.
    offsets = sizes.select(
        "__part",
        (F.coalesce(F.sum("__n").over(Window.orderBy("__part")
                                      .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
         ).alias("__off"))
    out = indexed.join(F.broadcast(offsets), "__part")
    return out.select(*df.columns,
                      (F.col("__off") + F.col("__idx") + F.lit(start)).cast("bigint").alias(name))
