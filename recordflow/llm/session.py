"""Session needs that the corpus operators share."""

from __future__ import annotations

from pyspark.sql import SparkSession

from recordflow.session import work_dir

BATCH_BYTES = "4m"


def prepare(spark: SparkSession) -> None:
    """Make sure of a checkpoint folder, and keep Arrow batches of texts small.

    Spark's default batch of 10,000 rows can hold very long texts several times over in
    each Python worker.  The setting stays on the session, as plans run after the
    operator has returned.
    """
    work_dir(spark)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
