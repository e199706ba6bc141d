"""Continuous application of write requests to a versioned store.

Each micro-batch of the write log is applied to the store's current tables as if one
request at a time, in ``seq`` order.  Requests that arrive in order thus leave the same
tables however they fall into micro-batches.  The result is committed as one new store
version tagged with the query and micro-batch id, together with the request statuses.
Key ranges of a table that no request has changed keep their files.
``foreachBatch`` may re-deliver a batch after a failure; a batch whose tag is
already the current version is skipped, so no request is applied twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from recordflow.model import RESOURCES, Model
from recordflow.operators.replay import replay_requests
from recordflow.operators.validate import validate_bodies
from recordflow.sources.store import (committed_versions, current_version, read_store, version_tag,
                                      write_version)

STATUS_TABLE = "statuses"


def apply_change_batch(batch: DataFrame, store: str, tag: str, model: Model = RESOURCES) -> None:
    """Apply one batch of write requests to the store and commit a new version."""
    spark = batch.sparkSession
    folder = current_version(spark, store)
    if folder is not None and version_tag(spark, folder) == tag:
        return
    tables = read_store(spark, store, model.tables)
    # One request per seq, however often it was delivered.
    done = replay_requests(model, tables, validate_bodies(batch.dropDuplicates(["seq"]), model))
    statuses = done.statuses.select("seq", "resource", F.col("id").alias("target_id"), "status", F.lit(tag).alias("batch"))
    write_version(spark, store, done.tables(), model.load_order(), tag=tag, extra={STATUS_TABLE: statuses},
                  keys=model.keys())


def change_stream_apply(stream: DataFrame, store: str, checkpoint: str, model: Model = RESOURCES,
                        available_now: bool = True) -> StreamingQuery:
    """Keep the store current with the arriving write log."""
    def each(batch: DataFrame, batch_id: int) -> None:
        # The id is kept in the checkpoint: a restart keeps it, another query has its own.
        query = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        apply_change_batch(batch, store, f"{query}-batch-{batch_id}", model)

    writer = (stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
              .queryName("change_stream_apply"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_statuses(spark, store: str) -> DataFrame:
    """Statuses of every request applied so far, over all committed versions."""
    folders = [f for f in committed_versions(spark, store) if version_tag(spark, f) is not None]
    return spark.read.parquet(*[f"{f}/{STATUS_TABLE}.parquet" for f in folders])
