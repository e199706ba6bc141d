"""Structured Streaming versions of the request-log jobs.

Both jobs read the request log as a stream and append to a Parquet table, and a
stopped job resumes from its saved progress without losing or repeating output.

The enrichment keeps no state: its output is kept by hour of the request, and each
micro-batch leaves out requests that the hours it touches already hold.  So a repeated
delivery is found however late it comes, and memory does not grow with the log.

The limiter decides requests in ``(ts, request_id)`` order, so they wait until the latest
request is more than the lateness bound ahead: no earlier one can then still arrive.  Each
micro-batch adds a version to the output: the requests that arrived, the decisions that
became due, and where that left their clients.  A version counts once it is committed,
so a micro-batch that is delivered again changes nothing.  Repeated deliveries have the
time of the first, so they wait beside it, or come too late.  A client is forgotten
only once its window, block and violation memory have expired, which never changes a
later decision.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from recordflow.model import RatePolicy
from recordflow.operators.rate_limit import DECISION_COLUMNS, forgettable, new_state, stepper
from recordflow.operators.request_log import enrich_requests
from recordflow.session import fresh_name
from recordflow.sources.store import committed_versions, version_tag, write_version
from recordflow.sources.tables import save_table

ENRICHED_COLUMNS = ["request_id", "ts", "client", "path_norm", "cost", "limit", "metered"]
ENRICHED_SCHEMA = ("request_id bigint, ts timestamp, client string, path_norm string, cost int, limit bigint, "
                   "metered boolean, hour bigint")
_US = 1_000_000

def enrich_request_stream(stream: DataFrame, output: str, checkpoint: str,
                          policy: RatePolicy = RatePolicy(),
                          available_now: bool = True) -> StreamingQuery:
    """Continuously enrich the log with client, normalised path, cost, limit and metering.

    Every request comes out once, however late it or a repeated delivery arrives.  Read
    the result with :func:`read_enriched`.  A micro-batch that is delivered again after a
    failure adds only what is missing.
    """
    def append(batch: DataFrame, _: int) -> None:
        rows = enrich_requests(batch.dropDuplicates(["request_id"]), policy, dedupe=False)
        # Hours since 1970; requests without a time share the first.
        hour = F.coalesce(F.floor(F.unix_micros("ts") / (3600 * _US)), F.lit(0)).alias("hour")
        hours = [r.hour for r in batch.select(hour).distinct().collect()]  # as many as the batch spans
        seen = _enriched(batch.sparkSession, output).where(F.col("hour").isin(hours)).select("hour", "request_id")
        fresh = rows.select(*ENRICHED_COLUMNS, hour).join(seen, ["hour", "request_id"], "left_anti")
        fresh.hint("rebalance", "hour").write.mode("append").partitionBy("hour").parquet(output)

    # Creates the folder, so that the first batch can read it.
    stream.sparkSession.createDataFrame([], ENRICHED_SCHEMA).write.mode("append").partitionBy("hour").parquet(output)
    writer = stream.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint).queryName("enrich_request_stream")
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _enriched(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.schema(ENRICHED_SCHEMA).parquet(output)


def read_enriched(spark: SparkSession, output: str) -> DataFrame:
    """The requests that :func:`enrich_request_stream` has written to ``output``."""
    return _enriched(spark, output).select(*ENRICHED_COLUMNS)


#: Every so many versions, the limiter writes the states of all clients and not only of those it has met.
WHOLE_EVERY = 20

_ROW_COLUMNS = ["client", "t_us", "request_id", "limit", "span_us", "state"]
_DECIDED = ("client string, t_us bigint, request_id bigint, count bigint, limit bigint, remaining bigint, reset bigint, "
            "retry_after bigint, limited boolean, state array<bigint>")
_DECIDED_ARROW = pa.schema([("client", pa.string()), *((c, pa.int64()) for c in (
    "t_us", "request_id", "count", "limit", "remaining", "reset", "retry_after")), ("limited", pa.bool_()), ("state", pa.list_(pa.int64()))])


def _decide(batches: Iterator[pa.RecordBatch], mode: str, policy: RatePolicy, until: int, forget: bool) -> Iterator[pa.RecordBatch]:
    """Decisions for rows sorted by client, time and id, and each client's state after them.

    A row with a ``state`` comes before its client's requests, which continue from it.
    The states that come out have no request id and the time ``until``.
    """
    step = stepper(mode, policy.block_seconds, policy.violation_ttl_s * _US)
    client, last_id, st = None, None, new_state()

    def after() -> list[tuple]:
        if client is None or (forget and forgettable(st, until)):
            return []
        return [(client, until, *[None] * 7, st)]

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _DECIDED_ARROW)], schema=_DECIDED_ARROW)

    for batch in batches:
        out = []
        for own, t, request_id, limit, span, state in zip(*(batch.column(c).to_pylist() for c in _ROW_COLUMNS)):
            if own != client:
                out += after()
                client, last_id, st = own, None, new_state()
            if state is not None:
                st = state
            elif request_id != last_id:
                last_id = request_id
                count, remaining, reset, retry, limited, _ = step(st, t, limit, span)
                out.append((own, t, request_id, count, limit, remaining, reset, retry, limited, None))
        if out:
            yield table(out)
    if rest := after():
        yield table(rest)


def _progress(spark: SparkSession, output: str) -> Iterator[dict]:
    """What the limiter's versions say of themselves, newest first."""
    for folder in reversed(committed_versions(spark, output)):
        yield json.loads(version_tag(spark, folder))


def _limit_batch(batch: DataFrame, output: str, tag: str, policy: RatePolicy, mode: str, lateness_us: int) -> None:
    """Take in one micro-batch, decide what has become due and commit both as a version."""
    spark, since, past = batch.sparkSession, None, []
    whole = False
    for version in _progress(spark, output):
        if not past:
            if version["tag"] == tag:
                return
            since = version["until"]
        # Older versions hold neither waiting requests nor states that newer ones lack.
        if whole and version["until"] + lateness_us < since:
            break
        past.append(version | {"states": not whole})
        whole = whole or version["whole"]
    latest = batch.agg(F.max(F.unix_micros("ts"))).first()[0]
    until = max(x for x in (since, latest - lateness_us if latest is not None else None, -1 << 62) if x is not None)

    folder, number = fresh_name("batch"), past[0]["number"] + 1 if past else 0
    span = (F.greatest(F.lit(1), F.ceil(F.lit(policy.window_ms) / 1000)) * _US if mode == "shared"
            else F.lit(policy.window_ms * 1000))
    t = F.col("t_us")
    arrived = enrich_requests(batch, policy, dedupe=False).where("metered").select(
        "client", F.unix_micros("ts").alias("t_us"), "request_id", F.col("limit").cast("bigint").alias("limit"),
        span.cast("bigint").alias("span_us"))
    save_table(arrived.where(t >= since) if since is not None else arrived, f"{output}/{folder}/arrived")
    waiting = [folder, *(v["folder"] for v in past if v["until"] + lateness_us >= since)]
    due = spark.read.parquet(*(f"{output}/{name}/arrived" for name in waiting)).where(t < until)
    if since is not None:
        due = due.where(t >= since)

    all_states = number % WHOLE_EVERY == 0
    if known := [f"{output}/{v['folder']}/decided" for v in past if v["states"]]:
        states = spark.read.parquet(*known).where("request_id IS NULL").groupBy("client").agg(F.max_by("state", "t_us").alias("state"))
        if not all_states:
            states = states.join(due.select("client").distinct(), "client", "left_semi")
        due = due.unionByName(states, allowMissingColumns=True)
    else:
        due = due.withColumn("state", F.lit(None).cast("array<bigint>"))
    # States have no time, so they come first.
    decided = (due.select(*_ROW_COLUMNS).repartition("client").sortWithinPartitions("client", "t_us", "request_id")
               .mapInArrow(lambda rows: _decide(rows, mode, policy, until, all_states), _DECIDED))
    save_table(decided, f"{output}/{folder}/decided")
    write_version(spark, output, {}, [], tag=json.dumps(
        {"tag": tag, "number": number, "until": until, "whole": all_states, "folder": folder}))


def rate_limit_stream(stream: DataFrame, output: str, checkpoint: str,
                      policy: RatePolicy = RatePolicy(), mode: str = "shared",
                      lateness: str = "24 hours", available_now: bool = True) -> StreamingQuery:
    """Continuously decide every metered request with the limiter rules ``mode``.

    Each request is decided once.  Read the decisions with :func:`read_decisions`.  Rows
    more than the lateness bound behind the stream's progress are dropped.
    """
    start = F.timestamp_seconds(F.lit(0))
    lateness_us = stream.sparkSession.range(1).select(F.unix_micros(start + F.expr(f"INTERVAL '{lateness}'"))).first()[0]

    def each(batch: DataFrame, batch_id: int) -> None:
        # The id is kept in the checkpoint: a restart keeps it, another query has its own.
        query = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        _limit_batch(batch, output.rstrip("/"), f"{query}-batch-{batch_id}", policy, mode, lateness_us)

    writer = stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint).queryName("rate_limit_stream")
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_decisions(spark: SparkSession, output: str) -> DataFrame:
    """The decisions that :func:`rate_limit_stream` has written to ``output``, with the columns of the batch decisions."""
    folders = [f"{output.rstrip('/')}/{version['folder']}/decided" for version in _progress(spark, output)]
    return spark.read.schema(_DECIDED).parquet(*folders).where("request_id IS NOT NULL").select(
        *(F.timestamp_micros("t_us").alias("ts") if c == "ts" else c for c in DECISION_COLUMNS))
