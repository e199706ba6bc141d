"""The streaming limiter over several micro-batches agrees with the batch limiter."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

from recordflow.model import REQUESTS_SCHEMA
from recordflow.operators.rate_limit import DECISION_COLUMNS, rate_limit_decisions
from recordflow.operators.request_log import enrich_requests
from recordflow.streaming import request_stream


def test_decisions_do_not_depend_on_micro_batches(spark, scratch, monkeypatch):
    """States pass through versions that hold all clients and versions that hold some."""
    monkeypatch.setattr(request_stream, "WHOLE_EVERY", 3)
    draw, start = random.Random(7), datetime(2026, 5, 4, tzinfo=timezone.utc)
    rows = []
    for i in range(3000):  # made-up requests in bursts, an hour apart, up to 30 minutes late
        at = start + timedelta(hours=i // 600, seconds=draw.randrange(40))
        rows.append((i, at, f"10.0.0.{draw.randrange(4) if i < 1800 else draw.randrange(3)}", None, None, "GET", "/api/posts", None))
    rows += rows[100:400]  # repeated deliveries
    rows.sort(key=lambda r: r[1] + timedelta(minutes=draw.randrange(30)))
    closing = (-1, start + timedelta(days=3), None, None, None, "GET", "/health", None)
    source, output, checkpoint = f"{scratch}/source", f"{scratch}/output", f"{scratch}/checkpoint"
    for part in (rows[:900], rows[900:1700], rows[1700:2500], rows[2500:], [closing]):
        spark.createDataFrame(part, REQUESTS_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        stream = spark.readStream.schema(REQUESTS_SCHEMA).parquet(source)
        request_stream.rate_limit_stream(stream, output, checkpoint, mode="memory", lateness="45 minutes").awaitTermination()
    log = enrich_requests(spark.createDataFrame(rows, REQUESTS_SCHEMA)).where("metered")
    expected = sorted(tuple(r) for r in rate_limit_decisions(log).select(*DECISION_COLUMNS).collect())
    assert any(r[-1] for r in expected)
    assert sorted(tuple(r) for r in request_stream.read_decisions(spark, output).collect()) == expected
