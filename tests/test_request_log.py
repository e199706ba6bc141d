"""Request-log jobs against the plain-Python statement of their rules."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from recordflow.operators import rate_limit, request_log
from recordflow.plans import traffic as T

FOLDERS = ["sf001", "odd"]


#: Made-up requests: peer, X-Forwarded-For, X-Real-IP, and the client and source to expect.
ATTRIBUTIONS = [
    ("192.0.2.9", None, None, "192.0.2.9", "peer"),
    ("192.0.2.9", "198.51.100.1", "198.51.100.2", "192.0.2.9", "peer"),
    ("2001:DB8::A", None, None, "2001:db8::a", "peer"),
    ("::ffff:192.0.2.9", None, None, "192.0.2.9", "peer"),
    (None, "198.51.100.1", None, "unknown", "unknown"),
    ("", None, None, "unknown", "unknown"),
    ("unknown", None, "198.51.100.2", "unknown", "unknown"),
    ("127.0.0.1", "198.51.100.1", "198.51.100.2", "198.51.100.1", "forwarded"),
    ("127.0.0.1", "203.0.113.7, 198.51.100.1 ,127.0.0.1", None, "198.51.100.1", "forwarded"),
    ("::1", "junk, 198.51.100.1, 198.51.100.3:8080", None, "198.51.100.1", "forwarded"),
    ("::1", "::1, 127.0.0.1", "198.51.100.2", "::1", "forwarded"),
    ("127.0.0.1", "junk,,unknown", "198.51.100.2", "127.0.0.1", "fallback"),
    ("127.0.0.1", None, "198.51.100.2", "198.51.100.2", "real_ip"),
    ("127.0.0.1", "", "not an address", "127.0.0.1", "fallback"),
    ("127.0.0.1", None, None, "127.0.0.1", "fallback"),
]


def test_clients_of_hand_written_requests(spark):
    rows = [(i, *case[:3]) for i, case in enumerate(ATTRIBUTIONS)]
    log = spark.createDataFrame(rows, "request_id bigint, peer_ip string, x_forwarded_for string, x_real_ip string")
    got = {r.request_id: (r.client, r.source) for r in request_log.resolve_client_ip(log).collect()}
    assert got == {i: case[3:] for i, case in enumerate(ATTRIBUTIONS)}


def test_trusted_networks_of_hand_written_peers(spark):
    cases = {"127.0.0.1": True, "::1": True, "203.0.113.255": True, "203.0.114.0": False, "2001:db8:7fff::1": True,
             "2001:db8:8000::1": False, "unknown": False, "127.0.0.2": False, "junk": False}
    peers = spark.createDataFrame([(ip,) for ip in cases], "peer string")
    got = request_log.tag_trusted(peers, "peer", T.NETWORK_TRUST_LIST)
    assert {r.peer: r.trusted for r in got.collect()} == cases


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_last_policy_stays_in_force(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(request_log, "BROADCAST_POLICY_ROWS", broadcast_rows)
    at = lambda day: dt.datetime(2026, 1, day, 12)
    history = spark.createDataFrame([(1, at(2), True, 500, None), (2, at(4), None, 700, None)],
                                    "change_id bigint, effective_at timestamp, enabled boolean, max_requests bigint, window_ms bigint")
    log = spark.createDataFrame([(day, at(day)) for day in (1, 2, 3, 4, 5, 9)], "request_id bigint, ts timestamp")
    got = {r.request_id: r.max_requests for r in request_log.attach_policy(log, history).collect()}
    assert got == {1: 100, 2: 500, 3: 500, 4: 700, 5: 700, 9: 700}


def _decisions(df):
    return {r.request_id: (r["count"], r["limit"], r.remaining, r.reset, r.retry_after, r.limited)
            for r in df.collect()}


def test_policy_bucketed_join_matches_broadcast(spark, sf001, monkeypatch):
    """Long policy histories use a day-bucketed join; it must give the same policy."""
    expected = {r.request_id: tuple(r)[2:] for r in T.attach_policy(spark, sf001).collect()}
    monkeypatch.setattr(request_log, "BROADCAST_POLICY_ROWS", 0)
    got = {r.request_id: tuple(r)[2:] for r in T.attach_policy(spark, sf001).collect()}
    assert got == expected


def test_blocked_requests_have_nothing_remaining(spark):
    """By hand: a dear request starts a block, and a cheaper one within it has a higher limit than the count."""
    from recordflow.operators import rate_limit

    at = dt.datetime(2026, 5, 4, tzinfo=dt.timezone.utc)
    rows = spark.createDataFrame([(i, "a", at + dt.timedelta(seconds=s), limit) for i, s, limit in
                                  [(1, 0, 2), (2, 1, 2), (3, 2, 2), (4, 3, 9), (5, 301, 9), (6, 302, 9)]],
                                 "request_id long, client string, ts timestamp, limit long")
    expected = [(1, 2, 1, 60, 0, False), (2, 2, 0, 60, 0, False), (3, 2, 0, 302, 300, True),
                (3, 9, 0, 302, 299, True), (3, 9, 0, 302, 1, True), (1, 9, 8, 362, 0, False)]
    got = rate_limit.rate_limit_decisions(rows).orderBy("request_id").collect()
    start = int(at.timestamp())
    assert [(r["count"], r.limit, r.remaining, r.reset - start, r.retry_after, r.limited) for r in got] == expected


def test_limiter_partitions_grow_with_the_log(spark, monkeypatch):
    """A partition may be held in memory, so its size must not follow the log's."""
    monkeypatch.setattr(rate_limit, "PARTITION_ROWS", 100)
    rows = spark.range(2000).select(F.col("id").alias("request_id"), F.lit("10.0.0.1").alias("client"),
                                    F.timestamp_seconds("id").alias("ts"), F.lit(5).alias("limit"))
    decided = rate_limit.run_fold(rows, "memory")
    sizes = decided.groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in sizes) == 2000
    assert max(r["count"] for r in sizes) <= 400
