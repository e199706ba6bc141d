"""Applying write-request batches to a versioned store."""

from __future__ import annotations

import datetime as dt
import os

from recordflow.model import CHANGES_SCHEMA, RESOURCES
from recordflow.sources.store import committed_versions, read_store, write_version
from recordflow.streaming import change_stream
from tests.test_loads import _clean_tables


def test_batch_applies_once_and_in_order(spark, scratch):
    store = os.path.join(scratch, "store")
    write_version(spark, store, _clean_tables(spark), RESOURCES.load_order())
    now = dt.datetime(2026, 5, 4, tzinfo=dt.timezone.utc)
    log = spark.createDataFrame([
        (1, now, "posts", "POST", None, '{"userId": 2, "title": "new"}'),
        (2, now, "posts", "PATCH", 1, '{"title": "renamed"}'),
        (3, now, "users", "DELETE", 1, None),
        (4, now, "posts", "PUT", 99, '{"title": "x"}'),
        (5, now, "posts", "POST", None, '{"title": 5}'),
    ], CHANGES_SCHEMA)
    change_stream.apply_change_batch(log.where("seq < 3"), store, "batch-0")
    change_stream.apply_change_batch(log.where("seq < 3"), store, "batch-0")
    change_stream.apply_change_batch(log.where("seq >= 3"), store, "batch-1")
    assert len(committed_versions(spark, store)) == 3
    statuses = {r.seq: r.status for r in change_stream.read_statuses(spark, store).collect()}
    assert statuses == {1: "inserted", 2: "patched", 3: "deleted", 4: "not_found", 5: "bad_type"}
    tables = read_store(spark, store, RESOURCES.tables)
    posts = {r.id: (r.userId, r.title) for r in tables["posts"].collect()}
    # Post 1 was patched, then removed with its user; the new post of user 2 stays.
    assert posts == {2: (None, "t"), 3: (2, "new")}
    assert tables["users"].count() == 1 and tables["todos"].count() == 0
    assert tables["comments"].count() == 0
    # All requests in one batch leave the same tables.
    other = os.path.join(scratch, "other")
    write_version(spark, other, _clean_tables(spark), RESOURCES.load_order())
    change_stream.apply_change_batch(log.unionByName(log), other, "batch-0")
    for name, rows in read_store(spark, other, RESOURCES.tables).items():
        assert sorted(map(repr, rows.collect())) == sorted(map(repr, tables[name].collect()))


def test_a_new_query_does_not_skip_its_first_batch(spark, scratch):
    store, source = os.path.join(scratch, "store"), os.path.join(scratch, "source")
    write_version(spark, store, _clean_tables(spark), RESOURCES.load_order())
    now = dt.datetime(2026, 5, 4, tzinfo=dt.timezone.utc)
    spark.createDataFrame([(1, now, "posts", "DELETE", 99, None)], CHANGES_SCHEMA).write.parquet(source)
    for name in ("first", "second"):
        stream = spark.readStream.schema(CHANGES_SCHEMA).parquet(source)
        change_stream.change_stream_apply(stream, store, os.path.join(scratch, name)).awaitTermination()
    statuses = change_stream.read_statuses(spark, store).collect()
    assert len(statuses) == 2
    assert len({r.batch for r in statuses}) == 2 and not any(r.batch.startswith("None") for r in statuses)
