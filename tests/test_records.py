"""Record helpers: conforming, key checks, upserts, encoding, previews and masks."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from recordflow.model import RESOURCES, TODOS, USERS, Relation
from recordflow.operators import records


def test_conform_records(spark):
    raw = spark.createDataFrame(
        [(1, "t", None, "x"), (3, None, 1, "z")],
        "id bigint, title string, completed int, colour string")
    out = {r.id: tuple(r) for r in records.conform_records(raw, TODOS).collect()}
    assert out == {1: (1, None, "t", False), 3: (3, None, None, True)}
    unkeyed = spark.createDataFrame([(1, "t"), (None, "no key")], "id bigint, title string")
    with pytest.raises(Exception, match="has no id"):
        records.conform_records(unkeyed, TODOS).collect()
    users = spark.createDataFrame([(1, "{}"), (2, '{"a": 1}'), (3, " ")], "id bigint, address string")
    docs = {r.id: r.address for r in records.conform_records(users, USERS).collect()}
    assert docs == {1: None, 2: '{"a": 1}', 3: None}


def test_unique_and_foreign_keys(spark):
    existing = spark.createDataFrame([(1, "ann")], "id bigint, username string")
    rows = spark.createDataFrame([(10, "ann"), (11, "bo"), (12, "bo"), (13, None), (14, None)],
                                 "seq bigint, username string")
    ok = {r.seq: r.unique_ok for r in records.check_unique(rows, existing, "username").collect()}
    assert ok == {10: False, 11: True, 12: False, 13: True, 14: True}
    posts = spark.createDataFrame([(1, 1), (2, 5), (3, None)], "id bigint, userId bigint")
    fk = {r.id: r.fk_ok for r in records.check_foreign_keys(
        posts, existing, Relation("users", "posts", "userId")).collect()}
    assert fk == {1: True, 2: False, 3: True}
    assert RESOURCES.parent_of("posts").parent == "users"


def test_upsert_by_key(spark):
    table = spark.createDataFrame([(1, "A", "1", "d", "t0"), (2, "B", "2", "d", "t0")],
                                  "id bigint, key string, value string, description string, updated_at string")
    changes = spark.createDataFrame([(1, "A", "9"), (2, "A", "10"), (3, "C", "3"), (4, "B", None)],
                                    "seq bigint, key string, value string")
    new, report = records.upsert_by_key(table, changes, "key", "value", F.lit("t1"),
                                        new_defaults={"description": F.lit("")})
    rows = {r.key: (r.value, r.description, r.updated_at) for r in new.collect()}
    assert rows == {"A": ("10", "d", "t1"), "B": (None, "d", "t1"), "C": ("3", "", "t1")}
    assert {r.key: r.action for r in report.collect()} == {"A": "updated", "B": "updated", "C": "created"}


def test_encode_preview_mask(spark):
    df = spark.createDataFrame([(1, {"a": None}, "abcdef", "ADMIN_KEY", "")],
                               "id bigint, doc map<string,string>, text string, key string, value string")
    enc = records.encode_json_columns(df).collect()[0]
    assert json.loads(enc.doc) == {"a": None} and enc.text == "abcdef"
    pre = records.preview_columns(df, {"id": "id", "text": "short"}, {"text": 3}).collect()[0]
    assert tuple(pre) == (1, "abc")
    masked = records.mask_sensitive(df, "key", "value", ["ADMIN_KEY"]).collect()[0]
    assert masked.value == "***"


def test_coerce_flag(spark):
    """Flags stored as numbers are true unless zero; null and text are false."""
    from recordflow.functions.documents import coerce_flag

    rows = spark.createDataFrame([(1, True, "true"), (0, False, "x"), (2, None, None), (None, None, "1")], "n int, b boolean, s string")
    got = rows.select(*(coerce_flag(F.col(c), kind) for c, kind in rows.dtypes)).collect()
    assert [tuple(r) for r in got] == [(True, True, False), (False, False, False), (True, False, False), (False, False, False)]
