"""Loads, stores, JSON collections and document decoding."""

from __future__ import annotations

import json
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from recordflow.model import POSTS, RESOURCES
from recordflow.plans import load_jobs
from recordflow.sources import loader
from recordflow.sources.json_files import read_json_collection, read_json_lines
from recordflow.sources.store import read_store, write_version

PARENT = {r.child: (r.parent, r.foreign_key) for r in RESOURCES.relations}


def _python_violations(root):
    tables = {n: pq.read_table(os.path.join(root, f"{n}.parquet")).to_pylist() for n in RESOURCES.tables}
    out = {}
    for name, rows in tables.items():
        ids = Counter(r["id"] for r in rows)
        names = Counter(r["username"] for r in rows if name == "users" and r["username"] is not None)
        bad = 0
        for r in rows:
            v = r["id"] is None or ids[r["id"]] > 1
            if name == "users" and r["username"] is not None and names[r["username"]] > 1:
                v = True
            if name in PARENT:
                parent, fk = PARENT[name]
                if r[fk] is not None and r[fk] not in {p["id"] for p in tables[parent]}:
                    v = True
            bad += v
        out[name] = (len(rows), bad)
    return out


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_violation_counts(spark, request, folder):
    root = request.getfixturevalue(folder)
    got = {r.table_name: (r.records, r.violations)
           for r in loader.violation_counts(RESOURCES, load_jobs.source_tables(spark, root)).collect()}
    assert got == _python_violations(root)


def _clean_tables(spark):
    users = spark.createDataFrame(
        [(1, "Ann", "ann", None, None, None, '{"city": "X"}', None), (2, "Bo", "bo", None, None, None, None, None)],
        "id bigint, name string, username string, email string, phone string, website string, "
        "address string, company string")
    posts = spark.createDataFrame([(1, 1, "t", "b"), (2, None, "t", "b")],
                                  "id bigint, userId bigint, title string, body string")
    comments = spark.createDataFrame([(1, 1, "n", "e", "b")],
                                     "id bigint, postId bigint, name string, email string, body string")
    albums = spark.createDataFrame([(1, 2, "a")], "id bigint, userId bigint, title string")
    photos = spark.createDataFrame([(1, 1, "p", "u", None)],
                                   "id bigint, albumId bigint, title string, url string, thumbnailUrl string")
    todos = spark.createDataFrame([(1, 1, "t", True)], "id bigint, userId bigint, title string, completed boolean")
    return {"users": users, "posts": posts, "comments": comments, "albums": albums,
            "photos": photos, "todos": todos}


def test_load_if_empty_then_skip(spark, scratch):
    store = os.path.join(scratch, "store")
    tables = _clean_tables(spark)
    first = loader.load_if_empty(spark, RESOURCES, tables, store, "users").collect()[0]
    assert tuple(first) == (False, False, 8)
    again = loader.load_if_empty(spark, RESOURCES, tables, store, "users").collect()[0]
    assert tuple(again) == (True, False, 0)
    loaded = read_store(spark, store, RESOURCES.tables)
    assert loaded["photos"].count() == 1 and loaded["users"].count() == 2


def test_refused_load_and_refresh_keep_old_data(spark, scratch):
    store = os.path.join(scratch, "store")
    clean = _clean_tables(spark)
    write_version(spark, store, clean, RESOURCES.load_order())
    dirty = dict(clean)
    dirty["posts"] = clean["posts"].unionByName(
        spark.createDataFrame([(3, 99, "t", "b")], "id bigint, userId bigint, title string, body string"))
    out = {r.table_name: tuple(r)[1:] for r in loader.full_refresh(spark, RESOURCES, dirty, store).collect()}
    assert out["posts"] == (2, 2, False) and all(not v[2] for v in out.values())
    bigger = dict(clean)
    bigger["todos"] = clean["todos"].unionByName(
        spark.createDataFrame([(2, 2, "x", False)], "id bigint, userId bigint, title string, completed boolean"))
    out = {r.table_name: tuple(r)[1:] for r in loader.full_refresh(spark, RESOURCES, bigger, store).collect()}
    assert out["todos"] == (1, 2, True) and all(v[2] for v in out.values())
    refused = loader.load_if_empty(spark, RESOURCES, dirty, os.path.join(scratch, "other"), "users")
    assert tuple(refused.collect()[0]) == (False, True, 0)


def test_json_collection_round_trip(spark, scratch, sf001):
    posts = pq.read_table(os.path.join(sf001, "posts.parquet")).to_pylist()
    folder = os.path.join(scratch, "arrays")
    os.makedirs(folder)
    for i in range(3):
        with open(os.path.join(folder, f"part-{i}.json"), "w", encoding="utf-8") as fh:
            json.dump(posts[i::3], fh)
    got = Counter(tuple(r) for r in read_json_collection(spark, folder, POSTS.schema).collect())
    assert got == Counter((p["id"], p["userId"], p["title"], p["body"]) for p in posts)
    with open(os.path.join(folder, "part-9.json"), "w", encoding="utf-8") as fh:
        json.dump({"id": 1}, fh)
    with pytest.raises(Exception):
        read_json_collection(spark, folder, POSTS.schema).collect()


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_export_round_trip(spark, request, folder):
    root = request.getfixturevalue(folder)
    users = {u["id"]: u for u in pq.read_table(os.path.join(root, "users.parquet")).to_pylist()}
    for row in load_jobs.export_users_json(spark, root).collect():
        obj = json.loads(row.json)
        u = users[row.id]
        assert set(obj) == set(u)
        for k, v in u.items():
            if k in ("address", "company") and v is not None:
                try:
                    expected = json.loads(v)
                except ValueError:
                    expected = v
                assert obj[k] == expected
            else:
                assert obj[k] == v


def _doc_fields(text, fields):
    if text is None:
        return (None,) + (None,) * len(fields)
    try:
        doc = json.loads(text)
    except ValueError:
        doc = None
    if not isinstance(doc, dict):
        return (False,) + (None,) * len(fields)
    out = [True]
    for path, kind in fields:
        v = doc
        for part in path:
            v = v.get(part) if isinstance(v, dict) else None
        if kind == "string":
            out.append(v if isinstance(v, str) else None)
        elif isinstance(v, bool):
            out.append(None)
        elif isinstance(v, (int, float)):
            out.append(float(v))
        elif isinstance(v, str):
            try:
                out.append(float(v) if v.strip() == v and v.lower() == v and "e" not in v.lower() else None)
            except ValueError:
                out.append(None)
        else:
            out.append(None)
    return tuple(out)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_users_document_fields(spark, request, folder):
    root = request.getfixturevalue(folder)
    users = pq.read_table(os.path.join(root, "users.parquet")).to_pylist()
    addr = [(("street",), "string"), (("suite",), "string"), (("city",), "string"),
            (("zipcode",), "string"), (("geo", "lat"), "number"), (("geo", "lng"), "number")]
    comp = [(("name",), "string"), (("catchPhrase",), "string"), (("bs",), "string")]
    exp = {u["id"]: _doc_fields(u["address"], addr) + _doc_fields(u["company"], comp) for u in users}
    got = {r.id: tuple(r)[1:] for r in load_jobs.users_document_fields(spark, root).collect()}
    assert got == exp


def test_quarantine_follows_broken_references(spark, scratch):
    clean = _clean_tables(spark)
    more = {
        "users": [(3, None, "ann", None, None, None, None, None), (4, None, None, None, None, None, None, None),
                  (5, None, None, None, None, None, None, None), (5, None, None, None, None, None, None, None)],
        "posts": [(3, 3, "t", "b"), (4, 99, "t", "b")],
        "comments": [(2, 3, "n", "e", "b"), (3, 4, "n", "e", "b"), (4, None, "n", "e", "b"), (5, 77, "n", "e", "b")]}
    tables = {n: df.union(spark.createDataFrame(more[n], df.schema)) if n in more else df for n, df in clean.items()}
    store = os.path.join(scratch, "store")
    refused = loader.load_with_quarantine(spark, RESOURCES, tables, store).collect()
    assert {tuple(r) for r in refused} == {
        ("users", 3, "repeated_username"), ("posts", 3, "quarantined_parent"), ("posts", 4, "missing_parent"),
        ("comments", 2, "quarantined_parent"), ("comments", 3, "quarantined_parent"), ("comments", 5, "missing_parent")}
    loaded = read_store(spark, store, [*RESOURCES.tables, "users_quarantine"])
    assert sorted(r.id for r in loaded["users"].collect()) == [1, 2, 4, 5]
    assert [r.username for r in loaded.pop("users_quarantine").collect()] == ["ann"]
    assert all(r.violations == 0 for r in loader.violation_counts(RESOURCES, loaded).collect())


def test_json_lines_are_read_leniently_but_not_lossily(spark, scratch):
    # Made-up records.
    lines = ['{"id": 1, "title": "a\\nb", "completed": 1, "extra": {"x": 1}}', '{"id": 2, "userId": 7}']
    good, bad = os.path.join(scratch, "good.json"), os.path.join(scratch, "bad.json")
    with open(good, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines))
    rows = sorted(map(tuple, read_json_lines(spark, good, RESOURCES.spec("todos")).collect()))
    assert rows == [(1, None, "a\nb", True), (2, 7, None, False)]
    for wrong in ('{"title": "no key"}', '{"id": "seven"}', '{"id": 3'):
        with open(bad, "w", encoding="utf-8") as fh:
            fh.write("\n".join([*lines, wrong]))
        with pytest.raises(Exception):
            read_json_lines(spark, bad, RESOURCES.spec("todos")).collect()


def test_mistyped_field_in_an_array_file_fails(spark, scratch):
    with open(os.path.join(scratch, "posts.json"), "w", encoding="utf-8") as fh:
        json.dump([{"id": 1}, {"id": "7"}], fh)
    with pytest.raises(Exception):
        read_json_collection(spark, scratch, POSTS.schema).collect()
