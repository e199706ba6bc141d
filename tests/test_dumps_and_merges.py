"""SQL text dumps, merged stores, and the continuous enrichment of the request log."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from recordflow.model import REQUESTS_SCHEMA, RESOURCES, SCHEMAS
from recordflow.session import work_dir
from recordflow.sources import merging
from recordflow.sources.merging import merge_stores
from recordflow.sources.sql_dump import read_sql_dump, read_statements
from recordflow.sources.store import read_store
from recordflow.streaming import request_stream
from tests.test_loads import _clean_tables

# Made-up statements: text with line breaks, quotes, and what looks like a statement.
DUMP = """CREATE TABLE posts (
  id bigint, title text
);
INSERT INTO posts VALUES(1,7,'It''s','a;\r
INSERT INTO posts VALUES(9,9,''x'',NULL);

b');
INSERT INTO "posts" VALUES (-2, NULL, '', 'NULL');
INSERT INTO other VALUES(1);
insert into todos VALUES(1,1,'(t, 0)',2);
INSERT INTO todos VALUES(2,1,NULL,NULL);
INSERT INTO todos VALUES(3,1,''';',0);
"""


def test_sql_dump(spark, scratch):
    dump = os.path.join(scratch, "dump.sql")
    with open(dump, "w", encoding="utf-8", newline="") as fh:
        fh.write(DUMP.replace("insert into", "INSERT  INTO"))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in (before, "40b"):  # 40 bytes cut the file within statements
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            tables = read_sql_dump(spark, dump, {n: SCHEMAS[n] for n in ("posts", "todos", "albums")})
            assert {tuple(r) for r in tables["posts"].collect()} == {
                (1, 7, "It's", "a;\r\nINSERT INTO posts VALUES(9,9,'x',NULL);\n\nb"), (-2, None, "", "NULL")}
            assert {tuple(r) for r in tables["todos"].collect()} == {(1, 1, "(t, 0)", True), (2, 1, None, False), (3, 1, "';", False)}
            assert tables["albums"].isEmpty()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    with pytest.raises(Exception):
        read_sql_dump(spark, dump, {"other": SCHEMAS["posts"]})["other"].collect()


def test_merged_stores(spark, scratch):
    first = _clean_tables(spark)
    # Post 40 has no row, but a comment refers to it: no added post may take its id.
    first["comments"] = first["comments"].union(spark.createDataFrame([(2, 40, "n", "e", "b")], first["comments"].schema))
    second = _clean_tables(spark)
    second["users"] = second["users"].where("id = 2").union(spark.createDataFrame(
        [(5, "Cy", "cy", None, None, None, None, None), (6, None, None, None, None, None, None, None)], second["users"].schema))
    second["posts"] = second["posts"].union(spark.createDataFrame([(3, 5, "t", "b"), (8, 2, "t", "b"), (8, 2, "t", "b")], second["posts"].schema))
    store = os.path.join(scratch, "merged")
    got = {(r.table_name, r.old_id): tuple(r)[2:] for r in merge_stores(spark, RESOURCES, first, second, store).collect()}
    assert got == {
        ("users", 2): (2, None, False), ("users", 5): (3, None, True), ("users", 6): (4, None, True),
        ("posts", 1): (41, None, True), ("posts", 2): (42, None, True), ("posts", 3): (43, 3, True), ("posts", 8): (44, 2, True),
        ("comments", 1): (3, 41, True), ("albums", 1): (2, 2, True), ("photos", 1): (2, 2, True), ("todos", 1): (2, None, True)}
    merged = read_store(spark, store, RESOURCES.tables)
    assert {n: df.count() for n, df in merged.items()} == {"users": 4, "posts": 6, "comments": 3, "albums": 2, "photos": 2, "todos": 2}
    assert {(r.id, r.postId) for r in merged["comments"].collect()} == {(1, 1), (2, 40), (3, 41)}


def test_late_requests_and_deliveries_are_enriched_once(spark, scratch):
    source, output, checkpoint = (os.path.join(scratch, n) for n in ("source", "output", "checkpoint"))
    start = dt.datetime(2026, 5, 4, tzinfo=dt.timezone.utc)

    def arrive(*requests):
        rows = [(i, start + dt.timedelta(hours=h), "10.0.0.1", None, None, "GET", "/posts/", None) for i, h in requests]
        spark.createDataFrame(rows, REQUESTS_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        stream = spark.readStream.schema(REQUESTS_SCHEMA).parquet(source)
        request_stream.enrich_request_stream(stream, output, checkpoint).awaitTermination()
        return sorted((r.request_id, r.path_norm) for r in request_stream.read_enriched(spark, output).collect())

    assert arrive((1, 0), (1, 0), (2, 100)) == [(1, "/posts"), (2, "/posts")]
    # Days behind: a new request counts, a repeated delivery does not.
    assert arrive((3, 0), (1, 0), (2, 100)) == [(1, "/posts"), (2, "/posts"), (3, "/posts")]


def test_statements_on_one_line_are_not_shuffled(spark, scratch):
    dump = os.path.join(scratch, "lines.sql")
    with open(dump, "w", encoding="utf-8") as fh:
        fh.write("".join(f"INSERT INTO albums VALUES({i},1,'title {i}');\n" for i in range(1000)))
        fh.write("INSERT INTO albums VALUES(1000,1,'two\nlines');\n")
    statements = read_statements(spark, dump)
    assert statements.count() == 1001
    kept = [d for d in os.listdir(work_dir(spark).removeprefix("file:")) if d.startswith("sql-lines")]
    newest = max(kept, key=lambda d: os.path.getmtime(os.path.join(work_dir(spark).removeprefix("file:"), d)))
    # The first line of the file, and the statement over two lines.
    assert spark.read.parquet(f"{work_dir(spark)}/{newest}").count() == 3


def test_merged_tables_are_read_without_a_shuffle(spark, scratch, monkeypatch):
    """Writing a version reads each table several times."""
    plans = []

    def keep_plans(spark, store, tables, *_, **__):
        plans.extend(df._jdf.queryExecution().executedPlan().toString() for df in tables.values())

    monkeypatch.setattr(merging, "write_version", keep_plans)
    merge_stores(spark, RESOURCES, _clean_tables(spark), _clean_tables(spark), os.path.join(scratch, "unused"))
    assert len(plans) == 6 and not any("Exchange" in plan for plan in plans)
