"""List reads against their SQL statements, plus hand-built edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from recordflow.model import POSTS, TODOS, Relation
from recordflow.operators import query
from recordflow.plans import list_reads as L
from tests.oracle import check_against_sql

CASES = [
    ("list_posts_query", L.list_posts_query, L.LIST_POSTS_QUERY_SQL),
    ("filter_posts_by_user", L.filter_posts_by_user, L.FILTER_POSTS_BY_USER_SQL),
    ("filter_todos_by_flag", L.filter_todos_by_flag, L.FILTER_TODOS_BY_FLAG_SQL),
    ("search_comments", L.search_comments, L.SEARCH_COMMENTS_SQL),
    ("search_posts_literal", L.search_posts_literal, L.SEARCH_POSTS_LITERAL_SQL),
    ("lookup_change_targets", L.lookup_change_targets, L.LOOKUP_CHANGE_TARGETS_SQL),
    ("sort_posts_by_title", L.sort_posts_by_title, L.SORT_POSTS_BY_TITLE_SQL),
    ("paginate_photos", L.paginate_photos, L.PAGINATE_PHOTOS_SQL),
    ("slice_posts", L.slice_posts, L.SLICE_POSTS_SQL),
    ("children_first_page", L.children_first_page, L.CHILDREN_FIRST_PAGE_SQL),
    ("children_list_query", L.children_list_query, L.CHILDREN_LIST_QUERY_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_list_read_matches_sql(spark, request, folder, name, job, sql):
    root = request.getfixturevalue(folder)
    check_against_sql(job(spark, root), root, sql, name)


@pytest.fixture()
def posts(spark):
    rows = [(1, 1, "Zeta", "x"), (2, 1, None, "100% sure"), (3, 2, "alpha", "a_b"),
            (4, 1, "Zeta", "back\\slash"), (5, None, "Éclair", "CAFÉ"), (6, 1, "café", None)]
    return spark.createDataFrame(rows, "id bigint, userId bigint, title string, body string")


def test_search_folds_ascii_only(posts):
    ids = sorted(r.id for r in query.search_text(posts, ["title", "body"], "CAFé").collect())
    assert ids == [6]
    assert sorted(r.id for r in query.search_text(posts, ["title", "body"], "%").collect()) == [2]
    assert sorted(r.id for r in query.search_text(posts, ["title", "body"], "_").collect()) == [3]
    assert query.search_text(posts, ["title"], "").count() == 6


def test_filter_value_text(posts):
    assert query.filter_equals(posts, POSTS, {"userId": "1.0"}).count() == 4
    assert query.filter_equals(posts, POSTS, {"userId": "abc"}).count() == 0
    assert query.filter_equals(posts, POSTS, {"userId": "1.5"}).count() == 0
    assert query.filter_equals(posts, POSTS, {"body": "x", "nope": "1"}).count() == 6


def test_sort_ties_and_nulls(posts):
    desc = [r.id for r in query.sort_by(posts, POSTS, "title", "dEsC").collect()]
    assert desc == [5, 6, 3, 1, 4, 2]
    asc = [r.id for r in query.sort_by(posts, POSTS, "title", "up").collect()]
    assert asc == [2, 1, 4, 3, 6, 5]
    ignored = [r.id for r in query.sort_by(posts, POSTS, "body", "desc").collect()]
    assert ignored == [1, 2, 3, 4, 5, 6]


def test_pages_concatenate_to_sorted_table(spark):
    df = spark.range(0, 237).select(F.col("id"), (F.col("id") % 7).alias("userId"),
                                    F.lit("t").alias("title"), F.lit("b").alias("body"))
    order = query.sort_columns(POSTS, "userId", "asc")
    got = []
    for page in range(1, 4):
        got += [r.id for r in query.paginate(df, order, page, 100).orderBy("position").collect()]
    expected = [r.id for r in df.orderBy(*order).collect()]
    assert got == expected
    assert query.paginate(df, order, 1, 1000).count() == 100
    assert query.paginate(df, order, 1, None).count() == 10
    with pytest.raises(ValueError):
        query.paginate(df, order, 0, 10)


def test_slices(spark):
    df = spark.range(0, 300).select("id")
    order = [F.col("id").asc()]
    assert query.slice_rows(df, order, 10, 5).count() == 0
    capped = query.slice_rows(df, order, 10, 250).collect()
    assert [(r.position, r.id) for r in capped][:2] == [(10, 10), (11, 11)] and len(capped) == 100
    uncapped = query.slice_rows(df, order, 20).collect()
    assert len(uncapped) == 280 and all(r.position == r.id for r in uncapped)


def test_children_page_reports_missing_and_childless(spark):
    posts = spark.createDataFrame([(1,), (2,)], "id bigint")
    comments = spark.createDataFrame([(i, 1) for i in range(1, 13)] + [(50, 9), (51, None)],
                                     "id bigint, postId bigint")
    out = query.children_first_page(posts, comments, Relation("posts", "comments", "postId"), "id",
                                    10, "post_id", "comment_id").collect()
    by_post = {}
    for r in out:
        by_post.setdefault(r.post_id, []).append((r.found, r.position, r.comment_id))
    assert sorted(by_post[1]) == [(True, i, i) for i in range(1, 11)]
    assert by_post[2] == [(True, None, None)]
    assert by_post[9] == [(False, 1, 50)]
    assert None not in by_post


def test_children_list_options_apply_per_parent(spark):
    users = spark.createDataFrame([(1,), (2,)], "id bigint")
    todos = spark.createDataFrame(
        [(1, 1, "KA", True), (2, 1, "ka b", True), (3, 1, "ka a", True), (4, 1, "ka", False), (5, 1, None, True),
         (6, 9, "ka", True), (7, None, "ka", True)], "id bigint, userId bigint, title string, completed boolean")
    out = query.children_list(users, todos, Relation("users", "todos", "userId"), TODOS, {"id": "todo"},
                              filters={"completed": "true"}, q="ka", sort="title", order="desc", page=1, limit=2)
    assert sorted(map(tuple, out.collect()), key=str) == [
        (1, True, 1, 2), (1, True, 2, 3), (2, True, None, None), (9, False, None, None)]


def test_deep_pages_equal_sorted_limits(spark):
    df = spark.range(0, 500).select("id", (F.col("id") % 7).alias("userId"))
    order = query.sort_columns(POSTS, "userId", "desc")
    for page, limit in ((1, 30), (4, 30), (17, 30), (30, 30)):
        near, deep = (sorted(map(tuple, query.paginate(df, order, page, limit, deep=d).collect())) for d in (10**6, 0))
        assert near == deep
    near, deep = (sorted(map(tuple, query.slice_rows(df, order, 450, 520, deep=d).collect())) for d in (10**6, 0))
    assert near == deep and len(near) == 50
