"""Store reports against their SQL statements, on regular and on dirty tables."""

from __future__ import annotations

import pytest

from recordflow.plans import store_reports as R
from tests.oracle import check_against_sql

CASES = [
    ("table_overview", R.table_overview, R.TABLE_OVERVIEW_SQL),
    ("users_contact_list", R.users_contact_list, R.USERS_CONTACT_LIST_SQL),
    ("users_document_preview", R.users_document_preview, R.USERS_DOCUMENT_PREVIEW_SQL),
    ("posts_with_author", R.posts_with_author, R.POSTS_WITH_AUTHOR_SQL),
    ("posts_per_user", R.posts_per_user, R.POSTS_PER_USER_SQL),
    ("comments_first_ten", R.comments_first_ten, R.COMMENTS_FIRST_TEN_SQL),
    ("comments_per_post", R.comments_per_post, R.COMMENTS_PER_POST_SQL),
    ("albums_with_owner", R.albums_with_owner, R.ALBUMS_WITH_OWNER_SQL),
    ("photos_per_album", R.photos_per_album, R.PHOTOS_PER_ALBUM_SQL),
    ("photos_first_ten", R.photos_first_ten, R.PHOTOS_FIRST_TEN_SQL),
    ("todos_with_user", R.todos_with_user, R.TODOS_WITH_USER_SQL),
    ("todo_status_per_user", R.todo_status_per_user, R.TODO_STATUS_PER_USER_SQL),
    ("user_activity_rollup", R.user_activity_rollup, R.USER_ACTIVITY_ROLLUP_SQL),
    ("orphan_references", R.orphan_references, R.ORPHAN_REFERENCES_SQL),
    ("settings_masked", R.settings_masked, R.SETTINGS_MASKED_SQL),
    ("text_length_stats", R.text_length_stats, R.TEXT_LENGTH_STATS_SQL),
    ("todo_status_share", R.todo_status_share, R.TODO_STATUS_SHARE_SQL),
    ("max_fanout", R.max_fanout, R.MAX_FANOUT_SQL),
    ("integrity_audit", R.integrity_audit, R.INTEGRITY_AUDIT_SQL),
    ("username_case_collisions", R.username_case_collisions, R.USERNAME_CASE_COLLISIONS_SQL),
    ("comment_email_domains", R.comment_email_domains, R.COMMENT_EMAIL_DOMAINS_SQL),
    ("photo_link_audit", R.photo_link_audit, R.PHOTO_LINK_AUDIT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_report_matches_sql(spark, request, folder, name, job, sql):
    root = request.getfixturevalue(folder)
    n = check_against_sql(job(spark, root), root, sql, name)
    assert n >= 0


def test_rollup_counts_grandchildren_once(spark, tmp_path):
    """Copies of a comment count once; comments on other users' posts do not count."""
    root = str(tmp_path)
    spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "id bigint, name string") \
        .selectExpr("id", "name", *[f"cast(null as string) as {c}" for c in
                                    ("username", "email", "phone", "website", "address", "company")]) \
        .write.parquet(f"{root}/users.parquet")
    spark.createDataFrame([(1, 1), (2, 1), (3, 2), (4, None), (5, 99)], "id bigint, userId bigint") \
        .selectExpr("id", "userId", "'t' as title", "'b' as body").write.parquet(f"{root}/posts.parquet")
    spark.createDataFrame([(1, 1), (1, 1), (2, 3), (3, 4), (4, None)], "id bigint, postId bigint") \
        .selectExpr("id", "postId", "'n' as name", "'e' as email", "'b' as body") \
        .write.parquet(f"{root}/comments.parquet")
    spark.createDataFrame([], "id bigint, userId bigint, title string").write.parquet(f"{root}/albums.parquet")
    spark.createDataFrame([(1, 3, True), (2, 3, False)], "id bigint, userId bigint, completed boolean") \
        .selectExpr("id", "userId", "'t' as title", "completed").write.parquet(f"{root}/todos.parquet")
    rows = {r["id"]: tuple(r)[2:] for r in R.user_activity_rollup(spark, root).collect()}
    assert rows == {1: (2, 1, 0, 0), 2: (1, 1, 0, 0), 3: (0, 0, 0, 2)}
    share = {r["status"]: (r["count"], r["pct"]) for r in R.todo_status_share(spark, root).collect()}
    assert share == {"done": (1, 50.0), "pending": (1, 50.0)}
    fan = [tuple(r) for r in R.max_fanout(spark, root).collect()]
    assert fan == [("user_activity", "2 posts"), ("user_activity", None), ("user_activity", "2 todos")]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_body_length_quantiles_within_rank_tolerance(spark, request, folder):
    import os

    import pyarrow.parquet as pq

    root = request.getfixturevalue(folder)
    for row in R.approx_body_length_quantiles(spark, root).collect():
        bodies = pq.read_table(os.path.join(root, f"{row.type}.parquet"), columns=["body"]).column(0)
        lengths = sorted(len(b) for b in bodies.to_pylist() if b is not None)
        n = len(lengths)
        assert row.length_est in lengths
        first = lengths.index(row.length_est) + 1
        last = n - lengths[::-1].index(row.length_est)
        target = row.q * n
        assert first - 0.01 * n <= target <= last + 0.01 * n, (row.type, row.q)
