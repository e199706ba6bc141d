"""Named list-read jobs over the resource store: ``job(spark, root) -> DataFrame``.

Each job applies the list-read operators with fixed parameters, given as a
caller would pass them (text).  The SQL beside each job states its result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.functions.text import ASCII_LOWER, ASCII_UPPER
from recordflow.model import COMMENTS, PHOTOS, POSTS, TODOS, Relation
from recordflow.operators import query
from recordflow.sources.tables import scan_table


def _fold_sql(col: str) -> str:
    return f"translate({col}, '{ASCII_UPPER}', '{ASCII_LOWER}')"


def list_posts_query(spark: SparkSession, root: str) -> DataFrame:
    """Posts of user 1 containing 'Ka', by title descending, page 3 of 20."""
    posts = scan_table(spark, root, "posts")
    page = query.list_query(posts, POSTS, filters={"userId": "1", "colour": "red"}, q="Ka",
                            sort="title", order="DESC", page="3", limit="20")
    return page.select("position", "id", "userId", "title", "body")


LIST_POSTS_QUERY_SQL = f"""
SELECT position - 40 AS position, id, userId, title, body FROM (
  SELECT CAST(row_number() OVER (ORDER BY title DESC NULLS LAST, id) AS INTEGER) AS position,
         id, userId, title, body
  FROM posts
  WHERE userId = 1
    AND (contains({_fold_sql('title')}, 'ka') OR contains({_fold_sql('body')}, 'ka')))
WHERE position BETWEEN 41 AND 60"""


def filter_posts_by_user(spark: SparkSession, root: str) -> DataFrame:
    """All posts of user 1, the filter value given as the text '1.0'."""
    posts = scan_table(spark, root, "posts")
    return query.filter_equals(posts, POSTS, {"userId": "1.0"}).select("id", "userId", "title", "body")


FILTER_POSTS_BY_USER_SQL = "SELECT id, userId, title, body FROM posts WHERE userId = 1"


def filter_todos_by_flag(spark: SparkSession, root: str) -> DataFrame:
    """Todos selected by the flag texts 'true' and 'True' (only exact 'true' means true)."""
    todos = scan_table(spark, root, "todos")
    parts = [query.filter_flag(todos, "completed", flag)
             .select(F.lit(flag).alias("flag"), "id", "userId", "completed")
             for flag in ("true", "True")]
    return parts[0].unionByName(parts[1])


FILTER_TODOS_BY_FLAG_SQL = """
SELECT 'true' AS flag, id, userId, completed FROM todos WHERE completed
UNION ALL
SELECT 'True', id, userId, completed FROM todos WHERE NOT completed"""


def search_comments(spark: SparkSession, root: str) -> DataFrame:
    """Comments whose name, email or body contains 'Café' (ASCII-only case folding)."""
    comments = scan_table(spark, root, "comments")
    return query.search_text(comments, COMMENTS.searchable, "Café").select("id", "postId", "name")


SEARCH_COMMENTS_SQL = f"""
SELECT id, postId, name FROM comments
WHERE contains({_fold_sql('name')}, 'café') OR contains({_fold_sql('email')}, 'café')
   OR contains({_fold_sql('body')}, 'café')"""

#: Search texts whose special characters must match literally.
LITERAL_SEARCHES = ("100%", "a_b", "back\\slash")


def search_posts_literal(spark: SparkSession, root: str) -> DataFrame:
    """Posts matching '100%', 'a_b' and 'back\\slash' literally, one row per match and text."""
    posts = scan_table(spark, root, "posts")
    parts = [query.search_text(posts, POSTS.searchable, q).select(F.lit(q).alias("q"), "id")
             for q in LITERAL_SEARCHES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


SEARCH_POSTS_LITERAL_SQL = " UNION ALL ".join(
    f"SELECT '{q}' AS q, id FROM posts WHERE contains({_fold_sql('title')}, '{q.lower()}') "
    f"OR contains({_fold_sql('body')}, '{q.lower()}')"
    for q in LITERAL_SEARCHES)


def lookup_change_targets(spark: SparkSession, root: str) -> DataFrame:
    """Every post targeted by a write request, found or not, with its userId and title."""
    changes = scan_table(spark, root, "changes")
    targets = (changes.where((F.col("resource") == "posts") & F.col("target_id").isNotNull())
               .select("target_id").distinct())
    posts = scan_table(spark, root, "posts")
    return query.get_by_id(posts, "id", targets, "target_id", ["userId", "title"])


LOOKUP_CHANGE_TARGETS_SQL = """
SELECT t.target_id, p.id IS NOT NULL AS found, p.userId, p.title
FROM (SELECT DISTINCT target_id FROM changes WHERE resource = 'posts' AND target_id IS NOT NULL) t
LEFT JOIN posts p ON p.id = t.target_id"""


def sort_posts_by_title(spark: SparkSession, root: str) -> DataFrame:
    """Every post's position when ordered by title descending, then id."""
    posts = scan_table(spark, root, "posts").select("id", "title")
    order = query.sort_columns(POSTS, "title", "Desc")
    return query.slice_rows(posts, order, 0).select(
        (F.col("position") + 1).alias("position"), "id")


SORT_POSTS_BY_TITLE_SQL = """
SELECT row_number() OVER (ORDER BY title DESC NULLS LAST, id) AS position, id FROM posts"""


def paginate_photos(spark: SparkSession, root: str) -> DataFrame:
    """Page 7 of photos in id order, the requested size of 500 capped at 100."""
    photos = scan_table(spark, root, "photos").select("id", "albumId", "title")
    page = query.paginate(photos, query.sort_columns(PHOTOS, None, None), 7, 500)
    return page.select("position", "id", "albumId", "title")


PAGINATE_PHOTOS_SQL = """
SELECT CAST(position - 600 AS INTEGER) AS position, id, albumId, title FROM (
  SELECT row_number() OVER (ORDER BY id) AS position, id, albumId, title FROM photos)
WHERE position BETWEEN 601 AND 700"""


def slice_posts(spark: SparkSession, root: str) -> DataFrame:
    """Posts at zero-based positions 25 up to 150 in id order, at most 100 rows."""
    posts = scan_table(spark, root, "posts").select("id")
    return query.slice_rows(posts, query.sort_columns(POSTS, None, None), 25, 150) \
        .select("position", "id")


SLICE_POSTS_SQL = """
SELECT position, id FROM (SELECT row_number() OVER (ORDER BY id) - 1 AS position, id FROM posts)
WHERE position >= 25 AND position < 125"""


def children_first_page(spark: SparkSession, root: str) -> DataFrame:
    """For every post (and every referenced post id), its first ten comments."""
    posts = scan_table(spark, root, "posts")
    comments = scan_table(spark, root, "comments")
    return query.children_first_page(posts, comments, Relation("posts", "comments", "postId"),
                                     "id", 10, "post_id", "comment_id")


CHILDREN_FIRST_PAGE_SQL = """
WITH parents AS (SELECT id AS post_id FROM posts
                 UNION SELECT postId FROM comments WHERE postId IS NOT NULL),
ranked AS (SELECT postId, id, row_number() OVER (PARTITION BY postId ORDER BY id) AS position
           FROM comments WHERE postId IS NOT NULL)
SELECT p.post_id, EXISTS (SELECT 1 FROM posts x WHERE x.id = p.post_id) AS found,
       CAST(r.position AS INTEGER) AS position, r.id AS comment_id
FROM parents p LEFT JOIN ranked r ON r.postId = p.post_id AND r.position <= 10"""


def children_list_query(spark: SparkSession, root: str) -> DataFrame:
    """Page 2 of 3 of every user's done todos containing 'Ka', by title descending."""
    users, todos = scan_table(spark, root, "users"), scan_table(spark, root, "todos")
    return query.children_list(users, todos, Relation("users", "todos", "userId"), TODOS,
                               {"id": "todo_id", "title": "title"}, filters={"completed": "true"}, q="Ka",
                               sort="title", order="Desc", page="2", limit="3", parent_name="user_id")


CHILDREN_LIST_QUERY_SQL = f"""
WITH requested AS (SELECT id AS user_id FROM users UNION SELECT userId FROM todos WHERE userId IS NOT NULL),
ranked AS (SELECT userId, id, title, row_number() OVER (PARTITION BY userId ORDER BY title DESC, id) - 3 AS position
           FROM todos WHERE completed AND contains({_fold_sql('title')}, 'ka'))
SELECT r.user_id, u.id IS NOT NULL AS found, CAST(t.position AS INTEGER) AS position, t.id AS todo_id, t.title
FROM requested r LEFT JOIN users u ON u.id = r.user_id
LEFT JOIN ranked t ON t.userId = u.id AND t.position BETWEEN 1 AND 3"""
