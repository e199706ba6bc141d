"""Named report jobs over the resource store: ``job(spark, root) -> DataFrame``.

Each job reads the stored tables under ``root``.  Beside each job is a SQL
statement over the same tables (registered as views under their names) that
states the same result; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.functions.text import preview
from recordflow.model import RESOURCES, SETTINGS, Relation
from recordflow.operators import reports
from recordflow.operators.query import top_k
from recordflow.operators.records import mask_sensitive
from recordflow.sources.tables import scan_table

#: Setting keys whose values are never shown.
SENSITIVE_SETTING_KEYS = ("ADMIN_KEY", "REDIS_PASSWORD", "REDIS_URL")

_STORED = ("users", "posts", "comments", "albums", "photos", "todos", "settings")
_POSTS = Relation("users", "posts", "userId")
_ALBUMS = Relation("users", "albums", "userId")
_TODOS = Relation("users", "todos", "userId")
_COMMENTS = Relation("posts", "comments", "postId")
_PHOTOS = Relation("albums", "photos", "albumId")


def _tables(spark: SparkSession, root: str, names) -> dict[str, DataFrame]:
    return {n: scan_table(spark, root, n) for n in names}


def table_overview(spark: SparkSession, root: str) -> DataFrame:
    """Row and column counts of the seven stored tables."""
    return reports.table_overview([(n, scan_table(spark, root, n)) for n in _STORED])


TABLE_OVERVIEW_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, COUNT(*) AS row_count, CAST({width} AS INTEGER) AS column_count "
    f"FROM {name}"
    for name, width in (("users", 8), ("posts", 4), ("comments", 5), ("albums", 3),
                        ("photos", 5), ("todos", 4), ("settings", 5)))


def users_contact_list(spark: SparkSession, root: str) -> DataFrame:
    """Contact columns of every user, exactly as stored."""
    return scan_table(spark, root, "users").select("id", "name", "username", "email", "phone")


USERS_CONTACT_LIST_SQL = "SELECT id, name, username, email, phone FROM users"


def users_document_preview(spark: SparkSession, root: str) -> DataFrame:
    """First 50 characters of each user's address and company text."""
    return scan_table(spark, root, "users").select(
        "id", "name", preview("address", 50).alias("address_preview"),
        preview("company", 50).alias("company_preview"))


USERS_DOCUMENT_PREVIEW_SQL = """
SELECT id, name, substring(address, 1, 50) AS address_preview,
       substring(company, 1, 50) AS company_preview
FROM users"""


def posts_with_author(spark: SparkSession, root: str) -> DataFrame:
    """Posts whose author exists, with the author's name and a title preview."""
    posts = scan_table(spark, root, "posts")
    users = scan_table(spark, root, "users")
    joined = reports.enrich_with_parent(posts, users, _POSTS, {"name": "author"})
    return joined.select("id", "userId", "author", preview("title", 50).alias("title_preview"))


POSTS_WITH_AUTHOR_SQL = """
SELECT p.id, p.userId, u.name AS author, substring(p.title, 1, 50) AS title_preview
FROM posts p JOIN users u ON p.userId = u.id"""


def posts_per_user(spark: SparkSession, root: str) -> DataFrame:
    """Posts per user, 0 for users without posts."""
    t = _tables(spark, root, ("users", "posts"))
    return reports.child_counts(t["users"], t["posts"], _POSTS, ["id", "name"], "post_count")


POSTS_PER_USER_SQL = """
SELECT u.id, u.name, COALESCE(c.n, 0) AS post_count
FROM users u LEFT JOIN (SELECT userId, COUNT(*) AS n FROM posts GROUP BY userId) c
  ON c.userId = u.id"""


def comments_first_ten(spark: SparkSession, root: str) -> DataFrame:
    """The ten comments with the smallest ids, with a body preview."""
    comments = scan_table(spark, root, "comments").select(
        "id", "postId", "name", "email", preview("body", 40).alias("body_preview"))
    return top_k(comments, [F.col("id").asc()], 10).select(
        "position", "id", "postId", "name", "email", "body_preview")


COMMENTS_FIRST_TEN_SQL = """
SELECT CAST(row_number() OVER (ORDER BY id) AS INTEGER) AS position, id, postId, name, email,
       substring(body, 1, 40) AS body_preview
FROM comments ORDER BY id LIMIT 10"""


def comments_per_post(spark: SparkSession, root: str) -> DataFrame:
    """Comment rows per postId value that occurs, null and dangling values included."""
    return reports.group_counts(scan_table(spark, root, "comments"), ["postId"], "comment_count")


COMMENTS_PER_POST_SQL = "SELECT postId, COUNT(*) AS comment_count FROM comments GROUP BY postId"


def albums_with_owner(spark: SparkSession, root: str) -> DataFrame:
    """Albums whose owner exists, with the owner's name."""
    t = _tables(spark, root, ("albums", "users"))
    joined = reports.enrich_with_parent(t["albums"], t["users"], _ALBUMS, {"name": "owner"})
    return joined.select("id", "userId", "owner", "title")


ALBUMS_WITH_OWNER_SQL = """
SELECT a.id, a.userId, u.name AS owner, a.title FROM albums a JOIN users u ON a.userId = u.id"""


def photos_per_album(spark: SparkSession, root: str) -> DataFrame:
    """Photo rows per album, 0 for albums without photos."""
    t = _tables(spark, root, ("albums", "photos"))
    return reports.child_counts(t["albums"], t["photos"], _PHOTOS, ["id", "title"], "photo_count")


PHOTOS_PER_ALBUM_SQL = """
SELECT a.id, a.title, COALESCE(c.n, 0) AS photo_count
FROM albums a LEFT JOIN (SELECT albumId, COUNT(*) AS n FROM photos GROUP BY albumId) c
  ON c.albumId = a.id"""


def photos_first_ten(spark: SparkSession, root: str) -> DataFrame:
    """The ten photos with the smallest ids, with a title preview and the image address."""
    photos = scan_table(spark, root, "photos").select(
        "id", "albumId", preview("title", 40).alias("title_preview"), "url")
    return top_k(photos, [F.col("id").asc()], 10).select(
        "position", "id", "albumId", "title_preview", "url")


PHOTOS_FIRST_TEN_SQL = """
SELECT CAST(row_number() OVER (ORDER BY id) AS INTEGER) AS position, id, albumId,
       substring(title, 1, 40) AS title_preview, url
FROM photos ORDER BY id LIMIT 10"""


def todos_with_user(spark: SparkSession, root: str) -> DataFrame:
    """Todos whose user exists, with the user's name and the status."""
    t = _tables(spark, root, ("todos", "users"))
    joined = reports.enrich_with_parent(t["todos"], t["users"], _TODOS, {"name": "user_name"})
    return joined.select("id", "userId", "user_name", preview("title", 40).alias("title_preview"),
                         "completed")


TODOS_WITH_USER_SQL = """
SELECT t.id, t.userId, u.name AS user_name, substring(t.title, 1, 40) AS title_preview, t.completed
FROM todos t JOIN users u ON t.userId = u.id"""


def todo_status_per_user(spark: SparkSession, root: str) -> DataFrame:
    """Total, done and pending todos per user; zeros for users without todos."""
    t = _tables(spark, root, ("users", "todos"))
    return reports.flag_breakdown(t["users"], t["todos"], _TODOS, "completed", ["id", "name"])


TODO_STATUS_PER_USER_SQL = """
SELECT u.id, u.name, COALESCE(c.total, 0) AS total, COALESCE(c.done, 0) AS done,
       COALESCE(c.pending, 0) AS pending
FROM users u LEFT JOIN (
  SELECT userId, COUNT(*) AS total, COUNT(*) FILTER (WHERE completed) AS done,
         COUNT(*) FILTER (WHERE NOT completed) AS pending
  FROM todos GROUP BY userId) c ON c.userId = u.id"""


def user_activity_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Per user: posts, comments on those posts, albums and todos (distinct ids)."""
    t = _tables(spark, root, ("users", "posts", "comments", "albums", "todos"))
    names = {"posts": "posts", "comments": "comments_on_posts", "albums": "albums",
             "todos": "todos"}
    return reports.activity_rollup(RESOURCES, t, "users", ["id", "name"], names)


USER_ACTIVITY_ROLLUP_SQL = """
SELECT u.id, u.name,
  (SELECT COUNT(DISTINCT p.id) FROM posts p WHERE p.userId = u.id) AS posts,
  (SELECT COUNT(DISTINCT c.id) FROM comments c
     WHERE c.postId IN (SELECT p.id FROM posts p WHERE p.userId = u.id)) AS comments_on_posts,
  (SELECT COUNT(DISTINCT a.id) FROM albums a WHERE a.userId = u.id) AS albums,
  (SELECT COUNT(DISTINCT t.id) FROM todos t WHERE t.userId = u.id) AS todos
FROM users u"""


def orphan_references(spark: SparkSession, root: str) -> DataFrame:
    """Child rows without a parent on three audited edges, null keys included."""
    t = _tables(spark, root, ("users", "posts", "comments", "albums"))
    return reports.find_orphans(t, [_POSTS, _COMMENTS, _ALBUMS])


ORPHAN_REFERENCES_SQL = """
SELECT 'posts' AS tbl, 'userId' AS col, p.userId AS val FROM posts p
 WHERE NOT EXISTS (SELECT 1 FROM users u WHERE u.id = p.userId)
UNION ALL
SELECT 'comments', 'postId', c.postId FROM comments c
 WHERE NOT EXISTS (SELECT 1 FROM posts p WHERE p.id = c.postId)
UNION ALL
SELECT 'albums', 'userId', a.userId FROM albums a
 WHERE NOT EXISTS (SELECT 1 FROM users u WHERE u.id = a.userId)"""


def settings_masked(spark: SparkSession, root: str) -> DataFrame:
    """The settings table with sensitive values hidden."""
    df = scan_table(spark, root, "settings")
    return mask_sensitive(df, "key", "value", SENSITIVE_SETTING_KEYS).select(*SETTINGS.columns)


SETTINGS_MASKED_SQL = """
SELECT id, key,
  CASE WHEN key IN ('ADMIN_KEY', 'REDIS_PASSWORD', 'REDIS_URL') THEN '***' ELSE value END AS value,
  description, updated_at
FROM settings"""


def text_length_stats(spark: SparkSession, root: str) -> DataFrame:
    """Average, shortest and longest body length of posts and of comments."""
    return reports.text_length_stats([
        ("posts", scan_table(spark, root, "posts"), "body"),
        ("comments", scan_table(spark, root, "comments"), "body")])


TEXT_LENGTH_STATS_SQL = """
SELECT 'posts' AS type, AVG(length(body))::DOUBLE AS avg_len, MIN(length(body)) AS min_len,
       MAX(length(body)) AS max_len FROM posts
UNION ALL
SELECT 'comments', AVG(length(body))::DOUBLE, MIN(length(body)), MAX(length(body)) FROM comments"""


def todo_status_share(spark: SparkSession, root: str) -> DataFrame:
    """Count and percentage of done and pending todos."""
    todos = scan_table(spark, root, "todos")
    return reports.share_of_total(todos, {"done": F.col("completed"),
                                          "pending": ~F.col("completed")})


TODO_STATUS_SHARE_SQL = """
WITH c AS (SELECT CASE WHEN completed THEN 'done' ELSE 'pending' END AS status, COUNT(*) AS count
           FROM todos GROUP BY 1)
SELECT status, count,
       CAST(floor((2000 * count + (SELECT COUNT(*) FROM todos)) / (2.0 * (SELECT COUNT(*) FROM todos)))
            AS DOUBLE) / 10 AS pct
FROM c"""


def max_fanout(spark: SparkSession, root: str) -> DataFrame:
    """The largest number of posts, albums and todos sharing one userId value."""
    return reports.max_fanout([
        ("posts", scan_table(spark, root, "posts"), "userId"),
        ("albums", scan_table(spark, root, "albums"), "userId"),
        ("todos", scan_table(spark, root, "todos"), "userId")], "user_activity")


MAX_FANOUT_SQL = " UNION ALL ".join(
    f"SELECT 'user_activity' AS metric, "
    f"(SELECT MAX(n) FROM (SELECT COUNT(*) AS n FROM {t} GROUP BY userId)) || ' {t}' AS value"
    for t in ("posts", "albums", "todos"))


def integrity_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every key problem of the six tables: repeated ids and usernames, null and dangling keys."""
    t = _tables(spark, root, RESOURCES.tables)
    return reports.key_problems(RESOURCES, t)


INTEGRITY_AUDIT_SQL = " UNION ALL ".join(
    [f"SELECT '{t}' AS table_name, 'id' AS column_name, CAST(id AS VARCHAR) AS value, "
     f"'repeated_id' AS problem, COUNT(*) AS rows FROM {t} GROUP BY id HAVING COUNT(*) > 1"
     for t in ("users", "posts", "comments", "albums", "photos", "todos")]
    + ["SELECT 'users', 'username', username, 'repeated_username', COUNT(*) FROM users "
       "WHERE username IS NOT NULL GROUP BY username HAVING COUNT(*) > 1"]
    + [f"SELECT '{c}', '{k}', NULL, 'null_reference', COUNT(*) FROM {c} WHERE {k} IS NULL "
       f"HAVING COUNT(*) > 0"
       for p, c, k in (("users", "posts", "userId"), ("users", "albums", "userId"),
                       ("users", "todos", "userId"), ("posts", "comments", "postId"),
                       ("albums", "photos", "albumId"))]
    + [f"SELECT '{c}', '{k}', CAST({k} AS VARCHAR), 'dangling_reference', COUNT(*) FROM {c} x "
       f"WHERE {k} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {p} y WHERE y.id = x.{k}) GROUP BY {k}"
       for p, c, k in (("users", "posts", "userId"), ("users", "albums", "userId"),
                       ("users", "todos", "userId"), ("posts", "comments", "postId"),
                       ("albums", "photos", "albumId"))])


#: Quantiles reported for body lengths.
BODY_LENGTH_QUANTILES = (0.5, 0.9, 0.99)


def approx_body_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Estimated median and tail quantiles of post and comment body lengths.

    ``percentile_approx`` keeps a bounded summary per task (accuracy 10,000,
    so rank error at most n / 10,000) and returns lengths that occur in the data.
    """
    parts = []
    for label in ("posts", "comments"):
        df = scan_table(spark, root, label).where(F.col("body").isNotNull())
        est = df.agg(F.percentile_approx(F.char_length("body"), list(BODY_LENGTH_QUANTILES), 10_000)
                     .alias("__est"))
        qs = F.array(*[F.lit(q).cast("double") for q in BODY_LENGTH_QUANTILES])
        parts.append(est.select(F.lit(label).alias("type"),
                                F.posexplode("__est").alias("__i", "__len"))
                     .select("type", F.element_at(qs, F.col("__i") + 1).alias("q"),
                             F.col("__len").cast("bigint").alias("length_est")))
    return parts[0].unionByName(parts[1])


def username_case_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Usernames that are distinct as stored but equal once lower-cased.

    Uniqueness is checked exactly, so such accounts load without conflict, yet
    they are easy to confuse.  One row per lower-cased name with more than one
    spelling: the spellings (sorted) and the number of user rows.
    """
    users = scan_table(spark, root, "users").where(F.col("username").isNotNull())
    groups = users.groupBy(F.lower("username").alias("folded")).agg(
        F.array_sort(F.collect_set("username")).alias("usernames"),
        F.count(F.lit(1)).alias("users"))
    return groups.where(F.size("usernames") > 1)


USERNAME_CASE_COLLISIONS_SQL = """
SELECT lower(username) AS folded, list_sort(list_distinct(list(username))) AS usernames,
       COUNT(*) AS users
FROM users WHERE username IS NOT NULL
GROUP BY lower(username) HAVING COUNT(DISTINCT username) > 1"""


def comment_email_domains(spark: SparkSession, root: str) -> DataFrame:
    """Comment rows and distinct posts per email domain, domains compared in lower case.

    The domain is the text after the last ``@`` of the email with surrounding
    spaces removed; emails without ``@`` and null emails form the null group.
    """
    comments = scan_table(spark, root, "comments")
    email = F.trim(F.col("email"))
    domain = F.when(F.contains(email, F.lit("@")),
                    F.lower(F.regexp_extract(email, "@([^@]*)\\z", 1)))
    return comments.groupBy(domain.alias("domain")).agg(
        F.count(F.lit(1)).alias("comments"), F.count_distinct("postId").alias("posts"))


COMMENT_EMAIL_DOMAINS_SQL = r"""
SELECT CASE WHEN contains(trim(email), '@')
            THEN lower(regexp_extract(trim(email), '@([^@]*)\z', 1)) END AS domain,
       COUNT(*) AS comments, COUNT(DISTINCT postId) AS posts
FROM comments GROUP BY 1"""

#: Photo link problems and their conditions.
PHOTO_LINK_PROBLEMS = {
    "missing_url": "url IS NULL",
    "bad_url": "url IS NOT NULL AND NOT regexp_matches(url, '^https?://[^ ]+$')",
    "missing_thumbnail": '"thumbnailUrl" IS NULL',
}


def photo_link_audit(spark: SparkSession, root: str) -> DataFrame:
    """Photo rows per link problem: missing image address, an address that is not
    an http(s) URL, or a missing thumbnail.  A row can have several problems."""
    photos = scan_table(spark, root, "photos")
    url = F.col("url")
    flags = {
        "missing_url": url.isNull(),
        "bad_url": url.isNotNull() & ~F.regexp_like(url, F.lit("^https?://[^ ]+$")),
        "missing_thumbnail": F.col("thumbnailUrl").isNull(),
    }
    return reports.share_of_total(photos, flags, label_name="problem").select(
        "problem", F.col("count").alias("photos"))


PHOTO_LINK_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS problem, COUNT(*) AS photos FROM photos WHERE {cond} HAVING COUNT(*) > 0"
    for name, cond in PHOTO_LINK_PROBLEMS.items())
