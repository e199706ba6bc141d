"""Named load and document jobs: ``job(spark, root) -> DataFrame``.

Loads validate the six source tables under ``root`` and write them, all or
nothing, into a store under the session's work folder.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.functions.documents import decode_documents
from recordflow.model import POSTS, RESOURCES, SCHEMAS, USERS
from recordflow.session import fresh_path
from recordflow.sources import loader
from recordflow.sources.json_files import export_json, read_json_collection, read_json_lines
from recordflow.sources.sql_dump import read_sql_dump
from recordflow.sources.store import read_store, write_version
from recordflow.sources.tables import scan_table

#: Typed fields decoded from the users' address and company documents.
USER_DOCUMENT_FIELDS = {
    "address": ("address_json", {
        "street": ("$.street", "string"), "suite": ("$.suite", "string"),
        "city": ("$.city", "string"), "zipcode": ("$.zipcode", "string"),
        "lat": ("$.geo.lat", "number"), "lng": ("$.geo.lng", "number")}),
    "company": ("company_json", {
        "company_name": ("$.name", "string"), "catch_phrase": ("$.catchPhrase", "string"),
        "bs": ("$.bs", "string")}),
}

#: Columns of a loaded record dump: those of all six tables.
DUMP_COLUMNS = ("id", "userId", "postId", "albumId", "name", "username", "email", "phone", "website",
                "address", "company", "title", "body", "url", "thumbnailUrl", "completed")
SETTING_COLUMNS = ("key", "value", "description", "updated_at")


def source_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {n: scan_table(spark, root, n) for n in RESOURCES.tables}


def seed_load_related(spark: SparkSession, root: str) -> DataFrame:
    """Validate the six tables and load them into a new store, all or nothing."""
    return loader.load_related(spark, RESOURCES, source_tables(spark, root),
                               fresh_path(spark, "store"))


def load_if_empty(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Load the six tables into ``store`` unless its users table has rows."""
    target = store or fresh_path(spark, "store")
    return loader.load_if_empty(spark, RESOURCES, source_tables(spark, root), target, "users")


def full_refresh(spark: SparkSession, root: str, store: str) -> DataFrame:
    """Replace every table of ``store`` with the tables under ``root`` in one switch."""
    return loader.full_refresh(spark, RESOURCES, source_tables(spark, root), store)


def load_with_quarantine(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Load the rows of the six tables that break no key rule; report the others."""
    return loader.load_with_quarantine(spark, RESOURCES, source_tables(spark, root),
                                       store or fresh_path(spark, "store"))


def load_record_dump(spark: SparkSession, dump: str, store: str | None = None) -> DataFrame:
    """Load the six collections ``<dump>/<table>`` of JSON lines into a store, or nothing.

    Returns every loaded record with the columns of all six tables.
    """
    store = store or fresh_path(spark, "store")
    write_version(spark, store, {n: read_json_lines(spark, f"{dump}/{n}", s) for n, s in RESOURCES.tables.items()},
                  RESOURCES.load_order())
    return _in_one(read_store(spark, store, RESOURCES.tables)).select("table_name", *DUMP_COLUMNS)


def load_sql_dump(spark: SparkSession, dump: str, store: str | None = None) -> DataFrame:
    """Load the six tables and the settings from an SQL text dump into a store.

    Returns every loaded row with the columns of all seven tables.
    """
    store, names = store or fresh_path(spark, "store"), [*RESOURCES.tables, "settings"]
    write_version(spark, store, read_sql_dump(spark, dump, {n: SCHEMAS[n] for n in names}), [names])
    return _in_one(read_store(spark, store, names)).select("table_name", *DUMP_COLUMNS, *SETTING_COLUMNS)


def _in_one(tables: dict[str, DataFrame]) -> DataFrame:
    """All rows with their ``table_name``; columns that a table lacks are null."""
    named = [df.withColumn("table_name", F.lit(name)) for name, df in tables.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), named)


def read_posts_collection(spark: SparkSession, path: str) -> DataFrame:
    """Posts from files of JSON arrays, typed by the posts schema."""
    return read_json_collection(spark, path, POSTS.schema)


def export_users_json(spark: SparkSession, root: str) -> DataFrame:
    """Users as JSON objects with nested documents, written as JSON lines."""
    users = scan_table(spark, root, "users")
    return export_json(users, USERS.json_columns, fresh_path(spark, "users-json"))


def users_document_fields(spark: SparkSession, root: str) -> DataFrame:
    """Typed address and company fields, with flags for text that is not a JSON object."""
    users = scan_table(spark, root, "users").select("id", "address", "company")
    decoded = decode_documents(users, USER_DOCUMENT_FIELDS)
    return decoded.select("id", "address_json", "street", "suite", "city", "zipcode", "lat", "lng",
                          "company_json", "company_name", "catch_phrase", "bs")
