"""Table metadata: schemas, column roles and parent/child relations.

Operators are generic over ``TableSpec`` and ``Relation``; the six resource
tables of the record service are one configuration (``RESOURCES``).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class TableSpec:
    """One table: schema, primary key and the roles its columns play.

    ``filterable`` columns accept equality filters and sorting, ``searchable``
    columns take part in substring search, ``json_columns`` hold JSON document
    text, ``flag_columns`` are booleans defaulting to false, ``unique`` columns
    must not repeat a non-null value.
    """

    name: str
    schema: T.StructType
    key: str = "id"
    unique: tuple[str, ...] = ()
    filterable: tuple[str, ...] = ()
    searchable: tuple[str, ...] = ()
    json_columns: tuple[str, ...] = ()
    flag_columns: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def type_of(self, column: str) -> T.DataType:
        return self.schema[column].dataType


@dataclass(frozen=True)
class Relation:
    """A one-to-many edge: ``child.foreign_key`` refers to ``parent.parent_key``."""

    parent: str
    child: str
    foreign_key: str
    parent_key: str = "id"


@dataclass(frozen=True)
class Model:
    """Tables plus an acyclic set of relations between them."""

    tables: dict[str, TableSpec]
    relations: tuple[Relation, ...] = field(default_factory=tuple)

    def spec(self, name: str) -> TableSpec:
        if name not in self.tables:
            raise KeyError(f"unknown table: {name!r}")
        return self.tables[name]

    def keys(self) -> dict[str, str]:
        """The key column of every table."""
        return {name: spec.key for name, spec in self.tables.items()}

    def children(self, parent: str) -> list[Relation]:
        return [r for r in self.relations if r.parent == parent]

    def parent_of(self, child: str) -> Relation | None:
        for r in self.relations:
            if r.child == child:
                return r
        return None

    def load_order(self) -> list[list[str]]:
        """Tables grouped into levels, parents before children."""
        remaining = list(self.tables)
        levels: list[list[str]] = []
        done: set[str] = set()
        while remaining:
            level = [t for t in remaining
                     if all(r.parent in done for r in self.relations if r.child == t)]
            if not level:
                raise ValueError("relations contain a cycle")
            levels.append(level)
            done.update(level)
            remaining = [t for t in remaining if t not in done]
        return levels


def _schema(ddl: str) -> T.StructType:
    fields = []
    for part in ddl.split(","):
        name, typ = part.split()
        fields.append(T.StructField(name, {"BIGINT": T.LongType(), "STRING": T.StringType(),
                                           "BOOLEAN": T.BooleanType(), "INT": T.IntegerType(),
                                           "TIMESTAMP": T.TimestampType()}[typ], True))
    return T.StructType(fields)


USERS = TableSpec(
    "users",
    _schema("id BIGINT, name STRING, username STRING, email STRING, phone STRING, "
            "website STRING, address STRING, company STRING"),
    unique=("username",),
    filterable=("id", "name", "username", "email", "phone", "website"),
    searchable=("name", "username", "email"),
    json_columns=("address", "company"),
)
POSTS = TableSpec(
    "posts",
    _schema("id BIGINT, userId BIGINT, title STRING, body STRING"),
    filterable=("id", "userId", "title"),
    searchable=("title", "body"),
)
COMMENTS = TableSpec(
    "comments",
    _schema("id BIGINT, postId BIGINT, name STRING, email STRING, body STRING"),
    filterable=("id", "postId", "name", "email"),
    searchable=("name", "email", "body"),
)
ALBUMS = TableSpec(
    "albums",
    _schema("id BIGINT, userId BIGINT, title STRING"),
    filterable=("id", "userId", "title"),
    searchable=("title",),
)
PHOTOS = TableSpec(
    "photos",
    _schema("id BIGINT, albumId BIGINT, title STRING, url STRING, thumbnailUrl STRING"),
    filterable=("id", "albumId", "title", "url", "thumbnailUrl"),
    searchable=("title",),
)
TODOS = TableSpec(
    "todos",
    _schema("id BIGINT, userId BIGINT, title STRING, completed BOOLEAN"),
    filterable=("id", "userId", "title", "completed"),
    searchable=("title",),
    flag_columns=("completed",),
)

#: The six related resource tables and their five edges.
RESOURCES = Model(
    tables={s.name: s for s in (USERS, POSTS, COMMENTS, ALBUMS, PHOTOS, TODOS)},
    relations=(
        Relation("users", "posts", "userId"),
        Relation("users", "albums", "userId"),
        Relation("users", "todos", "userId"),
        Relation("posts", "comments", "postId"),
        Relation("albums", "photos", "albumId"),
    ),
)

SETTINGS = TableSpec(
    "settings",
    _schema("id BIGINT, key STRING, value STRING, description STRING, updated_at STRING"),
    unique=("key",),
)
SETTING_UPDATES_SCHEMA = _schema(
    "update_id BIGINT, instance_id BIGINT, key STRING, value_json STRING, received_at TIMESTAMP")
CHANGES_SCHEMA = _schema(
    "seq BIGINT, received_at TIMESTAMP, resource STRING, verb STRING, target_id BIGINT, body STRING")
REQUESTS_SCHEMA = _schema(
    "request_id BIGINT, ts TIMESTAMP, peer_ip STRING, x_forwarded_for STRING, x_real_ip STRING, "
    "method STRING, path STRING, query STRING")
POLICY_CHANGES_SCHEMA = _schema(
    "change_id BIGINT, effective_at TIMESTAMP, enabled BOOLEAN, max_requests BIGINT, window_ms BIGINT")

#: Declared schemas of every stored table, used when reading.
SCHEMAS: dict[str, T.StructType] = {
    **{name: spec.schema for name, spec in RESOURCES.tables.items()},
    "settings": SETTINGS.schema,
    "setting_updates": SETTING_UPDATES_SCHEMA,
    "changes": CHANGES_SCHEMA,
    "requests": REQUESTS_SCHEMA,
    "policy_changes": POLICY_CHANGES_SCHEMA,
}


@dataclass(frozen=True)
class RatePolicy:
    """Rate-limit policy: requests allowed per window, per client.

    ``block_seconds`` are the escalating block lengths after the first,
    second, and later violations; ``violation_ttl_s`` is how long the shared
    store remembers violations after the first one.
    """

    enabled: bool = True
    max_requests: int = 100
    window_ms: int = 60_000
    exempt_routes: tuple[str, ...] = ("/health", "/api/health", "/favicon.ico")
    trusted_proxies: tuple[str, ...] = ("127.0.0.1", "::1")
    block_seconds: tuple[int, ...] = (300, 1200, 3600)
    violation_ttl_s: int = 14_400
    min_max_requests: int = 1
    min_window_ms: int = 1000


#: Request cost per HTTP method (exact, upper-case method names); others cost 1.
REQUEST_COST = {"GET": 1, "HEAD": 1, "POST": 2, "PUT": 2, "PATCH": 2, "DELETE": 3}
