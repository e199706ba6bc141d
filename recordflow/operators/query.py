"""List reads over one table: filters, literal search, sorting, pages and slices.

The functions take parameters as they arrive from a caller (strings), build
one lazy plan and leave the physical strategy to Catalyst: equality filters
reach the Parquet scan, and sorted pages become ``TakeOrderedAndProject``
(only ``offset + limit`` rows ever leave each task).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal, InvalidOperation

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordflow.functions.text import contains_folded
from recordflow.model import Relation, TableSpec
from recordflow.operators.ranking import dense_positions

#: Page size used when no limit is given, and the largest page or slice returned.
DEFAULT_PAGE_SIZE = 10
MAX_PAGE_SIZE = 100

#: From this offset on, pages and slices are cut from a distributed ranking, because a
#: sorted limit makes every task keep all rows before the page.  The rows are the same.
DEEP_OFFSET = 10_000

_NO_MATCH = object()


def _literal_for(dtype: T.DataType, value: str):
    """Convert a filter value given as text to the column's type, or ``_NO_MATCH``.

    Integers accept any decimal text with an integral value (``'1.0'`` is 1);
    text that is not a number matches nothing.
    """
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        try:
            number = Decimal(str(value).strip())
        except InvalidOperation:
            return _NO_MATCH
        if not number.is_finite() or number != number.to_integral_value():
            return _NO_MATCH
        return int(number)
    if isinstance(dtype, T.BooleanType):
        return flag_value(value)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        try:
            return float(value)
        except ValueError:
            return _NO_MATCH
    return str(value)


def flag_value(value) -> bool:
    """Only the exact text ``'true'`` (or a Python ``True``) means true."""
    if isinstance(value, bool):
        return value
    return value == "true"


def filter_equals(df: DataFrame, spec: TableSpec, filters: Mapping[str, str]) -> DataFrame:
    """AND of ``column = value`` over the spec's filterable columns.

    Names that are not filterable columns are ignored.  Values arrive as text
    and are converted to the column type on the Spark driver, so the
    predicate is a plain literal comparison that Parquet can push down.
    """
    out = df
    for name, raw in filters.items():
        if name not in spec.filterable:
            continue
        literal = _literal_for(spec.type_of(name), raw)
        if literal is _NO_MATCH:
            out = out.where(F.lit(False))
        else:
            out = out.where(F.col(name) == F.lit(literal))
    return out


def filter_flag(df: DataFrame, column: str, value) -> DataFrame:
    """Boolean filter where only the exact text ``'true'`` selects true rows."""
    return df.where(F.col(column) == F.lit(flag_value(value)))


def search_text(df: DataFrame, columns: Sequence[str], q: str | None) -> DataFrame:
    """Rows where any column contains ``q`` (ASCII-only case folding, literal match).

    An empty or missing ``q`` keeps every row; a null column never matches.
    """
    if not q:
        return df
    cond = None
    for c in columns:
        hit = F.coalesce(contains_folded(c, q), F.lit(False))
        cond = hit if cond is None else (cond | hit)
    return df.where(cond)


def sort_columns(spec: TableSpec, column: str | None, order: str | None) -> list[Column]:
    """Sort by one filterable column (others ignored), then by the key ascending.

    Descending only for ``desc`` in any letter case; nulls sort lowest.
    """
    cols: list[Column] = []
    if column and column in spec.filterable and column != spec.key:
        if (order or "").lower() == "desc":
            cols.append(F.col(column).desc_nulls_last())
        else:
            cols.append(F.col(column).asc_nulls_first())
    elif column == spec.key and (order or "").lower() == "desc":
        return [F.col(spec.key).desc_nulls_last()]
    cols.append(F.col(spec.key).asc_nulls_first())
    return cols


def sort_by(df: DataFrame, spec: TableSpec, column: str | None, order: str | None) -> DataFrame:
    return df.orderBy(*sort_columns(spec, column, order))


def _positions_in(df: DataFrame, order: Sequence[Column], name: str, first: int,
                  dtype: str) -> DataFrame:
    """Number a small, already limited result (at most one page) in ``order``."""
    return df.withColumn(name, (F.row_number().over(Window.orderBy(*order)) + F.lit(first - 1))
                         .cast(dtype))


def page_bounds(page, limit, default_size: int = DEFAULT_PAGE_SIZE,
                max_size: int = MAX_PAGE_SIZE) -> tuple[int, int]:
    """``(offset, size)`` of a 1-based page; the offset uses the capped size."""
    page_n = int(page) if page is not None else 1
    size = int(limit) if limit is not None else default_size
    if page_n < 1 or size < 1:
        raise ValueError("page and limit must be at least 1")
    size = min(size, max_size)
    return (page_n - 1) * size, size


def _cut(df: DataFrame, order: Sequence[Column], offset: int, size: int, position: str, first: int,
         dtype: str, deep: int) -> DataFrame:
    """``size`` rows of ``order`` after the first ``offset``, numbered from ``first``."""
    if offset < deep:
        return _positions_in(df.orderBy(*order).offset(offset).limit(size), order, position, first, dtype)
    ranked = dense_positions(df, order, position, start=0)
    return (ranked.where((F.col(position) >= offset) & (F.col(position) < offset + size))
            .withColumn(position, (F.col(position) + (first - offset)).cast(dtype)))


def paginate(df: DataFrame, order: Sequence[Column], page, limit,
             position: str = "position", deep: int = DEEP_OFFSET) -> DataFrame:
    """One page in ``order`` with a 1-based ``position`` within the page."""
    offset, size = page_bounds(page, limit)
    return _cut(df, order, offset, size, position, 1, "int", deep)


def slice_rows(df: DataFrame, order: Sequence[Column], start, end=None,
               position: str = "position", max_size: int = MAX_PAGE_SIZE,
               deep: int = DEEP_OFFSET) -> DataFrame:
    """Rows ``[start, end)`` of ``order`` with their zero-based position.

    At most ``max_size`` rows when ``end`` is given; an ``end`` below ``start``
    gives no rows.  Without ``end`` every row from ``start`` is returned,
    numbered by a distributed ranking instead of a single-task sort.
    """
    start_n = int(start)
    if start_n < 0 or (end is not None and int(end) < 0):
        raise ValueError("start and end must not be negative")
    if end is not None:
        count = min(max(int(end) - start_n, 0), max_size)
        return _cut(df, order, start_n, count, position, start_n, "bigint", deep)
    ranked = dense_positions(df, order, position, start=0)
    return ranked.where(F.col(position) >= start_n)


def top_k(df: DataFrame, order: Sequence[Column], k: int, position: str = "position") -> DataFrame:
    """The first ``k`` rows in ``order``, numbered from 1."""
    return _positions_in(df.orderBy(*order).limit(k), order, position, 1, "int")


def get_by_id(df: DataFrame, key: str, ids: DataFrame, id_column: str = "target_id",
              columns: Sequence[str] = ()) -> DataFrame:
    """Primary-key lookup for a DataFrame of ids; missing ids get ``found = false``."""
    side = df.select(F.col(key).alias("__k"), F.lit(True).alias("__found"),
                     *[F.col(c) for c in columns])
    out = ids.join(side, ids[id_column] == side["__k"], "left")
    return out.select(id_column, F.coalesce(F.col("__found"), F.lit(False)).alias("found"),
                      *columns)


def list_query(df: DataFrame, spec: TableSpec, filters: Mapping[str, str] | None = None,
               q: str | None = None, sort: str | None = None, order: str | None = None,
               page=None, limit=None, start=None, end=None) -> DataFrame:
    """The composed list read: filters AND search, sort, then a slice or a page.

    ``start`` takes precedence over ``page``/``limit``; ``end`` alone is ignored.
    """
    rows = filter_equals(df, spec, filters or {})
    rows = search_text(rows, spec.searchable, q)
    ordering = sort_columns(spec, sort, order)
    if start is not None:
        return slice_rows(rows, ordering, start, end)
    return paginate(rows, ordering, page, limit)


def _listed_parents(parent: DataFrame, child: DataFrame, relation: Relation) -> DataFrame:
    """``__pk, found``: every parent key and every non-null foreign key of the children, once."""
    stored = parent.select(F.col(relation.parent_key).alias("__pk"), F.lit(True).alias("found"))
    named = (child.where(F.col(relation.foreign_key).isNotNull())
             .select(F.col(relation.foreign_key).alias("__pk"), F.lit(False).alias("found")))
    return stored.unionByName(named).groupBy("__pk").agg(F.max("found").alias("found"))


def _child_pages(child: DataFrame, foreign_key: str, order: Sequence[Column], offset: int,
                 size: int) -> DataFrame:
    """One page of each parent's children, with their ``position`` in it from 1.

    The filter on ``row_number`` becomes a window group limit, so a parent with a
    huge number of children ships at most ``offset + size`` rows per task.
    """
    w = Window.partitionBy(foreign_key).orderBy(*order)
    return (child.where(F.col(foreign_key).isNotNull())
            .withColumn("position", F.row_number().over(w))
            .where((F.col("position") <= offset + size) & (F.col("position") > offset))
            .withColumn("position", (F.col("position") - offset).cast("int")))


def children_first_page(parent: DataFrame, child: DataFrame, relation: Relation,
                        child_key: str, size: int = DEFAULT_PAGE_SIZE,
                        parent_name: str = "parent_id", child_name: str = "child_id") -> DataFrame:
    """First page of children per parent, in child-key order.

    Parents are every parent row and every non-null foreign key of the
    children; ``found`` tells whether the parent row exists.  A parent without
    children gives one row with null ``position`` and child id.
    """
    fk = relation.foreign_key
    page = _child_pages(child.select(fk, child_key), fk, [F.col(child_key).asc()], 0, size)
    return (_listed_parents(parent, child, relation).join(page, F.col("__pk") == F.col(fk), "left")
            .select(F.col("__pk").alias(parent_name), "found", "position", F.col(child_key).alias(child_name)))


def children_list(parent: DataFrame, child: DataFrame, relation: Relation, spec: TableSpec,
                  columns: Mapping[str, str], filters: Mapping[str, str] | None = None,
                  q: str | None = None, sort: str | None = None, order: str | None = None,
                  page=None, limit=None, parent_name: str = "parent_id") -> DataFrame:
    """The composed list read applied to every parent's children separately.

    Parents are those of :func:`children_first_page`.  ``columns`` maps child columns
    to output names.  A missing parent gives one row with ``found`` false, an empty
    page one row with ``found`` true; their other columns are null.
    """
    fk = relation.foreign_key
    offset, size = page_bounds(page, limit)
    selected = search_text(filter_equals(child, spec, filters or {}), spec.searchable, q)
    pages = _child_pages(selected, fk, sort_columns(spec, sort, order), offset, size)
    pages = pages.select(F.col(fk).alias("__fk"), "position", *[F.col(c).alias(f"__{n}") for c, n in columns.items()])
    return (_listed_parents(parent, child, relation)
            .join(pages, (F.col("__pk") == F.col("__fk")) & F.col("found"), "left")
            .select(F.col("__pk").alias(parent_name), "found", "position",
                    *[F.col(f"__{n}").alias(n) for n in columns.values()]))
