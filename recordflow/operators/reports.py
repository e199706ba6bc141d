"""Profiling, rollup and integrity reports over related tables.

All reports aggregate each child table by its foreign key *before* joining to
the parent, so a parent with many children never fans out rows, and skewed
keys are absorbed by map-side partial aggregation.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.model import Model, Relation


def _union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def table_overview(tables: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """Row count and column count per table (exact copies counted)."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count",
            F.lit(len(df.columns)).cast("int").alias("column_count"))
        for name, df in tables
    ]
    return _union_all(parts)


def enrich_with_parent(child: DataFrame, parent: DataFrame, relation: Relation,
                       columns: dict[str, str]) -> DataFrame:
    """Inner equi-join adding parent columns (``{parent_col: alias}``) to child rows.

    Rows with a null or dangling foreign key drop out.
    """
    pk = relation.parent_key
    side = parent.select(F.col(pk).alias("__pk"),
                         *[F.col(c).alias(a) for c, a in columns.items()])
    return child.join(side, child[relation.foreign_key] == side["__pk"], "inner").drop("__pk")


def group_counts(df: DataFrame, keys: Sequence[str], name: str = "count") -> DataFrame:
    """Rows per key value that occurs; null is its own group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def child_counts(parent: DataFrame, child: DataFrame, relation: Relation,
                 parent_columns: Sequence[str], name: str) -> DataFrame:
    """Children per parent row, 0 for childless parents.

    Null and dangling foreign keys count for nobody.
    """
    fk = relation.foreign_key
    counts = (child.where(F.col(fk).isNotNull())
              .groupBy(F.col(fk).alias("__pk")).agg(F.count(F.lit(1)).alias(name)))
    out = parent.select(*parent_columns).join(
        counts, F.col(relation.parent_key) == F.col("__pk"), "left")
    return out.select(*parent_columns, F.coalesce(F.col(name), F.lit(0)).alias(name))


def flag_breakdown(parent: DataFrame, child: DataFrame, relation: Relation, flag: str,
                   parent_columns: Sequence[str]) -> DataFrame:
    """``total``, ``done`` and ``pending`` children per parent; zeros when childless."""
    fk = relation.foreign_key
    counts = (child.where(F.col(fk).isNotNull())
              .groupBy(F.col(fk).alias("__pk"))
              .agg(F.count(F.lit(1)).alias("total"),
                   F.count_if(F.col(flag)).alias("done"),
                   F.count_if(~F.col(flag)).alias("pending")))
    out = parent.select(*parent_columns).join(
        counts, F.col(relation.parent_key) == F.col("__pk"), "left")
    return out.select(*parent_columns,
                      *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                        for c in ("total", "done", "pending")])


def activity_rollup(model: Model, tables: dict[str, DataFrame], root: str,
                    root_columns: Sequence[str], names: dict[str, str]) -> DataFrame:
    """Per root row, distinct descendants in each table, grandchildren included.

    ``names`` maps a descendant table to its output column.  Each branch is
    aggregated bottom-up (grandchildren per child, then summed per root) so the
    plan never multiplies branches together.  Ids are counted distinct, so
    exact copies of a row count once.
    """
    root_key = model.spec(root).key
    out = tables[root].select(*root_columns)
    for rel in model.children(root):
        child_spec = model.spec(rel.child)
        child = tables[rel.child]
        if rel.child in names:
            direct = (child.where(F.col(rel.foreign_key).isNotNull())
                      .groupBy(F.col(rel.foreign_key).alias("__rk"))
                      .agg(F.count_distinct(child_spec.key).alias(names[rel.child])))
            out = out.join(direct, out[root_key] == direct["__rk"], "left").drop("__rk")
        for grand in model.children(rel.child):
            if grand.child not in names:
                continue
            g_spec = model.spec(grand.child)
            per_child = (tables[grand.child].where(F.col(grand.foreign_key).isNotNull())
                         .groupBy(F.col(grand.foreign_key).alias("__ck"))
                         .agg(F.count_distinct(g_spec.key).alias("__n")))
            owners = (child.where(F.col(rel.foreign_key).isNotNull())
                      .select(F.col(child_spec.key).alias("__ck"),
                              F.col(rel.foreign_key).alias("__rk"))
                      .dropDuplicates(["__ck"]))
            per_root = (per_child.join(owners, "__ck")
                        .groupBy("__rk").agg(F.sum("__n").alias(names[grand.child])))
            out = out.join(per_root, out[root_key] == per_root["__rk"], "left").drop("__rk")
    ordered = [names[t] for t in names]
    return out.select(*root_columns,
                      *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ordered])


def text_length_stats(sources: Iterable[tuple[str, DataFrame, str]]) -> DataFrame:
    """Average, minimum and maximum length in code points per labelled text column."""
    parts = []
    for label, df, col in sources:
        length = F.char_length(F.col(col))
        parts.append(df.agg(F.avg(length).alias("avg_len"),
                            F.min(length).cast("bigint").alias("min_len"),
                            F.max(length).cast("bigint").alias("max_len"))
                     .select(F.lit(label).alias("type"), "avg_len", "min_len", "max_len"))
    return _union_all(parts)


def share_of_total(df: DataFrame, labels: dict[str, Column], label_name: str = "status",
                   digits: int = 1) -> DataFrame:
    """Count and percentage of all rows for each labelled condition that occurs.

    One aggregation pass computes every count and the total together; the
    one-row result is unpivoted, so no join with a separate total is needed.
    Percentages round half away from zero.
    """
    aggs = [F.count(F.lit(1)).alias("__total")]
    aggs += [F.count_if(cond).alias(f"__n{i}") for i, cond in enumerate(labels.values())]
    wide = df.agg(*aggs)
    pairs = ", ".join(f"'{lab}', __n{i}" for i, lab in enumerate(labels))
    long = wide.selectExpr("__total", f"stack({len(labels)}, {pairs}) as ({label_name}, count)")
    scale = 10 ** digits
    # Exact half-up rounding on integers: floor((2 * 100 * scale * n + total) / (2 * total)).
    scaled = F.expr(f"(2 * {100 * scale} * count + __total) div (2 * __total)")
    return (long.where(F.col("count") > 0)
            .select(label_name, F.col("count").cast("bigint").alias("count"),
                    (scaled.cast("double") / F.lit(float(scale))).alias("pct")))


def max_fanout(sources: Sequence[tuple[str, DataFrame, str]], metric: str) -> DataFrame:
    """Largest group size per (label, table, key), written like ``'3 posts'``.

    A null key forms its own group; the value is null for an empty table.
    """
    parts = []
    for order, (label, df, key) in enumerate(sources):
        top = df.groupBy(key).agg(F.count(F.lit(1)).alias("__n")).agg(F.max("__n").alias("__m"))
        parts.append(top.select(F.lit(order).alias("__order"), F.lit(metric).alias("metric"),
                                F.concat(F.col("__m").cast("string"), F.lit(f" {label}"))
                                .alias("value")))
    return _union_all(parts).orderBy("__order").drop("__order")


def find_orphans(tables: dict[str, DataFrame], relations: Sequence[Relation]) -> DataFrame:
    """One row per child row whose key matches no parent, null keys included.

    Each edge is a left anti join, which never multiplies child rows.
    """
    parts = []
    for rel in relations:
        child = tables[rel.child]
        parent_keys = tables[rel.parent].select(F.col(rel.parent_key).alias("__pk"))
        lost = child.join(parent_keys, child[rel.foreign_key] == parent_keys["__pk"], "left_anti")
        parts.append(lost.select(F.lit(rel.child).alias("tbl"), F.lit(rel.foreign_key).alias("col"),
                                 F.col(rel.foreign_key).cast("bigint").alias("val")))
    return _union_all(parts)


def key_problems(model: Model, tables: dict[str, DataFrame]) -> DataFrame:
    """Every key problem: repeated ids, repeated unique values, null and dangling references.

    Columns ``table_name, column_name, value, problem, rows``.
    """
    parts = []
    for name, spec in model.tables.items():
        df = tables[name]
        parts.append(
            df.groupBy(spec.key).agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") > 1)
            .select(F.lit(name).alias("table_name"), F.lit(spec.key).alias("column_name"),
                    F.col(spec.key).cast("string").alias("value"),
                    F.lit("repeated_id").alias("problem"), "rows"))
        for col in spec.unique:
            parts.append(
                df.where(F.col(col).isNotNull()).groupBy(col)
                .agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)
                .select(F.lit(name).alias("table_name"), F.lit(col).alias("column_name"),
                        F.col(col).cast("string").alias("value"),
                        F.lit(f"repeated_{col}").alias("problem"), "rows"))
    for rel in model.relations:
        child = tables[rel.child]
        fk = rel.foreign_key
        nulls = (child.agg(F.count_if(F.col(fk).isNull()).alias("rows"))
                 .where(F.col("rows") > 0)
                 .select(F.lit(rel.child).alias("table_name"), F.lit(fk).alias("column_name"),
                         F.lit(None).cast("string").alias("value"),
                         F.lit("null_reference").alias("problem"), "rows"))
        parent_keys = tables[rel.parent].select(F.col(rel.parent_key).alias("__pk"))
        per_value = (child.where(F.col(fk).isNotNull())
                     .groupBy(F.col(fk).alias("__fk")).agg(F.count(F.lit(1)).alias("rows")))
        dangling = (per_value.join(parent_keys, per_value["__fk"] == parent_keys["__pk"], "left_anti")
                    .select(F.lit(rel.child).alias("table_name"), F.lit(fk).alias("column_name"),
                            F.col("__fk").cast("string").alias("value"),
                            F.lit("dangling_reference").alias("problem"), "rows"))
        parts += [nulls, dangling]
    return _union_all(parts).select("table_name", "column_name", "value", "problem",
                                    F.col("rows").cast("bigint").alias("rows"))
