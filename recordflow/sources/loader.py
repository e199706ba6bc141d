"""Loading related tables into a store, all or nothing.

Rows are checked against the model's key rules before anything is written:
a null or repeated primary key, a repeated unique value, or a non-null
foreign key without a parent row makes a row a violation.  Every copy of a
repeated row is a violation.  Null foreign keys pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.model import Model, Relation, TableSpec
from recordflow.session import fresh_path
from recordflow.sources.store import read_store, write_version
from recordflow.sources.tables import save_table


def _flag_repeats(df: DataFrame, column: str, flag: str) -> DataFrame:
    """Add ``flag``: the row's non-null value occurs in more than one row.

    Counts are aggregated per value (map-side combined) and joined back.
    """
    counts = (df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("__rv"))
              .agg(F.count(F.lit(1)).alias("__rn")).where(F.col("__rn") > 1)
              .select("__rv", F.lit(True).alias(flag)))
    out = df.join(counts, df[column] == counts["__rv"], "left").drop("__rv")
    return out.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def violation_counts(model: Model, tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name, records, violations`` for every table of the model."""
    parts = []
    for name, spec in model.tables.items():
        df = tables[name].select(*spec.columns)
        flags = [F.col(spec.key).isNull()]
        df = _flag_repeats(df, spec.key, "__dup_key")
        flags.append(F.col("__dup_key"))
        for i, col in enumerate(spec.unique):
            df = _flag_repeats(df, col, f"__dup_u{i}")
            flags.append(F.col(f"__dup_u{i}"))
        rel = model.parent_of(name)
        if rel is not None:
            parents = (tables[rel.parent].select(F.col(rel.parent_key).alias("__pk")).distinct()
                       .withColumn("__has_parent", F.lit(True)))
            df = df.join(parents, df[rel.foreign_key] == parents["__pk"], "left")
            flags.append(F.col(rel.foreign_key).isNotNull() & F.col("__has_parent").isNull())
        bad = flags[0]
        for f in flags[1:]:
            bad = bad | f
        parts.append(df.agg(F.count(F.lit(1)).alias("records"), F.count_if(bad).alias("violations"))
                     .select(F.lit(name).alias("table_name"), "records", "violations"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_related(spark: SparkSession, model: Model, tables: dict[str, DataFrame],
                 store: str) -> DataFrame:
    """Load every table into ``store`` parents first, or nothing at all.

    Returns ``table_name, records, violations, loaded``; ``loaded`` is the same
    in every row.  The per-table summary (one row per table) is the only
    thing brought to the Spark driver, to decide whether to write.
    """
    summary = violation_counts(model, tables).collect()
    clean = all(r["violations"] == 0 for r in summary)
    if clean:
        write_version(spark, store, {n: tables[n].select(*model.spec(n).columns) for n in tables},
                      model.load_order(), keys=model.keys())
    rows = [(r["table_name"], r["records"], r["violations"], clean) for r in summary]
    return spark.createDataFrame(rows, "table_name string, records bigint, violations bigint, "
                                       "loaded boolean")


def load_if_empty(spark: SparkSession, model: Model, tables: dict[str, DataFrame], store: str,
                  root_table: str) -> DataFrame:
    """Load only when the store's root table has no rows.

    Returns one row ``skipped, refused, rows_loaded``.  Child tables of the
    store are not looked at.
    """
    current = read_store(spark, store, [root_table])
    if current is not None and not current[root_table].isEmpty():
        return spark.createDataFrame([(True, False, 0)], "skipped boolean, refused boolean, "
                                                          "rows_loaded bigint")
    result = load_related(spark, model, tables, store).collect()
    loaded = all(r["loaded"] for r in result)
    total = sum(r["records"] for r in result) if loaded else 0
    return spark.createDataFrame([(False, not loaded, total)],
                                 "skipped boolean, refused boolean, rows_loaded bigint")


def full_refresh(spark: SparkSession, model: Model, tables: dict[str, DataFrame],
                 store: str) -> DataFrame:
    """Replace every table of the store with the source, in one switch, or change nothing.

    Only key ranges whose rows differ from the store's are written.
    Returns ``table_name, rows_before, rows_after, replaced``.
    """
    names = list(model.tables)
    before = read_store(spark, store, names)
    counts_before = {n: (before[n].count() if before else 0) for n in names}
    result = load_related(spark, model, tables, store).collect()
    replaced = all(r["loaded"] for r in result)
    after = read_store(spark, store, names)
    rows = [(n, counts_before[n], after[n].count() if after else 0, replaced) for n in names]
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_after bigint, "
                                       "replaced boolean")


def _repeated_values(rows: DataFrame, spec: TableSpec, column: str) -> DataFrame:
    """Tag rows whose non-null ``column`` is already held by a row with a smaller key."""
    firsts = (rows.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("__v"))
              .agg(F.min(spec.key).alias("__first"), F.count(F.lit(1)).alias("__n"))
              .where(F.col("__n") > 1).select("__v", "__first"))
    held = rows.where(F.col(column).isNotNull()).join(firsts, F.col(column) == F.col("__v"), "left")
    repeated = F.when(F.col(spec.key) > F.col("__first"), F.lit(f"repeated_{column}"))
    held = held.withColumn("reason", F.coalesce("reason", repeated)).drop("__v", "__first")
    return held.unionByName(rows.where(F.col(column).isNull()))


def _broken_references(rows: DataFrame, parents: DataFrame, relation: Relation) -> DataFrame:
    """Tag rows whose parent row is missing or itself tagged; null foreign keys pass."""
    fk = F.col(relation.foreign_key)
    keys = (parents.groupBy(F.col(relation.parent_key).alias("__pk"))
            .agg(F.bool_and(F.col("reason").isNotNull()).alias("__bad")))
    linked = rows.where(fk.isNotNull()).join(keys, fk == F.col("__pk"), "left")
    broken = (F.when(F.col("__pk").isNull(), F.lit("missing_parent"))
              .when(F.col("__bad"), F.lit("quarantined_parent")))
    linked = linked.withColumn("reason", F.coalesce("reason", broken)).drop("__pk", "__bad")
    return linked.unionByName(rows.where(fk.isNull()))


def load_with_quarantine(spark: SparkSession, model: Model, tables: dict[str, DataFrame],
                         store: str) -> DataFrame:
    """Load the rows that break no key rule; set the others aside with a reason.

    Exact copies count as one row.  Tables are checked parents first, so a row
    below a quarantined one is quarantined too, at any depth.  ``store`` gets one new
    version with every table and, as ``<table>_quarantine``, its refused rows in full.
    Rows with a null foreign key or unique value stay out of the joins, where they
    would all meet in one task.  Returns ``table_name, id, reason`` of refused rows.
    """
    folder, tagged = fresh_path(spark, "checked-tables"), {}
    for level in model.load_order():
        for name in level:
            spec, relation = model.spec(name), model.parent_of(name)
            rows = tables[name].select(*spec.columns).distinct().withColumn("reason", F.lit(None).cast("string"))
            for column in spec.unique:
                rows = _repeated_values(rows, spec, column)
            if relation is not None:
                rows = _broken_references(rows, tagged[relation.parent], relation)
            tagged[name] = save_table(rows, f"{folder}/{name}.parquet")
    refused = {n: df.where(F.col("reason").isNotNull()) for n, df in tagged.items()}
    write_version(spark, store, {n: df.where(F.col("reason").isNull()).drop("reason") for n, df in tagged.items()},
                  model.load_order(), extra={f"{n}_quarantine": df for n, df in refused.items()}, keys=model.keys())
    out = None
    for name, df in refused.items():
        part = df.select(F.lit(name).alias("table_name"), F.col(model.spec(name).key).alias("id"), "reason")
        out = part if out is None else out.unionByName(part)
    return out
