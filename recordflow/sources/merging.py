"""Merging the store of one service instance into that of another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.model import Model
from recordflow.operators.ranking import dense_positions
from recordflow.session import fresh_path
from recordflow.sources.store import write_version
from recordflow.sources.tables import save_table


def _highest_key(model: Model, tables: dict[str, DataFrame], name: str) -> int:
    """The largest key of a table, or key that refers to it, even without a row; at least 0."""
    keys = [(name, model.spec(name).key)] + [(r.child, r.foreign_key) for r in model.children(name)]
    return max([tables[table].agg(F.max(column)).first()[0] or 0 for table, column in keys] + [0])


def _matched(rows: DataFrame, known: DataFrame, column: str, key: str) -> DataFrame:
    """Set ``matched`` to the smallest key in ``known`` of a row with the same non-null ``column``."""
    held = known.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("__value")).agg(F.min(key).alias("__id"))
    found = rows.where(F.col(column).isNotNull()).join(held, F.col(column) == F.col("__value"), "left")
    return (found.withColumn("matched", F.coalesce("matched", "__id")).drop("__value", "__id")
            .unionByName(rows.where(F.col(column).isNull())))


def _follow_parent(rows: DataFrame, moved: DataFrame, column: str) -> DataFrame:
    """Replace the foreign key by its row's key after the merge; null without such a row."""
    linked = rows.where(F.col(column).isNotNull()).join(moved, F.col(column) == F.col("__old"), "left")
    return linked.withColumn(column, F.col("__new")).drop("__old", "__new").unionByName(rows.where(F.col(column).isNull()))


def merge_stores(spark: SparkSession, model: Model, first: dict[str, DataFrame], second: dict[str, DataFrame],
                 store: str) -> DataFrame:
    """Add the rows of ``second`` to those of ``first`` and write the result to ``store``.

    A row of ``second`` whose unique value a row of ``first`` holds is that row, and is
    not added.  All others get new keys, in the order of their old ones, above every key
    that ``first`` has or refers to.  So no row of ``first`` changes or gains children by
    accident.  Foreign keys follow their row; null keys and those without a row become
    null.  Exact copies of a row count once.

    Returns ``table_name, old_id, new_id, parent_id, added`` for each row of ``second``.
    """
    folder, merged, moved, report = fresh_path(spark, "merged-rows"), {}, {}, None
    for name in (name for level in model.load_order() for name in level):
        spec, relation = model.spec(name), model.parent_of(name)
        # Written, as the store reads the merged tables several times.
        own = save_table(first[name].select(*spec.columns).distinct(), f"{folder}/{name}-first.parquet")
        rows = second[name].select(*spec.columns).distinct().withColumn("matched", F.lit(None).cast("bigint"))
        if relation is not None:
            rows = _follow_parent(rows, moved[relation.parent], relation.foreign_key)
        for column in spec.unique:
            rows = _matched(rows, own, column, spec.key)
        if spec.unique:
            rows = save_table(rows, f"{folder}/{name}-matched.parquet")
        added = dense_positions(rows.where("matched IS NULL"), [F.col(spec.key)], "new_id", _highest_key(model, first, name) + 1)
        placed = added.unionByName(rows.where("matched IS NOT NULL").withColumn("new_id", F.col("matched"))) if spec.unique else added
        placed = save_table(placed, f"{folder}/{name}.parquet")
        moved[name] = placed.groupBy(F.col(spec.key).alias("__old")).agg(F.min("new_id").alias("__new"))
        merged[name] = own.unionByName(placed.where("matched IS NULL").select(
            *(F.col("new_id").alias(c) if c == spec.key else F.col(c) for c in spec.columns)))
        parent = F.col(relation.foreign_key) if relation is not None else F.lit(None).cast("bigint")
        part = placed.select(F.lit(name).alias("table_name"), F.col(spec.key).alias("old_id"), "new_id",
                             parent.alias("parent_id"), F.col("matched").isNull().alias("added"))
        report = part if report is None else report.unionByName(part)
    write_version(spark, store, merged, model.load_order(), keys=model.keys())
    return report
