"""Change sets applied as batches: inserts, replacements, patches, cascading deletes.

Each operator takes the tables as they were before the batch and the
validated requests of one verb, and returns ``(new_tables, statuses)``.
Parquet tables cannot be updated in place, so new versions are new
DataFrames (written to new paths by the caller).

Ordering rules that make one request depend on another ("the first request
to claim an id wins") are computed with per-key minimum ``seq`` aggregates
and joins instead of windows, so a key claimed by very many requests is
combined map-side rather than gathered into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.model import Model, TableSpec
from recordflow.operators.ranking import dense_positions
from recordflow.operators.validate import present, value
from recordflow.session import fresh_path, work_dir
from recordflow.sources.tables import save_table


def _typed(spec: TableSpec, name: str, absent_default: bool) -> Column:
    """A body field as the column's type; absent flags default to false."""
    col = value(name).cast(spec.type_of(name))
    if name in spec.flag_columns and absent_default:
        col = F.coalesce(col, F.lit(False))
    return col


def _named(table: DataFrame, column: str, rows: DataFrame, claim: str) -> DataFrame:
    """Rows of ``table`` whose ``column`` has a value that some ``claim`` of ``rows`` names.

    Requests are few beside the table, so later joins with these need no memory for all its keys.
    """
    wanted = rows.where(F.col(claim).isNotNull()).select(F.col(claim).alias("__wanted")).distinct()
    return table.join(wanted, F.col(column) == F.col("__wanted"), "left_semi")


def _fk_ok(rows: DataFrame, model: Model, tables: dict[str, DataFrame], spec: TableSpec) -> DataFrame:
    """Add ``__fk_ok``: the foreign key is null or names a parent row."""
    rel = model.parent_of(spec.name)
    if rel is None:
        return rows.withColumn("__fk_ok", F.lit(True))
    parents = (_named(tables[rel.parent].select(rel.parent_key), rel.parent_key, rows, rel.foreign_key)
               .select(F.col(rel.parent_key).alias("__parent")).distinct().withColumn("__hit", F.lit(True)))
    joined = rows.join(parents, F.col(rel.foreign_key) == F.col("__parent"), "left")
    return joined.withColumn("__fk_ok", F.col(rel.foreign_key).isNull() | F.col("__hit").isNotNull()) \
        .drop("__parent", "__hit")


def _claims_taken(rows: DataFrame, table: DataFrame, keys: Sequence[tuple[str, str]]) -> DataFrame:
    """Add ``__taken``: some non-null claimed value already exists in the table.

    ``keys`` pairs a claim column of ``rows`` with a table column.
    """
    taken = F.lit(False)
    out = rows
    for i, (claim, column) in enumerate(keys):
        held = (_named(table.select(column), column, rows, claim)
                .select(F.col(column).alias(f"__held{i}")).distinct()
                .withColumn(f"__hit{i}", F.lit(True)))
        out = out.join(held, F.col(claim) == F.col(f"__held{i}"), "left").drop(f"__held{i}")
        taken = taken | F.coalesce(F.col(f"__hit{i}"), F.lit(False))
    return out.withColumn("__taken", taken).drop(*[f"__hit{i}" for i in range(len(keys))])


def first_claims(candidates: DataFrame, keys: Sequence[str], order: str = "seq") -> DataFrame:
    """Requests that win their claims when processed in ``order``.

    A request wins when no earlier winner claims any of the same non-null
    values.  Each round, the earliest undecided request of every value group
    that is earliest in all its groups wins, and undecided requests sharing a
    value with a new winner lose.  With one key a single round decides all;
    with several keys rounds repeat until nothing is undecided.  Returns the
    winning rows of ``candidates``.
    """
    undecided = candidates.select(order, *keys)
    if len(keys) == 1:
        # One key: the earliest request of each value wins, all others lose.
        k = keys[0]
        firsts = (undecided.where(F.col(k).isNotNull()).groupBy(k)
                  .agg(F.min(order).alias("__first")))
        probe = undecided.join(firsts, k, "left")
        winners = probe.where(F.col(k).isNull() | (F.col(order) == F.col("__first")))
        return candidates.join(winners.select(order), order, "left_semi")
    work_dir(candidates.sparkSession)
    winners = None
    while True:
        cond = F.lit(True)
        probe = undecided
        for i, k in enumerate(keys):
            firsts = (undecided.where(F.col(k).isNotNull()).groupBy(k)
                      .agg(F.min(order).alias(f"__first{i}")))
            probe = probe.join(firsts, k, "left")
            cond = cond & (F.col(k).isNull() | (F.col(order) == F.col(f"__first{i}")))
        new_winners = probe.where(cond).select(order, *keys)
        losers = None
        for k in keys:
            w = new_winners.where(F.col(k).isNotNull()).select(F.col(k).alias("__wk"),
                                                                F.col(order).alias("__ws"))
            lost = undecided.join(w, (undecided[k] == w["__wk"]) & (undecided[order] > w["__ws"]),
                                  "left_semi").select(order)
            losers = lost if losers is None else losers.unionByName(lost)
        decided = new_winners.select(order).unionByName(losers)
        winners = new_winners if winners is None else winners.unionByName(new_winners)
        winners = winners.checkpoint(eager=True)
        undecided = undecided.join(decided, order, "left_anti").checkpoint(eager=True)
        if undecided.isEmpty():
            break
    return candidates.join(winners.select(order), order, "left_semi")


def _beaten(rows: DataFrame, winners: DataFrame, keys: Sequence[str], order: str = "seq") -> DataFrame:
    """Add ``__beaten``: an earlier winner claims one of the row's non-null values."""
    out = rows
    flag = F.lit(False)
    for i, k in enumerate(keys):
        w = (winners.where(F.col(k).isNotNull())
             .groupBy(F.col(k).alias(f"__bk{i}")).agg(F.min(order).alias(f"__bs{i}")))
        out = out.join(w, out[k] == w[f"__bk{i}"], "left").drop(f"__bk{i}")
        flag = flag | F.coalesce(F.col(order) > F.col(f"__bs{i}"), F.lit(False))
    return out.withColumn("__beaten", flag).drop(*[f"__bs{i}" for i in range(len(keys))])


def insert_rows(model: Model, tables: dict[str, DataFrame], accepted: DataFrame,
                resource: str = "resource") -> tuple[dict[str, DataFrame], DataFrame]:
    """Apply create requests.  Statuses ``seq, resource, id, status``.

    ``conflict``: an explicit id, or a unique value, already in the table or
    claimed by an earlier inserted request.  Then ``foreign_key``: a non-null
    foreign key without a parent row before the batch.  Else ``inserted``.
    Inserted requests without an id get ``max + 1, max + 2, ...`` in ``seq``
    order, where ``max`` covers the table and every explicit id requested.
    """
    decided: dict[str, DataFrame] = {}
    for name, spec in model.tables.items():
        key = spec.key
        others = [c for c in spec.columns if c != key]
        rows = accepted.where(F.col(resource) == name).select(
            "seq", F.when(present(key), value(key).cast("bigint")).alias("__id"),
            *[_typed(spec, c, True).alias(c) for c in others])
        claims = [("__id", key)] + [(u, u) for u in spec.unique]
        rows = _claims_taken(rows, tables[name], claims)
        rows = _fk_ok(rows, model, tables, spec)
        claim_cols = [c for c, _ in claims]
        candidates = rows.where(~F.col("__taken") & F.col("__fk_ok"))
        winners = first_claims(candidates.select("seq", *claim_cols), claim_cols)
        rows = _beaten(rows, winners, claim_cols)
        rows = rows.join(winners.select("seq", F.lit(True).alias("__won")), "seq", "left")
        status = (F.when(F.col("__taken") | F.col("__beaten"), F.lit("conflict"))
                  .when(~F.col("__fk_ok"), F.lit("foreign_key"))
                  .when(F.coalesce(F.col("__won"), F.lit(False)), F.lit("inserted"))
                  .otherwise(F.lit("conflict")))
        decided[name] = rows.withColumn("status", status).checkpoint(eager=True)

    # Generated ids for every table in one distributed ranking over
    # (table, seq); each table's numbers start after its own first position.
    fresh = None
    for name, rows in decided.items():
        part = (rows.where((F.col("status") == "inserted") & F.col("__id").isNull())
                .select(F.lit(name).alias("__res"), "seq"))
        fresh = part if fresh is None else fresh.unionByName(part)
    ranked = dense_positions(fresh, [F.col("__res").asc(), F.col("seq").asc()], "__g", start=1)
    # One row per table: a bounded broadcast.
    firsts = ranked.groupBy("__res").agg(F.min("__g").alias("__first"))
    numbered = (ranked.join(F.broadcast(firsts), "__res")
                .select("__res", "seq", (F.col("__g") - F.col("__first") + 1).alias("__n")))

    new_tables = dict(tables)
    statuses = []
    for name, spec in model.tables.items():
        key = spec.key
        highest = F.greatest(
            tables[name].agg(F.max(key)).scalar(),
            accepted.where(F.col(resource) == name)
            .agg(F.max(F.when(present(key), value(key).cast("bigint")))).scalar())
        mine = numbered.where(F.col("__res") == name).drop("__res")
        rows = decided[name].join(mine, "seq", "left").withColumn(
            "id", F.coalesce(F.col("__id"),
                             F.when(F.col("__n").isNotNull(),
                                    F.coalesce(highest, F.lit(0).cast("bigint")) + F.col("__n"))))
        inserted = rows.where(F.col("status") == "inserted").select(*spec.columns)
        new_tables[name] = tables[name].unionByName(inserted)
        statuses.append(rows.select("seq", F.lit(name).alias("resource"), F.col("id").cast("bigint"),
                                    "status"))
    out = statuses[0]
    for s in statuses[1:]:
        out = out.unionByName(s)
    return new_tables, out


def _found(rows: DataFrame, table: DataFrame, key: str, target: str = "target_id") -> DataFrame:
    ids = (_named(table.select(key), key, rows, target).select(F.col(key).alias("__fid")).distinct()
           .withColumn("__found", F.lit(True)))
    out = rows.join(ids, F.col(target) == F.col("__fid"), "left").drop("__fid")
    return out.withColumn("__found", F.coalesce(F.col("__found"), F.lit(False)))


def _username_held_elsewhere(rows: DataFrame, table: DataFrame, spec: TableSpec, column: str,
                             target: str = "target_id") -> DataFrame:
    """Add ``__held``: another row (different key) of the table holds the value."""
    held = (_named(table.select(column, spec.key), column, rows, column)
            .select(F.col(column).alias("__hv"), F.col(spec.key).alias("__hid")))
    hits = rows.join(held, (F.col(column) == F.col("__hv")) & (F.col(target) != F.col("__hid")),
                     "left_semi").select("seq").withColumn("__held", F.lit(True))
    out = rows.join(hits, "seq", "left")
    return out.withColumn("__held", F.coalesce(F.col("__held"), F.lit(False)))


def _replace_by(table: DataFrame, new_rows: DataFrame, key: str) -> DataFrame:
    """The table with every copy of each replaced key swapped for its one new row."""
    ids = new_rows.select(F.col(key).alias("__rid"))
    kept = table.join(ids, table[key] == ids["__rid"], "left_anti")
    return kept.unionByName(new_rows)


def replace_rows(model: Model, tables: dict[str, DataFrame], accepted: DataFrame,
                 resource: str = "resource") -> tuple[dict[str, DataFrame], DataFrame]:
    """Apply full replacements.  Statuses ``seq, resource, target_id, status``.

    ``not_found`` for a null or unknown target; only the highest ``seq`` per
    target counts (``superseded`` otherwise); ``foreign_key`` for a missing
    parent; ``conflict`` for a unique value held by another row before the
    batch or by an earlier replaced row; else ``replaced``.
    """
    new_tables = dict(tables)
    statuses = []
    for name, spec in model.tables.items():
        key = spec.key
        others = [c for c in spec.columns if c != key]
        rows = accepted.where(F.col(resource) == name).select(
            "seq", "target_id", *[_typed(spec, c, True).alias(c) for c in others])
        rows = _found(rows, tables[name], key)
        last = (rows.where(F.col("__found")).groupBy("target_id")
                .agg(F.max("seq").alias("__last")))
        rows = rows.join(last, "target_id", "left")
        rows = rows.withColumn(key, F.col("target_id"))
        rows = _fk_ok(rows, model, tables, spec)
        held = F.lit(False)
        for u in spec.unique:
            rows = _username_held_elsewhere(rows, tables[name], spec, u).withColumnRenamed(
                "__held", f"__held_{u}")
            held = held | F.col(f"__held_{u}")
        live = F.col("__found") & (F.col("seq") == F.col("__last"))
        candidates = rows.where(live & F.col("__fk_ok") & ~held)
        if spec.unique:
            winners = first_claims(candidates.select("seq", *spec.unique), list(spec.unique))
            rows = _beaten(rows, winners, list(spec.unique))
        else:
            rows = rows.withColumn("__beaten", F.lit(False))
        status = (F.when(~F.col("__found"), F.lit("not_found"))
                  .when(F.col("seq") != F.col("__last"), F.lit("superseded"))
                  .when(~F.col("__fk_ok"), F.lit("foreign_key"))
                  .when(held | F.col("__beaten"), F.lit("conflict"))
                  .otherwise(F.lit("replaced")))
        rows = rows.withColumn("status", status)
        # Decided once, for the statuses and the new table; a written table has its true size,
        # so Spark needn't shuffle and sort the old table to leave out few rows.
        rows = save_table(rows.select("seq", "target_id", "status", *spec.columns),
                          fresh_path(accepted.sparkSession, f"replaced-{name}"))
        new_rows = rows.where(F.col("status") == "replaced").select(*spec.columns)
        new_tables[name] = _replace_by(tables[name], new_rows, key)
        statuses.append(rows.select("seq", F.lit(name).alias("resource"), "target_id", "status"))
    out = statuses[0]
    for s in statuses[1:]:
        out = out.unionByName(s)
    return new_tables, out


def patch_rows(model: Model, tables: dict[str, DataFrame], accepted: DataFrame,
               resource: str = "resource") -> tuple[dict[str, DataFrame], DataFrame]:
    """Apply partial updates.  Statuses ``seq, resource, target_id, status``.

    Patches of one target merge: each field sent takes the value of the
    highest-``seq`` body holding it (an explicit null included); fields sent
    by nobody keep the old value; documents are replaced whole.  The merged row
    is checked (``foreign_key``, ``conflict`` on unique values held by another
    row before the batch); its status applies to every patch of the target.
    """
    new_tables = dict(tables)
    statuses = []
    for name, spec in model.tables.items():
        key = spec.key
        others = [c for c in spec.columns if c != key]
        rows = accepted.where(F.col(resource) == name).select(
            "seq", "target_id",
            *[present(c).alias(f"__p_{c}") for c in others],
            *[_typed(spec, c, False).alias(f"__n_{c}") for c in others])
        rows = _found(rows, tables[name], key)
        merged = rows.where(F.col("__found")).groupBy("target_id").agg(
            *[F.max(F.col(f"__p_{c}")).alias(f"__any_{c}") for c in others],
            *[F.max_by(F.col(f"__n_{c}"), F.when(F.col(f"__p_{c}"), F.col("seq"))).alias(f"__m_{c}")
              for c in others])
        old = (tables[name].join(merged.select(F.col("target_id").alias("__t")),
                                 F.col(key) == F.col("__t"), "left_semi")
               .dropDuplicates([key]))
        combined = merged.join(old, merged["target_id"] == old[key], "inner").select(
            F.col("target_id").alias(key),
            *[F.when(F.col(f"__any_{c}"), F.col(f"__m_{c}")).otherwise(F.col(c)).alias(c)
              for c in others])
        combined = _fk_ok(combined.withColumn("target_id", F.col(key)), model, tables, spec)
        held = F.lit(False)
        for u in spec.unique:
            combined = _username_held_elsewhere(
                combined.withColumn("seq", F.col(key)), tables[name], spec, u) \
                .drop("seq").withColumnRenamed("__held", f"__held_{u}")
            held = held | F.col(f"__held_{u}")
        target_status = (F.when(~F.col("__fk_ok"), F.lit("foreign_key"))
                         .when(held, F.lit("conflict")).otherwise(F.lit("patched")))
        combined = combined.withColumn("__status", target_status).checkpoint(eager=True)
        per_target = combined.select(F.col(key).alias("__tk"), "__status")
        rows = rows.join(per_target, rows["target_id"] == per_target["__tk"], "left")
        status = F.when(~F.col("__found"), F.lit("not_found")).otherwise(F.col("__status"))
        statuses.append(rows.select("seq", F.lit(name).alias("resource"), "target_id",
                                    status.alias("status")))
        new_rows = combined.where(F.col("__status") == "patched").select(*spec.columns)
        new_tables[name] = _replace_by(tables[name], new_rows, key)
    out = statuses[0]
    for s in statuses[1:]:
        out = out.unionByName(s)
    return new_tables, out


def cascade_delete(model: Model, tables: dict[str, DataFrame], requests: DataFrame,
                   resource: str = "resource", target: str = "target_id"
                   ) -> tuple[dict[str, DataFrame], DataFrame, dict[str, DataFrame]]:
    """Delete requested rows and all their descendants.

    Statuses ``seq, resource, target_id, status``: ``unknown_resource``,
    ``not_found`` (null or unknown target, or a target already deleted by a
    lower ``seq``), else ``deleted``.  Every copy of a deleted row goes, and
    descendants follow each edge with one semi join per level; rows with null
    or dangling keys are never reached by a cascade.  Also returns the removed
    keys per table.
    """
    known = F.col(resource).isin(list(model.tables))
    statuses = []
    doomed: dict[str, DataFrame] = {}
    for name, spec in model.tables.items():
        rows = requests.where(F.col(resource) == name).select("seq", target)
        rows = _found(rows, tables[name], spec.key)
        first = (rows.where(F.col("__found")).groupBy(target).agg(F.min("seq").alias("__first")))
        rows = rows.join(first, target, "left")
        status = F.when(F.col("__found") & (F.col("seq") == F.col("__first")), F.lit("deleted")) \
            .otherwise(F.lit("not_found"))
        statuses.append(rows.select("seq", F.lit(name).alias(resource), target, status.alias("status")))
        doomed[name] = first.select(F.col(target).alias("__gone"))
    statuses.append(requests.where(~F.coalesce(known, F.lit(False)))
                    .select("seq", resource, target, F.lit("unknown_resource").alias("status")))
    for level in model.load_order()[1:]:
        for child in level:
            rel = model.parent_of(child)
            parent_gone = doomed[rel.parent]
            reached = (tables[child].join(parent_gone, tables[child][rel.foreign_key] == parent_gone["__gone"],
                                          "left_semi")
                       .select(F.col(model.spec(child).key).alias("__gone")))
            doomed[child] = doomed[child].unionByName(reached).distinct().checkpoint(eager=True)
    new_tables = {}
    for name, spec in model.tables.items():
        gone = doomed[name]
        new_tables[name] = tables[name].join(gone, tables[name][spec.key] == gone["__gone"], "left_anti")
    out = statuses[0]
    for s in statuses[1:]:
        out = out.unionByName(s)
    return new_tables, out, doomed
