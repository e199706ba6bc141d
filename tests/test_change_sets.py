"""Batch change sets against a sequential plain-Python statement of the rules."""

from __future__ import annotations

import json
import os

import pyarrow.parquet as pq
import pytest

from recordflow.model import RESOURCES

PARENT = {r.child: (r.parent, r.foreign_key) for r in RESOURCES.relations}
TRUE_WORDS = {"true", "yes", "on", "t", "y", "1"}


def load(root):
    tables = {n: pq.read_table(os.path.join(root, f"{n}.parquet")).to_pylist() for n in RESOURCES.tables}
    log = pq.read_table(os.path.join(root, "changes.parquet")).to_pylist()
    return tables, log


def as_int(v):
    if v is None:
        return None
    return int(v)


def expected_deletes(tables, log):
    ids = {t: {r["id"] for r in rows_} for t, rows_ in tables.items()}
    seen = set()
    out = {}
    for r in sorted((r for r in log if r["verb"] == "DELETE"), key=lambda r: r["seq"]):
        t, target = r["resource"], r["target_id"]
        if t not in tables:
            status = "unknown_resource"
        elif target is None or target not in ids[t] or (t, target) in seen:
            status = "not_found"
        else:
            status = "deleted"
            seen.add((t, target))
        out[r["seq"]] = (t, target, status)
    return out


def test_first_claims_chain(spark):
    """B loses its username to A, so B never holds id 101 and C may take it."""
    from recordflow.operators.changes import first_claims

    rows = spark.createDataFrame(
        [(1, 100, "u1"), (2, 101, "u1"), (3, 101, "u2"), (4, None, "u2"), (5, None, None),
         (6, 100, None)], "seq bigint, __id bigint, username string")
    won = sorted(r.seq for r in first_claims(rows, ["__id", "username"]).collect())
    assert won == [1, 3, 5]
