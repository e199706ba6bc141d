"""Settings-update jobs against a plain-Python statement of the rules."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

from recordflow.operators.key_values import validate_key_values
from recordflow.plans import settings_jobs as S

SENSITIVE = {"ADMIN_KEY", "REDIS_PASSWORD", "REDIS_URL"}


#: Made-up submissions: key, JSON text, and the canonical value or the reason to expect.
CASES = [
    ("DEBUG_SQL", "true", "true", None), ("DEBUG_SQL", '"FALSE"', "false", None), ("DEBUG_SQL", "1", None, "bad_value"),
    ("debug_sql", "true", None, "unknown_key"), (" PORT", "1", None, "unknown_key"), ("nope", "{", None, "unknown_key"),
    ("RATE_LIMIT_MAX", "10", "10", None), ("RATE_LIMIT_MAX", '" +0012 "', "12", None), ("RATE_LIMIT_MAX", "0", None, "bad_value"),
    ("RATE_LIMIT_MAX", "1.0", None, "bad_value"), ("RATE_LIMIT_MAX", '"12.5"', None, "bad_value"),
    ("RATE_LIMIT_MAX", '"-7"', None, "bad_value"), ("RATE_LIMIT_MAX", "true", None, "bad_value"),
    ("RATE_LIMIT_MAX", '"' + "9" * 45 + '"', "9" * 45, None), ("RATE_LIMIT_MAX", '"-' + "9" * 45 + '"', None, "bad_value"),
    ("REDIS_PORT", "65535", "65535", None), ("REDIS_PORT", "65536", None, "bad_value"),
    ("REDIS_PORT", '"' + "9" * 45 + '"', None, "bad_value"), ("REDIS_DB", '"-0"', "0", None),
    ("APP_ENV", '"prod"', "prod", None), ("APP_ENV", '""', None, "bad_value"), ("APP_ENV", "true", "True", None),
    ("APP_ENV", " 1.50 ", "1.50", None), ("APP_ENV", "null", None, "bad_value"), ("APP_ENV", "[1]", None, "bad_value"),
    ("APP_ENV", "{}", None, "bad_value"), ("APP_ENV", "1 2", None, "invalid_json"), ("APP_ENV", "", None, "invalid_json"),
    ("APP_ENV", None, None, "invalid_json"), ("APP_ENV", '{"a":1,"a":2}', None, "invalid_json"),
    ("REDIS_PASSWORD", '""', "", None),
]


def test_hand_written_submissions(spark):
    rows = [(i, key, text) for i, (key, text, _, _) in enumerate(CASES)]
    got = validate_key_values(spark.createDataFrame(rows, "n int, key string, value_json string"), S.SETTING_RULES)
    assert {r.n: (r.value, r.reason) for r in got.collect()} == {i: case[2:] for i, case in enumerate(CASES)}


@pytest.fixture(scope="module")
def updates():
    def load(root):
        return pq.read_table(os.path.join(root, "setting_updates.parquet")).to_pylist()
    return load


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_current_and_pivot(spark, request, updates, folder):
    root = request.getfixturevalue(folder)
    settings = pq.read_table(os.path.join(root, "settings.parquet")).to_pylist()
    latest = {}
    instances = set()
    checked = {r.update_id: (r.value, r.reason) for r in S.validate_setting_updates(spark, root).collect()}
    assert len(checked) == len(updates(root))
    for u in updates(root):
        instances.add(u["instance_id"])
        value, reason = checked[u["update_id"]]
        if reason is None:
            k = (u["instance_id"], u["key"])
            if k not in latest or (u["received_at"], u["update_id"]) > latest[k][1:]:
                latest[k] = (value, u["received_at"], u["update_id"])
    exp = {}
    for i in instances:
        for s in settings:
            if (i, s["key"]) in latest:
                value, at, _ = latest[(i, s["key"])]
                src = "update"
            else:
                value = s["value"]
                at = dt.datetime.fromisoformat(s["updated_at"])
                src = "default"
            exp[(i, s["key"])] = (value, at.astimezone(dt.timezone.utc).replace(tzinfo=None), src)
    got = {(r.instance_id, r.key): (r.value, r.updated_at, r.source)
           for r in S.instance_settings_current(spark, root).collect()}
    masked = {k: ("***" if k[1] in SENSITIVE else v[0], v[1], v[2]) for k, v in exp.items()}
    assert got == masked

    def page(v):
        try:
            n = int(v)
        except ValueError:
            return 10
        return n if n >= 1 else 10
    pivot = {r.instance_id: tuple(r)[1:] for r in S.instance_settings_pivot(spark, root).collect()}
    for i in instances:
        v = {k: exp[(i, k)][0] for (j, k) in exp if j == i}
        assert pivot[i] == (v["RATE_LIMIT_ENABLED"] == "true", int(v["RATE_LIMIT_MAX"]),
                            int(v["RATE_LIMIT_WINDOW_MS"]), v["DEBUG_SQL"] == "true",
                            int(v["REDIS_PORT"]), int(v["REDIS_DB"]), v["APP_ENV"],
                            page(v["DEFAULT_PAGE_SIZE"])), i


def test_reject_summary(spark, sf001, updates):
    reasons = {r.update_id: r.reason for r in S.validate_setting_updates(spark, sf001).collect()}
    counts = {}
    for u in updates(sf001):
        reason = reasons[u["update_id"]]
        n, inst = counts.get((u["key"], reason), (0, set()))
        inst.add(u["instance_id"])
        counts[(u["key"], reason)] = (n + 1, inst)
    exp = {k: (n, len(i)) for k, (n, i) in counts.items()}
    got = {(r.key, r.reason): (r.updates, r.instances)
           for r in S.setting_reject_summary(spark, sf001).collect()}
    assert got == exp


def test_tables_are_written(spark, scratch, sf001):
    checked = S.validate_setting_updates(spark, sf001, f"{scratch}/updates").collect()
    rejected = spark.read.parquet(f"{scratch}/updates/rejected.parquet").collect()
    assert {(r.update_id, r.reason) for r in rejected} == {(r.update_id, r.reason) for r in checked if r.reason}
    current = S.instance_settings_current(spark, sf001, f"{scratch}/current").collect()
    assert sorted(spark.read.parquet(f"{scratch}/current").collect()) == sorted(current)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_daily_upserts(spark, request, scratch, updates, folder):
    root = request.getfixturevalue(folder)
    values = {r.update_id: r.value for r in S.validate_setting_updates(spark, root).collect() if r.reason is None}
    valid = {u["update_id"]: u for u in updates(root) if u["update_id"] in values}
    store, expected = {}, {}
    for u in sorted(valid.values(), key=lambda u: (u["received_at"], u["update_id"])):
        day, pair = u["received_at"].date(), (u["instance_id"], u["key"])
        created = pair not in store or expected.get((day, *pair), ("",))[0] == "created"
        store[pair] = values[u["update_id"]]
        shown = "***" if u["key"] in SENSITIVE else store[pair]
        expected[(day, *pair)] = ("created" if created else "updated", shown,
                                  u["received_at"].astimezone(dt.timezone.utc).replace(tzinfo=None))
    got = S.settings_daily_upsert(spark, root, f"{scratch}/store").collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == expected and len(got) == len(expected)
    stored = spark.read.parquet(f"{scratch}/store/settings.parquet").collect()
    assert {(r.instance_id, r.key): (r.value, r.description) for r in stored} == {k: (v, "") for k, v in store.items()}
