"""The rate limiter as a batch operator: an ordered fold per client.

Each decision depends on all earlier decisions of the same client (window
starts, counts, escalating blocks), so no window frame expresses it.  The log
is range-partitioned and sorted by ``(client, ts, request_id)``;
``mapInPandas`` then streams every partition through one pure transition
function, carrying the current client's state from one Arrow batch to the
next.  No client's rows are ever gathered in memory at once, and a client
that holds a large share of the log is split over many partitions whose
states are chained exactly (see :func:`run_fold`).

Repeated deliveries (same ``request_id``) end up adjacent after the sort and
are skipped by the fold, so the fold needs no separate de-duplication shuffle.

Three rule sets share the framework:

* ``windows``: anchored window counts only (a window opens at the first row
  at or after the previous window's end);
* ``memory``: the in-process limiter -- exact times, violations never forgotten;
* ``shared``: the shared-store limiter -- whole-second windows, remaining
  times rounded to whole seconds, violations forgotten a fixed time after the
  first one.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.model import RatePolicy
from recordflow.operators import window_links
from recordflow.session import work_dir

log = logging.getLogger(__name__)

_US = 1_000_000
_HALF_S = 500_000

DECISION_COLUMNS = ["request_id", "client", "ts", "count", "limit", "remaining", "reset",
                    "retry_after", "limited"]

_FOLD_SCHEMA = ("request_id long, client string, __t long, count long, limit long, "
                "remaining long, reset long, retry_after long, limited boolean, tier long, "
                "window_start long")
#: A partition's summary row has a null request_id, the partition number in
#: ``__t``, its last client in ``client`` and the state in these columns.
_STATE_COLUMNS = ("count", "limit", "remaining", "reset", "retry_after", "tier")


#: Passes that follow a client from one partition to the next before its windows are linked.
PLAIN_PASSES = 3

#: Rows that a partition of the ordered log should hold; linking windows takes a partition's rows into memory.
PARTITION_ROWS = 500_000


#: Limiter state: [count, window_end, violations, forget_at, blocked_until, window_start];
#: times are epoch microseconds or None.
def new_state() -> list:
    return [0, None, 0, None, None, None]


def _violation_cap(tiers: Sequence[int]) -> int:
    """Violations beyond the last tier behave alike; storing at most this many
    keeps equivalent states equal (and the first-violation test intact)."""
    return max(1, len(tiers) - 1)


def step_windows(st: list, t: int, limit: int, span: int) -> tuple:
    """Anchored windows only: a window opens at the first row at or after the last one's end."""
    if st[5] is None or t >= st[5] + span:
        st[5] = t
        st[0] = 0
    st[0] += 1
    return st[0], 0, 0, 0, False, 0


def step_memory(st: list, t: int, limit: int, span: int, tiers: Sequence[int]) -> tuple:
    """In-process limiter with exact times; violations are never forgotten.

    Returns ``(count, remaining, reset, retry_after, limited, tier)``.
    """
    blocked_until = st[4]
    if blocked_until is not None and blocked_until > t:
        return st[0], 0, blocked_until // _US, -((t - blocked_until) // _US), True, 0
    st[4] = None  # a block that is over; equal situations have equal states
    if st[1] is None or st[1] <= t:
        st[0] = 0
        st[1] = t + span
    st[0] += 1
    if st[0] > limit:
        st[2] += 1
        tier = min(st[2], len(tiers))
        st[2] = min(st[2], _violation_cap(tiers))
        block = tiers[tier - 1]
        st[4] = t + block * _US
        return st[0], 0, st[4] // _US, block, True, tier
    return st[0], limit - st[0], st[1] // _US, 0, False, 0


def step_shared(st: list, t: int, limit: int, span: int, tiers: Sequence[int], ttl_us: int) -> tuple:
    """Shared-store limiter: whole-second windows, remaining times rounded to
    whole seconds, violations forgotten ``ttl_us`` after the first one."""
    blocked_until = st[4]
    if blocked_until is not None and blocked_until - t >= _HALF_S:
        left = (blocked_until - t + _HALF_S) // _US
        shown = st[0] if (st[1] is not None and st[1] > t) else 0
        return shown, 0, t // _US + left, left, True, 0
    if st[1] is None or t >= st[1]:
        st[0] = 0
        st[1] = t + span
    st[0] += 1
    if st[3] is not None and t >= st[3]:
        st[2] = 0
        st[3] = None
    if st[0] > limit:
        st[2] += 1
        if st[2] == 1:
            st[3] = t + ttl_us
        tier = min(st[2], len(tiers))
        st[2] = min(st[2], _violation_cap(tiers))
        block = tiers[tier - 1]
        st[4] = t + block * _US
        return st[0], 0, t // _US + block, block, True, tier
    left = (st[1] - t + _HALF_S) // _US
    return st[0], max(0, limit - st[0]), t // _US + left, 0, False, 0


def forgettable(st: list, now: int) -> bool:
    """True when state holds nothing that could affect a row at or after ``now``:
    the window has ended, no block is left, and violations are forgotten."""
    window_over = st[1] is None or st[1] <= now
    block_over = st[4] is None or st[4] - now < _HALF_S
    violations_over = st[2] == 0 or (st[3] is not None and st[3] <= now)
    return window_over and block_over and violations_over


def stepper(mode: str, tiers: Sequence[int], ttl_us: int):
    tiers = list(tiers)
    if mode == "windows":
        return step_windows
    if mode == "memory":
        return lambda st, t, limit, span: step_memory(st, t, limit, span, tiers)
    return lambda st, t, limit, span: step_shared(st, t, limit, span, tiers, ttl_us)


def _fold(batches: Iterator[pd.DataFrame], mode: str, tiers: Sequence[int],
          ttl_us: int, carry: Sequence[str] = (),
          starts: dict | None = None, decisions: bool = True) -> Iterator[pd.DataFrame]:
    """Transition function over one partition sorted by (client, time, request_id).

    ``starts`` maps a partition number to ``(client, state)``: the state its
    first client continues from.  After the rows, one summary row reports the
    partition's first and last client and the state after its last row.  With
    ``decisions`` false only the summary row is produced.
    """
    step = stepper(mode, tiers, ttl_us)
    out_columns = ("request_id", "client", "__t", "count", "limit", "remaining", "reset",
                   "retry_after", "limited", "tier", "window_start", *carry)
    current = None
    last_id = None
    st = new_state()
    part = first_client = None
    for pdf in batches:
        if len(pdf) == 0:
            continue
        if part is None:
            part = int(pdf["__part"].iloc[0])
            first_client = pdf["client"].iloc[0]
            begin = (starts or {}).get(part)
            if begin is not None and begin[0] == first_client:
                current = first_client
                st = list(begin[1])
        clients = pdf["client"].tolist()
        times = pdf["__t"].tolist()
        ids = pdf["request_id"].tolist()
        limits = pdf["limit"].tolist()
        windows = pdf["__w"].tolist()
        cols = {k: [] for k in ("request_id", "client", "__t", "count", "limit", "remaining",
                                "reset", "retry_after", "limited", "tier", "window_start")}
        kept = []
        for i in range(len(ids)):
            client = clients[i]
            if client != current:
                current = client
                last_id = None
                st = new_state()
            rid = ids[i]
            if rid == last_id:
                continue
            last_id = rid
            t = times[i]
            count, remaining, reset, retry, limited, tier = step(st, t, limits[i], windows[i])
            kept.append(i)
            cols["request_id"].append(rid)
            cols["client"].append(client)
            cols["__t"].append(t)
            cols["count"].append(count)
            cols["limit"].append(limits[i])
            cols["remaining"].append(remaining)
            cols["reset"].append(reset)
            cols["retry_after"].append(retry)
            cols["limited"].append(limited)
            cols["tier"].append(tier)
            cols["window_start"].append(st[5] if mode == "windows" else None)
        out = pd.DataFrame({
            "request_id": pd.array(cols["request_id"], dtype="int64"), "client": cols["client"],
            "__t": pd.array(cols["__t"], dtype="int64"),
            "count": pd.array(cols["count"], dtype="int64"),
            "limit": pd.array(cols["limit"], dtype="int64"),
            "remaining": pd.array(cols["remaining"], dtype="int64"),
            "reset": pd.array(cols["reset"], dtype="int64"),
            "retry_after": pd.array(cols["retry_after"], dtype="int64"),
            "limited": pd.array(cols["limited"], dtype="bool"),
            "tier": pd.array(cols["tier"], dtype="int64"),
            "window_start": pd.array(cols["window_start"], dtype="Int64")})
        if not decisions:
            continue
        for name in carry:
            out[name] = pdf[name].iloc[kept].reset_index(drop=True)
        yield out
    if part is not None:
        summary = {"request_id": pd.array([None], dtype="Int64"), "client": [current],
                   "__t": pd.array([part], dtype="Int64"),
                   "limited": pd.array([None], dtype="boolean"),
                   "window_start": pd.array([None], dtype="Int64")}
        for i, name in enumerate(_STATE_COLUMNS):
            summary[name] = pd.array([st[i]], dtype="Int64")
        for name in carry:
            summary[name] = [None]
        yield pd.DataFrame(summary)[list(out_columns)]


def _window_us(mode: str, window_ms: Column) -> Column:
    if mode == "shared":
        seconds = F.greatest(F.lit(1).cast("bigint"), F.ceil(window_ms.cast("double") / 1000))
        return (seconds * F.lit(_US)).cast("bigint")
    return (window_ms.cast("bigint") * F.lit(1000)).cast("bigint")


def run_fold(rows: DataFrame, mode: str, policy: RatePolicy = RatePolicy(),
             window_ms: Column | None = None, partitions: int | None = None,
             carry: Sequence[str] = ()) -> DataFrame:
    """Apply the limiter rules ``mode`` to rows with ``request_id, client, ts, limit``.

    ``window_ms`` is a column (per-row policy) or the policy's window.  Returns
    the decision columns plus ``tier`` (the block tier of a violation, else 0)
    and ``window_start`` (``windows`` mode).  ``carry`` names extra string
    columns passed through unchanged, for reports that group decisions by them.

    Rows are range-partitioned on ``(client, ts, request_id)``, so a client
    holding a large share of the log spans many partitions and only the first
    client of a partition can continue from the previous one.  The partitions that
    feed another are folded in parallel, first from fresh states.  A partition that one
    client fills is folded again when its start state has changed, until none has.
    These passes report only end states (one row per partition, a bounded broadcast);
    a final pass produces the decisions.  A client that fills more than
    ``PLAIN_PASSES`` partitions would need a pass for each, so the start states are
    then found by linking its windows (see :mod:`window_links`) and the passes only
    confirm them.  Shared-store rules, whose violations are forgotten, keep to plain
    passes.  The result is exact whatever the number of passes.
    """
    spark = rows.sparkSession
    wcol = window_ms if window_ms is not None else F.lit(policy.window_ms)
    prepared = rows.select(
        "request_id", "client", F.unix_micros(F.col("ts")).alias("__t"),
        F.col("limit").cast("bigint").alias("limit"), _window_us(mode, wcol).alias("__w"),
        *carry)
    # The passes read the partitions from the shared folder, so a lost executor takes
    # none with it.  The input is cached only while the range bounds are sampled and
    # the partitions written.
    work_dir(spark)
    prepared = prepared.persist(StorageLevel.DISK_ONLY)
    n = partitions or max(int(spark.conf.get("spark.sql.shuffle.partitions", "200")), -(-prepared.count() // PARTITION_ROWS))
    ordered = (prepared.repartitionByRange(n, "client", "__t", "request_id")
               .sortWithinPartitions("client", "__t", "request_id").checkpoint())
    prepared.unpersist()
    framed = ordered.withColumn("__part", F.spark_partition_id())
    # First and last client per partition, by a JVM aggregate (one row per partition).
    last = F.max(F.struct("client", "__t"))
    bounds = sorted(framed.groupBy("__part").agg(
        F.min("client").alias("lo"), last["client"].alias("hi"), last["__t"].alias("last_t"),
        F.max("limit").alias("max_limit")).collect(), key=lambda r: r["__part"])
    next_part = {a["__part"]: b["__part"] for a, b in zip(bounds, bounds[1:]) if a["hi"] == b["lo"]}
    filled = {r["__part"] for r in bounds if r["lo"] == r["hi"]} & next_part.keys()
    tiers = tuple(policy.block_seconds)
    ttl_us = policy.violation_ttl_s * _US
    carry = tuple(carry)
    schema = _FOLD_SCHEMA + "".join(f", {c} string" for c in carry)

    def folder(known: dict, decisions: bool):
        def fold(batches):
            return _fold(batches, mode, tiers, ttl_us, carry, known, decisions)
        return fold

    def end_states(parts) -> dict[int, tuple]:
        """The start state that each of ``parts`` gives to the partition after it."""
        ends = (framed.where(F.col("__part").isin(list(parts)))
                .mapInPandas(folder(dict(starts), False), schema)
                .where(F.col("request_id").isNull())
                .select("__t", "client", *_STATE_COLUMNS).collect())
        return {next_part[r["__t"]]: (r["client"], tuple(r[c] for c in _STATE_COLUMNS)) for r in ends}

    starts: dict[int, tuple] = {}
    stale, passes = set(next_part), 0
    while stale:
        if passes == PLAIN_PASSES and mode != "shared":
            starts = window_links.start_states(framed, bounds, mode, tiers, _violation_cap(tiers))
            stale = set(next_part)
        found = end_states(stale)
        stale = {p for p, state in found.items() if starts.get(p) != state} & filled
        starts |= found
        passes += 1
        log.debug("limiter pass %d: %d partitions to fold again", passes, len(stale))
    out = framed.mapInPandas(folder(dict(starts), True), schema)
    decisions = out.where(F.col("request_id").isNotNull())
    return decisions.select(
        "request_id", "client", F.timestamp_micros("__t").alias("ts"), "count", "limit",
        "remaining", "reset", "retry_after", "limited", "tier",
        F.timestamp_micros("window_start").alias("window_start"), *carry)


def anchored_window_counts(metered: DataFrame, policy: RatePolicy = RatePolicy()) -> DataFrame:
    """Running count per client in windows that open at the client's own requests."""
    return run_fold(metered, "windows", policy).select("request_id", "client", "window_start",
                                                       "count")


def rate_limit_decisions(metered: DataFrame, policy: RatePolicy = RatePolicy(),
                         window_ms: Column | None = None) -> DataFrame:
    """Decisions of the in-process limiter, plus the violation ``tier``."""
    return run_fold(metered, "memory", policy, window_ms).drop("window_start")


def rate_limit_with_decay(metered: DataFrame, policy: RatePolicy = RatePolicy(),
                          window_ms: Column | None = None) -> DataFrame:
    """Decisions under shared-store rules, plus the violation ``tier``."""
    return run_fold(metered, "shared", policy, window_ms).drop("window_start")
