"""Request-log enrichment: client attribution, path normalisation, cost, limit, metering.

Everything here is a per-row projection over built-in expressions (no Python
in the data path), except the de-duplication of repeated deliveries and the
as-of join with the policy history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordflow.functions.ipaddr import (UNKNOWN, is_trusted, is_valid_ip, normalize_ip,
                                         strip_blanks)
from recordflow.model import REQUEST_COST, RatePolicy

#: Largest policy history joined by broadcast; longer histories use a bucketed join.
BROADCAST_POLICY_ROWS = 1_000
_BUCKET_US = 86_400 * 1_000_000


#: Raw log columns the enrichment reads.
RAW_COLUMNS = ("request_id", "ts", "peer_ip", "x_forwarded_for", "x_real_ip", "method", "path")


def dedupe_deliveries(log: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per request, keeping ``columns`` (all when None).

    Repeated deliveries are exact copies, so ``distinct`` over the projected
    columns keeps one row per request.  It plans as a hash aggregate that
    de-duplicates map-side before the shuffle; ``dropDuplicates`` on the key
    would keep ``first()`` of every string column and fall back to sorting.
    """
    rows = log.select(*columns) if columns else log
    return rows.distinct()


def client_columns(peer: Column, forwarded: Column, real_ip: Column,
                   trusted: Sequence[str]) -> tuple[Column, Column]:
    """``(client, source)`` for a request, trusting headers only from trusted peers.

    An unknown peer is ``'unknown'``; an untrusted peer is the client.  A trusted
    peer with a non-empty forwarded-for list: the rightmost valid untrusted hop,
    else the first valid hop, else the peer.  Without that list: a valid
    real-IP header, else the peer.
    """
    p = normalize_ip(peer)
    hops = F.filter(F.transform(F.split(forwarded, ","), lambda h: normalize_ip(strip_blanks(h))),
                    lambda h: (h != UNKNOWN) & is_valid_ip(h))
    untrusted = F.filter(hops, lambda h: ~is_trusted(h, trusted))
    chosen = F.coalesce(F.try_element_at(untrusted, F.lit(-1)), F.try_element_at(hops, F.lit(1)))
    real = normalize_ip(real_ip)
    real_ok = (real != UNKNOWN) & is_valid_ip(real)
    has_list = forwarded.isNotNull() & (forwarded != "")
    peer_unknown = (p == UNKNOWN) | (p == "")
    client = (F.when(peer_unknown, F.lit(UNKNOWN))
              .when(~is_trusted(p, trusted), p)
              .when(has_list, F.coalesce(chosen, p))
              .when(real_ok, real)
              .otherwise(p))
    source = (F.when(peer_unknown, F.lit("unknown"))
              .when(~is_trusted(p, trusted), F.lit("peer"))
              .when(has_list, F.when(chosen.isNotNull(), F.lit("forwarded")).otherwise(F.lit("fallback")))
              .when(real_ok, F.lit("real_ip"))
              .otherwise(F.lit("fallback")))
    return client, source


def resolve_client_ip(log: DataFrame, trusted: Sequence[str] = RatePolicy().trusted_proxies
                      ) -> DataFrame:
    """Add ``client`` and ``source`` (unknown, peer, forwarded, real_ip or fallback)."""
    client, source = client_columns(F.col("peer_ip"), F.col("x_forwarded_for"),
                                    F.col("x_real_ip"), trusted)
    return log.withColumns({"client": client, "source": source})


def tag_trusted(log: DataFrame, column: str, trusted: Sequence[str],
                name: str = "trusted") -> DataFrame:
    """Flag rows whose address column (already normalised) is on the trust list."""
    return log.withColumn(name, is_trusted(F.col(column), trusted))


def normalize_path(path: Column) -> Column:
    """Remove all trailing slashes, unless the path is made only of slashes."""
    return F.when(F.regexp_like(path, F.lit("^/+\\z")), path) \
        .otherwise(F.regexp_replace(path, "/+\\z", ""))


def endpoint_of(path_norm: Column) -> Column:
    """Replace every path segment made only of ASCII digits by ``{id}``."""
    return F.regexp_replace(path_norm, "(?<=^|/)[0-9]+(?=/|\\z)", "{id}")


def cost_of(method: Column) -> Column:
    """Request cost by exact method name (``'get'`` in lower case costs 1)."""
    expr = F.lit(1)
    for cost in sorted(set(REQUEST_COST.values()) - {1}):
        names = [m for m, c in REQUEST_COST.items() if c == cost]
        expr = F.when(method.isin(names), F.lit(cost)).otherwise(expr)
    return expr.cast("int")


def limit_for(max_requests: Column, cost: Column) -> Column:
    """``max(1, max_requests div cost)``."""
    return F.greatest(F.lit(1).cast("bigint"), (max_requests.cast("bigint") / cost).cast("bigint"))


def unknown_peer(peer: Column) -> Column:
    """True when the peer normalises to unknown or empty text; exactly then the
    client is ``'unknown'`` (a known peer always yields a known client)."""
    p = normalize_ip(peer)
    return (p == UNKNOWN) | (p == "")


def metered_flag(path: Column, peer: Column, exempt: Sequence[str]) -> Column:
    """False for an exempt raw path or an unknown client.

    Decided from the peer rather than the resolved client, so a filter on it
    stays cheap when Catalyst pushes it below the enrichment projection.
    """
    return ~(path.isin(list(exempt)) | unknown_peer(peer))


def enrich_requests(log: DataFrame, policy: RatePolicy = RatePolicy(),
                    dedupe: bool = True) -> DataFrame:
    """Admission inputs per request: client, normalised path, cost, limit, metered.

    Columns ``request_id, ts, client, path_norm, cost, limit, metered`` plus the
    raw ``method`` and ``path`` for reports.
    """
    rows = dedupe_deliveries(log, RAW_COLUMNS) if dedupe else log
    client, _ = client_columns(F.col("peer_ip"), F.col("x_forwarded_for"), F.col("x_real_ip"),
                               policy.trusted_proxies)
    cost = cost_of(F.col("method"))
    return rows.select(
        "request_id", "ts", client.alias("client"),
        normalize_path(F.col("path")).alias("path_norm"),
        cost.alias("cost"),
        limit_for(F.lit(policy.max_requests), cost).alias("limit"),
        metered_flag(F.col("path"), F.col("peer_ip"), policy.exempt_routes).alias("metered"),
        "method", "path")


def policy_intervals(history: DataFrame, policy: RatePolicy = RatePolicy()) -> DataFrame:
    """Validity intervals ``[valid_from, valid_to)`` of the policy after each change time.

    Changes apply in ``(effective_at, change_id)`` order; a null field keeps the
    previous value.  Values are clamped to the policy's minimums.  The first
    interval, before any change, holds the defaults.  The history is a small
    administrative table, so a window over all of it is cheap.
    """
    w = Window.orderBy("effective_at", "change_id").rowsBetween(Window.unboundedPreceding, 0)
    state = history.select(
        "effective_at", "change_id",
        F.coalesce(F.last("enabled", ignorenulls=True).over(w), F.lit(policy.enabled)).alias("enabled"),
        F.coalesce(F.last("max_requests", ignorenulls=True).over(w),
                   F.lit(policy.max_requests).cast("bigint")).alias("max_requests"),
        F.coalesce(F.last("window_ms", ignorenulls=True).over(w),
                   F.lit(policy.window_ms).cast("bigint")).alias("window_ms"))
    last_per_time = Window.partitionBy("effective_at").orderBy(F.col("change_id").desc())
    per_time = (state.withColumn("__rn", F.row_number().over(last_per_time))
                .where(F.col("__rn") == 1).drop("__rn", "change_id"))
    defaults = history.sparkSession.createDataFrame(
        [(None, policy.enabled, policy.max_requests, policy.window_ms)],
        "effective_at timestamp, enabled boolean, max_requests bigint, window_ms bigint")
    allrows = defaults.unionByName(per_time)
    order = Window.orderBy(F.col("effective_at").asc_nulls_first())
    return allrows.select(
        F.col("effective_at").alias("valid_from"),
        F.lead("effective_at").over(order).alias("valid_to"),
        "enabled",
        F.greatest(F.col("max_requests"), F.lit(policy.min_max_requests).cast("bigint"))
        .alias("max_requests"),
        F.greatest(F.col("window_ms"), F.lit(policy.min_window_ms).cast("bigint")).alias("window_ms"))


def attach_policy(log: DataFrame, history: DataFrame, policy: RatePolicy = RatePolicy(),
                  ts: str = "ts") -> DataFrame:
    """Add ``enabled, max_requests, window_ms`` in force at each row's time (as-of join).

    The interval table has one row per distinct change time.  Up to
    ``BROADCAST_POLICY_ROWS`` intervals it is broadcast and range-joined with
    no shuffle of the log; beyond that, intervals are exploded to day buckets
    and equi-joined on the bucket.
    """
    intervals = policy_intervals(history, policy)
    cond_cols = [c for c in log.columns if c not in ("enabled", "max_requests", "window_ms")]
    n_intervals = intervals.count()
    in_range = ((F.col("valid_from").isNull() | (F.col(ts) >= F.col("valid_from")))
                & (F.col("valid_to").isNull() | (F.col(ts) < F.col("valid_to"))))
    if n_intervals <= BROADCAST_POLICY_ROWS:
        joined = log.join(F.broadcast(intervals), in_range, "left")
    else:
        # Closed-start intervals are spread over the day buckets they overlap and
        # joined on the bucket plus the range.  Intervals never overlap, so each
        # row matches at most one; rows before the first change match none and
        # take the defaults.
        closed = intervals.where(F.col("valid_from").isNotNull())
        lo = F.floor(F.unix_micros("valid_from") / _BUCKET_US)
        # The last interval is open: it reaches to the last day of the log.
        last_day = log.agg(F.floor(F.unix_micros(F.max(ts)) / _BUCKET_US)).scalar()
        hi = F.coalesce(F.floor(F.unix_micros("valid_to") / _BUCKET_US), F.greatest(lo, last_day))
        spread = closed.withColumn("__sb", F.explode(F.sequence(lo, hi)))
        keyed = log.withColumn("__b", F.floor(F.unix_micros(F.col(ts)) / _BUCKET_US))
        matched = keyed.join(spread, (F.col("__b") == F.col("__sb")) & in_range, "left")
        joined = matched.select(
            *cond_cols,
            F.coalesce(F.col("enabled"), F.lit(policy.enabled)).alias("enabled"),
            F.coalesce(F.col("max_requests"),
                       F.lit(max(policy.max_requests, policy.min_max_requests)).cast("bigint"))
            .alias("max_requests"),
            F.coalesce(F.col("window_ms"),
                       F.lit(max(policy.window_ms, policy.min_window_ms)).cast("bigint"))
            .alias("window_ms"))
    return joined.select(*cond_cols, "enabled", "max_requests", "window_ms")
