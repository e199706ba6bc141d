"""Named request-log jobs: ``job(spark, root) -> DataFrame``.

Attribution and enrichment are per-row projections; the limiter jobs run the
ordered per-client fold of :mod:`recordflow.operators.rate_limit`; reports
aggregate the fold's output and the enriched log separately and join only
the small aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordflow.functions.ipaddr import normalize_ip
from recordflow.model import RESOURCES, RatePolicy
from recordflow.operators import rate_limit, request_log
from recordflow.session import fresh_path
from recordflow.sources.tables import save_table, scan_table

#: Trust list with plain addresses and IPv4 and IPv6 networks.
NETWORK_TRUST_LIST = ("127.0.0.1", "::1", "203.0.113.0/24", "2001:db8::/33")

_HOUR_US = 3_600 * 1_000_000
_DAY_US = 86_400 * 1_000_000
_POLICY = RatePolicy()


def _requests(spark: SparkSession, root: str) -> DataFrame:
    return scan_table(spark, root, "requests")


def spread(df: DataFrame) -> DataFrame:
    """Round-robin the rows when the scan yields fewer tasks than the cluster has
    cores (a small or single-row-group input), so per-row parsing runs in parallel.
    Large inputs already arrive in many splits and are left as they are."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def _hour_start(ts: str = "ts"):
    return F.timestamp_micros(F.floor(F.unix_micros(F.col(ts)) / _HOUR_US) * _HOUR_US)


def _utc_day(ts: str = "ts"):
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / _DAY_US).cast("int"))


def resolve_client_ip(spark: SparkSession, root: str) -> DataFrame:
    """Client address and its source for every request."""
    log = request_log.dedupe_deliveries(_requests(spark, root),
                                        ["request_id", "peer_ip", "x_forwarded_for", "x_real_ip"])
    return request_log.resolve_client_ip(log, _POLICY.trusted_proxies).select(
        "request_id", "client", "source")


def tag_trusted_networks(spark: SparkSession, root: str) -> DataFrame:
    """Whether each request's peer is on a trust list with plain addresses and networks."""
    log = request_log.dedupe_deliveries(_requests(spark, root), ["request_id", "peer_ip"])
    peer = log.select("request_id", normalize_ip(F.col("peer_ip")).alias("peer"))
    return request_log.tag_trusted(peer, "peer", NETWORK_TRUST_LIST)


def enrich_request_log(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Admission inputs per request: client, normalised path, cost, limit, metered.

    Written as a table to ``path``, by default a new one in the work folder.
    """
    enriched = request_log.enrich_requests(_requests(spark, root), _POLICY).select(
        "request_id", "ts", "client", "path_norm", "cost", "limit", "metered")
    return save_table(enriched, path or fresh_path(spark, "enriched-requests"))


def attach_policy(spark: SparkSession, root: str) -> DataFrame:
    """The rate-limit policy in force at each request's time."""
    log = request_log.dedupe_deliveries(_requests(spark, root), ["request_id", "ts"])
    history = scan_table(spark, root, "policy_changes")
    return request_log.attach_policy(log, history, _POLICY)


def metered_requests(spark: SparkSession, root: str, carry=()) -> DataFrame:
    """Metered rows of the enriched log.  Repeated deliveries are left in; the
    limiter fold skips them, which saves a de-duplication shuffle."""
    enriched = request_log.enrich_requests(spread(_requests(spark, root)), _POLICY, dedupe=False)
    if "endpoint" in carry:
        enriched = enriched.withColumn("endpoint", request_log.endpoint_of(F.col("path_norm")))
    return enriched.where(F.col("metered"))


def anchored_window_counts(spark: SparkSession, root: str) -> DataFrame:
    """Running count per client in 60 s windows opened by the client's own requests."""
    return rate_limit.anchored_window_counts(metered_requests(spark, root), _POLICY)


def _decisions(spark: SparkSession, root: str, carry=()) -> DataFrame:
    rows = metered_requests(spark, root, carry)
    return rate_limit.run_fold(rows, "memory", _POLICY, carry=carry).drop("window_start")


def rate_limit_decisions(spark: SparkSession, root: str) -> DataFrame:
    """The in-process limiter's decision for every metered request."""
    return _decisions(spark, root).select(*rate_limit.DECISION_COLUMNS)


def rate_limit_with_decay(spark: SparkSession, root: str) -> DataFrame:
    """Limiter decisions under shared-store rules (whole seconds, forgotten violations)."""
    rows = metered_requests(spark, root)
    return rate_limit.rate_limit_with_decay(rows, _POLICY).select(*rate_limit.DECISION_COLUMNS)


def rate_limit_under_policy_history(spark: SparkSession, root: str) -> DataFrame:
    """Limiter decisions with each request judged by the policy in force at its time."""
    enriched = request_log.enrich_requests(spread(_requests(spark, root)), _POLICY, dedupe=False)
    history = scan_table(spark, root, "policy_changes")
    with_policy = request_log.attach_policy(enriched.where(F.col("metered")), history, _POLICY)
    rows = (with_policy.where(F.col("enabled"))
            .withColumn("limit", request_log.limit_for(F.col("max_requests"), F.col("cost"))))
    return rate_limit.rate_limit_decisions(rows, _POLICY, F.col("window_ms")) \
        .select(*rate_limit.DECISION_COLUMNS)


def violation_tier_counts(spark: SparkSession, root: str) -> DataFrame:
    """Violations and clients per block tier."""
    blocks = F.element_at(F.array(*[F.lit(b).cast("bigint") for b in _POLICY.block_seconds]),
                          F.col("tier").cast("int"))
    return (_decisions(spark, root).where(F.col("tier") > 0)
            .groupBy(F.col("tier").cast("int").alias("tier"))
            .agg(F.count(F.lit(1)).alias("violations"), F.count_distinct("client").alias("clients"))
            .select("tier", blocks.alias("block_s"), "violations", "clients"))


def blocked_clients_report(spark: SparkSession, root: str) -> DataFrame:
    """Clients that broke the limit: violations, first and last, limited rows, longest block."""
    per_client = (_decisions(spark, root).groupBy("client").agg(
        F.count_if(F.col("tier") > 0).alias("violations"),
        F.min(F.when(F.col("tier") > 0, F.col("ts"))).alias("first_violation_ts"),
        F.max(F.when(F.col("tier") > 0, F.col("ts"))).alias("last_violation_ts"),
        F.count_if(F.col("limited")).alias("limited_requests"),
        F.max("tier").alias("__tier")))
    blocks = F.element_at(F.array(*[F.lit(b).cast("bigint") for b in _POLICY.block_seconds]),
                          F.col("__tier").cast("int"))
    return per_client.where(F.col("violations") > 0).select(
        "client", "violations", "first_violation_ts", "last_violation_ts", "limited_requests",
        blocks.alias("longest_block_s"))


def endpoint_traffic_report(spark: SparkSession, root: str) -> DataFrame:
    """Requests, distinct clients, metered and limited requests per endpoint and method."""
    enriched = request_log.enrich_requests(_requests(spark, root), _POLICY)
    traffic = (enriched.withColumn("endpoint", request_log.endpoint_of(F.col("path_norm")))
               .groupBy("endpoint", "method")
               .agg(F.count(F.lit(1)).alias("requests"), F.count_distinct("client").alias("clients"),
                    F.count_if(F.col("metered")).alias("metered")))
    limited = (_decisions(spark, root, carry=("endpoint", "method")).where(F.col("limited"))
               .groupBy("endpoint", "method").agg(F.count(F.lit(1)).alias("limited")))
    return (traffic.join(limited, ["endpoint", "method"], "left")
            .select("endpoint", "method", "requests", "clients", "metered",
                    F.coalesce(F.col("limited"), F.lit(0)).cast("bigint").alias("limited")))


def client_daily_usage(spark: SparkSession, root: str) -> DataFrame:
    """Requests, metered and limited requests, first and last time per client and UTC day."""
    enriched = request_log.enrich_requests(_requests(spark, root), _POLICY)
    usage = (enriched.groupBy("client", _utc_day().alias("day"))
             .agg(F.count(F.lit(1)).alias("requests"), F.count_if(F.col("metered")).alias("metered"),
                  F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))
    limited = (_decisions(spark, root).where(F.col("limited"))
               .groupBy("client", _utc_day().alias("day")).agg(F.count(F.lit(1)).alias("limited")))
    return (usage.join(limited, ["client", "day"], "left")
            .select("client", "day", "requests", "metered",
                    F.coalesce(F.col("limited"), F.lit(0)).cast("bigint").alias("limited"),
                    "first_ts", "last_ts"))


def hot_clients_per_hour(spark: SparkSession, root: str) -> DataFrame:
    """The five clients with the most metered requests in every UTC hour."""
    enriched = request_log.enrich_requests(_requests(spark, root), _POLICY)
    per_hour = (enriched.where(F.col("metered"))
                .groupBy(_hour_start().alias("hour_start"), "client")
                .agg(F.count(F.lit(1)).alias("requests")))
    w = Window.partitionBy("hour_start").orderBy(F.col("requests").desc(), F.col("client").asc())
    return (per_hour.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= 5)
            .select("hour_start", "rank", "client", "requests"))


def approx_distinct_clients_per_endpoint_hour(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct clients per endpoint and hour.

    A DataSketches HLL sketch per group (``2^14`` buckets): small groups keep
    exact hash lists, large ones switch to HLL with about 0.8% standard error,
    and sketches merge map-side, so the shuffle carries one small sketch per
    group and task.  Repeated deliveries do not change a distinct count, so
    they need no de-duplication.
    """
    enriched = request_log.enrich_requests(_requests(spark, root), _POLICY, dedupe=False)
    return (enriched.groupBy(request_log.endpoint_of(F.col("path_norm")).alias("endpoint"),
                             _hour_start().alias("hour_start"))
            .agg(F.hll_sketch_agg("client", 14).alias("__sketch"))
            .select("endpoint", "hour_start",
                    F.hll_sketch_estimate("__sketch").cast("double").alias("clients_est")))


def approx_heavy_clients(spark: SparkSession, root: str, threshold: float = 0.01) -> DataFrame:
    """Clients sending at least ``threshold`` of all metered requests, with their share.

    Counts per client are combined map-side before the shuffle, so the shuffle
    carries one row per client per task, and the total comes from the same
    per-client counts.  Clients are reported at a cut half-way between the
    threshold and half of it, which separates the two with the counts exact.
    """
    rows = metered_requests(spark, root)
    per_client = rows.select("request_id", "client").distinct() \
        .groupBy("client").agg(F.count(F.lit(1)).alias("n"))
    total = per_client.agg(F.sum("n")).scalar()
    cut = 0.75 * threshold
    return (per_client.select("client", (F.col("n") / total).alias("share_est"))
            .where(F.col("share_est") >= cut))


def rate_policy_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Requests, violations and clients that each policy of the history would limit.

    Every metered request is judged once per distinct (maximum, window) pair, from
    empty state; a client under one policy is a client of its own to the limiter.
    """
    pair = ["max_requests", "window_ms"]
    policies = (request_log.policy_intervals(scan_table(spark, root, "policy_changes"), _POLICY)
                .where(F.col("valid_from").isNotNull()).select(*pair).distinct())
    listed = policies.agg(F.collect_list(F.struct(*pair))).scalar()
    rows = metered_requests(spark, root).select("request_id", "ts", "client", "cost", F.explode(listed).alias("p"))
    rows = rows.select("request_id", "ts", F.concat_ws(" ", "p.max_requests", "p.window_ms", "client").alias("client"),
                       request_log.limit_for(F.col("p.max_requests"), F.col("cost")).alias("limit"), "p.window_ms")
    judged = rate_limit.rate_limit_decisions(rows, _POLICY, F.col("window_ms"))
    per_client = judged.groupBy("client").agg(F.count(F.lit(1)).alias("n"), F.count_if("limited").alias("limited"),
                                              F.count_if(F.col("tier") > 0).alias("violations"))
    part = F.split("client", " ", 3)
    totals = (per_client.groupBy(part[0].cast("bigint").alias("max_requests"), part[1].cast("bigint").alias("window_ms"))
              .agg(F.sum("n").alias("requests"), F.sum("limited").alias("limited"),
                   F.sum("violations").alias("violations"), F.count_if(F.col("limited") > 0).alias("clients")))
    return policies.join(totals, pair, "left").na.fill(0)


#: Request paths of one stored record, or of its children.
_RECORD_PATH = r"^/api/(users|posts|comments|albums|photos|todos)/([0-9]+)(?:/([a-z]+))?\z"


def record_read_report(spark: SparkSession, root: str) -> DataFrame:
    """Reads of every requested record and its children that the limiter let through.

    Requests are combined per record and client before anything is joined.  ``found``
    tells whether the record is stored.
    """
    log = request_log.enrich_requests(_requests(spark, root), _POLICY).where(F.col("method") == "GET")
    table, number, child = (F.regexp_extract("path_norm", _RECORD_PATH, i) for i in (1, 2, 3))
    asked = log.select("request_id", "client", table.alias("table_name"),
                       F.when(number != "", number).try_cast("bigint").alias("id"), child.alias("child"))
    edges = [f"{r.parent}/{r.child}" for r in RESOURCES.relations]
    asked = asked.where(F.col("id").isNotNull()
                        & ((F.col("child") == "") | F.concat_ws("/", "table_name", "child").isin(edges)))
    limited = _decisions(spark, root).where(F.col("limited")).select("request_id")
    per_client = (asked.join(limited, "request_id", "left_anti").groupBy("table_name", "id", "client")
                  .agg(F.count_if(F.col("child") == "").alias("reads"), F.count_if(F.col("child") != "").alias("child_reads")))
    reads = per_client.groupBy("table_name", "id").agg(
        F.sum("reads").alias("reads"), F.sum("child_reads").alias("child_reads"), F.count("client").alias("clients"))
    stored = None
    for name in RESOURCES.tables:
        keys = scan_table(spark, root, name).select(F.lit(name).alias("table_name"), "id", F.lit(True).alias("found"))
        stored = keys if stored is None else stored.unionByName(keys)
    return (reads.join(stored.distinct(), ["table_name", "id"], "left")
            .select("table_name", "id", F.coalesce("found", F.lit(False)).alias("found"), "reads", "child_reads", "clients"))
