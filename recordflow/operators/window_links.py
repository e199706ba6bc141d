"""Where a busy client's limiter stands at each partition, without folding them in turn.

A client's history is a chain of windows: each window's opening row decides when the
next one can open, at the window's end or when the block it led to is over.  Which
openings are real depends on the whole history before.  So every row is taken as a
possible opening, once per number of earlier violations, and linked to the opening that
would follow.  Chains are shortened inside each partition first; what remains are links
from partition to partition.  Pointer doubling then follows them from the client's first
row, in rounds that grow with the logarithm of the number of partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_US = 1_000_000
_POSITION = (1 << 33) - 1  # the part of monotonically_increasing_id that counts rows

_STATE = ("count", "breach_count", "breached", "violations", "next_violations", "next_at", "window_end",
          "window_start")
_LINK_SCHEMA = ("id long, part long, own_rows long, violations_in long, at long, next_part long, "
                "next_violations long, next_at long, count long, breach_count long, breached boolean, "
                "violations long, window_end long, window_start long")


def _first_violation(limits: np.ndarray) -> np.ndarray:
    """For a window opened at each row: the first row whose count exceeds its own limit."""
    rows = np.arange(len(limits))
    found = np.full(len(limits), len(limits))
    for limit in np.unique(limits):
        places = np.append(np.flatnonzero(limits == limit), len(limits))
        found = np.minimum(found, places[np.searchsorted(places[:-1], rows + max(limit, 0))])
    return found


def partition_links(rows: pd.DataFrame, part: int, mode: str, tiers: Sequence[int], cap: int,
                    last_times: Sequence[tuple[int, int]]) -> pd.DataFrame:
    """Links out of one partition, for each time and violation count it may be entered with.

    ``rows`` are the client's rows in order, followed by the first rows of the next
    partition (``own`` false), which tell how a window still open at the end goes on.
    Neighbouring rows whose chains end in the same window share a link; ``at`` is the
    latest time that leads to it.  The other columns tell of that last window: its count
    at the end of the partition, the count that exceeded a limit (0: none did), and
    whether that happened within the partition.  ``last_times`` lists the client's later partitions
    with their last times.
    """
    own = int(rows["own"].sum())
    times, spans = rows["__t"].to_numpy(), rows["__w"].to_numpy()
    ends = times + spans
    counted = mode != "windows"
    broken = _first_violation(rows["limit"].to_numpy()) if counted else np.full(len(rows), len(rows))
    broken = np.where(broken < np.searchsorted(times, ends), broken, len(rows))[:own]
    violated = broken < len(rows)
    breach = np.minimum(broken, len(rows) - 1)
    levels = cap + 1 if counted else 1
    opening = np.arange(own)
    until, after, onward = [], [], []
    for violations in range(levels):
        block = tiers[min(violations + 1, len(tiers)) - 1] * _US if counted else 0
        until.append(np.where(violated, times[breach] + block, ends[:own]))
        after.append(np.where(violated, min(violations + 1, cap), violations))
        following = np.searchsorted(times[:own], until[-1])
        onward.append(np.where(following < own, after[-1] * own + following, violations * own + opening))
    until, after, onward = map(np.concatenate, (until, after, onward))
    while not np.array_equal(onward, onward[onward]):
        onward = onward[onward]

    entry = np.arange(levels * own)
    shared = (onward[:-1] == onward[1:]) & (entry[1:] % own != 0)
    entry = entry[~np.append(shared, False)]
    last = onward[entry]
    start, before = last % own, last // own
    later = np.array([t for _, t in last_times], dtype="int64")
    parts = np.array([p for p, _ in last_times] + [-1], dtype="int64")
    return pd.DataFrame({
        "id": (part << 40) + entry, "part": part, "own_rows": own,
        "violations_in": entry // own, "at": times[entry % own],
        "next_part": parts[np.searchsorted(later, until[last])],
        "next_violations": after[last], "next_at": until[last],
        "count": own - start, "breach_count": np.where(violated[start], broken[start] + 1 - start, 0),
        "breached": broken[start] < own, "violations": before,
        "window_end": ends[start], "window_start": times[start]})


def _resolved(links: DataFrame) -> DataFrame:
    """``id`` and ``next``: the link that each link's next opening time leads to."""
    entries = links.select(F.col("part"), F.col("violations_in").alias("v"), "at", F.lit(1).alias("entry"),
                           "id")
    exits = links.where("next_part >= 0").select(
        F.col("next_part").alias("part"), F.col("next_violations").alias("v"), F.col("next_at").alias("at"),
        F.lit(0).alias("entry"), "id")
    backward = Window.partitionBy("part", "v").orderBy(F.desc("at"), F.desc("entry"), F.desc("id"))
    target = F.last(F.when(F.col("entry") == 1, F.col("id")), ignorenulls=True).over(backward)
    return (entries.unionByName(exits).withColumn("next", target)
            .where("entry = 0 AND next IS NOT NULL").select("id", "next"))


def start_states(framed: DataFrame, bounds: Sequence, mode: str, tiers: Sequence[int],
                 cap: int) -> dict[int, tuple]:
    """For each partition that continues a client: ``(client, state)`` before its first row.

    ``framed`` holds the ordered rows with their partition ``__part``; ``bounds`` has one
    row per partition with its first and last client, the last time of its last client
    and the largest limit.  The states are exact if a block outlasts the window it began
    in and a partition holds more rows than the largest limit.  The caller checks them.
    """
    runs: list[list] = []  # partitions that one client fills or shares, in order
    for a, b in zip(bounds, bounds[1:]):
        if a["hi"] == b["lo"]:
            if runs and runs[-1][-1] is a and a["lo"] == a["hi"]:
                runs[-1].append(b)
            else:
                runs.append([a, b])
    # The last partition of a run needs no links: nothing continues from it.
    feeding = {r["__part"]: run[0]["hi"] for run in runs for r in run[:-1]}
    last_times: dict[str, list] = {run[0]["hi"]: [(r["__part"], r["last_t"]) for r in run[:-1]] for run in runs}
    before = {b["__part"]: a["__part"] for run in runs for a, b in zip(run, run[1:])}
    reach = 0 if mode == "windows" else max(b["max_limit"] for b in bounds) + 1
    spark = framed.sparkSession
    places = spark.createDataFrame(
        [(p, p, client, True) for p, client in feeding.items()]
        + [(q, p, feeding[p], False) for q, p in before.items()],
        "__part int, part long, busy string, own boolean")
    numbered = framed.select("client", "__t", "limit", "__w", "request_id", "__part",
                             F.monotonically_increasing_id().bitwiseAND(F.lit(_POSITION)).alias("position"))
    # One row of ``places`` per partition of the log, or two: small enough to broadcast.
    sent = (numbered.join(F.broadcast(places), "__part")
            .where((F.col("client") == F.col("busy")) & (F.col("own") | (F.col("position") < reach))))

    def link(key, rows):
        part = int(key[0])
        rows = rows.sort_values(["__t", "request_id"]).drop_duplicates(["__t", "request_id"])
        later = [(p, t) for p, t in last_times[rows["client"].iloc[0]] if p > part]
        return partition_links(rows, part, mode, tiers, cap, later)

    links = sent.groupBy("part").applyInPandas(link, _LINK_SCHEMA).checkpoint()
    heads = [run[0]["__part"] for run in runs]
    reached = (links.where(F.col("part").isin(heads) & (F.col("violations_in") == 0))
               .groupBy("part").agg(F.min("id").alias("id")).select("id"))
    jump = _resolved(links).checkpoint()
    for _ in range(max(len(run) for run in runs).bit_length()):
        reached = reached.unionByName(reached.join(jump, "id").select(F.col("next").alias("id"))).checkpoint()
        further = jump.select(F.col("id").alias("next"), F.col("next").alias("further"))
        jump = jump.join(further, "next").select("id", F.col("further").alias("next")).checkpoint()
    # At most one link per partition is real.
    real = {r["part"]: r for r in links.join(reached.distinct(), "id").select("part", *_STATE).collect()}
    own_rows = {r["part"]: r["n"] for r in links.groupBy("part").agg(F.max("own_rows").alias("n")).collect()}

    starts = {}
    for run in runs:
        window = count = breached = None
        for a, b in zip(run, run[1:]):
            if a["__part"] in real:
                window = real[a["__part"]]
                count, breached = window["count"], window["breached"]
            else:  # no window opens here: the last one goes on, or the block it led to
                count, breached = count + own_rows[a["__part"]], window["breach_count"] > 0
            if mode == "windows":
                state = (count, None, 0, None, None, window["window_start"])
            elif breached:
                state = (window["breach_count"], window["window_end"], window["next_violations"], None,
                         window["next_at"], None)
            else:
                state = (count, window["window_end"], window["violations"], None, None, None)
            starts[b["__part"]] = (run[0]["hi"], state)
    return starts
