"""IP address expressions built from Spark built-ins (Spark has no IP type).

Validity follows the standard textual forms: IPv4 as four decimal parts 0 to
255 without leading zeros; IPv6 as up to eight groups of one to four hex
digits with at most one ``::``, an optional dotted IPv4 tail, and an optional
``%zone`` suffix.  Network membership compares fixed-width hex strings with
bounds computed once on the Spark driver from the (small, fixed) trust list.
"""

from __future__ import annotations

import ipaddress
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

_OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
IPV4_PATTERN = f"{_OCTET}(?:\\.{_OCTET}){{3}}"
_HEXTET = "[0-9a-fA-F]{1,4}"


def _groups(n: int) -> str:
    if n == 0:
        return ""
    return _HEXTET + (f"(?::{_HEXTET}){{{n - 1}}}" if n > 1 else "")


def _ipv6_pattern() -> str:
    alts = [_groups(8), f"{_groups(6)}:{IPV4_PATTERN}"]
    for left in range(8):
        for right in range(8 - left):
            alts.append(f"{_groups(left)}::{_groups(right)}")
    for left in range(6):
        for right in range(6 - left):
            tail = f"{_groups(right)}:" if right else ""
            alts.append(f"{_groups(left)}::{tail}{IPV4_PATTERN}")
    return "(?:" + "|".join(alts) + ")(?:%[^%/]+)?"


IPV6_PATTERN = _ipv6_pattern()
_IPV4_RE = f"^{IPV4_PATTERN}\\z"
_IPV6_RE = f"^{IPV6_PATTERN}\\z"

#: Characters removed around forwarded-for hops: white space as Python's str.strip sees it.
BLANKS = "[\\s\\x1c-\\x1f\\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]"

UNKNOWN = "unknown"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _once(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once.

    Plain expressions are copied to every place that uses them, and the code of a
    nested one gets too large for the JVM to compile.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def strip_blanks(col: Column | str) -> Column:
    return F.regexp_replace(_c(col), f"^{BLANKS}+|{BLANKS}+\\z", "")


def normalize_ip(col: Column | str) -> Column:
    """``'unknown'`` for null, empty or ``'unknown'``; else drop a leading
    lower-case ``::ffff:`` and lower-case the rest."""
    c = _c(col)
    stripped = F.when(c.startswith("::ffff:"), F.substring(c, 8, 1 << 30)).otherwise(c)
    return (F.when(c.isNull() | (c == "") | (c == UNKNOWN), F.lit(UNKNOWN))
            .otherwise(F.lower(stripped)))


def is_ipv4(col: Column | str) -> Column:
    return F.coalesce(F.regexp_like(_c(col), F.lit(_IPV4_RE)), F.lit(False))


def is_ipv6(col: Column | str) -> Column:
    c = _c(col)
    return F.coalesce(F.contains(c, F.lit(":")) & F.regexp_like(c, F.lit(_IPV6_RE)), F.lit(False))


def is_valid_ip(col: Column | str) -> Column:
    """True for a valid IPv4 or IPv6 address text (never null)."""
    return is_ipv4(col) | is_ipv6(col)


def _hex2(n: Column) -> Column:
    return F.lpad(F.lower(F.hex(n)), 2, "0")


def ipv4_hex(col: Column | str) -> Column:
    """Eight lower-case hex digits of a valid IPv4 address."""
    parts = F.split(_c(col), "\\.")
    return F.concat(*[_hex2(F.try_element_at(parts, F.lit(i)).try_cast("int"))
                      for i in range(1, 5)])


def ipv6_hex(col: Column | str) -> Column:
    """Thirty-two lower-case hex digits of a valid IPv6 address (zone dropped)."""
    s = F.regexp_replace(F.lower(_c(col)), "%.*\\z", "")
    v4 = "^(.*:)([0-9]+)\\.([0-9]+)\\.([0-9]+)\\.([0-9]+)\\z"
    octet = [F.regexp_extract(s, v4, i).try_cast("int") for i in range(2, 6)]
    with_tail = F.concat(F.regexp_extract(s, v4, 1),
                         F.lower(F.hex(octet[0] * 256 + octet[1])), F.lit(":"),
                         F.lower(F.hex(octet[2] * 256 + octet[3])))
    return _once(F.when(F.contains(s, F.lit(".")), with_tail).otherwise(s), _groups_hex)


def _groups_hex(s: Column) -> Column:
    halves = F.split(s, "::", 2)
    left, right = F.element_at(halves, 1), F.try_element_at(halves, F.lit(2))

    def groups(part: Column) -> Column:
        return F.when(part == "", F.array().cast("array<string>")).otherwise(F.split(part, ":"))

    lg, rg = groups(left), groups(right)
    fill = F.array_repeat(F.lit("0"), F.lit(8) - F.size(lg) - F.size(rg))
    every = F.when(F.size(halves) == 2, F.concat(lg, fill, rg)).otherwise(F.split(s, ":"))
    return F.array_join(F.transform(every, lambda g: F.lpad(g, 4, "0")), "")


def _network_bounds(cidr: str) -> tuple[int, str, str]:
    net = ipaddress.ip_network(cidr, strict=False)
    width = 8 if net.version == 4 else 32
    lo = format(int(net.network_address), f"0{width}x")
    hi = format(int(net.broadcast_address), f"0{width}x")
    return net.version, lo, hi


def is_trusted(col: Column | str, trusted: Sequence[str]) -> Column:
    """True when the address equals a plain entry or lies inside a network entry.

    ``'unknown'`` is never trusted; text that is not a valid address is never
    inside a network; IPv4 and IPv6 never match each other.
    """
    c = _c(col)
    plain = [t for t in trusted if "/" not in t]
    nets = [_network_bounds(t) for t in trusted if "/" in t]
    cond = c.isin(plain) if plain else F.lit(False)
    if nets:
        def inside(version: int, digits: Column) -> Column:
            return _once(digits, lambda h: reduce(lambda a, b: a | b, (
                h.between(lo, hi) for v, lo, hi in nets if v == version), F.lit(False)))

        cond = cond | _once(c, lambda a: F.when(is_ipv4(a), inside(4, ipv4_hex(a)))
                            .when(is_ipv6(a), inside(6, ipv6_hex(a))).otherwise(False))
    return F.coalesce(cond & (c != UNKNOWN), F.lit(False))
