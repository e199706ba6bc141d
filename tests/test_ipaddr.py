"""IP address expressions against Python's ipaddress module on edge forms."""

from __future__ import annotations

import ipaddress

from pyspark.sql import functions as F

from recordflow.functions import ipaddr

SAMPLES = [
    "1.2.3.4", "0.0.0.0", "255.255.255.255", "256.1.1.1", "01.2.3.4", "1.2.3", "1.2.3.4.5",
    "1.2.3.4 ", "::", "::1", "1::", "1:2:3:4:5:6:7:8", "1:2:3:4:5:6:7:8:9", "1::2::3", ":::",
    "::ffff:1.2.3.4", "::ffff:1.2.3.256", "64:ff9b::192.0.2.33", "1:2:3:4:5:6:1.2.3.4",
    "1:2:3:4:5:6:7:1.2.3.4", "fe80::1%eth0", "fe80::1%", "2001:DB8::1", "2001:db8:8000::1",
    "2001:db8:7fff:ffff:ffff:ffff:ffff:ffff", "2001:db9::", "12345::1", "g::1", "",
    "203.0.113.0", "203.0.113.255", "203.0.114.0", "1:2:3:4:5:6:7::", "::2:3:4:5:6:7:8",
]
NETWORKS = ("203.0.113.0/24", "2001:db8::/33", "10.0.0.0/8")


def _valid(text):
    try:
        ipaddress.ip_address(text)
        return True
    except ValueError:
        return False


def _inside(text):
    try:
        addr = ipaddress.ip_address(text)
    except ValueError:
        return False
    for net in NETWORKS:
        n = ipaddress.ip_network(net, strict=False)
        if addr.version == n.version and addr in n:
            return True
    return False


def test_validity_networks_and_hex(spark):
    df = spark.createDataFrame([(s,) for s in SAMPLES], "a string")
    rows = df.select("a", ipaddr.is_valid_ip("a").alias("valid"),
                     ipaddr.is_trusted(F.col("a"), NETWORKS).alias("inside"),
                     F.when(ipaddr.is_ipv6("a"), ipaddr.ipv6_hex("a"))
                     .when(ipaddr.is_ipv4("a"), ipaddr.ipv4_hex("a")).alias("hex")).collect()
    for r in rows:
        assert r.valid == _valid(r.a), r.a
        assert r.inside == _inside(r.a), r.a
        if r.valid:
            addr = ipaddress.ip_address(r.a)
            width = 8 if addr.version == 4 else 32
            assert r.hex == format(int(addr), f"0{width}x"), r.a


def test_normalize(spark):
    # Made-up peer values, including mapped and upper-case forms.
    df = spark.createDataFrame([(None,), ("",), ("unknown",), ("::ffff:10.0.0.1",), ("::FFFF:10.0.0.1",),
                                ("ABCD::1",)], "a string")
    got = [r.n for r in df.select(ipaddr.normalize_ip("a").alias("n")).collect()]
    assert got == ["unknown", "unknown", "unknown", "10.0.0.1", "::ffff:10.0.0.1", "abcd::1"]


def test_network_check_computes_an_address_once(spark):
    """Copies of the address expression would make code that is too large to be compiled."""
    address = F.concat(F.lit("::ffff:"), F.col("id").cast("string"))
    checked = spark.range(1).select(ipaddr.is_trusted(address, ("127.0.0.1", "203.0.113.0/24", "2001:db8::/33")).alias("inside"))
    assert checked._jdf.queryExecution().optimizedPlan().toString().count("concat(::ffff:") <= 3
