"""IPv4 and IPv6 parsing with Spark SQL expressions.

An address becomes a fixed-width bit string ('0'/'1' characters): 32 for IPv4 and
128 for IPv6.  Subnet membership is then a prefix comparison, which needs no
Python.  Parsing follows the usual strict rules: IPv4 is four decimal octets
0-255 without leading zeros; IPv6 is eight hex groups of 1-4 digits with at most
one '::' and an optional dotted IPv4 tail.

Every intermediate value is bound once with :func:`let` (a one-element
``transform``), so the whole parse is a single expression of linear size.  This
matters because the optimizer substitutes derived columns into pushed-down
filters: a parse spread over chained projections would be copied once per
reference at every level.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowlens.functions.text import strip_ws

_OCTET = r"(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])"
IPV4_PATTERN = rf"^{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}$"
_TAIL4 = rf"{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}"
_GROUP = r"^[0-9a-f]{1,4}$"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _ipv4_bits(t: Column) -> Column:
    quads = F.split(t, r"\.")
    return F.concat(*[F.lpad(F.conv(quads[i], 10, 2), 8, "0") for i in range(4)])


def _ipv6_text(low: Column) -> Column:
    """Lower-case IPv6 text with a dotted IPv4 tail rewritten as two hex groups."""
    tail = F.regexp_extract(low, rf"({_TAIL4})$", 1)
    octets = F.split(tail, r"\.")
    hexes = [F.lpad(F.conv(octets[i], 10, 16), 2, "0") for i in range(4)]
    tail_hex = F.lower(F.concat(hexes[0], hexes[1], F.lit(":"), hexes[2], hexes[3]))
    return F.when(tail != "", F.concat(F.regexp_replace(low, rf"({_TAIL4})$", ""), tail_hex)).otherwise(low)


def _ipv6_bits(low: Column) -> Column:
    """128 bits of a lower-case IPv6 text, or null when it is not a valid address."""
    empty = F.array().cast("array<string>")

    def with_parts(parts: Column) -> Column:
        has_double = F.size(parts) == 2
        left_text = parts[0]
        right_text = F.when(has_double, parts[1]).otherwise(F.lit(""))
        sides = F.struct(
            F.when(left_text == "", empty).otherwise(F.split(left_text, ":", -1)).alias("l"),
            F.when(right_text == "", empty).otherwise(F.split(right_text, ":", -1)).alias("r"))

        def with_sides(s: Column) -> Column:
            left, right = s["l"], s["r"]
            n = F.size(left) + F.size(right)
            valid = (
                (F.size(parts) <= 2)
                & F.forall(F.concat(left, right), lambda g: g.rlike(_GROUP))
                & F.when(has_double, n <= 7).otherwise(n == 8)
            )
            groups = F.when(has_double, F.concat(left, F.array_repeat(F.lit("0"), F.greatest(F.lit(0), 8 - n)),
                                                 right)).otherwise(left)
            bits = F.array_join(F.transform(groups, lambda g: F.lpad(F.conv(g, 16, 2), 16, "0")), "")
            return F.when(valid, bits)

        return let(sides, with_sides)

    ok_chars = low.contains(":") & low.rlike(r"^[0-9a-f:.]+$")
    return F.when(ok_chars, let(F.split(_ipv6_text(low), "::", -1), with_parts))


def _parsed(t: Column) -> Column:
    def with_v6(bits6: Column) -> Column:
        v4 = t.rlike(IPV4_PATTERN)
        family = F.when(v4, F.lit(4)).when(bits6.isNotNull(), F.lit(6))
        bits = F.when(v4, _ipv4_bits(t)).otherwise(bits6)
        return F.struct(family.alias("family"), bits.alias("bits"))

    return let(F.when(~t.rlike(IPV4_PATTERN), _ipv6_bits(F.lower(t))), with_v6)


def address_bits(col: Column, localhost: bool = True) -> Column:
    """struct(family int, bits string) of an address text; both null when unparsable.

    The text is trimmed of white space and, when ``localhost`` is set, the name
    'localhost' in any case reads as 127.0.0.1.  IPv6 compares by value, so case
    and zero compression do not matter.
    """
    def with_text(t: Column) -> Column:
        if localhost:
            t = F.when(F.lower(t) == "localhost", F.lit("127.0.0.1")).otherwise(t)
        return _parsed(t)

    return let(strip_ws(col), with_text)


def network_bits(col: Column) -> Column:
    """struct(family, prefix_len, prefix) of a CIDR text; all null when it is invalid.

    The text is trimmed; an address without '/' is a single host; host bits are
    ignored, so 10.15.21.77/24 is 10.15.21.0/24.
    """
    def with_text(t: Column) -> Column:
        slash = t.contains("/")
        addr_text = F.when(slash, F.substring_index(t, "/", 1)).otherwise(t)
        len_text = F.when(slash, F.substring_index(t, "/", -1))

        def with_addr(a: Column) -> Column:
            max_len = F.when(a["family"] == 4, F.lit(32)).when(a["family"] == 6, F.lit(128))
            plen = F.when(len_text.isNull(), max_len).when(len_text.rlike(r"^[0-9]{1,3}$"), len_text.cast("int"))
            ok = (a["family"].isNotNull() & plen.isNotNull() & (plen <= max_len)
                  & (F.size(F.split(t, "/", -1)) <= 2))
            return F.struct(F.when(ok, a["family"]).alias("family"), F.when(ok, plen).alias("prefix_len"),
                            F.when(ok, a["bits"].substr(F.lit(1), plen)).alias("prefix"))

        return let(address_bits(addr_text, localhost=False), with_addr)

    return let(strip_ws(col), with_text)


def in_networks(col: Column, networks: list[tuple[int, int, str]]) -> Column:
    """1.0 when the address text lies in one of ``networks`` (family, prefix_len, prefix), else 0.0."""
    def test(a: Column) -> Column:
        hit = F.lit(False)
        for family, plen, prefix in networks:
            hit = hit | ((a["family"] == family) & (a["bits"].substr(1, plen) == F.lit(prefix)))
        return F.when(a["family"].isNotNull() & hit, F.lit(1.0)).otherwise(F.lit(0.0))

    return let(address_bits(col), test)
