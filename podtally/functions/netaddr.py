"""IPv4 address expressions used by the datacenter denylist."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A dotted quad: four decimal parts without signs, spaces or leading zeros
# (a lone '0' is allowed).  The 0..255 limit is checked numerically.
_OCTET = r"(0|[1-9][0-9]{0,2})"
DOTTED_QUAD = rf"\A{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}\z"

# Width of the equi-join bucket of the range lookup: one bucket per /16.
BUCKET_BITS = 16


def with_ipv4_number(df: DataFrame, ip_col: str, out_col: str) -> DataFrame:
    """Add ``out_col``: the address in ``ip_col`` as a 32-bit unsigned
    number in a long, or null when the text is not exactly a dotted quad
    (IPv6, padded, malformed, null).

    The text is split once in its own projection and the parts are then read
    by reference, which keeps generated code small."""
    parts = f"_{out_col}_parts"
    split = df.withColumn(parts, F.when(F.col(ip_col).rlike(DOTTED_QUAD), F.split(F.col(ip_col), r"\.")))
    octets = [F.col(parts).getItem(i).cast("long") for i in range(4)]
    in_range = octets[0] <= 255
    for o in octets[1:]:
        in_range = in_range & (o <= 255)
    number = octets[0] * F.lit(1 << 24) + octets[1] * F.lit(1 << 16) + octets[2] * F.lit(1 << 8) + octets[3]
    return split.withColumn(out_col, F.when(in_range, number)).drop(parts)


def bucket_of(number: Column) -> Column:
    """The /16 bucket of an address number (null stays null)."""
    return F.shiftright(number, BUCKET_BITS)
