"""IPv4 text to its unsigned 32-bit number."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_GROUP = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
IPV4_PATTERN = rf"^{_GROUP}(?:\.{_GROUP}){{3}}\z"


def ipv4_to_long(ip: Column) -> Column:
    """``a*2^24 + b*2^16 + c*2^8 + d`` for four dotted groups of 1-3 digits up to 255, else null.

    One regular expression checks the text; the groups are then cut at the dots, which takes little time and little generated code.
    """
    a, b, c, d = [F.substring_index(F.substring_index(ip, ".", i), ".", -1).try_cast("long") for i in range(1, 5)]
    return F.when(ip.rlike(IPV4_PATTERN), a * 16777216 + b * 65536 + c * 256 + d)
