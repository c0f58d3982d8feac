"""Visit row keys: ``<day>_<unsigned CRC-32>`` of referer, url, ip and agent.

The four texts are joined in that order with no separator and checksummed as
UTF-8 bytes with the standard CRC-32 (Spark's built-in ``crc32``).  The number
is written in unsigned decimal without padding, so an empty join gives
``<day>_0``.  A null part is joined as the text ``null``.  Because the key has
no time of day, one key stands for one distinct request shape per day; about
n^2 / 2^33 of n distinct shapes collide and merge (see the collision audit).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def key_text(referer: Column, url: Column, ip: Column, ua: Column) -> Column:
    """The joined text the key is computed from; nulls become ``null``."""
    parts = [F.coalesce(c, F.lit("null")) for c in (referer, url, ip, ua)]
    return F.concat(*parts)


def rowkey(day: Column, referer: Column, url: Column, ip: Column, ua: Column) -> Column:
    """``day + '_' + crc32(referer + url + ip + ua)``."""
    checksum = F.crc32(key_text(referer, url, ip, ua).cast("binary"))
    return F.concat(day, F.lit("_"), checksum.cast("string"))
