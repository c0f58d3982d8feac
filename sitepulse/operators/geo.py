"""IPv4 range lookup: attach country, province and city by the range holding an address.

A bare ``lo <= ip <= hi`` join is a nested loop.  Instead each range is
exploded over the /16 blocks (``ip >> 16``) it touches and joined on the block
as an equi-key with the range test as a residual condition.  Ranges never
overlap, so the exploded table has at most ``ranges + 65536`` rows and each
address meets at most one range.

Spark picks the join by the size of the table: below its broadcast threshold the
addresses are not shuffled.  Above it both sides are shuffled on the block, and
adaptive execution splits the partition of a block that holds very many rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitepulse.functions.ipv4 import ipv4_to_long

BLOCK_BITS = 16
GEO_COLUMNS = ["country", "province", "city"]


def range_blocks(ranges: DataFrame) -> DataFrame:
    """``(_block, lo, hi, country, province, city)``: one row per range and /16 block it touches."""
    blocks = F.sequence(F.shiftright("lo", BLOCK_BITS), F.shiftright("hi", BLOCK_BITS))
    return ranges.select(F.explode(blocks).alias("_block"), "lo", "hi", *GEO_COLUMNS)


def geo_enrich(df: DataFrame, ranges: DataFrame, ip_col: str = "ip", keep_ip_num: bool = False) -> DataFrame:
    """``df`` plus country, province and city (null when the address is invalid or unmatched)."""
    blocks = range_blocks(ranges)
    numbered = df.withColumn("_ip_num", ipv4_to_long(F.col(ip_col))).withColumn(
        "_ip_block", F.shiftright("_ip_num", BLOCK_BITS))
    holds = (numbered["_ip_block"] == blocks["_block"]) & numbered["_ip_num"].between(blocks["lo"], blocks["hi"])
    out = numbered.join(blocks, holds, "left").drop("_block", "lo", "hi", "_ip_block")
    return out if keep_ip_num else out.drop("_ip_num")
