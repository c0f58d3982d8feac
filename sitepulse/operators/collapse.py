"""Keep one row per key, as a keyed store does when equal keys overwrite."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], order: list[str], carry: list[str]) -> DataFrame:
    """One row per ``keys``: the row greatest in ``order`` (a lexicographic tuple).

    ``carry`` names the columns taken from the winner.  ``n_rows`` counts the
    rows that shared the key.  The winner is ``max(struct(order..., carry...))``
    so the aggregation combines map-side before the shuffle and a hot key is
    reduced in every map task rather than in one reducer.
    """
    fields = list(dict.fromkeys(order + carry))
    win = F.max(F.struct(*[F.col(c) for c in fields])).alias("_win")
    return df.groupBy(*keys).agg(win, F.count(F.lit(1)).alias("n_rows")).select(
        *keys, *[F.col(f"_win.{c}").alias(c) for c in carry], "n_rows"
    )
