"""Percent-decoding of url query values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TO_END = 2**31 - 1


def decode_term(value: Column) -> Column:
    """A query value with ``+`` as a space and ``%XX`` as a byte, read as UTF-8.

    If a ``%`` isn't followed by two hexadecimal digits, or the bytes aren't valid UTF-8, the
    value is returned as it was written.
    """
    parts = F.split(F.translate(value, "+", " "), "%", -1)
    # Before the first % all is plain; each later part begins with the two digits of a byte.
    plain = F.hex(F.get(parts, F.lit(0)))
    encoded = F.transform(F.slice(parts, F.lit(2), F.size(parts)),
                          lambda part: F.concat(F.substring(part, 1, 2), F.hex(F.substring(part, 3, TO_END))))
    decoded = F.unhex(F.concat(plain, F.array_join(encoded, ""))).cast("string")
    whole = ~value.rlike("%(?![0-9A-Fa-f]{2})") & F.is_valid_utf8(decoded)
    return F.when(whole, decoded).otherwise(value)
