"""Deterministic hashing for splits, folds and seeded shuffles.

Everything here is a pure function of the row's own values, so the result does
not depend on row order, partitioning or the other rows of the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType


def key_text(df: DataFrame, key_cols: Sequence[str], sep: str = "_") -> Column:
    """Join the key values as text with ``sep``.

    Integers are written as decimal digits and dates as ``yyyy-MM-dd 00:00:00``
    (a day is a midnight timestamp), so the text is stable across engines.  NULL
    is written as ``None`` rather than skipped, which keeps the text unambiguous.
    """
    parts = []
    for name in key_cols:
        dtype = df.schema[name].dataType
        c = F.col(name)
        if isinstance(dtype, DateType):
            text = F.date_format(c, "yyyy-MM-dd 00:00:00")
        elif isinstance(dtype, (TimestampType, TimestampNTZType)):
            text = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
        else:
            text = c.cast("string")
        parts.append(F.coalesce(text, F.lit("None")))
    return F.concat_ws(sep, *parts)


def hash_bucket(text: Column, modulo: int) -> Column:
    """MD5 of the UTF-8 text read as an unsigned 128-bit big-endian integer, modulo ``modulo``.

    The 32 hex digits are folded in four 8-digit chunks, ``r = (r * 2**32 + chunk) % m``,
    which stays inside a signed 64-bit integer for any ``modulo`` up to 2**31.
    """
    if not 1 < modulo <= 2**31:
        raise ValueError(f"modulo must be in (1, 2**31], got {modulo}")
    digest = F.md5(text)
    m = F.lit(modulo).cast("bigint")
    r = F.lit(0).cast("bigint")
    for i in range(4):
        chunk = F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("bigint")
        r = (r * F.lit(2**32) + chunk) % m
    return r.cast("int")


def seeded_hash(text: Column, seed: int | Column) -> Column:
    """A 60-bit non-negative integer from MD5 of ``seed`` and the text.

    Used as a shuffled but repeatable sort key: the same seed and key always give
    the same value, different seeds give unrelated orders.
    """
    s = seed if isinstance(seed, Column) else F.lit(str(seed))
    digest = F.md5(F.concat_ws("|", s.cast("string"), text))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")
