"""Keep the latest row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str],
                   count_distinct: str | None = None, together: Sequence[str] = ()) -> DataFrame:
    """One row per key: the row with the greatest ``order_cols`` (compared left to right).

    Implemented as one aggregation, ``max_by(row, struct(order_cols))``.  Whole rows can't
    be aggregated by hash, so Spark sorts them by key.  They are therefore shuffled first:
    only the parts behind the shuffle are sorted, which are small however large the files
    are.  Rows equal in ``together``, some of the key columns, then stay side by side; if
    they resemble each other, they take less room.  With ``count_distinct`` set, a
    ``versions`` column counts the distinct values of that column per key.  Column order
    of ``df`` is preserved.
    """
    keys = list(key_cols)
    df = df.repartition(*(together or keys))
    others = [c for c in df.columns if c not in keys]
    row = F.struct(*[F.col(c) for c in others])
    order = F.struct(*[F.col(c) for c in order_cols])
    aggs = [F.max_by(row, order).alias("_row")]
    if count_distinct:
        aggs.append(F.count_distinct(count_distinct).alias("versions"))
    out = df.groupBy(*keys).agg(*aggs)
    cols = [F.col(c) if c in keys else F.col(f"_row.{c}").alias(c) for c in df.columns]
    if count_distinct:
        cols.append(F.col("versions"))
    return out.select(*cols)
