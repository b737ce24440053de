"""Exact quantiles of many columns, found by counting instead of sorting.

Every wanted quantile is a value of known rank.  Each pass cuts the range in which such
a value must lie into bins and counts them; the next pass only looks at the bin that
holds the rank.  A range is settled when all values in it are equal.  Tasks send a
bounded number of counts, however many values or distinct values there are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BINS = 1024


def _counts(ranges: list[tuple[int, float, float]]):
    """Per range (column, least and greatest value): rows, least and greatest value of each bin."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [np.sort(c.drop_null().to_numpy()) for c in batch.columns]
            for k, (column, low, high) in enumerate(ranges):
                x = values[column]
                x = x[np.searchsorted(x, low):np.searchsorted(x, high, "right")]
                if len(x):
                    share = x / 2 - low / 2, high / 2 - low / 2         # halves, as the width of a range may be infinite
                    if high - low < 1:
                        share = x - low, high - low
                    bins = np.minimum(share[0] / share[1] * BINS, BINS - 1).astype(np.int64)
                    first = np.flatnonzero(np.diff(bins, prepend=bins[0] - 1))
                    last = np.append(first[1:], len(x)) - 1
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(first), k)), pa.array(bins[first]),
                                                      pa.array(last - first + 1), pa.array(x[first]), pa.array(x[last])],
                                                     ["range", "bin", "n", "low", "high"])
    return count


def exact_quantiles(df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]) -> dict[str, list[float]]:
    """For each column its quantiles, interpolated between the values next to position (n - 1) * p.

    Missing and non-finite values are left out; a column without any other has no entry.
    """
    each = [F.col(f"`{c}`").cast("double") for c in columns]
    finite = df.select(*[F.when(~F.isnan(x) & (F.abs(x) < float("inf")), x).alias(f"x{i}") for i, x in enumerate(each)])
    ends = finite.agg(*[f(f"x{i}").alias(f"{name}{i}") for i in range(len(columns))
                        for name, f in (("n", F.count), ("low", F.min), ("high", F.max))]).first()
    # (column, rank) -> range in which the value lies and the number of values below it
    open_ranks = {(i, rank): (ends[f"low{i}"], ends[f"high{i}"], 0) for i in range(len(columns)) if ends[f"n{i}"]
                  for p in probabilities for rank in (math.floor((ends[f"n{i}"] - 1) * p), math.ceil((ends[f"n{i}"] - 1) * p))}
    found: dict[tuple[int, int], float] = {}
    while open_ranks:
        found |= {key: low for key, (low, high, _) in open_ranks.items() if low == high}
        open_ranks = {key: r for key, r in open_ranks.items() if key not in found}
        ranges = sorted({(i, low, high) for (i, _), (low, high, _) in open_ranks.items()})
        if not ranges:
            break
        bins: dict[int, list] = {}
        for r in (finite.mapInArrow(_counts(ranges), "range long, bin long, n long, low double, high double").groupBy("range", "bin")
                  .agg(F.sum("n"), F.min("low"), F.max("high")).orderBy("range", "bin").collect()):
            bins.setdefault(r[0], []).append(r[2:])
        for (i, rank), (low, high, below) in open_ranks.items():
            for n, least, greatest in bins[ranges.index((i, low, high))]:
                if below + n > rank:
                    open_ranks[i, rank] = least, greatest, below
                    break
                below += n
    out = {}
    for i, c in enumerate(columns):
        places = [(ends[f"n{i}"] - 1) * p for p in probabilities] if ends[f"n{i}"] else []
        if places:
            out[c] = [found[i, math.floor(at)] if at == math.floor(at) or found[i, math.floor(at)] == found[i, math.ceil(at)] else
                      (math.ceil(at) - at) * found[i, math.floor(at)] + (at - math.floor(at)) * found[i, math.ceil(at)]
                      for at in places]
    return out
