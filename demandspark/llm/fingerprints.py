"""Document fingerprints from prefix hashes.

For every place i of a text the polynomial hash of its first i code points is kept,
modulo two primes.  The hash of any span then follows from two entries, so two spans
can be compared at once whatever their length, and a binary search over lengths finds
how far two texts agree from given places on.

A fingerprint is a text made of four parts: the number of code points, the hash of
the whole text, the hashes of prefixes of growing length, and the smallest hashes
among all spans of eight code points.  Two fingerprints tell how alike their texts
are: by the share of small hashes they have in common, or by how much of the longer
text the longest equal prefix takes up, whichever is more.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandspark.llm.common import documents, identified
from demandspark.llm.words import text_slices

PRIMES = (2**31 - 1, 2**31 - 19)
BASES = (1_103_515_245, 1_222_333_577)
SPAN = 8
SKETCH = 64
PREFIXES = sorted({n for k in range(40) for n in (2**k, 3 * 2**k)})
ROWS_PER_BUCKET, MOST_BUCKETS = 2_000, 20_000
SLICE_BYTES = 1 << 19      # the arrays of a slice take about a hundred times as much memory


def _powers(base: int, prime: int, n: int) -> np.ndarray:
    """``base**i`` modulo ``prime`` for all i below ``n``, by doubling."""
    out = np.ones(1, np.uint64)
    while len(out) < n:
        out = np.concatenate((out, out * np.uint64(pow(base, len(out), prime)) % np.uint64(prime)))
    return out


class PrefixHashes:
    """Hashes of all prefixes of ``points``, which may hold many texts one after another."""

    _known: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def __init__(self, points: np.ndarray):
        self._sums = []
        for base, prime in zip(BASES, PRIMES):
            if len(self._known.get(prime, ((),))[0]) <= len(points):
                self._known[prime] = (_powers(base, prime, len(points) + 1),
                                      _powers(pow(base, -1, prime), prime, len(points) + 1))
            terms = (points + np.uint64(1)) * self._known[prime][0][:len(points)] % np.uint64(prime)
            self._sums.append(np.concatenate((np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64))))

    def span(self, start, end, which: int = 0) -> np.ndarray:
        """The hash of the code points from ``start`` to before ``end``, wherever they stand."""
        prime = np.uint64(PRIMES[which])
        return (self._sums[which][end] - self._sums[which][start]) % prime * self._known[int(prime)][1][start] % prime

    def equal(self, a, b, length) -> np.ndarray:
        """Whether the spans of ``length`` from ``a`` and from ``b`` on are equal, by both primes."""
        return ((self.span(a, a + length) == self.span(b, b + length))
                & (self.span(a, a + length, 1) == self.span(b, b + length, 1)))

    def common_extension(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """How many code points from ``a`` and from ``b`` on agree, up to ``most``."""
        low, high = np.zeros_like(most), most.copy()
        while (low < high).any():
            middle = (low + high + 1) // 2
            same = self.equal(a, b, middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low


def _small_hashes(hashes: np.ndarray) -> np.ndarray:
    """The ``SKETCH`` smallest distinct values, without sorting all of them if there are many."""
    if len(hashes) > 8 * SKETCH:
        few = np.unique(hashes[hashes < PRIMES[0] * 4 * SKETCH // len(hashes)])
        if len(few) >= SKETCH:
            return few[:SKETCH]
    return np.unique(hashes)[:SKETCH]


def _hex(values: np.ndarray) -> str:
    return values.astype(">u4").tobytes().hex()


def fingerprints(hashes: PrefixHashes, starts: np.ndarray, ends: np.ndarray) -> list[str]:
    """The fingerprint of each text, given where it starts and ends."""
    last = int(ends[-1]) if len(ends) else 0
    spans = hashes.span(np.arange(max(last - SPAN + 1, 0)), np.arange(SPAN, last + 1))
    whole = [hashes.span(starts, ends, k) for k in range(2)]
    lengths = ends - starts
    out = []
    for k, (start, n) in enumerate(zip(starts.tolist(), lengths.tolist())):
        small = _small_hashes(spans[start:start + n - SPAN + 1]) if n >= SPAN else whole[0][k:k + 1][:n]
        checked = start + np.array(PREFIXES[:np.searchsorted(PREFIXES, n, "right")], np.int64)
        prefixes = hashes.span(np.full(len(checked), start), checked)
        out.append(f"{n:x}.{int(whole[0][k]):08x}{int(whole[1][k]):08x}.{_hex(prefixes)}.{_hex(small)}")
    return out


def likeness(a: str, b: str) -> float:
    """How alike the texts of two fingerprints are, from 0 to 1; equal texts give 1."""
    if a == b:
        return 1.0
    (n, _, prefixes_a, small_a), (m, _, prefixes_b, small_b) = a.split("."), b.split(".")
    low, high = 0, min(len(prefixes_a), len(prefixes_b)) // 8
    while low < high:                                    # the longest prefix with equal hashes
        middle = (low + high + 1) // 2
        at = slice(8 * middle - 8, 8 * middle)
        low, high = (middle, high) if prefixes_a[at] == prefixes_b[at] else (low, middle - 1)
    start = PREFIXES[low - 1] / max(int(n, 16), int(m, 16)) if low else 0.0
    one, other = ({s[k:k + 8] for k in range(0, len(s), 8)} for s in (small_a, small_b))
    least = sorted(one | other)[:SKETCH]
    return max(start, sum(h in one and h in other for h in least) / max(len(least), 1))


SCHEMA = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
          "near_edited double, near_next double, same_until long")


def _compared(ids: list[int], texts: list[str]) -> pa.RecordBatch:
    """Results for all texts but the last, which only serves as the next one of its predecessor."""
    halves = [len(t) // 2 for t in texts[:-1]]
    edited = [t[:len(t) - h] + following[:h] for t, following, h in zip(texts, texts[1:], halves)]
    lengths = np.array([len(t) for t in texts + edited], np.int64)
    ends = np.cumsum(lengths)
    starts = ends - lengths
    hashes = PrefixHashes(np.frombuffer("".join(texts + edited).encode("utf-32-le"), np.uint32).astype(np.uint64))
    prints = fingerprints(hashes, starts, ends)
    own, changed = prints[:len(texts)], prints[len(texts):]
    n = len(edited)
    agree = hashes.common_extension(starts[:n], starts[len(texts):], np.minimum(lengths[:n], lengths[len(texts):]))
    return pa.RecordBatch.from_arrays([
        pa.array(ids[:-1], pa.int64()), pa.array(lengths[:n]),
        pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()),
        pa.array(own[:-1], pa.string()), pa.array(changed, pa.string()),
        pa.array(list(map(likeness, own, changed)), pa.float64()),
        pa.array(list(map(likeness, own, own[1:])), pa.float64()), pa.array(agree)], [c.split()[0] for c in SCHEMA.split(", ")])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each row with the one after it; rows lent by another bucket close their bucket."""
    ids, texts, lent = [], [], []
    for part in text_slices(batches, max_bytes=SLICE_BYTES):
        ids += part.column("id").to_pylist()
        texts += part.column("text").to_pylist()
        lent += part.column("lent").to_pylist()
        if len(ids) > 1:
            found = _compared(ids, texts)
            yield found.filter(pa.array([not x for x in lent[:-1]]))
            ids, texts, lent = ids[-1:], texts[-1:], lent[-1:]


def neighbours(docs: DataFrame) -> DataFrame:
    """Rows ``(id, text, lent)`` in partitions such that the row after each one is the next text by descending id.

    The ids are cut into buckets of consecutive ids.  As the last text of a bucket is
    followed by the first one of the bucket below, each bucket lends its first text to the
    bucket above, and the highest one lends it to the lowest: after the last text comes the
    first.  Only the cuts and one id per bucket reach Spark's driver.
    """
    ids = docs.select("id")
    buckets = int(min(MOST_BUCKETS, max(1, ids.count() // ROWS_PER_BUCKET)))
    cuts = np.unique(ids.agg(F.percentile_approx("id", [k / buckets for k in range(1, buckets)] or [0.5], 10 * buckets + 100))
                     .first()[0] or [])

    def greatest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        most: dict[int, int] = {}
        for batch in batches:
            values = batch.column("id").to_numpy()
            at = np.searchsorted(cuts, values)
            for bucket in np.unique(at).tolist():
                most[bucket] = max(most.get(bucket, -2**63), int(values[at == bucket].max()))
        yield pa.RecordBatch.from_pydict({"bucket": pa.array(most, pa.int64()), "id": pa.array(most.values(), pa.int64())})

    firsts = sorted(ids.mapInArrow(greatest, "bucket long, id long").groupBy("bucket").agg(F.max("id")).collect())
    lend = {first: firsts[(k + 1) % len(firsts)][0] for k, (_, first) in enumerate(firsts)}

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            values = part.column("id").to_numpy()
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(np.zeros(len(values), bool)),
                                              pa.array(np.searchsorted(cuts, values))], ["id", "text", "lent", "bucket"])
            to = [lend.get(v) for v in values.tolist()]
            if any(x is not None for x in to):
                lent = part.filter(pa.array([x is not None for x in to]))
                yield pa.RecordBatch.from_arrays([*lent.columns, pa.array(np.ones(len(lent), bool)),
                                                  pa.array([x for x in to if x is not None], pa.int64())],
                                                 ["id", "text", "lent", "bucket"])

    return (docs.mapInArrow(deal, "id long, text string, lent boolean, bucket long").repartition("bucket")
            .sortWithinPartitions("bucket", "lent", F.desc("id"), "text").drop("bucket"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint of every text, and how well it tells an edited copy from another text.

    In the edited copy the last half of the text is replaced by the beginning of the next
    document by descending id.  ``near_edited`` and ``near_next`` are the likeness of the
    text's fingerprint to those of its edited copy and of the next document;
    ``same_until`` is the number of code points up to which text and copy agree.  A missing
    text counts as empty; an empty text is like another empty one and unlike all others.
    Rows without an id are left out, and rows with equal ids follow each other by text.
    """
    return neighbours(identified(documents(spark, tables_dir), "doc_id", "text")).mapInArrow(_compare, SCHEMA)
