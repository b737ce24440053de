"""Near duplicates by SuperMinHash signatures, banding, exact verification and union-find.

Documents are sets of word shingles.  Equal sets form a class, and only one member of
each class goes on.  Signatures are cut into bands; documents that agree in a band
share a bucket.  A bucket may hold a large part of all rows, so its members are not
all paired: each is first compared with one member of the bucket, its hub, which is the
one that shares most buckets and so likely is the text that others were made from.  Members
that the verified links already join need no further comparison.  Where a bucket still
holds several components, more members become hubs, sixteen times as many in each
round, until every pair of the bucket is compared, joined or ruled out.  A pair is ruled
out when too many shingles of either document occur in no other open one: what is left
for both to share can't reach the threshold.  It is also ruled out when the parity
sketches of both differ in more places than two similar sets can differ in elements.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandspark.llm.common import BROADCAST_IDS, documents, identified, stored, without
from demandspark.llm.components import component_roots
from demandspark.llm.words import hash_strings, mixed, split_words, text_slices

SHINGLE = 5
PERCENT = 75
SIGNATURE = 128
BAND_ROWS = 4
HUB_GROWTH = 16
#: Words of 64 bits in a parity sketch.
SKETCH_WORDS = 32
#: Members of a bucket that are compared with its hubs in one group, and pairs looked at together.
GROUP_ROWS = 4096
PAIRS_AT_ONCE = 1 << 20

_STEP_BITS = 24
_CHUNK = 1 << 16


def shingle_hashes(word_hashes: np.ndarray, width: int = SHINGLE) -> np.ndarray:
    """Sorted distinct hashes of the ``width``-word shingles; fewer words make one shingle, none make none."""
    n = len(word_hashes)
    if not n:
        return word_hashes
    span = min(width, n)
    total = np.zeros(n - span + 1, np.uint64)
    for k in range(span):
        total = total * np.uint64(0x9E3779B97F4A7C15) + word_hashes[k:n - span + 1 + k]
    return np.unique(mixed(total + np.uint64(span)))


def super_minhash(elements: np.ndarray, owner: np.ndarray, sets: int, size: int = SIGNATURE) -> np.ndarray:
    """SuperMinHash signatures ``[sets, size]`` of the sets to which ``owner`` assigns the elements.

    In step ``j`` an element gives a rank between ``j`` and ``j + 1`` to the ``j``-th slot
    of a random permutation of its own, so its ranks are spread evenly over the slots,
    which lowers the variance against independent ranks.  Once a set has filled all
    slots by step ``j``, no later step can lower them and its elements stop.
    """
    signature = np.full(sets * size, np.iinfo(np.uint32).max, np.uint32)
    for at in range(0, len(elements), _CHUNK):
        element, own = elements[at:at + _CHUNK], owner[at:at + _CHUNK]
        order = np.tile(np.arange(size, dtype=np.uint16), len(element))
        row = np.arange(len(element)) * size
        for step in range(size):
            draw = mixed(element + np.uint64((step + 1) * 0x9E3779B97F4A7C15 % 2**64))
            pick = row + step + ((draw & np.uint64(0xFFFFFFFF)) * np.uint64(size - step) >> np.uint64(32)).astype(np.int64)
            slot = order[pick]
            order[pick] = order[row + step]
            rank = (np.uint64(step << _STEP_BITS) | draw >> np.uint64(64 - _STEP_BITS)).astype(np.uint32)
            np.minimum.at(signature, own * size + slot, rank)
            lo, hi = own[0], own[-1] + 1
            full = signature[lo * size:hi * size].reshape(-1, size).max(axis=1) < (step + 1) << _STEP_BITS
            live = ~full[own - lo]
            if not live.any():
                break
            if not live.all():
                element, own, row = element[live], own[live], row[live]
    return signature.reshape(sets, size)


def band_keys(signatures: np.ndarray, rows: int = BAND_ROWS) -> np.ndarray:
    """One key for each band of ``rows`` signature slots; keys of different bands differ."""
    parts = signatures.reshape(len(signatures), -1, rows).astype(np.uint64)
    keys = np.arange(1, parts.shape[1] + 1, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    keys = np.broadcast_to(keys, parts.shape[:2])
    for k in range(rows):
        keys = mixed(keys + parts[:, :, k])
    return keys.view(np.int64)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches):
        words = split_words(part.column("text"))
        hashes = hash_strings(words.distinct)[words.codes]
        sets = [shingle_hashes(hashes[a:b]) for a, b in zip(words.starts, words.starts[1:])]
        sizes = np.array([len(s) for s in sets])
        bands = band_keys(super_minhash(np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes), len(sets)))
        width = bands.shape[1]
        yield pa.RecordBatch.from_arrays(
            [part.column("id"), pa.array(sizes, pa.int64()),
             pa.array([hashlib.blake2b(s, digest_size=16).digest() for s in sets], pa.binary()),
             pa.ListArray.from_arrays(np.arange(0, len(sets) * width + 1, width, dtype=np.int32), bands.ravel())],
            ["id", "n_shingles", "set_key", "bands"])


@lru_cache(maxsize=64)
def shingle_set(text: str) -> frozenset[bytes]:
    """The word shingles themselves, for exact comparison."""
    words = text.encode().lower().split()
    return frozenset(b" ".join(words[i:i + SHINGLE]) for i in range(max(1, len(words) - SHINGLE + 1))) if words else frozenset()


def similar(a: str, b: str, percent: int = PERCENT) -> bool:
    """Whether the shingle sets share at least ``percent`` per cent of their union."""
    x, y = shingle_set(a), shingle_set(b)
    if 100 * min(len(x), len(y)) < percent * max(len(x), len(y)):
        return False
    common = len(x & y)
    return common > 0 and 100 * common >= percent * (len(x) + len(y) - common)


def _verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs ``(hub, id)`` whose texts are similar."""
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [similar(h.as_py(), t.as_py()) for h, t in zip(batch.column("hub_text"), batch.column("text"))]
            yield batch.select(["hub", "id"]).filter(pa.array(keep, pa.bool_()))

    hubs = texts.select(F.col("id").alias("hub"), F.col("text").alias("hub_text"))
    return (pairs.join(texts, "id").join(hubs, "hub").select("hub", "id", "hub_text", "text")
            .mapInArrow(verify, "hub long, id long"))


def _own_shingles(texts: DataFrame) -> DataFrame:
    """``(id, own)``: how many shingles a text shares with no other of these texts, if any."""
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            words = split_words(part.column("text"))
            hashes = hash_strings(words.distinct)[words.codes]
            sets = [shingle_hashes(hashes[a:b]) for a, b in zip(words.starts, words.starts[1:])]
            ids = np.repeat(part.column("id").to_numpy(), [len(s) for s in sets])
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(np.concatenate(sets).view(np.int64))], ["id", "shingle"])

    return (texts.mapInArrow(spread, "id long, shingle long").groupBy("shingle")
            .agg(F.min("id").alias("id"), F.count("*").alias("n")).filter("n = 1").groupBy("id").agg(F.count("*").alias("own")))


def parity_sketch(elements: np.ndarray) -> np.ndarray:
    """``SKETCH_WORDS`` integers whose bits tell whether an odd number of the elements fell on them.

    An element that only one of two sets has changes one bit, so two sketches never
    differ in more bits than their sets do in elements.
    """
    bits = SKETCH_WORDS * 64
    odd = np.bincount((elements % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _sketches(texts: DataFrame) -> DataFrame:
    """``(id, sketch)`` of each text's shingles."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            words = split_words(part.column("text"))
            hashes = hash_strings(words.distinct)[words.codes]
            rows = [parity_sketch(shingle_hashes(hashes[a:b])) for a, b in zip(words.starts, words.starts[1:])]
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(rows, pa.list_(pa.int64()))], ["id", "sketch"])

    return texts.mapInArrow(sketch, "id long, sketch array<long>")


def _possible_pairs(rows: DataFrame) -> DataFrame:
    """``(hub, id)`` of members of a bucket that may be similar, by their sizes, own shingles and sketches.

    The members of a large bucket are dealt over several groups, and each group gets all hubs.
    """
    groups = F.ceil(F.col("size") / GROUP_ROWS).cast("int")
    own = F.pmod(F.xxhash64("id"), groups).cast("int")
    dealt = (rows.withColumn("part", F.explode(F.when(F.col("hub"), F.sequence(F.lit(0), groups - 1)).otherwise(F.array(own))))
             .withColumn("member", F.col("part") == own).drop("size")
             .repartition("bucket", "part").sortWithinPartitions("bucket", "part"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in itertools.chain(batches, [None]):
            held = [b for b in (rest, batch) if b is not None and b.num_rows]
            if not held:
                continue
            table = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
            c = {name: table.column(name).to_numpy(zero_copy_only=False) for name in ("bucket", "part", "id", "label", "n", "most", "hub", "member")}
            sketch = table.column("sketch").flatten().to_numpy().reshape(-1, SKETCH_WORDS)
            starts = np.flatnonzero((np.diff(c["bucket"], prepend=c["bucket"][0] - 1) != 0) | (np.diff(c["part"], prepend=0) != 0))
            stops = np.append(starts[1:], table.num_rows)
            if batch is not None:                           # the last group may go on in the next batch
                rest, starts, stops = table.slice(starts[-1]), starts[:-1], stops[:-1]
            found = []
            for start, stop in zip(starts, stops):
                hubs = start + np.flatnonzero(c["hub"][start:stop])
                members = start + np.flatnonzero(c["member"][start:stop])
                step = max(1, PAIRS_AT_ONCE // max(len(hubs), 1))
                for at in range(0, len(members) if len(hubs) else 0, step):
                    h, m = hubs[:, None], members[None, at:at + step]
                    common, both = np.minimum(c["most"][h], c["most"][m]), c["n"][h] + c["n"][m]
                    h, m = np.nonzero((c["label"][h] != c["label"][m]) & (~c["hub"][m] | (c["id"][h] < c["id"][m]))
                                      & (100 * common >= PERCENT * (both - common)))
                    h, m = hubs[h], members[at + m]
                    for k in range(0, len(h), PAIRS_AT_ONCE // 8):
                        x, y = h[k:k + PAIRS_AT_ONCE // 8], m[k:k + PAIRS_AT_ONCE // 8]
                        apart = np.bitwise_count(sketch[x] ^ sketch[y]).sum(axis=1, dtype=np.int64)
                        both = c["n"][x] + c["n"][y]
                        near = 100 * (both - apart) >= PERCENT * (both + apart)
                        found.append((c["id"][x[near]], c["id"][y[near]]))
            if found:
                hub, member = map(np.concatenate, zip(*found))
                yield pa.RecordBatch.from_arrays([pa.array(hub), pa.array(member)], ["hub", "id"])

    return dealt.mapInArrow(compare, "hub long, id long")


def _joined(members: DataFrame, texts: DataFrame) -> DataFrame:
    """``(id, label)`` of all members of shared buckets; similar members have the same label.

    ``members`` has a row for each bucket and member with the bucket's size, the member's
    place in a random order (``turn``, from 0 to 1), its number of shingles (``n``) and
    whether it is the bucket's ``first`` hub.
    """
    labels = stored(members.select("id").distinct().withColumn("label", F.col("id")), "labels")
    done, hubs, traits = -1, 0, None
    while True:
        def is_hub(reach: int):
            return F.col("first") | (F.col("turn") * F.col("size") <= reach) if reach >= 0 else F.lit(False)

        rows = members.join(labels, "id")
        mixed_buckets = (rows.groupBy("bucket").agg(F.min("label").alias("low"), F.max("label").alias("high"),
                                                    F.first("size").alias("size"))
                         .filter("low <> high").filter(F.col("size") > max(done, 1)))
        rows = stored(rows.join(mixed_buckets.select("bucket"), "bucket").filter(~is_hub(done))
                      .select("bucket", "id", "label", "n", "size", is_hub(hubs).alias("hub")), "open")
        if not rows.limit(1).count():
            return labels
        if not hubs:
            hub = rows.filter("hub").select("bucket", F.col("id").alias("hub_id"), F.col("label").alias("hub_label"), F.col("n").alias("hub_n"))
            pairs = (rows.join(hub, "bucket").filter("label <> hub_label")
                     .filter(100 * F.least("n", "hub_n") >= PERCENT * F.greatest("n", "hub_n")).select(F.col("hub_id").alias("hub"), "id"))
        else:
            if traits is None:      # ``most``: how many shingles a document can share with another one at all
                sizes = rows.select("id", "n").distinct()
                unsettled = texts.join(sizes, "id", "left_semi")
                traits = stored(_sketches(unsettled).join(_own_shingles(unsettled), "id", "left").join(sizes, "id")
                                .select("id", "sketch", (F.col("n") - F.coalesce("own", F.lit(0))).alias("most"), "n")
                                .filter(100 * F.col("most") >= PERCENT * F.col("n")).drop("n"), "traits")
            pairs = _possible_pairs(rows.join(traits, "id"))
        pairs = pairs.distinct()
        links = stored(_verified(pairs, texts), "near-links")
        near = labels.select("id", F.col("label").alias("a"))
        far = labels.select(F.col("id").alias("hub"), F.col("label").alias("b"))
        roots = component_roots(links.join(near, "id").join(far, "hub").select("a", "b").filter("a <> b"))
        labels = stored(labels.join(roots.withColumnRenamed("node", "label"), "label", "left")
                        .select("id", F.coalesce("root", "label").alias("label")), "labels")
        done, hubs = hubs, max(1, hubs) * HUB_GROWTH


def near_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_shingles, component_id)`` for every row with an id.

    Two documents are linked when their sets of five-word shingles share at least 75
    per cent of their union; ``component_id`` is the smallest id that links lead to.
    Shorter texts are one shingle.  Empty texts have none and are linked with nothing.
    A pair at exactly 75 per cent misses all 32 bands with a probability of 5 in a
    million; more similar pairs do so more rarely still.
    """
    texts = identified(docs, id_col, text_col)
    signed = stored(texts.mapInArrow(_sign, "id long, n_shingles long, set_key binary, bands array<long>"), "signatures")
    classes = stored(signed.filter("n_shingles > 0").groupBy("set_key").agg(F.min("id").alias("first_id")), "classes")
    buckets = (signed.join(classes.select(F.col("first_id").alias("id")), "id", "left_semi")
               .select("id", F.col("n_shingles").alias("n"), F.explode("bands").alias("bucket"))
               .withColumn("turn", F.abs(F.xxhash64("id") % 2**40) / F.lit(float(2**40))))
    buckets = buckets.repartition("bucket")  # serves both the count and the join
    shared = buckets.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    members = stored(buckets.join(shared, "bucket"), "buckets")
    ids = stored(members.groupBy("id").agg(F.sum("size").alias("weight")), "candidate-ids")
    weighed = members.join(ids, "id")
    first = weighed.groupBy("bucket").agg(F.max(F.struct("weight", "turn")).alias("top"))
    members = stored(weighed.join(first, "bucket").withColumn("first", F.struct("weight", "turn") == F.col("top"))
                     .drop("weight", "top"), "members")
    few = ids.count() <= BROADCAST_IDS
    candidates = stored(texts.join(F.broadcast(ids.select("id")) if few else ids, "id", "left_semi"), "candidates")
    labels = _joined(members, candidates)
    grouped = classes.join(labels, classes["first_id"] == labels["id"], "left").select(
        "set_key", F.coalesce("label", "first_id").alias("component_id"))
    return signed.join(grouped, "set_key", "left").select(
        "id", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, its number of shingles, its near-duplicate group and whether it stays."""
    return near_groups(documents(spark, tables_dir)).select(
        F.col("id").alias("doc_id"), "n_shingles", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near duplicates, keep the document with the smallest id."""
    return without(docs, "doc_id", near_groups(docs).filter("id <> component_id").select("id"))
