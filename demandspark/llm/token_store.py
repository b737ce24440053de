"""Token ids in binary files, as compressed byte or bit planes.

A file holds the ids of consecutive documents without gaps, in blocks of equal size.
Of each block, all first bytes (or bits) come first, then all second ones and so on;
each such plane is a zstandard frame of its own.  High planes are nearly constant and
shrink to almost nothing.  An index of the planes and one of the documents follow, so
that any document can be read by unpacking only its blocks.

    planes ... | plane offsets | document ids | document ends | tail

The offsets, ids and ends are 64-bit numbers, each table one zstandard frame.  The tail
holds the three frames' sizes, the block size, the planes in a block and a mark.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandspark.llm.chunk_ids import ChunkIds
from demandspark.llm.common import documents, identified, stored
from demandspark.llm.files import new_file, open_file
from demandspark.llm.words import text_slices
from demandspark.session import run_dir

BLOCK = 1 << 16
BYTE_PLANES, BIT_PLANES = 4, 32
END_ID = 2
_TAIL = struct.Struct("<5q8s")
_MARK = b"idplanes"
#: Where the tokenizer's own splitting never joins two tokens; white space is listed as Unicode defines it.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_CHUNKS = re.compile(rf" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")


def to_planes(ids: np.ndarray, planes: int = BYTE_PLANES) -> list[bytes]:
    """The bytes (4 planes) or bits (32 planes) of unsigned 32-bit ids, least significant first."""
    parts = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    if planes == BIT_PLANES:
        return [np.packbits(row).tobytes() for row in np.unpackbits(parts, axis=1, bitorder="little").T]
    return [column.tobytes() for column in parts.T]


def from_planes(planes: list[bytes], count: int) -> np.ndarray:
    rows = [np.frombuffer(p, np.uint8) for p in planes]
    if len(planes) == BIT_PLANES:
        bits = np.stack([np.unpackbits(row, count=count) for row in rows])
        rows = list(np.packbits(bits, axis=0, bitorder="little"))
    return np.ascontiguousarray(np.stack(rows, axis=1)).view("<u4").ravel()


class TokenWriter:
    """Writes documents' ids to an open binary file; at most one block waits in memory."""

    def __init__(self, file, block: int = BLOCK, planes: int = BYTE_PLANES):
        self._file, self._block, self._planes = file, block, planes
        self._waiting = np.zeros(0, np.uint32)
        self._offsets, self._docs, self._ends = [0], [], [0]
        self._packer = zstandard.ZstdCompressor(level=3)

    def add(self, docs: np.ndarray, sizes: np.ndarray, ids: np.ndarray) -> None:
        """Append the ids of some documents, of which ``sizes`` says how many each has."""
        self._docs.append(docs)
        self._ends.extend((self._ends[-1] + np.cumsum(sizes)).tolist())
        waiting = np.concatenate([self._waiting, ids.astype(np.uint32)])
        full = len(waiting) // self._block * self._block
        for at in range(0, full, self._block):
            self._write(waiting[at:at + self._block])
        self._waiting = waiting[full:]

    def _write(self, ids: np.ndarray) -> None:
        for plane in to_planes(ids, self._planes):
            packed = self._packer.compress(plane)
            self._file.write(packed)
            self._offsets.append(self._offsets[-1] + len(packed))

    def close(self) -> int:
        """Write the rest and the indexes; returns the number of ids."""
        if len(self._waiting):
            self._write(self._waiting)
        docs = np.concatenate(self._docs) if self._docs else np.zeros(0, np.int64)
        tables = [self._packer.compress(np.asarray(t, "<i8").tobytes()) for t in (self._offsets, docs, self._ends)]
        for table in tables:
            self._file.write(table)
        self._file.write(_TAIL.pack(*map(len, tables), self._block, self._planes, _MARK))
        self._file.close()
        return self._ends[-1]


class TokenReader:
    """Reads documents from a file of :class:`TokenWriter`."""

    def __init__(self, file):
        self._file, self._unpacker = file, zstandard.ZstdDecompressor()
        end = file.size() - _TAIL.size
        *sizes, self._block, self._planes, mark = _TAIL.unpack(file.read_at(_TAIL.size, end) if end >= 0 else bytes(_TAIL.size))
        if mark != _MARK:
            raise ValueError("not a complete token file")
        tables = []
        for size in reversed(sizes):
            end -= size
            tables.append(np.frombuffer(self._unpacker.decompress(file.read_at(size, end)), "<i8"))
        self.ends, self.docs, self._offsets = tables

    def block(self, number: int) -> np.ndarray:
        """The ids of one block."""
        at = self._offsets[number * self._planes:(number + 1) * self._planes + 1]
        data = self._file.read_at(int(at[-1] - at[0]), int(at[0]))
        count = int(min(self._block, self.ends[-1] - number * self._block))
        return from_planes([self._unpacker.decompress(data[a - at[0]:b - at[0]]) for a, b in zip(at, at[1:])], count)

    def __iter__(self) -> Iterator[tuple[int, int, np.ndarray]]:
        """``(document, place of its first id in the file, ids)`` in order."""
        number, ids = -1, np.zeros(0, np.uint32)
        for doc, start, end in zip(self.docs.tolist(), self.ends.tolist(), self.ends[1:].tolist()):
            parts = []
            while start < end:
                if start // self._block != number:
                    number = start // self._block
                    ids = self.block(number)
                stop = min(end, (number + 1) * self._block)
                parts.append(ids[start - number * self._block:stop - number * self._block])
                start = stop
            joined = np.concatenate(parts) if parts else ids[:0]
            yield doc, end - len(joined), joined


@lru_cache(maxsize=2)
def _encoder(path: str) -> tuple[ChunkIds, Callable[[str], list[str]]]:
    """Encodes chunks; cuts a text into them as the tokenizer does, with its added tokens as chunks of their own."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    encoder = ChunkIds(lambda chunks: [np.array(e.ids, np.int32) for e in
                                       tokenizer.encode_batch_fast(chunks, add_special_tokens=False)])
    added = sorted((t.content for t in tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
    if not added:
        return encoder, _CHUNKS.findall
    tokens = re.compile(f"({'|'.join(map(re.escape, added))})")

    def chunks(text: str) -> list[str]:
        parts = tokens.split(text)  # every second one is an added token
        return _CHUNKS.findall(text) if len(parts) == 1 else [
            c for k, part in enumerate(parts) for c in ([part] if k % 2 else _CHUNKS.findall(part))]

    return encoder, chunks


def write_tokens(docs: DataFrame, tokenizer_path: str, folder: str, id_col: str = "doc_id", text_col: str = "text",
                 end_id: int = END_ID, planes: int = BYTE_PLANES) -> DataFrame:
    """Encode all texts into files below ``folder``; returns ``(path, first_id, n_ids)`` for each file.

    Documents are in ascending order of their id within and across files.  Each has the
    end id after its own ids; missing and empty texts have only that.  The tokenizer must
    be byte-level, as its chunks are encoded one by one.  Rows without an id are left out.
    """
    docs.sparkSession.sparkContext.addFile(tokenizer_path)
    name = os.path.basename(tokenizer_path)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (encoder, chunks), writer, first = _encoder(SparkFiles.get(name)), None, 0
        for part in text_slices(batches):
            doc_ids = part.column("id").to_numpy()
            if writer is None:
                path, file = new_file(folder, ".tokens")
                writer, first = TokenWriter(file, planes=planes), int(doc_ids[0])
            ids, starts = encoder([chunks(t) for t in part.column("text").to_pylist()])
            writer.add(doc_ids, np.diff(starts) + 1, np.insert(ids, starts[1:], end_id))
        if writer is not None:
            yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([first]), pa.array([writer.close()])],
                                             ["path", "first_id", "n_ids"])

    texts = identified(docs, id_col, text_col).repartitionByRange("id").sortWithinPartitions("id", "text")
    return stored(texts.mapInArrow(write, "path string, first_id long, n_ids long"), "token-files")


def read_tokens(files: DataFrame) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of all documents in the files that ``write_tokens`` returned.

    ``start`` counts the ids of all documents before; the checksum is that of the ids
    as little-endian unsigned 32-bit numbers.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, before in zip(batch.column("path").to_pylist(), batch.column("before").to_pylist()):
                with open_file(path) as file:
                    rows = [(doc, before + start, len(ids), zlib.crc32(ids.astype("<u4").tobytes()))
                            for doc, start, ids in TokenReader(file)]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)],
                                                 ["doc_id", "start", "n_tokens", "ids_crc32"])

    order = Window.orderBy("first_id").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    placed = files.select("path", F.coalesce(F.sum("n_ids").over(order), F.lit(0)).alias("before"))
    return (placed.repartition(files.sparkSession.sparkContext.defaultParallelism, "path")
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token ids of all documents to binary files and read each document's place and checksum back."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return read_tokens(write_tokens(documents(spark, tables_dir), path, run_dir(spark, "tokens")))
