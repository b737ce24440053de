"""WARC archives compressed with Zstandard: a reader that checks every record, and a writer.

An archive begins with a skippable frame that holds the dictionary for all others.  Then
each record is a frame of its own, so that one can be read without the rest.  The reader
checks each record's version line, its stated length, the two line ends that close it
and, where the payload is present, its digest.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandspark.llm.common import identified, stored
from demandspark.llm.files import new_file, open_file
from demandspark.llm.words import text_slices
from demandspark.session import run_dir
from demandspark.sources.tables import read_table

DICTIONARY_FRAME = 0x184D2A5D
_FRAME = b"\x28\xb5\x2f\xfd"
_LINE = b"\r\n"
#: The dictionary is trained on the first records of its archive, up to these sizes.
DICTIONARY_BYTES, SAMPLE_BYTES = 32 << 10, 1 << 20
#: Payloads of at least this many bytes are stored once; later ones refer to them.
LEAST_REVISIT = 0
ARCHIVE_DATE = "1970-01-01T00:00:00Z"


class Record(NamedTuple):
    headers: dict[str, str]     # names in lower case
    http: dict[str, str]        # headers of the HTTP answer, names in lower case
    payload: bytes


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(number: int) -> str:
    """A record id that holds a 64-bit number."""
    return f"<urn:uuid:{uuid.UUID(int=number % 2**64)}>"


def record_number(name: str) -> int:
    number = uuid.UUID(name.strip("<>").removeprefix("urn:uuid:")).int
    return number - 2**64 if number >> 63 else number


def _header_lines(lines: bytes) -> dict[str, str]:
    pairs = (line.decode("utf-8", "replace").partition(":") for line in lines.split(_LINE))
    return {name.strip().lower(): value.strip() for name, colon, value in pairs if colon}


def response_record(number: int, url: str | None, payload: bytes, refers_to: int | None = None,
                    date: str = ARCHIVE_DATE) -> bytes:
    """A response with its payload or, given ``refers_to``, a revisit that only names the record with the same payload."""
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {record_id(number)}",
             f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest(payload)}",
             "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if url:
        lines.append("WARC-Target-URI: " + "".join(c if c > " " else f"%{ord(c):02X}" for c in url))
    if revisit:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                  f"WARC-Refers-To: {record_id(refers_to)}"]
    return "\r\n".join(lines).encode() + 2 * _LINE + block + 2 * _LINE


def parse_record(data: bytes) -> Record:
    """Check one unpacked record and take it apart; raises ``ValueError`` when it is damaged."""
    head, gap, rest = data.partition(2 * _LINE)
    if not head.startswith(b"WARC/") or not gap:
        raise ValueError("no WARC header")
    headers = _header_lines(head)
    length = headers.get("content-length", "")
    if not length.isdecimal() or len(rest) != int(length) + 4 or rest[-4:] != 2 * _LINE:
        raise ValueError(f"the record {headers.get('warc-record-id')} isn't as long as it says")
    http, _, payload = rest[:-4].partition(2 * _LINE)
    record = Record(headers, _header_lines(http), payload)
    if headers.get("warc-type") == "response":
        stated = headers.get("warc-payload-digest", "")
        if stated.startswith("sha1:") and stated != f"sha1:{digest(payload)}":
            raise ValueError(f"the payload of {headers.get('warc-record-id')} doesn't match its digest")
    return record


def read_archive(file) -> Iterator[Record]:
    """The records of an open archive, one frame in memory at a time."""
    data, dictionary = file.read(8), None
    if len(data) == 8 and struct.unpack("<I", data[:4])[0] == DICTIONARY_FRAME:
        size = struct.unpack("<I", data[4:])[0]
        data = file.read(size)
        if len(data) != size:
            raise ValueError("the dictionary is cut off")
        if data.startswith(_FRAME):
            data = zstandard.ZstdDecompressor().decompress(data, max_output_size=1 << 27)
        dictionary, data = zstandard.ZstdCompressionDict(data), b""
    unpacker = zstandard.ZstdDecompressor(dict_data=dictionary)
    while data := data or file.read(1 << 20):
        frame, parts = unpacker.decompressobj(), []
        while not frame.eof:
            if not data and not (data := file.read(1 << 20)):
                raise ValueError("the last record is cut off")
            parts.append(frame.decompress(data))
            data = b""
        data = frame.unused_data
        yield parse_record(b"".join(parts))


class ArchiveWriter:
    """Writes records to an open file, with a dictionary trained on samples of them where they suffice."""

    def __init__(self, file, samples: list[bytes]):
        self._file, dictionary = file, None
        try:
            dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, samples)
        except zstandard.ZstdError:  # too few samples to learn from; the archive does without
            pass
        if dictionary is not None:
            data = dictionary.as_bytes()
            file.write(struct.pack("<II", DICTIONARY_FRAME, len(data)) + data)
        self._packer = zstandard.ZstdCompressor(level=3, dict_data=dictionary)

    def add(self, record: bytes) -> None:
        self._file.write(self._packer.compress(record))


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                   least_revisit: int = LEAST_REVISIT) -> DataFrame:
    """Write a record for each page to archives below ``folder``; returns their ``path``.

    Of pages with equal payloads of at least ``least_revisit`` bytes, the one with the
    largest id is stored and the others refer to it.  A missing html is an empty payload,
    a missing url is left out, and rows without an id are too.  Each row gets a record of
    its own, also where several have the same id.
    """
    texts = identified(pages, id_col, html_col)
    hashes = stored(texts.filter(F.octet_length("text") >= least_revisit).select("id", F.unhex(F.sha1("text")).alias("sha1")),
                    "payload-digests")
    repeated = hashes.groupBy("sha1").agg(F.max("id").alias("refers_to"), F.count("*").alias("n")).filter("n > 1")
    revisits = hashes.join(repeated, "sha1").filter("id <> refers_to").select("id", "sha1", "refers_to").distinct()
    rows = (pages.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{url_col}`").cast("string").alias("url"),
                         F.coalesce(F.col(f"`{html_col}`").cast("string"), F.lit("")).alias("text"))
            .filter("id IS NOT NULL").withColumn("sha1", F.unhex(F.sha1("text"))).join(revisits, ["id", "sha1"], "left"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file = writer = None
        for part in text_slices(batches):
            records = (response_record(i, url, text.encode(), other) for i, url, text, other in
                       zip(*(part.column(c).to_pylist() for c in ("id", "url", "text", "refers_to"))))
            if writer is None:
                path, file = new_file(folder, ".warc.zst")
                records, samples, size = list(records), [], 0
                for record in records:
                    if size < SAMPLE_BYTES:
                        samples.append(record[:64 << 10])
                        size += len(samples[-1])
                writer = ArchiveWriter(file, samples)
            for record in records:
                writer.add(record)
        if file is not None:
            file.close()
            yield pa.RecordBatch.from_arrays([pa.array([path])], ["path"])

    return stored(rows.mapInArrow(write, "path string"), "archives")


def read_archives(archives: DataFrame) -> DataFrame:
    """``(page_id, payload_bytes, payload_digest, record_type, refers_to)`` of all records in the archives at ``path``."""
    columns = {"page_id": pa.int64(), "payload_bytes": pa.int64(), "payload_digest": pa.string(),
               "record_type": pa.string(), "refers_to": pa.int64()}

    def row(record: Record) -> tuple:
        kind, other = record.headers["warc-type"], record.headers.get("warc-refers-to")
        size = len(record.payload) if kind == "response" else int(record.http["content-length"])
        return (record_number(record.headers["warc-record-id"]), size,
                record.headers["warc-payload-digest"].removeprefix("sha1:"), kind, other and record_number(other))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                with open_file(path) as file:
                    rows = [row(record) for record in read_archive(file)]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), columns.values())], list(columns))

    return (archives.repartition(archives.sparkSession.sparkContext.defaultParallelism, "path")
            .mapInArrow(read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, then read what the archives say about each."""
    return read_archives(write_archives(read_table(spark, tables_dir, "pages"), run_dir(spark, "warc")))
