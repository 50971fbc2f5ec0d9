"""Web pages as Zstandard-compressed WARC archives, and reading such archives back.

An archive starts with a skippable frame that holds the compression
dictionary, and each record is a Zstandard frame of its own.  Spark's text
sink writes the archives, so they can lie in any store that Spark reads and a
lost task leaves no half-written file.  The sink ends each frame with a line
separator; an empty skippable frame, which every reader passes over, serves as one.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlab.llm.common import whole_text
from basketlab.operators.mining import maybe_broadcast
from basketlab.session import materialize, scratch_path
from basketlab.sources.tables import read_table

# Payloads of at least so many bytes are stored once.
SHARED_BYTES = 1000
# The dictionary learns from the start of so many of the first pages; it changes the size of archives only.
DICTIONARY_PAGES, DICTIONARY_START, DICTIONARY_BYTES = 1000, 1 << 14, 1 << 16
# Records leave a task in batches of about so many bytes.
BATCH_BYTES = 1 << 23

_FRAME = 0xFD2FB528
_SKIPPABLE = 0x184D2A50  # the last four bits are free
_DICTIONARY = 0x184D2A5D
_SEPARATOR = struct.pack("<II", _SKIPPABLE, 0)

_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_MARKS = "%/:?#[]@!$&'()*+,;=-._~"
_REQUIRED = ("warc-type", "warc-record-id", "warc-date", "content-length")

_RECORD = pa.schema([
    ("archive", pa.string()), ("at", pa.int64()), ("record_type", pa.string()), ("record_id", pa.string()),
    ("target_uri", pa.string()), ("refers_to", pa.string()), ("payload_digest", pa.string()),
    ("payload_bytes", pa.int64()), ("payload", pa.binary()),
])
_RECORD_DDL = ("archive string, at bigint, record_type string, record_id string, target_uri string, refers_to string, "
               "payload_digest string, payload_bytes bigint, payload binary")


def _in_batches(rows: Iterator[tuple[int, list]], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Group rows, each given with its size in bytes, into record batches."""
    held, size = [], 0
    for n, row in rows:
        held.append(row)
        size += n
        if size >= BATCH_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


# ---------------------------------------------------------------- writing


def warc_record(record_id: str, uri: str | None, written: str, digest: str, payload: bytes,
                refers_to: str | None = None) -> bytes:
    """A response record, or a revisit without the payload if another record (``refers_to``) holds it."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if refers_to else 'response'}",
        f"WARC-Record-ID: <{record_id}>",
        f"WARC-Date: {written}",
        f"WARC-Target-URI: {quote(uri, _URI_MARKS) if uri else record_id}",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        *([f"WARC-Profile: {_SAME_PAYLOAD}", f"WARC-Refers-To: <{refers_to}>"] if refers_to else []),
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _trained(pages: DataFrame, html: str) -> bytes | None:
    """A compression dictionary for pages, or None where they are too few to learn from."""
    first = pages.where(F.length(html) > 0).select(F.substring(html, 1, DICTIONARY_START)).limit(DICTIONARY_PAGES)
    samples = [row[0].encode() for row in first.collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes() if len(samples) > 10 else None
    except zstandard.ZstdError:
        return None


def write_archives(pages: DataFrame, path: str, page_id: str = "page_id", url: str = "url", html: str = "html") -> None:
    """Write a record per page to new archives in ``path``, one archive per input split.

    Of pages with equal payloads of at least ``SHARED_BYTES`` bytes, the one
    with the largest id is stored as a response and the others revisit it.
    Record ids are ``urn:page:<id>``.  Null pages have an empty payload; a null
    URL is replaced by the record id.  A row repeated under the largest id is
    stored each time, and so is every page without an id.  Other columns are ignored.
    """
    text = whole_text(html)
    rows = pages.select(
        F.col(page_id).cast("bigint").alias("page_id"), F.col(url).alias("url"), text.alias("html"),
        F.sha1(text.cast("binary")).alias("digest"), F.xxhash64(text).alias("mark"),
    )
    repeated = materialize(
        rows.where(F.octet_length("html") >= SHARED_BYTES)
        .groupBy("digest", "mark")
        .agg(F.max("page_id").alias("kept"), F.min("page_id").alias("least"))
        .where("least < kept").drop("least"),
        "repeated-payloads",
    )
    planned = rows.join(maybe_broadcast(repeated, repeated.count(), 100), ["digest", "mark"], "left").select(
        "page_id", "url", "html", "digest", F.when(F.col("page_id") < F.col("kept"), F.col("kept")).alias("refers_to")
    )
    dictionary, written = _trained(pages, html), datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list]]:
        trained = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compressor = zstandard.ZstdCompressor(dict_data=trained, write_checksum=True)
        started = dictionary is None
        for batch in batches:
            for page, uri, payload, digest, kept in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if not started:
                    yield len(dictionary), [struct.pack("<II", _DICTIONARY, len(dictionary)) + dictionary]
                    started = True
                name = lambda k: f"urn:page:{'' if k is None else k}"
                record = warc_record(name(page), uri, written, digest, payload.encode(), None if kept is None else name(kept))
                frame = compressor.compress(record)
                yield len(frame), [frame]

    packed = planned.mapInArrow(lambda b: _in_batches(frames(b), pa.schema([("value", pa.binary())])), "value binary")
    packed.select(F.col("value").cast("string")).write.options(lineSep=_SEPARATOR.decode(), compression="none").text(path)


# ---------------------------------------------------------------- reading


def _frame_end(data: memoryview, at: int) -> int:
    """Where the Zstandard frame at a place ends, found from the sizes of its blocks."""
    end = at + zstandard.frame_header_size(data[at : at + 18])
    last = False
    while not last:
        head = int.from_bytes(data[end : end + 3], "little")
        last, kind, size = head & 1, head >> 1 & 3, head >> 3
        end += 3 + (1 if kind == 1 else size)  # a run of one byte stores that byte only
        if kind == 3 or end > len(data):
            raise ValueError("the frame is cut off or damaged")
    return end + 4 * zstandard.get_frame_parameters(data[at : at + 18]).has_checksum


def archive_records(data: memoryview) -> Iterator[tuple[int, bytes]]:
    """Every record of an archive with the place of its frame."""
    decompressor, at = zstandard.ZstdDecompressor(), 0
    while at < len(data):
        if len(data) - at < 8:
            raise ValueError(f"byte {at}: the frame is cut off or damaged")
        magic, size = struct.unpack_from("<II", data, at)
        if magic & ~15 == _SKIPPABLE:
            if magic == _DICTIONARY and at == 0:
                trained = bytes(data[8 : 8 + size])
                if trained[:4] == struct.pack("<I", _FRAME):  # the dictionary may be compressed itself
                    trained = decompressor.decompressobj().decompress(trained)
                decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(trained))
            at += 8 + size
            continue
        try:
            end = _frame_end(data, at)
            record = decompressor.decompressobj().decompress(data[at:end])
        except (ValueError, zstandard.ZstdError) as error:
            raise ValueError(f"byte {at}: {error}") from error
        yield at, record
        at = end


def _named(head: bytes) -> dict[str, str]:
    """Header lines as a dictionary with lower-case names."""
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def parse_record(record: bytes) -> dict:
    """The checked fields of a record; raises ValueError if its headers, length or digest are wrong."""
    head, found, rest = record.partition(b"\r\n\r\n")
    if not head.startswith(b"WARC/1.") or not found:
        raise ValueError("not a WARC record")
    fields = _named(head)
    missing = [name for name in _REQUIRED if name not in fields]
    if missing:
        raise ValueError(f"the record has no {missing[0]}")
    if fields["content-length"] != str(len(rest) - 4) or not rest.endswith(b"\r\n\r\n"):
        raise ValueError(f"the block isn't {fields['content-length']} bytes long")
    payload, sizes = rest[:-4], {}
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = payload.partition(b"\r\n\r\n")
        sizes = _named(http)
    method, _, value = fields.get("warc-payload-digest", "").partition(":")
    digest = base64.b32decode(value).hex() if method == "sha1" and len(value) == 32 else value.lower() or None
    revisit = fields["warc-type"] == "revisit"
    if not revisit and method in ("", "sha1"):
        actual = hashlib.sha1(payload, usedforsecurity=False).hexdigest()
        if digest not in (None, actual):
            raise ValueError("the payload doesn't have the digest of its record")
        digest = actual
    length = sizes.get("content-length", "")
    return {
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"].strip("<>"),
        "target_uri": fields.get("warc-target-uri"),
        "refers_to": fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
        "payload_digest": digest,
        "payload_bytes": len(payload) if not revisit else int(length) if length.isdigit() else None,
        "payload": None if revisit else payload,
    }


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """All records of the archives in a folder.

    Returns ``archive, at`` (the file, and the byte at which the record's frame
    starts), ``record_type, record_id, target_uri, refers_to, payload_digest,
    payload_bytes, payload``.  A revisit has the size and digest of the payload
    that it refers to, and no payload.  ``payloads=False`` leaves payloads out
    after checking them.  A damaged frame or record fails the query with its
    place.  A task holds one archive at a time, so archives should stay below some 500 MB.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list]]:
        for batch in batches:
            for archive, content in zip(batch[0].to_pylist(), batch[1], strict=True):
                try:
                    for at, record in archive_records(memoryview(content.as_buffer())):
                        found = parse_record(record) | {"archive": archive, "at": at}
                        if not payloads:
                            found["payload"] = None
                        yield len(found["payload"] or b"") + 200, [found[f.name] for f in _RECORD]
                except ValueError as error:
                    raise ValueError(f"{archive}: {error}") from error

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(lambda batches: _in_batches(rows(batches), _RECORD), _RECORD_DDL)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the ``pages`` of a folder in the session's scratch folder and read the records back.

    Returns ``page_id, payload_bytes, payload_digest, record_type, refers_to``.
    """
    path = scratch_path(spark, "web-archives")
    write_archives(read_table(spark, folder, "pages"), path)
    number = lambda urn: F.substring_index(urn, ":", -1).try_cast("bigint")
    return read_archives(spark, path, payloads=False).select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        number("refers_to").alias("refers_to"),
    )
