"""Web archives: exact round trips, foreign archives and damaged ones (all pages are made up)."""

from __future__ import annotations

import hashlib
import random
import struct

import pytest
import zstandard

from basketlab.llm.web_archive import archive_records, parse_record, read_archives, warc_record, write_archives

# The last columns clash with names that the operator uses.
SCHEMA = "page_id bigint, url string, html string, digest string, kept bigint, mark string"
DATE = "2026-01-01T00:00:00Z"


@pytest.fixture(scope="module")
def pages():
    draw = random.Random(2)
    text = lambda n: "".join(draw.choice("<p>é\r\n WARC/1.1") for _ in range(n))
    long = "é" * 500  # exactly 1000 bytes
    rows = [(k, f"http://a.example/{k}?q=ü x\r\nWARC-Type: none", text(draw.randint(0, 3000))) for k in range(150)]
    rows += [(k, None, long) for k in range(200, 260)] + [(k, "", "x" * 999) for k in range(300, 303)]
    rows += [(400, None, None), (401, None, ""), (402, None, "P*M\x18\0\0\0\0" * 300), (403, None, "y" * 3_000_000)]
    return rows + [(259, None, long), (None, None, long), (-5, None, long)]


def test_round_trip(spark, scratch_dir, pages):
    path = f"{scratch_dir}/archives"
    write_archives(spark.createDataFrame([(*p, None, None, None) for p in pages], SCHEMA).repartition(3), path)
    last = {}
    for k, _, html in pages:
        last[html or ""] = max(last.get(html or "", -10), -10 if k is None else k)
    want = []
    for k, _, html in pages:
        payload = (html or "").encode()
        revisit = len(payload) >= 1000 and k is not None and k < last[html]
        want.append((f"urn:page:{'' if k is None else k}", "revisit" if revisit else "response",
                     f"urn:page:{last[html]}" if revisit else None, hashlib.sha1(payload).hexdigest(), len(payload),
                     None if revisit else payload))
    columns = ["record_id", "record_type", "refers_to", "payload_digest", "payload_bytes", "payload"]
    got = [(*r[:-1], None if r[-1] is None else bytes(r[-1])) for r in read_archives(spark, path).select(*columns).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert {r[0] for r in read_archives(spark, path, payloads=False).select("payload").distinct().collect()} == {None}


def test_no_pages(spark, scratch_dir):
    write_archives(spark.createDataFrame([], SCHEMA), f"{scratch_dir}/archives")
    assert read_archives(spark, f"{scratch_dir}/archives").count() == 0


def records(n=40):
    made = [f"page {k} of a small site, number {k * k}".encode() for k in range(n)]
    return made, [warc_record(f"urn:page:{k}", None, DATE, hashlib.sha1(p).hexdigest(), p) for k, p in enumerate(made)]


@pytest.mark.parametrize("packed", [False, True])
def test_archives_with_a_dictionary_of_another_writer(packed):
    made, raw = records()
    trained = zstandard.train_dictionary(2000, raw * 20)
    held = zstandard.compress(trained.as_bytes()) if packed else trained.as_bytes()
    frames = [zstandard.ZstdCompressor(dict_data=trained, write_content_size=k % 2 == 0).compress(r) for k, r in enumerate(raw)]
    archive = struct.pack("<II", 0x184D2A5D, len(held)) + held + b"".join(frames)
    assert [parse_record(r)["payload"] for _, r in archive_records(memoryview(archive))] == made


def test_damaged_archives_name_the_place(spark, scratch_dir):
    _, raw = records(2)
    first, second = map(zstandard.compress, raw)
    for archive in (first + second[:-3], first + b"\0" * 30, first + second[:2]):
        with pytest.raises(ValueError, match=f"byte {len(first)}"):
            list(archive_records(memoryview(archive)))
    with open(f"{scratch_dir}/part.warc.zst", "wb") as file:
        file.write(first + second[:-3])
    with pytest.raises(Exception, match=f"part.warc.zst: byte {len(first)}"):
        read_archives(spark, scratch_dir).collect()


@pytest.mark.parametrize("old, new, reason", [
    (b"WARC/1.1", b"HTTP/1.1", "not a WARC"), (b"WARC-Date", b"X-Date", "no warc-date"),
    (b"page 0", b"page 00", "bytes long"), (b"page 0", b"page 1", "digest"),
])
def test_wrong_records_are_refused(old, new, reason):
    with pytest.raises(ValueError, match=reason):
        parse_record(records(1)[1][0].replace(old, new, 1))
