import base64
import hashlib
import io
import zlib

import pyarrow as pa
from pyspark.sql import functions as F

from shoplake.llm import warc

PAGES = [(1, "http://a.example/x y", "<p>one</p>"), (4, "u", "<p>one</p>"), (9, None, None), (2, "u", "é" * 70_000),
         (3, "u", "<p>one</p>"), (3, "u", "<p>one</p>"), (None, "u", "alone"), (8, "u", "")]


def test_round_trip(spark, tmp_path):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").withColumn("path", F.lit("clash"))
    files = warc.write_archives(warc.with_revisits(pages), str(tmp_path / "out"))
    found = warc.read_archives(files, keep_payload=True).collect()
    assert len(found) == len(PAGES) and all(r.gap is None for r in found)
    html = {p: (h or "").encode() for p, _, h in PAGES}
    for r in found:
        page = r.record_id.removeprefix("urn:page:")
        payload = html[int(page) if page else None]
        assert (r.payload_digest, r.payload_bytes) == (base64.b32encode(hashlib.sha1(payload).digest()).decode(), len(payload))
        assert r.payload == (payload if r.record_type == "response" else None)
    assert {r.record_id: r.refers_to for r in found if r.record_type == "revisit"} == {
        "urn:page:1": "urn:page:4", "urn:page:3": "urn:page:4", "urn:page:8": "urn:page:9"}
    assert warc.read_archives(warc.write_archives(warc.with_revisits(pages.limit(0)), str(tmp_path / "none"))).count() == 0


def members():
    records = [warc.record(str(k), "u", b"text %d" % k * 50, warc.base32_sha1(b"text %d" % k * 50), None, "d") for k in range(4)]
    return records, [zlib.compress(r, 6, 31) for r in records]


def read(data):
    return [(position, found if isinstance(found, str) else found.fields["warc-record-id"], size)
            for position, found, size in warc.salvage(pa.PythonFile(io.BytesIO(data), mode="r"))]


def test_records_after_damage_are_recovered():
    plain, packed = members()
    ids = [f"<urn:page:{k}>" for k in range(4)]
    for parts in (plain, packed):
        assert [x[1] for x in read(b"".join(parts))] == ids
        # Deliberately damaged: a changed byte, a cut record, and litter that looks like a member.
        changed = bytearray(parts[1])
        changed[len(changed) - 9] ^= 255
        litter = b"\x1f\x8b\x08 litter WARC/1.1\r\n"
        data = parts[0] + bytes(changed) + parts[2][:-20] + litter + parts[3] + parts[0][:30]
        found = read(data)
        assert [x[1] for x in found if x[1] in ids] == [ids[0], ids[3]]
        assert sum(size for _, _, size in found) == len(data)
        assert [position for position, _, _ in found] == [sum(x[2] for x in found[:k]) for k in range(len(found))]
    assert read(b"") == [] and read(b"no archive")[0][2] == 10


def test_damage_is_found_over_the_end_of_a_chunk():
    _, packed = members()
    for shift in range(-12, 3):
        litter = b"x" * (warc.CHUNK + shift)
        assert [x[1] for x in read(litter + packed[0])] == ["no record header", "<urn:page:0>"]
