"""Web archives are read back as written, also with ZIP64 records."""

import base64
import gzip
import hashlib
import zipfile

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ticktally.llm import warc
from ticktally.llm.warc import mark_revisits, parse_record, read_archives, stored_members, write_archives


def test_round_trip(spark, tmp_path):
    html = [None, "", "<p>é</p>", "<p>short</p>", "<p>short</p>", "x" * 1000, "x" * 1000, "x" * 1000, "y" * 300_000]
    pages = spark.createDataFrame([(k, None if k == 3 else f"http://site.example/{k}", x, "kept") for k, x in enumerate(html)], "page_id long, url string, html string, refers string")
    found = {x["page_id"]: x for x in read_archives(spark, write_archives(mark_revisits(pages), f"file://{tmp_path}/archives")).collect()}
    assert len(found) == len(html)
    for key, text in enumerate(html):
        payload = (text or "").encode()
        first = 7 if key in (5, 6) else None
        own = found[key]
        assert own["refers_to"] == first and own["record_type"] == ("revisit" if first else "response")
        assert own["payload_digest"] == hashlib.sha1(payload).hexdigest() and own["payload_bytes"] == len(payload)
        assert own["payload"] == (None if first else payload)
    empty = write_archives(mark_revisits(pages.limit(0)), f"file://{tmp_path}/none")
    assert read_archives(spark, empty).count() == 0


def test_odd_pages(spark, tmp_path):
    same, other = "x" * 1000, "z" * 2000
    rows = [(None, same, "a"), (1, same, "b"), (2, same, "c"), (2, same, "c"), (2, other, "d"), (None, other, "e"), (None, other, "f"), (None, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, html string, url string").selectExpr("*", "7 AS refers_to", "8 AS payload", "9 AS own", "10 AS digest", "11 AS kept")
    marked = mark_revisits(pages)
    assert sorted(marked.columns) == sorted({*pages.columns, "payload_digest"}) and {x["kept"] for x in marked.collect()} == {11}
    found = read_archives(spark, write_archives(marked, f"file://{tmp_path}/odd")).collect()
    assert sorted((x["page_id"] or 0, x["url"], x["refers_to"] or 0, x["payload_bytes"]) for x in found) == [
        (0, "", 0, 0), (0, "a", 0, 1000), (0, "e", 0, 2000), (0, "f", 0, 2000),
        (1, "b", 2, 1000), (2, "c", 0, 1000), (2, "c", 0, 1000), (2, "d", 0, 2000),
    ]


def test_many_tasks_read_in_small_batches(spark, tmp_path, monkeypatch):
    pages = spark.range(400).selectExpr("id AS page_id", "'' AS url", "repeat(sha2(string(id), 512), 20) AS html")
    monkeypatch.setattr(warc, "_RANGE_BYTES", 8192)
    monkeypatch.setattr(warc, "_TASK_BYTES", 4096)
    found = read_archives(spark, write_archives(mark_revisits(pages), f"file://{tmp_path}/many"))
    tasks = found.groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) > 8 and sum(x["count"] for x in tasks) == 400

    path = tmp_path / "records"
    payloads = [b"a" * 600, b"b" * 600, b"c" * 2000, b"d" * 10, b"e" * 10]
    records = [gzip.compress(warc._record(k, "", x, hashlib.sha1(x).hexdigest(), None)) for k, x in enumerate(payloads)]
    path.write_bytes(b"".join(records))
    sizes = [len(x) for x in records]
    places = pa.RecordBatch.from_pydict({"path": [f"file://{path}"] * 5, "offset": [sum(sizes[:k]) for k in range(5)], "length": sizes})
    monkeypatch.setattr(warc, "_BATCH_BYTES", 1000)
    assert [x["page_id"].to_pylist() for x in warc._read_records([places])] == [[0], [1], [2], [3, 4]]


def test_directory_with_zip64_records(tmp_path):
    path = tmp_path / "wide.zip"
    with zipfile.ZipFile(path, "w") as archive:
        for k in range(66_000):
            archive.writestr(zipfile.ZipInfo(f"m{k}"), b"" if k else b"first")
        with archive.open("large", "w", force_zip64=True) as member:
            member.write(b"last")
        archive.writestr("packed", b"0" * 99, zipfile.ZIP_DEFLATED)
    with pa.OSFile(str(path)) as file:
        members = stored_members(file)
        assert len(members) == 66_001 and "packed" not in members
        for name, text in (("m0", b"first"), ("large", b"last")):
            start, size = members[name]
            file.seek(start)
            assert file.read(size) == text


def test_payload_that_differs_from_its_header_is_an_error():
    def record(payload: bytes) -> bytes:
        http = b"HTTP/1.1 200 OK\r\nContent-Length: 5\r\n\r\n" + payload
        digest = base64.b32encode(hashlib.sha1(b"right").digest()).decode()
        head = f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:1>\r\nWARC-Target-URI: u\r\nWARC-Payload-Digest: sha1:{digest}\r\nContent-Length: {len(http)}\r\n\r\n"
        return head.encode() + http + b"\r\n\r\n"

    assert parse_record(record(b"right"))["payload"] == b"right"
    # Made up for this test: payloads that were changed after the header was written.
    for changed in (b"wrong", b"right and more"):
        with pytest.raises(ValueError, match="does not match"):
            parse_record(record(changed))
