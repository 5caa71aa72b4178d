"""Web archives packed into ZIP files, written and read in parallel.

An archive is a ZIP file with two stored members: ``archive/data.warc.gz``, WARC records that are
compressed one by one, and ``indexes/index.cdxj``, one line per record with its place. Readers find
both through the ZIP directory at the end of the file and then read only the byte ranges they need;
nothing is extracted.
"""

from __future__ import annotations

import base64
import hashlib
import io
import json
import re
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticktally.llm.storage import cut_lineage

_RECORDS, _INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
_ARCHIVE_BYTES = 32 << 20
#: Neighbouring records are read together up to this size.
_RANGE_BYTES = 1 << 20
#: Compressed records that one task reads at most, but for chance; small tables are spread over all cores.
_TASK_BYTES = 128 << 20
#: Archives whose indexes one task reads.
_TASK_ARCHIVES = 32
#: Payloads that leave a task together, unless one alone is larger.
_BATCH_BYTES = 4 << 20
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PLACES = "path string, offset long, length long"
_CONTENT = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"


def mark_revisits(pages: DataFrame, least_bytes: int = 1000, key: str = "page_id", html: str = "html") -> DataFrame:
    """Add payload (UTF-8, null as empty), payload_digest (SHA-1 in hexadecimal) and refers_to.

    Of equal payloads of at least ``least_bytes`` the one with the largest key is kept, and the others
    refer to it. Rows with a null key refer to none, and none refers to them. Only keys and digests
    are grouped: pages stay apart however often their payload occurs. Columns of these names are
    replaced.
    """
    payload = F.coalesce(F.col(html), F.lit("")).cast("binary")
    long = pages.where(F.octet_length(payload) >= least_bytes).select(F.col(key).alias("own"), F.sha1(payload).alias("digest"))
    long = cut_lineage(long.where("own IS NOT NULL").distinct())
    kept = long.groupBy("digest").agg(F.max("own").alias("kept"), F.count("*").alias("copies")).where("copies > 1")
    revisits = long.join(kept, "digest").where("own != kept").select("own", "digest", "kept")
    marked = pages.withColumn("payload", payload).withColumn("payload_digest", F.sha1("payload")).drop("refers_to")
    joined = marked.join(revisits, (marked[key] == revisits["own"]) & (marked["payload_digest"] == revisits["digest"]), "left")
    return joined.select(*(marked[x] for x in marked.columns), revisits["kept"].alias("refers_to"))


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url") -> DataFrame:
    """Write one record per row of ``mark_revisits`` into archives under ``folder``: their paths.

    A null url is written as an empty one, and a record without a key gets a random name. Each attempt
    of a task writes files of its own, and only those of the attempts that succeeded are returned.
    Executors must reach the folder.
    """
    rows = pages.select(F.col(key).cast("long"), F.coalesce(F.col(url), F.lit("")), "payload", "payload_digest", F.col("refers_to").cast("long"))

    def run(batches):
        for paths in _write_partition(batches, folder):
            yield pa.RecordBatch.from_pydict({"path": [paths]})

    return cut_lineage(rows.toDF("page_id", "url", "payload", "payload_digest", "refers_to").mapInArrow(run, "path string"))


def _write_partition(batches, folder: str) -> Iterator[str]:
    records, index = io.BytesIO(), []
    for batch in batches:
        for page_id, url, payload, digest, refers_to in zip(*(x.to_pylist() if x.type != pa.binary() else x for x in batch.columns), strict=True):
            packer = zlib.compressobj(1, zlib.DEFLATED, 31)
            offset = records.tell()
            records.write(packer.compress(_record(page_id, url, payload.as_py(), digest, refers_to)) + packer.flush())
            place = {"page_id": page_id, "url": url, "offset": offset, "length": records.tell() - offset}
            index.append(json.dumps(place))
            if records.tell() >= _ARCHIVE_BYTES:
                yield _write_archive(folder, records, index)
                records, index = io.BytesIO(), []
    if index:
        yield _write_archive(folder, records, index)


def _write_archive(folder: str, records: io.BytesIO, index: list[str]) -> str:
    path = f"{folder}/{uuid.uuid4().hex}.zip"
    system, name = fs.FileSystem.from_uri(path)
    system.create_dir(name.rpartition("/")[0])
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w", zipfile.ZIP_STORED) as archive:
        archive.writestr(_RECORDS, records.getbuffer())
        archive.writestr(_INDEX, "\n".join(index) + "\n")
    with system.open_output_stream(name) as out:
        out.write(packed.getbuffer())
    return path


def _record(page_id: int | None, url: str, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One WARC record. A revisit has the HTTP header of the page and leaves its payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>" if page_id is None else f"<urn:page:{page_id}>",
        "WARC-Target-URI": re.sub(r"[\r\n]", " ", url),
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        head |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": _PROFILE}
    return "WARC/1.1\r\n".encode() + "".join(f"{k}: {v}\r\n" for k, v in head.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


def read_archives(spark: SparkSession, paths: DataFrame) -> DataFrame:
    """All records of the archives in the column ``path``, by byte ranges.

    Rows: page_id (null for records written without one), url, record_type, refers_to, payload_digest,
    payload_bytes and payload, null for revisits. A payload that does not match its digest raises an
    error. The number of tasks follows the bytes to read.
    """
    archives = paths.select("path").distinct()
    places = cut_lineage(archives.repartition(1 + archives.count() // _TASK_ARCHIVES, "path").mapInArrow(_read_indexes, _PLACES))
    size = places.agg(F.sum("length")).first()[0] or 0
    tasks = max(1 + size // _TASK_BYTES, min(1 + size // _RANGE_BYTES, spark.sparkContext.defaultParallelism))
    block = F.floor(F.col("offset") / _RANGE_BYTES)
    ranges = places.repartition(tasks, "path", block).sortWithinPartitions("path", "offset")
    return ranges.mapInArrow(_read_records, _CONTENT)


def _read_indexes(batches):
    for batch in batches:
        for path in batch["path"].to_pylist():
            with _open(path) as file:
                members = stored_members(file)
                start, size = members[_RECORDS][0], members[_INDEX]
                lines = [json.loads(x) for x in _read(file, *size).splitlines()]
            columns = {"offset": pa.array([start + x["offset"] for x in lines], pa.int64()), "length": pa.array([x["length"] for x in lines], pa.int64())}
            yield pa.RecordBatch.from_pydict({"path": [path] * len(lines)} | columns)


def _open(path: str) -> pa.NativeFile:
    system, name = fs.FileSystem.from_uri(path)
    return system.open_input_file(name)


def _read(file: pa.NativeFile, start: int, size: int) -> bytes:
    file.seek(start)
    return file.read(size)


def stored_members(file: pa.NativeFile) -> dict[str, tuple[int, int]]:
    """First byte and size of each stored member of a ZIP file, from the directory at its end.

    Sizes and places from 4 GB on, and more than 65,535 members, are in the ZIP64 records. Members
    that are compressed or encrypted can't be read by ranges and are left out.
    """
    total = file.size()
    tail_start = max(0, total - 65_557)
    tail = _read(file, tail_start, total - tail_start)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file: it has no end record")
    count, size, start = struct.unpack_from("<HII", tail, end + 10)
    if (count == 0xFFFF or size == 0xFFFFFFFF or start == 0xFFFFFFFF) and tail_start + end >= 20:
        locator = _read(file, tail_start + end - 20, 20)
        if locator[:4] == b"PK\x06\x07":
            count, size, start = struct.unpack_from("<QQQ", _read(file, struct.unpack_from("<Q", locator, 8)[0], 56), 32)
    directory, at, members = _read(file, start, size), 0, {}
    for _ in range(count):
        flags, method = struct.unpack_from("<HH", directory, at + 8)
        packed, full, name_size, extra_size, note_size = struct.unpack_from("<IIHHH", directory, at + 20)
        place = struct.unpack_from("<I", directory, at + 42)[0]
        name = directory[at + 46 : at + 46 + name_size].decode()
        extra = directory[at + 46 + name_size : at + 46 + name_size + extra_size]
        full, packed, place = _wide_values(extra, full, packed, place)
        at += 46 + name_size + extra_size + note_size
        if method == 0 and not flags & 1:
            local = _read(file, place, 30)
            members[name] = (place + 30 + sum(struct.unpack_from("<HH", local, 26)), full)
    return members


def _wide_values(extra: bytes, *values: int) -> list[int]:
    """Replace values that did not fit 32 bits by those of the ZIP64 field, which come in order."""
    at, wide = 0, b""
    while at + 4 <= len(extra):
        kind, size = struct.unpack_from("<HH", extra, at)
        if kind == 1:
            wide = extra[at + 4 : at + 4 + size]
        at += 4 + size
    found = iter(struct.unpack(f"<{len(wide) // 8}Q", wide[: len(wide) // 8 * 8]))
    return [next(found) if x == 0xFFFFFFFF and wide else x for x in values]


def _read_records(batches):
    for batch in batches:
        rows, held, path, file = [], 0, None, None
        data, first = b"", 0
        places = list(zip(batch["path"].to_pylist(), batch["offset"].to_pylist(), batch["length"].to_pylist(), strict=True))
        for k, (name, offset, length) in enumerate(places):
            if name != path:
                if file:
                    file.close()
                path, file, data, first = name, _open(name), b"", 0
            if not first <= offset or offset + length > first + len(data):
                stop = offset + length
                for other, start, size in places[k + 1 :]:
                    if other != name or start > stop or start + size - offset > _RANGE_BYTES:
                        break
                    stop = start + size
                first, data = offset, _read(file, offset, stop - offset)
            record = parse_record(zlib.decompress(memoryview(data)[offset - first : offset - first + length], 31))
            size = len(record["payload"] or b"")
            if rows and held + size > _BATCH_BYTES:
                yield _as_batch(rows)
                rows, held = [], 0
            rows.append(record)
            held += size
        if file:
            file.close()
        yield _as_batch(rows)


def _as_batch(rows: list[dict]) -> pa.RecordBatch:
    kinds = {"page_id": pa.int64(), "url": pa.string(), "record_type": pa.string(), "refers_to": pa.int64(), "payload_digest": pa.string(), "payload_bytes": pa.int64(), "payload": pa.binary()}
    return pa.RecordBatch.from_pydict({k: pa.array([x[k] for x in rows], kind) for k, kind in kinds.items()})


def parse_record(record: bytes) -> dict:
    """The fields of one WARC record; the payload of a response must have the digest and size stated."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    refers_to = fields.get("WARC-Refers-To")
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    if not refers_to:
        stated, digest, size = (digest, size), hashlib.sha1(payload).hexdigest(), len(payload)
        if stated != (digest, size):
            raise ValueError(f"payload of {fields['WARC-Record-ID']} does not match its digest or size")
    return {
        "page_id": _page(fields["WARC-Record-ID"]),
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "refers_to": _page(refers_to) if refers_to else None,
        "payload_digest": digest,
        "payload_bytes": size,
        "payload": None if refers_to else payload,
    }


def _page(name: str) -> int | None:
    return int(name.removeprefix("<urn:page:").removesuffix(">")) if name.startswith("<urn:page:") else None
