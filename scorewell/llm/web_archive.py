"""Web pages as WARC records in ZIP packages, written and read by range.

A package stores `archive/data.warc.gz`, one gzip member per record, and `indexes/index.cdxj`,
a line per record with its place, both uncompressed. A reader therefore needs the end of the
file, the directory there and the index to fetch any record by one ranged read; nothing is
extracted. Pages with the same payload share one response record; the others revisit it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import struct
import uuid
import zipfile
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewell import session

DATA, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
PACKAGE_BYTES = 64 << 20
DATE = "1970-01-01T00:00:00Z"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = "page_id long, url string, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to long"


def warc_record(page: dict) -> bytes:
    """One record: a response with its payload, or a revisit that names the response."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(page['payload'])}\r\n\r\n".encode()
    body = http if page["refers_to"] is not None else http + page["payload"]
    digest = base64.b32encode(hashlib.sha1(page["payload"]).digest()).decode()
    fields = [
        ("WARC-Type", "response" if page["refers_to"] is None else "revisit"),
        ("WARC-Record-ID", f"<urn:page:{page['page_id']}>"),
        ("WARC-Date", DATE),
        ("WARC-Target-URI", quote(page["url"] or "", safe=":/?#[]@!$&'()*+,;=%")),
        ("WARC-Payload-Digest", f"sha1:{digest}"),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", len(body)),
    ]
    if page["refers_to"] is not None:
        fields += [("WARC-Profile", PROFILE), ("WARC-Refers-To", f"<urn:page:{page['refers_to']}>")]
    head = "".join(f"{name}: {value}\r\n" for name, value in fields)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + body + b"\r\n\r\n"


def parsed_record(record: bytes) -> dict:
    """Page, payload and kind of a record made by `warc_record`; a revisit has no payload of its own."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    length = int(re.search(rb"Content-Length: (\d+)", http)[1])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()) != (length, digest):
        raise ValueError(f"damaged payload in {fields['WARC-Record-ID']}")

    def page(name: str) -> int | None:
        value = fields.get(name, "<urn:page:None>")[10:-1]
        return None if value == "None" else int(value)

    return {
        "page_id": page("WARC-Record-ID"),
        "url": fields["WARC-Target-URI"],
        "payload": None if revisit else payload,
        "payload_bytes": length,
        "payload_digest": digest,
        "record_type": fields["WARC-Type"],
        "refers_to": page("WARC-Refers-To"),
    }


def stored_members(file: pa.NativeFile) -> dict[str, tuple[int, int]]:
    """Place and length of every stored member, from the central directory, ZIP64 included."""
    size = file.size()
    tail_at = max(0, size - 65_557)  # the longest comment and the end record
    tail = file.read_at(size - tail_at, tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("no central directory")
    count, length, start = struct.unpack_from("<H2L", tail, end + 10)
    if 0xFFFF == count or 0xFFFFFFFF in (length, start):
        (wide,) = struct.unpack_from("<Q", tail, end - 20 + 8)
        count, length, start = struct.unpack("<3Q", file.read_at(24, wide + 32))
    directory, at, members = file.read_at(length, start), 0, {}
    for _ in range(count):
        method, packed, plain, n_name, n_extra, n_comment, place = struct.unpack_from("<10xH8x2L3H8xL", directory, at)
        name = directory[at + 46 : at + 46 + n_name].decode()
        extra, k = directory[at + 46 + n_name : at + 46 + n_name + n_extra], 0
        while k + 4 <= len(extra):
            kind, n = struct.unpack_from("<2H", extra, k)
            if kind == 1:  # sizes and place that do not fit into 32 bits, in this order
                wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, k + 4))
                plain, packed, place = (next(wide) if v == 0xFFFFFFFF else v for v in (plain, packed, place))
            k += 4 + n
        if method == zipfile.ZIP_STORED:
            n_name_here, n_extra_here = struct.unpack("<2H", file.read_at(4, place + 26))
            members[name] = place + 30 + n_name_here + n_extra_here, packed
        at += 46 + n_name + n_extra + n_comment
    return members


def package_records(file: pa.NativeFile) -> Iterator[dict]:
    """All records of a package, each fetched by its range."""
    members = stored_members(file)
    index_at, index_length = members[INDEX]
    data_at, _ = members[DATA]
    for line in file.read_at(index_length, index_at).decode().splitlines():
        place = json.loads(line.split(" ", 2)[2])
        yield parsed_record(gzip.decompress(file.read_at(place["length"], data_at + place["offset"])))


def _write(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        pages = (row for batch in batches for row in batch.to_pylist())
        page = next(pages, None)
        while page:
            # A repeated task writes under a new name; only the names of finished tasks are returned.
            name = f"{uuid.uuid4().hex}.wacz"
            index, offset = [], 0
            with store.open_output_stream(f"{root}/{name}") as file, zipfile.ZipFile(file, "w") as package:
                with package.open(DATA, "w", force_zip64=True) as data:
                    while page and offset < PACKAGE_BYTES:
                        record = gzip.compress(warc_record(page), 4, mtime=0)
                        data.write(record)
                        index.append(f"urn:page:{page['page_id']} 19700101000000 {json.dumps({'offset': offset, 'length': len(record)})}\n")
                        offset += len(record)
                        page = next(pages, None)
                package.writestr(INDEX, "".join(index))
            yield pa.RecordBatch.from_pydict({"package": [name], "records": [len(index)]})

    return run


def write_packages(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write a record per page into packages in `folder`, which all executors must reach.

    `pages` has page_id, url and html; null html is an empty payload. Of pages with equal
    payloads of at least `least_bytes`, the one with the largest page_id is the response.
    Returns the written packages: package (file name) and records.
    """
    pages = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    pages = pages.withColumn("digest", F.sha1("payload"))
    large = pages.where(F.length("payload") >= least_bytes)
    shared = large.groupBy("digest").agg(F.max("page_id").alias("response"), F.count("*").alias("n")).where("n > 1").drop("n")
    linked = pages.join(session.materialize(shared, "payloads"), "digest", "left")
    revisit = F.when(F.col("page_id") != F.col("response"), F.col("response")).alias("refers_to")
    written = linked.select("page_id", "url", "payload", revisit).mapInArrow(_write(folder), "package string, records long")
    return session.materialize(written, "packages")


def read_packages(packages: DataFrame, folder: str) -> DataFrame:
    """All records of the listed packages in `folder`; see RECORDS for the columns."""
    schema = pa.schema(
        [("page_id", pa.int64()), ("url", pa.string()), ("payload", pa.binary()), ("payload_bytes", pa.int64())]
        + [("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch["package"].to_pylist():
                with store.open_input_file(f"{root}/{name}") as file:
                    rows = []
                    for record in package_records(file):
                        rows.append(record)
                        if len(rows) == 500:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows = []
                    yield pa.RecordBatch.from_pylist(rows, schema)

    return packages.select("package").repartition(max(1, packages.count())).mapInArrow(run, RECORDS)
