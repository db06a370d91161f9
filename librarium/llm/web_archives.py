"""Web archives in ZIP packages: writing them, and reading records by range.

A package is a ZIP file whose members are stored uncompressed: the WARC file, with a
gzip member for each record, and an index with the place of each record in it.  The
reader parses the end record, the ZIP64 records and the central directory, finds
where the members' bytes begin, and reads each record by its range; nothing is
extracted.  Packages are read and written through Arrow's file systems, so their
folder can be on any shared store.

Pages with equal payloads are stored once: the others are ``revisit`` records that
refer to the one with the greatest page id.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import json
import struct
import uuid
import zipfile
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.sinks import scratch_path
from ..sources.tables import read_table
from .tables import column, stored
from .words import blocks

ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
#: Payload bytes in one package, about.
PACKAGE_BYTES = 32 << 20
#: Packages that one task reads, once every core has one.
PACKAGES_PER_TASK = 4

# Signatures and fixed parts of the ZIP format.
END, END64_LOCATOR, END64, ENTRY, LOCAL = b"PK\5\6", b"PK\6\7", b"PK\6\6", b"PK\1\2", b"PK\3\4"
LARGE = 0xFFFFFFFF


def warc_record(page_id: int, url: str, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One record; a revisit keeps the HTTP header but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    header = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {' '.join(url.split())}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        header += [
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            f"WARC-Refers-To: <urn:page:{refers_to}>",
        ]
    return "\r\n".join(header).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC header, HTTP header and payload of a record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = _fields(head)
    http, _, payload = rest[: int(fields["content-length"])].partition(b"\r\n\r\n")
    return fields, _fields(http), payload


def _fields(head: bytes) -> dict[str, str]:
    lines = [line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:]]
    return {name.lower(): value.strip() for name, _, value in lines}


def find_members(file: BinaryIO, size: int) -> dict[str, tuple[int, int]]:
    """Start and length of each stored member's bytes, by name."""
    tail_at = max(0, size - (1 << 16) - 22)
    file.seek(tail_at)
    tail = file.read(size - tail_at)
    end = tail.rfind(END)
    if end < 0:
        raise ValueError("not a ZIP file: it has no end record")
    count, length, at = struct.unpack("<H2L", tail[end + 10 : end + 20])
    if LARGE in (length, at) or count == 0xFFFF:
        locator = tail[end - 20 : end]
        if locator[:4] == END64_LOCATOR:
            file.seek(struct.unpack("<Q", locator[8:16])[0])
            large = file.read(56)
            if large[:4] != END64:
                raise ValueError("damaged ZIP64 end record")
            length, at = struct.unpack("<2Q", large[40:56])
    file.seek(at)
    directory, found, here = file.read(length), {}, 0
    while directory[here : here + 4] == ENTRY:
        method, packed, plain = struct.unpack("<H8x2L", directory[here + 10 : here + 28])
        name_size, extra_size, comment_size = struct.unpack("<3H", directory[here + 28 : here + 34])
        local = struct.unpack("<L", directory[here + 42 : here + 46])[0]
        name = directory[here + 46 : here + 46 + name_size].decode()
        extra = directory[here + 46 + name_size : here + 46 + name_size + extra_size]
        while len(extra) >= 4:  # ZIP64 sizes stand in for those that are all ones
            kind, n = struct.unpack("<2H", extra[:4])
            if kind == 1:
                values = iter(struct.unpack(f"<{n // 8}Q", extra[4 : 4 + n // 8 * 8]))
                plain = next(values) if plain == LARGE else plain
                packed = next(values) if packed == LARGE else packed
                local = next(values) if local == LARGE else local
            extra = extra[4 + n :]
        if method == 0:
            file.seek(local)
            header = file.read(30)
            if header[:4] != LOCAL:
                raise ValueError(f"damaged header of {name}")
            found[name] = local + 30 + sum(struct.unpack("<2H", header[26:30])), packed
        here += 46 + name_size + extra_size + comment_size
    return found


def _write(folder: str, date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        # Payloads far above the limit still fit: a package takes whole blocks.
        for block in blocks(batches, "html", PACKAGE_BYTES):
            archive, index = io.BytesIO(), []
            rows = zip(*(column(block, c).to_pylist() for c in ("page_id", "url", "html", "digest", "refers_to")))
            for page_id, url, html, digest, refers_to in rows:
                payload = (html or "").encode()
                at = archive.tell()
                archive.write(gzip.compress(warc_record(page_id, url or "", payload, digest, refers_to, date), 1))
                index.append(json.dumps({"url": url, "offset": at, "length": archive.tell() - at}))
            name = f"{uuid.uuid4().hex}.wacz"
            with store.open_output_stream(f"{root}/{name}") as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
                package.writestr(ARCHIVE, archive.getbuffer())
                package.writestr(INDEX, "\n".join(index))
            yield pa.RecordBatch.from_pydict({"package": [f"{folder}/{name}"], "records": pa.array([len(index)], pa.int64())})

    return run


def write_packages(pages: DataFrame, folder: str, smallest: int = 1000) -> DataFrame:
    """Write ``page_id, url, html`` as packages under ``folder``; ``package, records``.

    Payloads are the UTF-8 html, null as empty.  Of equal payloads of at least
    ``smallest`` bytes only that of the greatest page id is stored.  Rows without a
    page id can't be referred to and are left out.  The files are complete once the
    result is; those of failed attempts stay unused in the folder.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    pages = pages.where("page_id is not null").select("page_id", "url", "html", F.sha1(F.encode(html, "utf-8")).alias("digest"))
    large = pages.where(F.octet_length("html") >= smallest)
    owners = large.groupBy("digest").agg(F.max("page_id").alias("owner"), F.count("*").alias("n")).where("n > 1")
    marked = pages.join(owners.select("digest", "owner"), "digest", "left").select(
        "page_id", "url", "html", "digest", F.when(F.col("owner") != F.col("page_id"), F.col("owner")).alias("refers_to")
    )
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    return marked.mapInArrow(_write(folder, date), "package string, records long")


RECORDS = pa.schema(
    [("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
     ("record_type", pa.string()), ("refers_to", pa.int64()), ("html", pa.string())]
)


def _read(with_html: bool):
    schema = RECORDS if with_html else RECORDS.remove(len(RECORDS) - 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for package in (p for b in batches for p in column(b, "package").to_pylist()):
            store, path = fs.FileSystem.from_uri(package)
            with store.open_input_file(path) as file:
                members = find_members(file, file.size())
                start, size = members[INDEX]
                rows = []
                for line in file.read_at(size, start).splitlines():
                    place = json.loads(line)
                    data = file.read_at(place["length"], members[ARCHIVE][0] + place["offset"])
                    fields, http, payload = parse_record(gzip.decompress(data))
                    digest = fields["warc-payload-digest"].removeprefix("sha1:")
                    original = fields.get("warc-refers-to")
                    if original is None and hashlib.sha1(payload).hexdigest() != digest:
                        raise ValueError(f"{package}: payload of {fields['warc-record-id']} is damaged")
                    rows.append((
                        _page(fields["warc-record-id"]), fields["warc-target-uri"], int(http["content-length"]), digest,
                        fields["warc-type"], original and _page(original), None if original else payload.decode(),
                    ))
                    if len(rows) == 1000:
                        yield _batch(rows, schema)
                        rows = []
                if rows:
                    yield _batch(rows, schema)

    return run


def _page(record_id: str) -> int:
    return int(record_id.strip("<>").rpartition(":")[2])


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(zip(*rows), schema)], schema=schema)


def read_packages(packages: DataFrame, with_html: bool = True) -> DataFrame:
    """The records of the packages listed in column ``package``.

    Returns ``page_id, url, payload_bytes, payload_digest`` (SHA-1 in lower-case hex),
    ``record_type``, ``refers_to`` (for revisits) and, if asked, ``html`` (null for
    revisits).  Size and digest are those of the full payload for revisits too.
    The list is stored first and dealt out by its length: its few bytes say nothing
    about the work, so partitions sized by them would put all packages in one task.
    """
    kind = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"
    packages = stored(packages.select("package"), "packages")
    count = packages.count()
    cores = packages.sparkSession.sparkContext.defaultParallelism
    spread = packages.repartition(max(1, min(count, cores), -(-count // PACKAGES_PER_TASK)))
    return spread.mapInArrow(_read(with_html), kind + (", html string" if with_html else ""))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to web-archive packages, and read back what each record holds."""
    packages = write_packages(read_table(spark, root, "pages"), scratch_path(spark, "archives"))
    return read_packages(packages, with_html=False).drop("url")
