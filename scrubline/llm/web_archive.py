"""Web archives packaged in ZIP files, read by ranges without unpacking.

A package holds ``archive/data.warc.gz``, whose records are compressed one by
one, and ``indexes/index.cdxj``, one line with the place of every record.  Both
are stored members, so a record is one range of the package.  The reader parses
the central directory (of ZIP64 too), finds the index, and then reads only the
ranges it is asked for.

Payloads of at least ``REVISIT_BYTES`` that occur more than once are written
once, with the record of the smallest ``page_id``; the others are revisit
records that refer to it.

Defined cases: NULL html is an empty payload and a NULL url has no target
header; rows repeated in full are alike, so both are the response if they hold
the smallest id; payloads of any length are kept whole; an empty table gives no
packages; pages without an id have records without one, which no revisit refers
to as long as a page with an id holds the same payload.  Other columns are ignored.
"""

from __future__ import annotations

import gzip
import json
import struct
import uuid
import zipfile
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrubline.llm.files import create, one_task_each, open_file
from scrubline.session import cut_lineage, new_run_path

REVISIT_BYTES = 100
# A task starts another package beyond this many bytes.
PACKAGE_BYTES = 1 << 30
# Neighbouring records are read together up to this many bytes.
READ_BYTES = 8 << 20
ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record(page_id: int | None, url: str | None, html: bytes, digest: str, refers_to: int | None) -> bytes:
    revisit = refers_to is not None
    head = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": "1970-01-01T00:00:00Z",  # the pages carry no time
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http;msgtype=response",
    }
    if url is not None:
        head["WARC-Target-URI"] = quote(url, safe="%/:=&?~#+!$,;'@()*[]")
    if revisit:
        head |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": _PROFILE}
    # A revisit keeps the reply's own headers, and with them the payload's length.
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(html)}\r\n\r\n".encode()
    block += b"" if revisit else html
    head["Content-Length"] = str(len(block))
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


def write_packages(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``page_id``, ``url`` and ``html`` into packages; return their ``path`` and ``n_records``.

    Only finished packages are listed, so those of failed attempts are never read.
    """
    folder = folder or new_run_path(pages.sparkSession, "web_archive")
    html = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long"), "url", html.alias("html"), F.sha2(html, 256).alias("digest"))
    long = F.octet_length("html") >= REVISIT_BYTES
    first = rows.where(long).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", "first")
    # Written, so that the join can split the pages of a very common payload.
    first = cut_lineage(first)
    refers_to = F.when(long & ~F.col("first").eqNullSafe(F.col("page_id")), F.col("first"))
    rows = rows.join(first, "digest", "left").select("page_id", "url", "html", "digest", refers_to.alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        package = None
        for batch in batches:
            for row in zip(*batch.columns):
                page_id, url, html, digest, refers_to = (x.as_py() for x in row)
                package = package or _Package(f"{folder}/{uuid.uuid4().hex}.wacz")
                package.add(url, gzip.compress(_record(page_id, url, html, digest, refers_to), 4, mtime=0))
                if package.at >= PACKAGE_BYTES:
                    yield package.close()
                    package = None
        if package:
            yield package.close()

    return cut_lineage(rows.mapInArrow(write, "path string, n_records long"))


class _Package:
    def __init__(self, path: str):
        self.path, self.at, self.lines = path, 0, []
        self.out = create(path)
        self.zip = zipfile.ZipFile(self.out, "w", zipfile.ZIP_STORED)
        self.data = self.zip.open(ARCHIVE, "w", force_zip64=True)

    def add(self, url: str | None, record: bytes) -> None:
        self.lines.append(json.dumps({"url": url, "offset": self.at, "length": len(record)}))
        self.data.write(record)
        self.at += len(record)

    def close(self) -> pa.RecordBatch:
        self.data.close()
        with self.zip.open(INDEX, "w", force_zip64=True) as index:
            for line in self.lines:
                index.write(f"{line}\n".encode())
        self.zip.close()
        self.out.close()
        return pa.RecordBatch.from_pydict({"path": [self.path], "n_records": [len(self.lines)]})


@dataclass
class Member:
    """A member of a ZIP file: where its bytes lie, and whether they are stored."""

    name: str
    offset: int
    size: int
    stored: bool


def zip_members(file) -> dict[str, Member]:
    """Members of a ZIP or ZIP64 file from its central directory, by name."""
    size = file.size()
    tail_at = max(0, size - 65_557)  # the end record and the longest comment
    tail = file.read_at(size - tail_at, tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("no end of a central directory: not a ZIP file")
    count, length, start = struct.unpack_from("<HII", tail, end + 10)
    if tail[end - 20 : end - 16] == b"PK\x06\x07" and end >= 20:
        (wide_at,) = struct.unpack_from("<Q", tail, end - 12)
        count, length, start = struct.unpack_from("<QQQ", file.read_at(56, wide_at), 32)
    directory, at, members = file.read_at(length, start), 0, {}
    for _ in range(count):
        if directory[at : at + 4] != b"PK\x01\x02":
            raise ValueError("the central directory is damaged")
        method = struct.unpack_from("<H", directory, at + 10)[0]
        packed, full, n_name, n_extra, n_comment = struct.unpack_from("<IIHHH", directory, at + 20)
        header = struct.unpack_from("<I", directory, at + 42)[0]
        name = directory[at + 46 : at + 46 + n_name].decode()
        extra = directory[at + 46 + n_name : at + 46 + n_name + n_extra]
        # Sizes and places that need 64 bits stand in an extra field, in this order.
        wide = iter(_wide_values(extra))
        full, packed, header = (next(wide) if v == 0xFFFFFFFF else v for v in (full, packed, header))
        own_name, own_extra = struct.unpack("<HH", file.read_at(4, header + 26))
        members[name] = Member(name, header + 30 + own_name + own_extra, packed, method == 0)
        at += 46 + n_name + n_extra + n_comment
    return members


def _wide_values(extra: bytes) -> list[int]:
    at = 0
    while at + 4 <= len(extra):
        kind, length = struct.unpack_from("<HH", extra, at)
        if kind == 1:
            return list(struct.unpack_from(f"<{length // 8}Q", extra, at + 4))
        at += 4 + length
    return []


def list_records(packages: DataFrame) -> DataFrame:
    """Places of all records, from the packages' indexes: ``path``, ``url``, ``offset``, ``length``.

    Filter this table to read only some records.
    """

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                file = open_file(path)
                members = zip_members(file)
                archive, index = members[ARCHIVE], members[INDEX]
                if not (archive.stored and index.stored):
                    raise ValueError(f"{path}: records can be read by ranges only from stored members")
                lines = file.read_at(index.size, index.offset).splitlines()
                for lo in range(0, len(lines), 10_000):
                    found = [json.loads(x) for x in lines[lo : lo + 10_000]]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([path] * len(found)),
                            pa.array([x["url"] for x in found], pa.string()),
                            pa.array([archive.offset + x["offset"] for x in found]),
                            pa.array([x["length"] for x in found]),
                        ],
                        names=["path", "url", "offset", "length"],
                    )

    return one_task_each(packages.select("path")).mapInArrow(locate, "path string, url string, offset long, length long")


def _parse(record: bytes) -> dict:
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
    reply, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    length = next(int(x.split(b":")[1]) for x in reply.split(b"\r\n") if x.lower().startswith(b"content-length:"))
    end = lambda name: fields.get(name, "").strip("<>").rpartition(":")[2]
    number = lambda name: int(end(name)) if end(name) else None
    revisit = fields["WARC-Type"] == "revisit"
    return {
        "page_id": number("WARC-Record-ID"),
        "target_uri": fields.get("WARC-Target-URI"),
        "record_type": fields["WARC-Type"],
        "refers_to": number("WARC-Refers-To"),
        "payload_bytes": length,
        "payload_digest": fields["WARC-Payload-Digest"].partition(":")[2],
        "payload": None if revisit else payload,
    }


_RECORD = pa.schema(
    [("page_id", pa.int64()), ("target_uri", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())]
)


def read_records(places: DataFrame) -> DataFrame:
    """Records at the places that ``list_records`` gives.

    ``payload`` is NULL for revisits; ``payload_bytes`` and ``payload_digest`` are
    those that the record's headers state for the full payload.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            path, file, run = None, None, []
            for at in [*sorted(zip(*(batch.column(i).to_pylist() for i in (0, 1, 2)))), (None, 0, 0)]:
                if run and (at[0] != path or at[1] != run[-1][1] + run[-1][2] or at[1] + at[2] - run[0][1] > READ_BYTES):
                    data = file.read_at(run[-1][1] + run[-1][2] - run[0][1], run[0][1])
                    begin = run[0][1]
                    yield pa.RecordBatch.from_pylist([_parse(gzip.decompress(data[o - begin : o - begin + n])) for _, o, n in run], _RECORD)
                    run = []
                if at[0] is not None:
                    if at[0] != path:
                        path, file = at[0], open_file(at[0])
                    run.append(at)

    return places.select("path", "offset", "length").mapInArrow(
        read,
        "page_id long, target_uri string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary",
    )
