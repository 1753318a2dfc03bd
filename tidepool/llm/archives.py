"""Web pages as WARC records inside ZIP packages, read back by byte range.

A package holds one stored (not deflated) archive member, whose records are
compressed one by one, and one stored index member.  Because the members are
stored, a record's place in the package is the member's start plus the offset
in its index, so a reader fetches single records without extracting anything.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import struct
import zipfile
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.storage import keep, new_folder, open_path

# Payloads below this size are always written in full.
LEAST_REVISIT_BYTES = 100
RECORDS_AT_ONCE = 256

END = struct.Struct("<4s4H2LH")
END64_LOCATOR = struct.Struct("<4sLQL")
END64 = struct.Struct("<4sQ2H2L4Q")
ENTRY = struct.Struct("<4s6H3L5H2L")
LOCAL = struct.Struct("<4s5H3L2H")
WIDE, SHORT_WIDE = 0xFFFFFFFF, 0xFFFF


def mark_revisits(pages: DataFrame, least_bytes: int = LEAST_REVISIT_BYTES) -> DataFrame:
    """Add ``payload``, its size and digest, and ``refers_to`` on repeats of a payload.

    Among equal payloads of at least ``least_bytes`` the smallest ``page_id``
    keeps the payload and the others refer to it.  A null ``html`` is an empty
    payload.  Rows repeated with one ``page_id`` stay, and so each is written.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    described = pages.select("page_id", "url", payload.alias("payload")).withColumns(
        {"payload_bytes": F.octet_length("payload").cast("long"), "payload_digest": F.sha2("payload", 256)}
    )
    # Only ids and digests are grouped; the payloads then meet one row per page
    # that repeats another, keyed by the unique page, so no popular page is hot.
    short = described.where(F.col("payload_bytes") >= least_bytes).select("page_id", "payload_digest")
    first = short.groupBy("payload_digest").agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("_copies"))
    repeats = (
        short.join(first.where("_copies > 1"), "payload_digest")
        .where(F.col("page_id") != F.col("refers_to"))
        .select("page_id", "payload_digest", "refers_to")
        .distinct()
    )
    return described.join(repeats, ["page_id", "payload_digest"], "left").select(*described.columns, "refers_to")


def record_bytes(page: dict) -> bytes:
    """One WARC record: a response with the payload, or a revisit without it."""
    revisit = page["refers_to"] is not None
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{page['page_id']}>",
        "WARC-Target-URI": " ".join((page["url"] or "").split()),
        "WARC-Payload-Digest": f"sha256:{page['payload_digest']}",
        "WARC-Payload-Length": page["payload_bytes"],
        "Content-Type": "text/html",
        "Content-Length": 0 if revisit else page["payload_bytes"],
    }
    if revisit:
        headers["WARC-Refers-To"] = f"<urn:page:{page['refers_to']}>"
        headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return b"%b\r\n%b\r\n\r\n" % (head.encode(), b"" if revisit else page["payload"])


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """The headers of a WARC record, and its block."""
    head, _, rest = record.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return headers, rest[: int(headers["Content-Length"])]


def write_packages(marked: DataFrame, folder: str) -> DataFrame:
    """Write each partition as one ZIP package; returns ``package, records``.

    Every attempt of a task writes a file of its own, and only the attempt that
    counts reports its name, so a lost executor leaves no half-written package
    in the result.  Keep the result before reading it twice.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context = TaskContext.get()
        name = f"{folder}/pages-{context.partitionId():06d}-{context.taskAttemptId()}.zip"
        files, path = open_path(name)
        files.create_dir(path.rpartition("/")[0])
        offset, index = 0, []
        with files.open_output_stream(path) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
            with package.open("archive/pages.warc.gz", "w", force_zip64=True) as member:
                for batch in batches:
                    for at in range(0, batch.num_rows, RECORDS_AT_ONCE):
                        for page in batch.slice(at, RECORDS_AT_ONCE).to_pylist():
                            packed = gzip.compress(record_bytes(page), compresslevel=1, mtime=0)
                            member.write(packed)
                            index.append(f"{page['page_id']} {offset} {len(packed)}\n")
                            offset += len(packed)
            package.writestr("indexes/pages.idx", "".join(index))
        yield pa.RecordBatch.from_pydict({"package": [name], "records": [len(index)]})

    return marked.mapInArrow(write, "package string, records long")


def read_at(file: BinaryIO, start: int, length: int) -> bytes:
    file.seek(start)
    return file.read(length)


def members(file: BinaryIO, size: int) -> dict[str, tuple[int, int]]:
    """``{name: (start, length)}`` of a ZIP package's stored members.

    Reads the end record, the ZIP64 records where sizes need them, the central
    directory and each member's local header, but no member.
    """
    tail_start = max(0, size - END.size - 0xFFFF)
    tail = read_at(file, tail_start, size - tail_start)
    at = tail.rfind(b"PK\x05\x06")
    if at < 0:
        raise ValueError("not a ZIP package: it has no end record")
    *_, count, length, start, _ = END.unpack_from(tail, at)
    locator = tail_start + at - END64_LOCATOR.size
    if locator >= 0 and (wide := read_at(file, locator, END64_LOCATOR.size)).startswith(b"PK\x06\x07"):
        *_, count, length, start = END64.unpack(read_at(file, END64_LOCATOR.unpack(wide)[2], END64.size))
    directory, found, at = read_at(file, start, length), {}, 0
    for _ in range(count):
        entry = ENTRY.unpack_from(directory, at)
        method, packed, unpacked, name_length, extra_length, comment_length, begin = (entry[i] for i in (4, 8, 9, 10, 11, 12, 16))
        at += ENTRY.size
        name = directory[at : at + name_length].decode()
        extra = directory[at + name_length : at + name_length + extra_length]
        at += name_length + extra_length + comment_length
        packed, begin = wide_values(extra, packed, unpacked, begin)
        if method == zipfile.ZIP_STORED:
            *_, local_name, local_extra = LOCAL.unpack(read_at(file, begin, LOCAL.size))
            found[name] = (begin + LOCAL.size + local_name + local_extra, packed)
    return found


def wide_values(extra: bytes, packed: int, unpacked: int, begin: int) -> tuple[int, int]:
    """A member's size and start, taken from the ZIP64 field where 32 bits don't hold them."""
    at = 0
    while at + 4 <= len(extra):
        kind, length = struct.unpack_from("<2H", extra, at)
        if kind == 1:
            values = iter(struct.unpack_from(f"<{length // 8}Q", extra, at + 4))
            unpacked = next(values) if unpacked == WIDE else unpacked
            packed = next(values) if packed == WIDE else packed
            begin = next(values) if begin == WIDE else begin
        at += 4 + length
    return packed, begin


def list_records(packages: DataFrame) -> DataFrame:
    """``package, start, length`` of every record that the packages' indexes name."""

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch["package"].to_pylist():
                files, path = open_path(name)
                with files.open_input_file(path) as file:
                    found = members(file, file.size())
                    for index, place in found.items():
                        if not index.startswith("indexes/"):
                            continue
                        archive = index.replace("indexes/", "archive/").replace(".idx", ".warc.gz")
                        lines = [line.split() for line in read_at(file, *place).decode().splitlines()]
                        starts = [found[archive][0] + int(line[1]) for line in lines]
                        yield pa.RecordBatch.from_pydict(
                            {"package": [name] * len(lines), "start": starts, "length": [int(line[2]) for line in lines]},
                            pa.schema([("package", pa.string()), ("start", pa.int64()), ("length", pa.int64())]),
                        )

    return packages.select("package").mapInArrow(locate, "package string, start long, length long")


def read_records(places: DataFrame) -> DataFrame:
    """Fetch records by range: ``page_id, url, record_type, refers_to, payload, payload_bytes, payload_digest``.

    A revisit has a null ``payload``; its size and digest are those of the
    payload it refers to.  A response's digest is computed from what was read,
    and must agree with the recorded one.
    """

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, file = None, None
        for whole in batches:
            for at in range(0, whole.num_rows, RECORDS_AT_ONCE):
                rows = []
                for place in whole.slice(at, RECORDS_AT_ONCE).to_pylist():
                    if place["package"] != name:
                        name = place["package"]
                        files, path = open_path(name)
                        file = files.open_input_file(path)
                    rows.append(page_of(gzip.decompress(read_at(file, place["start"], place["length"]))))
                yield pa.RecordBatch.from_pylist(rows, PAGE)

    return places.mapInArrow(
        fetch,
        "page_id long, url string, record_type string, refers_to long, payload binary, payload_bytes long, payload_digest string",
    )


def page_of(record: bytes) -> dict:
    headers, payload = parse_record(record)
    response = headers["WARC-Type"] == "response"
    digest = headers["WARC-Payload-Digest"].removeprefix("sha256:")
    if response and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"the payload of {headers['WARC-Record-ID']} does not match its digest")
    number = lambda name: int(headers[name].removeprefix("<urn:page:").removesuffix(">"))
    return {
        "page_id": number("WARC-Record-ID"),
        "url": headers["WARC-Target-URI"],
        "record_type": headers["WARC-Type"],
        "refers_to": None if response else number("WARC-Refers-To"),
        "payload": payload if response else None,
        "payload_bytes": int(headers["WARC-Payload-Length"]),
        "payload_digest": digest,
    }


PAGE = pa.schema([
    ("page_id", pa.int64()),
    ("url", pa.string()),
    ("record_type", pa.string()),
    ("refers_to", pa.int64()),
    ("payload", pa.binary()),
    ("payload_bytes", pa.int64()),
    ("payload_digest", pa.string()),
])


def archive_pages(pages: DataFrame) -> DataFrame:
    """Write ``pages`` (``page_id, url, html``) to packages in the shared folder and read all records back."""
    folder = new_folder(pages.sparkSession, "packages")
    packages = keep(write_packages(mark_revisits(pages), folder), "package-list")
    return read_records(list_records(packages))
