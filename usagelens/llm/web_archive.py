"""Web archives: WARC records inside ZIP packages, written and range-read in tasks.

A package is a ZIP file whose members are stored, not compressed: a WARC file
of separately compressed records and an index of their places. A reader takes
the ZIP's central directory (the ZIP64 one for large packages), finds both
members and reads records by their byte ranges; nothing is unpacked to disk.

Of pages with equal payloads one is written in full, as a response; the others
are short revisit records that point to it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import posixpath
import struct
import uuid
import zipfile
import zlib
from collections.abc import Callable, Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelens.llm.tables import joined_by_id, saved
from usagelens.sources.storage import qualified, shared_work_dir

RECORDS, INDEX = "archive/pages.warc.gz", "indexes/index.cdxj"
INDEX_ENDINGS = (".cdxj", ".cdx", ".cdx.gz", ".cdxj.gz")
PACKAGE_BYTES = 256 << 20
READ_BYTES = 8 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    """SHA-1 in base32, as WARC headers carry it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page: str | None, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One WARC record of a page; a revisit of ``refers_to``, without the payload, if that is given."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    headers = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page is None else page}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {' '.join((url or '').split())}",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        headers += [f"WARC-Profile: {REVISIT_PROFILE}", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(raw: bytes) -> tuple[dict[str, str], bytes]:
    """(headers by lower-case name, block) of a WARC record."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    lines = head.decode("utf-8").split("\r\n")
    if not lines[0].startswith("WARC/"):
        raise ValueError("not a WARC record")
    headers = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}
    return headers, rest[: int(headers["content-length"])]


def _compressed(record: bytes) -> bytes:
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    return pack.compress(record) + pack.flush()


def _write(folder: str, date: str) -> Callable:
    """(page, url, html, refers_to) batches to packages; yields their paths."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(folder)
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        row = next(rows, None)
        while row is not None:
            # A name of its own for each attempt: only those of finished tasks are listed.
            name, index, at = f"{uuid.uuid4().hex}.wacz", [], 0
            with system.open_output_stream(posixpath.join(root, name)) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
                with package.open(RECORDS, "w", force_zip64=True) as member:
                    while row is not None and at < PACKAGE_BYTES:
                        page, url, html, refers_to = row
                        record = _compressed(warc_record(page, url, (html or "").encode("utf-8", "surrogatepass"), refers_to, date))
                        member.write(record)
                        index.append(json.dumps({"offset": at, "length": len(record)}))
                        at += len(record)
                        row = next(rows, None)
                package.writestr(INDEX, "\n".join(index))
            yield pa.RecordBatch.from_arrays([pa.array([posixpath.join(folder, name)])], ["package"])

    return run


def stored_members(file: pa.NativeFile) -> dict[str, tuple[int, int]]:
    """(first byte, length) of every stored member of a ZIP file, from its central directory."""
    size = file.size()
    tail_at = max(0, size - 65_557 - 20)
    file.seek(tail_at)
    tail = file.read()
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("no end of a ZIP directory")
    entries, length, begin = struct.unpack_from("<HII", tail, end + 10)
    if entries == 0xFFFF or 0xFFFFFFFF in (length, begin):
        locator = tail.rfind(b"PK\x06\x07", 0, end)
        (at,) = struct.unpack_from("<Q", tail, locator + 8)
        file.seek(at)
        entries, length, begin = struct.unpack_from("<QQQ", file.read(56), 32)
    file.seek(begin)
    directory, at, found = file.read(length), 0, {}
    for _ in range(entries):
        method, packed, unpacked, names, extras, notes, offset = struct.unpack_from("<10xH8xIIHHH8xI", directory, at)
        name = directory[at + 46 : at + 46 + names].decode("utf-8")
        extra, to = at + 46 + names, at + 46 + names + extras
        while extra + 4 <= to:
            kind, width = struct.unpack_from("<HH", directory, extra)
            if kind == 1:  # the 64-bit values stand for those that are all ones, in this order
                wide = iter(struct.unpack_from(f"<{width // 8}Q", directory, extra + 4))
                unpacked = next(wide) if unpacked == 0xFFFFFFFF else unpacked
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                offset = next(wide) if offset == 0xFFFFFFFF else offset
            extra += 4 + width
        at = to + notes
        if method == 0:
            file.seek(offset + 26)
            own_name, own_extra = struct.unpack("<HH", file.read(4))
            found[name] = offset + 30 + own_name + own_extra, packed
    return found


def index_places(index: bytes) -> dict[str | None, list[tuple[int, int]]]:
    """(offset, length) of the records that an index lists, in order, by the name
    of their archive file (None where a line doesn't name one).

    A line is a JSON object, usually after a sort key and a date. An index may be
    compressed; lines that begin with ``!`` describe the index. Numbers may be text.
    """
    if index[:2] == b"\x1f\x8b":
        index = gzip.decompress(index)
    places: dict[str | None, set[tuple[int, int]]] = {}
    for line in index.splitlines():
        begin = line.find(b"{")
        if begin >= 0 and not line.startswith(b"!"):
            entry = json.loads(line[begin:])
            places.setdefault(entry.get("filename"), set()).add((int(entry["offset"]), int(entry["length"])))
    return {name: sorted(found) for name, found in places.items()}


def read_records(file: pa.NativeFile) -> Iterator[tuple[dict[str, str], bytes]]:
    """All records that the indexes of a package list, by their byte ranges; neighbours are read together."""
    members = stored_members(file)
    archives = {posixpath.basename(name): at for name, (at, _) in members.items() if name.startswith("archive/")}
    for name, (at, length) in members.items():
        if not name.startswith("indexes/") or not name.endswith(INDEX_ENDINGS):
            continue
        file.seek(at)
        for archive, places in index_places(file.read(length)).items():
            if archive is None and len(archives) != 1:
                raise ValueError(f"{name} doesn't say which archive file holds its records")
            begin = archives[posixpath.basename(archive)] if archive is not None else next(iter(archives.values()))
            yield from _records_at(file, begin, places)


def _records_at(file: pa.NativeFile, begin: int, places: list[tuple[int, int]]) -> Iterator[tuple[dict[str, str], bytes]]:
    first = 0
    while first < len(places):
        last = first + 1
        while last < len(places) and sum(places[last]) - places[first][0] <= READ_BYTES:
            last += 1
        file.seek(begin + places[first][0])
        data = file.read(sum(places[last - 1]) - places[first][0])
        for offset, size in places[first:last]:
            offset -= places[first][0]
            record = data[offset : offset + size]
            yield parse_record(zlib.decompress(record, 31) if record[:2] == b"\x1f\x8b" else record)
        first = last


def http_payload(block: bytes) -> tuple[bytes, int | None]:
    """(payload, length its header gives or None) of an HTTP response."""
    head, _, payload = block.partition(b"\r\n\r\n")
    for line in head.split(b"\r\n")[1:]:
        name, _, value = line.partition(b":")
        if name.strip().lower() == b"content-length" and value.strip().isdigit():
            return payload, int(value)
    return payload, None


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def page(uri: str | None) -> str | None:
        return (uri or "").strip("<>").removeprefix("urn:page:") or None

    names = ["page", "url", "record_type", "payload_digest", "payload_bytes", "refers_to", "payload"]
    for batch in batches:
        for path in batch.column(0).to_pylist():
            system, name = fs.FileSystem.from_uri(path)
            with system.open_input_file(name) as file:
                rows, held = [], 0
                for headers, block in read_records(file):
                    kind = headers["warc-type"]
                    http = headers.get("content-type", "").startswith("application/http")
                    payload, length = http_payload(block) if http else (block, None)
                    digest = headers.get("warc-payload-digest")
                    if kind != "revisit":
                        length = len(payload)
                        own = f"sha1:{payload_digest(payload)}"
                        if kind == "response" and digest and digest.startswith("sha1:") and digest != own:
                            raise ValueError(f"damaged record {headers['warc-record-id']} in {path}")
                        digest = digest or own
                    text = payload.decode("utf-8", "replace") if kind != "revisit" else None
                    rows.append((page(headers["warc-record-id"]), headers.get("warc-target-uri"), kind, digest and digest.removeprefix("sha1:"), length, page(headers.get("warc-refers-to")), text))
                    held += len(payload)
                    if held > READ_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _TYPES)], names)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _TYPES)], names)


_TYPES = [pa.string(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.string()]


def write_archives(
    pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html", shortest_revisit: int = 0
) -> DataFrame:
    """Write all pages to packages below the shared checkpoint folder; returns their paths (``package``).

    Of pages with equal payloads of at least ``shortest_revisit`` bytes, the one
    with the largest id is a response and the others revisit it. A null payload
    is empty; a page without an id is always a response. Rows that repeat the
    largest id are responses too.
    """
    spark = pages.sparkSession
    own = pages.select(
        F.col(id_column).alias("id"),
        F.col(url_column).cast("string").alias("url"),
        F.coalesce(F.col(html_column), F.lit("")).alias("html"),
    )
    payload = F.col("html").cast("binary")
    digests = saved(own.select("id", F.sha1(payload).alias("digest"), F.octet_length("html").alias("bytes")))
    newest = digests.groupBy("digest").agg(F.max("id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = saved(
        digests.where(F.col("bytes") >= shortest_revisit)
        .join(newest, "digest")
        .where("id < refers_to")
        .groupBy("id")
        .agg(F.max("refers_to").alias("refers_to"))
    )
    folder = qualified(spark, shared_work_dir(spark, "packages"))
    system, root = fs.FileSystem.from_uri(folder)
    system.create_dir(root, recursive=True)
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = joined_by_id(own, revisits, "id").select(
        F.col("id").cast("string"), "url", "html", F.col("refers_to").cast("string")
    )
    return saved(rows.mapInArrow(_write(folder, date), "package string"))


def read_archives(packages: DataFrame) -> DataFrame:
    """One row for each record of the packages: ``page``, ``url``, ``record_type``,
    ``payload_digest`` and ``payload_bytes`` of the full payload, ``refers_to``
    (null for responses) and ``payload`` (null for revisits).

    Packages of other writers are read too: records of any type, several archive
    files, and full or compressed index lines. ``page`` is then the record's id,
    and a revisit whose header gives no length has null ``payload_bytes``.
    """
    tasks = max(1, packages.count())
    return packages.select("package").repartition(tasks).mapInArrow(
        _read,
        "page string, url string, record_type string, payload_digest string, payload_bytes long, refers_to string, payload string",
    )
