"""Archives: exact round trip, revisits, ZIP64 directories, range reads."""

import base64
import gzip
import hashlib
import io
import json
import os
import struct
import zipfile
from unittest import mock

import pyarrow as pa

from usagelens.llm.web_archive import read_archives, stored_members, write_archives

SCHEMA = "page_id long, url string, html string"


def test_round_trip(spark):
    rows = [(1, "http://a/", "x"), (2, None, "x"), (3, "http://c/\r\nX: y", "é\r\n\r\n𝄞"), (4, "http://d/", None), (5, "u", ""), (6, "u", "z" * 3_000_000), (9, "u", "x")]
    found = {int(r["page"]): r for r in read_archives(write_archives(spark.createDataFrame(rows, SCHEMA))).collect()}
    assert found.keys() == {r[0] for r in rows}
    responses = {}
    for page, _, html in rows:
        responses[html or ""] = max(page, responses.get(html or "", 0))
    for page, _, html in rows:
        payload, newest = (html or "").encode(), responses[html or ""]
        row = found[page]
        assert row["payload_bytes"] == len(payload)
        assert row["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (row["record_type"], row["refers_to"]) == (("response", None) if page == newest else ("revisit", str(newest)))
        assert row["payload"] == ((html or "") if page == newest else None)


def test_short_payloads_and_odd_rows(spark):
    rows = [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "long enough"), (4, "u", "long enough"), (4, "u", "long enough"), (None, "u", "ab")]
    found = read_archives(write_archives(spark.createDataFrame(rows, SCHEMA), shortest_revisit=5)).collect()
    kinds = sorted((r["page"] or "", r["record_type"]) for r in found)
    assert kinds == [("", "response"), ("1", "response"), ("2", "response"), ("3", "revisit"), ("4", "response"), ("4", "response")]
    assert read_archives(write_archives(spark.createDataFrame([], SCHEMA))).collect() == []


def test_directories_with_64_bit_entries():
    raw = io.BytesIO()
    # With a limit of 10 bytes the standard library writes a small file as if it were a huge one.
    with mock.patch("zipfile.ZIP64_LIMIT", 10), zipfile.ZipFile(raw, "w", allowZip64=True) as package:
        package.writestr("a.txt", "first member")
        package.writestr("b.txt", "second member")
        package.writestr("c.txt", "packed" * 50, compress_type=zipfile.ZIP_DEFLATED)
    data = raw.getvalue()
    assert b"PK\x06\x06" in data
    end = data.rfind(b"PK\x05\x06")
    data = data[: end + 10] + struct.pack("<HII", 0xFFFF, 0xFFFFFFFF, 0xFFFFFFFF) + data[end + 20 :]
    members = stored_members(pa.PythonFile(io.BytesIO(data), mode="r"))
    assert {n: data[a : a + size].decode() for n, (a, size) in members.items()} == {"a.txt": "first member", "b.txt": "second member"}


def test_packages_of_other_writers(spark, tmp_path):
    # Made-up records: a response without a length, one with a lower-case header, a resource and a revisit.
    def record(kind, name, block, *more, media="application/http; msgtype=response"):
        head = ["WARC/1.0", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:uuid:{name}>", "WARC-Date: 2024-01-01T00:00:00Z", f"Content-Type: {media}", f"Content-Length: {len(block)}", *more]
        return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"

    records = {
        "a.warc.gz": [
            record("response", "1", b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\nplain", "WARC-Target-URI: http://a/"),
            record("response", "2", b"HTTP/1.1 200 OK\r\ncontent-length: 5\r\n\r\nlower", "WARC-Target-URI: http://b/"),
        ],
        "b.warc.gz": [
            record("resource", "3", b"a file", "WARC-Target-URI: http://c/", media="text/plain"),
            record("revisit", "4", b"HTTP/1.1 200 OK\r\n\r\n", "WARC-Refers-To: <urn:uuid:1>", f"WARC-Payload-Digest: sha1:{_digest(b'plain')}"),
        ],
    }
    path = os.path.join(tmp_path, "other.wacz")
    with zipfile.ZipFile(path, "w", zipfile.ZIP_STORED) as package:
        lines = ['!meta 0 {"format": "cdxj"}']
        for name, parts in records.items():
            packed = [gzip.compress(p) for p in parts]
            for i, part in enumerate(packed):
                place = {"url": "http://a/", "offset": str(sum(map(len, packed[:i]))), "length": str(len(part)), "filename": name}
                lines.append(f"com,example)/{i} 20240101000000 {json.dumps(place)}")
            package.writestr(f"archive/{name}", b"".join(packed))
        package.writestr("indexes/index.cdx.gz", gzip.compress("\n".join(lines).encode()))
        package.writestr("datapackage.json", "{}")
    found = {r["page"]: r for r in read_archives(spark.createDataFrame([("file://" + path,)], "package string")).collect()}
    assert {p: (r["record_type"], r["payload"], r["payload_bytes"]) for p, r in found.items()} == {
        "urn:uuid:1": ("response", "plain", 5),
        "urn:uuid:2": ("response", "lower", 5),
        "urn:uuid:3": ("resource", "a file", 6),
        "urn:uuid:4": ("revisit", None, None),
    }
    assert found["urn:uuid:4"]["refers_to"] == "urn:uuid:1"
    assert found["urn:uuid:4"]["payload_digest"] == found["urn:uuid:1"]["payload_digest"] == _digest(b"plain")


def _digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()
