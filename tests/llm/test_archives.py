"""Conversion of small ARC files, written here by hand, against a plain reading of the same records."""

from __future__ import annotations

import base64
import gzip
import hashlib

from tributary.llm.archives import read_arc, read_warc, write_warc

EXTRA = {1: "", 2: " 200 - - 0 part.arc"}


def arc_record(version, url, content, length=None):
    return f"{url} 192.0.2.1 20260209080102 text/html{EXTRA[version]} {len(content) if length is None else length}\n".encode() + content + b"\n"


def arc_file(folder, name, version, records, cut=0):
    """A gzipped ARC file with one member for each record, without its last ``cut`` bytes before compression."""
    block = f"{version} 0 test\nURL IP-address Archive-date Content-type Archive-length\n".encode()
    parts = [arc_record(version, "filedesc://test.arc", block), *records]
    parts[-1] = parts[-1][:len(parts[-1]) - cut]
    folder.mkdir(exist_ok=True)
    (folder / name).write_bytes(b"".join(gzip.compress(part) for part in parts))


def response(number, payload):
    return f"HTTP/1.1 200 OK\r\nX-Sequence: {number}\r\n\r\n".encode() + payload


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def converted(spark, tmp_path, min_revisit_bytes):
    write_warc(read_arc(spark, str(tmp_path / "arc")), str(tmp_path / "warc"), min_revisit_bytes)
    return read_warc(spark, str(tmp_path / "warc")).collect()


def test_both_versions_and_repeated_payloads(spark, tmp_path):
    payloads = [b"", b"one", "zwei ü\n\n".encode(), b"one", b"", b"WARC/1.1\r\n\r\nContent-Length: 3\r\n\r\n", b"one", b"x" * 3_000_000, b"ab", b"ab"]
    for version in (1, 2):
        records = [arc_record(version, f"http://a.test/{i} b", response(i, p)) for i, p in enumerate(payloads) if i % 2 == version - 1]
        arc_file(tmp_path / "arc", f"{version}.arc.gz", version, records)
    rows = converted(spark, tmp_path, min_revisit_bytes=3)
    assert sorted(r.sequence for r in rows) == list(range(len(payloads)))
    ids = {r.sequence: r.record_id for r in rows}
    assert len(set(ids.values())) == len(ids)
    for r in rows:
        payload = payloads[r.sequence]
        holder = max(i for i, p in enumerate(payloads) if p == payload)
        revisit = len(payload) >= 3 and holder != r.sequence
        assert (r.record_type, r.refers_to) == (("revisit", str(holder)) if revisit else ("response", None))
        assert (r.payload_bytes, r.payload_digest, r.damage) == (len(payload), digest(payload), None)
        assert r.stored_digest == digest(b"" if revisit else payload)
        assert (r.uri, r.date) == (f"http://a.test/{r.sequence} b", "2026-02-09T08:01:02Z")


def test_damaged_records_are_set_aside(spark, tmp_path):
    """Deliberately damaged files: a length in letters, a short header, a missing end, an unknown version, broken compression."""
    good = [arc_record(1, f"http://a.test/{i}", response(i, b"good")) for i in range(6)]
    folder = tmp_path / "arc"
    arc_file(folder, "letters.arc.gz", 1, [good[0], arc_record(1, "http://bad.test/", b"text", "four"), good[1]])
    arc_file(folder, "short.arc.gz", 2, [b"http://bad.test/ 7\nabcdefg\n"])
    arc_file(folder, "cut.arc.gz", 1, [good[2], good[3]], cut=3)
    (folder / "version.arc.gz").write_bytes(gzip.compress(arc_record(1, "filedesc://x", b"9 0 test\n")))
    arc_file(folder, "bytes.arc.gz", 1, [good[4]])
    with open(folder / "bytes.arc.gz", "ab") as file:
        file.write(b"no gzip data")
    (folder / "empty.arc.gz").write_bytes(b"")
    rows = read_arc(spark, str(folder)).collect()
    assert sorted(r.sequence for r in rows if r.damage is None) == [0, 2, 4]
    assert [(r.sequence, r.payload) for r in rows if r.damage == "cut off"] == [(3, b"go")]
    assert sorted(r.url.split(" ")[0] for r in rows if r.damage == "unreadable header") == ["filedesc://x", "http://bad.test/", "http://bad.test/"]
    assert sorted(r.sequence for r in converted(spark, tmp_path, 0)) == [0, 2, 4]


def test_archives_without_records(spark, tmp_path):
    arc_file(tmp_path / "arc", "none.arc.gz", 1, [b""])
    assert converted(spark, tmp_path, 0) == []
