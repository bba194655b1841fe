"""ARC parsing by version, conversion, and an exact round trip through WARC files."""

import gzip
import hashlib

import pytest

from chainlens.llm import archives
from chainlens.session import work_dir


def _arc(version, records, fields=None):
    lines = f"{version} 0 somebody\n{fields or archives.ARC_FIELDS[version]}\n\n".encode()
    out = f"filedesc://a.arc 0.0.0.0 19990102030405 text/plain {len(lines)}\n".encode() + lines
    for url, date, block in records:
        more = " 200 - - 0 a.arc" if version == "2" else ""
        out += f"{url} 1.2.3.4 {date} text/html{more} {len(block)}\n".encode() + block + b"\n"
    return out


HTTP = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\nX-Order: %d\r\n\r\n"


def test_versions_dates_and_damaged_lines():
    body = b"line\n\r\n\r\nhttp://x 1.2.3.4 1999 text/html 3\n"
    for version in "12":
        data = _arc(version, [("http://a/", "19990102030405", HTTP % 1 + body), ("dns:a", "1999", b"10.0.0.1")])
        data = data.replace(b"dns:a 1.2", b"not a header\ndns:a 1.2")
        for content in (data, gzip.compress(data)):
            first, second = archives.parse_arc("a.arc", content)
            assert first["payload"] == body and first["record_type"] == "response" and first["date"] == "1999-01-02T03:04:05Z"
            assert first["payload_sha1"] == hashlib.sha1(body).hexdigest()
            assert second["record_type"] == "resource" and second["date"] == "1999-01-01T00:00:00Z"
            assert second["payload"] == b"10.0.0.1"
            assert first["record_id"] == next(archives.parse_arc("a.arc", data))["record_id"]


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_round_trip(spark, compression):
    big = bytes(range(256)) * 5 + "é".encode()
    bodies = [b"", b"small", b"small", big, big, b"WARC/1.1\r\n\r\n" + big, big[:-1] + b"\r\n\r\n"]
    files = [("one", _arc("1", [(f"http://h/{i}", "2001", HTTP % i + b) for i, b in enumerate(bodies)])), ("none", None),
             ("empty", b"")]
    table = spark.createDataFrame(files, "path string, content binary")
    records = archives.arc_records(table).selectExpr("*", "cast(http_headers['x-order'] as int) as place")
    path = work_dir(spark, "warc_test")
    archives.write_warc(archives.mark_revisits(records, "place"), path, compression)
    back = {int(r.http_headers["x-order"]): r for r in archives.read_warc(spark, path).collect()}
    assert sorted(back) == list(range(len(bodies)))
    for i, body in enumerate(bodies):
        assert (back[i].payload_bytes, back[i].payload_sha1) == (len(body), hashlib.sha1(body).hexdigest())
        if i == 3:
            assert (back[i].record_type, back[i].refers_to, back[i].payload) == ("revisit", back[4].record_id, b"")
        else:
            assert (back[i].record_type, back[i].refers_to, back[i].payload) == ("response", None, body)


def test_damage_is_reported():
    data = b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <a>\r\nContent-Length: 9\r\n\r\nshort"
    with pytest.raises(ValueError, match="damaged record"):
        list(archives.parse_warc("f", data))


def test_addresses_and_types_with_spaces():
    # Made-up headers as crawlers wrote them, and text that only looks like one.
    for version in "12":
        data = _arc(version, [("http://a/my file 1.html", "19990102030405", b"first"), ("http://b/", "1999", b"second")])
        data = data.replace(b"http://b/", b"see http://c for text 5\nhttp://b/").replace(b"text/html", b"text/html; charset=utf-8")
        got = [(r["uri"], r["content_type"], r["payload"]) for r in archives.parse_arc("a.arc", data)]
        assert got == [("http://a/my file 1.html", "text/html; charset=utf-8", b"first"), ("http://b/", "text/html; charset=utf-8", b"second")]


def test_many_files_extra_columns_and_no_rows(spark):
    data = _arc("1", [(f"http://h/{i}", "2001", HTTP % i + b"x" * i) for i in range(250)])
    table = spark.createDataFrame([("a", data, "clash")], "path string, content binary, payload string")
    path = work_dir(spark, "warc_test")
    archives.write_warc(archives.arc_records(table), path, per_file=100)
    files = [sum(1 for _ in archives.parse_warc(f.path, bytes(f.content))) for f in spark.read.format("binaryFile").load(path).collect()]
    assert sum(files) == 250 and max(files) == 100
    assert sorted(r.payload_bytes for r in archives.read_warc(spark, path).collect()) == list(range(250))
    path = work_dir(spark, "warc_test")
    archives.write_warc(archives.mark_revisits(archives.arc_records(table.limit(0)), "date"), path)
    assert archives.read_warc(spark, path).count() == 0
