"""Convert legacy ARC archives to WARC, and write and read WARC archives.

ARC files start with a version block that names the fields of every record's
header line; each record's content has the length its header declares.  WARC
needs what ARC lacks, so it is derived: record ids from the content and place of
a record (the same archive always gives the same ids), ISO timestamps, record
types, and SHA-1 digests.  Repeated payloads become revisit records.

Archives are read as (path, content) rows, as Spark's binaryFile source gives
them, and written by Spark's text writer: a WARC record ends with two empty
lines, which serve as the writer's line separator.

Defined results for odd rows: a file without content, or with no header line in it,
gives no records; an empty payload is stored like any other; very long records are
read one at a time; an empty table gives archives without records.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator
from functools import cache
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.llm.common import small_side, written

#: Field names per ARC version, for archives whose version block does not list them.
ARC_FIELDS = {
    "1": "URL IP-address Archive-date Content-type Archive-length",
    "2": "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length",
}
#: Payloads below this size are always stored.
LEAST_REVISIT_BYTES = 1000
RECORD_END = "\r\n\r\n"
#: Records in one file at most, as readers get each file whole.
RECORDS_PER_FILE = 5_000
_BATCH = 500

_RECORD = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("uri", pa.string()), ("ip", pa.string()),
                     ("date", pa.string()), ("content_type", pa.string()), ("http_head", pa.binary()),
                     ("http_headers", pa.map_(pa.string(), pa.string())), ("payload", pa.binary()),
                     ("payload_bytes", pa.int64()), ("payload_sha1", pa.string()), ("refers_to", pa.string())])
RECORD_DDL = ("record_id string, record_type string, uri string, ip string, date string, content_type string, "
              "http_head binary, http_headers map<string,string>, payload binary, payload_bytes long, payload_sha1 string, "
              "refers_to string")


def _opened(content: bytes) -> BinaryIO:
    """An archive as a stream, so that a compressed one is never held unpacked."""
    return gzip.open(io.BytesIO(content)) if content[:2] == b"\x1f\x8b" else io.BytesIO(content)


def _http_parts(block: bytes) -> tuple[bytes, dict[str, str], bytes]:
    """Head, header fields by lower-case name, and body of an HTTP response; other content is all body."""
    if not block.startswith(b"HTTP/"):
        return b"", {}, block
    end = re.search(rb"\r?\n\r?\n", block)
    head, body = (block[:end.start()], block[end.end():]) if end else (block, b"")
    fields = (line.partition(":") for line in head.decode("latin-1").splitlines()[1:])
    return head, {name.strip().lower(): value.strip() for name, _, value in fields}, body


def _iso_date(digits: str) -> str:
    """ARC dates are digits down to the second, sometimes fewer."""
    d = (re.sub(r"\D", "", digits) + "00000101000000"[len(re.sub(r"\D", "", digits)):])[:14]
    return f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z"


#: What a field of an ARC header line can hold.  Addresses and content types may hold spaces.
_FIELD_PATTERNS = {"URL": ".*", "IP-address": r"[\da-fA-F.:]+", "Archive-date": r"\d+", "Content-type": ".*?", "Archive-length": r"\d+"}


@cache
def _header_pattern(fields: tuple[str, ...]) -> re.Pattern:
    return re.compile(" ".join(f"({_FIELD_PATTERNS.get(name, '[^ ]*')})" for name in fields))


def parse_arc(path: str, content: bytes) -> Iterator[dict]:
    """The records of one ARC file as WARC records.  Lines that are no header are passed over to the next that is."""
    stream, fields = _opened(content), tuple(ARC_FIELDS["1"].split())
    at = 0
    while line := stream.readline():
        text = line.decode("utf-8", "replace").rstrip("\r\n")
        size = text.rpartition(" ")[2]
        if text.startswith("filedesc:") and size.isdigit():
            lines = stream.read(int(size)).decode("utf-8", "replace").splitlines()
            version = lines[0].split(" ")[0] if lines else "1"
            named = lines[1].split(" ") if len(lines) > 1 else []
            fields = tuple(named if "Archive-length" in named else ARC_FIELDS.get(version, ARC_FIELDS["1"]).split())
        elif found := _header_pattern(fields).fullmatch(text):
            named = dict(zip(fields, found.groups()))
            head, headers, payload = _http_parts(stream.read(int(size)))
            digest = hashlib.sha1(payload).hexdigest()
            date = _iso_date(named["Archive-date"])
            yield {"record_id": f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{path} {at} {named['URL']} {date} {digest}')}",
                   "record_type": "response" if head else "resource", "uri": named["URL"], "ip": named["IP-address"],
                   "date": date, "content_type": named["Content-type"], "http_head": head, "http_headers": headers,
                   "payload": payload, "payload_bytes": len(payload), "payload_sha1": digest, "refers_to": None}
        at = stream.tell()


def _records(files: DataFrame, parse) -> DataFrame:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0), batch.column(1)):
                held = []
                for record in parse(path.as_py(), content.as_py()):
                    held.append(record)
                    if len(held) == _BATCH:
                        yield pa.RecordBatch.from_pylist(held, _RECORD)
                        held = []
                if held:
                    yield pa.RecordBatch.from_pylist(held, _RECORD)

    return files.where("content is not null").select("path", "content").mapInArrow(read, RECORD_DDL)


def arc_records(files: DataFrame) -> DataFrame:
    """The records of ARC files (path, content; gzipped or not) in the columns of RECORD_DDL."""
    return _records(files, parse_arc)


def mark_revisits(records: DataFrame, order: str, least_bytes: int = LEAST_REVISIT_BYTES) -> DataFrame:
    """Of response records with equal payloads, keep the one with the largest value of column order; others revisit it.

    Payloads under least_bytes are all kept.
    """
    able = (F.col("record_type") == "response") & (F.col("payload_bytes") >= least_bytes)
    groups = records.where(able).groupBy(F.col("payload_sha1").alias("copy_sha1")) \
        .agg(F.max(F.struct(order, "record_id")).alias("first"), F.count(F.lit(1)).alias("n"))
    repeated = small_side(written(groups.where("n > 1").select("copy_sha1", F.col("first.record_id").alias("first_id")),
                                  "repeated_payloads"))
    joined = records.join(repeated, able & (F.col("payload_sha1") == F.col("copy_sha1")), "left")
    again = F.col("first_id").isNotNull() & (F.col("first_id") != F.col("record_id"))
    return joined.withColumn("record_type", F.when(again, "revisit").otherwise(F.col("record_type"))) \
        .withColumn("refers_to", F.when(again, F.col("first_id"))).drop("copy_sha1", "first_id")


def _render(record: dict) -> bytes:
    """A WARC record without its closing empty lines."""
    digest = base64.b32encode(bytes.fromhex(record["payload_sha1"])).decode()
    kind, head = record["record_type"], record["http_head"]
    body = b"" if kind == "revisit" else record["payload"]
    block = head + b"\r\n\r\n" + body if head else body
    fields = [("WARC-Type", kind), ("WARC-Record-ID", f"<{record['record_id']}>"), ("WARC-Date", record["date"]),
              ("WARC-Target-URI", record["uri"]), ("WARC-IP-Address", record["ip"]),
              ("WARC-Payload-Digest", f"sha1:{digest}"),
              ("WARC-Block-Digest", f"sha1:{base64.b32encode(hashlib.sha1(block).digest()).decode()}")]
    if kind == "revisit":
        fields += [("WARC-Refers-To", f"<{record['refers_to']}>"),
                   ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    fields += [("X-Payload-Length", str(record["payload_bytes"])),
               ("Content-Type", "application/http; msgtype=response" if head else record["content_type"]),
               ("Content-Length", str(len(block)))]
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields if v).encode() + b"\r\n" + block


def write_warc(records: DataFrame, path: str, compression: str = "gzip", per_file: int = RECORDS_PER_FILE) -> None:
    """Write records (columns of RECORD_DDL) as WARC files of up to per_file records under a new folder."""
    names = _RECORD.names

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"record": pa.array([_render(r) for r in batch.to_pylist()], pa.binary())})

    records.select(*names).drop("http_headers").mapInArrow(render, "record binary") \
        .select(F.col("record").cast("string")).write.option("maxRecordsPerFile", per_file).text(path, compression=compression, lineSep=RECORD_END)


def parse_warc(path: str, content: bytes) -> Iterator[dict]:
    """The records of one WARC file.  A record that ends early or has another block digest raises an error."""
    stream = _opened(content)
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"{path}: no WARC record at byte {stream.tell() - len(line)}")
        fields = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.strip().lower()] = value.strip()
        size = int(fields["content-length"])
        block = stream.read(size)
        said = fields.get("warc-block-digest")
        if len(block) < size or said and said != f"sha1:{base64.b32encode(hashlib.sha1(block).digest()).decode()}":
            raise ValueError(f"{path}: damaged record {fields.get('warc-record-id')}")
        head, headers, payload = _http_parts(block)
        digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
        yield {"record_id": fields["warc-record-id"].strip("<>"), "record_type": fields["warc-type"],
               "uri": fields.get("warc-target-uri"), "ip": fields.get("warc-ip-address"), "date": fields.get("warc-date"),
               "content_type": fields.get("content-type"), "http_head": head, "http_headers": headers, "payload": payload,
               "payload_bytes": int(fields.get("x-payload-length", len(payload))),
               "payload_sha1": base64.b32decode(digest).hex() if digest else hashlib.sha1(payload).hexdigest(),
               "refers_to": fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None}


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of all WARC files in a folder, in the columns of RECORD_DDL."""
    return _records(spark.read.format("binaryFile").load(path), parse_warc)
