"""Converts legacy ARC web archives to WARC.

An ARC file is a chain of records, each a header line and as many bytes as the
line declares.  A ``filedesc`` record states the version of the lines after it:
version 1 has URL, IP address, date, type and length; version 2 adds a result
code, checksum, location, offset and file name before the length.

The WARC records get what ARC lacks: an identifier made from the record's file
and position, an ISO timestamp, a type, and the SHA-256 digest of the payload
(the HTTP body).  A payload of at least ``MIN_REVISIT_BYTES`` bytes is stored
once; its later copies become revisit records that refer to the first.

Archives are read whole, one file at a time, so a file has to fit into a task;
files written here hold about ``FILE_BYTES`` of payload, or one longer record.
Damaged files are common.  Their records up to the damage count as usual; then
comes one record that has only ``fault``, which says where reading ended and why.
Such records are not converted.  Records
are written by Spark's own text writer: the blank lines that end a WARC record
are its line separator, and failed or repeated tasks leave no partial files.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from portfolake.llm.tables import kept

MIN_REVISIT_BYTES = 100
RECORDS_PER_FILE = 4000
FILE_BYTES = 256_000_000
#: Payload that is handed over to Spark at a time, about.
BATCH_BYTES = 16_000_000
RECORD_END = "\r\n\r\n"
#: Fields after the URL in the header line, by version.
ARC_FIELDS = {
    "1": ("ip", "date", "mime", "length"),
    "2": ("ip", "date", "mime", "result", "checksum", "location", "offset", "filename", "length"),
}
REVISIT_PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
ARC_SCHEMA = pa.schema(
    [
        ("record_id", pa.string()),
        ("url", pa.string()),
        ("ip", pa.string()),
        ("date", pa.string()),
        ("mime", pa.string()),
        ("http_head", pa.binary()),
        ("payload", pa.binary()),
        ("payload_digest", pa.string()),
        ("payload_bytes", pa.int64()),
        ("fault", pa.string()),
    ]
)
WARC_SCHEMA = pa.schema(
    [
        ("record_id", pa.string()),
        ("record_type", pa.string()),
        ("refers_to", pa.string()),
        ("url", pa.string()),
        ("date", pa.string()),
        ("http_head", pa.binary()),
        ("payload", pa.binary()),
        ("payload_digest", pa.string()),
        ("payload_bytes", pa.int64()),
        ("fault", pa.string()),
    ]
)


def unzipped(data: bytes) -> tuple[bytes, bool]:
    """The bytes of all gzip members in ``data`` up to a damaged one, and whether there is none.

    A member that is cut off counts as far as it goes.  One with other damage
    doesn't, as nothing tells where its bytes began to be wrong.  Data that isn't
    compressed is returned as it is.
    """
    parts, whole = [], True
    while whole and data[:2] == b"\x1f\x8b":
        member = zlib.decompressobj(wbits=31)
        try:
            parts.append(member.decompress(data))
            whole = member.eof
        except zlib.error:
            parts.append(b"")
            whole = False
        data = member.unused_data
    return (b"".join(parts), whole) if parts else (data, True)


def split_http(content: bytes) -> tuple[bytes, bytes]:
    """The HTTP header with the blank line that ends it, if there is one, and the body."""
    if content.startswith(b"HTTP/"):
        ends = [(at + len(end), at) for end in (b"\r\n\r\n", b"\n\n") if (at := content.find(end)) >= 0]
        if ends:
            cut = min(ends, key=lambda x: x[1])[0]
            return content[:cut], content[cut:]
    return b"", content


def content_of(data: bytes, start: int, length: int) -> bytes:
    """The ``length`` bytes from ``start``, all of which have to be there."""
    if not 0 <= length <= len(data) - start:
        raise ValueError(f"{length} bytes declared, {len(data) - start} left")
    return data[start : start + length]


def arc_records(data: bytes, name: str) -> Iterator[dict]:
    """The records of an ARC file; ``filedesc`` records only set the version."""
    (data, whole), at, fields = unzipped(data), 0, ARC_FIELDS["1"]
    while at < len(data):
        if data[at : at + 1] in b"\r\n":
            at += 1
            continue
        end = data.index(b"\n", at)
        line = data[at:end].decode("utf-8", "replace").rstrip("\r")
        if line.startswith("filedesc://"):
            length = int(line.rsplit(" ", 1)[1])
            fields = ARC_FIELDS[content_of(data, end + 1, length)[:1].decode()]
        else:
            url, *values = line.rsplit(" ", len(fields))
            header = dict(zip(fields, values))
            length = int(header["length"])
            head, payload = split_http(content_of(data, end + 1, length))
            yield {
                "record_id": str(uuid.UUID(bytes=hashlib.sha256(f"{name} {at}".encode()).digest()[:16])),
                "url": url,
                "ip": header["ip"],
                "date": header["date"],
                "mime": header["mime"],
                "http_head": head,
                "payload": payload,
                "payload_digest": hashlib.sha256(payload).hexdigest(),
                "payload_bytes": len(payload),
            }
        at = end + 1 + length
    if not whole:
        raise ValueError("damaged compression")


def warc_records(data: bytes, name: str) -> Iterator[dict]:
    """The records of a WARC file.  Digest and size are those of the stored payload, or what a revisit declares."""
    (data, whole), at = unzipped(data), 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        lines = data[at:end].decode("utf-8", "replace").split("\r\n")
        header = dict(line.split(": ", 1) for line in lines[1:])
        length = int(header["Content-Length"])
        head, payload = split_http(content_of(data, end + 4, length))
        revisit = header["WARC-Type"] == "revisit"
        yield {
            "record_id": header["WARC-Record-ID"][10:-1],
            "record_type": header["WARC-Type"],
            "refers_to": header["WARC-Refers-To"][10:-1] if revisit else None,
            "url": header.get("WARC-Target-URI"),
            "date": header["WARC-Date"],
            "http_head": head,
            "payload": payload,
            "payload_digest": header["WARC-Payload-Digest"][7:] if revisit else hashlib.sha256(payload).hexdigest(),
            "payload_bytes": int(header["Payload-Length"]) if revisit else len(payload),
        }
        at = end + 4 + length + 4
    if not whole:
        raise ValueError("damaged compression")


def _read(spark: SparkSession, folder: str, parse: Callable, schema: pa.Schema, columns: list[str] | None) -> DataFrame:
    schema = pa.schema([f for f in schema if columns is None or f.name in columns])
    types = {pa.string(): "string", pa.binary(): "binary", pa.int64(): "bigint"}

    def readable(data: bytes, name: str) -> Iterator[dict]:
        try:
            yield from parse(data, name)
        except (ValueError, LookupError) as e:
            yield {"fault": f"{name}: {e}"}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                rows, size = [], 0
                for r in readable(batch["content"][i].as_py(), batch["path"][i].as_py()):
                    rows.append({f.name: r.get(f.name) for f in schema})
                    size += r.get("payload_bytes") or 0
                    if size >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    return files.select("path", "content").mapInArrow(run, ", ".join(f"{f.name} {types[f.type]}" for f in schema))


def read_arc(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    """The records of all ARC files below ``folder``, compressed or not; all columns or those named."""
    return _read(spark, folder, arc_records, ARC_SCHEMA, columns)


def read_warc(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    """The records of all WARC files below ``folder``, compressed or not; all columns or those named."""
    return _read(spark, folder, warc_records, WARC_SCHEMA, columns)


def _warc_record(revisit: Column) -> Column:
    """The bytes of a record without the blank lines that end it."""
    http = F.octet_length("http_head") > 0
    content = F.concat(F.col("http_head"), F.when(revisit, F.lit(b"")).otherwise(F.col("payload")))

    def field(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))

    kind = F.when(revisit, "revisit").when(http, "response").otherwise("resource")
    stamp = F.regexp_replace("date", r"^(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d).*$", "$1-$2-$3T$4:$5:$6Z")
    header = F.concat(
        F.lit("WARC/1.0\r\n"),
        field("WARC-Type", kind),
        field("WARC-Record-ID", F.concat(F.lit("<urn:uuid:"), "record_id", F.lit(">"))),
        field("WARC-Date", stamp),
        field("WARC-Target-URI", F.col("url")),
        field("WARC-IP-Address", F.col("ip")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "payload_digest")),
        F.when(
            revisit,
            F.concat(
                field("WARC-Profile", F.lit(REVISIT_PROFILE)),
                field("WARC-Refers-To", F.concat(F.lit("<urn:uuid:"), "refers_to", F.lit(">"))),
                field("Payload-Length", F.col("payload_bytes").cast("string")),
            ),
        ).otherwise(""),
        field("Content-Type", F.when(http, "application/http; msgtype=response").otherwise(F.col("mime"))),
        field("Content-Length", F.octet_length(content).cast("string")),
        F.lit("\r\n"),
    )
    return F.concat(F.encode(header, "UTF-8"), content)


def arc_to_warc(spark: SparkSession, arc_folder: str, warc_folder: str, first_by: Column | None = None) -> None:
    """Writes every record of the ARC files below ``arc_folder`` as gzip-compressed WARC files to ``warc_folder``.

    ``first_by`` orders records with equal payloads, of which the first is
    stored; by default the oldest.  It may use all columns of ``read_arc`` but the payload.
    """
    small = [f.name for f in ARC_SCHEMA if f.name not in ("payload", "fault")]
    order = F.struct(F.col("date") if first_by is None else first_by, F.col("record_id"))
    long = read_arc(spark, arc_folder, small).filter(F.col("payload_bytes") >= MIN_REVISIT_BYTES)
    long = kept(long.select("record_id", "payload_digest", "payload_bytes", order.alias("place")), "archive-payloads")
    firsts = long.groupBy("payload_digest").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("copies"))
    revisits = long.join(firsts.filter("copies > 1"), "payload_digest").filter("place > first")
    revisits = kept(revisits.select("record_id", F.col("first.record_id").alias("refers_to")), "archive-revisits")
    mean = long.agg(F.avg("payload_bytes")).first()[0] or 1
    records = read_arc(spark, arc_folder).filter("fault IS NULL").join(revisits, "record_id", "left")
    written = records.select(_warc_record(F.col("refers_to").isNotNull()).cast("string").alias("value"))
    written.write.option("lineSep", RECORD_END).option("compression", "gzip").option(
        "maxRecordsPerFile", max(1, min(RECORDS_PER_FILE, int(FILE_BYTES / mean)))
    ).text(warc_folder)
