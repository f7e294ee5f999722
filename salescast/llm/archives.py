"""Converter from ARC files, the older web-archive format, to WARC.

An ARC file opens with a description of itself, which names its version; the version says
which fields each record's header line has. Records are read by their declared lengths.
The WARC records get ids, dates, types and payload digests; of captures with equal payloads
one is written in full, and the others as revisits that refer to it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from salescast.llm.common import checkpointed

#: Fields of a record's header line, by the version that the file description names.
FIELDS = {
    "1": ["uri", "ip", "date", "mime", "length"],
    "2": ["uri", "ip", "date", "mime", "status", "checksum", "location", "offset", "name", "length"],
}
#: Rows of the table of repeated payloads up to which every worker gets all of it.
MAX_BROADCAST_ROWS = 100_000
RECORDS_PER_FILE = 20_000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CAPTURE = "record_id string, uri string, ip string, date string, mime string, head binary, payload binary, payload_bytes long, digest string"
RECORD = "record_id string, type string, uri string, date string, refers_to string, digest string, head binary, payload binary"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _opened(content: bytes) -> io.BufferedIOBase:
    raw = io.BytesIO(content)
    return gzip.GzipFile(fileobj=raw) if content[:2] == b"\x1f\x8b" else raw


def _split_http(block: bytes) -> tuple[bytes, bytes]:
    """HTTP head, with the empty line that ends it, and body; other blocks are all body."""
    cut = block.find(b"\r\n\r\n") + 4
    return (block[:cut], block[cut:]) if block.startswith(b"HTTP/") and cut > 3 else (b"", block)


def arc_records(content: bytes, name: str) -> Iterator[dict]:
    """Captures of an ARC file; ``name`` makes their ids, which are the same on every reading."""
    file = _opened(content)
    version = "1"
    number = 0
    while line := file.readline():
        if not line.strip():
            continue
        values = line.decode("utf-8", "replace").rstrip("\r\n").split(" ")
        fields = FIELDS["1"] if values[0].startswith("filedesc:") and len(values) == 5 else FIELDS[version]
        if len(values) != len(fields) or not values[-1].isdigit():
            raise ValueError(f"{name}: record {number} has a damaged header line")
        record = dict(zip(fields, values, strict=True))
        block = file.read(int(record["length"]))
        if len(block) < int(record["length"]):
            raise ValueError(f"{name}: record {number} is cut short")
        number += 1
        if record["uri"].startswith("filedesc:"):
            version = block.split(b" ", 1)[0].decode()
            if version not in FIELDS:
                raise ValueError(f"{name}: unknown version {version}")
            continue
        head, payload = _split_http(block)
        when = record["date"].ljust(14, "0")
        yield {
            "record_id": f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{name}#{number}')}",
            "uri": record["uri"],
            "ip": record["ip"],
            "date": f"{when[:4]}-{when[4:6]}-{when[6:8]}T{when[8:10]}:{when[10:12]}:{when[12:14]}Z",
            "mime": record["mime"],
            "head": head,
            "payload": payload,
            "payload_bytes": len(payload),
            "digest": payload_digest(payload),
        }


def warc_records(content: bytes, name: str) -> Iterator[dict]:
    """Records of a WARC file, read by their declared lengths."""
    file = _opened(content)
    while line := file.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"{name}: a record doesn't start where it should")
        fields = {}
        while (line := file.readline()).strip():
            key, _, value = line.decode("utf-8", "replace").partition(":")
            fields[key.lower()] = value.strip()
        block = file.read(int(fields["content-length"]))
        head, payload = _split_http(block)
        yield {
            "record_id": fields["warc-record-id"].strip("<>"),
            "type": fields["warc-type"],
            "uri": fields.get("warc-target-uri"),
            "date": fields["warc-date"],
            "refers_to": fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
            "digest": fields.get("warc-payload-digest", "").removeprefix("sha1:"),
            "head": head,
            "payload": payload,
        }


def _read(spark: SparkSession, path: str, parse, schema: str) -> DataFrame:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch["path"].to_pylist(), batch["content"], strict=True):
                group: list[dict] = []
                size = 0
                for record in parse(content.as_py(), name.rsplit("/", 1)[-1]):
                    group.append(record)
                    size += len(record["payload"])
                    if size > 8_000_000 or len(group) >= 1_000:
                        yield pa.RecordBatch.from_pylist(group, kinds)
                        group, size = [], 0
                if group:
                    yield pa.RecordBatch.from_pylist(group, kinds)

    kind = {"string": pa.string(), "binary": pa.binary(), "long": pa.int64()}
    kinds = pa.schema([(name, kind[of]) for name, of in (x.split(" ") for x in schema.split(", "))])
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(rows, schema)


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """Captures in the ARC files of a folder, plain or gzipped; damaged files raise an error."""
    return _read(spark, path, arc_records, CAPTURE)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Records in the WARC files of a folder, plain or gzipped; damaged files raise an error."""
    return _read(spark, path, warc_records, RECORD)


def _field(name: str, value: Column, end: str = "") -> Column:
    return F.concat(F.lit(f"{name}: "), value, F.lit(f"{end}\r\n"))


@F.arrow_udf(BinaryType())
def _member(records: pa.Array) -> pa.Array:
    """Each record as a gzip member of its own, without the zero byte that ends it.

    A member ends with its content's length, whose last byte is zero below 16 MB; longer
    records are followed by an empty member.
    """
    found = []
    for record in records:
        member = gzip.compress(record.as_py(), 6, mtime=0)
        found.append((member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1])
    return pa.array(found, pa.binary())


def convert_archives(spark: SparkSession, source: str, target: str, preferred: Column | None = None) -> None:
    """Write the captures of the ARC files in ``source`` to gzipped WARC files in ``target``.

    Every record is a gzip member of its own, so readers can start at any of them.

    Of captures with equal payloads, the one with the highest ``preferred`` value (an expression
    over a capture's columns; by default its date) is the response, and the others revisit it.
    """
    captures = read_arc(spark, source)
    rank = F.struct((F.col("date") if preferred is None else preferred).alias("rank"), F.col("record_id").alias("id"))
    originals = captures.select("digest", rank.alias("o")).groupBy("digest").agg(F.max("o").alias("o"), F.count("*").alias("n"))
    originals = checkpointed(originals.where("n > 1").select("digest", F.col("o.id").alias("original")))
    if originals.count() <= MAX_BROADCAST_ROWS:
        originals = F.broadcast(originals)
    found = captures.join(originals, "digest", "left")
    revisit = F.coalesce(F.col("original") != F.col("record_id"), F.lit(False))
    block = F.when(revisit, F.col("head")).otherwise(F.concat("head", "payload"))
    http = F.octet_length("head") > 0
    kind = F.when(revisit, "revisit").when(http, "response").otherwise("resource")
    reference = F.concat(_field("WARC-Refers-To", F.concat(F.lit("<"), "original"), ">"), _field("WARC-Profile", F.lit(REVISIT_PROFILE)))
    header = F.concat(
        F.lit("WARC/1.1\r\n"),
        _field("WARC-Type", kind),
        _field("WARC-Record-ID", F.concat(F.lit("<"), "record_id"), ">"),
        _field("WARC-Date", F.col("date")),
        _field("WARC-Target-URI", F.col("uri")),
        _field("WARC-IP-Address", F.col("ip")),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.when(revisit, reference).otherwise(F.lit("")),
        _field("Content-Type", F.when(http, "application/http; msgtype=response").otherwise(F.col("mime"))),
        _field("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"),
    )
    record = F.concat(header.cast("binary"), block, F.lit("\r\n\r\n").cast("binary"))
    # The text writer adds the zero byte that ends each member.
    members = found.select(_member(record).cast("string").alias("value"))
    members.write.option("lineSep", "\0").option("maxRecordsPerFile", RECORDS_PER_FILE).text(target)


def archive_contents(spark: SparkSession, path: str) -> DataFrame:
    """Records of the WARC files in a folder with their full payload's size, and without the payload.

    Revisits get that size from the record that they refer to, and its HTTP head as ``original_head``.
    """
    records = read_warc(spark, path).withColumn("payload_bytes", F.octet_length("payload").cast("long")).drop("payload")
    records = checkpointed(records)
    referred = records.where("refers_to is not null").select(F.col("refers_to").alias("record_id")).distinct()
    originals = records.join(referred, "record_id", "left_semi").select(
        F.col("record_id").alias("refers_to"), F.col("head").alias("original_head"), F.col("payload_bytes").alias("full")
    )
    found = records.join(originals, "refers_to", "left")
    return found.withColumn("payload_bytes", F.coalesce("full", "payload_bytes")).drop("full")
