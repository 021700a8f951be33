"""Write web pages as WARC archives without repeated payloads, and read them back.

Pages with the same payload are found by its digest.  One of them is written
as a response; the others become revisit records, which have fresh headers
that name that response and no payload.  Archives are text files in which
every record ends with two empty lines, as the format wants it, so Spark
writes them to any storage it can reach, gzip-compressed.  Archives of other
writers can be read too.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Payloads below this many bytes are always written out.
MIN_REVISIT_BYTES = 1000
#: Records of an archive at most, as each archive is read by one task.
ARCHIVE_RECORDS = 20_000

_LINE = "\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD = pa.schema(
    [
        ("page_id", pa.int64()),
        ("url", pa.string()),
        ("record_type", pa.string()),
        ("refers_to", pa.int64()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("payload", pa.binary()),
        ("record_id", pa.string()),
        ("refers_to_id", pa.string()),
    ]
)
_RECORD_TYPE = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary, "
    "record_id string, refers_to_id string"
)


def _header(name: str, value) -> F.Column:
    """A header line, left out where the value is null; line breaks in it are encoded."""
    safe = F.regexp_replace(F.regexp_replace(value, "\r", "%0D"), "\n", "%0A")
    return F.coalesce(F.concat(F.lit(f"{name}: "), safe, F.lit(_LINE)), F.lit(""))


def write_archives(
    pages: DataFrame,
    path: str,
    written_at: str = "2025-01-01T00:00:00Z",
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_records: int = ARCHIVE_RECORDS,
) -> None:
    """Write one record for each page to new archives in the folder ``path``, with ``archive_records`` records each at most.

    Of the pages with the same payload of at least ``min_revisit_bytes``
    bytes, the one with the largest id is the response and the others revisit
    it.  A null payload is written as an empty one and a null URL as no
    header.  Rows without an id are responses without a record id; rows that
    repeat an id are written as often as they occur.
    """
    payload = F.coalesce(F.col(html_column), F.lit(""))
    records = pages.select(
        F.col(id_column).cast("long").alias("page_id"), F.col(url_column).alias("url"), payload.alias("payload")
    ).withColumns({"digest": F.sha1("payload"), "size": F.octet_length("payload").cast("long")})

    # Only headers are shuffled by digest; the digests that occur once go no further.
    headers = records.where((F.col("size") >= min_revisit_bytes) & F.col("page_id").isNotNull()).select("page_id", "url", "digest", "size")
    originals = (
        headers.groupBy("digest", "size")
        .agg(F.max(F.struct("page_id", "url")).alias("original"), F.min("page_id").alias("smallest"))
        .where("smallest < original.page_id")
    )
    revisits = (
        headers.join(originals, ["digest", "size"])
        .where("page_id < original.page_id")
        .select("page_id", "digest", "size", F.col("original.page_id").alias("refers_to"), F.col("original.url").alias("refers_url"))
        .distinct()
    )
    resolved = records.join(revisits.hint("shuffle_hash"), ["page_id", "digest", "size"], "left")
    again = F.col("refers_to").isNotNull()
    uri = lambda c: F.format_string("<urn:page:%d>", c)
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{_LINE}Content-Type: text/html; charset=utf-8{_LINE}Content-Length: "), F.col("size"), F.lit(_LINE * 2)
    )
    body = F.when(again, http).otherwise(F.concat(http, F.col("payload")))
    record = F.concat(
        F.lit("WARC/1.1" + _LINE),
        _header("WARC-Type", F.when(again, "revisit").otherwise("response")),
        _header("WARC-Record-ID", F.when(F.col("page_id").isNotNull(), uri(F.col("page_id")))),
        _header("WARC-Target-URI", F.col("url")),
        _header("WARC-Date", F.lit(written_at)),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.when(
            again,
            F.concat(
                _header("WARC-Profile", F.lit(_REVISIT_PROFILE)),
                _header("WARC-Refers-To", uri(F.col("refers_to"))),
                _header("WARC-Refers-To-Target-URI", F.col("refers_url")),
            ),
        ).otherwise(""),
        _header("Content-Type", F.lit("application/http; msgtype=response")),
        F.lit("Content-Length: "),
        F.octet_length(F.col("_body")),
        F.lit(_LINE * 2),
        F.col("_body"),
    )
    resolved.withColumn("_body", body).select(record.alias("value")).write.options(
        lineSep=_LINE * 2, compression="gzip", maxRecordsPerFile=archive_records
    ).text(path)


def _hex_digest(value: str | None) -> str | None:
    """A SHA-1 digest in hexadecimal digits, from those or from base 32; null for other digests."""
    kind, _, digest = (value or "").strip().partition(":")
    if kind.lower() != "sha1":
        return None
    return digest.lower() if len(digest) == 40 else base64.b32decode(digest.upper()).hex()


def _page_id(record_id: str | None) -> int | None:
    """The page's number, if the record was written here."""
    found = re.fullmatch(r"<urn:page:(-?\d+)>", record_id or "")
    return int(found[1]) if found else None


def parse_records(data: bytes) -> Iterator[dict]:
    """The responses and revisits of one archive, plain or compressed, in order; other records are passed over.

    A payload's length and digest are taken from the payload itself where the
    record holds it; a response whose own digest doesn't fit is an error.
    """
    if data[:2] == b"\x1f\x8b":
        parts = []
        while data:  # an archive may have a member for each record
            member = zlib.decompressobj(31)
            parts.append(member.decompress(data))
            data = member.unused_data
        data = b"".join(parts)
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        lines = data[at:end].decode(errors="replace").split(_LINE)
        if not lines[0].startswith("WARC/"):
            raise ValueError(f"no WARC record at byte {at}")
        headers = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}
        start = end + 4
        at = start + int(headers["content-length"])
        http, _, payload = data[start:at].partition(b"\r\n\r\n")
        at += 4
        if headers["warc-type"] not in ("response", "revisit"):
            continue
        digest = _hex_digest(headers.get("warc-payload-digest"))
        if headers["warc-type"] == "revisit":
            length = re.search(rb"(?i)content-length:\s*(\d+)", http)
            size, payload = int(length[1]) if length else None, None
        else:
            size, own = len(payload), hashlib.sha1(payload).hexdigest()
            if digest not in (None, own):
                raise ValueError(f"payload of {headers.get('warc-record-id')} doesn't fit its digest")
            digest = own
        yield {
            "page_id": _page_id(headers.get("warc-record-id")),
            "url": headers.get("warc-target-uri"),
            "record_type": headers["warc-type"],
            "refers_to": _page_id(headers.get("warc-refers-to")),
            "payload_bytes": size,
            "payload_digest": digest,
            "payload": payload,
            "record_id": headers.get("warc-record-id"),
            "refers_to_id": headers.get("warc-refers-to"),
        }


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """One row per response or revisit in the archives of a folder; without ``payloads`` that column is null.

    Each archive is read by one task, so archives should stay within a few
    hundred megabytes, as those written here do.  Revisit records have no
    payload, but the length and digest of the one they stand for.  Records of
    other writers have their ids as text, and no page_id.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows, held = [], 0
                for record in parse_records(content.as_py()):
                    if not payloads:
                        record["payload"] = None
                    rows.append(record)
                    held += len(record["payload"] or b"")
                    if held > 8 << 20 or len(rows) >= 10_000:
                        yield pa.RecordBatch.from_pylist(rows, _RECORD)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, _RECORD)

    files = spark.read.format("binaryFile").load(path)
    return files.select("content").mapInArrow(parse, _RECORD_TYPE)
