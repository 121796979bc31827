"""Convert legacy ARC archives to WARC, write WARC files, and read them back.

An ARC file is a run of ``header line, document, newline``. The first record
(``filedesc://``) names the version, which fixes the fields of every header
line; the last field is the document's length in bytes. WARC has things ARC
lacks: record ids, ISO timestamps, record types and digests are derived here.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.tables import stored

# Fields after the URL in a header line, by ARC version.
ARC_FIELDS = {
    b"1": ("ip", "date", "content_type", "length"),
    b"2": ("ip", "date", "content_type", "status", "checksum", "location", "offset", "filename", "length"),
}
# Payloads below this size are always written in full.
REVISIT_BYTES = 100
# Bounds the size of one WARC file, which is read by one task.
RECORDS_PER_FILE = 2_000

RECORD_SCHEMA = (
    "record_id string, warc_type string, url string, ip string, date string, content_type string, "
    "http_header binary, payload binary, payload_bytes long, payload_digest string, truncated boolean"
)
READ_SCHEMA = (
    "record_id string, warc_type string, url string, date string, refers_to string, "
    "http_header string, payload binary, payload_bytes long, payload_digest string, intact boolean"
)


def parse_arc(content: bytes) -> Iterator[dict]:
    """Records of one ARC file in order: offset, url, the version's fields, body, truncated.

    Blank lines between records are skipped. A record longer than what is left
    of the file is cut there and marked. A header line without a valid length
    ends the file, as nothing after it can be located.
    """
    fields = ARC_FIELDS[b"1"]
    at, size = 0, len(content)
    while at < size:
        if content[at] in b"\r\n":
            at += 1
            continue
        end = content.find(b"\n", at)
        if end < 0:
            return
        # The URL may hold spaces; the other fields can't.
        parts = content[at:end].rstrip(b"\r").rsplit(b" ", len(fields))
        if parts[0].startswith(b"filedesc:") or len(parts) <= len(fields):
            # The version line inside the first record decides how its own header is read.
            version = content[end + 1 : end + 2]
            fields = ARC_FIELDS.get(version, fields) if content.startswith(b"filedesc:", at) else fields
            parts = content[at:end].rstrip(b"\r").rsplit(b" ", len(fields))
        if len(parts) <= len(fields) or not parts[-1].isdigit():
            return
        record = dict(zip(("url", *fields), (p.decode("utf-8", "replace") for p in parts)))
        start, length = end + 1, int(record["length"])
        yield record | {"offset": at, "body": content[start : start + length], "truncated": start + length > size}
        at = start + length


def _iso(stamp: str) -> str:
    """14 ARC digits as an ISO time; shorter stamps are filled up with the earliest time they allow."""
    digits = "".join(c for c in stamp if c.isdigit())[:14]
    full = digits + "00000101000000"[len(digits) :]
    return f"{full[:4]}-{full[4:6]}-{full[6:8]}T{full[8:10]}:{full[10:12]}:{full[12:]}Z"


def convert_arc(archives: DataFrame) -> DataFrame:
    """One WARC record (``RECORD_SCHEMA``) for every record of the ARC files in ``archives``.

    ``archives`` has the columns path and content, as Spark's ``binaryFile``
    source gives them. Record ids are made from path and offset, so a repeated
    conversion gives the same ids. Null contents have no records.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                rows = []
                for r in parse_arc(content or b""):
                    head, body = b"", r["body"]
                    kind = "warcinfo" if r["url"].startswith("filedesc:") else "resource"
                    if body.startswith(b"HTTP/"):
                        kind = "response"
                        head, gap, body = body.partition(b"\r\n\r\n")
                        head += gap
                    rows.append((
                        f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{path}#{r['offset']}')}",
                        kind, r["url"], r["ip"], _iso(r["date"]), r["content_type"], head, body,
                        len(body), hashlib.sha256(body).hexdigest(), r["truncated"],
                    ))
                yield pd.DataFrame(rows, columns=[c.split()[0] for c in RECORD_SCHEMA.split(", ")])

    return archives.select("path", "content").mapInPandas(run, RECORD_SCHEMA)


def mark_revisits(records: DataFrame, order: Column, min_bytes: int = REVISIT_BYTES) -> DataFrame:
    """Make all but the first response of each payload a revisit of it, adding refers_to, refers_url and refers_date.

    ``order`` decides which record is first; equal or null values fall back on
    the record id. Payloads under ``min_bytes`` are left alone.
    """
    ranked = records.withColumn("__order", order)
    whole = (F.col("warc_type") == "response") & (F.col("payload_bytes") >= min_bytes)
    firsts = (
        ranked.filter(whole)
        .groupBy(F.col("payload_digest").alias("__digest"))
        .agg(
            F.count(F.lit(1)).alias("__n"),
            F.min(F.struct(F.col("__order").isNull(), "__order", "record_id", "url", "date")).alias("__first"),
        )
        .filter(F.col("__n") > 1)
        .select("__digest", "__first.record_id", "__first.url", "__first.date")
        .toDF("__digest", "refers_to", "refers_url", "refers_date")
    )
    # Only repeated payloads are in this table; stored first, its size tells the planner whether to broadcast it.
    joined = ranked.join(
        stored(firsts, "payloads"), whole & (F.col("payload_digest") == F.col("__digest")), "left"
    ).drop("__digest", "__order")
    again = F.col("refers_to").isNotNull() & (F.col("refers_to") != F.col("record_id"))
    return joined.withColumn("warc_type", F.when(again, "revisit").otherwise(F.col("warc_type"))).withColumns(
        {c: F.when(again, F.col(c)) for c in ("refers_to", "refers_url", "refers_date")}
    )


def _record_text(r) -> bytes:
    """One WARC record without the last newline of its closing blank lines."""
    revisit = r.warc_type == "revisit"
    http = r.warc_type in ("response", "revisit")
    block = bytes(r.http_header or b"") + (b"" if revisit else bytes(r.payload or b""))
    fields = [
        ("WARC-Type", r.warc_type),
        ("WARC-Record-ID", f"<{r.record_id}>"),
        ("WARC-Date", r.date),
        ("WARC-Target-URI", r.url),
        ("WARC-IP-Address", r.ip),
        ("WARC-Payload-Digest", f"sha256:{r.payload_digest}"),
        ("X-Payload-Length", str(r.payload_bytes)),
        ("Content-Type", "application/http; msgtype=response" if http else r.content_type),
        ("Content-Length", str(len(block))),
    ]
    if revisit:
        fields[3:3] = [
            ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
            ("WARC-Refers-To", f"<{r.refers_to}>"),
            ("WARC-Refers-To-Target-URI", r.refers_url),
            ("WARC-Refers-To-Date", r.refers_date),
        ]
    if r.truncated:
        fields.append(("WARC-Truncated", "length"))
    head = "".join(f"{k}: {v}\r\n" for k, v in fields)
    return b"WARC/1.1\r\n" + head.encode("utf-8") + b"\r\n" + block + b"\r\n\r"


def write_warc(records: DataFrame, path: str) -> None:
    """Write marked records as gzipped WARC files under ``path``, which must not exist yet."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.iloc[at : at + 256]
                yield pd.DataFrame({"value": [_record_text(r) for r in part.itertuples(index=False)]})

    # The text writer copies the bytes as they are and ends each record with its last newline.
    records.mapInPandas(run, "value binary").select(F.col("value").cast("string")).write.options(
        compression="gzip", maxRecordsPerFile=RECORDS_PER_FILE
    ).text(path)


def parse_warc(stream: io.BufferedIOBase) -> Iterator[tuple[dict, bytes]]:
    """(header fields in lower case, block) for every record of an uncompressed WARC stream."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        fields = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.lower()] = value.strip()
        yield fields, stream.read(int(fields["content-length"]))


def read_warc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Records (``READ_SCHEMA``) of the gzipped WARC files under ``path``.

    ``payload`` is null for revisits, and for all if ``payloads`` is false;
    ``payload_bytes`` and ``payload_digest`` always describe the full payload.
    ``intact`` tells whether a stored payload still has its digest.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                rows = []
                for f, block in parse_warc(gzip.open(io.BytesIO(content))):
                    head, payload = b"", block
                    if f["content-type"].startswith("application/http"):
                        head, gap, payload = block.partition(b"\r\n\r\n")
                    digest = f["warc-payload-digest"].removeprefix("sha256:")
                    size, intact = int(f["x-payload-length"]), None
                    if f["warc-type"] != "revisit":
                        found = hashlib.sha256(payload).hexdigest()
                        size, digest, intact = len(payload), found, found == digest
                    rows.append((
                        f["warc-record-id"].strip("<>"), f["warc-type"], f.get("warc-target-uri"), f["warc-date"],
                        f["warc-refers-to"].strip("<>") if "warc-refers-to" in f else None,
                        head.decode("utf-8", "replace"), payload if payloads and intact is not None else None,
                        size, digest, intact,
                    ))
                yield pd.DataFrame(rows, columns=[c.split()[0] for c in READ_SCHEMA.split(", ")])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    return files.select("content").mapInPandas(run, READ_SCHEMA)
