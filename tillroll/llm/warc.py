"""Web archives (WARC 1.1) in which a repeated payload is stored once.

Writing resolves repeats from headers alone.  Ids, addresses and payload
digests are shuffled by digest, and each payload that occurs more than once
gets one original.  The pages, which are far larger, are then joined with the
few facts about their own repeats, and written as a *response* with the
payload or as a *revisit* that names its original.

A record ends with two line ends, which is just what Spark's text writer puts
after a row.  So Spark itself writes the archives, to any storage it knows and
with its commit protocol: a lost executor leaves no half-written archive.

Reading goes by the lengths that the headers give, so payloads may hold
anything.  Revisits are joined to their originals by record id.
"""

from __future__ import annotations

import datetime as _dt
import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.integrity import with_parent
from tillroll.session import stored

ARCHIVE_BYTES = 32 * 1024 * 1024  # aimed at for each file, as a file is read by one task
BATCH_BYTES = 8 * 1024 * 1024
END = "\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = "record_id string, record_type string, page_id string, url string, written_at string, payload_digest string, refers_to_record string, payload binary"


def _record_id(key: Column) -> Column:
    """The same id for the same key, so that a repeated task writes the same record."""
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(F.md5(key.cast("binary")), "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"), F.lit(">"))


def _headers(*fields: tuple[str, Column | str]) -> Column:
    """Header lines; a field whose value is null is left out."""
    lines = [F.concat(F.lit(f"{name}: "), value if isinstance(value, Column) else F.lit(value), F.lit(END)) for name, value in fields]
    return F.concat_ws("", *lines)


def write_archives(pages: DataFrame, folder: str, id_column: str, url_column: str, text_column: str, least: int = 1000, written_at: _dt.datetime | None = None) -> None:
    """Writes one record for each row of ``pages`` into the new ``folder``.

    Of rows with equal payloads of at least ``least`` bytes, the one with the
    largest id is the original, and the others become revisits; shorter
    payloads are not worth a reference.  A null text is an empty payload, a
    null address becomes ``about:blank``.  Rows without an id are written
    without one, and are originals only among themselves.  Of repeated rows
    with the largest id, each is written with its payload.  Other columns are
    not read.  ``written_at`` (default: now) dates the records.
    """
    date = (written_at or _dt.datetime.now(_dt.timezone.utc)).astimezone(_dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = pages.select(
        F.col(id_column).alias("id"), F.regexp_replace(F.coalesce(url_column, F.lit("about:blank")), r"\s", "%20").alias("url"),
        text.alias("payload"), F.octet_length(text).cast("long").alias("length"), F.sha1(text.cast("binary")).alias("digest"),
    ).withColumn("key", F.concat_ws(" ", "digest", F.col("id").cast("string")))
    headers = stored(rows.drop("payload"), "page-headers")
    count, size = headers.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()

    repeated = headers.where(F.col("length") >= least).groupBy("digest").agg(F.max(F.struct("id", "key", "url")).alias("original"), F.count("*").alias("times"))
    originals = repeated.where("times > 1").select("digest", "original")
    revisits = with_parent(headers.where(F.col("length") >= least), originals, "digest").where("key != original.key").select("key", "original").distinct()
    # Once written, their size is known: few revisits are sent to the pages, and only for many are the pages shuffled.
    known = rows.join(stored(revisits, "revisits"), "key", "left")

    revisit = F.col("original").isNotNull()
    payload = F.when(revisit, "").otherwise(F.col("payload"))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}Content-Length: "), F.col("length").cast("string"), F.lit(END * 2))
    block = F.octet_length(http) + F.octet_length(payload)
    record = F.concat(
        F.lit(f"WARC/1.1{END}"),
        _headers(
            ("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
            ("WARC-Record-ID", _record_id(F.col("key"))),
            ("WARC-Date", date),
            ("WARC-Target-URI", F.col("url")),
            ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
            ("WARC-Profile", F.when(revisit, PROFILE)),
            ("WARC-Refers-To", _record_id(F.col("original.key"))),
            ("WARC-Refers-To-Target-URI", F.col("original.url")),
            ("WARC-Refers-To-Date", F.when(revisit, date)),
            ("Page-ID", F.col("id").cast("string")),
            ("Content-Type", "application/http; msgtype=response"),
            ("Content-Length", block.cast("string")),
        ),
        F.lit(END), http, payload,
    )
    per_file = max(1, ARCHIVE_BYTES * count // max(1, size + 600 * count))
    known.select(record.alias("value")).write.option("lineSep", END * 2).option("maxRecordsPerFile", per_file).text(folder)


def records_of(archive: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of each record."""
    while line := archive.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no record starts with {line[:40]!r}")
        fields = {}
        while (line := archive.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.strip().lower()] = value.strip()
        length = int(fields["content-length"])
        block = archive.read(length)
        if len(block) < length:
            raise ValueError(f"the archive ends within record {fields.get('warc-record-id')}")
        yield fields, block


def _row(fields: dict[str, str], block: bytes) -> tuple:
    http = fields.get("content-type", "").startswith("application/http")
    payload = block.partition(b"\r\n\r\n")[2] if http else block
    kind = fields.get("warc-type")
    digest = fields.get("warc-payload-digest", "")
    if kind != "revisit":
        found = hashlib.sha1(payload).hexdigest()
        if len(digest) == 45 and digest != f"sha1:{found}":
            raise ValueError(f"record {fields.get('warc-record-id')} does not hold the payload it names")
        digest = found
    return (
        fields.get("warc-record-id"), kind, fields.get("page-id"), fields.get("warc-target-uri"), fields.get("warc-date"),
        digest.removeprefix("sha1:"), fields.get("warc-refers-to"), None if kind == "revisit" else payload,
    )


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each record of the archives in ``folder``, plain or compressed.

    The payload of a revisit is null.  A damaged archive, or a payload that
    does not match its digest, fails the read.
    """

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                archive, rows, size = io.BytesIO(content.as_buffer()), [], 0
                packed = archive.getbuffer()[:2] == b"\x1f\x8b"
                for fields, block in records_of(gzip.open(archive) if packed else archive):
                    rows.append(_row(fields, block))
                    size += len(block)
                    if size > BATCH_BYTES:
                        yield _batch(rows)
                        rows, size = [], 0
                yield _batch(rows)

    files = spark.read.format("binaryFile").load(folder).select("content")
    return files.mapInArrow(parsed, RECORD_SCHEMA)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    names = [field.split()[0] for field in RECORD_SCHEMA.split(", ")]
    types = [pa.binary() if name == "payload" else pa.string() for name in names]
    return pa.RecordBatch.from_arrays([pa.array([r[n] for r in rows], t) for n, t in enumerate(types)], names)


def resolve_revisits(records: DataFrame, with_payload: bool = False) -> DataFrame:
    """Every record with the size of its full payload, and for revisits the ``page_id`` of the original.

    ``with_payload`` adds the full payload itself, which then moves through the
    join.  A revisit whose original is not among ``records`` has null for both.
    """
    own = records.select(
        "page_id", "url", "payload_digest", "record_type", "record_id", "refers_to_record",
        F.octet_length("payload").cast("long").alias("own_bytes"), *(["payload"] if with_payload else []),
    )
    kept = stored(own, "archive-records")
    # Repeated rows of an original carry the same record id.
    originals = kept.where("record_type != 'revisit'").dropDuplicates(["record_id"]).select(
        F.col("record_id").alias("refers_to_record"), F.col("page_id").alias("refers_to"), F.col("own_bytes").alias("original_bytes"),
        *([F.col("payload").alias("original_payload")] if with_payload else []),
    )
    first_hand = F.col("refers_to_record").isNull()
    absent = [F.lit(None).cast(field.dataType).alias(field.name) for field in originals.schema if field.name != "refers_to_record"]
    resolved = with_parent(kept.where(~first_hand), originals, "refers_to_record", "left").unionByName(kept.where(first_hand).select("*", *absent))
    return resolved.select(
        "page_id", "url", F.coalesce("own_bytes", "original_bytes").alias("payload_bytes"), "payload_digest", "record_type", "refers_to",
        *([F.coalesce("payload", "original_payload").alias("payload")] if with_payload else []),
    )
