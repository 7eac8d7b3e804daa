"""Web records in archive files of the WARC 1.1 format, which store large payloads once.

Each page becomes one record: the record's header, the head of the HTTP response and the payload.
A record whose payload another record already has is a revisit: it names that one and has no payload
of its own. The files are compressed as a whole with gzip. They are read from start to end, each record
by the length in its header, since a payload may hold anything, even another archive.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.llm.shared import new_folder, stored
from lendscope.sources.tables import broadcast_if_small

#: Payloads of fewer bytes are always kept as responses: a reference would be as long.
LEAST_REVISIT_BYTES = 100

#: Repeated payloads whose digests joins may hold in every task; more are joined by a shuffle.
BROADCAST_ROWS = 200_000

#: Bytes of records that a reading task hands on at once, about.
BATCH_BYTES = 4_000_000

#: What ends a header, and a record.
END = "\r\n\r\n"

_LENGTH = re.compile(rb"\r\nContent-Length: (\d+)")


def _header(name: str, value: Column) -> Column:
    """A header line, or nothing for a null value. Line breaks can't be part of a value."""
    clean = F.replace(F.replace(value, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.coalesce(F.concat(F.lit(f"{name}: "), clean, F.lit("\r\n")), F.lit(""))


def _urn(page: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), page.cast("string"), F.lit(">"))


def write(
    pages: DataFrame,
    id_column: str = "page_id",
    url_column: str = "url",
    payload_column: str = "html",
    fetched_at: str = "1970-01-01T00:00:00Z",
) -> str:
    """Write a record for each page and return the archive's new folder. A null payload counts as empty.

    Of pages with equal payloads of at least 100 bytes, the one with the smallest id is the response.
    """
    payload = F.coalesce(F.col(payload_column), F.lit(""))
    rows = pages.select(
        F.col(id_column).alias("id"), F.col(url_column).alias("url"), payload.alias("payload"), F.sha2(payload.cast("binary"), 256).alias("digest")
    )
    repeated = rows.groupBy(F.col("digest").alias("repeated")).agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1")
    repeated = stored(repeated.drop("n"), "repeated-payloads")
    found = rows.join(broadcast_if_small(repeated, BROADCAST_ROWS), F.col("digest") == F.col("repeated"), "left")
    size = F.octet_length("payload")
    revisit = F.coalesce((F.col("first") != F.col("id")) & (size >= LEAST_REVISIT_BYTES), F.lit(False))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), size.cast("string"), F.lit(END))
    header = F.concat(
        F.lit("WARC/1.1\r\n"),
        _header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _header("WARC-Record-ID", _urn(F.col("id"))),
        _header("WARC-Date", F.lit(fetched_at)),
        _header("WARC-Target-URI", F.col("url")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        _header("WARC-Refers-To", F.when(revisit, _urn(F.col("first")))),
        _header("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        _header("Content-Type", F.lit("application/http;msgtype=response")),
        _header("Content-Length", (F.octet_length(http) + F.when(revisit, 0).otherwise(size)).cast("string")),
        F.lit("\r\n"),
    )
    path = new_folder(pages.sparkSession, "web-archive")
    record = F.concat(header, http, F.when(revisit, "").otherwise(F.col("payload")))
    found.select(record).write.option("lineSep", END).option("compression", "gzip").text(path)
    return path


def _split(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bytes, bytes]]:
    """Header and block of each record, from whole files in pieces that ``END`` parted."""
    end = END.encode()
    data, start, size = bytearray(), 0, 0
    for batch in batches:
        for piece in batch.column(0):
            data += piece.as_buffer()
            data += end
            while len(data) >= size:
                if size:
                    yield bytes(data[:start]), bytes(data[start : size - len(end)])
                    del data[:size]
                    size = 0
                # After a payload that ends with a line break, a file's last piece is one too.
                while data[:2] == b"\r\n":
                    del data[:2]
                if not data:
                    break
                start = data.index(end) + len(end)
                length = _LENGTH.search(data, 0, start)
                if not data.startswith(b"WARC/") or not length:
                    raise ValueError("not a record of a web archive")
                size = start + int(length[1]) + len(end)
    if data:
        raise ValueError("a web archive ends within a record")


def _records(spark: SparkSession, path: str) -> DataFrame:
    """``header``, ``http`` (the head of the HTTP response) and ``payload`` of every record, as bytes; a revisit's payload is empty."""

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for header, block in _split(batches):
            at = block.index(b"\r\n\r\n") + 4
            rows.append((header, block[:at], block[at:]))
            held += len(header) + len(block)
            if held >= BATCH_BYTES:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.binary()) for x in zip(*rows)], ["header", "http", "payload"])
                rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.binary()) for x in zip(*rows)], ["header", "http", "payload"])

    # Spark doesn't split files that gzip compressed, so a task gets whole files in order.
    texts = spark.read.option("lineSep", END).text(path).select(F.col("value").cast("binary"))
    return texts.mapInArrow(records, "header binary, http binary, payload binary")


def _field(name: str) -> Column:
    return F.nullif(F.regexp_extract(F.col("header").cast("string"), rf"\r\n{name}: (?:<urn:page:|sha256:)?([^\r>]*)", 1), F.lit(""))


def read(spark: SparkSession, path: str) -> DataFrame:
    """What the archive says of each page: ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to``.

    Sizes are those of the stored payloads, whose digests are computed anew. A payload that doesn't match
    its digest is an error, and so is a revisit whose payload the archive lacks.
    """
    said, digest = _field("WARC-Payload-Digest"), F.sha2("payload", 256)
    response = _field("WARC-Type") == "response"
    index = stored(
        _records(spark, path).select(
            _field("WARC-Record-ID").cast("long").alias("page_id"),
            F.when(response, F.octet_length("payload").cast("long")).alias("own_bytes"),
            F.when(response & (digest != said), F.raise_error(F.lit("a payload doesn't match its digest"))).otherwise(said).alias("payload_digest"),
            _field("WARC-Type").alias("record_type"),
            _field("WARC-Refers-To").cast("long").alias("refers_to"),
        ),
        "archive-index",
    )
    sizes = index.where("own_bytes IS NOT NULL").groupBy("payload_digest").agg(F.max("own_bytes").alias("bytes"))
    missing = F.raise_error(F.lit("a revisit's payload is missing")).cast("long")
    return index.join(sizes, "payload_digest", "left").select(
        "page_id", F.coalesce("bytes", missing).alias("payload_bytes"), "payload_digest", "record_type", "refers_to"
    )


def restore(spark: SparkSession, path: str) -> DataFrame:
    """``page_id``, the whole ``record`` in WARC form and its ``payload``, which a revisit takes from its response."""
    records = _records(spark, path).withColumn("digest", _field("WARC-Payload-Digest"))
    payloads = records.where(_field("WARC-Type") == "response").dropDuplicates(["digest"]).select("digest", F.col("payload").alias("full"))
    return records.join(payloads, "digest").select(
        _field("WARC-Record-ID").cast("long").alias("page_id"),
        F.concat("header", "http", "payload", F.lit(END.encode())).alias("record"),
        F.col("full").alias("payload"),
    )
