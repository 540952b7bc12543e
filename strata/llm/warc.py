"""WARC archives of pages, written and read in chunks of bounded size.

A payload is a stream of rows: record, chunk number, bytes, and the length and
digest of everything up to there. The last chunk therefore carries the length
and digest of the whole payload, and no step after the first holds a payload
in one piece. Each chunk becomes a record of its own in the archive, the later
ones as continuations. Payloads that a later page repeats are stored once;
the other pages refer to it.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.storage import stored
from strata.plans.tables import storage_root

CHUNK_BYTES = 1 << 20
LEAST_SHARED_BYTES = 1000
BREAK = "\r\n\r\n"
MARK = "WARC/1.1\r\n"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8" + BREAK


def cuts(payload: bytes, size: int) -> Iterator[bytes]:
    """Chunks of at most ``size`` bytes, none of which contains the mark that begins a record."""
    mark, start = MARK.encode(), 0
    while True:
        end = start + size
        inside = payload.find(mark, start, end)
        end = inside + len(mark) // 2 if inside >= 0 else end
        yield payload[start:end]
        if end >= len(payload):
            return
        start = end


def payload_chunks(pages: DataFrame, size: int = CHUNK_BYTES) -> DataFrame:
    """Rows of every payload: ``record``, ``page_id``, ``url``, ``chunk``, ``data``, ``bytes``, ``digest``, ``is_last``.

    ``bytes`` and ``digest`` (hexadecimal SHA-1) cover the payload up to the
    end of the chunk. A null payload is empty and has one empty chunk.
    """
    names = ["record", "page_id", "url", "chunk", "data", "bytes", "digest", "is_last"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.int32(), pa.binary(), pa.int64(), pa.string(), pa.bool_()]

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        batch_of = lambda rows: pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(zip(*rows), types)], names)
        for batch in batches:
            for record, page, url, html in zip(*(batch.column(i).to_pylist() for i in range(3)), batch.column(3)):
                payload = html.as_py() or b""
                digest, total = hashlib.sha1(), 0
                for number, data in enumerate(cuts(payload, size)):
                    digest.update(data)
                    total += len(data)
                    rows.append((record, page, url, number, data, total, digest.hexdigest(), total == len(payload)))
                    held += len(data)
                    if held >= size:
                        yield batch_of(rows)
                        rows, held = [], 0
        if rows:
            yield batch_of(rows)

    rows = pages.select(
        F.monotonically_increasing_id().alias("record"), F.col("page_id").cast("bigint"), F.col("url").cast("string"), F.col("html").cast("string").cast("binary")
    )
    return rows.mapInArrow(stream, "record bigint, page_id bigint, url string, chunk int, data binary, bytes bigint, digest string, is_last boolean")


def _header(name: str, value: Column | str) -> Column:
    return F.concat(F.lit(f"{name}: "), F.lit(value) if isinstance(value, str) else value.cast("string"), F.lit("\r\n"))


def write_archives(pages: DataFrame) -> str:
    """Write a WARC record for every page; returns the new folder with the archives.

    Of pages with equal payloads of at least 1000 bytes, the one with the
    largest ``page_id`` is a response and the others revisit it.
    """
    chunks = stored(payload_chunks(pages), "payload_chunks")
    whole = chunks.where("is_last").select("record", "page_id", "bytes", "digest")
    shared = whole.where(F.col("bytes") >= LEAST_SHARED_BYTES).groupBy("digest", "bytes")
    first = stored(shared.agg(F.max_by("record", "page_id").alias("original"), F.max("page_id").alias("original_page"), F.count("*").alias("n")).where("n > 1 and original is not null").drop("n"), "shared_payloads")
    copies = whole.join(first, ["digest", "bytes"]).where("record <> original").select("record", "original", "original_page")
    rows = chunks.join(copies, "record", "left").where("original is null or is_last")

    revisit, later = F.col("original").isNotNull(), F.col("chunk") > 0
    urn = lambda record, chunk: F.concat(F.lit("<urn:page:"), record, F.lit(":"), chunk, F.lit(">"))
    body = F.concat(F.when(later | revisit, "").otherwise(HTTP_HEAD), F.when(revisit, "").otherwise(F.col("data").cast("string")))
    text = F.concat(
        F.lit(MARK),
        _header("WARC-Type", F.when(revisit, "revisit").when(later, "continuation").otherwise("response")),
        _header("WARC-Record-ID", urn(F.col("record"), F.when(revisit, 0).otherwise(F.col("chunk")))),
        _header("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.coalesce(_header("WARC-Target-URI", F.regexp_replace("url", "[\\r\\n]+", " ")), F.lit("")),
        F.coalesce(_header("Page-ID", F.col("page_id")), F.lit("")),
        F.when(revisit, F.concat(
            _header("WARC-Refers-To", urn(F.col("original"), F.lit(0))), _header("Refers-To-Page-ID", F.col("original_page")),
            _header("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        )).otherwise(F.concat(
            _header("WARC-Segment-Number", F.col("chunk") + 1),
            F.when(later, _header("WARC-Segment-Origin-ID", urn(F.col("record"), F.lit(0)))).otherwise(""),
        )),
        F.when(F.col("is_last"), _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest")))).otherwise(""),
        _header("Content-Type", "application/http; msgtype=response"),
        F.lit("Content-Length: "), F.octet_length(body).cast("string"), F.lit(BREAK), body,
    )
    folder = f"{storage_root(pages.sparkSession)}/strata-corpus/archives-{uuid.uuid4().hex}"
    rows.select(text.alias("value")).write.option("lineSep", BREAK).option("compression", "gzip").text(folder)
    return folder


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read archives back: ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to``.

    Length and digest are computed from the stored payload, chunk by chunk;
    a revisit has those of the page it refers to.
    """
    records = spark.read.option("lineSep", MARK).text(folder).where("value <> ''")
    head = F.substring_index("value", BREAK, 1)
    fields = records.select(F.concat(F.lit("\r\n"), head, F.lit("\r\n")).alias("head"), F.col("value").cast("binary").alias("value"), (F.octet_length(head) + len(BREAK)).alias("at"))
    field = lambda name: F.nullif(F.regexp_extract("head", f"\r\n{name}: ([^\r]*)", 1), F.lit(""))
    number = lambda name: field(name).cast("bigint")
    skip = F.when(field("WARC-Type") == "response", len(HTTP_HEAD)).otherwise(0)
    rows = fields.select(
        F.regexp_extract("head", "WARC-Record-ID: <urn:page:(\\d+):", 1).cast("bigint").alias("record"),
        F.coalesce(number("WARC-Segment-Number"), F.lit(1)).alias("segment"),
        number("Page-ID").alias("page_id"),
        field("WARC-Type").alias("record_type"),
        F.expr("try_cast(regexp_extract(head, 'WARC-Refers-To: <urn:page:([0-9]+):', 1) as bigint)").alias("original"),
        number("Refers-To-Page-ID").alias("refers_to"),
        F.substring("value", F.col("at") + 1 + skip, number("Content-Length").cast("int") - skip).alias("data"),
    )

    heads = ["record", "page_id", "record_type", "original", "refers_to"]
    schema = pa.schema([(n, pa.string() if n == "record_type" else pa.int64()) for n in heads] + [("payload_bytes", pa.int64()), ("payload_digest", pa.string())])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head, total, running = None, 0, hashlib.sha1()
        summary = lambda: dict(zip(schema.names, (*head, total, running.hexdigest())))
        for batch in batches:
            done = []
            for *fields, data in zip(*(batch.column(n).to_pylist() for n in heads), batch.column("data")):
                if head is None or fields[0] != head[0]:
                    if head is not None:
                        done.append(summary())
                    head, total, running = fields, 0, hashlib.sha1()
                running.update(data.as_buffer())
                total += len(data.as_buffer())
            yield pa.RecordBatch.from_pylist(done, schema)
        if head is not None:
            yield pa.RecordBatch.from_pylist([summary()], schema)

    types = "record bigint, page_id bigint, record_type string, original bigint, refers_to bigint, payload_bytes bigint, payload_digest string"
    found = stored(rows.repartition("record").sortWithinPartitions("record", "segment").mapInArrow(digest, types), "archived_records")
    result = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    payloads = found.where("record_type = 'response'").select(F.col("record").alias("original"), "payload_bytes", "payload_digest")
    revisits = found.where("record_type = 'revisit'").drop("payload_bytes", "payload_digest").join(payloads, "original")
    return found.where("record_type = 'response'").select(result).unionByName(revisits.select(result))
