"""Web pages in WARC archives: written by Spark, read back whole.

Each page is one record holding an HTTP response whose body is sent in chunks.  A record
larger than a segment goes on in continuation records, which name the record they belong
to, their number in it and, in the last one, its total length.  A page whose payload an
earlier page has already is a revisit record without a body.

Records end in an empty line twice over, so the text writer with that line separator makes
valid archives, on any storage and under Spark's commit protocol.
"""

from __future__ import annotations

import gzip
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.llm.storage import Workspace

CRLF = "\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
GZIP = b"\x1f\x8b"
FLUSH_BYTES = 16 << 20
RECORD_FIELDS = [("kind", pa.string()), ("page_id", pa.int64()), ("url", pa.string()), ("digest", pa.string()),
                 ("record", pa.string()), ("segment", pa.int64()), ("total", pa.int64()), ("content", pa.binary())]
RECORD_SCHEMA = ("kind string, page_id bigint, url string, digest string, record string, segment bigint, "
                 "total bigint, content binary")


def _pieces(content: Column, size: int, piece) -> Column:
    """``piece`` applied to each ``size`` bytes of binary ``content``, joined."""
    starts = F.sequence(F.lit(0), F.floor((F.octet_length(content) - 1) / size).cast("int"))
    joined = F.array_join(F.transform(starts, lambda i: piece(F.substring(content, i * size + 1, F.lit(size)))), "")
    return F.when(F.octet_length(content) > 0, joined).otherwise("")


def _chunk(content: Column) -> Column:
    return F.concat(F.hex(F.octet_length(content).cast("bigint")), F.lit(CRLF), content.cast("string"), F.lit(CRLF))


def _field(name: str, value: Column) -> Column:
    """A header line, or nothing for a null value."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit(CRLF)), F.lit(""))


def write_archives(pages: DataFrame, path: str, *, segment_bytes: int = 32 << 10, chunk_bytes: int = 8 << 10,
                   least_revisit_bytes: int = 100, archive_bytes: int = 32 << 20, compression: str = "gzip") -> None:
    """Write a record for each row of ``pages(page_id, url, html)`` to archives in the folder ``path``.

    Of pages with equal payloads of ``least_revisit_bytes`` or more, the one with the
    smallest ``page_id`` is a response and the others revisit it; rows that repeat its id
    are responses too, and so are pages without an id if none has one.  A null ``html`` is
    an empty payload; a null ``url`` or ``page_id`` is left out of the record.  Line breaks
    in a ``url`` are percent-encoded.  Other columns are ignored.  An archive takes about
    ``archive_bytes`` before ``compression`` (``gzip`` or ``none``).
    """
    spark = pages.sparkSession
    ws = Workspace(spark, "archive-index")
    html = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    pages = pages.select(F.col("page_id").cast("bigint"), "url", html.alias("body"), F.sha2(html, 256).alias("digest"))
    size = F.octet_length("body").cast("bigint")
    page_bytes = 1000 + int(pages.agg(F.avg(size)).first()[0] or 0)
    # One short row for each payload that occurs again, so the pages themselves need not be shuffled.
    again = ws.stage(pages.where(size >= least_revisit_bytes).groupBy("digest")
                     .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"), "repeated")

    revisit = F.coalesce(~F.col("first").eqNullSafe(F.col("page_id")) & F.col("first").isNotNull(), F.lit(False))
    body = F.concat(F.lit(f"{HTTP_HEAD}Transfer-Encoding: chunked{CRLF}{CRLF}"),
                    _pieces(F.col("body"), chunk_bytes, _chunk), F.lit(f"0{CRLF}{CRLF}"))
    blocks = pages.join(again, "digest", "left").select(
        "page_id", "url", "digest", revisit.alias("revisit"), F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">")).alias("record"),
        F.when(revisit, F.lit(HTTP_HEAD + CRLF)).otherwise(body).cast("binary").alias("block"))
    # A revisit has no body to speak of and stays in one record.
    count = F.when(F.col("revisit"), 1).otherwise(F.ceil(F.octet_length("block") / segment_bytes)).cast("int")
    pieces = F.transform(F.sequence(F.lit(0), count - 1), lambda i: F.when(F.col("revisit"), F.col("block")).otherwise(
        F.substring("block", i * segment_bytes + 1, F.lit(segment_bytes))))
    segments = (blocks.withColumn("total", F.octet_length("block")).withColumn("segments", count).withColumn("pieces", pieces)
                .select("page_id", "url", "digest", "revisit", "record", "total", "segments", F.posexplode("pieces").alias("at", "piece"))
                .withColumn("segment", F.col("at") + 1))
    first, cut = F.col("segment") == 1, F.col("segments") > 1
    url = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    now = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    text = F.concat(
        F.lit(f"WARC/1.1{CRLF}"),
        _field("WARC-Type", F.when(~first, "continuation").when(F.col("revisit"), "revisit").otherwise("response")),
        _field("WARC-Record-ID", F.when(first, F.col("record")).otherwise(F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">")))),
        _field("WARC-Date", F.lit(now)), _field("WARC-Target-URI", url),
        _field("WARC-Profile", F.when(F.col("revisit"), F.lit(SAME_PAYLOAD))),
        _field("WARC-Payload-Digest", F.when(first, F.concat(F.lit("sha256:"), "digest"))),
        _field("WARC-Segment-Number", F.when(cut, F.col("segment"))),
        _field("WARC-Segment-Origin-ID", F.when(~first, F.col("record"))),
        _field("WARC-Segment-Total-Length", F.when(cut & (F.col("segment") == F.col("segments")), F.col("total"))),
        _field("Page-ID", F.when(first, F.col("page_id"))),
        _field("Content-Type", F.when(first, "application/http;msgtype=response")),
        _field("Content-Length", F.octet_length("piece")), F.lit(CRLF), F.col("piece").cast("string"))
    (segments.select(text.alias("value")).write.mode("overwrite").option("lineSep", CRLF * 2)
     .option("compression", compression).option("maxRecordsPerFile", max(1, archive_bytes // page_bytes)).text(path))


def decode_response(block: bytes) -> bytes:
    """The body of an HTTP response, without its chunk framing."""
    head, _, body = block.partition(b"\r\n\r\n")
    if b"transfer-encoding: chunked" not in head.lower():
        return body
    parts, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].split(b";")[0], 16)
        if size == 0:
            return b"".join(parts)
        at = line + 2 + size + 2
        if body[at - 2:at] != b"\r\n":
            raise ValueError("a chunk does not end where its size says")
        parts.append(body[line + 2:at - 2])


def _records(archive: bytes) -> Iterator[tuple]:
    """The fields of every record; the payload, or for a record in segments its piece of the block."""
    at = 0
    while at < len(archive):
        start = archive.index(b"\r\n\r\n", at) + 4
        version, *lines = archive[at:start - 4].decode().split(CRLF)
        if not version.startswith("WARC/"):
            raise ValueError(f"no record begins at byte {at}")
        head = {name.lower(): value for name, _, value in (line.partition(": ") for line in lines)}
        end = start + int(head["content-length"])
        if archive[end:end + 4] != b"\r\n\r\n":
            raise ValueError(f"the record at byte {at} does not end where its length says")
        segment, total = head.get("warc-segment-number"), head.get("warc-segment-total-length")
        page, block = head.get("page-id"), archive[start:end]
        yield (head["warc-type"], page and int(page), head.get("warc-target-uri"),
               head.get("warc-payload-digest", "").removeprefix("sha256:") or None,
               head.get("warc-segment-origin-id", head["warc-record-id"]), segment and int(segment), total and int(total),
               block if segment else decode_response(block))
        at = end + 4


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(zip(*rows), RECORD_FIELDS)],
                                          [n for n, _ in RECORD_FIELDS])

    for archives in batches:
        for archive in archives.column(0):
            rows, size = [], 0
            content = archive.as_py()
            for record in _records(gzip.decompress(content) if content.startswith(GZIP) else content):
                if record[0] in ("response", "revisit", "continuation"):
                    rows.append(record)
                    size += len(record[-1])
                if size > FLUSH_BYTES:
                    yield batch()
                    rows, size = [], 0
            if rows:
                yield batch()


def _decode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        payloads = [decode_response(block.as_py()) for block in batch.column("content")]
        yield batch.set_column(batch.schema.get_field_index("content"), "content", pa.array(payloads, pa.binary()))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The pages in all archives of a folder, compressed or not: one row for each response or revisit record.

    Returns ``page_id``, ``url``, ``record_type``, ``payload``, ``payload_bytes``,
    ``payload_digest`` and ``refers_to``.  A revisit has a null ``payload``; its size and
    the ``page_id`` it refers to are those of the response with its digest.  Records in
    segments are put together by number, wherever their segments lie; a missing or
    repeated segment fails the job, as does a damaged record.  Empty archives give no rows.
    """
    ws = Workspace(spark, "archive-pages")
    files = spark.read.format("binaryFile").load(path).where("length > 0").select("content")
    records = ws.stage(files.mapInArrow(_parse, RECORD_SCHEMA), "records")
    pieces = records.where(F.col("segment").isNotNull())
    joined = pieces.groupBy("record").agg(
        *[F.max(c).alias(c) for c in ("page_id", "url", "digest", "total")], F.max("segment").alias("last"),
        F.count(F.lit(1)).alias("n"), F.sort_array(F.collect_list(F.struct("segment", "content"))).alias("pieces"))
    block = F.array_join(F.transform("pieces", lambda p: p["content"].cast("string")), "").cast("binary")
    whole = (F.col("n") == F.col("last")) & F.coalesce(F.octet_length("content") == F.col("total"), F.lit(False))
    joined = joined.withColumn("content", block).select(
        "page_id", "url", "digest",
        F.when(whole, F.col("content")).otherwise(F.raise_error(F.concat(F.lit("segments are missing from "), "record")).cast("binary"))
        .alias("content")).mapInArrow(_decode_blocks, "page_id bigint, url string, digest string, content binary")
    responses = records.where("kind = 'response' and segment is null").select("page_id", "url", "digest", "content")
    responses = responses.unionByName(joined).select(
        "page_id", "url", F.lit("response").alias("record_type"), F.col("content").alias("payload"),
        F.octet_length("content").cast("bigint").alias("payload_bytes"), F.sha2("content", 256).alias("payload_digest"))
    revisits = records.where("kind = 'revisit'").select("page_id", "url", "digest")
    wanted = ws.stage(revisits.select(F.col("digest").alias("payload_digest")).distinct(), "revisited")
    originals = ws.stage(responses.select("page_id", "payload_digest", "payload_bytes").join(wanted, "payload_digest", "left_semi")
                         .groupBy("payload_digest").agg(F.min("page_id").alias("refers_to"), F.max("payload_bytes").alias("payload_bytes")),
                         "originals")
    revisits = revisits.withColumnRenamed("digest", "payload_digest").join(originals, "payload_digest", "left").select(
        "page_id", "url", F.lit("revisit").alias("record_type"), F.lit(None).cast("binary").alias("payload"),
        "payload_bytes", "payload_digest", "refers_to")
    return responses.withColumn("refers_to", F.lit(None).cast("bigint")).unionByName(revisits)
