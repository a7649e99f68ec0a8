"""Pages as WARC archives: written, normalised to one gzip member per record, indexed and read back.

Spark writes each task's records as one gzip stream. Such a file can only be read from its start, so a
normaliser inflates it once, gives every record a gzip member of its own and writes a sidecar index with
each member's offset and length. Readers then fetch single records. Pages with equal payloads are stored once:
the one with the smallest id as response, the others as revisits that refer to it.

Archives and sidecars go through ``pyarrow.fs``, so their folder is a path it reaches from every executor
(a shared mount, S3, GCS, or HDFS with libhdfs); the pages themselves are read by Spark.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.operators.sizing import broadcast_if_small
from logweave.session import ensure_checkpoint_dir
from logweave.sources.tables import table_path

CRLF = "\r\n"
INDEX_SCHEMA = "archive string, offset long, length long, page_id long"
RECORD_SCHEMA = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def base32_sha1(data: Column) -> Column:
    """Upper-case base32 SHA-1: every five hex digits are 20 bits, which are four base-32 digits."""
    digits = F.sha1(data)
    parts = [F.lpad(F.conv(F.substring(digits, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def with_revisits(pages: DataFrame) -> DataFrame:
    """(page_id, url, payload, digest, refers_to): refers_to is the smallest page_id with an equal payload,
    null for that page itself. Only ids and digests are shuffled unless the revisits are too many to broadcast."""
    payload = F.coalesce(F.col("html"), F.lit(""))
    rows = pages.where("page_id is not null").select("page_id", "url", payload.alias("payload")).withColumn("digest", base32_sha1(F.col("payload").cast("binary")))
    small = rows.select("page_id", "digest")
    first = small.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = small.join(first, "digest").where("page_id > refers_to").distinct()
    return rows.join(broadcast_if_small(revisits), ["page_id", "digest"], "left")


def record_text(captured_at: str) -> Column:
    """A WARC 1.1 record without its closing line ends. A revisit keeps the HTTP headers, so the payload's
    length stays known."""
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "),
                    F.octet_length("payload"), F.lit(CRLF * 2))
    block = F.concat(http, F.when(F.col("refers_to").isNull(), F.col("payload")).otherwise(""))
    record_id = lambda page: F.concat(F.lit("<urn:page:"), page.cast("string"), F.lit(">"))
    target = F.coalesce(F.regexp_replace("url", r"[\x00-\x20]", "%20"), F.concat(F.lit("urn:page:"), F.col("page_id")))
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(F.col("refers_to").isNull(), "response").otherwise("revisit")),
        F.concat(F.lit("WARC-Record-ID: "), record_id(F.col("page_id"))),
        F.lit(f"WARC-Date: {captured_at}"),
        F.concat(F.lit("WARC-Target-URI: "), target),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.concat(F.lit("WARC-Refers-To: "), record_id(F.col("refers_to"))),
        F.when(F.col("refers_to").isNotNull(), "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block), F.lit(CRLF)),
        block,
    ]
    return F.concat_ws(CRLF, *lines)  # leaves out the null lines


def write_archives(pages: DataFrame, folder: str, records_per_archive: int = 4000, captured_at: str = "1970-01-01T00:00:00Z") -> None:
    """Write a record for every row of ``pages`` (page_id, url, html; null html: empty payload). Rows without
    page_id are left out, as a record is named by it. Every file
    is one gzip stream of at most ``records_per_archive`` records."""
    (with_revisits(pages).select(record_text(captured_at).alias("value")).write
     .option("compression", "gzip").option("lineSep", CRLF * 2).option("maxRecordsPerFile", records_per_archive).text(folder))


def located(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and inner path of a URI; Spark writes local ones with a single slash."""
    return fs.FileSystem.from_uri(path.replace("file:/", "file:///", 1) if path.startswith("file:/") and not path.startswith("file://") else path)


def read_record(stream: BinaryIO) -> tuple[dict[str, str], bytes, bytes] | None:
    """The next record: headers, block, and all its bytes. None at the end of the stream."""
    head = [stream.readline()]
    if not head[0]:
        return None
    while head[-1].strip():
        head.append(stream.readline())
    headers = dict(line.decode().rstrip(CRLF).split(": ", 1) for line in head[1:-1])
    block = stream.read(int(headers["Content-Length"]))
    return headers, block, b"".join([*head, block, stream.read(4)])


def page_of(record_id: str) -> int:
    return int(record_id.removeprefix("<urn:page:").removesuffix(">"))


def normalise_archive(source: str, target: str, attempt: str) -> int:
    """Rewrite one archive with a gzip member per record and its sidecar ``target``.index, a JSON line per
    record. Both appear under their names only when complete, so a repeated attempt does no harm."""
    (reading, path), (writing, out) = located(source), located(target)
    offset, lines = 0, []
    with reading.open_input_stream(path, compression=None) as raw, gzip.GzipFile(fileobj=raw) as whole, writing.open_output_stream(f"{out}.{attempt}", compression=None) as members:
        while record := read_record(whole):
            member = gzip.compress(record[2], 6, mtime=0)
            members.write(member)
            lines.append(json.dumps({"archive": target, "offset": offset, "length": len(member), "page_id": page_of(record[0]["WARC-Record-ID"])}))
            offset += len(member)
    with writing.open_output_stream(f"{out}.index.{attempt}", compression=None) as sidecar:
        sidecar.write("".join(f"{line}\n" for line in lines).encode())
    for name in (out, f"{out}.index"):
        writing.move(name + f".{attempt}", name)
    return len(lines)


def normalise(spark: SparkSession, source: str, target: str) -> int:
    """Normalise every archive in folder ``source`` into the new folder ``target``, one per task step.
    Returns the number of records."""
    filesystem, path = located(target)
    filesystem.create_dir(path)

    def rewrite(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        attempt = str(TaskContext.get().taskAttemptId())
        for batch in batches:
            names = [f"{target}/{p.rsplit('/', 1)[1].split('.')[0]}.warc.gz" for p in batch["path"]]
            yield pd.DataFrame({"records": [normalise_archive(p, name, attempt) for p, name in zip(batch["path"], names)]})

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(source).select("path")
    spread = files.repartition(max(1, files.count()))
    return spread.mapInPandas(rewrite, "records long").agg(F.sum("records")).first()[0] or 0


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the normalised archives in ``folder``: page_id, payload_bytes, payload_digest,
    record_type, refers_to. Records are fetched one by one through the sidecar index; a response whose
    payload doesn't have the digest it names raises an error."""
    index = spark.read.schema(INDEX_SCHEMA).option("pathGlobFilter", "*.index").json(folder)

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for archive, entries in batch.groupby("archive"):
                filesystem, path = located(archive)
                with filesystem.open_input_file(path) as file:
                    for offset, length in zip(entries["offset"], entries["length"]):
                        file.seek(offset)
                        rows.append(described(gzip.decompress(file.read(length))))
            yield pd.DataFrame(rows, columns=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]).astype({"refers_to": "Int64"})

    return index.mapInPandas(fetch, RECORD_SCHEMA)


def described(record: bytes) -> tuple[int, int, str, str, int | None]:
    """What one record says about its page; a response's payload is measured, not believed."""
    from io import BytesIO

    headers, block, _ = read_record(BytesIO(record))
    http, payload = block.split(b"\r\n\r\n", 1)
    digest, kind = headers["WARC-Payload-Digest"].removeprefix("sha1:"), headers["WARC-Type"]
    size = int(http.rsplit(b"Content-Length: ", 1)[1])
    if kind == "response" and (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()) != (size, digest):
        raise ValueError(f"record {headers['WARC-Record-ID']} is damaged")
    refers = headers.get("WARC-Refers-To")
    return page_of(headers["WARC-Record-ID"]), size, digest, kind, page_of(refers) if refers else None


def archive_pages(pages: DataFrame, folder: str, records_per_archive: int = 4000) -> DataFrame:
    """Write ``pages`` as normalised archives with sidecar indexes into the new folder ``folder`` and return
    what they hold, read back. The unnormalised files are removed afterwards."""
    spark = pages.sparkSession
    whole = f"{folder}-{uuid.uuid4().hex}"  # new, so what is removed below was made here
    write_archives(pages, whole, records_per_archive)
    normalise(spark, whole, folder)
    filesystem, path = located(whole)
    filesystem.delete_dir(path)
    return read_archives(spark, folder)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All pages through archives in the session's shared checkpoint folder."""
    folder = f"{ensure_checkpoint_dir(spark)}/archives-{uuid.uuid4().hex}"
    return archive_pages(spark.read.parquet(table_path(sf_dir, "pages")), folder)
