"""Web pages as WARC archives, with an index that lets selected records be read alone.

Every task writes its pages to an archive of its own, one gzip member for each record, and
returns the index: file, offset, length, URL and digest. Reading starts from the index.
Its rows are sorted by place, and records that lie close together are fetched in one read.

Pages of the same large payload are stored once. The one with the largest id is a response
record, all others revisit it. Rows that share that id are responses as well. A null
payload is stored as an empty one, a null URL is left out, and a page with a null id is
always a response. An empty table gives an empty index.

The folder may be any that `pyarrow.fs` can open and all executors share. A task that is
run again writes another archive; those of lost tasks are in no index and do no harm.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from datetime import UTC, datetime
from urllib.parse import quote, unquote
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crimelens.llm.tables import load, written
from crimelens.workspace import run_folder

LEAST_REVISIT = 1000  # bytes of a payload from which on it is stored only once
LEVEL = 3
GAP = 1 << 16  # bytes between two records that are read over rather than skipped
READ = 1 << 23  # most bytes in one read, unless a record is larger
TASK = 1 << 24  # bytes of archives that a task reads; the index itself is too small to tell

INDEX = "file string, offset bigint, length bigint, url string, digest string, id string"
RECORD = "id string, url string, record_type string, refers_to string, payload_bytes bigint, payload_digest string, payload binary"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record(name: str | None, url: str | None, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    """A WARC/1.1 response record, or a revisit record if the payload is stored elsewhere."""
    urn = lambda x: f"<urn:page:{quote(x, safe='')}>" if x is not None else "<urn:page>"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if refers_to is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {urn(name)}", f"WARC-Date: {date}"]
    if url is not None:
        head.append(f"WARC-Target-URI: {quote(url, safe=''.join(map(chr, range(33, 127))))}")
    if refers_to is not None:
        head += [f"WARC-Refers-To: {urn(refers_to)}", f"WARC-Profile: {PROFILE}"]
    head += [f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def parsed(data: bytes) -> dict:
    """The fields of a record; raises ValueError if a response's payload doesn't match its digest."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    name = lambda urn: unquote(urn[len("<urn:page:"):-1]) if urn and urn != "<urn:page>" else None
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    response = fields["WARC-Type"] == "response"
    if response and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"payload of {fields['WARC-Record-ID']} doesn't match its digest")
    size = next(int(line[16:]) for line in http.decode().split("\r\n") if line.startswith("Content-Length: "))
    return {"id": name(fields["WARC-Record-ID"]), "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"],
            "refers_to": name(fields.get("WARC-Refers-To")), "payload_bytes": size, "payload_digest": digest,
            "payload": payload if response else None}


def opened(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder or file as Spark names it; S3 has a scheme of its own there."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]://", "s3://", uri))


def _write(batches, folder: str, date: str):
    store, path = opened(folder)
    store.create_dir(path, recursive=True)
    name = f"{TaskContext.get().partitionId():05}-{uuid4().hex}.warc.gz"
    schema = pa.schema([(n, pa.string() if kind == "string" else pa.int64()) for n, kind in (c.split() for c in INDEX.split(", "))])
    out, at = None, 0
    for batch in batches:
        rows = []
        for row in zip(*(column for column in batch.columns)):
            key, url, html, digest, first = (x.as_py() for x in row)
            pack = zlib.compressobj(LEVEL, zlib.DEFLATED, 31)
            data = pack.compress(record(key, url, (html or "").encode(), digest, first, date)) + pack.flush()
            out = out or store.open_output_stream(f"{path}/{name}", compression=None)
            out.write(data)
            rows.append({"file": f"{folder}/{name}", "offset": at, "length": len(data), "url": url, "digest": digest, "id": key})
            at += len(data)
        yield pa.RecordBatch.from_pylist(rows, schema=schema)
    if out:
        out.close()


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", html: str = "html",
                   least_revisit: int = LEAST_REVISIT) -> DataFrame:
    """Write a record for every row to archives in `folder`; returns their index, itself a written table."""
    text = F.coalesce(F.col(html), F.lit(""))
    rows = pages.select(F.col(key).alias("k"), F.col(url).alias("url"), F.col(html).alias("html"), F.sha1(text).alias("digest"))
    large = rows.where(F.octet_length("html") >= least_revisit).select("k", "digest")
    groups = large.groupBy("digest").agg(F.max("k").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    revisits = written(large.join(groups, "digest").where("k < first").distinct(), "revisits").toDF("digest_", "k_", "first")
    marked = rows.join(revisits, (F.col("k") == F.col("k_")) & (F.col("digest") == F.col("digest_")), "left")
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    index = marked.select(F.col("k").cast("string"), "url", "html", "digest", F.col("first").cast("string"))
    return written(index.mapInArrow(lambda b: _write(b, folder, date), INDEX), "archive_index")


def _read(batches):
    kinds = {"string": pa.string(), "bigint": pa.int64(), "binary": pa.binary()}
    schema = pa.schema([(n, kinds[kind]) for n, kind in (c.split() for c in RECORD.split(", "))])
    name, source = None, None
    for batch in batches:
        rows = list(zip(*(batch.column(i).to_pylist() for i in range(3))))
        at = 0
        while at < len(rows):
            file, start, length = rows[at]
            end, last = start + length, at + 1
            while last < len(rows) and rows[last][0] == file and rows[last][1] - end <= GAP and rows[last][1] + rows[last][2] - start <= READ:
                end = max(end, rows[last][1] + rows[last][2])
                last += 1
            if file != name:
                store, path = opened(file)
                name, source = file, store.open_input_file(path)
            data = source.read_at(end - start, start)
            yield pa.RecordBatch.from_pylist([parsed(zlib.decompress(data[o - start:o - start + n], 31)) for _, o, n in rows[at:last]], schema=schema)
            at = last


def read_records(index: DataFrame) -> DataFrame:
    """The records that the rows of an index name, with their payloads (null for revisits)."""
    places = index.select("file", "offset", "length")
    size = places.agg(F.sum("length")).first()[0] or 0
    return places.repartitionByRange(size // TASK + 1, "file", "offset").sortWithinPartitions("file", "offset").mapInArrow(_read, RECORD)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages and read them back: size, digest and kind of each page's record."""
    index = write_archives(load(spark, folder, "pages"), run_folder(spark, "archives"))
    return read_records(index).select(F.col("id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                                      F.col("refers_to").cast("long").alias("refers_to"))
