"""Web archives (WARC) with an index of byte ranges.

Writing makes one gzip member per record and, beside the archives, an index with
each record's file, offset, length, URL and digest. Reading starts from the index:
the selected records are sorted by position, neighbouring ranges are merged, and
each merged range is read once.

Records are written to any file system that Arrow can open from a URI (local and
shared folders, HDFS, object stores).
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewatch.llm.common import map_batches, read_table
from scorewatch.session import work_dir

#: Ranges closer than this are read together.
GAP_BYTES = 64 * 1024
#: Records are read in stretches of this many bytes, so a task's memory stays bounded.
READ_BYTES = 8 * 1024 * 1024

INDEX = ("page_id long, file string, offset long, length long, url string, payload_digest string, "
         "record_type string, refers_to long")
_INDEX = pa.schema([("page_id", pa.int64()), ("file", pa.string()), ("offset", pa.int64()),
                    ("length", pa.int64()), ("url", pa.string()), ("payload_digest", pa.string()),
                    ("record_type", pa.string()), ("refers_to", pa.int64())])
RECORD = ("page_id long, url string, payload_bytes long, payload_digest string, record_type string, "
          "refers_to long, payload binary")
_RECORD = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()),
                     ("payload_digest", pa.string()), ("record_type", pa.string()),
                     ("refers_to", pa.int64()), ("payload", pa.binary())])


def _urn(page: int | None) -> str:
    return f"<urn:page:{'' if page is None else page}>"


def _page(urn: str | None) -> int | None:
    number = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def record_bytes(page: int | None, url: str | None, payload: bytes, digest: str,
                 refers_to: int | None, revisit: bool) -> bytes:
    """One WARC record. A revisit keeps the HTTP header (with the payload's length) only."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if revisit else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
            f"WARC-Record-ID: {_urn(page)}", "WARC-Date: 1970-01-01T00:00:00Z"]
    if url:
        head.append("WARC-Target-URI: " + " ".join(url.split()))
    if revisit:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: {_urn(refers_to)}"]
    head += [f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http;msgtype=response",
             f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """The fields of one record; the digest of a response is computed from its payload."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    length = int(http.rpartition(b"Content-Length: ")[2])
    revisit = fields["WARC-Type"] == "revisit"
    digest = (fields["WARC-Payload-Digest"].removeprefix("sha1:") if revisit
              else base64.b32encode(hashlib.sha1(payload).digest()).decode())
    if not revisit and len(payload) != length:
        raise ValueError(f"{fields['WARC-Record-ID']}: {len(payload)} of {length} bytes")
    return {"page_id": _page(fields["WARC-Record-ID"]), "url": fields.get("WARC-Target-URI"),
            "payload_bytes": length, "payload_digest": digest, "record_type": fields["WARC-Type"],
            "refers_to": _page(fields.get("WARC-Refers-To")), "payload": None if revisit else payload}


def _writer(folder: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Each attempt of a task writes a file of its own; only the index rows of the
        # attempt that succeeds name theirs.
        name = f"{folder}/pages-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex[:8]}.warc.gz"
        store, path = fs.FileSystem.from_uri(name)
        store.create_dir(path.rpartition("/")[0], recursive=True)
        at, out = 0, None
        try:
            for batch in batches:
                rows = []
                for page, url, payload, first in zip(*(c for c in batch.columns)):
                    page, url, first = page.as_py(), url.as_py(), first.as_py()
                    payload = payload.as_py() or b""
                    revisit = first is not None and first != page
                    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                    data = gzip.compress(record_bytes(page, url, payload, digest, first, revisit), 3,
                                         mtime=0)
                    out = out or store.open_output_stream(path, compression=None)
                    out.write(data)
                    rows.append((page, name, at, len(data), url, digest,
                                 "revisit" if revisit else "response", first if revisit else None))
                    at += len(data)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [[]] * 8, _INDEX)],
                    schema=_INDEX)
        finally:
            if out:
                out.close()
    return write


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url",
                   html: str = "html", min_revisit_bytes: int = 0) -> DataFrame:
    """Write a record per page under ``folder`` and return the index (stored there too).

    Among payloads of ``min_revisit_bytes`` or more that are equal, the page with the
    smallest id is the response and the others revisit it. A null payload is empty, a null
    URL is left out. Rows that repeat the smallest id are responses again; rows without an
    id are responses unless a page with an id has the same payload.
    """
    rows = pages.select(F.col(key).cast("long").alias("page"), F.col(url).cast("string").alias("url"),
                        F.coalesce(F.col(html), F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("sha", F.sha1("payload"))
    shared = (rows.where(F.length("payload") >= min_revisit_bytes)
              .groupBy("sha").agg(F.min("page").alias("first"), F.count("*").alias("n"))
              .where("n > 1").drop("n"))
    # Spark sends the shared digests to the pages if they are few, else both meet by digest.
    known = rows.join(shared, "sha", "left").select("page", "url", "payload", "first")
    map_batches(known, _writer(f"{folder}/archives"), INDEX).write.parquet(f"{folder}/index")
    return pages.sparkSession.read.parquet(f"{folder}/index")


def coalesce(spans: list[dict], gap: int) -> Iterator[tuple[int, int, list[dict]]]:
    """(start, end, spans) of the ranges to read, from spans sorted by offset."""
    run: list[dict] = []
    end = 0
    for s in spans:
        if run and s["offset"] - end > gap:
            yield run[0]["offset"], end, run
            run = []
        end = max(end, s["offset"] + s["length"]) if run else s["offset"] + s["length"]
        run.append(s)
    if run:
        yield run[0]["offset"], end, run


def _reader(gap: int):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = source = None
        for batch in batches:
            for file, spans in zip(*batch.columns):
                if file.as_py() != name:
                    name = file.as_py()
                    store, path = fs.FileSystem.from_uri(name)
                    source = store.open_input_file(path)
                for start, end, run in coalesce(spans.as_py(), gap):
                    data = memoryview(source.read_at(end - start, start))
                    yield pa.RecordBatch.from_pylist(
                        [parse_record(zlib.decompress(data[s["offset"] - start:][:s["length"]], 31))
                         for s in run], schema=_RECORD)
    return read


def read_records(selected: DataFrame, gap: int = GAP_BYTES, most: int = READ_BYTES,
                 tasks: int | None = None) -> DataFrame:
    """The records of the selected index rows: ``page_id, url, payload_bytes, payload_digest,
    record_type, refers_to, payload`` (null payload for revisits).

    Rows are grouped by stretches of ``most`` bytes of a file; inside one, ranges at most
    ``gap`` bytes apart are read together. A row selected twice is read twice. ``tasks`` (the
    session's number of shuffle partitions, unless given) share the stretches: the index is small,
    so Spark would give all of it, and with it all archives, to one.
    """
    tasks = tasks or int(selected.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    stretches = (selected.withColumn("stretch", F.floor(F.col("offset") / most))
                 .repartition(tasks, "file", "stretch").groupBy("file", "stretch")
                 .agg(F.array_sort(F.collect_list(F.struct("offset", "length"))).alias("spans")))
    return map_batches(stretches.select("file", "spans"), _reader(gap), RECORD)


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page, then read all records back through the index."""
    index = write_archives(read_table(spark, tables_dir, "pages"), work_dir(spark, "warc"))
    return read_records(index).drop("payload", "url")
