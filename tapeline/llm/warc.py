"""WARC archives of crawled pages: deterministic shards, written and read by Spark.

Records are sorted by page. The bounds of the shards follow from the data alone,
so the same pages always give the same files, whatever the cluster. A shard
starts a new file when the compressed size of the current one reaches a limit.
Headers and digests are made anew from the payload. Of pages with equal payloads
one keeps the payload and the others are revisit records that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from tapeline.llm.storage import AtomicFile, Workspace, one_task_per_file, open_file

#: Payloads from this size on are written once.
REVISIT_BYTES = 1_000
SHARD_BYTES = 64 << 20
FILE_BYTES = 1 << 30
CRAWL_DATE = "2024-01-01T00:00:00Z"
MANIFEST = "file string, shard int, records long, bytes long"
RECORDS = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def shard_bounds(pages: DataFrame, shard_bytes: int) -> np.ndarray:
    """The first ``page_id`` of every shard but the first.

    They are quantiles of a sample, the pages with the lowest hashes: about 30
    for each shard. The sample decides only where shards end; all pages are written.
    """
    size = pages.agg(F.sum(F.octet_length("payload"))).first()[0] or 0
    shards = size // shard_bytes + 1
    numbers = pages.where("page_id IS NOT NULL").select("page_id").distinct()
    share = min(1.0, 30 * shards / max(1, numbers.count()))
    ids = np.sort(numbers.where((F.xxhash64("page_id").bitwiseAND((1 << 63) - 1)) <= int(share * ((1 << 63) - 1024)))
                  .toArrow()["page_id"].to_numpy())
    return np.unique(ids[len(ids) * np.arange(1, shards) // shards]) if len(ids) else np.empty(0, np.int64)


def revisits(pages: DataFrame, least: int = REVISIT_BYTES) -> DataFrame:
    """``(page_id, digest, refers_to)`` for pages whose large payload occurs more than once.

    ``refers_to`` is the largest ``page_id`` with the payload. It refers to itself.
    """
    digests = (pages.where(F.octet_length("payload") >= least).where("page_id IS NOT NULL")
               .select("page_id", F.sha1("payload").alias("digest")))
    groups = (digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n"))
              .where("n > 1").drop("n"))
    return digests.distinct().join(groups, "digest").select("page_id", "digest", "refers_to")


def _uri(page_id: int | None, copy: int) -> str:
    return f"<urn:x-page:{'null' if page_id is None else page_id}:{copy}>"


def warc_record(page_id: int | None, copy: int, url: str | None, payload: bytes,
                refers_to: int | None, date: str = CRAWL_DATE) -> bytes:
    """One record, compressed as a gzip member of its own.

    A revisit has the HTTP headers but no payload; its digest and its
    Content-Length header still describe the whole payload.
    """
    digest = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if refers_to is not None else http + payload
    headers = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
               f"WARC-Record-ID: {_uri(page_id, copy)}", f"WARC-Date: {date}"]
    if url:
        headers.append("WARC-Target-URI: " + quote(url, safe="%/:=&?~#+!$,;'@()*[]|"))
    if refers_to is not None:
        headers += [f"WARC-Refers-To: {_uri(refers_to, 0)}", f"WARC-Profile: {_PROFILE}"]
    headers += [f"WARC-Payload-Digest: {digest}",
                "WARC-Block-Digest: sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode(),
                "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    gzip = zlib.compressobj(6, zlib.DEFLATED, 31)
    return gzip.compress("\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + gzip.flush()


def write_archives(pages: DataFrame, folder: str, shard_bytes: int = SHARD_BYTES,
                   file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write ``(page_id, url, payload)`` as WARC files; return the manifest's rows.

    The rows must be written to storage before the files are read: a manifest
    lists only files that are complete. Pages with a NULL ``page_id`` come first
    and are never merged. Of repeated rows the first has the payload.
    """
    bounds = shard_bounds(pages, shard_bytes)

    @F.pandas_udf(IntegerType())
    def shard(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, ids.fillna(np.iinfo(np.int64).min).astype(np.int64), "right"))

    # What a page refers to travels as a row of its own, sorted just before the page.
    notes = revisits(pages).select("page_id", F.lit(0).alias("is_page"), "digest", F.lit(None).alias("url"),
                                   F.lit(None).cast("binary").alias("payload"), "refers_to")
    rows = notes.union(pages.select("page_id", F.lit(1), F.lit(None), "url", "payload", F.lit(None)))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        written, file, number, current = [], None, 0, None
        page, copy, refers, seen = object(), 0, {}, set()

        def close() -> None:
            file.commit()
            written.append((file.name, current, records, file.size))

        for batch in batches:
            for row in batch.to_pylist():
                if row["page_id"] != page:
                    page, copy, refers, seen = row["page_id"], 0, {}, set()
                if not row["is_page"]:
                    refers[row["digest"]] = row["refers_to"]
                    continue
                if file and (row["shard"] != current or file.size >= file_bytes):
                    close()
                    number = number + 1 if row["shard"] == current else 0
                    file = None
                if not file:
                    current, records = row["shard"], 0
                    file = AtomicFile(folder, f"pages-{current:05d}-{number:05d}.warc.gz")
                digest = hashlib.sha1(row["payload"]).hexdigest()
                target = refers.get(digest)
                if target == page and digest not in seen:
                    target = None
                seen.add(digest)
                file.write(warc_record(page, copy, row["url"], row["payload"], target))
                copy, records = copy + 1, records + 1
        if file:
            close()
        columns = list(zip(*written)) or [()] * 4
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int32(), pa.int64(), pa.int64()))],
            ["file", "shard", "records", "bytes"])

    return (rows.withColumn("shard", shard("page_id"))
            .repartitionById(len(bounds) + 1, "shard")
            .sortWithinPartitions("shard", "page_id", "is_page", "url", "payload")
            .mapInArrow(write, MANIFEST))


def _headers(stream) -> dict[bytes, bytes]:
    found = {}
    while line := stream.readline().strip():
        name, _, value = line.partition(b":")
        found[name.lower()] = value.strip()
    return found


def read_records(stream) -> Iterator[tuple]:
    """The records of an uncompressed WARC stream, as ``RECORDS`` and the payload.

    A response's size and digest are computed from its payload and must agree
    with its headers. Those of a revisit are read from its headers.
    """
    while stream.readline():
        head = _headers(stream)
        end = stream.tell() + int(head[b"content-length"])
        stream.readline()
        http = _headers(stream)
        payload = stream.read(end - stream.tell())
        stream.read(4)
        digest = base64.b32decode(head[b"warc-payload-digest"].removeprefix(b"sha1:")).hex()
        size = int(http[b"content-length"])
        kind = head[b"warc-type"].decode()
        if kind == "response" and (hashlib.sha1(payload).hexdigest(), len(payload)) != (digest, size):
            raise ValueError(f"damaged record {head[b'warc-record-id']!r}")

        def page(name: bytes) -> int | None:
            number = head.get(name, b"::null:").split(b":")[2]
            return None if number == b"null" else int(number)

        url = head.get(b"warc-target-uri")
        yield (page(b"warc-record-id"), url.decode() if url else None, kind,
               page(b"warc-refers-to"), size, digest, payload)


def read_archives(manifest: DataFrame, folder: str) -> DataFrame:
    """The records of all files of a written manifest, one task and one stream for each file."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import gzip

        for name in (n for batch in batches for n in batch.column(0).to_pylist()):
            with open_file(folder, name) as raw, gzip.open(raw) as stream:
                rows = []
                for record in read_records(stream):
                    rows.append(record[:6])
                    if len(rows) == 10_000:
                        yield _records(rows)
                        rows = []
                yield _records(rows)

    return one_task_per_file(manifest.select("file")).mapInArrow(read, RECORDS)


def _records(rows: list[tuple]) -> pa.RecordBatch:
    types = (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string())
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [()] * 6, types)],
                                      [c.split()[0] for c in RECORDS.split(", ")])


def page_archive(pages: DataFrame) -> DataFrame:
    """Archive ``pages`` (``page_id``, ``url``, ``html``) and read the archives back.

    NULL ``html`` is an empty payload. The files and their manifest go to a new
    folder under the shared checkpoint folder.
    """
    work = Workspace(pages.sparkSession, "warc")
    payloads = pages.select(F.col("page_id").cast("long"), "url",
                            F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"))
    manifest = work.keep(write_archives(payloads, work.path("files")), "manifest")
    return read_archives(manifest, work.path("files"))
