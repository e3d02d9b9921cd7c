"""Token ids in binary files: frequent ids in few bytes, read by table lookup.

Ids are replaced by their rank of frequency in the corpus, so that most of them
fit one byte. A rank takes one to four bytes. The lengths stand apart from the
bytes, as two bits each, four to a control byte. A reader looks up each control
byte in a table of 256 rows and so finds where all ranks begin without a loop.

A file holds one document after another: four signed 64-bit integers (document
id, 1 if there is one or 0 for NULL, number of ids, number of data bytes), then
the control bytes and the data bytes. The last control byte is filled up with
rank 0. All integers are little-endian. Files follow each other in the order of
document ids, as the manifest lists them.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapeline.llm.storage import AtomicFile, Workspace, one_task_per_file, open_file
from tapeline.llm.tokens import token_ids

#: Bytes of each of the four ranks that a control byte describes.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1
#: Document id, whether there is one, ids and data bytes.
HEADER = "<4q"
#: Documents that are coded at once.
ROWS = 500
#: Ids that a reader passes on at once.
BATCH_IDS = 1 << 20
MANIFEST = "file string, part int, documents long, ids long, bytes long"


def encode_ranks(ranks: np.ndarray) -> tuple[bytes, bytes, np.ndarray]:
    """Control bytes and data bytes of unsigned 32-bit ranks, a multiple of four of them.

    Also returns where the data of each control byte ends.
    """
    ranks = np.ascontiguousarray(ranks, "<u4")
    extra = ((ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)).reshape(-1, 4)
    control = (extra << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    data = ranks.view(np.uint8).reshape(-1, 4)[np.arange(4) <= extra.reshape(-1, 1)]
    return control.tobytes(), data.tobytes(), np.cumsum(LENGTHS[control].sum(axis=1))


def decode_ranks(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The first ``n`` ranks from control and data bytes."""
    lengths = LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:n]
    starts = np.cumsum(lengths) - lengths
    padded = np.concatenate([np.frombuffer(data, np.uint8), np.zeros(3, np.uint8)])
    ranks = padded[starts].astype(np.uint32)
    for i in (1, 2, 3):
        long = np.flatnonzero(lengths > i)
        ranks[long] |= padded[starts[long] + i].astype(np.uint32) << np.uint32(8 * i)
    return ranks


def tokenize(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """``(doc_id, ids, id_counts)``: unsigned 32-bit ids of each whole text and the end id.

    One row in each batch has ``id_counts``: how often every id occurs in the
    batch, as 64-bit integers. It saves a second pass over all ids.
    """
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [i + end for i in token_ids((t.as_py() for t in batch.column(1)), tokenizer)]
            total = np.zeros(0, np.int64)
            for i in range(0, len(ids), ROWS):
                total = _sum(total, np.bincount(np.frombuffer(b"".join(ids[i:i + ROWS]), "<u4")))
            counts = [total.astype("<i8").tobytes()] + [None] * (len(ids) - 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(ids, pa.binary()), pa.array(counts[:len(ids)], pa.binary())],
                ["doc_id", "ids", "id_counts"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        encode, "doc_id long, ids binary, id_counts binary")


def _sum(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    size = max(len(a), len(b))
    return np.pad(a, (0, size - len(a))) + np.pad(b, (0, size - len(b)))


def frequency_ranks(tokens: DataFrame) -> np.ndarray:
    """Ids from the most to the least frequent, ties by id; one entry per id in use."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for found in (np.frombuffer(c.as_py(), "<i8") for batch in batches for c in batch.column(0)):
            total = _sum(total, found)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    rows = (tokens.select("id_counts").where("id_counts IS NOT NULL").mapInArrow(count, "id long, n long")
            .groupBy("id").agg(F.sum("n").alias("n")).collect())  # at most the vocabulary
    return np.array([r[0] for r in sorted(rows, key=lambda r: (-r[1], r[0]))], np.uint32)


def write_token_files(tokens: DataFrame, vocabulary: np.ndarray, folder: str) -> DataFrame:
    """Write ``(doc_id, ids)`` in ascending order of ``doc_id``; return the manifest's rows.

    ``vocabulary`` maps ranks to ids. Rows with a NULL ``doc_id`` come first.
    Repeated rows are written as often as they occur. Each task writes one file
    under a temporary name and renames it when it is complete. Documents are
    parted at quantiles of their ids, found first from the ids alone, so that
    each is coded once.
    """
    parts = int(tokens.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = np.array(tokens.approxQuantile("doc_id", [i / parts for i in range(parts)], 0.1 / parts))
    ranks = np.zeros(int(vocabulary.max(initial=0)) + 1, np.uint32)
    ranks[vocabulary] = np.arange(len(vocabulary), dtype=np.uint32)

    fill = [int(vocabulary[0] if len(vocabulary) else 0).to_bytes(4, "little") * n for n in range(4)]

    def compact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, ROWS) for b in batches for i in range(0, b.num_rows, ROWS)):
            # These documents are coded at once, each filled up with rank 0 to whole control bytes.
            ids = batch.column(1).to_pylist()
            sizes = [len(i) // 4 for i in ids]
            found = np.frombuffer(b"".join(i + fill[-n % 4] for i, n in zip(ids, sizes)), "<u4")
            control, data, ends = encode_ranks(ranks[found])
            coded, at, start = [], 0, 0
            for doc, n in zip(batch.column(0).to_pylist(), sizes):
                to = at - (-n // 4)
                end = int(ends[to - 1]) if to else 0
                coded.append(struct.pack(HEADER, doc or 0, doc is not None, n, end - start)
                             + control[at:to] + data[start:end])
                at, start = to, end
            part = np.searchsorted(cuts, batch.column(0).fill_null(-(1 << 63)), "right")
            yield pa.RecordBatch.from_arrays(
                [pa.array(part, pa.int32()), batch.column(0), pa.array(coded, pa.binary())], ["part", "doc_id", "coded"])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        file, documents, total = None, 0, 0
        for batch in batches:
            for coded in batch.column(2):
                file = file or AtomicFile(folder, f"tokens-{part:06d}.bin")
                file.write(coded.as_py())
                documents, total = documents + 1, total + struct.unpack_from(HEADER, coded.as_py())[2]
        if file:
            file.commit()
            yield pa.RecordBatch.from_arrays(
                [pa.array([file.name]), pa.array([part], pa.int32()), pa.array([documents]),
                 pa.array([total]), pa.array([file.size])], ["file", "part", "documents", "ids", "bytes"])

    return (tokens.select("doc_id", "ids").mapInArrow(compact, "part int, doc_id long, coded binary")
            .repartitionById(len(cuts) + 1, "part").sortWithinPartitions("doc_id", "coded")
            .mapInArrow(write, MANIFEST))


def read_token_files(manifest: DataFrame, vocabulary: np.ndarray, folder: str) -> DataFrame:
    """``(doc_id, start, ids)`` from the files of a written manifest.

    ``start`` counts the ids of all documents before; ``ids`` are the original
    unsigned 32-bit ids. Each file is read by one task, as a stream.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, start in (r.values() for batch in batches for r in batch.to_pylist()):
            rows, size = [], 0
            with open_file(folder, name) as file:
                while head := file.read(struct.calcsize(HEADER)):
                    doc, known, n, data = struct.unpack(HEADER, head)
                    ids = vocabulary[decode_ranks(file.read(-(-n // 4)), file.read(data), n)].astype("<u4")
                    rows.append((doc if known else None, start, ids.tobytes()))
                    start, size = start + n, size + n
                    if size >= BATCH_IDS:
                        yield _table(rows)
                        rows, size = [], 0
            yield _table(rows)

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = manifest.select("file", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("start"))
    return one_task_per_file(files).mapInArrow(read, "doc_id long, start long, ids binary")


def _table(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * 3
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.binary()))],
        ["doc_id", "start", "ids"])


def token_archive(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Tokenize ``docs``, write the token files and read them back.

    Files and vocabulary go to a new folder under the shared checkpoint folder.
    Returns ``(doc_id, start, ids)`` as ``read_token_files`` does.
    """
    work = Workspace(docs.sparkSession, "token-files")
    tokens = work.keep(tokenize(docs, tokenizer, end_id), "tokens")
    vocabulary = frequency_ranks(tokens)
    manifest = work.keep(write_token_files(tokens, vocabulary, work.path("files")), "manifest")
    work.drop("tokens")
    return read_token_files(manifest, vocabulary, work.path("files"))
