"""Token ids of a corpus in bit-packed files, and reading them back.

Texts are sorted by doc_id over all tasks; each task writes one file. An id takes as many bits as the largest id of
the vocabulary needs. Ids are packed in blocks, whose offsets the file lists, so numpy unpacks a block at once and
any range of ids is read without the rest.

File layout, little-endian: the blocks; per document its doc_id (int64), number of ids (int64) and whether
doc_id is known (uint8); per block its offset (int64); then a footer of int64: bits, ids per block, ids, documents, and where the
document table starts; then the 8 bytes of MAGIC.

The tasks write through `pyarrow.fs` to a folder every executor reaches, each attempt under a name of its own. The index lists the files
of the attempts that succeeded, so repeated and lost tasks do no harm.

A null text counts as empty; every document has at least the end id. A null doc_id sorts first; rows that repeat
a doc_id are stored one by one, ordered by a hash of their text. An empty table gives an index without files.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from joblake.llm.common import documents, prepare_workers, text_encoder, text_slices, tokenizer_json
from joblake.sources.tables import new_run_dir

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 0
BLOCK_IDS = 1 << 16
MAGIC = b"IDBLOCK1"
_FOOTER = 5 * 8 + len(MAGIC)


def pack(ids: np.ndarray, bits: int) -> bytes:
    planes = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")
    return np.packbits(planes[:, :bits], bitorder="little").tobytes()


def unpack(data: bytes, n: int, bits: int) -> np.ndarray:
    planes = np.unpackbits(np.frombuffer(data, np.uint8), count=n * bits, bitorder="little").reshape(n, bits)
    out = np.zeros((n, 4), dtype=np.uint8)
    out[:, :(bits + 7) // 8] = np.packbits(planes, axis=1, bitorder="little")
    return out.view("<u4")[:, 0]


class IdFileWriter:
    """Appends documents to one file; `with` closes it."""

    def __init__(self, stream, bits: int, block_ids: int = BLOCK_IDS):
        self.stream, self.bits, self.block_ids = stream, bits, block_ids
        self.waiting, self.n_waiting = [], 0
        self.at, self.n_ids = 0, 0
        self.offsets: list[int] = []
        self.doc_ids: list[int | None] = []
        self.lengths: list[int] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.doc_ids.append(doc_id)
        self.lengths.append(len(ids))
        self.n_ids += len(ids)
        self.waiting.append(ids)
        self.n_waiting += len(ids)
        if self.n_waiting >= self.block_ids:
            flat = np.concatenate(self.waiting)
            whole = len(flat) // self.block_ids * self.block_ids
            for i in range(0, whole, self.block_ids):
                self._write(flat[i:i + self.block_ids])
            self.waiting, self.n_waiting = [flat[whole:]], len(flat) - whole

    def _write(self, ids: np.ndarray) -> None:
        data = pack(ids, self.bits)
        self.offsets.append(self.at)
        self.stream.write(data)
        self.at += len(data)

    def __enter__(self) -> IdFileWriter:
        return self

    def __exit__(self, kind, *_) -> None:
        if kind is None:
            if self.n_waiting:
                self._write(np.concatenate(self.waiting))
            known = np.array([x is not None for x in self.doc_ids], dtype=np.uint8)
            for part in (np.array([x or 0 for x in self.doc_ids], dtype="<i8"), np.array(self.lengths, dtype="<i8"), known,
                         np.array(self.offsets, dtype="<i8"),
                         np.array([self.bits, self.block_ids, self.n_ids, len(known), self.at], dtype="<i8")):
                self.stream.write(part.tobytes())
            self.stream.write(MAGIC)
        self.stream.close()


class IdFile:
    """Reads a file of packed ids: any range of ids, or document by document."""

    def __init__(self, stream):
        self.stream, size = stream, stream.size()
        footer = self._read(size - _FOOTER, _FOOTER)
        if footer[-len(MAGIC):] != MAGIC:
            raise ValueError("not a complete file of packed ids")
        self.bits, self.block_ids, self.n_ids, n, at = np.frombuffer(footer[:-len(MAGIC)], "<i8").tolist()
        table = self._read(at, size - _FOOTER - at)
        self.doc_ids, self.lengths = np.frombuffer(table[:16 * n], "<i8").reshape(2, n)
        self.known = np.frombuffer(table[16 * n:17 * n], np.uint8).astype(bool)
        self.offsets = np.append(np.frombuffer(table[17 * n:], "<i8"), at)

    def _read(self, at: int, n: int) -> bytes:
        self.stream.seek(at)
        return self.stream.read(n)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """The ids from position `start` to before `stop`, reading only their blocks."""
        if stop <= start:
            return np.zeros(0, dtype="<u4")
        first, last = start // self.block_ids, (stop - 1) // self.block_ids
        data = self._read(int(self.offsets[first]), int(self.offsets[last + 1] - self.offsets[first]))
        parts = []
        for block in range(first, last + 1):
            at = int(self.offsets[block] - self.offsets[first])
            parts.append(unpack(data[at:int(self.offsets[block + 1] - self.offsets[first])],
                                min(self.block_ids, self.n_ids - block * self.block_ids), self.bits))
        return np.concatenate(parts)[start - first * self.block_ids:stop - first * self.block_ids]


def write_token_files(docs: DataFrame, folder: str, tokenizer_text: str, end_id: int = END_ID) -> DataFrame:
    """Writes the ids of `docs (doc_id, text)` and returns the index, also stored in `folder` as Parquet.

    The index has a row per file in the order of doc_id: (path, first_id, n_ids, n_docs); first_id counts the ids of
    all files before it.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    tokenizer = spark.sparkContext.broadcast(tokenizer_text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        system, root = fs.FileSystem.from_uri(folder)
        part = TaskContext.get().partitionId()
        path = f"{root}/ids-{part:06d}-{uuid.uuid4().hex[:8]}.bin"
        writer = None
        for batch in text_slices(batches):
            if writer is None:
                encoder = text_encoder(tokenizer.value)
                size = encoder.tokenizer.get_vocab_size()
                writer = IdFileWriter(system.open_output_stream(path), max(size - 1, end_id, 1).bit_length())
                writer.__enter__()
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode_all(batch.column("text").to_pylist())):
                writer.add(doc_id, np.append(np.frombuffer(ids, dtype="<u4"), np.uint32(end_id)))
        if writer is not None:
            writer.__exit__(None)
            yield pa.RecordBatch.from_pylist([{"part": part, "path": os.path.basename(path), "n_ids": writer.n_ids,
                                               "n_docs": len(writer.lengths)}])

    system, root = fs.FileSystem.from_uri(folder)
    system.create_dir(root)
    rows = docs.select("doc_id", "text").repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions(
        "doc_id", F.xxhash64("text"))
    files = sorted(rows.mapInArrow(run, "part bigint, path string, n_ids bigint, n_docs bigint").collect())
    first = np.cumsum([0, *(f.n_ids for f in files)]).tolist()
    index = spark.createDataFrame([(f"{folder}/{f.path}", a, f.n_ids, f.n_docs) for f, a in zip(files, first)],
                                  "path string, first_id bigint, n_ids bigint, n_docs bigint")
    index.write.parquet(f"{folder}/index.parquet")
    return spark.read.parquet(f"{folder}/index.parquet")


def read_token_files(index: DataFrame, group_ids: int = 1 << 20) -> DataFrame:
    """(doc_id, start, ids): each document's ids as little-endian unsigned 32-bit integers, and how many ids precede them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for r in b.to_pylist()):
            system, path = fs.FileSystem.from_uri(row["path"])
            with system.open_input_file(path) as stream:
                file = IdFile(stream)
                ends = np.cumsum(file.lengths)
                starts = ends - file.lengths
                at = 0
                while at < len(ends):  # documents of about `group_ids` ids together
                    to = max(at + 1, int(np.searchsorted(ends, starts[at] + group_ids, side="right")))
                    data = file.ids(int(starts[at]), int(ends[to - 1])).tobytes()
                    cuts = 4 * (np.append(starts[at:to], ends[to - 1]) - starts[at])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(file.doc_ids[at:to], pa.int64(), mask=~file.known[at:to]),
                         pa.array(starts[at:to] + row["first_id"]),
                         pa.array([data[a:b] for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist())], pa.binary())],
                        ["doc_id", "start", "ids"])
                    at = to

    n = max(1, index.count())
    return index.repartition(n, "first_id").mapInArrow(run, "doc_id bigint, start bigint, ids binary")


def token_files_job(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Writes all documents' token ids, reads the files back and returns (doc_id, start, n_tokens, ids_crc32)."""
    index = write_token_files(documents(spark, tables_dir), new_run_dir(spark, "token-ids"),
                              tokenizer_json(tokenizer_dir, TOKENIZER_FILE))
    return read_token_files(index).select("doc_id", "start", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
                                          F.crc32("ids").alias("ids_crc32"))
