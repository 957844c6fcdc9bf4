"""Packing documents into training sequences beside lexically related ones.

Documents are tokenized and end with an end id. Stretches of a full window are sequences of their own; what
is left of each document is packed by retrieval. The leftovers are dealt over shards of about equal size by content, so that
related ones meet far more often than by chance: a tree, learned from a sample, halves them again and again along the direction in
which their BM25 weights (projected to a few dimensions) differ most. Large groups of like texts are halved as well. Each shard has
an inverted BM25 index of its tokens, weighted by how rare each token is in the whole corpus. The longest unused leftover of a shard is a
seed: the index returns its unused neighbours, the best first, and those that fit fill its window. The best that doesn't fit is cut to
fill the window exactly; the rest of it is used later. A window takes equal texts only once, unless nothing else is left in
the shard. So only a shard's last sequence needs padding.

A null or empty text is its end id alone. Rows that repeat a doc_id, as a mix of documents has, are packed one by one. An
empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from joblake.llm.common import documents, prepare_workers, release_memory, text_encoder, text_slices, tokenizer_json
from joblake.sources.tables import materialize

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
WINDOW = 2048
SHARD_DOCUMENTS = 4000
NEIGHBOURS = 64
DIMENSIONS = 64
#: Documents a shard from which the tree is learned.
SHARD_SAMPLE = 16
K1, B = 1.2, 0.75

PIECE = "doc_id bigint, start bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"
#: Sequences of full windows have smaller numbers, those of shards start here.
_FIRST_SHARD_SEQUENCE = 1 << 62


def tokenize(docs: DataFrame, tokenizer_text: str, end_id: int = END_ID) -> DataFrame:
    """(doc_id, n, ids): each document's ids in as few bytes as the vocabulary needs, two or four each."""
    prepare_workers(docs.sparkSession)
    tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer_text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer.value)
        kind = _id_type(encoder.tokenizer.get_vocab_size())
        for part in text_slices(batches):
            ids = [np.append(np.frombuffer(x, "<u4"), np.uint32(end_id)).astype(kind)
                   for x in encoder.encode_all(part.column("text").to_pylist())]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array([len(x) for x in ids], pa.int64()),
                                              pa.array([x.tobytes() for x in ids], pa.binary())], ["doc_id", "n", "ids"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, n bigint, ids binary")


def _id_type(vocabulary: int) -> str:
    return "<u2" if vocabulary <= 1 << 16 else "<u4"


def _unpacked(ids: bytes, n: int) -> np.ndarray:
    return np.frombuffer(ids, "<u2" if len(ids) == 2 * n else "<u4")


def _full_windows(tokens: DataFrame, window: int) -> DataFrame:
    """Pieces of a whole window each, from the start of every document; numbered by task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        numbers = count(TaskContext.get().partitionId() << 38)
        for batch in batches:
            for doc_id, n, ids in zip(*(c.to_pylist() for c in batch.columns)):
                own = _unpacked(ids, n).astype("<u4")
                yield pa.RecordBatch.from_pylist([
                    {"doc_id": doc_id, "start": a, "doc_tokens": n, "sequence_id": next(numbers), "offset": 0,
                     "ids": own[a:a + window].tobytes()} for a in range(0, n - window + 1, window)], schema=_SCHEMA)

    return tokens.where(F.col("n") >= window).select("doc_id", "n", "ids").mapInArrow(run, PIECE)


_SCHEMA = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("doc_tokens", pa.int64()),
                     ("sequence_id", pa.int64()), ("offset", pa.int64()), ("ids", pa.binary())])


def _documents_with_token(rest: DataFrame) -> np.ndarray:
    """By token id: how many leftovers have it. Each task sends one row a token."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1, dtype=np.int64)
        for batch in batches:
            for n, ids in zip(batch.column("n").to_pylist(), batch.column("ids").to_pylist()):
                own = np.unique(_unpacked(ids, n))
                if own[-1] >= len(counts):
                    counts = np.pad(counts, (0, int(own[-1]) + 1 - len(counts)))
                counts[own] += 1
        at = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(counts[at])], ["token", "n"])

    found = dict(rest.select("n", "ids").mapInArrow(run, "token bigint, n bigint").groupBy("token").agg(F.sum("n")).collect())
    out = np.zeros(max(found, default=0) + 1, dtype=np.int64)
    out[list(found)] = list(found.values())
    return out


def bm25_weights(rarity: np.ndarray, times: np.ndarray, length: np.ndarray | int, mean_length: float) -> np.ndarray:
    return rarity * times * (K1 + 1) / (times + K1 * (1 - B + B * length / mean_length))


@lru_cache(maxsize=1)
def _signs(n_tokens: int) -> np.ndarray:
    return np.random.default_rng(0).choice(np.array([-1, 1], np.float32), (n_tokens, DIMENSIONS))


def content_points(texts: list[np.ndarray], places: np.ndarray, rarity: np.ndarray, mean_length: float) -> np.ndarray:
    """A point for each text, near those of texts that share many rare tokens.

    The last coordinate is tiny and comes from `places` (any 64-bit numbers), so that equal texts can be told apart.
    """
    out, signs = np.zeros((len(texts), DIMENSIONS + 1), np.float32), _signs(len(rarity))
    for row, text in zip(out, texts):
        tokens, times = np.unique(text, return_counts=True)
        own = bm25_weights(rarity[tokens], times, len(text), mean_length).astype(np.float32) @ signs[tokens]
        row[:-1] = own / (np.linalg.norm(own) or 1)
    out[:, -1] = places / 2.0 ** 63 * 1e-3
    return out


def split_tree(points: np.ndarray, leaves: int) -> tuple | None:
    """Nested (axis, cut, leaves below the cut, tree below, tree above); None is a leaf."""
    if leaves == 1 or len(points) < 2:
        return None
    axis = np.linalg.eigh(np.cov(points.T.astype(np.float64)))[1][:, -1]
    axis[-1] += 1e-3
    along, below = points @ axis, leaves // 2
    cut = np.quantile(along, below / leaves)
    return (axis, cut, below, split_tree(points[along < cut], below), split_tree(points[along >= cut], leaves - below))


def leaf_numbers(points: np.ndarray, tree: tuple | None, first: int = 0) -> np.ndarray:
    out = np.full(len(points), first, np.int64)
    if tree is not None and len(points):
        axis, cut, below, low, high = tree
        under = points @ axis < cut
        out[under] = leaf_numbers(points[under], low, first)
        out[~under] = leaf_numbers(points[~under], high, first + below)
    return out


def _with_shards(rest: DataFrame, n_shards: int, sample_every: int, rarity: np.ndarray, mean_length: float) -> DataFrame:
    if n_shards == 1:
        return rest.withColumn("shard", F.lit(0).cast("bigint"))

    def points(n: pa.Array, ids: pa.Array, place: pa.Array) -> np.ndarray:
        texts = [_unpacked(x, k) for x, k in zip(ids.to_pylist(), n.to_pylist())]
        return content_points(texts, place.to_numpy(zero_copy_only=False), rarity, mean_length)

    @arrow_udf("binary")
    def point(n: pa.Array, ids: pa.Array, place: pa.Array) -> pa.Array:
        return pa.array([x.tobytes() for x in points(n, ids, place)], pa.binary())

    # The row's number parts rows that are alike in all columns.
    placed = rest.withColumn("place", F.xxhash64("doc_id", "ids", F.monotonically_increasing_id()))
    sample = placed.where(F.pmod("place", F.lit(sample_every)) == 0).select(point("n", "ids", "place")).collect()
    tree = split_tree(np.frombuffer(b"".join(sorted(bytes(x) for x, in sample)), np.float32).reshape(-1, DIMENSIONS + 1), n_shards)

    @arrow_udf("bigint")
    def shard(n: pa.Array, ids: pa.Array, place: pa.Array) -> pa.Array:
        return pa.array(leaf_numbers(points(n, ids, place), tree))

    return placed.withColumn("shard", shard("n", "ids", "place")).drop("place")


class Bm25Index:
    """Postings of a shard's token lists, each with its BM25 weight.

    Tokens that more than an eighth of the documents have get a row of weights by document, which is faster to add up.
    """

    def __init__(self, texts: list[np.ndarray], rarity: np.ndarray, mean_length: float):
        self.n, self.rarity = len(texts), rarity
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        kind = np.int32 if len(rarity) * self.n < 1 << 31 else np.int64
        keys = np.concatenate(texts).astype(kind)
        keys *= self.n
        keys += np.repeat(np.arange(self.n, dtype=kind), lengths)
        keys, times = np.unique(keys, return_counts=True)
        tokens, self.docs = keys // self.n, keys % self.n
        self.first = np.searchsorted(tokens, np.arange(len(rarity) + 1))
        self.weights = bm25_weights(rarity[tokens], times, lengths[self.docs], mean_length)
        common = np.flatnonzero(np.diff(self.first) > self.n / 8)
        self.row = np.full(len(rarity), -1)
        self.row[common] = np.arange(len(common))
        self.rows = np.zeros((len(common), self.n), np.float32)
        inside = self.row[tokens] >= 0
        self.rows[self.row[tokens[inside]], self.docs[inside]] = self.weights[inside]

    def scores(self, text: np.ndarray) -> np.ndarray:
        """By document, over all distinct tokens of `text`."""
        tokens = np.unique(text)
        row = self.row[tokens]
        chosen = np.zeros(len(self.rows), np.float32)
        chosen[row[row >= 0]] = 1
        first, end = self.first[tokens[row < 0]], self.first[tokens[row < 0] + 1]
        size = end - first
        at = np.arange(size.sum()) + np.repeat(end - np.cumsum(size), size)
        return np.bincount(self.docs[at], self.weights[at], self.n) + chosen @ self.rows


def fill_windows(texts: list[np.ndarray], index: Bm25Index, window: int) -> Iterator[list[tuple[int, int, int]]]:
    """Sequences as lists of (document, start, end), which use every token once."""
    begin, length = np.zeros(len(texts), np.int64), np.fromiter(map(len, texts), np.int64, len(texts))
    order, at = np.argsort(-length, kind="stable"), 0
    left, numbers = length > 0, {}
    same = np.array([numbers.setdefault(x.tobytes(), len(numbers)) for x in texts])
    free = left.copy()  # left, and equal to no text of the current sequence

    def take(doc: int, room: int) -> tuple[int, int, int]:
        a = int(begin[doc])
        b = int(min(length[doc], a + room))
        begin[doc] = b
        left[doc] = b < length[doc]
        free[same == same[doc]] = False
        return doc, a, b

    while True:
        while at < len(order) and not left[order[at]]:
            at += 1
        if at == len(order):
            return
        seed = int(order[at])
        scores = index.scores(texts[seed])
        free[:] = left
        sequence = [take(seed, window)]
        room = window - (sequence[0][2] - sequence[0][1])
        while room and left.any():
            if not free.any():
                free[:] = left
            near = np.where(free, scores, -1.0)
            best = np.argpartition(-near, NEIGHBOURS)[:NEIGHBOURS] if len(near) > NEIGHBOURS else np.arange(len(near))
            best = best[np.lexsort((best, -near[best]))]
            best = best[free[best]].tolist()
            for doc in best:
                if free[doc] and length[doc] - begin[doc] <= room:
                    sequence.append(take(doc, room))
                    room = window - sum(b - a for _, a, b in sequence)
            cut = next((doc for doc in best if free[doc]), None)
            if room and cut is not None:
                sequence.append(take(cut, room))
                room = 0
        yield sequence


def pack_documents(docs: DataFrame, tokenizer_text: str, end_id: int = END_ID, window: int = WINDOW,
                   shard_documents: int = SHARD_DOCUMENTS) -> DataFrame:
    """Pieces (doc_id, start, doc_tokens, sequence_id, offset, ids); ids as little-endian unsigned 32-bit integers."""
    tokens = materialize(tokenize(docs, tokenizer_text, end_id))
    bytes_each = "int(octet_length(ids) / n)"
    rest = tokens.where(F.col("n") % window > 0).selectExpr(
        "doc_id", f"n - n % {window} AS start", "n AS doc_tokens", f"n % {window} AS n",
        f"substring(ids, int((n - n % {window}) * {bytes_each} + 1), int(n % {window} * {bytes_each})) AS ids")
    n_docs, mean_length = rest.agg(F.count("*"), F.avg("n")).first()
    frequency = _documents_with_token(rest)
    rarity = np.log1p((n_docs - frequency + 0.5) / (frequency + 0.5))
    n_shards = max(1, -(-n_docs // shard_documents))

    def pack_shard(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "ids"], ignore_index=True)
        texts = [_unpacked(ids, n) for ids, n in zip(rows["ids"], rows["n"])]
        out = []
        for i, sequence in enumerate(fill_windows(texts, Bm25Index(texts, rarity, mean_length), window)):
            offset = 0
            for doc, a, b in sequence:
                out.append((doc, a, _FIRST_SHARD_SEQUENCE + (key[0] << 32) + i, offset, texts[doc][a:b].astype("<u4").tobytes()))
                offset += b - a
        release_memory()
        doc, a, sequence_id, offset, ids = zip(*out)
        own = rows.iloc[list(doc)]
        return pd.DataFrame({"doc_id": own["doc_id"].array, "start": own["start"].array + np.array(a),
                             "doc_tokens": own["doc_tokens"].array, "sequence_id": sequence_id, "offset": offset, "ids": ids})

    dealt = _with_shards(rest, n_shards, max(1, shard_documents // SHARD_SAMPLE), rarity, mean_length)
    packed = dealt.groupBy("shard").applyInPandas(pack_shard, PIECE)
    return _full_windows(tokens, window).unionByName(packed)


def piece_digests(pieces: DataFrame) -> DataFrame:
    """(doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset)."""
    return pieces.select("doc_id", "start", (F.octet_length("ids") / 4).cast("bigint").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def pack_documents_job(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of every document lies in the packed sequences."""
    return piece_digests(pack_documents(documents(spark, tables_dir), tokenizer_json(tokenizer_dir, TOKENIZER_FILE)))
