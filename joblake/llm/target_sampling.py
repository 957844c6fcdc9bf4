"""Drawing documents that resemble a target collection, by importance resampling over hashed word runs.

Texts are cut into words by an untrained splitting rule of the tokenizers library, which also says where each word lies.
Every run of up to `max_words` neighbouring words is a feature and falls into a bucket by its CRC-32. Two histograms, of all
documents and of the target texts, say how much a bucket gains: a thousand times the logarithm of its share among target features over
its share among all. A document's weight is the mean gain of its features, so long texts have no advantage. Gumbel noise from a hash
of doc_id is added, and the highest scores are drawn: a sample without replacement in proportion to the importance.

Texts are split once; their buckets are stored, in two bytes each where that is enough, and read for the histogram and the weights.

Documents of fewer than `min_words` words are never drawn. Ties go to the smaller doc_id, a null one last; rows alike in doc_id share
their noise and have neighbouring ranks. Null texts have no words and weight 0. Without documents the result is empty; without target
texts all gains come from the documents alone.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from joblake.llm.common import documents, prepare_workers, text_slices
from joblake.sources.tables import materialize, read_table

WORD_BREAK = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
MAX_WORDS = 1
BUCKETS = 10_000
MIN_WORDS = 20
PERCENT = 10
SEED = "2024"

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_SECTION_CHARS = 1 << 20
_MEMO_ENTRIES = 1 << 18


def _sections(text: str) -> Iterator[str]:
    """The text in stretches that end before a space, as the splitter's answer takes many times their size."""
    start = 0
    while len(text) - start > _SECTION_CHARS and (cut := text.find(" ", start + _SECTION_CHARS)) >= 0:
        yield text[start:cut]
        start = cut
    yield text[start:]


class _Buckets(dict):
    """Bucket by feature, remembering the first few hundred thousand."""

    def __init__(self, buckets: int):
        super().__init__()
        self.buckets = buckets

    def __missing__(self, feature: str) -> int:
        found = zlib.crc32(feature.encode()) % self.buckets
        if len(self) < _MEMO_ENTRIES:
            self[feature] = found
        return found


class FeatureHasher:
    """Buckets of all runs of 1 to `max_words` neighbouring words."""

    def __init__(self, max_words: int = MAX_WORDS, buckets: int = BUCKETS):
        from tokenizers import Regex, pre_tokenizers

        self.splitter = pre_tokenizers.Split(Regex(WORD_BREAK), behavior="removed")
        self.max_words, self.known = max_words, _Buckets(buckets)

    def features(self, text: str | None) -> tuple[int, np.ndarray]:
        """(number of words, bucket of every feature)."""
        lowered, n_words, before, found = (text or "").encode().translate(_LOWER).decode(), 0, [], []
        for section in _sections(lowered):
            offsets = [pair for _, pair in self.splitter.pre_tokenize_str(section)]
            n_words += len(offsets)
            words = before + [section[a:b] for a, b in offsets]
            for size in range(1, self.max_words + 1):
                first = max(len(before) - size + 1, 0)  # runs that end in this section
                runs = words if size == 1 else [" ".join(words[i:i + size]) for i in range(len(words) - size + 1)]
                found.append(np.fromiter(map(self.known.__getitem__, runs[first:]), np.uint32))
            before = words[len(words) - self.max_words + 1:] if self.max_words > 1 else []
        return n_words, np.concatenate(found)


def hash_features(docs: DataFrame, max_words: int = MAX_WORDS, buckets: int = BUCKETS) -> DataFrame:
    """(doc_id, n_words, buckets): the bucket of every feature of a text, two or four bytes each."""
    prepare_workers(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = FeatureHasher(max_words, buckets)
        for part in text_slices(batches):
            found = [hasher.features(x.as_py()) for x in part.column("text")]
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id"), pa.array([n for n, _ in found], pa.int64()),
                pa.array([x.astype(_number_type(buckets)).tobytes() for _, x in found], pa.binary())], ["doc_id", "n_words", "buckets"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_words bigint, buckets binary")


def _number_type(buckets: int) -> str:
    return "<u2" if buckets <= 1 << 16 else "<u4"


def histogram(hashed: DataFrame, buckets: int = BUCKETS) -> list[int]:
    """Features by bucket; each task sends one row a bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for x in batch.column("buckets"):
                counts += np.bincount(np.frombuffer(x.as_buffer(), _number_type(buckets)), minlength=buckets)
        at = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(counts[at])], ["bucket", "n"])

    found = dict(hashed.select("buckets").mapInArrow(run, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n")).collect())
    return [found.get(bucket, 0) for bucket in range(buckets)]


def gains(everything: list[int], target: list[int]) -> list[int]:
    """By bucket: a thousand times the logarithm of its share in the target over its share in everything, rounded down."""
    n, all_n, target_n = len(everything), float(sum(everything)), float(sum(target))
    return [math.floor(1000 * math.log((t + 1.0) * (all_n + n) / ((s + 1.0) * (target_n + n)))) for s, t in zip(everything, target)]


def with_weights(hashed: DataFrame, gain: list[int]) -> DataFrame:
    """(doc_id, n_words, n_features, weight): the mean gain of a text's features, rounded down."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.array(gain, np.int64)
        for batch in batches:
            own = [np.frombuffer(x.as_buffer(), _number_type(len(gain))) for x in batch.column("buckets")]
            weight = [int(table[x].sum()) // len(x) if len(x) else 0 for x in own]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_words"), pa.array(map(len, own), pa.int64()),
                                              pa.array(weight, pa.int64())], ["doc_id", "n_words", "n_features", "weight"])

    kind = hashed.schema["doc_id"].dataType.simpleString()
    return hashed.mapInArrow(run, f"doc_id {kind}, n_words bigint, n_features bigint, weight bigint")


def ranked(rows: DataFrame, share_percent: int) -> DataFrame:
    """Adds rank to `rows (doc_id, n_features, eligible, score)`: 1, 2, 3 ... for the highest scores, else NULL.

    Rows are counted by score first, so only those of one score are sorted together. Scores lie between about -40,000 and
    60,000, which bounds the counts; noise spreads even equal texts over thousands of them.
    """
    counts = sorted(rows.where("eligible").groupBy("score").count().collect(), reverse=True)
    draws, before, ahead = sum(n for _, n in counts) * share_percent // 100, 0, []
    for score, n in counts:
        if before >= draws:
            break
        ahead.append((score, before))
        before += n
    none = F.lit(None).cast("bigint")
    if not ahead:
        return rows.withColumn("rank", none)
    table = rows.sparkSession.createDataFrame(ahead, "score bigint, ahead bigint")
    high = F.col("eligible") & (F.col("score") >= ahead[-1][0])
    order = Window.partitionBy("score").orderBy(F.asc_nulls_last("doc_id"), "n_features")
    rank = F.col("ahead") + F.row_number().over(order)
    top = rows.where(high).join(F.broadcast(table), "score").withColumn("rank", F.when(rank <= draws, rank))
    return rows.where(~high).withColumn("rank", none).unionByName(top.drop("ahead"))


def draw_documents(docs: DataFrame, target: DataFrame, max_words: int = MAX_WORDS, buckets: int = BUCKETS,
                   min_words: int = MIN_WORDS, share_percent: int = PERCENT, seed: str = SEED) -> DataFrame:
    """(doc_id, n_features, weight, score, rank), one row per document; rank is NULL for those not drawn.

    `target` has a column text. Of the documents with at least `min_words` words, `share_percent` in a hundred are drawn.
    """
    hashed = materialize(hash_features(docs, max_words, buckets))
    target_hashed = hash_features(target.select(F.lit(0).alias("doc_id"), "text"), max_words, buckets)
    weighted = with_weights(hashed, gains(histogram(hashed, buckets), histogram(target_hashed, buckets)))
    digits = F.substring(F.sha2(F.concat_ws(":", F.lit(seed), F.col("doc_id").cast("string")), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("bigint") + 0.5) / 4294967296.0
    score = F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))
    rows = materialize(weighted.select("doc_id", "n_features", "weight", score.alias("score"), (F.col("n_words") >= min_words).alias("eligible")))
    return ranked(rows, share_percent).select("doc_id", "n_features", "weight", "score", "rank")


def draw_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weight of every document and the draw of those most like the benchmark's texts."""
    return draw_documents(documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))
