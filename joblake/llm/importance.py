"""Quality selection by importance resampling.

Two generative models of hashed words and word pairs are counted: one over texts labelled good,
one over all texts. A document's importance is the ratio of its probabilities under the two. Adding Gumbel noise to the
logarithm of the importance and keeping the k largest draws k documents without replacement, in proportion to importance.

k is the labelled documents' share of good ones, applied to all documents, unless given; exactly k rows are drawn. Noise comes from a
hash of doc_id, so reruns agree. Texts without words, null ones too, have no importance (logarithm 0) and are drawn only when no others
are left. Equal keys are drawn in the order of doc_id, a null one last; rows that repeat a doc_id share its noise, and of those alike in
both any may come first. Without labels nothing is selected.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from joblake.llm.common import documents, in_fold, prepare_workers, text_slices
from joblake.sources.tables import materialize, read_table

BUCKETS = 1 << 15
#: Labelled good documents whose texts the target model counts, at most about so many.
TARGET_DOCUMENTS = 20_000
#: Occurrences added to each bucket of both models, so that rare words say little.
SMOOTHING = 10.0
FOLDS, HELD_OUT_FOLD = 5, 0
_PAIR = np.uint64(0x9E3779B97F4A7C15)


def _hashed(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(number of the text, bucket) of each word and each pair of neighbouring words."""
    split = pc.ascii_split_whitespace(pc.fill_null(text, "").cast(pa.large_string()))
    words, of = pc.list_flatten(split), pc.list_parent_indices(split).to_numpy()
    coded = pc.dictionary_encode(words)
    known = np.fromiter(map(zlib.crc32, coded.dictionary.cast(pa.large_binary()).to_pylist()), np.uint64)
    one = known[coded.indices.to_numpy()] if len(of) else known
    real = pc.not_equal(words, "").to_numpy(zero_copy_only=False)
    one, of = one[real], of[real]
    pair = (one[:-1] * _PAIR + one[1:]) * _PAIR >> np.uint64(32)
    same = of[:-1] == of[1:]
    return np.concatenate([of, of[1:][same]]), np.concatenate([one, pair[same]]) % np.uint64(BUCKETS)


def count_buckets(texts: DataFrame) -> np.ndarray:
    """Occurrences by bucket over all texts; each task sends one row a bucket."""
    prepare_workers(texts.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, dtype=np.int64)
        for part in text_slices(batches):
            counts += np.bincount(_hashed(part.column("text"))[1].astype(np.int64), minlength=BUCKETS)
        at = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(counts[at])], ["bucket", "n"])

    out = np.zeros(BUCKETS)
    for bucket, n in texts.select("text").mapInArrow(run, "bucket bigint, n bigint").groupBy("bucket").agg(
            F.sum("n")).collect():
        out[bucket] = n
    return out


def with_log_importance(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """(doc_id, log_weight, n): the sum of the weights of a text's buckets, and their number."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            of, bucket = _hashed(part.column("text"))
            sums = np.bincount(of, weights[bucket.astype(np.int64)], part.num_rows)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(sums, pa.float64()),
                                              pa.array(np.bincount(of, minlength=part.num_rows), pa.int64())], ["doc_id", "log_weight", "n"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, log_weight double, n bigint")


def kth_largest(rows: DataFrame, value: str, k: int, bins: int = 1024) -> tuple[float, int]:
    """(the k-th largest value of a column, how many are larger), by counting in ever finer bins; no row leaves its task."""
    (low, high), larger = rows.agg(F.min(value), F.max(value)).first(), 0
    while low < high:
        width = (high - low) / bins
        at = F.least(F.floor((F.col(value).cast("double") - float(low)) / width), F.lit(bins - 1)).cast("int") if low < low + width < high else \
            (F.col(value) > low).cast("int")  # neighbouring numbers
        inside = rows.where(F.col(value).between(low, high)).groupBy(at.alias("bin")).agg(
            F.count("*").alias("n"), F.min(value).alias("a"), F.max(value).alias("b"))
        for _, n, a, b in sorted(inside.collect(), reverse=True):
            if k <= larger + n:
                low, high = a, b
                break
            larger += n
    return low, larger


def draw_largest(rows: DataFrame, values: list[str], k: int) -> Column:
    """Whether a row is among the k largest by the first value, of equal ones by the next, and so on."""
    chosen, tied = F.lit(False), F.lit(True)
    for value in values:
        if k <= 0:
            return chosen
        least, larger = kth_largest(rows.where(tied), value, k)
        chosen |= tied & (F.col(value) > least)
        tied &= F.col(value) == least
        k -= larger
    return chosen | tied


def select_documents(docs: DataFrame, labels: DataFrame, k: int | None = None) -> DataFrame:
    """(doc_id, held_out, log_weight, draw, selected); `labels` has (doc_id, quality)."""
    held_out = in_fold(F.col("doc_id"), FOLDS, HELD_OUT_FOLD)
    known = labels.where(~held_out & F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
    n_good, n_known = known.agg(F.count_if(F.col("quality") == 1), F.count("*")).first()
    share = min(1.0, TARGET_DOCUMENTS / max(n_good, 1))
    good = materialize(known.where((F.col("quality") == 1) & (F.xxhash64("doc_id") / 2.0 ** 64 + 0.5 <= share))
                       .select("doc_id").distinct())
    target = count_buckets(docs.join(F.broadcast(good), "doc_id", "left_semi"))
    raw = count_buckets(docs)
    weights = np.log((target + SMOOTHING) / (raw * (target.sum() / max(raw.sum(), 1)) + SMOOTHING))
    noise = -F.log(-F.log((F.xxhash64("doc_id", F.lit("draw")) / 2.0 ** 64 + 0.5) * (1 - 2e-12) + 1e-12))
    order = {"has_words": (F.col("n") > 0).cast("int"), "draw": F.col("log_weight") + noise,
             "early": F.coalesce(F.bitwise_not("doc_id"), F.lit(-2 ** 63)), "row": F.monotonically_increasing_id()}
    rows = materialize(with_log_importance(docs, weights).withColumns(order))
    n = rows.count()
    k = min(n, round(n * n_good / n_known) if n_known else 0) if k is None else min(k, n)
    return rows.select("doc_id", held_out.alias("held_out"), "log_weight", "draw", draw_largest(rows, list(order), k).alias("selected"))


def select_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Importance of every document and whether it's drawn."""
    return select_documents(documents(spark, tables_dir), read_table(spark, tables_dir, "labels"))
