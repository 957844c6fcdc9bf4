"""Near-duplicate documents by SimHash fingerprints, linked through fuzzy keys from the binary Golay code.

A text's fingerprint has 64 bits, each set if it is set in over half of the hashes of the text's word
shingles, repeats included. Documents whose fingerprints differ in at most two bits are linked.

The 64 bits are cut into three segments of at most 23 bits. Two differing bits leave one segment equal and,
going round the three, a next segment with at most one of them. Every 23-bit word lies within three bits
of exactly one code word of the Golay code, so a word one bit away has that code word among its own ones within
four bits, five or six of them. A key joins the equal segment to a code word's 12-bit index: one side
brings the key of its nearest code word, the other those of all near ones. The join's pairs are then verified.

Keys that very many fingerprints share aren't paired. Their fingerprints are linked through the values within one
bit of them instead: two fingerprints differ in at most two bits exactly if they share such a value, and at
most 65 share one.

A null or empty text has fingerprint zero and links like any other; fewer words than a shingle are one
shingle; repeated rows each get a result; the component of rows without any doc_id is null; an empty
table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from joblake.llm.common import documents, join_checked, prepare_workers, text_slices
from joblake.operators.graph import component_stars
from joblake.sources.tables import materialize

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
MAX_PAIRED_BUCKET = 128
_BLOCK = 1 << 16

#: First bit and width of each segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: Generator polynomial of the binary Golay code of length 23.
GENERATOR = 0b101011100011


def _remainders(words: np.ndarray) -> np.ndarray:
    """Of 23-bit polynomials, divided by GENERATOR."""
    left = words.copy()
    for bit in range(22, 10, -1):
        left ^= np.where(left >> bit & 1, GENERATOR << (bit - 11), 0)
    return left


def _errors() -> np.ndarray:
    """By remainder: the error patterns of up to four bits that leave it, the shortest first, padded with -1."""
    bits = [1 << i for i in range(23)]
    found = np.array([sum(c) for n in range(5) for c in combinations(bits, n)], dtype=np.int64)
    by: list[list[int]] = [[] for _ in range(1 << 11)]
    for pattern, r in zip(found.tolist(), _remainders(found).tolist()):
        by[r].append(pattern)
    width = max(map(len, by))
    return np.array([x + [-1] * (width - len(x)) for x in by], dtype=np.int64)


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The unsigned 64-bit fingerprint of a UTF-8 text, A-Z lower-cased."""
    from xxhash import xxh64_digest

    words = (text or b"").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    set_in = np.zeros(64, dtype=np.int64)
    for at in range(0, n, _BLOCK):
        part = words[at:min(at + _BLOCK, n) + shingle_words - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(shingle_words)))) if n > 1 or \
            len(words) == shingle_words else [b" ".join(words)]
        hashes = np.frombuffer(b"".join([xxh64_digest(x, HASH_SEED) for x in shingles]), dtype=np.uint8)
        set_in += np.unpackbits(hashes.reshape(-1, 8), axis=1).sum(axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(set_in * 2 > n).tobytes())


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, bits): the fingerprint as a signed 64-bit integer."""
    prepare_workers(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            prints = [fingerprint(x.as_py(), shingle_words) for x in part.column("text").cast(pa.large_binary())]
            bits = np.array(prints, dtype=np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(bits)], ["doc_id", "bits"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, bits bigint")


def _fuzzy_keys(prints: DataFrame) -> DataFrame:
    """(bits, key, nearest): three families of keys for each distinct fingerprint."""
    errors = _errors()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = batch.column("bits").to_numpy().view(np.uint64)
            parts = [(bits >> np.uint64(at) & np.uint64((1 << width) - 1)).astype(np.int64) for at, width in SEGMENTS]
            for family in range(3):
                same, near = parts[family], parts[(family + 1) % 3]
                patterns = errors[_remainders(near)]
                row, nth = np.nonzero(patterns >= 0)
                index = (near[row] ^ patterns[row, nth]) >> 11
                keys = (family << 34) | (same[row] << 12) | index
                yield pa.RecordBatch.from_arrays(
                    [pa.array(bits[row].view(np.int64)), pa.array(keys), pa.array(nth == 0)],
                    ["bits", "key", "nearest"])

    return prints.select("bits").mapInArrow(run, "bits bigint, key bigint, nearest boolean")


def _links_in_full_buckets(prints: DataFrame) -> DataFrame:
    """(src, dst): stars around the smallest fingerprint near each value within one bit."""
    flips = [F.lit(0)] + [F.lit(int(np.uint64(1 << i).view(np.int64))) for i in range(64)]
    values = prints.select("bits", F.explode(F.array(*[F.col("bits").bitwiseXOR(x) for x in flips])).alias("value"))
    near = values.groupBy("value").agg(F.collect_set("bits").alias("all")).where(F.size("all") > 1)
    return near.select(F.array_min("all").alias("src"), F.explode("all").alias("dst")).where("src != dst").distinct()


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS, max_bucket: int = MAX_PAIRED_BUCKET) -> DataFrame:
    """(src, dst) of distinct fingerprints; joining linked ones gives the components of all pairs within `max_bits`."""
    if max_bits != MAX_BITS:
        raise ValueError(f"the segments find fingerprints that differ in up to {MAX_BITS} bits, not {max_bits}")
    keys = materialize(_fuzzy_keys(prints))
    full = materialize(keys.groupBy("key").count().where(F.col("count") > max_bucket).select("key"))
    near, nearest = keys.select("bits", "key"), keys.where("nearest").select(F.col("bits").alias("src"), "key")
    if not full.isEmpty():
        crowded = join_checked(near, full, ["key"], "left_semi").select("bits").distinct()
        nearest = join_checked(nearest, full, ["key"], "left_anti")
    pairs = nearest.join(near.withColumnRenamed("bits", "dst"), "key").where("src < dst")
    links = pairs.where(F.bit_count(F.col("src").bitwiseXOR(F.col("dst"))) <= max_bits).select("src", "dst").distinct()
    return links if full.isEmpty() else links.unionByName(_links_in_full_buckets(crowded))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id): component_id is the smallest doc_id reachable over links."""
    rows = materialize(with_fingerprints(docs, shingle_words))
    prints = materialize(rows.groupBy("bits").agg(F.min("doc_id").alias("first_id")))
    stars = component_stars(fingerprint_links(prints, max_bits)).select(F.col("hi").alias("bits"), "lo")
    rooted = prints.join(stars, "bits", "left").withColumn("root", F.coalesce("lo", "bits"))
    linked = materialize(stars.select(F.col("lo").alias("root")).distinct())
    ids = materialize(join_checked(rooted, linked, ["root"], "left_semi").groupBy("root").agg(
        F.min("first_id").alias("least_id")))
    found = materialize(join_checked(rooted, ids, ["root"]).select(
        "bits", F.coalesce("least_id", "first_id").alias("component_id")))
    return rows.join(found, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The documents with the smallest doc_id of their group, with the columns of `docs`.

    Rows without a doc_id stay; rows that repeat a doc_id go or stay together.
    """
    found = near_duplicates(docs, shingle_words, max_bits)
    gone = materialize(found.where("doc_id > component_id").select("doc_id").distinct())
    return join_checked(docs, gone, ["doc_id"], "left_anti").select(docs.columns)


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and group of near duplicates of every document."""
    return near_duplicates(documents(spark, tables_dir))
