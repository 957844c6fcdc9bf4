"""Exact duplicates by polynomial fingerprints, confirmed by comparing the texts chunk by chunk.

A text's fingerprint is its UTF-8 bytes read as the digits of a number, modulo two primes. Chunks are
hashed side by side and combined: the hash of a chunk is shifted by the length of what follows it and
added, so a text of any length needs memory for one block of chunks. Texts with equal fingerprint and
length are then compared: chunks at the same place in each text must be one and the same. Groups in which they
aren't are told apart by SHA-256.

Of equal texts the row with the largest doc_id stays. A null text equals an empty one. A null doc_id comes
before all others; of rows that share both text and doc_id one stays. An empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import LongType

from joblake.llm.common import documents, join_checked, prepare_workers, unused_name
from joblake.sources.tables import materialize

PRIMES = (2_147_483_647, 2_147_483_629)
BASE = 1_000_003
CHUNK = 4096
COMPARED_CHARS = 1 << 16


def _digit_values(n: int) -> np.ndarray:
    """BASE ** (n - 1), ..., BASE, 1 modulo each prime, one column a prime."""
    rows = [[1] * len(PRIMES)]
    for _ in range(n - 1):
        rows.append([v * BASE % p for v, p in zip(rows[-1], PRIMES)])
    return np.array(rows[::-1], dtype=np.float64)


_VALUES = _digit_values(CHUNK)


def combine(left: list[int], right: list[int], right_length: int) -> list[int]:
    """The hashes of two texts one after the other, from their hashes and the second one's length in bytes."""
    return [(a * pow(BASE, right_length, p) + b) % p for a, b, p in zip(left, right, PRIMES)]


def polynomial_hashes(text: bytes) -> list[int]:
    """By prime: the text's bytes, each plus one, as digits to the base BASE, modulo the prime.

    The sums stay below 2 ** 52, so doubles hold them exactly.
    """
    data, total = np.frombuffer(text, dtype=np.uint8), [0] * len(PRIMES)
    whole = len(data) // CHUNK * CHUNK
    for at in range(0, whole, 256 * CHUNK):
        chunks = data[at:min(at + 256 * CHUNK, whole)].reshape(-1, CHUNK) + 1.0
        for one in (chunks @ _VALUES).tolist():
            total = combine(total, [int(x) for x in one], CHUNK)
    rest = data[whole:] + 1.0
    return combine(total, [int(x) for x in rest @ _VALUES[CHUNK - len(rest):]], len(rest))


@arrow_udf(LongType())
def fingerprint(text: pa.Array) -> pa.Array:
    """Both primes' hashes in one number; a null text counts as empty."""
    out = []
    for x in text.cast(pa.large_binary()):
        high, low = polynomial_hashes(x.as_py() or b"")
        out.append(high << 31 | low)
    return pa.array(out, pa.int64())


#: Keeps Spark from moving the function into a join's filter as well, where it would run a second time.
fingerprint_once = fingerprint.asNondeterministic()


def _unequal_groups(docs: DataFrame, groups: DataFrame, fingerprinted) -> DataFrame:
    """Fingerprint groups whose texts differ somewhere.

    Only texts of groups with several rows move, and equal chunks of a task are one row before they do.
    """
    texts = join_checked(fingerprinted(docs.select(F.coalesce("text", F.lit("")).alias("text"))),
                         groups, ["print", "length"], "inner")
    chunks = texts.select("print", "length", F.posexplode(F.regexp_extract_all(
        "text", F.lit(f"(?s).{{1,{COMPARED_CHARS}}}"), F.lit(0))).alias("place", "chunk"))
    return chunks.groupBy("print", "length", "place").agg(
        F.min("chunk").alias("a"), F.max("chunk").alias("b")).where("a != b").select("print", "length").distinct()


def mark_duplicates(docs: DataFrame, fingerprint_of=fingerprint_once) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256), one row per input row."""
    prepare_workers(docs.sparkSession)

    def fingerprinted(d):
        return d.withColumns({"print": fingerprint_of("text"), "length": F.octet_length("text")})

    text = F.coalesce("text", F.lit(""))
    rows = materialize(fingerprinted(docs.select("doc_id", text.alias("text"))).select(
        "doc_id", "print", "length", F.sha2("text", 256).alias("text_sha256")))
    several = materialize(rows.groupBy("print", "length").agg(F.count("*").alias("n")).where("n > 1").drop("n"))
    unequal = materialize(_unequal_groups(docs, several, fingerprinted))
    if not unequal.isEmpty():
        unequal = unequal.withColumn("split", F.lit(True))
        rows = join_checked(rows, unequal, ["print", "length"]).withColumn(
            "part", F.when(F.col("split"), F.col("text_sha256"))).drop("split")
    else:
        rows = rows.withColumn("part", F.lit(None).cast("string"))
    rows = rows.withColumn("part", F.coalesce("part", F.lit("")))
    key = ["print", "length", "part"]
    groups = materialize(rows.groupBy(*key).agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")).where("group_size > 1"))
    marked = join_checked(rows, groups, key).withColumns({
        "keep_id": F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")),
        "group_size": F.coalesce("group_size", F.lit(1))})
    stays = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    tied = marked.where(stays & (F.col("group_size") > 1)).groupBy(*key).count().where("count > 1").limit(1)
    if not tied.isEmpty():
        one = Window.partitionBy(*key, "doc_id").orderBy("text_sha256")
        stays = stays & (F.row_number().over(one) == 1)
    return marked.select("doc_id", "keep_id", "group_size", stays.alias("kept"), "text_sha256")


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """The documents that stay, with the columns of `docs`."""
    marked = materialize(mark_duplicates(docs))
    own = F.sha2(F.coalesce("text", F.lit("")), 256)
    gone = materialize(marked.groupBy("doc_id", "text_sha256").agg(
        F.count_if("kept").alias("kept"), F.count("*").alias("n")).where("kept < n"))
    key = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    name = unused_name(docs, "key")
    gone = gone.select(F.concat(key, F.lit(" "), "text_sha256").alias(name), "kept")
    keyed = docs.withColumn(name, F.concat(key, F.lit(" "), own))
    rest = join_checked(keyed, gone.select(name), [name], "left_anti")
    repeated = gone.where("kept > 0").select(name)
    if not repeated.isEmpty():  # rows alike in doc_id and text
        rest = rest.unionByName(join_checked(keyed, repeated, [name], "left_semi").dropDuplicates([name]))
    return rest.select(docs.columns)


def mark_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, whether it stays and which equal document stays for it."""
    return mark_duplicates(documents(spark, tables_dir))
