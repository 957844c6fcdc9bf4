"""From raw documents to packed training sequences, in five stages.

Quality rules drop poor documents, exact and near duplicates go, sources are mixed to their target weights, and the mix
is packed into sequences. Each stage's result is written as Parquet and read by the next, so a failed run
repeats one stage's work at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from joblake.llm import exact_dedup, mixing, packing, quality_rules, simhash
from joblake.llm.common import documents, tokenizer_json
from joblake.sources.tables import new_run_dir

NEAR_DUPLICATE_SHINGLE_WORDS = 3
NEAR_DUPLICATE_BITS = 2


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the rules for texts and hosts."""
    return quality_rules.keep_good_documents(docs)


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_one_of_each_group(docs, NEAR_DUPLICATE_SHINGLE_WORDS, NEAR_DUPLICATE_BITS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as its source's target weight asks for."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of every document lies in the training sequences, with its token ids."""
    return packing.pack_documents(docs, tokenizer_json(None, packing.TOKENIZER_FILE))


STAGES = [
    ("quality rules", apply_quality_rules),
    ("exact dedup", drop_exact_duplicates),
    ("near dedup", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of `documents`."""
    docs, folder = documents(spark, sf_dir), new_run_dir(spark, "corpus")
    for i, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{i}-{name.replace(' ', '-')}.parquet"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
