"""Compaction of the append-only raw table: repeated loads of one record become one row."""

from __future__ import annotations

import hashlib
import json

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import BinaryType

from joblake.session import ship_package
from joblake.sources import tables


def _object(pairs: list[tuple]) -> tuple:
    if len({key for key, _ in pairs}) < len(pairs):
        raise ValueError("repeated key")
    return "object", *sorted(pairs, key=lambda pair: pair[0])


def _no_number(text: str):
    raise ValueError(f"{text} is not JSON")


_DECODER = json.JSONDecoder(object_pairs_hook=_object, parse_int=lambda text: ("number", text),
                            parse_float=lambda text: ("number", text), parse_constant=_no_number)


def json_identity(text: str) -> bytes:
    """A digest that JSON texts share if they differ in key order, white space and escapes only.

    Numbers count as written. Text that is no valid JSON, repeats a key in an object or is nested too deeply to parse has
    the digest of the text itself.
    """
    try:
        same = "json " + repr(_DECODER.decode(text))
    except (ValueError, RecursionError):
        same = "text " + text
    return hashlib.sha256(same.encode("utf-8", "surrogatepass")).digest()


@arrow_udf(BinaryType())
def _identity(text: pa.Array) -> pa.Array:
    return pa.array([None if x is None else json_identity(x) for x in text.to_pylist()], pa.binary())


def merge_copies(raw: DataFrame) -> DataFrame:
    """The raw table's columns of each record's row with the lowest id, with copies, first_loaded_at and last_loaded_at.

    Rows are copies if source, scraped_at and the JSON record agree. Each task first merges its own copies, so a record
    that was loaded very often costs one row a task.
    """
    ship_package(raw.sparkSession)
    groups = raw.withColumn("identity", _identity("raw_json")).groupBy("source", "scraped_at", "identity").agg(
        F.min(F.struct("id", "loaded_at", "raw_json")).alias("kept"), F.count("*").alias("copies"),
        F.min("loaded_at").alias("first_loaded_at"), F.max("loaded_at").alias("last_loaded_at"))
    return groups.select("kept.id", "kept.loaded_at", "scraped_at", "source", "kept.raw_json",
                         "copies", "first_loaded_at", "last_loaded_at")


def compact_raw_jobs(raw: DataFrame, root: str) -> DataFrame:
    """Stores the compacted table as the next version under `root`; returns (id, copies, first_loaded_at, last_loaded_at)."""
    merged = tables.materialize(merge_copies(raw))
    tables.replace_table(merged.select(*tables.RAW_JOBS_COLUMNS), root)
    return merged.select("id", "copies", "first_loaded_at", "last_loaded_at")


def compact_raw_jobs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compacts the raw table into a stored copy and reports what each row that stays stands for."""
    return compact_raw_jobs(tables.raw_jobs(spark, tables_dir), tables.layer_dir(spark, "raw_jobs"))
