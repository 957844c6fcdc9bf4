"""Landed JSON batch files: reading, validating and unnesting offers.

A batch file is one JSON document `{"meta": {...}, "offres": [offer, ...]}`. Files
arrive either as a folder (read whole-file with `wholetext`, or as streams where files may be larger than memory) or as rows of
(file_name, body); all go through the same parser. A body of any size is validated as
a whole and cut into its offers' original texts; offers are unnested with their array position,
which records the order the collector wrote them in.
"""

from __future__ import annotations

import io
import uuid
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from joblake import defaults as D
from joblake.session import prepare_workers, release_memory
from joblake.sources.tables import materialize

# Whole-name, case-sensitive form of the batch glob `offres_tech_*.json`.
BATCH_NAME_REGEX = r"\Aoffres_tech_.*\.json\z"

OFFER_COLUMNS = ("file_name", "pos", "keyword", "url", "titre", "scraped_at_text")


def is_batch_name(name: Column) -> Column:
    return name.rlike(BATCH_NAME_REGEX)


def read_landing_folder(spark: SparkSession, folder: str, glob: str = D.BATCH_FILE_GLOB) -> DataFrame:
    """Every file of the folder whose name matches the glob, as (file_name, landed_at, body).

    A folder with no matching file gives an empty result, not an error.
    """
    df = (spark.read.option("wholetext", True).option("pathGlobFilter", glob)
          .option("recursiveFileLookup", False).text(folder))
    return df.select(F.col("_metadata.file_name").alias("file_name"),
                     F.col("_metadata.file_modification_time").alias("landed_at"),
                     F.col("value").alias("body"))


PARSED_COLUMNS = "is_json boolean, keyword string, offres array<struct<text: string, plain: string>>"


def _parse_bodies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    from joblake.functions.batch_json import split_batch

    kind = pa.list_(pa.struct([("text", pa.string()), ("plain", pa.string())]))
    for batch in batches:
        for i in range(batch.num_rows):  # one file at a time, as a body may be large
            row = batch.slice(i, 1)
            body = row.column("body")[0].as_py() if row.column("is_batch")[0].as_py() else None
            is_json, keyword, offers = split_batch(body) if body is not None else (False, None, None)
            offers = offers and [offer._asdict() for offer in offers]
            yield pa.RecordBatch.from_arrays(
                [*(row.column(c) for c in ("file_name", "landed_at", "is_batch")), pa.array([is_json]),
                 pa.array([keyword], pa.string()), pa.array([offers], kind)],
                ["file_name", "landed_at", "is_batch", "is_json", "keyword", "offres"])
    release_memory()


def parse_batch_files(files: DataFrame) -> DataFrame:
    """Per file: name, landing time, whether it is a batch, and its contents.

    Columns: file_name, landed_at, is_batch, is_json (false for other files and invalid JSON), keyword,
    offres (the offers' original texts, NULL when missing, null or not an array).
    """
    prepare_workers(files.sparkSession)
    landed = F.col("landed_at") if "landed_at" in files.columns else F.lit(None).cast("timestamp")
    named = files.select("file_name", landed.alias("landed_at"), is_batch_name(F.col("file_name")).alias("is_batch"), "body")
    return named.mapInArrow(_parse_bodies, f"file_name string, landed_at timestamp, is_batch boolean, {PARSED_COLUMNS}")


def readable_batches(parsed: DataFrame) -> DataFrame:
    """Files that are read: a batch name and a valid JSON body."""
    return parsed.where(F.col("is_batch") & F.col("is_json"))


def malformed_batches(parsed: DataFrame) -> DataFrame:
    """Batch-named files whose body is not valid JSON: (file_name, reason)."""
    return parsed.where(F.col("is_batch") & ~F.col("is_json")).select(
        "file_name", F.lit("malformed JSON").alias("reason"))


def offer_text(record: Column, key: str) -> Column:
    """A record key as text; missing or JSON null gives NULL."""
    return F.try_variant_get(record, f"$.{key}", "string")


def has_key(record: Column, key: str) -> Column:
    """Whether the record object carries the key (a JSON null value counts)."""
    return F.try_variant_get(record, f"$.{key}", "variant").isNotNull()


def unnest_offers(readable: DataFrame) -> DataFrame:
    """One row per offer: file_name, landed_at, pos, keyword, url, titre, scraped_at_text, record, record_text, record_plain.

    `record_text` is the offer exactly as the file has it; `record` is its parsed form, for reading single keys. `record_plain` is
    text from which that form is made where the original can't be parsed.
    """
    rows = readable.select("file_name", "landed_at", "keyword", F.posexplode("offres").alias("pos", "offer"))
    return _with_record(rows.select("file_name", "landed_at", F.col("pos").cast("int").alias("pos"), "keyword", "offer.*"))


def parsed_record(text: str = "record_text", plain: str = "record_plain") -> Column:
    """The offer in parsed form, for reading single keys."""
    return F.try_parse_json(F.coalesce(plain, text))


def _with_record(rows: DataFrame) -> DataFrame:
    rows = rows.withColumn("record", parsed_record("text", "plain"))
    return rows.select(*[c for c in rows.columns if c not in ("text", "plain", "record")],
                       offer_text(F.col("record"), "url").alias("url"),
                       offer_text(F.col("record"), "titre").alias("titre"),
                       offer_text(F.col("record"), "scraped_at").alias("scraped_at_text"),
                       "record", F.col("text").alias("record_text"), F.col("plain").alias("record_plain"))


def read_offer_batches(files: DataFrame) -> DataFrame:
    """Offers of all readable batch files, duplicates kept."""
    return unnest_offers(readable_batches(parse_batch_files(files)))


def stream_landed_offers(spark: SparkSession, folder: str, glob: str = D.BATCH_FILE_GLOB, held_chars: int = 1 << 26) -> DataFrame:
    """Offers of a landing folder whose files may be larger than memory, as `unnest_offers` gives them.

    Each file also has a row without `pos`, which tells whether it is JSON and how many offers it has. Offers of a file are
    passed on once its end has been seen to be valid: those of up to `held_chars` are held until then, larger files are read
    a second time.
    """
    prepare_workers(spark)
    fields = "pos int, keyword string, text string, plain string, is_json boolean, n_offers bigint"
    schema = to_arrow_schema(StructType.fromDDL(f"file_name string, landed_at timestamp, {fields}"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for file in batch.to_pylist():
                rows, size = [], 0
                for row in _file_rows(lambda: system.open_input_file(f"{root}/{file['file_name']}"), held_chars):
                    rows.append(file | row)
                    size += len(row.get("text", ""))
                    if size >= 1 << 22:
                        yield pa.RecordBatch.from_pylist(rows, schema=schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    listed = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(folder).select(
        F.col("_metadata.file_name").alias("file_name"), F.col("modificationTime").alias("landed_at"))
    return _with_record(listed.mapInArrow(run, f"file_name string, landed_at timestamp, {fields}"))


def _file_rows(open_file: Callable[[], BinaryIO], held_chars: int) -> Iterator[dict]:
    """A batch file's status, then its offers."""
    from joblake.functions.batch_json import BatchReader

    def reader(stream: BinaryIO) -> BatchReader:
        text = io.TextIOWrapper(stream, "utf-8", "replace", newline="")
        return BatchReader(iter(lambda: text.read(1 << 20), ""))

    counts, held, size = Counter(), [], 0
    with open_file() as stream:
        first = reader(stream)
        try:
            for number, offer in first.offers():
                counts[number] += 1
                size += len(offer.text)
                if size <= held_chars:
                    held.append((number, offer))
                else:
                    held.clear()
        except ValueError:
            yield {"is_json": False, "n_offers": 0}
            return
    yield {"is_json": True, "keyword": first.keyword, "n_offers": counts[first.n_lists]}
    with open_file() as stream:
        offers = reader(stream).offers() if size > held_chars else held
        own = (offer for number, offer in offers if number == first.n_lists)
        yield from ({"pos": pos, "keyword": first.keyword} | offer._asdict() for pos, offer in enumerate(own))


def write_quarantine(df: DataFrame, path: str) -> str:
    """Lists rejected items (with their reason) in a quarantine table that loads skip."""
    df.write.mode("overwrite").parquet(path)
    return path


def write_batch_files(offers: DataFrame, folder: str) -> DataFrame:
    """Lands `offers (file_name, pos, record, meta)` as one UTF-8 JSON file each and returns (file_name, offers).

    Offers are written as they stream by in order, so a file may be larger than memory. A file appears under its name
    once it's complete; a repeated task replaces it by the same content.
    """
    prepare_workers(offers.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(folder)
        rows = (row for batch in batches for row in batch.to_pylist())
        for name, own in groupby(rows, key=itemgetter("file_name")):
            n, hidden = 0, f"{root}/.{uuid.uuid4().hex}"
            with system.open_output_stream(hidden) as out:
                for n, row in enumerate(own, 1):
                    start = f'{{"meta": {row["meta"]}, "offres": [' if n == 1 else ", "
                    out.write((start + row["record"]).encode())
                out.write(b"]}")
            system.move(hidden, f"{root}/{name}")
            yield pa.RecordBatch.from_pylist([{"file_name": name, "offers": n}])
        release_memory()

    system, root = fs.FileSystem.from_uri(folder)
    system.create_dir(root)
    ordered = offers.select("file_name", "pos", "record", "meta").repartition("file_name").sortWithinPartitions(
        "file_name", "pos")
    return materialize(ordered.mapInArrow(run, "file_name string, offers bigint"))
