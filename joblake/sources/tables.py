"""Readers of the stored tables the pipeline starts from.

Every table is one Parquet dataset named `<name>.parquet` under a tables folder.
Readers select the columns they need so the scan reads only those.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RAW_JOBS_COLUMNS = ("id", "loaded_at", "scraped_at", "source", "raw_json")
BATCH_FILES_COLUMNS = ("file_name", "landed_at", "body")
LISTING_PAGES_COLUMNS = ("page_id", "keyword", "page_no", "fetched_at", "http_status", "html")
DETAIL_PAGES_COLUMNS = ("fetch_id", "url", "fetched_at", "http_status", "html")
POSTING_LABELS_COLUMNS = ("label_id", "url", "reviewer", "labeled_at", "is_tech", "job_family")
CITY_ALIASES_COLUMNS = ("alias", "city", "region")


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str, columns=None) -> DataFrame:
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df


def raw_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append-only raw offer table: (id, loaded_at, scraped_at, source, raw_json)."""
    return read_table(spark, tables_dir, "raw_jobs", RAW_JOBS_COLUMNS)


def city_aliases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City spelling table: (alias, city, region)."""
    return read_table(spark, tables_dir, "city_aliases", CITY_ALIASES_COLUMNS)


def batch_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed batch files as rows: (file_name, landed_at, body)."""
    return read_table(spark, tables_dir, "batch_files", BATCH_FILES_COLUMNS)


def listing_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "listing_pages", LISTING_PAGES_COLUMNS)


def detail_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "detail_pages", DETAIL_PAGES_COLUMNS)


def posting_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "posting_labels", POSTING_LABELS_COLUMNS)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by `spark.checkpoint.dir`.

    Tables the jobs write and lineage cuts go there, never to a machine-local folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        path = jdir.get() if jdir.isDefined() else None
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder every executor can reach")
    return path


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run's outputs."""
    return os.path.join(shared_dir(spark), "joblake", f"{name}-{uuid.uuid4().hex[:12]}")


def publish(spark: SparkSession, root: str, version: str) -> None:
    """Makes the written folder `root/version` the current one, in a single step.

    Versions are never changed or removed here, so readers of an earlier one can finish, and a version that was
    written in part is never seen. Earlier versions may be deleted once nobody reads them.
    """
    system, marker = _hadoop_path(spark, f"{root}/_versions/{time.time_ns():020d}-{version}")
    if not system.createNewFile(marker):
        raise RuntimeError(f"{marker} exists")


def current_version(spark: SparkSession, root: str) -> str | None:
    """The folder published last under `root`, or None."""
    system, markers = _hadoop_path(spark, f"{root}/_versions")
    if not system.exists(markers):
        return None
    newest = max(status.getPath().getName() for status in system.listStatus(markers))
    return f"{root}/{newest.split('-', 1)[1]}"


def replace_table(df: DataFrame, root: str) -> DataFrame:
    """Stores `df` as the next version of the table at `root`, makes it current and returns it read back."""
    version = uuid.uuid4().hex[:12]
    df.write.parquet(f"{root}/{version}")
    publish(df.sparkSession, root, version)
    return df.sparkSession.read.parquet(f"{root}/{version}")


def layer_dir(spark: SparkSession, name: str) -> str:
    """The lasting place of a table or group of tables under the shared folder."""
    return os.path.join(shared_dir(spark), "joblake", "layers", name)


def materialize(df: DataFrame) -> DataFrame:
    """Stores an intermediate result once so every later branch reads it instead of recomputing it.

    Uses a reliable `checkpoint()` into the folder named by `spark.checkpoint.dir`, which also cuts the
    lineage, so losing an executor loses no result.
    """
    context = df.sparkSession.sparkContext
    if context._jsc.sc().getCheckpointDir().isEmpty():
        context.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint(eager=True)


def store_step(df: DataFrame, name: str) -> DataFrame:
    """Writes one step of an iteration as Parquet to the shared folder and reads it back.

    A checkpoint keeps the planner's size estimate, which each join of a loop squares until planning itself takes all
    memory. A written table has its true size, which also lets Spark broadcast it when it is small.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _hadoop_path(spark: SparkSession, path: str) -> tuple:
    """(file system, path) for a path in any store that Spark reads."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def is_local(spark: SparkSession, path: str) -> bool:
    """Whether the path is on a disk of this machine, or mounted like one."""
    return _hadoop_path(spark, path)[0].getUri().getScheme() == "file"


def path_exists(spark: SparkSession, path: str) -> bool:
    system, found = _hadoop_path(spark, path)
    return system.exists(found)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in a folder; none if it doesn't exist."""
    system, found = _hadoop_path(spark, path)
    return [s.getPath().getName() for s in system.listStatus(found) if s.isDirectory()] if system.exists(found) else []


def is_written(spark: SparkSession, path: str) -> bool:
    """Whether a write to the folder has finished."""
    return path_exists(spark, f"{path}/_SUCCESS")


def move_into_table(spark: SparkSession, source: str, table: str) -> None:
    """Moves the Parquet files of a written folder beside those of a table. Repeating it moves what is left."""
    system, folder = _hadoop_path(spark, source)
    target = _hadoop_path(spark, table)[1]
    for status in system.globStatus(spark._jvm.org.apache.hadoop.fs.Path(folder, "part-*")):
        file = status.getPath()
        if not system.rename(file, spark._jvm.org.apache.hadoop.fs.Path(target, file.getName())):
            raise RuntimeError(f"{file} could not be moved to {table}")


CITY_SEED_CSV_SCHEMA = "ville_raw STRING, ville_normalisee STRING, region STRING"


def read_city_seed(spark: SparkSession, path: str) -> DataFrame:
    """Reads a city spelling file in CSV form (header `ville_raw,ville_normalisee,region`).

    Returns the same (alias, city, region) shape as the city table; conflicting
    spellings are rejected when the table is used for a join.
    """
    df = spark.read.csv(path, header=True, schema=CITY_SEED_CSV_SCHEMA, encoding="UTF-8")
    return df.select(F.col("ville_raw").alias("alias"), F.col("ville_normalisee").alias("city"), "region")
