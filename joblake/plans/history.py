"""Versioned posting history (slowly changing dimension, type 2) and incremental silver.

History: rows of a url, ordered by (scraped_at, id), start a new version whenever the
tracked values differ from the previous row's. A per-url window would put every row
of a heavily reloaded url into one task, so rows are range-partitioned on the whole
sort key instead: a hot url spans several partitions. Change flags and running
version counts are computed per (partition, url), and the partition boundaries are
stitched with a table of one row per partition.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from joblake.operators.cities import CheckedSeed
from joblake.operators.dedup import keep_latest_per_url
from joblake.plans.raw_reports import with_fields
from joblake.plans.silver import SILVER_JOBS_SQL, build_silver
from joblake.sources import tables
from joblake.sources.merged_table import MergedTable

TRACKED = ("titre", "entreprise", "ville", "type_contrat", "description")


def _same(a: Column, b: Column, fields=TRACKED) -> Column:
    """Null-safe equality of two structs of tracked values."""
    return reduce(and_, [a[f].eqNullSafe(b[f]) for f in fields])


def history_rows(raw: DataFrame) -> DataFrame:
    """(url, scraped_at, id, t): rows with a non-empty url and a scrape time; t holds the tracked values."""
    rows = with_fields(raw, ("url",) + TRACKED)
    rows = rows.where(F.col("url").isNotNull() & (F.col("url") != "") & F.col("scraped_at").isNotNull())
    return rows.select("url", "scraped_at", "id", F.struct(*TRACKED).alias("t"))


def build_history(rows: DataFrame, partitions: int | None = None) -> DataFrame:
    """Versions per url: (url, version_no, valid_from, valid_to, is_current, tracked values...)."""
    spark = rows.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    key = ["url", "scraped_at", "id"]
    r = rows.repartitionByRange(n, *key).withColumn("pid", F.spark_partition_id())
    w = Window.partitionBy("pid", "url").orderBy("scraped_at", "id")
    r = r.withColumn("prev_t", F.lag("t").over(w)).withColumn("first_in_part", F.row_number().over(w) == 1)

    # Last row of every non-empty partition, and of the partition before it.
    order = F.struct(*key)
    last = r.groupBy("pid").agg(F.max_by(F.struct("url", "t"), order).alias("last"),
                                F.min_by(F.col("url"), order).alias("first_url"))
    wp = Window.orderBy("pid")
    bounds = last.select("pid", "first_url", F.col("last.url").alias("last_url"),
                         F.lag("last").over(wp).alias("prev_last"))

    r = r.join(F.broadcast(bounds.select("pid", "prev_last")), "pid")
    continues = F.col("prev_last").isNotNull() & (F.col("prev_last.url") == F.col("url"))
    start = F.when(~F.col("first_in_part"), ~_same(F.col("t"), F.col("prev_t"))).otherwise(
        ~(continues & _same(F.col("t"), F.col("prev_last.t"))))
    r = r.withColumn("s", start.cast("int"))
    r = r.withColumn("cum", F.sum("s").over(w.rowsBetween(Window.unboundedPreceding, 0)))

    # Version counts carried across partitions: a url continues from the previous
    # partition only when it is both that partition's last url and this one's first.
    tails = r.groupBy("pid").agg(F.max_by(F.col("cum"), order).alias("last_cum"))
    b = bounds.join(tails, "pid").withColumn("prev_last_url", F.col("prev_last.url"))
    chained = (F.col("prev_last_url") == F.col("first_url")) & (F.col("first_url") == F.col("last_url"))
    b = b.withColumn("seg", F.sum(F.when(chained, 0).otherwise(1)).over(wp.rowsBetween(Window.unboundedPreceding, 0)))
    b = b.withColumn("S", F.sum("last_cum").over(Window.partitionBy("seg").orderBy("pid")
                                                 .rowsBetween(Window.unboundedPreceding, 0)))
    b = b.withColumn("prev_S", F.lag("S").over(wp))
    offsets = b.select("pid", F.col("first_url").alias("url"),
                       F.when(F.col("prev_last_url") == F.col("first_url"), F.col("prev_S")).otherwise(0)
                       .alias("offset"))
    r = r.join(F.broadcast(offsets), ["pid", "url"], "left").fillna(0, ["offset"])

    starts = r.where(F.col("s") == 1).select(
        "url", (F.col("cum") + F.col("offset")).cast("int").alias("version_no"),
        F.col("scraped_at").alias("valid_from"), "t", "id")
    nxt = starts.select("url", (F.col("version_no") - 1).alias("version_no"), F.col("valid_from").alias("valid_to"))
    out = starts.join(nxt, ["url", "version_no"], "left")
    return out.select("url", "version_no", "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"),
                      *[F.col(f"t.{f}").alias(f) for f in TRACKED], F.col("id").alias("start_id"))


def merge_history(stored: DataFrame, all_rows: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Merges new raw rows into a stored history.

    Urls with new rows are rebuilt from all their rows (a late row can split a stored
    version, so the rows are needed, not only the version starts); other urls keep
    their stored versions, including the open one.
    """
    touched = new_rows.select("url").distinct()
    rebuilt = build_history(all_rows.join(touched, "url", "left_semi"))
    kept = stored.join(touched, "url", "left_anti")
    return kept.unionByName(rebuilt)


def posting_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Builds the history from rows loaded before 2026-04-01, stores it, then merges the later rows."""
    cutoff = F.lit("2026-04-01T00:00:00Z").cast("timestamp")
    raw = tables.raw_jobs(spark, tables_dir)
    rows = history_rows(raw)
    early = history_rows(raw.where(F.col("loaded_at") < cutoff))
    late = history_rows(raw.where(F.col("loaded_at") >= cutoff))
    root = tables.new_run_dir(spark, "history")
    build_history(early).write.mode("overwrite").parquet(f"{root}/v1")
    merged = merge_history(spark.read.parquet(f"{root}/v1"), rows, late)
    merged.write.mode("overwrite").parquet(f"{root}/v2")
    return spark.read.parquet(f"{root}/v2").drop("start_id")


# ---- reference SQL (DuckDB) for the tests ----------------------------------------------------

def _history_sql() -> str:
    cols = ", ".join(f"json_extract_string(raw_json, '$.{f}') AS {f}" for f in TRACKED)
    same = " AND ".join(f"{f} IS NOT DISTINCT FROM lag({f}) OVER w" for f in TRACKED)
    return f"""
WITH r AS (SELECT json_extract_string(raw_json, '$.url') AS url, scraped_at, id, {cols} FROM raw_jobs),
f AS (SELECT *, CASE WHEN lag(id) OVER w IS NULL THEN 1 WHEN {same} THEN 0 ELSE 1 END AS s
      FROM r WHERE url <> '' AND scraped_at IS NOT NULL WINDOW w AS (PARTITION BY url ORDER BY scraped_at, id)),
v AS (SELECT *, sum(s) OVER (PARTITION BY url ORDER BY scraped_at, id ROWS UNBOUNDED PRECEDING)::INTEGER AS version_no
      FROM f)
SELECT url, version_no, scraped_at AS valid_from,
  lead(scraped_at) OVER (PARTITION BY url ORDER BY version_no) AS valid_to,
  lead(scraped_at) OVER (PARTITION BY url ORDER BY version_no) IS NULL AS is_current,
  {", ".join(TRACKED)}
FROM v WHERE s = 1
"""


POSTING_HISTORY_SCD2_SQL = _history_sql()


# ---- incremental silver -------------------------------------------------------------------------

UPSERT_COLUMNS = ("url", "job_id", "scraped_at", "titre", "ville", "region", "type_contrat", "is_tech_job")


def silver_table(root: str) -> MergedTable:
    """Stored silver: the current row of each url, by silver's own order."""
    return MergedTable(f"{root}/silver_jobs", ("url",), keep_latest_per_url)


def loaded_since(raw: DataFrame, done: dict | None) -> tuple[DataFrame, dict] | None:
    """Rows loaded after the point `done`, and the point they reach; None if there are none.

    A point is a load time and the largest id at that instant, as more rows may be loaded in it later.
    """
    if done:
        since = F.timestamp_micros(F.lit(done["loaded"]))
        raw = raw.where((F.col("loaded_at") >= since) & ((F.col("loaded_at") > since) | (F.col("id") > done["id"])))
    loaded = F.unix_micros("loaded_at")
    newest = raw.agg(F.max(F.struct(loaded.alias("loaded"), "id")).alias("last")).select("last.*").first()
    if newest.loaded is None:
        return None
    upto = raw.where((loaded < newest.loaded) | (loaded == newest.loaded) & (F.col("id") <= newest.id))
    return upto, newest.asDict()


def incremental_silver(raw: DataFrame, aliases: DataFrame, root: str, start_before: str) -> DataFrame:
    """Builds silver from rows loaded before `start_before` once, and adds the rows loaded since the last run.

    A run parses and writes newly loaded rows only. The point reached is stored with the table.
    """
    spark, table = raw.sparkSession, silver_table(root)
    aliases = aliases if isinstance(aliases, CheckedSeed) else CheckedSeed(aliases)
    if table.reached(spark) is None and (found := loaded_since(raw.where(F.col("loaded_at") < F.lit(start_before).cast("timestamp")), None)):
        table.add(build_silver(found[0], aliases), found[1])
    if found := loaded_since(raw, table.reached(spark)):
        table.add(build_silver(found[0], aliases), found[1])
    return table.read(spark) if table.reached(spark) else build_silver(raw, aliases)


def silver_incremental_upsert_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = tables.new_run_dir(spark, "silver-upsert")
    out = incremental_silver(tables.raw_jobs(spark, tables_dir), tables.city_aliases(spark, tables_dir), root,
                             "2026-04-01T00:00:00Z")
    return out.select(*UPSERT_COLUMNS)


SILVER_INCREMENTAL_UPSERT_SQL = f"SELECT {', '.join(UPSERT_COLUMNS)} FROM ({SILVER_JOBS_SQL})"
