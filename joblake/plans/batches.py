"""Merging landed batches and loading the snapshot into the raw table.

The merge keeps the first copy of each URL in (file name, position) order; that
order is carried as data, never taken from partition order. The load appends
accepted records with ids that continue from the table's maximum, computed from a
per-file offset table (one row per file) instead of a global sort.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from joblake import defaults as D
from joblake.functions.records import parse_iso_timestamp
from joblake.operators.dedup import keep_first
from joblake.plans.dashboards import ratio
from joblake.plans.raw_reports import with_fields
from joblake.sources import tables
from joblake.sources.batches import (
    has_key, malformed_batches, offer_text, parse_batch_files, readable_batches, unnest_offers,
    write_quarantine,
)

# Above this many files the per-file id offsets are joined with a shuffle instead of broadcast.
MAX_BROADCAST_FILES = 200_000


def non_empty(c: Column) -> Column:
    return c.isNotNull() & (c != "")


def merge_offers(offers: DataFrame) -> DataFrame:
    """First offer per url (exact text) in (file_name, pos) order; NULL and empty urls dropped.

    `row_number() == 1` runs a partial top-1 per task before the shuffle, so a URL
    repeated across many files sends one row per task.
    """
    return keep_first(offers.where(non_empty(F.col("url"))), ["url"], [F.col("file_name"), F.col("pos")])


def merge_file_report(parsed: DataFrame, merged: DataFrame) -> DataFrame:
    """Per readable file: offers held and URLs it added first."""
    files = readable_batches(parsed).select(
        "file_name", F.coalesce(F.size("offres"), F.lit(0)).cast("bigint").alias("records_read"))
    files = files.withColumn("records_read", F.greatest("records_read", F.lit(0)))
    kept = merged.groupBy("file_name").agg(F.count(F.lit(1)).alias("new_urls"))
    return files.join(kept, "file_name", "left").fillna(0, ["new_urls"])


def merge_summary(file_report: DataFrame, source: str = D.SOURCE_NAME) -> DataFrame:
    """One row: source, sorted file list, raw and unique totals, duplicates removed, merge time."""
    out = file_report.agg(
        F.sort_array(F.collect_list("file_name")).alias("fichiers_sources"),
        F.coalesce(F.sum("records_read"), F.lit(0)).cast("bigint").alias("total_brut"),
        F.coalesce(F.sum("new_urls"), F.lit(0)).cast("bigint").alias("total_uniques"))
    return out.select(F.lit(source).alias("source"), "fichiers_sources", "total_brut", "total_uniques",
                      (F.col("total_brut") - F.col("total_uniques")).alias("doublons_retires"),
                      F.current_timestamp().alias("merged_at"))


def record_json(df: DataFrame) -> Column:
    """The offer as JSON text: as its file has it when carried along, else from the parsed record."""
    return F.col("record_text") if "record_text" in df.columns else F.to_json("record")


def write_merged_snapshot(merged: DataFrame, summary_of: Callable[[DataFrame], DataFrame], root: str) -> DataFrame:
    """Replaces the merged snapshot (whole records) and its summary in one step; returns the snapshot read back.

    `summary_of` makes the summary from the stored snapshot, so the offers aren't merged again for it.
    """
    spark, version = merged.sparkSession, uuid.uuid4().hex[:12]
    columns = ["url", "file_name", "pos", "titre", "scraped_at_text"]
    merged.select(*columns, record_json(merged).alias("record")).write.parquet(f"{root}/{version}/offres")
    stored = spark.read.parquet(f"{root}/{version}/offres")
    summary_of(stored).write.json(f"{root}/{version}/meta")
    tables.publish(spark, root, version)
    return stored


def validate_batch_files(parsed: DataFrame) -> DataFrame:
    """One row per landed file with its status and, for loadable files, problem counts."""
    offers = unnest_offers(readable_batches(parsed).where(F.col("offres").isNotNull()))
    ts = F.col("scraped_at_text")
    per_file = offers.groupBy("file_name").agg(
        F.count_if(~non_empty(F.col("url"))).alias("missing_url"),
        F.count_if(ts.isNotNull() & parse_iso_timestamp(ts).isNull()).alias("bad_timestamp"),
        (F.count_if(non_empty(F.col("url"))) - F.count_distinct(F.when(non_empty(F.col("url")), F.col("url"))))
        .alias("duplicate_url"))
    status = (F.when(~F.col("is_batch"), F.lit("ignored"))
              .when(~F.col("is_json"), F.lit("malformed"))
              .when(F.col("offres").isNull(), F.lit("no_offres"))
              .otherwise(F.lit("ok")))
    files = parsed.select("file_name", status.alias("status"),
                          F.coalesce(F.size("offres"), F.lit(0)).cast("bigint").alias("offers"))
    out = files.join(per_file, "file_name", "left")
    ok = F.col("status") == "ok"
    return out.select("file_name", "status",
                      *[F.when(ok, F.coalesce(F.col(c), F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias(c)
                        for c in ("offers", "missing_url", "bad_timestamp", "duplicate_url")])


def keyword_yield(parsed: DataFrame, offers: DataFrame) -> DataFrame:
    """Per search keyword: files, offers, distinct urls, and urls no other keyword returned."""
    files = readable_batches(parsed).groupBy("keyword").agg(F.count_distinct("file_name").alias("files"))
    per_kw = offers.groupBy("keyword").agg(
        F.count(F.lit(1)).alias("offers"),
        F.count_distinct(F.when(non_empty(F.col("url")), F.col("url"))).alias("distinct_urls"))
    url_kw = offers.where(non_empty(F.col("url"))).select("url", "keyword").distinct()
    only = (url_kw.groupBy("url").agg(F.count(F.lit(1)).alias("n"), F.min("keyword").alias("keyword"))
            .where("n = 1").groupBy("keyword").agg(F.count(F.lit(1)).alias("exclusive_urls")))
    out = files.join(per_kw, "keyword", "left").join(only, "keyword", "left")
    return out.fillna(0, ["offers", "distinct_urls", "exclusive_urls"]).select(
        "keyword", "files", "offers", "distinct_urls", "exclusive_urls")


def keyword_overlap(offers: DataFrame) -> DataFrame:
    """Per pair of keywords: urls both returned and their Jaccard index.

    Pairs come from each url's own keyword set (bounded by the number of searches).
    """
    url_kw = offers.where(non_empty(F.col("url")) & F.col("keyword").isNotNull()).select("url", "keyword").distinct()
    sets = url_kw.groupBy("url").agg(F.array_sort(F.collect_list("keyword")).alias("ks"))
    pairs = sets.select(F.explode(F.flatten(F.transform(
        "ks", lambda a: F.transform(F.filter("ks", lambda b: a < b),
                                    lambda b: F.struct(a.alias("keyword_a"), b.alias("keyword_b")))))).alias("p"))
    shared = pairs.groupBy("p.keyword_a", "p.keyword_b").agg(F.count(F.lit(1)).alias("shared_urls"))
    sizes = url_kw.groupBy("keyword").agg(F.count(F.lit(1)).alias("n"))
    a = sizes.select(F.col("keyword").alias("keyword_a"), F.col("n").alias("na"))
    b = sizes.select(F.col("keyword").alias("keyword_b"), F.col("n").alias("nb"))
    out = shared.join(a, "keyword_a").join(b, "keyword_b")
    jac = ratio(F.col("shared_urls"), F.col("na") + F.col("nb") - F.col("shared_urls"))
    return out.select("keyword_a", "keyword_b", "shared_urls", jac.alias("jaccard"))


def reconcile_landed_with_raw(landed: DataFrame, raw: DataFrame) -> DataFrame:
    """Per url found in landed offers or raw records: copies and latest scrape on each side, and a status.

    The status is missing (never loaded), raw_only (no landed copy left), stale (a later version has landed) or current.
    """
    offers = landed.where(non_empty(F.col("url"))).groupBy("url").agg(
        F.count(F.lit(1)).alias("landed_copies"), F.max(parse_iso_timestamp(F.col("scraped_at_text"))).alias("last_landed_scrape"))
    loaded = with_fields(raw, ["url"], keep=("scraped_at",)).where(non_empty(F.col("url"))).groupBy("url").agg(
        F.count(F.lit(1)).alias("raw_rows"), F.max("scraped_at").alias("last_raw_scrape"))
    both = offers.join(loaded, "url", "full").fillna(0, ["landed_copies", "raw_rows"])
    older = F.col("last_raw_scrape").isNull() | (F.col("last_raw_scrape") < F.col("last_landed_scrape"))
    status = (F.when(F.col("raw_rows") == 0, "missing").when(F.col("landed_copies") == 0, "raw_only")
              .when(F.col("last_landed_scrape").isNotNull() & older, "stale").otherwise("current"))
    return both.select("url", status.alias("status"), "landed_copies", "raw_rows", "last_landed_scrape", "last_raw_scrape")


def reconcile_landed_with_raw_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed offers that the raw table lacks or has only in an older version."""
    offers = unnest_offers(readable_batches(parse_batch_files(tables.batch_files(spark, tables_dir))))
    return reconcile_landed_with_raw(offers, tables.raw_jobs(spark, tables_dir))


# Batch name with the run's date and minute as its last two parts.
RUN_NAME_REGEX = r"\Aoffres_tech_.+_.+_([0-9]{8})_([0-9]{4})\.json\z"


def late_batch_files(files: DataFrame) -> DataFrame:
    """Per batch file: its run time from the name, its landing time and the delay in hours."""
    stamp = F.concat(F.regexp_extract("file_name", RUN_NAME_REGEX, 1), F.regexp_extract("file_name", RUN_NAME_REGEX, 2))
    run_at = F.try_to_timestamp(F.concat(stamp, F.lit("Z")), F.lit("yyyyMMddHHmmX"))
    rows = files.where(F.col("file_name").rlike(RUN_NAME_REGEX)).select("file_name", run_at.alias("run_at"),
                                                                           "landed_at")
    delay = (F.unix_micros("landed_at") - F.unix_micros("run_at")).cast("double") / F.lit(3_600_000_000.0)
    return rows.where(F.col("run_at").isNotNull()).select(
        "file_name", "run_at", "landed_at", delay.alias("delay_hours"), (delay > 24).alias("is_late"))


# ---- loading into the raw table ------------------------------------------------------------

def convert_for_load(offers: DataFrame, default_source: str = D.SOURCE_NAME) -> DataFrame:
    """Adds the raw-table fields and a rejection reason to offers (file_name, pos, record)."""
    ts_text = offer_text(F.col("record"), "scraped_at")
    parsed_ts = parse_iso_timestamp(ts_text)
    source = F.when(has_key(F.col("record"), "source"), offer_text(F.col("record"), "source")).otherwise(
        F.lit(default_source))
    reason = F.when(ts_text.isNotNull() & parsed_ts.isNull(), F.lit("unreadable scraped_at"))
    return offers.select("file_name", "pos", parsed_ts.alias("scraped_at"), source.alias("source"),
                         offer_text(F.col("record"), "url").alias("url"),
                         record_json(offers).alias("raw_json"), reason.alias("reason"))


def assign_ids(accepted: DataFrame, base_id: Column, n_files: int | None = None) -> DataFrame:
    """Unique ids above `base_id`, increasing in (file_name, pos) order, gaps allowed.

    id = base + the running sum of earlier files' (max pos + 1) + pos + 1. The running
    sum is over one row per file, not over the offers. Files are counted unless `n_files` tells how many there are at most.
    """
    per_file = accepted.groupBy("file_name").agg((F.max("pos") + 1).cast("bigint").alias("span"))
    w = Window.orderBy("file_name").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_file.select("file_name", F.coalesce(F.sum("span").over(w), F.lit(0)).alias("offset"))
    n_files = per_file.count() if n_files is None else n_files
    offsets = F.broadcast(offsets) if n_files <= MAX_BROADCAST_FILES else offsets
    return accepted.join(offsets, "file_name").withColumn(
        "id", (base_id + F.col("offset") + F.col("pos") + 1).cast("bigint")).drop("offset")


def load_snapshot(merged: DataFrame, raw_path: str, run_dir: str) -> tuple[DataFrame, DataFrame]:
    """Appends merged offers to the raw table at `raw_path` in one write.

    Records whose scraped_at is present but not ISO-8601 go to a quarantine with the
    reason. The appended rows are first written to `run_dir` (cutting lineage, so the
    append and the returned rows agree) and then appended. Returns (appended, rejected).
    """
    spark = merged.sparkSession
    keep = ["file_name", "pos", "record"] + (["record_text"] if "record_text" in merged.columns else [])
    rows = convert_for_load(merged.select(*keep))
    rows = rows.persist()
    rejected = rows.where(F.col("reason").isNotNull()).select("file_name", "pos", "url", "reason")
    write_quarantine(rejected, f"{run_dir}/rejected")
    base = spark.read.parquet(raw_path).agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    accepted = assign_ids(rows.where(F.col("reason").isNull()), F.lit(base))
    staged = accepted.select("file_name", "pos", "id", F.current_timestamp().alias("loaded_at"),
                             "scraped_at", "source", "url", "raw_json")
    staged.write.mode("overwrite").parquet(f"{run_dir}/appended")
    rows.unpersist()
    appended = spark.read.parquet(f"{run_dir}/appended")
    appended.select("id", "loaded_at", "scraped_at", "source", "raw_json").write.mode("append").parquet(raw_path)
    return appended, spark.read.parquet(f"{run_dir}/rejected")


def load_report(appended: DataFrame, rejected: DataFrame, raw_path: str) -> DataFrame:
    """One row: rows inserted, rows rejected and the raw table's total after the load."""
    spark = appended.sparkSession
    return spark.range(1).select(
        appended.agg(F.count(F.lit(1))).scalar().alias("inserted"),
        rejected.agg(F.count(F.lit(1))).scalar().alias("rejected"),
        spark.read.parquet(raw_path).agg(F.count(F.lit(1))).scalar().alias("total_after"))


# ---- jobs over a tables folder -------------------------------------------------------------

def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_batch_files(tables.batch_files(spark, tables_dir))


def read_offer_batches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offers of the landed files; malformed files are listed in a quarantine folder."""
    parsed = _parsed(spark, tables_dir)
    write_quarantine(malformed_batches(parsed), tables.new_run_dir(spark, "quarantine") + "/malformed_files")
    return unnest_offers(readable_batches(parsed)).select(
        "file_name", "pos", "keyword", "url", "titre", "scraped_at_text")


def merge_batch_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merges all landed offers, replaces the snapshot and its summary, returns the kept offers."""
    parsed = _parsed(spark, tables_dir)
    write_quarantine(malformed_batches(parsed), tables.new_run_dir(spark, "quarantine") + "/malformed_files")
    merged = merge_offers(unnest_offers(readable_batches(parsed)))
    stored = write_merged_snapshot(merged, lambda kept: merge_summary(merge_file_report(parsed, kept)), tables.layer_dir(spark, "merged_offers"))
    return stored.drop("record")


def merge_file_report_job(spark, tables_dir):
    parsed = _parsed(spark, tables_dir)
    return merge_file_report(parsed, merge_offers(unnest_offers(readable_batches(parsed))))


def merge_summary_job(spark, tables_dir):
    parsed = _parsed(spark, tables_dir)
    return merge_summary(merge_file_report(parsed, merge_offers(unnest_offers(readable_batches(parsed)))))


def validate_batch_files_job(spark, tables_dir):
    """Checks every landed file and lists the malformed ones in a quarantine folder."""
    parsed = _parsed(spark, tables_dir)
    write_quarantine(malformed_batches(parsed), tables.new_run_dir(spark, "quarantine") + "/malformed_files")
    return validate_batch_files(parsed)


def keyword_yield_job(spark, tables_dir):
    parsed = _parsed(spark, tables_dir)
    return keyword_yield(parsed, unnest_offers(readable_batches(parsed)))


def keyword_overlap_job(spark, tables_dir):
    return keyword_overlap(unnest_offers(readable_batches(_parsed(spark, tables_dir))))


def late_batch_files_job(spark, tables_dir):
    return late_batch_files(tables.batch_files(spark, tables_dir))


# ---- reference SQL (DuckDB) for the tests ----------------------------------------------------

_OFFERS_CTE = r"""
f AS (SELECT file_name, landed_at, body FROM batch_files
      WHERE regexp_full_match(file_name, 'offres_tech_.*\.json') AND json_valid(body)),
o AS (SELECT file_name, landed_at, json_extract_string(body, '$.meta.keyword') AS keyword,
        CASE WHEN json_type(body, '$.offres') = 'ARRAY' THEN json_extract(body, '$.offres') END AS offres FROM f),
i AS (SELECT *, unnest(range(coalesce(json_array_length(offres), 0)::BIGINT)) AS i FROM o),
offers AS (SELECT file_name, landed_at, i::INTEGER AS pos, keyword,
             json_extract_string(offres, '$[' || i || '].url') AS url,
             json_extract_string(offres, '$[' || i || '].titre') AS titre,
             json_extract_string(offres, '$[' || i || '].scraped_at') AS scraped_at_text
           FROM i)"""

READ_OFFER_BATCHES_SQL = f"""
WITH {_OFFERS_CTE}
SELECT file_name, pos, keyword, url, titre, scraped_at_text FROM offers
"""

_MERGED_CTE = _OFFERS_CTE + """,
merged AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY url ORDER BY file_name, pos) AS rn
                          FROM offers WHERE url IS NOT NULL AND url <> '') WHERE rn = 1)"""

MERGE_BATCH_FILES_SQL = f"""
WITH {_MERGED_CTE}
SELECT url, file_name, pos, titre, scraped_at_text FROM merged
"""

MERGE_FILE_REPORT_SQL = f"""
WITH {_MERGED_CTE}
SELECT o.file_name, coalesce(json_array_length(o.offres), 0)::BIGINT AS records_read,
  (SELECT count(*) FROM merged m WHERE m.file_name = o.file_name) AS new_urls
FROM o
"""

VALIDATE_BATCH_FILES_SQL = r"""
WITH b AS (SELECT file_name, body,
             CASE WHEN NOT regexp_full_match(file_name, 'offres_tech_.*\.json') THEN 'ignored'
                  WHEN NOT json_valid(body) THEN 'malformed'
                  WHEN coalesce(json_type(body, '$.offres'), 'NULL') <> 'ARRAY' THEN 'no_offres'
                  ELSE 'ok' END AS status FROM batch_files),
x AS (SELECT file_name, i,
        json_extract_string(body, '$.offres[' || i || '].url') AS url,
        json_extract_string(body, '$.offres[' || i || '].scraped_at') AS ts
      FROM (SELECT *, unnest(range(json_array_length(json_extract(body, '$.offres'))::BIGINT)) AS i
            FROM b WHERE status = 'ok')),
c AS (SELECT file_name, count(*) AS offers,
        count(*) FILTER (WHERE url IS NULL OR url = '') AS missing_url,
        count(*) FILTER (WHERE ts IS NOT NULL AND NOT regexp_full_match(ts,
          '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}:?[0-9]{2})?')) AS bad_timestamp,
        count(*) FILTER (WHERE url <> '') - count(DISTINCT CASE WHEN url <> '' THEN url END) AS duplicate_url
      FROM x GROUP BY file_name)
SELECT b.file_name, b.status,
  CASE WHEN b.status = 'ok' THEN coalesce(c.offers, 0) ELSE 0 END::BIGINT AS offers,
  CASE WHEN b.status = 'ok' THEN coalesce(c.missing_url, 0) ELSE 0 END::BIGINT AS missing_url,
  CASE WHEN b.status = 'ok' THEN coalesce(c.bad_timestamp, 0) ELSE 0 END::BIGINT AS bad_timestamp,
  CASE WHEN b.status = 'ok' THEN coalesce(c.duplicate_url, 0) ELSE 0 END::BIGINT AS duplicate_url
FROM b LEFT JOIN c USING (file_name)
"""

KEYWORD_YIELD_SQL = f"""
WITH {_OFFERS_CTE},
uk AS (SELECT DISTINCT url, keyword FROM offers WHERE url <> ''),
ex AS (SELECT min(keyword) AS keyword, url FROM uk GROUP BY url HAVING count(*) = 1)
SELECT o.keyword, count(DISTINCT o.file_name) AS files,
  (SELECT count(*) FROM offers x WHERE x.keyword IS NOT DISTINCT FROM o.keyword) AS offers,
  (SELECT count(DISTINCT url) FROM offers x WHERE x.keyword IS NOT DISTINCT FROM o.keyword AND url <> '') AS distinct_urls,
  (SELECT count(*) FROM ex WHERE ex.keyword IS NOT DISTINCT FROM o.keyword) AS exclusive_urls
FROM o GROUP BY o.keyword
"""

KEYWORD_OVERLAP_SQL = f"""
WITH {_OFFERS_CTE},
uk AS (SELECT DISTINCT url, keyword FROM offers WHERE url <> '' AND keyword IS NOT NULL),
n AS (SELECT keyword, count(*) AS n FROM uk GROUP BY keyword),
p AS (SELECT a.keyword AS keyword_a, b.keyword AS keyword_b, count(*) AS shared_urls
      FROM uk a JOIN uk b ON a.url = b.url AND a.keyword < b.keyword GROUP BY ALL)
SELECT keyword_a, keyword_b, shared_urls,
  round(shared_urls::DOUBLE / (na.n + nb.n - shared_urls), 4) AS jaccard
FROM p JOIN n na ON na.keyword = keyword_a JOIN n nb ON nb.keyword = keyword_b
"""

LATE_BATCH_FILES_SQL = r"""
WITH m AS (SELECT file_name, landed_at,
             try_strptime(regexp_extract(file_name, 'offres_tech_.+_.+_([0-9]{8})_([0-9]{4})\.json$', 1) ||
                          regexp_extract(file_name, 'offres_tech_.+_.+_([0-9]{8})_([0-9]{4})\.json$', 2),
                          '%Y%m%d%H%M') AS run_naive
           FROM batch_files WHERE regexp_full_match(file_name, 'offres_tech_.+_.+_([0-9]{8})_([0-9]{4})\.json'))
SELECT file_name, timezone('UTC', run_naive) AS run_at, landed_at,
  (epoch_us(landed_at) - epoch_us(timezone('UTC', run_naive)))::DOUBLE / 3600000000.0 AS delay_hours,
  (epoch_us(landed_at) - epoch_us(timezone('UTC', run_naive)))::DOUBLE / 3600000000.0 > 24 AS is_late
FROM m WHERE run_naive IS NOT NULL
"""
