"""Reports over the append-only raw offer table.

They read `raw_jobs` directly, one row per load, repeats included. Each parses the
record JSON once and aggregates with partial (map-side) aggregation, so a posting
reloaded into a large share of the rows costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from joblake import defaults as D
from joblake.functions.records import record_fields, record_map, utc_day
from joblake.functions.rules import extract_salary_text, parse_day_month_year
from joblake.functions.text import bind_lower, matched_labels
from joblake.operators.cities import city_seed_conflicts, collector_city, join_city_region
from joblake.plans.dashboards import ratio, row_count
from joblake.sources import tables

_UTC_DAY = "load_date"


def load_date(ts: str = "loaded_at") -> Column:
    """UTC calendar day of a timestamp."""
    return utc_day(ts)


def with_fields(raw: DataFrame, keys, keep=("id", "loaded_at", "scraped_at", "source")) -> DataFrame:
    """Raw rows with the given record keys as text columns, each record parsed once.

    The fields come out of `inline` (a generator): filters on them then stay above
    it, where a filter on a plain projection would be pushed below and parse the
    record a second time.
    """
    return raw.select(*keep, F.inline(F.array(record_fields(F.col("raw_json"), keys))))


def non_empty(c: Column) -> Column:
    return c.isNotNull() & (c != "")


# ---- per-row extraction -------------------------------------------------------------------

def salary_text(raw: DataFrame) -> DataFrame:
    """First salary amount in each row's full text: (id, salaire_texte)."""
    rows = with_fields(raw, ("description_complete",), keep=("id",))
    return rows.select("id", extract_salary_text(F.col("description_complete")).alias("salaire_texte"))


def keyword_labels(keywords=D.TECH_KEYWORDS) -> list[tuple[str, str]]:
    """(keyword, label) pairs; the label upper-cases letters that start the keyword or follow a non-letter."""
    return [(k, k.title()) for k in keywords]


def tag_offer_keywords(raw: DataFrame, keywords=D.TECH_KEYWORDS) -> DataFrame:
    """Collector keywords found in each row's full text, title-cased and sorted: (id, keywords)."""
    rows = with_fields(raw, ("description_complete",), keep=("id",))
    pairs = keyword_labels(keywords)
    found = bind_lower(F.col("description_complete"), lambda t: matched_labels(t, pairs))
    return rows.select("id", F.array_sort(F.coalesce(found, F.array().cast("array<string>"))).alias("keywords"))


def collector_tech_test(titre: Column, description: Column, full_text: Column, keywords=D.TECH_KEYWORDS) -> Column:
    """The collector's tech test: a keyword occurs in title, teaser and full text joined by spaces."""
    text = F.concat_ws(" ", F.coalesce(titre, F.lit("")), F.coalesce(description, F.lit("")),
                       F.coalesce(full_text, F.lit("")))
    kws = F.array(*[F.lit(k) for k in keywords])
    return bind_lower(text, lambda t: F.exists(kws, lambda k: F.contains(t, k)))


def filter_tech_offers(raw: DataFrame, keywords=D.TECH_KEYWORDS) -> DataFrame:
    """Raw rows the collector's keyword test calls tech: (id, url)."""
    rows = with_fields(raw, ("titre", "description", "description_complete", "url"), keep=("id",))
    keep = collector_tech_test(F.col("titre"), F.col("description"), F.col("description_complete"), keywords)
    return rows.where(keep).select("id", "url")


# ---- per-url and per-day reports ----------------------------------------------------------

def per_url(raw: DataFrame, *aggs) -> DataFrame:
    """Aggregates raw rows per non-empty url (`__n` is the row count).

    Rows without a url group under NULL, and that group is dropped after the
    aggregate; the test also reads `__n`, so the optimizer cannot push it below the
    record parse, which would parse every record twice.
    """
    rows = with_fields(raw, ("url",))
    key = F.when(non_empty(F.col("url")), F.col("url")).alias("url")
    out = rows.groupBy(key).agg(F.count(F.lit(1)).alias("__n"), *aggs)
    return out.where(F.col("url").isNotNull() | (F.col("__n") < 0))


def posting_lifetime(raw: DataFrame) -> DataFrame:
    """Per non-empty url: loads, distinct scrapes, first/last scrape and load, days seen."""
    out = per_url(raw, F.count_distinct("scraped_at").alias("distinct_scrapes"),
                  F.min("scraped_at").alias("first_scraped_at"), F.max("scraped_at").alias("last_scraped_at"),
                  F.min("loaded_at").alias("first_loaded_at"), F.max("loaded_at").alias("last_loaded_at"))
    out = out.withColumnRenamed("__n", "loads").select(
        "url", "loads", "distinct_scrapes", "first_scraped_at", "last_scraped_at", "first_loaded_at",
        "last_loaded_at")
    secs = F.unix_micros("last_scraped_at") - F.unix_micros("first_scraped_at")
    return out.withColumn("days_seen", F.floor(secs / F.lit(86_400_000_000)).cast("int"))


def reload_frequency(raw: DataFrame) -> DataFrame:
    """How many urls were loaded exactly n times, for every n that occurs."""
    loads = per_url(raw).select(F.col("__n").alias("loads"))
    return loads.groupBy("loads").agg(F.count(F.lit(1)).alias("urls")).withColumn(
        "rows", F.col("urls") * F.col("loads"))


def new_postings_per_day(raw: DataFrame) -> DataFrame:
    """Per load day: rows, distinct urls, urls seen for the first time, and their running total.

    Both results come from one (day, url) aggregate, so records are parsed once and
    the shuffle of that aggregate is reused by the two branches.
    """
    rows = with_fields(raw, ("url",))
    key = F.when(non_empty(F.col("url")), F.col("url")).alias("url")
    day_url = rows.groupBy(load_date().alias(_UTC_DAY), key).agg(F.count(F.lit(1)).alias("n"))
    per_day = day_url.groupBy(_UTC_DAY).agg(F.sum("n").alias("rows_loaded"), F.count("url").alias("urls_loaded"))
    first = (day_url.where(F.col("url").isNotNull() | (F.col("n") < 0)).groupBy("url")
             .agg(F.min(_UTC_DAY).alias("first_day"))
             .groupBy(F.col("first_day").alias(_UTC_DAY)).agg(F.count(F.lit(1)).alias("new_urls")))
    out = per_day.join(first, _UTC_DAY, "left").fillna(0, ["new_urls"])
    w = Window.orderBy(_UTC_DAY).rowsBetween(Window.unboundedPreceding, 0)
    return out.select(_UTC_DAY, F.col("rows_loaded").cast("bigint").alias("rows_loaded"), "urls_loaded", "new_urls",
                      F.sum("new_urls").over(w).cast("bigint").alias("cumulative_urls"))


def load_lag(raw: DataFrame) -> DataFrame:
    """Per load day: the gap between scraping and loading, in hours."""
    lag = (F.unix_micros("loaded_at") - F.unix_micros("scraped_at")).cast("double") / F.lit(3_600_000_000.0)
    rows = raw.select(load_date().alias(_UTC_DAY), lag.alias("lag"))
    return rows.groupBy(_UTC_DAY).agg(
        F.count(F.lit(1)).alias("rows_loaded"), F.count("lag").alias("rows_with_time"),
        F.avg("lag").alias("avg_lag_hours"), F.max("lag").alias("max_lag_hours"),
        F.count_if(F.col("lag") > 24).alias("late_rows"), F.count_if(F.col("lag") < 0).alias("future_rows"))


def stale_reloads(raw: DataFrame) -> DataFrame:
    """Per load day: rows loaded after their own application deadline."""
    rows = with_fields(raw, ("date_limite",)).select(
        load_date().alias(_UTC_DAY), parse_day_month_year(F.col("date_limite")).alias("deadline"))
    out = rows.groupBy(_UTC_DAY).agg(
        F.count(F.lit(1)).alias("rows_loaded"), F.count("deadline").alias("rows_with_deadline"),
        F.count_if(F.col("deadline") < F.col(_UTC_DAY)).alias("stale_rows"))
    return out.withColumn("stale_share", ratio(F.col("stale_rows"), F.col("rows_with_deadline")))


def schema_drift_report(raw: DataFrame) -> DataFrame:
    """Which top-level record keys occur, how often, how often non-null, and since when."""
    pairs = raw.select("loaded_at", F.explode(record_map(F.col("raw_json"))).alias("json_key", "value"))
    out = pairs.groupBy("json_key").agg(
        F.count(F.lit(1)).alias("rows_with_key"), F.count("value").alias("rows_non_null"),
        F.min("loaded_at").alias("first_loaded_at"), F.max("loaded_at").alias("last_loaded_at"))
    return out.select("json_key", "rows_with_key", "rows_non_null",
                      ratio(F.col("rows_with_key"), row_count(raw)).alias("share_with_key"),
                      "first_loaded_at", "last_loaded_at")


NUMERIC_TEXT = r"\A\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"

# Data-quality rules over raw rows, in report order.
RAW_RULES = (
    "url_missing", "url_empty", "scraped_at_null", "scraped_after_load", "titre_missing",
    "date_publication_invalid", "nb_postes_not_numeric", "contract_missing",
)


def raw_rule_flags(raw: DataFrame) -> DataFrame:
    """(id, array of the rules the row breaks)."""
    rows = with_fields(raw, ("url", "titre", "date_publication", "nb_postes", "type_contrat"))
    dp = F.col("date_publication")
    nb = F.col("nb_postes")
    tests = {
        "url_missing": F.col("url").isNull(),
        "url_empty": F.col("url") == "",
        "scraped_at_null": F.col("scraped_at").isNull(),
        "scraped_after_load": F.col("scraped_at") > F.col("loaded_at"),
        "titre_missing": F.col("titre").isNull(),
        "date_publication_invalid": non_empty(dp) & parse_day_month_year(dp).isNull(),
        "nb_postes_not_numeric": nb.isNotNull() & ~nb.rlike(NUMERIC_TEXT),
        "contract_missing": F.col("type_contrat").isNull(),
    }
    failed = F.array_compact(F.array(*[F.when(F.coalesce(tests[r], F.lit(False)), F.lit(r)) for r in RAW_RULES]))
    return rows.select("id", failed.alias("rules"))


def quarantine_raw_rule_failures(raw: DataFrame, path: str) -> DataFrame:
    """Writes (rule, id) for every broken rule to a quarantine table and returns it read back."""
    out = raw_rule_flags(raw).select(F.explode("rules").alias("rule"), "id")
    out.write.mode("overwrite").parquet(path)
    return raw.sparkSession.read.parquet(path)


def validate_raw_jobs(raw: DataFrame, failures: DataFrame) -> DataFrame:
    """One row per rule, all present, with its failing rows and their share of all rows."""
    spark = raw.sparkSession
    rules = spark.createDataFrame([(r,) for r in RAW_RULES], "rule string")
    counts = failures.groupBy("rule").agg(F.count(F.lit(1)).alias("failing_rows"))
    out = rules.join(F.broadcast(counts), "rule", "left").fillna(0, ["failing_rows"])
    return out.select("rule", "failing_rows", ratio(F.col("failing_rows"), row_count(raw)).alias("share"))


def approx_distinct_urls_daily(raw: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per load day: rows, and HLL estimates of distinct urls that day and to date.

    Day sketches (a few KB each) are merged along the calendar with a running union;
    a running maximum keeps the to-date figure from ever decreasing.
    """
    rows = with_fields(raw, ("url",)).select(load_date().alias(_UTC_DAY), "url")
    day = rows.groupBy(_UTC_DAY).agg(
        F.count(F.lit(1)).alias("rows_loaded"),
        F.hll_sketch_agg(F.when(non_empty(F.col("url")), F.col("url")), lg_k).alias("sk"))
    w = Window.orderBy(_UTC_DAY).rowsBetween(Window.unboundedPreceding, 0)
    est = day.select(_UTC_DAY, "rows_loaded",
                     F.hll_sketch_estimate("sk").cast("double").alias("approx_urls"),
                     F.hll_sketch_estimate(F.hll_union_agg("sk").over(w)).cast("double").alias("to_date"))
    return est.select(_UTC_DAY, "rows_loaded", "approx_urls", F.max("to_date").over(w).alias("approx_urls_to_date"))


# ---- city spellings -------------------------------------------------------------------------

def validate_city_seed(aliases: DataFrame) -> DataFrame:
    """Spellings that would match several rows of the city table."""
    return city_seed_conflicts(aliases)


def city_normalizer_agreement(raw: DataFrame, aliases: DataFrame) -> DataFrame:
    """For every city spelling seen: the collector's alias rule against the warehouse city table."""
    spellings = (with_fields(raw, ("ville",), keep=()).where(F.col("ville").isNotNull())
                 .groupBy(F.col("ville").alias("ville_raw")).agg(F.count(F.lit(1)).alias("rows")))
    out = join_city_region(spellings, aliases, "ville_raw", "seed_city", "seed_region")
    alias_city = collector_city(F.col("ville_raw"))
    return out.select("ville_raw", "rows", alias_city.alias("alias_city"), "seed_city", "seed_region",
                      F.coalesce(alias_city == F.col("seed_city"), F.lit(False)).alias("agree"))


# ---- jobs over a tables folder -------------------------------------------------------------

def _raw(spark, d):
    return tables.raw_jobs(spark, d)


def extract_salary_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return salary_text(_raw(spark, tables_dir))


def tag_offer_keywords_job(spark, tables_dir):
    return tag_offer_keywords(_raw(spark, tables_dir))


def filter_tech_offers_job(spark, tables_dir):
    return filter_tech_offers(_raw(spark, tables_dir))


def posting_lifetime_job(spark, tables_dir):
    return posting_lifetime(_raw(spark, tables_dir))


def reload_frequency_job(spark, tables_dir):
    return reload_frequency(_raw(spark, tables_dir))


def new_postings_per_day_job(spark, tables_dir):
    return new_postings_per_day(_raw(spark, tables_dir))


def load_lag_job(spark, tables_dir):
    return load_lag(_raw(spark, tables_dir))


def stale_reloads_job(spark, tables_dir):
    return stale_reloads(_raw(spark, tables_dir))


def schema_drift_report_job(spark, tables_dir):
    return schema_drift_report(_raw(spark, tables_dir))


def validate_raw_jobs_job(spark, tables_dir):
    """Quarantines the failing row ids per rule, then reports the rule counts."""
    raw = _raw(spark, tables_dir)
    failures = quarantine_raw_rule_failures(raw, tables.new_run_dir(spark, "quarantine") + "/raw_rule_failures")
    return validate_raw_jobs(raw, failures)


def approx_distinct_urls_daily_job(spark, tables_dir):
    return approx_distinct_urls_daily(_raw(spark, tables_dir))


def validate_city_seed_job(spark, tables_dir):
    return validate_city_seed(tables.city_aliases(spark, tables_dir))


def city_normalizer_agreement_job(spark, tables_dir):
    return city_normalizer_agreement(_raw(spark, tables_dir), tables.city_aliases(spark, tables_dir))


# ---- reference SQL (DuckDB) for the tests ----------------------------------------------------

_WS = r"\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
_SALARY_RE2 = r"(?i)\p{Nd}{1,3}[.," + _WS + r"]?\p{Nd}{3}[" + _WS + r"]*(?:mad|dh|dirham)"


def _j(key: str, src: str = "raw_json") -> str:
    return f"json_extract_string({src}, '$.{key}')"


def _utc_day(col: str) -> str:
    return f"CAST(timezone('UTC', {col}) AS DATE)"


def _dmy(expr: str) -> str:
    return (f"CASE WHEN regexp_full_match({expr}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
            f"THEN try_strptime({expr}, '%d/%m/%Y')::DATE END")


def _sq(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


EXTRACT_SALARY_TEXT_SQL = f"""
SELECT id, nullif(regexp_extract({_j('description_complete')}, '{_SALARY_RE2}', 0), '') AS salaire_texte
FROM raw_jobs
"""

TAG_OFFER_KEYWORDS_SQL = f"""
SELECT id, list_sort(list_filter([{', '.join(f"CASE WHEN contains(lower({_j('description_complete')}), {_sq(k)}) THEN {_sq(k.title())} END" for k in D.TECH_KEYWORDS)}], lambda x: x IS NOT NULL)) AS keywords
FROM raw_jobs
"""

FILTER_TECH_OFFERS_SQL = f"""
SELECT id, url FROM (
  SELECT id, {_j('url')} AS url,
    lower(concat_ws(' ', coalesce({_j('titre')}, ''), coalesce({_j('description')}, ''),
                    coalesce({_j('description_complete')}, ''))) AS t
  FROM raw_jobs)
WHERE {' OR '.join(f"contains(t, {_sq(k)})" for k in D.TECH_KEYWORDS)}
"""

POSTING_LIFETIME_SQL = f"""
SELECT url, count(*) AS loads, count(DISTINCT scraped_at) AS distinct_scrapes,
  min(scraped_at) AS first_scraped_at, max(scraped_at) AS last_scraped_at,
  min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
  floor((epoch_us(max(scraped_at)) - epoch_us(min(scraped_at))) / 86400000000)::INTEGER AS days_seen
FROM (SELECT *, {_j('url')} AS url FROM raw_jobs) WHERE url IS NOT NULL AND url <> '' GROUP BY url
"""

RELOAD_FREQUENCY_SQL = f"""
SELECT loads, count(*) AS urls, count(*) * loads AS rows FROM (
  SELECT {_j('url')} AS url, count(*) AS loads FROM raw_jobs
  WHERE {_j('url')} IS NOT NULL AND {_j('url')} <> '' GROUP BY 1)
GROUP BY loads
"""

NEW_POSTINGS_PER_DAY_SQL = f"""
WITH r AS (SELECT {_utc_day('loaded_at')} AS load_date, loaded_at, {_j('url')} AS url FROM raw_jobs),
d AS (SELECT load_date, count(*) AS rows_loaded,
        count(DISTINCT CASE WHEN url <> '' THEN url END) AS urls_loaded FROM r GROUP BY 1),
f AS (SELECT {_utc_day('min(loaded_at)')} AS load_date, url FROM r WHERE url <> '' GROUP BY url),
n AS (SELECT load_date, count(*) AS new_urls FROM f GROUP BY 1)
SELECT d.load_date, rows_loaded, urls_loaded, coalesce(new_urls, 0) AS new_urls,
  sum(coalesce(new_urls, 0)) OVER (ORDER BY d.load_date)::BIGINT AS cumulative_urls
FROM d LEFT JOIN n USING (load_date)
"""

LOAD_LAG_SQL = f"""
SELECT load_date, count(*) AS rows_loaded, count(lag) AS rows_with_time, avg(lag) AS avg_lag_hours,
  max(lag) AS max_lag_hours, count(*) FILTER (WHERE lag > 24) AS late_rows,
  count(*) FILTER (WHERE lag < 0) AS future_rows
FROM (SELECT {_utc_day('loaded_at')} AS load_date,
        (epoch_us(loaded_at) - epoch_us(scraped_at))::DOUBLE / 3600000000.0 AS lag FROM raw_jobs)
GROUP BY load_date
"""

STALE_RELOADS_SQL = f"""
SELECT load_date, count(*) AS rows_loaded, count(deadline) AS rows_with_deadline,
  count(*) FILTER (WHERE deadline < load_date) AS stale_rows,
  round(count(*) FILTER (WHERE deadline < load_date)::DOUBLE / nullif(count(deadline), 0), 4) AS stale_share
FROM (SELECT {_utc_day('loaded_at')} AS load_date, {_dmy(_j('date_limite'))} AS deadline FROM raw_jobs)
GROUP BY load_date
"""

SCHEMA_DRIFT_REPORT_SQL = """
WITH k AS (SELECT loaded_at, unnest(json_keys(raw_json)) AS json_key, raw_json FROM raw_jobs)
SELECT json_key, count(*) AS rows_with_key,
  count(*) FILTER (WHERE json_type(raw_json, '$."' || json_key || '"') <> 'NULL') AS rows_non_null,
  round(count(*)::DOUBLE / (SELECT count(*) FROM raw_jobs), 4) AS share_with_key,
  min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM k GROUP BY json_key
"""

VALIDATE_RAW_JOBS_SQL = f"""
WITH r AS (SELECT id, loaded_at, scraped_at, {_j('url')} AS url, {_j('titre')} AS titre,
             {_j('date_publication')} AS dp, {_j('nb_postes')} AS nb, {_j('type_contrat')} AS tc FROM raw_jobs),
f AS (
  SELECT 'url_missing' AS rule, count(*) FILTER (WHERE url IS NULL) AS n FROM r
  UNION ALL SELECT 'url_empty', count(*) FILTER (WHERE url = '') FROM r
  UNION ALL SELECT 'scraped_at_null', count(*) FILTER (WHERE scraped_at IS NULL) FROM r
  UNION ALL SELECT 'scraped_after_load', count(*) FILTER (WHERE scraped_at > loaded_at) FROM r
  UNION ALL SELECT 'titre_missing', count(*) FILTER (WHERE titre IS NULL) FROM r
  UNION ALL SELECT 'date_publication_invalid', count(*) FILTER (WHERE dp <> '' AND ({_dmy('dp')}) IS NULL) FROM r
  UNION ALL SELECT 'nb_postes_not_numeric', count(*) FILTER (WHERE nb IS NOT NULL AND NOT regexp_full_match(nb,
      '[ \\t\\n\\x0B\\f\\r]*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?[ \\t\\n\\x0B\\f\\r]*')) FROM r
  UNION ALL SELECT 'contract_missing', count(*) FILTER (WHERE tc IS NULL) FROM r)
SELECT rule, n AS failing_rows, round(n::DOUBLE / (SELECT count(*) FROM raw_jobs), 4) AS share FROM f
"""

VALIDATE_CITY_SEED_SQL = """
SELECT lower(alias) AS alias_key, count(*) AS n_rows, count(DISTINCT (city, region)) AS n_targets
FROM city_aliases GROUP BY 1 HAVING count(*) > 1
"""


def _py_title_sql(expr: str) -> str:
    return (f"array_to_string(list_transform(regexp_extract_all(lower({expr}), '\\p{{L}}+|\\P{{L}}+'), "
            f"lambda t: upper(t[1]) || t[2:]), '')")


def _sql_title_sql(expr: str) -> str:
    from joblake.plans.silver import sql_title_case_sql
    return sql_title_case_sql(expr)


_ALIAS_MAP_SQL = "MAP {" + ", ".join(f"{_sq(k)}: {_sq(v)}" for k, v in D.CITY_ALIASES.items()) + "}"

JOIN_CITY_REGION_SQL = f"""
WITH seed AS (SELECT DISTINCT lower(alias) AS k, city, region FROM city_aliases),
r AS (SELECT id, {_j('ville')} AS ville_raw FROM raw_jobs)
SELECT id, ville_raw, coalesce(s.city, {_sql_title_sql("trim(ville_raw, ' ')")}) AS ville,
  coalesce(s.region, 'Non précisé') AS region
FROM r LEFT JOIN seed s ON lower(trim(r.ville_raw, ' ')) = s.k
"""

CITY_NORMALIZER_AGREEMENT_SQL = f"""
WITH seed AS (SELECT DISTINCT lower(alias) AS k, city, region FROM city_aliases),
v AS (SELECT {_j('ville')} AS ville_raw, count(*) AS rows FROM raw_jobs WHERE {_j('ville')} IS NOT NULL GROUP BY 1),
a AS (SELECT v.*,
        CASE WHEN ville_raw = '' THEN NULL
             ELSE coalesce({_ALIAS_MAP_SQL}[regexp_replace(lower(ville_raw), '^[{_WS}]+|[{_WS}]+$', '', 'g')],
                           {_py_title_sql('ville_raw')}) END AS alias_city,
        coalesce(s.city, {_sql_title_sql("trim(ville_raw, ' ')")}) AS seed_city,
        coalesce(s.region, 'Non précisé') AS seed_region
      FROM v LEFT JOIN seed s ON lower(trim(v.ville_raw, ' ')) = s.k)
SELECT *, coalesce(alias_city = seed_city, FALSE) AS agree FROM a
"""
