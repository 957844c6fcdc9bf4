"""Bronze view and silver table: from the raw offer table to one clean row per posting.

Silver is one lazy plan: parse each record once, keep the current copy of every URL
(latest scrape, then lowest id), standardize the kept rows only, and attach the city
region with a broadcast of the checked spelling table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from joblake.functions import rules as R
from joblake.functions.records import record_fields
from joblake.functions.text import sql_title_case
from joblake.operators.cities import join_city_region
from joblake.operators.dedup import keep_latest_per_url
from joblake.sources import tables

BRONZE_TEXT_KEYS = (
    ("titre", "titre_raw"), ("entreprise", "entreprise_raw"), ("ville", "ville_raw"),
    ("type_contrat", "type_contrat_raw"), ("experience", "experience_raw"),
    ("niveau_etudes", "niveau_etudes_raw"), ("secteur", "secteur_raw"),
    ("description", "description_raw"), ("teletravail", "teletravail_raw"), ("url", "url"),
    ("date_publication", "date_publication_raw"), ("date_limite", "date_limite_raw"),
)

SILVER_COLUMNS = (
    "job_id", "loaded_at", "scraped_at", "date_publication", "date_limite", "source", "url",
    "titre", "entreprise", "ville", "ville_raw", "region", "type_contrat", "is_teletravail",
    "experience_raw", "experience_min_ans", "experience_max_ans", "niveau_etudes", "secteur",
    "description", "nb_postes", "is_tech_job", "salaire_min_mad", "salaire_max_mad",
)

# Record keys the silver build reads.
SILVER_KEYS = (
    "url", "titre", "entreprise", "ville", "description", "secteur", "niveau_etudes",
    "experience", "nb_postes", "date_publication", "date_limite", "type_contrat", "teletravail",
)


def bronze_view(raw: DataFrame) -> DataFrame:
    """Typed 18-column view over the raw table, one row per raw row.

    An `nb_postes` that is no number is NULL, as in silver, and so is a `raw_json` that is no valid JSON.
    """
    keys = [k for k, _ in BRONZE_TEXT_KEYS] + ["nb_postes"]
    rec = raw.select("*", record_fields(F.col("raw_json"), keys).alias("r"))
    return rec.select(
        F.col("id").alias("job_id"), "loaded_at", "scraped_at", "source",
        *[F.col(f"r.{k}").alias(name) for k, name in BRONZE_TEXT_KEYS],
        R.to_whole_number(F.col("r.nb_postes")).alias("nb_postes"),
        F.try_parse_json("raw_json").alias("raw_json"),
    )


def record_rows(raw: DataFrame, extra_keys=()) -> DataFrame:
    """Every raw row with its record fields as text (`k_<key>`, and `url`)."""
    keys = tuple(dict.fromkeys(SILVER_KEYS + tuple(extra_keys)))
    parsed = raw.select(F.col("id").alias("job_id"), "loaded_at", "scraped_at", "source",
                        record_fields(F.col("raw_json"), keys).alias("r"))
    flat = parsed.select("job_id", "loaded_at", "scraped_at", "source",
                         *[F.col(f"r.{k}").alias(f"k_{k}") for k in keys])
    return flat.withColumnRenamed("k_url", "url")


def current_records(raw: DataFrame, extra_keys=()) -> DataFrame:
    """The kept raw row of every posting URL, with its record fields as text.

    Rows with a NULL url are dropped; an empty url is a key like any other.
    `extra_keys` carries further record keys (such as the full text) along.
    """
    return keep_latest_per_url(record_rows(raw, extra_keys))


def standardize(current: DataFrame, aliases: DataFrame, extra_keys=()) -> DataFrame:
    """Applies the warehouse rules to kept rows: the 24 silver columns, plus `raw_<key>` per extra key."""
    df = current.select(
        "job_id", "loaded_at", "scraped_at", "source", "url",
        sql_title_case(F.trim("k_titre")).alias("titre"),
        F.trim("k_entreprise").alias("entreprise"),
        F.col("k_ville").alias("ville_raw"),
        F.trim("k_description").alias("description"),
        F.trim("k_secteur").alias("secteur"),
        F.trim("k_niveau_etudes").alias("niveau_etudes"),
        F.col("k_experience").alias("experience_raw"),
        R.to_whole_number(F.col("k_nb_postes")).alias("nb_postes"),
        R.parse_day_month_year(F.col("k_date_publication")).alias("date_publication"),
        R.parse_day_month_year(F.col("k_date_limite")).alias("date_limite"),
        R.classify_contract(F.col("k_type_contrat")).alias("type_contrat"),
        R.flag_remote(F.col("k_teletravail")).alias("is_teletravail"),
        *[F.col(f"k_{k}").alias(f"raw_{k}") for k in extra_keys],
    )
    df = df.select(
        "*",
        R.experience_min_years(F.col("experience_raw")).alias("experience_min_ans"),
        R.experience_max_years(F.col("experience_raw")).alias("experience_max_ans"),
        R.flag_tech_job(F.col("secteur"), F.col("titre"), F.col("description")).alias("is_tech_job"),
        F.lit(None).cast("double").alias("salaire_min_mad"),
        F.lit(None).cast("double").alias("salaire_max_mad"),
    )
    df = join_city_region(df, aliases, "ville_raw", "ville", "region")
    return df.select(*SILVER_COLUMNS, *[f"raw_{k}" for k in extra_keys])


def build_silver(raw: DataFrame, aliases: DataFrame, extra_keys=()) -> DataFrame:
    """The 24-column silver table, one row per non-NULL url.

    Each key of `extra_keys` adds the kept raw record's value as text, named `raw_<key>`.
    """
    return standardize(current_records(raw, extra_keys), aliases, extra_keys)


def silver_from_tables(spark: SparkSession, tables_dir: str, extra_keys=()) -> DataFrame:
    return build_silver(tables.raw_jobs(spark, tables_dir), tables.city_aliases(spark, tables_dir), extra_keys)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Writes a table, fully replacing what is there, and returns it read back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


# ---- jobs over a tables folder -------------------------------------------------------------

def bronze_view_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed view of the raw table."""
    return bronze_view(tables.raw_jobs(spark, tables_dir))


def build_silver_jobs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Builds silver from the raw table, replaces the stored table and reads it back."""
    silver = silver_from_tables(spark, tables_dir)
    return tables.replace_table(silver, tables.layer_dir(spark, "silver_jobs"))


def join_city_region_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw row's city, standardized against the spelling table."""
    raw = tables.raw_jobs(spark, tables_dir)
    rows = raw.select("id", record_fields(F.col("raw_json"), ("ville",)).getField("ville").alias("ville_raw"))
    return join_city_region(rows, tables.city_aliases(spark, tables_dir)).select("id", "ville_raw", "ville", "region")


# ---- reference SQL (DuckDB) for the tests ----------------------------------------------------

# Unicode white space, spelled out because DuckDB's `\s` is ASCII only.
_WS = r"\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
_DELIMS = r'!?@"^#$&~_,.:;+\-*%/|\\\[\](){}<>'


def sql_title_case_sql(expr: str) -> str:
    """DuckDB form of the warehouse title case."""
    pat = f"[^{_WS}{_DELIMS}]+|[{_WS}{_DELIMS}]+"
    return (f"array_to_string(list_transform(regexp_extract_all(lower({expr}), '{pat}'), "
            f"lambda t: upper(t[1]) || t[2:]), '')")


def _record(key: str) -> str:
    return f"json_extract_string(raw_json, '$.{key}')"


def _day_month_year(expr: str) -> str:
    return (f"CASE WHEN regexp_full_match({expr}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
            f"THEN try_strptime({expr}, '%d/%m/%Y')::DATE END")


# The silver table over `raw_jobs` and `city_aliases`, as one DuckDB query.
SILVER_JOBS_SQL = f"""
WITH base AS (
  SELECT id AS job_id, loaded_at, scraped_at, source,
    {_record('url')} AS url, {_record('titre')} AS titre_raw, {_record('entreprise')} AS entreprise_raw,
    {_record('ville')} AS ville_raw, {_record('description')} AS description_raw,
    {_record('secteur')} AS secteur_raw, {_record('niveau_etudes')} AS niveau_etudes_raw,
    {_record('experience')} AS experience_raw, {_record('nb_postes')} AS nb_postes_raw,
    {_record('date_publication')} AS date_publication_raw, {_record('date_limite')} AS date_limite_raw,
    {_record('type_contrat')} AS type_contrat_raw, {_record('teletravail')} AS teletravail_raw
  FROM raw_jobs
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY scraped_at DESC NULLS FIRST, job_id) AS rn
  FROM base WHERE url IS NOT NULL
), seed AS (
  SELECT DISTINCT lower(alias) AS k, city, region FROM city_aliases
), cleaned AS (
  SELECT r.job_id, r.loaded_at, r.scraped_at, r.source, r.url,
    {sql_title_case_sql("trim(r.titre_raw, ' ')")} AS titre,
    trim(r.entreprise_raw, ' ') AS entreprise,
    coalesce(s.city, {sql_title_case_sql("trim(r.ville_raw, ' ')")}) AS ville,
    coalesce(s.region, 'Non précisé') AS region,
    r.ville_raw,
    trim(r.description_raw, ' ') AS description,
    trim(r.secteur_raw, ' ') AS secteur,
    trim(r.niveau_etudes_raw, ' ') AS niveau_etudes,
    r.experience_raw,
    TRY_CAST(TRY_CAST(r.nb_postes_raw AS DECIMAL(38,0)) AS BIGINT) AS nb_postes,
    {_day_month_year('r.date_publication_raw')} AS date_publication,
    {_day_month_year('r.date_limite_raw')} AS date_limite,
    CASE
      WHEN contains(lower(r.type_contrat_raw), 'cdi') THEN 'CDI'
      WHEN contains(lower(r.type_contrat_raw), 'cdd') THEN 'CDD'
      WHEN contains(lower(r.type_contrat_raw), 'stage') THEN 'Stage'
      WHEN contains(lower(r.type_contrat_raw), 'freelance') THEN 'Freelance'
      WHEN contains(lower(r.type_contrat_raw), 'alternance') THEN 'Alternance'
      WHEN contains(lower(r.type_contrat_raw), 'interim') OR contains(lower(r.type_contrat_raw), 'intérim') THEN 'Intérim'
      ELSE coalesce(trim(r.type_contrat_raw, ' '), 'Non précisé')
    END AS type_contrat,
    CASE WHEN lower(r.teletravail_raw) IN ('oui','yes','hybride','partiel','full') THEN TRUE
         WHEN lower(r.teletravail_raw) IN ('non','no') THEN FALSE END AS is_teletravail
  FROM ranked r LEFT JOIN seed s ON lower(trim(r.ville_raw, ' ')) = s.k
  WHERE r.rn = 1
)
SELECT job_id, loaded_at, scraped_at, date_publication, date_limite, source, url, titre, entreprise,
  ville, ville_raw, region, type_contrat, is_teletravail, experience_raw,
  CASE WHEN regexp_full_match(experience_raw, '.*[0-9]+[ \\t\\n\\x0B\\f\\r]*[àa-][ \\t\\n\\x0B\\f\\r]*[0-9]+[ \\t\\n\\x0B\\f\\r]*an.*')
         THEN TRY_CAST(regexp_extract(experience_raw, '([0-9]+)', 1) AS BIGINT)
       WHEN contains(lower(experience_raw), 'débutant') OR contains(lower(experience_raw), 'sans expérience') THEN 0
  END::BIGINT AS experience_min_ans,
  CASE WHEN regexp_full_match(experience_raw, '.*[0-9]+[ \\t\\n\\x0B\\f\\r]*[àa-][ \\t\\n\\x0B\\f\\r]*[0-9]+[ \\t\\n\\x0B\\f\\r]*an.*')
         THEN TRY_CAST(regexp_extract(experience_raw, '[0-9]+[ \\t\\n\\x0B\\f\\r]*[àa-][ \\t\\n\\x0B\\f\\r]*([0-9]+)', 1) AS BIGINT)
  END::BIGINT AS experience_max_ans,
  niveau_etudes, secteur, description, nb_postes,
  coalesce(
    contains(lower(secteur), 'informatique') OR contains(lower(secteur), 'internet')
    OR contains(lower(secteur), 'multimédia') OR contains(lower(secteur), 'telecom')
    OR contains(lower(secteur), 'data') OR contains(lower(titre), 'data')
    OR contains(lower(titre), 'engineer') OR contains(lower(titre), 'développeur')
    OR contains(lower(titre), 'developer') OR contains(lower(titre), 'devops')
    OR contains(lower(titre), 'cloud') OR contains(lower(titre), 'python')
    OR contains(lower(titre), 'machine learning') OR contains(lower(titre), 'fullstack')
    OR contains(lower(titre), 'backend') OR contains(lower(titre), 'frontend')
    OR contains(lower(titre), 'java') OR contains(lower(titre), 'software')
    OR contains(lower(description), 'spark') OR contains(lower(description), 'hadoop')
    OR contains(lower(description), 'kafka') OR contains(lower(description), 'docker')
    OR contains(lower(description), 'big data') OR contains(lower(description), 'machine learning'),
    FALSE) AS is_tech_job,
  NULL::DOUBLE AS salaire_min_mad, NULL::DOUBLE AS salaire_max_mad
FROM cleaned
"""
