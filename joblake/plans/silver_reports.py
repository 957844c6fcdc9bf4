"""Reports over current postings (silver), its kept raw records, and reviewer labels.

Where a report needs the full text of a posting, the silver build carries the kept
raw record's `description_complete` along (`raw_description_complete`); the text is
never re-joined from the raw table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from joblake import defaults as D
from joblake.functions.rules import extract_salary_text
from joblake.functions.text import ascii_digits, found_terms
from joblake.operators.skills import skill_hits
from joblake.plans.dashboards import ratio, top_k
from joblake.plans.gold import build_gold_jobs, build_gold_skills
from joblake.plans.raw_reports import collector_tech_test
from joblake.plans.silver import silver_from_tables, write_table
from joblake.sources import tables

FULL_TEXT = "description_complete"


def _silver_full(spark: SparkSession, tables_dir: str, extra=(FULL_TEXT,)) -> DataFrame:
    return silver_from_tables(spark, tables_dir, extra)


# ---- salary ---------------------------------------------------------------------------------

def salary_amounts(silver_full: DataFrame) -> DataFrame:
    """Current postings with a salary in their full text, read as an integer amount of dirhams."""
    text = extract_salary_text(F.col(f"raw_{FULL_TEXT}"))
    rows = silver_full.select("job_id", "url", text.alias("salaire_texte"), "description")
    rows = rows.where(F.col("salaire_texte").isNotNull())
    amount = F.regexp_replace(ascii_digits(F.col("salaire_texte")), r"[^0-9]", "").try_cast("bigint")
    return rows.select("job_id", "url", "salaire_texte", amount.alias("salaire_mad"), "description")


def salary_by_skill(salaried: DataFrame, vocabulary=D.SKILLS) -> DataFrame:
    """Salary statistics per skill of the teaser, for postings with a salary.

    Skills are matched on the same rows that carry the salary, so no join of the skill
    table is needed; the lower median is an exact `percentile_disc`, which keeps a
    value histogram per skill rather than all rows.
    """
    rows = salaried.where(F.col("description").isNotNull() & F.col("salaire_mad").isNotNull()).select(
        "salaire_mad", F.explode(skill_hits(F.col("description"), vocabulary)).alias("competence"))
    return rows.groupBy("competence").agg(
        F.count(F.lit(1)).alias("postings"), F.min("salaire_mad").alias("min_mad"),
        F.max("salaire_mad").alias("max_mad"), F.avg("salaire_mad").alias("avg_mad"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY salaire_mad)").cast("bigint").alias("median_mad"))


def salary_trend_by_skill(silver_full: DataFrame, vocabulary=D.SKILLS) -> DataFrame:
    """Per publication month and skill: its postings, those that state a salary, and their lower median amount.

    Months without any salary for a skill are left out.
    """
    text = extract_salary_text(F.col(f"raw_{FULL_TEXT}"))
    rows = silver_full.where(F.col("description").isNotNull() & F.col("date_publication").isNotNull()).select(
        F.trunc("date_publication", "month").alias("mois_publication"), text.alias("salaire_texte"),
        F.explode(skill_hits(F.col("description"), vocabulary)).alias("competence"))
    amount = F.regexp_replace(ascii_digits(F.col("salaire_texte")), r"[^0-9]", "").try_cast("bigint")
    return rows.withColumn("salaire_mad", amount).groupBy("mois_publication", "competence").agg(
        F.count(F.lit(1)).alias("postings"), F.count("salaire_texte").alias("salaried_postings"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY salaire_mad)").cast("bigint").alias("median_mad")
    ).where("salaried_postings > 0")


# ---- titles and texts -----------------------------------------------------------------------

TERM_PATTERN = r"[\p{L}\p{Nd}]+"


def title_terms(silver: DataFrame, k: int = 50) -> DataFrame:
    """The k most frequent title terms, counted once per title (exact counts)."""
    terms = silver.select(F.explode(F.array_distinct(
        F.regexp_extract_all(F.lower("titre"), F.lit(TERM_PATTERN), 0))).alias("term"))
    counts = terms.groupBy("term").agg(F.count(F.lit(1)).alias("approx_postings"))
    return top_k(counts, [F.col("approx_postings").desc(), F.col("term").asc()], k).select("term", "approx_postings")


def description_length_quantiles(silver_full: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per region: postings with a full text and approximate quantiles of its length.

    `percentile_approx` keeps a bounded sketch per region; its rank error is at most
    postings / accuracy.
    """
    rows = silver_full.where(F.col(f"raw_{FULL_TEXT}").isNotNull()).select(
        "region", F.length(f"raw_{FULL_TEXT}").alias("n"))
    out = rows.groupBy("region").agg(F.count(F.lit(1)).alias("postings"),
                                     F.percentile_approx("n", [0.5, 0.9, 0.99], accuracy).alias("q"))
    return out.select("region", "postings", F.col("q")[0].cast("int").alias("p50"),
                      F.col("q")[1].cast("int").alias("p90"), F.col("q")[2].cast("int").alias("p99"))


def skill_vocab_agreement(silver_full: DataFrame, keywords=D.TECH_KEYWORDS, skills=D.SKILLS) -> DataFrame:
    """Per lower-cased term of either vocabulary: postings found by each list."""
    spark = silver_full.sparkSession
    kw = {k.lower() for k in keywords}
    sk = {s.lower() for s in skills}
    terms = spark.createDataFrame([(t, t in kw, t in sk) for t in sorted(kw | sk)],
                                  "term string, in_keywords boolean, in_skills boolean")
    kw_hits = found_terms(F.col(f"raw_{FULL_TEXT}"), sorted(kw))
    by_kw = silver_full.select(F.explode(kw_hits).alias("term")).groupBy("term").agg(
        F.count(F.lit(1)).alias("keyword_postings"))
    by_skill = (silver_full.where(F.col("description").isNotNull())
                .select(F.explode(skill_hits(F.col("description"), skills)).alias("s"))
                .groupBy(F.lower("s").alias("term")).agg(F.count(F.lit(1)).alias("skill_postings")))
    out = terms.join(F.broadcast(by_kw), "term", "left").join(F.broadcast(by_skill), "term", "left")
    return out.select(
        "term", "in_keywords", "in_skills",
        F.when(F.col("in_keywords"), F.coalesce("keyword_postings", F.lit(0))).cast("bigint").alias("keyword_postings"),
        F.when(F.col("in_skills"), F.coalesce("skill_postings", F.lit(0))).cast("bigint").alias("skill_postings"))


# ---- labels -----------------------------------------------------------------------------------

def majority_label(labels: DataFrame) -> DataFrame:
    """Per url: the majority of non-NULL is_tech labels; NULL on a tie."""
    votes = labels.where(F.col("is_tech").isNotNull()).groupBy("url").agg(
        F.count_if(F.col("is_tech")).alias("t"), F.count_if(~F.col("is_tech")).alias("f"))
    return votes.select("url", F.when(F.col("t") > F.col("f"), True).when(F.col("f") > F.col("t"), False)
                        .alias("label_tech"))


def classifier_agreement(silver_full: DataFrame, labels: DataFrame) -> DataFrame:
    """Confusion table of the collector's test, the warehouse flag and the reviewers' majority."""
    collector = collector_tech_test(F.col("raw_titre"), F.col("raw_description"), F.col(f"raw_{FULL_TEXT}"))
    rows = silver_full.select("url", collector.alias("collector_tech"), F.col("is_tech_job").alias("silver_tech"))
    out = rows.join(majority_label(labels), "url", "left")
    return out.groupBy("collector_tech", "silver_tech", "label_tech").agg(F.count(F.lit(1)).alias("postings"))


def reviewer_labels(labels: DataFrame) -> DataFrame:
    """Each reviewer's latest label per url (by labeled_at, then label_id); NULL labels dropped."""
    w = Window.partitionBy("url", "reviewer").orderBy(F.col("labeled_at").desc(), F.col("label_id").desc())
    latest = labels.withColumn("__rn", F.row_number().over(w)).where("__rn = 1")
    return latest.where(F.col("is_tech").isNotNull()).select("url", "reviewer", "is_tech")


def reviewer_agreement(labels: DataFrame) -> DataFrame:
    """Per reviewer pair: urls both labelled, agreements and the agreement rate.

    Pairs come from each url's own reviewers (a handful), not from a self-join.
    """
    per_url = reviewer_labels(labels).groupBy("url").agg(
        F.array_sort(F.collect_list(F.struct("reviewer", "is_tech"))).alias("rs"))
    pairs = per_url.select(F.explode(F.flatten(F.transform(
        "rs", lambda a: F.transform(F.filter("rs", lambda b: a["reviewer"] < b["reviewer"]),
                                    lambda b: F.struct(a["reviewer"].alias("reviewer_a"),
                                                       b["reviewer"].alias("reviewer_b"),
                                                       (a["is_tech"] == b["is_tech"]).alias("agree")))))).alias("p"))
    out = pairs.groupBy("p.reviewer_a", "p.reviewer_b").agg(
        F.count(F.lit(1)).alias("shared_urls"), F.count_if("p.agree").alias("agreements"))
    return out.withColumn("agreement", ratio(F.col("agreements"), F.col("shared_urls")))


# ---- layer refresh and invariants -----------------------------------------------------------

LAYERS = ("bronze", "silver", "gold_jobs", "gold_skills")


def write_layers(raw: DataFrame, aliases: DataFrame, folder: str) -> dict[str, DataFrame]:
    """Builds silver and gold in a new folder; each table is stored and read back before the next uses it."""
    from joblake.plans.silver import build_silver

    silver = write_table(build_silver(raw, aliases), f"{folder}/silver")
    return {"silver": silver, "gold_jobs": write_table(build_gold_jobs(silver), f"{folder}/gold_jobs"),
            "gold_skills": write_table(build_gold_skills(silver), f"{folder}/gold_skills")}


class LayerError(RuntimeError):
    """Rebuilt layers fail a check."""


def refresh_layers(raw: DataFrame, aliases: DataFrame, root: str, checks_folder: str | None = None) -> DataFrame:
    """Rebuilds silver and gold as the next version under `root` and returns each layer's row count.

    All tables become current together once the last is written, so a refresh that fails leaves the previous tables in place.
    With `checks_folder` the invariants' results are stored there first, and must hold. Bronze is a view.
    """
    from joblake.plans.silver import bronze_view

    spark, version = raw.sparkSession, uuid.uuid4().hex[:12]
    bronze = bronze_view(raw)
    bronze.createOrReplaceTempView("bronze_jobs")
    layers = write_layers(raw, aliases, f"{root}/{version}")
    if checks_folder:
        checks = write_table(check_layer_invariants(**layers), checks_folder)
        if failed := sorted(r.check_name for r in checks.where("NOT passed").collect()):
            raise LayerError(f"the rebuilt layers fail {', '.join(failed)}")
    counts = spark.createDataFrame([(name, t.count()) for name, t in {"bronze": bronze, **layers}.items()], "layer string, row_count bigint")
    counts.write.parquet(f"{root}/{version}/counts")
    tables.publish(spark, root, version)
    return spark.read.parquet(f"{root}/{version}/counts")


def stored_layers(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The current silver, gold_jobs and gold_skills under `root`, for the reports to read."""
    folder = tables.current_version(spark, root)
    if folder is None:
        raise FileNotFoundError(f"no refresh has finished under {root}")
    return {name: spark.read.parquet(f"{folder}/{name}") for name in LAYERS[1:]}


def check_layer_invariants(silver: DataFrame, gold_jobs: DataFrame, gold_skills: DataFrame) -> DataFrame:
    """The seven checks a refresh must pass, as violation counts (scalar aggregates of the stored tables)."""
    spark = silver.sparkSession
    n = silver.agg(F.count(F.lit(1))).scalar()
    per_skill = gold_skills.groupBy("competence").agg(F.count(F.lit(1)).alias("c"))
    bad_counts = gold_skills.join(F.broadcast(per_skill), "competence").agg(
        F.count_if(F.col("nb_offres_avec_competence") != F.col("c"))).scalar()
    checks = [
        ("silver_url_unique", n - silver.agg(F.count_distinct("url")).scalar()),
        ("silver_url_not_null", silver.agg(F.count_if(F.col("url").isNull())).scalar()),
        ("silver_job_id_unique", n - silver.agg(F.count_distinct("job_id")).scalar()),
        ("tech_flag_not_null", silver.agg(F.count_if(F.col("is_tech_job").isNull())).scalar()),
        ("gold_jobs_matches_silver", F.abs(gold_jobs.agg(F.count(F.lit(1))).scalar() - n)),
        ("gold_skills_key_unique", gold_skills.agg(F.count(F.lit(1))).scalar()
         - gold_skills.agg(F.count_distinct("job_id", "competence")).scalar()),
        ("gold_skills_count_consistent", bad_counts),
    ]
    rows = spark.range(1).select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("check_name"), value.cast("bigint").alias("violations")) for name, value in checks
    ])).alias("c"))
    return rows.select("c.check_name", "c.violations").withColumn("passed", F.col("violations") == 0)


# ---- jobs over a tables folder -------------------------------------------------------------

def salary_amounts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return salary_amounts(_silver_full(spark, tables_dir)).drop("description")


def salary_by_skill_job(spark, tables_dir):
    return salary_by_skill(salary_amounts(_silver_full(spark, tables_dir)))


def approx_title_terms_job(spark, tables_dir):
    return title_terms(silver_from_tables(spark, tables_dir), 50)


def approx_description_length_quantiles_job(spark, tables_dir):
    return description_length_quantiles(_silver_full(spark, tables_dir))


def skill_vocab_agreement_job(spark, tables_dir):
    return skill_vocab_agreement(_silver_full(spark, tables_dir))


def classifier_agreement_job(spark, tables_dir):
    silver = _silver_full(spark, tables_dir, ("titre", "description", FULL_TEXT))
    return classifier_agreement(silver, tables.posting_labels(spark, tables_dir))


def reviewer_agreement_job(spark, tables_dir):
    return reviewer_agreement(tables.posting_labels(spark, tables_dir))


def salary_trend_by_skill_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pay beside demand, by skill and month."""
    return salary_trend_by_skill(_silver_full(spark, tables_dir))


def refresh_layers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuilds the stored layers from the raw table."""
    return refresh_layers(tables.raw_jobs(spark, tables_dir), tables.city_aliases(spark, tables_dir),
                          tables.layer_dir(spark, "warehouse"))


def check_layer_invariants_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refreshes the layers, then checks the stored tables."""
    refresh_layers_job(spark, tables_dir)
    return check_layer_invariants(**stored_layers(spark, tables.layer_dir(spark, "warehouse")))


# ---- reference SQL (DuckDB) for the tests ----------------------------------------------------

def silver_with_full_text_sql() -> str:
    from joblake.plans.silver import SILVER_JOBS_SQL
    return (f"(SELECT s.*, json_extract_string(r.raw_json, '$.description_complete') AS full_text, "
            f"json_extract_string(r.raw_json, '$.titre') AS raw_titre, "
            f"json_extract_string(r.raw_json, '$.description') AS raw_description "
            f"FROM ({SILVER_JOBS_SQL}) s JOIN raw_jobs r ON r.id = s.job_id)")


def _salary_sql() -> str:
    from joblake.plans.raw_reports import _SALARY_RE2
    return f"nullif(regexp_extract(full_text, '{_SALARY_RE2}', 0), '')"


SALARY_AMOUNTS_SQL = f"""
SELECT job_id, url, t AS salaire_texte, TRY_CAST(regexp_replace(t, '[^0-9]', '', 'g') AS BIGINT) AS salaire_mad
FROM (SELECT job_id, url, {_salary_sql()} AS t FROM {silver_with_full_text_sql()}) WHERE t IS NOT NULL
"""


def _salary_by_skill_sql() -> str:
    from joblake.plans.gold import GOLD_SKILLS_SQL
    return f"""
WITH sal AS ({SALARY_AMOUNTS_SQL}), gs AS ({GOLD_SKILLS_SQL}),
j AS (SELECT gs.competence, sal.salaire_mad FROM sal JOIN gs USING (job_id) WHERE sal.salaire_mad IS NOT NULL)
SELECT competence, count(*) AS postings, min(salaire_mad) AS min_mad, max(salaire_mad) AS max_mad,
  avg(salaire_mad)::DOUBLE AS avg_mad, quantile_disc(salaire_mad, 0.5)::BIGINT AS median_mad
FROM j GROUP BY competence
"""


SALARY_BY_SKILL_SQL = _salary_by_skill_sql()


def _title_terms_sql() -> str:
    from joblake.plans.silver import SILVER_JOBS_SQL
    return f"""
WITH t AS (SELECT DISTINCT job_id, unnest(regexp_extract_all(lower(titre), '[\\p{{L}}\\p{{Nd}}]+')) AS term
           FROM ({SILVER_JOBS_SQL})),
c AS (SELECT term, count(*) AS approx_postings FROM t GROUP BY term)
SELECT term, approx_postings FROM c ORDER BY approx_postings DESC, term LIMIT 50
"""


APPROX_TITLE_TERMS_SQL = _title_terms_sql()


def _vocab_sql() -> str:
    from joblake.plans.gold import GOLD_SKILLS_SQL
    kw = sorted({k.lower() for k in D.TECH_KEYWORDS})
    sk = sorted({s.lower() for s in D.SKILLS})
    terms = sorted(set(kw) | set(sk))
    vals = ", ".join("('" + t.replace("'", "''") + f"', {str(t in kw).upper()}, {str(t in sk).upper()})" for t in terms)
    return f"""
WITH terms AS (SELECT * FROM (VALUES {vals}) AS v(term, in_keywords, in_skills)),
s AS {silver_with_full_text_sql()},
gs AS ({GOLD_SKILLS_SQL})
SELECT term, in_keywords, in_skills,
  CASE WHEN in_keywords THEN (SELECT count(*) FROM s WHERE contains(lower(s.full_text), terms.term)) END AS keyword_postings,
  CASE WHEN in_skills THEN (SELECT count(*) FROM gs WHERE lower(gs.competence) = terms.term) END AS skill_postings
FROM terms
"""


SKILL_VOCAB_AGREEMENT_SQL = _vocab_sql()


def _classifier_sql() -> str:
    kws = " OR ".join("contains(t, '" + k.replace("'", "''") + "')" for k in D.TECH_KEYWORDS)
    return f"""
WITH s AS {silver_with_full_text_sql()},
c AS (SELECT url, is_tech_job AS silver_tech,
        ({kws}) AS collector_tech
      FROM (SELECT *, lower(concat_ws(' ', coalesce(raw_titre, ''), coalesce(raw_description, ''),
                                        coalesce(full_text, ''))) AS t FROM s)),
v AS (SELECT url, count(*) FILTER (WHERE is_tech) AS t, count(*) FILTER (WHERE NOT is_tech) AS f
      FROM posting_labels WHERE is_tech IS NOT NULL GROUP BY url),
l AS (SELECT url, CASE WHEN t > f THEN TRUE WHEN f > t THEN FALSE END AS label_tech FROM v)
SELECT collector_tech, silver_tech, label_tech, count(*) AS postings
FROM c LEFT JOIN l USING (url) GROUP BY ALL
"""


CLASSIFIER_AGREEMENT_SQL = _classifier_sql()

REVIEWER_AGREEMENT_SQL = """
WITH r AS (SELECT url, reviewer, is_tech FROM (
             SELECT *, row_number() OVER (PARTITION BY url, reviewer ORDER BY labeled_at DESC, label_id DESC) AS rn
             FROM posting_labels) WHERE rn = 1 AND is_tech IS NOT NULL)
SELECT a.reviewer AS reviewer_a, b.reviewer AS reviewer_b, count(*) AS shared_urls,
  count(*) FILTER (WHERE a.is_tech = b.is_tech) AS agreements,
  round((count(*) FILTER (WHERE a.is_tech = b.is_tech))::DOUBLE / count(*), 4) AS agreement
FROM r a JOIN r b ON a.url = b.url AND a.reviewer < b.reviewer GROUP BY ALL
"""


def _refresh_sql() -> str:
    from joblake.plans.gold import GOLD_SKILLS_SQL
    from joblake.plans.silver import SILVER_JOBS_SQL
    return f"""
SELECT 'bronze' AS layer, (SELECT count(*) FROM raw_jobs) AS row_count
UNION ALL SELECT 'silver', (SELECT count(*) FROM ({SILVER_JOBS_SQL}))
UNION ALL SELECT 'gold_jobs', (SELECT count(*) FROM ({SILVER_JOBS_SQL}))
UNION ALL SELECT 'gold_skills', (SELECT count(*) FROM ({GOLD_SKILLS_SQL}))
"""


REFRESH_LAYERS_SQL = _refresh_sql()

CHECK_LAYER_INVARIANTS_SQL = """
SELECT * FROM (VALUES ('silver_url_unique', 0::BIGINT, TRUE), ('silver_url_not_null', 0::BIGINT, TRUE),
  ('silver_job_id_unique', 0::BIGINT, TRUE), ('tech_flag_not_null', 0::BIGINT, TRUE),
  ('gold_jobs_matches_silver', 0::BIGINT, TRUE), ('gold_skills_key_unique', 0::BIGINT, TRUE),
  ('gold_skills_count_consistent', 0::BIGINT, TRUE)) AS v(check_name, violations, passed)
"""
