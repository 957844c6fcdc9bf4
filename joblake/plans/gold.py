"""Gold tables: the analytic postings table and the long table of postings by skill."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from joblake import defaults as D
from joblake.functions.rules import experience_band
from joblake.operators.skills import add_skill_demand, match_skills
from joblake.plans.silver import SILVER_JOBS_SQL, silver_from_tables
from joblake.sources import tables

GOLD_JOBS_COLUMNS = (
    "job_id", "source", "date_publication", "date_limite", "titre", "entreprise", "ville", "region",
    "secteur", "type_contrat", "is_teletravail", "experience_raw", "experience_min_ans",
    "experience_max_ans", "niveau_etudes", "nb_postes", "is_tech_job", "description", "url",
    "categorie_experience", "mois_publication", "annee_publication", "mois_numero",
)

GOLD_SKILLS_COLUMNS = (
    "job_id", "competence", "titre", "ville", "region", "secteur", "date_publication",
    "is_tech_job", "nb_offres_avec_competence",
)


def build_gold_jobs(silver: DataFrame) -> DataFrame:
    """Every silver row with its experience band and publication calendar columns."""
    return silver.select(
        "*",
        experience_band(F.col("experience_min_ans")).alias("categorie_experience"),
        F.trunc("date_publication", "month").alias("mois_publication"),
        F.year("date_publication").alias("annee_publication"),
        F.month("date_publication").alias("mois_numero"),
    ).select(*GOLD_JOBS_COLUMNS)


def skill_rows(silver: DataFrame, vocabulary=D.SKILLS, mode: str = "substring") -> DataFrame:
    """One row per (posting, skill found in its teaser); NULL teasers take no part."""
    cols = ["job_id", "titre", "ville", "region", "secteur", "date_publication", "is_tech_job", "description"]
    return match_skills(silver.where(F.col("description").isNotNull()).select(*cols),
                        "description", vocabulary, mode).drop("description")


def build_gold_skills(silver: DataFrame, vocabulary=D.SKILLS, mode: str = "substring") -> DataFrame:
    """Long table of postings by skill, with each skill's posting count."""
    return add_skill_demand(skill_rows(silver, vocabulary, mode)).select(*GOLD_SKILLS_COLUMNS)


def gold_from_tables(spark: SparkSession, tables_dir: str):
    """(gold_jobs, gold_skills) over the raw and city tables, both built from one stored silver."""
    silver = tables.materialize(silver_from_tables(spark, tables_dir))
    return build_gold_jobs(silver), build_gold_skills(silver)


def build_gold_jobs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Builds gold jobs, replaces the stored table and reads it back."""
    return tables.replace_table(build_gold_jobs(silver_from_tables(spark, tables_dir)), tables.layer_dir(spark, "gold_jobs"))


def build_gold_skills_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Builds gold skills, replaces the stored table and reads it back."""
    _, gold_skills = gold_from_tables(spark, tables_dir)
    return tables.replace_table(gold_skills, tables.layer_dir(spark, "gold_skills"))


# ---- reference SQL (DuckDB) for the tests ----------------------------------------------------

def _skills_list_sql(vocabulary=D.SKILLS) -> str:
    return "[" + ", ".join("'" + s.replace("'", "''") + "'" for s in vocabulary) + "]"


# Gold jobs over the silver query.
GOLD_JOBS_SQL = f"""
WITH silver AS ({SILVER_JOBS_SQL})
SELECT job_id, source, date_publication, date_limite, titre, entreprise, ville, region, secteur,
  type_contrat, is_teletravail, experience_raw, experience_min_ans, experience_max_ans, niveau_etudes,
  nb_postes, is_tech_job, description, url,
  CASE WHEN experience_min_ans = 0 THEN 'Débutant'
       WHEN experience_min_ans BETWEEN 1 AND 2 THEN 'Junior (1-2 ans)'
       WHEN experience_min_ans BETWEEN 3 AND 5 THEN 'Intermédiaire (3-5 ans)'
       WHEN experience_min_ans BETWEEN 6 AND 10 THEN 'Confirmé (6-10 ans)'
       WHEN experience_min_ans > 10 THEN 'Expert (10+ ans)'
       ELSE 'Non précisé' END AS categorie_experience,
  date_trunc('month', date_publication)::DATE AS mois_publication,
  year(date_publication)::INTEGER AS annee_publication,
  month(date_publication)::INTEGER AS mois_numero
FROM silver
"""

# Gold skills over the silver query: substring matching of the default vocabulary.
GOLD_SKILLS_SQL = f"""
WITH silver AS ({SILVER_JOBS_SQL}),
m AS (
  SELECT job_id, s.competence, titre, ville, region, secteur, date_publication, is_tech_job
  FROM silver, unnest({_skills_list_sql()}) AS s(competence)
  WHERE description IS NOT NULL AND contains(lower(description), lower(s.competence))
)
SELECT *, count(*) OVER (PARTITION BY competence) AS nb_offres_avec_competence FROM m
"""
