"""Dashboard reports over the gold tables.

Each report is a function of DataFrames (so it composes with stored gold tables)
plus a job over a tables folder. Reports aggregate before ranking: the ranked
inputs are one row per group (skills, cities, companies, days), never per posting.
Totals used as denominators are scalar subqueries, not joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from joblake import defaults as D
from joblake.operators.skills import skill_hits
from joblake.plans.gold import GOLD_JOBS_SQL, GOLD_SKILLS_SQL, build_gold_jobs
from joblake.plans.silver import SILVER_COLUMNS, SILVER_JOBS_SQL, silver_from_tables
from joblake.sources import tables


def pct(part: Column, whole: Column, digits: int = 2) -> Column:
    """round(100 * part / whole, digits) as a double; NULL when whole is 0 or NULL."""
    return F.round(F.try_divide(F.lit(100.0) * part.cast("double"), whole.cast("double")), digits)


def ratio(part: Column, whole: Column, digits: int = 4) -> Column:
    """round(part / whole, digits) as a double; NULL when whole is 0 or NULL."""
    return F.round(F.try_divide(part.cast("double"), whole.cast("double")), digits)


def row_count(df: DataFrame) -> Column:
    """The row count of a DataFrame as a scalar subquery column."""
    return df.agg(F.count(F.lit(1))).scalar()


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first k rows under `order` (which breaks all ties), numbered 1..k.

    The limit runs as a distributed top-k; only k rows reach the numbering window.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def rank_within(df: DataFrame, group: list[str], order: list[Column], rank_col: str) -> DataFrame:
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int"))


def count_if(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


# ---- skills -------------------------------------------------------------------------------

def skill_counts(gold_skills: DataFrame) -> DataFrame:
    return gold_skills.groupBy("competence").agg(F.count(F.lit(1)).alias("postings"))


def top_skills(gold_skills: DataFrame, gold_jobs: DataFrame, k: int = 20) -> DataFrame:
    """The k most requested skills, with their share of all gold postings."""
    counts = skill_counts(gold_skills).withColumn("share", pct(F.col("postings"), row_count(gold_jobs)))
    ranked = top_k(counts, [F.col("postings").desc(), F.col("competence").asc()], k)
    return ranked.select("rank", "competence", "postings", "share")


def top_skills_by_region(gold_skills: DataFrame, k: int = 5) -> DataFrame:
    """The k most requested skills in each region, ties by name."""
    counts = gold_skills.groupBy("region", "competence").agg(F.count(F.lit(1)).alias("postings"))
    ranked = rank_within(counts, ["region"], [F.col("postings").desc(), F.col("competence").asc()], "rank")
    return ranked.where(F.col("rank") <= k).select("region", "rank", "competence", "postings")


def skills_by_city(gold_skills: DataFrame) -> DataFrame:
    """Skill demand per standardized city, ranked within the city."""
    counts = (gold_skills.where(F.col("ville").isNotNull()).groupBy("ville", "competence")
              .agg(F.count(F.lit(1)).alias("postings"), count_if(F.col("is_tech_job")).alias("tech_postings")))
    ranked = rank_within(counts, ["ville"], [F.col("postings").desc(), F.col("competence").asc()], "city_rank")
    return ranked.select("ville", "competence", "postings", "tech_postings", "city_rank")


def skills_monthly_trend(gold_skills: DataFrame, gold_jobs: DataFrame) -> DataFrame:
    """Postings per (publication month, skill) and their share of that month's postings."""
    month = F.trunc("date_publication", "month")
    per_skill = (gold_skills.where(F.col("date_publication").isNotNull())
                 .groupBy(month.alias("mois_publication"), "competence")
                 .agg(F.count(F.lit(1)).alias("postings")))
    per_month = (gold_jobs.where(F.col("mois_publication").isNotNull())
                 .groupBy("mois_publication").agg(F.count(F.lit(1)).alias("month_postings")))
    return (per_skill.join(per_month, "mois_publication", "left")
            .select("mois_publication", "competence", "postings",
                    pct(F.col("postings"), F.col("month_postings")).alias("share")))


def weekly_skill_growth(gold_skills: DataFrame) -> DataFrame:
    """Postings per (week starting Monday, skill) against the week before."""
    counts = (gold_skills.where(F.col("date_publication").isNotNull())
              .groupBy(F.trunc("date_publication", "week").alias("week_start"), "competence")
              .agg(F.count(F.lit(1)).alias("postings")))
    prev = counts.select(F.date_add("week_start", 7).alias("week_start"), "competence",
                         F.col("postings").alias("prev_postings"))
    out = counts.join(prev, ["week_start", "competence"], "left").fillna(0, ["prev_postings"])
    growth = F.when(F.col("prev_postings") != 0,
                    (F.col("postings") - F.col("prev_postings")).cast("double") / F.col("prev_postings"))
    return out.select("week_start", "competence", "postings", "prev_postings", growth.alias("growth"))


def skill_cooccurrence(silver: DataFrame, vocabulary=D.SKILLS) -> DataFrame:
    """Pairs of skills asked for in the same posting, with their Jaccard index.

    Pairs are generated from each posting's own skill list (at most the vocabulary
    size), so no self-join of the skill table is needed.
    """
    hits = silver.where(F.col("description").isNotNull()).select(
        skill_hits(F.col("description"), vocabulary).alias("h"))
    singles = (hits.select(F.explode("h").alias("competence")).groupBy("competence")
               .agg(F.count(F.lit(1)).alias("n")))
    def pairs_of(h):
        return F.flatten(F.transform(h, lambda a: F.transform(
            F.filter(h, lambda b: a < b), lambda b: F.struct(a.alias("skill_a"), b.alias("skill_b")))))

    # The skill list is bound as a lambda variable so it is matched once per posting.
    pairs = hits.select(F.explode(F.transform(F.array("h"), pairs_of)[0]).alias("p"))
    together = pairs.groupBy("p.skill_a", "p.skill_b").agg(F.count(F.lit(1)).alias("together"))
    na = F.broadcast(singles.select(F.col("competence").alias("skill_a"), F.col("n").alias("na")))
    nb = F.broadcast(singles.select(F.col("competence").alias("skill_b"), F.col("n").alias("nb")))
    out = together.join(na, "skill_a").join(nb, "skill_b")
    jac = ratio(F.col("together"), F.col("na") + F.col("nb") - F.col("together"))
    return out.select("skill_a", "skill_b", "together", jac.alias("jaccard"))


def skills_by_contract(silver: DataFrame, vocabulary=D.SKILLS) -> DataFrame:
    """Postings per (contract type, skill of the teaser) and the skill's share of that contract's postings.

    Each posting counts once for every skill and once without one, so a contract's total comes from the same pass.
    """
    skills = F.coalesce(skill_hits(F.col("description"), vocabulary), F.array().cast("array<string>"))
    rows = silver.where(F.col("type_contrat").isNotNull()).select(
        "type_contrat", F.explode(F.concat(F.array(F.lit(None).cast("string")), skills)).alias("competence"))
    counts = rows.groupBy("type_contrat", "competence").agg(F.count(F.lit(1)).alias("postings"))
    total = F.max(F.when(F.col("competence").isNull(), F.col("postings"))).over(Window.partitionBy("type_contrat"))
    return counts.withColumn("contract_postings", total).where(F.col("competence").isNotNull()).select(
        "type_contrat", "competence", "postings", pct(F.col("postings"), F.col("contract_postings")).alias("share"))


# ---- postings -----------------------------------------------------------------------------

def top_cities(gold_jobs: DataFrame, k: int = 10) -> DataFrame:
    """The k cities with the most tech postings, ties by name."""
    counts = (gold_jobs.where(F.col("is_tech_job") & F.col("ville").isNotNull())
              .groupBy("ville").agg(F.count(F.lit(1)).alias("tech_postings")))
    return top_k(counts, [F.col("tech_postings").desc(), F.col("ville").asc()], k).select(
        "rank", "ville", "tech_postings")


def share_by(gold_jobs: DataFrame, key: str, extra=()) -> DataFrame:
    """Postings per value of one column with their share of all postings."""
    aggs = [F.count(F.lit(1)).alias("postings"), *extra]
    counts = gold_jobs.groupBy(key).agg(*aggs)  # the total is that of the groups, so postings are read once
    return counts.withColumn("share", pct(F.col("postings"), F.sum("postings").over(Window.partitionBy())))


def contract_mix(gold_jobs: DataFrame) -> DataFrame:
    return share_by(gold_jobs, "type_contrat").select("type_contrat", "postings", "share")


def education_mix(gold_jobs: DataFrame) -> DataFrame:
    return share_by(gold_jobs, "niveau_etudes", [count_if(F.col("is_tech_job")).alias("tech_postings")]).select(
        "niveau_etudes", "postings", "share", "tech_postings")


def monthly_trend(gold_jobs: DataFrame) -> DataFrame:
    """Postings and tech postings per publication month; undated rows left out."""
    return (gold_jobs.where(F.col("mois_publication").isNotNull()).groupBy("mois_publication")
            .agg(F.count(F.lit(1)).alias("postings"), count_if(F.col("is_tech_job")).alias("tech_postings"))
            .withColumn("tech_share", pct(F.col("tech_postings"), F.col("postings"))))


def remote_share_by_region(gold_jobs: DataFrame) -> DataFrame:
    t = F.col("is_teletravail")
    out = gold_jobs.groupBy("region").agg(
        F.count(F.lit(1)).alias("postings"), count_if(t).alias("remote_yes"),
        count_if(~t).alias("remote_no"), count_if(t.isNull()).alias("remote_unknown"))
    return out.withColumn("remote_share", pct(F.col("remote_yes"), F.col("remote_yes") + F.col("remote_no")))


def experience_by_contract(gold_jobs: DataFrame) -> DataFrame:
    """Contract types against experience bands, with each pair's share of its contract type."""
    out = gold_jobs.groupBy("type_contrat", "categorie_experience").agg(
        F.count(F.lit(1)).alias("postings"), count_if(F.col("is_tech_job")).alias("tech_postings"))
    per_contract = F.sum("postings").over(Window.partitionBy("type_contrat"))
    return out.withColumn("share_of_contract", pct(F.col("postings"), per_contract))


def openings_by_sector(gold_jobs: DataFrame) -> DataFrame:
    return gold_jobs.groupBy("secteur").agg(
        F.count(F.lit(1)).alias("postings"), F.count("nb_postes").alias("with_openings"),
        F.sum("nb_postes").alias("openings"), count_if(F.col("is_tech_job")).alias("tech_postings"))


def company_hiring_leaderboard(gold_jobs: DataFrame, k: int = 50) -> DataFrame:
    """The k employers with the most postings, case-insensitively grouped.

    Postings are read once, into stored counts by spelling and city.
    """
    named = gold_jobs.where(F.col("entreprise").isNotNull() & (F.col("entreprise") != "")).withColumn(
        "company_key", F.lower("entreprise"))
    counts = tables.materialize(named.groupBy("company_key", "entreprise", "ville").agg(
        F.count(F.lit(1)).alias("n"), count_if(F.col("is_tech_job")).alias("n_tech")))
    stats = counts.groupBy("company_key").agg(
        F.sum("n").alias("postings"), F.sum("n_tech").alias("tech_postings"), F.count_distinct("ville").alias("cities"))
    spellings = counts.groupBy("company_key", "entreprise").agg(F.sum("n").alias("n"))
    display = rank_within(spellings, ["company_key"], [F.col("n").desc(), F.col("entreprise").asc()], "__r").where(
        "__r = 1").select("company_key", F.col("entreprise").alias("display_name"))
    top = top_k(stats, [F.col("postings").desc(), F.col("company_key").asc()], k)
    return top.join(display, "company_key", "left").select(
        "rank", "company_key", "display_name", "postings", "tech_postings", "cities")


def fill_days(per_day: DataFrame) -> DataFrame:
    """`per_day` (one row a day, and counts) with the days missing in between, whose counts are 0."""
    following = F.lead("day").over(Window.orderBy("day"))
    spans = per_day.withColumn("until", F.coalesce(F.date_sub(following, 1), F.col("day")))
    days = spans.select("*", F.posexplode(F.sequence("day", "until")).alias("later", "date"))
    return days.select(F.col("date").alias("day"), *(F.when(F.col("later") == 0, F.col(c)).otherwise(0).alias(c)
                                                     for c in per_day.columns if c != "day"))


def open_postings_by_day(gold_jobs: DataFrame) -> DataFrame:
    """Postings open each day between publication and deadline, both included.

    Each posting adds +1 on its publication day and -1 the day after its deadline;
    a running sum over the calendar gives the open count. Work is one aggregate per
    day, whatever the postings' durations.
    """
    valid = gold_jobs.where(F.col("date_publication").isNotNull() & F.col("date_limite").isNotNull()
                            & (F.col("date_limite") >= F.col("date_publication")))
    tech = F.when(F.col("is_tech_job"), 1).otherwise(0)
    changes = F.array(
        F.struct(F.col("date_publication").alias("day"), F.lit(1).alias("d_open"), tech.alias("d_tech"), F.lit(1).alias("pub")),
        F.struct(F.date_add("date_limite", 1).alias("day"), F.lit(-1).alias("d_open"), (-tech).alias("d_tech"), F.lit(0).alias("pub")))
    per_day = valid.select(F.inline(changes)).groupBy("day").agg(
        F.sum("d_open").alias("d_open"), F.sum("d_tech").alias("d_tech"), F.sum("pub").alias("published"))
    w = Window.orderBy("day")
    out = fill_days(per_day).withColumn("following", F.lead("day").over(w))
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    # The last change is the day after the last deadline, which isn't part of the calendar.
    return out.select("day", F.sum("d_open").over(upto).alias("open_postings"), F.sum("d_tech").over(upto).alias("open_tech_postings"),
                      "published", "following").where(F.col("following").isNotNull()).drop("following")


def rolling_7day_postings(gold_jobs: DataFrame) -> DataFrame:
    """Daily publications and their trailing seven-day total over a complete calendar."""
    dated = gold_jobs.where(F.col("date_publication").isNotNull())
    per_day = dated.groupBy(F.col("date_publication").alias("day")).agg(
        F.count(F.lit(1)).alias("published"), count_if(F.col("is_tech_job")).alias("tech_published"))
    w = Window.orderBy("day").rowsBetween(-6, 0)
    return fill_days(per_day).select("day", "published", "tech_published", F.sum("published").over(w).alias("rolling_7d"))


def kpi_overview(raw: DataFrame, gold_jobs: DataFrame, gold_skills: DataFrame) -> DataFrame:
    """One row of headline figures."""
    return raw.sparkSession.range(1).select(
        row_count(raw).alias("raw_postings"),
        gold_jobs.agg(count_if(F.col("is_tech_job"))).scalar().alias("tech_postings"),
        gold_skills.agg(F.count_distinct("competence")).scalar().alias("distinct_skills"),
        gold_jobs.agg(F.count_distinct("ville")).scalar().alias("distinct_cities"),
    )


def field_fill_rates(silver: DataFrame) -> DataFrame:
    """Per silver column: non-NULL rows, empty-text rows and the filled share."""
    types = dict(silver.dtypes)
    aggs = [F.count(F.lit(1)).alias("__n")]
    for c in SILVER_COLUMNS:
        aggs.append(F.count(c).alias(f"f_{c}"))
        aggs.append(count_if(F.col(c) == "").alias(f"e_{c}") if types[c] == "string" else F.lit(0).alias(f"e_{c}"))
    wide = silver.agg(*aggs)
    rows = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"f_{c}").alias("filled"),
                                        F.col(f"e_{c}").cast("bigint").alias("empty_text")) for c in SILVER_COLUMNS]))
    return wide.select("__n", rows.alias("r")).select(
        "r.column_name", "r.filled", "r.empty_text", ratio(F.col("r.filled"), F.col("__n")).alias("fill_share"))


# ---- jobs over a tables folder -------------------------------------------------------------

def _matched(spark: SparkSession, tables_dir: str, *columns: str, mode: str = "substring", stored: bool = True) -> tuple[DataFrame, DataFrame]:
    """(postings, postings by skill) with the given columns of silver.

    A report that reads them more than once has them `stored`: only these columns and the skills found, not the teasers.
    """
    rows = silver_from_tables(spark, tables_dir).select(*columns, skill_hits(F.col("description"), mode=mode).alias("hits"))
    rows = tables.materialize(rows) if stored else rows
    return rows.drop("hits"), rows.select(*columns, F.explode("hits").alias("competence"))


def _gold_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold jobs for reports that read them once: not stored, so only the report's columns are built."""
    return build_gold_jobs(silver_from_tables(spark, tables_dir))


def top_skills_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 most requested skills (flagship report)."""
    jobs, skills = _matched(spark, tables_dir)
    return top_skills(skills, jobs, 20)


def top_skills_token_mode_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 20 skills when a skill must stand as its own token."""
    jobs, skills = _matched(spark, tables_dir, mode="token")
    return top_skills(skills, jobs, 20)


def top_cities_job(spark, tables_dir):
    return top_cities(_gold_jobs(spark, tables_dir), 10)


def contract_mix_job(spark, tables_dir):
    return contract_mix(_gold_jobs(spark, tables_dir))


def education_mix_job(spark, tables_dir):
    return education_mix(_gold_jobs(spark, tables_dir))


def top_skills_by_region_job(spark, tables_dir):
    _, skills = _matched(spark, tables_dir, "region", stored=False)
    return top_skills_by_region(skills, 5)


def monthly_trend_job(spark, tables_dir):
    return monthly_trend(_gold_jobs(spark, tables_dir))


def skills_monthly_trend_job(spark, tables_dir):
    jobs, skills = _matched(spark, tables_dir, "date_publication")
    return skills_monthly_trend(skills, jobs.withColumn("mois_publication", F.trunc("date_publication", "month")))


def weekly_skill_growth_job(spark, tables_dir):
    _, skills = _matched(spark, tables_dir, "date_publication")
    return weekly_skill_growth(skills)


def skills_by_contract_job(spark, tables_dir):
    """Skill demand per standardized contract type."""
    return skills_by_contract(silver_from_tables(spark, tables_dir))


def skill_cooccurrence_job(spark, tables_dir):
    return skill_cooccurrence(silver_from_tables(spark, tables_dir))


def skills_by_city_job(spark, tables_dir):
    _, skills = _matched(spark, tables_dir, "ville", "is_tech_job", stored=False)
    return skills_by_city(skills)


def company_hiring_leaderboard_job(spark, tables_dir):
    return company_hiring_leaderboard(_gold_jobs(spark, tables_dir), 50)


def remote_share_by_region_job(spark, tables_dir):
    return remote_share_by_region(_gold_jobs(spark, tables_dir))


def experience_by_contract_job(spark, tables_dir):
    return experience_by_contract(_gold_jobs(spark, tables_dir))


def openings_by_sector_job(spark, tables_dir):
    return openings_by_sector(_gold_jobs(spark, tables_dir))


def open_postings_by_day_job(spark, tables_dir):
    return open_postings_by_day(_gold_jobs(spark, tables_dir))


def rolling_7day_postings_job(spark, tables_dir):
    return rolling_7day_postings(_gold_jobs(spark, tables_dir))


def kpi_overview_job(spark, tables_dir):
    jobs, skills = _matched(spark, tables_dir, "ville", "is_tech_job")
    return kpi_overview(tables.raw_jobs(spark, tables_dir), jobs, skills)


def field_fill_rates_job(spark, tables_dir):
    return field_fill_rates(silver_from_tables(spark, tables_dir))


# ---- reference SQL (DuckDB) for the tests ----------------------------------------------------

_GOLD = f"gold_jobs AS ({GOLD_JOBS_SQL}), gold_skills AS ({GOLD_SKILLS_SQL})"


def _pct(part: str, whole: str) -> str:
    return f"round(100.0 * ({part})::DOUBLE / nullif(({whole})::DOUBLE, 0), 2)"


TOP_SKILLS_SQL = f"""
WITH {_GOLD}, c AS (SELECT competence, count(*) AS postings FROM gold_skills GROUP BY competence)
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY postings DESC, competence)::INTEGER AS rank, competence, postings,
    {_pct('postings', '(SELECT count(*) FROM gold_jobs)')} AS share FROM c)
WHERE rank <= 20
"""

TOP_CITIES_SQL = f"""
WITH {_GOLD}, c AS (SELECT ville, count(*) AS tech_postings FROM gold_jobs
                    WHERE is_tech_job AND ville IS NOT NULL GROUP BY ville)
SELECT * FROM (SELECT row_number() OVER (ORDER BY tech_postings DESC, ville)::INTEGER AS rank, ville, tech_postings FROM c)
WHERE rank <= 10
"""

CONTRACT_MIX_SQL = f"""
WITH {_GOLD}
SELECT type_contrat, count(*) AS postings, {_pct('count(*)', '(SELECT count(*) FROM gold_jobs)')} AS share
FROM gold_jobs GROUP BY type_contrat
"""

EDUCATION_MIX_SQL = f"""
WITH {_GOLD}
SELECT niveau_etudes, count(*) AS postings, {_pct('count(*)', '(SELECT count(*) FROM gold_jobs)')} AS share,
  count(*) FILTER (WHERE is_tech_job) AS tech_postings
FROM gold_jobs GROUP BY niveau_etudes
"""

TOP_SKILLS_BY_REGION_SQL = f"""
WITH {_GOLD}, c AS (SELECT region, competence, count(*) AS postings FROM gold_skills GROUP BY ALL)
SELECT region, rank, competence, postings FROM (
  SELECT *, row_number() OVER (PARTITION BY region ORDER BY postings DESC, competence)::INTEGER AS rank FROM c)
WHERE rank <= 5
"""

MONTHLY_TREND_SQL = f"""
WITH {_GOLD}
SELECT mois_publication, count(*) AS postings, count(*) FILTER (WHERE is_tech_job) AS tech_postings,
  {_pct('count(*) FILTER (WHERE is_tech_job)', 'count(*)')} AS tech_share
FROM gold_jobs WHERE mois_publication IS NOT NULL GROUP BY mois_publication
"""

SKILLS_MONTHLY_TREND_SQL = f"""
WITH {_GOLD},
s AS (SELECT date_trunc('month', date_publication)::DATE AS mois_publication, competence, count(*) AS postings
      FROM gold_skills WHERE date_publication IS NOT NULL GROUP BY ALL),
m AS (SELECT mois_publication, count(*) AS n FROM gold_jobs WHERE mois_publication IS NOT NULL GROUP BY ALL)
SELECT s.mois_publication, s.competence, s.postings, {_pct('s.postings', 'm.n')} AS share
FROM s LEFT JOIN m USING (mois_publication)
"""

WEEKLY_SKILL_GROWTH_SQL = f"""
WITH {_GOLD},
c AS (SELECT date_trunc('week', date_publication)::DATE AS week_start, competence, count(*) AS postings
      FROM gold_skills WHERE date_publication IS NOT NULL GROUP BY ALL)
SELECT c.week_start, c.competence, c.postings, coalesce(p.postings, 0) AS prev_postings,
  CASE WHEN coalesce(p.postings, 0) <> 0 THEN (c.postings - p.postings)::DOUBLE / p.postings END AS growth
FROM c LEFT JOIN c p ON p.competence = c.competence AND p.week_start = c.week_start - INTERVAL 7 DAY
"""

SKILL_COOCCURRENCE_SQL = f"""
WITH {_GOLD},
n AS (SELECT competence, count(*) AS n FROM gold_skills GROUP BY ALL),
t AS (SELECT a.competence AS skill_a, b.competence AS skill_b, count(*) AS together
      FROM gold_skills a JOIN gold_skills b ON a.job_id = b.job_id AND a.competence < b.competence GROUP BY ALL)
SELECT skill_a, skill_b, together,
  round(together::DOUBLE / (na.n + nb.n - together), 4) AS jaccard
FROM t JOIN n na ON na.competence = skill_a JOIN n nb ON nb.competence = skill_b
"""

SKILLS_BY_CITY_SQL = f"""
WITH {_GOLD},
c AS (SELECT ville, competence, count(*) AS postings, count(*) FILTER (WHERE is_tech_job) AS tech_postings
      FROM gold_skills WHERE ville IS NOT NULL GROUP BY ALL)
SELECT *, row_number() OVER (PARTITION BY ville ORDER BY postings DESC, competence)::INTEGER AS city_rank FROM c
"""

COMPANY_HIRING_LEADERBOARD_SQL = f"""
WITH {_GOLD},
g AS (SELECT lower(entreprise) AS company_key, * FROM gold_jobs WHERE entreprise IS NOT NULL AND entreprise <> ''),
s AS (SELECT company_key, count(*) AS postings, count(*) FILTER (WHERE is_tech_job) AS tech_postings,
        count(DISTINCT ville) AS cities FROM g GROUP BY ALL),
d AS (SELECT company_key, entreprise AS display_name FROM (
        SELECT company_key, entreprise, row_number() OVER (PARTITION BY company_key ORDER BY count(*) DESC, entreprise) AS r
        FROM g GROUP BY company_key, entreprise) WHERE r = 1)
SELECT rank, company_key, display_name, postings, tech_postings, cities FROM (
  SELECT row_number() OVER (ORDER BY postings DESC, company_key)::INTEGER AS rank, s.*, d.display_name
  FROM s JOIN d USING (company_key)) WHERE rank <= 50
"""

REMOTE_SHARE_BY_REGION_SQL = f"""
WITH {_GOLD}
SELECT region, count(*) AS postings, count(*) FILTER (WHERE is_teletravail) AS remote_yes,
  count(*) FILTER (WHERE NOT is_teletravail) AS remote_no, count(*) FILTER (WHERE is_teletravail IS NULL) AS remote_unknown,
  {_pct('count(*) FILTER (WHERE is_teletravail)', 'count(*) FILTER (WHERE is_teletravail IS NOT NULL)')} AS remote_share
FROM gold_jobs GROUP BY region
"""

EXPERIENCE_BY_CONTRACT_SQL = f"""
WITH {_GOLD},
c AS (SELECT type_contrat, categorie_experience, count(*) AS postings,
        count(*) FILTER (WHERE is_tech_job) AS tech_postings FROM gold_jobs GROUP BY ALL)
SELECT *, {_pct('postings', 'sum(postings) OVER (PARTITION BY type_contrat)')} AS share_of_contract FROM c
"""

OPENINGS_BY_SECTOR_SQL = f"""
WITH {_GOLD}
SELECT secteur, count(*) AS postings, count(nb_postes) AS with_openings, sum(nb_postes)::BIGINT AS openings,
  count(*) FILTER (WHERE is_tech_job) AS tech_postings
FROM gold_jobs GROUP BY secteur
"""

OPEN_POSTINGS_BY_DAY_SQL = f"""
WITH {_GOLD},
v AS (SELECT * FROM gold_jobs WHERE date_publication IS NOT NULL AND date_limite IS NOT NULL
      AND date_limite >= date_publication),
cal AS (SELECT unnest(generate_series((SELECT min(date_publication) FROM v), (SELECT max(date_limite) FROM v),
        INTERVAL 1 DAY))::DATE AS day)
SELECT cal.day,
  (SELECT count(*) FROM v WHERE cal.day BETWEEN date_publication AND date_limite) AS open_postings,
  (SELECT count(*) FROM v WHERE is_tech_job AND cal.day BETWEEN date_publication AND date_limite) AS open_tech_postings,
  (SELECT count(*) FROM v WHERE date_publication = cal.day) AS published
FROM cal
"""

ROLLING_7DAY_POSTINGS_SQL = f"""
WITH {_GOLD},
v AS (SELECT * FROM gold_jobs WHERE date_publication IS NOT NULL),
cal AS (SELECT unnest(generate_series((SELECT min(date_publication) FROM v), (SELECT max(date_publication) FROM v),
        INTERVAL 1 DAY))::DATE AS day),
d AS (SELECT cal.day, count(v.job_id) AS published, count(v.job_id) FILTER (WHERE v.is_tech_job) AS tech_published
      FROM cal LEFT JOIN v ON v.date_publication = cal.day GROUP BY cal.day)
SELECT day, published, tech_published,
  sum(published) OVER (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)::BIGINT AS rolling_7d FROM d
"""

KPI_OVERVIEW_SQL = f"""
WITH {_GOLD}
SELECT (SELECT count(*) FROM raw_jobs) AS raw_postings,
  (SELECT count(*) FILTER (WHERE is_tech_job) FROM gold_jobs) AS tech_postings,
  (SELECT count(DISTINCT competence) FROM gold_skills) AS distinct_skills,
  (SELECT count(DISTINCT ville) FROM gold_jobs) AS distinct_cities
"""

def _token_skills_sql(vocabulary=D.SKILLS) -> str:
    """(competence, RE2 pattern) rows: the lower-cased skill with no letter or digit beside it."""
    import re as _re
    rows = []
    for sk in vocabulary:
        esc = _re.sub(r"([.^$*+?()\[\]{}|\\])", r"\\\1", sk.lower())
        pat = r"(^|[^\p{L}\p{Nd}])" + esc + r"([^\p{L}\p{Nd}]|$)"
        rows.append("('" + sk.replace("'", "''") + "', '" + pat.replace("'", "''") + "')")
    return "(VALUES " + ", ".join(rows) + ") AS v(competence, pat)"


TOP_SKILLS_TOKEN_MODE_SQL = f"""
WITH {_GOLD}, silver AS ({SILVER_JOBS_SQL}),
m AS (SELECT job_id, v.competence FROM silver, {_token_skills_sql()}
      WHERE description IS NOT NULL AND regexp_matches(lower(description), v.pat)),
c AS (SELECT competence, count(*) AS postings FROM m GROUP BY competence)
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY postings DESC, competence)::INTEGER AS rank, competence, postings,
    {_pct('postings', '(SELECT count(*) FROM gold_jobs)')} AS share FROM c)
WHERE rank <= 20
"""


_STRING_SILVER_COLUMNS = ("source", "url", "titre", "entreprise", "ville", "ville_raw", "region", "type_contrat",
                          "experience_raw", "niveau_etudes", "secteur", "description")


def _fill_rates_sql() -> str:
    parts = []
    for c in SILVER_COLUMNS:
        empty = f"count(*) FILTER (WHERE {c} = '')" if c in _STRING_SILVER_COLUMNS else "0"
        parts.append(f"SELECT '{c}' AS column_name, count({c}) AS filled, ({empty})::BIGINT AS empty_text, "
                     f"round(count({c})::DOUBLE / nullif(count(*), 0), 4) AS fill_share FROM silver")
    return f"WITH silver AS ({SILVER_JOBS_SQL})\n" + "\nUNION ALL ".join(parts)


FIELD_FILL_RATES_SQL = _fill_rates_sql()


SKILLS_BY_CONTRACT_SQL = f"""
WITH {_GOLD},
c AS (SELECT j.type_contrat, s.competence, count(*) AS postings
      FROM gold_skills s JOIN gold_jobs j USING (job_id) GROUP BY ALL),
t AS (SELECT type_contrat, count(*) AS n FROM gold_jobs GROUP BY ALL)
SELECT c.type_contrat, c.competence, c.postings, {_pct('c.postings', 't.n')} AS share
FROM c JOIN t USING (type_contrat)
"""
