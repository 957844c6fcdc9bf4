"""Terms typical of tech postings that the skill list doesn't cover yet."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from joblake import defaults as D
from joblake.operators.similarity import WORD_PATTERN
from joblake.plans.silver import silver_from_tables
from joblake.plans.silver_reports import silver_with_full_text_sql
from joblake.sources import tables

#: A term is reported if it is in one of this many tech postings, and this many times as frequent there as elsewhere.
ONE_POSTING_IN = 100
TIMES_AS_FREQUENT = 2


def covered_terms(vocabulary: Iterable[str]) -> list[str]:
    """All single words and pairs of neighbouring words in the vocabulary's entries."""
    words = [re.findall(r"[^\W_]+", skill.lower()) for skill in vocabulary]
    return sorted({w for ws in words for w in ws} | {f"{a} {b}" for ws in words for a, b in zip(ws, ws[1:])})


def text_terms(text: Column) -> Column:
    """The distinct words and pairs of neighbouring words of a text, lower-cased; none for a NULL text."""
    words = F.transform(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0), F.lower)

    def of(w):
        rest = F.slice(w, F.lit(2), F.greatest(F.size(w), F.lit(1)))
        pairs = F.zip_with(w, rest, lambda a, b: F.concat(a, F.lit(" "), b))  # NULL after the last word
        return F.array_distinct(F.concat(w, F.array_compact(pairs)))

    return F.transform(F.array(words), of)[0]


def skill_vocabulary_gaps(silver_full: DataFrame, vocabulary: Iterable[str] = D.SKILLS) -> DataFrame:
    """(term, tech_postings, other_postings, tech_share, other_share); shares are of all tech and all other postings.

    Terms are counted in each task before they move, and both limits are tested on whole numbers.
    """
    rows = tables.materialize(silver_full.select("is_tech_job", F.col("raw_description_complete").alias("text")))
    tech, other = rows.agg(F.count_if("is_tech_job"), F.count_if(~F.col("is_tech_job"))).first()
    counts = rows.select("is_tech_job", F.explode(text_terms(F.col("text"))).alias("term")).groupBy("term").agg(
        F.count_if("is_tech_job").alias("tech_postings"), F.count_if(~F.col("is_tech_job")).alias("other_postings"))

    def whole(column: str) -> Column:
        return F.col(column).cast("decimal(19,0)")

    typical = counts.where((F.col("tech_postings") > 0) & (F.col("tech_postings") * ONE_POSTING_IN >= tech)
                           & (whole("tech_postings") * other >= whole("other_postings") * (TIMES_AS_FREQUENT * tech)))
    return typical.where(~F.col("term").isin(covered_terms(vocabulary))).select(
        "*", (F.col("tech_postings") / max(tech, 1)).alias("tech_share"),
        (F.col("other_postings") / max(other, 1)).alias("other_share"))


def skill_vocabulary_gaps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidates for new entries of the skill list."""
    return skill_vocabulary_gaps(silver_from_tables(spark, tables_dir, ("description_complete",)))


def _covered_sql() -> str:
    return ", ".join(f"'{term}'" for term in covered_terms(D.SKILLS))


# The same terms in DuckDB.
SKILL_VOCABULARY_GAPS_SQL = f"""
WITH postings AS (
  SELECT url, is_tech_job, list_transform(regexp_extract_all(coalesce(full_text, ''), '[\\p{{L}}\\p{{Nd}}]+'), lambda w: lower(w)) AS w
  FROM {silver_with_full_text_sql()}
), terms AS (
  SELECT url, is_tech_job, unnest(list_distinct(w || list_transform(range(1, len(w)), lambda i: w[i] || ' ' || w[i + 1]))) AS term
  FROM postings
), totals AS (
  SELECT count(*) FILTER (is_tech_job) AS tech, count(*) FILTER (NOT is_tech_job) AS other FROM postings
), counts AS (
  SELECT term, count(*) FILTER (is_tech_job) AS a, count(*) FILTER (NOT is_tech_job) AS b FROM terms GROUP BY term
)
SELECT term, a, b, a / tech, CASE WHEN other > 0 THEN b / other ELSE 0 END
FROM counts, totals
WHERE a > 0 AND a * {ONE_POSTING_IN} >= tech AND a * other >= {TIMES_AS_FREQUENT} * b * tech AND term NOT IN ({_covered_sql()})
"""
