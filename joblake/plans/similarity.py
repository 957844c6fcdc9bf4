"""Near-duplicate postings, repost clusters and company-name clusters."""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from joblake.operators.graph import connected_components
from joblake.operators.similarity import representatives, shingle_hashes, similar_groups, similar_pairs
from joblake.plans.silver import silver_from_tables
from joblake.sources.tables import materialize

FULL_TEXT = "raw_description_complete"
NEAR_DUPLICATE = 0.9
REPOST = 0.8


def posting_shingles(silver_full: DataFrame) -> DataFrame:
    return silver_full.select("url", "date_publication", shingle_hashes(F.col(FULL_TEXT)).alias("sh"))


def near_duplicate_postings(silver_full: DataFrame, threshold: float = NEAR_DUPLICATE) -> DataFrame:
    """Pairs of different urls whose full texts have shingle Jaccard at least `threshold`.

    Copies with identical shingle sets pair at 1.0; other pairs come from checked
    representative pairs, expanded to their members. Every emitted pair is a result.
    """
    reps, members = representatives(materialize(posting_shingles(silver_full)), "url")
    pairs = similar_pairs(materialize(reps), threshold)
    ma = members.select(F.col("id").alias("u"), F.col("rep").alias("a"))
    mb = members.select(F.col("id").alias("v"), F.col("rep").alias("b"))
    across = pairs.join(ma, "a").join(mb, "b").select("u", "v", "similarity")
    within = ma.join(mb.withColumnRenamed("b", "a"), "a").where(F.col("u") < F.col("v")).select(
        "u", "v", F.lit(1.0).alias("similarity"))
    out = across.unionByName(within)
    return out.select(F.least("u", "v").alias("url_a"), F.greatest("u", "v").alias("url_b"), "similarity")


def repost_clusters(silver_full: DataFrame, threshold: float = REPOST) -> DataFrame:
    """Postings linked (transitively) by shingle Jaccard at least `threshold`, in clusters of two or more."""
    docs = materialize(posting_shingles(silver_full))
    reps, members = representatives(docs, "url")
    comp = similar_groups(materialize(reps), threshold)
    labelled = members.join(comp.withColumnRenamed("node", "rep"), "rep").join(
        docs.select(F.col("url").alias("id"), "date_publication"), "id")
    stats = labelled.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"),
                                              F.min("date_publication").alias("first_published"))
    out = labelled.join(stats.where(F.col("cluster_size") >= 2), "component")
    return out.select(F.col("id").alias("url"), F.col("component").alias("cluster_id"), "cluster_size",
                      "first_published")


def repost_cadence(clusters: DataFrame, silver: DataFrame) -> DataFrame:
    """Per repost cluster: postings, distinct publication days and the gaps between consecutive days.

    Gaps are taken over each cluster's distinct publication days, so the window
    holds at most one row per calendar day however many reposts a cluster has.
    """
    dated = clusters.join(silver.select("url", "date_publication"), "url")
    days = dated.where(F.col("date_publication").isNotNull()).select("cluster_id", "date_publication").distinct()
    w = Window.partitionBy("cluster_id").orderBy("date_publication")
    gaps = days.select("cluster_id", F.datediff("date_publication", F.lag("date_publication").over(w)).alias("gap"))
    per = gaps.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("publication_days"), F.min("gap").alias("min_gap_days"),
        F.avg("gap").alias("avg_gap_days"), F.max("gap").alias("max_gap_days"))
    sizes = clusters.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("postings"))
    out = sizes.join(per, "cluster_id", "left").fillna(0, ["publication_days"])
    return out.select("cluster_id", "postings", "publication_days", "min_gap_days", "avg_gap_days", "max_gap_days")


# ---- company names ------------------------------------------------------------------------------

# Legal-form and filler words dropped from company names before comparing them.
COMPANY_STOP_TOKENS = ("sa", "sarl", "sarlau", "group", "groupe", "co", "maroc")
MIN_LINK_CHARS = 6


def _accent_table() -> tuple[str, str]:
    """Characters whose canonical decomposition is one base letter plus combining marks, and that letter."""
    src, dst = [], []
    for ch in filter(unicodedata.decomposition, map(chr, range(sys.maxunicode + 1))):
        base = "".join(c for c in unicodedata.normalize("NFD", ch) if not unicodedata.combining(c))
        if base != ch and len(base) == 1:
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


_ACCENTED, _BASE = _accent_table()


def company_norm(name: Column, stop=COMPANY_STOP_TOKENS) -> Column:
    """Lower-cased, accents removed, non-alphanumeric runs as one space, filler words dropped."""
    s = F.translate(F.lower(name), _ACCENTED, _BASE)
    s = F.regexp_replace(s, r"\p{M}+", "")
    s = F.trim(F.regexp_replace(s, r"[^\p{L}\p{Nd}]+", " "))
    stops = F.array(*[F.lit(t) for t in stop])
    words = F.filter(F.split(s, " "), lambda w: (w != "") & ~F.array_contains(stops, w))
    return F.array_join(words, " ")


def company_name_clusters(silver: DataFrame, min_chars: int = MIN_LINK_CHARS) -> DataFrame:
    """Spellings of one employer grouped by normalized name and one-character edits.

    Names link when their norms are equal, however short, or one insertion, deletion or substitution
    apart if both norms have at least `min_chars` characters. Edits are found through
    deletion variants: norms that share (position, remainder) differ only at that
    position, so they form a clique and a star to the group's smallest norm keeps the
    same components; a remainder equal to another norm is an insertion/deletion edge.
    """
    names = (silver.where(F.col("entreprise").isNotNull() & (F.col("entreprise") != ""))
             .groupBy("entreprise").agg(F.count(F.lit(1)).alias("postings"))
             .withColumn("norm", company_norm(F.col("entreprise"))))
    linkable = names.where(F.length("norm") >= min_chars).select("norm").distinct()
    variants = linkable.select("norm", F.posexplode(F.transform(
        F.sequence(F.lit(0), F.length("norm") - 1),
        lambda i: F.concat(F.substring("norm", 1, i), F.substring("norm", i + 2, 1 << 30)))).alias("i", "rem"))
    groups = variants.groupBy("i", "rem").agg(F.min("norm").alias("hub"))
    subst = variants.join(groups, ["i", "rem"]).where(F.col("norm") != F.col("hub")).select(
        F.col("norm").alias("src"), F.col("hub").alias("dst"))
    indel = variants.join(linkable.select(F.col("norm").alias("rem")), "rem").select(
        F.col("norm").alias("src"), F.col("rem").alias("dst"))
    comp = connected_components(linkable.select(F.col("norm").alias("node")), subst.unionByName(indel))
    linked = names.join(comp.select(F.col("node").alias("norm"), "component"), "norm", "left").withColumn(
        "cluster_key", F.coalesce("component", "norm"))
    sizes = linked.groupBy("cluster_key").agg(F.count(F.lit(1)).alias("cluster_names"))
    return linked.join(sizes, "cluster_key").select("entreprise", "cluster_key", "cluster_names", "postings")


def employer_skill_profile(silver: DataFrame, k: int = 5) -> DataFrame:
    """Per employer cluster: postings, tech share, and its k most requested teaser skills.

    Spellings are grouped as in `company_name_clusters`; skills are counted per
    (cluster, skill), ranked within the cluster, and only the k best are gathered.
    """
    from joblake.operators.skills import skill_hits

    clusters = company_name_clusters(silver).select("entreprise", "cluster_key")
    rows = silver.join(clusters, "entreprise")
    stats = rows.groupBy("cluster_key").agg(
        F.count(F.lit(1)).alias("postings"),
        F.round(100.0 * F.count_if(F.coalesce(F.col("is_tech_job"), F.lit(False))) / F.count(F.lit(1)), 2)
        .alias("tech_share"))
    skills = (rows.where(F.col("description").isNotNull())
              .select("cluster_key", F.explode(skill_hits(F.col("description"))).alias("competence"))
              .groupBy("cluster_key", "competence").agg(F.count(F.lit(1)).alias("n")))
    w = Window.partitionBy("cluster_key").orderBy(F.col("n").desc(), F.col("competence").asc())
    top = (skills.withColumn("r", F.row_number().over(w)).where(F.col("r") <= k)
           .groupBy("cluster_key").agg(F.array_sort(F.collect_list(F.struct("r", "competence"))).alias("t")))
    out = stats.join(top, "cluster_key", "left")
    return out.select("cluster_key", "postings", "tech_share",
                      F.coalesce(F.transform("t", lambda x: x["competence"]), F.array().cast("array<string>"))
                      .alias("top_skills"))


# ---- jobs over a tables folder -------------------------------------------------------------

def near_duplicate_postings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return near_duplicate_postings(silver_from_tables(spark, tables_dir, ("description_complete",)))


def repost_clusters_job(spark, tables_dir):
    return repost_clusters(silver_from_tables(spark, tables_dir, ("description_complete",)))


def repost_cadence_job(spark, tables_dir):
    """How often each repost cluster is published again, in days."""
    silver = materialize(silver_from_tables(spark, tables_dir, ("description_complete",)))
    return repost_cadence(repost_clusters(silver), silver)


def employer_skill_profile_job(spark, tables_dir):
    """Postings, tech share and top skills of each employer, spellings grouped."""
    return employer_skill_profile(materialize(silver_from_tables(spark, tables_dir)))


def company_name_clusters_job(spark, tables_dir):
    return company_name_clusters(silver_from_tables(spark, tables_dir))
