"""Properties that must hold whatever the partitioning or repetition of the input."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from joblake.operators.dedup import keep_latest_per_url
from joblake.plans import batches, gold, silver
from joblake.sources import tables
from joblake.sources.batches import parse_batch_files, readable_batches, unnest_offers


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_silver_does_not_depend_on_partitioning(spark, sf001):
    raw = tables.raw_jobs(spark, sf001)
    aliases = tables.city_aliases(spark, sf001)
    a = silver.build_silver(raw.coalesce(1), aliases)
    b = silver.build_silver(raw.repartition(13, "loaded_at"), aliases)
    assert rows(a) == rows(b)


def test_silver_urls_unique_and_dedup_idempotent(spark, sf001):
    s = silver.silver_from_tables(spark, sf001)
    assert s.count() == s.select("url").distinct().count()
    again = keep_latest_per_url(s)
    assert rows(again) == rows(s)


def test_repeated_raw_rows_do_not_change_silver(spark, sf001):
    raw = tables.raw_jobs(spark, sf001)
    aliases = tables.city_aliases(spark, sf001)
    assert rows(silver.build_silver(raw.unionByName(raw), aliases)) == rows(silver.build_silver(raw, aliases))


def test_gold_rows_equal_silver_and_skill_counts_equal_window(spark, sf001):
    s = silver.silver_from_tables(spark, sf001)
    assert gold.build_gold_jobs(s).count() == s.count()
    gs = gold.build_gold_skills(s)
    window_form = gs.withColumn("w", F.count(F.lit(1)).over(Window.partitionBy("competence")))
    assert window_form.where(F.col("w") != F.col("nb_offres_avec_competence")).count() == 0


def test_file_report_sums_to_summary(spark, sf001):
    parsed = parse_batch_files(tables.batch_files(spark, sf001))
    merged = batches.merge_offers(unnest_offers(readable_batches(parsed)))
    report = batches.merge_file_report(parsed, merged)
    summary = batches.merge_summary(report).first()
    sums = report.agg(F.sum("records_read"), F.sum("new_urls")).first()
    assert (summary.total_brut, summary.total_uniques) == (sums[0], sums[1]) == (sums[0], merged.count())
