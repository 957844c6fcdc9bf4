"""How long postings stay listed, from publication to the last search page that shows them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from joblake.functions.records import record_fields, utc_day
from joblake.functions.rules import parse_day_month_year
from joblake.operators.html import extract_cards
from joblake.plans.pages import ok_page, resolve_url
from joblake.plans.silver import silver_from_tables
from joblake.sources import tables


def listing_spans(raw: DataFrame, listing: DataFrame) -> DataFrame:
    """(url, first_published, last_listed, days) of postings with both dates in this order.

    first_published is the earliest readable publication date among all loads of the posting.
    """
    record = raw.select(record_fields(F.col("raw_json"), ("url", "date_publication")).alias("r"))
    published = record.select("r.url", parse_day_month_year(F.col("r.date_publication")).alias("day")).where(
        "url != ''").groupBy("url").agg(F.min("day").alias("first_published"))
    cards = extract_cards(listing.where(ok_page()), ("fetched_at",))
    listed = cards.select(resolve_url(F.col("href")).alias("url"), "fetched_at").groupBy("url").agg(
        utc_day(F.max("fetched_at")).alias("last_listed"))
    return published.join(listed, "url").withColumn("days", F.datediff("last_listed", "first_published")).where("days >= 0")


def time_to_fill(spans: DataFrame, silver: DataFrame) -> DataFrame:
    """Per city and contract type: postings, and the mean and lower median of their days."""
    return silver.select("url", "ville", "type_contrat").join(spans, "url").groupBy("ville", "type_contrat").agg(
        F.count("*").alias("postings"), F.avg("days").alias("avg_days"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY days)").cast("int").alias("median_days"))


def time_to_fill_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores each posting's span, then sums the spans up."""
    spans = listing_spans(tables.raw_jobs(spark, tables_dir), tables.listing_pages(spark, tables_dir))
    stored = tables.replace_table(spans, tables.layer_dir(spark, "listing_spans"))
    return time_to_fill(stored, silver_from_tables(spark, tables_dir))
