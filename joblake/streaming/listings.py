"""When postings were listed on search pages, followed as a stream of fetched pages.

A url's sightings at most a week apart are one spell of being listed. Spells are kept as a table that each trigger adds
its own sightings to: those near a stored spell extend it, and may join two. Joining spells gives the same result in any order and
however often, so neither late pages, trigger sizes nor a repeated trigger change it. A trigger costs its own pages and the
spells of their urls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from joblake.functions.records import utc_day
from joblake.operators.html import extract_cards
from joblake.plans.pages import ok_page, resolve_url
from joblake.sources.merged_table import MergedTable
from joblake.streaming.landing import run_available

PAGE_SCHEMA = "page_id bigint, keyword string, page_no int, fetched_at timestamp, http_status int, html string"
#: Longest time between two sightings of one spell.
LONGEST_GAP_HOURS = 168
SPELL_SCHEMA = "url string, first_seen timestamp, last_seen timestamp, days_listed bigint, keywords array<string>, ended boolean"


def daily_sightings(pages: DataFrame) -> DataFrame:
    """(url, first_seen, last_seen, days, keywords) per url and UTC day, each the shortest of spells.

    Pages without a fetch time and cards without a link target are left out. However often a url is listed, no more than
    a row a day goes on from here.
    """
    cards = extract_cards(pages.where(ok_page() & F.col("fetched_at").isNotNull()), ("keyword", "fetched_at"))
    seen = cards.select(resolve_url(F.col("href")).alias("url"), "keyword", "fetched_at").where("url != ''")
    return seen.groupBy("url", utc_day("fetched_at").alias("day")).agg(
        F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen"),
        F.collect_set("keyword").alias("keywords")).select("url", "first_seen", "last_seen", F.array("day").alias("days"), "keywords")


def over_after(time: Column, last_seen: Column) -> Column:
    """Whether a spell last seen at `last_seen` is over at `time`."""
    return time > last_seen + F.make_dt_interval(hours=F.lit(LONGEST_GAP_HOURS))


def join_spells(spells: DataFrame) -> DataFrame:
    """The same spells, with those of a url that overlap or lie at most LONGEST_GAP_HOURS apart made one."""
    by_time = Window.partitionBy("url").orderBy("first_seen", "last_seen")
    before = F.max("last_seen").over(by_time.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(over_after(F.col("first_seen"), before), 1).otherwise(0)
    numbered = spells.withColumn("starts", starts).withColumn(
        "spell", F.sum("starts").over(by_time.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("url", "spell").agg(
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"),
        *(F.array_sort(F.array_distinct(F.flatten(F.collect_list(c)))).alias(c) for c in ("days", "keywords"))).drop("spell")


def spell_table(root: str) -> MergedTable:
    return MergedTable(f"{root}/spells", ("url",), join_spells)


def listing_spells(spark: SparkSession, root: str) -> DataFrame:
    """The stored spells; those whose last sighting is over LONGEST_GAP_HOURS before the latest page have ended."""
    table = spell_table(root)
    reached = table.reached(spark)
    if reached is None:
        return spark.createDataFrame([], SPELL_SCHEMA)
    latest = F.timestamp_micros(F.lit(reached["latest"]).cast("bigint"))
    return table.read(spark).select("url", "first_seen", "last_seen", F.size("days").cast("bigint").alias("days_listed"), "keywords",
                                    over_after(latest, F.col("last_seen")).alias("ended"))


def stream_listing_spells(spark: SparkSession, folder: str, state_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Adds the search pages that are new in a folder of Parquet files, then returns all spells.

    Progress and spells are kept in `state_dir`; a restart goes on from there.
    """
    table = spell_table(state_dir)

    def handle(pages: DataFrame, batch_id: int) -> None:
        latest = pages.agg(F.max(F.unix_micros("fetched_at"))).first()[0]
        known = (table.reached(pages.sparkSession) or {}).get("latest")
        table.add(daily_sightings(pages), {"latest": max((t for t in (latest, known) if t is not None), default=None)})

    reader = spark.readStream.schema(PAGE_SCHEMA).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    run_available(reader.parquet(folder), handle, f"{state_dir}/checkpoint")
    return listing_spells(spark, state_dir)
