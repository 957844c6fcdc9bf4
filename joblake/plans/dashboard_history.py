"""The dashboard's figures after every daily load.

Figures are counts of postings by label: all and tech ones, by skill, city, contract and month, and raw rows. A load doesn't count
old postings again. Where it brings a newer copy of a posting, the labels of the copy it replaces lose one and those of the new copy
gain one; everything else carries over from the day before. Stored silver tells which copy was current.

Each run writes the figures of its own days. Silver is stored last and names the run that holds each day, so a run that stops early is
repeated without counting anything twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from joblake.functions.records import utc_day
from joblake.operators.cities import CheckedSeed
from joblake.operators.dedup import keep_first
from joblake.operators.skills import skill_hits
from joblake.plans.history import loaded_since, silver_table
from joblake.plans.silver import record_rows, standardize
from joblake.sources import tables
from joblake.sources.merged_table import MergedTable

LABEL = "struct<figure:string,label:string>"


def figure_table(root: str) -> MergedTable:
    """(run, load_date, figure, label, postings): the figures that each run wrote for its days."""
    key = ("run", "load_date", "figure", "label")
    return MergedTable(f"{root}/figures", key, lambda rows: rows.dropDuplicates([*key]))


def posting_labels() -> Column:
    """What a silver row counts for."""
    def one(figure: str, label: Column, when: Column = F.lit(True)) -> Column:
        return F.when(when & label.isNotNull(), F.struct(F.lit(figure).alias("figure"), label.alias("label")))

    tech = F.col("is_tech_job")
    skills = F.transform(skill_hits(F.coalesce("description", F.lit(""))), lambda s: F.struct(F.lit("skill").alias("figure"), s.alias("label")))
    return F.concat(F.array_compact(F.array(
        one("all", F.lit("")), one("tech", F.lit(""), tech), one("city", F.col("ville"), tech), one("contract", F.col("type_contrat")),
        one("month", F.date_format(F.trunc("date_publication", "month"), "yyyy-MM-dd")))), skills)


def _rank() -> Column:
    """Greater for the copy that silver prefers."""
    return F.struct(F.col("scraped_at").isNull().alias("undated"), "scraped_at", F.bitwise_not("job_id").alias("early"))


def _new_copies(rows: DataFrame, stored: DataFrame | None) -> DataFrame:
    """Raw records that were a url's current copy at the end of a load day, with all their fields."""
    days = record_rows(rows).where(F.col("url").isNotNull()).withColumn("load_date", utc_day("loaded_at"))
    days = keep_first(days, ["url", "load_date"], [F.col("scraped_at").desc_nulls_first(), F.col("job_id")]).withColumn("rank", _rank())
    earlier = F.max("rank").over(Window.partitionBy("url").orderBy("load_date").rowsBetween(Window.unboundedPreceding, -1))
    days = days.withColumn("best", earlier)
    if stored is not None:
        days = days.join(stored.select("url", _rank().alias("kept")), "url", "left").withColumn("best", F.greatest("best", "kept")).drop("kept")
    return days.where(F.col("best").isNull() | (F.col("rank") > F.col("best"))).drop("rank", "best", "load_date")


def _changes(copies: DataFrame, stored: DataFrame | None) -> DataFrame:
    """(load_date, figure, label, change): what the new copies add and those they replace take away."""
    rows = copies.select("url", utc_day("loaded_at").alias("load_date"), posting_labels().alias("labels"))
    rows = rows.withColumn("old", F.lag("labels").over(Window.partitionBy("url").orderBy("load_date")))
    if stored is not None:
        rows = rows.join(stored.select("url", posting_labels().alias("kept")), "url", "left").withColumn("old", F.coalesce("old", "kept"))

    def signed(labels: str, sign: int) -> Column:
        return F.transform(F.coalesce(labels, F.array().cast(f"array<{LABEL}>")),
                           lambda x: F.struct(x["figure"].alias("figure"), x["label"].alias("label"), F.lit(sign).alias("change")))

    return rows.select("load_date", F.inline(F.concat(signed("labels", 1), signed("old", -1)))).groupBy(
        "load_date", "figure", "label").agg(F.sum("change").alias("change"))


def update_dashboard_history(raw: DataFrame, aliases: DataFrame, root: str) -> None:
    """Adds the load days that `raw` has gained since the last run."""
    spark, silver, figures = raw.sparkSession, silver_table(root), figure_table(root)
    aliases = aliases if isinstance(aliases, CheckedSeed) else CheckedSeed(aliases)
    done = silver.reached(spark)
    found = loaded_since(raw, done)
    if found is None:
        return
    rows, reached = found
    stored = silver.read(spark) if done else None
    copies = tables.materialize(standardize(_new_copies(rows, stored), aliases))
    loads = rows.groupBy(utc_day("loaded_at").alias("load_date")).agg(F.count("*").alias("change"))
    changes = _changes(copies, stored).unionByName(loads.select("load_date", F.lit("raw").alias("figure"), F.lit("").alias("label"), "change"))
    if done:
        before = dashboard_history(spark, root).where(F.col("load_date") == F.lit(max(done["days"])).cast("date"))
        changes = changes.unionByName(before.select(F.lit(None).cast("date").alias("load_date"), "figure", "label", F.col("postings").alias("change")))
    days = sorted(r.load_date for r in loads.select("load_date").collect())
    each = Window.partitionBy("figure", "label").orderBy(F.asc_nulls_first("load_date"))
    state = changes.withColumns({"postings": F.sum("change").over(each), "until": F.lead("load_date").over(each)}).where("postings > 0")
    lasting = F.filter(F.array(*map(F.lit, days)), lambda d: (F.col("load_date").isNull() | (d >= F.col("load_date")))
                       & (F.col("until").isNull() | (d < F.col("until"))))
    run = uuid.uuid4().hex[:12]
    figures.add(state.select(F.lit(run).alias("run"), F.explode(lasting).alias("load_date"), "figure", "label", "postings"), {})
    silver.add(copies, reached | {"days": (done or {"days": {}})["days"] | {str(day): run for day in days}})


def dashboard_history(spark: SparkSession, root: str) -> DataFrame:
    """(load_date, figure, label, postings) after every load so far."""
    runs = spark.createDataFrame(list(silver_table(root).reached(spark)["days"].items()), "load_date string, run string")
    runs = runs.withColumn("load_date", F.col("load_date").cast("date"))
    return figure_table(root).read(spark).join(F.broadcast(runs), ["load_date", "run"]).drop("run")


def dashboard_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the dashboard's figures stood after every daily load."""
    root = tables.new_run_dir(spark, "dashboard")
    update_dashboard_history(tables.raw_jobs(spark, tables_dir), tables.city_aliases(spark, tables_dir), root)
    return dashboard_history(spark, root)
