"""Figures after every load: equal to counting the rebuilt tables of that day, whatever the runs."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from joblake.functions.records import utc_day
from joblake.plans import dashboard_history as history
from joblake.plans.gold import build_gold_jobs, skill_rows
from joblake.plans.silver import build_silver
from joblake.sources import tables


@pytest.fixture(scope="module")
def given(spark, sf0001):
    raw = tables.raw_jobs(spark, sf0001).withColumn("day", utc_day("loaded_at")).cache()
    return raw, tables.city_aliases(spark, sf0001), sorted(r.day for r in raw.select("day").distinct().collect())


def recounted(raw, aliases):
    silver = build_silver(raw, aliases).cache()
    jobs = build_gold_jobs(silver).collect()
    out = Counter({("raw", ""): raw.count()})
    for j in jobs:
        out["all", ""] += 1
        out["contract", j.type_contrat] += 1
        out["tech", ""] += j.is_tech_job
        out["city", j.ville] += j.is_tech_job and j.ville is not None
        out["month", str(j.mois_publication)] += j.mois_publication is not None
    out.update(("skill", r.competence) for r in skill_rows(silver).collect())
    return {k: n for k, n in out.items() if n}


def at(found, day):
    return {(r.figure, r.label): r.postings for r in found.where(F.col("load_date") == F.lit(day)).collect()}


def test_each_day_equals_a_rebuild(spark, given, scratch):
    raw, aliases, days = given
    third, half = days[len(days) // 3], days[len(days) // 2]
    own = sorted((r.loaded_at, r.id) for r in raw.where(F.col("day") == half).collect())
    part = F.col("id").isin([i for _, i in own[:len(own) // 2]])
    runs = [raw.where(F.col("day") <= third), raw.where((F.col("day") < half) | part), raw.where(F.col("day") <= half), raw, raw]
    for seen in runs:  # one run ends within a day, the last has nothing new
        history.update_dashboard_history(seen, aliases, scratch)
        last = seen.agg(F.max("day")).first()[0]
        assert at(history.dashboard_history(spark, scratch), last) == recounted(seen, aliases)
    found = history.dashboard_history(spark, scratch)
    assert sorted(r.load_date for r in found.select("load_date").distinct().collect()) == days
    for day in (days[0], third, half):
        assert at(found, day) == recounted(raw.where(F.col("day") <= day), aliases)
