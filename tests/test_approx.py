"""Approximate reports against exact answers computed here, within their stated tolerances."""

import math

from pyspark.sql import functions as F

from joblake.plans import raw_reports, silver_reports
from joblake.plans.raw_reports import non_empty, with_fields
from joblake.plans.silver import silver_from_tables
from joblake.sources import tables


def test_distinct_urls_daily_within_five_percent(spark, sf001):
    got = {r.load_date: r for r in raw_reports.approx_distinct_urls_daily_job(spark, sf001).collect()}
    rows = with_fields(tables.raw_jobs(spark, sf001), ("url",)).select(F.to_date("loaded_at").alias("d"), "url")
    exact = {r.d: r for r in rows.groupBy("d").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct(F.when(non_empty(F.col("url")), F.col("url"))).alias("u")).collect()}
    assert set(got) == set(exact)
    seen, prev = set(), -1.0
    by_day = {}
    for r in rows.where(non_empty(F.col("url"))).collect():
        by_day.setdefault(r.d, set()).add(r.url)
    for d in sorted(got):
        seen |= by_day.get(d, set())
        g = got[d]
        assert g.rows_loaded == exact[d].n
        assert abs(g.approx_urls - exact[d].u) <= 0.05 * exact[d].u
        assert abs(g.approx_urls_to_date - len(seen)) <= 0.05 * len(seen)
        assert g.approx_urls_to_date >= prev
        prev = g.approx_urls_to_date


def test_length_quantiles_within_one_percent(spark, sf001):
    got = {r.region: r for r in silver_reports.approx_description_length_quantiles_job(spark, sf001).collect()}
    s = silver_from_tables(spark, sf001, ("description_complete",)).where(F.col("raw_description_complete").isNotNull())
    lengths = {}
    for r in s.select("region", F.length("raw_description_complete").alias("n")).collect():
        lengths.setdefault(r.region, []).append(r.n)
    assert set(got) == set(lengths)
    for region, values in lengths.items():
        values.sort()
        n = len(values)
        assert got[region].postings == n
        tol = max(1, math.floor(0.01 * n))
        for q, v in ((0.5, got[region].p50), (0.9, got[region].p90), (0.99, got[region].p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(rk - target) for rk in ranks) <= tol


def test_title_terms_rules(spark, sf001):
    got = {r.term: r.approx_postings for r in silver_reports.approx_title_terms_job(spark, sf001).collect()}
    s = silver_from_tables(spark, sf001)
    terms = s.select(F.explode(F.array_distinct(F.regexp_extract_all(
        F.lower("titre"), F.lit(r"[\p{L}\p{Nd}]+"), 0))).alias("t")).groupBy("t").count().collect()
    exact = {r.t: r["count"] for r in terms}
    n = s.count()
    assert len(got) == min(50, len(exact))
    fiftieth = sorted(exact.values(), reverse=True)[min(50, len(exact)) - 1]
    for t, v in got.items():
        assert abs(v - exact[t]) <= 0.005 * n and exact[t] >= fiftieth - 0.01 * n
    for t, v in exact.items():
        if v > fiftieth + 0.01 * n:
            assert t in got
