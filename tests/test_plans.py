"""Physical plan checks: Python only where HTML is parsed, broadcast city join, partial top-1, pruned scans."""

import pytest

from joblake.plans import dashboards, gold, raw_reports, silver


@pytest.fixture(autouse=True, scope="module")
def nothing_cached(spark):
    """Tables that other modules have cached would stand in these plans in place of the files."""
    spark.catalog.clearCache()


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_silver_is_jvm_only_with_broadcast_and_partial_top1(spark, sf0001):
    p = plan(silver.silver_from_tables(spark, sf0001))
    assert "Python" not in p and "ArrowEval" not in p
    assert "BroadcastHashJoin" in p or "BroadcastExchange" in p
    assert "WindowGroupLimit" in p


def test_gold_skills_counts_by_broadcast_not_window(spark, sf0001):
    p = plan(gold.gold_from_tables(spark, sf0001)[1])
    assert "BroadcastHashJoin" in p


def read_schemas(p: str) -> list[str]:
    """The ReadSchema of every file scan in a plan."""
    return [part.split("\n")[0] for part in p.split("ReadSchema: ")[1:]]


def test_raw_report_reads_only_needed_columns(spark, sf0001):
    schemas = read_schemas(plan(raw_reports.load_lag_job(spark, sf0001)))
    assert schemas and all("raw_json" not in s and "loaded_at" in s for s in schemas)


def test_top_skills_limits_before_ranking(spark, sf0001):
    p = plan(dashboards.top_skills_job(spark, sf0001))
    assert "TakeOrderedAndProject" in p or "Limit" in p


def test_skill_reports_read_the_raw_table_once(spark, sf0001):
    for job in (dashboards.top_skills_by_region_job, dashboards.skills_by_city_job, dashboards.skills_by_contract_job):
        assert plan(job(spark, sf0001)).count("raw_jobs.parquet") == 1
    stored, _ = dashboards._matched(spark, sf0001, "ville")
    assert stored.columns == ["ville"]


def test_calendar_reports_read_the_raw_table_once(spark, sf0001):
    for job in (dashboards.open_postings_by_day_job, dashboards.rolling_7day_postings_job):
        assert plan(job(spark, sf0001)).count("raw_jobs.parquet") == 1


def test_records_are_parsed_once(spark, sf0001):
    from joblake.plans import raw_reports as rr

    for df in (silver.silver_from_tables(spark, sf0001), rr.filter_tech_offers_job(spark, sf0001),
               rr.posting_lifetime_job(spark, sf0001)):
        assert df._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 1
