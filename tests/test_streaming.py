"""Streaming jobs over a landing folder written here, checked against the batch reading."""

import json
import os

import pytest
from pyspark.sql import functions as F

from joblake.functions.records import parse_iso_timestamp
from joblake.operators.skills import skill_hits
from joblake.sources import tables
from joblake.sources.batches import offer_text, parse_batch_files, readable_batches, unnest_offers
from joblake.streaming import landing


def land(rows, folder):
    for r in rows:
        path = os.path.join(folder, r.file_name)
        with open(path, "w", encoding="utf-8") as fh:
            fh.write(r.body)
        os.utime(path, (r.landed_at.timestamp(), r.landed_at.timestamp()))


@pytest.fixture()
def landed(spark, sf001, scratch):
    files = sorted(tables.batch_files(spark, sf001).collect(), key=lambda r: (r.landed_at, r.file_name))
    folder = os.path.join(scratch, "landing")
    os.makedirs(folder)
    half = len(files) // 2
    return files, folder, half


def batch_offers(spark, sf001):
    return unnest_offers(readable_batches(parse_batch_files(tables.batch_files(spark, sf001))))


def test_ingest_exactly_once_across_restarts(spark, sf001, scratch, landed):
    files, folder, half = landed
    raw_path = os.path.join(scratch, "raw")
    tables.raw_jobs(spark, sf001).write.parquet(raw_path)
    state = os.path.join(scratch, "state")
    land(files[:half], folder)
    landing.ingest_incremental(spark, folder, raw_path, state, 2)
    land(files[half:], folder)
    first = landing.ingest_incremental(spark, folder, raw_path, state, 3)
    again = landing.ingest_incremental(spark, folder, raw_path, state, 3)
    offers = batch_offers(spark, sf001)
    ts = offer_text(F.col("record"), "scraped_at")
    want = offers.where(F.col("url").isNotNull() & (F.col("url") != "")
                        & (ts.isNull() | parse_iso_timestamp(ts).isNotNull()))
    key = lambda df: sorted((r.file_name, r.pos) for r in df.select("file_name", "pos").collect())
    assert key(first) == key(want) == key(again)
    raw = spark.read.parquet(raw_path)
    assert raw.count() == tables.raw_jobs(spark, sf001).count() + want.count()
    assert raw.select("id").distinct().count() == raw.count()


def test_stream_counts_match_batch(spark, sf001, scratch, landed):
    files, folder, half = landed
    land(files[:half], folder)
    landing.stream_skill_counts(spark, folder, os.path.join(scratch, "s1"), 2)
    landing.stream_daily_offer_counts(spark, folder, os.path.join(scratch, "s2"), 2)
    landing.stream_first_seen_postings(spark, folder, os.path.join(scratch, "s3"), 2)
    land(files[half:], folder)
    skills = landing.stream_skill_counts(spark, folder, os.path.join(scratch, "s1"), 5)
    daily = landing.stream_daily_offer_counts(spark, folder, os.path.join(scratch, "s2"), 5)
    first = landing.stream_first_seen_postings(spark, folder, os.path.join(scratch, "s3"), 5)

    offers = batch_offers(spark, sf001).withColumn("description", offer_text(F.col("record"), "description"))
    want_skills = offers.select("url", F.explode(skill_hits(F.col("description"))).alias("competence")).groupBy(
        "competence").agg(F.count(F.lit(1)).alias("offers"),
                          F.count_distinct(F.when(F.col("url") != "", F.col("url"))).alias("urls"))
    assert sorted(skills.collect()) == sorted(want_skills.select("competence", "offers", "urls").collect())

    dated = offers.withColumn("ts", parse_iso_timestamp(F.col("scraped_at_text"))).where(F.col("ts").isNotNull())
    want_daily = dated.groupBy("keyword", F.to_date("ts").alias("scrape_date")).agg(
        F.count(F.lit(1)).alias("offers"), F.count_distinct(F.when(F.col("url") != "", F.col("url"))).alias("urls"),
        F.count_distinct("file_name").alias("files"))
    assert sorted(daily.collect()) == sorted(want_daily.collect())

    valid = offers.where(F.col("url").isNotNull() & (F.col("url") != ""))
    best = valid.groupBy("url").agg(F.min(F.struct("landed_at", "file_name", "pos")).alias("m"))
    got = {r.url: (r.first_file, r.first_pos) for r in first.collect()}
    assert got == {r.url: (r.m.file_name, r.m.pos) for r in best.collect()}


def jobs_started(spark):
    """The number of the next Spark job."""
    spark.sparkContext.setJobGroup("count", "count")
    spark.sparkContext.parallelize([1], 1).count()
    return max(spark.sparkContext.statusTracker().getJobIdsForGroup("count"))


def land_small_files(folder, numbers):
    """Made-up batch files with one new offer and one that all files share."""
    os.makedirs(folder, exist_ok=True)
    for i in numbers:
        path = os.path.join(folder, f"offres_tech_web_k_{i:03}.json")
        offers = [{"url": u, "titre": f"t{i}", "description": "java", "scraped_at": "2026-03-01T06:00:00"} for u in ("shared", f"u{i}")]
        with open(path, "w", encoding="utf-8") as fh:
            json.dump({"meta": {"keyword": "k"}, "offres": offers}, fh)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def run_small(name, spark, scratch):
    folder, state = f"{scratch}/landed", f"{scratch}/state"
    if name == "ingest_incremental":
        return landing.ingest_incremental(spark, folder, f"{scratch}/raw", state, 1)
    return getattr(landing, name)(spark, folder, state, 1)


def jobs_of_six_triggers(name, spark, sf0001, scratch):
    tables.raw_jobs(spark, sf0001).write.parquet(f"{scratch}/raw")
    land_small_files(f"{scratch}/landed", range(2))
    run_small(name, spark, scratch)
    before = jobs_started(spark)
    land_small_files(f"{scratch}/landed", range(2, 8))
    found = run_small(name, spark, scratch)
    return jobs_started(spark) - before, found


def test_daily_counts_run_few_jobs_a_trigger(spark, sf0001, scratch):
    jobs, found = jobs_of_six_triggers("stream_daily_offer_counts", spark, sf0001, scratch)
    assert [(r.offers, r.urls, r.files) for r in found.collect()] == [(16, 9, 8)]
    assert jobs <= 6 * 2


def test_first_seen_keeps_no_more_state_partitions_than_cores(spark, sf0001, scratch):
    _, found = jobs_of_six_triggers("stream_first_seen_postings", spark, sf0001, scratch)
    assert sorted((r.url, r.titre) for r in found.collect()) == [("shared", "t0")] + [(f"u{i}", f"t{i}") for i in range(8)]
    parts = [p for p in os.listdir(f"{scratch}/state/checkpoint/state/0") if p.isdigit()]
    assert 0 < len(parts) <= spark.sparkContext.defaultParallelism < int(spark.conf.get("spark.sql.shuffle.partitions"))


@pytest.mark.parametrize("name", ["stream_first_seen_postings", "stream_skill_counts"])
def test_local_checkpoints_get_the_simple_file_manager_unless_one_is_named(spark, scratch, name):
    key = "spark.sql.streaming.checkpointFileManagerClass"
    spark.conf.unset(key)
    land_small_files(f"{scratch}/landed", range(2))
    run_small(name, spark, scratch)
    assert spark.conf.get(key) == landing.LOCAL_FILE_MANAGER
    named = landing.LOCAL_FILE_MANAGER.replace("FileSystemBased", "FileContextBased")
    spark.conf.set(key, named)
    try:
        land_small_files(f"{scratch}/landed", range(2, 4))
        assert run_small(name, spark, scratch).count() > 0
        assert spark.conf.get(key) == named
    finally:
        spark.conf.unset(key)


def test_skill_counts_run_few_jobs_a_trigger(spark, sf0001, scratch, monkeypatch):
    monkeypatch.setattr(landing, "FOLD_COUNT", 3)
    jobs, found = jobs_of_six_triggers("stream_skill_counts", spark, sf0001, scratch)
    assert {(r.competence, r.offers, r.urls) for r in found.collect()} >= {("Java", 16, 9)}
    assert landing.CountLog._spans(8) == [(0, 3), (3, 6), (6, 7), (7, 8)]
    assert jobs <= 6 * 5


@pytest.mark.parametrize("name", ["stream_skill_counts", "stream_daily_offer_counts"])
def test_counts_run_one_job_a_trigger(spark, sf0001, scratch, name):
    jobs, _ = jobs_of_six_triggers(name, spark, sf0001, scratch)
    assert jobs < 6 * 1.5


def test_malformed_files_add_no_jobs_to_the_triggers_of_skill_counts(spark, scratch):
    def jobs(numbers):
        land_small_files(f"{scratch}/landed", numbers)
        for i in numbers:
            with open(f"{scratch}/landed/offres_tech_web_k_{i:03}.json", "w", encoding="utf-8") as fh:
                fh.write('{"offres": [')  # cut off on purpose for the test
        before = jobs_started(spark)
        run_small("stream_skill_counts", spark, scratch)
        return jobs_started(spark) - before

    jobs(range(1))
    few, many = jobs(range(1, 3)), jobs(range(3, 11))
    assert many - few == 6
    assert spark.read.parquet(f"{scratch}/state/quarantine_files").count() == 11


@pytest.mark.parametrize("name", ["stream_skill_counts", "ingest_incremental"])
def test_malformed_files_are_listed_once_and_others_read(spark, sf0001, scratch, name):
    tables.raw_jobs(spark, sf0001).write.parquet(f"{scratch}/raw")
    land_small_files(f"{scratch}/landed", range(4))
    for i in (0, 2):
        with open(f"{scratch}/landed/offres_tech_web_k_{i:03}.json", "w", encoding="utf-8") as fh:
            fh.write('{"offres": [')  # cut off on purpose for the test
    for _ in range(2):
        found = run_small(name, spark, scratch)
    listed = spark.read.parquet(f"{scratch}/state/quarantine_files")
    assert sorted((r.file_name, r.reason) for r in listed.collect()) == [
        (f"offres_tech_web_k_{i:03}.json", "malformed JSON") for i in (0, 2)]
    if name == "ingest_incremental":
        assert sorted(r.url for r in found.collect()) == ["shared", "shared", "u1", "u3"]
    else:
        assert ("Java", 4, 3) in {tuple(r) for r in found.collect()}
