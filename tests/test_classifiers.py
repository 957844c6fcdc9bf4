"""Held-out quality of the posting classifiers on the largest stored tables."""

import os

import pytest

from joblake.plans import classifiers
from joblake.plans.silver import silver_from_tables
from joblake.sources import tables


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.1")


@pytest.fixture(scope="module")
def silver(spark, folder):
    return tables.materialize(silver_from_tables(spark, folder))


def test_tech_offers(spark, folder, silver, scratch):
    cached = len(spark.sparkContext._jsc.getPersistentRDDs())
    got = classifiers.train_tech_classifier(silver, tables.posting_labels(spark, folder), scratch)
    assert got.count() == silver.count()
    assert got.where("p_tech IS NULL OR p_tech < 0 OR p_tech > 1 OR is_tech_pred != (p_tech >= 0.5)").isEmpty()
    metrics = {r.metric: r.value for r in spark.read.parquet(f"{scratch}/metrics").collect()}
    assert metrics["heldout_rows"] >= 50
    assert metrics["heldout_accuracy"] >= 0.85 and metrics["heldout_accuracy"] > metrics["heldout_accuracy_silver_flag"]
    assert len(spark.sparkContext._jsc.getPersistentRDDs()) <= cached


def test_job_families(spark, folder, silver, scratch):
    got = classifiers.train_family_classifier(silver, tables.posting_labels(spark, folder), scratch)
    assert got.count() == silver.count()
    assert got.where("confidence < 0 OR confidence > 1 OR job_family_pred IS NULL").isEmpty()
    assert {r.job_family_pred for r in got.select("job_family_pred").distinct().collect()} <= set(classifiers.FAMILIES)
    metrics = {r.metric: r.value for r in spark.read.parquet(f"{scratch}/metrics").collect()}
    assert metrics["heldout_rows"] >= 50
    assert metrics["heldout_accuracy"] >= 0.75 and metrics["heldout_accuracy_tech_or_not"] >= 0.9
    assert len(classifiers.load_model(scratch).stages[-2].coefficientMatrix.toArray()) == len(classifiers.FAMILIES)


def test_training_rows_fill_few_partitions(spark):
    cores = spark.sparkContext.defaultParallelism
    rows = classifiers.gather_training_rows(spark.range(0, 100, 1, 50 * cores))
    assert rows.rdd.getNumPartitions() <= cores
    assert sorted(r.id for r in rows.collect()) == list(range(100))
    rows.unpersist()
