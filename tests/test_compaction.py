"""Compaction of repeated loads, on records made up for the tests and on the stored tables."""

import datetime as dt

from joblake.plans import compaction
from joblake.plans.silver import build_silver
from joblake.sources import tables

RAW = "id bigint, loaded_at timestamp, scraped_at timestamp, source string, raw_json string"


def day(n):
    return dt.datetime(2026, 1, n)


def test_equal_records():
    same = ['{"a": 1, "b": "é"}', '{"b":"\\u00e9","a":1}', ' {"b" : "é",\n"a": 1} ']
    assert len({compaction.json_identity(x) for x in same}) == 1
    apart = ['{"a": 1}', '{"a": 1.0}', '{"a": "1"}', '{"a": null}', '{}', '{"a": 1, "a": 1}', '{"a":1,"a":1}', '{"a": NaN}',
             '{"a": [1, 2]}', '{"a": [2, 1]}', '{"a": ["number", "1"]}', '{"a": {"number": "1"}}', "", "{", "[]", '"\\ud800"',
             "[" * 100_000 + "]" * 100_000]
    assert len({compaction.json_identity(x) for x in apart}) == len(apart)


def test_lowest_id_stays(spark, scratch):
    rows = [(5, day(3), None, "s", '{"a":1}'), (2, day(4), None, "s", '{"a": 1}'), (9, day(1), None, "s", '{"a":1 }'),
            (1, day(1), day(1), "s", '{"a":1}'), (3, day(1), None, "t", '{"a":1}'), (4, day(1), None, "s", "no json"),
            (4, day(1), None, "s", "no json")]
    got = compaction.compact_raw_jobs(spark.createDataFrame(rows, RAW), scratch).orderBy("id").collect()
    assert [tuple(r) for r in got] == [(1, 1, day(1), day(1)), (2, 3, day(1), day(4)), (3, 1, day(1), day(1)),
                                       (4, 2, day(1), day(1))]
    stored = spark.read.parquet(tables.current_version(spark, scratch))
    assert stored.columns == list(tables.RAW_JOBS_COLUMNS)
    assert stored.where("id = 2").first().raw_json == '{"a": 1}'


def test_silver_is_the_same_and_a_second_run_removes_nothing(spark, sf001, scratch):
    raw, aliases = tables.raw_jobs(spark, sf001), tables.city_aliases(spark, sf001)
    report = compaction.compact_raw_jobs(raw, scratch)
    assert report.groupBy().sum("copies").first()[0] == raw.count()
    stored = spark.read.parquet(tables.current_version(spark, scratch))
    before, after = build_silver(raw, aliases), build_silver(stored, aliases)
    assert before.exceptAll(after).isEmpty() and after.exceptAll(before).isEmpty()
    assert compaction.merge_copies(stored).where("copies > 1").isEmpty()
