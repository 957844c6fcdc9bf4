"""Paths that store data keep it whole: batch files, repeated runs and late rows. The file bodies are made up for the tests."""

import datetime as dt
import json
import random
import tracemalloc

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from joblake.functions.batch_json import BatchReader, split_batch
from joblake.functions.text import ascii_digits
from joblake.operators.graph import connected_components
from joblake.plans import batches, dashboards, history, silver, silver_reports
from joblake.plans.similarity import company_norm
from joblake.sources import tables
from joblake.sources.batches import (
    malformed_batches, parse_batch_files, read_landing_folder, read_offer_batches, readable_batches, stream_landed_offers, unnest_offers,
)
from joblake.streaming import landing

NAME = "offres_tech_n_data_20260101_06{:02}.json"


def files(spark, bodies):
    return spark.createDataFrame([(NAME.format(i), None, b) for i, b in enumerate(bodies)],
                                 "file_name string, landed_at timestamp, body string")


@pytest.mark.parametrize("body", ['{"a":1} xyz', '{"a":1}}', "", " ", '{"a":1,}', '{"offres":[1 2]}', '{"offres":[{}', "{a:1}",
                                  '{"a":NaN}', '{"a" 1}', '["a"', '{"offres":[,]}', '{"a":"\n"}'])
def test_invalid_json_is_malformed(body):
    assert split_batch(body) == (False, None, None)


@pytest.mark.parametrize("body, keyword, offers", [
    ("{}", None, None), (" [1] ", None, None), ('{"offres": null}', None, None), ('{"offres": {"a": 1}}', None, None),
    ('{"offres": []}', None, []), ('{"offres": [ 2.50 , null ], "meta": {"keyword": "é"}}\n', "é", [("2.50", None), ("null", None)]),
    ('{"meta": {"keyword": 5}, "offres": 1, "offres": [{"url": "a", "url": "b"}]}', "5",
     [('{"url": "a", "url": "b"}', '{"url": "b"}')]),
])
def test_offers_keep_their_text(body, keyword, offers):
    assert split_batch(body) == (True, keyword, offers)


def random_value(rng, depth=0):
    """JSON text with odd white space, long numbers and repeated keys."""
    gap = rng.choice(["", " ", "\n\t"])
    kind = rng.randrange(9 if depth < 4 else 5)
    if kind < 5:
        return gap + rng.choice(["1", "-0.5e+3", "9" * 400, '"é\\n\\u00e9\\\\"', '"' + "x" * rng.randrange(30) + '"', "true", "null", '"]}"']) + gap
    inner = [random_value(rng, depth + 1) for _ in range(rng.randrange(4))]
    return f"{gap}[{','.join(inner)}]{gap}" if kind < 7 else gap + "{" + ",".join(f'"{rng.choice("abc")}"{gap}:{v}' for v in inner) + "}"


def in_chunks(text, size):
    return (text[i:i + size] for i in range(0, len(text), size))


def test_files_are_read_alike_in_chunks_of_any_size():
    rng = random.Random(6)
    for _ in range(300):
        offers = [random_value(rng).strip() for _ in range(rng.randrange(5))]
        body = '{"meta": {"keyword": "k"}, "offres": [' + ", ".join(offers) + "]}"
        if rng.random() < 0.4:  # damaged somewhere
            at = rng.randrange(len(body))
            body = body[:at] + rng.choice(["", "}", '"', ",", "1", "\x01"]) + body[at + 1:]
        try:
            json.loads(body, parse_int=str, parse_constant=lambda _: int(""))
            valid = True
        except ValueError:
            valid = False
        whole = split_batch(body)
        assert whole[0] == valid, body
        for size in (1, 3, 17):
            reader = BatchReader(in_chunks(body, size))
            try:
                found = [offer.text for number, offer in reader.offers()]
                assert valid and found == [o.text for o in whole[2] or []]
            except ValueError:
                assert not valid


@pytest.mark.parametrize("value", ["7" * 5000, "[" * 30_000 + "]" * 30_000, "1." + "0" * 5000, '{"a": 1, "a": 2}'])
def test_offers_with_huge_values_are_kept(spark, value):
    offer = f'{{"url": "u", "titre": 5, "extra": {value}}}'
    (row,) = read_offer_batches(files(spark, [f'{{"offres": [{offer}]}}'])).collect()
    assert (row.url, row.titre, row.record_text) == ("u", "5", offer)


def test_a_file_larger_than_memory_is_read_in_pieces():
    offer = '{"url": "u", "description": "' + "x" * 10_000 + '"}'

    def chunks():
        yield '{"offres": [' + offer
        yield from (", " + offer for _ in range(20_000))  # 200 MB
        yield "]}"

    tracemalloc.start()
    try:
        assert sum(1 for _ in BatchReader(chunks()).offers()) == 20_001
        assert tracemalloc.get_traced_memory()[1] < 4 << 20
    finally:
        tracemalloc.stop()


def test_landed_files_are_streamed_as_they_are_read_whole(spark, sf0001, scratch):
    made = [(r.file_name, r.body) for r in tables.batch_files(spark, sf0001).limit(60).collect()]
    made += [(NAME.format(1), '{"offres": [{"url": "gone"}], "meta": {"keyword": "é"}, "offres": [{"url": "a"}, {"url": "b"}]}'),
             ("offres_tech_n_développeur_20260101_0600.json", '{"offres": [{"url": "c"}, {"url": '), (NAME.format(2), '{"offres": []}')]
    for name, body in made:
        with open(f"{scratch}/{name}", "w", encoding="utf-8") as out:
            out.write(body)
    columns = ["file_name", "pos", "keyword", "url", "titre", "scraped_at_text", "record_text"]
    for held in (1 << 26, 0):  # kept in memory until the end is seen, or read twice
        found = stream_landed_offers(spark, f"file://{scratch}", held_chars=held)
        want = parse_batch_files(read_landing_folder(spark, scratch))
        assert sorted(map(str, unnest_offers(readable_batches(want)).select(*columns).collect())) == \
            sorted(map(str, found.where("pos IS NOT NULL").select(*columns).collect()))
        status = found.where("pos IS NULL").select("file_name", "is_json", "n_offers").collect()
        assert sorted(map(tuple, status)) == sorted((r.file_name, r.is_json, len(r.offres or [])) for r in want.collect())


def test_offers_are_read_unchanged(spark):
    offer = '{"url":"u1", "prix": 12345678901234567890.12345678901234567890, "b":2.50,\t"a":1e2, "url":"u2"}'
    parsed = files(spark, [f'{{"offres":[{offer}]}}', '{"offres":[]} x'])
    (row,) = read_offer_batches(parsed).collect()
    assert (row.record_text, row.url) == (offer, "u2")
    assert [r.file_name for r in malformed_batches(parse_batch_files(parsed)).collect()] == [NAME.format(1)]


def test_a_very_large_batch_file_is_read_whole(spark):
    offer = '{"url":"u","description":"' + "x" * (1 << 20) + '"}'
    valid, _, offers = split_batch('{"offres":[' + ",".join([offer] * 200) + "]}")
    assert valid and offers == [(offer, None)] * 200
    found = read_offer_batches(files(spark, ['{"offres":[' + ",".join([offer] * 20) + "]}"]))
    assert tuple(found.agg(F.count("url"), F.sum(F.length("record_text"))).first()) == (20, 20 * len(offer))


def test_skill_counts_set_malformed_files_aside(spark, scratch):
    folder = f"{scratch}/landed"
    for i, body in enumerate(['{"offres":[{"url":"a","description":"java"}]}', "{"]):
        spark.createDataFrame([(body,)], "value string").coalesce(1).write.text(f"{scratch}/{i}")
        tables._hadoop_path(spark, folder)[0].mkdirs(tables._hadoop_path(spark, folder)[1])
        system, source = tables._hadoop_path(spark, f"{scratch}/{i}")
        (part,) = system.globStatus(spark._jvm.org.apache.hadoop.fs.Path(source, "part-*"))
        system.rename(part.getPath(), tables._hadoop_path(spark, f"{folder}/{NAME.format(i)}")[1])
    counts = landing.stream_skill_counts(spark, folder, f"{scratch}/state")
    assert counts.where("urls = 1").count() >= 1
    aside = spark.read.parquet(f"{scratch}/state/quarantine_files")
    assert [r.file_name for r in aside.collect()] == [NAME.format(1)]


def raw_rows(spark, rows):
    made = [(i, dt.datetime(2026, 4, 1, hour), dt.datetime(2026, 3, 1, hour), "s",
             json.dumps({"url": url, "titre": title, "scraped_at": f"2026-03-01T{hour:02}:00:00"}))
            for i, hour, url, title in rows]
    return spark.createDataFrame(made, "id bigint, loaded_at timestamp, scraped_at timestamp, source string, raw_json string")


def test_incremental_silver_takes_rows_of_the_same_day(spark, sf0001, scratch):
    aliases = tables.city_aliases(spark, sf0001)
    rows = [(1, 6, "a", "old"), (2, 6, "b", "b"), (3, 18, "a", "new"), (4, 18, "c", "c")]

    def run(n):
        found = history.incremental_silver(raw_rows(spark, rows[:n]), aliases, scratch, "2026-04-01T03:00:00Z")
        return sorted((r.url, r.job_id) for r in found.collect())

    assert run(0) == []
    assert run(2) == run(2) == [("a", 1), ("b", 2)]
    assert run(4) == run(4) == [("a", 3), ("b", 2), ("c", 4)]
    whole = silver.build_silver(raw_rows(spark, rows), aliases)
    assert run(4) == sorted((r.url, r.job_id) for r in whole.collect())


def test_a_failed_refresh_leaves_the_layers_readable(spark, sf0001, scratch, monkeypatch):
    aliases, rows = tables.city_aliases(spark, sf0001), [(1, 6, "a", "java"), (2, 6, "b", "b")]
    with pytest.raises(FileNotFoundError):
        silver_reports.stored_layers(spark, scratch)
    silver_reports.refresh_layers(raw_rows(spark, rows[:1]), aliases, scratch)
    with monkeypatch.context() as broken:
        broken.setattr(silver_reports, "build_gold_skills", lambda silver: silver.select(F.raise_error(F.lit("lost"))))
        with pytest.raises(PySparkException):
            silver_reports.refresh_layers(raw_rows(spark, rows), aliases, scratch)
    assert silver_reports.stored_layers(spark, scratch)["silver"].count() == 1
    silver_reports.refresh_layers(raw_rows(spark, rows), aliases, scratch)
    assert silver_reports.stored_layers(spark, scratch)["gold_jobs"].count() == 2


def test_reports_that_read_postings_once_scan_them_once(spark, sf0001):
    plan = dashboards.contract_mix_job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("raw_jobs.parquet") == 1


def test_bronze_view_has_null_for_openings_that_are_no_number(spark):
    # Made-up records, the last one cut short.
    records = ['{"nb_postes": "2 postes"}', '{"nb_postes": "2.5"}', '{"nb_postes": ""}', '{"nb_postes": 4}', '{"nb_postes"']
    rows = spark.createDataFrame([(i, None, None, "s", r) for i, r in enumerate(records)],
                                 "id bigint, loaded_at timestamp, scraped_at timestamp, source string, raw_json string")
    view = silver.bronze_view(rows)
    assert len(view.columns) == 18
    assert [r.nb_postes for r in view.orderBy("job_id").select("nb_postes").collect()] == [None, 3, None, 4, None]


def test_digits_and_accents_of_all_scripts(spark):
    text = spark.range(1).select(ascii_digits(F.lit("٨٠٠٠ dh १२")), company_norm(F.lit("Ḿéga Å"))).first()
    assert tuple(text) == ("8000 dh 12", "mega a")


def test_components_of_a_long_chain(spark):
    nodes = spark.range(600).withColumnRenamed("id", "node")
    edges = nodes.where("node % 200 != 0").select(F.col("node").alias("src"), (F.col("node") - 1).alias("dst"))
    found = connected_components(nodes, edges).groupBy("component").count()
    assert sorted(map(tuple, found.collect())) == [(0, 200), (200, 200), (400, 200)]


def test_reconcile_finds_missing_and_stale_offers(spark):
    def offer(url, hour):
        return json.dumps({"url": url, "scraped_at": f"2026-03-01T{hour:02}:00:00"})

    landed = read_offer_batches(files(spark, ['{"offres":[' + ",".join([
        offer("a", 5), offer("a", 7), offer("b", 9), offer("c", 6), offer("", 6), '{"url": "e", "scraped_at": "hier"}']) + "]}"]))
    raw = raw_rows(spark, [(1, 6, "a", "x"), (2, 6, "c", "x"), (3, 6, "d", "x"), (4, 6, "e", "x"), (5, 6, None, "x")])
    found = {r.url: (r.status, r.landed_copies, r.raw_rows) for r in batches.reconcile_landed_with_raw(landed, raw).collect()}
    assert found == {"a": ("stale", 2, 1), "b": ("missing", 1, 0), "c": ("current", 1, 1), "d": ("raw_only", 0, 1),
                     "e": ("current", 1, 1)}


def test_salary_trend_counts_postings_with_and_without_salary(spark):
    day = dt.date(2026, 3, 9)
    rows = [("java sql", day, "salaire 9000 DH"), ("java", day, "salaire 7000 DH"), ("java", day, None), ("sql", None, "5000 DH"),
            (None, day, "5000 DH"), ("docker", day, "")]
    silver_full = spark.createDataFrame(rows, f"description string, date_publication date, raw_{silver_reports.FULL_TEXT} string")
    found = silver_reports.salary_trend_by_skill(silver_full, ("java", "sql", "docker")).collect()
    month = dt.date(2026, 3, 1)
    assert sorted(map(tuple, found)) == [(month, "java", 3, 2, 7000), (month, "sql", 1, 1, 9000)]
