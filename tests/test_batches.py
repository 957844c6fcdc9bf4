"""Merging landed batches and loading them, on files written here."""

import json

from joblake.plans import batches as B
from joblake.sources.batches import parse_batch_files, read_landing_folder, readable_batches, unnest_offers


def envelope(urls, ts="2026-04-01T06:00:00+00:00"):
    return json.dumps({"meta": {"keyword": "data"}, "offres": [{"url": u, "scraped_at": ts} for u in urls]})


def files_df(spark, rows):
    return spark.createDataFrame(rows, "file_name string, landed_at timestamp, body string")


def test_merge_example(spark):
    files = files_df(spark, [("offres_tech_n_data_20260101_0600.json", None, envelope(["a", "b", "a"])),
                             ("offres_tech_n_data_20260102_0600.json", None, envelope(["b", "c", None, ""])),
                             ("offres_tech_n_data_20260103_0600.json", None, envelope([])),
                             ("offres_tech_n_data_20260104_0600.json", None, '{"meta": {"keyword": "x"}, "offres": [{'),
                             ("notes.txt", None, "not a batch")])
    parsed = parse_batch_files(files)
    merged = B.merge_offers(unnest_offers(readable_batches(parsed)))
    kept = {(r.url, r.file_name[-18:-10], r.pos) for r in merged.collect()}
    assert kept == {("a", "20260101", 0), ("b", "20260101", 1), ("c", "20260102", 1)}
    report = {r.file_name[-18:-10]: (r.records_read, r.new_urls) for r in B.merge_file_report(parsed, merged).collect()}
    assert report == {"20260101": (3, 2), "20260102": (4, 1), "20260103": (0, 0)}
    s = B.merge_summary(B.merge_file_report(parsed, merged)).first()
    assert (s.total_brut, s.total_uniques, s.doublons_retires, len(s.fichiers_sources)) == (7, 3, 4, 3)
    status = {r.file_name: r.status for r in B.validate_batch_files(parsed).collect()}
    assert status["notes.txt"] == "ignored" and status["offres_tech_n_data_20260104_0600.json"] == "malformed"


def test_load_twice(spark, scratch):
    raw_path = f"{scratch}/raw"
    spark.createDataFrame([(10, None, None, "s", "{}")],
                          "id bigint, loaded_at timestamp, scraped_at timestamp, source string, raw_json string") \
        .write.parquet(raw_path)
    body = json.dumps({"meta": {}, "offres": [
        {"url": "a", "scraped_at": "2026-04-01T06:00:00+00:00"}, {"url": "b"},
        {"url": "c", "scraped_at": "hier 06h12", "source": "x"}]})
    merged = B.merge_offers(unnest_offers(readable_batches(parse_batch_files(
        files_df(spark, [("offres_tech_n_k_20260401_0600.json", None, body)])))))
    appended, rejected = B.load_snapshot(merged, raw_path, f"{scratch}/run1")
    rep = B.load_report(appended, rejected, raw_path).first()
    assert (rep.inserted, rep.rejected, rep.total_after) == (2, 1, 3)
    rows = {r.url: (r.id, r.source) for r in appended.collect()}
    assert rows["a"][0] > 10 and rows["b"][0] > rows["a"][0] and rows["b"][1] == "emplois.example"
    appended2, rejected2 = B.load_snapshot(merged, raw_path, f"{scratch}/run2")
    assert B.load_report(appended2, rejected2, raw_path).first().total_after == 5
    ids = [r.id for r in spark.read.parquet(raw_path).collect()]
    assert len(ids) == len(set(ids))


def test_landing_folder_reader(spark, scratch):
    import os
    folder = os.path.join(scratch, "landing")
    os.makedirs(folder)
    with open(os.path.join(folder, "offres_tech_n_développeur_20260101_0600.json"), "w", encoding="utf-8") as fh:
        fh.write(envelope(["a"]))
    with open(os.path.join(folder, "notes.txt"), "w") as fh:
        fh.write("x")
    got = read_landing_folder(spark, folder).collect()
    assert [r.file_name for r in got] == ["offres_tech_n_développeur_20260101_0600.json"]
    empty = os.path.join(scratch, "empty")
    os.makedirs(empty)
    assert read_landing_folder(spark, empty).count() == 0


def test_late_files(spark):
    import datetime as dt
    files = files_df(spark, [("offres_tech_n00_data_science_20260101_0600.json", dt.datetime(2026, 1, 2, 7, 0), "{}"),
                             ("offres_tech_n00_data_20261301_0600.json", dt.datetime(2026, 1, 2), "{}"),
                             ("other.json", dt.datetime(2026, 1, 2), "{}")])
    got = [(r.file_name, r.delay_hours, r.is_late) for r in B.late_batch_files(files).collect()]
    assert got == [("offres_tech_n00_data_science_20260101_0600.json", 25.0, True)]


def test_loaded_records_keep_key_order(spark, scratch):
    raw_path = f"{scratch}/raw"
    spark.createDataFrame([], "id bigint, loaded_at timestamp, scraped_at timestamp, source string, raw_json string") \
        .write.parquet(raw_path)
    body = '{"meta": {}, "offres": [{"url": "a", "zeta": 1, "alpha": "x", "source": null}]}'
    merged = B.merge_offers(unnest_offers(readable_batches(parse_batch_files(
        files_df(spark, [("offres_tech_n_k_20260401_0600.json", None, body)])))))
    appended, _ = B.load_snapshot(merged, raw_path, f"{scratch}/run")
    row = spark.read.parquet(raw_path).first()
    assert row.raw_json == '{"url": "a", "zeta": 1, "alpha": "x", "source": null}' and row.source is None
