"""Posting history on rows built here, including a url that spans many partitions."""

import datetime as dt

from joblake.plans.history import build_history, merge_history


def rows(spark, data):
    return spark.createDataFrame(
        [(u, ts, i, (t, "E", None, "CDI", None)) for u, ts, i, t in data],
        "url string, scraped_at timestamp, id bigint, "
        "t struct<titre:string, entreprise:string, ville:string, type_contrat:string, description:string>")


def brute(data):
    out = {}
    by = {}
    for u, ts, i, t in data:
        by.setdefault(u, []).append((ts, i, t))
    for u, seq in by.items():
        seq.sort()
        versions = []
        for ts, i, t in seq:
            if not versions or versions[-1][1] != t:
                versions.append((ts, t))
        for n, (ts, t) in enumerate(versions, 1):
            nxt = versions[n][0] if n < len(versions) else None
            out[(u, n)] = (ts, nxt, nxt is None, t)
    return out


def got(df):
    return {(r.url, r.version_no): (r.valid_from, r.valid_to, r.is_current, r.titre) for r in df.collect()}


def make_data():
    base = dt.datetime(2026, 1, 1)
    data = []
    # A hot url: many rows, ties on time, content flipping back and forth.
    for k in range(300):
        data.append(("hot", base + dt.timedelta(hours=k // 3), k, "A" if (k // 7) % 3 else "B"))
    for j in range(40):
        data.append((f"u{j:02d}", base + dt.timedelta(days=j % 5), 1000 + j, None if j % 4 == 0 else "X"))
        data.append((f"u{j:02d}", base + dt.timedelta(days=j % 5), 2000 + j, "Y"))
    return data


def test_history_matches_brute_force_for_any_partitioning(spark):
    data = make_data()
    want = brute(data)
    for n in (1, 3, 16):
        assert got(build_history(rows(spark, data), n)) == want


def test_merge_with_late_rows_equals_rebuild(spark):
    data = make_data()
    cut = 250
    early = [r for r in data if r[2] % 5 or r[2] < cut]
    late = [r for r in data if r not in early]
    stored = build_history(rows(spark, early), 4)
    merged = merge_history(stored, rows(spark, data), rows(spark, late))
    assert got(merged) == brute(data)
