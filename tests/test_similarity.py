"""Near duplicates and clusters on texts and names made up for the tests."""

import itertools
import re

from joblake.operators.graph import connected_components
from joblake.plans.similarity import company_name_clusters, near_duplicate_postings, repost_clusters

BASE = ("nous recherchons un ingenieur data pour construire des pipelines de donnees fiables et suivre la "
        "qualite des traitements chaque jour avec une equipe de dix personnes a casablanca")


def texts():
    words = BASE.split()
    out = {"a": BASE, "b": BASE, "c": " ".join(words[:-1] + ["rabat"]), "d": "texte court",
           "e": " ".join(reversed(words)), "f": None, "g": BASE.upper()}
    for i in range(8):
        w = list(words)
        w[3 + 2 * i] = f"mot{i}"
        out[f"v{i}"] = " ".join(w)
    return out


def shingles(t):
    w = re.findall(r"[^\W_]+", (t or "").lower())
    return {" ".join(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else set()


def silver(spark):
    rows = [(u, t, None) for u, t in texts().items()]
    return spark.createDataFrame(rows, "url string, raw_description_complete string, date_publication date")


def test_near_duplicates_match_brute_force(spark):
    sh = {u: shingles(t) for u, t in texts().items()}
    want = {}
    for a, b in itertools.combinations(sorted(u for u in sh if sh[u]), 2):
        j = len(sh[a] & sh[b]) / len(sh[a] | sh[b])
        if j >= 0.9:
            want[(a, b)] = j
    got = {(r.url_a, r.url_b): r.similarity for r in near_duplicate_postings(silver(spark)).collect()}
    assert set(want) <= set(got)
    for k, v in got.items():
        assert abs(len(sh[k[0]] & sh[k[1]]) / len(sh[k[0]] | sh[k[1]]) - v) < 1e-12 and v >= 0.7


def test_repost_clusters_are_components(spark):
    got = {r.url: (r.cluster_id, r.cluster_size) for r in repost_clusters(silver(spark)).collect()}
    assert got["a"] == got["b"] == got["g"] == got["c"]
    assert "d" not in got and "f" not in got and "e" not in got
    assert got["a"][0] == min(u for u in got if got[u][0] == got["a"][0])


def test_templated_texts_match_brute_force(spark):
    """Made-up notices from three templates, each with its own reference number, and texts that drift step by step."""
    import random

    from pyspark.sql import functions as F

    from joblake.operators.similarity import shingle_hashes, similar_groups, similar_pairs

    rng, found = random.Random(7), {}
    for t in range(3):
        words = [f"w{rng.randrange(400)}" for _ in range(70)]
        for i in range(60):
            found[f"t{t}-{i:03d}"] = " ".join(words[:30] + [f"ref{t}x{i}"] + words[30:])
    words = [f"d{i}" for i in range(60)]
    for i in range(40):
        words[i] = f"new{i}"
        found[f"drift-{i:03d}"] = " ".join(words)
    sh = {u: shingles(t) for u, t in found.items()}
    reps = spark.createDataFrame(list(found.items()), "rep string, text string").select(
        "rep", shingle_hashes(F.col("text")).alias("sh")).checkpoint()
    for threshold in (0.8, 0.9):
        want = {(a, b) for a, b in itertools.combinations(sorted(sh), 2)
                if len(sh[a] & sh[b]) >= threshold * len(sh[a] | sh[b])}
        assert {(r.a, r.b) for r in similar_pairs(reps, threshold).collect()} == want
        root = {u: u for u in sh}
        for _ in sh:
            before = dict(root)
            for a, b in want:
                root[a] = root[b] = min(root[a], root[b])
            if root == before:
                break
        assert {r.node: r.component for r in similar_groups(reps, threshold).collect()} == root


def test_connected_components(spark):
    nodes = spark.createDataFrame([(str(i),) for i in range(10)], "node string")
    edges = spark.createDataFrame([("1", "2"), ("2", "3"), ("5", "4"), ("7", "7")], "src string, dst string")
    got = {r.node: r.component for r in connected_components(nodes, edges).collect()}
    assert got["3"] == "1" and got["4"] == "4" and got["5"] == "4" and got["7"] == "7" and got["0"] == "0"


def test_company_name_clusters(spark):
    # Made-up employer names.
    names = ["Atlas Digital", "ATLAS DIGITAL SA", "Atlas Digitale", "Atlas Digitel", "Ocp", "OCP Group", "Noria",
             "Zellige Finance", "Zelige Finance", "Groupe Zellige Finance Maroc"]
    df = spark.createDataFrame([(n,) for n in names] + [("Atlas Digital",), (None,), ("",)], "entreprise string")
    got = {r.entreprise: (r.cluster_key, r.cluster_names, r.postings) for r in company_name_clusters(df).collect()}
    assert got["Atlas Digital"] == ("atlas digital", 4, 2)
    assert got["Atlas Digitel"][0] == "atlas digital"
    assert got["Zelige Finance"] == got["Zellige Finance"][:2] + (1,)
    assert got["Groupe Zellige Finance Maroc"][0] == "zelige finance"
    assert got["Ocp"] == ("ocp", 2, 1) and got["OCP Group"] == ("ocp", 2, 1)
    assert None not in got and "" not in got


def test_repost_cadence(spark):
    import datetime as dt

    from joblake.plans.similarity import repost_cadence
    clusters = spark.createDataFrame([("a", "a"), ("b", "a"), ("c", "a"), ("d", "a"), ("x", "x"), ("y", "x")],
                                     "url string, cluster_id string")
    d = dt.date
    silver_rows = spark.createDataFrame([("a", d(2026, 1, 1)), ("b", d(2026, 1, 8)), ("c", d(2026, 1, 8)),
                                         ("d", d(2026, 1, 22)), ("x", None), ("y", None)],
                                        "url string, date_publication date")
    got = {r.cluster_id: tuple(r)[1:] for r in repost_cadence(clusters, silver_rows).collect()}
    assert got == {"a": (4, 3, 7, 10.5, 14), "x": (2, 0, None, None, None)}


def test_employer_skill_profile(spark):
    from joblake.plans.similarity import employer_skill_profile
    # Made-up employers and teasers.
    rows = [("Atlas Digital", "Python et SQL", True), ("ATLAS DIGITAL SA", "SQL, Docker", True),
            ("Atlas Digitale", "Excel", False), ("Noria", None, False)]
    df = spark.createDataFrame(rows, "entreprise string, description string, is_tech_job boolean")
    got = {r.cluster_key: (r.postings, r.tech_share, r.top_skills) for r in employer_skill_profile(df).collect()}
    assert got["atlas digital"] == (3, 66.67, ["SQL", "Docker", "Excel", "Python", "R"])
    assert got["noria"] == (1, 0.0, [])
