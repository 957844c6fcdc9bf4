"""Single-value rules of the collector and the warehouse, on small rows built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from joblake.functions import rules as R
from joblake.functions.text import python_title_case, sql_title_case
from joblake.operators.cities import collector_city, join_city_region
from joblake.operators.skills import skill_hits
from joblake.plans.raw_reports import keyword_labels
from joblake.functions.text import bind_lower, matched_labels


def one(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(fn(F.col("x")).alias("y")).collect()]


def test_sql_title_case(spark):
    got = one(spark, ["dev FULL-stack (h/f)", "chef d'équipe", None, ""], sql_title_case)
    assert got == ["Dev Full-Stack (H/F)", "Chef D'équipe", None, ""]


def test_python_title_case(spark):
    assert one(spark, ["ain-sebaa (maroc)", "pl/sql"], python_title_case) == ["Ain-Sebaa (Maroc)", "Pl/Sql"]


def test_collector_city(spark):
    got = one(spark, ["CASA", "ain-sebaa (maroc)", "", None, " casa "], collector_city)
    assert got == ["Casablanca", "Ain-Sebaa (Maroc)", None, None, "Casablanca"]


def test_salary(spark):
    got = one(spark, ["12 000 MAD", "8000 dhs", "8000 à 12000 DH", "10.000 dirhams", "1 200 000 MAD",
                      "2025 Madrid", "900 MAD", "12 000,00 DH", None, ""], R.extract_salary_text)
    assert got == ["12 000 MAD", "8000 dh", "12000 DH", "10.000 dirham", "200 000 MAD", "2025 Mad",
                   None, None, None, None]


def test_tag_keywords(spark):
    pairs = keyword_labels()
    fn = lambda c: F.array_sort(F.coalesce(bind_lower(c, lambda t: matched_labels(t, pairs)),
                                           F.array().cast("array<string>")))
    got = one(spark, ["JavaScript, PL/SQL", "commercial", None], fn)
    assert got == [["Java", "Javascript", "Pl/Sql", "Sql"], ["Ia"], []]


def test_openings(spark):
    assert one(spark, ["3", "2 postes", "2.5", None, "-2.5"], R.to_whole_number) == [3, None, 3, None, -3]


def test_dates(spark):
    got = one(spark, ["05/04/2026", "31/02/2026", "2026-04-05", "5/4/2026", "05/04/26", None], R.parse_day_month_year)
    d = dt.date(2026, 4, 5)
    assert got == [d, None, None, d, None, None]


def test_contract(spark):
    got = one(spark, ["Stage puis CDI", "cdd 6 mois", "stage PFE", "FREELANCE", "en alternance", "interim",
                      "INTÉRIM", "Autre", "", None], R.classify_contract)
    assert got == ["CDI", "CDD", "Stage", "Freelance", "Alternance", "Intérim", "Intérim", "Autre", "", "Non précisé"]


def test_remote(spark):
    assert one(spark, ["Oui", "Hybride", "NON", "full remote", "oui "], R.flag_remote) == [True, True, False, None, None]


def test_experience(spark):
    values = ["De 3 à 5 ans", "1-2 ans", "6 a 10 ans", "11 à 20 ans", "Débutant", "Sans expérience",
              "Débutant, 1 à 2 ans", "Bac+5, 2 à 4 ans", "Bac+2-3, 5 à 7 ans", "Plus de 10 ans", "3 À 5 ANS"]
    lo = one(spark, values, R.experience_min_years)
    hi = one(spark, values, R.experience_max_years)
    assert list(zip(lo, hi)) == [(3, 5), (1, 2), (6, 10), (11, 20), (0, None), (0, None), (1, 2), (5, 4), (2, 3),
                                 (None, None), (None, None)]


def test_tech_flag(spark):
    df = spark.createDataFrame([("Telecom", None, None), ("Télécom", None, None), (None, "Python", None),
                                (None, None, "Python"), (None, None, None)], "s string, t string, d string")
    got = [r[0] for r in df.select(R.flag_tech_job(F.col("s"), F.col("t"), F.col("d"))).collect()]
    assert got == [True, False, True, False, False]


def test_experience_band(spark):
    got = one(spark, [2, 10, 11, 0, None], R.experience_band, "bigint")
    assert got == ["Junior (1-2 ans)", "Confirmé (6-10 ans)", "Expert (10+ ans)", "Débutant", "Non précisé"]


def test_city_join(spark):
    aliases = spark.createDataFrame([("casa", "Casablanca", "Casablanca-Settat"), ("Casa", "Casablanca", "Casablanca-Settat"),
                                     ("technopolis", "Rabat", "Rabat-Salé-Kénitra"), ("dakhla", "Dakhla", None),
                                     ("temara ", "Témara", "Rabat-Salé-Kénitra")], "alias string, city string, region string")
    rows = spark.createDataFrame([(1, "CASA"), (2, "technopolis"), (3, "Technopolis (Salé)"), (4, "ifrane"), (5, None),
                                  (6, "dakhla"), (7, "temara")], "id int, ville_raw string")
    got = {r.id: (r.ville, r.region) for r in join_city_region(rows, aliases).collect()}
    assert got == {1: ("Casablanca", "Casablanca-Settat"), 2: ("Rabat", "Rabat-Salé-Kénitra"),
                   3: ("Technopolis (Salé)", "Non précisé"), 4: ("Ifrane", "Non précisé"), 5: (None, "Non précisé"),
                   6: ("Dakhla", "Non précisé"), 7: ("Temara", "Non précisé")}


def test_city_join_rejects_conflicting_spellings(spark):
    aliases = spark.createDataFrame([("ain sebaa", "Casablanca", "X"), ("Ain Sebaa", "Berrechid", "X")],
                                    "alias string, city string, region string")
    rows = spark.createDataFrame([(1, "ain sebaa")], "id int, ville_raw string")
    with pytest.raises(ValueError):
        join_city_region(rows, aliases)


@pytest.mark.parametrize("mode,text,expected", [
    ("substring", "JavaScript", ["Java", "JavaScript", "R"]),
    ("substring", "Django", ["Go", "Django"]),
    ("substring", "excellent digital", ["Git", "Excel"]),
    ("substring", "C++ et C#", ["C++", "C#"]),
    ("substring", "sql SQL", ["SQL"]),
    ("substring", "", []),
    ("token", "R, Python", ["Python", "R"]),
    ("token", "JavaScript et React", ["JavaScript", "React"]),
    ("token", "Django", ["Django"]),
    ("token", "C++, Go.", ["C++", "Go"]),
])
def test_skill_matching(spark, mode, text, expected):
    got = one(spark, [text], lambda c: skill_hits(c, mode=mode))[0]
    assert sorted(got) == sorted(expected)


def test_read_city_seed_csv(spark, scratch):
    path = f"{scratch}/villes.csv"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("ville_raw,ville_normalisee,region\ncasa,Casablanca,Casablanca-Settat\nsalé,Salé,Rabat-Salé-Kénitra\n")
    from joblake.sources.tables import read_city_seed
    rows = spark.createDataFrame([(1, "Salé "), (2, "CASA")], "id int, ville_raw string")
    got = {r.id: r.ville for r in join_city_region(rows, read_city_seed(spark, path)).collect()}
    assert got == {1: "Salé", 2: "Casablanca"}
