"""Benchmark passages against a plain search for every window, on texts made up for the tests."""

import random

import pytest

from joblake.llm import decontamination

DOCS = "doc_id bigint, text string, items string, n_words string"
ITEMS = "item_id bigint, text string, extra string"


def words(text):
    return "".join(c.lower() if c.isascii() and c.isalnum() else " " if c.isascii() else c for c in text or "").split(" ")


def plain(text, items, window):
    own = [w for w in words(text) if w]
    hit, found = set(), set()
    for item, item_text in items:
        all_ = [w for w in words(item_text) if w]
        for run in {tuple(all_[i:i + window]) for i in range(max(1, len(all_) - window + 1))} - {()}:
            for at in range(len(own) - len(run) + 1):
                if tuple(own[at:at + len(run)]) == run:
                    hit |= set(range(at, at + len(run)))
                    found.add("" if item is None else str(item))
    return len(own), len(hit), sorted(found)


@pytest.fixture(scope="module")
def made():
    rng = random.Random(13)
    vocabulary = ["one", "two", "Three", "été", "ÉTÉ", "x1", "the", "the", "the", "日本"]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.randint(3, 25)))) for i in range(60)]
    items += [(None, "a null id with its own words"), (3, "item three twice over"), (70, "Short"), (71, "two words"), (72, None),
              (73, " !? "), (74, items[0][1]), (75, "the " * 30)]
    texts = [None, "", "...", "Short", "short of two-words", "the " * 40, "item THREE twice, over? a null id with its own words"]
    for _ in range(80):
        parts = [" ".join(rng.choices(vocabulary, k=rng.randint(0, 30)))]
        for _ in range(rng.randint(0, 3)):
            item = (rng.choice(items)[1] or "").split()
            start = rng.randint(0, len(item))
            parts += [",\n".join(item[start:start + rng.randint(1, 20)]).upper(), " ".join(rng.choices(vocabulary, k=5))]
        texts.append(" ".join(parts))
    return texts, items


@pytest.mark.parametrize("window, block_windows", [(10, 100_000), (4, 100_000), (1, 40), (6, 100)])
def test_passages_match_a_plain_search(spark, made, monkeypatch, window, block_windows):
    monkeypatch.setattr(decontamination, "_PAIRS", 50)
    texts, items = made
    docs = spark.createDataFrame([(i, t, "", "") for i, t in enumerate(texts)], DOCS).repartition(3)
    found = decontamination.find_benchmark_passages(
        docs, spark.createDataFrame([(*x, "") for x in items], ITEMS), window, block_windows).collect()
    assert len(found) == len(texts)
    for r in found:
        assert (r.n_words, r.n_hit, r["items"]) == plain(texts[r.doc_id], items, window)
        assert len({i for p in r.passages for i in range(p.start, p.end)}) == r.n_hit


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b", "", ""), (1, "a b", "", ""), (None, None, "", "")], DOCS), spark.createDataFrame([], ITEMS)
    found = decontamination.find_benchmark_passages(docs, items).collect()
    assert sorted((r.n_words, r.n_hit, r["items"]) for r in found) == [(0, 0, []), (2, 0, []), (2, 0, [])]
    assert decontamination.find_benchmark_passages(docs.limit(0), items).count() == 0
