"""Learned corpus operators: held-out accuracy and defined results for odd rows."""

import itertools
import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from joblake.llm import importance, language, toxicity

DOCS = "doc_id bigint, text string, lang string, score double"


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    return [spark.read.parquet(os.path.join(folder, f"{t}.parquet")) for t in ("documents", "labels")]


def test_word_likelihood_sums_all_segmentations():
    vocab = ["a", "ab", "b", "ba", "▁a", "▁ab"]
    rates = language._spread(np.array([[5.0], [3], [4], [2], [1], [6]]))
    chance = dict(zip(vocab, rates[:, 0]))
    pieces = language.Pieces(vocab)
    words = ["a", "abba", "xab", "ababab"]
    for word, got in zip(words, language.word_log_likelihoods(words, pieces, rates)[:, 0]):
        text, total = "▁" + word, 0.0
        for n in range(len(text)):
            for cuts in itertools.combinations(range(1, len(text)), n):
                parts = [text[a:b] for a, b in zip((0, *cuts), (*cuts, len(text)))]
                total += math.prod(chance.get(p, language.UNKNOWN if len(p) == 1 else 0.0) for p in parts)
        assert got == pytest.approx(math.log(total))


def test_long_words_are_scored_whole():
    vocab = ["a", "ab", "b", "ba", "▁a", "abababababababababab"]
    pieces, rates = language.Pieces(vocab), language._spread(np.array([[5.0, 1], [3, 1], [4, 9], [2, 1], [1, 2], [7, 1]]))
    for word in ("ab" * 45, "xab" * 3000, "é" * 500):
        text = "▁" + word
        for lang in range(2):
            chance = {p: math.log(r) for p, r in zip(vocab, rates[:, lang])}
            sums = [0.0]
            for end in range(1, len(text) + 1):
                ways = [sums[end - n] + chance.get(text[end - n:end], math.log(language.UNKNOWN) if n == 1 else -math.inf)
                        for n in range(1, min(end, 20) + 1)]
                sums.append(max(ways) + math.log(sum(math.exp(w - max(ways)) for w in ways)))
            assert language.word_log_likelihoods([word], pieces, rates)[0, lang] == pytest.approx(sums[-1])


def test_held_out_languages(tables):
    docs, _ = tables
    found = language.identify_languages(docs).join(docs.select("doc_id", "lang"), "doc_id").where("held_out")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] >= 0.99


def test_texts_without_letters_or_labels(spark):
    rows = [(1, None, "en", 0.0), (2, "", None, 0.0), (3, "12 + 3", "en", 0.0), (4, "the end " * 9, "en", 0.0), (4, "x" * 999, None, 0.0)]
    docs = spark.createDataFrame(rows, DOCS)
    found = language.identify_languages(docs).collect()
    assert len(found) == 5 and all(r.lang_pred == "und" and r.score == 0 for r in found if r.doc_id < 4)
    none = language.identify_languages(docs.withColumn("lang", F.lit(None).cast("string")))
    assert {r.lang_pred for r in none.collect()} == {"und"}
    assert language.identify_languages(docs.limit(0)).count() == 0


def test_held_out_toxicity(tables):
    docs, labels = tables
    found = toxicity.score_toxicity(docs, labels).join(labels, "doc_id").where("held_out")
    caught, wrong = found.agg(F.avg(F.when(F.col("toxic") == 1, F.col("predicted"))),
                              F.avg(F.when(F.col("toxic") == 0, F.col("predicted")))).first()
    assert caught >= 0.85 and wrong <= 0.01


def test_folding_and_exceptions():
    assert toxicity.fold("1d10t, ІDIOT！ S-c-u-m​") == " idiot idiot s c u m "
    lexicon = toxicity.Lexicon({" trash ": 2.0, " scum": 1.0}, [" trash can "])
    assert lexicon.weight(toxicity.fold("Trash! scumbags")) == 3.0
    assert lexicon.weight(toxicity.fold("the trash can")) == 0.0
    assert toxicity.density(lexicon, None) == toxicity.density(lexicon, "") == 0.0


def test_toxicity_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, None, 0.0), (2, "", None, 0.0), (2, "a", None, 0.0)], DOCS)
    labels = spark.createDataFrame([(1, None), (2, 1), (9, 0), (None, 1)], "doc_id bigint, toxic int")
    assert toxicity.score_toxicity(docs, labels).count() == 3
    assert toxicity.score_toxicity(docs, labels.limit(0)).where("score != 0").count() == 0
    assert toxicity.score_toxicity(docs.limit(0), labels).count() == 0


def test_held_out_quality(tables):
    docs, labels = tables
    found = importance.select_documents(docs, labels).join(labels, "doc_id").where("held_out")
    right = F.avg((F.col("selected") == (F.col("quality") == 1)).cast("int"))
    assert found.agg(right).first()[0] >= 0.95


@pytest.mark.parametrize("k", [1, 2, 37, 499, 500])
def test_kth_largest(spark, k):
    values = [math.tan(i) for i in range(490)] + [5.0] * 10
    rows = spark.createDataFrame([(v,) for v in values], "v double")
    least = sorted(values, reverse=True)[k - 1]
    assert importance.kth_largest(rows, "v", k, bins=7) == (least, sum(v > least for v in values))


def plain_buckets(text):
    hashes, found = [zlib.crc32(w) for w in (text or "").encode().split()], []
    for a, b in zip(hashes, hashes[1:]):
        mixed = ((a * int(importance._PAIR) + b) * int(importance._PAIR)) % 2 ** 64
        found.append((mixed >> 32) % importance.BUCKETS)
    return found + [h % importance.BUCKETS for h in hashes]


@pytest.mark.parametrize("k", [1, 40, 101, 104, None])
def test_selection_matches_a_plain_calculation(spark, k):
    rng = random.Random(17)
    words = ["".join(rng.choices("aeinorst", k=rng.randint(1, 6))) for _ in range(90)]
    texts = [None, "", " \n", *(" ".join(rng.choices(words[i % 3 * 20:], k=rng.randint(1, 60))) for i in range(100)), "", "Same text.", "Same text."]
    rows = [(i, t, None, 0.0) for i, t in enumerate(texts)]
    rows[-2:] = [(500, "Same text.", None, 0.0)] * 2
    quality = {i: int(i % 3 == 0) for i in range(3, 60)}
    found = importance.select_documents(spark.createDataFrame(rows, DOCS).repartition(4),
                                        spark.createDataFrame(list(quality.items()), "doc_id bigint, quality int"), k).collect()
    known = {i: q for i, q in quality.items() if zlib.crc32(str(i).encode()) % importance.FOLDS != importance.HELD_OUT_FOLD}
    raw, target = Counter(), Counter()
    for i, text, *_ in rows:
        raw.update(plain_buckets(text))
        target.update(plain_buckets(text) if known.get(i) == 1 else [])
    ratio = sum(target.values()) / sum(raw.values())
    for r in found:
        text = next(t for i, t, *_ in rows if i == r.doc_id)
        want = sum(math.log((target[b] + importance.SMOOTHING) / (raw[b] * ratio + importance.SMOOTHING)) for b in plain_buckets(text))
        assert r.log_weight == pytest.approx(want, abs=1e-9)
    k = round(len(rows) * sum(known.values()) / len(known)) if k is None else k
    real = {i: bool((t or "").split()) for i, t, *_ in rows}
    order = sorted(found, key=lambda r: (not real[r.doc_id], -r.draw, r.doc_id))
    assert sorted(r.doc_id for r in found if r.selected) == sorted(r.doc_id for r in order[:k])


def test_importance_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, None, 0.0), (2, "", None, 0.0), (2, "a b", None, 0.0)], DOCS)
    labels = spark.createDataFrame([(1, None), (2, 1), (9, 0)], "doc_id bigint, quality int")
    assert importance.select_documents(docs, labels, k=2).count() == 3
    assert importance.select_documents(docs, labels.limit(0)).where("selected").count() == 0
    assert importance.select_documents(docs.limit(0), labels).count() == 0
