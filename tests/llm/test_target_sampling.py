"""Drawing documents like a target against a plain calculation, on texts made up for the tests."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from joblake.llm import target_sampling

SCHEMA = "doc_id bigint, text string, score string, rank string, eligible string"


def features(text, max_words):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return len(words), [" ".join(words[i:i + n]) for n in range(1, max_words + 1) for i in range(len(words) - n + 1)]


def plain(docs, target, max_words, buckets, share):
    def bucket(x):
        return zlib.crc32(x.encode()) % buckets

    own = [(i, *features(t, max_words)) for i, t in docs]
    s, t = (Counter(bucket(x) for f in some for x in f) for some in ([f for *_, f in own], [features(x, max_words)[1] for x in target]))
    big_s, big_t = sum(s.values()), sum(t.values())
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (big_s + buckets) / ((s[b] + 1) * (big_t + buckets)))) for b in range(buckets)}
    rows = []
    for i, n, f in own:
        weight = sum(gain[bucket(x)] for x in f) // len(f) if f else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        rows.append((i, n, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    able = sorted((r for r in rows if r[1] >= 20), key=lambda r: (-r[4], r[0]))
    rank = {r[0]: k + 1 for k, r in enumerate(able[:len(able) * share // 100])}
    return {(i, n, w, score, rank.get(i)) for i, _, n, w, score in rows}


@pytest.mark.parametrize("max_words, buckets, share", [(1, 10_000, 10), (3, 50, 50), (2, 100_000, 100)])
def test_draws_match_a_plain_calculation(spark, monkeypatch, max_words, buckets, share):
    monkeypatch.setattr(target_sampling, "_SECTION_CHARS", 60)
    rng = random.Random(14)
    vocabulary = ["".join(rng.choices("aeinorstÉ日X'", k=rng.randint(1, 6))) for _ in range(200)]
    docs = [None, "", "...", "a", "Same words here. " * 10, "Same words here. " * 10, "word\n" * 300]
    docs = list(enumerate(docs + [" ".join(rng.choices(vocabulary, k=rng.randint(1, 80))) for _ in range(300)]))
    target = [None, "", *(" ".join(rng.choices(vocabulary[:50], k=40)) for _ in range(20))]
    frame = spark.createDataFrame([(*d, "", "", "") for d in docs], SCHEMA).repartition(3)
    found = target_sampling.draw_documents(frame, spark.createDataFrame([(x,) for x in target], "text string"), max_words, buckets,
                                           share_percent=share)
    assert {tuple(r) for r in found.collect()} == plain(docs, target, max_words, buckets, share)


def test_equal_scores_are_ranked_by_id(spark):
    rows = spark.range(100).select((99 - F.col("id")).alias("doc_id"), F.lit(1).alias("n_features"), (F.col("id") % 3).alias("score"),
                                   (F.col("id") != 2).alias("eligible"))
    found = {r.doc_id: r["rank"] for r in target_sampling.ranked(rows, 50).collect()}
    order = sorted((i for i in range(100) if i != 97), key=lambda i: (-((99 - i) % 3), i))
    assert found == {i: None for i in range(100)} | {i: k + 1 for k, i in enumerate(order[:49])}


def test_empty_tables_and_null_ids(spark):
    docs = spark.createDataFrame([(None, "word " * 30, "", "", ""), (1, "word " * 30, "", "", ""), (1, "word " * 30, "", "", "")], SCHEMA)
    none = spark.createDataFrame([], "text string")
    found = target_sampling.draw_documents(docs, none, share_percent=100).collect()
    assert sorted(r["rank"] for r in found) == [1, 2, 3]
    assert target_sampling.draw_documents(docs.limit(0), none).count() == 0
