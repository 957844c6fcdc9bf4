"""Toxicity scores from a weighted lexicon, matched with Aho-Corasick in folded texts.

Folding lower-cases a text, maps letters that look like Latin ones and digits or signs that stand for letters to
those letters, and turns other marks into spaces. The lexicon is learned from labelled documents: whole words, and beginnings of
words (so that inflected forms match), which occur in toxic documents far more often than chance allows. A term's weight
is the logarithm of its odds. Longer terms that start with a lexicon term but are typical of clean documents are
exceptions, as are phrases given by the caller: where one matches, the term inside it doesn't count.

A text's weights are added up and divided by its number of words; a logistic curve fitted to the labelled documents makes that
a score from 0 to 1. Null and empty texts have no matches and get the score of a text without any. If no
toxic document is labelled, all scores are 0. Repeated rows each get a result.
"""

from __future__ import annotations

import math
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from joblake.llm.common import documents, in_fold, prepare_workers, text_slices
from joblake.sources.tables import materialize, read_table

#: About so many labelled documents are learned from.
TRAIN_DOCUMENTS = 20_000
MIN_STEM, MAX_STEM = 4, 12
FOLDS, HELD_OUT_FOLD = 5, 0

#: Letters of other scripts that look like Latin ones, and what they look like.
LOOKALIKES = ("абвгдеёзіїјкмнопрстухцшѕһԁԛԝɡαβγεικνορτυχωı", "abbrdeeeiijkmhonpctyxuwshdqwgabyeiknoptuxwi")
#: Digits and signs written for letters.
SUBSTITUTES = ("013457@$", "oieastas")


def _folding() -> dict[int, str]:
    table = {i: " " for i in range(128) if not chr(i).isalnum()}
    table |= {i: "" for i in (0xAD, 0x200B, 0x200C, 0x200D, 0x2060, 0xFEFF)}  # invisible
    for seen, meant in (LOOKALIKES, SUBSTITUTES):
        table |= {ord(a): b for a, b in zip(seen, meant, strict=True)}
    for i in range(0xFF01, 0xFF5F):  # full-width forms
        table[i] = table.get(i - 0xFEE0, chr(i - 0xFEE0))
    return table


_FOLD = _folding()


def fold(text: str | None) -> str:
    """The folded words, each between single spaces."""
    if text and not text.isascii():
        text = unicodedata.normalize("NFC", text)
    return f" {' '.join((text or '').lower().translate(_FOLD).split())} "


class Lexicon:
    """Terms and their weights; exceptions weigh nothing but hide shorter terms that start inside them."""

    def __init__(self, weights: dict[str, float], exceptions: Iterable[str] = ()):
        import ahocorasick

        self.automaton = ahocorasick.Automaton()
        for term, weight in weights.items():
            self.automaton.add_word(term, (len(term), weight))
        for phrase in exceptions:
            self.automaton.add_word(phrase, (len(phrase), 0.0))
        self.automaton.make_automaton()

    def weight(self, folded: str) -> float:
        """Of the terms in a folded text; where several start at a place, the longest counts."""
        if not len(self.automaton):
            return 0.0
        found: dict[int, tuple[int, float]] = {}
        for end, match in self.automaton.iter(folded):
            start = end - match[0]
            if match > found.get(start, (0, 0.0)):
                found[start] = match
        total, hidden = 0.0, -1
        for start in sorted(found):
            length, weight = found[start]
            if weight == 0.0:
                hidden = max(hidden, start + length - 1)
            elif start >= hidden:
                total += weight
        return total


def density(lexicon: Lexicon, text: str | None) -> float:
    """Weight per word, on a logarithmic scale."""
    folded = fold(text)
    return math.log1p(1000 * lexicon.weight(folded) / max(1, folded.count(" ") - 1))


def _words_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct folded words by text, with the smallest hash of its five-word runs, which near copies mostly share."""
    import xxhash

    for part in text_slices(batches):
        prints, words = [], []
        for text in part.column("text").to_pylist():
            own = fold(text).split()
            runs = map(" ".join, zip(*(own[i:] for i in range(5)))) if len(own) > 5 else [" ".join(own)]
            prints.append(min(map(xxhash.xxh64_intdigest, runs)) >> 1)
            words.append(sorted(set(own)))
        yield pa.RecordBatch.from_arrays([pa.array(prints, pa.int64()), part.column("toxic").cast(pa.int32()),
                                          pa.array(words, pa.list_(pa.string()))], ["print", "toxic", "words"])


def _most_telling(terms: dict[str, tuple[float, int]]) -> dict[str, float]:
    """Weights of the terms that remain, from (weight, toxic documents) by term.

    A term gives way to a longer one found in most of its toxic documents, and then to the shortest that remains.
    """
    longer: dict[str, int] = {}
    for term, (_, n) in terms.items():
        for end in range(MIN_STEM + 1, len(term)):
            longer[term[:end]] = max(longer.get(term[:end], 0), n)
    left = {term: weight for term, (weight, n) in terms.items() if longer.get(term, 0) < 0.8 * n}
    return {term: w for term, w in left.items() if not any(term[:n] in left for n in range(MIN_STEM + 1, len(term)))}


def learn_terms(labelled: DataFrame) -> tuple[dict[str, float], list[str]]:
    """(weights by term, exceptions) from (text, toxic). Of near copies, one document counts."""
    texts = materialize(labelled.mapInArrow(_words_of, "print bigint, toxic int, words array<string>")
                        .dropDuplicates(["print", "toxic"]))
    n_toxic, n_clean = texts.agg(F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") == 0)).first()
    if not n_toxic or not n_clean:
        return {}, []
    words = texts.select("toxic", F.explode("words").alias("word")).groupBy("word").agg(
        F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c"))
    lengths = F.sequence(F.lit(MIN_STEM), F.least(F.length("word"), F.lit(MAX_STEM)))
    stems = F.when(F.length("word") >= MIN_STEM, F.transform(
        lengths, lambda n: F.concat(F.lit(" "), F.substring("word", F.lit(1), n)))).otherwise(F.array().cast("array<string>"))
    whole = F.array(F.concat(F.lit(" "), "word", F.lit(" ")))
    terms = materialize(words.select(F.explode(F.concat(whole, stems)).alias("term"), "t", "c").groupBy("term").agg(
        F.sum("t").alias("t"), F.sum("c").alias("c")))
    share, t, c = n_toxic / (n_toxic + n_clean), F.col("t"), F.col("c")
    n_terms = max(terms.count(), 2)

    def surprise(hits, chance):  # log-likelihood ratio of the term's share against that of any term
        return F.when(hits > 0, hits * F.log(hits / ((t + c) * chance))).otherwise(0.0)

    telling = terms.where(surprise(t, share) + surprise(c, 1 - share) > math.log(n_terms) + 1)
    odds = F.log((t + 0.5) / (n_toxic + 1)) - F.log((c + 0.5) / (n_clean + 1))
    toxic = telling.where(t > 4 * c)
    weights = _most_telling({r[0]: (r[1], r[2]) for r in toxic.select("term", odds, "t").collect()})
    stem = F.expr(f"exists(sequence({MIN_STEM + 1}, length(term) - 1), n -> array_contains(stems, substring(term, 1, n)))")
    clean = telling.where((c > t) & (F.length("term") > MIN_STEM + 1)).withColumn(
        "stems", F.array(*map(F.lit, weights)).cast("array<string>")).where(stem)
    return weights, [r[0] for r in clean.select("term").orderBy("term").collect()]


def fit_curve(x: np.ndarray, y: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Intercept and slope of a logistic regression with a slight pull to zero, by Newton's method."""
    rows, beta = np.column_stack([np.ones(len(x)), x]), np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(rows @ beta, -30, 30)))
        change = np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + 0.1 * np.eye(2), rows.T @ (y - p) - 0.1 * beta)
        beta += np.clip(change, -2, 2)
        if np.abs(change).max() < 1e-8:
            break
    return float(beta[0]), float(beta[1])


def _with_density(docs: DataFrame, weights: dict[str, float], exceptions: list[str]) -> DataFrame:
    """`docs` with its text replaced by the weight per word."""
    kept = [c for c in docs.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(weights, exceptions)
        for part in text_slices(batches):
            found = [density(lexicon, x.as_py()) for x in part.column("text")]
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), pa.array(found, pa.float64())],
                                             [*kept, "density"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != "text")
    return docs.select(*kept, "text").mapInArrow(run, f"{fields}, density double")


def score_toxicity(docs: DataFrame, labels: DataFrame, exceptions: Iterable[str] = ()) -> DataFrame:
    """(doc_id, held_out, score, predicted); `labels` has (doc_id, toxic). Labels of the held-out fold aren't used."""
    prepare_workers(docs.sparkSession)
    held_out = in_fold(F.col("doc_id"), FOLDS, HELD_OUT_FOLD)
    known = labels.where(~held_out & F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", "toxic")
    share = min(1.0, TRAIN_DOCUMENTS / max(known.count(), 1))
    chosen = materialize(known.where(F.xxhash64("doc_id") / 2.0 ** 64 + 0.5 <= share).groupBy("doc_id").agg(
        F.max("toxic").alias("toxic")))
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")
    weights, learned = learn_terms(texts)
    if not weights:
        return docs.select("doc_id", held_out.alias("held_out"), F.lit(0.0).alias("score"), F.lit(0).alias("predicted"))
    hidden = sorted({*learned, *map(fold, exceptions)})
    fitted = _with_density(texts, weights, hidden).toPandas()
    low, slope = fit_curve(fitted["density"].to_numpy(), fitted["toxic"].to_numpy())
    score = 1 / (1 + F.exp(-(F.lit(low) + F.lit(slope) * F.col("density"))))
    return _with_density(docs.select("doc_id", held_out.alias("held_out"), "text"), weights, hidden).select(
        "doc_id", "held_out", score.alias("score"), (score >= 0.5).cast("int").alias("predicted"))


def score_toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    return score_toxicity(documents(spark, tables_dir), read_table(spark, tables_dir, "labels"))
