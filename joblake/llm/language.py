"""Language identification with segmentation-marginalised unigrams.

A word's probability in a language is the sum, over all ways to cut it into pieces of a fixed public
vocabulary, of the product of the pieces' probabilities in that language. A forward pass over the
word's characters gives that sum. The piece probabilities are learned by expectation
maximisation: each round spreads a word's count over the pieces of all its segmentations. A
text's words are independent, so its languages are compared by the sums of their words' logarithms.

Words are runs of letters, lower-cased, and are scored whole however long they are. Only for learning are runs of over
LEARN_RUN letters cut after each LEARN_RUN, so that a pass back over a word needs little memory. A null text, or one without letters, is `und` with score 0, as is every text when no labelled
documents exist. Equally likely languages: the first by code point. Repeated rows each get a result.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from joblake.llm.common import documents, in_fold, prepare_workers, text_slices
from joblake.sources.tables import materialize

PIECES_FILE = "piece_bpe_32k.model"
#: About so many labelled documents are learned from in each language.
TRAIN_DOCUMENTS = 1000
ROUNDS = 4
LEARN_RUN = 32
#: Positions of a word whose pieces are looked up at once.
STRETCH = 4096
UNKNOWN = 1e-7  # probability of a letter that is no piece
FOLDS, HELD_OUT_FOLD = 3, 1
_START = "▁"  # how the vocabulary marks the start of a word
_BASE = np.uint64(0x9E3779B97F4A7C15)


def vocabulary(folder: str | None = None) -> list[str]:
    """Lower-case pieces made of letters, some with a mark of the word's start."""
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], PIECES_FILE)
    model = SentencePieceProcessor(model_file=path)
    pieces = {model.id_to_piece(i).lower() for i in range(model.vocab_size())}
    return sorted(p for p in pieces if p.removeprefix(_START).isalpha())


def _code_points(texts: list[str], length: int) -> np.ndarray:
    return np.frombuffer("".join(texts).encode("utf-32-le"), dtype="<u4").reshape(-1, length).astype(np.uint64)


class Pieces:
    """Finds vocabulary pieces inside many words at once, by rolling hashes of their characters."""

    def __init__(self, pieces: list[str]):
        by_length: dict[int, list[int]] = {}
        for i, p in enumerate(pieces):
            by_length.setdefault(len(p), []).append(i)
        self.tables = {}
        for length, ids in by_length.items():
            chars = _code_points([pieces[i] for i in ids], length)
            hashes = np.zeros(len(ids), dtype=np.uint64)
            for at in range(length):
                hashes = hashes * _BASE + chars[:, at]
            order = np.argsort(hashes)
            self.tables[length] = hashes[order], np.array(ids)[order]
        self.longest = max(self.tables, default=1)
        self.unknown = len(pieces)  # a letter that is no piece
        self.none = self.unknown + 1

    def in_words(self, chars: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
        """(start, end, piece there in each word of a matrix of characters, or `none`), by start; places without any are left out."""
        width = chars.shape[1]
        for first in range(0, width, STRETCH):
            end = min(first + STRETCH, width)
            hashes, found = np.zeros((len(chars), end - first), dtype=np.uint64), []
            for length in range(1, min(self.longest, width - first) + 1):
                starts = min(end, width - length + 1) - first
                hashes = hashes[:, :starts] * _BASE + chars[:, first + length - 1:first + length - 1 + starts]
                pieces = np.full(hashes.shape, self.unknown if length == 1 else self.none)
                if length in self.tables:
                    keys, ids = self.tables[length]
                    at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
                    pieces = np.where(keys[at] == hashes, ids[at], pieces)
                found += [(int(i), length, pieces[:, i]) for i in np.flatnonzero((pieces != self.none).any(axis=0))]
            for i, length, piece in sorted(found, key=lambda f: f[:2]):
                yield first + i, first + i + length, piece


def _by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(positions, characters) of the words of each length, with the mark of their start."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    for n in np.unique(lengths).tolist():
        at = np.flatnonzero(lengths == n)
        yield at, _code_points([_START + words[i] for i in at.tolist()], n + 1)


def word_log_likelihoods(words: list[str], pieces: Pieces, rates: np.ndarray) -> np.ndarray:
    """By word and language: the logarithm of the sum over all segmentations; rates: by piece and language.

    Only sums that pieces still reach are kept. They are divided by the current one from time to time, as long words are very unlikely.
    """
    out = np.zeros((len(words), rates.shape[1]))
    for at, chars in _by_length(words):
        sums, scaled = {0: np.ones((len(at), rates.shape[1]))}, 0
        for start, end, piece in pieces.in_words(chars):
            if start - scaled == LEARN_RUN:
                out[at] += np.log(sums[start])
                sums, scaled = {i: x / sums[start] for i, x in sums.items() if i >= start}, start
            gain = sums[start] * rates[piece]
            sums[end] = sums[end] + gain if end in sums else gain
        out[at] += np.log(sums[chars.shape[1]])
    return out


def expected_counts(words: list[str], times: np.ndarray, pieces: Pieces, rates: np.ndarray) -> np.ndarray:
    """How often each piece is used, over all segmentations of the words by their probability; one language."""
    counts = np.zeros(len(rates))
    for at, chars in _by_length(words):
        found, width = list(pieces.in_words(chars)), chars.shape[1]
        before = [np.ones(len(at))] + [np.zeros(len(at)) for _ in range(width)]
        for start, end, piece in found:
            before[end] += before[start] * rates[piece]
        after = [np.zeros(len(at)) for _ in range(width)] + [np.ones(len(at))]
        for start, end, piece in reversed(found):
            after[start] += rates[piece] * after[end]
        share = times[at] / before[-1]
        for start, end, piece in found:
            used = before[start] * rates[piece] * after[end] * share
            counts += np.bincount(piece, used, len(rates))
    return counts


def _letter_runs(text: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """(number of the text, word) of each run of letters, lower-cased."""
    runs = pc.split_pattern_regex(pc.utf8_lower(pc.fill_null(text, "").cast(pa.large_string())), r"\PL+")
    words, of = pc.list_flatten(runs), pc.list_parent_indices(runs).to_numpy()
    some = pc.not_equal(words, "")
    return of[some.to_numpy(zero_copy_only=False)], words.filter(some)


def _cut(of: np.ndarray, words: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """The same runs in parts of at most LEARN_RUN letters."""
    if not pc.any(pc.greater(pc.utf8_length(words), LEARN_RUN)).as_py():
        return of, words
    parts = [[w[i:i + LEARN_RUN] for i in range(0, len(w), LEARN_RUN)] for w in words.to_pylist()]
    return np.repeat(of, [len(p) for p in parts]), pa.array([x for p in parts for x in p], pa.large_string())


def _spread(rates: np.ndarray) -> np.ndarray:
    """Piece counts as probabilities, with those of an unknown letter and of no piece."""
    rates = (rates + 0.1) / (rates.sum(axis=0) + 0.1 * len(rates))
    return np.vstack([rates, np.full((1, *rates.shape[1:]), UNKNOWN), np.zeros((1, *rates.shape[1:]))])


def learn(labelled: DataFrame, vocab: list[str], documents_each: int = TRAIN_DOCUMENTS,
          rounds: int = ROUNDS) -> tuple[list[str], np.ndarray]:
    """Languages and their piece probabilities, from (doc_id, text, lang).

    Of each language, about `documents_each` documents are used, those first by a hash of doc_id.
    """
    prepare_workers(labelled.sparkSession)
    labelled = labelled.where("lang is not null and text is not null")
    sizes = {r[0]: r[1] for r in labelled.groupBy("lang").count().collect()}
    langs = sorted(sizes)
    if not langs:
        return [], np.zeros((len(vocab) + 2, 0))
    share = F.create_map(*[F.lit(x) for s in langs for x in (s, min(1.0, documents_each / sizes[s]))])
    chosen = labelled.where(F.xxhash64("doc_id") / 2.0 ** 64 + 0.5 <= share[F.col("lang")]).select("text", "lang")

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            of, words = _cut(*_letter_runs(part.column("text")))
            table = pa.table({"lang": part.column("lang").take(pa.array(of)), "word": words.cast(pa.string())})
            yield from table.group_by(["lang", "word"]).aggregate([([], "count_all")]).rename_columns(
                ["lang", "word", "n"]).to_batches()

    words = materialize(chosen.mapInArrow(count_words, "lang string, word string, n bigint")
                        .groupBy("lang", "word").agg(F.sum("n").alias("n")))
    rates = _spread(np.ones((len(vocab), len(langs))))
    for _ in range(rounds):
        counts = np.zeros((len(vocab), len(langs)))
        for lang, piece, n in words.mapInArrow(_count_pieces(vocab, langs, rates), "lang int, piece int, n double") \
                .groupBy("lang", "piece").agg(F.sum("n")).collect():
            counts[piece, lang] = n
        rates = _spread(counts)
    return langs, rates


def _count_pieces(vocab: list[str], langs: list[str], rates: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, counts = Pieces(vocab), np.zeros((len(vocab) + 2, len(langs)))
        for batch in batches:
            lang = np.array(batch.column("lang").to_pylist(), dtype=object)
            for i, name in enumerate(langs):
                rows = pa.array(lang == name)
                if pc.any(rows).as_py():
                    counts[:, i] += expected_counts(batch.column("word").filter(rows).to_pylist(),
                                                    batch.column("n").filter(rows).to_numpy(), pieces, rates[:, i])
        piece, at = np.nonzero(counts[:len(vocab)])
        yield pa.RecordBatch.from_arrays([pa.array(at, pa.int32()), pa.array(piece, pa.int32()), pa.array(counts[piece, at])],
                                         ["lang", "piece", "n"])
    return run


def predict(docs: DataFrame, vocab: list[str], langs: list[str], rates: np.ndarray) -> DataFrame:
    """`docs (doc_id, text, ...)` without text, with lang_pred and score, the language's share of the likelihood."""
    prepare_workers(docs.sparkSession)
    kept = [c for c in docs.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(vocab)
        for part in text_slices(batches):
            names, score = np.full(part.num_rows, "und", dtype=object), np.zeros(part.num_rows)
            of, words = _letter_runs(part.column("text"))
            if langs and len(of):
                coded = pc.dictionary_encode(words)
                logs = word_log_likelihoods(coded.dictionary.to_pylist(), pieces, rates)
                at = coded.indices.to_numpy()
                sums = np.column_stack([np.bincount(of, logs[at, i], part.num_rows) for i in range(len(langs))])
                chances = np.exp(sums - sums.max(axis=1, keepdims=True))
                chances /= chances.sum(axis=1, keepdims=True)
                known = np.bincount(of, minlength=part.num_rows) > 0
                names[known] = np.array(langs, dtype=object)[chances.argmax(axis=1)][known]
                score[known] = chances.max(axis=1)[known]
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), pa.array(names, pa.string()),
                                              pa.array(score)], [*kept, "lang_pred", "score"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != "text")
    return docs.select(*kept, "text").mapInArrow(run, f"{fields}, lang_pred string, score double")


def identify_languages(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """(doc_id, held_out, lang_pred, score); documents of the held-out fold aren't learned from."""
    held_out = in_fold(F.col("doc_id"), FOLDS, HELD_OUT_FOLD)
    vocab = vocabulary(tokenizer_dir)
    langs, rates = learn(docs.where(~held_out).select("doc_id", "text", "lang"), vocab)
    return predict(docs.select("doc_id", held_out.alias("held_out"), "text"), vocab, langs, rates)


def identify_languages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document."""
    return identify_languages(documents(spark, tables_dir))
