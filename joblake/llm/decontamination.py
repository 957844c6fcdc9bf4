"""Benchmark passages in documents: an exact set join of word shingles, the rarest first.

Every window of so many consecutive words of a benchmark item is looked for; an item with fewer words is one window. All
shingles of a window must stand in a document that has it, so the one that the fewest documents have is enough to find the places
where it may be (prefix filter). Places are left out where the window would begin before the text or end after it, by the
shingle's position and the window's length. At those left, the words of the window are compared one by one.

Words have numbers in the benchmark's vocabulary, so equal numbers are equal words and all steps are exact. The benchmark is the
query set: its windows are read in blocks of a fixed size, and every document is searched for each block. Documents are not shuffled.

Null texts have no words and no windows. Equal windows of several items count for each; rows that share an item_id are one item, and
a null item_id counts as an empty one. Rows alike in doc_id and text have the same result each. Empty tables give an empty result or
documents without hits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from joblake.llm.common import documents, join_checked, prepare_workers, text_slices
from joblake.sources.tables import materialize, read_table

WINDOW = 10
SHINGLE = 3
#: Windows sent to the executors at once.
BLOCK_WINDOWS = 100_000
_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: By byte: A-Z as a-z, other ASCII characters that are no digit or letter as a space.
_FOLD = bytes(c if c > 127 else ord(chr(c).lower()) if chr(c).isalnum() else 32 for c in range(256))
#: Pairs of a place and a window that are compared at once.
_PAIRS = 1 << 20

PASSAGES = "array<struct<start:bigint,end:bigint>>"


class WindowIndex:
    """A block of distinct windows of words, each with the items that have it."""

    def __init__(self, rows: list[tuple[list[str], str]]):
        numbers: dict[tuple[str, ...], int] = {}
        own: list[set[str]] = []
        for words, item in rows:
            at = numbers.setdefault(tuple(words), len(numbers))
            if at == len(own):
                own.append(set())
            own[at].add(item)
        self.items = [sorted(x) for x in own]
        self.vocabulary = pa.array(sorted({w for words in numbers for w in words}), pa.large_string())
        known = {w: i + 1 for i, w in enumerate(self.vocabulary.to_pylist())}
        self.radix = len(known) + 1  # word 0 is any other word
        self.length = np.fromiter(map(len, numbers), np.int64, len(numbers))
        self.words = np.zeros((len(numbers), max(self.length, default=1)), np.int64)
        for row, words in zip(self.words, numbers):
            row[:len(words)] = [known[w] for w in words]
        self.size = np.minimum(self.length, SHINGLE)
        # All (shingle, window, place in the window).
        window, place = np.nonzero(np.arange(self.words.shape[1]) <= (self.length - self.size)[:, None])
        self.shingles = self._keys(self.words[window], place, self.size[window]), window, place
        self.keys, self.begin = np.unique(self.shingles[0]), np.zeros(1, np.int64)

    def _keys(self, words: np.ndarray, place: np.ndarray, size: np.ndarray) -> np.ndarray:
        out = np.zeros(len(words), np.int64)
        for k in range(SHINGLE):
            at = np.minimum(place + k, words.shape[1] - 1)
            out = out * self.radix + np.where(k < size, words[np.arange(len(words)), at], 0)
        return out

    def keep_rarest(self, texts_with: np.ndarray) -> None:
        """Leaves one shingle a window, the one that the fewest texts have; `texts_with` is by key."""
        key, window, place = self.shingles
        order = np.lexsort((place, texts_with[np.searchsorted(self.keys, key)], window))
        first = order[np.unique(window[order], return_index=True)[1]]
        first = first[np.argsort(key[first], kind="stable")]
        self.shingles = key[first], window[first], place[first]
        self.keys, begin = np.unique(key[first], return_index=True)
        self.begin = np.append(begin, len(first))

    def numbered(self, text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(number of the text, number in the vocabulary or 0) of every word."""
        folded = [(x or b"").translate(_FOLD).strip() for x in text.cast(pa.large_binary()).to_pylist()]
        split = pc.ascii_split_whitespace(pa.array(folded, pa.large_binary()).cast(pa.large_string()))
        coded = pc.dictionary_encode(pc.list_flatten(split))
        known = pc.fill_null(pc.index_in(coded.dictionary, self.vocabulary), -1).to_numpy(zero_copy_only=False).astype(np.int64) + 1
        of, real = pc.list_parent_indices(split).to_numpy(), np.fromiter(map(len, folded), np.int64, len(folded)) > 0
        real = real[of]
        return of[real], known[coded.indices.to_numpy()[real]]

    def shingle_places(self, of: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(place, position in `keys`) wherever a text has one of the keys."""
        places, keys = [], []
        for size in np.unique(self.size).tolist():
            n = max(len(words) - size + 1, 0)
            inside = of[:n] == of[size - 1:]
            for k in range(size):
                inside &= words[k:k + n] > 0
            at = np.flatnonzero(inside)
            key = np.zeros(len(at), np.int64)
            for k in range(SHINGLE):
                key = key * self.radix + (words[at + k] if k < size else 0)
            near = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            same = self.keys[near] == key
            places.append(at[same])
            keys.append(near[same])
        return np.concatenate([np.zeros(0, np.int64), *places]), np.concatenate([np.zeros(0, np.int64), *keys])

    def windows_in(self, of: np.ndarray, words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(first word, window) of every place where a window stands."""
        _, window, place = self.shingles
        at, key = self.shingle_places(of, words)
        many = self.begin[key + 1] - self.begin[key]
        block = np.cumsum(many) // _PAIRS
        for one in np.unique(block):
            own = block == one
            count = many[own]
            entry = np.arange(count.sum()) + np.repeat(self.begin[key[own]] - np.cumsum(count) + count, count)
            found, start = window[entry], np.repeat(at[own], count) - place[entry]
            last = start + self.length[found] - 1
            fits = (start >= 0) & (last < len(words))
            found, start, last = found[fits], start[fits], last[fits]
            fits = of[start] == of[last]
            found, start = found[fits], start[fits]
            for k in range(self.words.shape[1]):
                fits = (k >= self.length[found]) | (self.words[found, k] == words[np.minimum(start + k, len(words) - 1)])
                found, start = found[fits], start[fits]
            yield start, found


def item_windows(items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Distinct (words, item): every run of `window` words of an item's text, or all its words if they are fewer."""
    words = F.regexp_extract_all(F.translate("text", _UPPER, _LOWER), F.lit(_WORD), F.lit(0))
    starts = F.sequence(F.lit(1), F.greatest(F.size("all") - window + 1, F.lit(1)))
    return items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), words.alias("all")).where(
        F.size("all") > 0).select("item", F.explode(F.transform(starts, lambda at: F.slice("all", at, window))).alias("words")).select(
        "words", "item").distinct()


def _texts_with(docs: DataFrame, index: Broadcast, n_keys: int) -> np.ndarray:
    """By key: how many documents have the shingle. Each task sends one row a key."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_keys, np.int64)
        for part in text_slices(batches):
            of, words = index.value.numbered(part.column("text"))
            at, key = index.value.shingle_places(of, words)
            counts += np.bincount(np.unique(of[at] * n_keys + key) % n_keys, minlength=n_keys)
        at = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(counts[at])], ["key", "n"])

    out = np.zeros(n_keys, np.int64)
    for key, n in docs.select("text").mapInArrow(run, "key bigint, n bigint").groupBy("key").agg(F.sum("n")).collect():
        out[key] = n
    return out


def _search(docs: DataFrame, index: Broadcast) -> DataFrame:
    """Replaces the column text by n_words, passages and items."""
    others = [c for c in docs.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = index.value
        for part in text_slices(batches):
            of, words = own.numbered(part.column("text"))
            first = np.searchsorted(of, np.arange(part.num_rows + 1))
            change, found = np.zeros(len(words) + 1, np.int64), [[] for _ in range(part.num_rows)]
            for start, window in own.windows_in(of, words):
                np.add.at(change, start, 1)
                np.subtract.at(change, start + own.length[window], 1)
                pairs = np.unique(of[start] * len(own.length) + window)
                for text, window_ in zip((pairs // len(own.length)).tolist(), (pairs % len(own.length)).tolist()):
                    found[text].append(own.items[window_])
            hit = np.flatnonzero(np.cumsum(change)[:-1] > 0)
            new = np.diff(hit, prepend=-2) > 1
            new[1:] |= of[hit[1:]] != of[hit[:-1]]
            begin = hit[new]
            end = np.append(hit[np.flatnonzero(new)[1:] - 1], hit[-1:]) + 1
            text = of[begin]
            passages = pa.StructArray.from_arrays([pa.array(begin - first[text]), pa.array(end - first[text])], ["start", "end"])
            offsets = np.searchsorted(text, np.arange(part.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [*(part.column(c) for c in others), pa.array(np.diff(first)), pa.ListArray.from_arrays(offsets, passages),
                 pa.array([sorted(set().union(*x)) if x else x for x in found], pa.list_(pa.string()))],
                [*others, "n_words", "passages", "items"])

    kept = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in others)
    return docs.mapInArrow(run, f"{kept}, n_words bigint, passages {PASSAGES}, items array<string>")


def _n_covered(passages: Column) -> Column:
    """Words inside any of the passages, which may overlap."""
    zero = F.lit(0).cast("bigint")
    return F.aggregate(F.array_sort(passages), F.struct(zero.alias("n"), zero.alias("reach")), lambda a, x: F.struct(
        (a["n"] + F.greatest(x["end"] - F.greatest(x["start"], a["reach"]), zero)).alias("n"),
        F.greatest(a["reach"], x["end"]).alias("reach")), lambda a: a["n"])


def find_benchmark_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW, block_windows: int = BLOCK_WINDOWS) -> DataFrame:
    """(doc_id, n_words, n_hit, passages, items), one row per input row.

    `docs` has (doc_id, text), `items` (item_id, text). n_hit: words inside any window's occurrence. passages: where they are, in
    words from 0 to before `end`; those of different blocks of windows may overlap. items: ids of the items found, as sorted text.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    windows = materialize(item_windows(items, window))
    n_blocks = max(1, -(-windows.count() // block_windows))
    keyed = docs.select("doc_id", "text", *[F.xxhash64("text").alias("text_hash")] * (n_blocks > 1))
    found = []
    for block in range(n_blocks):
        own = windows if n_blocks == 1 else windows.where(F.pmod(F.xxhash64("words", "item"), F.lit(n_blocks)) == block)
        index = WindowIndex(own.collect())
        if len(index.keys):
            index.keep_rarest(_texts_with(docs, spark.sparkContext.broadcast(index), len(index.keys)))
        found.append(_search(keyed, spark.sparkContext.broadcast(index)))
    result = found[0]
    if n_blocks > 1:
        key = [F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("doc_key"), "text_hash"]
        rest = reduce(DataFrame.unionByName, found[1:]).where(F.size("items") > 0).groupBy(*key).agg(
            F.flatten(F.collect_set("passages")).alias("more_passages"), F.flatten(F.collect_set("items")).alias("more_items"))
        result = join_checked(result.select("*", key[0]), materialize(rest), ["doc_key", "text_hash"])
        result = result.withColumns({
            "passages": F.array_sort(F.concat("passages", F.coalesce("more_passages", F.array().cast(PASSAGES)))),
            "items": F.array_sort(F.array_union("items", F.coalesce("more_items", F.array().cast("array<string>"))))})
    return result.select("doc_id", "n_words", _n_covered(F.col("passages")).alias("n_hit"), "passages", "items")


def find_benchmark_passages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document stands in benchmark items, and in which."""
    found = find_benchmark_passages(documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
