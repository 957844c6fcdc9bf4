"""Steps the corpus operators share: bounded Arrow slices, folds, size-checked joins, tokenizer files.

The document operators read `documents (doc_id, text, lang, source, n_chars)`; other columns pass
through or are ignored. Python code on executors works on slices of a few megabytes of text, so its
memory doesn't depend on how long the texts of a batch are together.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from joblake.session import prepare_workers, release_memory
from joblake.sources.tables import read_table

SLICE_BYTES = 4 << 20
#: Rows up to which the smaller side of a join is sent to every executor.
MAX_BROADCAST_ROWS = 200_000


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether crc32 of the id's decimal text leaves `fold` modulo `folds`; false for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))


def unused_name(df: DataFrame, name: str) -> str:
    """`name`, lengthened until no column of `df` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of about `max_bytes` of text (at least one row each)."""
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        block = np.cumsum(size, dtype=np.int64) // max_bytes
        cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)
    release_memory()


def join_checked(left: DataFrame, right: DataFrame, on: list[str], how: str = "left") -> DataFrame:
    """Joins a stored table that is usually small: broadcast after counting its rows, else shuffled.

    `right` must be cheap to read twice (a checkpoint or a written table).
    """
    small = right.limit(MAX_BROADCAST_ROWS + 1).count() <= MAX_BROADCAST_ROWS
    return left.join(F.broadcast(right) if small else right, on, how)


def tokenizer_json(path: str | None, name: str) -> str:
    """The text of a tokenizer file; the folder defaults to the one named by TOKENIZER_DIR.

    It's read where the job starts and travels with the tasks, so executors need no copy of the file.
    """
    with open(os.path.join(path or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


_SPACE = r" \t\n\r\x0b\x0c"
#: Without U+0130, whose small form is a letter and a separate dot.
_LETTER = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u024f"
_MARK = r"!-@\[-`{-~"  # ASCII marks and digits
#: Parts of a text, each with the white space before it: letters, marks and the letters after them, the rest.
_PART = re.compile(f"[{_SPACE}]*+(?:[{_LETTER}]++(?![^\\x00-\\x7f])|[{_MARK}]++[{_LETTER}]*+(?![^\\x00-\\x7f])"
                   f"|[^{_SPACE}]++)|[{_SPACE}]++")
#: Control characters, which join the marks beside them, and white space on whose meaning pattern engines differ.
_RARE = re.compile("[\x00-\x08\x0e-\x1f\x7f-\x9f\xa0\u1680\u180e\u2000-\u200f\u2028-\u202f\u205f\u3000\ufeff]")
_PLAIN_WORD = re.compile(f" [{_LETTER}]+")
_SECTION_CHARS = 1 << 20
_GROUP_CHARS = 1 << 18
_SECTION_END = re.compile("(?<=[A-Za-z])(?= [A-Za-z])")
#: A-Z as a-z and white space as spaces, which some tokenizers do themselves.
_FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t\n\r\x0b\x0c", b"abcdefghijklmnopqrstuvwxyz     ")
#: Accents written apart; with some of them only the small letter has a joined form, so those texts aren't folded.
_ACCENT = re.compile("[\u0300-\u036f]")
_MEMO_CHARS = 40
_MEMO_ENTRIES = 300_000


def _sections(text: str) -> Iterator[str]:
    start = 0
    while len(text) - start > _SECTION_CHARS and (cut := _SECTION_END.search(text, start + _SECTION_CHARS)):
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


class TextEncoder:
    """Token ids of whole texts, encoding each of the first few hundred thousand distinct words once.

    The tokenizers split a text into words and marks before they merge letters, so a text has the ids
    of its parts one after another. Parts end only where every such split has a boundary. Texts with
    control characters, rare kinds of white space or special tokens go to the tokenizer whole. Where the tokenizer ignores case and
    kinds of white space, so do the remembered words.
    """

    def __init__(self, tokenizer_text: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_text)
        added = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        #: Tokens such as <|endoftext|>, which the tokenizer takes out of a text first; in any case, as words may be folded.
        self.added = re.compile("|".join(added), re.IGNORECASE) if added else None
        normalizer = self.tokenizer.normalizer
        self.folds = normalizer is not None and normalizer.normalize_str("A\n\tB") == "a b"
        self.memo: dict[str, bytes] = {}
        tokens = sorted((i, t) for t, i in self.tokenizer.get_vocab().items())
        #: By id: whether the token opens a word that follows a space, and whether it closes a word.
        self.first = np.array([t.startswith("Ġ") for _, t in tokens])
        self.last = np.array([t.endswith("</w>") for _, t in tokens])

    def _ids(self, parts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(parts, add_special_tokens=False)
        return [array("I", x.ids).tobytes() for x in found]

    def _remember(self, parts: set[str]) -> None:
        """Encodes new parts; plain words go in one string, in which each is one of the tokenizer's words."""
        words = [x for x in parts if _PLAIN_WORD.fullmatch(x)]
        rest = list(parts.difference(words))
        self.memo.update(zip(rest, self._ids(rest)))
        if words:
            (found,) = self.tokenizer.encode_batch_fast(["".join(words)], add_special_tokens=False)
            ids = np.array(found.ids, dtype="<u4")
            ends = 4 * (np.flatnonzero(self.last[ids]) + 1) if self.last.any() else \
                4 * np.append(np.flatnonzero(self.first[ids])[1:], len(ids))
            flat, cuts = ids.tobytes(), [0, *ends.tolist()]
            self.memo.update(zip(words, [flat[a:b] for a, b in zip(cuts, cuts[1:])], strict=True))

    def encode(self, text: str | None) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        return self.encode_all([text])[0]

    def encode_all(self, texts: Iterable[str | None]) -> list[bytes]:
        """The ids of each text. New words of neighbouring texts are encoded together."""
        found, group, size = [], [], 0
        for text in texts:
            own: list[bytes] = []
            found.append(own)
            if not text:
                continue
            if _RARE.search(text) or self.added and self.added.search(text):
                own.append(self._ids([text])[0])
                continue
            if self.folds and (text.isascii() or not _ACCENT.search(text)):
                text = text.encode().translate(_FOLD).decode()
            for section in _sections(text):
                group.append((own, section))
                size += len(section)
                if size >= _GROUP_CHARS:
                    self._encode_group(group)
                    group, size = [], 0
        self._encode_group(group)
        return [b"".join(own) for own in found]

    def _encode_group(self, group: list[tuple[list[bytes], str]]) -> None:
        """Appends each section's ids to the list beside it."""
        split = [_PART.findall(section) for _, section in group]
        new = set().union(*split).difference(self.memo)
        self._remember(new)
        for (own, _), parts in zip(group, split):
            own.append(b"".join(map(self.memo.__getitem__, parts)))
        full = len(self.memo) > _MEMO_ENTRIES
        for part in new:
            if full or len(part) > _MEMO_CHARS:
                del self.memo[part]


@lru_cache(maxsize=1)
def text_encoder(tokenizer_text: str) -> TextEncoder:
    """One encoder for all tasks of a Python worker, so that they share the words it remembers."""
    return TextEncoder(tokenizer_text)
