"""Text column expressions: trimming, title casing, keyword tests.

All are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word delimiters of SQL title case: white space and this punctuation (apostrophe excluded).
SQL_WORD_DELIMITERS = r'!?@"^#$&~_,.:;+\-*%/|\\\[\](){}<>'
_SQL_TOKENS = rf"(?U)[^\s{SQL_WORD_DELIMITERS}]+|[\s{SQL_WORD_DELIMITERS}]+"
_PY_TOKENS = r"\p{L}+|\P{L}+"


def _capitalize_tokens(text: Column, token_pattern: str) -> Column:
    """Upper-cases the first character of every token, lower-cases the rest."""
    tokens = F.regexp_extract_all(F.lower(text), F.lit(token_pattern), 0)
    caps = F.transform(tokens, lambda t: F.concat(F.upper(F.substring(t, 1, 1)), F.substring(t, 2, 1 << 30)))
    return F.when(text.isNotNull(), F.array_join(caps, ""))


def sql_title_case(text: Column) -> Column:
    """Warehouse INITCAP: a letter after white space or punctuation starts a word.

    `F.initcap` splits on spaces only, so `full-stack (h/f)` would keep its lower-case
    `s` and `f`; here both start words. The apostrophe does not start a word.
    """
    return _capitalize_tokens(text, _SQL_TOKENS)


def python_title_case(text: Column) -> Column:
    """Python `str.title`: a letter after any non-letter starts a word."""
    return _capitalize_tokens(text, _PY_TOKENS)


def trim_spaces(text: Column) -> Column:
    """Removes leading and trailing U+0020 spaces only (tabs and no-break spaces stay)."""
    return F.trim(text)


def strip_unicode(text: Column) -> Column:
    """Python `str.strip()`: removes leading and trailing Unicode white space."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")


def contains_any(lower_text: Column, terms: Iterable[str]) -> Column:
    """True when any term occurs in the (already lower-cased) text; NULL text gives NULL."""
    terms = list(terms)
    arr = F.array(*[F.lit(t) for t in terms])
    return F.exists(arr, lambda t: F.contains(lower_text, t))


def bind_lower(text: Column, fn) -> Column:
    """Evaluates `fn(lower(text))` with the lower-casing done once per row.

    Catalyst re-inlines a lower-cased column into every keyword test of a filter;
    binding it as a lambda variable keeps it to one evaluation per row.
    """
    return F.transform(F.array(F.lower(text)), fn)[0]


def matched_labels(lower_text: Column, needles_labels: Iterable[tuple[str, str]]) -> Column:
    """Labels of the needles that occur in the lower-cased text, in vocabulary order."""
    pairs = F.array(*[F.struct(F.lit(n).alias("n"), F.lit(lab).alias("l")) for n, lab in needles_labels])
    return F.transform(F.filter(pairs, lambda p: F.contains(lower_text, p["n"])), lambda p: p["l"])


def found_terms(text: Column, terms) -> Column:
    """The terms (lower-cased) that occur in the lower-cased text, in the given order.

    The text is lower-cased once per row; a NULL text finds nothing.
    """
    arr = F.array(*[F.lit(t.lower()) for t in terms])
    return F.transform(F.array(F.lower(F.coalesce(text, F.lit("")))),
                       lambda low: F.filter(arr, lambda t: F.contains(low, t)))[0]


_DIGITS = "".join(c for c in map(chr, range(128, sys.maxunicode + 1)) if unicodedata.category(c) == "Nd")
_DIGIT_VALUES = "".join(str(unicodedata.decimal(c)) for c in _DIGITS)


def ascii_digits(text: Column) -> Column:
    """The text with the decimal digits of all scripts written as 0 to 9."""
    return F.translate(text, _DIGITS, _DIGIT_VALUES)
