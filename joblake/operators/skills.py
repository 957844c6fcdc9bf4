"""Matching skill vocabularies in posting texts.

Matching is a per-row expression over a literal vocabulary followed by `explode`:
no join, no shuffle. Per-skill totals are a small aggregate (one row per skill,
bounded by the vocabulary) broadcast back to the rows.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from joblake import defaults as D

_WORD_CHAR = r"[\p{L}\p{Nd}]"


def token_pattern(term: str) -> str:
    """Java regex for a lower-cased term standing as its own token."""
    return rf"(?U)(?<!{_WORD_CHAR})" + re.escape(term.lower()).replace(r"\ ", " ") + rf"(?!{_WORD_CHAR})"


def skill_hits(text: Column, vocabulary=D.SKILLS, mode: str = "substring") -> Column:
    """Array of the vocabulary entries found in the text, in vocabulary order.

    `substring`: the lower-cased skill occurs anywhere in the lower-cased text, so `R`
    matches any letter r. `token`: the occurrence has no letter or digit directly
    before or after it, so `Java` does not match `JavaScript`. The text is lower-cased
    once per row (bound as a lambda variable), not once per skill.
    """
    if mode == "substring":
        pairs = F.array(*[F.struct(F.lit(s.lower()).alias("n"), F.lit(s).alias("l")) for s in vocabulary])
        return F.transform(F.array(F.lower(text)), lambda t: F.transform(
            F.filter(pairs, lambda p: F.contains(t, p["n"])), lambda p: p["l"]))[0]
    if mode == "token":
        return F.transform(F.array(F.lower(text)), lambda t: F.array_compact(F.array(*[
            F.when(t.contains(s.lower()) & t.rlike(token_pattern(s)), F.lit(s)) for s in vocabulary])))[0]
    raise ValueError(f"unknown match mode {mode!r}")


def match_skills(df: DataFrame, text_col: str = "description", vocabulary=D.SKILLS,
                 mode: str = "substring", out: str = "competence") -> DataFrame:
    """One row per (row, skill found in its text); rows with no match disappear."""
    return (df.withColumn("__hits", skill_hits(F.col(text_col), vocabulary, mode))
              .withColumn(out, F.explode("__hits")).drop("__hits"))


def add_skill_demand(matches: DataFrame, skill: str = "competence",
                     out: str = "nb_offres_avec_competence") -> DataFrame:
    """Adds to every row the number of rows carrying its skill.

    Equivalent to `count(*) over (partition by skill)`, but the window would shuffle
    and sort every row into at most one partition per skill; a partial aggregate
    followed by a broadcast of at most one row per vocabulary entry does not.
    """
    counts = matches.groupBy(skill).agg(F.count(F.lit(1)).alias(out))
    return matches.join(F.broadcast(counts), skill, "left")
