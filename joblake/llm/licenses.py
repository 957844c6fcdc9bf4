"""License notices in texts: fixed phrases, and passages that contain most words of a notice template.

A text matches a template if some run of consecutive words, a quarter longer than the template, has at least MIN_CONTAINMENT
of the template's distinct words. Line breaks and marks don't count, so notices may be wrapped or stand in comments, and
words scattered over a long text are no notice.

The search is an exact set-similarity join. Texts are cut into overlapping blocks that hold every such run whole. A template's
words, and those of a block that any template has, are ordered by how many texts of the corpus have them, the rarest first. A run with
enough of a template's words has one of its first few (prefix filter), so only blocks with such a word are joined with the template. The
block must have enough words for it at all (length filter), and enough from that word on (positional filter). What is left is compared
run by run. All steps are DataFrame expressions.

A null text has no words and no labels. Rows alike in doc_id and text share their result; an empty table gives an
empty result.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from joblake.llm.common import documents, join_checked
from joblake.sources.tables import materialize

_LETTER = r"[\p{Alnum}[^\p{ASCII}]]"
WORD = f"{_LETTER}+"
#: Phrases that name a license, and its label.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
MIN_CONTAINMENT = 0.8
#: Opening sentences of common license notices.
TEMPLATES = (
    ("apache", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in "
               "compliance with the License"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
            "Public License as published by the Free Software Foundation"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files, to deal in the Software without restriction"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
)


def _places(phrases) -> str:
    gap = r"[\p{ASCII}&&[^\p{Alnum}]]+"
    return f"(?<!{_LETTER})(?:{'|'.join(gap.join(p.split()) for p in phrases)})(?!{_LETTER})"


def n_words(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD)).cast("bigint")


def with_phrases(docs: DataFrame) -> DataFrame:
    """Adds n_words, n_base, first_word, last_word and base_names (an array of labels) to `docs`."""
    text, any_ = F.coalesce("text", F.lit("")), _places(PHRASES)
    first = F.regexp_extract(text, f"(?is)^(.*?){any_}", 1)
    last = F.regexp_extract(text, f"(?is)^(.*){any_}", 1)
    names = [F.when(F.regexp_like(text, F.lit(f"(?i){_places([p])}")), F.lit(label)) for p, label in PHRASES.items()]
    longest, lower = {max(p.split(), key=len) for p in PHRASES}, F.lower(text)
    possible = reduce(Column.__or__, [lower.contains(w) for w in sorted(longest)])  # spares most texts the search
    n_base = F.when(possible, F.regexp_count(text, F.lit(f"(?i){any_}"))).otherwise(0).cast("bigint")
    counted = docs.withColumns({"n_words": n_words(text), "n_base": n_base})
    some = F.col("n_base") > 0
    return counted.withColumns({
        "first_word": F.when(some, n_words(first)), "last_word": F.when(some, n_words(last)),
        "base_names": F.when(some, F.array_compact(F.array(*names))).otherwise(F.array().cast("array<string>"))})


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))


def template_matches(docs: DataFrame, templates=TEMPLATES, min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """(doc_id, text_hash, names, containment): labels of all templates that passages of a text contain, and the best share."""
    table = docs.sparkSession.createDataFrame(list(templates), "label string, text string")
    notices = [(label, list(dict.fromkeys(words)), math.ceil(len(words) / min_containment))
               for label, words in table.select("label", _words(F.col("text"))).collect()]
    needed = [math.ceil(len(notice) * min_containment - 1e-9) for _, notice, _ in notices]
    known, longest = sorted({w for _, notice, _ in notices for w in notice}), max(run for *_, run in notices)

    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), _words(F.col("text")).alias("words"))
    times = dict(texts.select(F.explode(F.array_intersect(F.array(*map(F.lit, known)), "words")).alias("word")).groupBy(
        "word").count().collect())
    ordered = [sorted(notice, key=lambda w: (times.get(w, 0), w)) for _, notice, _ in notices]
    index = [(label, notice, run, least, word) for (label, _, run), notice, least in zip(notices, ordered, needed)
             for word in notice[:len(notice) - least + 1]]
    by_rarity = F.array(*map(F.lit, sorted(known, key=lambda w: (times.get(w, 0), w))))
    rare = F.array(*map(F.lit, sorted({word for *_, word in index})))
    index = docs.sparkSession.createDataFrame(index, "label string, notice array<string>, run int, needed int, word string")

    # Every run starts among the first `longest` words of one block and ends in the same block.
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - 1, F.lit(0)), F.lit(longest))
    blocks = texts.select("doc_id", "text_hash", F.explode(F.transform(
        starts, lambda at: F.slice("words", at + 1, 2 * longest - 1))).alias("block"))
    blocks = blocks.withColumn("known", F.array_intersect(by_rarity, "block")).where(F.size("known") >= min(needed))
    from_word = F.size("known") - F.array_position("known", F.col("word")) + 1
    shared = F.array_intersect("notice", "block")
    pairs = blocks.select("*", F.explode(F.array_intersect(rare, "known")).alias("word")).join(F.broadcast(index), "word").where(
        from_word >= F.col("needed")).where(
        (F.size(shared) >= F.col("needed")) & (F.get(shared, F.lit(0)) == F.col("word")))  # each pair once
    runs = F.sequence(F.lit(1), F.greatest(F.size("block") - F.col("run") + 1, F.lit(1)))
    best = F.array_max(F.transform(runs, lambda at: F.size(F.array_intersect("notice", F.slice("block", at, F.col("run"))))))
    return pairs.select("*", F.explode(F.array(best)).alias("best")).where(F.col("best") >= F.col("needed")).groupBy(
        "doc_id", "text_hash").agg(F.collect_set("label").alias("names"),
                                   F.max(F.col("best") / F.size("notice")).alias("containment"))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score), one row per input row.

    score is 1 where a phrase names a license, else the best template's share of words in one passage.
    """
    matches = materialize(template_matches(docs))
    matches = matches.withColumn("doc_key", F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).drop("doc_id")
    phrases = with_phrases(docs.select("doc_id", "text")).withColumns({
        "text_hash": F.xxhash64("text"), "doc_key": F.coalesce(F.col("doc_id").cast("string"), F.lit(""))}).drop("text")
    both = join_checked(phrases, matches, ["doc_key", "text_hash"])

    def joined(names):
        return F.array_join(F.array_sort(F.array_distinct(names)), ",")

    return both.select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", joined(F.col("base_names")).alias("base_labels"),
        joined(F.concat("base_names", F.coalesce("names", F.array().cast("array<string>")))).alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("containment", F.lit(0.0))).alias("score"))


def scan_licenses_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    return scan_licenses(documents(spark, tables_dir))
