"""Mixing sources to target weights by entropy balancing.

Each source has a target in words. Among all ways to take documents that reach the targets, entropy
balancing takes the one nearest to taking each document once: a document of `size` words gets the rate
`exp(tilt * size)`, at most `MAX_COPIES`, with one tilt per source. The tilts solve a convex dual, one equation per source;
each Newton step is one aggregation over the corpus, summed up beforehand by source and size.

Rates are then rounded to whole copies. Going from the longest documents to the shortest, what rounding leaves over
is carried on to the next size, so a source misses its target by no more than its short documents can't make up.

Null texts have no words and aren't taken; documents without a source are a source of their own, the last;
rows that repeat a doc_id are documents of their own; an empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from joblake.llm.common import documents, join_checked, prepare_workers, unused_name
from joblake.sources.tables import materialize

SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
MAX_COPIES = 3
TOLERANCE = 1e-4


def n_words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: dict[str | None, int], weights: Sequence[float] = SOURCE_WEIGHTS,
                   max_copies: int = MAX_COPIES) -> dict[str | None, float]:
    """Words to take from each source.

    Sources in code point order, null last, have the weights in turn. They share all words by weight; what
    exceeds `max_copies` times a source's own words goes to the others by weight until none does.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, free, targets = float(sum(sizes.values())), set(order), {}
    while free:
        share = left / sum(weight[s] for s in order if s in free)
        above = [s for s in order if s in free and weight[s] * share > max_copies * sizes[s]]
        for s in above or list(free):
            targets[s] = float(max_copies * sizes[s]) if above else weight[s] * share
            free.discard(s)
        left -= sum(targets[s] for s in above)
    return targets


def _solve_tilts(cells: DataFrame, sizes: dict[str, int], targets: dict[str, float], max_copies: int) -> dict[str, float]:
    """By source, the tilt per word with which the rates reach its target. One aggregation gives every source's step."""
    spark, cap = cells.sparkSession, math.log(max_copies)
    open_ = {s for s, t in targets.items() if 0 < t < max_copies * sizes[s] * (1 - TOLERANCE)}
    tilts = {s: (0.0 if s in open_ else math.inf) for s in targets}
    low, high = dict.fromkeys(open_, -math.inf), dict.fromkeys(open_, math.inf)
    while open_:
        now = spark.createDataFrame([(s, tilts[s]) for s in sorted(open_)], "source_key string, tilt double")
        power = F.col("tilt") * F.col("size")
        words = F.col("n") * F.col("size") * F.exp(F.least(power, F.lit(cap)))
        slope = F.when(power < cap, words * F.col("size")).otherwise(0.0)
        for s, taken, gain in cells.join(F.broadcast(now), "source_key").groupBy("source_key").agg(
                F.sum(words), F.sum(slope)).collect():
            miss = taken - targets[s]
            if abs(miss) <= TOLERANCE * targets[s]:
                open_.discard(s)
                continue
            (high if miss > 0 else low)[s] = tilts[s]
            step = tilts[s] - miss / gain if gain else math.inf
            if not low[s] < step < high[s]:  # outside the known bounds: halve them, or double the tilt
                a, b = low[s], high[s]
                step = (a + b) / 2 if math.isfinite(a + b) else 2 * tilts[s] or math.copysign(1.0, -miss) / sizes[s]
            if step in (low[s], high[s]):  # neighbouring numbers: as near as it gets
                open_.discard(s)
            tilts[s] = step
    return tilts


def _rounded(max_copies: int):
    def run(cells: pd.DataFrame) -> pd.DataFrame:
        """Copies for all documents of each size, the longest first."""
        cells = cells.sort_values("size", ascending=False)
        carried, copies = 0.0, []
        for size, n, rate in zip(cells["size"], cells["n"], cells["rate"]):
            wanted = n * rate + (carried / size if size else 0.0)
            copies.append(min(max(math.floor(wanted + 0.5), 0), max_copies * n))
            carried = (wanted - copies[-1]) * size
        return cells.assign(copies=copies)[["source_key", "size", "n", "copies"]]
    return run


def mix_documents(docs: DataFrame, weights: Sequence[float] = SOURCE_WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """(doc_id, size, source_size, target, copies, taken), one row per input row."""
    prepare_workers(docs.sparkSession)
    key = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))  # empty: no source
    rows = materialize(docs.select("doc_id", key.alias("source_key"), n_words(F.col("text")).alias("size")))
    cells = materialize(rows.groupBy("source_key", "size").agg(F.count("*").alias("n")))
    sums = cells.groupBy("source_key").agg(F.sum(F.col("size") * F.col("n")), F.sum("n")).collect()
    sizes = {s: words for s, words, _ in sums}
    own = {s[1:] if s else None: n for s, n in sizes.items()}
    targets = {"" if s is None else f"={s}": t for s, t in source_targets(own, weights, max_copies).items()}
    tilts = _solve_tilts(cells, sizes, targets, max_copies)
    table = docs.sparkSession.createDataFrame(
        [(s, sizes[s], targets[s], tilts[s]) for s in sorted(sizes)],
        "source_key string, source_size bigint, target double, tilt double")
    rate = F.when((F.col("size") == 0) | (F.col("target") == 0), 0.0).otherwise(
        F.exp(F.least(F.col("tilt") * F.col("size"), F.lit(math.log(max_copies)))))
    plan = cells.join(F.broadcast(table), "source_key").withColumn("rate", rate).groupBy("source_key").applyInPandas(
        _rounded(max_copies), "source_key string, size bigint, n bigint, copies bigint")

    # Which documents of a size get one copy more: those first by hash. Ranks are counted in bins, as a size may be very frequent.
    bins = math.isqrt(sum(n for _, _, n in sums)) + 1
    cell = ["source_key", "size"]
    rows = rows.withColumn("order", F.xxhash64("doc_id", "size")).withColumn(
        "bin", F.floor((F.col("order") / 2.0 ** 64 + 0.5) * bins).cast("int"))
    before = Window.partitionBy(*cell).orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    binned = rows.groupBy(*cell, "bin").agg(F.count("*").alias("in_bin")).withColumn(
        "before", F.coalesce(F.sum("in_bin").over(before), F.lit(0))).join(plan, cell)
    within = F.row_number().over(Window.partitionBy(*cell, "bin").orderBy("order", "doc_id"))
    ranked = rows.withColumn("rank", within).join(binned.drop("in_bin"), [*cell, "bin"])
    copies = F.expr("copies div n") + F.when(F.col("rank") + F.col("before") <= F.col("copies") % F.col("n"), 1).otherwise(0)
    return ranked.withColumn("copies", copies).join(F.broadcast(table), "source_key").select(
        "doc_id", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))


def mixed_documents(docs: DataFrame, weights: Sequence[float] = SOURCE_WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """The mix itself: each document as often as it is taken, with the columns of `docs`.

    Rows that repeat a doc_id, or have none, are each taken as often as the most taken of them.
    """
    copies, copy, key = (unused_name(docs, name) for name in ("copies", "copy", "key"))
    doc_key = F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias(key)
    mix = materialize(mix_documents(docs, weights, max_copies).groupBy(doc_key).agg(F.max("copies").alias(copies)))
    taken = join_checked(docs.select("*", doc_key), mix.where(F.col(copies) != 1), [key]).withColumn(
        copies, F.coalesce(copies, F.lit(1)).cast("int"))
    return taken.where(F.col(copies) > 0).withColumn(copy, F.explode(F.sequence(F.lit(1), copies))).select(docs.columns)


def mix_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes from each document, beside its source's target."""
    return mix_documents(documents(spark, tables_dir))
