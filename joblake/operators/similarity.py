"""Near-duplicate texts: an exact set-similarity join on word shingles.

A text's words are its maximal runs of Unicode letters and digits, lower-cased; its shingles are the
distinct runs of 5 consecutive words, each hashed to 64 bits. Texts with the same shingles are
collapsed to one representative first, so a group of copies costs one row.

Shingles are ordered by how many representatives have them, the rarest first. Two sets with a Jaccard
index of at least t share one of their first `n - ceil(t * n) + 1` shingles, so only representatives that share
such a shingle are compared, after tests of their lengths and of the shingle's places. No pair is missed.

Groups don't need every pair: each shingle's representatives are first compared with one of them, and
then only those compared with each other that aren't yet in the same group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from joblake.operators.graph import connected_components
from joblake.sources.tables import materialize

WORD_PATTERN = r"[\p{L}\p{Nd}]+"
SHINGLE_WORDS = 5


def shingle_hashes(text: Column, k: int = SHINGLE_WORDS) -> Column:
    """Distinct 64-bit hashes of the text's k-word shingles (empty under k words).

    The word array is bound as a lambda variable, so it is computed once per row and
    not once per shingle.
    """
    words = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD_PATTERN), 0)
    empty = F.array().cast("array<bigint>")

    def of(w):
        n = F.size(w)
        sh = F.transform(F.sequence(F.lit(1), n - (k - 1)),
                         lambda i: F.xxhash64(F.array_join(F.slice(w, i, k), " ")))
        return F.when(n >= k, F.array_distinct(sh)).otherwise(empty)

    return F.transform(F.array(words), of)[0]


def representatives(docs: DataFrame, id_col: str, sh_col: str = "sh") -> tuple[DataFrame, DataFrame]:
    """Collapses identical non-empty shingle sets, compared by a digest.

    Returns (reps: rep, sh) with one row per distinct set, rep being its smallest id,
    and (members: id, rep) for every document with shingles. `docs` is read twice.
    """
    digest = F.sha2(F.array_join(F.array_sort(sh_col).cast("array<string>"), ","), 256)
    keyed = docs.where(F.size(sh_col) > 0).select(F.col(id_col).alias("id"), F.col(sh_col).alias("sh"), digest.alias("digest"))
    members = materialize(keyed.select("id", "digest").join(
        keyed.groupBy("digest").agg(F.min("id").alias("rep")), "digest").select("id", "rep"))
    reps = keyed.join(members.select(F.col("rep").alias("id")).distinct(), "id", "left_semi").dropDuplicates(["id"])
    return reps.select(F.col("id").alias("rep"), "sh"), members


def prefix_shingles(reps: DataFrame, threshold: float) -> DataFrame:
    """(rep, n, at, shingle): each set's rarest shingles, of which similar sets share at least one."""
    each = reps.select("rep", F.explode("sh").alias("shingle"))
    shared = each.groupBy("shingle").agg(F.count("*").alias("times")).where("times > 1")
    ordered = each.join(shared, "shingle", "left").groupBy("rep").agg(
        F.array_sort(F.collect_list(F.struct(F.coalesce("times", F.lit(1)).alias("times"), "shingle"))).alias("all"))
    n = F.size("all")
    first = F.slice("all", F.lit(1), (n - F.ceil(n * threshold - 1e-9) + 1).cast("int"))
    return ordered.select("rep", n.alias("n"), F.posexplode(first).alias("at", "s")).where("s.times > 1").select(
        "rep", "n", "at", F.col("s.shingle").alias("shingle"))


def _verified(pairs: DataFrame, reps: DataFrame, threshold: float) -> DataFrame:
    """(a, b, similarity) of the pairs (a, b) whose exact Jaccard index is at least `threshold`."""
    sa, sb = reps.select(F.col("rep").alias("a"), F.col("sh").alias("sa")), reps.select(F.col("rep").alias("b"), F.col("sh").alias("sb"))
    return pairs.join(sa, "a").join(sb, "b").select("a", "b", jaccard(F.col("sa"), F.col("sb")).alias("similarity")).where(
        F.col("similarity") >= threshold)


def jaccard(a: Column, b: Column) -> Column:
    inter = F.size(F.array_intersect(a, b)).cast("double")
    return inter / (F.size(a) + F.size(b) - inter)


def _possible(threshold: float) -> Column:
    """Whether sets of na and nb shingles that share the one at places ia and ib can be similar enough."""
    most = F.least("ia", "ib") + F.least(F.col("na") - F.col("ia"), F.col("nb") - F.col("ib"))
    return most >= threshold / (1 + threshold) * (F.col("na") + F.col("nb")) - 1e-9


def _side(prefixes: DataFrame, name: str, *more: str) -> DataFrame:
    return prefixes.select("shingle", *more, F.col("rep").alias(name), F.col("n").alias(f"n{name}"), F.col("at").alias(f"i{name}"))


def similar_pairs(reps: DataFrame, threshold: float) -> DataFrame:
    """(a, b, similarity), a < b: all representatives whose exact Jaccard index is at least `threshold`."""
    prefixes = materialize(prefix_shingles(reps, threshold))
    pairs = _side(prefixes, "a").join(_side(prefixes, "b"), "shingle").where(F.col("a") < F.col("b")).where(_possible(threshold))
    return _verified(pairs.select("a", "b").distinct(), reps, threshold)


def similar_groups(reps: DataFrame, threshold: float) -> DataFrame:
    """(node, component): the connected components of all pairs that `similar_pairs` finds, without making each pair."""
    prefixes = materialize(prefix_shingles(reps, threshold))
    nodes = reps.select(F.col("rep").alias("node"))

    def links(pairs: DataFrame) -> DataFrame:
        found = _verified(pairs.where(_possible(threshold)).select("a", "b").distinct(), reps, threshold)
        return materialize(found.select(F.col("a").alias("src"), F.col("b").alias("dst")))

    one = prefixes.groupBy("shingle").agg(F.min(F.struct("rep", "n", "at")).alias("one")).select("shingle", "one.*")
    to_one = links(_side(one, "a").join(_side(prefixes, "b"), "shingle").where("a != b"))
    group = connected_components(nodes, to_one).select(F.col("node").alias("rep"), F.col("component").alias("grp"))
    grouped = materialize(prefixes.join(group, "rep"))
    parts = grouped.select("shingle", "grp").distinct()
    apart = parts.join(parts.withColumnRenamed("grp", "grp_b"), "shingle").where("grp < grp_b")
    rest = links(apart.join(_side(grouped, "a", "grp"), ["shingle", "grp"]).join(
        _side(grouped, "b", "grp").withColumnRenamed("grp", "grp_b"), ["shingle", "grp_b"]))
    return connected_components(nodes, to_one.unionByName(rest))
