"""City standardization: the spelling table check and the city/region join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from joblake import defaults as D
from joblake.functions.text import python_title_case, sql_title_case, strip_unicode

# The spelling table is a dimension of a few dozen rows; it is broadcast only below this size.
MAX_BROADCAST_SEED_ROWS = 100_000


class CitySeedError(ValueError):
    """Raised when a spelling maps to several cities, which would fan out postings."""


def city_seed_conflicts(aliases: DataFrame) -> DataFrame:
    """Spellings held by more than one row of the table: (alias_key, n_rows, n_targets).

    The key is the lower-cased spelling, untrimmed; a NULL region counts as a value.
    """
    return (
        aliases.groupBy(F.lower("alias").alias("alias_key"))
        .agg(F.count(F.lit(1)).alias("n_rows"),
             F.count_distinct(F.struct("city", "region")).alias("n_targets"))
        .where(F.col("n_rows") > 1)
    )


def checked_city_seed(aliases: DataFrame) -> tuple[DataFrame, bool]:
    """The join side of the spelling table, one row per lower-cased spelling.

    Fails when a spelling has several (city, region) targets. Returns the table and
    whether its measured size allows a broadcast join.
    """
    seed = aliases.select(F.lower("alias").alias("alias_key"), "city", "region").distinct()
    per_key = seed.groupBy("alias_key").agg(F.count(F.lit(1)).alias("n"))
    stats = per_key.agg(F.sum("n").alias("rows"),
                        F.slice(F.array_sort(F.collect_list(F.when(F.col("n") > 1, F.col("alias_key")))), 1, 10)
                        .alias("bad")).first()
    if stats is not None and stats["bad"]:
        raise CitySeedError(f"city spellings with several targets: {stats['bad']}")
    rows = (stats["rows"] or 0) if stats is not None else 0
    return seed, rows <= MAX_BROADCAST_SEED_ROWS


class CheckedSeed:
    """A spelling table already checked for conflicting spellings, with its broadcast decision."""

    def __init__(self, aliases: DataFrame):
        self.seed, self.small = checked_city_seed(aliases)


def join_city_region(df: DataFrame, aliases, ville_raw: str = "ville_raw",
                     city_out: str = "ville", region_out: str = "region") -> DataFrame:
    """Adds the standard city and its region (`aliases`: the spelling table or a `CheckedSeed`).

    A row matches a spelling when its city text, lower-cased and stripped of U+0020
    spaces, equals the lower-cased spelling (no accent folding). A miss keeps the
    trimmed, title-cased text and gets region 'Non précisé'.
    """
    checked = aliases if isinstance(aliases, CheckedSeed) else CheckedSeed(aliases)
    seed, small = checked.seed, checked.small
    seed = seed.select(F.col("alias_key").alias("__city_key"),
                       F.col("city").alias("__seed_city"), F.col("region").alias("__seed_region"))
    if small:
        seed = F.broadcast(seed)
    key = F.lower(F.trim(F.col(ville_raw)))
    joined = df.join(seed, key == F.col("__city_key"), "left")
    return (joined
            .withColumn(city_out, F.coalesce(F.col("__seed_city"), sql_title_case(F.trim(F.col(ville_raw)))))
            .withColumn(region_out, F.coalesce(F.col("__seed_region"), F.lit(D.REGION_UNKNOWN)))
            .drop("__city_key", "__seed_city", "__seed_region"))


def collector_city(ville: Column, aliases=D.CITY_ALIASES) -> Column:
    """Collector city rule: NULL for empty text, else a known alias, else Python title case."""
    m = F.create_map(*[x for k, v in aliases.items() for x in (F.lit(k), F.lit(v))])
    key = strip_unicode(F.lower(ville))
    return F.when(ville.isNull() | (ville == ""), F.lit(None).cast("string")).otherwise(
        F.coalesce(F.try_element_at(m, key), python_title_case(ville)))
