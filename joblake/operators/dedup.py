"""Keeping one row per key.

Both forms use `row_number() == 1`, which Spark plans with a partial
`WindowGroupLimit` before the shuffle: every map task keeps only its best row per
key, so a key holding a large share of the rows sends one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys, order: list[Column]) -> DataFrame:
    """The first row per key under the given order (which must break all ties)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).where("__rn = 1").drop("__rn")


def keep_latest_per_url(df: DataFrame, url: str = "url", ts: str = "scraped_at", tie: str = "job_id") -> DataFrame:
    """The current copy of each posting: latest time (a NULL time counts as latest),
    then the lowest id, which is stable across reloads. NULL urls are dropped.

    The NULL-url test runs after the window and also reads the id (never NULL), so
    the optimizer keeps it there: pushed below the record parse, it would parse every
    record a second time just to read its url.
    """
    w = Window.partitionBy(url).orderBy(F.col(ts).desc_nulls_first(), F.col(tie).asc())
    ranked = df.withColumn("__rn", F.row_number().over(w))
    keep = (F.col("__rn") == 1) & (F.col(url).isNotNull() | F.col(tie).isNull())
    return ranked.where(keep).drop("__rn")
