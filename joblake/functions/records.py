"""Reading fields out of offer records stored as JSON text.

A record is one JSON object. Every key is read as text: a missing key and a JSON
null both give NULL, a JSON number gives its decimal text, and an array or object
gives its JSON text. The object is parsed once per row with `from_json`; Catalyst
prunes the schema down to the fields a query uses.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Keys an offer record may carry: collector fields first, then those only newer collectors write.
RECORD_KEYS = (
    "source", "scraped_at", "titre", "entreprise", "url", "ville", "description",
    "description_complete", "salaire_raw", "skills", "detail_scraped",
    "secteur", "niveau_etudes", "experience", "nb_postes", "date_publication", "date_limite",
    "type_contrat", "teletravail",
)

RECORD_SCHEMA = T.StructType([T.StructField(k, T.StringType(), True) for k in RECORD_KEYS])


def record_fields(json_text: Column, keys=RECORD_KEYS) -> Column:
    """Struct of the given record keys as text, parsed once from the JSON text."""
    schema = T.StructType([T.StructField(k, T.StringType(), True) for k in keys])
    return F.from_json(json_text, schema)


def record_map(json_text: Column) -> Column:
    """The record as a map of key to text value; a JSON null value is a NULL map value."""
    return F.from_json(json_text, T.MapType(T.StringType(), T.StringType()))


def with_record_fields(df, json_col: str = "raw_json", keys=RECORD_KEYS, prefix: str = ""):
    """Adds one text column per record key (named `prefix + key`)."""
    rec = "__rec"
    out = df.withColumn(rec, record_fields(F.col(json_col), keys))
    return out.select(*df.columns, *[F.col(f"{rec}.{k}").alias(prefix + k) for k in keys])


def parse_iso_timestamp(text: Column) -> Column:
    """ISO-8601 timestamp text to a UTC timestamp; NULL when it is not one.

    Accepts a date with a `T` or space before the time, optional seconds and fraction,
    and an optional `Z` or numeric offset; text without an offset is read as UTC.
    """
    iso = r"\A\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?\z"
    full = F.regexp_replace(text, r"([T ]\d{2}:\d{2})(Z|[+-]\d{2}:?\d{2})?\z", "$1:00$2")
    zoned = F.when(full.rlike(r"(Z|[+-]\d{2}:?\d{2})\z"), full).otherwise(F.concat(full, F.lit("Z")))
    return F.when(text.rlike(iso), F.try_to_timestamp(zoned))


def utc_day(ts) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / F.lit(86_400_000_000)).cast("int"))
