"""Streaming jobs over the landing folder of JSON batch files.

New files are picked up oldest first (by modification time, which is when they
landed). Every job keeps its progress in a checkpoint folder, so a restart resumes
where it stopped. Sinks are replay-safe: every job writes one folder per micro-batch id, so a replayed
micro-batch overwrites its own output instead of appending twice. A trigger runs few jobs and reads nothing that
earlier ones wrote, so that many small triggers cost little more than a large one. What is done to every row is part of the
stream, so it is described to Spark once and not in every trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from joblake import defaults as D
from joblake.functions.records import parse_iso_timestamp, utc_day
from joblake.operators.skills import skill_hits
from joblake.plans import batches
from joblake.sources.batches import offer_text, parse_batch_files, readable_batches, unnest_offers, write_quarantine
from joblake.sources.tables import folder_names, is_local, is_written, move_into_table, path_exists


def landing_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming (file_name, landed_at, body) of batch-named files landing in the folder."""
    reader = (spark.readStream.format("text").option("wholetext", True)
              .option("pathGlobFilter", D.BATCH_FILE_GLOB).option("maxFileAge", "36500d"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    df = reader.load(folder)
    return df.select(F.col("_metadata.file_name").alias("file_name"),
                     F.col("_metadata.file_modification_time").alias("landed_at"),
                     F.col("value").alias("body"))


_FILE_MANAGER = "spark.sql.streaming.checkpointFileManagerClass"
#: Writes each checkpoint file with a few system calls. The default also asks for links and permissions, for which Hadoop starts
#: several processes a file where it has no native library.
LOCAL_FILE_MANAGER = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"


def _choose_file_manager(spark: SparkSession, checkpoint: str) -> None:
    """Checkpoints on a local disk get the simpler file manager, all others Spark's own choice. One that the user named stays."""
    local, named = is_local(spark, checkpoint), spark.conf.get(_FILE_MANAGER, None)
    if local and named is None:
        spark.conf.set(_FILE_MANAGER, LOCAL_FILE_MANAGER)
    elif not local and named == LOCAL_FILE_MANAGER:
        spark.conf.unset(_FILE_MANAGER)


def run_available(stream: DataFrame, handler, checkpoint: str, output_mode: str = "append") -> None:
    """Processes everything available now, then stops; progress is kept in `checkpoint`.

    Streams don't merge small shuffle partitions, and each costs a task and its state files in every trigger. So there are
    no more of them than cores.
    """
    spark, partitions = stream.sparkSession, "spark.sql.shuffle.partitions"
    _choose_file_manager(spark, checkpoint)
    before = spark.conf.get(partitions)
    spark.conf.set(partitions, str(min(int(before), spark.sparkContext.defaultParallelism)))
    try:
        q = stream.writeStream.outputMode(output_mode).foreachBatch(handler).option("checkpointLocation", checkpoint).trigger(
            availableNow=True).start()
    finally:
        spark.conf.set(partitions, before)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def _batch_dir(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id}"


def _read_batches(spark: SparkSession, root: str, before: int | None = None) -> DataFrame | None:
    """Rows written by earlier micro-batches (all, or those with a lower batch id)."""
    if not path_exists(spark, root):
        return None
    df = spark.read.option("basePath", root).parquet(root)
    return df if before is None else df.where(F.col("batch_id") < before)


def _landed_offers(files: DataFrame) -> DataFrame:
    """Offers as `unnest_offers` gives them, and a row without `pos` for each malformed file."""
    offer = F.struct(*(F.lit(None).cast("string").alias(name) for name in ("text", "plain")))
    parsed = parse_batch_files(files).where("is_batch")
    offers = unnest_offers(parsed.withColumn("offres", F.when(F.col("is_json"), F.col("offres")).otherwise(F.array(offer))))
    return offers.withColumn("pos", F.when(F.col("record_text").isNotNull(), F.col("pos")))


def _set_aside_malformed(rows: DataFrame, state_dir: str, batch_id: int, n_malformed: int) -> None:
    """Lists a micro-batch's malformed files. The first micro-batch always writes its list, so that the table exists."""
    if batch_id == 0 or n_malformed:
        write_quarantine(rows.where(F.col("pos").isNull()).select("file_name", F.lit("malformed JSON").alias("reason")),
                         _batch_dir(f"{state_dir}/quarantine_files", batch_id))


# ---- incremental load into the raw table ----------------------------------------------------

def _id_base(spark: SparkSession, raw_path: str, state_dir: str, batch_id: int) -> int:
    """The largest id written before micro-batch `batch_id`.

    The raw table's maximum is read once, when the stream first runs, and kept in the state folder; later runs
    add the ids of the stream's own log.
    """
    start = f"{state_dir}/id_start"
    if not is_written(spark, start):
        raw = spark.read.parquet(raw_path).agg(F.coalesce(F.max("id"), F.lit(0)).alias("id")).first()[0]
        spark.createDataFrame([(int(raw),)], "id bigint").write.mode("overwrite").parquet(start)
    base = spark.read.parquet(start).first()[0]
    earlier = _read_batches(spark, f"{state_dir}/log", before=batch_id)
    logged = earlier.agg(F.max("id")).first()[0] if earlier is not None else None
    return int(max(base, logged or 0))


LOG_SCHEMA = ("file_name string, pos int, id bigint, loaded_at timestamp, scraped_at timestamp, source string, url string, "
              "raw_json string")


def ingest_incremental(spark: SparkSession, folder: str, raw_path: str, state_dir: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Appends every valid offer of newly landed files to the raw table exactly once.

    Offers need a non-empty url; those with an unreadable scraped_at and malformed
    files go to quarantine folders. A micro-batch's raw rows are written once to the state
    folder, ids continuing above every id written before, and their files then moved beside
    those of the raw table. A repeated micro-batch moves only what is left. A log
    (file_name, pos, id, url, scraped_at, source) stays in the state folder. Returns the whole log.
    """
    log_root = f"{state_dir}/log"
    last_id = None  # read when this run's first micro-batch starts, then carried on

    def handle(converted: DataFrame, batch_id: int) -> None:
        nonlocal last_id
        s = converted.sparkSession
        if last_id is None:
            last_id = _id_base(s, raw_path, state_dir, batch_id)
        converted = converted.persist()
        rows, refused = converted.where(F.col("pos").isNotNull()), F.col("reason").isNotNull()
        n_files, span, n_refused, n_malformed = converted.groupBy("file_name").agg(
            (F.max("pos") + 1).alias("span"), F.count_if(refused).alias("refused")).agg(
            F.count("span"), F.sum("span"), F.sum("refused"), F.count_if(F.col("span").isNull())).first()
        _set_aside_malformed(converted, state_dir, batch_id, n_malformed)
        if batch_id == 0 or n_refused:
            write_quarantine(rows.where(refused).select("file_name", "pos", "url", "reason"),
                             _batch_dir(f"{state_dir}/quarantine_offers", batch_id))
        log, added = _batch_dir(log_root, batch_id), _batch_dir(f"{state_dir}/added", batch_id)
        repeated = is_written(s, log)
        if not repeated:
            accepted = batches.assign_ids(rows.where(~refused), F.lit(last_id), n_files)
            accepted.select("file_name", "pos", "id", F.current_timestamp().alias("loaded_at"),
                            "scraped_at", "source", "url", "raw_json").write.mode("overwrite").parquet(log)
        logged = s.read.schema(LOG_SCHEMA).parquet(log)
        if not is_written(s, added):
            logged.select("id", "loaded_at", "scraped_at", "source", "raw_json").write.mode("overwrite").parquet(added)
        move_into_table(s, added, raw_path)
        last_id = max(last_id, logged.agg(F.max("id")).first()[0] or 0) if repeated else last_id + (span or 0)
        converted.unpersist()

    offers = _landed_offers(landing_stream(spark, folder, max_files_per_trigger)).where(
        F.col("pos").isNull() | (F.col("url") != ""))
    run_available(batches.convert_for_load(offers.select("file_name", "pos", "record", "record_text")), handle,
                  f"{state_dir}/checkpoint")
    out = _read_batches(spark, log_root)
    if out is None:
        return spark.createDataFrame([], "file_name string, pos int, url string, scraped_at timestamp, source string")
    return out.select("file_name", "pos", "url", "scraped_at", "source")


# ---- running counts -------------------------------------------------------------------

#: So many folders of counts are folded into one, and so many of those into a larger one.
FOLD_COUNT = 50


class CountLog:
    """Counts by key, stored as what each micro-batch adds to them.

    An addition may have several rows of a key, so a micro-batch needs no shuffle; they are summed when additions are folded or read.
    Micro-batches are numbered from 0, and a folder `a-b` holds the sums of those from a up to b. The folders to be read follow
    from their number alone, so a trigger looks at earlier ones only when a group is full, and a repeated one changes nothing.
    """

    def __init__(self, root: str, **key: str):
        """`key` has the key's columns and their types."""
        self.root, self.key = root, tuple(key)
        self.schema = ", ".join(f"{name} {kind}" for name, kind in (key | {"offers": "bigint"}).items())

    def add(self, counts: DataFrame, batch_id: int) -> None:
        """Stores `counts` (the key and offers; keys may repeat) as the addition of micro-batch `batch_id`."""
        spark, end, size = counts.sparkSession, batch_id + 1, 1
        counts.write.mode("overwrite").parquet(self._folder(batch_id, end))
        while end % (size * FOLD_COUNT) == 0:
            start, parts = end - size * FOLD_COUNT, range(end - size * FOLD_COUNT, end, size)
            rows = spark.read.schema(counts.schema).parquet(*(self._folder(a, a + size) for a in parts))
            self._sums(rows).write.mode("overwrite").parquet(self._folder(start, end))
            size *= FOLD_COUNT

    def total(self, spark: SparkSession) -> int:
        """How many micro-batches are stored."""
        return max((int(name.split("-")[1]) for name in folder_names(spark, self.root)), default=0)

    def read(self, spark: SparkSession) -> DataFrame | None:
        """One row per key with the sum of its offers; None before the first micro-batch."""
        total = self.total(spark)
        if total == 0:
            return None
        return self._sums(self.additions(spark, 0, total))

    def additions(self, spark: SparkSession, start: int, end: int) -> DataFrame:
        """What micro-batches `start` to `end` - 1 added; keys may repeat."""
        return spark.read.schema(self.schema).parquet(*(self._folder(a, b) for a, b in self._spans(end, start)))

    @staticmethod
    def _spans(total: int, start: int = 0) -> list[tuple[int, int]]:
        """The fewest folders that hold micro-batches `start` to `total` - 1."""
        spans = []
        while start < total:
            size = 1
            while start % (size * FOLD_COUNT) == 0 and start + size * FOLD_COUNT <= total:
                size *= FOLD_COUNT
            spans.append((start, start + size))
            start += size
        return spans

    def _sums(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self.key).agg(F.sum("offers").alias("offers"))

    def _folder(self, start: int, end: int) -> str:
        return f"{self.root}/{start}-{end}"


def _list_malformed(counts: CountLog, spark: SparkSession, state_dir: str) -> None:
    """Lists the malformed files of all micro-batches since the last list, whose folder tells how far it went."""
    root, end = f"{state_dir}/quarantine_files", counts.total(spark)
    start = max((int(name.split("=")[1]) for name in folder_names(spark, root) if is_written(spark, f"{root}/{name}")), default=0)
    if start < end:
        write_quarantine(counts.additions(spark, start, end).where(F.col("competence").isNull()).select(
            F.col("url").alias("file_name"), F.lit("malformed JSON").alias("reason")), _batch_dir(root, end))


def stream_skill_counts(spark: SparkSession, folder: str, state_dir: str,
                        max_files_per_trigger: int | None = None, vocabulary=D.SKILLS) -> DataFrame:
    """Per skill: matching offers (repeats included) and distinct non-empty urls, kept up to date.

    Each trigger stores its offers per (skill, url), so a restart goes on from the counts so far. Malformed files are
    stored with them, without a skill and with their name as url, and listed in `state_dir/quarantine_files` when the
    available files have been read.
    """
    counts = CountLog(f"{state_dir}/counts", competence="string", url="string")
    malformed = F.col("pos").isNull()
    offers = _landed_offers(landing_stream(spark, folder, max_files_per_trigger)).select(
        "pos", F.when(malformed, F.col("file_name")).otherwise(F.col("url")).alias("url"),
        offer_text(F.col("record"), "description").alias("description"))
    skills = F.when(malformed, F.array(F.lit(None).cast("string"))).otherwise(skill_hits(F.col("description"), vocabulary))
    run_available(offers.select(F.explode(skills).alias("competence"), "url", F.lit(1).cast("bigint").alias("offers")),
                  counts.add, f"{state_dir}/checkpoint")
    found = counts.read(spark)
    if found is None:
        return spark.createDataFrame([], "competence string, offers bigint, urls bigint")
    _list_malformed(counts, spark, state_dir)
    return found.where(F.col("competence").isNotNull()).groupBy("competence").agg(
        F.sum("offers").cast("bigint").alias("offers"),
        F.count_distinct(F.when(F.col("url") != "", F.col("url"))).alias("urls"))


# ---- daily offer counts -----------------------------------------------------------------------

def stream_daily_offer_counts(spark: SparkSession, folder: str, state_dir: str,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Offers per (keyword, UTC scrape day), with distinct urls and files; late files update old days.

    An offer is never dropped for arriving late: each trigger stores its offers per (keyword, day, url, file), which add
    to whatever day they belong to.
    """
    counts = CountLog(f"{state_dir}/counts", keyword="string", scrape_date="date", url="string", file_name="string")

    offers = unnest_offers(readable_batches(parse_batch_files(landing_stream(spark, folder, max_files_per_trigger)))).select(
        "file_name", "keyword", "url", parse_iso_timestamp(F.col("scraped_at_text")).alias("ts"))
    dated = offers.where(F.col("ts").isNotNull()).withColumn("scrape_date", utc_day("ts"))
    run_available(dated.select(*counts.key, F.lit(1).cast("bigint").alias("offers")), counts.add, f"{state_dir}/checkpoint")
    found = counts.read(spark)
    if found is None:
        return spark.createDataFrame([], "keyword string, scrape_date date, offers bigint, urls bigint, files bigint")
    return found.groupBy("keyword", "scrape_date").agg(
        F.sum("offers").cast("bigint").alias("offers"),
        F.count_distinct(F.when(F.col("url") != "", F.col("url"))).alias("urls"),
        F.count_distinct("file_name").alias("files"))


# ---- first sighting of each url -------------------------------------------------------------

FIRST_SEEN_SCHEMA = ("url string, first_file string, first_pos int, first_landed_at timestamp, "
                     "keyword string, titre string")


def stream_first_seen_postings(spark: SparkSession, folder: str, state_dir: str,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Each non-empty url once, from its first offer by (landed_at, file_name, pos).

    A streaming aggregation keeps each url's first offer and the first and last trigger that had the url, so each trigger
    costs only its own files. A url is emitted by the first of them, which appends its rows to the output.
    """
    sink = f"{state_dir}/first_seen"
    offers = unnest_offers(readable_batches(parse_batch_files(landing_stream(spark, folder, max_files_per_trigger))))
    rows = offers.where(F.col("url").isNotNull() & (F.col("url") != "")).select(
        "url", F.struct(F.col("landed_at").alias("first_landed_at"), F.col("file_name").alias("first_file"),
                        F.col("pos").alias("first_pos"), "keyword", "titre").alias("offer"),
        F.current_timestamp().alias("trigger"))  # one time for the whole micro-batch, the same when it's repeated
    seen = rows.groupBy("url").agg(F.min("offer").alias("offer"), F.min("trigger").alias("first"), F.max("trigger").alias("last"))

    def emit(touched: DataFrame, batch_id: int) -> None:
        new = touched.where(F.col("first") == F.col("last")).select("url", "offer.*")
        new.select("url", "first_file", "first_pos", "first_landed_at", "keyword", "titre").write.mode("overwrite").parquet(
            _batch_dir(sink, batch_id))

    run_available(seen, emit, f"{state_dir}/checkpoint", "update")
    if not path_exists(spark, sink):
        return spark.createDataFrame([], FIRST_SEEN_SCHEMA)
    return _read_batches(spark, sink).drop("batch_id")
