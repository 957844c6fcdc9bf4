"""Quality rules for documents, with a verdict on each host from its documents' rule failures.

Each text gets word, symbol and repetition counts and passes or fails fixed rules. A text that fails any is rejected. Failures
are also added up by host (the `source` column). A host's failure rate is shrunk towards that of all hosts with a beta
prior fitted to their rates, so a host with few documents isn't judged on chance. Documents of hosts
whose shrunk rate is above the limit are rejected too.

Nulls and odd rows: a null text has no words and fails; documents without a host are judged by
their own rules only; repeated rows are judged and counted one by one; an empty table gives an empty result.
"""

from __future__ import annotations

from collections import Counter
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import LongType, StructField, StructType

from joblake.llm.common import documents, join_checked, prepare_workers, unused_name
from joblake.sources.tables import materialize

MIN_WORDS = 50
MAX_REPEATED_SHARE = 0.5
MAX_SYMBOLS_PER_WORD = 0.1
MAX_REPEATED_LINES_PER_WORD = 0.05
MAX_HOST_FAILURE_RATE = 0.5

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_WHITE = b" \t\n\r\x0b\x0c"
_SYMBOLS = b"#*$%&|<>"


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur at least twice."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    times = Counter(windows)
    twice = np.fromiter(map(int.__gt__, map(times.__getitem__, windows), repeat(1)), bool, len(windows))
    inside = np.zeros(len(words), bool)
    for shift in range(3):
        inside[shift:shift + len(windows)] |= twice
    return int(inside.sum())


def text_counts(text: bytes | None) -> tuple[int, int, int, int, int]:
    """The values of COUNTS for one UTF-8 text."""
    if not text:
        return 0, 0, 0, 0, 0
    words = text.split()
    characters = sum(map(len, words)) if text.isascii() else len(text.translate(None, _WHITE).decode())
    lines = [x for x in text.split(b"\n") if x and not x.isspace()]
    return (len(words), characters, len(text) - len(text.translate(None, _SYMBOLS)), len(lines) - len(set(lines)),
            repeated_words(words))


@arrow_udf(StructType([StructField(c, LongType()) for c in COUNTS]))
def _counts(text: pa.Array) -> pa.Array:
    rows = [text_counts(x.as_py()) for x in text.cast(pa.large_binary())]
    table = np.array(rows, dtype=np.int64).reshape(len(rows), len(COUNTS))
    return pa.StructArray.from_arrays([pa.array(table[:, i]) for i in range(len(COUNTS))], names=list(COUNTS))


#: Keeps Spark from moving the function into a filter as well, where it would run a second time.
_counts_once = _counts.asNondeterministic()


def with_counts(docs: DataFrame, into: str = "rule_counts") -> DataFrame:
    """`docs` with a struct of COUNTS and `base_failed`."""
    prepare_workers(docs.sparkSession)
    n, again = F.col(f"{into}.n_words"), F.col(f"{into}.n_repeat_words")
    failed = (n < MIN_WORDS) | (again > n * MAX_REPEATED_SHARE)
    return docs.withColumn(into, _counts_once("text")).withColumn(into, F.col(into).withField("base_failed", failed))


def host_verdicts(judged: DataFrame, max_rate: float = MAX_HOST_FAILURE_RATE) -> DataFrame:
    """(host, n_docs, n_failed, failure_rate, host_rejected) from rows (host, failed).

    The prior's mean and weight come from the hosts' own rates by the method of moments.
    """
    hosts = materialize(judged.where(F.col("host").isNotNull()).groupBy("host").agg(
        F.count("*").alias("n_docs"), F.sum(F.col("failed").cast("bigint")).alias("n_failed")))
    rate = F.col("n_failed") / F.col("n_docs")
    mean, spread = hosts.agg(F.sum("n_failed") / F.sum("n_docs"), F.var_samp(rate)).first()
    mean = min(max(mean or 0.0, 1e-6), 1 - 1e-6)
    weight = min(max(mean * (1 - mean) / spread - 1, 1.0), 1e6) if spread else 1e6
    shrunk = (F.col("n_failed") + mean * weight) / (F.col("n_docs") + weight)
    return hosts.withColumn("failure_rate", shrunk).withColumn("host_rejected", shrunk > max_rate)


def judge_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, COUNTS..., base_failed, host_failure_rate, kept), one row per input row.

    base_failed tells of the rules for words alone; kept also needs the limits on symbols and repeated lines, and a good host.
    """
    counted = with_counts(docs.select("doc_id", F.col("source").alias("host"), "text"))
    counted = materialize(counted.select("doc_id", "host", "rule_counts.*"))
    rated = join_checked(counted, host_verdicts(_failures(counted)).select("host", "failure_rate", "host_rejected"),
                         ["host"])
    kept = ~_failed() & ~F.coalesce("host_rejected", F.lit(False))
    return rated.select("doc_id", *COUNTS, "base_failed", F.col("failure_rate").alias("host_failure_rate"),
                        kept.alias("kept"))


def _failed(counts: str = "") -> Column:
    """Whether a text breaks any rule; `counts` is what stands before the names of its counts."""
    n = F.col(f"{counts}n_words")
    return F.col(f"{counts}base_failed") | (F.col(f"{counts}n_symbols") > n * MAX_SYMBOLS_PER_WORD) | \
        (F.col(f"{counts}n_dup_lines") > n * MAX_REPEATED_LINES_PER_WORD)


def _failures(counted: DataFrame) -> DataFrame:
    return counted.select("host", _failed().alias("failed"))


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, with the columns of `docs`.

    Texts are read twice, once for the hosts' failures and once to filter, which moves no text between executors.
    """
    counted = with_counts(docs.select(F.col("source").alias("host"), "text")).select("host", "rule_counts.*")
    bad = materialize(host_verdicts(_failures(counted)).where("host_rejected").select(F.col("host").alias("source")))
    rules = unused_name(docs, "rules")
    passed = with_counts(docs, rules).where(~_failed(f"{rules}.")).drop(rules)
    return join_checked(passed, bad, ["source"], "left_anti").select(docs.columns)


def judge_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule counts and verdict of every document."""
    return judge_documents(documents(spark, tables_dir))
