"""Building a Spark session with the settings the jobs assume."""

from __future__ import annotations

import ctypes
import os
from contextlib import suppress

import pyarrow as pa
from pyspark.sql import SparkSession

#: Rows and bytes that travel to a Python worker at once.
BATCH_ROWS, BATCH_BYTES = 1000, 4 << 20


def get_session(master: str | None = None, app_name: str = "joblake", shuffle_partitions: int | None = None,
                extra: dict | None = None) -> SparkSession:
    """A session in UTC with adaptive execution on and the web UI off.

    On a cluster, leave `master` unset and size `shuffle_partitions` for the data
    (about one partition per 128-256 MB of shuffled data); AQE coalesces small ones.
    """
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel(os.environ.get("JOBLAKE_LOG_LEVEL", "ERROR"))
    return spark


_SHIPPED: set = set()


def ship_package(spark: SparkSession) -> None:
    """Makes this package importable in executor Python workers (once per application).

    Stages that run Python on executors (HTML parsing, grouped pandas steps) pickle
    functions by reference to this package, so the workers need it on their path.
    """
    import shutil
    import tempfile

    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out = tempfile.mkdtemp(prefix="joblake-pkg-")
    archive = shutil.make_archive(os.path.join(out, "joblake"), "zip", os.path.dirname(pkg_dir), "joblake")
    sc.addPyFile(archive)
    _SHIPPED.add(key)


def prepare_workers(spark: SparkSession) -> None:
    """Makes the package importable on executors and lets at most BATCH_ROWS rows, or about BATCH_BYTES, travel to Python at once.

    The session's default of 10,000 rows a batch suits short rows; that many pages, files or documents can fill an executor.
    """
    ship_package(spark)
    rows, size = (f"spark.sql.execution.arrow.{key}" for key in ("maxRecordsPerBatch", "maxBytesPerBatch"))
    if not 0 < int(spark.conf.get(rows)) <= BATCH_ROWS:
        spark.conf.set(rows, str(BATCH_ROWS))
    if spark.conf.get(size, None) is None:
        spark.conf.set(size, str(BATCH_BYTES))


def release_memory() -> None:
    """Gives freed memory back to the machine. Python workers outlive their tasks, and the next stage's need it."""
    pa.default_memory_pool().release_unused()
    with suppress(AttributeError, OSError):  # other C libraries than glibc have no such function
        ctypes.CDLL(None).malloc_trim(0)
