"""Session settings and shared storage locations.

Every job calls :func:`configure` first.  It pins the session clock to UTC
(event times, dates and day parts are defined in UTC) and makes sure adaptive
query execution is on, so that Spark can coalesce small shuffles, turn joins
against sides that turn out to be small into broadcast joins, and split skewed
join partitions at run time.  Tables of many folders are listed by a bounded number of tasks.

Intermediate results that must survive executor loss are written under the
folder the cluster names in ``spark.checkpoint.dir``; :func:`work_dir` hands out
a fresh sub-folder for each run.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: the clock, run-time re-planning of shuffles, joins and
# skewed partitions, and the number of tasks that list a table's folders.  By default each
# folder gets a task of its own, up to 10,000, and starting one costs more than its listing.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "256",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the session settings the library depends on and return the session."""
    for key, value in SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    It is read from the running context or from ``spark.checkpoint.dir``.  Only
    when neither names one and the session runs in local mode does the library
    set its own, a new temporary folder on the one machine that runs every task.
    A cluster without a configured folder is an error: a machine-local folder
    would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured and sc.master.startswith("local"):
        configured = tempfile.mkdtemp(prefix="martkit-checkpoint-")
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, empty location under the checkpoint folder for one run of ``name``."""
    return f"{checkpoint_root(spark).rstrip('/')}/martkit/{name}/{uuid.uuid4().hex}"


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle width, used to size range buckets."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
