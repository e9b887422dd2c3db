"""Session construction and the shared work folder.

Jobs that persist intermediate tables or streaming checkpoints do so under the
folder the cluster names in ``spark.checkpoint.dir``. Only when that setting is
absent on a local master (a laptop or a test run) is a private temporary folder made.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Parquet tables keep their partition metadata in the catalog.
    "spark.sql.sources.partitionOverwriteMode": "static",
}

LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
LISTING_TASKS_PER_CORE = 4


def build_session(master: str = "local[*]", app: str = "gridwork",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session with adaptive execution, UTC time and no web UI."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The folder that driver and executors share, as ``spark.checkpoint.dir`` names it.

    Where the setting is absent, a local session gets a private temporary folder;
    a cluster session gets an error, since a folder of one machine would lose data.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[[^\]]*\])?", sc.master):
            raise RuntimeError("spark.checkpoint.dir must name a folder that all executors share")
        root = tempfile.mkdtemp(prefix="gridwork-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_folder(spark: SparkSession, purpose: str) -> str:
    """The path of a new folder under the checkpoint root; the first write creates it."""
    return f"{checkpoint_root(spark)}/gridwork/{purpose}-{uuid.uuid4().hex[:12]}"


def bound_listing(spark: SparkSession) -> None:
    """Lists the folders of large tables in a few tasks per core.

    Spark's own limit is 10,000 tasks. With a folder per race, starting them takes far
    longer than the listing, and does so again for every table that is read. A lower
    setting stays as it is.
    """
    tasks = LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    if int(spark.conf.get(LISTING_TASKS)) > tasks:
        spark.conf.set(LISTING_TASKS, str(tasks))


def run_tag() -> str:
    """A short suffix that keeps catalog namespaces of concurrent runs apart."""
    return uuid.uuid4().hex[:8]
