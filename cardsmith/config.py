"""Session settings and the shared folder jobs write their stores into.

Jobs that must write (deck store, rejects, progress marks, exports) write under
the folder the cluster names in ``spark.checkpoint.dir``; that folder is shared
by all executors, so a lost executor never loses a written table. A session
without one is refused; ``local_session`` sets a fresh local folder for itself.
"""

from __future__ import annotations

import os
import sys
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a job wants on any cluster: adaptive execution re-plans joins and
# partition counts from runtime sizes and splits skewed shuffle partitions;
# page scans use 64 MB splits because the html shred is CPU-bound Python and
# smaller splits spread it over more tasks; shuffles aim at 128 MB partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "64m",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder of the session: the setting ``spark.checkpoint.dir``,
    or the folder given to ``SparkContext.setCheckpointDir``."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "This job writes tables that all executors must reach. Start the session with "
            "spark.checkpoint.dir set to a folder on shared storage."
        )
    return root


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder under the checkpoint root for one run of one job."""
    root = checkpoint_root(spark)
    path = f"{root.rstrip('/')}/cardsmith/{name}/{uuid.uuid4().hex}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", ""), exist_ok=True)
    return path


def local_session(app: str = "cardsmith", cores: int = 8, partitions: int = 8) -> SparkSession:
    """A local session with the recommended settings (tests, single machine)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
    )
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if not (spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cardsmith-"))
    return spark


def ship_by_value(module_name: str) -> None:
    """Pickle the functions of a module by value into Python tasks.

    The Python stages of the jobs (the html shred, the grouped pandas steps)
    then run on executors that do not have this package installed; without
    it, a cluster needs the package shipped with ``--py-files``.
    """
    from pyspark import cloudpickle

    module = sys.modules[module_name]
    try:
        cloudpickle.register_pickle_by_value(module)
    except ValueError:
        pass


def materialize(df):
    """Write a DataFrame reused by several branches of a job once, as a
    checkpoint in the shared checkpoint folder, and read it from there: the
    Python stage that produced it runs once, the plan is cut short, and a
    lost executor does not lose it. Its hash partitioning is kept."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
