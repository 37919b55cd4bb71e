"""Spark session settings that the jobs in this package are designed for."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution (runtime broadcast of
# small sides, skew-join splitting, partition coalescing) and UTC dates.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}

# Bytes of sheet exports for each shuffle partition, and shuffled bytes for each task: numbers typed in sheets take up to
# thirty times as much memory while they are sorted and joined.
INPUT_PER_PARTITION = 4 * 2**20
SHUFFLED_PER_TASK = "spark.sql.adaptive.advisoryPartitionSizeInBytes", "16m"


def deal_finely(spark: SparkSession, size: int) -> None:
    """Give the session at least the shuffle partitions that `size` bytes of input need.

    A task's share of a shuffle then does not grow with the input. Adaptive
    execution puts small partitions together again, up to 16 MB unless the
    session has a size of its own.
    """
    needed = -(-size // INPUT_PER_PARTITION)
    if needed > int(spark.conf.get("spark.sql.shuffle.partitions")):
        spark.conf.set("spark.sql.shuffle.partitions", str(needed))
    name, most = SHUFFLED_PER_TASK
    if spark.conf.get(name, None) is None:
        spark.conf.set(name, most)


def local_session(app: str = "cohortlab", cores: int | str = "*", shuffle_partitions: int = 8,
                  driver_memory: str = "8g", extra: dict | None = None) -> SparkSession:
    """A local session for development and tests."""
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.driver.memory", driver_memory))
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    os.environ.setdefault("PYARROW_IGNORE_TIMEZONE", "1")
    return spark


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors (once per application).

    The pandas UDFs and grouped-map functions of the package are unpickled
    on executors, which need the package on their path; this zips it and adds
    it with ``addPyFile``, as ``--py-files`` would.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    import shutil
    import tempfile
    from pathlib import Path

    package_dir = Path(__file__).resolve().parent
    target = Path(tempfile.mkdtemp(prefix="cohortlab-pkg-")) / "cohortlab"
    archive = shutil.make_archive(str(target), "zip", root_dir=package_dir.parent, base_dir=package_dir.name)
    sc.addPyFile(archive)
    _SHIPPED.add(app)
