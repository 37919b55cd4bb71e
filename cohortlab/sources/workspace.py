"""Shared output folder and table sink.

Prepared tables are written under the folder that the cluster names in
``spark.checkpoint.dir``; that folder is shared by all executors, so a
written table survives the loss of any executor and cuts the lineage of the
jobs that read it.  Only a local session without that setting gets a fresh
scratch folder of its own.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_folder(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session (set for local sessions only)."""
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not folder:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
        folder = tempfile.mkdtemp(prefix="cohortlab-")
        sc.setCheckpointDir(folder)
        folder = sc.getCheckpointDir() or folder
    return folder.rstrip("/")


def output_path(spark: SparkSession, name: str, folder: str, root: str | None = None) -> str:
    """Where the table `name` made from `folder` is written.

    Under a `root` of the caller's, tables keep their plain names. In the shared
    folder, each application and each input folder has a place of its own.
    """
    if root:
        return f"{root.rstrip('/')}/{name}"
    source = hashlib.sha256(folder.rstrip("/").encode()).hexdigest()[:16]
    return f"{shared_folder(spark)}/tables/{spark.sparkContext.applicationId}/{source}/{name}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                fmt: str = "parquet") -> DataFrame:
    """Write `df` to `path`, replacing any earlier output whole, and read it back."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static").format(fmt)
    if fmt == "csv":
        writer = writer.option("header", "true")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    reader = df.sparkSession.read.format(fmt).schema(df.schema)
    if fmt == "csv":
        reader = reader.option("header", "true")
    return reader.load(path).select(*df.columns)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within this block, Spark deletes the shuffle files of a query as soon as it ends.

    Otherwise they stay until the driver collects its garbage, and those of many
    steps fill the disks of the executors.
    """
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Store `df` as Parquet in the shared folder and return a frame that reads it.

    Reports that read one derived table many times (summaries, ranks and tests
    of the same per-patient rows) would otherwise re-plan and re-run the whole
    visit derivation once per use.  Reading the stored table keeps each plan
    small, fetches only the columns a report needs, and lets a lost executor's
    work be re-read instead of recomputed.
    """
    path = f"{shared_folder(df.sparkSession)}/stages/{uuid.uuid4().hex}"
    with short_lived_shuffles(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
