"""Sets of tables that describe one state of their input and are published together.

`input_files` lists the files of a folder's tables with size and time. Jobs that
read exactly these files see one state, whatever is added meanwhile, and
comparing the list again tells whether a file was replaced under them.

`publish` writes every table of a set to a folder of its own and then one small
manifest that names them all. Readers follow the newest manifest, so they see
either the whole new set or the whole old one; a failed run leaves no manifest.
Older sets stay on disk until their owner removes them.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.sources.tables import SCHEMAS, table_path
from cohortlab.sources.workspace import write_table

MANIFEST = "release string, table_name string, path string, rows long"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system that Spark can read."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(where)


def input_files(spark: SparkSession, folder: str) -> dict[str, frozenset[tuple]]:
    """Files of every sheet export in `folder`: (path, time of last change, bytes); absent tables are left out.

    Spark lists them as a table, in parallel where there are many; no file is opened.
    """
    tables = {name: table_path(folder, name) for name in SCHEMAS}
    tables = {name: path for name, path in tables.items() if path_exists(spark, path)}
    found: dict[str, set[tuple]] = {name: set() for name in tables}
    if tables:
        files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(list(tables.values()))
                 .select("path", F.unix_micros("modificationTime").alias("changed"), "length"))
        for path, changed, length in files.collect():
            name = next(name for name in tables if f"/{name}.parquet" in path)
            found[name].add((path, changed, length))
    return {name: frozenset(files) for name, files in found.items()}


def publish(spark: SparkSession, root: str, tables: Mapping[str, DataFrame], still_valid=lambda: True) -> DataFrame | None:
    """Write all `tables` below `root` and make them visible at once; returns (table_name, rows).

    If `still_valid()` is false after the last table is written, nothing becomes
    visible and the result is None.
    """
    release = f"{time.time_ns():020d}-{uuid.uuid4().hex}"
    rows = []
    for name, df in tables.items():
        path = f"{root}/{release}/{name}"
        rows.append((release, name, path, write_table(df, path).count()))
    if not still_valid():
        return None
    manifest = write_table(spark.createDataFrame(rows, MANIFEST).coalesce(1), f"{root}/manifests/{release}")
    return manifest.select("table_name", "rows")


def published_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table `name` of the newest whole set below `root`."""
    manifests = spark.read.schema(MANIFEST).option("recursiveFileLookup", "true").parquet(f"{root}/manifests")
    newest = manifests.where(F.col("table_name") == name).orderBy(F.col("release").desc()).first()
    if newest is None:
        raise ValueError(f"no set below {root} has a table {name}")
    return spark.read.parquet(newest["path"])
