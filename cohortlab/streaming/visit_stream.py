"""The visit series maintained while exchange-sheet lines keep arriving.

Lines are read with Structured Streaming from a folder where new Parquet
files land, in any order and batch split.  Each micro-batch:

1. cleans its lines exactly as the batch preparation does and stores the kept
   lines in a table partitioned by (patient bucket, batch id);
2. recomputes the visit series, gaps and rates of every patient bucket the
   batch touched, from all stored lines of those buckets, and replaces those
   bucket partitions of the result table.

A late line with an earlier date therefore renumbers the later visits of its
patient and revises the rate of the visit before it.  Both writes replace
whole partitions, so a micro-batch that is run again after a failure (same
batch id) leaves the same tables behind; the stream checkpoint records which
files were processed, so a restart neither loses nor repeats lines.  After
all lines have arrived the result equals the batch visit series row for row.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.plans.cohort import EXCLUDED_PATIENTS, exchange_lines, visit_lines, visit_series
from cohortlab.sources.releases import path_exists
from cohortlab.sources.tables import PROCEDURES
from cohortlab.sources.workspace import output_path

STREAM_COLUMNS = ("workbook", "sheet_row", "patient_id", "date_of_rce", "visit_number", "gap_days", "delta_hba")
DEFAULT_BUCKETS = 64


def patient_bucket(buckets: int):
    return F.pmod(F.xxhash64("patient_id"), F.lit(buckets)).cast("int")


def process_batch(batch: DataFrame, batch_id: int, state: str, buckets: int = DEFAULT_BUCKETS,
                  excluded: tuple[int, ...] = EXCLUDED_PATIENTS) -> None:
    """Store one micro-batch of raw lines and refresh the series of the buckets it touches."""
    spark = batch.sparkSession
    kept = (visit_lines(exchange_lines(batch, excluded))
            .withColumn("bucket", patient_bucket(buckets))
            .withColumn("batch_id", F.lit(int(batch_id))))
    kept = kept.select(*[c for c in kept.columns if not c.startswith("raw_")]).persist()
    try:
        touched = [r["bucket"] for r in kept.select("bucket").distinct().collect()]
        if not touched:
            return
        (kept.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("bucket", "batch_id").parquet(f"{state}/lines"))
    finally:
        kept.unpersist()
    stored = spark.read.parquet(f"{state}/lines").where(F.col("bucket").isin(touched))
    series = visit_series(stored.drop("batch_id"))
    (series.select(*STREAM_COLUMNS, "bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
           .partitionBy("bucket").parquet(f"{state}/result"))


def start_visit_stream(spark: SparkSession, source: str, state: str, pattern: str = "*.parquet",
                       files_per_batch: int | None = None, buckets: int = DEFAULT_BUCKETS,
                       available_now: bool = True):
    """Start the stream over Parquet files of exchange-sheet lines landing in `source`."""
    reader = spark.readStream.schema(PROCEDURES).option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    lines = reader.parquet(source)
    writer = (lines.writeStream.option("checkpointLocation", f"{state}/checkpoint")
              .foreachBatch(lambda df, bid: process_batch(df, bid, state, buckets)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_visit_stream(spark: SparkSession, state: str) -> DataFrame:
    """The maintained visit series, empty as long as no line was kept."""
    if not path_exists(spark, f"{state}/result"):
        return visit_series(exchange_lines(spark.createDataFrame([], PROCEDURES))).select(*STREAM_COLUMNS)
    return spark.read.parquet(f"{state}/result").select(*STREAM_COLUMNS)


def visit_rates_stream(spark: SparkSession, folder: str, root: str | None = None, state: str | None = None) -> DataFrame:
    """Run the stream over the exchange-sheet files of `folder` until all have arrived; return the series.

    With the `state` folder of an earlier run, only files that have come since
    are read; without it, the run starts afresh in a folder of its own.
    """
    state = state or f"{output_path(spark, 'visit_rates_stream', folder, root)}/{uuid.uuid4().hex}"
    table = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/procedures.parquet")
    files = table.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    # a table is a folder of part files on a cluster, and may be a single file elsewhere
    whole = files.getFileStatus(table).isDirectory()
    source, pattern = (table.toString(), "*.parquet") if whole else (folder, "procedures*.parquet")
    query = start_visit_stream(spark, source, state, pattern=pattern)
    query.awaitTermination()
    return read_visit_stream(spark, state)
