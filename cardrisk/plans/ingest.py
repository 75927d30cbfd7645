"""Resumable ingest of landed partner files, with a ledger of the files that are done.

Files are taken one landing day at a time.  A day's rows are written first, then its
files enter the ledger.  A run looks the ledger up before it parses anything, so after a stop
it goes on with the files that are not in it, and a day that was cut short is
written anew.  Rows count only once their day is in the ledger.
"""

from __future__ import annotations

import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk.sources import feed_files
from cardrisk.sources.tables import read_feed_lines

LEDGER = "file_name string, landed_at timestamp_ntz, missing_columns array<string>, batch string"


def finished_files(spark: SparkSession, output_dir: str) -> DataFrame:
    """The ledger: each finished file, when it landed, the required columns it lacks, and its batch."""
    try:
        return spark.read.schema(LEDGER).parquet(f"{output_dir}/files")
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], LEDGER)
        raise


def ingested_rows(spark: SparkSession, output_dir: str) -> DataFrame:
    """Typed rows of all valid files in the ledger."""
    batches = [r.batch for r in finished_files(spark, output_dir).select("batch").distinct().collect()]
    return spark.read.parquet(*[f"{output_dir}/rows/{batch}" for batch in sorted(batches)])


def run_ingest(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Parse the files under ``data_dir`` that no earlier run into ``output_dir`` has finished; returns the ledger.

    Files that lack a required column give no rows; the ledger names what they lack.  A batch is
    named after its day and the number of batches which that day had before, for files that come late.
    """
    lines = read_feed_lines(spark, data_dir).withColumn("landed_at", F.col("landed_at").cast("timestamp_ntz"))
    landed = lines.groupBy("file_name").agg(F.min("landed_at").alias("landed_at")).withColumn("day", F.to_date("landed_at"))
    ledger = finished_files(spark, output_dir)
    waiting = landed.join(ledger.select("file_name"), "file_name", "left_anti")
    days = [r.day for r in waiting.select("day").distinct().orderBy("day").collect()]
    earlier = {r.day: r.batches for r in ledger.groupBy(F.to_date("landed_at").alias("day")).agg(F.countDistinct("batch").alias("batches")).collect()}
    for day in days:
        batch = f"{day}-{earlier.get(day, 0)}"
        _ingest_day(lines, waiting.where(F.col("day") == day), day, batch, output_dir)
    return finished_files(spark, output_dir)


def _ingest_day(lines: DataFrame, files: DataFrame, day: datetime.date, batch: str, output_dir: str) -> None:
    # a line never lands before its file, so older lines need not be read
    own = lines.where(F.col("landed_at") >= F.lit(day).cast("timestamp_ntz")).join(files.select("file_name"), "file_name", "left_semi")
    feed_files.parse_feed_lines(own).write.mode("overwrite").parquet(f"{output_dir}/rows/{batch}")
    headers = feed_files.file_headers(own).select("file_name", "missing_columns")
    done = files.join(headers, "file_name", "left").select("file_name", "landed_at", "missing_columns", F.lit(batch).alias("batch"))
    done.write.mode("append").parquet(f"{output_dir}/files")
