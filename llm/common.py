"""Small helpers shared by the operators of this package."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk.session import reliable_checkpoint

#: ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

#: The column in which ``with_row_key`` numbers rows.
ROW_KEY = "_row"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def fold(doc_id: Column, folds: int) -> Column:
    """A row's fold: crc32 of its id written as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % F.lit(folds)


def saved(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder, and read from there by whatever follows."""
    return reliable_checkpoint(df)


def with_row_key(df: DataFrame) -> DataFrame:
    """``df`` with a number of its own for each row, written once so that every later read sees the same numbers."""
    return saved(df.withColumn(ROW_KEY, F.monotonically_increasing_id()))
