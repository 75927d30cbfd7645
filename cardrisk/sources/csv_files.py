"""Transaction extracts as CSV files on disk."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk.config import REQUIRED_COLUMNS, V_COLUMNS
from cardrisk.sources.feed_files import is_null_token, to_double

#: Columns of an extract and their types.
EXTRACT_COLUMNS: dict[str, str] = {
    "txn_id": "long",
    **{name: "double" for name in ("Time", *V_COLUMNS, "Amount", "Class")},
    "merchant_id": "string",
    "customer_id": "string",
    "received_at": "timestamp_ntz",
}


def _typed(cell: Column, dtype: str) -> Column:
    if dtype == "double":
        return to_double(cell)
    kept = F.when(~is_null_token(cell), cell)
    return kept if dtype == "string" else kept.try_cast(dtype)


def load_transactions_csv(spark: SparkSession, path: str, columns: Mapping[str, str] = EXTRACT_COLUMNS) -> DataFrame:
    """The rows of all CSV files under ``path``, typed, with columns found by each file's header.

    Files may order their columns differently but have equally many.  A
    file's header is its row that names every required column; headers are
    read first, one row for each file, and joined to the files' rows.  Null tokens, NaN,
    and cells that are not of their column's type become null; other text
    stays as it is.  Quoted text may hold line breaks, so a file is read by
    one task: write large extracts as many files.

    Fails with a ``FileNotFoundError`` naming ``path`` if it holds no file.
    """
    options = {"multiLine": True, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    try:
        cells = spark.read.options(**options).csv(path)
        found = bool(cells.columns)
    except Exception as error:
        if "PATH_NOT_FOUND" not in str(error):
            raise
        found = False
    if not found:
        raise FileNotFoundError(f"no transaction files at {path}")
    rows = cells.select(F.array(*cells.columns).alias("cells"), F.col("_metadata.file_path").alias("file"))
    is_header = F.forall(F.array(*map(F.lit, REQUIRED_COLUMNS)), lambda name: F.coalesce(F.array_contains("cells", name), F.lit(False)))
    positions = [(F.array_position("cells", name) - 1).cast("int").alias(f"at_{name}") for name in columns]
    headers = rows.where(is_header).select("file", *positions).dropDuplicates(["file"])
    body = rows.where(~is_header).join(headers, "file")
    return body.select(*[_typed(F.get("cells", F.when(F.col(f"at_{n}") >= 0, F.col(f"at_{n}"))), t).alias(n) for n, t in columns.items()])
