"""Landed partner CSV files, stored one row per line, parsed into typed transactions.

Each file is the set of lines sharing ``file_name``; line 1 is its header.
Lines are parsed in parallel with Spark's own CSV parser (``from_csv``, which
handles double-quote quoting and ``""`` escapes) into string cells.  Each
file's header becomes one small row of column positions, joined back to the
file's data lines on ``file_name``, so columns bind by header name whatever
their order.  Cells become doubles with ``try_cast``; null tokens and text
that does not parse become null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrisk.config import NULL_TOKENS, REQUIRED_COLUMNS, V_COLUMNS
from cardrisk.functions.expressions import any_null_or_nan

NOTE = "note"
PARSED_COLUMNS = ("Time", *V_COLUMNS, "Amount", "Class")
HAS_NOTE = "_has_note"
# A decimal number with an optional exponent, or infinity.
NUMBER = r"^[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:inf|infinity))$"


def strip_line(line: Column | str = "line") -> Column:
    """The line without one trailing carriage return."""
    c = F.col(line) if isinstance(line, str) else line
    return F.regexp_replace(c, r"\r\z", "")


def header_width(lines: DataFrame) -> int:
    """An upper bound on the number of header fields over all files (one small aggregate)."""
    row = lines.where(F.col("line_no") == 1).agg(F.max(F.size(F.split(strip_line(), ",", -1)))).first()
    return max(int(row[0] or 1), 1)


def split_cells(line: Column, width: int) -> Column:
    """The CSV cells of a line as an array of ``width`` strings (missing cells are null)."""
    schema = ", ".join(f"c{i} string" for i in range(width))
    parsed = F.from_csv(line, schema, {"quote": '"', "escape": '"', "mode": "PERMISSIVE", "nullValue": "\u0000"})
    return F.array(*[parsed[f"c{i}"] for i in range(width)])


def is_null_token(cell: Column) -> Column:
    """True for a missing cell or one of the CSV null tokens."""
    return cell.isNull() | cell.isin(list(NULL_TOKENS))


def to_double(cell: Column) -> Column:
    """A cell as a double: null tokens and unparseable text (such as '1,234.50') become null."""
    trimmed = F.trim(cell)
    number = trimmed.rlike(NUMBER)  # a cast alone would also take suffixed and hexadecimal numbers
    return F.when(number & ~is_null_token(cell) & ~is_null_token(trimmed), trimmed.try_cast("double"))


def file_headers(lines: DataFrame, width: int | None = None) -> DataFrame:
    """One row per file: ``file_name``, ``landed_at``, ``header`` cells and ``missing_columns``.

    ``missing_columns`` lists the required columns absent from the header in
    the order of REQUIRED_COLUMNS; names match exactly (case and spaces count).
    """
    width = width or header_width(lines)
    first = lines.where(F.col("line_no") == 1).select(
        "file_name", "landed_at", split_cells(strip_line(), width).alias("_cells")
    )
    # a blank header field keeps its place, or the columns after it would shift
    header = F.transform("_cells", lambda c: F.coalesce(c, F.lit("")))
    required = F.array(*[F.lit(c) for c in REQUIRED_COLUMNS])
    return first.select(
        "file_name",
        "landed_at",
        header.alias("header"),
    ).withColumn("missing_columns", F.filter(required, lambda c: ~F.array_contains(F.col("header"), c)))


def data_lines(lines: DataFrame) -> DataFrame:
    """Non-empty lines after the header, with the carriage return removed."""
    stripped = lines.select("file_name", "line_no", "landed_at", strip_line().alias("text"))
    return stripped.where((F.col("line_no") > 1) & (F.length("text") > 0))


def parse_feed_lines(lines: DataFrame, keep_invalid: bool = False) -> DataFrame:
    """Typed rows of the data lines: ``file_name``, ``line_no``, the 31 required columns, ``note``.

    Also carries ``_has_note`` (the file's header names a note column) and
    ``_valid`` (the header names every required column).  Only valid files'
    rows are returned unless ``keep_invalid``.
    """
    width = header_width(lines)
    headers = file_headers(lines, width).select(
        "file_name",
        (F.size("missing_columns") == 0).alias("_valid"),
        *[(F.array_position("header", name) - 1).cast("int").alias(f"_pos_{name}") for name in (*PARSED_COLUMNS, NOTE)],
    )
    if not keep_invalid:
        headers = headers.where("_valid")
    body = data_lines(lines).select("file_name", "line_no", split_cells(F.col("text"), width).alias("_cells"))
    joined = body.join(headers, on="file_name", how="inner")
    note_cell = F.get(F.col("_cells"), F.col(f"_pos_{NOTE}"))
    typed = [to_double(F.get(F.col("_cells"), F.col(f"_pos_{name}"))).alias(name) for name in PARSED_COLUMNS]
    return joined.select(
        "file_name",
        "line_no",
        *typed,
        F.when(is_null_token(note_cell), F.lit(None).cast("string")).otherwise(note_cell).alias(NOTE),
        (F.col(f"_pos_{NOTE}") >= 0).alias(HAS_NOTE),
        "_valid",
    )


def lacks_value() -> Column:
    """True for a parsed row with a null in a required column, or in note if its file has that column."""
    return any_null_or_nan([(c, "double") for c in REQUIRED_COLUMNS]) | (F.col(HAS_NOTE) & F.col(NOTE).isNull())


def ingest_feed_files(lines: DataFrame) -> DataFrame:
    """Rows of valid files: ``file_name``, ``line_no``, ``Time``, ``V1``..``V28``, ``Amount``, ``Class``, ``note``."""
    return parse_feed_lines(lines).drop(HAS_NOTE, "_valid")


def invalid_feed_files(lines: DataFrame) -> DataFrame:
    """Files whose header lacks a required column, with the missing names (the quarantine)."""
    return file_headers(lines).where(F.size("missing_columns") > 0).select("file_name", "landed_at", "missing_columns")


def feed_schema_report(lines: DataFrame) -> DataFrame:
    """Per file and required column: ``position`` (order of REQUIRED_COLUMNS), ``column_name``, ``is_present``."""
    headers = file_headers(lines)
    required = F.array(
        *[F.struct(F.lit(i + 1).cast("int").alias("position"), F.lit(c).alias("column_name")) for i, c in enumerate(REQUIRED_COLUMNS)]
    )
    exploded = headers.select("file_name", "header", F.explode(required).alias("r"))
    return exploded.select(
        "file_name",
        F.col("r.position").alias("position"),
        F.col("r.column_name").alias("column_name"),
        F.array_contains("header", F.col("r.column_name")).alias("is_present"),
    )


def feed_file_audit(lines: DataFrame) -> DataFrame:
    """Per file: landing time, data lines, validity, missing columns, parsed rows, rows with a null, repeated lines."""
    headers = file_headers(lines)
    body = data_lines(lines)
    line_counts = body.groupBy("file_name").agg(
        F.count(F.lit(1)).cast("long").alias("data_lines"),
        (F.count(F.lit(1)) - F.countDistinct("text")).cast("long").alias("repeated_lines"),
    )
    parsed = parse_feed_lines(lines)
    null_counts = parsed.groupBy("file_name").agg(F.count_if(lacks_value()).cast("long").alias("rows_with_null"))
    out = headers.join(line_counts, "file_name", "left").join(null_counts, "file_name", "left")
    valid = F.size("missing_columns") == 0
    lines_n = F.coalesce(F.col("data_lines"), F.lit(0).cast("long"))
    return out.select(
        "file_name",
        "landed_at",
        lines_n.alias("data_lines"),
        valid.alias("is_valid"),
        "missing_columns",
        F.when(valid, lines_n).otherwise(F.lit(0).cast("long")).alias("parsed_rows"),
        F.when(valid, F.coalesce(F.col("rows_with_null"), F.lit(0).cast("long"))).otherwise(F.lit(0).cast("long")).alias("rows_with_null"),
        F.coalesce(F.col("repeated_lines"), F.lit(0).cast("long")).alias("repeated_lines"),
    )
