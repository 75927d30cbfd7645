"""Landed CSV lines, written by hand for these tests, against the values they must give."""

from __future__ import annotations

from datetime import datetime

import pytest

from cardrisk.config import V_COLUMNS
from cardrisk.operators import scopes
from cardrisk.sources.feed_files import feed_file_audit, file_headers, ingest_feed_files

ZEROS = ",".join(["0"] * 28)
NAMES = ",".join(V_COLUMNS)


def lines(spark, **files):
    rows = [(name, n, line, datetime(2024, 1, 1)) for name, own in files.items() for n, line in enumerate(own, 1)]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string, landed_at timestamp")


@pytest.fixture(scope="module")
def parsed(spark):
    feed = lines(
        spark,
        plain=[f"Time,{NAMES},Amount,Class\r", f"5,{ZEROS},12.5,1.0\r", "", f"NA,{ZEROS},1e2,0\r"],
        reordered=[f"Class,Amount,{NAMES},Time,note", f'0,"1,234.50",{ZEROS},7,"said ""hi"", left"', f"1,3f,{ZEROS},8,NA"],
        blank=[f"Time,,Amount,Class,{NAMES}", f"5,99,12.5,1,{ZEROS}"],
        odd_numbers=[f"Time,{NAMES},Amount,Class", f"12.5d,{ZEROS},0x1p3,-Infinity"],
        lacking=[f"Time,{NAMES},amount,Class", f"5,{ZEROS},1,1"],
        lacking_retry=[f"Time,{NAMES},amount,Class", f"5,{ZEROS},1,1"],
    )
    return feed, {(r.file_name, r.line_no): r for r in ingest_feed_files(feed).collect()}


def test_cells_follow_the_header(parsed):
    rows = parsed[1]
    assert (rows["plain", 2].Time, rows["plain", 2].Amount, rows["plain", 2].Class) == (5.0, 12.5, 1.0)
    assert (rows["plain", 4].Time, rows["plain", 4].Amount) == (None, 100.0)
    assert (rows["reordered", 2].Time, rows["reordered", 2].Class, rows["reordered", 2].note) == (7.0, 0.0, 'said "hi", left')
    assert rows["reordered", 3].note is None
    assert len(rows) == 6


def test_a_blank_header_field_keeps_its_place(parsed):
    row = parsed[1]["blank", 2]
    assert (row.Time, row.Amount, row.Class) == (5.0, 12.5, 1.0)


def test_only_decimal_numbers_are_read(parsed):
    rows = parsed[1]
    assert rows["reordered", 2].Amount is None and rows["reordered", 3].Amount is None
    assert (rows["odd_numbers", 2].Time, rows["odd_numbers", 2].Amount, rows["odd_numbers", 2].Class) == (None, None, float("-inf"))


def test_files_without_a_required_column_are_named(parsed):
    missing = {r.file_name: r.missing_columns for r in file_headers(parsed[0]).collect()}
    assert missing["lacking"] == missing["lacking_retry"] == ["Amount"] and missing["plain"] == missing["blank"] == []


def test_a_null_in_a_merchant_list_selects_nothing(spark):
    requests = spark.createDataFrame(
        [(1, ["A", None], 0.5), (2, [None], 0.5), (3, [], 0.5), (4, ["B", "B"], 0.9)], "request_id long, merchants array<string>, threshold double"
    )
    scored = spark.createDataFrame(
        [("A", 0.6, 1, 5.0), ("B", 0.7, 0, 6.0), ("B", 0.1, 0, 7.0)], "merchant_id string, final_risk_score double, Class int, Amount double"
    )
    found = {r.request_id: r for r in scopes.scope_kpis(scored, requests).collect()}
    assert [found[i].total_transactions for i in (1, 2, 3, 4)] == [1, 0, 3, 2]
    assert [found[i].merchants_in_scope for i in (1, 2, 3, 4)] == [1, 0, 2, 1]
    assert [found[i].high_risk_count for i in (1, 2, 3, 4)] == [1, 0, 2, 0]


def test_the_audit_counts_a_missing_note_only_where_the_header_has_one(parsed):
    audit = {r.file_name: (r.data_lines, r.parsed_rows, r.rows_with_null) for r in feed_file_audit(parsed[0]).collect()}
    assert audit == {
        "plain": (2, 2, 1), "reordered": (2, 2, 2), "blank": (1, 1, 0), "odd_numbers": (1, 1, 1),
        "lacking": (1, 0, 0), "lacking_retry": (1, 0, 0),
    }
