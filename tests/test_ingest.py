"""Ingest with a ledger: stopped midway, it goes on where it was, and gives the rows of a single pass."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cardrisk.plans import feeds, ingest, jobs
from cardrisk.sources import feed_files
from tests.frames import assert_same_rows


@pytest.fixture()
def parsed_files(monkeypatch):
    """The files that each pass parses; the pass numbered ``stop`` fails after its rows are written."""
    seen: list[set[str]] = []
    state = {"stop": None}
    parse, headers = feed_files.parse_feed_lines, feed_files.file_headers

    def watched(lines, *args):
        seen.append({r.file_name for r in lines.select("file_name").distinct().collect()})
        return parse(lines, *args)

    def failing(lines, *args):
        if len(seen) == state["stop"] and not args:
            raise RuntimeError("stopped")
        return headers(lines, *args)

    monkeypatch.setattr(feed_files, "parse_feed_lines", watched)
    monkeypatch.setattr(feed_files, "file_headers", failing)
    return seen, state


def test_a_stopped_run_goes_on_without_parsing_finished_files_again(spark, sf0001, tmp_path, parsed_files):
    seen, state = parsed_files
    out = str(tmp_path)
    state["stop"] = 3
    with pytest.raises(RuntimeError):
        ingest.run_ingest(spark, sf0001, out)
    finished = {r.file_name for r in ingest.finished_files(spark, out).collect()}
    assert finished == seen[0] | seen[1] and not finished & seen[2]
    state["stop"] = None
    ledger = ingest.run_ingest(spark, sf0001, out)
    assert not finished & set().union(*seen[3:]) and seen[3] == seen[2]
    assert ledger.count() == ledger.select("file_name").distinct().count()
    passes = len(seen)
    ingest.run_ingest(spark, sf0001, out)
    assert len(seen) == passes
    rows = ingest.ingested_rows(spark, out).drop("_has_note", "_valid").toPandas()
    assert_same_rows(rows, feeds.ingest_feed_files(spark, sf0001).toPandas())


def test_files_of_a_finished_day_may_come_late(spark, tmp_path):
    header = ",".join(feed_files.REQUIRED_COLUMNS)
    row = ",".join(["1"] * 31)
    files = {"a": "2024-01-01 05:00", "b": "2024-01-02 05:00", "late": "2024-01-01 07:00", "short": "2024-01-01 08:00"}
    lines = [(name, n, text, at) for name, at in files.items() for n, text in enumerate(["Time" if name == "short" else header, row], 1)]
    table = spark.createDataFrame(lines, "file_name string, line_no long, line string, at string")
    table = table.select("file_name", "line_no", "line", F.col("at").cast("timestamp_ntz").alias("landed_at"))
    table.where("file_name in ('a', 'b')").write.parquet(f"{tmp_path}/first/feed_lines.parquet")
    table.write.parquet(f"{tmp_path}/all/feed_lines.parquet")
    out = f"{tmp_path}/out"
    assert ingest.run_ingest(spark, f"{tmp_path}/first", out).count() == 2
    ledger = {r.file_name: (r.batch, len(r.missing_columns)) for r in ingest.run_ingest(spark, f"{tmp_path}/all", out).collect()}
    assert ledger == {"a": ("2024-01-01-0", 0), "b": ("2024-01-02-0", 0), "late": ("2024-01-01-1", 0), "short": ("2024-01-01-1", 30)}
    assert sorted(r.file_name for r in ingest.ingested_rows(spark, out).collect()) == ["a", "b", "late"]


def test_only_one_carriage_return_ends_a_line(spark):
    lines = spark.createDataFrame([("a\r",), ("a\r\r",), ("a\r\n",), ("a",)], "line string")
    assert [r[0] for r in lines.select(feed_files.strip_line()).collect()] == ["a", "a\r", "a\r\n", "a"]


def test_landed_files_are_scored_from_the_ledger(spark, sf0001, tmp_path):
    paths = jobs.run_score_landed_files(spark, sf0001, str(tmp_path))
    first = spark.read.parquet(paths["scored"]).toPandas()
    assert_same_rows(first, feeds.score_landed_files(spark, sf0001).toPandas(), abs_=1e-6)
    jobs.run_score_landed_files(spark, sf0001, str(tmp_path))
    assert_same_rows(spark.read.parquet(paths["scored"]).toPandas(), first, abs_=1e-6)
