"""Hand-worked cases: calls with several incidents, and reports answered from the summary."""

from __future__ import annotations

import datetime as dt

import pytest

from starmart.plans import load_jobs, report_jobs
from starmart.sources.files import read_delimited

DAY = dt.date(2024, 3, 5)


def test_only_a_line_feed_ends_a_line(spark, tmp_path):
    path = tmp_path / "codes.csv"
    path.write_bytes(b"id,type,description\n1,Doors,first\rsecond, \"x\"\r\n2,Brakes,\n")
    rows = read_delimited(spark, str(path), ["id", "type", "description"]).collect()
    assert [tuple(r) for r in rows] == [("1", "Doors", 'first\rsecond, "x"\r', False), ("2", "Brakes", "", False)]


def test_measures_by_any_attributes(spark, small_dir):
    cells = report_jobs.aggregate_by_attributes(spark, small_dir).collect()
    facts = load_jobs.load_fact(spark, small_dir).collect()
    assert sum(r.operation_count for r in cells) == len(facts)
    assert sum(r.delay_minutes for r in cells) == pytest.approx(float(sum(r.delay_minutes or 0 for r in facts)))
    with pytest.raises(KeyError):
        report_jobs.aggregate_by_attributes(spark, small_dir, ["colour_of_the_sky"])
    with pytest.raises(KeyError):
        report_jobs.aggregate_by_attributes(spark, small_dir, ["hour"], ["happiness"])


def test_reports_from_the_summary_equal_those_from_facts(spark, small_dir):
    answers = load_jobs.reports_from_summary(spark, small_dir).collect()
    for name in ("top_delay_months", "quietest_years", "delay_share_by_year", "delay_kpi_by_month"):
        want = getattr(report_jobs, name)(spark, small_dir)
        got = [tuple(r[c] for c in want.columns) for r in answers if r.report == name]
        assert sorted(got, key=str) == sorted(map(tuple, want.collect()), key=str)


def test_summary_and_quarantine_after_both_loads(spark, small_dir):
    summary = load_jobs.delay_summary_after_incremental(spark, small_dir).collect()
    assert {(r.id_date // 10000, r.year_rebuilt) for r in summary} >= {(2025, True)}
    report = load_jobs.quarantine_report(spark, small_dir).collect()
    assert {r.load for r in report} == {"full", "incremental"}
    assert {r.reason for r in report if r.table_name == "tram_dim"} <= {"bad_key", "bad_date", "too_long", "conflict"}
