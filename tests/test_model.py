"""Generic star operators on the tram model, checked against the reports."""

from __future__ import annotations

from pyspark.sql import functions as F

from starmart.operators.model import aggregate_by, calculated_measure, children, member_set, non_empty, star_join
from starmart.plans import reports
from starmart.plans.star import star_from_folder, transit_model


def test_aggregate_by_dimension_attributes(spark, small_dir):
    star = star_from_folder(spark, small_dir)
    model = transit_model(star)
    by_weekday = aggregate_by(model, ["district", "day_of_week"], ["delay_minutes", "operation_count"])
    want = {(r.district, r.day_of_week): (r.delay_minutes, r.operation_count)
            for r in reports.delay_by_district_weekday(star).collect()}
    got = {(r.district, r.day_of_week): (r.delay_minutes, r.operation_count) for r in by_weekday.collect()}
    assert got == want
    # Only the stop and date dimensions are joined.
    assert "route_short_name" not in star_join(model, ["district", "day_of_week"]).columns


def test_children_sets_and_calculated_measures(spark, small_dir):
    model = transit_model(star_from_folder(spark, small_dir))
    years = [r.year for r in children(model, "calendar").orderBy("year").collect()]
    assert years == [2023, 2024, 2025]
    months = children(model, "calendar", (2024,))
    assert months.count() == 12
    both = member_set(months.where(F.col("month") == 4), months.where(F.col("month") == 5))
    assert both.count() == 2
    cells = aggregate_by(model, ["year", "month"], ["delay_minutes", "operation_count"])
    cells = calculated_measure(cells, "avg_delay", F.col("delay_minutes") / F.col("operation_count"))
    assert non_empty(cells, ["delay_minutes"]).count() == cells.count()
