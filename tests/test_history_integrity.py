"""One faulty driver history for each problem that the integrity check names."""

from __future__ import annotations

import datetime as dt

from starmart.plans.audits import driver_history_integrity

A, B, C = dt.date(2023, 1, 1), dt.date(2024, 7, 1), dt.date(2025, 1, 1)


def test_each_fault_is_named(spark):
    # Made-up driver keys that name the fault of their history.
    versions = [
        ("sound", A, B, False), ("sound", B, None, True),
        ("closed", A, B, False),
        ("two open", A, None, True), ("two open", B, None, True),
        ("overlap", A, C, False), ("overlap", B, None, True),
        ("gap", A, B, False), ("gap", C, None, True),
        ("flag", A, B, True),
    ]
    rows = [(i, *v) for i, v in enumerate(versions)]
    history = spark.createDataFrame(
        rows, "id_driver int, driver_pesel string, row_effective_date date, row_expiration_date date, is_current boolean"
    )
    found = {(r.driver_pesel, r.problem) for r in driver_history_integrity(history).collect()}
    assert found == {
        ("closed", "no_current"),
        ("two open", "many_current"), ("two open", "overlap"), ("two open", "gap"),
        ("overlap", "overlap"), ("overlap", "gap"),
        ("gap", "gap"),
        ("flag", "flag"),
    }
