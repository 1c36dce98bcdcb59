"""Dimension loads on small staged files written here: type 1 merges and type 2 history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from starmart.operators.merge import lookup_version
from starmart.plans.dimensions import (
    apply_driver_snapshot,
    load_drivers_history,
    load_malfunctions,
    load_trams,
)
from starmart.plans.loads import replay_driver_snapshots
from starmart.sources.files import read_delimited

T1, T2 = dt.date(2024, 1, 1), dt.date(2025, 1, 1)
TRAM_COLUMNS = ["tram_id", "model", "production_date", "last_service_date"]


def _staged(spark, tmp_path, name, snapshot, columns, lines):
    path = tmp_path / f"{name}-{snapshot.isoformat()}.csv"
    path.write_bytes(("\n".join([",".join(columns)] + lines) + "\n").encode("utf-8"))
    return read_delimited(spark, str(path), columns).withColumn("snapshot_date", F.lit(snapshot))


def test_tram_upsert_over_two_snapshots(spark, tmp_path):
    t1 = _staged(spark, tmp_path, "trams", T1, TRAM_COLUMNS,
                 ["1,Alpha, 2010-05-01 ,2024-01-05\r", "2,Żuraw,2015-09-30,2024-02-10\r"])
    t2 = _staged(spark, tmp_path, "trams", T2, TRAM_COLUMNS,
                 ["1,Alpha II,2010-05-01,\r", "3,Gamma,2020-01-15,2025-03-01\r"])
    rows = sorted(tuple(r) for r in load_trams(t1.unionByName(t2)).rows.collect())
    assert rows == [
        (1, "Alpha II", 2010, None),
        (2, "Żuraw", 2015, dt.date(2024, 2, 10)),
        (3, "Gamma", 2020, dt.date(2025, 3, 1)),
    ]
    # Applying the later snapshot again to the result changes nothing.
    first = load_trams(t1).rows
    merged = load_trams(t2, target=first).rows
    again = load_trams(t2, target=merged).rows
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, again.collect())) == rows


def test_tram_lines_that_must_fail(spark, tmp_path):
    long_model = "M" * 101
    bad = _staged(spark, tmp_path, "trams", T1, TRAM_COLUMNS, [
        "x,Alpha,2010-05-01,\r",
        "4,Beta,2024-02-30,\r",
        "5,Gamma,2010-05-01,\r",
        "5,Gamma B,2010-05-01,\r",
        ",Delta,2010-05-01,\r",
        "6,Short",
        "9,Undated,,\r",
        f"7,{long_model},2010-05-01,\r",
        "8,Fine,2010-05-01,\r",
        "8,Fine,2010-05-01,\r",
    ])
    loaded = load_trams(bad)
    assert [r.id_tram for r in loaded.rows.collect()] == [8]
    reasons = sorted(r.reason for r in loaded.rejected.collect())
    assert reasons == sorted(
        ["bad_key", "bad_date", "bad_date", "conflict", "conflict", "bad_key", "short_line", "too_long"]
    )


def test_malfunction_catalogue_with_none_member(spark, tmp_path):
    cols = ["malfunction_id", "type", "description"]
    staged = _staged(spark, tmp_path, "malfunctions", T1, cols, ["1,Doors,Stuck, will not close\r", "2,Brakes,\r"])
    first = load_malfunctions(staged).rows
    rows = sorted(tuple(r) for r in first.collect())
    assert rows == [
        (-1, "Brak", "Brak awarii", False),
        (1, "Doors", "Stuck, will not close", False),
        (2, "Brakes", None, False),
    ]
    again = load_malfunctions(staged, target=first).rows
    assert sorted(tuple(r) for r in again.collect()) == rows


DRIVER_COLUMNS = ["driver_pesel", "driver_name", "driver_surname", "experience_category"]
# Made-up national ids and names for the test.
A, B, C, D = "00000000001", "00000000002", "00000000003", "00000000004"


def _driver_snapshots(spark, tmp_path):
    t1 = _staged(spark, tmp_path, "drivers", T1, DRIVER_COLUMNS,
                 [f"{A},Ann,Able,junior\r", f"{B},Bob,Brown,senior\r", f"{C},Cid,Cole,\r"])
    t2 = _staged(spark, tmp_path, "drivers", T2, DRIVER_COLUMNS,
                 [f"{A},Ann,Able,mid", f"{B},Bob,Black,Senior ", f"{C},Cid,Cole,", f"{D},Dee,Dale,junior"])
    return t1, t2


EXPECTED_HISTORY = [
    (A, "junior", T1, T2, False),
    (A, "mid", T2, None, True),
    (B, "senior", T1, None, True),
    (C, None, T1, None, True),
    (D, "junior", T2, None, True),
]


def test_driver_history_from_both_snapshots(spark, tmp_path):
    t1, t2 = _driver_snapshots(spark, tmp_path)
    dim = load_drivers_history(t1.unionByName(t2)).rows
    got = sorted(
        (r.driver_pesel, r.experience_category, r.row_effective_date, r.row_expiration_date, r.is_current)
        for r in dim.collect()
    )
    assert got == EXPECTED_HISTORY
    assert {r.driver_surname for r in dim.where(F.col("driver_pesel") == B).collect()} == {"Black"}
    ids = [r.id_driver for r in dim.collect()]
    assert len(set(ids)) == len(ids) == 5


def test_driver_history_one_snapshot_at_a_time(spark, tmp_path):
    t1, t2 = _driver_snapshots(spark, tmp_path)
    staged = t1.unionByName(t2)
    step1 = apply_driver_snapshot(load_drivers_history(t1).rows, staged, T1).rows
    step2 = apply_driver_snapshot(step1, staged, T2).rows
    again = apply_driver_snapshot(step2, staged, T2).rows

    def key(df):
        return sorted(
            (r.driver_pesel, r.experience_category, r.row_effective_date, r.row_expiration_date, r.is_current)
            for r in df.collect()
        )

    assert key(step2) == key(again) == EXPECTED_HISTORY
    replayed = replay_driver_snapshots(staged)
    assert sorted(tuple(r) for r in replayed.collect()) == EXPECTED_HISTORY


def test_version_lookup_reaches_back(spark, tmp_path):
    t1, t2 = _driver_snapshots(spark, tmp_path)
    dim = load_drivers_history(t1.unionByName(t2)).rows
    days = spark.createDataFrame(
        [(A, dt.date(2023, 6, 1)), (A, dt.date(2024, 12, 31)), (A, dt.date(2025, 1, 1)), (None, dt.date(2025, 1, 1))],
        "driver_pesel string, day date",
    )
    found = lookup_version(days, dim.select("driver_pesel", "experience_category", "row_effective_date",
                                            "row_expiration_date"), "driver_pesel", "day")
    got = sorted((r.day, r.experience_category) for r in found.where(F.col("driver_pesel").isNotNull()).collect())
    assert got == [(dt.date(2023, 6, 1), "junior"), (dt.date(2024, 12, 31), "junior"), (dt.date(2025, 1, 1), "mid")]
    assert found.where(F.col("driver_pesel").isNull()).first().experience_category is None
