"""Facts move through one shuffle, and stored rows are numbered where they lie."""

import re

import pytest
from starmart.operators.keys import PLACE, keys_by_place, with_places
from starmart.plans.audits import fact_drift, incident_call_conflicts
from starmart.plans.knock_on import knock_on_delay
from starmart.plans.reports import segment_travel_time, trip_end_delay
from starmart.plans.star import star_from_folder
from starmart.sources.transit import  read_transit_sources
from starmart.sources.warehouse import kept


def test_stored_rows_are_numbered_without_gaps_or_shuffle(spark):
    rows = with_places(kept(spark.range(1000).repartition(7), "numbered"))
    keyed = keys_by_place(rows, "key", after=5)
    assert sorted(r.key for r in keyed.collect()) == list(range(6, 1006))
    assert keyed.columns == ["id", "key"] and not set(PLACE) & set(keyed.columns)
    assert keys_by_place(rows.where("id < 0"), "key").count() == 0


def exchanged_by(df):
    """What each shuffle of the plan deals its rows by."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [re.sub(r"#\d+L?", "", keys) for keys in re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan)]


def steps_above(df, column):
    """The plan's steps from the scan of the table with this column up to the result."""
    lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
    at = next(i for i, line in enumerate(lines) if "FileScan" in line and column in line.split("ReadSchema: ")[-1])
    steps, depth = [], len(lines[at])
    for line in reversed(lines[: at + 1]):
        indent = len(line) - len(line.lstrip(" :+-"))
        if indent < depth:
            steps.append(line.strip(" :+-"))
            depth = indent
    return steps


@pytest.fixture
def large_tables(spark):
    """Every table counts as too large to be sent to all tasks."""
    before = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.maxMetadataStringLength")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def test_lookups_leave_the_calls_in_place(spark, small_dir, large_tables):
    """Also where trips, trams, drivers and incidents are large, facts are dealt once, by trip."""
    star = star_from_folder(spark, small_dir)
    for facts in (star.facts, trip_end_delay(star), segment_travel_time(star).select("from_stop")):
        moves = [step for step in steps_above(facts, "actual_arrival_time") if "Exchange" in step]
        assert "hashpartitioning(trip_id#" in moves[0] and "service_date" not in moves[0]
        assert len(moves) == 1 or (len(moves) == 2 and "from_stop" in moves[1])


def test_only_calls_with_incidents_are_told_apart(spark, small_dir, large_tables):
    src = read_transit_sources(spark, small_dir)
    found = incident_call_conflicts(src.incidents, src.stop_times, src.incidents.selectExpr("malfunction_id AS id_malfunction"))
    steps = steps_above(found, "stop_sequence:smallint>")
    joined = next(i for i, step in enumerate(steps) if "Join" in step)
    assert not any("Aggregate" in step or step.startswith("Sort") for step in steps[:joined])


def test_chains_of_a_tram_are_dealt_once(spark, small_dir, large_tables):
    steps = steps_above(knock_on_delay(star_from_folder(spark, small_dir).facts), "actual_arrival_time")
    assert len([step for step in steps if "Exchange" in step]) == 2


def test_rebuilt_facts_are_compared_where_they_lie(spark, small_dir, large_tables):
    """Stored facts are dealt to the rebuilt ones, which moved only once, as records of the feed."""
    rebuilt = star_from_folder(spark, small_dir).facts
    stored = kept(rebuilt.where("id_trip % 2 = 0"), "stored-facts")
    drift = fact_drift(stored, rebuilt)
    moves = [step for step in steps_above(drift, "actual_arrival_time") if "Exchange" in step]
    assert len(moves) == 1 and "hashpartitioning(trip_id#" in moves[0]
    found = {r.status: r["count"] for r in drift.groupBy("status").count().collect()}
    assert found == {"rebuilt_only": rebuilt.where("id_trip % 2 <> 0").count()}
