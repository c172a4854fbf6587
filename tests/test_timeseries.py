"""As-of join, watermarks, intervals and gaps on small made-up sequences."""

import datetime as dt

from linewise.operators import timeseries
from linewise.sources.schemas import MACHINE_STATE, SENSOR
from tests.conftest import ts

T0 = ts("2025-12-01T00:00:00")


def reading(seq, minutes, state="Running", line="L1", vib=3.0):
    """A made-up reading."""
    t = None if minutes is None else T0 + dt.timedelta(minutes=minutes)
    return (seq, t, line, state, 50.0, 5.0, vib, 100.0, 80.0, False, t or T0)


def test_asof_state(spark):
    reads = spark.createDataFrame([reading(1, 1), reading(2, 2), reading(3, 3), reading(4, None), reading(5, 3, line="L2")], SENSOR)
    states = spark.createDataFrame(
        [("e1", "L1", "Running", T0 + dt.timedelta(minutes=2), None, 1.0, 10),
         ("e0", "L1", "Idle", T0 + dt.timedelta(minutes=2), None, 1.0, 9),
         ("e2", "L2", None, T0, None, 1.0, 11)],
        MACHINE_STATE,
    )
    out = {r.ingest_seq: (r.asof_event_id, r.asof_state) for r in timeseries.asof_state_join(reads, states).collect()}
    assert out == {1: (None, "Idle"), 2: ("e1", "Running"), 3: ("e1", "Running"), 4: (None, "Idle"), 5: ("e2", "Idle")}


def test_asof_carries_over_days(spark):
    reads = spark.createDataFrame([reading(1, 3 * 1440 + 5)], SENSOR)
    states = spark.createDataFrame([("e1", "L1", "Maintenance Mode", T0, None, 1.0, 1)], MACHINE_STATE)
    assert timeseries.asof_state_join(reads, states).first().asof_state == "Maintenance Mode"


def test_late_rows_use_all_earlier_arrivals(spark):
    rows = [reading(1, 600), reading(2, 100, line="L2"), reading(3, 500), reading(4, 479), reading(5, 480), reading(6, None)]
    late = {r.ingest_seq: r.lateness_sec for r in timeseries.late_rows(spark.createDataFrame(rows, SENSOR)).collect()}
    assert late == {2: 380 * 60.0, 4: 60.0}


def test_state_intervals(spark):
    states = ["Idle", "Idle", "Running", None, "Running", "Idle"]
    rows = [reading(i, i * 10, s) for i, s in enumerate(states)]
    out = timeseries.state_intervals(spark.createDataFrame(rows, SENSOR)).orderBy("start_time").collect()
    got = [(r.machine_state, r.readings, r.duration_min) for r in out]
    assert got == [("Idle", 2, 20.0), ("Running", 2, 30.0), ("Idle", 1, 0.0)]


def test_reading_gaps_in_arrival_order(spark):
    rows = [reading(1, 0), reading(2, 2), reading(3, 1), reading(4, 1)]
    row = timeseries.reading_gaps(spark.createDataFrame(rows, SENSOR), block_rows=2).first()
    assert (row.readings, row.max_gap_sec, row.negative_gaps, row.zero_gaps) == (4, 120.0, 1, 1)


def test_rolling_window_excludes_its_left_edge(spark):
    rows = [reading(1, 0, vib=1.0), reading(2, 30, vib=3.0), reading(3, 60, vib=5.0), reading(4, 61, vib=None)]
    out = {r.timestamp: r for r in timeseries.rolling_vibration_stats(spark.createDataFrame(rows, SENSOR)).collect()}
    at60 = out[T0 + dt.timedelta(minutes=60)]
    assert (at60.vib_mean_1h, at60.vib_mean_4h) == (4.0, 3.0)
    assert out[T0].vib_std_1h is None
    assert out[T0 + dt.timedelta(minutes=61)].vib_mean_1h == 4.0


def test_minute_grid_marks_gaps(spark):
    rows = [reading(1, 0), reading(2, 3), reading(3, 3)]
    out = timeseries.minute_grid(spark.createDataFrame(rows, SENSOR)).orderBy("minute").collect()
    assert [r.has_reading for r in out] == [True, False, False, True]


def test_state_periods_go_on_across_blocks(spark, monkeypatch):
    split, plans = timeseries.split_by_rows, []
    monkeypatch.setattr(timeseries, "split_by_rows", lambda *args: plans.append(args[0]._jdf.queryExecution().toString()) or split(*args, block_rows=7))
    # Made-up readings: two long periods, a short one, a reading without a state, and repeats with another state.
    states = ["Running"] * 40 + ["Idle"] * 3 + [None] + ["Idle"] * 20 + ["Running"]
    rows = [reading(i, i, state=s) for i, s in enumerate(states)] + [reading(100 + i, i, state="Cleaning") for i in range(0, 60, 5)]
    out = timeseries.state_intervals(spark.createDataFrame(rows, SENSOR)).orderBy("start_time").collect()
    assert [(r.machine_state, r.readings, r.duration_min) for r in out] == [("Running", 40, 40.0), ("Idle", 23, 24.0), ("Running", 1, 0.0)]
    # Repeats are dropped in the order that finding periods needs, not by a join before it.
    assert len(plans) == 1 and "Join" not in plans[0]
