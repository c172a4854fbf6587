"""State-period cleaning, OEE, reliability and attainment on hand-computed cases."""

import datetime as dt

from linewise.operators import gold, reports
from linewise.operators.silver import clean_erp, clean_machine_states, clean_sensor
from linewise.sources.schemas import ERP, MACHINE_STATE, SENSOR
from tests.conftest import ts

DAY = ts("2025-12-01T00:00:00")


def period(seq, start_min, end_min, state="Running", line="L1", duration=None):
    """A made-up state period, minutes after midnight."""
    s = None if start_min is None else DAY + dt.timedelta(minutes=start_min)
    e = None if end_min is None else DAY + dt.timedelta(minutes=end_min)
    d = duration if duration is not None else (None if s is None or e is None else float(end_min - start_min))
    return (f"{line}-{seq}", line, state, s, e, d, seq)


def test_overlap_looks_one_row_back(spark):
    df = spark.createDataFrame([period(1, 0, 100), period(2, 10, 20), period(3, 30, 40), period(4, 40, 50)], MACHINE_STATE)
    out = clean_machine_states(df).orderBy("ingest_seq").collect()
    assert [r._overlap for r in out] == [False, True, False, False]
    nested = reports.nested_overlaps(df).orderBy("ingest_seq").collect()
    assert [r.overlap_any for r in nested] == [False, True, True, True]


def test_null_start_precedes_nothing(spark):
    df = spark.createDataFrame([period(1, None, 500), period(2, 10, 20), period(3, 15, 30, line=None)], MACHINE_STATE)
    out = {r.ingest_seq: r._overlap for r in clean_machine_states(df).collect()}
    assert out == {1: False, 2: False, 3: False}


def test_oee_example(spark):
    states = clean_machine_states(spark.createDataFrame(
        [period(1, 0, 180), period(2, 180, 240, "Unplanned Downtime")], MACHINE_STATE))
    sensor_rows = [
        (i, DAY + dt.timedelta(hours=7, minutes=i), "L1", "Running", 50.0, 5.0, 3.0, 100.0, t, False, DAY)
        for i, t in enumerate([70.0, 82.0])
    ]
    sensor = clean_sensor(spark.createDataFrame(sensor_rows, SENSOR))
    row = gold.oee_daily(gold.daily_availability(states), gold.daily_performance(sensor)).first()
    assert (row.availability, row.performance, row.oee) == (0.75, 0.8, 0.5688)


def test_idle_day_without_sensor_data(spark):
    states = clean_machine_states(spark.createDataFrame([period(1, 0, 60, "Idle")], MACHINE_STATE))
    empty = clean_sensor(spark.createDataFrame([], SENSOR))
    row = gold.oee_daily(gold.daily_availability(states), gold.daily_performance(empty)).first()
    assert (row.availability, row.performance, row.oee) == (1.0, 0.0, 0.0)


def test_performance_cap_and_null(spark):
    rows = [(1, DAY, "A", "Running", 50.0, 5.0, 3.0, 100.0, 120.0, False, DAY),
            (2, DAY, "B", "Running", 50.0, 5.0, 3.0, 100.0, None, False, DAY)]
    out = {r.line_id: r.performance for r in gold.daily_performance(clean_sensor(spark.createDataFrame(rows, SENSOR))).collect()}
    assert out == {"A": 1.0, "B": None}


def test_reliability_examples(spark):
    rows = [period(1, 0, 360), period(2, 360, 370, "Unplanned Downtime"), period(3, 370, 380, "Unplanned Downtime"),
            period(4, 380, 440, "Maintenance Mode"), period(5, 0, 360, line="L2")]
    out = {r.line_id: r for r in gold.reliability_kpis(clean_machine_states(spark.createDataFrame(rows, MACHINE_STATE))).collect()}
    assert (out["L1"].mtbf_hr, out["L1"].mttr_hr, out["L1"].availability) == (3.0, 0.5, 0.8571)
    assert (out["L2"].mtbf_hr, out["L2"].mttr_hr, out["L2"].availability, out["L2"].n_failure_events) == (6.0, 0.0, 1.0, 0)


def test_calendar_year_pairs_with_iso_week(spark):
    # Made-up orders on both sides of a year end.
    rows = [("O1", "L1", "2024-01-02", "p", "b", 100, 90, 90.0, "Day", 1),
            ("O2", "L1", "2024-12-30", "p", "b", 100, 80, 80.0, "Day", 2)]
    erp = clean_erp(spark.createDataFrame(rows, ERP))
    calendar = gold.production_attainment(erp).collect()
    assert [(r.year, r.week, r.planned_units, r.attainment_pct) for r in calendar] == [(2024, 1, 200, 85.0)]
    iso = sorted((r.year, r.week) for r in gold.production_attainment(erp, iso_year=True).collect())
    assert iso == [(2024, 1), (2025, 1)]


def test_corrective_share_ignores_emergency(spark):
    summary = spark.createDataFrame(
        [("L1", "Corrective", 1), ("L1", "Preventive", 3), ("L1", "Emergency", 4), ("L1", "Inspection", 9)],
        "line_id string, maintenance_type string, work_order_count long",
    )
    row = reports.corrective_vs_preventive(summary).first()
    assert (row.corrective, row.preventive, row.emergency, row.corrective_pct, row.preventive_pct) == (1, 3, 4, 25.0, 75.0)
