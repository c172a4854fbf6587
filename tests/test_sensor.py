"""Sensor cleaning: keep-first dedup, flags before filling, forward fill and line medians."""

import datetime as dt

from pyspark.sql import functions as F

from linewise.operators.sequence import forward_fill, previous_row
from linewise.operators.silver import clean_sensor, dedup_keep_first
from linewise.sources.schemas import SENSOR
from tests.conftest import ts

BASE = ts("2025-12-01T06:00:00")


def reading(seq, minutes, line="L1", temp=50.0, state="Running", **kw):
    """A made-up reading for these tests."""
    t = None if minutes is None else BASE + dt.timedelta(minutes=minutes)
    row = {
        "ingest_seq": seq, "timestamp": t, "line_id": line, "machine_state": state,
        "temperature_c": temp, "pressure_bar": 5.0, "vibration_mm_s": 3.0, "power_kw": 100.0,
        "throughput_units_hr": 90.0, "is_anomaly_flag": False, "received_at": t or BASE,
    }
    row.update(kw)
    return tuple(row[f.name] for f in SENSOR.fields)


def test_keep_first_and_count_removed(spark):
    df = spark.createDataFrame([reading(1, 0, temp=1.0), reading(2, 0, temp=2.0), reading(3, None), reading(4, None)], SENSOR)
    out = dedup_keep_first(df).orderBy("ingest_seq").collect()
    assert [r.ingest_seq for r in out] == [1, 3]
    assert out[0].temperature_c == 1.0
    assert {r.duplicates_dropped for r in out} == {2}


def test_fill_and_validity_before_fill(spark):
    temps = [None, 10.0, None, 999.0, None, 20.0]
    df = spark.createDataFrame([reading(i, i, temp=t) for i, t in enumerate(temps)], SENSOR)
    out = clean_sensor(df).orderBy("timestamp").collect()
    assert [r.temperature_c for r in out] == [20.0, 10.0, 10.0, 999.0, 999.0, 20.0]
    assert [r._is_valid for r in out] == [False, True, False, False, False, True]
    assert {r._duplicate_dropped for r in out} == {0}


def test_nan_is_missing_and_null_keys_are_left_alone(spark):
    rows = [reading(1, 0, temp=float("nan")), reading(2, 1, temp=30.0), reading(3, None, temp=None), reading(4, 2, line=None, temp=None)]
    out = {r.ingest_seq: r for r in clean_sensor(spark.createDataFrame(rows, SENSOR)).collect()}
    assert out[1].temperature_c == 30.0 and out[1]._temperature_c_valid is False
    assert out[3].temperature_c is None and out[3]._is_valid is False
    assert out[4].temperature_c is None and out[4]._is_valid is False


def test_fill_carries_across_many_empty_days(spark):
    # Gaps spanning several day buckets still take the last value before them.
    rows = [reading(1, 0, temp=5.0)] + [reading(i, i * 1440, temp=None) for i in range(2, 6)] + [reading(9, 9 * 1440, temp=7.0)]
    out = clean_sensor(spark.createDataFrame(rows, SENSOR)).orderBy("timestamp").collect()
    assert [r.temperature_c for r in out] == [5.0, 5.0, 5.0, 5.0, 5.0, 7.0]


def test_all_missing_line_stays_null(spark):
    rows = [reading(1, 0, line="A", temp=None), reading(2, 1, line="A", temp=None), reading(3, 0, line="B", temp=4.0)]
    out = {r.ingest_seq: r.temperature_c for r in clean_sensor(spark.createDataFrame(rows, SENSOR)).collect()}
    assert out == {1: None, 2: None, 3: 4.0}


def test_bucketed_scans_equal_brute_force(spark):
    import random

    rnd = random.Random(3)
    rows = []
    for i in range(400):
        rows.append((rnd.choice(["a", "b", "c"]), i, rnd.choice([None, None, rnd.randint(0, 9)])))
    df = spark.createDataFrame(rows, "k string, t long, v long")
    bucket = F.floor(F.col("t") / 17)
    got_ff = {r.t: r.v_ffill for r in forward_fill(df, ["k"], ["t"], bucket, ["v"]).collect()}
    got_prev = {r.t: r._prev_v for r in previous_row(df, ["k"], ["t"], bucket, ["v"]).collect()}
    last, prev = {}, {}
    for k, t, v in rows:
        want_prev = prev.get(k)
        assert got_prev[t] == want_prev
        if v is not None:
            last[k] = v
        assert got_ff[t] == last.get(k)
        prev[k] = v
