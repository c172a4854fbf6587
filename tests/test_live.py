"""Live tables over several arrival files, with a stop inside a batch, give the answer of one batch."""

import os

import pyarrow.parquet as pq
import pytest

from linewise.sources import snapshots
from linewise.streaming import live
from tests.frames import diff_frames

JOBS = {
    "bursts": (live.stream_fault_bursts, live.fault_bursts, ["sensor_readings"]),
    "stops": (live.stream_recent_stops, live.recent_stops, ["machine_states"]),
    "inspections": (live.stream_inspection_states, live.inspection_state_live, ["quality_inspections", "machine_states"]),
}


@pytest.mark.parametrize("name", JOBS)
def test_a_stop_inside_a_batch_changes_nothing(spark, data_dir, scratch, monkeypatch, name):
    stream, whole, tables = JOBS[name]
    sources = []
    for table in tables:
        folder = f"{scratch}/{table}"
        rows = pq.read_table(f"{data_dir}/odd/{table}.parquet").sort_by([("ingest_seq", "descending")])
        size = rows.num_rows // 3 + 1
        os.mkdir(folder)
        for i in range(3):  # the latest rows arrive first, so the others are all late
            pq.write_table(rows.slice(i * size, size), f"{folder}/part-{i}.parquet")
        sources.append(folder)
    write, calls = snapshots.write_version, []

    def stop_once(df, table_dir, version):
        calls.append(version)
        if len(calls) == 2:
            raise OSError("the machine stopped")
        write(df, table_dir, version)

    monkeypatch.setattr(live, "write_version", stop_once)
    with pytest.raises(Exception, match="the machine stopped"):
        stream(spark, *sources, f"{scratch}/out", files_per_batch=1)
    stream(spark, *sources, f"{scratch}/out", files_per_batch=1)
    got = stream(spark, *sources, f"{scratch}/out", files_per_batch=1)  # nothing new
    assert len(calls) > 3
    assert not diff_frames(got.toPandas(), whole(spark, f"{data_dir}/odd").toPandas())


def test_a_late_reading_joins_two_bursts(spark, scratch):
    from linewise.sources.schemas import SENSOR

    def arrive(number, *times):
        rows = [(number * 10 + i, t, "P1", 999.0) for i, t in enumerate(times)]
        frame = spark.createDataFrame(rows, "ingest_seq long, t string, line_id string, temperature_c double").selectExpr("*", "cast(t as timestamp_ntz) timestamp")
        missing = [f"cast(null as {f.dataType.simpleString()}) {f.name}" for f in SENSOR if f.name not in frame.columns]
        frame.selectExpr("*", *missing).select(*SENSOR.fieldNames()).coalesce(1).write.mode("append").parquet(f"{scratch}/in")

    arrive(0, "2026-01-01 00:00:00", "2026-01-01 07:00:00", "2026-01-01 07:00:00")
    assert live.stream_fault_bursts(spark, f"{scratch}/in", f"{scratch}/out").count() == 2
    arrive(1, "2026-01-01 03:30:00", "2026-01-01 07:00:00")
    row = live.stream_fault_bursts(spark, f"{scratch}/in", f"{scratch}/out").collect()
    assert len(row) == 1 and (row[0].fault_times, row[0].measures) == (3, 1)
