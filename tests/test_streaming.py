"""Streaming jobs: several arrival files, a stop and a restart give the batch answer, once."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from linewise.operators import timeseries
from linewise.operators.gold import quality_kpis_daily
from linewise.operators.silver import clean_quality
from linewise.sources.schemas import QUALITY, SENSOR
from linewise.streaming import jobs
from tests.frames import diff_frames


def _arrivals(data_dir, table) -> pa.Table:
    """The odd copy of a feed in arrival order."""
    return pq.read_table(f"{data_dir}/odd/{table}.parquet").sort_by("ingest_seq")


def _write_parts(folder, table: pa.Table, start, stop, size):
    for i in range(start, stop):
        pq.write_table(table.slice(i * size, size), f"{folder}/part-{i:03d}.parquet")


def _split(spark, data_dir, table, schema, folder, parts):
    """Write the odd table as ``parts`` arrival files, in arrival order."""
    rows = _arrivals(data_dir, table)
    _write_parts(folder, rows, 0, parts, rows.num_rows // parts + 1)
    return spark.read.schema(schema).parquet(f"{data_dir}/odd/{table}.parquet")


@pytest.fixture
def sensor_parts(spark, data_dir, tmp_path):
    src = tmp_path / "arrivals"
    src.mkdir()
    raw = _split(spark, data_dir, "sensor_readings", SENSOR, str(src), 4)
    return str(src), raw


def test_sensor_silver_stream_matches_batch_after_restart(spark, sensor_parts, tmp_path):
    src, raw = sensor_parts
    out = str(tmp_path / "out")
    first = jobs.stream_sensor_silver(spark, src, out, files_per_batch=1)
    again = jobs.stream_sensor_silver(spark, src, out, files_per_batch=1)  # restart: nothing new
    assert first.count() == again.count()
    from linewise.operators.silver import sensor_flags
    from linewise.operators.sequence import first_per_key
    from linewise.functions import without_nan
    from linewise import config

    want = sensor_flags(first_per_key(raw, ["timestamp", "line_id"], "ingest_seq").withColumns(
        {m: without_nan(m) for m in config.MEASURES}))
    assert not diff_frames(again.toPandas(), want.select(*again.columns).toPandas())


def test_stream_resumes_with_new_files(spark, data_dir, tmp_path):
    rows = _arrivals(data_dir, "sensor_readings")
    src = tmp_path / "arrivals"
    src.mkdir()
    size = rows.num_rows // 4 + 1
    _write_parts(str(src), rows, 0, 2, size)
    out = str(tmp_path / "out")
    jobs.stream_late_rows(spark, str(src), out)
    _write_parts(str(src), rows, 2, 4, size)  # more files arrive after a stop
    got = jobs.stream_late_rows(spark, str(src), out)
    raw = spark.read.schema(SENSOR).parquet(f"{data_dir}/odd/sensor_readings.parquet")
    assert not diff_frames(got.toPandas(), timeseries.late_rows(raw).select(*got.columns).toPandas())


def test_daily_performance_stream_matches_batch(spark, sensor_parts, tmp_path):
    src, raw = sensor_parts
    got = jobs.stream_daily_performance(spark, src, str(tmp_path / "out"))
    want = timeseries.on_time_performance(raw)
    assert not diff_frames(got.toPandas(), want.select(*got.columns).toPandas())


def test_inspection_stream_upserts_days(spark, data_dir, tmp_path):
    src = tmp_path / "arrivals"
    src.mkdir()
    raw = _split(spark, data_dir, "quality_inspections", QUALITY, str(src), 3)
    got = jobs.stream_inspection_kpis(spark, str(src), str(tmp_path / "out"))
    want = quality_kpis_daily(clean_quality(raw))
    assert not diff_frames(got.toPandas(), want.select(*got.columns).toPandas())
