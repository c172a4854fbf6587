"""Streams read files and folders alike, in arrival order, and empty tables keep their columns."""

import os

import pyarrow.parquet as pq
import pytest

from linewise.sources.layers import read_table, write_table
from linewise.streaming import jobs


@pytest.fixture
def readings(data_dir):
    return pq.read_table(f"{data_dir}/sf0.001/sensor_readings.parquet").sort_by("ingest_seq")


def _folder(path, table, parts, *, newest_first=False):
    path.mkdir()
    size = table.num_rows // parts + 1
    for i in range(parts):
        file = path / f"part-{i:03d}.parquet"
        pq.write_table(table.slice(i * size, size), file)
        age = i if newest_first else parts - i
        os.utime(file, (1_700_000_000 - 60 * age,) * 2)


@pytest.mark.parametrize("job", [jobs.stream_sensor_silver, jobs.stream_late_rows, jobs.stream_daily_performance])
def test_folder_feed_with_file_times_running_backwards_equals_file_feed(spark, readings, tmp_path, job):
    pq.write_table(readings, tmp_path / "one.parquet")
    _folder(tmp_path / "many.parquet", readings, 3, newest_first=True)
    one = job(spark, str(tmp_path / "one.parquet"), str(tmp_path / "a"))
    many = job(spark, str(tmp_path / "many.parquet"), str(tmp_path / "b"))
    assert one.count() == many.count() > 0
    assert one.exceptAll(many).count() == 0


def test_batches_out_of_arrival_order_fail(spark, readings, tmp_path):
    _folder(tmp_path / "feed", readings, 3, newest_first=True)
    with pytest.raises(Exception, match="was processed"):
        jobs.stream_sensor_silver(spark, str(tmp_path / "feed"), str(tmp_path / "out"), files_per_batch=1)


def test_feed_without_late_rows_gives_an_empty_table(spark, readings, tmp_path):
    pq.write_table(readings.slice(0, 1), tmp_path / "one.parquet")
    late = jobs.stream_late_rows(spark, str(tmp_path / "one.parquet"), str(tmp_path / "out"))
    assert late.count() == 0 and "lateness_sec" in late.columns


def test_empty_partitioned_table_keeps_its_columns(spark, tmp_path):
    write_table(spark.createDataFrame([], "a long, day date"), str(tmp_path / "t"), partition_by=["day"])
    assert read_table(spark, str(tmp_path / "t"), ["a", "day"]).count() == 0
