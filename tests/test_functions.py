from pyspark.sql import functions as F

from linewise.functions import exact_mean, in_range, minute_floor, r, seconds_between, shift_of
from tests.conftest import ts


def test_round_half_even_matches_numpy(spark):
    df = spark.createDataFrame([(0.125,), (0.135,), (2.5,), (-0.125,)], "x double")
    out = [row[0] for row in df.select(r("x", 2).alias("y"), r("x", 0).alias("z")).collect()]
    assert out == [0.12, 0.14, 2.5, -0.12]
    assert [row[0] for row in df.select(r("x", 0)).collect()] == [0.0, 0.0, 2.0, -0.0]


def test_shift_boundaries(spark):
    times = ["05:59", "06:00", "13:59", "14:00", "21:59", "22:00"]
    df = spark.createDataFrame([(ts(f"2025-12-01T{t}:00"),) for t in times] + [(None,)], "t timestamp_ntz")
    got = [row[0] for row in df.select(shift_of("t")).collect()]
    assert got == ["Night", "Day", "Day", "Evening", "Evening", "Night", None]


def test_range_flag_treats_nan_and_null_as_false(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (None,), (-0.5,), (200.0,)], "x double")
    got = [row[0] for row in df.select(in_range("x", 0.0, 200.0)).collect()]
    assert got == [True, False, False, False, True]


def test_time_helpers_ignore_session_zone(spark):
    df = spark.createDataFrame([(ts("2025-12-31T23:59:59.5"), ts("2026-01-01T00:00:01"))], "a timestamp_ntz, b timestamp_ntz")
    row = df.select(seconds_between("a", "b").alias("s"), minute_floor("a").alias("m")).first()
    assert row["s"] == 1.5
    assert row["m"] == ts("2025-12-31T23:59:00")


def test_exact_mean_of_rounded_values(spark):
    df = spark.createDataFrame([(0.1,), (0.2,), (0.3,), (None,)], "x double")
    assert df.agg(exact_mean("x")).first()[0] == 0.6 / 3  # exact decimal sum, then one division
    assert df.agg(F.count("x")).first()[0] == 3
