"""Time-alignment and sequence queries over the sensor feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linewise.operators import timeseries
from linewise.plans import inputs
from linewise.plans.publish import publish


def asof_state_join(spark: SparkSession, root: str) -> DataFrame:
    return timeseries.asof_state_join(inputs.raw(spark, root, "sensor"), inputs.raw(spark, root, "machine_state"))


def sensor_state_mismatch(spark: SparkSession, root: str) -> DataFrame:
    return timeseries.sensor_state_mismatch(inputs.raw(spark, root, "sensor"), inputs.raw(spark, root, "machine_state"))


def minute_grid(spark: SparkSession, root: str) -> DataFrame:
    return timeseries.minute_grid(inputs.raw(spark, root, "sensor"))


def state_intervals(spark: SparkSession, root: str) -> DataFrame:
    return timeseries.state_intervals(inputs.raw(spark, root, "sensor"))


def rolling_vibration_stats(spark: SparkSession, root: str) -> DataFrame:
    return timeseries.rolling_vibration_stats(inputs.raw(spark, root, "sensor"))


def time_since_failure(spark: SparkSession, root: str) -> DataFrame:
    return timeseries.time_since_failure(
        inputs.raw(spark, root, "sensor"),
        inputs.raw(spark, root, "machine_state"),
        inputs.silver_of(spark, root, "maintenance"),
    )


def reading_gaps(spark: SparkSession, root: str) -> DataFrame:
    return timeseries.reading_gaps(inputs.raw(spark, root, "sensor"))


def late_sensor_rows(spark: SparkSession, root: str) -> DataFrame:
    """Readings behind the two-hour watermark, written to a side table."""
    return publish(spark, timeseries.late_rows(inputs.raw(spark, root, "sensor")), "late_rows", "sensor")
