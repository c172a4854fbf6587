"""Queries to look into losses: work orders against states, downtime subtotals, extremes, percentiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.functions import seconds_between
from linewise.operators.changes import merge_latest
from linewise.operators.drilldown import downtime_cube as cube
from linewise.operators.drilldown import week_start
from linewise.operators.drilldown import worst_vibration as worst
from linewise.operators.overlaps import overlap_join
from linewise.operators.silver import clean_machine_states, clean_maintenance
from linewise.operators.summaries import daily_summaries, merge_summaries
from linewise.operators.timeseries import first_arriving
from linewise.plans import inputs
from linewise.session import new_run_dir
from linewise.sources.layers import read_table_or_empty


def work_order_states(spark: SparkSession, root: str) -> DataFrame:
    """State periods that each closed work order overlaps, with the minutes they share.

    Tells maintenance done in downtime from maintenance that cost production.
    """
    orders = clean_maintenance(merge_latest(None, inputs.raw(spark, root, "maintenance")).drop("versions"))
    orders = orders.select(
        "work_order_id", "line_id", "maintenance_type", F.col("start_timestamp").alias("left_start"), F.col("end_timestamp").alias("left_end")
    )
    periods = clean_machine_states(inputs.raw(spark, root, "machine_state")).where("_is_valid").select(
        "line_id", F.col("ingest_seq").alias("state_seq"), "event_id", "machine_state",
        F.col("event_timestamp").alias("right_start"), F.col("end_timestamp").alias("right_end"),
    )
    return overlap_join(orders, periods, ["line_id"]).select(
        "work_order_id", "state_seq", "event_id", "line_id", "maintenance_type", "machine_state", "overlap_start",
        (seconds_between("overlap_start", "overlap_end") / 60).alias("overlap_min"),
    )


def downtime_cube(spark: SparkSession, root: str) -> DataFrame:
    """Downtime by line, state, shift and week with every subtotal."""
    return cube(inputs.raw(spark, root, "machine_state"))


def worst_vibration(spark: SparkSession, root: str) -> DataFrame:
    """The ten strongest plausible vibration readings per line and week, as a list of machines to inspect."""
    readings = inputs.raw(spark, root, "sensor").select("ingest_seq", "timestamp", "line_id", "machine_state", "vibration_mm_s")
    return worst(first_arriving(readings))


def store_daily_summaries(readings: DataFrame, table_dir: str) -> DataFrame:
    """Write the summaries of the days in ``readings`` and return the stored table.

    A day that is there already is replaced; other days stay as they are.
    """
    days = daily_summaries(readings)
    days.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(table_dir)
    return read_table_or_empty(readings.sparkSession, table_dir, days.schema)


def sensor_period_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Percentiles and distinct values of each measure per line, week and month, from stored daily summaries."""
    stored = store_daily_summaries(inputs.raw(spark, root, "sensor"), f"{new_run_dir(spark, 'gold')}/sensor_daily_summaries")
    periods = F.array(
        F.struct(F.lit("week").alias("period"), week_start("date").alias("period_start")),
        F.struct(F.lit("month").alias("period"), F.trunc("date", "month").alias("period_start")),
    )
    by = ["line_id", "measure", "period", "period_start"]
    return merge_summaries(stored.select("*", F.inline(periods)), by)
