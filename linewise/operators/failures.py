"""Failures of machines: how long repairs took, and features for predicting the next one."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linewise import config
from linewise.functions import positive, present, safe_ratio, seconds_between
from linewise.operators.changes import merge_latest
from linewise.operators.timeseries import as_of, first_arriving

REPAIR_TYPES = ["Corrective", "Emergency"]
# Hours before midnight that a vibration feature looks back; a day at most.
VIBRATION_HOURS = (1, 4, 24)
YIELD_DAYS = 7


def failure_repairs(orders: DataFrame, states: DataFrame) -> DataFrame:
    """Response and repair hours per corrective or emergency work order, with the stop that it answers.

    ``orders`` are silver work orders, of which the latest version counts; ``states``
    are silver state periods. An order answers the line's latest valid unplanned stop
    that began at or before its start (of equal ones the smallest ``event_id``). Without
    one, the stop and the response time are NULL. Several orders may answer one stop.
    """
    current = merge_latest(None, orders).where(F.col("maintenance_type").isin(REPAIR_TYPES)).select(
        "work_order_id", "line_id", "failure_category", F.col("start_timestamp").alias("timestamp"), "ingest_seq",
        F.when(positive("duration_hr"), F.col("duration_hr")).alias("repair_hr"),
    )
    began = F.col("event_timestamp")
    stops = states.where(F.col("_is_valid") & (F.col("machine_state") == config.UNPLANNED)).groupBy(
        "line_id", began.alias("_t")
    ).agg(F.min("event_id").alias("event_id"))
    stops = stops.select("line_id", "_t", F.lit(0).cast("long").alias("_seq"), F.struct("event_id", F.col("_t").alias("start")).alias("_payload"))
    columns = ["work_order_id", "line_id", "failure_category", "timestamp", "repair_hr"]
    matched = as_of(current, {"_stop": stops}, reading_cols=columns)
    return matched.select(
        "work_order_id", "line_id", "failure_category",
        F.col("_stop.event_id").alias("stop_event_id"),
        F.col("_stop.start").alias("stop_start"),
        (seconds_between("_stop.start", "timestamp") / 3600.0).alias("response_hr"),
        "repair_hr",
    )


def failure_features(readings: DataFrame, states: DataFrame, orders: DataFrame, inspections: DataFrame) -> DataFrame:
    """What was known of a line at the midnight ending each day on which it sent readings.

    ``readings`` are raw, the others silver tables. Every source is first summed up per
    line and day, so only one row per line and day is ordered and carried forward:
    vibration before midnight (unfilled), hours since the last unplanned stop began, days
    since the last corrective order began, running hours of periods that have ended, and
    the yield of the last seven days.
    """
    first = first_arriving(readings.select("ingest_seq", "timestamp", "line_id", "vibration_mm_s"))
    vibration = []
    for hours in VIBRATION_HOURS:
        value = F.when(present("vibration_mm_s") & (F.hour("timestamp") >= 24 - hours), F.col("vibration_mm_s"))
        vibration += [F.avg(value).alias(f"vib_mean_{hours}h"), F.stddev_samp(value).alias(f"vib_std_{hours}h")]

    def daily(df: DataFrame, day, *sums) -> DataFrame:
        keyed = df.where(F.col("line_id").isNotNull() & day.isNotNull())
        return keyed.groupBy("line_id", day.alias("date")).agg(*sums)

    state = F.col("machine_state")
    # A period that ends at midnight belongs to the day before.
    ended = F.to_date(F.col("end_timestamp") - F.expr("INTERVAL '0.000001' SECOND"))
    parts = [
        daily(first, F.to_date("timestamp"), F.lit(True).alias("_seen"), *vibration),
        daily(states.where(state == config.UNPLANNED), F.to_date("event_timestamp"), F.max("event_timestamp").alias("_stop")),
        daily(orders.where(F.col("maintenance_type") == "Corrective"), F.to_date("start_timestamp"), F.max("start_timestamp").alias("_order")),
        daily(states.where(F.col("_is_valid") & (state == config.RUNNING)), ended, F.sum("duration_min").alias("_run_min")),
        daily(inspections.where("_is_valid"), F.to_date("timestamp"), F.sum("passed").alias("_passed"), F.sum("total_inspected").alias("_inspected")),
    ]
    union = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    # Each column comes from one part, so its maximum is its only value.
    days = union.groupBy("line_id", "date").agg(*[F.max(c).alias(c) for c in union.columns if c not in ("line_id", "date")])
    line = Window.partitionBy("line_id").orderBy(F.unix_date("date"))
    past, week = line.rangeBetween(Window.unboundedPreceding, 0), line.rangeBetween(1 - YIELD_DAYS, 0)
    midnight = F.date_add("date", 1).cast("timestamp_ntz")
    features = days.select(
        "line_id", "date", "_seen", *[f"vib_{kind}_{hours}h" for hours in VIBRATION_HOURS for kind in ("mean", "std")],
        (seconds_between(F.max("_stop").over(past), midnight) / 3600.0).alias("hours_since_failure"),
        (seconds_between(F.max("_order").over(past), midnight) / 86400.0).alias("days_since_corrective"),
        (F.coalesce(F.sum("_run_min").over(past), F.lit(0.0)) / 60.0).alias("running_hours"),
        safe_ratio(F.sum("_passed").over(week), F.sum("_inspected").over(week)).alias("fpy_7d"),
    )
    return features.where("_seen").drop("_seen")
