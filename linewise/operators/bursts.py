"""Merge faults of a line that follow each other closely into bursts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linewise import config
from linewise.functions import epoch_micros, without_nan

GAP_S = 4 * 3600
BURST_SCHEMA = "line_id string, burst_start timestamp_ntz, burst_end timestamp_ntz, fault_times long, faults int"


def fault_times(readings: DataFrame) -> DataFrame:
    """``line_id``, ``timestamp`` and ``faults`` of every time with a measure out of range.

    ``faults`` has one bit per measure, united over all readings of that time.
    """
    bits = F.lit(0)
    for place, (measure, (low, high)) in enumerate(config.SENSOR_RANGES.items()):
        value = without_nan(measure)
        bits = bits.bitwiseOR(F.when((value < low) | (value > high), 1 << place).otherwise(0))
    keyed = readings.where(F.col("line_id").isNotNull() & F.col("timestamp").isNotNull())
    rows = keyed.select("line_id", "timestamp", bits.alias("faults")).where("faults > 0")
    return rows.groupBy("line_id", "timestamp").agg(F.bit_or("faults").alias("faults"))


def merge_bursts(bursts: DataFrame, *, gap_s: int = GAP_S) -> DataFrame:
    """Unite bursts of a line that are at most ``gap_s`` seconds apart; columns stay.

    Bursts that begin within the same ``gap_s`` seconds of the clock always belong together,
    so they are added up first and a line's window holds a few rows per day at most.
    """
    gap = F.lit(gap_s * 1_000_000)
    parts = [F.min("burst_start").alias("burst_start"), F.max("burst_end").alias("burst_end"), F.sum("fault_times").alias("fault_times"), F.bit_or("faults").alias("faults")]
    rough = bursts.groupBy("line_id", F.floor(epoch_micros("burst_start") / gap).alias("_slot")).agg(*parts)
    by_start = Window.partitionBy("line_id").orderBy("burst_start")
    before = F.max("burst_end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(epoch_micros("burst_start") - epoch_micros(before) > gap, F.lit(True))
    numbered = rough.withColumn("_apart", apart.cast("int")).withColumn("_burst", F.sum("_apart").over(by_start))
    return numbered.groupBy("line_id", "_burst").agg(*parts).drop("_burst")
