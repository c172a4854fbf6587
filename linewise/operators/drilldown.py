"""Tables to drill down in: downtime with all subtotals, and the strongest readings of a line."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linewise import config
from linewise.functions import in_range, shift_of, without_nan

CUBE = ["line_id", "machine_state", "shift", "week_start"]


def week_start(column: str):
    """The Monday on or before the date of a timestamp."""
    return F.date_sub(F.next_day(F.to_date(column), "MON"), 7)


def downtime_cube(states: DataFrame) -> DataFrame:
    """Non-running periods and their minutes by line, state, shift and week, with every subtotal.

    ``grouped_by`` names the columns a row is grouped by, so a missing value, which is a group
    of its own, stays apart from a total over all values. Periods belong wholly to the shift
    and week in which they start. Minutes are added up as decimals: subtotals agree exactly.
    """
    rows = states.where(F.col("machine_state").isin(config.DOWNTIME_STATES)).select(
        "line_id", "machine_state", shift_of("event_timestamp").alias("shift"), week_start("event_timestamp").alias("week_start"),
        F.coalesce(without_nan("duration_min"), F.lit(0.0)).cast("decimal(28,10)").alias("minutes"),
    )
    # Group once at the finest level; the cube then spreads groups, not periods.
    finest = rows.groupBy(*CUBE).agg(F.count("*").alias("periods"), F.sum("minutes").alias("minutes"))
    level = F.array_join(F.array_compact(F.array(*[F.when(F.grouping(c) == 0, c) for c in CUBE])), ",")
    return finest.cube(*CUBE).agg(
        level.alias("grouped_by"), F.sum("periods").alias("periods"), F.sum("minutes").cast("double").alias("downtime_min")
    ).select("grouped_by", *CUBE, "periods", "downtime_min")


def worst_vibration(first_readings: DataFrame, *, top: int = 10) -> DataFrame:
    """The ``top`` strongest plausible vibration readings of each line and week.

    ``first_readings`` has each reading once. Of equal values the earlier reading comes first.
    Every task ranks its own rows and sends on ``top`` of each group, however many there are.
    """
    measure = "vibration_mm_s"
    rows = first_readings.where(F.col("line_id").isNotNull() & F.col("timestamp").isNotNull() & in_range(measure, *config.SENSOR_RANGES[measure]))
    rows = rows.withColumn("week_start", week_start("timestamp"))
    order = Window.partitionBy("line_id", "week_start").orderBy(F.desc(measure), "timestamp")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        "line_id", "week_start", "rank", "ingest_seq", "timestamp", "machine_state", measure
    )
