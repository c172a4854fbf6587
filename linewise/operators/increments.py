"""Hourly summaries of running throughput, from which daily means follow without rereading readings.

A missing value takes the line's last present value, or the line's median before there is one.
Inside an hour that is known from the hour's own readings, except at its beginning. So an hour
is summed up by what it settles itself, the number of running readings left open at its
beginning, and its last present value, which later hours carry on. A late reading changes one
hour's summary; the days that it can restate follow from the summaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linewise import config
from linewise.functions import without_nan
from linewise.operators.quantiles import exact_quantile
from linewise.operators.sequence import first_in_blocks
from linewise.session import materialize

MEASURE = "throughput_units_hr"
HOUR_SCHEMA = "line_id string, hour timestamp_ntz, total decimal(38,10), n long, open long, last double"
SUM = "decimal(38,10)"


def hour_of(column: str):
    return F.to_date(column).cast("timestamp_ntz") + F.make_dt_interval(hours=F.hour(column))


def hourly_throughput(readings: DataFrame, version: str) -> DataFrame:
    """One row per line, hour and ``version`` (``HOUR_SCHEMA``); of repeated readings the first to arrive counts.

    ``readings`` has an ``hour`` and holds a reading once for each version that it belongs to.
    """
    rows = readings.select("ingest_seq", "timestamp", "line_id", "hour", version, "machine_state", without_nan(MEASURE).alias(MEASURE))
    kept = first_in_blocks(rows, ["line_id", "hour"], "timestamp", "ingest_seq", version)
    so_far = Window.partitionBy("line_id", "hour", version).orderBy("timestamp", "ingest_seq").rowsBetween(Window.unboundedPreceding, 0)
    filled = kept.withColumn("_filled", F.last(MEASURE, ignorenulls=True).over(so_far))
    running = F.col("machine_state") == config.RUNNING
    return filled.groupBy("line_id", "hour", version).agg(
        F.coalesce(F.sum(F.when(running, F.col("_filled").cast(SUM))), F.lit(0)).cast(SUM).alias("total"),
        F.count_if(running & F.col("_filled").isNotNull()).alias("n"),
        F.count_if(running & F.col("_filled").isNull()).alias("open"),
        F.max_by("_filled", F.when(F.col("_filled").isNotNull(), F.col("timestamp"))).alias("last"),
    )


def carried_hours(hours: DataFrame, version: str) -> DataFrame:
    """``hours`` with ``carried``, the line's last present value before the hour in the same version."""
    earlier = Window.partitionBy("line_id", version).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    return hours.withColumn("carried", F.last("last", ignorenulls=True).over(earlier))


def daily_means(carried: DataFrame, medians: DataFrame, version: str) -> DataFrame:
    """``mean`` per line, version and ``date`` with running readings; ``medians`` has a ``median`` per line and version."""
    fill = F.coalesce("carried", "median")
    rows = carried.join(medians, ["line_id", version], "left").groupBy("line_id", version, F.to_date("hour").alias("date")).agg(
        F.sum(F.col("total") + F.coalesce((fill.cast(SUM) * F.col("open")).cast(SUM), F.lit(0).cast(SUM))).cast("double").alias("total"),
        F.sum(F.col("n") + F.when(fill.isNotNull(), F.col("open")).otherwise(0)).alias("n"),
    )
    return rows.select("line_id", version, "date", F.try_divide("total", "n").alias("mean")).where("mean is not null")


def medians_of(readings: DataFrame, version: str) -> DataFrame:
    """Exact ``median`` throughput per line and version over first-arriving readings."""
    kept = readings.groupBy("line_id", version, "timestamp").agg(F.min_by(without_nan(MEASURE), "ingest_seq").alias(MEASURE))
    return exact_quantile(materialize(kept.drop("timestamp")), ["line_id", version], MEASURE, 0.5, out="median")
