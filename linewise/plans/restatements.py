"""Keep published daily performance up to date load by load, and log what each load restated.

All tables are partitioned by the date of the load that wrote them, and a load reads only what
earlier loads and itself have written. Loading a date again, also after a stop, replaces its
partitions with the same rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linewise import config
from linewise.operators.increments import HOUR_SCHEMA, carried_hours, daily_means, hour_of, hourly_throughput, medians_of
from linewise.plans import inputs
from linewise.session import materialize, new_run_dir
from linewise.sources.layers import read_table_or_empty

LOAD = "load_date"
LOG_SCHEMA = f"line_id string, date date, previous_throughput double, mean_throughput double, {LOAD} date"
READINGS_SCHEMA = f"ingest_seq long, timestamp timestamp_ntz, line_id string, machine_state string, throughput_units_hr double, {LOAD} date, day date"
# Smaller relative differences come from the order of summation.
TOLERANCE = 1e-9


def _write(df: DataFrame, path: str, *parts: str) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(path)


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return read_table_or_empty(spark, path, spark.createDataFrame([], schema).schema)


def store_readings(readings: DataFrame, out_dir: str) -> list[dt.date]:
    """Store readings by the date they were received and the day they tell of; returns the load dates in order."""
    columns = readings.select("ingest_seq", "timestamp", "line_id", "machine_state", "throughput_units_hr", F.to_date("received_at").alias(LOAD))
    stored = columns.where("timestamp is not null and line_id is not null").withColumn("day", F.to_date("timestamp"))
    _write(stored.repartition(LOAD, "day"), f"{out_dir}/readings", LOAD, "day")
    return sorted(r[0] for r in stored.select(LOAD).distinct().collect())


def stored_readings(spark: SparkSession, out_dir: str) -> DataFrame:
    """The readings stored so far; open them once for all loads that are stored."""
    return _read(spark, f"{out_dir}/readings", READINGS_SCHEMA)


def sum_up(readings: DataFrame, out_dir: str, loads: list[dt.date]) -> DataFrame:
    """Daily means of the lines for which a load brought readings, as known after each of ``loads``.

    Only hours for which a load brought readings are summed up again, from the stored
    ``readings`` up to that load. Several loads take the same jobs as one.
    """
    spark, version = readings.sparkSession, F.col(LOAD)
    stored = readings.where(version <= F.lit(max(loads))).withColumn("hour", hour_of("timestamp")).withColumnRenamed(LOAD, "_received")
    new = stored.where(F.col("_received").isin(loads))
    days = [r[0] for r in new.select("day").distinct().collect()]
    concerned = new.groupBy("line_id", "hour").agg(F.collect_set("_received").alias("_loads"))
    again = stored.where(F.col("day").isin(days)).join(concerned, ["line_id", "hour"]).withColumn(LOAD, F.explode("_loads"))
    _write(hourly_throughput(again.where(F.col("_received") <= version), LOAD), f"{out_dir}/hours", LOAD)

    hours = _read(spark, f"{out_dir}/hours", f"{HOUR_SCHEMA}, {LOAD} date").where(version <= F.lit(max(loads)))
    lines = hours.where(version.isin(loads)).select("line_id", LOAD).distinct()
    replaced = F.lead(LOAD).over(Window.partitionBy("line_id", "hour").orderBy(LOAD))
    versions = hours.withColumn("_until", replaced).withColumnRenamed(LOAD, "_from").join(lines, "line_id")
    known = versions.where((F.col("_from") <= version) & (F.col("_until").isNull() | (version < F.col("_until"))))
    carried = materialize(carried_hours(known.drop("_from", "_until"), LOAD))
    gaps = materialize(carried.where("carried is null and open > 0").select("line_id", LOAD).distinct())
    medians = spark.createDataFrame([], f"line_id string, {LOAD} date, median double")
    if not gaps.isEmpty():
        medians = medians_of(stored.join(gaps, "line_id").where(F.col("_received") <= version), LOAD)
    return materialize(daily_means(carried, medians, LOAD).withColumnRenamed("mean", "mean_throughput"))


def publish_load(means: DataFrame, out_dir: str, load: dt.date) -> None:
    """Publish the means known after ``load``; only days with another mean than before are written."""
    spark = means.sparkSession
    lines = _read(spark, f"{out_dir}/hours", f"{HOUR_SCHEMA}, {LOAD} date").where(F.col(LOAD) == F.lit(load)).select("line_id").distinct()
    log = _read(spark, f"{out_dir}/restatements", LOG_SCHEMA).where(F.col(LOAD) < F.lit(load)).join(lines, "line_id", "left_semi")
    before = log.groupBy("line_id", "date").agg(F.max_by("mean_throughput", LOAD).alias("previous_throughput"))
    both = before.join(means.where(F.col(LOAD) == F.lit(load)).drop(LOAD), ["line_id", "date"], "full")
    old, now = F.col("previous_throughput"), F.col("mean_throughput")
    same = old.eqNullSafe(now) | F.coalesce(F.abs(now - old) < TOLERANCE * F.greatest(F.abs(now), F.abs(old)), F.lit(False))
    _write(both.where(~same).withColumn(LOAD, F.lit(load)), f"{out_dir}/restatements", LOAD)


def apply_loads(readings: DataFrame, out_dir: str, loads: list[dt.date]) -> None:
    """Bring the published means up to date with the stored ``readings`` of ``loads``, one load after the other."""
    if loads:
        means = sum_up(readings, out_dir, loads)
        for load in sorted(loads):
            publish_load(means, out_dir, load)


def apply_load(readings: DataFrame, out_dir: str, load: dt.date) -> None:
    """Bring the published means up to date with the stored ``readings`` of one load."""
    apply_loads(readings, out_dir, [load])


def restatements(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every mean that a load published or restated; the newest row of a line and date is the current one."""
    performance = F.when(F.col("mean_throughput") > config.IDEAL_THROUGHPUT, 1.0).otherwise(F.col("mean_throughput") / config.IDEAL_THROUGHPUT)
    return _read(spark, f"{out_dir}/restatements", LOG_SCHEMA).select(
        "line_id", "date", LOAD, "previous_throughput", "mean_throughput", performance.alias("performance")
    )


def performance_restatements(spark: SparkSession, root: str) -> DataFrame:
    """Daily performance kept up to date load by load as readings arrive, with every value restated."""
    out_dir = new_run_dir(spark, "restatements")
    loads = store_readings(inputs.raw(spark, root, "sensor"), out_dir)
    apply_loads(stored_readings(spark, out_dir), out_dir, loads)
    return restatements(spark, out_dir)
