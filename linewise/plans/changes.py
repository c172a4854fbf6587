"""Incremental loads: appending arrival batches, upserting versions, detecting changes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.functions import ntz_literal
from linewise.operators.changes import changed_rows, merge_latest
from linewise.plans import inputs
from linewise.plans.publish import publish
from linewise.session import new_run_dir
from linewise.sources import snapshots
from linewise.sources.layers import read_table_or_empty

# Readings received before this time are the first load, the others the second.
LOAD_BOUNDARY = dt.datetime(2026, 1, 1)


def append_batches(batches: DataFrame, table_dir: str) -> None:
    """Append arrival batches (rows carrying ``batch_date``) to a bronze table.

    Each batch is one ``batch_date`` partition written with dynamic partition
    overwrite: appending a batch that is already there, or re-running a batch
    after a stop, replaces that partition, so every row is stored exactly once.
    Any number of batches can go in one call.
    """
    (
        batches.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_date")
        .parquet(table_dir)
    )


def with_batch_date(raw: DataFrame) -> DataFrame:
    """Tag each reading with its arrival batch: the calendar date of ``received_at``."""
    return raw.withColumn("batch_date", F.to_date("received_at"))


def bronze_append_batches(spark: SparkSession, root: str) -> DataFrame:
    """Append the sensor feed day by day of arrival; a replayed batch adds nothing."""
    raw = inputs.raw(spark, root, "sensor")
    table_dir = f"{new_run_dir(spark, 'bronze_batches')}/sensor"
    tagged = with_batch_date(raw)
    # The first arrival day lands on its own; then every day lands, replaying the first.
    first_day = tagged.agg(F.min("batch_date")).first()[0]
    append_batches(tagged.where(F.col("batch_date") == F.lit(first_day)), table_dir)
    append_batches(tagged, table_dir)
    out = read_table_or_empty(spark, table_dir, tagged.schema)
    return out.select("ingest_seq", "batch_date", *[c for c in raw.columns if c != "ingest_seq"])


def apply_work_order_batch(spark: SparkSession, batch: DataFrame, table_dir: str, version: int) -> None:
    """Merge one batch of work-order versions into the current table as ``version``.

    The merge reads the latest version below ``version``, so re-applying a
    batch (same version number) after a stop rewrites the same result.
    """
    prev = snapshots.latest_version(spark, table_dir, before=version)
    current = None if prev is None else snapshots.read_version(spark, table_dir, prev)
    snapshots.write_version(merge_latest(current, batch), table_dir, version)


def current_work_orders(spark: SparkSession, table_dir: str) -> DataFrame:
    version = snapshots.latest_version(spark, table_dir)
    return snapshots.read_version(spark, table_dir, version)


def work_order_current(spark: SparkSession, root: str, *, batches: int = 3) -> DataFrame:
    """Upsert the work-order feed in arrival order, in ``batches`` sequence ranges."""
    raw = inputs.raw(spark, root, "maintenance")
    table_dir = f"{new_run_dir(spark, 'work_orders')}/current"
    bounds = raw.agg(F.min("ingest_seq"), F.max("ingest_seq")).first()
    lo, hi = bounds[0], bounds[1]
    if lo is None:
        return merge_latest(None, raw)
    step = (hi - lo) // batches + 1
    for i in range(batches):
        part = raw.where((F.col("ingest_seq") >= lo + i * step) & (F.col("ingest_seq") < lo + (i + 1) * step))
        apply_work_order_batch(spark, part, table_dir, i)
    return current_work_orders(spark, table_dir)


def load_change_detection(spark: SparkSession, root: str) -> DataFrame:
    """Sensor rows received from the load boundary on that are new or changed."""
    raw = inputs.raw(spark, root, "sensor")
    boundary = ntz_literal(LOAD_BOUNDARY)
    return changed_rows(raw.where(F.col("received_at") < boundary), raw.where(F.col("received_at") >= boundary))


def gold_late_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Publish daily OEE of the first load, refresh it with all readings, and show what changed.

    A late reading can restate any later day of its line through filled values, so the
    refresh builds the table anew and takes the place of the published one as a whole.
    Refreshing again gives the same rows.
    """
    readings, states = inputs.raw(spark, root, "sensor"), inputs.raw(spark, root, "machine_state")
    early = readings.where(F.col("received_at") < ntz_literal(LOAD_BOUNDARY))
    first = publish(spark, inputs.oee_of(early, states), "gold", "oee_daily")
    refreshed = publish(spark, inputs.oee_of(readings, states), "gold", "oee_daily")
    before = first.select("line_id", "date", F.col("performance").alias("first_performance"), F.col("oee").alias("first_oee"))
    return before.join(refreshed, ["line_id", "date"]).select(
        "line_id", "date", "first_performance", "first_oee", "performance", "oee"
    )
