"""Live tables that late arrivals can still change: fault bursts, recent stops, inspections with states.

No row is dropped as late. Each micro-batch writes a new version of its table that starts
from the version before it, so a batch that is repeated after a stop gives the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise import config
from linewise.functions import seconds_between
from linewise.operators.bursts import BURST_SCHEMA, GAP_S, fault_times, merge_bursts
from linewise.operators.timeseries import as_of
from linewise.session import materialize, new_run_dir
from linewise.sources.schemas import MACHINE_STATE, QUALITY, SENSOR
from linewise.sources.snapshots import latest_version, read_version, write_version
from linewise.streaming.jobs import BATCH, DAY, file_stream, read_batches, run_to_end, write_batch


def _feed(root: str, domain: str) -> str:
    return f"{root.rstrip('/')}/{config.FEEDS[domain]}.parquet"


def _version_before(spark: SparkSession, table: str, batch_id: int, schema: str) -> DataFrame:
    """The table as the batches before ``batch_id`` have left it."""
    version = latest_version(spark, table, before=batch_id)
    return spark.createDataFrame([], schema) if version is None else read_version(spark, table, version)


def _newest(spark: SparkSession, table: str, schema: str) -> DataFrame:
    return _version_before(spark, table, 2**62, schema)


# Fault bursts -----------------------------------------------------------------------------------


def stream_fault_bursts(
    spark: SparkSession, source: str, out_dir: str, *, gap_s: int = GAP_S, files_per_batch: int | None = None
) -> DataFrame:
    """Bursts of out-of-range readings per line, at most ``gap_s`` seconds between their faults.

    Fault times are stored by day, so a re-sent reading is counted once. A reading that
    arrives late between two bursts joins them. Returns the current bursts.
    """
    times, table = f"{out_dir}/_times", f"{out_dir}/bursts"

    def process(batch: DataFrame, batch_id: int) -> None:
        faults = materialize(fault_times(batch))
        seen = read_batches(spark, times, before=batch_id)
        fresh = faults
        if seen is not None:
            days = [r[0] for r in faults.select(F.to_date("timestamp")).distinct().collect()]
            fresh = faults.join(seen.where(F.col(DAY).isin(days)).select("line_id", "timestamp"), ["line_id", "timestamp"], "left_anti")
        write_batch(fresh, times, batch_id, by_day="timestamp")
        # A time seen before adds nothing but measures that were in range then.
        counted = fresh.select("line_id", "timestamp", F.lit(1).cast("long").alias("fault_times"))
        new = faults.join(counted, ["line_id", "timestamp"], "left").select(
            "line_id", F.col("timestamp").alias("burst_start"), F.col("timestamp").alias("burst_end"), F.coalesce("fault_times", F.lit(0)).alias("fault_times"), "faults"
        )
        before = _version_before(spark, table, batch_id, BURST_SCHEMA)
        write_version(merge_bursts(before.unionByName(new), gap_s=gap_s), table, batch_id)

    run_to_end(file_stream(spark, source, SENSOR, files_per_batch=files_per_batch), process, f"{out_dir}/_checkpoint")
    return _newest(spark, table, BURST_SCHEMA).select(
        "line_id", "burst_start", "burst_end", "fault_times", F.bit_count("faults").cast("long").alias("measures")
    )


def fault_bursts(spark: SparkSession, root: str) -> DataFrame:
    """One row per burst of out-of-range sensor readings, so that one fault raises one alarm."""
    return stream_fault_bursts(spark, _feed(root, "sensor"), new_run_dir(spark, "stream_bursts"))


# Recent stops -----------------------------------------------------------------------------------

STOPS_SCHEMA = "line_id string, window_start timestamp_ntz, window_end timestamp_ntz, stops long"


def stream_recent_stops(
    spark: SparkSession, source: str, out_dir: str, *, length: str = "4 hours", every: str = "1 hour", files_per_batch: int | None = None
) -> DataFrame:
    """Different unplanned stops per line in overlapping windows of event time.

    Spark's state store keeps each window's stops, so re-sent periods count once and late
    ones still count; a micro-batch emits the windows that it changed. Returns the current table.
    """
    table = f"{out_dir}/stops"
    stops = file_stream(spark, source, MACHINE_STATE, files_per_batch=files_per_batch).where(
        (F.col("machine_state") == config.UNPLANNED) & F.col("line_id").isNotNull() & F.col("event_timestamp").isNotNull()
    )
    # An array tells a missing event id from others, which a set of plain values would drop.
    stop = F.struct("event_id", "event_timestamp")
    windows = stops.groupBy("line_id", F.window("event_timestamp", length, every).alias("w")).agg(F.collect_set(stop).alias("stops"))

    def process(changed: DataFrame, batch_id: int) -> None:
        rows = changed.select("line_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), F.size("stops").cast("long").alias("stops"))
        before = _version_before(spark, table, batch_id, STOPS_SCHEMA)
        kept = before.join(rows.select("line_id", "window_start"), ["line_id", "window_start"], "left_anti")
        write_version(kept.unionByName(rows), table, batch_id)

    query = (
        windows.writeStream.outputMode("update").foreachBatch(process)
        .option("checkpointLocation", f"{out_dir}/_checkpoint").trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return _newest(spark, table, STOPS_SCHEMA)


def recent_stops(spark: SparkSession, root: str) -> DataFrame:
    """Unplanned stops of each line in the last four hours, for every full hour."""
    return stream_recent_stops(spark, _feed(root, "machine_state"), new_run_dir(spark, "stream_stops"))


# Inspections with states ------------------------------------------------------------------------

INSPECTION = ["ingest_seq", "inspection_id", "line_id", "timestamp"]
CHANGE = "struct<event_timestamp:timestamp_ntz,ingest_seq:bigint,event_id:string,machine_state:string>"
MATCHED_SCHEMA = f"ingest_seq long, inspection_id string, line_id string, timestamp timestamp_ntz, state {CHANGE}"


def _last_change(inspections: DataFrame, changes: DataFrame) -> DataFrame:
    """``INSPECTION`` columns and ``state``, the line's last change at or before the inspection."""
    events = changes.select(
        "line_id", F.col("event_timestamp").alias("_t"), F.col("ingest_seq").alias("_seq"),
        F.struct("event_timestamp", "ingest_seq", "event_id", "machine_state").cast(CHANGE).alias("_payload"),
    )
    return as_of(inspections, {"state": events}, reading_cols=INSPECTION)


def stream_inspection_states(
    spark: SparkSession, inspections: str, states: str, out_dir: str, *, files_per_batch: int | None = None
) -> DataFrame:
    """Each inspection with the line's last state change before it, while both feeds arrive.

    Both feeds are one stream of tagged rows, and both sides are kept. A new inspection looks
    among all changes so far. A new change can only come closer to an earlier inspection of its
    line than the change found until then, so only those lines are looked at again.
    Returns the current table; how the feeds interleave doesn't matter.
    """
    table, log = f"{out_dir}/inspections", f"{out_dir}/_changes"
    change = ["line_id", "event_timestamp", "ingest_seq", "event_id", "machine_state"]
    left = file_stream(spark, inspections, QUALITY, files_per_batch=files_per_batch).select(F.struct(*INSPECTION).alias("inspection"))
    right = file_stream(spark, states, MACHINE_STATE, files_per_batch=files_per_batch).select(F.struct(*change).alias("change"))

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = materialize(batch)
        arrived = batch.where("inspection is not null").select("inspection.*")
        changes = batch.where("change is not null").select("change.*")
        write_batch(changes, log, batch_id)
        known = read_batches(spark, log, before=batch_id)
        every = changes if known is None else changes.unionByName(known.drop(BATCH))
        before = _version_before(spark, table, batch_id, MATCHED_SCHEMA)
        touched = changes.select("line_id").distinct()
        again = before.join(touched, "line_id", "left_semi")
        closer = _last_change(again, changes).select("ingest_seq", F.col("state").alias("_new"))
        # A later start wins, then a later arrival, in the order of the struct's fields.
        again = again.join(closer, "ingest_seq").withColumn("state", F.greatest("state", "_new")).drop("_new")
        rest = before.join(touched, "line_id", "left_anti")
        rows = _last_change(arrived, every).unionByName(again.select(*before.columns)).unionByName(rest.select(*before.columns))
        write_version(rows, table, batch_id)

    run_to_end(left.unionByName(right, allowMissingColumns=True), process, f"{out_dir}/_checkpoint")
    found = _newest(spark, table, MATCHED_SCHEMA)
    return found.select(
        *INSPECTION, "state.event_id", "state.machine_state", (seconds_between("state.event_timestamp", "timestamp") / 60).alias("minutes_in_state")
    )


def inspection_state_live(spark: SparkSession, root: str) -> DataFrame:
    """Each inspection with the line's last state change and the minutes since, to see how restarts affect yield."""
    return stream_inspection_states(spark, _feed(root, "quality"), _feed(root, "machine_state"), new_run_dir(spark, "stream_states"))
