"""Streaming jobs over the sensor and inspection feeds.

Each job reads a feed as a file stream (all files present in one micro-batch,
unless told otherwise) and processes micro-batches with
``foreachBatch``. Output for micro-batch ``n`` is written as partition
``batch_id=n`` with dynamic partition overwrite, and state carried between
batches (the event-time high-water mark, keys already seen) is read only from
batches before ``n``. Together with the stream checkpoint this makes a restart
after a stop at any point replay the unfinished batch to the same result:
nothing is lost and nothing is written twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from linewise import config
from linewise.functions import ntz_literal, present, without_nan
from linewise.operators.gold import capped_performance, inspection_totals
from linewise.operators.sequence import first_per_key, running_max_before
from linewise.operators.silver import SENSOR_KEY, clean_quality, sensor_flags
from linewise.session import new_run_dir
from linewise.sources.schemas import QUALITY, SENSOR
from linewise.sources.snapshots import latest_version, read_version, write_version

BATCH = "batch_id"
DAY = "_day"
WATERMARK_DELAY_S = 2 * 3600
LATE_SCHEMA = (
    "ingest_seq long, line_id string, timestamp timestamp_ntz, received_at timestamp_ntz, "
    "watermark timestamp_ntz, lateness_sec double"
)


# Stream plumbing ---------------------------------------------------------------------------------


def file_stream(spark: SparkSession, source: str, schema, *, files_per_batch: int | None = None) -> DataFrame:
    """A Parquet file stream with a declared schema over ``source``, a folder or a single file.

    All files present form one micro-batch, so their order comes from the rows and not
    from file times; ``files_per_batch`` takes fewer at a time, oldest first.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(source)
    if path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory():
        return reader.parquet(source)
    folder, _, name = source.rpartition("/")
    return reader.option("pathGlobFilter", name).parquet(folder)


def check_order(spark: SparkSession, batch: DataFrame, state_dir: str, batch_id: int) -> None:
    """Fail when a micro-batch holds readings that arrived before ones already processed.

    Keeping the first reading of a key and judging lateness both rest on arrival order.
    """
    version = latest_version(spark, state_dir, before=batch_id)
    done = None if version is None else read_version(spark, state_dir, version).first()["last_seq"]
    first, last = batch.agg(F.min("ingest_seq"), F.max("ingest_seq")).first()
    if done is not None and first is not None and first <= done:
        raise ValueError(f"reading {first} comes after reading {done} was processed; take all files in one batch")
    state = spark.createDataFrame([(last if last is not None else done,)], "last_seq long")
    write_version(state, state_dir, batch_id)


def run_to_end(stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process every available file, one micro-batch at a time, then stop."""
    query = (
        stream.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def write_batch(df: DataFrame, table_dir: str, batch_id: int, *, by_day: str | None = None) -> None:
    """Write a micro-batch's rows as its own partition; a replay replaces it.

    With ``by_day`` the rows are also partitioned by the date of that timestamp
    column (``_day``), so later lookups can read only the days they need.
    """
    df = df.withColumn(BATCH, F.lit(batch_id).cast("long"))
    parts = [BATCH]
    if by_day:
        df = df.withColumn(DAY, F.to_date(by_day))
        parts.append(DAY)
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*parts)
        .parquet(table_dir)
    )


def read_batches(spark: SparkSession, table_dir: str, *, before: int | None = None) -> DataFrame | None:
    """Rows of all batches written so far (only those before ``before``), or None."""
    try:
        df = spark.read.parquet(table_dir)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise
    if before is not None:
        df = df.where(F.col(BATCH) < before)
    return df


def _unseen(batch_first: DataFrame, seen: DataFrame | None, key=SENSOR_KEY) -> DataFrame:
    """Rows of ``batch_first`` whose key (NULL equal) is not in ``seen``.

    ``seen`` is partitioned by day of ``timestamp``; a reading can only repeat
    a key of its own day, so only the days present in the batch are read (a
    handful of partitions, whatever the history).
    """
    if seen is None:
        return batch_first
    days = [r[0] for r in batch_first.select(F.to_date("timestamp")).distinct().collect()]
    wanted = F.col(DAY).isin([d for d in days if d is not None])
    if any(d is None for d in days):
        wanted = wanted | F.col(DAY).isNull()
    seen = seen.where(wanted)
    cond = [batch_first[k].eqNullSafe(seen[k]) for k in key]
    return batch_first.join(seen.select(*key), cond, "left_anti")


def _carried_max(spark: SparkSession, state_dir: str, batch_id: int):
    """High-water mark of event time over all batches before ``batch_id`` (NULL at the start)."""
    version = latest_version(spark, state_dir, before=batch_id)
    if version is None:
        return None
    return read_version(spark, state_dir, version).first()["max_ts"]


def _with_row_watermark(spark: SparkSession, batch: DataFrame, state_dir: str, batch_id: int, delay_s: int) -> DataFrame:
    """Per-row watermark: greatest earlier timestamp (this batch or before) minus the delay.

    Also commits the new high-water mark as state version ``batch_id``.
    """
    carried = _carried_max(spark, state_dir, batch_id)
    keyed = batch.where(F.col("timestamp").isNotNull())
    seen = running_max_before(keyed, "ingest_seq", "timestamp", out="_before")
    if carried is not None:
        seen = seen.withColumn("_before", F.greatest(F.col("_before"), ntz_literal(carried)))
    new_max = keyed.agg(F.max("timestamp").alias("max_ts")).first()["max_ts"]
    best = max([t for t in (carried, new_max) if t is not None], default=None)
    state = spark.createDataFrame([(best,)], "max_ts timestamp_ntz")
    write_version(state, state_dir, batch_id)
    return seen.withColumn("watermark", F.col("_before") - F.make_dt_interval(secs=F.lit(delay_s))).drop("_before")


# Sensor silver ----------------------------------------------------------------------------------


def stream_sensor_silver(spark: SparkSession, source: str, out_dir: str, *, files_per_batch: int | None = None) -> DataFrame:
    """Stream raw readings into a silver table holding each (timestamp, line_id) once.

    Within a micro-batch the smallest ``ingest_seq`` per key wins; a key already
    written by an earlier batch is dropped even when its values differ. Rows get
    the silver validity flags (no filling). Returns the silver table.
    """
    sink = f"{out_dir}/sensor"

    def process(batch: DataFrame, batch_id: int) -> None:
        check_order(spark, batch, f"{out_dir}/_order", batch_id)
        first = first_per_key(batch, SENSOR_KEY, "ingest_seq")
        fresh = _unseen(first, read_batches(spark, sink, before=batch_id))
        fresh = fresh.withColumns({m: without_nan(m) for m in config.MEASURES})
        write_batch(sensor_flags(fresh), sink, batch_id, by_day="timestamp")

    run_to_end(file_stream(spark, source, SENSOR, files_per_batch=files_per_batch), process, f"{out_dir}/_checkpoint")
    out = read_batches(spark, sink)
    cols = [*SENSOR.fieldNames(), "_state_valid", *[f"_{m}_valid" for m in config.MEASURES], "_is_valid"]
    return out.select(*cols) if out is not None else spark.createDataFrame([], sensor_flags(spark.createDataFrame([], SENSOR)).schema)


def sensor_stream_silver(spark: SparkSession, root: str) -> DataFrame:
    """The sensor feed under ``root`` streamed into a deduplicated, flagged silver table."""
    return stream_sensor_silver(spark, f"{root.rstrip('/')}/{config.FEEDS['sensor']}.parquet", new_run_dir(spark, "stream_silver"))


# Late rows --------------------------------------------------------------------------------------


def stream_late_rows(
    spark: SparkSession, source: str, out_dir: str, *, delay_s: int = WATERMARK_DELAY_S, files_per_batch: int | None = None
) -> DataFrame:
    """Stream readings and write those behind the event-time watermark to a side table."""
    sink, state = f"{out_dir}/late", f"{out_dir}/_high_water"

    def process(batch: DataFrame, batch_id: int) -> None:
        check_order(spark, batch, f"{out_dir}/_order", batch_id)
        marked = _with_row_watermark(spark, batch, state, batch_id, delay_s)
        late = marked.where(F.col("timestamp") < F.col("watermark")).select(
            "ingest_seq",
            "line_id",
            "timestamp",
            "received_at",
            "watermark",
            (F.timestamp_diff("MICROSECOND", F.col("timestamp"), F.col("watermark")) / 1e6).alias("lateness_sec"),
        )
        write_batch(late, sink, batch_id)

    run_to_end(file_stream(spark, source, SENSOR, files_per_batch=files_per_batch), process, f"{out_dir}/_checkpoint")
    late = read_batches(spark, sink)
    return spark.createDataFrame([], LATE_SCHEMA) if late is None else late.drop(BATCH)


def late_sensor_rows(spark: SparkSession, root: str) -> DataFrame:
    """Readings of the sensor feed that arrive behind a two-hour watermark."""
    return stream_late_rows(spark, f"{root.rstrip('/')}/{config.FEEDS['sensor']}.parquet", new_run_dir(spark, "late_rows"))


# Daily performance ------------------------------------------------------------------------------


def stream_daily_performance(
    spark: SparkSession,
    source: str,
    out_dir: str,
    *,
    delay_s: int = WATERMARK_DELAY_S,
    ideal: float = config.IDEAL_THROUGHPUT,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Daily performance per line over first-arriving, on-time running readings.

    Each batch stores per-day partial counts and sums; a day is emitted once the
    watermark has passed its end (later readings of that day would be late), and
    the days still open when the input ends are emitted last.
    """
    keys_dir, parts_dir = f"{out_dir}/_keys", f"{out_dir}/_partials"
    state, emitted_dir = f"{out_dir}/_high_water", f"{out_dir}/daily"

    def day_totals(partials: DataFrame) -> DataFrame:
        agg = partials.groupBy("line_id", "date").agg(
            F.sum("readings").alias("readings"), F.sum("_sum").alias("_sum")
        )
        mean = F.col("_sum") / F.col("readings")
        return agg.select("line_id", "date", "readings", mean.alias("mean_throughput")).withColumn(
            "performance", capped_performance(F.col("mean_throughput"), ideal)
        )

    def process(batch: DataFrame, batch_id: int) -> None:
        check_order(spark, batch, f"{out_dir}/_order", batch_id)
        marked = _with_row_watermark(spark, batch, state, batch_id, delay_s)
        first = first_per_key(batch, SENSOR_KEY, "ingest_seq")
        new_keys = _unseen(first, read_batches(spark, keys_dir, before=batch_id))
        write_batch(new_keys.select(*SENSOR_KEY), keys_dir, batch_id, by_day="timestamp")
        on_time = marked.select("ingest_seq", "watermark")
        kept = (
            new_keys.join(on_time, "ingest_seq")
            .where(F.col("timestamp").isNotNull() & F.col("line_id").isNotNull())
            .where(F.col("watermark").isNull() | (F.col("timestamp") >= F.col("watermark")))
            .where((F.col("machine_state") == config.RUNNING) & present("throughput_units_hr"))
        )
        partials = kept.groupBy("line_id", F.to_date("timestamp").alias("date")).agg(
            F.count(F.lit(1)).alias("readings"), F.sum("throughput_units_hr").alias("_sum")
        )
        write_batch(partials, parts_dir, batch_id)
        # Days whose end the watermark has passed are final; emit those not emitted yet.
        high = read_version(spark, state, batch_id).first()["max_ts"]
        all_parts = read_batches(spark, parts_dir, before=batch_id + 1)
        if all_parts is None:
            return
        done = read_batches(spark, emitted_dir, before=batch_id)
        totals = day_totals(all_parts)
        if high is not None:
            passed = ntz_literal(high) - F.make_dt_interval(secs=F.lit(delay_s))
            final = totals.where(F.date_add("date", 1).cast("timestamp_ntz") <= passed)
        else:
            final = totals.limit(0)
        if done is not None:
            final = final.join(done.select("line_id", "date"), ["line_id", "date"], "left_anti")
        write_batch(final, emitted_dir, batch_id)

    run_to_end(file_stream(spark, source, SENSOR, files_per_batch=files_per_batch), process, f"{out_dir}/_checkpoint")
    emitted = read_batches(spark, emitted_dir)
    cols = ["line_id", "date", "readings", "mean_throughput", "performance"]
    parts = read_batches(spark, parts_dir)
    if parts is None:
        return spark.createDataFrame([], "line_id string, date date, readings bigint, mean_throughput double, performance double")
    remaining = day_totals(parts)
    if emitted is not None:
        remaining = remaining.join(emitted.select("line_id", "date"), ["line_id", "date"], "left_anti")
        return emitted.select(*cols).unionByName(remaining.select(*cols))
    return remaining.select(*cols)


def daily_performance_stream(spark: SparkSession, root: str) -> DataFrame:
    return stream_daily_performance(spark, f"{root.rstrip('/')}/{config.FEEDS['sensor']}.parquet", new_run_dir(spark, "stream_performance"))


# Inspection KPIs --------------------------------------------------------------------------------


def stream_inspection_kpis(spark: SparkSession, source: str, out_dir: str, *, files_per_batch: int | None = None) -> DataFrame:
    """Daily inspection KPIs per line, upserted as inspections arrive.

    A streaming aggregation keeps the running sums per (line, day) in Spark's
    checkpointed state store and emits the days a micro-batch changed; each
    batch writes a new version of the gold table in which those days replace
    their previous rows. Late inspections still update their day.
    """
    table = f"{out_dir}/quality_kpis"
    stream = clean_quality(file_stream(spark, source, QUALITY, files_per_batch=files_per_batch)).where("_is_valid")
    stream = stream.where(F.col("line_id").isNotNull() & F.col("date").isNotNull())
    sums = stream.groupBy("line_id", "date").agg(
        F.sum("total_inspected").alias("total_inspected"),
        F.sum("passed").alias("passed"),
        F.sum("failed").alias("failed"),
        F.sum("scrap_count").alias("scrap_count"),
        F.sum("rework_count").alias("rework_count"),
    )

    def process(changed: DataFrame, batch_id: int) -> None:
        rows = inspection_totals(
            changed, ["line_id", "date"]
        )
        prev = latest_version(spark, table, before=batch_id)
        if prev is not None:
            kept = read_version(spark, table, prev).join(rows.select("line_id", "date"), ["line_id", "date"], "left_anti")
            rows = kept.unionByName(rows)
        write_version(rows, table, batch_id)

    query = (
        sums.writeStream.outputMode("update")
        .foreachBatch(process)
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    version = latest_version(spark, table)
    if version is None:
        return inspection_totals(clean_quality(spark.createDataFrame([], QUALITY)), ["line_id", "date"])
    return read_version(spark, table, version)


def inspection_stream_kpis(spark: SparkSession, root: str) -> DataFrame:
    return stream_inspection_kpis(spark, f"{root.rstrip('/')}/{config.FEEDS['quality']}.parquet", new_run_dir(spark, "stream_inspections"))
