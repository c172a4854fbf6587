"""Time alignment and sequence analytics over sensor readings.

As-of joins are computed without an inequality join: the event rows (state
periods, work orders) are tagged and unioned with the readings, and the latest
event at or before each reading is carried forward in time order with
:func:`linewise.operators.sequence.forward_fill`, in blocks of about
equal row count, so a busy line is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from linewise import config
from linewise.functions import epoch_micros, minute_floor, present, r, seconds_between
from linewise.operators.sequence import first_in_blocks, first_per_key, forward_fill, previous_row, running_max_before, split_by_rows
from linewise.session import materialize

DEFAULT_STATE = "Idle"


def first_arriving(raw: DataFrame) -> DataFrame:
    """First-arriving reading per ``(timestamp, line_id)`` with both keys present."""
    keyed = raw.where(F.col("timestamp").isNotNull() & F.col("line_id").isNotNull())
    return first_per_key(keyed, ["timestamp", "line_id"], "ingest_seq")


def as_of(
    readings: DataFrame,
    events: dict[str, DataFrame],
    *,
    reading_cols: Sequence[str],
) -> DataFrame:
    """For each reading, the latest event of each kind at or before its timestamp on the same line.

    ``events`` maps an output column to a frame with ``line_id``, ``_t`` (event
    time), ``_seq`` (tie-breaker: the greatest wins) and ``_payload`` (a struct).
    Events at the same instant as a reading count as "at or before" it.
    Readings keep their ``reading_cols``; each output column is the matched
    payload struct, NULL without a match.
    """
    kinds = list(events)
    null_payloads = {k: F.lit(None).cast(events[k].schema["_payload"].dataType) for k in kinds}
    parts = []
    for i, (name, ev) in enumerate(events.items()):
        parts.append(
            ev.where(F.col("line_id").isNotNull() & F.col("_t").isNotNull()).select(
                "line_id",
                F.col("_t"),
                F.lit(i).alias("_kind"),
                F.col("_seq"),
                *[(F.col("_payload") if k == name else null_payloads[k]).alias(k) for k in kinds],
                *[F.lit(None).cast(readings.schema[c].dataType).alias(c) for c in reading_cols if c not in ("line_id",)],
            )
        )
    reads = readings.select(
        "line_id",
        F.col("timestamp").alias("_t"),
        F.lit(len(kinds)).alias("_kind"),
        F.col("ingest_seq").alias("_seq"),
        *[null_payloads[k].alias(k) for k in kinds],
        *[F.col(c) for c in reading_cols if c != "line_id"],
    )
    union = reads
    for p in parts:
        union = union.unionByName(p)
    blocks = split_by_rows(materialize(union), ["line_id"], "_t", "_block")
    filled = forward_fill(blocks, ["line_id"], ["_t", "_kind", "_seq"], F.col("_block"), kinds, suffix="_asof")
    out = filled.where(F.col("_kind") == len(kinds))
    return out.select(*reading_cols, *[F.col(f"{k}_asof").alias(k) for k in kinds])


def _with_logged_state(readings: DataFrame, states: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``columns`` of the readings and ``_state``, the line's latest state period starting at or before."""
    periods = states.select(
        "line_id",
        F.col("event_timestamp").alias("_t"),
        F.col("ingest_seq").alias("_seq"),
        F.struct("event_id", "machine_state").alias("_payload"),
    )
    return as_of(readings, {"_state": periods}, reading_cols=columns)


def asof_state_join(readings: DataFrame, states: DataFrame, default_state: str = DEFAULT_STATE) -> DataFrame:
    """Attach to each reading the line's latest state period starting at or before it.

    Among equal starts the greatest ``ingest_seq`` wins; end times are ignored and
    there is no tolerance. Without a match (or with a NULL matched state) the state
    is ``default_state``.
    """
    matched = _with_logged_state(readings, states, ["ingest_seq", "line_id", "timestamp"])
    return matched.select(
        "ingest_seq",
        "line_id",
        "timestamp",
        F.col("_state.event_id").alias("asof_event_id"),
        F.coalesce(F.col("_state.machine_state"), F.lit(default_state)).alias("asof_state"),
    )


def sensor_state_mismatch(readings: DataFrame, states: DataFrame) -> DataFrame:
    """Per line: how often the state reported with a reading differs from the state log."""
    matched = _with_logged_state(first_arriving(readings), states, ["line_id", "machine_state"])
    logged = F.coalesce(F.col("_state.machine_state"), F.lit(DEFAULT_STATE))
    differs = ~F.coalesce(F.col("machine_state") == logged, F.lit(False))
    agg = matched.groupBy("line_id").agg(
        F.count(F.lit(1)).alias("readings"), F.count_if(differs).cast("long").alias("mismatches")
    )
    return agg.withColumn("mismatch_pct", r(F.col("mismatches") / F.col("readings") * 100.0, 2))


def time_since_failure(readings: DataFrame, states: DataFrame, maintenance: DataFrame) -> DataFrame:
    """Per first-arriving reading: hours since the line's last unplanned stop began and
    days since its last corrective work order began (NULL when none)."""
    first = first_arriving(readings)
    stops = states.where(F.col("machine_state") == config.UNPLANNED).select(
        "line_id",
        F.col("event_timestamp").alias("_t"),
        F.col("ingest_seq").alias("_seq"),
        F.struct(F.col("event_timestamp").alias("t")).alias("_payload"),
    )
    orders = maintenance.where(F.col("maintenance_type") == "Corrective").select(
        "line_id",
        F.col("start_timestamp").alias("_t"),
        F.col("ingest_seq").alias("_seq"),
        F.struct(F.col("start_timestamp").alias("t")).alias("_payload"),
    )
    matched = as_of(first, {"_stop": stops, "_order": orders}, reading_cols=["line_id", "timestamp"])
    return matched.select(
        "line_id",
        "timestamp",
        (seconds_between("_stop.t", "timestamp") / 3600.0).alias("hours_since_failure"),
        (seconds_between("_order.t", "timestamp") / 86400.0).alias("days_since_corrective"),
    )


def minute_grid(readings: DataFrame) -> DataFrame:
    """A one-minute grid per line from its first to its last reading minute, marking minutes with data.

    The grid is generated days first (one row per line and day, spread across
    tasks) and then minutes within each day, so no single row explodes into a
    line's whole history.
    """
    keyed = readings.where(F.col("timestamp").isNotNull() & F.col("line_id").isNotNull()).select(
        "line_id", minute_floor("timestamp").alias("minute")
    )
    seen = keyed.distinct().withColumn("has_reading", F.lit(True))
    span = keyed.groupBy("line_id").agg(F.min("minute").alias("_first"), F.max("minute").alias("_last"))
    days = span.select(
        "line_id", "_first", "_last",
        F.explode(F.sequence(F.to_date("_first"), F.to_date("_last"))).alias("_day"),
    ).repartition("line_id", "_day")
    day_start = F.col("_day").cast("timestamp_ntz")
    day_end = day_start + F.expr("INTERVAL 1439 MINUTES")
    lo = F.greatest(F.col("_first"), day_start)
    hi = F.least(F.col("_last"), day_end)
    grid = days.select("line_id", F.explode(F.sequence(lo, hi, F.expr("INTERVAL 1 MINUTE"))).alias("minute"))
    out = grid.join(seen, ["line_id", "minute"], "left")
    return out.select("line_id", "minute", F.coalesce(F.col("has_reading"), F.lit(False)).alias("has_reading"))


def _with_start(df: DataFrame, window: WindowSpec, time: str) -> DataFrame:
    """Add ``_start``: the ``time`` of the first row of the run of equal states that the row is in."""
    before = F.lag("machine_state").over(window)
    begins = df.withColumn("_start", F.when(before.isNull() | (before != F.col("machine_state")), F.col(time)))
    return begins.withColumn("_start", F.last("_start", ignorenulls=True).over(window.rowsBetween(Window.unboundedPreceding, 0)))


def state_intervals(readings: DataFrame) -> DataFrame:
    """Rebuild state periods per line from the states reported with readings.

    Over first-arriving readings with a state, a period starts at a line's first
    reading and wherever the state differs from the previous reading's; it ends
    where the next starts, the last at the line's last reading.
    """
    keyed = readings.where("timestamp is not null and line_id is not null").select("ingest_seq", "line_id", "timestamp", "machine_state")
    blocks = split_by_rows(keyed, ["line_id"], "timestamp", "_block")
    kept = first_in_blocks(blocks, ["line_id"], "timestamp", "ingest_seq", "_block").where(F.col("machine_state").isNotNull())
    # Runs of one state inside a block, all found in the order that dropping repeats needs.
    in_block = Window.partitionBy("line_id", "_block").orderBy("timestamp", "ingest_seq")
    runs = _with_start(kept, in_block, "timestamp").groupBy("line_id", "_block", "_start", "machine_state").agg(
        F.count(F.lit(1)).alias("readings"), F.max("timestamp").alias("_last_ts")
    )
    # A run that goes on in the next block is one period. Windows run over periods, far fewer than readings.
    w = Window.partitionBy("line_id").orderBy("start_time")
    joined = _with_start(runs.withColumnRenamed("_start", "start_time"), w, "start_time")
    periods = joined.groupBy("line_id", F.col("_start").alias("start_time"), "machine_state").agg(
        F.sum("readings").alias("readings"), F.max("_last_ts").alias("_last_ts")
    )
    end = F.coalesce(F.lead("start_time").over(w), F.col("_last_ts"))
    out = periods.withColumn("end_time", end)
    return out.select(
        "line_id",
        "machine_state",
        "start_time",
        "end_time",
        "readings",
        r(seconds_between("start_time", "end_time") / 60.0, 2).alias("duration_min"),
    )


ROLLING_WINDOWS = {"1h": 3600, "4h": 4 * 3600, "24h": 24 * 3600}


def rolling_vibration_stats(readings: DataFrame, windows: dict[str, int] = ROLLING_WINDOWS) -> DataFrame:
    """Per first-arriving reading: trailing mean and sample std of vibration over each window.

    A window at time t holds the line's readings in (t - W, t] with a present
    value. Readings are partitioned by (line, day); each day's partition also
    receives the previous days' readings that can fall inside its longest window
    (a halo), so every partition is self-contained and bounded by a few days of
    one line. Inside a partition the statistics come from running count, sum and
    sum of squares (frames that start at the partition's beginning, which Spark
    evaluates in one pass) at t minus those at t - W. Values are centred on the
    partition mean first, so the subtraction does not lose precision.
    """
    first = first_arriving(readings).select(
        "line_id", "timestamp", F.when(present("vibration_mm_s"), F.col("vibration_mm_s")).alias("_v")
    )
    longest = max(windows.values())
    halo_days = -(-longest // 86400)
    own = first.withColumns({"_bucket": F.to_date("timestamp"), "_own": F.lit(True)})
    data = own
    for k in range(1, halo_days + 1):
        data = data.unionByName(
            first.withColumns({"_bucket": F.date_add(F.to_date("timestamp"), k), "_own": F.lit(False)})
        )
    part = Window.partitionBy("line_id", "_bucket")
    data = data.withColumns({"_us": epoch_micros("timestamp"), "_c": F.avg("_v").over(part)})
    data = data.withColumn("_x", F.col("_v") - F.col("_c"))
    ordered = part.orderBy("_us")

    def running(upto: int):
        frame = ordered.rangeBetween(Window.unboundedPreceding, upto)
        return (
            F.count("_x").over(frame),
            F.coalesce(F.sum("_x").over(frame), F.lit(0.0)),
            F.coalesce(F.sum(F.col("_x") * F.col("_x")).over(frame), F.lit(0.0)),
        )

    n0, s0, q0 = running(0)
    data = data.withColumns({"_n0": n0, "_s0": s0, "_q0": q0})
    out_cols = []
    for name, secs in windows.items():
        n_w, s_w, q_w = running(-secs * 1_000_000)
        data = data.withColumns({f"_n_{name}": F.col("_n0") - n_w, f"_s_{name}": F.col("_s0") - s_w, f"_q_{name}": F.col("_q0") - q_w})
        n, sm, sq = F.col(f"_n_{name}"), F.col(f"_s_{name}"), F.col(f"_q_{name}")
        var = F.greatest(F.lit(0.0), (sq - sm * sm / n) / (n - 1))
        out_cols += [
            F.when(n > 0, F.col("_c") + sm / n).alias(f"vib_mean_{name}"),
            F.when(n > 1, F.sqrt(var)).alias(f"vib_std_{name}"),
        ]
    return data.where("_own").select("line_id", "timestamp", *out_cols)


def reading_gaps(readings: DataFrame, *, block_rows: int = 1 << 20) -> DataFrame:
    """Per line, gaps in seconds between consecutive readings in arrival order.

    Repeated rows count. Arrival order is ``ingest_seq``; the per-line sequence is
    cut into blocks of ``block_rows`` sequence numbers and stitched with
    :func:`previous_row`, so no line is processed by a single task.
    """
    keyed = readings.where(F.col("timestamp").isNotNull() & F.col("line_id").isNotNull()).select(
        "line_id", "ingest_seq", "timestamp"
    )
    prev = previous_row(
        keyed, ["line_id"], ["ingest_seq"], F.floor(F.col("ingest_seq") / F.lit(block_rows)), ["timestamp"]
    )
    gap = seconds_between("_prev_timestamp", "timestamp")
    return prev.groupBy("line_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.max(gap).alias("max_gap_sec"),
        F.count_if(gap < 0).cast("long").alias("negative_gaps"),
        F.count_if(gap == 0).cast("long").alias("zero_gaps"),
    )


def with_watermark(readings: DataFrame, delay_seconds: int = 2 * 3600) -> DataFrame:
    """Add ``watermark``: the greatest timestamp of all earlier-arriving rows, minus ``delay_seconds``.

    Rows with a NULL timestamp are dropped; the first row's watermark is NULL.
    """
    keyed = readings.where(F.col("timestamp").isNotNull())
    seen = running_max_before(keyed, "ingest_seq", "timestamp", out="_max_before")
    return seen.withColumn(
        "watermark", F.col("_max_before") - F.make_dt_interval(secs=F.lit(delay_seconds))
    ).drop("_max_before")


def late_rows(readings: DataFrame, delay_seconds: int = 2 * 3600) -> DataFrame:
    """Readings whose event time is strictly behind the watermark when they arrive."""
    wm = with_watermark(readings, delay_seconds)
    late = wm.where(F.col("timestamp") < F.col("watermark"))
    return late.select(
        "ingest_seq",
        "line_id",
        "timestamp",
        "received_at",
        "watermark",
        seconds_between("timestamp", "watermark").alias("lateness_sec"),
    )


def on_time_performance(readings: DataFrame, delay_seconds: int = 2 * 3600, ideal: float = config.IDEAL_THROUGHPUT) -> DataFrame:
    """Daily performance per line over first-arriving, on-time readings in state ``Running``.

    Raw throughput is used (no filling); groups without a present value are absent.
    """
    from linewise.operators.gold import capped_performance

    first = first_per_key(readings, ["timestamp", "line_id"], "ingest_seq")
    first = first.where(F.col("timestamp").isNotNull() & F.col("line_id").isNotNull())
    late = late_rows(readings, delay_seconds).select("ingest_seq")
    kept = first.join(late, "ingest_seq", "left_anti").where(
        (F.col("machine_state") == config.RUNNING) & present("throughput_units_hr")
    )
    agg = kept.groupBy("line_id", F.to_date("timestamp").alias("date")).agg(
        F.count(F.lit(1)).alias("readings"), F.avg("throughput_units_hr").alias("mean_throughput")
    )
    return agg.withColumn("performance", capped_performance(F.col("mean_throughput"), ideal))
