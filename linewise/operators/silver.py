"""Silver cleaners: parse, deduplicate, flag and impute each raw feed.

Silver keeps invalid rows and marks them with ``_``-prefixed boolean flags; only
the sensor feed loses rows (repeated readings).
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linewise import config
from linewise.functions import add_calendar, flag, in_labels, in_range, positive, shift_of, without_nan
from linewise.operators.quantiles import exact_quantile
from linewise.operators.sequence import BLOCK_ROWS, first_in_blocks, first_per_key, split_by_rows
from linewise.session import materialize

SENSOR_KEY = ["timestamp", "line_id"]


def dedup_keep_first(raw: DataFrame, *, count_col: str = "duplicates_dropped") -> DataFrame:
    """First-arriving reading per ``(timestamp, line_id)``, NULL keys equal, plus the removed-row count.

    "First" is the smallest ``ingest_seq``; later rows with the same key are
    dropped even when their values differ. Text keys compare exactly.
    """
    return first_per_key(raw, SENSOR_KEY, "ingest_seq", count_col=count_col)


def sensor_flags(df: DataFrame, ranges: Mapping[str, tuple[float, float]] = config.SENSOR_RANGES) -> DataFrame:
    """Add ``_state_valid``, ``_<measure>_valid`` for each measure and ``_is_valid``.

    A measure is valid when present (NaN counts as missing) and inside its
    inclusive range. Rows with a NULL timestamp or line are never valid.
    """
    flags = {"_state_valid": in_labels("machine_state", config.MACHINE_STATES)}
    for m, (lo, hi) in ranges.items():
        flags[f"_{m}_valid"] = in_range(m, lo, hi)
    df = df.withColumns(flags)
    valid = F.col("timestamp").isNotNull() & F.col("line_id").isNotNull()
    for name in flags:
        valid = valid & F.col(name)
    return df.withColumn("_is_valid", valid)


def line_medians(df: DataFrame, measures=config.MEASURES) -> DataFrame:
    """Exact median of each measure's present values per line (NULL when none).

    Only lines that start with a gap need it; callers semi-join first. The
    median is found by distributed selection (:mod:`linewise.operators.quantiles`),
    so a line's values are never gathered in one task.
    """
    keyed = df.where(F.col("line_id").isNotNull())
    long = keyed.select("line_id", *measures).unpivot(["line_id"], list(measures), "measure", "value")
    med = exact_quantile(long, ["line_id", "measure"], "value", 0.5, out="median")
    return med.groupBy("line_id").agg(
        *[F.max(F.when(F.col("measure") == m, F.col("median"))).alias(f"_median_{m}") for m in measures]
    )


def impute_measures(df: DataFrame, measures=config.MEASURES, *, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Fill missing measures per line in timestamp order.

    A missing value (NULL; NaN must already be NULL) takes the line's last earlier
    present value, with no gap limit and regardless of range; values missing before
    a line's first present value take the exact median of that line's present
    values; an all-missing line stays NULL. Rows with a NULL timestamp or line are
    left as they are. ``df`` is read several times; hand in a stored table.
    """
    blocks = split_by_rows(df, ["line_id"], "timestamp", "_block", block_rows=block_rows)
    keyed = F.col("_block").isNotNull()
    return _fill_blocks(blocks.where(keyed), blocks.where(~keyed), ["timestamp"], measures).select(*df.columns)


def impute_first_arriving(
    raw: DataFrame, measures=config.MEASURES, *, flags: Callable[[DataFrame], DataFrame] | None = None, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Drop repeated readings as :func:`dedup_keep_first` does and fill the others as :func:`impute_measures` does.

    Repeats have the same time, so the order that filling needs also brings them together:
    whole rows are shuffled once for both. ``flags`` adds columns to the rows kept, before filling.
    ``raw`` is read several times; hand in a stored table.
    """
    clean = raw.withColumns({m: without_nan(m) for m in measures})
    blocks = split_by_rows(clean, ["line_id"], "timestamp", "_block", block_rows=block_rows)
    kept = first_in_blocks(blocks.where(F.col("_block").isNotNull()), ["line_id"], "timestamp", "ingest_seq", "_block")
    # Rows without a time or line may be many with one key; they need no order.
    unkeyed = first_per_key(clean.where("timestamp is null or line_id is null"), SENSOR_KEY, "ingest_seq")
    unkeyed = unkeyed.withColumn("_block", F.lit(None).cast("long"))
    if flags is not None:
        kept, unkeyed = flags(kept), flags(unkeyed)
    return _fill_blocks(kept, unkeyed, ["timestamp", "ingest_seq"], measures)


def _fill_blocks(keyed: DataFrame, unkeyed: DataFrame, order: list[str], measures) -> DataFrame:
    """Fill ``keyed`` inside each block and store it with ``unkeyed``; then fill what earlier blocks or the median settle."""
    so_far = Window.partitionBy("line_id", "_block").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    given = {f"_given_{m}": F.col(m).isNotNull() for m in measures}
    inside = keyed.withColumns(given | {m: F.last(m, ignorenulls=True).over(so_far) for m in measures})
    stored = materialize(inside.unionByName(unkeyed.withColumns(given)))

    blocks = stored.where(F.col("_block").isNotNull()).groupBy("line_id", "_block").agg(
        *[F.max_by(m, F.when(F.col(m).isNotNull(), F.col("timestamp"))).alias(f"_last_{m}") for m in measures],
        *[(F.count_if(F.col(m).isNull()) > 0).alias(f"_open_{m}") for m in measures],
    )
    earlier = Window.partitionBy("line_id").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = blocks.withColumns({f"_carry_{m}": F.last(f"_last_{m}", ignorenulls=True).over(earlier) for m in measures})
    is_open, needs = F.lit(False), {}
    for m in measures:
        is_open = is_open | F.col(f"_open_{m}")
        needs[m] = F.col(f"_open_{m}") & F.col(f"_carry_{m}").isNull()
    carry = materialize(
        carried.where(is_open).select("line_id", "_block", *[needs[m].alias(f"_needs_{m}") for m in measures], *[f"_carry_{m}" for m in measures])
    )
    # Only measures that begin with a gap need a median, each only in the lines where it does.
    needy = carry.groupBy("line_id").agg(*[F.bool_or(f"_needs_{m}").alias(f"_needs_{m}") for m in measures])
    needy = needy.where(reduce(or_, [F.col(f"_needs_{m}") for m in measures]))
    if not needy.isEmpty():
        present = {m: F.when(F.col(f"_needs_{m}") & F.col(f"_given_{m}"), F.col(m)) for m in measures}
        values = stored.join(needy, "line_id").select("line_id", *[value.alias(m) for m, value in present.items()])
        values = materialize(values.where(F.coalesce(*measures).isNotNull()))
        settled = {f"_carry_{m}": F.coalesce(f"_carry_{m}", f"_median_{m}") for m in measures}
        carry = materialize(carry.join(line_medians(values, measures), "line_id", "left").withColumns(settled))
    filled = stored.join(carry.select("line_id", "_block", *[f"_carry_{m}" for m in measures]), ["line_id", "_block"], "left")
    filled = filled.withColumns({m: F.coalesce(m, f"_carry_{m}") for m in measures})
    return filled.drop("_block", *given, *[f"_carry_{m}" for m in measures])


SENSOR_SILVER_COLUMNS = [
    "ingest_seq", "timestamp", "line_id", "machine_state", *config.MEASURES, "is_anomaly_flag", "received_at",
    "_duplicate_dropped", "_state_valid", *[f"_{m}_valid" for m in config.MEASURES], "_is_valid",
    "date", "hour", "shift", "week",
]


def clean_sensor(raw: DataFrame, columns: Sequence[str] = SENSOR_SILVER_COLUMNS) -> DataFrame:
    """Silver sensor table: dedup, flag (before filling), impute per line, add calendar columns.

    Cleaning shuffles and stores whole readings. If only some ``columns`` are used, name them:
    besides keys and measures nothing else is moved then, and rows and values are the same.
    """
    flagged = any(c.endswith("_valid") for c in columns)
    needed = {"ingest_seq", *SENSOR_KEY, *config.MEASURES, *columns, *(["machine_state"] if flagged else [])}
    filled = impute_first_arriving(raw.select(*[c for c in raw.columns if c in needed]), flags=sensor_flags if flagged else None)
    if "_duplicate_dropped" in columns:
        filled = filled.withColumn("_duplicate_dropped", F.lit(raw.count() - filled.count()).cast("long"))
    calendar = {
        "date": F.to_date("timestamp"),
        "hour": F.hour("timestamp"),
        "shift": shift_of("timestamp"),
        "week": F.weekofyear("timestamp"),
    }
    return filled.withColumns(calendar).select(*columns)


def clean_throughput(raw: DataFrame) -> DataFrame:
    """What performance KPIs need of the silver sensor table: states and filled throughput by day and shift."""
    measure = "throughput_units_hr"
    filled = impute_first_arriving(raw.select("ingest_seq", "timestamp", "line_id", "machine_state", measure), [measure])
    return filled.withColumns({"date": F.to_date("timestamp"), "shift": shift_of("timestamp")})


def flag_overlaps(df: DataFrame, *, nested: bool = False) -> DataFrame:
    """Add ``_overlap``: the period starts strictly before the previous period of its line ends.

    Rows are ordered by ``event_timestamp`` then ``ingest_seq`` within a line;
    invalid rows still count as predecessors. Rows with a NULL line or start are
    false and precede nothing. With ``nested`` the comparison is against the
    latest end of all earlier periods, which also catches periods nested inside
    a long one. State periods grow with the number of lines, not with sensor
    volume, so a per-line window is bounded.
    """
    keyed = F.col("line_id").isNotNull() & F.col("event_timestamp").isNotNull()
    w = Window.partitionBy("line_id", keyed).orderBy("event_timestamp", "ingest_seq")
    if nested:
        before = F.max("end_timestamp").over(w.rowsBetween(Window.unboundedPreceding, -1))
    else:
        before = F.lag("end_timestamp").over(w)
    return df.withColumn("_overlap", flag(keyed & (F.col("event_timestamp") < before)))


def clean_machine_states(raw: DataFrame) -> DataFrame:
    """Silver state periods: flag unknown states and overlaps; nothing is removed."""
    out = flag_overlaps(raw.withColumn("_state_valid", in_labels("machine_state", config.MACHINE_STATES)))
    return out.withColumn("_is_valid", F.col("_state_valid") & ~F.col("_overlap")).select(
        *raw.columns, "_state_valid", "_overlap", "_is_valid"
    )


def clean_quality(raw: DataFrame) -> DataFrame:
    """Silver inspections: count consistency, yield range, date and ISO week."""
    totals = flag(
        (F.col("passed") + F.col("failed") == F.col("total_inspected"))
        & (F.col("scrap_count") + F.col("rework_count") == F.col("failed"))
    )
    out = raw.withColumns(
        {"_totals_consistent": totals, "_fpy_valid": in_range("first_pass_yield", 0.0, 1.0)}
    ).withColumn("_is_valid", F.col("_totals_consistent") & F.col("_fpy_valid"))
    return add_calendar(out, "timestamp")


def parse_text_timestamp(col: str):
    """Text time ``YYYY-MM-DD HH:MM:SS`` or with ``T`` to ``TIMESTAMP_NTZ``.

    NULL, empty and ``N/A`` become NULL; anything else malformed fails the job.
    """
    text = F.trim(F.col(col))
    return F.when(text.isin(config.MISSING_TEXT), F.lit(None)).otherwise(F.col(col)).cast("timestamp_ntz")


def clean_maintenance(raw: DataFrame) -> DataFrame:
    """Silver work orders: parse text times, flag orders without a positive duration."""
    out = raw.withColumns(
        {
            "start_timestamp": parse_text_timestamp("start_timestamp"),
            "end_timestamp": parse_text_timestamp("end_timestamp"),
            "_duration_valid": positive("duration_hr"),
        }
    )
    return out.withColumn("_is_valid", F.col("_duration_valid"))


def clean_erp(raw: DataFrame) -> DataFrame:
    """Silver production orders: parse the order date, flag implausible stored attainment."""
    lo, hi = config.ATTAINMENT_RANGE
    out = raw.withColumns(
        {
            "order_date": F.col("order_date").cast("date"),
            "_attainment_valid": in_range("attainment_pct", lo, hi),
        }
    )
    return out.withColumn("_is_valid", F.col("_attainment_valid"))


CLEANERS = {
    "sensor": clean_sensor,
    "machine_state": clean_machine_states,
    "quality": clean_quality,
    "maintenance": clean_maintenance,
    "erp": clean_erp,
}


def build_silver(feeds: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Apply each domain's cleaner to the feeds present."""
    return {d: CLEANERS[d](df) for d, df in feeds.items()}
