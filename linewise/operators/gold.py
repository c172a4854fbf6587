"""Gold KPIs: daily OEE, reliability, inspection yield, maintenance and attainment.

Every KPI is one ``groupBy().agg()`` with conditional sums, so Spark combines
partial aggregates map-side and only one row per group crosses the network.
Ratios are rounded half to even (see :func:`linewise.functions.r`).
Grouping keys that are NULL are dropped, as a grouped KPI has no home for them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linewise import config
from linewise.functions import exact_mean, r, safe_ratio


def _keys_not_null(df: DataFrame, keys) -> DataFrame:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.where(cond)


def _state_minutes(state: str):
    return F.coalesce(
        F.sum(F.when(F.col("machine_state") == state, F.col("duration_min"))), F.lit(0.0)
    )


def daily_availability(states: DataFrame, *, valid_only: bool = True) -> DataFrame:
    """Per line and start date: running and unplanned minutes and ``r4(run / (run + unplanned))``.

    A period crossing midnight counts wholly on its start date. Availability is
    1.0 when the denominator is not positive.
    """
    df = states.where("_is_valid") if valid_only else states
    df = df.withColumn("date", F.to_date("event_timestamp"))
    agg = _keys_not_null(df, ["line_id", "date"]).groupBy("line_id", "date").agg(
        _state_minutes(config.RUNNING).alias("run_min"),
        _state_minutes(config.UNPLANNED).alias("unplanned_min"),
    )
    total = F.col("run_min") + F.col("unplanned_min")
    return agg.withColumn(
        "availability", F.when(total > 0, r(F.col("run_min") / total, 4)).otherwise(F.lit(1.0))
    )


def capped_performance(mean_throughput, ideal: float = config.IDEAL_THROUGHPUT):
    """``r4(mean / ideal)`` capped at 1.0; NULL stays NULL (no data is not perfect)."""
    perf = r(mean_throughput / F.lit(ideal), 4)
    return F.when(perf > 1.0, F.lit(1.0)).otherwise(perf)


def daily_performance(sensor: DataFrame, ideal: float = config.IDEAL_THROUGHPUT) -> DataFrame:
    """Per line and date over readings in state ``Running`` (valid or not): mean throughput and performance.

    The mean is summed in decimal before dividing, so a mean that lies on a
    rounding tie does not depend on the order of summation.
    """
    df = sensor.where(F.col("machine_state") == config.RUNNING)
    agg = _keys_not_null(df, ["line_id", "date"]).groupBy("line_id", "date").agg(
        exact_mean("throughput_units_hr").alias("mean_throughput")
    )
    return agg.withColumn("performance", capped_performance(F.col("mean_throughput"), ideal))


def shift_performance(sensor: DataFrame, ideal: float = config.IDEAL_THROUGHPUT) -> DataFrame:
    """Per line, date and shift over readings in state ``Running``: readings, mean throughput, performance.

    Like :func:`daily_performance` but split by the shift of each reading, so
    shifts of the same line can be compared.
    """
    df = sensor.where(F.col("machine_state") == config.RUNNING)
    agg = _keys_not_null(df, ["line_id", "date", "shift"]).groupBy("line_id", "date", "shift").agg(
        F.count(F.lit(1)).alias("readings"), exact_mean("throughput_units_hr").alias("mean_throughput")
    )
    return agg.withColumn("performance", capped_performance(F.col("mean_throughput"), ideal))


def oee_daily(
    availability: DataFrame, performance: DataFrame, quality_factor: float = config.OEE_QUALITY_FACTOR
) -> DataFrame:
    """Daily OEE: one row per availability row; missing performance counts as 0.

    ``oee = r4(availability * performance * quality)`` from the already rounded factors.
    Both inputs have one row per (line, day); Spark shuffles each on those keys once.
    """
    joined = availability.select("line_id", "date", "availability").join(
        performance.select("line_id", "date", "performance"), ["line_id", "date"], "left"
    )
    return joined.select(
        "line_id",
        "date",
        "availability",
        F.coalesce(F.col("performance"), F.lit(0.0)).alias("performance"),
        F.lit(quality_factor).alias("quality"),
    ).withColumn("oee", r(F.col("availability") * F.col("performance") * F.col("quality"), 4))


# Shifts cut each day at these hours; the night has a piece at either end of the day.
SHIFT_HOURS = [("Night", 0, 6), ("Day", 6, 14), ("Evening", 14, 22), ("Night", 22, 24)]


def shift_minutes(states: DataFrame) -> DataFrame:
    """Running and unplanned minutes per line, date and shift, from closed valid periods cut at shift boundaries.

    Lengths come from the two times, not from the stored duration. A period is first cut
    into days, then each day into shifts, so pieces add up to the whole period.
    """
    start, end = F.col("event_timestamp"), F.col("end_timestamp")
    closed = states.where(F.col("_is_valid") & F.col("line_id").isNotNull() & (end > start))
    days = closed.select(
        "line_id", "machine_state", start, end, F.explode(F.sequence(F.to_date(start), F.to_date(end))).alias("date")
    )
    shifts = F.array(*[
        F.struct(F.lit(name).alias("shift"), F.lit(lo).alias("lo"), F.lit(hi).alias("hi")) for name, lo, hi in SHIFT_HOURS
    ])
    cut = days.select("*", F.inline(shifts))
    midnight = F.col("date").cast("timestamp_ntz")
    piece_start = F.greatest(start, midnight + F.make_dt_interval(hours=F.col("lo")))
    piece_end = F.least(end, midnight + F.make_dt_interval(hours=F.col("hi")))
    pieces = cut.withColumn("_us", F.timestamp_diff("MICROSECOND", piece_start, piece_end)).where("_us > 0")

    def minutes(state: str):
        return F.coalesce(F.sum(F.when(F.col("machine_state") == state, F.col("_us"))), F.lit(0)) / F.lit(60e6)

    return pieces.groupBy("line_id", "date", "shift").agg(
        minutes(config.RUNNING).alias("run_min"), minutes(config.UNPLANNED).alias("unplanned_min")
    )


def oee_by_shift(
    states: DataFrame,
    sensor: DataFrame,
    ideal: float = config.IDEAL_THROUGHPUT,
    quality_factor: float = config.OEE_QUALITY_FACTOR,
) -> DataFrame:
    """OEE per line, date and shift with any part of a state period; nothing is rounded.

    Availability is 1 without running or unplanned time, performance 0 without readings.
    """
    mean = F.avg("throughput_units_hr") / F.lit(ideal)
    speed = sensor.where(F.col("machine_state") == config.RUNNING).groupBy("line_id", "date", "shift").agg(
        F.when(mean > 1, F.lit(1.0)).otherwise(mean).alias("performance")  # without values there is none
    )
    total = F.col("run_min") + F.col("unplanned_min")
    return shift_minutes(states).join(speed, ["line_id", "date", "shift"], "left").select(
        "line_id", "date", "shift", "run_min", "unplanned_min",
        F.when(total > 0, F.col("run_min") / total).otherwise(F.lit(1.0)).alias("availability"),
        F.coalesce("performance", F.lit(0.0)).alias("performance"),
        F.lit(quality_factor).alias("quality"),
    ).withColumn("oee", F.col("availability") * F.col("performance") * F.col("quality"))


def reliability_kpis(states: DataFrame, *, valid_only: bool = True, by: tuple[str, ...] = ()) -> DataFrame:
    """Per line: failures, running and repair hours, MTBF, MTTR and availability.

    Failures are ``Unplanned Downtime`` periods; repair time is ``Maintenance Mode``
    time. MTBF = run / n (run when n = 0); MTTR = repair / n (0 when n = 0);
    availability = MTBF / (MTBF + MTTR) from unrounded values, 1.0 unless positive.
    ``by`` adds period columns (already on ``states``) to the grouping.
    """
    df = states.where("_is_valid") if valid_only else states
    keys = ["line_id", *by]
    agg = _keys_not_null(df, keys).groupBy(*keys).agg(
        F.count_if(F.col("machine_state") == config.UNPLANNED).cast("long").alias("n_failure_events"),
        (_state_minutes(config.RUNNING) / 60.0).alias("_run_hr"),
        (_state_minutes(config.MAINTENANCE_MODE) / 60.0).alias("_repair_hr"),
    )
    n = F.col("n_failure_events")
    mtbf = F.when(n > 0, F.col("_run_hr") / n).otherwise(F.col("_run_hr"))
    mttr = F.when(n > 0, F.col("_repair_hr") / n).otherwise(F.lit(0.0))
    agg = agg.withColumns({"_mtbf": mtbf, "_mttr": mttr})
    denom = F.col("_mtbf") + F.col("_mttr")
    return agg.select(
        *keys,
        "n_failure_events",
        r("_run_hr", 2).alias("total_running_hr"),
        r("_repair_hr", 2).alias("total_repair_hr"),
        r("_mtbf", 2).alias("mtbf_hr"),
        r("_mttr", 2).alias("mttr_hr"),
        F.when(denom > 0, r(F.col("_mtbf") / denom, 4)).otherwise(F.lit(1.0)).alias("availability"),
    )


def weekly_reliability(states: DataFrame) -> DataFrame:
    """Reliability per line and ISO week (ISO week-numbering year) of each valid period's start."""
    start = F.col("event_timestamp")
    df = states.withColumns(
        {"year": F.extract(F.lit("YEAROFWEEK"), start).cast("int"), "week": F.weekofyear(start)}
    )
    return reliability_kpis(df, by=("year", "week"))


def inspection_totals(df: DataFrame, keys) -> DataFrame:
    """Sums of inspection counts per ``keys`` with yield and scrap rate as ratios of sums."""
    agg = _keys_not_null(df, keys).groupBy(*keys).agg(
        F.sum("total_inspected").alias("total_inspected"),
        F.sum("passed").alias("total_passed"),
        F.sum("failed").alias("total_failed"),
        F.sum("scrap_count").alias("total_scrap"),
        F.sum("rework_count").alias("total_rework"),
    )
    return agg.withColumns(
        {
            "first_pass_yield": r(safe_ratio("total_passed", "total_inspected"), 4),
            "scrap_rate": r(safe_ratio("total_scrap", "total_inspected"), 4),
        }
    )


def quality_kpis_daily(quality: DataFrame) -> DataFrame:
    """Per line and date over valid inspections: five sums, FPY and scrap rate."""
    return inspection_totals(quality.where("_is_valid"), ["line_id", "date"])


def maintenance_summary(maintenance: DataFrame) -> DataFrame:
    """Per line and maintenance type (as stored) over valid work orders."""
    df = _keys_not_null(maintenance.where("_is_valid"), ["line_id", "maintenance_type"])
    return df.groupBy("line_id", "maintenance_type").agg(
        F.count("work_order_id").alias("work_order_count"),
        r(F.avg("duration_hr"), 2).alias("avg_duration_hr"),
        r(F.sum("duration_hr"), 2).alias("total_duration_hr"),
        F.count_if(F.col("parts_replaced")).cast("long").alias("parts_replaced_count"),
    )


def attainment(df: DataFrame, keys) -> DataFrame:
    """Planned and actual unit sums per ``keys`` and ``r2(actual / planned * 100)``."""
    agg = _keys_not_null(df, keys).groupBy(*keys).agg(
        F.sum("planned_units").alias("planned_units"), F.sum("actual_units").alias("actual_units")
    )
    return agg.withColumn(
        "attainment_pct", r(safe_ratio("actual_units", "planned_units") * F.lit(100.0), 2)
    )


def production_attainment(erp: DataFrame, *, iso_year: bool = False) -> DataFrame:
    """Weekly attainment per line over valid orders, keyed by year and ISO week.

    By default ``year`` is the calendar year, so 2025-12-29 is (2025, 1); with
    ``iso_year`` it is the ISO week-numbering year, giving (2026, 1).
    """
    year = F.extract(F.lit("YEAROFWEEK"), F.col("order_date")) if iso_year else F.year("order_date")
    df = erp.where("_is_valid").withColumns(
        {"year": year.cast("int"), "week": F.weekofyear("order_date")}
    )
    return attainment(df, ["line_id", "year", "week"])


def daily_attainment(erp: DataFrame) -> DataFrame:
    """Daily attainment per line over valid orders."""
    return attainment(erp.where("_is_valid"), ["line_id", "order_date"])


def build_gold(silver: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The five gold tables for the silver domains present; daily OEE needs sensor and states."""
    gold: dict[str, DataFrame] = {}
    if "sensor" in silver and "machine_state" in silver:
        gold["oee_daily"] = oee_daily(
            daily_availability(silver["machine_state"]), daily_performance(silver["sensor"])
        )
    if "machine_state" in silver:
        gold["reliability_kpis"] = reliability_kpis(silver["machine_state"])
    if "quality" in silver:
        gold["quality_kpis_daily"] = quality_kpis_daily(silver["quality"])
    if "maintenance" in silver:
        gold["maintenance_summary"] = maintenance_summary(silver["maintenance"])
    if "erp" in silver:
        gold["production_attainment"] = production_attainment(silver["erp"])
    return gold
