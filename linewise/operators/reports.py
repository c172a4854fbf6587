"""KPI rollups over gold and silver tables: summaries, mixes, trends and scorecards.

Averages of gold values are unweighted means of the rounded values, summed
exactly (as decimals) before dividing, so they do not depend on partition order.
Plant-wide shares divide by a one-row total that is broadcast to every task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linewise import config
from linewise.functions import exact_mean, r, safe_ratio


def _share(df: DataFrame, value: str, out: str = "share") -> DataFrame:
    """Add ``out = value / sum(value)`` over the whole frame (NULL when the sum is 0)."""
    total = df.agg(F.sum(value).alias("_total"))
    return df.crossJoin(F.broadcast(total)).withColumn(out, safe_ratio(value, "_total")).drop("_total")


def _day_number(col: str):
    return F.datediff(F.col(col), F.lit("1970-01-01").cast("date"))


# Per-line summaries -----------------------------------------------------------------------------


def oee_summary(oee: DataFrame) -> DataFrame:
    """Per line: r4 means of daily OEE and its three factors."""
    return oee.groupBy("line_id").agg(
        r(exact_mean("oee"), 4).alias("avg_oee"),
        r(exact_mean("availability"), 4).alias("avg_availability"),
        r(exact_mean("performance"), 4).alias("avg_performance"),
        r(exact_mean("quality"), 4).alias("avg_quality"),
    )


def oee_by_line(oee: DataFrame) -> DataFrame:
    """Per line: unrounded mean daily OEE and the same as a percent with one decimal."""
    agg = oee.groupBy("line_id").agg(exact_mean("oee").alias("avg_oee"))
    return agg.withColumn("avg_oee_pct", r(F.col("avg_oee") * 100.0, 1))


def quality_summary(quality_daily: DataFrame) -> DataFrame:
    """Per line: r4 means of daily FPY and scrap rate; total scrap, rework and inspected units."""
    return quality_daily.groupBy("line_id").agg(
        r(exact_mean("first_pass_yield"), 4).alias("avg_fpy"),
        r(exact_mean("scrap_rate"), 4).alias("avg_scrap_rate"),
        F.sum("total_scrap").alias("total_scrap"),
        F.sum("total_rework").alias("total_rework"),
        F.sum("total_inspected").alias("total_inspected"),
    )


def production_summary(weekly: DataFrame) -> DataFrame:
    """Per line: total planned and actual units and the r2 mean of weekly attainment."""
    return weekly.groupBy("line_id").agg(
        F.sum("planned_units").alias("total_planned"),
        F.sum("actual_units").alias("total_actual"),
        r(exact_mean("attainment_pct"), 2).alias("avg_attainment_pct"),
    )


def corrective_vs_preventive(summary: DataFrame) -> DataFrame:
    """Per line: corrective, preventive and emergency counts and the corrective / preventive shares.

    Emergency orders are not in the denominator; the columns do not depend on
    which types occur.
    """
    counts = {
        name: F.coalesce(
            F.sum(F.when(F.col("maintenance_type") == label, F.col("work_order_count"))), F.lit(0)
        ).cast("long")
        for name, label in (("corrective", "Corrective"), ("preventive", "Preventive"), ("emergency", "Emergency"))
    }
    agg = summary.groupBy("line_id").agg(*[v.alias(k) for k, v in counts.items()])
    both = F.col("corrective") + F.col("preventive")
    return agg.withColumns(
        {
            "corrective_pct": r(safe_ratio("corrective", both) * 100.0, 2),
            "preventive_pct": r(safe_ratio("preventive", both) * 100.0, 2),
        }
    )


def downtime_breakdown(states: DataFrame, downtime_states=config.DOWNTIME_STATES) -> DataFrame:
    """Unrounded minutes per line and non-running state over all periods, valid or not."""
    df = states.where(F.col("machine_state").isin(list(downtime_states)) & F.col("line_id").isNotNull())
    return df.groupBy("line_id", "machine_state").agg(
        F.coalesce(F.sum("duration_min"), F.lit(0.0)).alias("total_downtime_min")
    )


def downtime_by_category(breakdown: DataFrame) -> DataFrame:
    """Plant-wide downtime per state: minutes, r1 hours and each state's share of hours."""
    agg = breakdown.groupBy("machine_state").agg(F.sum("total_downtime_min").alias("total_minutes"))
    agg = agg.withColumn("hours", r(F.col("total_minutes") / 60.0, 1))
    return _share(agg, "hours")


def maintenance_mix(summary: DataFrame) -> DataFrame:
    """Plant-wide valid work orders per maintenance type and each type's share."""
    agg = summary.groupBy("maintenance_type").agg(F.sum("work_order_count").alias("work_orders"))
    return _share(agg, "work_orders")


# Plant-wide headlines ---------------------------------------------------------------------------


def operations_overview(oee: DataFrame, weekly: DataFrame) -> DataFrame:
    """One row: mean OEE, availability, performance and attainment; 0 when a table is empty."""
    a = oee.agg(
        F.coalesce(F.avg("oee"), F.lit(0.0)).alias("avg_oee"),
        F.coalesce(F.avg("availability"), F.lit(0.0)).alias("avg_availability"),
        F.coalesce(F.avg("performance"), F.lit(0.0)).alias("avg_performance"),
    )
    b = weekly.agg(F.coalesce(F.avg("attainment_pct"), F.lit(0.0)).alias("avg_attainment_pct"))
    return a.crossJoin(b)


def reliability_overview(reliability: DataFrame) -> DataFrame:
    """One row: mean MTBF, MTTR and availability over lines, total failures and line count."""
    return reliability.agg(
        F.coalesce(F.avg("mtbf_hr"), F.lit(0.0)).alias("avg_mtbf_hr"),
        F.coalesce(F.avg("mttr_hr"), F.lit(0.0)).alias("avg_mttr_hr"),
        F.coalesce(F.avg("availability"), F.lit(0.0)).alias("avg_availability"),
        F.coalesce(F.sum("n_failure_events"), F.lit(0)).cast("long").alias("total_failures"),
        F.count(F.lit(1)).alias("lines"),
    )


def reliability_by_line(reliability: DataFrame) -> DataFrame:
    """Per-line reliability listing with availability as a percent rounded to two places."""
    return reliability.select(
        "line_id", "n_failure_events", "mtbf_hr", "mttr_hr", r(F.col("availability") * 100.0, 2).alias("availability_pct")
    )


def kpi_trends(oee: DataFrame, weekly: DataFrame) -> DataFrame:
    """Daily OEE and availability and weekly attainment per line, each beside its target, long form."""
    null_int = F.lit(None).cast("int")

    def daily(metric: str, target):
        return oee.select(
            "line_id",
            F.lit(metric).alias("metric"),
            F.col("date").alias("period_date"),
            null_int.alias("year"),
            null_int.alias("week"),
            F.col(metric).alias("value"),
            F.lit(target).cast("double").alias("target"),
        )

    weeks = weekly.select(
        "line_id",
        F.lit("attainment_pct").alias("metric"),
        F.lit(None).cast("date").alias("period_date"),
        "year",
        "week",
        F.col("attainment_pct").alias("value"),
        F.lit(config.ATTAINMENT_TARGET).alias("target"),
    )
    return daily("oee", config.OEE_TARGET).unionByName(daily("availability", None)).unionByName(weeks)


def line_scorecard(oee_sum: DataFrame, reliability: DataFrame, quality_sum: DataFrame, production_sum: DataFrame) -> DataFrame:
    """One row per line found in any source: OEE, reliability, yield and attainment side by side.

    Every input has one row per line, so the full outer joins stay one-to-one.
    """
    parts = [
        oee_sum.select("line_id", "avg_oee"),
        reliability.select("line_id", "mtbf_hr", "mttr_hr", "availability"),
        quality_sum.select("line_id", "avg_fpy"),
        production_sum.select("line_id", "avg_attainment_pct"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.join(p, "line_id", "full_outer")
    return out.select("line_id", "avg_oee", "mtbf_hr", "mttr_hr", "availability", "avg_fpy", "avg_attainment_pct")


# Trends and breakdowns ----------------------------------------------------------------------------


def throughput_trend(performance: DataFrame) -> DataFrame:
    """Daily mean running throughput per line and its trailing seven-calendar-day mean.

    The window runs over the daily table (one row per line and day).
    """
    w = Window.partitionBy("line_id").orderBy(_day_number("date")).rangeBetween(-6, 0)
    return performance.select(
        "line_id", "date", "mean_throughput", F.avg("mean_throughput").over(w).alias("ma_7d")
    )


def rolling_fpy_7d(quality_daily: DataFrame) -> DataFrame:
    """Per line and day: FPY over the trailing seven calendar days, as a ratio of sums."""
    w = Window.partitionBy("line_id").orderBy(_day_number("date")).rangeBetween(-6, 0)
    out = quality_daily.select(
        "line_id",
        "date",
        F.count(F.lit(1)).over(w).alias("days_in_window"),
        F.sum("total_passed").over(w).alias("_passed"),
        F.sum("total_inspected").over(w).alias("_inspected"),
    )
    return out.select(
        "line_id", "date", "days_in_window", r(safe_ratio("_passed", "_inspected"), 4).alias("rolling_fpy_7d")
    )


def fpy_by_shift(quality: DataFrame) -> DataFrame:
    """Per line and stored shift label over valid inspections: counts, FPY and scrap rate."""
    df = quality.where("_is_valid")
    agg = df.where(F.col("line_id").isNotNull() & F.col("shift").isNotNull()).groupBy("line_id", "shift").agg(
        F.count(F.lit(1)).alias("inspections"),
        F.sum("total_inspected").alias("total_inspected"),
        F.sum("passed").alias("total_passed"),
        F.sum("scrap_count").alias("total_scrap"),
    )
    return agg.withColumns(
        {
            "first_pass_yield": r(safe_ratio("total_passed", "total_inspected"), 4),
            "scrap_rate": r(safe_ratio("total_scrap", "total_inspected"), 4),
        }
    )


def rework_scrap_ratio(quality: DataFrame) -> DataFrame:
    """Per line over valid inspections: reworked units per scrapped unit."""
    df = quality.where(F.col("_is_valid") & F.col("line_id").isNotNull())
    agg = df.groupBy("line_id").agg(
        F.sum("rework_count").alias("total_rework"), F.sum("scrap_count").alias("total_scrap")
    )
    return agg.withColumn("rework_to_scrap", r(safe_ratio("total_rework", "total_scrap"), 4))


def defect_trends(quality: DataFrame) -> DataFrame:
    """Weekly failed units per defect category (trimmed, case-folded) across all lines.

    The weekly total for the share comes from a window over the weekly table.
    """
    df = quality.where(
        F.col("_is_valid") & F.col("defect_category").isNotNull() & F.col("date").isNotNull()
    ).withColumns(
        {
            "week_start": F.date_sub(F.col("date"), (F.dayofweek("date") + 5) % 7),
            "defect_category": F.lower(F.trim("defect_category")),
        }
    )
    agg = df.groupBy("week_start", "defect_category").agg(
        F.count(F.lit(1)).alias("inspections"), F.sum("failed").alias("failed_units")
    )
    week_total = F.sum("failed_units").over(Window.partitionBy("week_start"))
    return agg.withColumn("share", safe_ratio(F.col("failed_units"), week_total))


def failure_category_distribution(maintenance: DataFrame) -> DataFrame:
    """Valid work orders per failure category (as stored), their hours and share of orders."""
    df = maintenance.where(F.col("_is_valid") & F.col("failure_category").isNotNull())
    agg = df.groupBy("failure_category").agg(
        F.count(F.lit(1)).alias("work_orders"), F.sum("duration_hr").alias("total_hours")
    )
    return _share(agg, "work_orders")


def oee_measured_quality(oee: DataFrame, quality_daily: DataFrame) -> DataFrame:
    """Daily OEE using the day's measured first pass yield instead of the fixed factor."""
    q = quality_daily.select("line_id", "date", F.col("first_pass_yield").alias("_fpy"))
    joined = oee.join(q, ["line_id", "date"], "left")
    return joined.select(
        "line_id",
        "date",
        "availability",
        "performance",
        F.col("_fpy").alias("quality"),
        r(F.col("availability") * F.col("performance") * F.col("_fpy"), 4).alias("oee"),
        F.col("oee").alias("oee_fixed"),
    )


def cumulative_running_hours(states: DataFrame) -> DataFrame:
    """Running hours accumulated per line up to and including each valid running period.

    State periods grow with the number of lines only, so the per-line window is bounded.
    """
    df = states.where(F.col("_is_valid") & (F.col("machine_state") == config.RUNNING) & F.col("line_id").isNotNull())
    order = [F.col("event_timestamp").asc_nulls_last(), F.col("ingest_seq")]
    w = Window.partitionBy("line_id").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return df.select(
        "ingest_seq",
        "event_id",
        "line_id",
        "event_timestamp",
        F.sum(F.coalesce(F.col("duration_min"), F.lit(0.0)) / 60.0).over(w).alias("cumulative_running_hr"),
    )


def nested_overlaps(states: DataFrame) -> DataFrame:
    """Per period: overlap with the immediately preceding period and with any earlier one of the line."""
    from linewise.operators.silver import flag_overlaps

    keyed = states.where(F.col("line_id").isNotNull() & F.col("event_timestamp").isNotNull())
    prev = flag_overlaps(keyed).withColumnRenamed("_overlap", "overlap_previous")
    both = flag_overlaps(prev, nested=True).withColumnRenamed("_overlap", "overlap_any")
    return both.select("ingest_seq", "event_id", "line_id", "overlap_previous", "overlap_any")


def invalid_row_report(silver: dict[str, DataFrame]) -> DataFrame:
    """Per domain and validity flag: rows failing it and the domain's row count.

    A flag fails when false, except ``_overlap``, which fails when true. Each
    domain is one aggregate over its silver table.
    """
    frames = []
    for domain, df in silver.items():
        flags = [c for c in df.columns if c == "_overlap" or (c.startswith("_") and c.endswith(("_valid", "_consistent")))]
        fails = {c: (F.col(c) if c == "_overlap" else ~F.col(c)) for c in flags}
        agg = df.agg(F.count(F.lit(1)).alias("total_rows"), *[F.count_if(v).alias(k) for k, v in fails.items()])
        long = agg.unpivot(["total_rows"], list(fails), "rule", "failing_rows")
        frames.append(
            long.select(
                F.lit(domain).alias("domain"),
                "rule",
                F.col("failing_rows").cast("long").alias("failing_rows"),
                F.col("total_rows").cast("long").alias("total_rows"),
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def invalid_rows(df: DataFrame) -> DataFrame:
    """The rows of a silver table that fail any rule, for a quarantine table."""
    return df.where(~F.col("_is_valid"))


def derive_rates(quality_raw: DataFrame, erp_raw: DataFrame) -> DataFrame:
    """Per raw row of both feeds: recomputed rates beside the stored ones and whether they match."""
    def ratio(num, den):
        return F.when((F.col(den) != 0), safe_ratio(num, den))

    q = quality_raw.select(
        F.lit("quality").alias("source"),
        "ingest_seq",
        F.col("inspection_id").alias("record_id"),
        r(ratio("passed", "total_inspected"), 4).alias("rate_1"),
        F.col("first_pass_yield").alias("stored_1"),
        r(ratio("scrap_count", "total_inspected"), 4).alias("rate_2"),
        F.col("scrap_rate").alias("stored_2"),
    )
    e = erp_raw.select(
        F.lit("erp").alias("source"),
        "ingest_seq",
        F.col("order_id").alias("record_id"),
        r(ratio("actual_units", "planned_units") * 100.0, 2).alias("rate_1"),
        F.col("attainment_pct").alias("stored_1"),
        F.lit(None).cast("double").alias("rate_2"),
        F.lit(None).cast("double").alias("stored_2"),
    )
    out = q.unionByName(e)
    return out.withColumn(
        "matches", F.col("rate_1").eqNullSafe(F.col("stored_1")) & F.col("rate_2").eqNullSafe(F.col("stored_2"))
    )


def sort_output(df: DataFrame, keys) -> DataFrame:
    """Ascending by ``keys`` with missing values last; for presentation only (a global sort)."""
    return df.orderBy(*[F.col(k).asc_nulls_last() for k in keys])


def union_tables(frames) -> DataFrame:
    """Append same-shaped tables by column name, keeping duplicates."""
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
