"""Reference SQL (DuckDB dialect) stating what each query returns.

The tables are views named after the raw feeds (``sensor_readings`` and so on).
These statements are an independent definition used to test the Spark plans;
they are written for clarity, not speed. ``rN`` rounding is half to even,
written ``round_even(x * 10^N, 0) / 10^N``.
"""

from __future__ import annotations


def _r(expr: str, n: int) -> str:
    scale = 10**n
    return f"(round_even(({expr}) * {scale}, 0) / {scale})"


def _exact_mean(c: str) -> str:
    return f"(CAST(sum(CAST({c} AS DECIMAL(38,10))) AS DOUBLE) / count({c}))"


STATES = "('Running', 'Idle', 'Planned Downtime', 'Unplanned Downtime', 'Maintenance Mode')"
MEASURE_RANGES = {
    "temperature_c": (0, 200),
    "pressure_bar": (0, 15),
    "vibration_mm_s": (0, 30),
    "power_kw": (0, 400),
    "throughput_units_hr": (0, 200),
}
MEASURES = list(MEASURE_RANGES)


def _nan_null(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


# Silver sensor: first arrival per key, flags before filling, fill, calendar.
SENSOR_SILVER_CTES = f"""
sensor_kept AS (
    SELECT * REPLACE ({", ".join(f"{_nan_null(m)} AS {m}" for m in MEASURES)})
    FROM sensor_readings
    QUALIFY row_number() OVER (PARTITION BY "timestamp", line_id ORDER BY ingest_seq) = 1
),
sensor_flagged AS (
    SELECT *,
        (SELECT count(*) FROM sensor_readings) - (SELECT count(*) FROM sensor_kept) AS _duplicate_dropped,
        coalesce(machine_state IN {STATES}, false) AS _state_valid,
        {", ".join(f"coalesce({m} BETWEEN {lo} AND {hi}, false) AS _{m}_valid" for m, (lo, hi) in MEASURE_RANGES.items())}
    FROM sensor_kept
),
sensor_medians AS (
    SELECT line_id, {", ".join(f"median({m}) AS med_{m}" for m in MEASURES)}
    FROM sensor_kept WHERE line_id IS NOT NULL GROUP BY line_id
),
sensor_ffill AS (
    SELECT f.*,
        {", ".join(
            f"last_value({m} IGNORE NULLS) OVER (PARTITION BY f.line_id, f.timestamp IS NULL ORDER BY f.timestamp "
            f"ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ff_{m}" for m in MEASURES)}
    FROM sensor_flagged f
),
sensor_silver AS (
    SELECT ingest_seq, "timestamp", s.line_id, machine_state,
        {", ".join(
            f"CASE WHEN s.line_id IS NOT NULL AND s.timestamp IS NOT NULL "
            f"THEN coalesce({m}, ff_{m}, med_{m}) ELSE {m} END AS {m}" for m in MEASURES)},
        is_anomaly_flag, received_at, _duplicate_dropped, _state_valid,
        {", ".join(f"_{m}_valid" for m in MEASURES)},
        (s.timestamp IS NOT NULL AND s.line_id IS NOT NULL AND _state_valid AND
         {" AND ".join(f"_{m}_valid" for m in MEASURES)}) AS _is_valid,
        CAST("timestamp" AS DATE) AS date,
        hour("timestamp") AS hour,
        CASE WHEN "timestamp" IS NULL THEN NULL
             WHEN hour("timestamp") >= 6 AND hour("timestamp") < 14 THEN 'Day'
             WHEN hour("timestamp") >= 14 AND hour("timestamp") < 22 THEN 'Evening'
             ELSE 'Night' END AS shift,
        week("timestamp") AS week
    FROM sensor_ffill s LEFT JOIN sensor_medians m ON s.line_id = m.line_id
)"""

STATES_SILVER_CTES = f"""
states_flagged AS (
    SELECT *,
        coalesce(machine_state IN {STATES}, false) AS _state_valid,
        CASE WHEN line_id IS NULL OR event_timestamp IS NULL THEN false
             ELSE coalesce(event_timestamp < lag(end_timestamp) OVER (
                 PARTITION BY line_id, (line_id IS NULL OR event_timestamp IS NULL)
                 ORDER BY event_timestamp, ingest_seq), false) END AS _overlap
    FROM machine_states
),
states_silver AS (SELECT *, _state_valid AND NOT _overlap AS _is_valid FROM states_flagged)"""

QUALITY_SILVER_CTES = """
quality_silver AS (
    SELECT *,
        coalesce(passed + failed = total_inspected AND scrap_count + rework_count = failed, false) AS _totals_consistent,
        coalesce(NOT isnan(first_pass_yield) AND first_pass_yield BETWEEN 0 AND 1, false) AS _fpy_valid,
        coalesce(passed + failed = total_inspected AND scrap_count + rework_count = failed, false)
          AND coalesce(NOT isnan(first_pass_yield) AND first_pass_yield BETWEEN 0 AND 1, false) AS _is_valid,
        CAST("timestamp" AS DATE) AS date,
        CAST(week("timestamp") AS INTEGER) AS week
    FROM quality_inspections
)"""

MAINT_SILVER_CTES = """
maint_silver AS (
    SELECT work_order_id, line_id, maintenance_type, failure_category,
        CAST(CASE WHEN trim(start_timestamp) IN ('', 'N/A') THEN NULL ELSE replace(start_timestamp, 'T', ' ') END AS TIMESTAMP) AS start_timestamp,
        CAST(CASE WHEN trim(end_timestamp) IN ('', 'N/A') THEN NULL ELSE replace(end_timestamp, 'T', ' ') END AS TIMESTAMP) AS end_timestamp,
        duration_hr, technicians, parts_replaced, resolution_note, downtime_caused, ingest_seq,
        coalesce(NOT isnan(duration_hr) AND duration_hr > 0, false) AS _duration_valid,
        coalesce(NOT isnan(duration_hr) AND duration_hr > 0, false) AS _is_valid
    FROM maintenance_records
)"""

ERP_SILVER_CTES = """
erp_silver AS (
    SELECT order_id, line_id, CAST(order_date AS DATE) AS order_date, product_type, batch_id,
        planned_units, actual_units, attainment_pct, shift, ingest_seq,
        coalesce(NOT isnan(attainment_pct) AND attainment_pct BETWEEN 0 AND 150, false) AS _attainment_valid,
        coalesce(NOT isnan(attainment_pct) AND attainment_pct BETWEEN 0 AND 150, false) AS _is_valid
    FROM erp_production_orders
)"""

AVAILABILITY_CTES = f"""
availability AS (
    SELECT line_id, CAST(event_timestamp AS DATE) AS date,
        coalesce(sum(CASE WHEN machine_state = 'Running' THEN duration_min END), 0.0) AS run_min,
        coalesce(sum(CASE WHEN machine_state = 'Unplanned Downtime' THEN duration_min END), 0.0) AS unplanned_min
    FROM states_silver WHERE _is_valid AND line_id IS NOT NULL AND event_timestamp IS NOT NULL
    GROUP BY ALL
),
availability_daily AS (
    SELECT *, CASE WHEN run_min + unplanned_min > 0 THEN {_r("run_min / (run_min + unplanned_min)", 4)} ELSE 1.0 END AS availability
    FROM availability
)"""

PERFORMANCE_CTES = f"""
performance_daily AS (
    SELECT line_id, date, {_exact_mean("throughput_units_hr")} AS mean_throughput,
        CASE WHEN {_r(_exact_mean("throughput_units_hr") + " / 95.0", 4)} > 1 THEN 1.0
             ELSE {_r(_exact_mean("throughput_units_hr") + " / 95.0", 4)} END AS performance
    FROM sensor_silver
    WHERE machine_state = 'Running' AND line_id IS NOT NULL AND date IS NOT NULL
    GROUP BY ALL
)"""

OEE_CTES = f"""
oee AS (
    SELECT a.line_id, a.date, a.availability, coalesce(p.performance, 0.0) AS performance, 0.948 AS quality,
        {_r("a.availability * coalesce(p.performance, 0.0) * 0.948", 4)} AS oee
    FROM availability_daily a LEFT JOIN performance_daily p ON a.line_id = p.line_id AND a.date = p.date
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


def _reliability(valid_only: bool, weekly: bool = False) -> str:
    where = "_is_valid AND line_id IS NOT NULL" if valid_only else "line_id IS NOT NULL"
    period = ", CAST(yearweek(event_timestamp) // 100 AS INTEGER) AS year, CAST(week(event_timestamp) AS INTEGER) AS week" if weekly else ""
    group = "line_id, year, week" if weekly else "line_id"
    keys = "line_id, year, week" if weekly else "line_id"
    if weekly:
        where += " AND event_timestamp IS NOT NULL"
    mtbf = "CASE WHEN n > 0 THEN run_hr / n ELSE run_hr END"
    mttr = "CASE WHEN n > 0 THEN repair_hr / n ELSE 0.0 END"
    return f"""
reliability_base AS (
    SELECT line_id{period}, CAST(count_if(machine_state = 'Unplanned Downtime') AS BIGINT) AS n,
        coalesce(sum(CASE WHEN machine_state = 'Running' THEN duration_min END), 0.0) / 60.0 AS run_hr,
        coalesce(sum(CASE WHEN machine_state = 'Maintenance Mode' THEN duration_min END), 0.0) / 60.0 AS repair_hr
    FROM states_silver WHERE {where} GROUP BY {group}
),
reliability AS (
    SELECT {keys}, n AS n_failure_events, {_r("run_hr", 2)} AS total_running_hr, {_r("repair_hr", 2)} AS total_repair_hr,
        {_r(mtbf, 2)} AS mtbf_hr, {_r(mttr, 2)} AS mttr_hr,
        CASE WHEN ({mtbf}) + ({mttr}) > 0 THEN {_r(f"({mtbf}) / (({mtbf}) + ({mttr}))", 4)} ELSE 1.0 END AS availability
    FROM reliability_base
)"""


QUALITY_DAILY_CTES = f"""
quality_daily AS (
    SELECT line_id, date,
        CAST(sum(total_inspected) AS BIGINT) AS total_inspected, CAST(sum(passed) AS BIGINT) AS total_passed,
        CAST(sum(failed) AS BIGINT) AS total_failed, CAST(sum(scrap_count) AS BIGINT) AS total_scrap,
        CAST(sum(rework_count) AS BIGINT) AS total_rework,
        CASE WHEN sum(total_inspected) = 0 THEN NULL ELSE {_r("sum(passed) / sum(total_inspected)", 4)} END AS first_pass_yield,
        CASE WHEN sum(total_inspected) = 0 THEN NULL ELSE {_r("sum(scrap_count) / sum(total_inspected)", 4)} END AS scrap_rate
    FROM quality_silver WHERE _is_valid AND line_id IS NOT NULL AND date IS NOT NULL GROUP BY ALL
)"""

MAINT_SUMMARY_CTES = f"""
maint_summary AS (
    SELECT line_id, maintenance_type, count(work_order_id) AS work_order_count,
        {_r("avg(duration_hr)", 2)} AS avg_duration_hr, {_r("sum(duration_hr)", 2)} AS total_duration_hr,
        CAST(count_if(parts_replaced) AS BIGINT) AS parts_replaced_count
    FROM maint_silver WHERE _is_valid AND line_id IS NOT NULL AND maintenance_type IS NOT NULL GROUP BY ALL
)"""


def _attainment(year_expr: str) -> str:
    return f"""
attainment_weekly AS (
    SELECT line_id, CAST({year_expr} AS INTEGER) AS year, CAST(week(order_date) AS INTEGER) AS week,
        CAST(sum(planned_units) AS BIGINT) AS planned_units, CAST(sum(actual_units) AS BIGINT) AS actual_units,
        CASE WHEN sum(planned_units) = 0 THEN NULL
             ELSE {_r("sum(actual_units) / sum(planned_units) * 100", 2)} END AS attainment_pct
    FROM erp_silver WHERE _is_valid AND line_id IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL
)"""


ATTAINMENT_CTES = _attainment("year(order_date)")
DOWNTIME_CTES = """
downtime AS (
    SELECT line_id, machine_state, coalesce(sum(duration_min), 0.0) AS total_downtime_min
    FROM machine_states
    WHERE machine_state IN ('Idle', 'Planned Downtime', 'Unplanned Downtime', 'Maintenance Mode') AND line_id IS NOT NULL
    GROUP BY ALL
)"""


CLEAN_SENSOR = _with(SENSOR_SILVER_CTES) + " SELECT * FROM sensor_silver"
CLEAN_MACHINE_STATES = _with(STATES_SILVER_CTES) + " SELECT * FROM states_silver"
CLEAN_QUALITY = _with(QUALITY_SILVER_CTES) + " SELECT * FROM quality_silver"
CLEAN_MAINTENANCE = _with(MAINT_SILVER_CTES) + " SELECT * FROM maint_silver"
CLEAN_ERP = _with(ERP_SILVER_CTES) + " SELECT * FROM erp_silver"

DEDUP_KEEP_FIRST = """
WITH kept AS (
    SELECT * FROM sensor_readings
    QUALIFY row_number() OVER (PARTITION BY "timestamp", line_id ORDER BY ingest_seq) = 1
)
SELECT *, (SELECT count(*) FROM sensor_readings) - (SELECT count(*) FROM kept) AS duplicates_dropped FROM kept"""

IMPUTE_FFILL_MEDIAN = _with(SENSOR_SILVER_CTES) + f"""
SELECT ingest_seq, line_id, "timestamp", {", ".join(MEASURES)}
FROM sensor_silver WHERE line_id IS NOT NULL AND "timestamp" IS NOT NULL"""

DAILY_AVAILABILITY = _with(STATES_SILVER_CTES, AVAILABILITY_CTES) + " SELECT * FROM availability_daily"
DAILY_PERFORMANCE = _with(SENSOR_SILVER_CTES, PERFORMANCE_CTES) + " SELECT * FROM performance_daily"
SHIFT_PERFORMANCE = _with(SENSOR_SILVER_CTES) + f"""
SELECT line_id, date, shift, count(*) AS readings, {_exact_mean("throughput_units_hr")} AS mean_throughput,
    CASE WHEN {_r(_exact_mean("throughput_units_hr") + " / 95.0", 4)} > 1 THEN 1.0
         ELSE {_r(_exact_mean("throughput_units_hr") + " / 95.0", 4)} END AS performance
FROM sensor_silver
WHERE machine_state = 'Running' AND line_id IS NOT NULL AND date IS NOT NULL AND shift IS NOT NULL
GROUP BY ALL"""
OEE_DAILY = _with(SENSOR_SILVER_CTES, STATES_SILVER_CTES, AVAILABILITY_CTES, PERFORMANCE_CTES, OEE_CTES) + " SELECT * FROM oee"
RELIABILITY_KPIS = _with(STATES_SILVER_CTES, _reliability(True)) + " SELECT * FROM reliability"
RELIABILITY_FROM_SILVER = _with(STATES_SILVER_CTES, _reliability(False)) + " SELECT * FROM reliability"
WEEKLY_RELIABILITY = _with(STATES_SILVER_CTES, _reliability(True, weekly=True)) + " SELECT * FROM reliability"
QUALITY_KPIS_DAILY = _with(QUALITY_SILVER_CTES, QUALITY_DAILY_CTES) + " SELECT * FROM quality_daily"
MAINTENANCE_SUMMARY = _with(MAINT_SILVER_CTES, MAINT_SUMMARY_CTES) + " SELECT * FROM maint_summary"
PRODUCTION_ATTAINMENT = _with(ERP_SILVER_CTES, ATTAINMENT_CTES) + " SELECT * FROM attainment_weekly"
PRODUCTION_ATTAINMENT_ISO = _with(ERP_SILVER_CTES, _attainment("yearweek(order_date) // 100")) + " SELECT * FROM attainment_weekly"
DAILY_ATTAINMENT = _with(ERP_SILVER_CTES) + f"""
SELECT line_id, order_date, CAST(sum(planned_units) AS BIGINT) AS planned_units, CAST(sum(actual_units) AS BIGINT) AS actual_units,
    CASE WHEN sum(planned_units) = 0 THEN NULL ELSE {_r("sum(actual_units) / sum(planned_units) * 100", 2)} END AS attainment_pct
FROM erp_silver WHERE _is_valid AND line_id IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL"""
DOWNTIME_BREAKDOWN = _with(DOWNTIME_CTES) + " SELECT * FROM downtime"

_OEE_ALL = (SENSOR_SILVER_CTES, STATES_SILVER_CTES, AVAILABILITY_CTES, PERFORMANCE_CTES, OEE_CTES)

OEE_SUMMARY = _with(*_OEE_ALL) + f"""
SELECT line_id, {_r(_exact_mean("oee"), 4)} AS avg_oee, {_r(_exact_mean("availability"), 4)} AS avg_availability,
    {_r(_exact_mean("performance"), 4)} AS avg_performance, {_r(_exact_mean("quality"), 4)} AS avg_quality
FROM oee GROUP BY line_id"""

OEE_BY_LINE = _with(*_OEE_ALL) + f"""
SELECT line_id, avg_oee, {_r("avg_oee * 100", 1)} AS avg_oee_pct
FROM (SELECT line_id, {_exact_mean("oee")} AS avg_oee FROM oee GROUP BY line_id)"""

QUALITY_SUMMARY = _with(QUALITY_SILVER_CTES, QUALITY_DAILY_CTES) + f"""
SELECT line_id, {_r(_exact_mean("first_pass_yield"), 4)} AS avg_fpy, {_r(_exact_mean("scrap_rate"), 4)} AS avg_scrap_rate,
    CAST(sum(total_scrap) AS BIGINT) AS total_scrap, CAST(sum(total_rework) AS BIGINT) AS total_rework,
    CAST(sum(total_inspected) AS BIGINT) AS total_inspected
FROM quality_daily GROUP BY line_id"""

CORRECTIVE_VS_PREVENTIVE = _with(MAINT_SILVER_CTES, MAINT_SUMMARY_CTES) + f"""
SELECT line_id, c AS corrective, p AS preventive, e AS emergency,
    CASE WHEN c + p = 0 THEN NULL ELSE {_r("c / (c + p) * 100", 2)} END AS corrective_pct,
    CASE WHEN c + p = 0 THEN NULL ELSE {_r("p / (c + p) * 100", 2)} END AS preventive_pct
FROM (
    SELECT line_id,
        CAST(coalesce(sum(CASE WHEN maintenance_type = 'Corrective' THEN work_order_count END), 0) AS BIGINT) AS c,
        CAST(coalesce(sum(CASE WHEN maintenance_type = 'Preventive' THEN work_order_count END), 0) AS BIGINT) AS p,
        CAST(coalesce(sum(CASE WHEN maintenance_type = 'Emergency' THEN work_order_count END), 0) AS BIGINT) AS e
    FROM maint_summary GROUP BY line_id)"""

PRODUCTION_SUMMARY = _with(ERP_SILVER_CTES, ATTAINMENT_CTES) + f"""
SELECT line_id, CAST(sum(planned_units) AS BIGINT) AS total_planned, CAST(sum(actual_units) AS BIGINT) AS total_actual,
    {_r(_exact_mean("attainment_pct"), 2)} AS avg_attainment_pct
FROM attainment_weekly GROUP BY line_id"""

OPERATIONS_OVERVIEW = _with(*_OEE_ALL, ERP_SILVER_CTES, ATTAINMENT_CTES) + """
SELECT (SELECT coalesce(avg(oee), 0.0) FROM oee) AS avg_oee,
    (SELECT coalesce(avg(availability), 0.0) FROM oee) AS avg_availability,
    (SELECT coalesce(avg(performance), 0.0) FROM oee) AS avg_performance,
    (SELECT coalesce(avg(attainment_pct), 0.0) FROM attainment_weekly) AS avg_attainment_pct"""

DOWNTIME_BY_CATEGORY = _with(DOWNTIME_CTES) + f"""
SELECT machine_state, total_minutes, hours, hours / sum(hours) OVER () AS share
FROM (SELECT machine_state, sum(total_downtime_min) AS total_minutes, {_r("sum(total_downtime_min) / 60", 1)} AS hours
      FROM downtime GROUP BY machine_state)"""

MAINTENANCE_MIX = _with(MAINT_SILVER_CTES, MAINT_SUMMARY_CTES) + """
SELECT maintenance_type, work_orders, work_orders / sum(work_orders) OVER () AS share
FROM (SELECT maintenance_type, CAST(sum(work_order_count) AS BIGINT) AS work_orders FROM maint_summary GROUP BY 1)"""

KPI_TRENDS = _with(*_OEE_ALL, ERP_SILVER_CTES, ATTAINMENT_CTES) + """
SELECT line_id, 'oee' AS metric, date AS period_date, NULL::INTEGER AS year, NULL::INTEGER AS week, oee AS value, 0.85 AS target FROM oee
UNION ALL
SELECT line_id, 'availability', date, NULL, NULL, availability, NULL FROM oee
UNION ALL
SELECT line_id, 'attainment_pct', NULL, year, week, attainment_pct, 95.0 FROM attainment_weekly"""

RELIABILITY_OVERVIEW = _with(STATES_SILVER_CTES, _reliability(True)) + """
SELECT coalesce(avg(mtbf_hr), 0.0) AS avg_mtbf_hr, coalesce(avg(mttr_hr), 0.0) AS avg_mttr_hr,
    coalesce(avg(availability), 0.0) AS avg_availability, CAST(coalesce(sum(n_failure_events), 0) AS BIGINT) AS total_failures,
    count(*) AS lines
FROM reliability"""

LINE_SCORECARD = _with(*_OEE_ALL, _reliability(True), QUALITY_SILVER_CTES, QUALITY_DAILY_CTES, ERP_SILVER_CTES, ATTAINMENT_CTES) + f"""
, o AS (SELECT line_id, {_r(_exact_mean("oee"), 4)} AS avg_oee FROM oee GROUP BY 1),
q AS (SELECT line_id, {_r(_exact_mean("first_pass_yield"), 4)} AS avg_fpy FROM quality_daily GROUP BY 1),
p AS (SELECT line_id, {_r(_exact_mean("attainment_pct"), 2)} AS avg_attainment_pct FROM attainment_weekly GROUP BY 1),
ids AS (SELECT line_id FROM o UNION SELECT line_id FROM reliability UNION SELECT line_id FROM q UNION SELECT line_id FROM p)
SELECT ids.line_id, o.avg_oee, r.mtbf_hr, r.mttr_hr, r.availability, q.avg_fpy, p.avg_attainment_pct
FROM ids LEFT JOIN o USING (line_id) LEFT JOIN reliability r USING (line_id) LEFT JOIN q USING (line_id) LEFT JOIN p USING (line_id)"""

THROUGHPUT_TREND = _with(SENSOR_SILVER_CTES, PERFORMANCE_CTES) + """
SELECT line_id, date, mean_throughput,
    avg(mean_throughput) OVER (PARTITION BY line_id ORDER BY date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS ma_7d
FROM performance_daily"""

ROLLING_FPY_7D = _with(QUALITY_SILVER_CTES, QUALITY_DAILY_CTES) + f"""
SELECT line_id, date, days_in_window, CASE WHEN i = 0 THEN NULL ELSE {_r("p / i", 4)} END AS rolling_fpy_7d
FROM (SELECT line_id, date,
        count(*) OVER w AS days_in_window, sum(total_passed) OVER w AS p, sum(total_inspected) OVER w AS i
      FROM quality_daily
      WINDOW w AS (PARTITION BY line_id ORDER BY date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW))"""

FPY_BY_SHIFT = _with(QUALITY_SILVER_CTES) + f"""
SELECT line_id, shift, count(*) AS inspections, CAST(sum(total_inspected) AS BIGINT) AS total_inspected,
    CAST(sum(passed) AS BIGINT) AS total_passed, CAST(sum(scrap_count) AS BIGINT) AS total_scrap,
    CASE WHEN sum(total_inspected) = 0 THEN NULL ELSE {_r("sum(passed) / sum(total_inspected)", 4)} END AS first_pass_yield,
    CASE WHEN sum(total_inspected) = 0 THEN NULL ELSE {_r("sum(scrap_count) / sum(total_inspected)", 4)} END AS scrap_rate
FROM quality_silver WHERE _is_valid AND line_id IS NOT NULL AND shift IS NOT NULL GROUP BY ALL"""

REWORK_SCRAP_RATIO = _with(QUALITY_SILVER_CTES) + f"""
SELECT line_id, CAST(sum(rework_count) AS BIGINT) AS total_rework, CAST(sum(scrap_count) AS BIGINT) AS total_scrap,
    CASE WHEN sum(scrap_count) = 0 THEN NULL ELSE {_r("sum(rework_count) / sum(scrap_count)", 4)} END AS rework_to_scrap
FROM quality_silver WHERE _is_valid AND line_id IS NOT NULL GROUP BY ALL"""

DEFECT_TRENDS = _with(QUALITY_SILVER_CTES) + """
SELECT week_start, defect_category, inspections, failed_units,
    CASE WHEN sum(failed_units) OVER (PARTITION BY week_start) = 0 THEN NULL
         ELSE failed_units / sum(failed_units) OVER (PARTITION BY week_start) END AS share
FROM (SELECT CAST(date_trunc('week', date) AS DATE) AS week_start, lower(trim(defect_category)) AS defect_category,
        count(*) AS inspections, CAST(sum(failed) AS BIGINT) AS failed_units
      FROM quality_silver WHERE _is_valid AND defect_category IS NOT NULL AND date IS NOT NULL GROUP BY ALL)"""

FAILURE_CATEGORY_DISTRIBUTION = _with(MAINT_SILVER_CTES) + """
SELECT failure_category, work_orders, total_hours, work_orders / sum(work_orders) OVER () AS share
FROM (SELECT failure_category, count(*) AS work_orders, sum(duration_hr) AS total_hours
      FROM maint_silver WHERE _is_valid AND failure_category IS NOT NULL GROUP BY 1)"""

OEE_MEASURED_QUALITY = _with(*_OEE_ALL, QUALITY_SILVER_CTES, QUALITY_DAILY_CTES) + f"""
SELECT o.line_id, o.date, o.availability, o.performance, q.first_pass_yield AS quality,
    {_r("o.availability * o.performance * q.first_pass_yield", 4)} AS oee, o.oee AS oee_fixed
FROM oee o LEFT JOIN quality_daily q ON o.line_id = q.line_id AND o.date = q.date"""

CUMULATIVE_RUNNING_HOURS = _with(STATES_SILVER_CTES) + """
SELECT ingest_seq, event_id, line_id, event_timestamp,
    sum(coalesce(duration_min, 0) / 60.0) OVER (PARTITION BY line_id ORDER BY event_timestamp NULLS LAST, ingest_seq
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_running_hr
FROM states_silver WHERE _is_valid AND machine_state = 'Running' AND line_id IS NOT NULL"""

NESTED_OVERLAPS = """
SELECT ingest_seq, event_id, line_id,
    coalesce(event_timestamp < lag(end_timestamp) OVER w, false) AS overlap_previous,
    coalesce(event_timestamp < max(end_timestamp) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS overlap_any
FROM machine_states WHERE line_id IS NOT NULL AND event_timestamp IS NOT NULL
WINDOW w AS (PARTITION BY line_id ORDER BY event_timestamp, ingest_seq)"""

_RATIO = "CASE WHEN {d} = 0 OR {d} IS NULL OR {n} IS NULL THEN NULL ELSE {r} END"

DERIVE_RATES = f"""
WITH rates AS (
    SELECT 'quality' AS source, ingest_seq, inspection_id AS record_id,
        {_RATIO.format(d="total_inspected", n="passed", r=_r("passed / total_inspected", 4))} AS rate_1,
        first_pass_yield AS stored_1,
        {_RATIO.format(d="total_inspected", n="scrap_count", r=_r("scrap_count / total_inspected", 4))} AS rate_2,
        scrap_rate AS stored_2
    FROM quality_inspections
    UNION ALL
    SELECT 'erp', ingest_seq, order_id,
        {_RATIO.format(d="planned_units", n="actual_units", r=_r("actual_units / planned_units * 100", 2))},
        attainment_pct, NULL::DOUBLE, NULL::DOUBLE
    FROM erp_production_orders
)
SELECT *, (rate_1 IS NOT DISTINCT FROM stored_1) AND (rate_2 IS NOT DISTINCT FROM stored_2) AS matches FROM rates"""


def all_statements() -> dict[str, str]:
    """Query name to reference SQL, for every query that has one."""
    return {
        name.lower(): value
        for name, value in globals().items()
        if name.isupper() and isinstance(value, str) and not name.startswith("_")
        and name != "STATES" and not name.endswith("_CTES")
    }


# Data-quality scores -----------------------------------------------------------------------------

_SCORE_SPECS = {
    # domain: (source, [(column, is_double)], validity, consistency, key, freshness or None)
    "sensor": (
        "sensor_silver",
        [("timestamp", False), ("line_id", False), ("machine_state", False)] + [(m, True) for m in MEASURES],
        " AND ".join(f"coalesce({m} BETWEEN {lo} AND {hi} AND NOT isnan({m}), false)" for m, (lo, hi) in MEASURE_RANGES.items()),
        f"coalesce(machine_state IN {STATES}, false)",
        '"timestamp", line_id',
        None,
    ),
    "machine_state": (
        "machine_states",
        [("event_id", False), ("line_id", False), ("machine_state", False), ("event_timestamp", False), ("duration_min", True)],
        f"coalesce(machine_state IN {STATES}, false)",
        "coalesce(duration_min > 0 AND NOT isnan(duration_min), false)",
        "event_id",
        "coalesce(end_timestamp > event_timestamp, false)",
    ),
    "quality": (
        "quality_inspections",
        [("inspection_id", False), ("line_id", False), ("timestamp", False), ("total_inspected", False), ("passed", False), ("failed", False)],
        "coalesce(passed + failed = total_inspected, false)",
        "coalesce(first_pass_yield BETWEEN 0 AND 1 AND NOT isnan(first_pass_yield), false)",
        "inspection_id",
        '"timestamp" IS NOT NULL',
    ),
    "maintenance": (
        "maint_silver",
        [("work_order_id", False), ("line_id", False), ("maintenance_type", False), ("start_timestamp", False), ("duration_hr", True)],
        "coalesce(maintenance_type IN ('Corrective', 'Preventive', 'Emergency'), false)",
        "coalesce(duration_hr > 0 AND NOT isnan(duration_hr), false)",
        "work_order_id",
        "start_timestamp IS NOT NULL",
    ),
    "erp": (
        "erp_silver",
        [("order_id", False), ("line_id", False), ("order_date", False), ("planned_units", False), ("actual_units", False)],
        "coalesce(planned_units > 0, false)",
        "coalesce(attainment_pct BETWEEN 0 AND 150 AND NOT isnan(attainment_pct), false)",
        "order_id",
        "order_date IS NOT NULL",
    ),
}
_SOURCE_CTES = {
    "sensor": SENSOR_SILVER_CTES,
    "machine_state": None,
    "quality": None,
    "maintenance": MAINT_SILVER_CTES,
    "erp": ERP_SILVER_CTES,
}


def _score_select(domain: str, *, group: str = "", source: str | None = None) -> str:
    table, cols, validity, consistency, key, fresh = _SCORE_SPECS[domain]
    table = source or table
    cells = " + ".join(
        f"count(CASE WHEN NOT isnan({c}) THEN {c} END)" if dbl else f"count({c})" for c, dbl in cols
    )
    k = len(cols)
    pct = "CASE WHEN count(*) = 0 THEN 0.0 ELSE {e} * 100.0 / count(*) END"
    fresh_sql = pct.format(e=f"count_if({fresh})") if fresh else "CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 END"
    key_tuple = f"struct_pack({', '.join(f'k{i} := {c}' for i, c in enumerate(key.split(', ')))})"
    distinct = f"count(DISTINCT {key_tuple}) + max(CASE WHEN {key_tuple} IS NULL THEN 1 ELSE 0 END)"
    uniq = f"CASE WHEN count(*) = 0 THEN 0.0 ELSE greatest(0.0, (1 - (count(*) - ({distinct})) / count(*)) * 100.0) END"
    scores = {
        "completeness": f"CASE WHEN count(*) = 0 THEN 0.0 ELSE ({cells}) * 100.0 / (count(*) * {k}) END",
        "validity": pct.format(e=f"count_if({validity})"),
        "consistency": pct.format(e=f"count_if({consistency})"),
        "uniqueness": uniq,
        "freshness": fresh_sql,
    }
    group_cols = f"{group}, " if group else ""
    inner = (
        f"SELECT {group_cols}count(*) AS row_count, "
        + ", ".join(f"{_r(v, 2)} AS score_{d}" for d, v in scores.items())
        + f" FROM {table}"
        + (f" GROUP BY {group}" if group else "")
    )
    weights = {"completeness": 0.25, "validity": 0.25, "consistency": 0.20, "uniqueness": 0.15, "freshness": 0.15}
    total = sum(weights.values())
    comp = " + ".join(f"score_{d} * {w}" for d, w in weights.items())
    label = "" if group else f"'{domain}' AS domain, "
    return (
        f"SELECT {label}{group_cols}CAST(row_count AS BIGINT) AS row_count, "
        + ", ".join(f"score_{d}" for d in weights)
        + f", CASE WHEN row_count > 0 THEN {_r(f'({comp}) / {total!r}', 2)} ELSE 0.0 END AS composite_score FROM ({inner})"
    )


def _check_sql(domain: str) -> str:
    cte = _SOURCE_CTES[domain]
    return (_with(cte) + " " if cte else "") + _score_select(domain)


CHECK_SENSOR = _check_sql("sensor")
CHECK_MACHINE_STATES = _check_sql("machine_state")
CHECK_QUALITY = _check_sql("quality")
CHECK_MAINTENANCE = _check_sql("maintenance")
CHECK_ERP = _check_sql("erp")

SCORES_CTES = (
    "scores AS ("
    + " UNION ALL ".join(f"({_score_select(d)})" for d in _SCORE_SPECS)
    + ")"
)
_SCORE_BASE = (SENSOR_SILVER_CTES, MAINT_SILVER_CTES, ERP_SILVER_CTES, SCORES_CTES)

_LONG_SCORES = """
long_scores AS (
    SELECT domain, composite_score, d.dimension,
        CASE d.dimension WHEN 'completeness' THEN score_completeness WHEN 'validity' THEN score_validity
             WHEN 'consistency' THEN score_consistency WHEN 'uniqueness' THEN score_uniqueness
             ELSE score_freshness END AS score
    FROM scores CROSS JOIN (VALUES ('completeness'), ('validity'), ('consistency'), ('uniqueness'), ('freshness')) d(dimension)
)"""

QUALITY_ISSUES = _with(*_SCORE_BASE, _LONG_SCORES) + f"""
, thresholds(dimension, threshold) AS (VALUES ('completeness', 95.0), ('validity', 95.0), ('consistency', 97.0),
                                          ('uniqueness', 99.0), ('freshness', 98.0))
SELECT domain, dimension, score, threshold, gap,
    printf('%s below threshold (%.1f%% < %.1f%%; gap: %s%%)', upper(dimension[1]) || dimension[2:],
           {_r("score", 1)}, threshold, CAST(gap AS VARCHAR)) AS message
FROM (SELECT l.domain, l.dimension, l.score, t.threshold, {_r("t.threshold - l.score", 2)} AS gap
      FROM long_scores l JOIN thresholds t USING (dimension) WHERE l.score < t.threshold)"""

QUALITY_PROFILE = _with(*_SCORE_BASE, _LONG_SCORES) + """
SELECT l.domain, l.dimension, coalesce(l.score, 0.0) AS score, l.composite_score, r.composite_rank
FROM long_scores l JOIN (SELECT domain, CAST(rank() OVER (ORDER BY composite_score) AS INTEGER) AS composite_rank FROM scores) r
  USING (domain)"""

PLATFORM_QUALITY = _with(*_SCORE_BASE) + """
SELECT coalesce(avg(composite_score), 0.0) AS avg_composite, coalesce(avg(composite_score), 0.0) >= 90 AS reliable,
    count(*) AS domains, CAST(count_if(composite_score >= 90) AS BIGINT) AS domains_at_target
FROM scores"""

IQR_CTES = """
iqr_long AS (
    SELECT measure, value FROM sensor_silver UNPIVOT (value FOR measure IN (
        temperature_c, pressure_bar, vibration_mm_s, power_kw, throughput_units_hr))
    WHERE value IS NOT NULL AND NOT isnan(value)
),
iqr_fences AS (
    SELECT measure, q1, q3, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM (SELECT measure, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 FROM iqr_long GROUP BY 1)
)"""

IQR_ANOMALY_COUNTS = _with(SENSOR_SILVER_CTES, IQR_CTES) + """
SELECT f.measure, f.q1, f.q3, f.lower_fence, f.upper_fence,
    CAST(count_if(l.value < f.lower_fence OR l.value > f.upper_fence) AS BIGINT) AS outlier_count
FROM iqr_fences f JOIN iqr_long l USING (measure) GROUP BY ALL"""

OUTLIER_ALERTS = _with(SENSOR_SILVER_CTES, IQR_CTES) + """
SELECT s.ingest_seq, s.line_id, s.timestamp, s.measure, s.value, f.lower_fence, f.upper_fence
FROM (SELECT ingest_seq, line_id, "timestamp", measure, value FROM sensor_silver UNPIVOT (value FOR measure IN (
        temperature_c, pressure_bar, vibration_mm_s, power_kw, throughput_units_hr))) s
JOIN iqr_fences f USING (measure)
WHERE NOT isnan(s.value) AND (s.value < f.lower_fence OR s.value > f.upper_fence)"""


def _rule_rows(domain: str, table: str, rules: list[tuple[str, str]]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{domain}' AS domain, '{rule}' AS rule, CAST(count_if({fail}) AS BIGINT) AS failing_rows, "
        f"count(*) AS total_rows FROM {table}"
        for rule, fail in rules
    )


INVALID_ROW_REPORT = _with(SENSOR_SILVER_CTES, STATES_SILVER_CTES, QUALITY_SILVER_CTES, MAINT_SILVER_CTES, ERP_SILVER_CTES) + " " + " UNION ALL ".join(
    [
        _rule_rows("sensor", "sensor_silver", [("_state_valid", "NOT _state_valid")] + [(f"_{m}_valid", f"NOT _{m}_valid") for m in MEASURES] + [("_is_valid", "NOT _is_valid")]),
        _rule_rows("machine_state", "states_silver", [("_state_valid", "NOT _state_valid"), ("_overlap", "_overlap"), ("_is_valid", "NOT _is_valid")]),
        _rule_rows("quality", "quality_silver", [("_totals_consistent", "NOT _totals_consistent"), ("_fpy_valid", "NOT _fpy_valid"), ("_is_valid", "NOT _is_valid")]),
        _rule_rows("maintenance", "maint_silver", [("_duration_valid", "NOT _duration_valid"), ("_is_valid", "NOT _is_valid")]),
        _rule_rows("erp", "erp_silver", [("_attainment_valid", "NOT _attainment_valid"), ("_is_valid", "NOT _is_valid")]),
    ]
)

DAILY_QUALITY_SCORES = (
    'WITH raw_days AS (SELECT *, CAST("timestamp" AS DATE) AS date FROM sensor_readings '
    'WHERE "timestamp" IS NOT NULL AND line_id IS NOT NULL) '
    + _score_select("sensor", group="line_id, date", source="raw_days")
)


# Time alignment and sequences ---------------------------------------------------------------------

FIRST_ARRIVING_CTES = """
first_arriving AS (
    SELECT * FROM sensor_readings WHERE "timestamp" IS NOT NULL AND line_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY "timestamp", line_id ORDER BY ingest_seq) = 1
)"""

# One state per (line, start): among equal starts the latest arrival wins.
STATE_STARTS_CTES = """
state_starts AS (
    SELECT line_id, event_timestamp, event_id, machine_state FROM machine_states
    WHERE line_id IS NOT NULL AND event_timestamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY line_id, event_timestamp ORDER BY ingest_seq DESC) = 1
)"""

ASOF_STATE_JOIN = _with(STATE_STARTS_CTES) + """
SELECT s.ingest_seq, s.line_id, s.timestamp, m.event_id AS asof_event_id, coalesce(m.machine_state, 'Idle') AS asof_state
FROM sensor_readings s ASOF LEFT JOIN state_starts m ON s.line_id = m.line_id AND s.timestamp >= m.event_timestamp"""

SENSOR_STATE_MISMATCH = _with(FIRST_ARRIVING_CTES, STATE_STARTS_CTES) + f"""
SELECT line_id, count(*) AS readings, CAST(count_if(mismatch) AS BIGINT) AS mismatches,
    {_r("count_if(mismatch) / count(*) * 100", 2)} AS mismatch_pct
FROM (SELECT s.line_id, NOT coalesce(s.machine_state = coalesce(m.machine_state, 'Idle'), false) AS mismatch
      FROM first_arriving s ASOF LEFT JOIN state_starts m ON s.line_id = m.line_id AND s.timestamp >= m.event_timestamp)
GROUP BY line_id"""

MINUTE_GRID = """
WITH minutes AS (
    SELECT DISTINCT line_id, date_trunc('minute', "timestamp") AS minute FROM sensor_readings
    WHERE line_id IS NOT NULL AND "timestamp" IS NOT NULL
),
spans AS (SELECT line_id, min(minute) AS lo, max(minute) AS hi FROM minutes GROUP BY line_id),
grid AS (SELECT line_id, unnest(generate_series(lo, hi, INTERVAL 1 MINUTE)) AS minute FROM spans)
SELECT g.line_id, g.minute, m.minute IS NOT NULL AS has_reading
FROM grid g LEFT JOIN minutes m USING (line_id, minute)"""

STATE_INTERVALS = _with(FIRST_ARRIVING_CTES) + f"""
, marked AS (
    SELECT line_id, "timestamp", machine_state,
        CASE WHEN lag(machine_state) OVER (PARTITION BY line_id ORDER BY "timestamp") IS DISTINCT FROM machine_state
             THEN 1 ELSE 0 END AS is_start
    FROM first_arriving WHERE machine_state IS NOT NULL
),
numbered AS (
    SELECT *, sum(is_start) OVER (PARTITION BY line_id ORDER BY "timestamp" ROWS UNBOUNDED PRECEDING) AS period
    FROM marked
),
periods AS (
    SELECT line_id, period, any_value(machine_state) AS machine_state, min("timestamp") AS start_time,
        max("timestamp") AS last_ts, count(*) AS readings
    FROM numbered GROUP BY line_id, period
)
SELECT line_id, machine_state, start_time,
    coalesce(lead(start_time) OVER (PARTITION BY line_id ORDER BY start_time), last_ts) AS end_time,
    readings,
    {_r("epoch_us(coalesce(lead(start_time) OVER (PARTITION BY line_id ORDER BY start_time), last_ts) - start_time) / 1e6 / 60", 2)} AS duration_min
FROM periods"""

ROLLING_VIBRATION_STATS = _with(FIRST_ARRIVING_CTES) + """
, v AS (SELECT line_id, "timestamp", epoch_us("timestamp") AS us,
               CASE WHEN isnan(vibration_mm_s) THEN NULL ELSE vibration_mm_s END AS vib FROM first_arriving)
SELECT line_id, "timestamp",
    avg(vib) OVER w1 AS vib_mean_1h, stddev_samp(vib) OVER w1 AS vib_std_1h,
    avg(vib) OVER w4 AS vib_mean_4h, stddev_samp(vib) OVER w4 AS vib_std_4h,
    avg(vib) OVER w24 AS vib_mean_24h, stddev_samp(vib) OVER w24 AS vib_std_24h
FROM v
WINDOW w1 AS (PARTITION BY line_id ORDER BY us RANGE BETWEEN 3599999999 PRECEDING AND CURRENT ROW),
       w4 AS (PARTITION BY line_id ORDER BY us RANGE BETWEEN 14399999999 PRECEDING AND CURRENT ROW),
       w24 AS (PARTITION BY line_id ORDER BY us RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW)"""

TIME_SINCE_FAILURE = _with(FIRST_ARRIVING_CTES, MAINT_SILVER_CTES) + """
, stops AS (SELECT DISTINCT line_id, event_timestamp AS t FROM machine_states
            WHERE machine_state = 'Unplanned Downtime' AND line_id IS NOT NULL AND event_timestamp IS NOT NULL),
orders AS (SELECT DISTINCT line_id, start_timestamp AS t FROM maint_silver
           WHERE maintenance_type = 'Corrective' AND line_id IS NOT NULL AND start_timestamp IS NOT NULL),
a AS (SELECT r.line_id, r.timestamp, s.t AS stop_t
      FROM first_arriving r ASOF LEFT JOIN stops s ON r.line_id = s.line_id AND r.timestamp >= s.t),
b AS (SELECT a.*, o.t AS order_t FROM a ASOF LEFT JOIN orders o ON a.line_id = o.line_id AND a.timestamp >= o.t)
SELECT line_id, "timestamp", epoch_us("timestamp" - stop_t) / 1e6 / 3600 AS hours_since_failure,
    epoch_us("timestamp" - order_t) / 1e6 / 86400 AS days_since_corrective
FROM b"""

FAILURE_REPAIRS = _with(STATES_SILVER_CTES, MAINT_SILVER_CTES) + """
, orders AS (
    SELECT * FROM maint_silver WHERE work_order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY work_order_id ORDER BY ingest_seq DESC) = 1
),
stops AS (
    SELECT line_id, event_timestamp, min(event_id) AS event_id FROM states_silver
    WHERE _is_valid AND machine_state = 'Unplanned Downtime' AND event_timestamp IS NOT NULL GROUP BY ALL
)
SELECT o.work_order_id, o.line_id, o.failure_category, s.event_id AS stop_event_id, s.event_timestamp AS stop_start,
    epoch_us(o.start_timestamp - s.event_timestamp) / 3.6e9 AS response_hr,
    CASE WHEN o._duration_valid THEN o.duration_hr END AS repair_hr
FROM orders o ASOF LEFT JOIN stops s ON o.line_id = s.line_id AND o.start_timestamp >= s.event_timestamp
WHERE o.maintenance_type IN ('Corrective', 'Emergency')"""


def _before_midnight(value: str, table: str, where: str) -> str:
    return f"(SELECT {value} FROM {table} x WHERE x.line_id = d.line_id AND {where})"


_VIBRATION = "x.vibration_mm_s IS NOT NULL AND NOT isnan(x.vibration_mm_s) AND x.timestamp < d.t"
FAILURE_FEATURE_TABLE = _with(FIRST_ARRIVING_CTES, STATES_SILVER_CTES, QUALITY_SILVER_CTES, MAINT_SILVER_CTES) + f"""
, d AS (SELECT DISTINCT line_id, CAST("timestamp" AS DATE) AS date,
               CAST(CAST("timestamp" AS DATE) + 1 AS TIMESTAMP) AS t FROM first_arriving)
SELECT line_id, date, {", ".join(
    _before_midnight(f"{fn}(x.vibration_mm_s)", "first_arriving", f"{_VIBRATION} AND x.timestamp >= d.t - INTERVAL {h} HOUR")
    + f" AS vib_{kind}_{h}h" for h in (1, 4, 24) for kind, fn in (("mean", "avg"), ("std", "stddev_samp")))},
    epoch_us(t - {_before_midnight("max(x.event_timestamp)", "machine_states",
        "x.machine_state = 'Unplanned Downtime' AND x.event_timestamp < d.t")}) / 3.6e9 AS hours_since_failure,
    epoch_us(t - {_before_midnight("max(x.start_timestamp)", "maint_silver",
        "x.maintenance_type = 'Corrective' AND x.start_timestamp < d.t")}) / 8.64e10 AS days_since_corrective,
    coalesce({_before_midnight("sum(x.duration_min)", "states_silver",
        "x._is_valid AND x.machine_state = 'Running' AND x.end_timestamp <= d.t")}, 0) / 60 AS running_hours,
    {_before_midnight("sum(x.passed) / nullif(sum(x.total_inspected), 0)", "quality_silver",
        "x._is_valid AND x.date BETWEEN d.date - 6 AND d.date")} AS fpy_7d
FROM d"""

OEE_BY_SHIFT = _with(SENSOR_SILVER_CTES, STATES_SILVER_CTES) + """
, hours AS (
    SELECT line_id, machine_state, event_timestamp, end_timestamp,
        unnest(generate_series(date_trunc('hour', event_timestamp), end_timestamp, INTERVAL 1 HOUR)) AS h
    FROM states_silver WHERE _is_valid AND line_id IS NOT NULL AND end_timestamp > event_timestamp
),
pieces AS (
    SELECT line_id, machine_state, CAST(h AS DATE) AS date,
        CASE WHEN hour(h) BETWEEN 6 AND 13 THEN 'Day' WHEN hour(h) BETWEEN 14 AND 21 THEN 'Evening' ELSE 'Night' END AS shift,
        epoch_us(least(end_timestamp, h + INTERVAL 1 HOUR) - greatest(event_timestamp, h)) / 6e7 AS minutes
    FROM hours WHERE h < end_timestamp
),
shifts AS (
    SELECT line_id, date, shift, coalesce(sum(minutes) FILTER (machine_state = 'Running'), 0) AS run_min,
        coalesce(sum(minutes) FILTER (machine_state = 'Unplanned Downtime'), 0) AS unplanned_min
    FROM pieces GROUP BY ALL
),
speed AS (
    SELECT line_id, date, shift, CASE WHEN avg(throughput_units_hr) > 95 THEN 1 ELSE avg(throughput_units_hr) / 95 END AS performance
    FROM sensor_silver WHERE machine_state = 'Running' GROUP BY ALL
),
rated AS (
    SELECT s.*, CASE WHEN run_min + unplanned_min > 0 THEN run_min / (run_min + unplanned_min) ELSE 1 END AS availability,
        coalesce(performance, 0) AS performance, 0.948 AS quality
    FROM shifts s LEFT JOIN speed USING (line_id, date, shift)
)
SELECT *, availability * performance * quality AS oee FROM rated"""

READING_GAPS = """
WITH g AS (
    SELECT line_id,
        epoch_us("timestamp") - lag(epoch_us("timestamp")) OVER (PARTITION BY line_id ORDER BY ingest_seq) AS gap_us
    FROM sensor_readings WHERE "timestamp" IS NOT NULL AND line_id IS NOT NULL
)
SELECT line_id, count(*) AS readings, max(gap_us) / 1e6 AS max_gap_sec,
    CAST(coalesce(sum(CASE WHEN gap_us < 0 THEN 1 ELSE 0 END), 0) AS BIGINT) AS negative_gaps,
    CAST(coalesce(sum(CASE WHEN gap_us = 0 THEN 1 ELSE 0 END), 0) AS BIGINT) AS zero_gaps
FROM g GROUP BY line_id"""

WATERMARK_CTES = """
watermarked AS (
    SELECT *, max("timestamp") OVER (ORDER BY ingest_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
              - INTERVAL 2 HOURS AS watermark
    FROM sensor_readings WHERE "timestamp" IS NOT NULL
)"""

LATE_SENSOR_ROWS = _with(WATERMARK_CTES) + """
SELECT ingest_seq, line_id, "timestamp", received_at, watermark, epoch_us(watermark - "timestamp") / 1e6 AS lateness_sec
FROM watermarked WHERE "timestamp" < watermark"""

DAILY_PERFORMANCE_STREAM = _with(WATERMARK_CTES) + f"""
, kept AS (
    SELECT * FROM sensor_readings
    QUALIFY row_number() OVER (PARTITION BY "timestamp", line_id ORDER BY ingest_seq) = 1
)
SELECT k.line_id, CAST(k.timestamp AS DATE) AS date, count(*) AS readings, avg(k.throughput_units_hr) AS mean_throughput,
    CASE WHEN {_r("avg(k.throughput_units_hr) / 95.0", 4)} > 1 THEN 1.0 ELSE {_r("avg(k.throughput_units_hr) / 95.0", 4)} END AS performance
FROM kept k JOIN watermarked w USING (ingest_seq)
WHERE k.line_id IS NOT NULL AND k.timestamp IS NOT NULL AND (w.watermark IS NULL OR k.timestamp >= w.watermark)
  AND k.machine_state = 'Running' AND k.throughput_units_hr IS NOT NULL AND NOT isnan(k.throughput_units_hr)
GROUP BY ALL"""

INSPECTION_STREAM_KPIS = QUALITY_KPIS_DAILY

SENSOR_STREAM_SILVER = _with(SENSOR_SILVER_CTES) + f"""
SELECT ingest_seq, "timestamp", line_id, machine_state, {", ".join(MEASURES)}, is_anomaly_flag, received_at,
    _state_valid, {", ".join(f"_{m}_valid" for m in MEASURES)},
    ("timestamp" IS NOT NULL AND line_id IS NOT NULL AND _state_valid AND {" AND ".join(f"_{m}_valid" for m in MEASURES)}) AS _is_valid
FROM sensor_flagged"""

_BUSINESS = ['"timestamp"', "line_id", "machine_state", *MEASURES, "is_anomaly_flag"]

LOAD_CHANGE_DETECTION = f"""
WITH earlier AS (SELECT * FROM sensor_readings WHERE received_at < TIMESTAMP '2026-01-01 00:00:00'),
later AS (
    SELECT * FROM sensor_readings WHERE received_at >= TIMESTAMP '2026-01-01 00:00:00'
    QUALIFY row_number() OVER (PARTITION BY {", ".join(_BUSINESS)} ORDER BY ingest_seq) = 1
)
SELECT l.ingest_seq, l.timestamp, l.line_id,
    CASE WHEN EXISTS (SELECT 1 FROM earlier e WHERE e.timestamp IS NOT DISTINCT FROM l.timestamp
                      AND e.line_id IS NOT DISTINCT FROM l.line_id) THEN 'changed' ELSE 'new' END AS change_kind
FROM later l
WHERE NOT EXISTS (SELECT 1 FROM earlier e WHERE {" AND ".join(f"e.{c} IS NOT DISTINCT FROM l.{c}" for c in _BUSINESS)})"""

WORK_ORDER_CURRENT = """
SELECT * EXCLUDE (rn) FROM (
    SELECT *, count(*) OVER (PARTITION BY work_order_id) AS versions,
        row_number() OVER (PARTITION BY work_order_id ORDER BY ingest_seq DESC) AS rn
    FROM maintenance_records WHERE work_order_id IS NOT NULL)
WHERE rn = 1"""

BRONZE_APPEND_BATCHES = """
SELECT ingest_seq, CAST(received_at AS DATE) AS batch_date, * EXCLUDE (ingest_seq) FROM sensor_readings"""

SILVER_BUILD = _with(SENSOR_SILVER_CTES, STATES_SILVER_CTES, QUALITY_SILVER_CTES, MAINT_SILVER_CTES, ERP_SILVER_CTES) + " " + " UNION ALL ".join(
    f"SELECT '{d}' AS domain, count(*) AS row_count, CAST(count_if(_is_valid) AS BIGINT) AS valid_count, "
    f"CAST(count_if(NOT _is_valid) AS BIGINT) AS invalid_count FROM {t}"
    for d, t in [("sensor", "sensor_silver"), ("machine_state", "states_silver"), ("quality", "quality_silver"),
                 ("maintenance", "maint_silver"), ("erp", "erp_silver")]
)

_GOLD_TABLES = [("oee_daily", "oee"), ("reliability_kpis", "reliability"), ("quality_kpis_daily", "quality_daily"),
                ("maintenance_summary", "maint_summary"), ("production_attainment", "attainment_weekly")]
_GOLD_ALL = (*_OEE_ALL, _reliability(True), QUALITY_SILVER_CTES, QUALITY_DAILY_CTES, MAINT_SILVER_CTES, MAINT_SUMMARY_CTES,
             ERP_SILVER_CTES, ATTAINMENT_CTES)

GOLD_BUILD = _with(*_GOLD_ALL) + " " + " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {t}" for name, t in _GOLD_TABLES
)
EXPORT_GOLD_CSV = GOLD_BUILD

MEDALLION_REFRESH = _with(*_GOLD_ALL) + " " + " UNION ALL ".join(
    [
        f"SELECT 'bronze' AS layer, '{d}' AS table_name, count(*) AS row_count, count(*) AS valid_count FROM {t}"
        for d, t in [("sensor", "sensor_readings"), ("machine_state", "machine_states"), ("quality", "quality_inspections"),
                     ("maintenance", "maintenance_records"), ("erp", "erp_production_orders")]
    ]
    + [
        f"SELECT 'silver', '{d}', count(*), CAST(count_if(_is_valid) AS BIGINT) FROM {t}"
        for d, t in [("sensor", "sensor_silver"), ("machine_state", "states_silver"), ("quality", "quality_silver"),
                     ("maintenance", "maint_silver"), ("erp", "erp_silver")]
    ]
    + [f"SELECT 'gold', '{name}', count(*), count(*) FROM {t}" for name, t in _GOLD_TABLES]
)
LAYER_MANIFEST = MEDALLION_REFRESH

# The same statement over the first load and over all readings.
_FIRST_LOAD = "(SELECT * FROM sensor_readings WHERE received_at < TIMESTAMP '2026-01-01')"
GOLD_LATE_REFRESH = f"""
SELECT line_id, date, f.performance AS first_performance, f.oee AS first_oee, a.performance, a.oee
FROM ({OEE_DAILY.replace("FROM sensor_readings", f"FROM {_FIRST_LOAD}")}) f JOIN ({OEE_DAILY}) a USING (line_id, date)"""


# Work orders, downtime subtotals and extremes ------------------------------------------------------

WORK_ORDER_STATES = _with(STATES_SILVER_CTES, MAINT_SILVER_CTES) + """
, orders AS (
    SELECT * FROM maint_silver WHERE work_order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY work_order_id ORDER BY ingest_seq DESC) = 1
)
SELECT work_order_id, s.ingest_seq AS state_seq, event_id, o.line_id, maintenance_type, machine_state,
    greatest(start_timestamp, event_timestamp) AS overlap_start,
    epoch_us(least(o.end_timestamp, s.end_timestamp)) / 6e7 - epoch_us(greatest(start_timestamp, event_timestamp)) / 6e7 AS overlap_min
FROM orders o JOIN states_silver s ON o.line_id = s.line_id AND s._is_valid
    AND o.end_timestamp > start_timestamp AND s.end_timestamp > event_timestamp
    AND start_timestamp < s.end_timestamp AND event_timestamp < o.end_timestamp"""

DOWNTIME_CUBE = """
WITH periods AS (
    SELECT line_id, machine_state,
        CASE WHEN event_timestamp IS NULL THEN NULL WHEN hour(event_timestamp) BETWEEN 6 AND 13 THEN 'Day'
             WHEN hour(event_timestamp) BETWEEN 14 AND 21 THEN 'Evening' ELSE 'Night' END AS shift,
        CAST(date_trunc('week', event_timestamp) AS DATE) AS week_start,
        CASE WHEN isnan(duration_min) THEN 0 ELSE coalesce(duration_min, 0) END AS minutes
    FROM machine_states WHERE machine_state IN ('Idle', 'Planned Downtime', 'Unplanned Downtime', 'Maintenance Mode')
)
SELECT concat_ws(',', CASE WHEN grouping(line_id) = 0 THEN 'line_id' END, CASE WHEN grouping(machine_state) = 0 THEN 'machine_state' END,
        CASE WHEN grouping(shift) = 0 THEN 'shift' END, CASE WHEN grouping(week_start) = 0 THEN 'week_start' END) AS grouped_by,
    line_id, machine_state, shift, week_start, count(*) AS periods, sum(minutes) AS downtime_min
FROM periods GROUP BY CUBE (line_id, machine_state, shift, week_start)"""

WORST_VIBRATION = _with(SENSOR_SILVER_CTES) + """
SELECT line_id, CAST(date_trunc('week', "timestamp") AS DATE) AS week_start,
    CAST(row_number() OVER (PARTITION BY line_id, date_trunc('week', "timestamp") ORDER BY vibration_mm_s DESC, "timestamp") AS INTEGER) AS rank,
    ingest_seq, "timestamp", machine_state, vibration_mm_s
FROM sensor_silver WHERE _vibration_mm_s_valid AND line_id IS NOT NULL AND "timestamp" IS NOT NULL
QUALIFY rank <= 10"""


# Live tables after all input -------------------------------------------------------------------------

FAULT_BURSTS = f"""
WITH faults AS (
    SELECT line_id, "timestamp" AS t, {", ".join(f"bool_or(coalesce(NOT isnan({m}) AND {m} NOT BETWEEN {lo} AND {hi}, false)) AS f_{m}" for m, (lo, hi) in MEASURE_RANGES.items())}
    FROM sensor_readings WHERE line_id IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY ALL
),
marked AS (
    SELECT *, coalesce(t - lag(t) OVER w > INTERVAL 4 HOURS, true) AS first FROM faults
    WHERE {" OR ".join(f"f_{m}" for m in MEASURES)} WINDOW w AS (PARTITION BY line_id ORDER BY t)
),
numbered AS (SELECT *, count(*) FILTER (first) OVER (PARTITION BY line_id ORDER BY t) AS burst FROM marked)
SELECT line_id, min(t) AS burst_start, max(t) AS burst_end, count(*) AS fault_times,
    {" + ".join(f"CAST(bool_or(f_{m}) AS BIGINT)" for m in MEASURES)} AS measures
FROM numbered GROUP BY line_id, burst"""

RECENT_STOPS = """
WITH stops AS (
    SELECT DISTINCT event_id, line_id, event_timestamp FROM machine_states
    WHERE machine_state = 'Unplanned Downtime' AND line_id IS NOT NULL AND event_timestamp IS NOT NULL
),
windows AS (
    SELECT line_id, date_trunc('hour', event_timestamp) - h * INTERVAL 1 HOUR AS window_start FROM stops, range(4) r(h)
)
SELECT line_id, window_start, window_start + INTERVAL 4 HOURS AS window_end, count(*) AS stops FROM windows GROUP BY ALL"""

INSPECTION_STATE_LIVE = """
WITH pairs AS (
    SELECT i.ingest_seq, inspection_id, i.line_id, "timestamp", event_id, machine_state, event_timestamp
    FROM quality_inspections i LEFT JOIN machine_states s ON i.line_id = s.line_id AND event_timestamp <= "timestamp"
    QUALIFY row_number() OVER (PARTITION BY i.ingest_seq ORDER BY event_timestamp DESC NULLS LAST, s.ingest_seq DESC) = 1
)
SELECT ingest_seq, inspection_id, line_id, "timestamp", event_id, machine_state,
    (epoch_us("timestamp") - epoch_us(event_timestamp)) / 6e7 AS minutes_in_state FROM pairs"""
