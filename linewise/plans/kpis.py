"""Silver tables, gold KPIs and KPI rollups, each as a query over a folder of raw feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linewise.operators import failures, gold, reports, silver
from linewise.plans import inputs
from linewise.plans.publish import publish

# Silver -----------------------------------------------------------------------------------------


def clean_sensor(spark: SparkSession, root: str) -> DataFrame:
    """Silver sensor table (deduplicated, flagged, imputed), written partitioned by date."""
    df = silver.clean_sensor(inputs.raw(spark, root, "sensor"))
    return publish(spark, df, "silver", "sensor", partition_by=["date"])


def clean_machine_states(spark: SparkSession, root: str) -> DataFrame:
    """Silver state periods with state and overlap flags."""
    return publish(spark, inputs.silver_of(spark, root, "machine_state"), "silver", "machine_state")


def clean_quality(spark: SparkSession, root: str) -> DataFrame:
    """Silver inspections with consistency flags, date and ISO week."""
    return publish(spark, inputs.silver_of(spark, root, "quality"), "silver", "quality")


def clean_maintenance(spark: SparkSession, root: str) -> DataFrame:
    """Silver work orders with parsed times and a duration flag."""
    return publish(spark, inputs.silver_of(spark, root, "maintenance"), "silver", "maintenance")


def clean_erp(spark: SparkSession, root: str) -> DataFrame:
    """Silver production orders with a parsed date and an attainment flag."""
    return publish(spark, inputs.silver_of(spark, root, "erp"), "silver", "erp")


def dedup_keep_first(spark: SparkSession, root: str) -> DataFrame:
    """First-arriving sensor reading per (timestamp, line_id) and the removed-row count."""
    return silver.dedup_keep_first(inputs.raw(spark, root, "sensor"))


def impute_ffill_median(spark: SparkSession, root: str) -> DataFrame:
    """Sensor measures filled per line: last earlier value, else the line's median."""
    from pyspark.sql import functions as F

    from linewise import config

    readings = inputs.raw(spark, root, "sensor").select("ingest_seq", "line_id", "timestamp", *config.MEASURES)
    filled = silver.impute_first_arriving(readings)
    return filled.where(F.col("timestamp").isNotNull() & F.col("line_id").isNotNull()).select(
        "ingest_seq", "line_id", "timestamp", *config.MEASURES
    )


# Gold -------------------------------------------------------------------------------------------


def daily_availability(spark: SparkSession, root: str) -> DataFrame:
    return gold.daily_availability(inputs.silver_of(spark, root, "machine_state"))


def daily_performance(spark: SparkSession, root: str) -> DataFrame:
    return gold.daily_performance(inputs.throughput(spark, root))


def shift_performance(spark: SparkSession, root: str) -> DataFrame:
    """Running throughput and performance per line, day and shift."""
    return gold.shift_performance(inputs.throughput(spark, root))


def oee_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily OEE per line, published as the gold ``oee_daily`` table."""
    return publish(spark, inputs.oee(spark, root), "gold", "oee_daily")


def oee_by_shift(spark: SparkSession, root: str) -> DataFrame:
    """OEE per line, day and shift, with state periods cut where shifts change."""
    return gold.oee_by_shift(inputs.silver_of(spark, root, "machine_state"), inputs.throughput(spark, root))


def failure_repairs(spark: SparkSession, root: str) -> DataFrame:
    """Repair and response hours per corrective or emergency work order."""
    return failures.failure_repairs(
        inputs.silver_of(spark, root, "maintenance"), inputs.silver_of(spark, root, "machine_state")
    )


def failure_feature_table(spark: SparkSession, root: str) -> DataFrame:
    """Features per line and day for predicting failures, published as gold ``failure_features``."""
    features = failures.failure_features(
        inputs.raw(spark, root, "sensor"),
        *[inputs.silver_of(spark, root, domain) for domain in ("machine_state", "maintenance", "quality")],
    )
    return publish(spark, features, "gold", "failure_features")


def reliability_kpis(spark: SparkSession, root: str) -> DataFrame:
    """MTBF, MTTR and availability per line, published as gold ``reliability_kpis``."""
    return publish(spark, inputs.reliability(spark, root), "gold", "reliability_kpis")


def quality_kpis_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily inspection KPIs per line, published as gold ``quality_kpis``."""
    return publish(spark, inputs.quality_daily(spark, root), "gold", "quality_kpis_daily")


def maintenance_summary(spark: SparkSession, root: str) -> DataFrame:
    """Work orders per line and type, published as gold ``maintenance_summary``."""
    return publish(spark, inputs.maintenance(spark, root), "gold", "maintenance_summary")


def production_attainment(spark: SparkSession, root: str) -> DataFrame:
    """Weekly attainment per line, published as gold ``production_attainment``."""
    return publish(spark, inputs.weekly_attainment(spark, root), "gold", "production_attainment")


def production_attainment_iso(spark: SparkSession, root: str) -> DataFrame:
    return gold.production_attainment(inputs.silver_of(spark, root, "erp"), iso_year=True)


def daily_attainment(spark: SparkSession, root: str) -> DataFrame:
    return gold.daily_attainment(inputs.silver_of(spark, root, "erp"))


def weekly_reliability(spark: SparkSession, root: str) -> DataFrame:
    """MTBF, MTTR and availability per line and ISO week, to show reliability trends."""
    return gold.weekly_reliability(inputs.silver_of(spark, root, "machine_state"))


def reliability_from_silver(spark: SparkSession, root: str) -> DataFrame:
    return gold.reliability_kpis(inputs.silver_of(spark, root, "machine_state"), valid_only=False)


# Rollups ----------------------------------------------------------------------------------------


def oee_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.oee_summary(inputs.oee(spark, root))


def oee_by_line(spark: SparkSession, root: str) -> DataFrame:
    return reports.oee_by_line(inputs.oee(spark, root))


def quality_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.quality_summary(inputs.quality_daily(spark, root))


def corrective_vs_preventive(spark: SparkSession, root: str) -> DataFrame:
    return reports.corrective_vs_preventive(inputs.maintenance(spark, root))


def production_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.production_summary(inputs.weekly_attainment(spark, root))


def downtime_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return inputs.downtime(spark, root)


def downtime_by_category(spark: SparkSession, root: str) -> DataFrame:
    return reports.downtime_by_category(inputs.downtime(spark, root))


def maintenance_mix(spark: SparkSession, root: str) -> DataFrame:
    return reports.maintenance_mix(inputs.maintenance(spark, root))


def operations_overview(spark: SparkSession, root: str) -> DataFrame:
    return reports.operations_overview(inputs.oee(spark, root), inputs.weekly_attainment(spark, root))


def reliability_overview(spark: SparkSession, root: str) -> DataFrame:
    return reports.reliability_overview(inputs.reliability(spark, root))


def kpi_trends(spark: SparkSession, root: str) -> DataFrame:
    return reports.kpi_trends(inputs.oee(spark, root), inputs.weekly_attainment(spark, root))


def line_scorecard(spark: SparkSession, root: str) -> DataFrame:
    return reports.line_scorecard(
        reports.oee_summary(inputs.oee(spark, root)),
        inputs.reliability(spark, root),
        reports.quality_summary(inputs.quality_daily(spark, root)),
        reports.production_summary(inputs.weekly_attainment(spark, root)),
    )


def throughput_trend(spark: SparkSession, root: str) -> DataFrame:
    return reports.throughput_trend(gold.daily_performance(inputs.throughput(spark, root)))


def rolling_fpy_7d(spark: SparkSession, root: str) -> DataFrame:
    return reports.rolling_fpy_7d(inputs.quality_daily(spark, root))


def fpy_by_shift(spark: SparkSession, root: str) -> DataFrame:
    return reports.fpy_by_shift(inputs.silver_of(spark, root, "quality"))


def rework_scrap_ratio(spark: SparkSession, root: str) -> DataFrame:
    return reports.rework_scrap_ratio(inputs.silver_of(spark, root, "quality"))


def defect_trends(spark: SparkSession, root: str) -> DataFrame:
    return reports.defect_trends(inputs.silver_of(spark, root, "quality"))


def failure_category_distribution(spark: SparkSession, root: str) -> DataFrame:
    return reports.failure_category_distribution(inputs.silver_of(spark, root, "maintenance"))


def oee_measured_quality(spark: SparkSession, root: str) -> DataFrame:
    return reports.oee_measured_quality(inputs.oee(spark, root), inputs.quality_daily(spark, root))


def cumulative_running_hours(spark: SparkSession, root: str) -> DataFrame:
    return reports.cumulative_running_hours(inputs.silver_of(spark, root, "machine_state"))


def nested_overlaps(spark: SparkSession, root: str) -> DataFrame:
    return reports.nested_overlaps(inputs.raw(spark, root, "machine_state"))


def derive_rates(spark: SparkSession, root: str) -> DataFrame:
    return reports.derive_rates(inputs.raw(spark, root, "quality"), inputs.raw(spark, root, "erp"))
