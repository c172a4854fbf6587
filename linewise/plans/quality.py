"""Data-quality queries: per-domain scores, the quality_scores table, issues and outliers."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from linewise import config
from linewise.operators import quality, reports, silver
from linewise.plans import inputs
from linewise.plans.publish import publish
from linewise.session import materialize, new_run_dir
from linewise.sources.layers import read_table, write_table
from linewise.sources.raw import read_feeds

log = logging.getLogger(__name__)


def _check(domain: str):
    def run(spark: SparkSession, root: str) -> DataFrame:
        return quality.check_domain(inputs.silver_of(spark, root, domain), domain)

    run.__name__ = f"check_{domain}"
    run.__doc__ = f"Five-dimension quality scores of the silver {domain} table."
    return run


check_sensor = _check("sensor")
check_machine_states = _check("machine_state")
check_quality = _check("quality")
check_maintenance = _check("maintenance")
check_erp = _check("erp")


def silver_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Silver tables of every feed present under ``root``."""
    return silver.build_silver(read_feeds(spark, root))


def scores(spark: SparkSession, root: str) -> DataFrame:
    return quality.quality_scores(silver_tables(spark, root), inputs.clock(spark))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """The quality_scores gold table, published in place of the one before."""
    return publish(spark, scores(spark, root), "gold", "quality_scores")


def quality_assessment(spark: SparkSession, root: str) -> DataFrame:
    """Score every silver domain, compute issues and outliers, publish only the scores."""
    tables = silver_tables(spark, root)
    if "sensor" in tables:
        # Scores and fences both read the filled readings.
        tables["sensor"] = materialize(tables["sensor"].select(*quality.RULES["sensor"].required))
    table = quality.quality_scores(tables, inputs.clock(spark))
    published = publish(spark, table, "gold", "quality_scores")
    # Issues (at most one per domain and dimension) and outlier counts (one per
    # measure) are reported in the log but not written.
    for row in quality.quality_issues(published).collect():
        log.warning("%s: %s", row["domain"], row["message"])
    if "sensor" in tables:
        for row in quality.iqr_anomaly_counts(tables["sensor"]).collect():
            log.info("%s: %d values outside the IQR fences", row["measure"], row["outlier_count"])
    return published


def quality_issues(spark: SparkSession, root: str) -> DataFrame:
    return quality.quality_issues(scores(spark, root))


def quality_profile(spark: SparkSession, root: str) -> DataFrame:
    return quality.quality_profile(scores(spark, root))


def platform_quality(spark: SparkSession, root: str) -> DataFrame:
    return quality.platform_quality(scores(spark, root))


def iqr_anomaly_counts(spark: SparkSession, root: str) -> DataFrame:
    return quality.iqr_anomaly_counts(silver.clean_sensor(inputs.raw(spark, root, "sensor"), config.MEASURES))


def outlier_alerts(spark: SparkSession, root: str) -> DataFrame:
    # The silver rows feed both the fences and the alert scan.
    sensor = materialize(silver.clean_sensor(inputs.raw(spark, root, "sensor"), ["ingest_seq", "line_id", "timestamp", *config.MEASURES]))
    return quality.outlier_alerts(sensor, quality.iqr_fences(sensor))


def daily_quality_scores(spark: SparkSession, root: str) -> DataFrame:
    return quality.daily_sensor_scores(inputs.raw(spark, root, "sensor"))


def invalid_row_report(spark: SparkSession, root: str) -> DataFrame:
    """Failing rows per domain and rule; the invalid rows go to a quarantine table per domain."""
    tables = silver_tables(spark, root)
    run = new_run_dir(spark, "quarantine")
    for domain, df in tables.items():
        write_table(reports.invalid_rows(df), f"{run}/{domain}")
    return reports.invalid_row_report(tables)


def quarantined(spark: SparkSession, run_dir: str, domain: str) -> DataFrame:
    """Read one domain's quarantine table back."""
    return read_table(spark, f"{run_dir}/{domain}")

