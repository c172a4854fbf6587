"""Shared inputs of the query functions: raw feeds and their silver and gold derivations."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from linewise.operators import gold, reports, silver
from linewise.sources.raw import read_feed

CLOCK_CONF = "linewise.clock"


def clock(spark: SparkSession) -> dt.datetime:
    """Load / assessment time: the session's ``linewise.clock`` if set, else now (UTC, naive)."""
    value = spark.conf.get(CLOCK_CONF, None)
    if value:
        return dt.datetime.fromisoformat(value)
    return dt.datetime.now(dt.UTC).replace(tzinfo=None, microsecond=0)


def raw(spark: SparkSession, root: str, domain: str) -> DataFrame:
    return read_feed(spark, root, domain)


def silver_of(spark: SparkSession, root: str, domain: str) -> DataFrame:
    return silver.CLEANERS[domain](raw(spark, root, domain))


def throughput(spark: SparkSession, root: str) -> DataFrame:
    return silver.clean_throughput(raw(spark, root, "sensor"))


def oee(spark: SparkSession, root: str) -> DataFrame:
    return oee_of(raw(spark, root, "sensor"), raw(spark, root, "machine_state"))


def oee_of(readings: DataFrame, states: DataFrame) -> DataFrame:
    """Daily OEE from raw readings and raw state periods."""
    return gold.oee_daily(
        gold.daily_availability(silver.clean_machine_states(states)),
        gold.daily_performance(silver.clean_throughput(readings)),
    )


def weekly_attainment(spark: SparkSession, root: str) -> DataFrame:
    return gold.production_attainment(silver_of(spark, root, "erp"))


def quality_daily(spark: SparkSession, root: str) -> DataFrame:
    return gold.quality_kpis_daily(silver_of(spark, root, "quality"))


def reliability(spark: SparkSession, root: str) -> DataFrame:
    return gold.reliability_kpis(silver_of(spark, root, "machine_state"))


def maintenance(spark: SparkSession, root: str) -> DataFrame:
    return gold.maintenance_summary(silver_of(spark, root, "maintenance"))


def downtime(spark: SparkSession, root: str) -> DataFrame:
    return reports.downtime_breakdown(silver_of(spark, root, "machine_state"))
