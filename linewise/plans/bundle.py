"""The KPI bundle of one batch run, as DataFrames and as temporary views for SQL users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from linewise.operators import gold, quality, reports, silver
from linewise.plans import inputs
from linewise.session import new_run_dir
from linewise.sources.layers import count_rows, read_table, write_table
from linewise.sources.raw import read_feeds
from linewise.sources.schemas import RAW_SCHEMAS


def kpi_bundle(spark: SparkSession, run_dir: str, *, register_views: bool = True) -> dict[str, DataFrame]:
    """Seven tables of a run written by :func:`linewise.plans.batch.run_medallion`.

    ``reliability`` is the gold table; ``downtime`` comes from the silver state
    periods (valid or not). With ``register_views`` each table is also a
    temporary view named ``linewise_<name>``.
    """
    tables = {
        "reliability": read_table(spark, f"{run_dir}/gold/reliability_kpis"),
        "oee_daily": read_table(spark, f"{run_dir}/gold/oee_daily"),
        "quality_daily": read_table(spark, f"{run_dir}/gold/quality_kpis_daily"),
        "maintenance": read_table(spark, f"{run_dir}/gold/maintenance_summary"),
        "production": read_table(spark, f"{run_dir}/gold/production_attainment"),
        "downtime": reports.downtime_breakdown(read_table(spark, f"{run_dir}/silver/machine_state")),
    }
    try:
        tables["quality_scores"] = read_table(spark, f"{run_dir}/gold/quality_scores")
    except Exception as exc:  # the scores are written by the quality assessment, not every run
        if "PATH_NOT_FOUND" not in str(exc):
            raise
    if register_views:
        for name, df in tables.items():
            df.createOrReplaceTempView(f"linewise_{name}")
    return tables


def reliability_or_fallback(spark: SparkSession, run_dir: str) -> DataFrame:
    """The gold reliability table if written, else reliability over all silver periods (no validity filter)."""
    try:
        return read_table(spark, f"{run_dir}/gold/reliability_kpis")
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return gold.reliability_kpis(read_table(spark, f"{run_dir}/silver/machine_state"), valid_only=False)


def kpi_views(spark: SparkSession, root: str) -> DataFrame:
    """Compute the KPI tables from the feeds under ``root`` and register each as a temporary view.

    The views are ``reliability``, ``oee_daily``, ``quality_daily``, ``maintenance``,
    ``production``, ``downtime`` and ``quality_scores``. They read written tables, so they
    stay usable after the run; a later run replaces them. An absent feed leaves its KPI
    tables empty, while the quality scores cover the domains present. Returns each view's
    name and number of rows.
    """
    feeds = read_feeds(spark, root)
    tables = {d: silver.CLEANERS[d](feeds.get(d, spark.createDataFrame([], schema))) for d, schema in RAW_SCHEMAS.items()}
    # OEE needs both of its feeds; without any feed no domain has a score.
    oee = gold.oee_daily(gold.daily_availability(tables["machine_state"]), gold.daily_performance(tables["sensor"]))
    scores = quality.quality_scores({d: tables[d] for d in feeds or tables}, inputs.clock(spark))
    views = {
        "reliability": gold.reliability_kpis(tables["machine_state"]),
        "oee_daily": oee if {"sensor", "machine_state"} <= feeds.keys() else oee.where("false"),
        "quality_daily": gold.quality_kpis_daily(tables["quality"]),
        "maintenance": gold.maintenance_summary(tables["maintenance"]),
        "production": gold.production_attainment(tables["erp"]),
        "downtime": reports.downtime_breakdown(tables["machine_state"]),
        "quality_scores": scores if feeds else scores.where("false"),
    }
    run = new_run_dir(spark, "kpi_views")
    counts = None
    for name, df in views.items():
        write_table(df, f"{run}/{name}")
        table = read_table(spark, f"{run}/{name}")
        table.createOrReplaceTempView(name)
        own = count_rows(table, view_name=name).select("view_name", F.col("row_count").cast("long").alias("row_count"))
        counts = own if counts is None else counts.unionByName(own)
    return counts
