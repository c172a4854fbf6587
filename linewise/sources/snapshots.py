"""Versioned Parquet tables: each commit writes a whole new version as one partition.

A version is written with dynamic partition overwrite, so re-writing the same
version (a replayed batch) replaces it instead of adding rows, and a job that
stops mid-write leaves no partial version visible (Spark commits a partition's
files only when the job succeeds). Readers take the greatest version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

VERSION = "version"


def write_version(df: DataFrame, table_dir: str, version: int) -> None:
    (
        df.withColumn(VERSION, F.lit(version).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(VERSION)
        .parquet(table_dir)
    )


def latest_version(spark: SparkSession, table_dir: str, *, before: int | None = None) -> int | None:
    """The greatest committed version (below ``before`` when given), or None."""
    try:
        versions = spark.read.parquet(table_dir).select(VERSION)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise
    if before is not None:
        versions = versions.where(F.col(VERSION) < before)
    row = versions.agg(F.max(VERSION)).first()
    return None if row is None else row[0]


def read_version(spark: SparkSession, table_dir: str, version: int, columns: list[str] | None = None) -> DataFrame:
    df = spark.read.parquet(table_dir).where(F.col(VERSION) == version).drop(VERSION)
    return df.select(*columns) if columns else df
