"""Publish tables: each run writes new files, and a log names the newest of every table.

Readers find a table by its name, such as ``gold/oee_daily``. A later run takes its
place as a whole, while frames that read the earlier files stay usable until the
shared folder's retention rule removes them.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.session import new_run_dir, shared_dir
from linewise.sources.layers import read_table, read_table_or_empty, write_table

LOG_SCHEMA = "name string, path string, published_at long"


def _log_path(spark: SparkSession) -> str:
    return f"{shared_dir(spark)}/linewise/published"


def announce(spark: SparkSession, paths: Mapping[str, str]) -> None:
    """Make the written tables the current ones of their names, all at once.

    Every entry has a folder of its own: jobs that append to one folder at the same time
    remove each other's unfinished files.
    """
    if paths:
        now = time.time_ns()
        rows = spark.createDataFrame([(name, path, now) for name, path in paths.items()], LOG_SCHEMA)
        rows.coalesce(1).write.parquet(f"{_log_path(spark)}/{now}-{uuid.uuid4().hex}")


def current_table(spark: SparkSession, name: str) -> DataFrame:
    """The newest published table called ``name``; :class:`LookupError` if there is none."""
    schema = spark.createDataFrame([], LOG_SCHEMA).schema
    log = read_table_or_empty(spark, _log_path(spark), schema, nested=True).where(F.col("name") == name)
    path = log.agg(F.max_by("path", "published_at")).first()[0]
    if path is None:
        raise LookupError(f"no table {name} has been published")
    return read_table(spark, path)


def publish(
    spark: SparkSession, df: DataFrame, layer: str, table: str, *, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` as the current ``layer/table`` and return the table read back.

    Reading back the written table cuts the lineage: consumers scan Parquet
    instead of recomputing the windows and shuffles that produced it.
    """
    path = f"{new_run_dir(spark, layer)}/{table}"
    write_table(df, path, partition_by=partition_by)
    announce(spark, {f"{layer}/{table}": path})
    return read_table(spark, path, df.columns)
