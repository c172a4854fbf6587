"""Start from feeds that arrive as CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linewise.functions import without_nan
from linewise.sources.raw import read_feeds_csv
from linewise.sources.schemas import RAW_SCHEMAS

# Work orders bring their times as text, under names that state periods use for real times.
RENAMED = {"maintenance": {"start_timestamp": "order_start", "end_timestamp": "order_end"}}


def ingest_csv(spark: SparkSession, root: str) -> DataFrame:
    """Every row of the CSV feeds under ``root`` in one table with the columns of all feeds.

    ``domain`` tells the feed; columns that it lacks are NULL, and so are empty text and
    NaN. Absent feeds are skipped. A wrong header or a value that does not fit its
    declared type fails the job.
    """
    rows = [("domain", T.StringType())]
    for domain, schema in RAW_SCHEMAS.items():
        rows += [(RENAMED.get(domain, {}).get(f.name, f.name), f.dataType) for f in schema]
    columns = T.StructType([T.StructField(name, kind) for name, kind in dict(rows).items()])
    table = spark.createDataFrame([], columns)
    for domain, feed in read_feeds_csv(spark, root).items():
        doubles = {f.name: without_nan(f.name) for f in feed.schema if f.dataType == T.DoubleType()}
        feed = feed.withColumns(doubles).withColumnsRenamed(RENAMED.get(domain, {})).withColumn("domain", F.lit(domain))
        table = table.unionByName(feed, allowMissingColumns=True)
    return table
