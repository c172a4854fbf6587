"""Layer tables on shared storage: Parquet tables, header-CSV exports and JSON manifests."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

# Strict reading of header CSV: quotes are doubled, text may hold line breaks, a wrong
# header, a row of the wrong length or a value that does not fit fails the job. Values are
# checked in the columns that a query uses.
CSV_READ = {
    "header": True, "enforceSchema": False, "mode": "FAILFAST", "columnPruning": False,
    "nullValue": "", "escape": '"', "multiLine": True, "lineSep": "\n",
}
# Text may hold line breaks, so a CSV file can't be split and one task reads it whole.
CSV_FILE_ROWS = 100_000
# Partitions that a task writes side by side. Without this Spark sorts all rows of a task by
# partition first, which spills to disk once a task reads some millions of rows.
OPEN_PARTITIONS = 200
OPEN_PARTITIONS_CONF = "spark.sql.maxConcurrentOutputFileWriters"


@contextmanager
def _partitions_side_by_side(spark: SparkSession) -> Iterator[None]:
    """Let tasks write up to ``OPEN_PARTITIONS`` partitions without sorting; rows of further ones are sorted."""
    before = spark.conf.get(OPEN_PARTITIONS_CONF)
    spark.conf.set(OPEN_PARTITIONS_CONF, OPEN_PARTITIONS)
    try:
        yield
    finally:
        spark.conf.set(OPEN_PARTITIONS_CONF, before)


def write_table(df: DataFrame, path: str, *, partition_by: Sequence[str] = (), mode: str = "overwrite") -> None:
    """Write ``df`` as a Parquet table, replacing what is at ``path`` by default."""
    writer = df.write.mode(mode).option("compression", "zstd")
    if not partition_by:
        writer.parquet(path)
    else:
        with _partitions_side_by_side(df.sparkSession):
            writer.partitionBy(*partition_by).parquet(path)
        try:
            df.sparkSession.read.parquet(path)
        except AnalysisException as exc:
            if "UNABLE_TO_INFER_SCHEMA" not in str(exc):
                raise
            # An empty partitioned table has no file that tells its columns.
            df.limit(0).write.mode("overwrite").parquet(path)


def read_table(spark: SparkSession, path: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read a Parquet table; ``columns`` restores the column order of a partitioned table."""
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df


def read_table_or_empty(spark: SparkSession, path: str, schema: T.StructType, *, nested: bool = False) -> DataFrame:
    """Read a table, or an empty frame of ``schema`` when nothing was written there.

    With ``nested``, files in all folders below ``path`` belong to the table.
    """
    try:
        return spark.read.schema(schema).option("recursiveFileLookup", nested).parquet(path)
    except Exception as exc:  # absent path
        if "PATH_NOT_FOUND" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def write_csv(df: DataFrame, path: str) -> None:
    """Export ``df`` as a header CSV folder; NULL is an empty field and reads back as NULL.

    No file holds more than ``CSV_FILE_ROWS`` rows, so that many tasks can read the export.
    Text keeps its leading and trailing white space (Spark's writer trims it by
    default). An empty string is written quoted (``""``) but, since NULL is the
    empty field, Spark's CSV reader also reads it back as NULL.
    """
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("maxRecordsPerFile", CSV_FILE_ROWS)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("escape", '"')
        .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a header CSV folder written by :func:`write_csv` with the table's schema."""
    return (
        spark.read.schema(schema)
        .options(**CSV_READ)
        .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
        .csv(path)
    )


def count_rows(df: DataFrame, **labels: str) -> DataFrame:
    """One row: the given labels, ``row_count`` and ``valid_count`` (all rows without ``_is_valid``)."""
    valid = F.count_if(F.col("_is_valid")) if "_is_valid" in df.columns else F.count(F.lit(1))
    return df.agg(
        *[F.lit(v).alias(k) for k, v in labels.items()],
        F.count(F.lit(1)).alias("row_count"),
        valid.cast("long").alias("valid_count"),
    )
