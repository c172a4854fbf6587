"""Raw feed readers.

Feeds are read with their declared schema. Before reading, the stored schema is
compared with the declared one and a mismatch fails loudly, instead of letting a
renamed or retyped column turn silently into NULLs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from linewise import config
from linewise.sources.layers import CSV_READ
from linewise.sources.schemas import RAW_SCHEMAS


class SchemaMismatch(ValueError):
    """A stored feed does not have the declared columns and types."""


def _type_signature(schema) -> dict[str, str]:
    return {f.name: f.dataType.simpleString() for f in schema.fields}


def check_schema(found, declared, what: str) -> None:
    """Raise :class:`SchemaMismatch` unless names and types agree (nullability ignored)."""
    got, want = _type_signature(found), _type_signature(declared)
    if got != want:
        missing = sorted(set(want) - set(got))
        extra = sorted(set(got) - set(want))
        retyped = sorted(k for k in set(got) & set(want) if got[k] != want[k])
        raise SchemaMismatch(
            f"{what}: schema mismatch (missing={missing}, unexpected={extra}, "
            f"retyped={[(k, got[k], want[k]) for k in retyped]})"
        )


def feed_path(root: str, domain: str) -> str:
    return f"{root.rstrip('/')}/{config.FEEDS[domain]}.parquet"


def read_feed(spark: SparkSession, root: str, domain: str, *, required: bool = True) -> DataFrame | None:
    """Read one raw feed (Parquet) under ``root`` with its declared schema.

    Returns ``None`` for an absent feed when ``required`` is false, so whole-batch
    jobs can skip domains that did not arrive.
    """
    path = feed_path(root, domain)
    declared = RAW_SCHEMAS[domain]
    try:
        found = spark.read.parquet(path).schema
    except AnalysisException as exc:
        if not required and "PATH_NOT_FOUND" in str(exc):
            return None
        raise
    check_schema(found, declared, path)
    return spark.read.schema(declared).parquet(path)


def read_feeds(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """All raw feeds present under ``root``, keyed by domain; absent feeds are skipped."""
    feeds = {}
    for domain in config.DOMAINS:
        df = read_feed(spark, root, domain, required=False)
        if df is not None:
            feeds[domain] = df
    return feeds


def read_feed_csv(spark: SparkSession, path: str, domain: str) -> DataFrame:
    """Read a header CSV export of a feed; a wrong header or unparsable value fails the job.

    Names and their order must be the declared ones. Empty text reads as NULL.
    """
    declared = RAW_SCHEMAS[domain]
    header = spark.read.options(**CSV_READ).csv(path).columns
    if header != declared.names:
        raise SchemaMismatch(f"{path}: the header is {header}, expected {declared.names}")
    return spark.read.schema(declared).options(**CSV_READ).csv(path)


def read_feeds_csv(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """All feeds with a CSV export ``<table>.csv`` under ``root``, keyed by domain."""
    feeds = {}
    for domain, table in config.FEEDS.items():
        try:
            feeds[domain] = read_feed_csv(spark, f"{root.rstrip('/')}/{table}.csv", domain)
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" not in str(exc):
                raise
    return feeds
