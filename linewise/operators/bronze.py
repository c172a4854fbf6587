"""Bronze: raw rows as received, stamped with load metadata and a content hash."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linewise.functions import ntz_literal
from linewise.sources.schemas import ARRIVAL_COLUMNS


def business_columns(df: DataFrame) -> list[str]:
    """Every column except the arrival bookkeeping (``ingest_seq``, ``received_at``)."""
    return [c for c in df.columns if c not in ARRIVAL_COLUMNS and not c.startswith("_")]


def row_hash(df: DataFrame, cols: list[str] | None = None) -> Column:
    """32-character lower-case hex MD5 of the business columns.

    The row is encoded as JSON with explicit nulls, so NULL differs from every
    value (including the text ``"null"``); timestamps are rendered with full
    microseconds so rows that differ only below a millisecond hash differently.
    """
    cols = cols if cols is not None else business_columns(df)
    fields = []
    for c in cols:
        dtype = df.schema[c].dataType
        if isinstance(dtype, (T.TimestampNTZType, T.TimestampType, T.DateType)):
            fields.append(F.col(c).cast("string").alias(c))
        else:
            fields.append(F.col(c))
    return F.md5(F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}))


def to_bronze(raw: DataFrame, source: str, loaded_at) -> DataFrame:
    """Raw rows unchanged plus ``_loaded_at``, ``_source_file`` and ``_row_hash``; no row is dropped."""
    return raw.withColumns(
        {
            "_loaded_at": ntz_literal(loaded_at),
            "_source_file": F.lit(source),
            "_row_hash": row_hash(raw),
        }
    )
