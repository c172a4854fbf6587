"""Declared schemas of the five raw feeds, as they arrive (text times stay text)."""

from __future__ import annotations

from pyspark.sql import types as T

_S, _D, _L, _B = T.StringType(), T.DoubleType(), T.LongType(), T.BooleanType()
_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SENSOR = _schema(
    ("ingest_seq", _L),
    ("timestamp", _TS),
    ("line_id", _S),
    ("machine_state", _S),
    ("temperature_c", _D),
    ("pressure_bar", _D),
    ("vibration_mm_s", _D),
    ("power_kw", _D),
    ("throughput_units_hr", _D),
    ("is_anomaly_flag", _B),
    ("received_at", _TS),
)

MACHINE_STATE = _schema(
    ("event_id", _S),
    ("line_id", _S),
    ("machine_state", _S),
    ("event_timestamp", _TS),
    ("end_timestamp", _TS),
    ("duration_min", _D),
    ("ingest_seq", _L),
)

QUALITY = _schema(
    ("inspection_id", _S),
    ("timestamp", _TS),
    ("line_id", _S),
    ("shift", _S),
    ("total_inspected", _L),
    ("passed", _L),
    ("failed", _L),
    ("scrap_count", _L),
    ("rework_count", _L),
    ("first_pass_yield", _D),
    ("scrap_rate", _D),
    ("defect_category", _S),
    ("ingest_seq", _L),
)

MAINTENANCE = _schema(
    ("work_order_id", _S),
    ("line_id", _S),
    ("maintenance_type", _S),
    ("failure_category", _S),
    ("start_timestamp", _S),
    ("end_timestamp", _S),
    ("duration_hr", _D),
    ("technicians", _L),
    ("parts_replaced", _B),
    ("resolution_note", _S),
    ("downtime_caused", _B),
    ("ingest_seq", _L),
)

ERP = _schema(
    ("order_id", _S),
    ("line_id", _S),
    ("order_date", _S),
    ("product_type", _S),
    ("batch_id", _S),
    ("planned_units", _L),
    ("actual_units", _L),
    ("attainment_pct", _D),
    ("shift", _S),
    ("ingest_seq", _L),
)

RAW_SCHEMAS: dict[str, T.StructType] = {
    "sensor": SENSOR,
    "machine_state": MACHINE_STATE,
    "quality": QUALITY,
    "maintenance": MAINTENANCE,
    "erp": ERP,
}

# Columns that describe the arrival of a row rather than its content.
ARRIVAL_COLUMNS = ("ingest_seq", "received_at")


def business_columns(schema: T.StructType) -> list[str]:
    """Every column except the arrival bookkeeping ones."""
    return [f.name for f in schema.fields if f.name not in ARRIVAL_COLUMNS]
