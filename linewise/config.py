"""Constants of the factory data model; every operator takes them as overridable defaults."""

from __future__ import annotations

# Inclusive valid range of each sensor measure, in this column order.
SENSOR_RANGES: dict[str, tuple[float, float]] = {
    "temperature_c": (0.0, 200.0),
    "pressure_bar": (0.0, 15.0),
    "vibration_mm_s": (0.0, 30.0),
    "power_kw": (0.0, 400.0),
    "throughput_units_hr": (0.0, 200.0),
}
MEASURES: list[str] = list(SENSOR_RANGES)

# Machine-state labels, matched exactly (case and spaces count).
MACHINE_STATES: list[str] = [
    "Running",
    "Idle",
    "Planned Downtime",
    "Unplanned Downtime",
    "Maintenance Mode",
]
DOWNTIME_STATES: list[str] = ["Idle", "Planned Downtime", "Unplanned Downtime", "Maintenance Mode"]
RUNNING = "Running"
UNPLANNED = "Unplanned Downtime"
MAINTENANCE_MODE = "Maintenance Mode"

# Maintenance work-order types, matched exactly.
MAINTENANCE_TYPES: list[str] = ["Corrective", "Preventive", "Emergency"]

# Text values that mean "no timestamp" in exported work-order times.
MISSING_TEXT: list[str] = ["", "N/A"]

# OEE: ideal throughput (units per hour) and the fixed quality factor.
IDEAL_THROUGHPUT = 95.0
OEE_QUALITY_FACTOR = 0.948

# Attainment percent considered plausible for a stored ERP value.
ATTAINMENT_RANGE = (0.0, 150.0)

# Data-quality dimensions, their composite weights and issue thresholds (percent).
DIMENSIONS: list[str] = ["completeness", "validity", "consistency", "uniqueness", "freshness"]
DIMENSION_WEIGHTS: dict[str, float] = {
    "completeness": 0.25,
    "validity": 0.25,
    "consistency": 0.20,
    "uniqueness": 0.15,
    "freshness": 0.15,
}
DIMENSION_THRESHOLDS: dict[str, float] = {
    "completeness": 95.0,
    "validity": 95.0,
    "consistency": 97.0,
    "uniqueness": 99.0,
    "freshness": 98.0,
}
DEFAULT_THRESHOLD = 95.0
RELIABLE_SCORE = 90.0

# Multiplier of the interquartile range that places the outlier fences.
IQR_MULTIPLIER = 1.5

# Dashboard targets.
OEE_TARGET = 0.85
ATTAINMENT_TARGET = 95.0

# Raw feed table names and the domain each one feeds.
FEEDS: dict[str, str] = {
    "sensor": "sensor_readings",
    "machine_state": "machine_states",
    "quality": "quality_inspections",
    "maintenance": "maintenance_records",
    "erp": "erp_production_orders",
}
DOMAINS: list[str] = list(FEEDS)
