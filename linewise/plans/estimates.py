"""Approximate statistics and the learned anomaly scorer, as queries over raw feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise import config
from linewise.operators import anomaly, approx
from linewise.operators.sequence import first_per_key
from linewise.plans import inputs
from linewise.session import materialize, new_run_dir
from linewise.sources.raw import read_feeds

UNIQUE_KEYS = {
    "sensor": ["timestamp", "line_id"],
    "machine_state": ["event_id"],
    "quality": ["inspection_id"],
    "maintenance": ["work_order_id"],
    "erp": ["order_id"],
}


def approx_iqr_fences(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_iqr_fences(inputs.silver_of(spark, root, "sensor"))


def approx_line_medians(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_line_medians(inputs.raw(spark, root, "sensor"))


def approx_key_uniqueness(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_key_uniqueness(read_feeds(spark, root), UNIQUE_KEYS)


def approx_throughput_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_throughput_quantiles(inputs.raw(spark, root, "sensor"))


def sensor_anomaly_model(spark: SparkSession, root: str, *, holdout_every: int = 5) -> DataFrame:
    """Train on first-arriving readings with ``ingest_seq % holdout_every != 0``, score the rest.

    The fitted pipeline is saved under the shared folder before scoring. Without rows to
    learn from, scores are NULL.
    """
    # Training reads its rows several times.
    first = first_per_key(inputs.raw(spark, root, "sensor"), ["timestamp", "line_id"], "ingest_seq")
    first = materialize(first.select("ingest_seq", "machine_state", *config.MEASURES, "is_anomaly_flag"))
    held_out = (F.col("ingest_seq") % holdout_every) == 0
    if first.where(~held_out).isEmpty():
        return first.where(held_out).select("ingest_seq", F.lit(None).cast("double").alias("anomaly_score"))
    model = anomaly.fit_anomaly_model(first.where(~held_out))
    model.write().overwrite().save(f"{new_run_dir(spark, 'models')}/sensor_anomaly")
    return anomaly.score_anomalies(model, first.where(held_out))
