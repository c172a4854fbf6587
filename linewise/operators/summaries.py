"""Daily summaries of measures that merge into any longer period."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linewise import config
from linewise.functions import without_nan

# Ranks are off by about 0.3 % of the values, distinct counts by 0.4 % on average.
KLL_K = 1000
HLL_LOG_SIZE = 16


def daily_summaries(readings: DataFrame, measures=config.MEASURES) -> DataFrame:
    """One row per line, measure and day with values: their number and two sketches.

    Repeated rows and values out of range count; NaN is missing.
    """
    rows = readings.where(F.col("line_id").isNotNull() & F.col("timestamp").isNotNull())
    rows = rows.select("line_id", F.to_date("timestamp").alias("date"), *[without_nan(m).alias(m) for m in measures])
    long = rows.unpivot(["line_id", "date"], list(measures), "measure", "value").where("value is not null")
    return long.groupBy("line_id", "measure", "date").agg(
        F.count("*").alias("readings"),
        F.kll_sketch_agg_double("value", F.lit(KLL_K)).alias("ranks"),
        # Equal numbers must have equal bytes: -0.0 is written as 0.0.
        F.hll_sketch_agg((F.col("value") + 0.0).cast("string"), F.lit(HLL_LOG_SIZE)).alias("values"),
    )


def merge_summaries(summaries: DataFrame, by: list[str]) -> DataFrame:
    """Readings, distinct values, median and 95th percentile of the summaries of each group."""
    merged = summaries.groupBy(*by).agg(
        F.sum("readings").alias("readings"), F.kll_merge_agg_double("ranks", F.lit(KLL_K)).alias("ranks"), F.hll_union_agg("values").alias("values")
    )
    return merged.select(
        *by, "readings", F.hll_sketch_estimate("values").alias("distinct_values"),
        *[F.kll_sketch_get_quantile_double("ranks", F.lit(q)).alias(name) for name, q in (("p50", 0.5), ("p95", 0.95))],
    )
