"""Approximate statistics with stated error bounds, for tables too large for exact answers.

``percentile_approx`` (Greenwald-Khanna summaries) and ``approx_count_distinct``
(HyperLogLog++) keep a fixed-size sketch per group and merge sketches map-side,
so memory does not grow with the data.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linewise import config
from linewise.functions import present
from linewise.session import materialize
from linewise.operators.quality import count_outside
from linewise.operators.timeseries import first_arriving

# Relative rank error of percentile_approx is 1 / accuracy; 10,000 gives 0.0001.
ACCURACY = 10_000


def approx_iqr_fences(
    df: DataFrame, measures: Sequence[str] = config.MEASURES, k: float = config.IQR_MULTIPLIER, accuracy: int = ACCURACY
) -> DataFrame:
    """Per measure: approximate q1 and q3, their fences and the exact count outside those fences."""
    df = materialize(df.select(*measures))
    agg = df.agg(
        *[F.percentile_approx(F.when(present(m), F.col(m)), [0.25, 0.75], accuracy).alias(m) for m in measures]
    )
    rows = agg.select(
        F.explode(
            F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m)[0].alias("q1"), F.col(m)[1].alias("q3")) for m in measures])
        ).alias("s")
    ).select("s.*")
    iqr = F.col("q3") - F.col("q1")
    fences = rows.withColumns({"lower_fence": F.col("q1") - iqr * k, "upper_fence": F.col("q3") + iqr * k})
    return count_outside(df, fences, measures).select(
        "measure", "q1", "q3", "lower_fence", "upper_fence", "outlier_count"
    )


def approx_line_medians(raw: DataFrame, measures: Sequence[str] = config.MEASURES, accuracy: int = ACCURACY) -> DataFrame:
    """Per line and measure over first-arriving readings: exact present count and approximate median."""
    from linewise.operators.sequence import first_per_key

    first = first_per_key(raw, ["timestamp", "line_id"], "ingest_seq").where(F.col("line_id").isNotNull())
    long = first.select("line_id", *measures).unpivot(["line_id"], list(measures), "measure", "value")
    ok = present("value")
    return long.groupBy("line_id", "measure").agg(
        F.count_if(ok).cast("long").alias("present"),
        F.percentile_approx(F.when(ok, F.col("value")), 0.5, accuracy).alias("median"),
    )


def approx_key_uniqueness(tables: Mapping[str, DataFrame], keys: Mapping[str, Sequence[str]], rsd: float = 0.01) -> DataFrame:
    """Per domain: exact rows, HyperLogLog distinct keys (NULL a value like any other) and the score."""
    frames = []
    for domain, df in tables.items():
        key = F.struct(*[F.col(k) for k in keys[domain]])
        frames.append(
            df.agg(
                F.lit(domain).alias("domain"),
                F.count(F.lit(1)).alias("row_count"),
                F.approx_count_distinct(key, rsd).cast("long").alias("distinct_keys"),
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    n = F.col("row_count").cast("double")
    score = F.when(n > 0, F.greatest(F.lit(0.0), (1.0 - (n - F.col("distinct_keys")) / n) * 100.0)).otherwise(F.lit(0.0))
    return out.withColumn("score_uniqueness", score)


def approx_throughput_quantiles(raw: DataFrame, accuracy: int = ACCURACY) -> DataFrame:
    """Per line and day over first-arriving running readings: count, approximate p50 and p95."""
    first = first_arriving(raw).where(
        (F.col("machine_state") == config.RUNNING) & present("throughput_units_hr")
    )
    agg = first.groupBy("line_id", F.to_date("timestamp").alias("date")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.percentile_approx("throughput_units_hr", [0.5, 0.95], accuracy).alias("_q"),
    )
    return agg.select("line_id", "date", "readings", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))
