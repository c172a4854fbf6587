"""Approximate statistics stay within their stated error; the anomaly scorer separates spikes."""

import numpy as np
from pyspark.sql import functions as F

from linewise import config
from linewise.operators import anomaly, approx, quality
from linewise.operators.silver import clean_sensor
from linewise.plans import estimates
from linewise.sources.raw import read_feed


def _rank_ok(values, q, p, tol):
    values = np.sort(values)
    n = len(values)
    exact = p * (n - 1)
    lo, hi = np.searchsorted(values, q, "left"), np.searchsorted(values, q, "right") - 1
    return q in values and (abs(lo - exact) <= tol * n + 1 or abs(hi - exact) <= tol * n + 1 or lo <= exact <= hi)


def test_approx_fences_rank_error(spark, data_dir):
    silver = clean_sensor(read_feed(spark, f"{data_dir}/sf0.01", "sensor"))
    got = {r.measure: r for r in approx.approx_iqr_fences(silver).collect()}
    pdf = silver.select(*config.MEASURES).toPandas()
    for m in config.MEASURES:
        vals = pdf[m].dropna().to_numpy()
        row = got[m]
        assert _rank_ok(vals, row.q1, 0.25, 0.01) and _rank_ok(vals, row.q3, 0.75, 0.01)
        outside = ((vals < row.lower_fence) | (vals > row.upper_fence)).sum()
        assert row.outlier_count == outside


def test_approx_uniqueness_close_to_exact(spark, data_dir):
    got = {r.domain: r for r in estimates.approx_key_uniqueness(spark, f"{data_dir}/sf0.01").collect()}
    exact = {r.domain: r for r in quality.check_domain(
        read_feed(spark, f"{data_dir}/sf0.01", "machine_state").withColumn("_x", F.lit(1)), "machine_state").collect()}
    assert abs(got["machine_state"].score_uniqueness - exact["machine_state"].score_uniqueness) < 2.5
    distinct = read_feed(spark, f"{data_dir}/sf0.01", "quality").select("inspection_id").distinct().count()
    assert abs(got["quality"].distinct_keys - distinct) <= 0.02 * distinct


def test_anomaly_scores_rank_spikes(spark, data_dir):
    scores = estimates.sensor_anomaly_model(spark, f"{data_dir}/sf0.01")
    labels = read_feed(spark, f"{data_dir}/sf0.01", "sensor").select("ingest_seq", "is_anomaly_flag")
    pdf = scores.join(labels, "ingest_seq").toPandas()
    assert pdf["anomaly_score"].between(0, 1).all()
    pos = pdf.loc[pdf.is_anomaly_flag, "anomaly_score"].to_numpy()
    neg = pdf.loc[~pdf.is_anomaly_flag, "anomaly_score"].to_numpy()
    # Area under the ROC curve as the chance that a spike outscores a normal reading (ties count half).
    greater = (pos[:, None] > neg[None, :]).mean()
    ties = (pos[:, None] == neg[None, :]).mean()
    assert greater + 0.5 * ties >= 0.95


def test_alike_readings_are_learned_as_one_weighted_row(spark):
    # Made-up readings: 200 different ones, each a hundred times.
    value = (F.col("id") % 200).cast("double")
    missing = F.when(F.col("id") % 200 == 7, F.lit(None)).otherwise(value)
    df = spark.range(20_000).select(*[missing.alias(m) for m in config.MEASURES], F.lit("Running").alias("machine_state"), (value > 195).alias("is_anomaly_flag"))
    data = anomaly.anomaly_features(df).withColumn("label", F.col("is_anomaly_flag").cast("double"))
    rows = anomaly.weighted_ranges(anomaly.measure_ranges(data).transform(data)).toPandas()
    assert len(rows) <= 2 * anomaly.MAX_BINS and rows.weight.sum() == 20_000
    last = rows[f"_range_{config.MEASURES[0]}"].max()
    assert rows[rows[f"_range_{config.MEASURES[0]}"] == last].weight.tolist() == [100]  # the missing ones


def _within_rank(values, q, p, tol):
    """``q`` is one of ``values`` and its rank is within ``tol * n`` (at least 1) of rank ``p (n - 1)``."""
    values = np.sort(values)
    n = len(values)
    target = p * (n - 1)
    lo, hi = np.searchsorted(values, q, "left"), np.searchsorted(values, q, "right") - 1
    slack = max(tol * n, 1)
    return q in values and (lo - slack <= target <= hi + slack)


def test_approx_line_medians_rank_error(spark, data_dir):
    from linewise.operators.sequence import first_per_key

    raw = read_feed(spark, f"{data_dir}/odd", "sensor")
    got = approx.approx_line_medians(raw).toPandas()
    first = first_per_key(raw, ["timestamp", "line_id"], "ingest_seq").where("line_id IS NOT NULL").toPandas()
    for row in got.itertuples():
        vals = first.loc[first.line_id == row.line_id, row.measure].dropna().to_numpy()
        assert row.present == len(vals)
        if len(vals) == 0:
            assert row.median is None or np.isnan(row.median)
        else:
            assert _within_rank(vals, row.median, 0.5, 0.01)


def test_approx_throughput_quantiles_rank_error(spark, data_dir):
    from linewise.operators.timeseries import first_arriving

    raw = read_feed(spark, f"{data_dir}/odd", "sensor")
    got = approx.approx_throughput_quantiles(raw).toPandas()
    kept = first_arriving(raw).where("machine_state = 'Running'").toPandas()
    kept = kept[kept.throughput_units_hr.notna()]
    kept["date"] = kept["timestamp"].dt.date
    assert len(got) == kept.groupby(["line_id", "date"]).ngroups
    for row in got.itertuples():
        vals = kept.loc[(kept.line_id == row.line_id) & (kept.date == row.date), "throughput_units_hr"].to_numpy()
        assert row.readings == len(vals)
        assert _within_rank(vals, row.p50, 0.5, 0.01) and _within_rank(vals, row.p95, 0.95, 0.01)
