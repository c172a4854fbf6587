"""Quality scores on the cases the scoring rules were specified with."""

import numpy as np
from pyspark.sql import functions as F

from linewise.operators import quality
from linewise.operators.quality import DomainRules, composite, score_table
from linewise.operators.silver import clean_sensor
from linewise.sources.schemas import SENSOR
from tests.conftest import ts


def _rules(cols):
    return DomainRules("t", cols, lambda: F.lit(True), lambda: F.lit(True), cols[:1], None)


def test_completeness(spark):
    full = spark.createDataFrame([(1, 4), (2, 5), (3, 6)], "a long, b long")
    holes = spark.createDataFrame([(1, 4), (None, 5), (3, None)], "a long, b long")
    empty = spark.createDataFrame([], "a long, b long")
    assert score_table(full, _rules(["a", "b"])).first().score_completeness == 100.0
    assert score_table(holes, _rules(["a", "b"])).first().score_completeness == 66.67
    assert score_table(empty, _rules(["a", "b"])).first().score_completeness == 0.0


def test_composite_weights(spark):
    df = spark.createDataFrame([(100.0, 80.0, 90.0, 100.0, 95.0)], "c double, v double, k double, u double, f double")
    cols = {"completeness": F.col("c"), "validity": F.col("v"), "consistency": F.col("k"), "uniqueness": F.col("u"), "freshness": F.col("f")}
    assert round(df.select(composite(cols)).first()[0], 6) == 92.25
    two = {"completeness": F.lit(70.0), "validity": F.lit(99.0)}
    assert round(df.select(composite(two)).first()[0], 6) == 84.5
    assert df.select(composite({"other": F.lit(50.0)})).first()[0] == 0.0


def test_uniqueness_counts_null_keys_as_equal(spark):
    df = spark.createDataFrame([(None,), (None,), ("a",), ("b",)], "k string")
    assert score_table(df, _rules(["k"])).first().score_uniqueness == 75.0


def test_iqr_outliers(spark):
    flat = spark.createDataFrame([(80.0,)] * 100, "temperature_c double")
    spiky = spark.createDataFrame([(80.0,)] * 96 + [(200.0,)] * 4, "temperature_c double")
    assert quality.iqr_anomaly_counts(flat, ["temperature_c"]).first().outlier_count == 0
    assert quality.iqr_anomaly_counts(spiky, ["temperature_c"]).first().outlier_count == 4


def test_issue_messages(spark):
    scores = spark.createDataFrame(
        [("d", 10, 70.0, 99.0, 99.0, 99.5, 99.0, 90.0), ("e", 10, 99.0, 99.0, 99.0, 99.5, 99.0, 99.0)],
        "domain string, row_count long, score_completeness double, score_validity double, score_consistency double, "
        "score_uniqueness double, score_freshness double, composite_score double",
    )
    out = quality.quality_issues(scores).collect()
    assert [(r.domain, r.dimension, r.gap) for r in out] == [("d", "completeness", 25.0)]
    assert out[0].message == "Completeness below threshold (70.0% < 95.0%; gap: 25.0%)"
    odd = scores.withColumn("score_consistency", F.lit(93.55))
    msgs = {r.domain: r.message for r in quality.quality_issues(odd).where("dimension = 'consistency'").collect()}
    score = float(np.rint(93.55 * 10) / 10)
    gap = float(np.rint((97.0 - 93.55) * 100) / 100)
    assert msgs["e"] == f"Consistency below threshold ({score:.1f}% < 97.0%; gap: {gap!r}%)"


def _sensor_rows(n, hot=0):
    """Made-up clean readings, ``hot`` of them with an impossible temperature."""
    base = ts("2025-01-01T06:00:00")
    import datetime as dt

    return [
        (i, base + dt.timedelta(minutes=i), "L1", "Running", 999.0 if i < hot else 95.0, 4.0, 3.0, 120.0, 75.0, False, base)
        for i in range(n)
    ]


def test_sensor_report(spark):
    clean = quality.check_domain(clean_sensor(spark.createDataFrame(_sensor_rows(20), SENSOR)), "sensor").first()
    assert clean.composite_score == 100.0
    hot = quality.check_domain(clean_sensor(spark.createDataFrame(_sensor_rows(10, hot=5), SENSOR)), "sensor").first()
    assert (hot.score_validity, hot.composite_score) == (50.0, 87.5)


def test_profile_ranks_lowest_first(spark):
    scores = spark.createDataFrame(
        [("a", 1, 1.0, 1.0, 1.0, 1.0, 1.0, 80.0), ("b", 1, 1.0, 1.0, 1.0, 1.0, None, 80.0), ("c", 1, 1.0, 1.0, 1.0, 1.0, 1.0, 95.0)],
        "domain string, row_count long, score_completeness double, score_validity double, score_consistency double, "
        "score_uniqueness double, score_freshness double, composite_score double",
    )
    prof = quality.quality_profile(scores).collect()
    ranks = {r.domain: r.composite_rank for r in prof}
    assert ranks == {"a": 1, "b": 1, "c": 3}
    assert [r.score for r in prof if r.domain == "b" and r.dimension == "freshness"] == [0.0]
    plat = quality.platform_quality(scores).first()
    assert (plat.domains, plat.domains_at_target, plat.reliable) == (3, 1, False)


def test_exact_quantile_selection_matches_percentile(spark):
    import random

    from linewise.operators.quantiles import exact_quantile

    rnd = random.Random(5)
    rows = [(g, rnd.choice([None, float("nan"), rnd.random() * 10, float(rnd.randint(0, 3))])) for g in "abc" for _ in range(3000)]
    rows += [("d", 1.0), ("e", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    for p in (0.0, 0.25, 0.5, 0.75, 1.0):
        # A tiny accuracy forces wide brackets; the answer must stay exact.
        got = {r.g: r.quantile for r in exact_quantile(df, ["g"], "v", p, accuracy=50).collect()}
        want = {r.g: r.q for r in df.where(~F.isnan("v")).groupBy("g").agg(F.percentile("v", p).alias("q")).collect()}
        want = {k: v for k, v in want.items() if v is not None}
        assert set(got) == set(want)
        for key in want:
            assert abs(got[key] - want[key]) < 1e-9, (p, key)


def test_exact_quantiles_together(spark):
    from linewise.operators.quantiles import exact_quantiles

    rows = [("a", float(v)) for v in [5, 1, 4, 2, 3, 3, 9]] + [("b", 7.0)]
    got = {r.g: (r.q1, r.q3) for r in exact_quantiles(spark.createDataFrame(rows, "g string, v double"), ["g"], "v", {"q1": 0.25, "q3": 0.75}, accuracy=4).collect()}
    assert got == {"a": (2.5, 4.5), "b": (7.0, 7.0)}


def test_column_quantiles_match_percentile(spark):
    import random

    from linewise.operators.quantiles import column_quantiles

    rnd = random.Random(7)
    rows = [(rnd.choice([None, float("nan"), rnd.random() * 10]), float(rnd.randint(0, 3)), None) for _ in range(20_000)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    probs = {"low": 0.0, "q1": 0.25, "mid": 0.5, "q3": 0.75, "high": 1.0}
    for size in (8, 200, 65_535):  # a small sketch gives wide brackets or misses; the answer must stay exact
        got = {r.measure: r for r in column_quantiles(df, ["a", "b", "c"], probs, sketch_size=size).collect()}
        assert set(got) == {"a", "b"}
        for m in got:
            want = df.where(~F.isnan(m)).select(*[F.percentile(m, p).alias(n) for n, p in probs.items()]).first()
            assert all(abs(got[m][n] - want[n]) < 1e-9 for n in probs), (size, m)
    assert column_quantiles(df.where("a is null"), ["c"], probs).count() == 0


def test_outliers_are_found_without_a_row_per_value(spark):
    df = spark.createDataFrame([(i, "L1", ts("2025-01-01T06:00:00"), float(i % 5), 900.0 if i == 7 else 1.0) for i in range(100)],
                               "ingest_seq long, line_id string, timestamp timestamp_ntz, temperature_c double, power_kw double")
    measures = ["temperature_c", "power_kw"]
    alerts = quality.outlier_alerts(df, quality.iqr_fences(df, measures), measures)
    assert [(r.ingest_seq, r.measure, r.value, r.lower_fence, r.upper_fence) for r in alerts.collect()] == [(7, "power_kw", 900.0, 1.0, 1.0)]
    plan = alerts._jdf.queryExecution().executedPlan().toString()
    assert "Expand" not in plan and "Join" not in plan
