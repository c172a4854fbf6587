"""Interval joins, cubes, top readings and mergeable summaries against brute force."""

import datetime as dt
import random

import pytest

from linewise.operators.overlaps import overlap_join
from linewise.plans import insights, inputs

DAY = dt.datetime(2026, 1, 1)


@pytest.mark.parametrize("bin_rows", [2000, 1])
def test_overlap_join_equals_all_pairs(spark, bin_rows):
    """Also where every bin counts as busy and is cut."""
    rng = random.Random(bin_rows)

    def rows(n, longest):
        out = []
        for i in range(n):
            start = DAY + dt.timedelta(minutes=30 * rng.randint(0, 300))
            out.append((i, rng.choice(["a", "a", "a", "b", None]), start, start + dt.timedelta(minutes=30 * rng.randint(-1, longest))))
        return [*out, (n, "a", None, DAY), (n + 1, "a", DAY, None)]

    left, right = rows(40, 200), rows(60, 9)
    schema = "{0} long, line_id string, {0}_start timestamp_ntz, {0}_end timestamp_ntz"
    frames = [spark.createDataFrame(own, schema.format(side)) for own, side in ((left, "left"), (right, "right"))]
    pairs = overlap_join(*frames, ["line_id"], bin_rows=bin_rows)
    got = sorted((r.left, r.right, r.overlap_start, r.overlap_end) for r in pairs.collect())
    want = sorted((i, j, max(a, c), min(b, d)) for i, k, a, b in left for j, m, c, d in right
                  if k is not None and k == m and None not in (a, b, c, d) and b > a and d > c and max(a, c) < min(b, d))
    assert got == want and want
    plan = pairs._jdf.queryExecution().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_only_the_top_of_each_group_is_shuffled(spark, data_dir):
    plan = insights.worst_vibration(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_merged_summaries_keep_their_error_bounds(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    got = {(r.line_id, r.measure, r.period, r.period_start): r for r in insights.sensor_period_percentiles(spark, folder).collect()}
    values = {}
    for r in inputs.raw(spark, folder, "sensor").collect():
        for measure in {k[1] for k in got}:
            x = r[measure]
            if r.line_id is not None and r.timestamp is not None and x is not None and x == x:
                day = r.timestamp.date()
                for period, start in (("week", day - dt.timedelta(days=day.weekday())), ("month", day.replace(day=1))):
                    values.setdefault((r.line_id, measure, period, start), []).append(x)
    assert set(got) == set(values)
    for key, own in values.items():
        row, own = got[key], sorted(own)
        assert row.readings == len(own)
        assert abs(row.distinct_values - len(set(own))) <= max(1, 0.02 * len(set(own)))
        for share, value in ((0.5, row.p50), (0.95, row.p95)):
            below = sum(x < value for x in own)
            upto = sum(x <= value for x in own)
            slack = max(1, 0.01 * len(own))
            assert upto > below and below - slack <= share * len(own) <= upto + slack


def test_a_new_day_leaves_stored_summaries_of_other_days_alone(spark, data_dir, scratch):
    readings = inputs.raw(spark, f"{data_dir}/sf0.001", "sensor")
    first, second = sorted(r[0] for r in readings.selectExpr("to_date(timestamp) d").distinct().where("d is not null").limit(2).collect())
    day = readings.selectExpr("*", "to_date(timestamp) d")
    insights.store_daily_summaries(day.where(day.d == first).drop("d"), scratch)
    files = set(spark.read.parquet(scratch).inputFiles())
    both = insights.store_daily_summaries(day.where(day.d == second).drop("d"), scratch)
    assert files < set(spark.read.parquet(scratch).inputFiles())
    assert {r[0] for r in both.select("date").distinct().collect()} == {first, second}
