"""The KPI views of one run: rows of their queries, and what is left when feeds are missing."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from linewise import config
from linewise.operators import gold
from linewise.plans import bundle, kpis
from tests.conftest import ts
from tests.frames import diff_frames

NEEDS = {
    "reliability": {"machine_state"}, "oee_daily": {"sensor", "machine_state"}, "quality_daily": {"quality"},
    "maintenance": {"maintenance"}, "production": {"erp"}, "downtime": {"machine_state"},
}


@pytest.mark.parametrize("missing", [[], *[[d] for d in config.FEEDS], list(config.FEEDS)])
def test_a_missing_feed_empties_the_views_that_need_it(spark, data_dir, scratch, missing):
    for domain, table in config.FEEDS.items():
        if domain not in missing:
            shutil.copy(f"{data_dir}/odd/{table}.parquet", os.path.join(scratch, f"{table}.parquet"))
    counts = {r.view_name: r.row_count for r in bundle.kpi_views(spark, scratch).collect()}
    assert counts.keys() == {*NEEDS, "quality_scores"}
    for view, feeds in NEEDS.items():
        assert (counts[view] == 0) == bool(feeds & set(missing)), view
        assert spark.table(view).count() == counts[view] and spark.table(view).columns
    assert counts["quality_scores"] == len(config.FEEDS) - len(missing)


def test_views_hold_the_rows_of_their_queries(spark, data_dir):
    folder = f"{data_dir}/odd"
    bundle.kpi_views(spark, folder)
    for view, query in (("oee_daily", kpis.oee_daily), ("reliability", kpis.reliability_kpis), ("downtime", kpis.downtime_breakdown)):
        assert not diff_frames(spark.table(view).toPandas(), query(spark, folder).toPandas())


def test_a_shift_without_throughput_has_no_performance(spark, data_dir):
    period = [("P1", "Running", ts("2026-01-05 06:00:00"), ts("2026-01-05 08:00:00"), True)]
    states = spark.createDataFrame(period, "line_id string, machine_state string, event_timestamp timestamp_ntz, end_timestamp timestamp_ntz, _is_valid boolean")
    sensor = spark.createDataFrame([("P1", "2026-01-05", "Day", "Running", None)], "line_id string, date string, shift string, machine_state string, throughput_units_hr double")
    row = gold.oee_by_shift(states, sensor.withColumn("date", F.to_date("date"))).first()
    assert (row.run_min, row.availability, row.performance, row.oee) == (120.0, 1.0, 0.0, 0.0)
