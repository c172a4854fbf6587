"""Queries over feeds without rows, many at a time, as a scheduler would start them."""

from concurrent.futures import ThreadPoolExecutor

from linewise.plans import estimates
from linewise.plans.publish import current_table
from tests.frames import FEED_TABLES
from tests.registry import QUERIES


def test_queries_run_at_once_on_empty_feeds(spark, data_dir, scratch):
    for table in FEED_TABLES:
        spark.read.parquet(f"{data_dir}/sf0.001/{table}.parquet").limit(0).write.parquet(f"{scratch}/{table}.parquet")
    jobs = QUERIES | {"sensor_anomaly_model": estimates.sensor_anomaly_model}

    def problem(name):
        try:
            jobs[name](spark, scratch).collect()
        except Exception as exc:  # collected below, so that one failure does not hide others
            return f"{name}: {exc}"[:500]

    with ThreadPoolExecutor(6) as pool:
        problems = [p for p in pool.map(problem, jobs) if p]
    assert not problems, "\n".join(problems)
    assert current_table(spark, "gold/oee_daily").isEmpty()
