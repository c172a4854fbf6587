"""Batch jobs: reruns, absent feeds, schema checks, hashes and CSV round trips."""

import pytest
from pyspark.sql import functions as F

from linewise.operators.bronze import row_hash
from linewise.plans import batch
from linewise.sources.layers import read_csv, read_table, write_csv
from linewise.sources.raw import SchemaMismatch, read_feed, read_feeds
from tests.frames import diff_frames


def test_rerun_writes_identical_rows(spark, data_dir, scratch):
    feeds = read_feeds(spark, f"{data_dir}/sf0.001")
    first = batch.run_medallion(spark, feeds, scratch, "2026-01-20 00:00:00").toPandas()
    gold_before = read_table(spark, f"{scratch}/gold/oee_daily").toPandas()
    second = batch.run_medallion(spark, feeds, scratch, "2026-01-20 00:00:00").toPandas()
    assert not diff_frames(first, second)
    assert not diff_frames(gold_before, read_table(spark, f"{scratch}/gold/oee_daily").toPandas())
    counts = {(r.layer, r.table_name): r.row_count for r in first.itertuples()}
    assert counts[("bronze", "sensor")] == feeds["sensor"].count()


def test_absent_feed_is_skipped(spark, data_dir, scratch):
    feeds = read_feeds(spark, f"{data_dir}/sf0.001")
    del feeds["machine_state"]
    names = {(r.layer, r.table_name) for r in batch.run_medallion(spark, feeds, scratch, "2026-01-20 00:00:00").collect()}
    assert ("gold", "oee_daily") not in names and ("gold", "reliability_kpis") not in names
    assert ("gold", "quality_kpis_daily") in names


def test_schema_mismatch_fails_loudly(spark, data_dir, scratch):
    spark.read.parquet(f"{data_dir}/sf0.001/machine_states.parquet").withColumn(
        "duration_min", F.col("duration_min").cast("string")
    ).write.parquet(f"{scratch}/machine_states.parquet")
    with pytest.raises(SchemaMismatch):
        read_feed(spark, scratch, "machine_state")


def test_row_hash_separates_null_from_text(spark):
    df = spark.createDataFrame([(None, 1), ("null", 1), (None, 1), ("", 1)], "a string, b long")
    hashes = [r[0] for r in df.select(row_hash(df, ["a", "b"])).collect()]
    assert hashes[0] == hashes[2] and len({hashes[0], hashes[1], hashes[3]}) == 3
    assert all(len(h) == 32 and h == h.lower() for h in hashes)


def test_csv_round_trip_keeps_nulls(spark, scratch):
    df = spark.createDataFrame([("a", None, 1.5), (None, " b c\t", None), ("d,e", "f", -0.0)], "x string, y string, z double")
    write_csv(df, f"{scratch}/t")
    back = read_csv(spark, f"{scratch}/t", df.schema)
    assert not diff_frames(back.toPandas(), df.toPandas())


def test_kpi_bundle_views(spark, data_dir, scratch):
    from linewise.plans.bundle import kpi_bundle

    batch.run_medallion(spark, read_feeds(spark, f"{data_dir}/sf0.001"), scratch, "2026-01-20 00:00:00")
    tables = kpi_bundle(spark, scratch)
    assert {"reliability", "oee_daily", "quality_daily", "maintenance", "production", "downtime"} <= set(tables)
    n = spark.sql("SELECT count(*) FROM linewise_oee_daily").first()[0]
    assert n == tables["oee_daily"].count() > 0


def test_bronze_ingest_keeps_every_row(spark, data_dir):
    import datetime as dt

    root = f"{data_dir}/odd"
    landed = batch.bronze_ingest(spark, root).toPandas()
    feeds = read_feeds(spark, root)
    counts = landed.groupby("domain").size().to_dict()
    assert counts == {d: df.count() for d, df in feeds.items()}
    assert set(landed["_loaded_at"]) == {dt.datetime(2026, 1, 20)}
    assert landed["_row_hash"].str.fullmatch("[0-9a-f]{32}").all()
    # Rows equal in every business column hash alike; different rows hash differently.
    sensor = feeds["sensor"].toPandas()
    merged = sensor.merge(landed[landed.domain == "sensor"][["ingest_seq", "_row_hash"]], on="ingest_seq")
    business = [c for c in sensor.columns if c not in ("ingest_seq", "received_at")]
    key = merged[business].astype(str).agg("|".join, axis=1)
    merged = merged.assign(_key=key)
    assert merged.groupby("_key")["_row_hash"].nunique().max() == 1
    assert merged.groupby("_row_hash")["_key"].nunique().max() == 1


def test_quality_scores_table_is_the_union_of_checks(spark, data_dir):
    from linewise.plans import quality as quality_plans

    root = f"{data_dir}/sf0.001"
    table = quality_plans.quality_scores(spark, root).toPandas()
    checks = [quality_plans.check_sensor, quality_plans.check_machine_states, quality_plans.check_quality,
              quality_plans.check_maintenance, quality_plans.check_erp]
    import pandas as pd

    want = pd.concat([c(spark, root).toPandas() for c in checks], ignore_index=True)
    assert not diff_frames(table.drop(columns=["assessed_at"]), want)
    assert table["assessed_at"].nunique() == 1
    assessed = quality_plans.quality_assessment(spark, root).toPandas()
    assert not diff_frames(assessed, table)


def test_feed_csv_round_trip_and_header_check(spark, data_dir, scratch):
    from linewise.sources.raw import read_feed_csv

    raw = read_feed(spark, f"{data_dir}/odd", "maintenance")
    write_csv(raw, f"{scratch}/maintenance")
    back = read_feed_csv(spark, f"{scratch}/maintenance", "maintenance")
    assert not diff_frames(back.toPandas(), raw.toPandas().replace({"": None}))
    # A renamed column in the header fails the read instead of loading NULLs.
    write_csv(raw.withColumnRenamed("duration_hr", "hours"), f"{scratch}/renamed")
    with pytest.raises(Exception):
        read_feed_csv(spark, f"{scratch}/renamed", "maintenance").collect()


def test_reliability_listing_in_percent(spark):
    from linewise.operators.reports import reliability_by_line

    rel = spark.createDataFrame([("L1", 2, 3.0, 0.5, 0.8571)], "line_id string, n_failure_events long, mtbf_hr double, mttr_hr double, availability double")
    assert reliability_by_line(rel).first().availability_pct == 85.71


def test_output_helpers(spark, scratch):
    from linewise.operators.reports import sort_output, union_tables
    from linewise.sources.layers import read_table_or_empty

    df = spark.createDataFrame([("b", 2), (None, 1), ("a", 3)], "k string, v long")
    assert [r.k for r in sort_output(df, ["k"]).collect()] == ["a", "b", None]
    assert union_tables([df, df]).count() == 6
    empty = read_table_or_empty(spark, f"{scratch}/absent", df.schema)
    assert empty.count() == 0 and empty.schema == df.schema


def test_reliability_falls_back_to_silver(spark, data_dir, scratch):
    from linewise.operators import gold
    from linewise.operators.silver import clean_machine_states
    from linewise.plans.bundle import reliability_or_fallback
    from linewise.sources.layers import write_table

    states = clean_machine_states(read_feed(spark, f"{data_dir}/sf0.001", "machine_state"))
    write_table(states, f"{scratch}/silver/machine_state")
    got = reliability_or_fallback(spark, scratch)
    want = gold.reliability_kpis(states, valid_only=False)
    assert not diff_frames(got.toPandas(), want.toPandas())
