"""Busy lines and repeated values are split; published tables replace each other; CSV feeds read strictly."""

import datetime as dt

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from linewise import config
from linewise.operators import silver
from linewise.operators.quantiles import exact_quantiles
from linewise.operators.sequence import split_by_rows
from linewise.operators.silver import impute_first_arriving, impute_measures
from linewise.plans import csv_feeds, kpis, quality
from linewise.plans.publish import current_table
from linewise.sources import layers
from linewise.sources.layers import read_csv, write_csv
from linewise.sources.raw import SchemaMismatch, read_feed, read_feed_csv
from linewise.sources.schemas import MAINTENANCE, SENSOR
from tests.conftest import ts


def _busy(spark):
    """Made-up readings of a busy and a quiet line; the busy one starts with a gap."""
    start = ts("2025-01-01T05:58:00")
    rows = [("busy", start + dt.timedelta(seconds=i), None if i < 5 or i % 3 else float(i % 7)) for i in range(5000)]
    rows += [("quiet", start + dt.timedelta(minutes=i), float(i) if i % 2 else None) for i in range(200)]
    rows += [(None, start, None), ("busy", None, 99.0), ("quiet", None, None)]
    return spark.createDataFrame(rows, "line_id string, timestamp timestamp_ntz, power_kw double")


def test_no_block_exceeds_its_bound(spark):
    blocks = split_by_rows(_busy(spark), ["line_id"], "timestamp", "block", block_rows=100)
    sizes = blocks.where("block is not null").groupBy("line_id", "block").agg(
        F.count("*").alias("n"), F.min("timestamp").alias("first"), F.max("timestamp").alias("last")).orderBy("line_id", "block").collect()
    assert sum(r.n for r in sizes) == 5200 and max(r.n for r in sizes) <= 160
    assert len([r for r in sizes if r.line_id == "busy"]) > 30
    assert all(a.last < b.first for a, b in zip(sizes, sizes[1:]) if a.line_id == b.line_id)


def test_quiet_entities_are_one_block_without_a_join(spark):
    blocks = split_by_rows(_busy(spark), ["line_id"], "timestamp", "block", block_rows=5000)
    assert "Join" not in blocks._jdf.queryExecution().toString()
    assert {(r.block, r.keyed) for r in blocks.selectExpr("block", "line_id is not null and timestamp is not null keyed").distinct().collect()} == {(0, True), (None, False)}


def _feed(spark, folder):
    """A made-up sensor feed of one line in ``folder``."""
    start = ts("2025-01-01T06:00:00")
    rows = [(i, start + dt.timedelta(minutes=i), "P01-L01", "Running", *[None if i % 4 == 0 else float(i)] * 5, False, start) for i in range(40)]
    spark.createDataFrame(rows, SENSOR).write.parquet(f"{folder}/sensor_readings.parquet")


def test_assessment_fills_the_readings_once(spark, scratch, monkeypatch):
    _feed(spark, scratch)
    plans, count = [], quality.quality.iqr_anomaly_counts
    monkeypatch.setattr(quality.quality, "iqr_anomaly_counts", lambda df: plans.append(df._jdf.queryExecution().toString()) or count(df))
    assert quality.quality_assessment(spark, scratch).first().row_count == 40
    assert len(plans) == 1 and "Window" not in plans[0]


def test_fill_reads_the_feed_only_once(spark, scratch):
    _feed(spark, scratch)
    filled = kpis.impute_ffill_median(spark, scratch)
    assert filled.inputFiles() and not [f for f in filled.inputFiles() if "sensor_readings" in f]


def test_fill_does_not_depend_on_blocks(spark):
    df = _busy(spark)
    small, whole = (impute_measures(df, ["power_kw"], block_rows=n).toPandas().sort_values(["line_id", "timestamp"]) for n in (50, 10**6))
    assert small.fillna(-1).values.tolist() == whole.fillna(-1).values.tolist()
    assert small.power_kw.isna().sum() == 2
    first = small[small.line_id == "busy"].power_kw.iloc[0]
    assert first == 3.0  # the median, not the value of the row without a time


def test_repeats_are_dropped_and_gaps_filled_across_blocks(spark):
    start = ts("2025-01-01T05:58:00")
    # Made-up readings: every third one is sent again with another value, some first ones without any.
    rows = [(2 * i, start + dt.timedelta(seconds=20 * i), "busy", None if i < 4 or i % 5 == 0 else float(i)) for i in range(900)]
    rows += [(5000 - i, start + dt.timedelta(seconds=20 * i), "busy", 1e6 + i) for i in range(0, 900, 3)]
    rows += [(6000 + i, None, "busy", 7.0) for i in range(50)] + [(7000 + i, start, None, None) for i in range(50)]
    df = spark.createDataFrame(rows, "ingest_seq long, timestamp timestamp_ntz, line_id string, power_kw double")
    got = {r.ingest_seq: r.power_kw for r in impute_first_arriving(df, ["power_kw"], block_rows=50).collect()}
    present = sorted([float(i) for i in range(900) if i >= 4 and i % 5] + [7.0])
    want, last = {6000: 7.0, 7000: None}, (present[(len(present) - 1) // 2] + present[len(present) // 2]) / 2
    for seq, _, _, value in rows[:900]:
        last = want[seq] = last if value is None else value
    assert got == want


def test_cleaning_moves_whole_readings_once(spark, scratch, monkeypatch):
    _feed(spark, scratch)
    plans, store = [], silver.materialize
    monkeypatch.setattr(silver, "materialize", lambda df: plans.append((df.columns, df._jdf.queryExecution().executedPlan().toString())) or store(df))
    silver.clean_sensor(read_feed(spark, scratch, "sensor")).count()
    whole = [plan for columns, plan in plans if "received_at" in columns]
    ordered = whole[0].split("Window")[-1].split("Union")[0]
    assert len(whole) == 1 and whole[0].count("Window") == 2
    assert "Exchange hashpartitioning(line_id" in ordered and "Join" not in ordered.split("Scan")[0]


def test_outlier_counts_move_and_store_only_the_measures(spark, scratch, monkeypatch):
    _feed(spark, scratch)
    stored, store = [], silver.materialize
    monkeypatch.setattr(silver, "materialize", lambda df: stored.append(set(df.columns)) or store(df))
    counts = {r.measure: r for r in quality.iqr_anomaly_counts(spark, scratch).collect()}
    assert set(counts) == set(config.MEASURES) and counts["power_kw"].outlier_count == 0
    assert any(set(config.MEASURES) <= columns for columns in stored)
    assert not [c for columns in stored for c in columns if c in ("received_at", "machine_state", "is_anomaly_flag") or c.endswith("_valid")]


def test_naming_columns_does_not_change_clean_readings(spark, scratch):
    _feed(spark, scratch)
    raw = read_feed(spark, scratch, "sensor")
    raw = raw.unionByName(raw.where("ingest_seq < 9").withColumns({"ingest_seq": F.col("ingest_seq") + 100, "power_kw": F.lit(1.0)}))
    whole = silver.clean_sensor(raw)
    for columns in (["ingest_seq", "power_kw"], ["shift", "_duplicate_dropped", "ingest_seq"], ["_is_valid", "ingest_seq"], config.MEASURES):
        got, want = silver.clean_sensor(raw, columns), whole.select(*columns)
        assert got.columns == list(columns) and sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_medians_are_sought_only_where_a_measure_begins_with_a_gap(spark, monkeypatch):
    start = ts("2025-01-01T06:00:00")
    # Made-up readings: line a begins without power, line b without pressure, line c with both.
    rows = [(line, start + dt.timedelta(minutes=i), None if line == "a" and i < 2 else float(i), None if line == "b" and i < 1 else 10.0 * i) for line in "abc" for i in range(6)]
    df = spark.createDataFrame(rows, "line_id string, timestamp timestamp_ntz, power_kw double, pressure_bar double")
    seen, medians = [], silver.line_medians
    monkeypatch.setattr(silver, "line_medians", lambda values, measures: seen.extend(values.collect()) or medians(values, measures))
    filled = {(r.line_id, r.timestamp): r for r in impute_measures(df, ["power_kw", "pressure_bar"]).collect()}
    assert (filled["a", start].power_kw, filled["b", start].pressure_bar, filled["c", start].power_kw) == (3.5, 30.0, 0.0)
    assert sorted((r.line_id, r.power_kw, r.pressure_bar) for r in seen) == [("a", float(i), None) for i in range(2, 6)] + [("b", None, 10.0 * i) for i in range(1, 6)]


def test_partitioned_tables_are_written_without_sorting(spark, scratch, monkeypatch):
    seen, write = [], DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, path: seen.append(int(spark.conf.get(layers.OPEN_PARTITIONS_CONF))) or write(self, path))
    df = spark.range(0, 3000, numPartitions=2).withColumn("day", F.col("id") % 250)
    before = spark.conf.get(layers.OPEN_PARTITIONS_CONF)
    layers.write_table(df, f"{scratch}/days", partition_by=["day"])
    assert seen == [layers.OPEN_PARTITIONS] and spark.conf.get(layers.OPEN_PARTITIONS_CONF) == before
    # More partitions than are open at once: the rest is sorted, nothing is lost.
    back = layers.read_table(spark, f"{scratch}/days", ["id", "day"])
    assert sorted((r.id, r.day) for r in back.collect()) == [(i, i % 250) for i in range(3000)]


def test_quantiles_of_one_value_in_most_rows(spark):
    df = spark.range(10_000).select(F.lit("m").alias("g"), F.when(F.col("id") % 10 > 0, 4.0).otherwise(F.col("id").cast("double")).alias("v"))
    got = exact_quantiles(df, ["g"], "v", {"low": 0.05, "mid": 0.5, "high": 0.95}).first()
    want = df.select(*[F.percentile("v", p) for p in (0.05, 0.5, 0.95)]).first()
    assert [got.low, got.mid, got.high] == pytest.approx(list(want))


def test_publishing_replaces_and_keeps_earlier_frames(spark, data_dir):
    before = kpis.quality_kpis_daily(spark, f"{data_dir}/sf0.001")
    rows = sorted(map(str, before.collect()))
    after = kpis.quality_kpis_daily(spark, f"{data_dir}/odd")
    now = current_table(spark, "gold/quality_kpis_daily")
    assert sorted(map(str, now.collect())) == sorted(map(str, after.collect())) != rows
    assert sorted(map(str, before.collect())) == rows
    with pytest.raises(LookupError):
        current_table(spark, "gold/unheard_of")


def _export(spark, folder, data):
    for domain, table in config.FEEDS.items():
        if domain != "erp":
            write_csv(read_feed(spark, data, domain), f"{folder}/{table}.csv")


def test_csv_feeds_equal_their_tables(spark, data_dir, scratch):
    _export(spark, scratch, f"{data_dir}/odd")
    got = csv_feeds.ingest_csv(spark, scratch)
    assert {r.domain for r in got.select("domain").distinct().collect()} == set(config.DOMAINS) - {"erp"}
    for domain in set(config.DOMAINS) - {"erp"}:
        want = read_feed(spark, f"{data_dir}/odd", domain).withColumnsRenamed(csv_feeds.RENAMED.get(domain, {}))
        for field in want.schema:
            if field.dataType.typeName() == "double":
                want = want.withColumn(field.name, F.nanvl(field.name, F.lit(None).cast("double")))
            if field.dataType.typeName() == "string":
                want = want.withColumn(field.name, F.nullif(field.name, F.lit("")))
        back = got.where(F.col("domain") == domain).select(want.columns)
        assert back.count() == want.count() and back.exceptAll(want).isEmpty()


def test_csv_keeps_any_text(spark, scratch):
    text = ['a "b", c', "back\\slash\\", '\\"', " two\nlines\r\nthree\rfour ", "#no comment", "\u00fc\u4e2d", "''"]
    rows = spark.createDataFrame([(t,) for t in text], "resolution_note string")
    rows = rows.select(*[F.col(f.name) if f.name == "resolution_note" else F.lit(None).cast(f.dataType).alias(f.name) for f in MAINTENANCE])
    write_csv(rows, f"{scratch}/notes")
    back = read_feed_csv(spark, f"{scratch}/notes", "maintenance")
    assert sorted(r.resolution_note for r in back.collect()) == sorted(text)


def test_csv_with_wrong_header_or_value_fails(spark, data_dir, scratch):
    erp = read_feed(spark, f"{data_dir}/sf0.001", "erp")
    write_csv(erp.select(*reversed(erp.columns)), f"{scratch}/order")
    with pytest.raises(SchemaMismatch):
        read_feed_csv(spark, f"{scratch}/order", "erp")
    write_csv(erp.withColumn("planned_units", F.lit("many")), f"{scratch}/value")
    with pytest.raises(Exception, match="MALFORMED|FAILFAST|planned|many"):
        read_feed_csv(spark, f"{scratch}/value", "erp").collect()


def test_csv_exports_are_read_by_many_tasks(spark, scratch):
    write_csv(spark.range(0, 250_000, numPartitions=1), f"{scratch}/export")
    back = read_csv(spark, f"{scratch}/export", spark.range(1).schema)
    files = back.groupBy(F.input_file_name()).agg(F.count("*").alias("n"), F.sum("id").alias("total")).collect()
    assert max(f.n for f in files) <= 100_000
    assert sum(f.n for f in files) == 250_000 and sum(f.total for f in files) == sum(range(250_000))
