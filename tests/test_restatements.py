"""Load-by-load refresh against a full build after every load."""

import statistics
from collections import defaultdict

import pytest

from linewise.plans import inputs, restatements


def _full_build(rows):
    """Mean running throughput per line and date, with repeats dropped and gaps filled."""
    first, lines, days = {}, defaultdict(list), defaultdict(list)
    for r in sorted(rows, key=lambda r: r.ingest_seq):
        if r.line_id is not None and r.timestamp is not None:
            first.setdefault((r.line_id, r.timestamp), r)
    for (line, _), r in sorted(first.items()):
        x = r.throughput_units_hr
        lines[line].append((r, None if x is None or x != x else x))
    for line, own in lines.items():
        present = [x for _, x in own if x is not None]
        last = statistics.median(present) if present else None
        for r, x in own:
            last = x if x is not None else last
            if r.machine_state == "Running" and last is not None:
                days[line, r.timestamp.date()].append(last)
    return {k: statistics.fmean(v) for k, v in days.items()}


def test_each_load_publishes_what_a_full_build_gives(spark, data_dir, scratch):
    readings = inputs.raw(spark, f"{data_dir}/odd", "sensor")
    rows = readings.collect()
    loads = restatements.store_readings(readings, scratch)
    stored = restatements.stored_readings(spark, scratch)
    for load in loads:
        restatements.apply_load(stored, scratch, load)
    got = {(r.line_id, r.date, r.load_date): r for r in restatements.restatements(spark, scratch).collect()}
    want, before = {}, {}
    for load in loads:
        now = _full_build([r for r in rows if r.received_at.date() <= load])
        for key in now.keys() | before.keys():
            a, b = before.get(key), now.get(key)
            if a is None or b is None or abs(a - b) > 1e-9 * abs(b):
                want[*key, load] = a, b
        before = now
    assert got.keys() == want.keys()
    for key, (a, b) in want.items():
        assert got[key].previous_throughput == pytest.approx(a) and got[key].mean_throughput == pytest.approx(b)
    files = set(spark.read.parquet(f"{scratch}/restatements").inputFiles())
    again = loads[len(loads) // 2]
    restatements.apply_load(stored, scratch, again)
    assert {tuple(r) for r in restatements.restatements(spark, scratch).collect()} == {tuple(r) for r in got.values()}
    changed = files ^ set(spark.read.parquet(f"{scratch}/restatements").inputFiles())
    assert all(f"load_date={again}" in f for f in changed)


def test_no_readings_publish_nothing(spark, data_dir, scratch):
    readings = inputs.raw(spark, f"{data_dir}/odd", "sensor").where("false")
    assert restatements.store_readings(readings, scratch) == [] and restatements.restatements(spark, scratch).count() == 0


def test_loads_of_a_backlog_are_summed_up_together(spark, data_dir, scratch, monkeypatch):
    readings = inputs.raw(spark, f"{data_dir}/odd", "sensor")
    loads = restatements.store_readings(readings, f"{scratch}/together")[:3]
    restatements.store_readings(readings, f"{scratch}/singly")
    calls, hourly = [], restatements.hourly_throughput
    monkeypatch.setattr(restatements, "hourly_throughput", lambda *args: calls.append(args) or hourly(*args))
    restatements.apply_loads(restatements.stored_readings(spark, f"{scratch}/together"), f"{scratch}/together", loads)
    assert len(calls) == 1 and len(loads) == 3
    for load in loads:
        restatements.apply_load(restatements.stored_readings(spark, f"{scratch}/singly"), f"{scratch}/singly", load)
    together, singly = ({tuple(r) for r in restatements.restatements(spark, f"{scratch}/{name}").collect()} for name in ("together", "singly"))
    assert together == singly and len({r[2] for r in together}) == 3
