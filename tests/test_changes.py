"""Upserts of work-order versions and change detection between loads."""

from pyspark.sql import functions as F

from linewise.operators.changes import changed_rows, merge_latest
from linewise.plans.changes import apply_work_order_batch, current_work_orders
from linewise.sources.schemas import MAINTENANCE, SENSOR
from tests.conftest import ts


def order(seq, wo, end, hours=None):
    """A made-up work-order version."""
    return (wo, "L1", "Corrective", "Mechanical", "2025-12-01 10:00:00", end, hours, 1, True, "note", True, seq)


def test_merge_is_idempotent_and_order_preserving(spark, scratch):
    rows = [order(1, "W1", "N/A"), order(2, "W2", "2025-12-01 11:00:00", 1.0), order(3, "W1", "2025-12-01 12:00:00", 2.0),
            order(4, "W1", None), order(5, None, None)]
    df = spark.createDataFrame(rows, MAINTENANCE)
    table = f"{scratch}/current"
    apply_work_order_batch(spark, df.where("ingest_seq <= 2"), table, 0)
    apply_work_order_batch(spark, df.where("ingest_seq > 2"), table, 1)
    apply_work_order_batch(spark, df.where("ingest_seq > 2"), table, 2)  # the same batch again
    got = {r.work_order_id: (r.ingest_seq, r.versions, r.end_timestamp) for r in current_work_orders(spark, table).collect()}
    assert got == {"W1": (4, 3, None), "W2": (2, 1, "2025-12-01 11:00:00")}
    one_batch = {r.work_order_id: (r.ingest_seq, r.versions) for r in merge_latest(None, df).collect()}
    assert one_batch == {"W1": (4, 3), "W2": (2, 1)}


def test_changed_rows(spark):
    t = ts("2025-12-01T06:00:00")
    late = ts("2026-01-02T00:00:00")

    def r(seq, line, temp, recv):
        return (seq, t, line, "Running", temp, 1.0, 1.0, 1.0, 1.0, False, recv)

    rows = [r(1, "A", 1.0, t), r(2, "B", float("nan"), t),
            r(3, "A", 1.0, late),               # identical re-send: ignored
            r(4, "A", 2.0, late),               # changed value of a known key
            r(5, "A", 2.0, late),               # repeat within the later load: ignored
            r(6, "B", float("nan"), late),      # NaN equals NaN: ignored
            r(7, "C", 1.0, late)]               # new key
    df = spark.createDataFrame(rows, SENSOR)
    cut = F.lit(ts("2026-01-01T00:00:00")).cast("timestamp_ntz")
    got = {x.ingest_seq: x.change_kind for x in changed_rows(df.where(F.col("received_at") < cut), df.where(F.col("received_at") >= cut)).collect()}
    assert got == {4: "changed", 7: "new"}
