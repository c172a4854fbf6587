"""Change data: what a later load adds or changes, and a current table of work-order versions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linewise.operators.bronze import business_columns
from linewise.operators.sequence import first_per_key


def changed_rows(earlier: DataFrame, later: DataFrame, key: Sequence[str] = ("timestamp", "line_id")) -> DataFrame:
    """Rows of ``later`` whose content is new against ``earlier``, each distinct content once.

    Content is every business column (NULL equals NULL, NaN equals NaN); a
    re-send identical to an earlier-load row, or to an earlier row of the same
    load, is ignored. ``change_kind`` is ``new`` when ``earlier`` has no row with
    the same ``key`` (NULL equal), else ``changed``. Content groups are reduced
    map-side before any join, so a payload re-sent many times costs one row.
    """
    cols = business_columns(later)
    # NaN and -0.0 are normalised in grouping and join keys, so NaN matches NaN.
    first_seen = first_per_key(later, cols, "ingest_seq")
    seen_before = earlier.select(*cols).distinct()
    fresh = first_seen.alias("l").join(
        seen_before.alias("e"), [F.col(f"l.{c}").eqNullSafe(F.col(f"e.{c}")) for c in cols], "left_anti"
    )
    keys_before = earlier.select(*key).distinct().withColumn("_known", F.lit(True))
    tagged = fresh.alias("l").join(
        keys_before.alias("k"), [F.col(f"l.{c}").eqNullSafe(F.col(f"k.{c}")) for c in key], "left"
    )
    return tagged.select(
        F.col("l.ingest_seq").alias("ingest_seq"),
        *[F.col(f"l.{c}").alias(c) for c in key],
        F.when(F.col("k._known"), F.lit("changed")).otherwise(F.lit("new")).alias("change_kind"),
    )


def merge_latest(current: DataFrame | None, batch: DataFrame, key: str = "work_order_id", order: str = "ingest_seq") -> DataFrame:
    """Merge a batch of versions into a current table holding the latest version per ``key``.

    The current table carries ``versions``, the number of rows seen per key.
    Batch rows not newer than the key's current version are ignored, so
    re-applying a batch changes nothing; batches must be applied in ``order``.
    Rows with a NULL key are not merged.
    """
    batch = batch.where(F.col(key).isNotNull())
    if current is not None:
        marks = current.select(key, F.col(order).alias("_applied"))
        batch = batch.join(marks, key, "left").where(
            F.col("_applied").isNull() | (F.col(order) > F.col("_applied"))
        ).drop("_applied")
        candidates = current.unionByName(batch.withColumn("versions", F.lit(1).cast("long")))
    else:
        candidates = batch.withColumn("versions", F.lit(1).cast("long"))
    cols = [c for c in candidates.columns if c != "versions"]
    merged = candidates.groupBy(key).agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]), F.col(order)).alias("_row"),
        F.sum("versions").alias("versions"),
    )
    return merged.select(*[F.col(f"_row.{c}").alias(c) for c in cols], "versions")
