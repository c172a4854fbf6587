"""Ordered, per-entity operators that stay parallel when one entity is huge.

A plain ``Window.partitionBy("line_id")`` puts every reading of a line into one
task, so a busy line becomes a straggler (or an out-of-memory error) at scale.
These operators split each entity's sequence into buckets (blocks of about equal
row count, see :func:`split_by_rows`), run the window inside each ``(entity, bucket)``
partition, and carry the state across bucket boundaries through a small summary table
that has one row per entity and bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linewise.functions import epoch_micros
from linewise.session import materialize

BUCKET = "_bucket"
# Rows of one entity that a task orders at once.
BLOCK_ROWS = 1 << 20


def first_per_key(df: DataFrame, keys: Sequence[str], order: str, *, count_col: str | None = None) -> DataFrame:
    """Keep, per ``keys`` (NULL equal to NULL), the row with the smallest ``order``.

    ``order`` must be unique (an arrival sequence). A hash aggregation over the keys alone
    finds each key's first row; it combines map-side, so a key repeated millions of times
    never lands whole in one task, and only the rows kept are moved with all their columns.
    If ``count_col`` is given, the table-wide number of removed rows is added.
    """
    firsts = df.groupBy(*keys).agg(F.min(order).alias("_first"), F.count("*").alias("_n"))
    kept = df.join(firsts.select("_first"), F.col(order) == F.col("_first"), "left_semi")
    if count_col is None:
        return kept
    removed = firsts.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias(count_col))
    return kept.crossJoin(F.broadcast(removed))


def split_by_rows(df: DataFrame, keys: Sequence[str], time: str, out: str, *, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Add ``out``: the number of the row's block, counted along ``time`` within ``keys``.

    Blocks are runs of whole minutes that begin at a multiple of ``block_rows`` rows, so
    a busy entity has more of them, and none holds more than ``block_rows`` rows and one
    minute's. Rows with a NULL key or time get NULL. Minutes are counted only for entities
    with more than ``block_rows`` rows; all others are one block. ``df`` is read three times.
    """
    keyed = _keys_present([*keys, time])
    busy = materialize(df.where(keyed).groupBy(*keys).agg(F.count("*").alias("_rows")).where(F.col("_rows") > block_rows).select(*keys))
    if busy.isEmpty():
        return df.withColumn(out, F.when(keyed, F.lit(0).cast("long")))

    def unit(seconds: int) -> Column:
        return F.floor(epoch_micros(time) / F.lit(seconds * 1_000_000))

    minutes = df.where(keyed).join(busy, list(keys), "left_semi").groupBy(*keys, unit(60).alias("_minute"), unit(3600).alias("_hour"))
    earlier = Window.partitionBy(*keys).orderBy("_minute").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("_rows").over(earlier), F.lit(0))
    minutes = minutes.agg(F.count("*").alias("_rows")).withColumn("_block", F.floor(before / F.lit(block_rows)))
    starts = minutes.groupBy(*keys, "_hour", "_block").agg(F.min("_minute").alias("_start"))
    # At most sixty blocks begin in an hour, mostly there is one.
    hours = starts.groupBy(*keys, "_hour").agg(F.sort_array(F.collect_list(F.struct("_start", "_block"))).alias("_starts"))
    joined = df.withColumn("_hour", unit(3600)).join(materialize(hours), [*keys, "_hour"], "left")
    begun = F.filter("_starts", lambda s: s["_start"] <= unit(60))
    block = F.when(F.size("_starts") == 1, F.col("_starts")[0]["_block"]).otherwise(F.element_at(begun, -1)["_block"])
    return joined.select(*df.columns, F.when(keyed, F.coalesce(block, F.lit(0))).alias(out))


def first_in_blocks(df: DataFrame, keys: Sequence[str], time: str, order: str, block: str) -> DataFrame:
    """Keep, per ``keys`` and ``time`` (none of them NULL), the row with the smallest ``order``.

    Rows of one time must share a ``block``. A following window over ``keys`` and ``block`` that
    is ordered by ``time`` and ``order`` needs no further shuffle or sort.
    """
    in_block = Window.partitionBy(*keys, block).orderBy(time, order)
    return df.withColumn("_before", F.lag(time).over(in_block)).where(F.col("_before").isNull() | (F.col("_before") < F.col(time))).drop("_before")


def _keys_present(keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def forward_fill(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    cols: Sequence[str],
    *,
    suffix: str = "_ffill",
) -> DataFrame:
    """Per ``keys`` in ``order``, add ``<col><suffix>``: the last non-null value at or before each row.

    Rows are windowed inside ``(keys, bucket)``; the value carried into a bucket
    is the last non-null value of all earlier buckets of the entity, taken from
    a per-bucket summary. ``bucket`` must be non-decreasing along ``order``.
    Rows with a NULL key get NULL fills, and rows with a NULL bucket hand nothing on.
    """
    order = list(order)
    data = df.withColumn(BUCKET, bucket)
    # Per bucket: the last non-null value of each column (ordered by ``order``).
    ordering = F.struct(*[F.col(o) for o in order])
    summary = data.where(_keys_present([*keys, BUCKET])).groupBy(*keys, BUCKET).agg(
        *[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), ordering)).alias(f"_last_{c}") for c in cols]
    )
    carry_w = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(
        *keys, BUCKET, *[F.last(f"_last_{c}", ignorenulls=True).over(carry_w).alias(f"_carry_{c}") for c in cols]
    )
    in_w = Window.partitionBy(*keys, BUCKET).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    windowed = data.withColumns({f"_in_{c}": F.last(c, ignorenulls=True).over(in_w) for c in cols})
    joined = windowed.join(carry, on=[*keys, BUCKET], how="left")
    keyed = _keys_present(keys)
    return joined.withColumns(
        {
            f"{c}{suffix}": F.when(keyed, F.coalesce(F.col(f"_in_{c}"), F.col(f"_carry_{c}")))
            for c in cols
        }
    ).drop(BUCKET, *[f"_in_{c}" for c in cols], *[f"_carry_{c}" for c in cols])


def previous_row(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    cols: Sequence[str],
    *,
    prefix: str = "_prev_",
) -> DataFrame:
    """Per ``keys`` in ``order``, add ``<prefix><col>``: the value on the immediately preceding row.

    Like ``lag(col)`` over the whole entity, computed bucket by bucket; the first
    row of a bucket takes the last row of the nearest earlier non-empty bucket.
    Rows with a NULL key get NULLs and act as predecessors of nothing.
    """
    order = list(order)
    keyed = df.where(_keys_present(keys)).withColumn(BUCKET, bucket)
    ordering = F.struct(*[F.col(o) for o in order])
    summary = keyed.groupBy(*keys, BUCKET).agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]), ordering).alias("_last_row")
    )
    carry_w = Window.partitionBy(*keys).orderBy(BUCKET)
    carry = summary.select(*keys, BUCKET, F.lag("_last_row").over(carry_w).alias("_carry_row"))
    in_w = Window.partitionBy(*keys, BUCKET).orderBy(*order)
    windowed = keyed.withColumn("_lag_row", F.lag(F.struct(*[F.col(c) for c in cols])).over(in_w))
    windowed = windowed.withColumn("_is_first", F.col("_lag_row").isNull())
    joined = windowed.join(carry, on=[*keys, BUCKET], how="left")
    prev = F.when(F.col("_is_first"), F.col("_carry_row")).otherwise(F.col("_lag_row"))
    out = joined.withColumns({f"{prefix}{c}": prev.getField(c) for c in cols}).drop(
        BUCKET, "_lag_row", "_is_first", "_carry_row"
    )
    unkeyed = df.where(~_keys_present(keys)).withColumns(
        {f"{prefix}{c}": F.lit(None).cast(df.schema[c].dataType) for c in cols}
    )
    return out.unionByName(unkeyed)


def running_max_before(
    df: DataFrame,
    order: str,
    value: str,
    *,
    bucket_rows: int = 1 << 20,
    out: str = "_max_before",
) -> DataFrame:
    """Add ``out``: the greatest ``value`` among all rows with a smaller ``order`` (global).

    ``order`` is a unique numeric arrival sequence. Rows are grouped into blocks
    of ``bucket_rows`` consecutive sequence numbers; a window inside each block
    gives the running maximum and a prefix maximum over block maxima (one row per
    block) supplies what came before the block.
    """
    data = df.withColumn(BUCKET, F.floor(F.col(order) / F.lit(bucket_rows)))
    blocks = data.groupBy(BUCKET).agg(F.max(value).alias("_block_max"))
    prefix_w = Window.orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry = blocks.select(BUCKET, F.max("_block_max").over(prefix_w).alias("_carry_max"))
    in_w = Window.partitionBy(BUCKET).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    windowed = data.withColumn("_in_max", F.max(value).over(in_w))
    joined = windowed.join(carry, on=BUCKET, how="left")
    best = F.greatest(F.col("_in_max"), F.col("_carry_max"))
    return joined.withColumn(out, best).drop(BUCKET, "_in_max", "_carry_max")
