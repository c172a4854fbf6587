"""Join two tables of intervals where they overlap, without comparing all pairs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linewise.functions import epoch_micros, ntz_literal

BIN_S = 86_400
# Intervals of one side that a bin holds about; a fuller bin is cut into equal parts.
BIN_ROWS = 2_000


def overlap_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], *, bin_s: int = BIN_S, bin_rows: int = BIN_ROWS
) -> DataFrame:
    """Pairs of rows with equal ``keys`` whose intervals share more than an instant.

    Either side has columns ``<side>_start`` and ``<side>_end`` (``left`` and ``right``) and,
    apart from the keys, no other column name in common. Adds ``overlap_start`` and
    ``overlap_end``. NULL keys match nothing; intervals without a positive length are left out.

    Time is cut into bins, an interval is listed in each bin that it touches, and bins are
    joined on equality. The bin in which the overlap begins reports the pair. Where one side
    fills a bin, the bin is cut into equal parts, so a busy key spreads over tasks.
    """
    left = left.where("left_end > left_start")
    right = right.where("right_end > right_start")
    # No interval needs bins outside the time that the other side covers.
    spans = [df.agg(F.min(f"{side}_start"), F.max(f"{side}_end")).first() for df, side in ((left, "left"), (right, "right"))]

    def micros(column):
        return epoch_micros(column)

    def binned(df: DataFrame, side: str, other) -> DataFrame:
        first = micros(F.greatest(F.col(f"{side}_start"), ntz_literal(other[0])))
        last = micros(F.least(F.col(f"{side}_end"), ntz_literal(other[1]))) - 1
        df = df.withColumns({f"_{side}_from": first, f"_{side}_to": last}).where(F.col(f"_{side}_from") <= F.col(f"_{side}_to"))
        size = F.lit(bin_s * 1_000_000)
        return df.withColumn("_bin", F.explode(F.sequence(F.floor(F.col(f"_{side}_from") / size), F.floor(F.col(f"_{side}_to") / size))))

    sides = {"left": binned(left, "left", spans[1]), "right": binned(right, "right", spans[0])}
    by = [*keys, "_bin"]
    counts = [df.groupBy(*by).agg(F.count("*").alias("_n")) for df in sides.values()]
    parts = counts[0].unionByName(counts[1]).groupBy(*by).agg(F.max("_n").alias("_n"))
    parts = parts.where(F.col("_n") > bin_rows).select(*by, F.ceil(F.col("_n") / bin_rows).alias("_parts"))

    def cut(df: DataFrame, side: str) -> DataFrame:
        df = df.join(parts, by, "left").withColumn("_parts", F.coalesce("_parts", F.lit(1)))
        start, size = F.col("_bin") * (bin_s * 1_000_000), F.lit(bin_s * 1_000_000)

        def part(at):
            return F.floor((at - start) * F.col("_parts") / size)

        first = part(F.greatest(F.col(f"_{side}_from"), start))
        last = part(F.least(F.col(f"_{side}_to"), start + size - 1))
        return df.withColumn("_part", F.explode(F.sequence(first, last)))

    pairs = cut(sides["left"], "left").join(cut(sides["right"], "right").drop("_parts"), [*by, "_part"])
    begins = F.greatest("left_start", "right_start")
    at = micros(begins) - F.col("_bin") * (bin_s * 1_000_000)
    here = (at >= 0) & (F.floor(at * F.col("_parts") / F.lit(bin_s * 1_000_000)) == F.col("_part")) & (at < bin_s * 1_000_000)
    pairs = pairs.where(here & (F.col("left_start") < F.col("right_end")) & (F.col("right_start") < F.col("left_end")))
    names = [*left.columns, *[c for c in right.columns if c not in keys]]
    return pairs.withColumns({"overlap_start": begins, "overlap_end": F.least("left_end", "right_end")}).select(
        *names, "overlap_start", "overlap_end"
    )
