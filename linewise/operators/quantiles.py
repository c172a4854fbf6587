"""Exact quantiles without holding a group's rows in one task.

Spark's exact ``percentile`` merges one counter per distinct value of a group in
one task. Here the answer is found by selection instead:

1. a fixed-size ``percentile_approx`` sketch per group brackets the target ranks
   (its rank error is at most ``n / accuracy``);
2. one pass counts the values below and inside each bracket, which verifies it;
3. rows inside a bracket are counted per distinct value (combined map-side), and
   only these values are ranked. A value repeated in most rows is one row here.

Groups may be rows with one key (:func:`exact_quantiles`) or whole columns, which are read
side by side (:func:`column_quantiles`).

A bracket that misses its rank is opened to all values of its group. Interpolation
follows Spark's ``percentile``: position ``(n - 1) p`` between the values at its
floor and ceiling ranks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linewise.functions import present, without_nan
from linewise.session import materialize

ACCURACY = 100_000
# Size of the sketch of a whole column, the greatest that Spark allows.
SKETCH_SIZE = 65_535


def _inside(name: str) -> Column:
    """Whether the value lies in the bracket of quantile ``name``; an open bracket holds all."""
    return F.col(f"_lo_{name}").isNull() | F.col("_v").between(F.col(f"_lo_{name}"), F.col(f"_hi_{name}"))


def _brackets(vals: DataFrame, groups: list[str], probs: dict[str, float], accuracy: int) -> DataFrame:
    """One row per group: bracket, target ranks and number of values below, for each quantile."""
    margin = 2.0 / accuracy
    bounds = [b for p in probs.values() for b in (max(p - margin, 0.0), min(p + margin, 1.0))]
    sketch = vals.groupBy(*groups).agg(F.count("*").alias("_n"), F.percentile_approx("_v", bounds, accuracy).alias("_b"))
    ends = {f"_{end}_{name}": F.col("_b")[2 * i + j] for i, name in enumerate(probs) for j, end in enumerate(("lo", "hi"))}
    ends = materialize(sketch.select(*groups, "_n", *[column.alias(name) for name, column in ends.items()]))
    counts = vals.join(ends, groups).groupBy(*groups).agg(
        *[F.count_if(F.col("_v") < F.col(f"_lo_{name}")).alias(f"_below_{name}") for name in probs],
        *[F.count_if(_inside(name)).alias(f"_held_{name}") for name in probs],
    )
    columns = []
    for name, p in probs.items():
        position, below = (F.col("_n") - 1) * F.lit(p), F.col(f"_below_{name}")
        holds = (below <= F.floor(position)) & (below + F.col(f"_held_{name}") > F.ceil(position))
        columns += [
            position.alias(f"_pos_{name}"),
            F.when(holds, F.col(f"_lo_{name}")).alias(f"_lo_{name}"),
            F.when(holds, F.col(f"_hi_{name}")).alias(f"_hi_{name}"),
            F.when(holds, below).otherwise(0).alias(f"_below_{name}"),
        ]
    return materialize(ends.join(counts, groups).select(*groups, *columns))


def exact_quantiles(
    df: DataFrame, groups: Sequence[str], value: str, probs: dict[str, float], *, accuracy: int = ACCURACY
) -> DataFrame:
    """Several exact quantiles per group, one column per entry of ``probs`` (name -> p).

    ``df`` is read three times; hand in a stored table. Groups without a present
    value, or with a NULL key, are absent from the result.
    """
    groups = list(groups)
    vals = df.where(present(value)).select(*groups, F.col(value).alias("_v"))
    brackets = _brackets(vals, groups, probs, accuracy)
    near = F.lit(False)
    for name in probs:
        near = near | _inside(name)
    distinct = vals.join(brackets, groups).where(near).groupBy(*groups, "_v").agg(F.count("*").alias("_c"))
    return _at_ranks(distinct, brackets, groups, probs)


def column_quantiles(df: DataFrame, columns: Sequence[str], probs: dict[str, float], *, sketch_size: int = SKETCH_SIZE) -> DataFrame:
    """Several exact quantiles of whole columns: one row per column with a present value, its name in ``measure``.

    All columns are read together, three times, and only values inside a bracket leave their
    row; hand in a stored table. The driver sees a few numbers per column. Brackets come from
    KLL sketches, which take a tenth of the time of ``percentile_approx`` at this size.
    """
    df = df.select(*[without_nan(c).alias(c) for c in columns])
    margin = 3 * 2.296 / sketch_size**0.9021  # thrice the rank error that a sketch rarely exceeds
    bounds = F.array(*[F.lit(b) for p in probs.values() for b in (max(p - margin, 0.0), min(p + margin, 1.0))])
    sketches = df.agg(*[F.struct(F.count(c).alias("n"), F.kll_sketch_agg_double(c, sketch_size).alias("s")).alias(c) for c in columns])
    sketch = sketches.select(*[F.when(F.col(c)["n"] > 0, F.kll_sketch_get_quantile_double(F.col(c)["s"], bounds)).alias(c) for c in columns]).first()
    ends = {(c, name): sketch[c][2 * i : 2 * i + 2] for c in columns if sketch[c] for i, name in enumerate(probs)}
    if not ends:
        return df.sparkSession.createDataFrame([], ", ".join(["measure string", *[f"{name} double" for name in probs]]))
    tallies = [F.count(c).alias(f"n_{c}") for c in columns]
    for (c, name), (lo, hi) in ends.items():
        tallies += [F.count_if(F.col(c) < lo).alias(f"below_{name}_{c}"), F.count_if(F.col(c).between(lo, hi)).alias(f"held_{name}_{c}")]
    tally = df.agg(*tallies).first()
    rows, near = [], {}
    for c in dict.fromkeys(c for c, _ in ends):
        row, near[c] = [c], F.lit(False)
        for name, p in probs.items():
            (lo, hi), below, position = ends[c, name], tally[f"below_{name}_{c}"], (tally[f"n_{c}"] - 1) * p
            if not below <= math.floor(position) <= math.ceil(position) < below + tally[f"held_{name}_{c}"]:
                lo, hi, below = None, None, 0
            near[c] = near[c] | (F.col(c).isNotNull() if lo is None else F.col(c).between(lo, hi))
            row += [position, lo, hi, below]
        rows.append(tuple(row))
    schema = ["measure string", *[f"_pos_{name} double, _lo_{name} double, _hi_{name} double, _below_{name} long" for name in probs]]
    brackets = df.sparkSession.createDataFrame(rows, ", ".join(schema))
    values = F.array(*[F.when(inside, F.struct(F.lit(c).alias("measure"), F.col(c).alias("_v"))) for c, inside in near.items()])
    distinct = df.where(reduce(or_, near.values())).select(F.inline(F.array_compact(values))).groupBy("measure", "_v").agg(F.count("*").alias("_c"))
    return _at_ranks(distinct, brackets, ["measure"], probs)


def _at_ranks(distinct: DataFrame, brackets: DataFrame, groups: list[str], probs: dict[str, float]) -> DataFrame:
    """The quantiles from the distinct values inside the brackets and how often (``_c``) each occurs."""
    upward = Window.partitionBy(*groups).orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = distinct.join(brackets, groups).withColumns(
        {f"_upto_{name}": F.col(f"_below_{name}") + F.sum(F.when(_inside(name), F.col("_c")).otherwise(0)).over(upward) for name in probs}
    )

    def at(name: str, rank: Column) -> Column:
        upto = F.col(f"_upto_{name}")
        return F.max(F.when(_inside(name) & (rank < upto) & (rank >= upto - F.col("_c")), F.col("_v")))

    quantiles = []
    for name in probs:
        position = F.col(f"_pos_{name}")
        share = F.max(position - F.floor(position))
        low, high = at(name, F.floor(position)), at(name, F.ceil(position))
        quantiles.append(F.when(share == 0, low).otherwise((1 - share) * low + share * high).alias(name))
    return ranked.groupBy(*groups).agg(*quantiles)


def exact_quantile(
    df: DataFrame, groups: Sequence[str], value: str, p: float, *, out: str = "quantile", accuracy: int = ACCURACY
) -> DataFrame:
    """Per group of ``groups``: the exact ``p`` quantile of present ``value`` s, in column ``out``."""
    return exact_quantiles(df, groups, value, {out: p}, accuracy=accuracy)
