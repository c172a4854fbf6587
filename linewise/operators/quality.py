"""Data-quality scoring of silver tables on five dimensions.

Each domain's rules compile into aggregate columns of a single ``agg``, so one
scan of a table yields all of its scores. Scores are percentages 0-100 rounded
half to even at two places; with no rows every score is 0.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linewise import config
from linewise.functions import flag, in_labels, in_range, ntz_literal, positive, present, r
from linewise.operators.quantiles import column_quantiles
from linewise.session import materialize

SCORE_COLUMNS = [f"score_{d}" for d in config.DIMENSIONS]
SCORES_SCHEMA = T.StructType(
    [
        T.StructField("domain", T.StringType()),
        T.StructField("row_count", T.LongType()),
        *[T.StructField(c, T.DoubleType()) for c in SCORE_COLUMNS],
        T.StructField("composite_score", T.DoubleType()),
    ]
)


@dataclass(frozen=True)
class DomainRules:
    """What "good" means for one silver table.

    ``validity``, ``consistency`` and ``freshness`` build row predicates (a NULL
    result fails); ``freshness=None`` scores 100 by definition.
    """

    domain: str
    required: Sequence[str]
    validity: Callable[[], Column]
    consistency: Callable[[], Column]
    key: Sequence[str]
    freshness: Callable[[], Column] | None


def _sensor_validity() -> Column:
    ok = F.lit(True)
    for m, (lo, hi) in config.SENSOR_RANGES.items():
        ok = ok & in_range(m, lo, hi)
    return ok


RULES: dict[str, DomainRules] = {
    "sensor": DomainRules(
        "sensor",
        ["timestamp", "line_id", "machine_state", *config.MEASURES],
        _sensor_validity,
        lambda: in_labels("machine_state", config.MACHINE_STATES),
        ["timestamp", "line_id"],
        None,
    ),
    "machine_state": DomainRules(
        "machine_state",
        ["event_id", "line_id", "machine_state", "event_timestamp", "duration_min"],
        lambda: in_labels("machine_state", config.MACHINE_STATES),
        lambda: positive("duration_min"),
        ["event_id"],
        lambda: F.col("end_timestamp") > F.col("event_timestamp"),
    ),
    "quality": DomainRules(
        "quality",
        ["inspection_id", "line_id", "timestamp", "total_inspected", "passed", "failed"],
        lambda: F.col("passed") + F.col("failed") == F.col("total_inspected"),
        lambda: in_range("first_pass_yield", 0.0, 1.0),
        ["inspection_id"],
        lambda: F.col("timestamp").isNotNull(),
    ),
    "maintenance": DomainRules(
        "maintenance",
        ["work_order_id", "line_id", "maintenance_type", "start_timestamp", "duration_hr"],
        lambda: in_labels("maintenance_type", config.MAINTENANCE_TYPES),
        lambda: positive("duration_hr"),
        ["work_order_id"],
        lambda: F.col("start_timestamp").isNotNull(),
    ),
    "erp": DomainRules(
        "erp",
        ["order_id", "line_id", "order_date", "planned_units", "actual_units"],
        lambda: positive("planned_units"),
        lambda: in_range("attainment_pct", *config.ATTAINMENT_RANGE),
        ["order_id"],
        lambda: F.col("order_date").isNotNull(),
    ),
}


def _cell_present(df: DataFrame, col: str) -> Column:
    dtype = df.schema[col].dataType
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return present(col)
    return F.col(col).isNotNull()


def _percent(passing: Column, rows: Column) -> Column:
    return F.when(rows > 0, passing.cast("double") / rows.cast("double") * 100.0).otherwise(F.lit(0.0))


def composite(
    scores: Mapping[str, Column], weights: Mapping[str, float] | None = None
) -> Column:
    """Weighted mean of (rounded) dimension scores, renormalised over those present.

    Unknown dimensions weigh 0; the result is 0.0 when the total weight is 0;
    empty or missing weights mean the defaults.
    """
    weights = dict(weights or config.DIMENSION_WEIGHTS)
    used = {d: float(weights.get(d, 0.0)) for d in scores}
    total = sum(used.values())
    if total <= 0:
        return F.lit(0.0)
    acc = F.lit(0.0)
    for d, col in scores.items():
        acc = acc + col * F.lit(used[d])
    return acc / F.lit(total)


def score_groups(
    df: DataFrame, rules: DomainRules, by: Sequence[str] = (), weights: Mapping[str, float] | None = None
) -> DataFrame:
    """Scores per group of ``by`` (the whole table when empty): ``row_count``, five scores, composite."""
    cols = [c for c in rules.required if c in df.columns]
    rows = F.count(F.lit(1))
    cells = F.lit(0)
    for c in cols:
        cells = cells + F.count_if(_cell_present(df, c))
    distinct_keys = F.count_distinct(F.struct(*[F.col(k) for k in rules.key]))
    aggs = [
        rows.alias("row_count"),
        cells.alias("_cells"),
        F.count_if(rules.validity()).alias("_valid"),
        F.count_if(rules.consistency()).alias("_consistent"),
        distinct_keys.alias("_distinct"),
    ]
    if rules.freshness is not None:
        aggs.append(F.count_if(rules.freshness()).alias("_fresh"))
    agg = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
    n = F.col("row_count")
    completeness = (
        F.when(n * len(cols) > 0, F.col("_cells").cast("double") / (n * len(cols)).cast("double") * 100.0)
        .otherwise(F.lit(0.0))
        if cols
        else F.lit(0.0)
    )
    uniqueness = F.when(
        n > 0, F.greatest(F.lit(0.0), (1.0 - (n - F.col("_distinct")).cast("double") / n.cast("double")) * 100.0)
    ).otherwise(F.lit(0.0))
    freshness = _percent(F.col("_fresh"), n) if rules.freshness is not None else F.when(n > 0, 100.0).otherwise(0.0)
    raw_scores = {
        "completeness": completeness,
        "validity": _percent(F.col("_valid"), n),
        "consistency": _percent(F.col("_consistent"), n),
        "uniqueness": uniqueness,
        "freshness": freshness,
    }
    scored = agg.select(
        *by,
        n.cast("long").alias("row_count"),
        *[r(v, 2).alias(f"score_{d}") for d, v in raw_scores.items()],
    )
    return scored.withColumn(
        "composite_score",
        F.when(
            F.col("row_count") > 0,
            r(composite({d: F.col(f"score_{d}") for d in config.DIMENSIONS}, weights), 2),
        ).otherwise(F.lit(0.0)),
    )


def score_table(df: DataFrame, rules: DomainRules, weights: Mapping[str, float] | None = None) -> DataFrame:
    """One row: ``domain``, ``row_count``, five ``score_*`` columns and ``composite_score``."""
    scored = score_groups(df, rules, (), weights)
    return scored.select(F.lit(rules.domain).alias("domain"), *scored.columns)


def daily_sensor_scores(raw: DataFrame) -> DataFrame:
    """Sensor quality per line and day on raw readings (repeats included), so defects show."""
    keyed = raw.where(F.col("timestamp").isNotNull() & F.col("line_id").isNotNull()).withColumn(
        "date", F.to_date("timestamp")
    )
    return score_groups(keyed, RULES["sensor"], ["line_id", "date"])


def check_domain(silver: DataFrame, domain: str) -> DataFrame:
    """Scores of one silver table by its domain's rules."""
    return score_table(silver, RULES[domain])


def quality_scores(silver: Mapping[str, DataFrame], assessed_at) -> DataFrame:
    """The ``quality_scores`` table: one row per silver domain present, stamped ``assessed_at``."""
    frames = [check_domain(df, d) for d, df in silver.items() if d in RULES]
    if not frames:
        raise ValueError("no silver tables to score")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.withColumn("assessed_at", ntz_literal(assessed_at))


def iqr_fences(df: DataFrame, measures: Sequence[str] = config.MEASURES, k: float = config.IQR_MULTIPLIER) -> DataFrame:
    """Per measure: exact interpolated q1 and q3 of the whole column, and the ``k * IQR`` fences.

    Quartiles are found by distributed selection (:mod:`linewise.operators.quantiles`);
    a measure without values gives NULL quartiles.
    """
    quartiles = column_quantiles(df, measures, {"q1": 0.25, "q3": 0.75})
    names = df.sparkSession.createDataFrame([(m,) for m in measures], "measure string")
    rows = names.join(quartiles, "measure", "left")
    iqr = F.col("q3") - F.col("q1")
    return rows.withColumns({"lower_fence": F.col("q1") - iqr * k, "upper_fence": F.col("q3") + iqr * k})


def _outside(fences: DataFrame, measures: Sequence[str]) -> dict[str, tuple[Column, float, float]]:
    """Per measure with fences: whether a row's value is strictly outside, and the fences (one row per measure)."""
    ends = {f["measure"]: (f["lower_fence"], f["upper_fence"]) for f in fences.select("measure", "lower_fence", "upper_fence").collect()}
    return {
        m: (flag(present(m) & ((F.col(m) < lo) | (F.col(m) > hi))), lo, hi)
        for m, (lo, hi) in ends.items() if m in measures and lo is not None and hi is not None
    }


def count_outside(df: DataFrame, fences: DataFrame, measures: Sequence[str] = config.MEASURES) -> DataFrame:
    """Add ``outlier_count`` to ``fences``: values strictly outside them (one row per measure)."""
    fences = materialize(fences)
    outside = _outside(fences, measures)
    counts = df.agg(F.lit(0).alias("_"), *[F.count_if(is_out).alias(m) for m, (is_out, _, _) in outside.items()]).first()
    table = df.sparkSession.createDataFrame([(m, counts[m]) for m in outside], "measure string, outlier_count long")
    return fences.join(table, "measure", "left").withColumn("outlier_count", F.coalesce("outlier_count", F.lit(0).cast("long")))


def iqr_anomaly_counts(df: DataFrame, measures: Sequence[str] = config.MEASURES, k: float = config.IQR_MULTIPLIER) -> DataFrame:
    """Per measure: q1, q3, fences and the number of values strictly outside them.

    The measures feed the quartile selection and the counting pass, so they are
    written once instead of being recomputed for each.
    """
    df = materialize(df.select(*measures))
    fences = iqr_fences(df, measures, k)
    return count_outside(df, fences, measures).select(
        "measure", "q1", "q3", "lower_fence", "upper_fence", "outlier_count"
    )


def outlier_alerts(df: DataFrame, fences: DataFrame, measures: Sequence[str] = config.MEASURES) -> DataFrame:
    """One row per value strictly outside its measure's fences."""
    outside = _outside(fences, measures)
    found = [
        F.when(is_out, F.struct(F.lit(m).alias("measure"), F.col(m).alias("value"), F.lit(lo).alias("lower_fence"), F.lit(hi).alias("upper_fence")))
        for m, (is_out, lo, hi) in outside.items()
    ]
    none = F.lit(None).cast("struct<measure:string,value:double,lower_fence:double,upper_fence:double>")
    rows = df.where(reduce(or_, [is_out for is_out, _, _ in outside.values()], F.lit(False)))
    return rows.select("ingest_seq", "line_id", "timestamp", F.inline(F.array_compact(F.array(none, *found))))


def _dimension_long(scores: DataFrame) -> DataFrame:
    return scores.select("domain", *SCORE_COLUMNS, "composite_score").unpivot(
        ["domain", "composite_score"], SCORE_COLUMNS, "dimension", "score"
    ).withColumn("dimension", F.regexp_replace("dimension", "^score_", ""))


def quality_issues(
    scores: DataFrame,
    thresholds: Mapping[str, float] = config.DIMENSION_THRESHOLDS,
    default: float = config.DEFAULT_THRESHOLD,
) -> DataFrame:
    """One row per domain dimension strictly below its threshold, with a readable message.

    The message reads e.g. ``Completeness below threshold (70.0% < 95.0%; gap: 25.0%)``.
    """
    table = scores.sparkSession.createDataFrame(
        [(d, float(thresholds.get(d, default))) for d in config.DIMENSIONS], "dimension string, threshold double"
    )
    long = _dimension_long(scores).join(F.broadcast(table), "dimension")
    issues = long.where(F.col("score") < F.col("threshold")).withColumn(
        "gap", r(F.col("threshold") - F.col("score"), 2)
    )
    message = F.format_string(
        "%s below threshold (%.1f%% < %.1f%%; gap: %s%%)",
        F.initcap("dimension"),
        r("score", 1),
        F.col("threshold"),
        F.col("gap").cast("string"),
    )
    return issues.select("domain", "dimension", "score", "threshold", "gap", message.alias("message"))


def quality_profile(scores: DataFrame) -> DataFrame:
    """Every domain's five dimension scores in long form, with the domain's composite rank.

    ``composite_rank`` is 1 + the number of domains with a strictly lower composite.
    The rank window runs over the scores table, which has one row per domain.
    """
    ranked = scores.withColumn("composite_rank", F.rank().over(Window.orderBy("composite_score")).cast("int"))
    long = ranked.select("domain", *SCORE_COLUMNS, "composite_score", "composite_rank").unpivot(
        ["domain", "composite_score", "composite_rank"], SCORE_COLUMNS, "dimension", "score"
    )
    return long.select(
        "domain",
        F.regexp_replace("dimension", "^score_", "").alias("dimension"),
        F.coalesce(F.col("score"), F.lit(0.0)).alias("score"),
        "composite_score",
        "composite_rank",
    )


def platform_quality(scores: DataFrame, target: float = config.RELIABLE_SCORE) -> DataFrame:
    """Mean composite, whether it reaches the target, domain count and domains at target."""
    agg = scores.agg(
        F.coalesce(F.avg("composite_score"), F.lit(0.0)).alias("avg_composite"),
        F.count(F.lit(1)).alias("domains"),
        F.count_if(F.col("composite_score") >= target).cast("long").alias("domains_at_target"),
    )
    return agg.select(
        "avg_composite", (F.col("avg_composite") >= target).alias("reliable"), "domains", "domains_at_target"
    )
