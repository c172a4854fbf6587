"""A fault-spike scorer for sensor readings, trained with Spark ML.

Features are the five measures, cut into as many ranges as the trees tell apart (a
missing measure has a range of its own, so it never drops a row), and the reported
machine state. A gradient-boosted tree ensemble learns the spike label; its
positive-class probability is the anomaly score.

Readings that fall into the same ranges are alike to the trees. They are learned as one
row that weighs as many, so the rounds of boosting run over combinations of ranges,
whose number is bounded, and every reading still counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import Bucketizer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linewise import config
from linewise.functions import without_nan
from linewise.session import materialize

# Values of one feature that the trees tell apart: ranges of a measure, and missing.
MAX_BINS = 32
# Shares of the present values below the bounds of the ranges: finer at both ends, where spikes lie.
_TAIL = [0.0003, 0.001, 0.002, 0.004, 0.01, 0.02]
SHARES = [*_TAIL, *[i / 19 for i in range(1, 19)], *[1 - s for s in reversed(_TAIL)]]
# Combinations of ranges that a task keeps in memory while boosting.
TASK_ROWS = 500_000


def anomaly_features(df: DataFrame, measures: Sequence[str] = config.MEASURES) -> DataFrame:
    """Add model inputs: measures, NaN where missing, and a non-null state label."""
    return df.withColumns({f"_f_{m}": F.coalesce(m, F.lit(float("nan"))) for m in measures} | {"_state": F.coalesce("machine_state", F.lit("<null>"))})


def measure_ranges(features: DataFrame, measures: Sequence[str] = config.MEASURES) -> Bucketizer:
    """Ranges of each measure's present values, cut at ``SHARES``; missing ones come last."""
    cuts = features.agg(*[F.percentile_approx(without_nan(f"_f_{m}"), SHARES).alias(m) for m in measures]).first()
    ends = [float("-inf"), float("inf")]
    return Bucketizer(
        splitsArray=[sorted({*ends, *(cuts[m] or [0.0])}) for m in measures],
        inputCols=[f"_f_{m}" for m in measures], outputCols=[f"_range_{m}" for m in measures], handleInvalid="keep",
    )


def anomaly_pipeline(measures: Sequence[str] = config.MEASURES, *, max_iter: int = 40, seed: int = 7) -> Pipeline:
    """Unfitted pipeline over ranges: state one-hot, feature vector, boosted trees on ``label`` weighted by ``weight``."""
    indexer = StringIndexer(inputCol="_state", outputCol="_state_ix", handleInvalid="keep")
    onehot = OneHotEncoder(inputCols=["_state_ix"], outputCols=["_state_vec"], handleInvalid="keep")
    inputs = [f"_range_{m}" for m in measures] + ["_state_vec"]
    assembler = VectorAssembler(inputCols=inputs, outputCol="features", handleInvalid="keep")
    gbt = GBTClassifier(
        labelCol="label", featuresCol="features", weightCol="weight", maxIter=max_iter, maxDepth=4, maxBins=MAX_BINS, seed=seed
    )
    return Pipeline(stages=[indexer, onehot, assembler, gbt])


def weighted_ranges(ranged: DataFrame, measures: Sequence[str] = config.MEASURES) -> DataFrame:
    """One row per combination of ranges, state and label, with the number of its readings as ``weight``."""
    # As plain numbers: the trees would take the bucketizer's own columns for unordered categories.
    ranges = [F.col(f"_range_{m}").cast("int").alias(f"_range_{m}") for m in measures]
    return ranged.groupBy(*ranges, "_state", "label").agg(F.count("*").cast("double").alias("weight"))


def fit_anomaly_model(train: DataFrame, label: str = "is_anomaly_flag") -> PipelineModel:
    """Fit the scorer on rows carrying the boolean ``label``; ``train`` is read twice."""
    data = anomaly_features(train).withColumn("label", F.col(label).cast("double"))
    ranges = measure_ranges(data)
    rows = materialize(weighted_ranges(ranges.transform(data)))
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, rows.count() // TASK_ROWS + 1)
    return PipelineModel([ranges, *anomaly_pipeline().fit(rows.repartition(tasks)).stages])


def score_anomalies(model: PipelineModel, df: DataFrame, keep: Sequence[str] = ("ingest_seq",)) -> DataFrame:
    """``anomaly_score`` in [0, 1] for every row of ``df``, with the ``keep`` columns."""
    scored = model.transform(anomaly_features(df))
    return scored.select(*keep, vector_to_array("probability")[1].alias("anomaly_score"))
