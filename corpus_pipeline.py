"""Prepare a corpus for training: filter, deduplicate, decontaminate, mask and pack documents.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` holds the tables that it needs
besides the documents, and works on all that the stage before has kept. All but the last
return the columns of the documents; the last returns pieces of token sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linewise.llm import decontamination, near_duplicates, packing, personal_data, toxicity
from linewise.llm.queries import fold, tokenizer_json
from linewise.llm.tables import documents, save


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not."""
    model = toxicity.fit_on(docs, spark.read.parquet(f"{sf_dir}/labels.parquet").where(fold() != 0))
    return toxicity.score_toxicity(docs, model, "_toxicity_score").where("_toxicity_score < 0.5").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def remove_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut out passages of benchmark items; drop documents made mostly of them."""
    return decontamination.remove_benchmark(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return personal_data.mask_personal_data(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into token sequences."""
    return packing.pack(docs, tokenizer_json())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark", remove_benchmark),
    ("personal data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, each reading what the one before has written."""
    docs = documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = save(stage(spark, docs, sf_dir), "corpus")
    return docs
