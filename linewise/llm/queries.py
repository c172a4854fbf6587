"""The text operators applied to whole tables, each as a query over a folder of tables."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.llm import alignment, centroids, decontamination, fingerprints, language, language_model, near_duplicates, packing, page_text, passages, personal_data, toxicity
from linewise.llm.tables import documents, save

TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"


def fold(folds: int = 5) -> Column:
    """A fold of the document from 0 to ``folds - 1``, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def tokenizer_json(folder: str | None = None) -> str:
    """The tokenizer file's content, from ``folder`` or the one TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], TOKENIZER).read_text()


def tokenizer_pair(folder: str | None = None) -> alignment.TokenizerPair:
    """The byte-level and the sentencepiece tokenizer from ``folder`` or the one TOKENIZER_DIR names."""
    files = Path(folder or os.environ["TOKENIZER_DIR"])
    return alignment.TokenizerPair((files / BYTE_TOKENIZER).read_text(), (files / PIECE_TOKENIZER).read_bytes())


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, by a network that never saw fold 0."""
    docs = documents(spark, root)
    model = language.fit_on(docs.where(fold() != 0))
    found = language.identify_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", (fold() == 0).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def packed_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Every piece of every document in sequences of 2048 tokens, with a checksum of its ids."""
    pieces = packing.pack(documents(spark, root), tokenizer_json())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that stand in a ten-word window of a benchmark item."""
    found = decontamination.find_benchmark(documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, by dictionaries trained without fold 0."""
    docs = documents(spark, root)
    model = toxicity.fit_on(docs, spark.read.parquet(f"{root}/labels.parquet").where(fold() != 0))
    scored = toxicity.score_toxicity(docs.select("doc_id", "text"), model)
    return scored.select(
        "doc_id",
        (fold() == 0).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def near_duplicates_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose three-word shingles are at least 85 percent alike."""
    groups = near_duplicates.near_duplicate_groups(documents(spark, root), words=3, similarity=0.85)
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of every document, compared with a half replaced copy and the next document."""
    docs = documents(spark, root)
    lexicon = save(fingerprints.build_lexicon(docs), "fingerprints")
    pairs = fingerprints.with_half_replaced(docs)
    both = fingerprints.fingerprint(pairs, lexicon, own="text", other="edited")
    both = save(both.select("doc_id", "next_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "own", "other"), "fingerprints")
    following = both.select(F.col("doc_id").alias("next_id"), F.col("own").alias("following"))
    return both.join(following, "next_id").select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        fingerprints.as_text(F.col("own")).alias("fingerprint"),
        fingerprints.as_text(F.col("other")).alias("edited_fingerprint"),
        fingerprints.likeness(F.col("own"), F.col("other")).alias("near_edited"),
        fingerprints.likeness(F.col("own"), F.col("following")).alias("near_next"),
    )


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Where every document holds personal data, by form and by learned contexts."""
    found = personal_data.find_personal_data(documents(spark, root))

    def count(number: int, kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == number)).cast("long").alias(f"n_{kind}")

    counts = [count(number, kind) for number, kind in enumerate(personal_data.FORMS)]
    base = F.sha2(personal_data.spans_as_text(F.col("base")), 256).alias("base_sha256")
    return found.select("doc_id", *counts, base, personal_data.spans_as_text(F.col("spans")).alias("spans"))


def document_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """Log10 probability of every document under a model trained without fold 1."""
    scores = language_model.score_texts(documents(spark, root), fold() != 1)
    return scores.select(
        "doc_id", (fold() == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page."""
    found = page_text.extract_text(spark.read.parquet(f"{root}/pages.parquet"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Cluster of every usable embedding, with the cluster's inertia and a checksum of its centroid."""
    vectors, found = centroids.cluster_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
    text = F.array_join(F.transform("centroid", lambda x: x.cast("string")), ",")
    # One row per centroid, whatever the number of vectors.
    found = found.select("cluster", F.col("inertia").alias("cluster_inertia"), F.sha2(text, 256).alias("centroid_sha256"))
    total = found.agg(F.sum("cluster_inertia").alias("inertia"))
    return vectors.join(F.broadcast(found), "cluster").crossJoin(F.broadcast(total)).select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def document_alignment(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how common their links are."""
    pair = tokenizer_pair()
    aligned = alignment.align_tokens(documents(spark, root), pair)
    groups = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    n_groups = F.when(F.col("groups") == "", 0).otherwise(F.length("groups") - F.length(F.replace("groups", F.lit(";"), F.lit(""))) + 1)
    aligned = save(aligned.select("doc_id", "n_a", "n_b", n_groups.cast("long").alias("n_groups"), groups.alias("groups_sha256"), "links"), "alignment")
    rated = alignment.rate_links(aligned, pair, alignment.count_links(aligned, pair))
    return rated.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Every document without its passages of 35 words and more that stand elsewhere too."""
    kept = passages.remove_repeated_passages(documents(spark, root))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
