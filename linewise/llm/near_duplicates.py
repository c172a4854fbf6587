"""Group near-duplicate documents with MinHash tables keyed by pairs of small bands.

Two collections of ``m`` bands are computed per document; joining every band of the
first with every band of the second gives ``m * m`` table keys for the cost of ``2 m``
bands. Documents that share a key are candidates. Bands that no other document has
can't be part of a shared key, so only documents with repeated bands get keys at all.

Equal shingle sets are merged first. Candidates that hang together form a family;
inside a family the exact similarity of full shingle sets decides every link. Large
families are cut into blocks and every pair of blocks is compared, so no task holds
more than two blocks and no pair of documents is ever a row.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linewise.llm.components import connected_components
from linewise.llm.tables import chunks, map_batches, save
from linewise.llm.words import mix, shingle_sets

WORDS = 5
SIMILARITY = 0.8
BAND_ROWS = 3
# Chance at most that a band collection misses two documents just similar enough.
MISS = 1e-4
BLOCK = 1024


def band_count(similarity: float) -> int:
    """Bands per collection that keep the chance of a miss under ``MISS``."""
    return math.ceil(math.log(MISS) / math.log(1 - similarity**BAND_ROWS))


def _bands(sets: list[np.ndarray], count: int) -> np.ndarray:
    """``2 * count`` band values per non-empty set; the second collection's are odd."""
    sizes = np.array([len(s) for s in sets])
    flat, starts = np.concatenate(sets), np.cumsum(sizes) - sizes
    factors = np.random.default_rng(9).integers(1, 2**63, 2 * count * BAND_ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    out = np.zeros((len(sets), 2 * count), np.uint64)
    for k, factor in enumerate(factors):
        band = k // BAND_ROWS
        out[:, band] = mix(out[:, band] + np.minimum.reduceat(flat * factor, starts) + np.uint64(k))
    out &= ~np.uint64(1)
    out[:, count:] |= np.uint64(1)
    return out


def sketch(docs: DataFrame, words: int, similarity: float) -> DataFrame:
    """Set size, a checksum of the shingle set and the bands of every document."""
    count = band_count(similarity)
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            sets = shingle_sets(batch.column(1).to_pylist(), words)
            full = [i for i, s in enumerate(sets) if len(s)]
            sums, bands = np.zeros(len(sets), np.int64), [None] * len(sets)
            if full:
                sums[full] = [int(mix(sets[i] * np.uint64(3)).sum().view(np.int64)) for i in full]
                for i, row in zip(full, _bands([sets[i] for i in full], count).view(np.int64)):
                    bands[i] = row
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array(sums), pa.array(bands, pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "set_sum", "bands"],
            )

    return map_batches(docs.select("doc_id", "text"), run, f"doc_id {id_type}, n_shingles long, set_sum long, bands array<long>")


def candidate_families(sets: DataFrame) -> DataFrame:
    """``node`` and ``component`` of the sets (``rep``, ``bands``) connected by shared table keys."""
    bands = sets.select("rep", F.explode("bands").alias("band"))
    repeated = bands.groupBy("band").count().where("count > 1").select("band")
    own = bands.join(repeated, "band").groupBy("rep").agg(F.collect_set("band").alias("bands"))
    keys = own.select(
        "rep",
        F.explode(F.expr("filter(bands, x -> x % 2 = 0)")).alias("first"),
        F.expr("filter(bands, x -> x % 2 != 0)").alias("others"),
    ).select("rep", F.explode(F.expr("transform(others, y -> xxhash64(first, y))")).alias("key"))
    keys = save(keys, "near-duplicates")
    hubs = keys.groupBy("key").agg(F.min("rep").alias("hub"), F.count("*").alias("n")).where("n > 1").select("key", "hub")
    stars = keys.join(hubs, "key").where("rep != hub").select(F.col("rep").alias("u"), F.col("hub").alias("v")).distinct()
    return connected_components(stars)


def _linked(sets: list[np.ndarray], sides: list[bool], similarity: float) -> list[tuple[int, int]]:
    """Pairs that link the similar sets together; where two blocks meet, across them only."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    flat = np.concatenate(sets)
    order = np.argsort(flat, kind="stable")
    _, first, held = np.unique(flat[order], return_index=True, return_counts=True)
    where = np.empty(len(flat), np.int64)
    where[order] = np.repeat(np.arange(len(first)), held)
    holders, ends = owner[order], np.cumsum(sizes)
    group = np.arange(len(sets))
    across = len(set(sides)) > 1
    sides = np.array(sides)
    links = []
    for i in range(len(sets) - 1):
        terms = where[ends[i] - sizes[i] : ends[i]]
        terms = terms[held[terms] > 1]
        n = held[terms]
        at = np.repeat(first[terms] - (np.cumsum(n) - n), n) + np.arange(n.sum())
        common = np.bincount(holders[at], minlength=len(sets))
        near = common * (100 + 100 * similarity) >= 100 * similarity * (sizes + sizes[i]) - 1e-6
        near &= (group != group[i]) & (common > 0)
        if across:
            near &= sides != sides[i]
        for j in np.flatnonzero(near).tolist():
            if group[j] != group[i]:
                links.append((i, j))
                group[group == group[j]] = group[i]
    return links


def exact_links(docs: DataFrame, families: DataFrame, words: int, similarity: float) -> DataFrame:
    """Edges ``u``, ``v`` that connect the documents of each family that are similar enough."""
    id_type = docs.schema["doc_id"].dataType.simpleString()
    blocks = families.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    members = families.join(blocks, "component").withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    members = members.select(F.col("node").alias("doc_id"), "component", "block", "blocks")
    # Sorted on both sides at any size, since the members grow with the documents.
    texts = docs.select("doc_id", "text").join(members.hint("merge"), "doc_id").dropDuplicates(["doc_id"])
    # A block meets every other block of its family once, and itself where it is alone.
    meets = F.expr("transform(sequence(0, blocks - 1), b -> struct(least(b, block) as low, greatest(b, block) as high))")
    tasks = texts.withColumn("pair", F.explode(meets)).select(
        F.xxhash64("component", "pair.low", "pair.high").alias("task"),
        "doc_id", "text", (F.col("block") == F.col("pair.high")).alias("side"),
    )

    def compare(ids: list, texts: list[str], sides: list[bool]) -> Iterator[pa.RecordBatch]:
        links = _linked(shingle_sets(texts, words), sides, similarity) if len(ids) > 1 else []
        if links:
            yield pa.RecordBatch.from_arrays([pa.array([ids[i] for i, _ in links]), pa.array([ids[j] for _, j in links])], names=["u", "v"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, rows = None, ([], [], [])
        for batch in batches:
            for own, *row in zip(*(c.to_pylist() for c in batch.columns)):
                if own != task:
                    yield from compare(*rows)
                    task, rows = own, ([], [], [])
                for column, value in zip(rows, row):
                    column.append(value)
        yield from compare(*rows)

    ordered = tasks.repartition("task").sortWithinPartitions("task")
    return map_batches(ordered, run, f"u {id_type}, v {id_type}")


def near_duplicate_groups(docs: DataFrame, *, words: int = WORDS, similarity: float = SIMILARITY) -> DataFrame:
    """Group documents whose sets of ``words``-word shingles are at least ``similarity`` alike.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id``
    that a chain of links reaches. A text with fewer words is one shingle; null texts
    and texts without words are linked with nothing. Repeated rows get a row each.
    Only ``doc_id`` and ``text`` are read; an empty table gives no rows.
    """
    sketches = save(sketch(docs, words, similarity), "near-duplicates")
    sets = sketches.where("n_shingles > 0").groupBy("n_shingles", "set_sum").agg(F.min_by("bands", "doc_id").alias("bands"), F.min("doc_id").alias("rep"))
    sets = save(sets, "near-duplicates")
    families = save(candidate_families(sets), "near-duplicates")
    linked = connected_components(exact_links(docs, families, words, similarity))
    named = sets.select("n_shingles", "set_sum", "rep").join(linked.withColumnRenamed("node", "rep"), "rep", "left")
    named = named.select("n_shingles", "set_sum", F.coalesce("component", "rep").alias("component_id"))
    return sketches.select("doc_id", "n_shingles", "set_sum").join(named, ["n_shingles", "set_sum"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def drop_near_duplicates(docs: DataFrame, *, words: int = WORDS, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with the document of smallest ``doc_id`` of each near-duplicate group; columns stay."""
    groups = near_duplicate_groups(docs, words=words, similarity=similarity)
    copies = groups.where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)
