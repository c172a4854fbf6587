"""Pack documents into fixed-length token sequences by concatenating and cutting.

All documents form one long token stream. A first pass tokenizes each partition
once and stores the ids with each document's start inside its partition. The
partition totals, summed up in order, give each partition's place in the stream,
so a document's global offset is known without moving any text. A second pass
cuts the stream every ``length`` tokens: a document that crosses a cut yields one
piece per sequence, and sequences that cross partitions complete each other.
Only the last sequence can be short, so almost nothing is padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linewise.llm.tables import chunks, map_batches, save
from linewise.llm.vocabulary import WordIds

SEQUENCE_LENGTH = 2048
END_ID = 1


def tokenize(docs: DataFrame, tokenizer_json: str, *, end_id: int = END_ID) -> DataFrame:
    """Token ids of every document, with its start among the tokens of its partition.

    ``docs`` has ``doc_id`` and ``text``; a null text is empty. Returns ``part``,
    ``part_start``, ``doc_id``, ``doc_tokens`` and ``ids`` (little-endian unsigned
    32-bit ids, the last one ``end_id``).
    """
    model = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordIds.of(model.value)
        part, at = TaskContext.get().partitionId(), 0
        for batch in chunks(batches):
            ids = [words.encode(t or "") + end for t in batch.column(1).to_pylist()]
            counts = np.array([len(x) // 4 for x in ids], np.int64)
            starts = at + np.cumsum(counts) - counts
            at += int(counts.sum())
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(ids), part, np.int32)), pa.array(starts), batch.column(0), pa.array(counts), pa.array(ids, pa.binary())],
                names=["part", "part_start", "doc_id", "doc_tokens", "ids"],
            )

    return map_batches(docs.select("doc_id", "text"), run, f"part int, part_start long, doc_id {id_type}, doc_tokens long, ids binary"
    )


def pack(docs: DataFrame, tokenizer_json: str, *, length: int = SEQUENCE_LENGTH, end_id: int = END_ID) -> DataFrame:
    """One row per piece of a document inside a sequence of at most ``length`` tokens.

    Returns ``doc_id``, ``start`` (tokens of the document before the piece),
    ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset`` (position in the sequence). Null and empty texts
    hold the end id only; repeated rows are packed each; an empty table gives no
    piece. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    tokens = save(tokenize(docs, tokenizer_json, end_id=end_id), "packing")
    before = F.sum("total").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    # One row per partition of the input, whatever the number of documents.
    bases = tokens.groupBy("part").agg(F.sum("doc_tokens").alias("total")).select("part", F.coalesce(before, F.lit(0)).alias("base"))
    placed = tokens.join(F.broadcast(bases), "part").withColumn("at", F.col("base") + F.col("part_start"))
    last = F.expr(f"(at + doc_tokens - 1) div {length}")
    pieces = placed.withColumn("sequence_id", F.explode(F.sequence(F.expr(f"at div {length}"), last)))
    start = F.greatest(F.col("sequence_id") * length - F.col("at"), F.lit(0))
    end = F.least((F.col("sequence_id") + 1) * length - F.col("at"), F.col("doc_tokens"))
    return pieces.withColumns({"start": start, "end": end}).select(
        "doc_id",
        "start",
        (F.col("end") - F.col("start")).alias("length"),
        F.expr("substring(ids, int(4 * start + 1), int(4 * (end - start)))").alias("ids"),
        "doc_tokens",
        "sequence_id",
        (F.col("at") + F.col("start") - F.col("sequence_id") * length).alias("offset"),
    )


def sequences(pieces: DataFrame, *, length: int = SEQUENCE_LENGTH, pad_id: int = 0) -> DataFrame:
    """Whole sequences: ``sequence_id``, ``ids`` (binary) and ``n_tokens`` before padding.

    A short sequence is filled up with ``pad_id`` to ``length``, unless its size is
    a power of two already. A group holds ``length`` tokens at most.
    """
    joined = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    pad = np.array([pad_id], "<u4").tobytes().hex()
    rows = pieces.groupBy("sequence_id").agg(F.sum("length").alias("n_tokens"), joined.alias("parts"))
    body = F.expr("aggregate(parts, X'', (a, p) -> a || p.ids)")
    fill = F.when(F.bit_count("n_tokens") == 1, 0).otherwise(length - F.col("n_tokens")).cast("int")
    return rows.select("sequence_id", "n_tokens", F.concat(body, F.unhex(F.repeat(F.lit(pad), fill))).alias("ids"))
