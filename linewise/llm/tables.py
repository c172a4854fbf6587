"""Helpers shared by the text operators: written intermediates and bounded Arrow batches."""

from __future__ import annotations

import shutil
import tempfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

import linewise
from linewise.llm.words import HASHES
from linewise.session import new_run_dir

# Text handled at once inside a task; larger Arrow batches are sliced.
CHUNK_BYTES = 8 << 20


def documents(spark: SparkSession, root: str) -> DataFrame:
    """The ``documents`` table in the folder ``root``."""
    return spark.read.parquet(f"{root}/documents.parquet")


def save(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as Parquet in the cluster's shared folder and return the written copy.

    Later steps then read columns of a stored table, also after executors are
    lost. An empty frame comes back empty with its columns.
    """
    path = f"{new_run_dir(df.sparkSession, job)}/part"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def chunks(batches: Iterator[pa.RecordBatch], text: int = 1, most: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batches holding about ``most`` bytes of text each, one row at least."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        start = held = 0
        for row, size in enumerate(sizes):
            if held and held + size > most:
                yield batch.slice(start, row - start)
                start, held = row, 0
            held += int(size)
        if start < batch.num_rows:
            yield batch.slice(start)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the session's Python workers, once per session."""
    context = spark.sparkContext
    if not getattr(context, "_linewise_shipped", False):
        root = Path(linewise.__file__).parent
        archive = shutil.make_archive(f"{tempfile.mkdtemp(prefix='linewise-')}/linewise", "zip", root.parent, root.name)
        context.addPyFile(archive)
        context._linewise_shipped = True


def map_batches(df: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema) -> DataFrame:
    """``df.mapInArrow`` with this package at hand in the workers, which keep no memory between tasks."""
    ship_package(df.sparkSession)

    def run_and_release(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        HASHES.clear()
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(run_and_release, schema)


def map_groups(df: DataFrame, keys: list[str], run: Callable[..., pa.Table], schema: str, other: DataFrame | None = None) -> DataFrame:
    """Apply ``run`` to each group of ``df``, together with the same group of ``other`` if given."""
    ship_package(df.sparkSession)
    groups = df.groupBy(*keys)
    return groups.applyInArrow(run, schema) if other is None else groups.cogroup(other.groupBy(*keys)).applyInArrow(run, schema)
