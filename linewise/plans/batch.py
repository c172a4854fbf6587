"""Whole batch jobs: raw feeds to bronze, silver and gold, manifests and exports.

Layers hand over through files: silver reads the written bronze tables and gold
reads the written silver tables, so each layer's windows and shuffles run once.
Every run writes into its own folder under the shared folder and then takes the place of
the run before: :func:`linewise.plans.publish.current_table` reads the newest tables.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linewise import config
from linewise.operators import bronze as bronze_ops
from linewise.operators import gold, silver
from linewise.plans import inputs
from linewise.plans.publish import announce
from linewise.session import new_run_dir
from linewise.sources.layers import count_rows, read_csv, read_table, write_csv, write_table
from linewise.sources.raw import read_feeds

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("layer", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("valid_count", T.LongType()),
    ]
)
# Large silver facts are partitioned by day so daily KPIs prune partitions.
PARTITIONS = {"sensor": ["date"]}


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _announce(layer: str, tables: Mapping[str, DataFrame], paths: Mapping[str, str]) -> None:
    for df in list(tables.values())[:1]:
        announce(df.sparkSession, {f"{layer}/{name}": path for name, path in paths.items()})


def write_bronze(feeds: Mapping[str, DataFrame], out_dir: str, loaded_at) -> dict[str, str]:
    """Write one bronze table per feed; returns the table paths by domain."""
    paths = {}
    for domain, raw in feeds.items():
        path = f"{out_dir}/bronze/{domain}"
        write_table(bronze_ops.to_bronze(raw, config.FEEDS[domain], loaded_at), path)
        paths[domain] = path
    _announce("bronze", feeds, paths)
    return paths


def write_silver(silver_tables: Mapping[str, DataFrame], out_dir: str) -> dict[str, str]:
    """Write each silver table (invalid rows kept with their flags); returns paths by domain."""
    paths = {}
    for domain, df in silver_tables.items():
        path = f"{out_dir}/silver/{domain}"
        write_table(df, path, partition_by=PARTITIONS.get(domain, ()))
        paths[domain] = path
    _announce("silver", silver_tables, paths)
    return paths


def write_gold(gold_tables: Mapping[str, DataFrame], out_dir: str) -> dict[str, str]:
    paths = {}
    for name, df in gold_tables.items():
        path = f"{out_dir}/gold/{name}"
        write_table(df, path)
        paths[name] = path
    _announce("gold", gold_tables, paths)
    return paths


def _read_bronze_as_raw(spark: SparkSession, path: str, raw_columns: list[str]) -> DataFrame:
    return read_table(spark, path, raw_columns)


def _read_silver(spark: SparkSession, paths: Mapping[str, str], columns: Mapping[str, list[str]]) -> dict[str, DataFrame]:
    return {d: read_table(spark, p, columns[d]) for d, p in paths.items()}


def run_medallion(spark: SparkSession, feeds: Mapping[str, DataFrame], out_dir: str, loaded_at) -> DataFrame:
    """Bronze, silver and gold for the feeds present; returns the manifest of written tables.

    Daily OEE is built only when both sensor and machine-state feeds exist.
    """
    bronze_paths = write_bronze(feeds, out_dir, loaded_at)
    landed = {d: _read_bronze_as_raw(spark, p, feeds[d].columns) for d, p in bronze_paths.items()}
    cleaned = silver.build_silver(landed)
    silver_paths = write_silver(cleaned, out_dir)
    silver_tables = _read_silver(spark, silver_paths, {d: df.columns for d, df in cleaned.items()})
    gold_tables = gold.build_gold(silver_tables)
    gold_paths = write_gold(gold_tables, out_dir)
    return manifest(spark, bronze_paths, silver_paths, gold_paths)


def manifest(spark: SparkSession, bronze_paths, silver_paths, gold_paths) -> DataFrame:
    """Row and valid-row counts of every written table (all rows valid without ``_is_valid``)."""
    frames = []
    for layer, paths in (("bronze", bronze_paths), ("silver", silver_paths), ("gold", gold_paths)):
        for name, path in paths.items():
            frames.append(count_rows(read_table(spark, path), layer=layer, table_name=name))
    return _union(frames)


def medallion_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Run the whole batch on the feeds under ``root``; returns the manifest."""
    out_dir = new_run_dir(spark, "medallion")
    return run_medallion(spark, read_feeds(spark, root), out_dir, inputs.clock(spark))


def layer_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Run the batch and publish its manifest as a JSON file next to the tables."""
    out_dir = new_run_dir(spark, "medallion")
    table = run_medallion(spark, read_feeds(spark, root), out_dir, inputs.clock(spark))
    # The manifest has one row per written table (at most fifteen): one file.
    table.coalesce(1).write.mode("overwrite").json(f"{out_dir}/manifest")
    return spark.read.schema(MANIFEST_SCHEMA).json(f"{out_dir}/manifest")


def bronze_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Land every feed as bronze; returns the metadata of every landed row."""
    out_dir = new_run_dir(spark, "bronze")
    paths = write_bronze(read_feeds(spark, root), out_dir, inputs.clock(spark))
    frames = [
        read_table(spark, p).select(
            F.lit(d).alias("domain"), "ingest_seq", "_loaded_at", "_source_file", "_row_hash"
        )
        for d, p in paths.items()
    ]
    return _union(frames)


def silver_build(spark: SparkSession, root: str) -> DataFrame:
    """Write all silver tables; returns rows, valid and invalid rows per domain."""
    out_dir = new_run_dir(spark, "silver")
    paths = write_silver(silver.build_silver(read_feeds(spark, root)), out_dir)
    frames = [count_rows(read_table(spark, p), domain=d) for d, p in paths.items()]
    counts = _union(frames)
    return counts.select(
        "domain", "row_count", "valid_count", (F.col("row_count") - F.col("valid_count")).alias("invalid_count")
    )


def _gold_from_root(spark: SparkSession, root: str, out_dir: str) -> dict[str, str]:
    cleaned = silver.build_silver(read_feeds(spark, root))
    silver_paths = write_silver(cleaned, out_dir)
    silver_tables = _read_silver(spark, silver_paths, {d: df.columns for d, df in cleaned.items()})
    return write_gold(gold.build_gold(silver_tables), out_dir)


def gold_build(spark: SparkSession, root: str) -> DataFrame:
    """Write silver, then the five gold tables; returns gold row counts."""
    out_dir = new_run_dir(spark, "gold")
    paths = _gold_from_root(spark, root, out_dir)
    return _union([count_rows(read_table(spark, p), table_name=n).select("table_name", "row_count") for n, p in paths.items()])


def export_gold_csv(spark: SparkSession, root: str) -> DataFrame:
    """Export each gold table as a header CSV folder; returns the data rows read back per table.

    The log of published tables names each export's folder as ``csv/<table>``.
    """
    out_dir = new_run_dir(spark, "export")
    paths = _gold_from_root(spark, root, out_dir)
    frames, exports = [], {}
    for name, path in paths.items():
        table = read_table(spark, path)
        csv_path = exports[f"csv/{name}"] = f"{out_dir}/csv/{name}"
        write_csv(table, csv_path)
        back = read_csv(spark, csv_path, table.schema)
        frames.append(back.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count")))
    announce(spark, exports)
    return _union(frames)
