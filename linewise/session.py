"""Where jobs write: a folder under the cluster's shared checkpoint directory."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the context's checkpoint dir).

    Where neither is set, a session that runs in one process gets a temporary
    folder; a cluster must name one that all its machines see.
    """
    path = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not path:
        try:
            path = spark.conf.get("spark.checkpoint.dir")
        except Exception:  # the key is not a SQL conf on every deployment
            path = None
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path and re.match(r"local(\[|$)", spark.sparkContext.master):
        path = tempfile.mkdtemp(prefix="linewise-")
        spark.sparkContext.setCheckpointDir(path)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: jobs that write tables need a shared folder"
        )
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/linewise/{job}/{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet in the shared folder and return the written copy.

    Use where one intermediate feeds several branches of a plan: each then reads the
    columns it needs, a lost executor does not force recomputation from the raw scan,
    and joins know the table's size. Select the needed columns before.
    """
    path = f"{new_run_dir(df.sparkSession, 'intermediate')}/part"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
