"""Fresh output and staging folders under the cluster's shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def default_output_root(spark: SparkSession, name: str) -> str:
    """A new folder for a job's files under ``spark.checkpoint.dir`` (shared by all executors)."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        base = jdir.get() if jdir.isDefined() else None
    if not base:
        raise ValueError("no output folder given and spark.checkpoint.dir is not set")
    return f"{base.rstrip('/')}/dyadspark/{name}/{uuid.uuid4().hex}"


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a staging table and read back, cutting its lineage.

    Later multi-pass steps (sorting, numbering) then read the small staged table instead of
    recomputing the plan that produced it.
    """
    path = default_output_root(df.sparkSession, f"staging/{name}")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
