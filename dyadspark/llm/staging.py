"""Write a DataFrame once to the cluster's shared checkpoint folder and read it back."""

from __future__ import annotations

from pyspark.sql import DataFrame

from dyadspark.sinks.staging import default_output_root


def stage(df: DataFrame, name: str, codec: str = "zstd") -> DataFrame:
    """``df`` written once as Parquet under ``spark.checkpoint.dir`` and reread.

    Several later steps then read the same rows, lineage ends here, and a lost executor costs only
    its unfinished tasks.
    """
    path = default_output_root(df.sparkSession, f"llm/{name}")
    df.write.option("compression", codec).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
