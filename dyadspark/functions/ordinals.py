"""Dense ordinals (0..n-1) over scan order or a sort order, computed without a single-task window.

Rows are numbered inside their partition, and every partition is offset by the row counts of the
partitions before it. Only the per-partition counts (one row per partition) pass through one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from dyadspark.sinks.staging import staged


def _with_offsets(rows: DataFrame, group: str, number: str, name: str) -> DataFrame:
    """``name`` = ``number`` plus the rows of all smaller groups; one count per group meets in one task."""
    counts = rows.groupBy(group).agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.orderBy(group).rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select(group, F.coalesce(before, F.lit(0)).alias("_off"))
    return rows.join(F.broadcast(offsets), group).withColumn(name, F.col("_off") + F.col(number)).drop(group, number, "_off")


def _number_partitions(df: DataFrame, name: str) -> DataFrame:
    """Number rows by partition and position. The tagged rows are stored first: computed twice, once to
    count and once to number, they could fall into different partitions."""
    tagged = staged(df.withColumn("_mid", F.monotonically_increasing_id()), "ordinals")
    split = tagged.select("*", F.shiftright("_mid", 33).alias("_pid"), F.col("_mid").bitwiseAND((1 << 33) - 1).alias("_at")).drop("_mid")
    return _with_offsets(split, "_pid", "_at", name)


def scan_ordinal(df: DataFrame, name: str = "row_no") -> DataFrame:
    """Number the rows of a scan in file order, by file name and then by place. Apply it directly to a
    file scan.

    Parquet scans take the reader's own row index; other input is stored once and numbered from that.
    """
    try:
        files = df.inputFiles()
        if files and all(f.endswith(".parquet") for f in files):
            if len(files) == 1:
                return df.select("*", F.col("_metadata.row_index").cast("long").alias(name))
            rows = df.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").cast("long").alias("_at"))
            return _with_offsets(rows, "_file", "_at", name)
    except AnalysisException:
        pass
    return _number_partitions(df, name)


def sorted_ordinal(df: DataFrame, order_cols: list[str], name: str = "rank",
                   num_partitions: int | None = None) -> DataFrame:
    """Number rows by ascending ``order_cols`` (ties in an unspecified but fixed order).

    The data is range-partitioned on the sort columns, sorted inside each partition and numbered with
    per-partition offsets, so no single task sees every row.
    """
    parts = [F.col(c).asc_nulls_first() for c in order_cols]
    ranged = (df.repartitionByRange(num_partitions, *parts) if num_partitions
              else df.repartitionByRange(*parts))
    return _number_partitions(ranged.sortWithinPartitions(*parts), name)
