"""Shard downloads: fetch the tar shards of chosen batches, extract them, and record completion.

The plan (which shards) is a Catalyst plan over the catalog; shards already finished and extracted
by earlier runs are removed with an anti-join against the completion log, so a restarted run skips
them. Each remaining shard is one row of an Arrow-batched stage that downloads the tar (from a folder, an
object store or the web, going on where an earlier attempt stopped), writes its files beside it and only
then reports success. The downloaded tar, which the run itself made, is removed after extraction. The
target can be a mounted folder or any store that ``sinks.files`` writes to. The completion rows are
appended to the log once; a batch succeeds when all its shards do, and a failed batch does not stop
the others.
"""

from __future__ import annotations

import datetime
import os
import tarfile
import uuid
from functools import partial

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dyadspark.operators import manifest
from dyadspark.sinks import files

MAX_TASKS = 2000
SHARD_STATUS = ("run_id string, label string, split string, batch_idx int, archive_idx int, "
                "tar_path string, ok boolean, n_members int, error string, finished_at timestamp, "
                "extracted boolean")


def extract_shard(shard: str, folder: str) -> int:
    """Write the files of the tar ``shard`` into ``folder``, both by path or URI; returns how many.

    All headers are read first: a shard that is cut off, or has a member outside its folder, fails before any
    file is written. Of members with the same name the last one counts; links and devices are left out.
    """
    with files.open_seekable(shard) as source, tarfile.open(fileobj=source) as tar:
        # The filter needs some folder to tell which names lead out of it.
        members = {tarfile.data_filter(m, "/shard").name: m for m in tar if m.isfile()}
        for name, member in members.items():
            parts = iter(partial(tar.extractfile(member).read, files.STEP_BYTES), b"")
            files.atomic_write_parts(f"{folder}/{name}", parts)
    return len(members)


def _fetch_and_extract(source_root: str, out_root: str, extract: bool, run_id: str):
    def run(batches):
        for pdf in batches:
            rows = []
            for label, split, b, a, tar_path in zip(pdf["label"], pdf["split"], pdf["batch_idx"],
                                                    pdf["archive_idx"], pdf["tar_path"]):
                dest_tar = f"{out_root.rstrip('/')}/{tar_path}"
                try:
                    files.download(f"{source_root.rstrip('/')}/{tar_path}", dest_tar)
                    n = 0
                    if extract:
                        n = extract_shard(dest_tar, dest_tar.removesuffix(".tar"))
                        store, path = files.file_system(dest_tar)
                        store.delete_file(path)
                    rows.append((run_id, label, split, int(b), int(a), tar_path, True, n, None,
                                 datetime.datetime.now(datetime.timezone.utc), extract))
                except (OSError, tarfile.TarError, EOFError) as exc:
                    rows.append((run_id, label, split, int(b), int(a), tar_path, False, None,
                                 f"{type(exc).__name__}: {exc}", None, None))
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in SHARD_STATUS.split(", ")])
    return run


DONE_COLUMNS = ["label", "split", "batch_idx", "archive_idx", "extracted"]


def _with_own_log(done_shards: DataFrame, log_path: str) -> DataFrame:
    """Completion records of earlier runs plus those this job wrote to ``log_path`` before."""
    base = done_shards.select(*DONE_COLUMNS)
    try:
        own = done_shards.sparkSession.read.schema(SHARD_STATUS).parquet(log_path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return base  # the first run
    return base.unionByName(own.where("ok").select(*DONE_COLUMNS))


def ingest_archives(filelist: DataFrame, done_shards: DataFrame, source_root: str, out_root: str,
                    label=None, split=None, batches=None, archive_list=None, extract: bool = True,
                    log_path: str | None = None) -> DataFrame:
    """Fetch and extract the pending shards of a plan; returns one row per batch with ``ok``
    and the shards fetched, absent from the source, failed, and skipped as done before.

    ``log_path`` (default ``out_root/_done_shards``) receives this run's completion rows; a later run
    with the same ``log_path`` reads them back, so a restarted download skips what already finished.
    """
    plan = manifest.archive_plan(filelist, label, split, batches, archive_list)
    log_path = log_path or os.path.join(out_root, "_done_shards")
    done_shards = _with_own_log(done_shards, log_path)
    pending = manifest.pending_archives(plan, done_shards)
    run_id = f"run-{uuid.uuid4().hex[:12]}"
    # One shard per task, so a lost task repeats one download; very many shards share tasks, whose start costs more.
    n = min(max(1, pending.count()), MAX_TASKS)
    status = pending.repartition(n).mapInPandas(
        _fetch_and_extract(source_root, out_root, extract, run_id), SHARD_STATUS)
    status.drop("run_id").write.mode("append").parquet(os.path.join(log_path, f"run_id={run_id}"))
    this_run = filelist.sparkSession.read.parquet(os.path.join(log_path, f"run_id={run_id}")).withColumn(
        "run_id", F.lit(run_id))
    done_before = plan.join(manifest.pending_archives(plan, done_shards),
                            ["label", "split", "batch_idx", "archive_idx"], "left_anti").select(
        "batch_idx", F.lit(True).alias("ok"), F.lit(True).alias("skipped"), F.lit(False).alias("absent"))
    fetched = this_run.select("batch_idx", "ok", F.lit(False).alias("skipped"),
                              F.coalesce(F.col("error").rlike("^FileNotFoundError|^HTTPError: HTTP Error 40[34]"), F.lit(False)).alias("absent"))
    per_batch = done_before.unionByName(fetched).groupBy("batch_idx").agg(
        F.bool_and("ok").alias("ok"),
        F.count_if(~F.col("skipped") & F.col("ok")).alias("n_fetched"),
        F.count_if(F.col("absent")).alias("n_absent"),
        F.count_if(~F.col("ok") & ~F.col("absent")).alias("n_failed"),
        F.count_if(F.col("skipped")).alias("n_skipped"))
    return per_batch
