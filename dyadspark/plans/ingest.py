"""Ingest: turn a selection of recordings into fetched assets and bundles in the archive layout.

The pipeline is one Catalyst plan up to the per-row I/O: locate each distinct recording at its first
catalog line, expand its manifest from the asset registry, and join the store listing and documents
to decide each asset's status. Only the I/O stages (copying media, writing bundle files) run Python,
in Arrow batches, one recording or object at a time. Side effects run once per call: their status
tables are written to ``out_root`` and read back, so later actions never repeat a fetch.
"""

from __future__ import annotations

import uuid
import warnings

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dyadspark.functions import ids, jsontext, tensors
from dyadspark.operators import manifest
from dyadspark.sinks import files
from dyadspark.sinks.staging import default_output_root, staged

INGEST_COLUMNS = ["file_id", "group_rank", "member_rank", "status", "local_dir", "assets_ok",
                  "assets_absent", "bundle_keys"]


def _manifest_with_status(requested, filelist, registry, remote_objects, metadata_docs,
                          include_video, groups, require_found=False):
    entries = manifest.select_entries(manifest.registry_entries(registry), include_video, groups)
    located = manifest.locate_requested(requested, filelist, require_found=require_found)
    assets = manifest.expand_assets(located, entries)
    return located, manifest.asset_status(assets, remote_objects, metadata_docs)


def _local_dir(prefix: str | None = None):
    folder = ids.archive_folder("label", "split", "batch_idx", "archive_idx")
    if prefix:
        return F.concat(F.lit(prefix.rstrip("/") + "/"), folder)
    return folder


def persist_status(df: DataFrame, out_root: str, name: str) -> DataFrame:
    """Write a status table once and read it back, so the side effects behind it never rerun."""
    path = f"{out_root.rstrip('/')}/_status/{name}-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def _report_failures(written: DataFrame, what: str, fatal: bool = False) -> None:
    """Warn of files that a status table says were not written, or fail the job."""
    failed = written.where("NOT ok").agg(F.count("*").alias("n"), F.first("error").alias("error")).first()
    if not failed["n"]:
        return
    message = f"{failed['n']} {what} were not written; the first error: {failed['error']}"
    if fatal:
        raise OSError(message)
    warnings.warn(message, stacklevel=3)


def copy_media(status: DataFrame, source_root: str, out_root: str) -> DataFrame:
    """Copy listed audio and video objects into ``out_root/<local_dir>/<file_id>.<ext>``."""
    media = status.where(F.col("asset_group").isin(manifest.MEDIA_GROUPS) & (F.col("status") == "ok"))
    todo = media.select(
        "file_id", "ordinal",
        F.concat(F.lit(source_root.rstrip("/") + "/"), F.col("object_key")).alias("source"),
        F.concat(_local_dir(out_root), F.lit("/"), F.col("file_id"), F.lit("."), F.col("ext")).alias("path"))
    spark = status.sparkSession
    n = max(1, spark.sparkContext.defaultParallelism)
    copied = files.copy_objects(todo.repartition(n))
    return todo.join(copied, ["source", "path"], "left")


def fetch_assets(requested: DataFrame, filelist: DataFrame, registry: DataFrame,
                 remote_objects: DataFrame, metadata_docs: DataFrame, include_video: bool = True,
                 groups=None, dry_run: bool = True, source_root: str | None = None,
                 out_root: str | None = None) -> DataFrame:
    """Status of every manifest asset: ``ok``, ``absent`` or ``failed``, with bytes and error.

    As for the manifest, a requested id that is not in the catalog fails the job.

    A real run with ``source_root`` and ``out_root`` copies audio and video into the recording's
    folder; a copy answered with HTTP 403 turns the asset ``absent``, any other failed copy turns it
    ``failed``. A dry run writes nothing.
    """
    _, status = _manifest_with_status(requested, filelist, registry, remote_objects, metadata_docs,
                                      include_video, groups, require_found=True)
    if not dry_run and source_root and out_root:
        copies = persist_status(copy_media(status, source_root, out_root)
                                 .select("file_id", "ordinal", "ok", "absent", "error"), out_root, "copies")
        status = status.join(copies.withColumnRenamed("error", "copy_error"), ["file_id", "ordinal"],
                             "left")
        failed = F.col("ok") == F.lit(False)
        new_status = (F.when(failed & F.col("absent"), F.lit("absent"))
                      .when(failed, F.lit("failed")).otherwise(F.col("status")))
        status = (status.withColumn("status", new_status)
                  .withColumn("bytes", F.when(F.col("status") != "absent", F.col("bytes")))
                  .withColumn("error", F.when(failed, F.col("copy_error")).otherwise(F.col("error"))))
    status = status.select("file_id", "ordinal", "object_key", "status", "bytes", "error")
    return status if dry_run or not out_root else persist_status(status, out_root, "assets")


def bundle_documents(entries: DataFrame) -> DataFrame:
    """One JSON object text per recording from ``file_id, bundle_key, value_json`` rows, keys sorted."""
    pair = F.concat(jsontext.json_string(F.col("bundle_key")), F.lit(":"), F.col("value_json"))
    g = entries.groupBy("file_id").agg(
        F.array_sort(F.collect_list(F.struct("bundle_key", pair.alias("kv")))).alias("_e"))
    return g.select("file_id", F.col("_e.bundle_key").alias("bundle_keys"),
                    F.concat(F.lit("{"), F.array_join(F.col("_e.kv"), ","), F.lit("}")).alias("text"))


def write_json_bundles(entries: DataFrame, located: DataFrame, out_root: str) -> DataFrame:
    """Write ``<file_id>.json`` into each recording's folder, replacing an older bundle.

    A bundle that cannot be written fails the job, after all others were tried. Returns ``file_id, path, bundle_keys`` for the files written.
    """
    docs = bundle_documents(entries).join(located, "file_id")
    todo = docs.select("file_id", "bundle_keys",
                       F.concat(_local_dir(out_root), F.lit("/"), F.col("file_id"), F.lit(".json"))
                       .alias("path"), F.col("text").alias("data"))
    written = persist_status(
        todo.join(files.write_files(todo.select("path", "data")), "path")
        .select("file_id", "path", "bundle_keys", "ok", "error"), out_root, "json_bundles")
    _report_failures(written, "JSON bundles", fatal=True)
    return written.where("ok").select("file_id", "path", "bundle_keys")


_NPZ_SCHEMA = "file_id string, path string, members array<string>, ok boolean, error string"


def _write_npz_batches(batches):
    for pdf in batches:
        out = {"file_id": [], "path": [], "members": [], "ok": [], "error": []}
        for fid, path, names, sources in zip(pdf["file_id"], pdf["path"], pdf["names"], pdf["sources"]):
            out["file_id"].append(fid)
            out["path"].append(path)
            try:
                arrays = {}
                for name, src in zip(names, sources):
                    with files.open_source(src) as source:
                        arrays[name] = tensors.downcast(tensors.load_npy(source.read()))
                files.atomic_write(path, tensors.npz_bytes(arrays))
                out["members"].append(sorted(arrays))
                out["ok"].append(True)
                out["error"].append(None)
            except Exception as exc:  # a bad recording becomes a status row
                out["members"].append(None)
                out["ok"].append(False)
                out["error"].append(f"{type(exc).__name__}: {exc}")
        yield pd.DataFrame(out)


def write_feature_bundles(objects: DataFrame, located: DataFrame, source_root: str,
                          out_root: str) -> DataFrame:
    """Write ``<file_id>.npz`` (uncompressed, keys sorted, float64 stored as float32) per recording
    that has at least one listed tensor; recordings without tensors get no file and no row.
    """
    named = objects.select(
        "file_id", F.concat_ws(":", "asset_group", "feature").alias("name"),
        F.concat(F.lit(source_root.rstrip("/") + "/"), F.col("object_key")).alias("source"))
    g = named.groupBy("file_id").agg(F.array_sort(F.collect_list(F.struct("name", "source"))).alias("_t"))
    todo = g.join(located, "file_id").select(
        "file_id", F.concat(_local_dir(out_root), F.lit("/"), F.col("file_id"), F.lit(".npz")).alias("path"),
        F.col("_t.name").alias("names"), F.col("_t.source").alias("sources"))
    n = max(1, objects.sparkSession.sparkContext.defaultParallelism)
    written = persist_status(todo.repartition(n).mapInPandas(_write_npz_batches, _NPZ_SCHEMA),
                              out_root, "feature_bundles")
    _report_failures(written, "feature bundles")
    return written.where("ok").select("file_id", "path", "members")


def ingest_recordings(selection: DataFrame, filelist: DataFrame, registry: DataFrame,
                      remote_objects: DataFrame, metadata_docs: DataFrame, include_video: bool = True,
                      groups=None, dry_run: bool = False, out_root: str | None = None,
                      source_root: str | None = None) -> DataFrame:
    """Ingest a selection (``file_id, group_rank, member_rank``) and return one status row per row.

    Each distinct recording is fetched once. A real run writes ``<file_id>.json`` always (replacing an
    older one), ``<file_id>.npz`` when a tensor is fetched, and copies audio and video when
    ``source_root`` is given. A dry run writes nothing and returns the same rows.
    """
    if not dry_run:
        # A real run reads the selection several times (statuses, bundles, copies): stage it once.
        selection = staged(selection.select("file_id", "group_rank", "member_rank"), "selection")
    requested = selection.select("file_id").distinct()
    located, status = _manifest_with_status(requested, filelist, registry, remote_objects,
                                            metadata_docs, include_video, groups)
    is_doc = F.col("asset_group").isin(manifest.DOCUMENT_GROUPS)
    ok = F.col("status") == "ok"
    per_id = status.groupBy("file_id").agg(
        F.count_if(ok).cast("int").alias("assets_ok"),
        F.count_if(~ok).cast("int").alias("assets_absent"),
        F.max(ok & (F.col("asset_group") == "metadata") & (F.col("feature") == "vad")).alias("_vad"),
        F.collect_list(F.when(is_doc & ok, F.concat_ws(":", "asset_group", "feature"))).alias("_keys"))
    info = located.join(per_id, "file_id", "left").select(
        "file_id", _local_dir().alias("local_dir"),
        F.coalesce("assets_ok", F.lit(0)).alias("assets_ok"),
        F.coalesce("assets_absent", F.lit(0)).alias("assets_absent"),
        F.when(F.coalesce("_vad", F.lit(False)), F.lit("ok")).otherwise(F.lit("incomplete")).alias("status"),
        F.array_sort(F.array_union(F.array(F.lit("id")),
                                   F.coalesce("_keys", F.array().cast("array<string>")))).alias("bundle_keys"))
    out = selection.join(info, "file_id", "left").select(
        "file_id", F.col("group_rank").cast("int"), F.col("member_rank").cast("int"),
        F.coalesce("status", F.lit("unknown")).alias("status"), "local_dir",
        F.coalesce("assets_ok", F.lit(0)).cast("int").alias("assets_ok"),
        F.coalesce("assets_absent", F.lit(0)).cast("int").alias("assets_absent"),
        F.coalesce("bundle_keys", F.array().cast("array<string>")).alias("bundle_keys"))
    if dry_run:
        return out
    if out_root is None:
        out_root = default_output_root(selection.sparkSession, "ingest")
    entries = manifest.bundle_entries(requested, filelist, registry, remote_objects, metadata_docs,
                                      groups=groups)
    write_json_bundles(entries, located, out_root).count()
    if source_root:
        copies = persist_status(copy_media(status, source_root, out_root).select("file_id", "ordinal", "ok", "absent", "error"),
                                out_root, "copies")
        _report_failures(copies.where("NOT absent"), "audio or video files")
        if groups is None or set(manifest.resolve_groups(groups, manifest.registry_entries(registry))) \
                & set(manifest.TENSOR_GROUPS):
            _, objects = manifest.tensor_objects(requested, filelist, registry, remote_objects, groups)
            write_feature_bundles(objects, located, source_root, out_root).count()
    return out
