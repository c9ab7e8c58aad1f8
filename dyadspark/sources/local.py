"""Local download folders in the archive layout ``<root>/label/split/BBBB/AAAA/<file_id>.<ext>``.

A folder arrives as a listing (``path``, ``size_bytes`` and optionally ``content``), for example from
``spark.read.format("binaryFile")`` or a table of files. Matching and grouping use only paths; tensor
archives are opened inside Arrow-batched tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dyadspark.functions import ids, tensors

DEFAULT_ROOT = "/mnt/corpus/local"
LAYOUT = (r"^(.*/[^/]+/[^/]+/[0-9]+/[0-9]+)/(V[0-9]+_S[0-9]+_I[0-9]+_P[0-9]+)\.(wav|mp4|json|npz)$")
KINDS = ["wav", "mp4", "json", "npz"]


def list_folder(spark: SparkSession, root: str, with_content: bool = False) -> DataFrame:
    """A recursive listing of a folder as ``path, modified, size_bytes`` (and ``content``)."""
    df = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
          .withColumnRenamed("length", "size_bytes").withColumnRenamed("modificationTime", "modified"))
    cols = ["path", "modified", "size_bytes"] + (["content"] if with_content else [])
    return df.select(*cols)


def _parent(path) -> F.Column:
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def _name(path) -> F.Column:
    return F.regexp_extract(path, r"[^/]*$", 0)


def match_local_files(filelist: DataFrame, local_files: DataFrame, root: str = DEFAULT_ROOT) -> DataFrame:
    """Files directly in each recording's archive folder whose name starts with its id.

    Each distinct id is placed by its first complete catalog line; an id with no file gives one row
    with ``path`` null and ``found`` false.
    """
    complete = filelist.dropna(subset=["label", "split", "batch_idx", "archive_idx"])
    first = F.min_by(F.struct("label", "split", "batch_idx", "archive_idx"), F.col("row_ord"))
    located = complete.groupBy("file_id").agg(first.alias("_f")).select(
        "file_id", F.concat(F.lit(root.rstrip("/") + "/"),
                            ids.archive_folder("_f.label", "_f.split", "_f.batch_idx", "_f.archive_idx"))
        .alias("folder"))
    listing = local_files.select("path", _parent(F.col("path")).alias("folder"),
                                 _name(F.col("path")).alias("_name"))
    # A file name is cut to the lengths that the folder's ids have, mostly one, and joined on folder and id.
    lengths = located.groupBy("folder").agg(F.collect_set(F.length("file_id")).alias("_lengths"))
    starts = F.transform(F.filter("_lengths", lambda n: n <= F.length("_name")), lambda n: F.substring(F.col("_name"), F.lit(1), n))
    hits = located.join(listing.join(lengths, "folder").select("path", "folder", F.explode(starts).alias("file_id")), ["folder", "file_id"])
    found = hits.select("file_id", "folder", "path", F.lit(True).alias("found"))
    missing = located.join(hits.select("file_id").distinct(), "file_id", "left_anti").select(
        "file_id", "folder", F.lit(None).cast("string").alias("path"), F.lit(False).alias("found"))
    return found.unionByName(missing)


def modality_status(matches: DataFrame) -> DataFrame:
    """Per present recording: audio and video paths, sorted JSON and NPZ paths, kinds found (0-4)."""
    hits = matches.where("found")

    def ends(ext):
        return F.col("path").endswith(f".{ext}")

    g = hits.groupBy("file_id", "folder").agg(
        F.min(F.when(ends("wav"), F.col("path"))).alias("audio_path"),
        F.min(F.when(ends("mp4"), F.col("path"))).alias("video_path"),
        F.array_sort(F.collect_list(F.when(ends("json"), F.col("path")))).alias("json_paths"),
        F.array_sort(F.collect_list(F.when(ends("npz"), F.col("path")))).alias("npz_paths"))
    n_found = (F.col("audio_path").isNotNull().cast("int") + F.col("video_path").isNotNull().cast("int")
               + (F.size("json_paths") > 0).cast("int") + (F.size("npz_paths") > 0).cast("int"))
    return g.withColumn("n_found", n_found.cast("int"))


def scan_recordings(local_files: DataFrame) -> DataFrame:
    """One row per recording found in the archive layout, with one path column per kind."""
    files = local_files.where(F.col("path").rlike(LAYOUT)).select(
        F.regexp_extract("path", LAYOUT, 2).alias("file_id"),
        F.regexp_extract("path", LAYOUT, 1).alias("folder"),
        F.regexp_extract("path", LAYOUT, 3).alias("ext"), "path")
    return files.groupBy("file_id", "folder").agg(
        *[F.min(F.when(F.col("ext") == k, F.col("path"))).alias(k) for k in KINDS])


FEATURES_SCHEMA = ("file_id string, tensor string, dtype string, shape array<int>, n_frames int, "
                   "value_sum double, ok boolean")
DOWNCAST_SCHEMA = ("file_id string, tensor string, dtype_in string, dtype_out string, shape array<int>, "
                   "value_sum double")


def _npz_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        rows = []
        for fid, content in zip(pdf["file_id"], pdf["content"]):
            try:
                members = tensors.read_npz(bytes(content))
            except Exception:  # a damaged archive or an object array fails the file
                rows.append((fid, None, None, None, None, None, False))
                continue
            for name, arr in members:
                shape = [int(d) for d in arr.shape]
                rows.append((fid, name, tensors.dtype_name(arr), shape, shape[0] if shape else None,
                             tensors.value_sum(arr), True))
        yield pd.DataFrame(rows, columns=["file_id", "tensor", "dtype", "shape", "n_frames", "value_sum", "ok"])


def _downcast_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        rows = []
        for fid, content in zip(pdf["file_id"], pdf["content"]):
            try:
                members = tensors.read_npz(bytes(content))
            except Exception:  # unreadable archives have no tensors to narrow
                continue
            for name, arr in members:
                out = tensors.downcast(arr)
                rows.append((fid, name, str(arr.dtype), str(out.dtype), [int(d) for d in arr.shape],
                             tensors.value_sum(out)))
        yield pd.DataFrame(rows, columns=["file_id", "tensor", "dtype_in", "dtype_out", "shape", "value_sum"])


def _npz_files(local_files: DataFrame) -> DataFrame:
    pattern = r"(?:^|/)(V[0-9]+_S[0-9]+_I[0-9]+_P[0-9]+)\.npz$"
    return local_files.where(F.col("path").rlike(pattern)).select(
        F.regexp_extract("path", pattern, 1).alias("file_id"), "content")


def scan_features(local_files: DataFrame) -> DataFrame:
    """Tensors of local NPZ bundles: name, dtype, shape, frames and element sum; bad files ok false."""
    return _npz_files(local_files).mapInPandas(_npz_rows, FEATURES_SCHEMA)


def downcast_floats(local_files: DataFrame) -> DataFrame:
    """Each tensor of the local NPZ bundles with float64 narrowed to float32 and its new element sum."""
    return _npz_files(local_files).mapInPandas(_downcast_rows, DOWNCAST_SCHEMA)



def _read_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        contents = []
        for path in pdf["path"]:
            try:
                with open(path[len("file:"):] if path.startswith("file:") else path, "rb") as fh:
                    contents.append(fh.read())
            except OSError:  # an unreadable file reads as missing content
                contents.append(None)
        yield pd.DataFrame({"path": list(pdf["path"]), "content": contents})


def read_contents(listing: DataFrame) -> DataFrame:
    """``path, content`` for each listed path, read inside the tasks (for small files such as JSON)."""
    return listing.select("path").mapInPandas(_read_batches, "path string, content binary")


FRAMES_SCHEMA = "file_id string, tensor string, frame int, values array<double>"


def _frame_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out = {"file_id": [], "tensor": [], "frame": [], "values": []}
        for fid, content in zip(pdf["file_id"], pdf["content"]):
            try:
                members = tensors.read_npz(bytes(content))
            except Exception:  # damaged archives have no frames
                continue
            for name, arr in members:
                if arr.ndim == 0:
                    continue
                flat = arr.reshape(arr.shape[0], -1).astype("float64")
                for i, row in enumerate(flat):
                    out["file_id"].append(fid)
                    out["tensor"].append(name)
                    out["frame"].append(i)
                    out["values"].append(row.tolist())
        yield pd.DataFrame(out)


def scan_feature_frames(local_files: DataFrame) -> DataFrame:
    """The frame view of local tensors: one row per (recording, tensor, frame at 30 Hz) with the
    frame's values flattened to doubles."""
    return _npz_files(local_files).mapInPandas(_frame_rows, FRAMES_SCHEMA)
