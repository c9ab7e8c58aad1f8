"""Jobs over a data folder: each takes a SparkSession and the folder holding ``<table>.parquet``.

Every job reads whole tables and returns a lazy DataFrame; jobs that also write files take their
output folder as an argument. Parameters default to the catalog's defaults (``improvised``/``dev``,
preferred vendors ``V00``/``V01``); list-based jobs name the key list to read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dyadspark.operators import arousal, audio, dialogue
from dyadspark.operators import catalog as cat_ops
from dyadspark.operators import curation, folds, manifest, selection
from dyadspark.sinks.staging import staged
from dyadspark.sources import shards, store, tables


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return tables.read_table(spark, data_dir, name)


def _keys(spark, data_dir, list_name, validate=True):
    return tables.scan_key_list(_t(spark, data_dir, "key_lists"), list_name, validate)


# ---------------------------------------------------------------- sources


def _out(spark, name, path):
    from dyadspark.plans import ingest
    return path or ingest.default_output_root(spark, name)


def scan_catalog(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                 write: bool = True) -> DataFrame:
    """The catalog with declared types, parsed parts and validity.

    With ``write`` the valid lines are stored as Parquet partitioned by label and split and the
    invalid ones in a quarantine table, under ``out_dir`` (default: a new folder under the
    checkpoint folder).
    """
    scanned = tables.scan_catalog(_t(spark, data_dir, "filelist"))
    if write:
        tables.write_catalog(scanned, _out(spark, "catalog", out_dir))
    return scanned


def scan_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.scan_dimensions(_t(spark, data_dir, "relationships"), _t(spark, data_dir, "prompts"),
                                  _t(spark, data_dir, "participants"))


def scan_key_list(spark: SparkSession, data_dir: str, list_name: str = "session_sample") -> DataFrame:
    return _keys(spark, data_dir, list_name)


def parse_partial_keys(spark: SparkSession, data_dir: str, list_name: str = "session_sample") -> DataFrame:
    from dyadspark.operators.keys import parse_partial_keys as parse
    return parse(_keys(spark, data_dir, list_name))


# ---------------------------------------------------------------- catalog


def filter_catalog(spark, data_dir, label=None, split=None, stored_in=None):
    """The catalog's lines of one label and split; with ``stored_in`` from the folder that ``scan_catalog``
    wrote, of which only that label and split are read."""
    catalog = tables.read_stored_catalog(spark, stored_in) if stored_in else _t(spark, data_dir, "filelist")
    return cat_ops.filter_catalog(catalog, label, split)


def sampling_candidates(spark, data_dir, label=None, split=None, vendors=None):
    return cat_ops.sampling_candidates(_t(spark, data_dir, "filelist"), label, split, vendors)


def available_sessions(spark, data_dir, label=None, split=None, limit=None):
    return cat_ops.available_keys(_t(spark, data_dir, "filelist"), "session", label, split, limit)


def available_interactions(spark, data_dir, label=None, split=None, limit=None):
    return cat_ops.available_keys(_t(spark, data_dir, "filelist"), "interaction", label, split, limit)


def available_file_ids(spark, data_dir, label=None, split=None, limit=None):
    return cat_ops.available_keys(_t(spark, data_dir, "filelist"), "file_id", label, split, limit)


def list_batches(spark, data_dir, label=None, split=None):
    return cat_ops.list_batches(_t(spark, data_dir, "filelist"), label, split)


def list_archives(spark, data_dir, label=None, split=None, batch=0):
    return cat_ops.list_archives(_t(spark, data_dir, "filelist"), label, split, batch)


def interaction_summary(spark, data_dir, label=None, split=None):
    return cat_ops.interaction_summary(_t(spark, data_dir, "filelist"), label, split)


def interactions_with_pairs(spark, data_dir, label=None, split=None, min_rows=2):
    return cat_ops.interactions_with_pairs(_t(spark, data_dir, "filelist"), label, split, min_rows)


def sessions_with_min_recordings(spark, data_dir, label=None, split=None, n=1):
    return cat_ops.sessions_with_min_recordings(_t(spark, data_dir, "filelist"), label, split, n)


def dataset_stats(spark, data_dir):
    return cat_ops.dataset_stats(_t(spark, data_dir, "filelist"))


def parse_file_ids(spark, data_dir):
    return cat_ops.parse_file_ids(_t(spark, data_dir, "filelist"))


def format_keys(spark, data_dir):
    return cat_ops.format_keys(_t(spark, data_dir, "filelist"))


def unparsed_file_ids(spark, data_dir):
    return cat_ops.unparsed_file_ids(_t(spark, data_dir, "filelist"))


def catalog_conflicts(spark, data_dir):
    return cat_ops.catalog_conflicts(_t(spark, data_dir, "filelist"))


def storage_paths(spark, data_dir):
    return cat_ops.storage_paths(_t(spark, data_dir, "filelist"))


# ---------------------------------------------------------------- selection


def resolve_session_keys(spark, data_dir, list_name="all_sessions", label=None, split=None):
    return selection.resolve_keys(_keys(spark, data_dir, list_name), _t(spark, data_dir, "filelist"),
                                  "session", label, split)


def resolve_interaction_keys(spark, data_dir, list_name="pair_keys", label=None, split=None):
    return selection.resolve_keys(_keys(spark, data_dir, list_name), _t(spark, data_dir, "filelist"),
                                  "interaction", label, split)


def locate_recordings(spark, data_dir, list_name="single_ids"):
    return selection.locate_recordings(_keys(spark, data_dir, list_name), _t(spark, data_dir, "filelist"))


def interaction_pairs(spark, data_dir, list_name="pair_keys", num_pairs=1, label=None, split=None):
    return selection.interaction_pairs(_keys(spark, data_dir, list_name), _t(spark, data_dir, "filelist"),
                                       num_pairs, label, split)


def session_groups(spark, data_dir, list_name="all_sessions", recordings_per_session=None,
                   num_sessions=None, label=None, split=None):
    return selection.session_groups(_keys(spark, data_dir, list_name), _t(spark, data_dir, "filelist"),
                                    recordings_per_session, num_sessions, label, split)


def flatten_selection(spark, data_dir, list_name="all_sessions", recordings_per_session=None,
                      num_sessions=None, label=None, split=None):
    groups = session_groups(spark, data_dir, list_name, recordings_per_session, num_sessions, label, split)
    return selection.flatten_selection(groups)


def sample_recordings(spark, data_dir, n=1, seed=42, label=None, split=None, vendors=None):
    return selection.sample_recordings(_t(spark, data_dir, "filelist"), n, seed, label, split, vendors)


def sample_pairs(spark, data_dir, n=1, seed=42, label=None, split=None, vendors=None):
    return selection.sample_pairs(_t(spark, data_dir, "filelist"), n, seed, label, split, vendors)


def sample_sessions(spark, data_dir, n=1, k=4, seed=42, label=None, split=None, vendors=None):
    return selection.sample_sessions(_t(spark, data_dir, "filelist"), n, k, seed, label, split, vendors)


# ---------------------------------------------------------------- curation


def _interaction_table(spark, data_dir):
    return curation.build_interaction_table(
        _t(spark, data_dir, "filelist"), _t(spark, data_dir, "relationships"),
        _t(spark, data_dir, "prompts"), _t(spark, data_dir, "participants"))


def build_interaction_table(spark, data_dir, out_path=None, write=True):
    """The wide interaction table; with ``write`` also exported sorted, as Parquet (``table``) and
    as CSV with participant ids joined by '|' (``csv``), under ``out_path``."""
    table = _interaction_table(spark, data_dir)
    if write:
        root = _out(spark, "interaction_table", out_path).rstrip("/")
        curation.write_interaction_table(table, f"{root}/table", "parquet")
        # The stored table is the result: the CSV export and the caller read it, not the plan again.
        table = spark.read.parquet(f"{root}/table")
        curation.write_interaction_table(table, f"{root}/csv", "csv")
    return table


def clean_interaction_table(spark, data_dir):
    """The interaction table with ``Undisclosed`` and empty cells turned into nulls."""
    return curation.sentinels_to_null(_interaction_table(spark, data_dir))


def cohort_interactions(spark, data_dir):
    return curation.cohort_interactions(clean_interaction_table(spark, data_dir))


def personality_complete_cohort(spark, data_dir):
    return curation.personality_complete_cohort(clean_interaction_table(spark, data_dir))


def relationship_counts(spark, data_dir):
    return curation.relationship_counts(clean_interaction_table(spark, data_dir))


def cohort_funnel(spark, data_dir):
    return curation.cohort_funnel(clean_interaction_table(spark, data_dir))


def cohort_session_keys(spark, data_dir, keys_from="complete", out_path=None, write=True):
    """Distinct padded session keys of the cohort; with ``write`` also one JSON array file."""
    keys = curation.cohort_session_keys(clean_interaction_table(spark, data_dir), keys_from)
    if write:
        keys = staged(keys, "session_keys")  # written to the file and returned, computed once
        curation.write_key_array(keys, "session_key", _out(spark, "session_keys", out_path))
    return keys


def cohort_report(spark, data_dir):
    return curation.cohort_report(clean_interaction_table(spark, data_dir))


# ---------------------------------------------------------------- store and manifests


def _ids(spark, data_dir, list_name):
    return _keys(spark, data_dir, list_name).select(F.col("key").alias("file_id"))


def asset_manifest(spark, data_dir, list_name="single_ids", include_video=True, groups=None):
    return manifest.asset_manifest(_ids(spark, data_dir, list_name), _t(spark, data_dir, "filelist"),
                                   _t(spark, data_dir, "asset_registry"), include_video, groups)


def audio_metadata_manifest(spark, data_dir, list_name="single_ids"):
    return asset_manifest(spark, data_dir, list_name, include_video=False, groups=["metadata"])


def fetch_assets(spark, data_dir, list_name="single_ids", include_video=True, groups=None,
                 dry_run=True, source_root=None, out_root=None):
    """Fetch statuses of every manifest asset; with ``source_root`` and ``out_root`` also copy media."""
    from dyadspark.plans import ingest
    return ingest.fetch_assets(
        _ids(spark, data_dir, list_name), _t(spark, data_dir, "filelist"),
        _t(spark, data_dir, "asset_registry"), _t(spark, data_dir, "remote_objects"),
        _t(spark, data_dir, "metadata_docs"), include_video=include_video, groups=groups,
        dry_run=dry_run, source_root=source_root, out_root=out_root)


def archive_plan(spark, data_dir, label=None, split=None, batches=None, archive_list=None):
    return manifest.archive_plan(_t(spark, data_dir, "filelist"), label, split, batches, archive_list)


def pending_archives(spark, data_dir, label=None, split=None, batches=None, archive_list=None):
    plan = archive_plan(spark, data_dir, label, split, batches, archive_list)
    return manifest.pending_archives(plan, _t(spark, data_dir, "done_shards"))


def archive_sizes(spark, data_dir, label=None, split=None, batches=None, archive_list=None):
    plan = archive_plan(spark, data_dir, label, split, batches, archive_list)
    return manifest.archive_sizes(plan, _t(spark, data_dir, "remote_objects"))


def feature_availability(spark, data_dir, list_name="single_ids"):
    return manifest.feature_availability(
        _ids(spark, data_dir, list_name), _t(spark, data_dir, "filelist"),
        _t(spark, data_dir, "asset_registry"), _t(spark, data_dir, "remote_objects"))


def missing_required_assets(spark, data_dir):
    return manifest.missing_required_assets(_t(spark, data_dir, "filelist"),
                                            _t(spark, data_dir, "remote_objects"))


def cohort_download_plan(spark, data_dir):
    from dyadspark.sinks.staging import staged
    # The session keys come out of the whole curation plan; stage them once for the lookups.
    keys = staged(cohort_session_keys(spark, data_dir, write=False), "download_keys")
    return manifest.download_plan(keys, _t(spark, data_dir, "filelist"),
                                  _t(spark, data_dir, "asset_registry"),
                                  _t(spark, data_dir, "remote_objects"))


def bundle_features(spark, data_dir, list_name="single_ids", groups=None):
    return manifest.bundle_features(
        _ids(spark, data_dir, list_name), _t(spark, data_dir, "filelist"),
        _t(spark, data_dir, "asset_registry"), _t(spark, data_dir, "remote_objects"), groups)


def bundle_metadata(spark, data_dir, list_name="single_ids"):
    return manifest.bundle_entries(
        _ids(spark, data_dir, list_name), _t(spark, data_dir, "filelist"),
        _t(spark, data_dir, "asset_registry"), _t(spark, data_dir, "remote_objects"),
        _t(spark, data_dir, "metadata_docs"))


def scan_timed_metadata(spark, data_dir):
    return store.scan_timed_metadata(_t(spark, data_dir, "metadata_docs"))


def scan_annotations(spark, data_dir):
    return store.scan_annotations(_t(spark, data_dir, "metadata_docs"))


# ---------------------------------------------------------------- ingest


def _ingest(spark, data_dir, selection_df, include_video=True, groups=None, dry_run=False,
            out_root=None, source_root=None):
    from dyadspark.plans import ingest
    return ingest.ingest_recordings(
        selection_df, _t(spark, data_dir, "filelist"), _t(spark, data_dir, "asset_registry"),
        _t(spark, data_dir, "remote_objects"), _t(spark, data_dir, "metadata_docs"),
        include_video=include_video, groups=groups, dry_run=dry_run, out_root=out_root,
        source_root=source_root)


def ingest_recordings(spark, data_dir, list_name="single_ids", include_video=True, groups=None,
                      dry_run=False, out_root=None, source_root=None):
    """Ingest an explicit id list; distinct ids keep their first position as ``member_rank``."""
    keys = _keys(spark, data_dir, list_name)
    firsts = keys.where(F.col("key").isNotNull()).groupBy("key").agg(F.min("pos").alias("_p"))
    ranked = selection.rank_within(firsts.withColumn("_g", F.lit(0)), ["_g"], ["_p"], "member_rank")
    chosen = ranked.select(F.col("key").alias("file_id"), F.lit(0).alias("group_rank"), "member_rank")
    return _ingest(spark, data_dir, chosen, include_video, groups, dry_run, out_root, source_root)


def ingest_session_keys(spark, data_dir, list_name="all_sessions", label="naturalistic", split="test",
                        groups=("metadata",), include_video=False, dry_run=False, out_root=None,
                        source_root=None):
    """Resolve a session key list to all its recordings and ingest their metadata."""
    resolved = selection.resolve_keys(_keys(spark, data_dir, list_name), _t(spark, data_dir, "filelist"),
                                      "session", label, split)
    chosen = resolved.select("file_id", F.col("key_pos").alias("group_rank"), "member_rank")
    return _ingest(spark, data_dir, chosen, include_video, list(groups) if groups else None, dry_run,
                   out_root, source_root)


def ingest_random_sample(spark, data_dir, n=10, seed=42, label="improvised", split="dev",
                         dry_run=False, out_root=None, source_root=None):
    """Ingest all assets of a seeded sample of preferred-vendor recordings."""
    chosen = selection.sample_recordings(_t(spark, data_dir, "filelist"), n, seed, label, split)
    return _ingest(spark, data_dir, chosen.select("file_id", "group_rank", "member_rank"), True, None,
                   dry_run, out_root, source_root)


def ingest_interaction_pairs(spark, data_dir, list_name="pair_keys", num_pairs=1, label="improvised",
                             split="dev", dry_run=False, out_root=None, source_root=None):
    """Ingest both sides of the first two recordings of requested conversations."""
    chosen = selection.interaction_pairs(_keys(spark, data_dir, list_name), _t(spark, data_dir, "filelist"),
                                         num_pairs, label, split)
    return _ingest(spark, data_dir, chosen.select("file_id", "group_rank", "member_rank"), True, None,
                   dry_run, out_root, source_root)


def write_json_bundles(spark, data_dir, list_name="single_ids", out_root=None):
    """Write each listed recording's JSON bundle into its archive folder under ``out_root``."""
    from dyadspark.plans import ingest
    out_root = out_root or ingest.default_output_root(spark, "json_bundles")
    requested = _ids(spark, data_dir, list_name)
    filelist = _t(spark, data_dir, "filelist")
    entries = manifest.bundle_entries(requested, filelist, _t(spark, data_dir, "asset_registry"),
                                      _t(spark, data_dir, "remote_objects"),
                                      _t(spark, data_dir, "metadata_docs"))
    located = manifest.locate_requested(requested, filelist, require_found=False)
    return ingest.write_json_bundles(entries, located, out_root)


def write_feature_bundles(spark, data_dir, source_root, list_name="single_ids", groups=None,
                          out_root=None):
    """Write each listed recording's tensors from ``source_root`` as one NPZ under ``out_root``."""
    from dyadspark.plans import ingest
    out_root = out_root or ingest.default_output_root(spark, "feature_bundles")
    requested = _ids(spark, data_dir, list_name)
    located, objects = manifest.tensor_objects(
        requested, _t(spark, data_dir, "filelist"), _t(spark, data_dir, "asset_registry"),
        _t(spark, data_dir, "remote_objects"), groups)
    return ingest.write_feature_bundles(objects, located, source_root, out_root)


def read_shard_samples(spark, data_dir, modalities=None):
    """The recordings inside all stored shards."""
    return shards.shard_samples(_t(spark, data_dir, "shard_files"), modalities)


# ---------------------------------------------------------------- conversations


def turn_taking(spark, data_dir):
    return dialogue.turn_taking(_t(spark, data_dir, "metadata_docs"))


def dialogue_transcripts(spark, data_dir):
    return dialogue.dialogue_transcripts(_t(spark, data_dir, "metadata_docs"))


def personality_and_talk(spark, data_dir):
    return dialogue.personality_and_talk(_t(spark, data_dir, "metadata_docs"), _t(spark, data_dir, "participants"))


def prompt_mismatch(spark, data_dir):
    return dialogue.prompt_mismatch(_t(spark, data_dir, "metadata_docs"), _t(spark, data_dir, "filelist"), _t(spark, data_dir, "prompts"))


def speaker_disjoint_folds(spark, data_dir, k=5):
    return folds.speaker_disjoint_folds(_t(spark, data_dir, "filelist"), k)


def speaking_arousal(spark, data_dir):
    return arousal.speaking_arousal(read_shard_samples(spark, data_dir, ["json", "npz"]))


def partner_arousal(spark, data_dir):
    return arousal.partner_arousal(read_shard_samples(spark, data_dir, ["npz"]))


# ---------------------------------------------------------------- local audio


def scan_audio_files(spark, data_dir):
    return audio.scan_audio_files(_t(spark, data_dir, "local_files"))


def discover_pairs(spark, data_dir):
    return audio.discover_pairs(scan_audio_files(spark, data_dir))


def channel_map(spark, data_dir, order="file_id", out_path=None, write=True):
    """Channels of each local pair; with ``write`` also ``channel_map.csv`` sorted by key."""
    cmap = audio.channel_map(discover_pairs(spark, data_dir), order)
    if write:
        audio.write_channel_map(cmap, _out(spark, "channel_map", out_path).rstrip("/") + "/channel_map.csv")
    return cmap.select(*audio.CHANNEL_MAP_COLUMNS)


def vad_segments(spark, data_dir):
    return audio.vad_segments(_t(spark, data_dir, "local_files"))


def merge_vad(spark, data_dir, out_root=None, write=True):
    """Nested VAD of each local pair; with ``write`` also ``vad/<key>.json`` for valid pairs."""
    local = _t(spark, data_dir, "local_files")
    cmap = audio.channel_map(discover_pairs(spark, data_dir))
    merged = audio.merge_vad(cmap, audio.vad_segments(local))
    if write:
        out_root = _out(spark, "merged_vad", out_root)
        from dyadspark.sinks import files
        todo = merged.where("valid").select(
            F.concat(F.lit(out_root.rstrip("/") + "/vad/"), F.col("interaction_key"), F.lit(".json")).alias("path"),
            F.to_json("vad").alias("data"))
        files.write_files(todo).count()
    return merged.select("interaction_key", "vad", "valid")


def decode_mono(spark, data_dir):
    return audio.decode_mono(_t(spark, data_dir, "local_files"))


def resample_audio(spark, data_dir):
    return audio.resample_audio(_t(spark, data_dir, "local_files"))


def merge_stereo(spark, data_dir, out_root=None, write=True):
    """Stereo lengths and levels of each local pair; with ``write`` also ``wavs/<key>.wav``."""
    from dyadspark.plans import preprocess
    local = _t(spark, data_dir, "local_files")
    cmap = audio.channel_map(discover_pairs(spark, data_dir))
    if not write:
        return preprocess.merge_stereo(cmap, local, None)
    from dyadspark.plans.ingest import persist_status
    root = _out(spark, "stereo", out_root)
    # The WAV writes happen inside the stage, so its result is stored once and read back.
    return persist_status(preprocess.merge_stereo(cmap, local, root), root, "stereo")


def preprocess_pairs(spark, data_dir, out_root=None):
    from dyadspark.plans import ingest, preprocess
    out_root = out_root or ingest.default_output_root(spark, "preprocess")
    return preprocess.preprocess_pairs(_t(spark, data_dir, "local_files"), out_root)


def match_local_files(spark, data_dir, root=None):
    from dyadspark.sources import local
    return local.match_local_files(_t(spark, data_dir, "filelist"), _t(spark, data_dir, "local_files"),
                                   root or local.DEFAULT_ROOT)


def local_refresh_plan(spark, data_dir):
    return manifest.local_refresh_plan(_t(spark, data_dir, "local_files"), _t(spark, data_dir, "remote_objects"), _t(spark, data_dir, "asset_registry"))


def modality_status(spark, data_dir, root=None):
    from dyadspark.sources import local
    return local.modality_status(match_local_files(spark, data_dir, root))


def scan_recordings(spark, data_dir):
    from dyadspark.sources import local
    return local.scan_recordings(_t(spark, data_dir, "local_files"))


def scan_features(spark, data_dir):
    from dyadspark.sources import local
    return local.scan_features(_t(spark, data_dir, "local_files"))


def downcast_floats(spark, data_dir):
    from dyadspark.sources import local
    return local.downcast_floats(_t(spark, data_dir, "local_files"))


# ---------------------------------------------------------------- streams


def _stream_roots(spark, name, out_root):
    from dyadspark.plans import ingest
    root = out_root or ingest.default_output_root(spark, name)
    return f"{root.rstrip('/')}/table", f"{root.rstrip('/')}/checkpoint"


def stream_catalog_interactions(spark, data_dir, out_root=None):
    """Read the catalog file of ``data_dir`` as a stream and keep per-conversation state."""
    from dyadspark.streaming import catalog
    table, checkpoint = _stream_roots(spark, "stream_catalog", out_root)
    return catalog.stream_catalog_interactions(spark, data_dir, table, checkpoint, "filelist.parquet")


def stream_local_pairs(spark, data_dir, out_root=None):
    """Read the local folder listing of ``data_dir`` as a stream and keep per-conversation pairs."""
    from dyadspark.streaming import local_pairs
    table, checkpoint = _stream_roots(spark, "stream_pairs", out_root)
    return local_pairs.stream_local_pairs(spark, data_dir, table, checkpoint, "local_files.parquet")


def cohort_subset(spark, data_dir, out_root=None, keys_from="complete", table_format="parquet"):
    """The curated cohort with complete personality scores, cut out of the interaction table.

    Also writes ``interactions`` (the whole table, sorted), ``report`` (one JSON text) and ``session_keys``
    (one JSON array) under ``out_root``, by default a new folder under the checkpoint folder.
    """
    root = _out(spark, "cohort_subset", out_root).rstrip("/")
    table = _interaction_table(spark, data_dir)
    curation.write_interaction_table(table, f"{root}/interactions", table_format)
    if table_format == "parquet":
        table = spark.read.parquet(f"{root}/interactions")
    clean = curation.sentinels_to_null(table)
    curation.write_cohort_report(curation.cohort_report(clean), f"{root}/report")
    curation.write_key_array(curation.cohort_session_keys(clean, keys_from), "session_key", f"{root}/session_keys")
    return curation.filter_complete(curation.filter_cohort(clean))
