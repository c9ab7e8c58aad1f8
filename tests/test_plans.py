"""Plan checks: relational jobs stay in the JVM, filters and columns reach the Parquet scan."""

from __future__ import annotations

import os

import pytest

from dyadspark.plans import jobs

PYTHON_NODES = ("MapInPandas", "FlatMapGroupsInPandas", "BatchEvalPython", "ArrowEvalPython",
                "PythonMapInArrow", "MapInArrow")

RELATIONAL = ["filter_catalog", "sampling_candidates", "available_sessions", "interaction_summary",
              "dataset_stats", "catalog_conflicts", "parse_file_ids", "unparsed_file_ids",
              "resolve_session_keys", "locate_recordings", "interaction_pairs", "session_groups",
              "cohort_interactions", "relationship_counts", "cohort_funnel", "asset_manifest",
              "missing_required_assets", "bundle_features", "bundle_metadata", "scan_timed_metadata",
              "scan_audio_files", "discover_pairs", "vad_segments", "match_local_files",
              "archive_sizes", "pending_archives", "feature_availability"]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", RELATIONAL)
def test_relational_jobs_have_no_python_stage(spark, sf01, name):
    plan = plan_of(getattr(jobs, name)(spark, sf01))
    assert not any(node in plan for node in PYTHON_NODES), name


def test_label_filter_and_columns_reach_the_scan(spark, sf01):
    plan = plan_of(jobs.filter_catalog(spark, sf01, "improvised", "train"))
    assert "PushedFilters: [IsNotNull(label), IsNotNull(split), EqualTo(label,improvised), EqualTo(split,train)]" in plan
    scan = jobs.missing_required_assets(spark, sf01)
    text = plan_of(scan)
    assert "ReadSchema: struct<object_key:string>" in text
    assert "has_annotation_1p" not in text


def test_manifest_expansion_needs_no_join_with_the_registry(spark, sf01):
    plan = plan_of(jobs.asset_manifest(spark, sf01))
    assert "Generate explode" in plan
    assert "asset_registry.parquet" not in plan


def test_a_sample_keeps_its_rows_only(spark, sf01):
    plan = plan_of(jobs.sample_recordings(spark, sf01, 3, label="improvised", split="train"))
    assert "TakeOrderedAndProject(limit=3" in plan


def test_asset_status_joins_no_document_bodies(spark, sf01):
    from dyadspark.operators import manifest
    from dyadspark.sources.tables import read_table
    names = ("filelist", "asset_registry", "remote_objects", "metadata_docs")
    filelist, registry, remote, docs = (read_table(spark, sf01, n) for n in names)
    entries = manifest.registry_entries(registry)
    assets = manifest.expand_assets(manifest.locate_requested(filelist.select("file_id").limit(5), filelist, require_found=False), entries)
    plan = manifest.asset_status(assets, remote, docs)
    assert "body" not in plan.columns
    lines = plan_of(plan.select("object_key", "status")).split("\n")
    assert not any("Exchange hashpartitioning" in line and "body" in line for line in lines)


def test_a_stored_catalog_is_read_by_label_and_split(spark, sf01, scratch):
    jobs.scan_catalog(spark, sf01, scratch)
    stored = jobs.filter_catalog(spark, sf01, "improvised", "train", stored_in=scratch)
    filters = [line for line in plan_of(stored).split("\n") if "PartitionFilters" in line]
    assert len(filters) == 2 and all("(label#" in line and "= improvised)" in line and "= train)" in line for line in filters)
    assert sorted(stored.collect()) == sorted(jobs.filter_catalog(spark, sf01, "improvised", "train").collect())


def test_statistics_read_the_catalog_once(spark, sf01):
    assert "filelist.parquet" not in plan_of(jobs.dataset_stats(spark, sf01))


LISTING_JOBS = {
    "fetch_assets": {},
    "ingest_interaction_pairs": {"dry_run": True},
    "ingest_random_sample": {"dry_run": True, "split": "train"},
    "ingest_recordings": {"dry_run": True},
    "bundle_features": {},
    "ingest_session_keys": {"dry_run": True},
}


@pytest.mark.parametrize("name", LISTING_JOBS)
def test_requested_objects_do_not_shuffle_the_whole_listing(spark, sf01, name):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for large tables
    try:
        plan = plan_of(getattr(jobs, name)(spark, sf01, **LISTING_JOBS[name]))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin [xxhash64(object_key" in plan


def test_more_keys_than_can_be_sent_find_the_same_objects(spark, monkeypatch):
    from dyadspark.operators import manifest
    keys = spark.createDataFrame([("a",), ("b",), (None,)], "object_key string")
    listing = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3)], "object_key string, size_bytes long")
    few, = manifest.narrowed(keys, listing)
    assert sorted(r.object_key for r in few.collect()) == ["a", "b"]
    monkeypatch.setattr(manifest, "MAX_SENT_KEYS", 1)
    all_rows, = manifest.narrowed(keys, listing)
    assert sorted(r.object_key for r in all_rows.collect()) == ["a", "b", "c"]
