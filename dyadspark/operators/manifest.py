"""Asset manifests and what the source store holds for them.

A recording can have up to fifty assets, listed by the asset registry: audio and video, tensor
features in four groups, metadata documents (transcript, VAD) and annotation documents. Source keys
read ``label/split/group/<file_id>.<ext>`` for audio and video and
``label/split/group/feature/<file_id>.<ext>`` otherwise; shards read ``label/split/BBBB/AAAA.tar``.

The registry is a fixed reference table. It is read once (its size is checked) and applied to each
recording as a literal array that is exploded in place, so no join or shuffle touches the manifest
expansion. Store listings and documents are joined on their object key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dyadspark.functions import ids, jsontext
from dyadspark.sources.tables import catalog_locations

TENSOR_GROUPS = ["smplh", "boxes_and_keypoints", "movement", "movement_v4"]
DOCUMENT_GROUPS = ["metadata", "annotations"]
MEDIA_GROUPS = ["audio", "video"]
MAX_SENT_KEYS = 1_000_000


def narrowed(keys: DataFrame, *tables: DataFrame, on: str = "object_key") -> list[DataFrame]:
    """``tables`` without most of the rows whose ``on`` is not among ``keys``, for a join that follows.

    Hashes of up to a million keys are sent to the tables, so a few requested objects don't shuffle a whole
    store listing. With more keys the tables stay as they are.
    """
    hashes = keys.select(F.xxhash64(on).alias("_hash")).distinct()
    if hashes.count() > MAX_SENT_KEYS:
        return list(tables)
    return [t.join(F.broadcast(hashes), F.xxhash64(t[on]) == F.col("_hash"), "left_semi") for t in tables]


def registry_entries(registry: DataFrame) -> list[dict]:
    """The asset registry as a list of dicts in ordinal order.

    It lists the kinds of assets one recording can have, so its size does not follow the corpus.
    """
    return [r.asDict() for r in registry.orderBy("ordinal").collect()]


def resolve_groups(groups: list[str] | str | None, entries: list[dict]) -> list[str]:
    """Requested groups: None means all; 'features' means the four tensor groups; unknown names fail."""
    known = {e["asset_group"] for e in entries}
    if groups is None:
        return sorted(known - set(MEDIA_GROUPS))
    if isinstance(groups, str):
        groups = [groups]
    out: list[str] = []
    for g in groups:
        names = [t for t in TENSOR_GROUPS if t in known] if g == "features" else [g]
        if not names:
            raise ValueError("the registry has no tensor groups")
        for name in names:
            if name not in known:
                raise ValueError(f"unknown asset group: {g!r}")
            if name not in out:
                out.append(name)
    return out


def select_entries(entries: list[dict], include_video: bool = True,
                   groups: list[str] | str | None = None) -> list[dict]:
    """Registry rows of a manifest: audio always, video if asked, and each requested group."""
    wanted = set(resolve_groups(groups, entries))
    chosen = []
    for e in entries:
        g = e["asset_group"]
        if g == "audio" or (g == "video" and include_video) or (g not in MEDIA_GROUPS and g in wanted):
            chosen.append(e)
    return chosen


def _entries_literal(entries: list[dict]) -> Column:
    structs = [
        F.struct(F.lit(int(e["ordinal"])).alias("ordinal"), F.lit(e["asset_group"]).alias("asset_group"),
                 F.lit(e["feature"]).cast("string").alias("feature"), F.lit(e["ext"]).alias("ext"),
                 F.lit(bool(e["optional"])).alias("optional"))
        for e in entries
    ]
    if not structs:
        return F.array().cast(
            "array<struct<ordinal:int,asset_group:string,feature:string,ext:string,optional:boolean>>")
    return F.array(*structs)


def object_key(label: Column, split: Column, group: Column, feature: Column, file_id: Column,
               ext: Column) -> Column:
    """Source key of one asset; null when the label or split is unknown."""
    stem = F.concat(file_id, F.lit("."), ext)
    return F.when(label.isNotNull() & split.isNotNull(),
                  F.when(feature.isNull(), F.concat_ws("/", label, split, group, stem))
                  .otherwise(F.concat_ws("/", label, split, group, feature, stem)))


def locate_requested(requested: DataFrame, filelist: DataFrame, require_found: bool = True) -> DataFrame:
    """Distinct requested ids with the location of their first catalog line.

    With ``require_found`` an id absent from the catalog fails the job; otherwise it is dropped.
    """
    wanted = requested.select("file_id").where(F.col("file_id").isNotNull()).distinct()
    located = catalog_locations(filelist.join(wanted, "file_id", "left_semi"))
    if not require_found:
        return located
    out = wanted.join(located, "file_id", "left")
    ok = F.when(F.col("row_ord").isNotNull(), F.lit(True)).otherwise(
        F.raise_error(F.concat(F.lit("recording not in catalog: "), F.col("file_id"))).cast("boolean"))
    return out.where(ok)


def expand_assets(located: DataFrame, entries: list[dict]) -> DataFrame:
    """One row per located recording and registry entry, with the asset's source key."""
    exploded = located.select("*", F.explode(_entries_literal(entries)).alias("_a"))
    a = F.col("_a")
    key = object_key(F.col("label"), F.col("split"), a["asset_group"], a["feature"], F.col("file_id"),
                     a["ext"])
    return exploded.select(
        "*", a["ordinal"].alias("ordinal"), a["asset_group"].alias("asset_group"),
        a["feature"].alias("feature"), a["ext"].alias("ext"), a["optional"].alias("optional"),
        key.alias("object_key")).drop("_a")


def asset_manifest(requested: DataFrame, filelist: DataFrame, registry: DataFrame,
                   include_video: bool = True, groups=None) -> DataFrame:
    """Assets to fetch for each distinct requested id, in registry order."""
    entries = select_entries(registry_entries(registry), include_video, groups)
    located = locate_requested(requested, filelist)
    return expand_assets(located, entries).select("file_id", "ordinal", "asset_group", "feature",
                                                  "object_key")


def document_ok(asset_group: Column, ext: Column, body: Column) -> Column:
    """Whether a fetched document parses: JSON for ``.json``, every non-blank line for ``.jsonl``."""
    return (F.when(~asset_group.isin(DOCUMENT_GROUPS), F.lit(True))
            .when(body.isNull(), F.lit(False))
            .when(ext == "jsonl", jsontext.is_jsonl(body))
            .otherwise(jsontext.is_json(body)))


def asset_status(manifest: DataFrame, remote_objects: DataFrame, metadata_docs: DataFrame) -> DataFrame:
    """Per manifest asset: ``ok``, ``absent`` (not listed) or ``failed`` (listed, unreadable).

    ``manifest`` needs ``asset_group`` and ``ext`` besides ``object_key``. Only the documents it asks for are
    parsed, and the manifest is joined with the outcome, not with their bodies.
    """
    listing, docs = narrowed(manifest, remote_objects.select("object_key", "size_bytes"), metadata_docs.select("object_key", "body"))
    asked = manifest.where(F.col("asset_group").isin(DOCUMENT_GROUPS)).select("object_key", "asset_group", "ext").distinct()
    outcomes = docs.join(asked, "object_key").select(
        "object_key", document_ok(F.col("asset_group"), F.col("ext"), F.col("body")).alias("_parses"))
    both = manifest.join(listing, "object_key", "left").join(outcomes, "object_key", "left")
    parsed = ~F.col("asset_group").isin(DOCUMENT_GROUPS) | F.coalesce("_parses", F.lit(False))
    status = (F.when(F.col("size_bytes").isNull(), F.lit("absent"))
              .when(parsed, F.lit("ok")).otherwise(F.lit("failed")))
    error = (F.when(F.col("size_bytes").isNull(), F.concat(F.lit("not in store: "), F.coalesce(
        F.col("object_key"), F.lit("unknown location"))))
        .when(~parsed & F.col("_parses").isNull(), F.lit("document body missing"))
        .when(~parsed, F.lit("document does not parse as JSON")))
    return both.withColumn("status", status).withColumn("bytes", F.col("size_bytes")).withColumn(
        "error", error).drop("size_bytes", "_parses")


def archive_plan(filelist: DataFrame, label=None, split=None, batches: list[int] | None = None,
                 archive_list: list[int] | None = None) -> DataFrame:
    """Shards to fetch: chosen batches (None: all of the label and split) and their archives.

    An explicit ``archive_list`` applies to every chosen batch and is not checked against the catalog.
    """
    label = ids.DEFAULT_LABEL if label is None else label
    split = ids.DEFAULT_SPLIT if split is None else split
    cat = filelist.where((F.col("label") == label) & (F.col("split") == split)
                         & F.col("batch_idx").isNotNull())
    if batches is not None:
        cat = cat.where(F.col("batch_idx").isin([int(b) for b in batches]) if batches else F.lit(False))
    if archive_list is None:
        pairs = cat.where(F.col("archive_idx").isNotNull()).select("batch_idx", "archive_idx").distinct()
    else:
        if batches is None:
            chosen = cat.select("batch_idx").distinct()
        else:
            chosen = filelist.sparkSession.createDataFrame([(int(b),) for b in dict.fromkeys(batches)],
                                                           "batch_idx int")
        archives = F.array(*[F.lit(int(a)) for a in dict.fromkeys(archive_list)]) if archive_list \
            else F.array().cast("array<int>")
        pairs = chosen.select("batch_idx", F.explode(archives).alias("archive_idx"))
    lab, spl = F.lit(label), F.lit(split)
    return pairs.select(lab.alias("label"), spl.alias("split"), F.col("batch_idx").cast("int"),
                        F.col("archive_idx").cast("int"),
                        F.concat(ids.archive_folder(lab, spl, "batch_idx", "archive_idx"),
                                 F.lit(".tar")).alias("tar_path"))


def pending_archives(plan: DataFrame, done_shards: DataFrame) -> DataFrame:
    """Plan rows without a finished-and-extracted record; repeats and foreign records do not matter."""
    done = done_shards.where(F.col("extracted") == F.lit(True)).select(
        "label", "split", "batch_idx", "archive_idx")
    return plan.join(done, ["label", "split", "batch_idx", "archive_idx"], "left_anti")


def archive_sizes(plan: DataFrame, remote_objects: DataFrame) -> DataFrame:
    """Size of each planned shard from the store listing, plus one total row."""
    listing = remote_objects.select(F.col("object_key").alias("tar_path"), "size_bytes")
    sized = plan.join(listing, "tar_path", "left").select(
        "batch_idx", "archive_idx", "tar_path", F.col("size_bytes").isNotNull().alias("present"),
        "size_bytes")
    total = sized.agg(F.sum("size_bytes").alias("size_bytes")).select(
        F.lit(None).cast("int").alias("batch_idx"), F.lit(None).cast("int").alias("archive_idx"),
        F.lit(None).cast("string").alias("tar_path"), F.lit(None).cast("boolean").alias("present"),
        F.col("size_bytes").cast("long"))
    out = sized.unionByName(total)
    return out.withColumn("size_gib", F.col("size_bytes") / F.lit(float(1 << 30)))


def feature_availability(requested: DataFrame, filelist: DataFrame, registry: DataFrame,
                         remote_objects: DataFrame, group: str = "movement_v4") -> DataFrame:
    """For each requested id in the catalog, which features of ``group`` the store lists."""
    # A registry row without a feature name cannot be a map key, so it is left out.
    entries = [e for e in registry_entries(registry)
               if e["asset_group"] == group and e["feature"] is not None]
    located = locate_requested(requested, filelist, require_found=False)
    assets = expand_assets(located, entries)
    listing, = narrowed(assets, remote_objects.select("object_key"))
    keys = listing.withColumn("_present", F.lit(True))
    flagged = assets.join(keys, "object_key", "left")
    g = flagged.groupBy("file_id").agg(F.map_from_entries(F.collect_list(F.struct(
        F.col("feature"), F.coalesce(F.col("_present"), F.lit(False))))).alias("available"))
    return g.select("file_id", "available",
                    F.size(F.filter(F.map_values("available"), lambda v: v)).cast("int").alias("n_available"))


def missing_required_assets(filelist: DataFrame, remote_objects: DataFrame) -> DataFrame:
    """Recordings whose audio or VAD object is not in the store listing."""
    located = catalog_locations(filelist).where(F.col("label").isNotNull() & F.col("split").isNotNull())
    audio = F.concat_ws("/", "label", "split", F.lit("audio"), F.concat(F.col("file_id"), F.lit(".wav")))
    vad = F.concat_ws("/", "label", "split", F.lit("metadata"), F.lit("vad"),
                      F.concat(F.col("file_id"), F.lit(".jsonl")))
    expected = located.select("file_id", "label", "split", F.explode(F.array(
        F.struct(F.lit("audio").alias("kind"), audio.alias("object_key")),
        F.struct(F.lit("vad").alias("kind"), vad.alias("object_key")))).alias("_e")).select(
        "file_id", "label", "split", "_e.kind", "_e.object_key")
    keys = remote_objects.select("object_key").withColumn("_present", F.lit(True))
    flagged = expected.join(keys, "object_key", "left")
    g = flagged.groupBy("file_id", "label", "split").agg(
        F.max(F.when((F.col("kind") == "audio") & F.col("_present").isNull(), True)).alias("_ma"),
        F.max(F.when((F.col("kind") == "vad") & F.col("_present").isNull(), True)).alias("_mv"))
    return g.select("file_id", "label", "split",
                    F.coalesce("_ma", F.lit(False)).alias("missing_audio"),
                    F.coalesce("_mv", F.lit(False)).alias("missing_vad")).where(
        F.col("missing_audio") | F.col("missing_vad"))


def download_plan(session_keys: DataFrame, filelist: DataFrame, registry: DataFrame,
                  remote_objects: DataFrame) -> DataFrame:
    """Objects and bytes per session for the audio-and-metadata manifest of its recordings."""
    entries = select_entries(registry_entries(registry), include_video=False, groups=["metadata"])
    lines = filelist.withColumn("_prefix", F.substring_index("file_id", "_", 2))
    keys = session_keys.select("session_key")
    matched = keys.join(lines, keys["session_key"] == lines["_prefix"]).where(
        F.col("file_id").startswith(F.concat(F.col("session_key"), F.lit("_"))))
    located = catalog_locations(matched.select(*filelist.columns)).join(
        matched.select("file_id", "session_key").distinct(), "file_id")
    assets = expand_assets(located, entries)
    listing, = narrowed(assets, remote_objects.select("object_key", "size_bytes"))
    joined = assets.join(listing, "object_key", "left")
    per_session = joined.groupBy("session_key").agg(
        F.count_distinct("file_id").alias("n_recordings"),
        F.count("size_bytes").alias("n_objects"),
        F.count_if(F.col("size_bytes").isNull()).alias("n_missing"),
        F.coalesce(F.sum("size_bytes"), F.lit(0)).cast("long").alias("total_bytes"))
    return keys.distinct().join(per_session, "session_key", "left").select(
        "session_key", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                         for c in ("n_recordings", "n_objects", "n_missing", "total_bytes")])


def tensor_objects(requested: DataFrame, filelist: DataFrame, registry: DataFrame,
                   remote_objects: DataFrame, groups=None) -> tuple[DataFrame, DataFrame]:
    """Located ids, and the listed tensor objects of each (one row per object with its size)."""
    wanted = resolve_groups("features" if groups is None else groups, registry_entries(registry))
    entries = [e for e in registry_entries(registry)
               if e["asset_group"] in wanted and e["asset_group"] in TENSOR_GROUPS]
    located = locate_requested(requested, filelist, require_found=False)
    assets = expand_assets(located, entries)
    listing, = narrowed(assets, remote_objects.select("object_key", "size_bytes"))
    return located, assets.join(listing, "object_key")


def bundle_features(requested: DataFrame, filelist: DataFrame, registry: DataFrame,
                    remote_objects: DataFrame, groups=None) -> DataFrame:
    """Per recording, the sorted ``group:feature`` names of its listed tensors and their total size."""
    located, objects = tensor_objects(requested, filelist, registry, remote_objects, groups)
    named = objects.select("file_id", F.concat_ws(":", "asset_group", "feature").alias("name"),
                           "size_bytes")
    g = named.groupBy("file_id").agg(F.array_sort(F.collect_list("name")).alias("tensors"),
                                     F.sum("size_bytes").alias("_b"))
    out = located.select("file_id").join(g, "file_id", "left")
    return out.select("file_id",
                      F.coalesce("tensors", F.array().cast("array<string>")).alias("tensors"),
                      F.coalesce(F.size("tensors"), F.lit(0)).cast("int").alias("n_tensors"),
                      F.coalesce("_b", F.lit(0)).cast("long").alias("total_bytes"))


def bundle_entries(requested: DataFrame, filelist: DataFrame, registry: DataFrame,
                   remote_objects: DataFrame, metadata_docs: DataFrame, groups=None) -> DataFrame:
    """Bundle keys and JSON values of each requested id found in the catalog.

    ``id`` is always present. ``metadata:<type>`` is the array of the document's non-blank lines,
    ``annotations:<type>`` the document itself; a document that is not listed or does not parse
    leaves no key.
    """
    doc_groups = DOCUMENT_GROUPS if groups is None else [
        g for g in resolve_groups(groups, registry_entries(registry)) if g in DOCUMENT_GROUPS]
    entries = [e for e in registry_entries(registry) if e["asset_group"] in doc_groups]
    located = locate_requested(requested, filelist, require_found=False)
    assets = expand_assets(located, entries)
    listing, docs = narrowed(assets, remote_objects.select("object_key"), metadata_docs.select("object_key", "body"))
    listed = assets.join(listing, "object_key").join(docs, "object_key")
    body = F.col("body")
    good = listed.where(document_ok(F.col("asset_group"), F.col("ext"), body))
    values = good.select(
        "file_id", F.concat_ws(":", "asset_group", "feature").alias("bundle_key"),
        F.when(F.col("ext") == "jsonl", jsontext.json_array_of_lines(body))
        .otherwise(jsontext.strip_ws(body)).alias("value_json"))
    id_rows = located.select("file_id", F.lit("id").alias("bundle_key"),
                             jsontext.json_string(F.col("file_id")).alias("value_json"))
    return id_rows.unionByName(values)


def local_refresh_plan(local_files: DataFrame, remote_objects: DataFrame, registry: DataFrame) -> DataFrame:
    """Files of a local download to fetch again or for the first time, with what they are made of.

    Each local recording's four files come from the store's audio, video, documents and tensors. A file is
    ``missing`` if its folder lacks it though the store has objects for it, and ``stale`` if one of them was
    modified later than the file. ``n_newer`` counts those; a file is fetched whole, so ``n_objects`` and
    ``bytes`` cover them all.
    """
    layout = r"^((?:.*/)?([^/]+)/([^/]+)/[0-9]+/[0-9]+)/(V[0-9]+_S[0-9]+_I[0-9]+_P[0-9]+)\.(wav|mp4|json|npz)\z"
    names = ["folder", "label", "split", "file_id", "kind"]
    local = local_files.where(F.col("path").rlike(layout)).select(
        *(F.regexp_extract("path", layout, i).alias(c) for i, c in enumerate(names, 1)), "modified")
    parts, kind = F.split("object_key", "/"), F.col("asset_group")
    name = F.element_at("_p", -1)
    objects = remote_objects.select(parts.alias("_p"), "modified", "size_bytes").where(F.size("_p").isin(4, 5)).select(
        F.get("_p", 0).alias("label"), F.get("_p", 1).alias("split"), F.get("_p", 2).alias("asset_group"),
        F.when(F.size("_p") == 5, F.get("_p", 3)).alias("feature"), F.substring_index(name, ".", 1).alias("file_id"),
        F.regexp_extract(name, r"^[^.]*\.(.*)\z", 1).alias("ext"), F.col("modified").alias("_changed"), "size_bytes")
    known = registry.select(
        F.col("asset_group").alias("_g"), F.col("feature").alias("_f"), F.col("ext").alias("_e"),
        F.when(kind == "audio", "wav").when(kind == "video", "mp4").when(kind.isin(DOCUMENT_GROUPS), "json").otherwise("npz").alias("kind")).distinct()
    objects = objects.join(known, (kind == F.col("_g")) & F.col("feature").eqNullSafe(F.col("_f")) & (F.col("ext") == F.col("_e")))
    recordings = local.select("folder", "label", "split", "file_id").distinct()
    newer = F.col("modified").isNull() | (F.col("_changed") > F.col("modified"))
    return (recordings.join(objects, ["label", "split", "file_id"])
            .join(local.select("folder", "file_id", "kind", "modified"), ["folder", "file_id", "kind"], "left")
            .groupBy("folder", "file_id", "kind").agg(
                F.first("modified").alias("modified"), F.count("*").alias("n_objects"), F.count_if(newer).alias("n_newer"), F.sum("size_bytes").alias("bytes"))
            .where("n_newer > 0").select(
                F.concat("folder", F.lit("/"), "file_id", F.lit("."), "kind").alias("path"), "file_id",
                F.when(F.col("modified").isNull(), "missing").otherwise("stale").alias("reason"), "n_objects", "n_newer", "bytes"))
