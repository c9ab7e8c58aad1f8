"""Catalog queries: filters, listings, per-conversation summaries, counts and id checks.

All take the catalog (``filelist``) as a DataFrame. A missing label or split takes its default
(``improvised``, ``dev``), never "all"; null labels and splits never match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dyadspark.functions import ids
from dyadspark.functions.ordinals import sorted_ordinal
from dyadspark.sinks.staging import staged
from dyadspark.sources.tables import CATALOG_COLUMNS


def filter_catalog(filelist: DataFrame, label: str | None = None, split: str | None = None,
                   columns: list[str] | None = None) -> DataFrame:
    """Rows of one label and one split, repeats kept."""
    label = ids.DEFAULT_LABEL if label is None else label
    split = ids.DEFAULT_SPLIT if split is None else split
    out = filelist.where((F.col("label") == F.lit(label)) & (F.col("split") == F.lit(split)))
    return out.select(*(columns or CATALOG_COLUMNS))


def filter_vendors(df: DataFrame, vendors: list[str] | None = None, column: str = "file_id") -> DataFrame:
    """Rows whose id starts with one of ``vendors`` (case-sensitive)."""
    vendors = ids.PREFERRED_VENDORS if vendors is None else vendors
    if not vendors:
        return df.where(F.lit(False))
    cond = None
    for v in vendors:
        c = F.col(column).startswith(v)
        cond = c if cond is None else (cond | c)
    return df.where(cond)


def sampling_candidates(filelist: DataFrame, label=None, split=None, vendors=None) -> DataFrame:
    """The population random sampling draws from: one label and split, preferred vendors only."""
    return filter_vendors(filter_catalog(filelist, label, split), vendors)


def _limited(df: DataFrame, key: str, limit: int | None) -> DataFrame:
    """Distinct keys in ascending order with ``rank`` from 0, cut to ``limit`` (None: all; 0: none)."""
    keys = df.where(F.col(key).isNotNull()).select(key).distinct()
    ranked = sorted_ordinal(keys, [key], "rank").select(F.col("rank").cast("int"), key)
    if limit is not None:
        ranked = ranked.where(F.col("rank") < F.lit(max(limit, 0)))
    return ranked


def available_keys(filelist: DataFrame, key_type: str = "session", label=None, split=None,
                   limit: int | None = None) -> DataFrame:
    """Sorted distinct session, interaction or file keys of one label and split."""
    cat = filter_catalog(filelist, label, split)
    if key_type == "session":
        keyed = cat.select(ids.session_key_of("file_id").alias("session_key"))
        return _limited(keyed, "session_key", limit)
    if key_type == "interaction":
        keyed = cat.select(ids.interaction_key_of("file_id").alias("interaction_key"))
        return _limited(keyed, "interaction_key", limit)
    if key_type == "file_id":
        return _limited(cat.select("file_id"), "file_id", limit)
    raise ValueError(f"key_type must be 'session', 'interaction' or 'file_id', not {key_type!r}")


def list_batches(filelist: DataFrame, label=None, split=None) -> DataFrame:
    """Sorted distinct non-null batch numbers of one label and split."""
    return (filter_catalog(filelist, label, split).where(F.col("batch_idx").isNotNull())
            .select("batch_idx").distinct().orderBy("batch_idx"))


def list_archives(filelist: DataFrame, label=None, split=None, batch: int = 0) -> DataFrame:
    """Sorted distinct non-null archive numbers of one batch; an unknown batch gives no rows."""
    return (filter_catalog(filelist, label, split)
            .where((F.col("batch_idx") == F.lit(batch)) & F.col("archive_idx").isNotNull())
            .select("archive_idx").distinct().orderBy("archive_idx"))


def parsed_catalog(filelist: DataFrame, grammar: str = "digits") -> DataFrame:
    """Catalog lines whose id follows ``grammar``, with the four parts and both keys."""
    parts = ids.id_parts("file_id", grammar)
    out = filelist.where(ids.id_matches("file_id", grammar)).select("*", *parts)
    return out.withColumn("session_key", ids.session_key("vendor", "session")).withColumn(
        "interaction_key", ids.interaction_key("vendor", "session", "interaction"))


def interaction_summary(filelist: DataFrame, label=None, split=None) -> DataFrame:
    """One row per conversation of one label and split.

    Recordings and participants are listed in catalog order with repeats; the location columns come
    from the first line.
    """
    cat = parsed_catalog(filter_catalog(filelist, label, split))
    ordered = F.array_sort(F.collect_list(F.struct("row_ord", "file_id", "participant")))
    first = F.min_by(F.struct("label", "split", "batch_idx", "archive_idx"), F.col("row_ord"))
    g = cat.groupBy("interaction_key", "session_key", "vendor", "session", "interaction").agg(
        ordered.alias("_l"), first.alias("_f"))
    return g.select(
        "interaction_key", "session_key", "vendor", "session", "interaction",
        F.col("_l.participant").alias("participants"),
        F.size("_l").cast("int").alias("num_participants"),
        F.col("_l.file_id").alias("file_ids"),
        "_f.label", "_f.split", "_f.batch_idx", "_f.archive_idx",
    )


def interactions_with_pairs(filelist: DataFrame, label=None, split=None, min_rows: int = 2) -> DataFrame:
    """Conversations of one label and split with at least ``min_rows`` catalog lines."""
    cat = parsed_catalog(filter_catalog(filelist, label, split))
    return (cat.groupBy("interaction_key").agg(F.count(F.lit(1)).alias("n_rows"))
            .where(F.col("n_rows") >= min_rows))


def sessions_with_min_recordings(filelist: DataFrame, label=None, split=None, n: int = 1) -> DataFrame:
    """Sessions of one label and split with at least ``n`` lines, and their conversation counts."""
    cat = parsed_catalog(filter_catalog(filelist, label, split))
    return (cat.groupBy("session_key")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct("interaction_key").alias("n_interactions"))
            .where(F.col("n_rows") >= n))


def dataset_stats(filelist: DataFrame) -> DataFrame:
    """Distinct counts overall, per vendor and per session.

    The catalog is read once, down to its distinct recordings with their lines.
    Each distinct count is its own aggregation over de-duplicated keys (partial aggregation removes
    repeats before the shuffle), and nested counts are summed upwards: interactions and sessions
    nest in their vendor, participants do not, so they are counted at each level.
    """
    parts = ids.id_parts("file_id")
    p = staged(filelist.where(ids.id_matches("file_id")).groupBy(*parts).agg(F.count(F.lit(1)).alias("n_lines")), "catalog_parts")
    per_session = p.groupBy("vendor", "session").agg(F.sum("n_lines").alias("n_recordings"))
    interactions = (p.select("vendor", "session", "interaction").distinct()
                    .groupBy("vendor", "session").agg(F.count(F.lit(1)).alias("n_interactions")))
    people_in_session = (p.select("vendor", "session", "participant").distinct()
                         .groupBy("vendor", "session").agg(F.count(F.lit(1)).alias("n_participants")))
    sessions = per_session.join(interactions, ["vendor", "session"]).join(
        people_in_session, ["vendor", "session"])
    people = p.select("vendor", "participant").distinct()
    vendor_people = people.groupBy("vendor").agg(F.count(F.lit(1)).alias("n_participants"))
    vendors = sessions.groupBy("vendor").agg(
        F.count(F.lit(1)).alias("n_sessions"), F.sum("n_interactions").alias("n_interactions"),
        F.sum("n_recordings").alias("n_recordings")).join(vendor_people, "vendor")
    overall = vendors.agg(
        F.count(F.lit(1)).alias("n_vendors"), F.sum("n_sessions").alias("n_sessions"),
        F.sum("n_interactions").alias("n_interactions"), F.sum("n_recordings").alias("n_recordings"))
    overall_people = people.agg(F.count(F.lit(1)).alias("n_participants"))
    all_row = overall.unionByName(overall_people, allowMissingColumns=True).agg(
        *[F.max(c).alias(c) for c in ("n_vendors", "n_sessions", "n_interactions", "n_participants",
                                      "n_recordings")])
    cols = ["n_vendors", "n_sessions", "n_interactions", "n_participants", "n_recordings"]
    none = F.lit(None).cast("string")
    session_rows = sessions.select(F.lit("session").alias("level"), "vendor", "session",
                                   F.lit(1).cast("long").alias("n_vendors"),
                                   F.lit(1).cast("long").alias("n_sessions"),
                                   "n_interactions", "n_participants", "n_recordings")
    vendor_rows = vendors.select(F.lit("vendor").alias("level"), "vendor", none.alias("session"),
                                 F.lit(1).cast("long").alias("n_vendors"), "n_sessions", "n_interactions",
                                 "n_participants", "n_recordings")
    all_rows = all_row.select(F.lit("all").alias("level"), none.alias("vendor"), none.alias("session"),
                              *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols])
    out = session_rows.unionByName(vendor_rows).unionByName(all_rows)
    return out.select("level", "vendor", "session", *[F.col(c).cast("long").alias(c) for c in cols])


def parse_file_ids(filelist: DataFrame) -> DataFrame:
    """Every line parsed under each of the three grammars, one row per line and grammar."""
    frames = []
    for grammar in ("digits", "word", "search"):
        frames.append(filelist.select(
            "row_ord", F.lit(grammar).alias("grammar"), *ids.id_parts("file_id", grammar)))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def format_keys(filelist: DataFrame) -> DataFrame:
    """Keys rebuilt from the parsed parts of each parseable line, and whether they equal the stored id."""
    cat = filelist.where(ids.id_matches("file_id")).select("row_ord", "file_id", *ids.id_parts("file_id"))
    fk = ids.file_key("vendor", "session", "interaction", "participant")
    return cat.select(
        "row_ord",
        fk.alias("file_key"),
        ids.interaction_key("vendor", "session", "interaction").alias("interaction_key"),
        ids.session_key("vendor", "session").alias("session_key"),
        (fk == F.col("file_id")).alias("same_as_id"),
    )


def unparsed_file_ids(filelist: DataFrame) -> DataFrame:
    """Lines whose id is not wholly a recording id, with the reason."""
    prefix_ok = ids.id_matches("file_id")
    whole = F.coalesce(F.col("file_id").rlike(ids.WHOLE_ID), F.lit(False))
    return filelist.where(~whole).select(
        "row_ord", "file_id",
        F.when(prefix_ok, F.lit("trailing_text")).otherwise(F.lit("no_match")).alias("reason"),
        prefix_ok.alias("prefix_ok"),
    )


def catalog_conflicts(filelist: DataFrame) -> DataFrame:
    """Ids on more than one line, and whether their copies disagree on location or label."""
    loc = F.struct("label", "split", "batch_idx", "archive_idx")
    g = filelist.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.size(F.collect_set(loc)).cast("long").alias("n_variants"),
        F.min("row_ord").alias("first_row_ord"),
    )
    return g.where(F.col("n_lines") > 1).withColumn("conflicting", F.col("n_variants") > 1)


def storage_paths(filelist: DataFrame) -> DataFrame:
    """Folder and shard path of every distinct complete location."""
    locs = (filelist.select("label", "split", "batch_idx", "archive_idx")
            .dropna(how="any").distinct())
    folder = ids.archive_folder("label", "split", "batch_idx", "archive_idx")
    return locs.select("*", folder.alias("folder"), F.concat(folder, F.lit(".tar")).alias("tar_path"))
