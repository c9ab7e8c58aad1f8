"""Selection: resolving requested keys to recordings, slicing ordered groups, and seeded sampling.

Requested keys arrive as ``pos, key`` rows (see ``sources.tables.scan_key_list``). A key selects the
catalog lines whose ``file_id`` starts with ``key + '_'``; the lookup is an equi-join on the id's first
two or three ``_``-separated fields plus that prefix check, never a nested loop. "First" means
smallest ``row_ord``. Selections share one shape: ``group_key, group_rank, member_rank, file_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dyadspark.functions import ids
from dyadspark.functions.ordinals import sorted_ordinal
from dyadspark.operators.catalog import filter_catalog, filter_vendors
from dyadspark.sources.tables import catalog_locations, require_keys

SELECTION_COLUMNS = ["group_key", "group_rank", "member_rank", "file_id"]
# Samples of at most so many rows are merged in one task.
MAX_TOP_ROWS = 100_000

_FIELDS = {"session": 2, "interaction": 3}
_PATTERNS = {"session": ids.SESSION_KEY, "interaction": ids.INTERACTION_KEY}


def _lines_for_keys(keys: DataFrame, catalog: DataFrame, kind: str, match: str = "exact") -> DataFrame:
    """Join distinct keys to the catalog lines they select.

    ``exact`` (default): the id starts with ``key + '_'``, an equi-join on the id's first two or three
    ``_``-separated fields. ``prefix``: the id merely starts with the key (``V00_S08`` selects
    ``V00_S0809_...``), as one equi-join on all beginnings of the ids.
    """
    if match == "exact":
        n = _FIELDS[kind]
        lines = catalog.withColumn("_prefix", F.substring_index("file_id", "_", n))
        return keys.join(lines, keys["key"] == lines["_prefix"]).where(
            F.col("file_id").startswith(F.concat(F.col("key"), F.lit("_")))).drop("_prefix")
    if match != "prefix":
        raise ValueError("match must be 'exact' or 'prefix'")
    starts = F.transform(F.sequence(F.lit(0), F.length("file_id")), lambda n: F.substring(F.col("file_id"), F.lit(1), n))
    return keys.join(catalog.withColumn("_prefix", F.explode(starts)), F.col("key") == F.col("_prefix")).drop("_prefix")


def rank_within(df: DataFrame, group_cols: list[str], order_cols: list[str], name: str,
                limit: int | None = None) -> DataFrame:
    """``name`` = 0-based position of each row in its group by ``order_cols``.

    With a ``limit`` only the first ``limit`` rows per group are kept, and Spark trims each group
    before the shuffle. Without one, ranks come from one distributed sort over group and order columns,
    so a group holding a large share of rows is spread over many tasks.
    """
    if limit is not None:
        w = Window.partitionBy(*group_cols).orderBy(*order_cols)
        # Filtering on the row number itself lets Spark insert a per-partition group limit.
        ranked = df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= limit)
        return ranked.withColumn(name, (F.col("_rn") - 1).cast("int")).drop("_rn")
    ordered = sorted_ordinal(df, group_cols + order_cols, "_ord")
    starts = ordered.groupBy(*group_cols).agg(F.min("_ord").alias("_start"))
    ranked = ordered.join(starts, group_cols).withColumn(
        name, (F.col("_ord") - F.col("_start")).cast("int")).drop("_ord", "_start")
    return ranked


def resolve_keys(keys: DataFrame, filelist: DataFrame, kind: str = "session", label=None,
                 split=None, match: str = "exact") -> DataFrame:
    """Recordings of each requested key position, in key order then catalog order.

    A malformed key fails the job; an unknown key gives nothing; a repeated key repeats its
    recordings. Columns: ``key_pos, <kind>_key, member_rank, file_id, row_ord``. ``match='prefix'``
    selects every id that merely starts with the key (``V00_S08`` selects ``V00_S0809_...``).
    """
    checked = require_keys(keys, _PATTERNS[kind], kind)
    distinct = checked.select("key").distinct()
    cat = filter_catalog(filelist, label, split, ["file_id", "row_ord"])
    lines = _lines_for_keys(distinct, cat, kind, match)
    ranked = rank_within(lines, ["key"], ["row_ord"], "member_rank")
    out = checked.join(ranked, "key")
    return out.select(F.col("pos").cast("int").alias("key_pos"), F.col("key").alias(f"{kind}_key"),
                      "member_rank", "file_id", "row_ord")


def locate_recordings(keys: DataFrame, filelist: DataFrame) -> DataFrame:
    """Location of each distinct requested id over the whole catalog; unknown ids have found false."""
    wanted = keys.select(F.col("key").alias("file_id")).where(F.col("file_id").isNotNull()).distinct()
    located = catalog_locations(filelist.join(wanted, "file_id", "left_semi"))
    out = wanted.join(located, "file_id", "left")
    return out.select("file_id", F.col("row_ord").isNotNull().alias("found"), "label", "split",
                      "batch_idx", "archive_idx", "row_ord")


def _group_ranks(groups: DataFrame, order_col: str, limit: int | None) -> DataFrame:
    """``group_rank`` 0.. over requested groups by ``order_col``, cut to ``limit`` (None: all).

    Groups come from one key list (a single JSON cell), so ranking them in one window is bounded.
    """
    if limit is not None and limit <= 0:
        return groups.where(F.lit(False)).withColumn("group_rank", F.lit(0))
    w = Window.orderBy(order_col)
    ranked = groups.withColumn("group_rank", (F.row_number().over(w) - 1).cast("int"))
    if limit is not None:
        ranked = ranked.where(F.col("group_rank") < limit)
    return ranked


def interaction_pairs(keys: DataFrame, filelist: DataFrame, num_pairs: int | None = 1,
                      label=None, split=None) -> DataFrame:
    """The first two recordings of each requested conversation with at least two, first ``num_pairs``.

    Repeated keys count once, at their first position.
    """
    checked = require_keys(keys, ids.INTERACTION_KEY, "interaction")
    firsts = checked.groupBy("key").agg(F.min("pos").alias("first_pos"))
    cat = filter_catalog(filelist, label, split, ["file_id", "row_ord"])
    lines = _lines_for_keys(firsts.select("key"), cat, "interaction")
    counts = lines.groupBy("key").agg(F.count(F.lit(1)).alias("_n"))
    qualified = firsts.join(counts.where(F.col("_n") >= 2), "key").select("key", "first_pos")
    chosen = _group_ranks(qualified, "first_pos", num_pairs)
    top2 = rank_within(lines.join(chosen.select("key"), "key", "left_semi"),
                       ["key"], ["row_ord"], "member_rank", limit=2)
    out = chosen.join(top2, "key")
    return out.select(F.col("key").alias("group_key"), "group_rank", "member_rank", "file_id")


def session_groups(keys: DataFrame, filelist: DataFrame, recordings_per_session: int | None = None,
                   num_sessions: int | None = None, label=None, split=None) -> DataFrame:
    """The first ``recordings_per_session`` recordings of each requested session (None: all).

    Repeated keys stay separate groups; keys without lines are dropped before the first
    ``num_sessions`` positions (None: all) are ranked.
    """
    checked = require_keys(keys, ids.SESSION_KEY, "session")
    cat = filter_catalog(filelist, label, split, ["file_id", "row_ord"])
    lines = _lines_for_keys(checked.select("key").distinct(), cat, "session")
    if recordings_per_session is not None and recordings_per_session <= 0:
        lines = lines.where(F.lit(False))
    firsts = rank_within(lines, ["key"], ["row_ord"], "member_rank", limit=recordings_per_session)
    present = checked.join(firsts.select("key").distinct(), "key", "left_semi")
    chosen = _group_ranks(present.select("pos", "key"), "pos", num_sessions)
    out = chosen.join(firsts, "key")
    return out.select(F.col("key").alias("group_key"), "group_rank", "member_rank", "file_id")


def flatten_selection(groups: DataFrame) -> DataFrame:
    """Groups concatenated into one work list numbered by (group_rank, member_rank), repeats kept."""
    numbered = sorted_ordinal(groups, ["group_rank", "member_rank"], "work_pos")
    return numbered.select(F.col("work_pos").cast("long"), "group_key", "file_id")


def _draw_order(seed: int, key_col: str):
    """Seeded, repeatable pseudo-random order of rows: md5 of ``seed:key``."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(key_col).cast("string")))


def _draw(population: DataFrame, n: int, seed: int, key_col: str, require_nonempty: bool) -> DataFrame:
    """``min(n, population)`` rows by seeded hash order, ranked from 0 as ``_draw``."""
    if require_nonempty and population.isEmpty():
        raise ValueError("cannot sample from an empty population")
    keyed = population.withColumn("_h", _draw_order(seed, key_col))
    if n <= 0:
        return keyed.where(F.lit(False)).withColumn("_draw", F.lit(0)).drop("_h")
    if n <= MAX_TOP_ROWS:
        # Each task keeps its first n rows, and only those are merged and numbered.
        top = keyed.orderBy("_h", key_col).limit(n)
        ranked = top.withColumn("_draw", F.row_number().over(Window.orderBy("_h", key_col)) - 1)
    else:
        ranked = sorted_ordinal(keyed, ["_h", key_col], "_draw").where(F.col("_draw") < n)
    return ranked.withColumn("_draw", F.col("_draw").cast("int")).drop("_h")


def sample_recordings(filelist: DataFrame, n: int = 1, seed: int = 42, label=None, split=None,
                      vendors=None, require_nonempty: bool = True) -> DataFrame:
    """A seeded sample of ``n`` catalog lines from preferred vendors of one label and split."""
    pop = filter_vendors(filter_catalog(filelist, label, split), vendors)
    pop = pop.withColumn("_k", F.concat_ws(":", F.col("row_ord").cast("string"), F.col("file_id")))
    drawn = _draw(pop, n, seed, "_k", require_nonempty)
    return drawn.select(F.lit(None).cast("string").alias("group_key"), F.lit(0).alias("group_rank"),
                        F.col("_draw").alias("member_rank"), "file_id")


def _keyed_population(filelist, label, split, vendors, kind):
    cat = filter_vendors(filter_catalog(filelist, label, split), vendors)
    key = ids.session_key_of("file_id") if kind == "session" else ids.interaction_key_of("file_id")
    return cat.withColumn("key", key).where(F.col("key").isNotNull())


def sample_pairs(filelist: DataFrame, n: int = 1, seed: int = 42, label=None, split=None,
                 vendors=None, require_nonempty: bool = True) -> DataFrame:
    """A seeded sample of ``n`` conversations with at least two lines, and their first two lines."""
    lines = _keyed_population(filelist, label, split, vendors, "interaction")
    pop = lines.groupBy("key").agg(F.count(F.lit(1)).alias("_n")).where("_n >= 2").select("key")
    drawn = _draw(pop, n, seed, "key", require_nonempty).withColumnRenamed("_draw", "group_rank")
    top2 = rank_within(lines.join(drawn.select("key"), "key", "left_semi"), ["key"], ["row_ord"],
                       "member_rank", limit=2)
    return drawn.join(top2, "key").select(F.col("key").alias("group_key"), "group_rank",
                                          "member_rank", "file_id")


def sample_sessions(filelist: DataFrame, n: int = 1, k: int | None = 4, seed: int = 42, label=None,
                    split=None, vendors=None, require_nonempty: bool = True) -> DataFrame:
    """A seeded sample of ``n`` sessions with at least ``k`` lines, and their first ``k`` (None: all)."""
    lines = _keyed_population(filelist, label, split, vendors, "session")
    need = 1 if k is None else max(k, 1)
    pop = lines.groupBy("key").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= need).select("key")
    drawn = _draw(pop, n, seed, "key", require_nonempty).withColumnRenamed("_draw", "group_rank")
    members = rank_within(lines.join(drawn.select("key"), "key", "left_semi"), ["key"], ["row_ord"],
                          "member_rank", limit=k)
    return drawn.join(members, "key").select(F.col("key").alias("group_key"), "group_rank",
                                             "member_rank", "file_id")
