"""Curation: the wide interaction table, the curated cohort and its report.

The interaction table has one row per conversation over all labels and splits, built with one
grouping of the catalog and left joins to the relationship, prompt and participant tables. The cohort
is the naturalistic IPC conversations with a known relationship; the report counts it per
relationship detail and follows it through the personality-score filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dyadspark.functions import ids
from dyadspark.functions.ordinals import sorted_ordinal
from dyadspark.sinks.staging import staged
from dyadspark.sources.tables import dimension_as_text

TRAITS = ["extraversion_raw", "agreeableness_raw", "conscientiousness_raw", "neuroticism_raw",
          "openness_raw"]
SEAT_TRAITS = [f"participant_{seat}_{t}" for seat in (1, 2) for t in TRAITS]
RELATIONSHIP_COLUMNS = ["relationship", "relationship_detail"]
PROMPT_COLUMNS = ["ipc_a", "ipc_b", "interaction_type", "cgst", "prompt_text"]
INTERACTION_TABLE_COLUMNS = (
    ["vendor_id", "session_id", "interaction_id", "participant_ids", "participant_1_id",
     "participant_2_id", "label"] + RELATIONSHIP_COLUMNS + PROMPT_COLUMNS + SEAT_TRAITS
)


def interaction_groups(filelist: DataFrame) -> DataFrame:
    """One row per conversation: sorted distinct participants, the first two as seats, and labels.

    Ids are parsed with the ``word`` grammar; unparsed lines are dropped before grouping.
    """
    parts = ids.id_parts("file_id", "word")
    cat = filelist.where(ids.id_matches("file_id", "word")).select(
        parts[0].alias("vendor_id"), parts[1].alias("session_id"), parts[2].alias("interaction_id"),
        parts[3].alias("participant"), "label")
    g = cat.groupBy("vendor_id", "session_id", "interaction_id").agg(
        F.array_sort(F.collect_set("participant")).alias("participant_ids"),
        F.array_join(F.array_sort(F.collect_set("label")), "|").alias("label"),
    )
    return g.select("vendor_id", "session_id", "interaction_id", "participant_ids",
                    F.get("participant_ids", 0).alias("participant_1_id"),
                    F.get("participant_ids", 1).alias("participant_2_id"), "label")


def _dimension_columns(frame: DataFrame, keys: list[str], wanted: list[str]) -> DataFrame:
    cols = [F.col(c) for c in keys]
    for c in wanted:
        cols.append(F.col(c) if c in frame.columns else F.lit(None).cast("string").alias(c))
    return frame.select(*cols)


def join_relationships(groups: DataFrame, relationships: DataFrame, null_values=None) -> DataFrame:
    """Left-join the relationship table on vendor (leading ``V`` removed) and session."""
    rel = dimension_as_text(relationships, null_values)
    rel = _dimension_columns(rel.withColumn("vendor_id", ids.strip_vendor_v("vendor_id")),
                             ["vendor_id", "session_id"], RELATIONSHIP_COLUMNS)
    return groups.join(rel, ["vendor_id", "session_id"], "left")


def join_prompts(groups: DataFrame, prompts: DataFrame, null_values=None) -> DataFrame:
    """Left-join the prompt table on ``prompt_hash = interaction_id``."""
    pr = dimension_as_text(prompts, null_values)
    pr = _dimension_columns(pr, ["prompt_hash"], PROMPT_COLUMNS).withColumnRenamed(
        "prompt_hash", "interaction_id")
    return groups.join(pr, ["interaction_id"], "left")


def join_participants(groups: DataFrame, participants: DataFrame, null_values=None) -> DataFrame:
    """Left-join the participant table once per seat (vendor without ``V`` and participant id),
    prefixing its trait columns ``participant_1_`` and ``participant_2_``."""
    pp = dimension_as_text(participants, null_values)
    pp = _dimension_columns(pp.withColumn("vendor_id", ids.strip_vendor_v("vendor_id")),
                            ["vendor_id", "participant_id"], TRAITS)
    out = groups
    for seat in (1, 2):
        seat_pp = pp.select(
            F.col("vendor_id"), F.col("participant_id").alias(f"participant_{seat}_id"),
            *[F.col(t).alias(f"participant_{seat}_{t}") for t in TRAITS])
        out = out.join(seat_pp, ["vendor_id", f"participant_{seat}_id"], "left")
    return out


def build_interaction_table(filelist: DataFrame, relationships: DataFrame, prompts: DataFrame,
                            participants: DataFrame, null_values: list[str] | None = None) -> DataFrame:
    """The wide interaction table (unsorted; sort when exporting).

    Every input is read as text with null spellings turned into nulls. Joins match keys exactly as
    text, a null key matches nothing, and repeated dimension keys multiply rows.
    """
    cat = dimension_as_text(filelist.select("file_id", "label"), null_values)
    out = interaction_groups(cat)
    out = join_relationships(out, relationships, null_values)
    out = join_prompts(out, prompts, null_values)
    out = join_participants(out, participants, null_values)
    return out.select(*INTERACTION_TABLE_COLUMNS)


def write_interaction_table(table: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write the table sorted by vendor, session and conversation; CSV joins participant ids by '|'."""
    ordered = table.orderBy("vendor_id", "session_id", "interaction_id")
    if fmt == "csv":
        (ordered.withColumn("participant_ids", F.array_join("participant_ids", "|"))
         .write.mode("errorifexists").option("header", True).option("escape", '"')
         .option("emptyValue", "").option("ignoreLeadingWhiteSpace", False)
         .option("ignoreTrailingWhiteSpace", False).option("lineSep", "\n")
         .option("encoding", "UTF-8").csv(path))
    else:
        ordered.write.mode("errorifexists").parquet(path)


def sentinels_to_null(table: DataFrame, sentinels: list[str] | None = None) -> DataFrame:
    """Every string cell exactly equal to a sentinel (``Undisclosed``, ``''``) becomes null."""
    values = ids.COHORT_SENTINELS if sentinels is None else sentinels
    cols = []
    for field in table.schema.fields:
        if field.dataType.simpleString() == "string":
            cols.append(ids.null_spellings_to_null(field.name, values).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return table.select(*cols)


def is_cohort(label: str = "naturalistic", interaction_type: str = "ipc_conversation"):
    """Cohort predicate: one label, one interaction type, a known relationship."""
    return ((F.col("label") == F.lit(label))
            & (F.col("interaction_type") == F.lit(interaction_type))
            & F.col("relationship").isNotNull())


def traits_known() -> F.Column:
    """How many of the ten seat trait columns are non-null."""
    return sum(F.col(c).isNotNull().cast("int") for c in SEAT_TRAITS)


def filter_cohort(table: DataFrame, label: str = "naturalistic",
                  interaction_type: str = "ipc_conversation") -> DataFrame:
    return table.where(is_cohort(label, interaction_type))


def filter_complete(cohort: DataFrame) -> DataFrame:
    """Cohort rows whose ten trait columns are all non-null."""
    return cohort.dropna(how="any", subset=SEAT_TRAITS)


def cohort_interactions(clean_table: DataFrame) -> DataFrame:
    """The cohort rows with the count of known trait columns."""
    return filter_cohort(clean_table).select(
        "vendor_id", "session_id", "interaction_id", "participant_1_id", "participant_2_id",
        "relationship", "relationship_detail", traits_known().cast("int").alias("n_traits_known"))


def personality_complete_cohort(clean_table: DataFrame) -> DataFrame:
    return filter_complete(filter_cohort(clean_table)).select(
        "vendor_id", "session_id", "interaction_id", "participant_1_id", "participant_2_id",
        "relationship_detail")


def relationship_counts(clean_table: DataFrame) -> DataFrame:
    """Cohort rows per non-null relationship detail, ranked from 1 by count then detail."""
    counts = (filter_cohort(clean_table).where(F.col("relationship_detail").isNotNull())
              .groupBy("relationship_detail").agg(F.count(F.lit(1)).alias("n")))
    # One row per relationship class: ranking the aggregated classes in one window is cheap.
    w = Window.orderBy(F.desc("n"), F.asc("relationship_detail"))
    return counts.select("relationship_detail", "n", F.row_number().over(w).cast("int").alias("rank"))


def cohort_funnel(clean_table: DataFrame) -> DataFrame:
    """Row counts of the table, the cohort and its complete part, with null-safe ratios."""
    cohort = is_cohort()
    complete = cohort & (traits_known() == len(SEAT_TRAITS))
    agg = clean_table.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.coalesce(cohort, F.lit(False))).alias("cohort"),
        F.count_if(F.coalesce(complete, F.lit(False))).alias("complete"),
    )

    def ratio(a, b):
        return F.try_divide(F.col(a).cast("double"), F.col(b).cast("double"))

    return agg.select(
        "total", "cohort", "complete",
        ratio("cohort", "total").alias("cohort_of_total"),
        ratio("complete", "cohort").alias("complete_of_cohort"),
        ratio("complete", "total").alias("complete_of_total"),
    )


def cohort_session_keys(clean_table: DataFrame, keys_from: str = "complete") -> DataFrame:
    """Distinct padded session keys of the complete cohort, or of every row with ``keys_from='all'``."""
    if keys_from == "complete":
        rows = filter_complete(filter_cohort(clean_table))
    elif keys_from == "all":
        rows = clean_table
    else:
        raise ValueError("keys_from must be 'complete' or 'all'")
    key = F.concat(F.lit("V"), ids.pad_text("vendor_id", 2), F.lit("_S"), ids.pad_text("session_id", 4))
    return rows.select(key.alias("session_key")).where(F.col("session_key").isNotNull()).distinct()


def cohort_report(clean_table: DataFrame) -> DataFrame:
    """The cohort report as one JSON text: three percentages and counts per relationship detail.

    The counts map holds one entry per relationship class, so it stays small.
    """
    funnel = cohort_funnel(clean_table)
    entries = relationship_counts(clean_table).agg(
        F.sort_array(F.collect_list(F.struct("rank", "relationship_detail", "n"))).alias("l"))
    # Two one-row results combined by a union and one aggregation, with no join.
    ratio_cols = ["cohort_of_total", "complete_of_cohort", "complete_of_total"]
    both = funnel.select(*ratio_cols, F.lit(None).cast(entries.schema["l"].dataType).alias("l")).unionByName(
        entries.select(*[F.lit(None).cast("double").alias(c) for c in ratio_cols], "l"))
    one = both.agg(*[F.first(c, ignorenulls=True).alias(c) for c in ratio_cols + ["l"]])

    def pct(c):
        return F.concat(F.expr(f"format_number({c} * 100, '0.00')"), F.lit("%"))

    counts_map = F.map_from_entries(
        F.transform(F.coalesce("l", F.array().cast(entries.schema["l"].dataType)),
                    lambda e: F.struct(e["relationship_detail"], e["n"])))
    report = one.select(F.struct(
        pct("cohort_of_total").alias("naturalisticSamples_RelTotal"),
        counts_map.alias("relationship_detail_counts"),
        pct("complete_of_cohort").alias("personalitySamples_RelNaturalistic"),
        pct("complete_of_total").alias("personalitySamples_RelTotal"),
    ).alias("r"))
    return report.select(F.to_json("r").alias("report"))


def write_key_array(keys: DataFrame, column: str, path: str) -> None:
    """Write distinct keys, sorted, as one JSON array of strings, one element per text line.

    The keys are staged once, then numbered by a distributed sort and streamed into one file in order,
    so no single row holds the whole list and the plan behind the keys runs once.
    """
    distinct = staged(keys.select(column).where(F.col(column).isNotNull()).distinct(), "keys")
    ranked = sorted_ordinal(distinct, [column], "_r")
    element = F.expr(f"substring(to_json(array(`{column}`)), 2, length(to_json(array(`{column}`))) - 2)")
    lines = ranked.select(
        "_r", F.concat(F.when(F.col("_r") == 0, F.lit("[")).otherwise(F.lit(",")), element).alias("value"))
    tail = distinct.agg(F.count(F.col(column)).alias("_n")).select(
        F.lit(1 << 62).cast("long").alias("_r"),
        F.when(F.col("_n") == 0, F.lit("[]")).otherwise(F.lit("]")).alias("value"))
    (lines.unionByName(tail).orderBy("_r").coalesce(1).select("value")
     .write.mode("errorifexists").text(path))


def write_cohort_report(report: DataFrame, path: str) -> None:
    """Write the one-row report as a single JSON text file."""
    report.select("report").coalesce(1).write.mode("errorifexists").text(path)

