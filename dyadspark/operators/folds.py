"""Folds for cross-validation in which nobody appears twice."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dyadspark.functions import ids
from dyadspark.functions.components import connected_components
from dyadspark.sinks.staging import staged

BUCKETS = 1024


def speaker_disjoint_folds(filelist: DataFrame, k: int = 5) -> DataFrame:
    """One row for each conversation: its group of linked people, and the group's fold from 0 to ``k - 1``.

    People who share a conversation are in one group, and so are people linked through others. Groups are
    laid end to end, and a group's fold is that of its first conversation's place; so no fold holds more than
    its share of all conversations and the largest group's. ``splits`` lists the splits in which the group
    appears now. Catalog lines that don't follow the id grammar are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    person = F.concat(F.regexp_extract("file_id", "^(V[0-9]+)_", 1), F.lit("_"), F.regexp_extract("file_id", r"_(P[0-9]+)\z", 1))
    lines = staged(filelist.where(F.col("file_id").rlike(ids.WHOLE_ID)).select(
        ids.interaction_key_of("file_id").alias("interaction_key"), person.alias("person"), "split").distinct(), "speakers")
    first = lines.groupBy("interaction_key").agg(F.min("person").alias("first"))
    links = lines.join(first, "interaction_key").select(F.col("person").alias("a"), F.col("first").alias("b"))
    roots = connected_components(links).select(F.col("node").alias("person"), "root")
    lines = lines.join(roots, "person", "left").withColumn("group_id", F.coalesce("root", "person"))
    conversations = staged(lines.groupBy("interaction_key", "group_id").agg(F.collect_set("split").alias("splits")), "conversations")
    people = lines.select("group_id", "person").distinct().groupBy("group_id").agg(F.count("*").alias("n_people"))
    groups = conversations.groupBy("group_id").agg(
        F.count("*").alias("n_conversations"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("splits")))).alias("splits"))
    # The place of a group among all: what earlier buckets hold, then earlier groups of its own.
    groups = groups.withColumn("_bucket", F.pmod(F.xxhash64("group_id"), F.lit(BUCKETS)))
    held = groups.groupBy("_bucket").agg(F.sum("n_conversations").alias("_held"))
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = held.select("_bucket", F.coalesce(F.sum("_held").over(earlier), F.lit(0)).alias("_offset"), F.sum("_held").over(Window.partitionBy()).alias("_all"))
    within = Window.partitionBy("_bucket").orderBy("group_id").rowsBetween(Window.unboundedPreceding, -1)
    place = F.col("_offset") + F.coalesce(F.sum("n_conversations").over(within), F.lit(0))
    placed = groups.join(F.broadcast(offsets), "_bucket").withColumn("fold", F.floor(place * k / F.col("_all")).cast("int"))
    return (conversations.select("interaction_key", "group_id").join(placed, "group_id").join(people, "group_id")
            .select("interaction_key", "group_id", "n_people", "n_conversations", "splits", "fold"))
