"""Dense ordinals and ranks stay exact when one key holds a large share of the rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from dyadspark.functions.ordinals import scan_ordinal, sorted_ordinal
from dyadspark.operators.selection import rank_within


def test_sorted_ordinal_is_dense_and_ordered(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k")).repartition(7)
    rows = sorted_ordinal(df, ["k"], "r", num_partitions=5).collect()
    assert sorted(r.r for r in rows) == list(range(5000))
    assert all(r.r == r.k for r in rows)


def test_rank_within_a_hot_key(spark):
    # a third of the rows share one key, the rest spread over many small keys
    hot = spark.range(0, 3000).select(F.lit("hot").alias("g"), F.col("id").alias("o"))
    cold = spark.range(0, 6000).select(F.concat(F.lit("k"), (F.col("id") % 600).cast("string")).alias("g"),
                                       F.col("id").alias("o"))
    df = hot.unionByName(cold).repartition(9)
    ranked = rank_within(df, ["g"], ["o"], "rank")
    hot_ranks = sorted((r.o, r.rank) for r in ranked.where("g = 'hot'").collect())
    assert hot_ranks == [(i, i) for i in range(3000)]
    per_key = ranked.groupBy("g").agg(F.max("rank").alias("m"), F.count("*").alias("n")).collect()
    assert all(r.m == r.n - 1 for r in per_key)
    # the hot key's rows are sorted by several tasks, each of which stores a file
    files = sorted_ordinal(df, ["g", "o"], "n", num_partitions=6).inputFiles()
    assert spark.read.parquet(*files).where("g = 'hot'").select(F.input_file_name()).distinct().count() > 1


def test_first_n_per_group_trims_before_the_shuffle(spark):
    df = spark.range(0, 2000).select((F.col("id") % 3).alias("g"), F.col("id").alias("o"))
    ranked = rank_within(df, ["g"], ["o"], "rank", limit=2)
    assert sorted((r.g, r.rank, r.o) for r in ranked.collect()) == [
        (0, 0, 0), (0, 1, 3), (1, 0, 1), (1, 1, 4), (2, 0, 2), (2, 1, 5)]
    ranked.collect()
    assert "WindowGroupLimit" in ranked._jdf.queryExecution().executedPlan().toString()


def test_scan_ordinal_of_a_single_file_uses_file_order(spark, scratch):
    import os
    path = os.path.join(scratch, "t.parquet")
    spark.range(0, 100).select((99 - F.col("id")).alias("v")).coalesce(1).write.parquet(path)
    files = [f for f in os.listdir(path) if f.endswith(".parquet")]
    df = spark.read.parquet(os.path.join(path, files[0]))
    rows = scan_ordinal(df, "n").collect()
    assert [(r.n, r.v) for r in rows] == [(i, 99 - i) for i in range(100)]


def test_numbers_stay_exact_on_many_wide_rows(spark):
    df = spark.range(0, 300_000, numPartitions=6).select(
        F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("g"), F.col("id").alias("o"),
        F.repeat(F.sha2(F.col("id").cast("string"), 256), 4).alias("text"))
    for adaptive in ("true", "false"):
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
        try:
            r = sorted_ordinal(df, ["g", "o"], "r").agg(F.count_distinct("r").alias("n"), F.min("r").alias("a"), F.max("r").alias("z")).first()
            hot = rank_within(df, ["g"], ["o"], "k").where("g = 0").agg(
                F.count_distinct("k").alias("n"), F.max("k").alias("z"), F.count_if(F.col("k") != F.col("o") / 3).alias("bad")).first()
        finally:
            spark.conf.set("spark.sql.adaptive.enabled", "true")
        assert (r.n, r.a, r.z) == (300_000, 0, 299_999)
        assert (hot.n, hot.z, hot.bad) == (100_000, 99_999, 0)


def test_scan_ordinal_follows_file_order_over_several_files(spark, scratch):
    path = f"{scratch}/many.parquet"
    spark.range(0, 50_000, numPartitions=3).write.parquet(path)
    wrong = scan_ordinal(spark.read.parquet(path), "n").where("n <> id").count()
    assert wrong == 0
