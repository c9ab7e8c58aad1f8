"""Find licence phrases and notices in whole texts by diagonal voting, in Spark SQL expressions.

Every pair of neighbouring words is joined by its hash to the places where the templates have the
same pair. A match votes for the diagonal "text position minus template position"; a template that
stands in the text gathers its votes on one diagonal, or on neighbouring ones where words were added
or left out.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GRAM = 2
DRIFT = 2
MIN_VOTES = 4
MIN_COVERAGE = 0.75

#: Short phrases count only where all their words stand in a row.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Names of further licences, matched like phrases, and openings of well-known notices, matched with
#: up to a quarter of their word pairs missing.
NOTICES = {
    "cc by nc": "cc-by-nc",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "bsd license": "bsd",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files the software to deal in the software without restriction": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted provided that "
    "the following conditions are met": "bsd",
    "you may not use this file except in compliance with the license you may obtain a copy of the license at": "apache",
    "you can redistribute it and or modify it under the terms of the gnu general public license as published by "
    "the free software foundation": "gpl",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
    "granted": "isc",
    "this is free and unencumbered software released into the public domain": "unlicense",
}


def license_words(text: Column) -> Column:
    """Words of letters and digits, A-Z in lower case; null counts as empty."""
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lower, F.lit(r"([^\x00-\x2F\x3A-\x60\x7B-\x7F]+)"), F.lit(1))


def _template_grams(spark, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """One row per word pair of each template, and one that every document matches once."""
    rows = [(None, None, -1, 0, 0, "", False)]
    for number, (words, label) in enumerate([*phrases.items(), *notices.items()]):
        split = words.split()
        if not GRAM <= len(split) <= 63:
            raise ValueError(f"a template has 2 to 63 words: {words!r}")
        rows += [(a, b, number, at, len(split) - 1, label, number < len(phrases))
                 for at, (a, b) in enumerate(zip(split, split[1:], strict=False))]
    df = spark.createDataFrame(rows, "a string, b string, template int, at int, grams int, label string, base boolean")
    return df.select(F.when(F.col("a").isNull(), F.lit(0).cast("long")).otherwise(F.xxhash64("a", "b")).alias("gram"),
                     "template", "at", "grams", "label", "base")


def find_licenses(df: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES) -> DataFrame:
    """One row per input row: ``id_col, n_words`` and ``places``, an array of
    ``(label, base, start, end, coverage)`` in word positions, sorted.

    Null and blank texts have no words and no places. Repeated rows and null ids are kept. Other
    columns are not read. The templates are a fixed, small table and are broadcast.
    """
    words = df.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                      license_words(F.col(text_col)).alias("w"))
    pairs = F.when(F.size("w") >= GRAM, F.transform(
        F.slice("w", 1, F.size("w") - 1), lambda w, i: F.xxhash64(w, F.get("w", i + 1)))).otherwise(F.array().cast("array<bigint>"))
    grams = words.select("row", "id", F.size("w").alias("n_words"),
                         F.posexplode(F.concat(F.array(F.lit(0).cast("long")), pairs)).alias("pos", "gram"))
    votes = (grams.join(F.broadcast(_template_grams(df.sparkSession, phrases, notices)), "gram")
             .groupBy("row", "id", "n_words", "template", "grams", "label", "base",
                      (F.col("pos") - 1 - F.col("at")).alias("diagonal"))
             .agg(F.bit_or(F.expr("shiftleft(1L, at)")).alias("seen")))
    # Short templates must fill their diagonal; long ones may drift from one to the next, so neighbours vote together.
    short = F.col("grams") <= MIN_VOTES
    order = Window.partitionBy("row", "template").orderBy("diagonal")
    kept = (votes.where((F.col("template") < 0) | ~short | (F.bit_count("seen") == F.col("grams")))
            .withColumn("_near", F.bit_count(F.bit_or("seen").over(order.rangeBetween(-DRIFT, DRIFT))))
            .where((F.col("template") < 0) | short | (F.col("_near") >= MIN_VOTES)))
    step = F.col("diagonal") - F.lag("diagonal").over(order)
    runs = kept.withColumn("_new", F.when(step.isNull() | short | (step > DRIFT), 1).otherwise(0))
    runs = runs.withColumn("run", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    spans = (runs.groupBy("row", "id", "n_words", "template", "grams", "label", "base", "run")
             .agg(F.bit_or("seen").alias("seen"), F.min("diagonal").alias("start"), F.max("diagonal").alias("last"))
             .withColumn("coverage", F.when(F.col("template") < 0, 1.0).otherwise(F.bit_count("seen") / F.col("grams")))
             .where(F.when(short, F.lit(True)).otherwise(F.col("coverage") >= MIN_COVERAGE)))
    place = F.when(F.col("template") >= 0, F.struct(
        "label", "base", F.greatest("start", F.lit(0)).cast("long").alias("start"),
        (F.col("last") + F.col("grams") + 1).cast("long").alias("end"), "coverage"))
    return (spans.groupBy("row", "id", "n_words").agg(F.array_sort(F.collect_list(place)).alias("places"))
            .select(F.col("id").alias(id_col), F.col("n_words").cast("long").alias("n_words"), "places"))


def license_scan(spark, data_dir: str) -> DataFrame:
    """Licence labels of every document, with how many phrases were found and where."""
    found = find_licenses(spark.read.parquet(f"{data_dir}/documents.parquet"))
    base = F.filter("places", lambda p: p["base"])
    starts = F.transform(base, lambda p: p["start"])

    def labels(places: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")

    return found.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels(base).alias("base_labels"), labels(F.col("places")).alias("labels"),
        F.coalesce(F.array_max(F.transform("places", lambda p: p["coverage"])), F.lit(0.0)).alias("score"))
