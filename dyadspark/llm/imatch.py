"""I-Match document fingerprints over randomised lexicon subsets, in Spark SQL expressions.

The lexicon holds the terms whose share of documents lies within a band: common words say nothing
about a text, rare ones are often typing errors. Each term belongs to one of 32 random subsets of
unequal size, or to none. For each subset, the distinct terms that a text has there are sorted and
hashed; the 32 hashes are the text's fingerprint.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MIN_SHARE, MAX_SHARE = 0.002, 0.1
LANES = 8
SUBSETS = 4 * LANES
SLOTS = 65_536
DOCS_PER_RANGE = 4096
MAX_RANGES = 1024


def terms(text: Column) -> Column:
    """Hashes of the distinct lower-case words of a text."""
    words = F.array_distinct(F.split(F.lower(text), r"[\s\p{Punct}]+"))
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


def subset(term: Column) -> Column:
    """The random subset that a term belongs to, from 0 to 31, or null.

    Each of the first 8 draws 1/16 of all terms, and each further 8 a quarter of that: the large
    subsets tell short texts apart, the small ones long texts.
    """
    draw = F.pmod(F.xxhash64(F.lit(1), term), F.lit(8192))
    level = F.when(draw < 4096, 0).when(draw < 5120, 1).when(draw < 5376, 2).when(draw < 5440, 3)
    return (LANES * level + F.pmod(F.xxhash64(F.lit(3), term), F.lit(LANES))).cast("int")


def lexicon(df: DataFrame, text_col: str = "text", min_share: float = MIN_SHARE, max_share: float = MAX_SHARE) -> DataFrame:
    """``(term, subset)`` of the terms found in ``min_share`` to ``max_share`` of all texts.

    It has at most (mean distinct terms of a text) / ``min_share`` rows however large the corpus is,
    as no text counts twice for a term.
    """
    total = df.count()
    found = (df.select(F.explode(terms(F.col(text_col))).alias("term")).groupBy("term").count()
             .where(F.col("count").between(max(1, min_share * total), max(1, max_share * total))))
    return found.select("term", subset(F.col("term")).alias("subset")).where("subset is not null")


def _slots(lexicon_df: DataFrame) -> DataFrame:
    """The lexicon as one row: an array of ``SLOTS`` short lists, a term's list being found by its remainder."""
    lists = (lexicon_df.groupBy(F.pmod("term", F.lit(SLOTS)).alias("id"))
             .agg(F.collect_list(F.struct("term", "subset")).alias("entries")))
    every = lexicon_df.sparkSession.range(SLOTS).join(lists, "id", "left")
    return every.agg(F.array_sort(F.collect_list(F.struct("id", "entries"))).alias("s")).select("s.entries")


def fingerprints(df: DataFrame, lexicon_df: DataFrame, text_cols: list[str], keep: list[str]) -> DataFrame:
    """The columns ``keep`` and, for each text column ``c``, ``c_print``: an array of one hash for each
    subset, from 1 to 65,535, or 0 where the text has no term of the subset.

    A text without lexicon terms is hashed over all its terms, so equal texts always have equal
    fingerprints and different short ones hardly ever do. Null counts as empty: all hashes are 0.
    """
    def mark(*values: Column) -> Column:
        return (F.pmod(F.xxhash64(*values), F.lit(65_535)) + 1).cast("int")

    def known(found: Column, slots: Column) -> Column:
        return F.sort_array(F.flatten(F.transform(found, lambda t: F.filter(
            F.coalesce(F.get(slots, F.pmod(t, F.lit(SLOTS)).cast("int")), F.array().cast("array<struct<term:bigint,subset:int>>")),
            lambda e: e["term"] == t))))

    def hashes(found: Column, every: Column) -> Column:
        numbers = F.sequence(F.lit(0), F.lit(SUBSETS - 1))
        by_subset = F.transform(numbers, lambda s: F.filter(found, lambda e: e["subset"] == s))
        return (F.when(F.size(found) > 0, F.transform(by_subset, lambda e: F.when(F.size(e) > 0, mark(e)).otherwise(0)))
                .when(F.size(every) > 0, F.transform(numbers, lambda s: mark(F.sort_array(every), s)))
                .otherwise(F.array_repeat(F.lit(0), SUBSETS)))

    # One expression looks all texts up and reads both columns once, so that Spark puts the lexicon into it
    # and copies it to no row.
    texts = df.select(*keep, F.array(*(terms(F.coalesce(F.col(c), F.lit(""))) for c in text_cols)).alias("_terms"),
                      _slots(lexicon_df).scalar().alias("_slots"))
    found = texts.select(*keep, F.transform("_terms", lambda t: F.struct(
        known(t, F.col("_slots")).alias("known"), t.alias("every"))).alias("_found"))
    return found.select(*keep, *(hashes(F.col("_found")[i]["known"], F.col("_found")[i]["every"]).alias(f"{c}_print")
                                 for i, c in enumerate(text_cols)))


def likeness(a: Column, b: Column) -> Column:
    """The share of subsets with equal hashes, of those where either text has terms; 1 if neither has any."""
    def count(test) -> Column:
        return F.size(F.filter(F.zip_with(a, b, test), lambda x: x))

    used = count(lambda x, y: (x != 0) | (y != 0))
    return F.when(used == 0, 1.0).otherwise(count(lambda x, y: (x != 0) & (x == y)) / used)


def with_next(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(id_col, text_col, next)``: each text and that of the next row by descending id.

    The first row follows the last. Ids are cut into ranges at ids that exist, so that a range's
    largest row is known; a copy of it closes the range above. No window spans more than a range.
    Null ids come last; a null text counts as empty.
    """
    top = df.agg(F.count("*").alias("n"), F.max(id_col).alias("top")).first()
    ranges = max(1, min(MAX_RANGES, -(-top["n"] // DOCS_PER_RANGE)))
    cuts = df.agg(F.percentile_approx(id_col, [i / ranges for i in range(1, ranges)] or [0.5], 10_000)).first()[0] or []
    ends = sorted({*(c for c in cuts if ranges > 1), *([top["top"]] if top["top"] is not None else [])})
    bounds = F.array(*(F.lit(e).cast("long") for e in ends))
    at = F.size(F.filter(bounds, lambda e: e < F.col(id_col))) if ends else F.lit(0)
    own = df.select(id_col, F.coalesce(F.col(text_col), F.lit("")).alias(text_col), at.alias("_at"))
    closes = F.array_contains(bounds, F.col(id_col).cast("long")) if ends else F.lit(True)
    places = F.when(closes, F.array(F.struct(F.col("_at").alias("part"), F.lit(False).alias("copy")), F.struct(
        F.pmod(F.col("_at") + 1, F.lit(max(1, len(ends)))).alias("part"), F.lit(True).alias("copy")))).otherwise(
        F.array(F.struct(F.col("_at").alias("part"), F.lit(False).alias("copy"))))
    order = Window.partitionBy("_p.part").orderBy("_p.copy", F.col(id_col).desc_nulls_last())
    return (own.withColumn("_p", F.explode(places)).withColumn("next", F.lead(text_col).over(order))
            .where("not _p.copy").select(id_col, text_col, "next"))


def document_fingerprints(spark, data_dir: str) -> DataFrame:
    """How every document's fingerprint resembles that of its edited text and of the next document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    words = lexicon(docs)
    pairs = (with_next(docs, "doc_id", "text")
             .withColumn("edited", F.concat(F.expr("left(text, char_length(text) - cast(floor(char_length(text) / 3) as int))"),
                                            F.expr("left(next, cast(floor(char_length(text) / 3) as int))")))
             .select("doc_id", "text", "next", "edited", F.char_length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256")))
    found = fingerprints(pairs, words, ["text", "edited", "next"], ["doc_id", "n_chars", "edited_sha256"])

    def shown(hashes: str) -> Column:
        return F.lower(F.array_join(F.transform(hashes, lambda x: F.lpad(F.hex(x), 4, "0")), ""))

    return found.select("doc_id", "n_chars", "edited_sha256", shown("text_print").alias("fingerprint"),
                        shown("edited_print").alias("edited_fingerprint"),
                        likeness(F.col("text_print"), F.col("edited_print")).alias("near_edited"),
                        likeness(F.col("text_print"), F.col("next_print")).alias("near_next"))
