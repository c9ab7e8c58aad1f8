"""From raw documents to packed training sequences.

Documents of poor quality go first, then toxic ones; of near duplicates one stays; the rest is packed.
Each stage is written as Parquet to the shared checkpoint folder and read again by the next.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dyadspark.llm import packing, quality, simhash, toxicity
from dyadspark.llm.staging import stage


def _with_text_apart(docs: DataFrame) -> tuple[DataFrame, list[Column]]:
    """``text`` and all other columns as ``_row``, where their names clash with none; and the way back."""
    others = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text"))
    return docs.select("text", others.alias("_row")), [F.col("text" if c == "text" else f"_row.`{c}`") for c in docs.columns]


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose perplexity a model of trusted text accepts."""
    fitted = quality.fit(quality.trusted_documents(spark, data_dir))
    rows, columns = _with_text_apart(docs)
    return quality.judge(rows, fitted, ["text", "_row"], lang_col="_row.lang").where("accepted").select(columns)


def keep_harmless(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the classifier chain does not find toxic."""
    rows, columns = _with_text_apart(docs)
    found = toxicity.classify(rows, toxicity.labelled_chain(spark, data_dir), ["text", "_row"])
    return found.where(F.col("toxic") < toxicity.THRESHOLD).select(columns)


def keep_distinct(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_one(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document's place in the training sequences."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(packing.tokenized_pieces(docs, path))


STAGES = [("quality", keep_good), ("toxicity", keep_harmless), ("near_duplicates", keep_distinct), ("packing", pack)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, step in STAGES:
        docs = stage(step(spark, docs, data_dir), name)
    return docs
