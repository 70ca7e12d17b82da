"""Cleaning a document corpus for training, stage by stage.

Each stage takes (spark, docs, sf_dir) and works on all that the one before it
kept.  run() writes each result as a table in the shared folder and reads it
back, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import bpe, decontamination, jaccard, language, lines
from tidemark.session import new_run_dir
from tidemark.sources.tables import load_table


def small_batches(spark: SparkSession) -> None:
    """Hand texts to Python in small batches: documents can be long, and workers share an executor's memory."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2000")


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's language as ``lang_pred``; drop null texts and those without a letter.

    Where no document has a label to learn from, all others stay, as ``und``.
    """
    small_batches(spark)
    return language.predict(docs, language.fit(docs)).where(language.has_letter("text")).drop("score")


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that ten documents or more share."""
    small_batches(spark)
    return lines.drop_shared_lines(docs, min_docs=10).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Documents without words belong to no group and stay.
    """
    small_batches(spark)
    first = jaccard.near_duplicates(docs).where(F.col("doc_id").eqNullSafe(F.col("component_id"))) \
        .select(F.col("doc_id").alias("__kept")).distinct()
    text = F.xxhash64(F.coalesce("text", F.lit("")))
    return docs.join(first, F.col("doc_id").eqNullSafe(F.col("__kept")), "left_semi") \
        .withColumn("__text", text).dropDuplicates(["doc_id", "__text"]).select(*docs.columns)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    small_batches(spark)
    marked = decontamination.mark_contaminated(docs, load_table(spark, sf_dir, "benchmark"))
    return marked.where(~F.col("contaminated")).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document and the text they decode to."""
    small_batches(spark)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return bpe.encode_texts(docs, path).select("doc_id", "ids", F.size("ids").alias("n_tokens"), "decoded")


STAGES = [
    ("language", identify_language),
    ("lines", drop_boilerplate),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; the last stage's result."""
    docs, folder = load_table(spark, sf_dir, "documents"), new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
