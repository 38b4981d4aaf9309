"""Prepare a text corpus for training: filter, deduplicate, decontaminate and pack it.

Each stage takes ``(spark, docs, data_dir)`` and works on all documents that the stage
before it kept. ``run`` writes every stage's result to the shared work folder
and hands the stored table on, so a later stage never repeats an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.llm import decontamination, language_id, packing, simhash, toxicity
from kassa.llm.queries import TOXICITY_CATEGORIES, toxicity_labels
from kassa.session import new_run_dir
from kassa.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the classifier chain does not find toxic; all of them if no labels teach it."""
    chain = toxicity.fit_toxicity(docs, toxicity_labels(spark, data_dir), TOXICITY_CATEGORIES)
    return toxicity.without_toxic(docs, chain, "toxic")


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents written in one of the languages that the corpus is labelled with; all of them if it has no labels."""
    return language_id.with_clear_language(docs, language_id.fit_language_model(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.without_near_duplicates(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of benchmark items; ``n_chars`` follows the text."""
    benchmark = read_table(spark, data_dir, "benchmark", ["item_id", "text"])
    cleaned = decontamination.decontaminated(docs, benchmark)
    return cleaned.withColumn("n_chars", F.char_length("text").cast("bigint")) if "n_chars" in docs.columns else cleaned


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of each piece of each document and its place in training sequences of 2,048 tokens.

    ``packing.sequences`` joins the pieces to whole sequences.
    """
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("language ID", keep_known_languages),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", remove_benchmark_passages),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take the stored documents through all stages and return the last one's result."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        folder = new_run_dir(spark, "corpus")
        stage(spark, docs, data_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
