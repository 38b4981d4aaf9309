"""Ready-made jobs over the stored tables; each takes the session and the data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.llm import (
    decontamination,
    embedding_dedup,
    fill_in_middle,
    filter_audit,
    html_extraction,
    language_id,
    packing,
    piece_encoding,
    sharding,
    simhash,
    token_counts,
    toxicity,
    url_rules,
)
from kassa.sources.tables import read_table

#: What the stored labels say about a document, in the order of the classifier chain.
TOXICITY_CATEGORIES = ["low_quality", "toxic"]


def toxicity_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(doc_id, low_quality, toxic)`` of the labelled documents."""
    labels = read_table(spark, data_dir, "labels", ["doc_id", "quality", "toxic"])
    return labels.select("doc_id", (F.col("quality") == 0).alias("low_quality"), (F.col("toxic") == 1).alias("toxic"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probabilities of every document being junk and toxic, and the verdict on the latter.

    No document is judged toxic if the labels do not tell what toxic ones are like.
    """
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    chain = toxicity.fit_toxicity(docs, toxicity_labels(spark, data_dir), TOXICITY_CATEGORIES)
    scores = F.col("toxicity")
    return toxicity.with_toxicity(docs, chain).select(
        "doc_id",
        scores["low_quality"].alias("low_quality_score"),
        scores["toxic"].alias("toxic_score"),
        ((scores["toxic"] >= 0.5) & F.lit(chain.knows("toxic"))).alias("toxic"),
    )


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands in benchmark items, and in which."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    benchmark = read_table(spark, data_dir, "benchmark", ["item_id", "text"])
    shared = F.col("benchmark")
    return decontamination.with_benchmark_passages(docs, benchmark, clean=False).select(
        "doc_id",
        shared["n_words"].alias("n_words"),
        shared["n_hit"].alias("n_hit"),
        F.size(shared["items"]).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(shared["items"], ","), 256).alias("items_sha256"),
        (shared["n_hit"] > 0).alias("contaminated"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them; ``held_out`` marks the rest."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text", "lang"])
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    model = language_id.fit_language_model(docs.where(~held_out & F.col("doc_id").isNotNull()))
    found = F.col("language")
    return language_id.with_language(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), found["lang"].alias("lang_pred"), found["score"].alias("score")
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2,048 tokens."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    return packing.pack_documents(docs, with_ids=False)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    return simhash.near_duplicate_groups(docs)


def tokens_by_context_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents and tokens that every context limit keeps or cuts."""
    docs = read_table(spark, data_dir, "documents", ["text"])
    return token_counts.length_histogram(token_counts.token_lengths(docs))


#: Rules for the stored pages: host, path and verdict.
URL_RULES = [
    ("net", "/", url_rules.BLOCK),
    ("example.net", "/en/", url_rules.ALLOW),
    ("example.com", "/de/", url_rules.BLOCK),
    ("org", "/fr/", url_rules.ALLOW),
]


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages the url rules allow and block."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(read_table(spark, data_dir, "pages", ["page_id", "url"]), rules)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen shards of nearly equal bytes that keep equal texts together."""
    placed = sharding.shard_documents(read_table(spark, data_dir, "documents", ["doc_id", "text"]), 16)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return embedding_dedup.near_duplicate_vectors(read_table(spark, data_dir, "embeddings", ["vec_id", "embedding"]))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every stored page."""
    pages = read_table(spark, data_dir, "pages", ["page_id", "url", "html"])
    return html_extraction.with_main_text(pages).select("page_id", "url", "text", F.char_length("text").cast("bigint").alias("n_chars"))


def filter_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five document filters remove from each source in each of their 120 orders, good and toxic documents told apart."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text", "source"])
    labels = read_table(spark, data_dir, "labels", ["doc_id", "quality", "toxic"])
    outcomes = labels.select("doc_id", (F.col("quality") == 1).alias("good"), (F.col("toxic") == 1).alias("toxic"))
    return filter_audit.audit_filters(filter_audit.failure_counts(docs, outcomes), "part", list("ABCDE"), "rows", ["good", "toxic"])


def piece_encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of the SentencePiece ids of every document, and the digest of the text they decode to."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    return piece_encoding.encoded(docs).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def fill_in_middle_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every document is rearranged for learning to fill in a middle, with digests of the output and the restored text."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    return fill_in_middle.checked_digests(fill_in_middle.output_pieces(docs))
