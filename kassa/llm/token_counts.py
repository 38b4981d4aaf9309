"""Exact token counts of a corpus for every context limit at once.

Documents are encoded once and counted by their length in tokens. Sums over
the longer lengths then say, for any limit, how many documents it would cut
and how many tokens would remain.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kassa.llm.tokens import encoder
from kassa.session import materialize

#: Lengths summed by one window; longer ones are added from the sums of whole blocks.
BLOCK_LENGTHS = 256


def token_lengths(docs: DataFrame, text: str = "text", tokenizer_dir: str | None = None) -> DataFrame:
    """``(length, documents)`` for each batch of ``docs``: token counts of whole texts (null: 0 tokens)."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(tokenizer_dir).encode_ordinary
        for batch in batches:
            lengths = pd.Series([len(encode(t)) if t else 0 for t in batch["text"]], dtype="int64")
            yield lengths.value_counts().rename_axis("length").reset_index(name="documents")

    return docs.select(F.col(text).alias("text")).mapInPandas(count, "length bigint, documents bigint")


def length_histogram(lengths: DataFrame) -> DataFrame:
    """One row per document length that occurs, taken as a context limit.

    * ``documents``, ``tokens``: documents of exactly this length, and their tokens;
    * ``documents_within``, ``share_within``: documents the limit leaves whole. The
      q-quantile of the lengths is the first row whose ``share_within`` reaches q;
    * ``documents_cut``: longer documents;
    * ``tokens_kept``, ``tokens_cut``: tokens that truncating at the limit keeps and drops.

    A limit L between two rows keeps ``tokens_kept`` of the row below plus
    ``documents_cut`` of that row for each token that L lies above it. An empty
    corpus gives no rows.
    """
    # Stored, as the sums below read it twice and the texts should be encoded once.
    counts = materialize(
        lengths.groupBy("length")
        .agg(F.sum("documents").alias("documents"))
        .withColumn("tokens", F.col("length") * F.col("documents"))
        .withColumn("_block", F.floor(F.col("length") / BLOCK_LENGTHS))
    )
    later = Window.orderBy(F.desc("_block")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    blocks = (
        counts.groupBy("_block")
        .agg(F.sum("documents").alias("_documents"), F.sum("tokens").alias("_tokens"))
        .select(
            "_block",
            F.coalesce(F.sum("_documents").over(later), F.lit(0)).alias("_longer"),
            F.coalesce(F.sum("_tokens").over(later), F.lit(0)).alias("_longer_tokens"),
            F.sum("_documents").over(everything).alias("_all"),
            F.sum("_tokens").over(everything).alias("_all_tokens"),
        )
    )
    longer = Window.partitionBy("_block").orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, -1)
    cut = F.coalesce(F.sum("documents").over(longer), F.lit(0)) + F.col("_longer")
    cut_tokens = F.coalesce(F.sum("tokens").over(longer), F.lit(0)) + F.col("_longer_tokens")
    return (
        counts.join(blocks, "_block")
        .withColumn("documents_cut", cut)
        .withColumn("tokens_cut", cut_tokens - F.col("length") * cut)
        .withColumn("documents_within", F.col("_all") - F.col("documents_cut"))
        .select(
            "length",
            "documents",
            "tokens",
            "documents_within",
            (F.col("documents_within") / F.col("_all")).alias("share_within"),
            "documents_cut",
            (F.col("_all_tokens") - F.col("tokens_cut")).alias("tokens_kept"),
            "tokens_cut",
        )
    )
