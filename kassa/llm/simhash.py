"""SimHash near-duplicate detection with pigeonring filtering.

A document's fingerprint has 64 bits: each bit is the majority vote of that bit
over the hashes of all word shingles. Documents whose fingerprints differ in at
most ``max_bits`` bits are linked, and linked documents form groups.

Candidates come from the pigeonring principle. Cut both fingerprints into
``SEGMENTS`` segments on a ring. If the fingerprints differ in at most ``t`` bits,
then from some starting segment on, every chain of ``l`` consecutive segments
differs in at most ``l * t / SEGMENTS`` bits. With four segments and three bits
the first segment is therefore equal, the first two differ in one bit at most,
and so on. The join key holds the equal first segment and one half of the
second, of which one half at least must be equal too; the rest of the chain is
checked before the full distance.

Equal fingerprints are collapsed before the join, and a join key only ever
yields links that connect its members, never all of its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from kassa.llm.columns import unused_name
from kassa.llm.components import connected_components
from kassa.llm.groups import in_block_pairs, whole_groups
from kassa.session import materialize, new_run_dir

SEGMENTS = 4
SEGMENT_BITS = 16
# A join key with more fingerprints than this is compared block by block.
BLOCK_ROWS = 2_000
# Groups up to this size are compared all at once, larger ones one by one.
SMALL_GROUP = 16


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """The unsigned 64-bit SimHash of a UTF-8 text.

    Only A-Z are lower-cased; words are split at ASCII white space. A text with
    fewer words than a shingle has one shingle, a text without words has
    fingerprint 0. A bit is set if it is set in more than half of the hashes.
    """
    words = text.lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    digests = b"".join([xxh64_digest(s, 42) for s in shingles])
    hashes = np.frombuffer(digests, np.uint8).reshape(-1, 8)
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        votes += np.unpackbits(hashes[start : start + (1 << 16)], axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(hashes)).tobytes(), "big")


def with_fingerprint(docs: DataFrame, text: str, out: str = "fingerprint", shingle_words: int = 3) -> DataFrame:
    """Add ``out``, the fingerprint of column ``text`` as a signed bigint (null text: as an empty one)."""

    @F.pandas_udf("bigint")
    def fingerprints(texts: pd.Series) -> pd.Series:
        values = [fingerprint(t or b"", shingle_words) for t in texts]
        return pd.Series(np.array(values, np.uint64).view(np.int64))

    return docs.withColumn(out, fingerprints(F.col(text).cast("binary")))


def _linked(diff: np.ndarray, start: np.ndarray | int, max_bits: int) -> np.ndarray:
    """Which differences keep every chain from segment ``start`` within its share, the whole ring included."""
    shift = np.uint64(SEGMENT_BITS) * np.asarray(start, np.uint64)
    ring = (diff >> shift) | (diff << ((np.uint64(64) - shift) % np.uint64(64)))
    fits = np.ones(diff.shape, bool)
    for length in range(1, SEGMENTS + 1):
        part = ring & np.uint64((1 << SEGMENT_BITS * length) - 1)
        fits &= np.bitwise_count(part) <= length * max_bits // SEGMENTS
    return fits


def connecting_links(prints: np.ndarray, start: int, max_bits: int) -> list[tuple[int, int]]:
    """Links that join those of ``prints`` which are connected through close pairs.

    Each fingerprint is compared once with those not reached yet, so a dense
    group costs about one pass and yields one link per member.
    """
    links, left = [], prints
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            one = reached.pop()
            near = _linked(left ^ one, start, max_bits)
            if near.any():
                links += [(one, other) for other in left[near]]
                reached += list(left[near])
                left = left[~near]
    return links


def _links_by_group(groups: np.ndarray, starts: np.ndarray, prints: np.ndarray, max_bits: int) -> np.ndarray:
    """Connecting links within runs of equal ``groups``: small runs all at once, large ones one by one."""
    edges = np.flatnonzero(np.diff(groups)) + 1
    begin, end = np.r_[0, edges], np.r_[edges, len(groups)]
    size = np.repeat(end - begin, end - begin)
    found = []
    few = size <= SMALL_GROUP
    g, s, p = groups[few], starts[few], prints[few]
    for step in range(1, SMALL_GROUP):
        near = (g[step:] == g[:-step]) & _linked(p[step:] ^ p[:-step], s[step:], max_bits)
        found.append(np.stack([p[:-step][near], p[step:][near]], axis=1))
    for i, j in zip(begin, end):
        if j - i > SMALL_GROUP:
            found.append(np.array(connecting_links(prints[i:j], int(starts[i]), max_bits), np.uint64).reshape(-1, 2))
    return np.concatenate(found)


def fingerprint_links(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links ``(a, b)`` between the distinct bigints of the first column of ``prints``.

    Two values end up connected exactly if a chain of pairs with at most
    ``max_bits`` (0 to 3) differing bits leads from one to the other.
    """
    if not 0 <= max_bits < SEGMENTS:
        raise ValueError("max_bits must be 0 to 3: a start segment is taken to be equal")
    value = F.col(prints.columns[0])
    keys = []
    for start in range(SEGMENTS):
        first = F.shiftrightunsigned(value, SEGMENT_BITS * start).bitwiseAND(0xFFFF)
        second = F.shiftrightunsigned(value, SEGMENT_BITS * ((start + 1) % SEGMENTS)).bitwiseAND(0xFFFF)
        for half in range(2):
            part = F.shiftright(second, 8 * half).bitwiseAND(0xFF)
            keys.append(F.lit(start * 2 + half) + 8 * (part + 256 * first))
    keyed = prints.select(value.alias("fp"), F.explode(F.array(*keys)).alias("key"))

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, groups in whole_groups(batches, ["key", "lo", "hi"]):
            starts = rows["key"].to_numpy() % 8 // 2
            pairs = _links_by_group(groups, starts, rows["fp"].to_numpy().view(np.uint64), max_bits)
            yield pd.DataFrame(pairs.view(np.int64), columns=["a", "b"])

    return in_block_pairs(keyed, "key", "fp", BLOCK_ROWS).mapInPandas(link, "a bigint, b bigint")


def near_duplicate_groups(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 3, max_bits: int = 3
) -> DataFrame:
    """``(doc_id, fingerprint, component_id)``, one row per row of ``docs``.

    ``component_id`` is the smallest id among all documents that can be reached
    through links, the document itself included. Null and empty texts have
    fingerprint 0 and link like any other. Repeated ids keep one row each; a
    null id never becomes a component id unless the group has no other.
    """
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    prints = materialize(with_fingerprint(texts, "text", shingle_words=shingle_words).drop("text"))
    return prints.join(_group_ids(prints, "doc_id", max_bits), "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def _group_ids(prints: DataFrame, member: str, max_bits: int) -> DataFrame:
    """``(fingerprint, component_id)``: the smallest ``member`` of each fingerprint's group."""
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min(member).alias("first")))
    groups = connected_components(fingerprint_links(distinct.select("fingerprint"), max_bits))
    labelled = distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    smallest = labelled.groupBy("component").agg(F.min("first").alias("component_id"))
    return labelled.join(smallest, "component").select("fingerprint", "component_id")


def without_near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 3, max_bits: int = 3
) -> DataFrame:
    """One row of each near-duplicate group of ``docs``, with all its columns: the one with the smallest id.

    Rows without an id stay only if their group has no other; among equal ids one
    row stays. The documents are written once with their fingerprints, so texts
    are hashed once and the choice holds if a task has to run again.
    """
    spark = docs.sparkSession
    mark, row = unused_name(docs, "fingerprint"), unused_name(docs, "row")
    folder = new_run_dir(spark, "fingerprints")
    with_fingerprint(docs, text, mark, shingle_words).withColumn(row, F.monotonically_increasing_id()).write.parquet(folder)
    stored = spark.read.parquet(folder)
    member = F.struct(F.col(doc_id).isNull().alias("no_id"), F.col(doc_id).alias("id"), F.col(row).alias("row"))
    groups = _group_ids(stored.select(F.col(mark).alias("fingerprint"), member.alias("member")), "member", max_bits)
    kept = groups.select(F.col("component_id.row").alias(row)).distinct()
    return stored.join(kept, row, "left_semi").select(*docs.columns)
