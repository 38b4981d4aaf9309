"""Split documents into shards of nearly equal size without parting equal texts.

Groups of equal texts are ordered by a hash of the text and cut into contiguous
shards so that the largest shard is as small as possible. That size is found by
binary search: a capacity is feasible if filling shards greedily, group by group,
does not need more of them than there are.

The check needs the running size only where a shard may end. It starts from the
sizes of a few thousand hash ranges and looks inside a range only while the
answer still depends on it. What reaches the driver is therefore bounded, however
many groups there are, and the result is exact.
"""

from __future__ import annotations

from bisect import bisect_right
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassa.llm.ranks import with_rank
from kassa.session import materialize

HASH_BITS = 62
#: Bits of the hash by which a range is split when the search looks inside.
PART_BITS = 11


@dataclass(frozen=True)
class HashRange:
    """The groups whose hashes share the leading ``bits``: their first and last hash and total size."""

    bits: int
    low: int
    high: int
    size: int


class _Filled:
    """Greedy filling over ordered hash ranges, for a guess from below and one from above."""

    def __init__(self, ranges: list[HashRange], shards: int):
        self.ranges, self.shards = ranges, shards
        self.ends = [0, *accumulate(r.size for r in ranges)]

    def reach(self, start: int, capacity: int, hopeful: bool) -> int:
        """Where a shard that begins at ``start`` ends at the latest. Hopeful: any place inside a range may end a group."""
        limit = start + capacity
        at = bisect_right(self.ends, limit) - 1
        inside = at < len(self.ranges) and self.ranges[at].low != self.ranges[at].high
        return limit if hopeful and inside else self.ends[at]

    def cuts(self, capacity: int, hopeful: bool) -> list[int]:
        """The end of each shard."""
        return list(accumulate(range(self.shards), lambda start, _: self.reach(start, capacity, hopeful), initial=0))[1:]

    def least_capacity(self, hopeful: bool) -> int:
        low, high = 0, self.ends[-1]
        while low < high:
            middle = (low + high) // 2
            if self.cuts(middle, hopeful)[-1] >= self.ends[-1]:
                high = middle
            else:
                low = middle + 1
        return low


def _split(groups: DataFrame, ranges: list[HashRange]) -> list[HashRange]:
    """The parts of ``ranges`` that hold rows of ``groups`` (columns ``hash`` and ``size``)."""
    parts = []
    for bits in {r.bits for r in ranges}:
        leading = [r.low >> (HASH_BITS - bits) for r in ranges if r.bits == bits]
        finer = min(HASH_BITS, bits + PART_BITS)
        rows = (
            groups.where(F.shiftright("hash", HASH_BITS - bits).isin(leading))
            .groupBy(F.shiftright("hash", HASH_BITS - finer).alias("part"))
            .agg(F.min("hash").alias("low"), F.max("hash").alias("high"), F.sum("size").alias("size"))
        )
        parts += [HashRange(finer, r["low"], r["high"], r["size"]) for r in rows.collect()]
    return parts


def shard_starts(groups: DataFrame, shards: int) -> list[int]:
    """The first hash of every shard after the first, for the smallest possible largest shard.

    ``groups`` holds rows with a ``hash`` from 0 to 2^62 - 1 and a positive ``size``;
    rows with equal hashes stay together. Fewer hashes than shards leave the last
    shards empty.
    """
    ranges = _split(groups, [HashRange(0, 0, 0, 0)])
    while True:
        ranges.sort(key=lambda r: r.low)
        filled = _Filled(ranges, shards)
        low, high = filled.least_capacity(True), filled.least_capacity(False)
        if low == high:
            ends = filled.cuts(high, False)[:-1]
            return [ranges[i].low for i in (bisect_right(filled.ends, e) - 1 for e in ends) if i < len(ranges)]
        # Shards can only end between these places, whatever capacity proves right.
        spans = list(zip(filled.cuts(low, False), filled.cuts(high, True)))
        unsure = [
            r
            for r, begin, end in zip(ranges, filled.ends, filled.ends[1:])
            if r.low != r.high and any(begin <= last and first <= end for first, last in spans)
        ]
        ranges = [*set(ranges).difference(unsure), *_split(groups, unsure)]


def shard_documents(docs: DataFrame, shards: int = 16, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, size, text_crc32, shard, slot)``, one row per row of ``docs``.

    ``size`` is the text's UTF-8 length plus 1, ``shard`` counts from 0, and ``slot``
    numbers the rows of a shard from 0 without a gap. Null and empty texts count
    as equal. A text with so many copies that they outweigh a shard fills one alone.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    rows = materialize(
        docs.select(
            F.col(doc_id).alias("doc_id"),
            (F.octet_length(content) + 1).cast("bigint").alias("size"),
            F.crc32(content.cast("binary")).alias("text_crc32"),
            F.shiftrightunsigned(F.xxhash64(content), 2).alias("hash"),
        )
    )
    starts = shard_starts(rows, shards)
    placed = rows.withColumn("shard", sum((F.when(F.col("hash") >= s, 1).otherwise(0) for s in starts), F.lit(0)))
    largest = max((r["count"] for r in placed.groupBy("shard").count().collect()), default=1)
    return with_rank(placed, "shard", ["doc_id", "hash"], largest, "slot").select("doc_id", "size", "text_crc32", "shard", "slot")
