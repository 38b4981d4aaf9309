"""Pack tokenized documents into training sequences of a fixed length.

A document longer than a sequence is cut into full pieces; only its first piece
may be shorter. The remaining lengths are packed by exact-complement hashing:
for each length, longest first, single lengths, pairs and triples that fill the
rest of a sequence exactly are looked up by their sum and used as often as
documents of these lengths are left. What finds no exact complement is placed
best fit, longest first.

All of that depends on the number of pieces per length alone, a table with at
most as many rows as a sequence has tokens. The plan made from it says which
numbers of each length go where; pieces are numbered within their length and
read their place from the plan, so no task ever holds the pieces of a group.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassa.llm.columns import unused_name
from kassa.llm.ranks import with_rank
from kassa.llm.tokens import encoder
from kassa.session import materialize

#: Closes every document.
END_OF_DOCUMENT = 0


def tokenized_pieces(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    sequence_tokens: int = 2048,
    tokenizer_dir: str | None = None,
    with_ids: bool = True,
) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32, ids)``: the token ids of whole texts, cut into pieces.

    ``ids`` holds little-endian 32-bit ids and ``ids_crc32`` their checksum; ``ids``
    is left out without ``with_ids``. A null text is an empty one: its only token
    ends the document. A special token's string inside a text becomes that token.
    ``doc_id`` keeps its type.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = partial(encoder(tokenizer_dir).encode, allowed_special="all")
        for batch in batches:
            owners, rows = [], []
            for owner, words in enumerate(batch["text"].to_pylist()):
                ids = np.array([*encode(words or ""), END_OF_DOCUMENT], "<u4")
                first = (len(ids) - 1) % sequence_tokens + 1
                starts = [0, *range(first, len(ids), sequence_tokens)]
                for piece, (i, j) in enumerate(zip(starts, [*starts[1:], len(ids)])):
                    data = ids[i:j].tobytes()
                    owners.append(owner)
                    rows.append((piece, i, j - i, zlib.crc32(data), *[data] * with_ids))
            if rows:
                named = batch["doc_id"].take(pa.array(owners))
                yield pa.RecordBatch.from_arrays([named, *[pa.array(c, t) for c, t in zip(zip(*rows), types)]], columns)

    columns = ["doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * with_ids]
    types = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, piece int, start bigint, length bigint, ids_crc32 bigint"
    return rows.mapInArrow(cut, schema + ", ids binary" * with_ids)


class _Complements:
    """Finds combinations of available lengths by their exact sum."""

    def __init__(self, left: Counter):
        self.left = left
        self.lengths = sorted(n for n in left if left[n])

    def take(self, combination: tuple[int, ...], most: int | None = None) -> int:
        """Use ``combination`` as often as its lengths are left (``most`` times at most)."""
        need = Counter(combination)
        times = min(self.left[n] // k for n, k in need.items())
        times = times if most is None else min(times, most)
        for n, k in need.items():
            self.left[n] -= times * k
            if times and not self.left[n]:
                self.lengths.pop(bisect_left(self.lengths, n))
        return times

    def pairs(self, total: int) -> Iterator[tuple[int, int]]:
        """Pairs with this sum, the largest length first."""
        for n in reversed(self.lengths[bisect_left(self.lengths, -(-total // 2)) : bisect_left(self.lengths, total)]):
            if self.left[total - n]:
                yield n, total - n

    def filling(self, gap: int) -> Iterator[tuple[int, ...]]:
        """Single lengths, then pairs, then triples that sum to ``gap``."""
        if self.left[gap]:
            yield (gap,)
        yield from self.pairs(gap)
        for n in reversed(self.lengths[bisect_left(self.lengths, -(-gap // 3)) : bisect_left(self.lengths, gap)]):
            yield from ((n, *pair) for pair in self.pairs(gap - n) if pair[0] <= n)


def packing_plan(counts: dict[int, int], size: int) -> list[tuple[tuple[int, ...], int]]:
    """``(lengths in one sequence, number of such sequences)`` that use up ``counts`` of each length."""
    index = _Complements(Counter(counts))
    plan, rest = [], Counter()
    if index.left[size]:
        plan.append(((size,), index.take((size,))))
    while index.lengths:
        n = index.lengths[-1]
        for combination in index.filling(size - n):
            if times := index.take((n, *combination)):
                plan.append(((n, *combination), times))
            if not index.left[n]:
                break
        if index.left[n]:
            rest[n] = index.left[n]
            index.take((n,))
    # Best fit, longest first: equal sequences are kept together and split when only some of them get more.
    gaps: list[int] = []
    open_by_gap: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)

    def put(lengths: tuple[int, ...], times: int) -> None:
        gap = size - sum(lengths)
        if not open_by_gap[gap]:
            insort(gaps, gap)
        open_by_gap[gap].append((lengths, times))

    for n in sorted(rest, reverse=True):
        left = rest[n]
        while left:
            at = bisect_left(gaps, n)
            if at == len(gaps):
                lengths, times, each = (), left, size // n
            else:
                lengths, times = open_by_gap[gaps[at]].pop()
                each = gaps[at] // n
                if not open_by_gap[gaps[at]]:
                    gaps.pop(at)
            full = min(times, left // each)
            left -= full * each
            if full:
                put((*lengths, *(n,) * each), full)
            if left and full < times:
                put((*lengths, *(n,) * left), 1)
                full, left = full + 1, 0
            if lengths and full < times:
                put(lengths, times - full)
    return plan + [same for patterns in open_by_gap.values() for same in patterns]


def _places(plan: list[tuple[tuple[int, ...], int]]) -> np.ndarray:
    """Rows ``(length, first rank, first sequence, offset)``, sorted: where ranks of each length go."""
    used, sequence, rows = Counter(), 0, []
    for lengths, times in plan:
        offset = 0
        for n in lengths:
            rows.append((n, used[n], sequence, offset))
            used[n] += times
            offset += n
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def pack(pieces: DataFrame, sequence_tokens: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces`` (columns ``doc_id``, ``piece``, ``start``, ``length``, more may follow).

    Every piece gets one place; the pieces of a sequence lie without a gap from
    offset 0. Columns already named so are replaced. ``pieces`` is read more than
    once, so pass a stored table.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    places = pieces.sparkSession.sparkContext.broadcast(_places(packing_plan(counts, sequence_tokens)))

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        table = places.value
        # Lengths and ranks as one sortable number; ranks stay below 2^50.
        at = np.searchsorted(table[:, 0] * 2**50 + table[:, 1], length * 2**50 + rank, "right") - 1
        return pd.DataFrame({"sequence_id": table[at, 2] + rank - table[at, 1], "offset": table[at, 3]})

    rank = unused_name(pieces, "rank")
    order = [c for c in ("doc_id", "piece", "start", "ids_crc32") if c in pieces.columns]
    ranked = with_rank(pieces, "length", order, max(counts.values(), default=1), rank)
    at = unused_name(ranked, "place")
    others = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    return ranked.withColumn(at, place("length", rank)).select(*others, f"{at}.sequence_id", f"{at}.offset")


def pack_documents(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    sequence_tokens: int = 2048,
    tokenizer_dir: str | None = None,
    with_ids: bool = True,
) -> DataFrame:
    """Tokenize whole documents and give every piece its place in a sequence.

    One row per piece: ``doc_id, piece, start, length, ids_crc32, ids, sequence_id,
    offset`` (without ``ids`` where only the layout is wanted). Repeated documents
    are packed as often as they occur; an empty table gives no rows.
    """
    return pack(materialize(tokenized_pieces(docs, doc_id, text, sequence_tokens, tokenizer_dir, with_ids)), sequence_tokens)


def sequences(packed: DataFrame) -> DataFrame:
    """``(sequence_id, ids)``: the token ids of each sequence, joined in place order."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda done, part: F.concat(done, part["ids"]))
    return packed.groupBy("sequence_id").agg(joined.alias("ids"))
