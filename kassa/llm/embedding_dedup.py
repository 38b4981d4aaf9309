"""Near-duplicate embeddings by spherical-cap filters.

A filter is a direction; a vector passes it if their cosine is high enough, that is,
if the vector lies in a cap around the direction. Two vectors with a high cosine pass
many filters together, two unrelated ones hardly any.

The directions form random product codes: the dimensions are cut into blocks, each
block has its own random unit vectors, and every combination of one vector
per block is a direction. So a code has a quarter of a million directions or more, and those
that a vector passes are decoded from its products with the few block vectors.
The number of directions grows with the number of vectors. A filter then holds about as many
unrelated vectors in a large table as in a small one, and the work per vector hardly grows.
Directions of one code resemble each other, so a close pair that shares none of them
by bad luck gets further chances in codes drawn independently.

Vectors that share a filter are compared exactly. A pair counts only in the first
filter it shares, so nothing is counted twice, and what leaves a comparison is a
number of links per vector and the links that hold groups together, never all
pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import ceil, log2
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassa.llm.components import connected_components
from kassa.llm.groups import in_block_pairs, whole_groups
from kassa.session import materialize

CODES, BLOCKS = 2, 2
#: Vectors in each block of a code for tables of up to so many rows. Four times the rows have twice the block vectors.
BLOCK_VECTORS, BLOCK_VECTORS_ROWS = 512, 16_000
#: Filters of each code that a vector passes on average, and how many more for each doubling of the block vectors: among more
#: directions, close vectors share a smaller part of theirs. Each vector gets at least half as many, its strongest.
PASSED, MORE_PASSED = 32, 8
#: A filter with more vectors than this is compared in parts.
BLOCK_ROWS = 2_000
#: Filters with up to this many vectors are searched for a first close pair all at once.
SMALL_GROUP = 16


@lru_cache(maxsize=8 * CODES)
def _code(dimensions: int, number: int, doublings: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Random unit vectors of each block of dimensions, and a rotation that spreads a vector over all blocks."""
    rng = np.random.default_rng((dimensions, number, doublings))
    rotation = np.linalg.qr(rng.normal(size=(dimensions, dimensions)))[0]
    # In few dimensions many directions lie so close together that caps of a few of them get too narrow.
    size = min(BLOCK_VECTORS << doublings, int(2 ** min(dimensions / 4 + 3, 40)))
    blocks = []
    for part in np.array_split(np.arange(dimensions), min(BLOCKS, dimensions)):
        vectors = rng.normal(size=(size, len(part)))
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        blocks.append(np.unique(vectors, axis=0))
    return blocks, rotation


def doublings_for(rows: int) -> int:
    """How often the block vectors are doubled for a table of ``rows`` vectors."""
    return max(0, ceil(log2(max(rows, 1) / BLOCK_VECTORS_ROWS) / 2))


def passed_filters(vectors: np.ndarray, doublings: int = 0) -> list[np.ndarray]:
    """The sorted numbers of the filters that each unit vector (a row) passes, those of all codes."""
    found = [_passed_in_code(vectors, number, doublings) for number in range(CODES)]
    return [np.concatenate(of_vector) for of_vector in zip(*found)]


def _passed_in_code(vectors: np.ndarray, number: int, doublings: int) -> list[np.ndarray]:
    """The sorted numbers of the filters of one code that each unit vector passes; each code has its own range."""
    dimensions = vectors.shape[1]
    blocks, rotation = _code(dimensions, number, doublings)
    passed = PASSED + MORE_PASSED * doublings
    least_passed = passed // 2
    turned = vectors @ rotation
    ends = np.cumsum([b.shape[1] for b in blocks])
    products = [turned[:, e - b.shape[1] : e] @ b.T for b, e in zip(blocks, ends)]
    half = -(-len(blocks) // 2)

    def sums(parts: list[np.ndarray]) -> np.ndarray:
        total = np.zeros((len(vectors), 1))
        for part in parts:
            total = (total[:, :, None] + part[:, None, :]).reshape(len(vectors), -1)
        return total

    first, second = sums(products[:half]), sums(products[half:])
    directions = first.shape[1] * second.shape[1]
    # Products with random directions are close to normal with variance 1 / dimensions.
    share = min(0.5, passed / directions)
    least = NormalDist().inv_cdf(1 - share) * np.sqrt(len(blocks) / dimensions)
    found = []
    for a, b in zip(first, second):
        # The strongest sums of both halves contain the strongest combinations.
        top_a, top_b = (np.argsort(-x)[:least_passed] for x in (a, b))
        strongest = np.sort((a[top_a][:, None] + b[top_b]).ravel())[-min(least_passed, directions) :][0]
        bar = min(least, strongest)
        some_a, some_b = np.flatnonzero(a >= bar - b.max()), np.flatnonzero(b >= bar - a.max())
        i, j = np.nonzero(a[some_a][:, None] + b[some_b] >= bar)
        found.append(number * directions + np.sort(some_a[i] * second.shape[1] + some_b[j]))
    return found


def _runs(values: np.ndarray) -> list[tuple[int, int]]:
    """Begin and end of each run of equal values."""
    ends = [*(np.flatnonzero(np.diff(values)) + 1).tolist(), len(values)]
    return list(zip([0, *ends], ends))


def _promising_runs(units: np.ndarray, groups: np.ndarray, least: float) -> list[tuple[int, int]]:
    """The runs of equal ``groups`` that are large or hold a close pair."""
    runs = _runs(groups)
    number = np.repeat(np.arange(len(runs)), [j - i for i, j in runs])
    promising = np.bincount(number) > SMALL_GROUP
    for step in range(1, SMALL_GROUP):
        at = np.flatnonzero(number[step:] == number[:-step])
        close = np.einsum("ij,ij->i", units[at], units[at + step]) >= least - 1e-9
        promising[number[at[close]]] = True
    return [run for run, use in zip(runs, promising) if use]


def _compare(vectors: np.ndarray, weights: np.ndarray, filters: list[np.ndarray], current: int, side: np.ndarray, least: float) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Links among the rows that share filter ``current``: their number for each row, and some that connect them.

    Pairs that share an earlier filter are left to it. ``side`` marks two blocks of
    which only pairs across count; a single block has one side.
    """
    close = vectors @ vectors.T >= least
    np.fill_diagonal(close, False)
    if side.any() and not side.all():
        close &= side[:, None] != side
    some = np.flatnonzero(close.any(axis=1))
    links, connecting = np.zeros(len(vectors)), []
    if len(some):
        close = close[np.ix_(some, some)]
        earlier = [f[: np.searchsorted(f, current)] for f in (filters[i] for i in some)]
        names, at, members = np.unique(np.concatenate(earlier), return_inverse=True, return_counts=True)
        passed = np.zeros((len(some), len(names)), bool)
        passed[np.repeat(np.arange(len(some)), [len(e) for e in earlier]), at] = True
        # Filters with many members settle most pairs at once; the rest are looked up pair by pair.
        common = passed[:, np.argsort(-members)[:64]].astype(np.float32)
        close &= common @ common.T == 0
        bits = np.packbits(passed, axis=1)
        one, other = np.nonzero(np.triu(close))
        for start in range(0, len(one), 10_000):
            i, j = one[start : start + 10_000], other[start : start + 10_000]
            shared = (bits[i] & bits[j]).any(axis=1)
            close[i[shared], j[shared]] = close[j[shared], i[shared]] = False
        links[some] = close @ weights[some]
        left = np.ones(len(some), bool)
        for start in range(len(some)):
            reached = [start] if left[start] else []
            left[start] = False
            while reached:
                one = reached.pop()
                near = np.flatnonzero(close[one] & left)
                left[near] = False
                connecting += [(some[one], some[n]) for n in near]
                reached += near.tolist()
    return links, connecting


def near_duplicate_vectors(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", least_cosine: float = 0.9) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)``, one row per row of ``vectors``.

    ``n_links`` counts the other rows found with a cosine of ``least_cosine`` or more,
    ``component_id`` is the smallest id that links lead to, itself included, and
    ``kept`` marks the row that has it. Vectors that are null or zero or hold null, infinite
    or undefined components have no links; vectors of different lengths are never compared.
    """
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(embedding).cast("array<double>").alias("embedding"))
    usable = (
        F.exists("embedding", lambda x: x != 0)
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    )
    rows = rows.withColumn("embedding", F.when(usable, F.col("embedding")))
    # Equal vectors are compared once and count as often as they occur.
    distinct = materialize(
        rows.where("embedding is not null")
        .groupBy("embedding")
        .agg(F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("copies"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    doublings = doublings_for(distinct.count())
    part_rows = max(8, 500 >> doublings)
    kind = np.int32 if doublings <= 6 else np.int64  # holds the number of each filter

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, same in batch.groupby(batch["embedding"].map(len)):
                for start in range(0, len(same), part_rows):
                    part = same.iloc[start : start + part_rows]
                    units = np.stack(part["embedding"])
                    units = units / np.abs(units).max(axis=1, keepdims=True)
                    units /= np.linalg.norm(units, axis=1, keepdims=True)
                    filters = passed_filters(units, doublings)
                    count = [len(f) for f in filters]
                    out = part[["node", "copies"]].assign(unit=[u.tobytes() for u in units], filters=[f.astype(kind).tobytes() for f in filters])
                    yield out.loc[out.index.repeat(count)].assign(filter=np.concatenate(filters), size=size)

    passed = distinct.select("node", "copies", "embedding").mapInPandas(
        decode, "node bigint, copies bigint, unit binary, filters binary, filter bigint, size int"
    )
    keyed = passed.withColumn("key", F.struct("size", "filter")).drop("size")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, groups in whole_groups(batches, ["size", "filter", "lo", "hi"]):
            for i, j in _runs(rows["size"].to_numpy()):
                units = np.frombuffer(b"".join(rows["unit"].iloc[i:j]), float).reshape(j - i, -1)
                for k, m in _promising_runs(units, groups[i:j], least_cosine):
                    group = rows.iloc[i + k : i + m]
                    side = ((group["own"] == group["hi"]) & (group["lo"] != group["hi"])).to_numpy()
                    nodes = group["node"].to_numpy()
                    links, connecting = _compare(units[k:m], group["copies"].to_numpy(), [np.frombuffer(f, kind) for f in group["filters"]], group["filter"].iloc[0], side, least_cosine)
                    some = links > 0
                    yield pd.DataFrame({"node": nodes[some], "other": nodes[some], "links": links[some].astype(int)})
                    if connecting:
                        yield pd.DataFrame(nodes[np.array(connecting)], columns=["node", "other"]).assign(links=0)

    dealt = in_block_pairs(keyed, "key", "node", BLOCK_ROWS).select("key.size", "key.filter", "lo", "hi", "own", "node", "copies", "unit", "filters")
    found = materialize(dealt.mapInPandas(compare, "node bigint, other bigint, links bigint"))

    counted = found.where("node = other").groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(found.where("node != other").select("node", "other"))
    labelled = (
        distinct.join(counted, "node", "left")
        .join(groups, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    smallest = labelled.groupBy("component").agg(F.min("first").alias("smallest"))
    known = labelled.join(smallest, "component").select("embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), "smallest")
    component = F.coalesce("smallest", "vec_id")
    return rows.join(known, "embedding", "left").select(
        "vec_id",
        F.coalesce("links", F.lit(0)).cast("bigint").alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("vec_id")).alias("kept"),
    )
