"""What each filter of a corpus removes, for every order in which the filters can run.

A filter's figures depend on those before it: what one removes, a later one no longer sees.
Everything follows from how many rows fail which filters together. Spark counts the rows of each part
of the corpus by their failure mask; from then on a part is a table of at most two rows to the power
of the number of filters.

Those counts form a decision diagram: each level asks one filter, each node knows how many rows
reach it, and equal subdiagrams are one node. The path on which every filter passes is a run of the filters in the order
of the levels: a node's count is what a filter gets to see, its failing branch what it removes. Swapping
two neighbouring levels changes only the nodes of these levels. All orders are visited by such swaps, each
one swap away from the one before.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A node: rows that reach it (one count per kind), the diagram of those that pass and of those that fail.
#: A leaf has only counts, and no rows at all are None.
Counts = tuple[int, ...]
Node = tuple[Counts, "Node | None", "Node | None"] | tuple[Counts] | None


def _plus(a: Counts, b: Counts) -> Counts:
    return tuple(x + y for x, y in zip(a, b))


class FailureDiagram:
    """Rows by the filters they fail, with one level per filter in ``order``."""

    def __init__(self, masks: dict[tuple[bool, ...], Counts], filters: list[str]):
        """``masks`` has the counts of each combination of failures, in the order of ``filters``."""
        self.order = list(filters)
        self.none = (0,) * len(next(iter(masks.values())))
        self.nodes: dict[tuple, Node] = {}
        self.root = self._built(masks, ())

    def _node(self, passed: Node, failed: Node) -> Node:
        if passed is None and failed is None:
            return None
        counts = _plus(passed[0] if passed else self.none, failed[0] if failed else self.none)
        # Equal diagrams are the same object, so identity is enough to find them again.
        return self.nodes.setdefault((id(passed), id(failed)), (counts, passed, failed))

    def _built(self, masks: dict[tuple[bool, ...], Counts], mask: tuple[bool, ...]) -> Node:
        if len(mask) == len(self.order):
            counts = masks.get(mask)
            return self.nodes.setdefault(counts, (counts,)) if counts else None
        return self._node(self._built(masks, (*mask, False)), self._built(masks, (*mask, True)))

    def swap(self, level: int) -> None:
        """Exchange the filters of ``level`` and the next one."""
        done: dict[int, Node] = {}

        def swapped(node: Node, depth: int) -> Node:
            if node is None:
                return None
            if id(node) not in done:
                _, passed, failed = node
                if depth < level:
                    done[id(node)] = self._node(swapped(passed, depth + 1), swapped(failed, depth + 1))
                else:
                    (_, both_pass, second_fails), (_, first_fails, both_fail) = (x or (None, None, None) for x in (passed, failed))
                    done[id(node)] = self._node(self._node(both_pass, first_fails), self._node(second_fails, both_fail))
            return done[id(node)]

        self.root = swapped(self.root, 0)
        self.order[level : level + 2] = self.order[level : level + 2][::-1]

    def steps(self) -> Iterator[tuple[str, Counts, Counts]]:
        """Each filter of the order with the rows it lets through and those it removes."""
        node = self.root
        for name in self.order:
            _, passed, failed = node or (None, None, None)
            yield name, passed[0] if passed else self.none, failed[0] if failed else self.none
            node = passed


@lru_cache
def neighbour_swaps(n: int) -> tuple[int, ...]:
    """Positions whose swaps with the next one, made in turn, lead through all orders of ``n`` things."""
    if n < 2:
        return ()
    # The last thing wanders to the front and back through each order of the others.
    found, at_end = [], True
    for other in [*neighbour_swaps(n - 1), None]:
        found += range(n - 2, -1, -1) if at_end else range(n - 1)
        at_end = not at_end
        if other is not None:
            found.append(other + (not at_end))
    return tuple(found)


def audit_filters(counted: DataFrame, part: str, filters: list[str], rows: str, outcomes: list[str]) -> DataFrame:
    """One row per part, order of the filters and step: what the filter of that step does there.

    ``counted`` has a boolean column for each filter, true where rows fail it, and says how many
    such rows there are: ``rows`` all together and each of ``outcomes`` a share of them, such as rows one would
    rather keep. The same part and failures may occur in several rows. Nulls count as
    passing, as no rows and as the part ''.

    Columns: ``part``; ``filter_order``, the names in their order; ``step`` from 1; ``kept`` after
    the step; ``removed`` in it; ``redundant``, failing the filter but removed earlier; ``unique_fails``, failing no
    other filter; ``<outcome>_lost``, of each outcome's rows those removed in the step; ``shapley``, the filter's
    removed rows summed over all orders.
    """
    counts = [rows, *outcomes]
    masks = (
        counted.select(F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), *[F.coalesce(f, F.lit(False)).alias(f) for f in filters], *counts)
        .groupBy("part", *filters)
        .agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in counts])
    )
    lost = [f"{o}_lost" for o in outcomes]
    columns = ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", *lost, "shapley"]

    def orders(of_part: pd.DataFrame) -> pd.DataFrame:
        known = {tuple(map(bool, r[: len(filters)])): tuple(map(int, r[len(filters) :])) for r in of_part[filters + counts].itertuples(index=False, name=None)}
        failing = {f: sum(c[0] for mask, c in known.items() if mask[i]) for i, f in enumerate(filters)}
        only = {f: known.get(tuple(g == f for g in filters), (0,))[0] for f in filters}
        diagram = FailureDiagram(known, filters)
        found, removed_in_all = [], dict.fromkeys(filters, 0)
        for swap in [None, *neighbour_swaps(len(filters))]:
            if swap is not None:
                diagram.swap(swap)
            order = "".join(diagram.order)
            for step, (name, kept, removed) in enumerate(diagram.steps(), 1):
                removed_in_all[name] += removed[0]
                found.append((name, order, step, kept[0], removed[0], failing[name] - removed[0], only[name], *removed[1:]))
        part = of_part["part"].iloc[0]
        return pd.DataFrame([(part, *row[1:], removed_in_all[row[0]]) for row in found], columns=columns)

    kinds = ["string", "string", "int", *["bigint"] * (len(columns) - 3)]
    return masks.groupBy("part").applyInPandas(orders, ", ".join(f"`{c}` {k}" for c, k in zip(columns, kinds)))


#: White space that separates words.
_SPACE = r"[ \t-\r]+"


def quality_failures(text: Column) -> dict[str, Column]:
    """Which checks a text fails; a null text is an empty one.

    A: it has under 50 words; B: under 65 % of its words are different; C: over 5 % of its characters are
    capitals; D: it holds one of the signs ``#$%&*|``.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, _SPACE), lambda word: word != "")
    return {
        "A": F.size(words) < 50,
        "B": 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
        "C": 100 * F.octet_length(F.regexp_replace(text, "[^A-Z]+", "")) > 5 * F.char_length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def failure_counts(docs: DataFrame, labels: DataFrame, copies: str = "E", doc_id: str = "doc_id", text: str = "text", part: str = "source") -> DataFrame:
    """Rows of each part by the quality checks they fail, ready for ``audit_filters``.

    The filter ``copies`` fails a document whose text a smaller id has too, in whichever part. Of
    rows that share the smallest id none fails it, nor does a row without an id. Further columns: ``rows``, and for each
    boolean column of ``labels`` but ``doc_id`` the rows for which it is true. An id with several labels counts as true
    if one of them is.

    Texts are compared by their SHA-256. Copies are counted before they meet, so a text that makes up much of the corpus
    is no heavier than others.
    """
    outcomes = [c for c in labels.columns if c != "doc_id"]
    checks = quality_failures(F.col("text"))
    keys = ["digest", "part", *checks, *outcomes]
    judged = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), F.coalesce(F.col(text), F.lit("")).alias("text")).select(
        "doc_id", "part", F.unhex(F.sha2("text", 256)).alias("digest"), *[check.alias(name) for name, check in checks.items()]
    )
    known = labels.where("doc_id is not null").groupBy("doc_id").agg(*[F.max(o).alias(o) for o in outcomes])
    labelled = judged.join(known, "doc_id", "left").withColumns({o: F.coalesce(o, F.lit(False)) for o in outcomes})
    # Rows with the same id first, then the smallest id of each text in each part, then over all parts.
    by_id = labelled.groupBy("doc_id", *keys).agg(F.count(F.lit(1)).alias("same"))
    by_text = by_id.groupBy(*keys, F.col("doc_id").isNull().alias("no_id")).agg(
        F.min(F.struct("doc_id", "same")).alias("first"), F.sum("same").alias("rows")
    )
    # Ids come first in a struct, so its minimum is the row with the smallest id.
    smallest = F.min("first.doc_id").over(Window.partitionBy("digest"))
    originals = F.when(F.col("no_id"), F.col("rows")).when(F.col("first.doc_id") == F.col("smallest"), F.col("first.same")).otherwise(0)
    kinds = F.array(
        F.struct(F.lit(False).alias("copy"), originals.alias("n")), F.struct(F.lit(True).alias("copy"), (F.col("rows") - originals).alias("n"))
    )
    split = by_text.withColumn("smallest", smallest).withColumn("kind", F.explode(kinds))
    return (
        split.where("kind.n > 0")
        .groupBy("part", *checks, F.col("kind.copy").alias(copies), *outcomes)
        .agg(F.sum("kind.n").alias("rows"))
        .select("part", *checks, copies, "rows", *[F.when(F.col(o), F.col("rows")).otherwise(0).alias(o) for o in outcomes])
    )
