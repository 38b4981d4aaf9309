"""Find and remove passages of benchmark items in training documents.

The words of all items form one generalised suffix automaton: a graph whose
paths are exactly the word sequences that occur in some item. A document's words
are followed through it, which gives at each word the longest passage of any
item that ends there. Where that passage reaches the window length, or covers a
whole item shorter than a window, its words are marked.

Most words of a document never get that far. Only stretches in which every two
neighbouring words also stand side by side in some item are followed; no passage
can reach beyond such a stretch.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassa.llm.columns import unused_name
from kassa.llm.words import WORD, words_of

#: Item words in one automaton; more items make more automata. A worker keeps some of them, at about 80 MB each.
AUTOMATON_WORDS, KEPT_AUTOMATA = 100_000, 4
#: Where there are more, so many bytes of texts are read through one automaton before the next is built.
LOAD_BYTES = 1 << 25
_PAIR_SLOTS = 1 << 22
_PAIR_FACTOR = 1_000_003


class PassageIndex:
    """Generalised suffix automaton over the words of ``items``, ``(item id, words)`` pairs."""

    def __init__(self, items: Iterable[tuple[str | None, list[bytes]]], window: int):
        self.window = window
        self.word_ids: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.longest = [-1], [0]
        self.pairs = np.zeros(_PAIR_SLOTS, bool)
        self.least = window
        known = []
        for item, words in items:
            if words:
                ids = [self.word_ids.setdefault(w, len(self.word_ids) + 1) for w in words]
                self._add(ids)
                self.pairs[self._pair_slots(np.array(ids))] = True
                self.least = min(self.least, len(ids))
                known.append((item, ids))
        # The windows of each item, as the state and length at which the automaton meets them.
        self.windows: list[dict[int, set[str | None]]] = [{} for _ in self.next]
        for item, ids in known:
            length = min(window, len(ids))
            for end, (state, matched) in enumerate(self._follow(ids), 1):
                if end >= length:
                    state = self._shortened(state, length)
                    self.windows[state].setdefault(length, set()).add(item)

    @staticmethod
    def _pair_slots(ids: np.ndarray) -> np.ndarray:
        return (ids[:-1].astype(np.int64) * _PAIR_FACTOR + ids[1:]) % _PAIR_SLOTS

    def _state(self, longest: int, following: dict[int, int], link: int) -> int:
        self.next.append(following)
        self.longest.append(longest)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, state: int, word: int) -> int:
        """The state for the word sequence of ``state`` followed by ``word``, split off where longer ones share it."""
        target = self.next[state][word]
        if self.longest[target] == self.longest[state] + 1:
            return target
        clone = self._state(self.longest[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = clone
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = clone
            state = self.link[state]
        return clone

    def _add(self, ids: list[int]) -> None:
        last = 0
        for word in ids:
            if word in self.next[last]:
                last = self._split(last, word)
                continue
            new, state = self._state(self.longest[last] + 1, {}, 0), last
            while state >= 0 and word not in self.next[state]:
                self.next[state][word] = new
                state = self.link[state]
            if state >= 0:
                self.link[new] = self._split(state, word)
            last = new

    def _follow(self, ids: Iterable[int]) -> Iterator[tuple[int, int]]:
        """After each word: the state and length of the longest passage that ends there."""
        state = length = 0
        for word in ids:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.longest[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            yield state, length

    def _shortened(self, state: int, length: int) -> int:
        """The state of the last ``length`` words of a passage that ends in ``state``."""
        while self.longest[self.link[state]] >= length:
            state = self.link[state]
        return state

    def find(self, words: list[bytes]) -> tuple[np.ndarray, set[str | None]]:
        """Which of ``words`` lie inside a window of some item, and the items whose windows occur."""
        hit, items = np.zeros(len(words), bool), set()
        if len(words) < self.least:
            return hit, items
        ids = np.fromiter(map(self.word_ids.get, words, repeat(0)), np.int32, len(words))
        known = ids > 0
        joined = self.pairs[self._pair_slots(ids)] & known[1:] & known[:-1]
        # Stretches of words joined to their neighbours; a single known word is a stretch too.
        edge = np.flatnonzero(np.diff(np.r_[False, joined, False].astype(np.int8)))
        begin, end = edge[::2], edge[1::2] + 1
        if self.least == 1:
            begin, end = np.flatnonzero(known & ~np.r_[False, joined]), np.flatnonzero(known & ~np.r_[joined, False]) + 1
        for i, j in zip(begin, end):
            if j - i < self.least:
                continue
            for at, (state, length) in enumerate(self._follow(ids[i:j].tolist()), i + 1):
                if length < self.least:
                    continue
                while state:
                    for size, owners in self.windows[state].items():
                        if size <= length:
                            hit[at - size : at] = True
                            items |= owners
                    state = self.link[state]
                    length = self.longest[state]
        return hit, items


def _loads(batches: Iterator[pd.Series], least_bytes: int) -> Iterator[list[list[bytes]]]:
    """The texts of consecutive batches, together ``least_bytes`` or more (the last ones fewer)."""
    held, size = [], 0
    for batch in batches:
        held.append([text or b"" for text in batch])
        size += sum(map(len, held[-1]))
        if size >= least_bytes:
            yield held
            held, size = [], 0
    if held:
        yield held


@lru_cache(maxsize=KEPT_AUTOMATA)
def _index(block, window: int) -> PassageIndex:
    return PassageIndex(block.value, window)


def _item_blocks(benchmark: DataFrame, item_id: str, text: str) -> list:
    """The items' words, broadcast in blocks of bounded size, which executors fetch one by one and keep on disk if need be."""
    sc, blocks, held, size = benchmark.sparkSession.sparkContext, [], [], 0
    for item, content in benchmark.select(F.col(item_id).cast("string"), F.col(text).cast("binary")).toLocalIterator():
        words = words_of(bytes(content or b""))
        if held and size + len(words) > AUTOMATON_WORDS:
            blocks.append(sc.broadcast(held))
            held, size = [], 0
        held.append((item, words))
        size += len(words)
    return [*blocks, sc.broadcast(held)]


def _without(text: bytes, hit: np.ndarray) -> bytes:
    """``text`` without the stretches from the first to the last word of each run of hit words."""
    spans = [m.span() for m in WORD.finditer(text)]
    edge = np.flatnonzero(np.diff(np.r_[False, hit, False].astype(np.int8)))
    kept, at = [], 0
    for i, j in zip(edge[::2], edge[1::2]):
        kept.append(text[at : spans[i][0]])
        at = spans[j - 1][1]
    return b"".join([*kept, text[at:]])


def with_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = 10,
    out: str = "benchmark",
    clean: bool = True,
) -> DataFrame:
    """Add the struct ``out`` to ``docs``: what the text shares with items of ``benchmark``.

    * ``n_words``: words of the document (null text: none);
    * ``n_hit``: words inside a passage of ``window`` consecutive words of an item, or
      inside a whole item that is shorter;
    * ``items``: ids of the items whose passages occur, as sorted strings. Items with
      repeated ids count once, items with a null id mark words but are not listed;
    * ``clean_text``: the text without its marked passages (null where nothing is
      marked, or without ``clean``). What remains holds no passage either.

    Other columns stay as they are; a column already named ``out`` is replaced. Items
    without words match nothing, and an empty benchmark marks nothing.
    """
    blocks = _item_blocks(benchmark, item_id, item_text)

    def search(texts: list[bytes]) -> list[tuple[np.ndarray, set[str | None]]]:
        found = []
        for block in blocks:
            index = _index(block, window)
            for i, text in enumerate(texts):
                hit, items = index.find(words_of(text))
                if i < len(found):
                    hit, items = hit | found[i][0], items | found[i][1]
                    found[i] = hit, items
                else:
                    found.append((hit, items))
        return found

    def passages_of(texts: list[bytes]) -> pd.DataFrame:
        found, cleaned = search(texts), {}
        left = {i: (texts[i], hit) for i, (hit, _) in enumerate(found) if clean and hit.any()}
        while left:  # cutting can bring words together that form a passage
            cleaned |= {i: _without(t, hit) for i, (t, hit) in left.items()}
            again = search([cleaned[i] for i in left])
            left = {i: (cleaned[i], hit) for i, (hit, _) in zip(left, again) if hit.any()}
        return pd.DataFrame(
            {
                "n_words": [len(hit) for hit, _ in found],
                "n_hit": [int(hit.sum()) for hit, _ in found],
                "items": [sorted(i for i in items if i is not None) for _, items in found],
                "clean_text": [cleaned[i].decode() if i in cleaned else None for i in range(len(texts))],
            }
        )

    @F.pandas_udf("n_words bigint, n_hit bigint, items array<string>, clean_text string")
    def passages(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for load in _loads(batches, LOAD_BYTES if len(blocks) > KEPT_AUTOMATA else 0):
            found, at = passages_of([text for batch in load for text in batch]), 0
            for batch in load:
                yield found.iloc[at : at + len(batch)]
                at += len(batch)

    # Spark copies a deterministic function into every filter on its result and would search twice.
    return docs.withColumn(out, passages.asNondeterministic()(F.col(text).cast("binary")))


def decontaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text", window: int = 10, max_share: float = 0.5) -> DataFrame:
    """``docs`` without benchmark passages, with the same columns.

    Passages are cut from the text. A document of which they cover more than
    ``max_share`` of all words is removed altogether. Documents without a passage,
    null and empty texts included, stay as they are.
    """
    shared = unused_name(docs, "benchmark")
    found = with_benchmark_passages(docs, benchmark, text, window=window, out=shared)
    share = F.col(shared)
    return (
        found.where(share["n_hit"] <= max_share * share["n_words"])
        .withColumn(text, F.coalesce(share["clean_text"], F.col(text)))
        .drop(shared)
    )
