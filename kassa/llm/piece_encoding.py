"""Encode texts with a SentencePiece BPE model, and decode them again.

Byte-pair encoding merges neighbouring pieces, best score first, until no merge is left. Done
literally, the merges of a long stretch depend on each other. But the result has a simple shape:
a sequence of pieces is the encoding of its text exactly if every two neighbours, encoded by
themselves, stay the same two pieces. So each prefix of a text has one possible last piece.
An automaton reports all pieces that end at a character; the one that fits
the last piece of the prefix before it is stored, and the pieces are read off from the end.
The work grows in proportion to the text, however long it is without a space.

Texts repeat their words. Where no piece reaches over the start of a word, words are encoded
independently, and each worker remembers recent ones.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from math import inf

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType
from sentencepiece import SentencePieceProcessor

MODEL_FILE = "piece_bpe_32k.model"
#: The character that stands for a space inside pieces.
SPACE = "▁"
#: Signs that pieces do not join with letters: ASCII and Latin-1 signs and digits, punctuation, symbols.
SIGNS = r"\x00-@\[-`{-\xbf\xd7\xf7\u2000-\u2580\u2582-\u2bff\u3000-\u303f"
#: Ways to cut a text into words, finest first. The first that cuts no piece is used: no merge then reaches over a cut.
WORDS = (f"{SPACE}*[^{SIGNS}{SPACE}]+|{SPACE}*[{SIGNS}]+|{SPACE}+", f"{SPACE}*[^{SPACE}]+|{SPACE}+", "(?s:.+)")
#: No piece of several characters holds this one, so it can separate words.
BREAK = "\0"
#: Characters of the words that a worker remembers, and the number of pairs of pieces.
REMEMBERED_CHARS, REMEMBERED_PAIRS = 1 << 22, 1 << 18
#: Texts whose ids are held at once.
SLICE_ROWS = 500


class PieceTable:
    """The pieces of one model and the encoding of texts into them."""

    def __init__(self, model_file: str):
        self.model = model = SentencePieceProcessor(model_file=model_file)
        numbers = range(model.get_piece_size())
        special = [i for i in numbers if model.is_control(i) or model.is_unknown(i) or model.is_byte(i)]
        if any(model.is_unused(i) for i in numbers):
            raise ValueError("models with unused pieces are not supported")
        ids = {model.id_to_piece(i): i for i in sorted({*numbers} - {*special})}
        self.scores = {piece: model.get_score(i) for piece, i in ids.items()}
        self.packed = {piece: np.int32(i).tobytes() for piece, i in ids.items()}
        #: Characters that are no pieces become their UTF-8 bytes, or the unknown piece.
        self.bytes = {int(model.id_to_piece(i)[3:-1], 16): i for i in special if model.is_byte(i)}
        self.automaton = ahocorasick.Automaton()
        for piece in ids:
            if len(piece) > 1:
                self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        self.words = next(w for w in map(re.compile, WORDS) if all(w.fullmatch(piece) for piece in ids))
        self.merges = lru_cache(REMEMBERED_PAIRS)(self._merges)
        self.fits = lru_cache(REMEMBERED_PAIRS)(self._fits)
        self.known: dict[str, bytes] = {}
        self.known_chars = 0

    def _merges(self, text: str) -> tuple[list[tuple[float, str, str]], bool]:
        """The merges of a text of a few characters, and whether they end in one piece.

        Each merge has its cost (the lower, the earlier) and the first and last piece before it;
        the final entry has those that stay, at an infinite cost.
        """
        parts, merges = list(text), []
        while True:
            found = [(-self.scores[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores]
            cost, at = min(found, default=(inf, 0))
            merges.append((cost, parts[0], parts[-1]))
            if not found:
                return merges, len(parts) == 1
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def _fits(self, before: str, piece: str) -> bool:
        """Whether ``piece`` can follow ``before`` (empty at the start of a text) in an encoding.

        Replays the merges of both, cheapest first, and looks for a cheaper one across their border.
        Among equal costs the leftmost merge comes first.
        """
        merges, whole = self.merges(piece)
        if not (whole and before):
            return whole
        left, right = iter(self.merges(before)[0]), iter(merges)
        (left_cost, _, last), (right_cost, first, _) = next(left), next(right)
        while True:
            across = -self.scores.get(last + first, -inf)
            if across < left_cost and across <= right_cost and across < inf:
                return False
            if left_cost == right_cost == inf:
                return True
            if left_cost <= right_cost:
                left_cost, _, last = next(left)
            else:
                right_cost, first, _ = next(right)

    def pieces(self, words: list[str]) -> list[list[str]]:
        """The pieces of each normalised word; characters without a piece stand for themselves."""
        text = BREAK.join([*words, ""])
        last = list(text)  # the last piece of the prefix that ends with each character
        ends = np.cumsum([len(word) + 1 for word in words], dtype=int).tolist()
        for end in ends:
            last[end - 1] = ""  # nothing comes before a word; the first one finds the end of the list
        fits = self.fits
        for end, piece in self.automaton.iter(text):
            if fits(last[end - len(piece)], piece):
                last[end] = piece
        found = []
        for word, end in zip(words, ends):
            of_word, at, begin = [], end - 2, end - 2 - len(word)
            while at > begin:
                of_word.append(last[at])
                at -= len(last[at])
            found.append(of_word[::-1])
        return found

    def _unknown(self, character: str) -> bytes:
        """The packed ids of a character that is no piece."""
        return np.array([self.bytes[b] for b in character.encode()] if self.bytes else [self.model.unk_id()], np.int32).tobytes()

    def encode(self, text: str) -> np.ndarray:
        """The ids of ``text``, without begin and end ids."""
        words = self.words.findall(self.model.normalize(text))
        if self.known_chars > REMEMBERED_CHARS:
            self.known.clear()
            self.known_chars = 0
        new, packed = list(set(words).difference(self.known)), self.packed
        for word, pieces in zip(new, self.pieces(new)):
            self.known[word] = b"".join([packed.get(piece) or self._unknown(piece) for piece in pieces])
            self.known_chars += len(word)
        return np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.int32)

    def decode(self, ids: Iterable[int]) -> str:
        return self.model.decode(list(map(int, ids)))


@lru_cache(maxsize=2)
def piece_table(folder: str | None = None) -> PieceTable:
    """The table of the model in ``folder``, or in the folder in TOKENIZER_DIR. Call it inside a task: each worker reads it once."""
    return PieceTable(os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE))


def encoded(docs: DataFrame, text: str = "text", ids: str = "ids", decoded: str = "decoded", tokenizer_dir: str | None = None) -> DataFrame:
    """``docs`` with the ids of each whole text, ``array<int>``, and the text that they decode to, in place of ``text``.

    A null or empty text has no ids and decodes to an empty text. Other columns stay as they are; any
    that are called like the new ones are replaced.
    """
    others = [c for c in docs.columns if c not in (text, ids, decoded)]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = piece_table(tokenizer_dir)
        for batch in batches:
            for start in range(0, len(batch), SLICE_ROWS):
                rows = batch.slice(start, SLICE_ROWS)
                found = [table.encode(t or "") for t in rows.column(len(others)).to_pylist()]
                ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
                new = [pa.ListArray.from_arrays(ends, np.concatenate(found)), pa.array(map(table.decode, found), pa.string())]
                yield pa.RecordBatch.from_arrays([*rows.columns[:-1], *new], [*others, ids, decoded])

    rows = docs.select(*others, text)
    schema = StructType([*rows.schema.fields[:-1], StructField(ids, ArrayType(IntegerType())), StructField(decoded, StringType())])
    return rows.mapInArrow(encode, schema)
