"""Rearrange documents so that a model learns to fill in a missing middle.

Two draws per document cut its text into prefix, middle and suffix. The output puts
the middle last and marks the three parts, so that a model reads what surrounds the
gap before it writes what belongs there. Some documents stay as they are.

No task assembles a text from its parts in memory. Documents are cut into pieces of
whole units (a run of letters or any other single character), each with its place in the
output. Spark deals the pieces by document and sorts them within each partition, and
a task reads them one after another into a running digest. Sorted again by their place in
the source, without another shuffle, the same pieces give the restored text, which
proves for every document that the transformation loses nothing.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
#: The marks of each form in the order of its output; an unmarked text is one part.
LAYOUTS = {PLAIN: ("",), PREFIX_FIRST: (PREFIX, SUFFIX, MIDDLE), SUFFIX_FIRST: (SUFFIX, PREFIX, MIDDLE)}
#: Where a part stands in the source.
SOURCE_PLACE = {"": 0, PREFIX: 0, MIDDLE: 1, SUFFIX: 2}
#: Units in one piece.
PIECE_UNITS = 16_384
_FACTS = [("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64())]
_FACTS_DDL = "n bigint, form string, prefix_chars bigint, middle_chars bigint"


def _draws(doc_id: Column, seed: int) -> Column:
    """Four even draws below 2^32 that depend on the document's id and ``seed`` alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))).cast("binary"), 256)
    return F.array(*[F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("bigint") for i in range(4)])


def unit_starts(text: str) -> np.ndarray:
    """Where each unit of ``text`` begins, in code points: a run of A-Z and a-z, or any other character."""
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32) | 32
    letter = (codes >= ord("a")) & (codes <= ord("z"))
    return np.flatnonzero(~(letter & np.r_[False, letter[:-1]])) if len(codes) else np.zeros(0, int)


def _cut(text: str, draws: list[int], plain_share: int, suffix_first_share: int) -> tuple[tuple, list[str]]:
    """The facts of one document and the pieces of its output in order."""
    starts = unit_starts(text)
    n = len(starts)
    first, second = sorted(d % (n + 1) for d in draws[:2])
    if not text or any(mark in text for mark in SOURCE_PLACE if mark) or draws[2] % 100 >= 100 - plain_share:
        form, parts = PLAIN, {"": (0, n)}
    else:
        form = SUFFIX_FIRST if draws[3] % 100 < suffix_first_share else PREFIX_FIRST
        parts = {PREFIX: (0, first), MIDDLE: (first, second), SUFFIX: (second, n)}
    at = np.append(starts, len(text))
    pieces = []
    for mark in LAYOUTS[form]:
        begin, end = parts[mark]
        edges = at[[*range(begin, end, PIECE_UNITS), end]].tolist()
        bodies = [text[i:j] for i, j in zip(edges, edges[1:])] or [""]
        pieces += [mark + bodies[0], *bodies[1:]]
    chars = (None, None) if form == PLAIN else (int(at[first]), int(at[second] - at[first]))
    return (n, form, *chars), pieces


def output_pieces(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    seed: int = 1,
    plain_share: int = 10,
    suffix_first_share: int = 20,
) -> DataFrame:
    """``(doc_id, text_hash, position, body, n, form, prefix_chars, middle_chars)``: the output in pieces.

    ``n`` counts the units of the text. ``form`` is ``psm`` (prefix, suffix, middle), ``spm``
    (suffix first) or ``plain``, which is the text itself. ``plain_share`` per cent of all documents
    are plain, as are empty texts and those that hold one of the marks; of the others
    ``suffix_first_share`` per cent put the suffix first. The lengths of the parts are null where
    the form is plain.

    A null text is an empty one, and a null id draws like an empty id. Rows with the same id and
    text give the same pieces.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text")).select(
        "doc_id", F.xxhash64("text").alias("text_hash"), _draws(F.col("doc_id"), seed).alias("draws"), "text"
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owners, positions, bodies, facts = [], [], [], []
            for row, (draws, body) in enumerate(zip(batch["draws"].to_pylist(), batch["text"].to_pylist())):
                fact, pieces = _cut(body, draws, plain_share, suffix_first_share)
                owners += [row] * len(pieces)
                positions += range(len(pieces))
                bodies += pieces
                facts += [fact] * len(pieces)
            keys = batch.select(["doc_id", "text_hash"]).take(pa.array(owners, pa.int64()))
            columns = [*keys.columns, pa.array(positions, pa.int64()), pa.array([b.encode() for b in bodies], pa.binary())]
            columns += [pa.array(values, kind) for values, (_, kind) in zip(zip(*facts) if facts else [()] * 4, _FACTS)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_hash", "position", "body", *[name for name, _ in _FACTS]])

    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(cut, f"doc_id {id_type}, text_hash bigint, position bigint, body binary, {_FACTS_DDL}")


def _by_document(pieces: DataFrame) -> DataFrame:
    """All pieces of a document in one partition, in the order of its output."""
    return pieces.repartition("doc_id", "text_hash").sortWithinPartitions("doc_id", "text_hash", "position")


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*[column.to_pylist() for column in batch.columns])


def _in_batches(rows: Iterator[tuple], schema: pa.Schema, batch_bytes: int = 1 << 24) -> Iterator[pa.RecordBatch]:
    """``rows`` as record batches of about ``batch_bytes`` of binary and text data."""
    held, size = [], 0

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)

    for row in rows:
        held.append(row)
        size += 64 + sum(len(x) for x in row if isinstance(x, (bytes, str)))
        if size >= batch_bytes:
            yield batch()
            held, size = [], 0
    if held:
        yield batch()


def transformed_texts(pieces: DataFrame) -> DataFrame:
    """``(doc_id, form, output)``: the whole output of every document, one row for each of its rows."""
    id_type = pieces.schema["doc_id"].dataType

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def texts(rows: Iterator[tuple]) -> Iterator[tuple]:
            key, bodies, copies, form, last = None, [], 0, None, None
            for doc_id, text_hash, position, body, _, this_form, *_ in rows:
                if key != (doc_id, text_hash):
                    yield from [(*key[:1], form, b"".join(bodies).decode())] * copies if key else []
                    key, bodies, copies, form, last = (doc_id, text_hash), [], 0, this_form, None
                copies += position == 0
                if position != last:
                    bodies.append(body)
                    last = position
            yield from [(*key[:1], form, b"".join(bodies).decode())] * copies if key else []

        yield from _in_batches(texts(_rows(batches)), schema)

    schema = pa.schema([("doc_id", _arrow_type(pieces)), ("form", pa.string()), ("output", pa.string())])
    return _by_document(pieces).mapInArrow(join, f"doc_id {id_type.simpleString()}, form string, output string")


def _arrow_type(pieces: DataFrame) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(pieces.schema["doc_id"].dataType)


def checked_digests(pieces: DataFrame) -> DataFrame:
    """``(doc_id, n, form, prefix_chars, middle_chars, output_sha256, restored_sha256)``, one row for each document row.

    ``output_sha256`` is the digest of the whole output and ``restored_sha256`` that of the text
    rebuilt from it; the latter equals the digest of the source text.
    """
    id_type = pieces.schema["doc_id"].dataType.simpleString()
    id_field = ("doc_id", _arrow_type(pieces))
    # A piece of the restored text has its place there; the facts of a document come before them.
    sourced = pa.schema([id_field, ("text_hash", pa.int64()), ("part", pa.int64()), ("position", pa.int64()), ("body", pa.binary()), *_FACTS, ("output_sha256", pa.string()), ("copies", pa.int64())])
    result = pa.schema([id_field, *_FACTS, ("output_sha256", pa.string()), ("restored_sha256", pa.string())])
    marks = {mark.encode(): place for mark, place in SOURCE_PLACE.items() if mark}
    no_facts = (None,) * (len(_FACTS) + 2)

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def sources(rows: Iterator[tuple]) -> Iterator[tuple]:
            key = facts = digest = last = None
            copies = part = 0
            for doc_id, text_hash, position, body, *these_facts in rows:
                if key != (doc_id, text_hash):
                    if key:
                        yield *key, -1, 0, None, *facts, digest.hexdigest(), copies
                    key, facts, digest, last, copies, part = (doc_id, text_hash), these_facts, hashlib.sha256(), None, 0, 0
                copies += position == 0
                if position == last:  # the same piece of a repeated row
                    continue
                last = position
                digest.update(body)
                if facts[1] != PLAIN and body[:3] in marks:
                    part, body = marks[body[:3]], body[3:]
                yield *key, part, position, body, *no_facts
            if key:
                yield *key, -1, 0, None, *facts, digest.hexdigest(), copies

        yield from _in_batches(sources(_rows(batches)), sourced)

    def restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def documents(rows: Iterator[tuple]) -> Iterator[tuple]:
            known, digest, copies = None, None, 0
            for doc_id, _, part, _, body, *facts in rows:
                if part == -1:
                    if known:
                        yield from [(*known, digest.hexdigest())] * copies
                    *known, copies = doc_id, *facts
                    digest = hashlib.sha256()
                else:
                    digest.update(body)
            if known:
                yield from [(*known, digest.hexdigest())] * copies

        yield from _in_batches(documents(_rows(batches)), result)

    in_source_order = (
        _by_document(pieces)
        .mapInArrow(assemble, f"doc_id {id_type}, text_hash bigint, part bigint, position bigint, body binary, {_FACTS_DDL}, output_sha256 string, copies bigint")
        .sortWithinPartitions("doc_id", "text_hash", "part", "position")
    )
    return in_source_order.mapInArrow(restore, f"doc_id {id_type}, {_FACTS_DDL}, output_sha256 string, restored_sha256 string")
