"""Filter audit, SentencePiece encoding and fill-in-middle on small documents made up here, compared with plain Python."""

import hashlib
import os
import random
import re
from collections import Counter
from itertools import permutations

import pytest
from sentencepiece import SentencePieceProcessor

from kassa.llm import fill_in_middle, filter_audit, piece_encoding


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def odd_docs():
    """Texts on both sides of every check, null ids and texts, copies within and across parts, repeated rows."""
    rng = random.Random(11)
    rows = []
    for i in range(120):
        words = [rng.choice("abcdefgh") * rng.randint(1, 9) for _ in range(rng.choice([3, 49, 50, 51, 90]))]
        sign = rng.choice(["", "", " #", " A" * 20, " \t\r\n", "\x1f É"])
        rows.append((i, " ".join(words) + sign, rng.choice(["web", "books", None, ""])))
    rows += [(200 + i, rows[i % 7][1], "web") for i in range(40)] + rows[:6]
    rows += [(300, None, "web"), (301, "", "web"), (302, None, None), (None, rows[0][1], "books"), (None, None, None)]
    rows += [(303, "x <P> y", "web"), (304, "漢字🙂é½ ▁" * 50, "web"), (305, "word " * 30_000, "books"), (306, "q" * 50_000, "books")]
    return rows


def test_every_order_of_filters_matches_a_plain_run(spark, odd_docs):
    labels = [(i, i % 3 == 0, i % 5 == 0) for i in range(0, 250, 2)] + [(4, True, None), (None, True, True), (999, True, True)]
    counted = filter_audit.failure_counts(
        spark.createDataFrame(odd_docs, "doc_id long, text string, source string"),
        spark.createDataFrame(labels, "doc_id long, good boolean, rows_seen boolean"),
    )
    got = filter_audit.audit_filters(counted, "part", list("ABCDE"), "rows", ["good", "rows_seen"]).collect()
    good, seen = {i for i, g, _ in labels if g}, {i for i, _, s in labels if s}
    first = {}
    for i, text, _ in odd_docs:
        if i is not None:
            first[text or ""] = min(i, first.get(text or "", i))
    rows = []
    for i, text, part in odd_docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        checks = {
            "A": len(words) < 50,
            "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * sum("A" <= c <= "Z" for c in text) > 5 * len(text),
            "D": any(c in text for c in "#$%&*|"),
            "E": i is not None and first[text] < i,
        }
        rows.append((part or "", {f for f in checks if checks[f]}, i is not None and i in good, i is not None and i in seen))
    want, in_all_orders = {}, Counter()
    for part in {r[0] for r in rows}:
        members = [r for r in rows if r[0] == part]
        for order in map("".join, permutations("ABCDE")):
            left = members
            for step, name in enumerate(order, 1):
                removed = [r for r in left if name in r[1]]
                left = [r for r in left if name not in r[1]]
                in_all_orders[part, name] += len(removed)
                failing, only = sum(name in r[1] for r in members), sum(r[1] == {name} for r in members)
                want[part, order, step] = [len(left), len(removed), failing - len(removed), only, sum(r[2] for r in removed), sum(r[3] for r in removed)]
    assert len(got) == len(want)
    for r in got:
        key = (r["part"], r["filter_order"], r["step"])
        assert list(r[3:]) == [*want[key], in_all_orders[r["part"], r["filter_order"][r["step"] - 1]]], key


@pytest.mark.parametrize("n", [1, 2, 3, 4, 5])
def test_neighbour_swaps_visit_every_order_once(n):
    order, seen = list(range(n)), [tuple(range(n))]
    for at in filter_audit.neighbour_swaps(n):
        order[at : at + 2] = order[at : at + 2][::-1]
        seen.append(tuple(order))
    assert sorted(seen) == sorted(permutations(range(n)))


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], piece_encoding.MODEL_FILE))


@pytest.mark.parametrize("letters", ["▁ ", "ab ", "aeiou tnsr", " \n\tab\0", "한국어中文字🙂é ", "01² .,;()", ["the", "in", "of", "ing", " "]])
def test_pieces_equal_those_of_the_library(library, letters):
    table, rng = piece_encoding.piece_table(), random.Random(12)
    for _ in range(1_500):
        text = "".join(rng.choice(letters) for _ in range(rng.randint(0, 40)))
        assert table.encode(text).tolist() == library.encode(text), text


def test_encoded_documents_keep_their_other_columns(spark, library, odd_docs):
    docs = spark.createDataFrame(odd_docs, "doc_id long, text string, ids string")
    found = piece_encoding.encoded(docs)
    assert found.columns == ["doc_id", "ids", "decoded"]
    want = Counter((i, tuple(library.encode(t or "")), library.decode(library.encode(t or ""))) for i, t, _ in odd_docs)
    assert Counter((r["doc_id"], tuple(r["ids"]), r["decoded"]) for r in found.collect()) == want
    assert piece_encoding.encoded(docs.limit(0)).count() == 0


def rearranged(doc_id, text):
    """Units, form, lengths of prefix and middle, and output of one document."""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = sha(f"1:{'' if doc_id is None else doc_id}")
    a, b, c, d = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    i, j = sorted((a % (len(units) + 1), b % (len(units) + 1)))
    prefix, middle, suffix = ("".join(u) for u in (units[:i], units[i:j], units[j:]))
    if not text or re.search("<[PSM]>", text) or c % 100 >= 90:
        return len(units), "plain", None, None, text
    if d % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_rearranged_documents_match_plain_python_and_can_be_restored(spark, odd_docs, monkeypatch):
    monkeypatch.setattr(fill_in_middle, "PIECE_UNITS", 7)
    docs = [row for row in odd_docs if len(row[1] or "") < 10_000]
    pieces = fill_in_middle.output_pieces(spark.createDataFrame(docs, "doc_id long, text string, body string"))
    want = [(i, *rearranged(i, t or ""), sha(t or "")) for i, t, _ in docs]
    assert {w[2] for w in want} == {"plain", "psm", "spm"}
    got = Counter(map(tuple, fill_in_middle.checked_digests(pieces).collect()))
    assert got == Counter((*w[:5], sha(w[5]), w[6]) for w in want)
    texts = Counter(map(tuple, fill_in_middle.transformed_texts(pieces).collect()))
    assert texts == Counter((w[0], w[2], w[5]) for w in want)


def test_long_texts_and_text_ids_are_rearranged_too(spark, odd_docs):
    docs = [(f"doc {i}", t) for i, t, _ in odd_docs[-4:]]
    rows = spark.createDataFrame(docs, "name string, content string")
    found = fill_in_middle.checked_digests(fill_in_middle.output_pieces(rows, "name", "content")).collect()
    assert {(r["doc_id"], r["restored_sha256"]) for r in found} == {(i, sha(t)) for i, t in docs}
    assert fill_in_middle.checked_digests(fill_in_middle.output_pieces(rows.limit(0), "name", "content")).count() == 0
