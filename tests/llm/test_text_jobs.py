"""Tests on small documents made up here, compared with plain Python."""

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kassa.llm import decontamination, language_id, packing, sharding, simhash, token_counts, toxicity
from kassa.llm.components import connected_components
from kassa.llm.tokens import encoder

DOCS = "doc_id long, text string, extra string"


def words(rng, n, letters="abcdefgh"):
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(1, 3))) for _ in range(n))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Null ids and texts, empty and long texts, exact copies and repeated rows."""
    rng = random.Random(1)
    rows = [(i, words(rng, rng.randint(1, 60)), "x") for i in range(60)]
    rows += [(100 + i, rows[i][1], None) for i in range(10)] + rows[:5]
    rows += [(200, None, "x"), (201, "", "x"), (202, " \n", "x"), (None, "a b c d", "x"), (203, words(rng, 20_000), "x"), (204, "É ç 漢字 <|endoftext|>", "x")]
    return rows


def fingerprint(text):
    """Each bit that over half of the hashed three-word shingles have set."""
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    shingles = [" ".join(found[i : i + 3]) for i in range(max(1, len(found) - 2))] if found else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicate_groups_match_brute_force(spark, odd_docs):
    got = simhash.near_duplicate_groups(spark.createDataFrame(odd_docs, DOCS)).collect()
    prints = [(i, fingerprint(t or "")) for i, t, _ in odd_docs]
    root = {p: p for _, p in prints}

    def find(p):
        while root[p] != p:
            p = root[p]
        return p

    for a in list(root):
        for b in list(root):
            if (a ^ b).bit_count() <= 3:
                root[find(a)] = find(b)
    smallest = {}
    for i, p in prints:
        if i is not None:
            smallest[find(p)] = min(i, smallest.get(find(p), i))
    want = Counter((i, f"{p:016x}", smallest.get(find(p))) for i, p in prints)
    assert Counter(tuple(r) for r in got) == want


def test_fingerprint_links_connect_what_is_close(spark):
    rng = random.Random(3)
    centre = rng.getrandbits(64)
    dense = {centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 3))) for _ in range(150)}
    values = sorted(dense | {rng.getrandbits(64) for _ in range(50)})
    signed = [(v - 2**64 if v >= 2**63 else v,) for v in values]
    links = simhash.fingerprint_links(spark.createDataFrame(signed, "fp long")).collect()
    assert all(((a ^ b) & (2**64 - 1)).bit_count() <= 3 for a, b in links)
    groups = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    close = lambda a, b: ((a ^ b) & (2**64 - 1)).bit_count() <= 3
    assert all(groups[a] == groups[b] for (a,) in signed for (b,) in signed if a != b and close(a, b))


def test_one_row_of_each_group_stays_with_its_columns(spark, odd_docs):
    docs = spark.createDataFrame(odd_docs, "doc_id long, text string, fingerprint string")
    left = simhash.without_near_duplicates(docs)
    groups = {r["fingerprint"]: r["component_id"] for r in simhash.near_duplicate_groups(docs).collect()}
    assert left.columns == docs.columns
    assert Counter(r["doc_id"] for r in left.collect()) == Counter(set(groups.values()))


def test_components_of_a_long_chain_and_an_empty_table(spark):
    chain = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {r["component"] for r in connected_components(chain).collect()} == {0}
    assert connected_components(chain.where("a < 0")).count() == 0


@pytest.mark.parametrize("size", [7, 16, 64])
def test_packing_plan_uses_every_piece_once(size):
    rng = random.Random(size)
    for _ in range(50):
        counts = {n: rng.choice([1, 2, 5, 300]) for n in range(1, size + 1) if rng.random() < 0.5}
        used = Counter()
        for lengths, times in packing.packing_plan(counts, size):
            assert times > 0 and 0 < sum(lengths) <= size
            for n in lengths:
                used[n] += times
        assert used == Counter(counts)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_packed_sequences_hold_every_token(spark, odd_docs, tokenizer):
    packed = packing.pack_documents(spark.createDataFrame(odd_docs, DOCS), sequence_tokens=64)
    rows, ids = packed.collect(), {r["sequence_id"]: r["ids"] for r in packing.sequences(packed).collect()}
    tokens = Counter()
    for r in rows:
        piece = bytes(ids[r["sequence_id"]])[4 * r["offset"] : 4 * (r["offset"] + r["length"])]
        assert piece == bytes(r["ids"]) and zlib.crc32(piece) == r["ids_crc32"]
        tokens.update(np.frombuffer(piece, "<u4").tolist())
    assert all(len(x) <= 4 * 64 for x in ids.values())
    assert 50256 in tokens
    lengths = [len(tokenizer.encode(t or "", add_special_tokens=False).ids) + 1 for _, t, _ in odd_docs]
    assert tokens == Counter(t for _, text, _ in odd_docs for t in [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0])
    # So many short pieces leave hardly any gap.
    assert len(ids) <= 1.02 * sum(lengths) / 64 + 1


def test_packing_keeps_text_ids_and_the_columns_of_pieces(spark):
    docs = spark.createDataFrame([("a", "one two"), ("b", None), (None, "three"), ("a", "one two")], "doc_id string, text string")
    pieces = packing.tokenized_pieces(docs).selectExpr("*", "7 as rank", "'x' as _rank", "'y' as place", "9L as offset")
    rows = packing.pack(pieces.cache()).collect()
    assert {(r["rank"], r["_rank"], r["place"]) for r in rows} == {(7, "x", "y")}
    assert sorted(str(r["doc_id"]) for r in rows) == ["None", "a", "a", "b"]
    assert sorted(r["offset"] for r in rows) == [0, 3, 6, 8] and {r["sequence_id"] for r in rows} == {0}


def test_token_ids_equal_those_of_the_tokenizer_file(tokenizer):
    for text in ["", "It's 3 o'clock,\n\n  ok?", "É ç 漢字🙂", "<|endoftext|>", "x" * 5000, "\t \r\n a"]:
        assert encoder().encode(text, allowed_special="all") == tokenizer.encode(text, add_special_tokens=False).ids


def test_token_histogram_answers_every_limit(spark, odd_docs):
    lengths = [len(encoder().encode_ordinary(t or "")) for _, t, _ in odd_docs]
    rows = token_counts.length_histogram(token_counts.token_lengths(spark.createDataFrame(odd_docs, DOCS))).collect()
    assert {r["length"] for r in rows} == set(lengths)
    for r in rows:
        assert r["documents_within"] == sum(n <= r["length"] for n in lengths)
        assert r["documents_cut"] == sum(n > r["length"] for n in lengths)
        assert r["tokens_kept"] == sum(min(n, r["length"]) for n in lengths)
        assert r["tokens_cut"] == sum(lengths) - r["tokens_kept"]


@pytest.mark.parametrize("shards", [1, 4, 16, 100])
def test_largest_shard_is_as_small_as_possible(spark, odd_docs, shards):
    docs = spark.createDataFrame(odd_docs, "doc_id long, text string, shard string")
    rows = sharding.shard_documents(docs, shards).collect()
    size, slots, of_text = Counter(), defaultdict(list), defaultdict(set)
    for r in rows:
        size[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
        of_text[r["text_crc32"], r["size"]].add(r["shard"])
    assert len(rows) == len(odd_docs) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in of_text.values())
    hashed = docs.select(F.shiftrightunsigned(F.xxhash64(F.coalesce("text", F.lit(""))), 2), F.octet_length(F.coalesce("text", F.lit(""))) + 1)
    groups = Counter()
    for h, n in hashed.collect():
        groups[h] += n

    def needed(capacity):
        count, filled = 1, 0
        for h in sorted(groups):
            if filled + groups[h] > capacity:
                count, filled = count + 1, 0
            filled += groups[h]
        return count

    best = next(c for c in range(max(groups.values()), sum(groups.values()) + 1) if needed(c) <= shards)
    assert max(size.values()) == best


@pytest.mark.parametrize("automaton_words", [100_000, 15])
def test_benchmark_passages_match_brute_force(spark, monkeypatch, automaton_words):
    monkeypatch.setattr(decontamination, "AUTOMATON_WORDS", automaton_words)
    rng = random.Random(5)
    items = [(i, words(rng, rng.choice([0, 1, 2, 6, 12]), "ab")) for i in range(12)] + [(None, "zz yy xx"), (3, "qq"), (50, None)]
    docs = [(i, words(rng, rng.randint(0, 80), "ab"), "x") for i in range(40)] + [(99, None, "x"), (98, "ZZ, yy--XX!", "x")]
    table, benchmark = spark.createDataFrame(docs, "doc_id long, text string, benchmark string"), spark.createDataFrame(items, "item_id long, text string")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = defaultdict(set)
    for i, text in items:
        w = split(text)
        for at in range(max(0, len(w) - 5) + 1 if w else 0):
            windows[tuple(w[at : at + 5])].add(i)
    found = {r["doc_id"]: r["benchmark"] for r in decontamination.with_benchmark_passages(table, benchmark, window=5).collect()}
    for i, text, _ in docs:
        w, hit, owners = split(text), set(), set()
        for at in range(len(w)):
            for n in range(1, 6):
                if tuple(w[at : at + n]) in windows and at + n <= len(w):
                    hit |= set(range(at, at + n))
                    owners |= windows[tuple(w[at : at + n])]
        assert (found[i]["n_words"], found[i]["n_hit"]) == (len(w), len(hit))
        assert found[i]["items"] == sorted(str(o) for o in owners if o is not None)
    again = decontamination.decontaminated(table, benchmark, window=5, max_share=1)
    assert again.columns == table.columns and again.count() == len(docs)
    left = decontamination.with_benchmark_passages(again, benchmark, window=5).agg(F.sum("benchmark.n_hit")).first()[0]
    assert left == 0


def test_many_batches_are_read_through_one_automaton_before_the_next():
    batches = [[b"x" * 10] * 3, [None], [b"y" * 100], [b"z"]]
    assert [len(load) for load in decontamination._loads(iter(batches), 1_000)] == [4]
    assert [len(load) for load in decontamination._loads(iter(batches), 120)] == [3, 1]
    assert list(decontamination._loads(iter(batches), 0)) == [[[t or b"" for t in b]] for b in batches]


def test_empty_benchmark_marks_nothing(spark, odd_docs):
    docs = spark.createDataFrame(odd_docs, DOCS)
    none = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.decontaminated(docs, none).count() == len(odd_docs)


def test_toxicity_chain_on_unseen_documents(spark):
    rng = random.Random(7)
    # Made-up insults; the labels say which documents hold one.
    insults = ["grumbok", "sloopert"]
    rows = []
    for i in range(600):
        text, toxic = words(rng, rng.randint(5, 200)), i % 5 == 0
        rows.append((i, f"{text} {rng.choice(insults)}{rng.choice(['', 'en', 'ish'])} {text}" if toxic else text, toxic, i % 3 == 0))
    docs = spark.createDataFrame([r[:2] for r in rows] + [(None, "a"), (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[3], r[2]) for r in rows[:400]] + [(None, None, None), (5000, True, True)], "doc_id long, rude boolean, toxic boolean")
    chain = toxicity.fit_toxicity(docs, labels, ["rude", "toxic"])
    scores = {r["doc_id"]: r["toxicity"]["toxic"] for r in toxicity.with_toxicity(docs, chain).collect()}
    right = [(scores[i] >= 0.5) == toxic for i, _, toxic, _ in rows[400:]]
    assert np.mean(right) >= 0.97, np.mean(right)
    assert 0 <= scores[900] < 0.5
    assert toxicity.without_toxic(docs, chain, "toxic").columns == docs.columns
    untrained = toxicity.fit_toxicity(docs, labels.limit(0), ["rude", "toxic"])
    assert toxicity.with_toxicity(docs, untrained).where("toxicity.toxic = 0.5").count() == docs.count()


def test_few_toxic_documents_are_enough_and_all_used(spark):
    rng = random.Random(8)
    # A made-up insult; only 8 of 1,500 labelled documents hold it.
    rows = [(i, words(rng, 30) + " grumbok" * (i < 8 or i >= 1500)) for i in range(1520)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i < 8) for i in range(1500)], "doc_id long, toxic boolean")
    chain = toxicity.fit_toxicity(docs, labels, ["toxic"], documents=200)
    scores = {r["doc_id"]: r["toxicity"]["toxic"] for r in toxicity.with_toxicity(docs, chain).collect()}
    assert all(scores[i] >= 0.5 for i in range(1500, 1520))
    assert np.mean([scores[i] < 0.5 for i in range(8, 1500)]) >= 0.97


def test_languages_of_held_out_texts(spark):
    rng = random.Random(9)
    letters = {"aa": "abcde", "bb": "klmno", "cc": "éèçxy"}
    rows = [(i, words(rng, rng.randint(20, 300), letters[k]), k) for i in range(150) for k in letters]
    train = spark.createDataFrame(rows[:300] + [(1, None, "aa"), (2, "abc", None)], "doc_id long, text string, lang string")
    model = language_id.fit_language_model(train)
    odd = [(1000, None, "aa"), (1001, "12 %", "aa"), (1002, "", None), (1003, "² ½ 3.", "aa")]
    held = spark.createDataFrame(rows[300:] + odd, train.schema)
    found = language_id.with_language(held, model).collect()
    right = [r["language"]["lang"] == r["lang"] for r in found if r["doc_id"] < 1000]
    assert np.mean(right) > 0.97 and all(0 <= r["language"]["score"] <= 1 for r in found)
    assert all(r["language"]["lang"] == "und" for r in found if r["doc_id"] >= 1000)
    assert language_id.fit_language_model(train.limit(0)) is None
    assert language_id.with_clear_language(held, model).columns == held.columns
