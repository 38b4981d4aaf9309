"""Tests of url rules, page texts and embeddings on small rows made up here."""

import random
import time

import numpy as np
import pytest

from kassa.llm import dom, embedding_dedup, html_extraction, url_rules


def test_url_rules_match_brute_force(spark):
    rng = random.Random(2)
    labels, parts = ["a", "b", "net", "x1"], ["", "/", "/en", "/en/", "/en/b", "/fr?x=/en/", "#/en/"]
    host = lambda: ".".join(rng.choice(labels) for _ in range(rng.randint(1, 4)))
    rules = sorted({(host(), rng.choice(["", "/", "/en/", "/e"]), "") for _ in range(30)})
    rules = [(h, p, rng.choice(["allow", "block"])) for h, p, _ in rules]
    urls = [f"https://{host().upper() if i % 7 == 0 else host()}{rng.choice(parts)}" for i in range(400)] + ["https://a.net/en/x"] * 200
    pages = [(i, u, "x") for i, u in enumerate([*urls, None, "", "no scheme", "://", "http://net."])]
    got = url_rules.judge_urls(spark.createDataFrame(pages, "page_id long, url string, host string"), spark.createDataFrame(rules, "host string, path string, verdict string"))
    rows = {r["page_id"]: r for r in got.collect()}
    assert len(rows) == len(pages)
    for i, url, _ in pages:
        rest = url.split("://", 1)[1] if url and "://" in url else ""
        end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        name, path = rest[:end].lower(), rest[end:].split("?")[0].split("#")[0]
        fits = [(len(h + p), len(h), v == "block", h + p, v) for h, p, v in rules if (name == h or name.endswith("." + h)) and path.startswith(p)]
        want = max(fits)[3:] if fits else (None, "allow")
        assert (rows[i]["host"], rows[i]["path"], rows[i]["rule"], rows[i]["verdict"]) == (name, path, *want)


def test_url_rules_on_empty_tables(spark):
    pages = spark.createDataFrame([(1, "http://a.b/")], "page_id long, url string")
    rules = spark.createDataFrame([], "host string, path string, verdict string")
    assert url_rules.judge_urls(pages, rules).first()["verdict"] == "allow"
    assert url_rules.judge_urls(pages.limit(0), rules).count() == 0


# A made-up page with every kind of text that does not belong to the article.
PAGE = """<!doctype html><html><head><title>T</title><style>p{}</style><script>var a="</p>";</script></head><body>
<header class="site-header"><a href="/">Our Site</a></header><nav><ul><li><a href=1>Home</a><li><a href=2>News</a></ul></nav>
<div class="cookie-banner">We use cookies. <button>Accept</button></div>
<div id="content"><article><h1>A &amp; B meet</h1><p>First   paragraph,
with <b>bold</b> text and a <a href="/x">link</a>.<div class="advert">Buy two shoes today.</div>
<p>Second paragraph &mdash; it ends here, after a while.</p></article>
<section class="comments"><h3>Comments</h3><div class="comment"><p>I do not agree with this, it is all wrong.</p></div></section></div>
<aside class="sidebar"><h3>Popular</h3><ul><li><a href=3>Other story</a></li></ul></aside>
<form action="/s"><label>Search</label><input name=q></form><footer>&copy; Our Site, all rights reserved.</footer></body></html>"""


def test_main_text_of_pages(spark):
    pages = [(1, PAGE, "x"), (2, None, "x"), (3, "", "x"), (4, "plain text", "x"), (5, "<p>" * 500 + "<a " * 2000, "x"), (1, PAGE, "x")]
    found = html_extraction.with_main_text(spark.createDataFrame(pages, "page_id long, html string, text string")).collect()
    texts = {r["page_id"]: r["text"] for r in found}
    assert len(found) == len(pages)
    assert texts[1] == "A & B meet\nFirst paragraph, with bold text and a link.\nSecond paragraph — it ends here, after a while."
    assert (texts[2], texts[3], texts[4]) == ("", "", "plain text")


def test_close_vectors_match_brute_force(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(40, 32))
    near = [centres[i % 3] + rng.normal(size=32) * 0.12 for i in range(120)]
    vectors = [v.tolist() for v in [*centres, *near, centres[5], centres[5] * 3]]
    odd = [None, [0.0] * 32, [float("nan")] * 32, [1.0, None] * 16, [float("inf")] * 32, [], [1.0, 2.0], [2.0, 4.0]]
    rows = [(i, v, "x") for i, v in enumerate([*vectors, *odd])]
    found = {r["vec_id"]: r for r in embedding_dedup.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, n_links string")).collect()}
    units = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    close = units @ units.T >= 0.9
    np.fill_diagonal(close, False)
    assert len(found) == len(rows)
    got = np.array([found[i]["n_links"] for i in range(len(vectors))])
    assert (got <= close.sum(1)).all() and got.sum() >= 0.98 * close.sum()
    for i in range(len(vectors)):
        reached, new = {i}, [i]
        while new:
            new = [int(j) for j in np.flatnonzero(close[new].any(axis=0)) if j not in reached]
            reached |= set(new)
        assert found[i]["component_id"] == min(reached) and found[i]["kept"] == (i == min(reached))
    n = len(vectors)
    assert [found[n + k]["n_links"] for k in range(8)] == [0] * 6 + [1, 1]


def test_pairs_just_above_the_least_cosine_are_found(spark):
    rng = np.random.default_rng(9)
    one, other = rng.normal(size=(2, 1500, 64))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other -= (one * other).sum(1, keepdims=True) * one
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    cosine = rng.uniform(0.9001, 0.92, (1500, 1))
    rows = [(i, v.tolist()) for i, v in enumerate([*one, *(cosine * one + np.sqrt(1 - cosine**2) * other)])]
    found = embedding_dedup.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    links = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in found.collect()}
    assert sum(links[i] == links[i + 1500] == (1, i) for i in range(1500)) >= 0.995 * 1500


@pytest.mark.parametrize("tags", ["<div>", "<title>", "<p><td><div>", "</", "<a '\">"])
def test_parsing_time_follows_the_length_of_a_page(tags):
    begun = time.monotonic()
    dom.parse("x>" + tags * (5_000_000 // len(tags)))
    # Searching the page or the open tags again for each tag would take hours.
    assert time.monotonic() - begun < 60
