"""Operators on pages, vectors and pieces, on small made-up rows."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from sunledger.llm import html_extraction, piece_encoding, url_filter, vector_search


def test_top_products_match_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(700, 6)) * rng.choice([0.2, 1, 3], (700, 1))
    vectors[10:20] = vectors[10]  # ties
    vectors[30] = 0
    vectors[40] = 50 * vectors[41]
    odd = [(900, None), (901, [1.0, None]), (902, [float("nan")] * 6), (903, [float("inf")] * 6), (None, [1.0] * 6)]
    table = spark.createDataFrame([*((i, v.tolist()) for i, v in enumerate(vectors)), *odd], "vec_id long, embedding array<double>")
    steps = vector_search.quantised(table, 64)
    found = {}
    for query, rank, vec, score in vector_search.top_products(steps, steps.where("vec_id % 20 = 0"), k=20).orderBy("query_id", "rank").collect():
        found.setdefault(query, []).append((rank, vec, score))
    whole = np.floor(vectors * 64).astype(np.int64)
    assert sorted(found) == list(range(0, 700, 20))
    for query, best in found.items():
        products = whole @ whole[query]
        order = sorted((i for i in range(700) if i != query), key=lambda i: (-products[i], i))[:20]
        assert best == [(n + 1, i, products[i]) for n, i in enumerate(order)]


def test_block_search_prunes_without_loss():
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(5, 8)) * 40
    vectors = np.floor(np.repeat(centres, 800, 0) + rng.normal(size=(4000, 8)))  # close vectors: high cosine thresholds
    ids, queries = np.arange(4000), np.arange(0, 4000, 97)
    for query, found, scores in vector_search.best_in_block(queries, vectors[queries], ids, vectors, 10):
        products = vectors @ vectors[query]
        order = sorted((i for i in ids if i != query), key=lambda i: (-products[i], i))[:10]
        assert found.tolist() == order and scores.tolist() == products[order].tolist()


@pytest.fixture(scope="module")
def model_file():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "piece_bpe_32k.model")


def test_pieces_match_the_library(spark, model_file):
    rng = random.Random(1)
    letters = "aeinrst  ▁\n.,AEéñ漢0123😀\t\0"
    texts = ["".join(rng.choices(letters, k=rng.randint(0, 60))) for _ in range(2000)]
    texts += [None, "", " ", "a" * 3000, " " * 100 + "x", "the quick brown fox " * 500, "<s> </s>", "　 "]
    library = SentencePieceProcessor(model_file=model_file)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    found = piece_encoding.encode_documents(docs, model_file)
    for doc_id, ids, decoded in found.collect():
        expected = library.encode(texts[doc_id] or "", add_bos=True, add_eos=True)
        assert (ids, decoded) == (expected, library.decode(expected)), texts[doc_id]
    digests = piece_encoding.digests(found.where("doc_id = 2001")).first()
    assert digests["n_tokens"] == 2 and len(digests["ids_sha256"]) == 64


PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var a = "<p>x</p>";</script></head><body>
<header><a href=/>Home</a></header><nav><ul><li><a href="/a">A, b, c</a></ul></nav><div class="cookie-notice">We use cookies, really.</div>
<div id=page><div class="content"><h1>Caf&eacute; &amp; bar</h1><p>First   paragraph, with<br>a <b>bold</b> word.<p>Second one, left open
<ul><li>point one<li>point two</ul></div><div class="comments"><p>I disagree, strongly, with all of this, as always.</p></div></div>
<aside>Related, more, links</aside><form><p>Subscribe, now</p></form><footer>&copy; us</footer>"""


def test_main_text_leaves_furniture_out(spark):
    expected = "Café & bar\nFirst paragraph, with a bold word.\nSecond one, left open\npoint one\npoint two"
    pages = [(1, "u", PAGE), (2, None, None), (3, "u", ""), (4, "u", "<nav><a href=x>only</a></nav>"), (5, "u", "<p>one &lt;word"), (5, "u", "<p>one &lt;word")]
    found = html_extraction.extract_pages(spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("text", F.lit(1)))
    assert [tuple(r) for r in found.orderBy("page_id").collect()] == [
        (1, "u", expected, len(expected)), (2, None, "", 0), (3, "u", "", 0), (4, "u", "", 0), (5, "u", "one <word", 9), (5, "u", "one <word", 9)]


@pytest.mark.parametrize("wrapper", ['div class="content-sidebar-wrap"', 'div class="has-sidebar"', 'form id="aspnetForm"', 'div class="post comments-open"'])
@pytest.mark.parametrize("inner", ["article", "div"])
def test_wrappers_named_like_furniture_keep_the_article(wrapper, inner):
    story = "A long sentence of the story, with commas, that goes on for quite a while. " * 4
    side = '<div class="sidebar"><p>Read this too, it is new.</p></div><form><p>Your mail address, please.</p></form>'
    talk = f'<div id="comments">{"<p>I think, as others do, that this story is far too long for me.</p>" * 30}</div>'
    page = f"<body><{wrapper}><{inner}><h1>Title</h1><p>{story}</p><p>{story}</p></{inner}>{side}{talk}</{wrapper.split()[0]}></body>"
    assert html_extraction.main_text(page).split("\n") == ["Title", story.strip(), story.strip()]


def test_url_rules_and_links(spark):
    rules = {"com/": "allow", "bad.com/x/": "block", "www.bad.com/x/": "allow", "net/": "block"}
    link = '<a href="http://{}/p">'.format
    pages = [
        (1, "http://A.com/x", link("friend.org") + link("FRIEND.org")), (2, "https://m.bad.com/x/y?q#f", None), (3, "http://www.bad.com/x/", ""),
        (4, "http://evil.net/", ""), (5, "http://helper.org/?a", link("evil.net")), (6, "http://friend.org/z", ""),
        (7, "http://alone.org", ""), (8, None, "x"), (9, "no scheme", ""), (10, "http://notcom/", ""),
    ]
    found = url_filter.judge_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), rules)
    assert [tuple(r) for r in found.orderBy("page_id").collect()] == [
        (1, "a.com", "/x", "com/", "allow"), (2, "m.bad.com", "/x/y", "bad.com/x/", "block"), (3, "www.bad.com", "/x/", "www.bad.com/x/", "allow"),
        (4, "evil.net", "/", "net/", "block"), (5, "helper.org", "/", None, "block"), (6, "friend.org", "/z", None, "allow"),
        (7, "alone.org", "", None, "allow"), (8, "", "", None, "allow"), (9, "", "", None, "allow"), (10, "notcom", "/", None, "allow")]


def test_rank_matches_plain_iteration(spark):
    rng = np.random.default_rng(5)
    links = {(int(a), int(b)) for a, b in rng.integers(0, 30, (70, 2)) if a != b}
    seeds = [0, 3, 4, 77]
    edges = spark.createDataFrame([(f"h{a}", f"h{b}") for a, b in links], "source string, target string")
    found = url_filter.spread_rank(edges, spark.createDataFrame([(f"h{i}",) for i in seeds], "host string"), tolerance=1e-7)
    start = np.array([0.15 / len(seeds) * (i in seeds) for i in range(78)])
    share = np.zeros((78, 78))
    for a, b in links:
        share[b, a] = 0.85 / sum(x == a for x, _ in links)
    arrived = share @ np.linalg.solve(np.eye(78) - share, start)
    rank = {r.host: r.arrived for r in found.collect()}
    assert [rank.get(f"h{i}", 0.0) for i in range(78)] == pytest.approx(arrived.tolist(), rel=1e-4)


@pytest.mark.parametrize("seeds", [10, 300_000])
def test_far_hosts_are_reached_from_few_and_many_seeds(spark, seeds):
    hosts = spark.range(seeds).selectExpr("concat('bad', id) as host")
    chain = spark.createDataFrame([("bad0", "h1"), ("h1", "h2"), ("h2", "h3"), ("h3", "h4")], "source string, target string")
    reached = url_filter.spread_rank(chain, hosts).where("arrived > 0")
    assert {r.host for r in reached.collect()} == {"h1", "h2", "h3", "h4"}


def test_empty_tables_give_no_rows(spark, model_file):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    vectors = spark.createDataFrame([], "vec_id long, vector array<double>")
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert html_extraction.extract_pages(pages).count() == 0
    assert url_filter.judge_pages(pages, {"com/": "allow"}).count() == 0
    assert vector_search.top_products(vectors, vectors).count() == 0
    assert piece_encoding.encode_documents(docs, model_file).count() == 0
