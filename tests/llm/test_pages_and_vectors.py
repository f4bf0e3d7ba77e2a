"""Operators on web pages and on vectors; all pages and URLs are made up here."""

import math
import time

from adresreg.llm import html_extraction, top_k_search, url_filter

PAGE = """<!DOCTYPE html><html><head><title>No</title><script>var a = "</p>";</script><style>p{}</style></head>
<body class="no-sidebar"><header><h2>Site</h2></header><nav><ul><li><a href="/">Home</a></ul></nav><!-- <p>no -->
<div class="cookie-notice">We use cookies</div><div class="post-%d"><article><h1>A &amp;amp; B</h1>
<p><b>First&nbsp; line<br>goes   on<p class=x>Second &lt;b&gt; &#233;<ul><li>one<li>two</ul><form><p>Name</p></form>
<div id="comments"><p>A long comment that nobody asked for, but here it is all the same, and more of it.</p></div>
</article></div><aside>More</aside><footer>End</footer></body></html>"""
TEXT = "A &amp; B\n\nFirst line goes on\n\nSecond <b> é\n\none\n\ntwo"


def test_main_text(spark):
    pages = [(1, "http://a.example/1", PAGE % 1), (2, "http://a.example/2", PAGE % 22), (3, None, None), (4, "x", ""),
             (5, "http://b.example", "just text"), (6, "http://a.example/6", "<p>other <i>kind</i> of page"),
             (1, "http://a.example/1", PAGE % 1), (7, "http://b.example", "<div 'unclosed <p>a > b")]
    df = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, path string")
    found = html_extraction.extract_main_text(df).collect()
    texts = {r.page_id: r.text for r in found}
    assert len(found) == len(pages) and all(r.n_chars == len(r.text) for r in found)
    assert [texts[k] for k in (1, 2, 3, 4, 5, 6)] == [TEXT, TEXT, "", "", "just text", "other kind of page"]
    assert html_extraction.extract_main_text(df.limit(0)).count() == 0


def test_wrappers_named_like_asides_keep_their_article():
    text = "<p>Some words of running text that make up the article of this page.</p>"
    article = f"<article><header class='entry-header'><h1>Title</h1></header>{text}</article>"
    whole = "Title\n\nSome words of running text that make up the article of this page."
    aside = "<div class='site-footer'>Imprint and other things</div>"
    for page in (f"<body><div class='layout has-sidebar'>{article}</div>{aside}", f"<body><form>{article}{aside}</form>",
                 f"<body><main><form><h1>Title</h1>{text}</form></main>{aside}",
                 f"<body><form class='search'><h1>Title</h1>{text}{aside}</form>",
                 f"<body><div class='sidebar'><main><h1>Title</h1>{text}</main></div>{aside}"):
        assert html_extraction.main_text(page) == whole, page


def test_text_beside_the_largest_container_is_kept():
    body = "<p>" + "Words of the body that go on for a while. " * 5 + "</p>"
    rest = "<div class='bottom'>All rights reserved</div>"
    for page in (f"<body><article><h1>Title</h1><p>Lead</p><div class='body'>{body}</div></article>{rest}",
                 f"<body><main><h1>Title</h1><p>Lead</p><article><div class='body'>{body}</div></article></main>{rest}",
                 f"<body><main><section class='a'><h1>Title</h1><p>Lead</p></section><section class='b'>{body}</section>"
                 f"</main>{rest}", f"<div><h1>Title</h1><p>Lead</p><div><div>{body}</div></div></div>"):
        text = html_extraction.main_text(page)
        assert text.startswith("Title\n\nLead\n\nWords") and text.endswith("a while."), page


def test_formulas_and_drawings():
    page = "<article><p>a <math><mi>x</mi></math> b<svg/> c<svg width=1><text>no</text></svg> d</article>"
    assert html_extraction.main_text(page) == "a x b c d"


def test_deeply_nested_elements():
    start = time.perf_counter()
    assert html_extraction.main_text("<div>word" * 20_000) == "\n\n".join(["word"] * 20_000)
    assert time.perf_counter() - start < 10


def test_verdicts(spark):
    cases = {"https://WWW.a.ORG/x?q": ("www.a.org", "/x", "org/", "allow"),
             "http://a.example.org/es/1": ("a.example.org", "/es/1", "example.org/es/", "block"),
             "http://example.org/en/17": ("example.org", "/en/17", "example.org/en/1", "block"),
             "http://notexample.org/es/1": ("notexample.org", "/es/1", "org/", "allow"),
             "http://b.com/fr/1#x": ("b.com", "/fr/1", "com/fr/", "allow"),
             "http://b.com/de/": ("b.com", "/de/", "com/de/", "block"), "http://b.org": ("b.org", "", None, None),
             "http://c.net/?a=1&b=2": ("c.net", "/", None, None), "no url": ("", "", None, None), None: ("", "", None, None)}
    pages = spark.createDataFrame([(k, u, "x") for k, u in enumerate(cases)], "page_id long, url string, host string")
    found = {r.page_id: r for r in url_filter.judge_urls(pages).collect()}
    for k, (host, path, rule, verdict) in enumerate(cases.values()):
        assert tuple(found[k])[1:4] == (host, path, rule)
        assert found[k].verdict == verdict if verdict else found[k].verdict in ("allow", "block")
    assert url_filter.judge_urls(pages.limit(0)).count() == 0
    assert {r.verdict for r in url_filter.judge_urls(pages.filter("url is null or url = 'no url'")).collect()} == {"allow"}


def test_trees_learn_from_ruled_urls(spark):
    """Long parameter lists are blocked by rule in one domain, and so elsewhere."""
    rules = (("block", "bad.example", "/"), ("allow", "good.example", "/"))
    urls = [f"http://{h}.example/p{k}" + ("?" + "&".join(f"k{j}={j}" for j in range(9)) if bad else "")
            for k in range(60) for h, bad in (("bad", True), ("good", False), ("n", k % 2 == 0))]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    for r in url_filter.judge_urls(pages, rules).collect():
        assert r.verdict == ("block" if "?" in urls[r.page_id] else "allow")


def test_top_products_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(top_k_search, "BLOCK_ROWS", 50)
    vectors = [(k, [math.sin(k * 7 + d * d) * (1 + k % 3) for d in range(6)]) for k in range(130)]
    vectors += [(200 + k, [0.5] * 6) for k in range(30)] + [(300, [1.0]), (320, []), (340, None), (360, [1.0, None]),
                                                          (380, [math.nan] * 6), (400, [math.inf] * 6), (None, [1.0] * 6)]
    df = spark.createDataFrame([(i, v, 1) for i, v in vectors], "vec_id long, embedding array<float>, block int")
    rows = top_k_search.quantised(df)
    found = {}
    for r in top_k_search.top_products(rows, rows.filter("vec_id % 20 = 0"), 20).collect():
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    whole = {r.vec_id: r.q + [0] * (6 - len(r.q)) for r in rows.collect()}
    assert set(whole) == {*range(130), *range(200, 230), 300, 320}
    for query in (k for k in whole if k % 20 == 0):
        score = {k: sum(a * b for a, b in zip(whole[query], v)) for k, v in whole.items() if k != query}
        best = sorted(score, key=lambda k: (-score[k], k))[:20]
        assert sorted(found[query]) == [(n + 1, k, score[k]) for n, k in enumerate(best)]
    assert top_k_search.top_products(rows.limit(0), rows.limit(0)).count() == 0
