"""Main text of pages: markup rules by example, templates counted per host."""

from __future__ import annotations

from collections import defaultdict

from scrubline.llm.main_text import MIN_PAGES, MIN_PART_PAGES, extract, main_text, parse, site_templates, subtrees

# Invented pages.
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
<nav><ul><li><a href="/a>b">Menu</a></li></ul></nav><!-- <p>no</p> --><div class="ad">Buy</div>
<article><h1>Head &amp; line</h1><p><b>First <i>words</i>
 go&nbsp;on<br>here.<br><p>Second<p>Third &lt;b&gt;<div class="post-comments">Nice!</div><ul><li>one<li>two</ul>
<form>Mail<input></form><aside>Side</aside>tail</article><footer>&copy; x</footer>"""


def test_article_by_example():
    assert extract(PAGE) == "Head & line\n\nFirst words go on here.\n\nSecond\n\nThird <b>\n\none\n\ntwo\n\ntail"


def test_odd_markup():
    assert extract("") == ""
    assert extract("plain < text & more") == "plain < text & more"
    assert extract("<script>never closed <p>x") == ""
    assert extract("</div></p>a<br/>b<p class=ad>c</p><p hidden>d</p>") == "a b"
    assert extract("<div>" * 5000 + "deep") == "deep"
    assert extract("<p>" + "w " * 100_000) == ("w " * 100_000).strip()


def test_templates_are_deleted_per_host(spark):
    page = "<body><div><b>Site</b> of things</div><div>Page {}</div><article>{}</article></body>"
    bare = "<body><div><b>Site</b> of things</div><div>Page {}</div></body>"
    rows = [(i, f"http://a.example/{i}", page.format(i, "Same words"), "x") for i in range(10)]
    rows += [(10, "http://a.example/x", bare.format(10), "x"), (11, "http://b.example/x", bare.format(11), "x")]
    rows += [(12, None, bare.format(12), "x"), (13, "http://a.example/", None, "x"), (14, "no url", "", "x")]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, text string").repartition(3)
    got = {r["page_id"]: r["text"] for r in main_text(df, site_templates(df)).collect()}
    assert got == {i: "Same words" for i in range(10)} | {
        10: "Page 10",
        11: "Site of things\n\nPage 11",
        12: "Site of things\n\nPage 12",
        13: "",
        14: "",
    }
    empty = df.where("false")
    assert main_text(empty, site_templates(empty)).collect() == []


def texts(spark, pages):
    df = spark.createDataFrame([(i, f"http://a.example/{i}", p) for i, p in enumerate(pages)], "page_id long, url string, html string")
    return [r["text"] for r in main_text(df, site_templates(df)).orderBy("page_id").collect()]


def test_wrappers_of_articles_stay(spark):
    page = '<body><div id="page">Site name<div>Same <b>menu</b></div><{0}><p>Own words {1}</p></{0}></div></body>'
    got = texts(spark, [page.format(tag, i) for tag in ("article", "main") for i in range(10)])
    assert got == [f"Own words {i}" for i in range(10)] * 2


def test_blocks_that_a_site_repeats_inside_articles_go(spark):
    page = "<body><article><h2>Results</h2><p>Own words {0}</p>{1}<p>I see.</p><ul><li>yes<li>{0}</ul></article></body>"
    notice = "<div><p>Get our letter</p><b>every</b> week</div>"
    own = "Results\n\nOwn words {0}\n\nI see.\n\nyes\n\n{0}"
    # The threshold is the same on a large host.
    pages = [page.format(i, notice if i < 6 else "") for i in range(100)]
    assert texts(spark, pages) == [own.format(i) for i in range(100)]
    assert "Get our letter" in extract(pages[0])


def test_copies_of_an_article_keep_their_text(spark):
    page = "<body><div>{}</div><article><p>The same long paragraph on every page</p></article></body>"
    assert texts(spark, [page.format(i) for i in range(10)]) == ["The same long paragraph on every page"] * 10


def test_names_count_as_a_whole():
    page = """<div class="content has-sidebar"><div class="no-sidebar"><article><h2 id="related-work">Related</h2>
<section id="search">Search</section><h2 id="how-to-share">Share</h2><div class="site-footer big">x</div></article></div></div>"""
    assert extract(page) == "Related\n\nSearch\n\nShare"


def test_an_article_is_not_dropped_with_its_wrapper():
    for tag in ("article", "main"):
        assert extract(f'<nav>Menu</nav><form><div class="sidebar"><{tag}>Long own text</{tag}></div></form><p>Short</p>').startswith("Long own text")
    assert extract('<div class="sidebar"><main>Own</main></div><p>Longer text</p>') == "Own\n\nLonger text"
    teaser = '<aside><article>Teaser</article></aside>'
    assert extract(f"<article>Own text</article>{teaser}") == extract(f"<div>Own text</div>{teaser}") == "Own text"


def test_articles_keep_paragraphs_that_recur(spark):
    page = "<body><article><p>Own words {0}</p><p>Prices include all taxes and fees.</p></article><div>{0}</div></body>"
    assert texts(spark, [page.format(i) for i in range(20)]) == [f"Own words {i}\n\nPrices include all taxes and fees." for i in range(20)]


def test_same_templates_as_a_plain_count(spark):
    blocks = ["<div>menu <b>one</b></div>", "<section><p>Some rather long notice text</p></section>", "<p>Outside any article, six words</p>", "<ul><li>a<li>b</ul>"]
    pages = [(i, f"http://{'ab'[i % 2]}.example/{i}", f"<body>{''.join(b for j, b in enumerate(blocks) if i % (j + 2))}<div>own {i}</div></body>") for i in range(24)]
    places = defaultdict(set)
    for _, url, page in pages:
        for _, subtree, home in subtrees(parse(page)):
            places[url[7], subtree].add(home)
    want = {i: {s for _, s, _ in subtrees(parse(page)) if len(places[url[7], s]) >= (MIN_PAGES if s % 2 else MIN_PART_PAGES)} for i, url, page in pages}
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    keyed = df.selectExpr("page_id", "xxhash64(page_id, url, html) AS page").join(site_templates(df), "page")
    assert {r["page_id"]: set(r["template"]) for r in keyed.collect()} == {i: t for i, t in want.items() if t}
    assert any(want.values())
