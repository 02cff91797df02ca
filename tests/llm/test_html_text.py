"""Main texts of pages made up for the test, and of the corpus by its known markup."""

import html
import re

from termlens.llm.html_text import corpus_page_texts, extracted_pages, main_text

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
<header><h1>Site</h1></header><nav><ul><li>Menu</ul></nav><div class="ad">Buy</div><div id="cookie-notice">Accept</div>
<article><header><h1>Head&amp;line</h1></header><p>One <b>bo</b>ld<br>word<p>Two &lt;3 &eacute;
 <ul><li>a<li>b</ul><form>Mail <input></form><aside>See also</aside><section class="comments"><p>First!</p></section></article>
<!-- end --><footer>&copy; me</footer></body></html>"""


def test_main_text():
    assert main_text(PAGE) == "Head&line One bold word Two <3 é a b"
    assert main_text("") == "" and main_text("<div>no <i>art</i>icle</div> here <nav>menu") == "no article here"
    assert main_text("<p>deep" + "<div>" * 3000 + "er") == "deep er"


def test_template_subtrees_go(spark):
    body = lambda i: f"<div><p>Story {i}</p></div><div>Read our <b>terms</b></div><p>Same words</p>"
    rows = [(i, f"http://a.example/{i}", body(i), "x") for i in range(6)] + [(9, "http://b.example/", body(9), "x"), (7, None, body(7), "x")]
    rows += [(8, "http://b.example/", body(8), "x")] * 9 + [(None, "http://a.example/", None, "x"), (5, "not a url", "", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = sorted(((r.page_id, r.text) for r in extracted_pages(pages).collect()), key=str)
    whole = lambda i: (i, f"Story {i} Read our terms Same words")
    expected = [(i, f"Story {i} Same words") for i in range(6)] + [whole(9), whole(7)] + [whole(8)] * 9 + [(None, ""), (5, "")]
    assert found == sorted(expected, key=str)
    assert extracted_pages(pages.limit(0)).count() == 0


def test_articles_under_many_addresses_stay(spark):
    terms = "<div>Read our terms</div>"
    copied = f"<body><div><p>One long story</p></div><script>var session = {{}};</script>{terms}</body>"
    rows = [(i, f"http://a.example/story?session={i}", copied.format(i)) for i in range(8)]
    rows += [(10 + i, f"http://a.example/{i}", f"<body><p>Other {i}</p>{terms}</body>") for i in range(6)]
    # Parts that several articles share belong to each of them.
    shared = "<ul><li>Same list</li></ul><table><tr><td>Same table</td></tr></table>"
    rows += [(20 + i, f"http://a.example/marked/{i}", f"<main><article><p>Text {i}</p>{shared}</article>{terms}</main>") for i in range(6)]
    rows += [(30 + i, f"http://a.example/main/{i}", f"<main><p>Main {i}</p>{shared}</main>{terms}") for i in range(6)]
    found = {r.page_id: r.text for r in extracted_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {
        **{i: "One long story" for i in range(8)}, **{10 + i: f"Other {i}" for i in range(6)},
        **{20 + i: f"Text {i} Same list Same table" for i in range(6)}, **{30 + i: f"Main {i} Same list Same table" for i in range(6)},
    }


def test_pages_of_the_corpus(spark, data_root):
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{data_root}/sf0.01/pages.parquet").collect()}
    for row in corpus_page_texts(spark, f"{data_root}/sf0.01").collect():
        article = re.search(r"<article>(.*)</article>", pages[row.page_id] or "<article></article>", re.DOTALL)[1]
        text = re.sub(r"</?b>", "", article)
        assert row.text == " ".join(html.unescape(re.sub(r"<[^>]*>", " ", text)).split())
        assert row.n_chars == len(row.text)
