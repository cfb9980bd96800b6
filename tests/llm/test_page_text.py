"""Main text of small made-up pages and sites."""

from ridecast.llm.page_text import extract_text, main_text, site_of
from pyspark.sql import functions as F


def test_parts_that_are_no_main_text():
    page = """<!DOCTYPE html><html><head><title>no</title><style>p{}</style></head><body class="has-sidebar"><header><h1>Site</h1></header>
      <nav><a>no</a></nav><div class="cookie-notice">no</div><div id="ad_7">no</div><article class="shared-post"><header><h1>A &amp;amp; B&nbsp; c</h1></header>
      <p>one <b>two</b>\n three<br>four<p>five<!-- no <p> --><script>var t = "</p>no";</script><ul><li>six<li>seven</ul><form>no<input value=">"></form>
      <div>eight<div>nine</div>ten</div><section class=comments><article>no</article></section><footer>no</footer></article><aside>no</aside></body></html>"""
    assert main_text(page) == "A &amp; B c\none two three four\nfive\nsix\nseven\neight\nnine\nten"


def test_pages_without_article():
    assert main_text("<form id=page><h1>Head</h1><div class='post'>text</div><div class='related'>no</div></form>") == "Head\ntext"
    assert main_text("<div id=menu>no</div><main><p>yes</main>outside") == "yes"
    assert main_text("plain &lt;text&gt;") == "plain <text>"
    assert main_text("") == main_text("<p> </p>") == main_text("<!-- open") == main_text('<a href="') == ""


def test_broken_pages_take_linear_time():
    for odd in ('<a "', "<", "<div>", "<b>x<li>", "<!--", "&", "<p><b>x", "</b>", "<i><b></i>"):
        main_text(odd * 50_000)


def test_site_templates_are_removed(spark):
    def page(k):
        return f"<html><body><div><p>Made by a shop</p><span>{k % 2}</span></div><div><h2>Story {k}</h2><p>{'word ' * (k + 5)}</p>{'<p>Short.</p>' * (k % 3 == 1)}<div>{k}</div></div><p>All rights</p></body></html>"

    pages = [(k, "http://Shop.example/%d" % k, page(k)) for k in range(20)]
    copy = "<body><div><h2>Copied story</h2><p>" + "many words " * 30 + "</p></div></body>"
    pages += [(100 + k, f"https://user@copies.example:80/{k}", copy) for k in range(20)]
    pages += [(200, "http://small.example/", page(3)), (201, None, page(3)), (202, "not a url", None), (203, "http://shop.example", ""), (0, pages[0][1], pages[0][2])]
    rows = extract_text(spark.createDataFrame([(*p, "clash") for p in pages], "page_id long, url string, html string, site string").repartition(4)).collect()
    assert len(rows) == len(pages) and all(row.n_chars == len(row.text) for row in rows)
    found = {row.page_id: row.text for row in rows}
    assert found[7] == "Story 7\n" + " ".join(["word"] * 12) + "\nShort.\n7"
    assert found[105] == "Copied story\n" + " ".join(["many words"] * 30)
    assert found[200] == found[201] == "Made by a shop\n1\nStory 3\n" + " ".join(["word"] * 8) + "\n3\nAll rights"
    assert found[202] == found[203] == ""


def test_passages_quoted_by_many_articles_stay(spark):
    pages = [(k, f"http://news.example/{k}", f"<article><p>{'x ' * (40 + k)}</p><p>The same quotation</p><div>Join our list</div></article>") for k in range(12)]
    for row in extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect():
        assert row.text.endswith("x\nThe same quotation")
    assert extract_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_site_names(spark):
    urls = {"HTTP://A.b/c?d": "a.b", "https://u:p@x.y:8080": "x.y", "http:///path": None, "mailto:a@b": None, None: None}
    rows = spark.createDataFrame([(u,) for u in urls], "url string").select("url", site_of(F.col("url"))).collect()
    assert dict(map(tuple, rows)) == urls
