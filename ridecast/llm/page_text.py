"""Main text of web pages: what a page says beside its site's template.

Sites repeat their menus, notices and footers from page to page. So every element
of a page is hashed with all its contents, and Spark counts per site in how many
different pages each hash occurs. Elements that recur are the site's template and
are deleted. What a small site doesn't repeat often enough is recognized by its
tag or its name.

Copies of one article would look like a template too. Pages therefore count as
different only if their longest blocks of text differ, and paragraphs inside an
article are never taken for a template, however often they are quoted.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridecast.llm.page_tree import BLOCK, PROSE, Page, join_blocks, parse_page, subtree_hashes
from ridecast.llm.tables import slices, stage
from ridecast.session import ship_package

FEWEST_PAGES = 5      # that share an element before it can be a template
SHARE = 0.005         # of the site's pages that share it; bounds the templates of a site
PROSE_SHARE = 0.5     # the same for a paragraph by itself

#: Elements that never hold main text.
ASIDE = frozenset("""aside audio button canvas dialog fieldset footer form head iframe input menu nav noscript object script
    select style svg template textarea video""".split())
#: Words in the class, id or role of an element that mark it as no main text.
MARKS = re.compile(r"""(?<![a-z])(ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|disqus|footer|gdpr|menu|modal
    |nav|navbar|navigation|newsletter|notice|pagination|popup|promo|related|share|sharing|sidebar|signup|social|sponsor\w*|subscribe)(?![a-z])
    |(?:^|\s)(?:site-|page-)?header(?:\s|$)""", re.X)


def site_of(url: Column) -> Column:
    """The host in a URL, in lower case; null if there is none."""
    return F.nullif(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))


def _within(page: Page, tags: set[str]) -> list[bool]:
    """For each element, whether it or one above it has one of ``tags``."""
    inside: list[bool] = []
    for element in page.elements:
        inside.append(element.tag in tags or (element.parent >= 0 and inside[element.parent]))
    return inside


def page_elements(text: str) -> tuple[int, list[tuple[int, bool]]]:
    """A number for the page's longest block, and (hash, is prose) of all elements that can be a template."""
    page = parse_page(text)
    hashes, article = subtree_hashes(page), _within(page, {"article", "main"})
    longest = max(join_blocks(page.runs).split("\n"), key=lambda line: (len(line), line))
    found = {}
    for element, code, inside in zip(page.elements, hashes, article, strict=True):
        prose = element.tag in PROSE
        if code and element.tag in BLOCK and element.tag not in ("html", "body", "article", "main") and not (prose and inside):
            found[code] = prose
    return int.from_bytes(blake2b(longest.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "big", signed=True), list(found.items())


def main_text(text: str, template: frozenset[int] | set[int] = frozenset()) -> str:
    """The main text of a page, without the subtrees whose hashes are in ``template``.

    That is what its articles hold or, if it has none, its main element or else the whole page.
    An article inside another is a reader's comment.
    """
    page = parse_page(text)
    hashes = subtree_hashes(page) if template else [0] * len(page.elements)
    heading = [False] * len(page.elements)
    for k in range(len(page.elements) - 1, 0, -1):
        heading[k] = heading[k] or page.elements[k].tag in ("h1", "main")
        heading[page.elements[k].parent] |= heading[k]
    article = _within(page, {"article"})
    body = _within(page, {"article", "main"})
    dropped: list[bool] = []
    for k, element in enumerate(page.elements):
        up, tag = element.parent, element.tag
        drop = up >= 0 and (
            dropped[up]
            or (tag == "article" and article[up])
            or (tag == "header" and not body[up])
            or (tag in ASIDE and not (tag == "form" and heading[k]))
            or (tag not in ("html", "body", "main", "article") and not heading[k] and bool(MARKS.search(element.names)))
            or (hashes[k] in template and tag in BLOCK and not (tag in PROSE and body[k])))
        dropped.append(drop)
    kept = [run for run in page.runs if not dropped[run[0]]]
    for scope in (article, body):
        found = join_blocks([run for run in kept if scope[run[0]]])
        if found:
            return found
    return join_blocks(kept)


def site_templates(pages: DataFrame) -> DataFrame:
    """The hashes of the elements that recur on each site: ``site, template``.

    ``pages`` has ``site`` and ``html``. A template is an array with one entry per element
    shared by ``SHARE`` of the site's pages, so it has at most the elements of 1 / ``SHARE`` pages.
    """
    def list_elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            rows, numbers, codes, prose = [], [], [], []
            for row, text in enumerate(batch.column("html").to_pylist()):
                number, elements = page_elements(text)
                for code, is_prose in [(0, False), *elements]:  # 0 stands for the page itself
                    rows.append(row)
                    numbers.append(number)
                    codes.append(code)
                    prose.append(is_prose)
            yield pa.RecordBatch.from_arrays(
                [batch.column("site").take(pa.array(rows, pa.int64())), pa.array(numbers, pa.int64()), pa.array(codes, pa.int64()), pa.array(prose, pa.bool_())],
                ["site", "page", "element", "prose"])

    elements = pages.where("site IS NOT NULL AND html IS NOT NULL").select("site", "html").mapInArrow(
        list_elements, "site string, page bigint, element bigint, prose boolean")
    counts = stage(elements.groupBy("site", "element").agg(F.countDistinct("page").alias("pages"), F.max("prose").alias("prose"))
                   .where(F.col("pages") >= FEWEST_PAGES), "page-elements")
    sites = counts.where("element = 0").select("site", F.col("pages").alias("all_pages"))
    share = F.when(F.col("prose"), PROSE_SHARE).otherwise(SHARE)
    return (counts.where("element <> 0").join(sites, "site").where(F.col("pages") >= F.col("all_pages") * share)
            .groupBy("site").agg(F.collect_list("element").alias("template")))


def extract_text(pages: DataFrame) -> DataFrame:
    """The main text of every page: ``page_id, url, text, n_chars`` with a row per row of ``pages``.

    Character references are decoded, white space inside a block becomes one space, and blocks
    are joined by line feeds. A null, empty or text-free page gives an empty text. A page whose
    URL is null or names no host belongs to no site; only its tags and names tell the main text.
    Repeated rows are extracted each time.
    """
    ship_package(pages.sparkSession)
    pages = pages.select("page_id", "url", "html", site_of(F.col("url")).alias("site"))
    templates = stage(site_templates(pages), "page-templates")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str | None, frozenset[int]] = {}
        for batch in slices(batches, "html"):
            texts = []
            sites = batch.column("site").to_pylist()
            for row, (site, text) in enumerate(zip(sites, batch.column("html").to_pylist(), strict=True)):
                if site not in known:
                    known = {} if len(known) >= 1000 else known
                    known[site] = frozenset(batch.column("template")[row].as_py() or ())
                texts.append(main_text(text or "", known[site]).encode("utf-8", "replace").decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(np.fromiter(map(len, texts), np.int64, len(texts)))],
                ["page_id", "url", "text", "n_chars"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.join(templates, "site", "left").select("page_id", "url", "html", "site", "template").mapInArrow(
        extract, f"page_id {kind}, url string, text string, n_chars bigint")
