"""HTML pages as trees of elements with their runs of text.

The parser is forgiving, as browsers are: it closes paragraphs, list items and
table cells that are left open, ignores end tags without a start, and reads a
truncated page up to its end. It takes time in proportion to the page.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field
from hashlib import blake2b

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^"'>]++|"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))*+)>?|<[!?/][^>]*+>?""", re.S)
NAMES = re.compile(r"""(?<![\w-])(class|id|role)\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s"'>]++))""", re.I)
RAW = {name: re.compile(rf"</{name}(?=[\s/>]|\Z)", re.I) for name in ("script", "style", "title", "textarea", "noscript", "iframe", "xmp")}

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 pre blockquote li dt dd td th caption figcaption".split())
BLOCK = PROSE | frozenset("""address article aside body center details dialog dir div dl fieldset figure footer form frameset
    head header hr html legend main menu nav ol optgroup option section select summary table tbody tfoot thead tr ul""".split())
#: An open element of the first kind ends where one of the second kind starts, unless one of the third kind was opened since.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}), "th": ({"td", "th"}, {"table"}), "tr": ({"tr"}, {"table"}),
    "option": ({"option"}, {"select"}),
}
DEEPEST = 400


@dataclass
class Element:
    tag: str
    names: str
    parent: int
    content: list[str] = field(default_factory=list)


@dataclass
class Page:
    """Elements in the order of their start tags, the first being the page, and runs of (element, block, text)."""

    elements: list[Element]
    runs: list[tuple[int, int, str]]


def _names(attributes: str) -> str:
    """The class, id and role values of a start tag."""
    return " ".join(a or b or c for _, a, b, c in NAMES.findall(attributes)).lower() if "=" in attributes else ""


def parse_page(text: str) -> Page:
    """Parse a page. Text in different blocks gets different block numbers; a line break counts as a space."""
    elements, runs, path = [Element("", "", -1)], [], [0]
    block = at = 0

    def close(depth: int) -> None:
        nonlocal block
        block += any(elements[k].tag in BLOCK for k in path[depth:])
        del path[depth:]

    def find(tags: set[str], stops: set[str] | frozenset[str]) -> int:
        """Depth of the innermost open element with one of ``tags``, 0 if a stop is nearer or there is none."""
        for depth in range(len(path) - 1, 0, -1):
            tag = elements[path[depth]].tag
            if tag in tags:
                return depth
            if tag in stops:
                break
        return 0

    while True:
        found = TAG.search(text, at)
        run = text[at:found.start() if found else len(text)]
        if run:
            runs.append((path[-1], block, html.unescape(run) if "&" in run else run))
        if not found:
            return Page(elements, runs)
        at = found.end()
        tag = (found[2] or "").lower()
        if not tag:
            continue
        if found[1]:
            depth = find({tag}, frozenset() if tag in BLOCK else BLOCK)
            if depth:
                close(depth)
            continue
        if tag in BLOCK:
            depth = find({"p"}, BLOCK)
            if depth:
                close(depth)
            if tag in ENDS:
                depth = find(*ENDS[tag])
                if depth:
                    close(depth)
            block += 1
        if tag in VOID:
            if tag == "br":
                runs.append((path[-1], block, " "))
        elif tag in RAW:
            end = RAW[tag].search(text, at)
            at = end.start() if end else len(text)
        elif len(path) < DEEPEST:
            elements.append(Element(tag, _names(found[3]), path[-1]))
            path.append(len(elements) - 1)


def join_blocks(runs: list[tuple[int, int, str]]) -> str:
    """The text of ``runs``: one line per block, with single spaces."""
    blocks: dict[int, list[str]] = {}
    for _, block, text in runs:
        blocks.setdefault(block, []).append(text)
    lines = (" ".join("".join(texts).split()) for texts in blocks.values())
    return "\n".join(line for line in lines if line)


def subtree_hashes(page: Page) -> list[int]:
    """A 64-bit hash per element over the tags and texts below it; 0 for elements without text."""
    elements = page.elements
    for element in elements:
        element.content = []
    for of, _, text in page.runs:
        if not text.isspace():
            elements[of].content.append(" ".join(text.split()))
    hashes = [0] * len(elements)
    for k in range(len(elements) - 1, -1, -1):
        element = elements[k]
        if element.content:
            code = blake2b("\0".join([element.tag, *element.content]).encode("utf-8", "surrogatepass"), digest_size=8)
            hashes[k] = int.from_bytes(code.digest(), "big", signed=True) or 1
            if k:
                elements[element.parent].content.append(code.hexdigest())
    return hashes
