"""The main text of web pages, by scoring the tree of their elements.

Paragraphs pass points for their length and their commas to the elements that
hold them: in full to the nearest, less to those further out.  An element's
score is its points less the share of its text that lies in links.  The best
element is kept, and of what stands beside it all that scores well enough or
reads like prose.  Menus, headers, footers, sidebars, notices, adverts, forms,
scripts and readers' comments are known by their elements and names, and left
out before.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

from pyspark.sql import DataFrame, SparkSession, functions as F

from macroseries.llm.corpus import add_columns
from macroseries.sources.tables import read_table

ATTRIBUTES = r"""(?:[^>"']++|"[^"]*+"|'[^']*+')*+"""
#: A comment, an element whose content is no markup, a tag, or a declaration.
#: The end of a page ends whatever is open; a quote that never closes ends with its tag.
TOKEN = re.compile(
    rf"""<!--(?:-?>|.*?(?:-->|\Z))|<(script|style|title|textarea|iframe|noframes|xmp)\b{ATTRIBUTES}>.*?(?:</\1\s*>|\Z)"""
    rf"""|<(/?)([a-z][^\s/>]*+)({ATTRIBUTES})(?:>|\Z)|<[a-z!?/][^>]*+(?:>|\Z)""",
    re.S | re.I,
)
NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

#: Elements that begin a new block of text; all others run within a line.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure
footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav noscript ol option p pre search section select
summary svg table tbody td template tfoot th thead tr ul button canvas object""".split())
#: Elements that gather points from the paragraphs in them.
HOLDERS = frozenset("html body article main section div td center".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LISTS = frozenset("ul ol menu dir dl".split())
#: Elements that a new one of the same kind ends, and the elements that keep them open.
ENDED = {"li": ({"li"}, {"ul", "ol", "menu", "dir"}), "body": ({"head"}, {"body"}), "tr": ({"tr"}, {"table"}), "option": ({"option"}, {"select"})}
ENDED |= dict.fromkeys(("dt", "dd"), ({"dt", "dd"}, {"dl"})) | dict.fromkeys(("td", "th"), ({"td", "th"}, {"tr", "table"}))
AROUND_PARAGRAPHS = frozenset("td th caption button object html".split())

#: What is never part of an article.
LEFT_OUT = frozenset("head nav footer aside form noscript template svg button select menu dialog canvas object search".split())
#: Words in the class, id or role of such parts.
NAMED_SO = frozenset("""ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr notice
notification alert popup modal menu nav navbar navigation breadcrumb breadcrumbs sidebar complementary contentinfo footer header masthead
comment comments disqus respond reply replies share sharing social related recommended newsletter subscribe signup login search
toolbar pagination pager""".split())
READERS = frozenset("comment comments disqus respond reply replies".split())
#: First words of names that say what a page has or lacks, not what an element is.
SAYS_WHETHER = frozenset("has no with without is".split())

COMMA = re.compile("[,،、，]")
SHARES = (1, 0.5, 0.25)
MENU_LINKS = 0.8
PROSE_LINKS = 0.3
PROSE_LENGTH = 80
BESIDE = 0.2


def named_words(attributes: str) -> set[str]:
    """The words of an element's class names, id and role."""
    found: set[str] = set()
    for name in " ".join("".join(groups) for groups in NAMES.findall(attributes)).split():
        words = re.findall("[A-Z]?[a-z]+|[A-Z]+", name)
        if words and words[0].lower() not in SAYS_WHETHER:
            found.update(word.lower() for word in words)
    return found


class Page:
    """The elements of a page in order, and its blocks of text."""

    def __init__(self, html: str):
        self.tags, self.parents, self.left_out = ["html"], [0], [False]
        #: (element, text, characters in links)
        self.blocks: list[tuple[int, str, int]] = []
        self.open, self.count = [0], Counter(["html"])
        self.pieces: list[str] = []
        self.linked, self.link = 0, None
        at = 0
        for token in TOKEN.finditer(html):
            self._text(html[at : token.start()])
            at = token.end()
            name = (token[3] or "").lower()
            if name == "a":
                self.link = None if token[2] else self.open[-1]
            elif name == "br":
                self.pieces.append(" ")
            elif name in BLOCKS:
                self._flush()
                self._end({name}, ()) if token[2] else self._start(name, token[4])
        self._text(html[at:])
        self._flush()

    def _text(self, piece: str) -> None:
        if piece:
            piece = unescape(piece)
            self.pieces.append(piece)
            if self.link is not None:
                self.linked += len(" ".join(piece.split()))

    def _flush(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text and not self.left_out[self.open[-1]]:
            self.blocks.append((self.open[-1], text, self.linked))
        self.pieces, self.linked = [], 0

    def _end(self, names: set[str], within) -> None:
        """Ends the innermost open element of these names and all in it."""
        if not any(self.count[name] for name in names):
            return
        for depth in range(len(self.open) - 1, 0, -1):
            tag = self.tags[self.open[depth]]
            if tag in names:
                for element in self.open[depth:]:
                    self.count[self.tags[element]] -= 1
                    if element == self.link:
                        self.link = None
                del self.open[depth:]
                return
            if tag in within:
                return

    def _start(self, name: str, attributes: str) -> None:
        if self.count["p"]:
            self._end({"p"}, AROUND_PARAGRAPHS)
        if name in ENDED:
            self._end(*ENDED[name])
        if name == "hr" or (name in ("html", "body") and self.count[name]):
            return
        if name in ("h1", "main", "article"):  # some sites wrap the whole page in one form
            for element in self.open:
                if self.tags[element] == "form":
                    self.left_out[element] = self.left_out[self.parents[element]]
        words = named_words(attributes) if "=" in attributes else set()
        inside = self.count["article"] > 0
        if name == "article":
            out = inside or bool(words & READERS)  # an article in another is a reader's comment
        elif name in ("body", "main"):
            out = False
        else:
            out = name in LEFT_OUT or (name == "header" and not inside) or bool(words & (NAMED_SO - {"header"} if inside else NAMED_SO))
        parent = self.open[-1]
        self.tags.append(name)
        self.parents.append(parent)
        self.left_out.append(out or self.left_out[parent])
        self.open.append(len(self.tags) - 1)
        self.count[name] += 1


def main_text(html: str | None) -> str:
    """The text of a page's article, one line for each block; empty if the page
    has none."""
    page = Page(html or "")
    size = len(page.tags)
    length, linked, links = [0] * size, [0] * size, [0] * size
    for element, text, in_links in page.blocks:
        length[element] += len(text)
        linked[element] += in_links
        links[element] += in_links > 0
    for element in range(size - 1, 0, -1):
        for sums in (length, linked, links):
            sums[page.parents[element]] += sums[element]
    menu = [page.left_out[0]] * size
    for element in range(1, size):
        mostly_links = links[element] > 1 and linked[element] >= MENU_LINKS * length[element]
        menu[element] = menu[page.parents[element]] or (page.tags[element] in LISTS and mostly_links)
    blocks = [block for block in page.blocks if not menu[block[0]]]

    holder = [0] * size
    for element in range(1, size):
        holder[element] = element if page.tags[element] in HOLDERS else holder[page.parents[element]]
    points = [0.0] * size
    for element, text, _ in blocks:
        worth, at = len(text) / 100 + len(COMMA.findall(text)), holder[element]
        for share in SHARES:
            points[at] += share * worth
            if not at:
                break
            at = holder[page.parents[at]]
    score = [value * (1 - linked[element] / max(length[element], 1)) for element, value in enumerate(points)]
    best = at = max(range(size), key=score.__getitem__)
    while at:  # an article is kept whole
        best, at = at if page.tags[at] == "article" else best, page.parents[at]
    around, at = {0}, page.parents[best]
    while at:
        around.add(at)
        at = page.parents[at]

    def beside(element: int, characters: int, in_links: int) -> bool:
        """Whether something next to the best element belongs to it."""
        if in_links > PROSE_LINKS * characters:
            return False
        return page.tags[element] in HEADINGS or characters >= PROSE_LENGTH and score[element] >= (BESIDE * score[best] if element == holder[element] else 0)

    kept = [best == 0] * size
    for element in range(1, size):
        parent = page.parents[element]
        kept[element] = element == best or kept[parent] or (parent in around and element not in around and beside(element, length[element], linked[element]))
    return "\n".join(text for element, text, in_links in blocks if kept[element] or (element in around and len(text) >= PROSE_LENGTH and in_links <= PROSE_LINKS * len(text)))


def extract_texts(pages: DataFrame, keep: list[str]) -> DataFrame:
    """The ``keep`` columns of ``pages`` with the main ``text`` of each whole
    ``html`` and ``n_chars``, its length.

    Null and empty pages, and those without an article, have an empty text.
    Repeated rows are read each for itself; an empty table gives no rows.
    """

    def compute(pages: list) -> dict:
        texts = [main_text(html) for html in pages]
        return {"text": texts, "n_chars": [len(text) for text in texts]}

    return add_columns(pages.withColumn("text", F.col("html")), compute, {"text": "string", "n_chars": "long"}, keep)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return extract_texts(read_table(spark, root, "pages"), ["page_id", "url"])
