"""The main text of web pages, by tag-path ratios.

Text is gathered in blocks, each with the path of tags from the root to it.
Text that lies in navigation, adverts and the like by its tags is left out at
once. Forms, and elements marked as such by names in ``class``, ``id`` and
``role``, are left out unless they turn out to wrap the page's article or most of
its prose, as layouts often do. For each remaining path, the mean text length and the punctuation of its blocks are added up;
prose scores high on both. Scores are smoothed with those of paths under the
same parent and fused into one; paths above a threshold are content. The
smallest element that holds all content is the article. Where the page names
articles by their tags and these hold nearly all content, only what is in them
counts. Every block in the article is kept, with headings right before it, so
that short lines stay.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from html.parser import HTMLParser

from pyspark.sql import DataFrame

from starmart.llm.texts import annotate

#: Elements that start and end a block of text.
BLOCKS = frozenset("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption
figure footer form h1 h2 h3 h4 h5 h6 head header hr html li main nav ol p pre section summary table tbody td tfoot th
thead title tr ul""".split())
NO_PARAGRAPH = BLOCKS - {"p"}
#: Elements that can hold an article.
HOLDERS = frozenset("article body center div form main section table tbody td".split())
#: Elements by which a page names its article.
NAMED = frozenset(("article", "main"))
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements without content, which are never open.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is never part of an article.
OUTSIDE = frozenset("""aside button canvas dialog footer head header iframe label menu nav noscript object option
script select style svg template textarea title""".split())
#: Words in class, id and role that mark such text, unless it is most of the page's.
NAMES = frozenset("""ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments
complementary consent contentinfo cookie cookies disqus footer gdpr header login masthead menu modal nav navbar
navigation newsletter notice notices notification pager pagination popup privacy promo promotion related replies reply
search share sharing sidebar signup skip social sponsor sponsored subscribe toolbar widget widgets""".split())
#: The share of a page's prose above which a marked element is a wrapper: one whose name says more than the mark
#: ("has-sidebar") or a form, and one whose name is the mark ("sidebar").
LAYOUT, PLAIN = 0.5, 0.9
#: Start tags that end an open element of the second kind, within the third.
CLOSES = {"li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "tr": ("tr td th", "table"),
          "td": ("td th", "tr table"), "th": ("td th", "tr table"), "option": ("option", "select")}
PUNCTUATION = re.compile(r"[.,;:!?。，、！？；：؟،।]")
PARTS = re.compile(r"[^a-z]+")


class Blocks(HTMLParser):
    """Collects blocks of text as (number of the innermost block element, pieces of text).

    Each piece comes with the id of the innermost marked element around it, or 0. Elements and
    paths are kept as trees, by the number of their parent, so deep nesting costs no more than long
    pages; an element holds the blocks found between its start and its end.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.found: list[tuple[int, list[tuple[int, str]]]] = []
        self.open: list[tuple[str, int, bool, int, int]] = []  # tag, id, outside the article, innermost marked and block element
        self.opened: Counter[str] = Counter()
        self.text: list[tuple[int, str]] = []
        self.marked: dict[int, tuple[int, float]] = {}  # the marked element around it, share that makes it a wrapper
        self.named: dict[int, tuple[str, int]] = {}  # tag and innermost marked element of articles
        self.blocks: dict[int, tuple[int, int, int]] = {0: (0, 0, 0)}  # the block element around it, path, first block
        self.ends: dict[int, int] = {}
        self.paths: dict[tuple[int, str], int] = {}
        self.tags: list[tuple[int, str, bool]] = [(0, "", False)]  # for each path: the one above, last tag, in an article
        self.count = 0

    def flush(self) -> None:
        pieces, self.text = self.text, []
        if any(not text.isspace() for _, text in pieces):
            self.found.append((self.open[-1][4] if self.open else 0, pieces))

    def span(self, element: int) -> tuple[int, int]:
        """The first block in an element and the first after it."""
        return self.blocks[element][2], self.ends.get(element, len(self.found))

    def path(self, above: int, tag: str) -> int:
        if (above, tag) not in self.paths:
            self.paths[above, tag] = len(self.tags)
            self.tags.append((above, tag, tag in NAMED or self.tags[above][2]))
        return self.paths[above, tag]

    def close_to(self, tags: tuple[str, ...] | list[str], within: frozenset[str] | list[str] = frozenset()) -> None:
        """Close the innermost open element that is one of ``tags``, unless one of ``within`` lies inside it."""
        if not any(self.opened[tag] for tag in tags):
            return
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k][0] in tags:
                closed = self.open[k:]
                if any(t in BLOCKS for t, *_ in closed):
                    self.flush()
                for tag, i, *_ in closed:
                    self.opened[tag] -= 1
                    if tag in BLOCKS:
                        self.ends[i] = len(self.found)
                del self.open[k:]
                return
            if self.open[k][0] in within:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.flush()
            self.close_to(("p",), NO_PARAGRAPH)
            if tag in CLOSES:
                tags, within = CLOSES[tag]
                self.close_to(tags.split(), within.split())
        elif tag == "br":
            self.text.append((0, " "))
        if tag in EMPTY:
            return
        outside = tag in OUTSIDE or bool(self.open) and self.open[-1][2]
        mark = self.open[-1][3] if self.open else 0
        self.count += 1
        if tag in NAMED:
            self.named[self.count] = (tag, mark)
        elif not outside and tag not in ("html", "body"):
            share = LAYOUT if tag == "form" else 0.0
            for name, value in attrs:
                if name in ("class", "id", "role") and value and not NAMES.isdisjoint(PARTS.split(value.lower())):
                    words = [set(PARTS.split(word)) - {""} for word in value.lower().split()]
                    share = max(share, PLAIN if any(word and word <= NAMES for word in words) else LAYOUT)
                outside = outside or name == "hidden" or (name == "aria-hidden" and value == "true")
            if share:
                self.marked[self.count] = (mark, share)
                mark = self.count
        block = self.open[-1][4] if self.open else 0
        if tag in BLOCKS:
            self.blocks[self.count] = (block, self.path(self.blocks[block][1], tag), len(self.found))
            block = self.count
        self.open.append((tag, self.count, outside, mark, block))
        self.opened[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        self.close_to((tag,), frozenset() if tag in BLOCKS else BLOCKS)

    def handle_data(self, data: str) -> None:
        if not self.open or not self.open[-1][2]:
            self.text.append((self.open[-1][3] if self.open else 0, data))


def wrappers(page: Blocks) -> set[int]:
    """The marked elements whose text counts, as they hold the page's article or most of its prose; and 0."""
    if not page.marked:
        return {0}
    prose: dict[int, float] = defaultdict(float)  # by the innermost marked element
    before = [0.0]  # that of all blocks up to each
    for _, pieces in page.found:
        before.append(before[-1])
        for mark, text in pieces:
            weight = len(text.strip()) * (1 + len(PUNCTUATION.findall(text)))
            prose[mark] += weight
            before[-1] += weight
    spans = {i: page.span(i) for i in page.named}
    articles = {i: before[end] - before[start] for i, (start, end) in spans.items() if start < end}
    # An article in a teaser or a comment has less prose than what is in no marked element.
    longest = max(articles, key=articles.__getitem__, default=0)
    around = set()
    for i, weight in articles.items():
        tag, mark = page.named[i]
        if tag == "main" or i == longest and weight >= prose[0]:
            while mark and mark not in around:
                around.add(mark)
                mark = page.marked[mark][0]
    total = sum(prose.values())
    holding = set()
    for mark in sorted(page.marked, reverse=True):  # inner ones first
        outer, share = page.marked[mark]
        if mark in around or prose[mark] > share * total:
            holding.add(mark)
            prose[outer] += prose[mark]
    counted = {0}
    for mark in sorted(holding):
        if page.marked[mark][0] in counted:
            counted.add(mark)
    return counted


def path_scores(blocks: list[tuple[int, int, str]], above: list[int]) -> dict[int, float]:
    """For each path: text length and punctuation a block, smoothed over the paths of one parent, and fused."""
    sums: dict[tuple[str, int], list[float]] = defaultdict(lambda: [0.0, 0.0, 0.0])
    for _, path, text in blocks:
        for key, weight in ((("at", path), 1.0), (("near", above[path]), 0.5)):
            total = sums[key]
            total[0] += weight
            total[1] += weight * len(text)
            total[2] += weight * len(PUNCTUATION.findall(text))
    scores = {}
    for path in {path for _, path, _ in blocks}:
        n, length, marks = (a + b for a, b in zip(sums["at", path], sums["near", above[path]], strict=True))
        scores[path] = (length / n) * (1 + marks / n)
    return scores


def main_text(html: str | None, share: float = 0.9, threshold: float = 0.3) -> str:
    """The article's blocks, one a line; empty for NULL, empty and textless pages.

    Paths with at least ``threshold`` of the mean score (weighted by text) are
    content. Elements that are named as articles decide what the article is if
    they hold at least ``share`` of its text.
    """
    page = Blocks()
    page.feed(html or "")
    page.close()
    page.flush()
    counted = wrappers(page)
    texts = [" ".join("".join(text for mark, text in pieces if mark in counted).split()) for _, pieces in page.found]
    blocks = [(k, page.blocks[element][1], text) for k, ((element, _), text) in enumerate(zip(page.found, texts, strict=True)) if text]
    if not blocks:
        return ""
    scores = path_scores(blocks, [above for above, *_ in page.tags])
    mean = sum(scores[path] * len(text) for _, path, text in blocks) / sum(len(text) for *_, text in blocks)
    content = [(k, path, len(text)) for k, path, text in blocks if scores[path] >= threshold * mean]
    named = [block for block in content if page.tags[block[1]][2]]
    if sum(n for *_, n in named) >= share * sum(n for *_, n in content):
        content = named
    start, end, holders = 0, len(page.found), []
    element = page.found[content[0][0]][0]
    while element:  # from the first block of content outwards
        first, after = page.span(element)
        above, path, _ = page.blocks[element]
        if first <= content[0][0] and content[-1][0] < after and page.tags[path][1] in HOLDERS:
            holders.append((page.tags[path][1] in NAMED, element))
        element = above
    if holders:
        start, end = page.span(max(holders)[1])
    inside = [at for at, (k, *_) in enumerate(blocks) if start <= k < end]
    first = inside[0]
    while first and page.tags[blocks[first - 1][1]][1] in HEADINGS:
        first -= 1
    return "\n".join(text for *_, text in blocks[first:inside[0]] + [blocks[at] for at in inside])


def extract_text(pages: DataFrame, html: str = "html", keep: list[str] | None = None) -> DataFrame:
    """The main ``text`` of every page and its length ``n_chars`` in code points.

    ``keep`` names the columns to carry over (default: all but the HTML); new
    columns replace columns of the same name.
    """
    def work(values):
        texts = [main_text(v) for v in values]
        return {"text": texts, "n_chars": [len(t) for t in texts]}

    return annotate(pages, html, "text string, n_chars long", lambda: work,
                    [c for c in pages.columns if c != html] if keep is None else keep)
