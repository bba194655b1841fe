"""A small document tree of a web page, with the features that tell article from surroundings."""

from __future__ import annotations

import math
import re
from html.parser import HTMLParser

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose text is never shown, among them the descriptions inside drawings and formulas.
HIDDEN = frozenset("head script style template noscript title iframe desc metadata annotation annotation-xml".split())
#: Elements that can stand in a head; any other ends it, as its end tag may be left out.
_IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
#: Elements that every page has, written or not.  They stand for the page itself.
WHOLE_PAGE = frozenset(("html", "body"))
#: Elements that begin and end a block of text.
BLOCKS = frozenset("address article aside blockquote body button caption center dd details dialog div dl dt fieldset "
                   "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p "
                   "pre section select summary table tbody td tfoot th thead tr ul".split())
#: A start tag ends an open element of these kinds, unless one of the second set lies between.
_TABLE = frozenset(("table",))
ENDS = {"li": (frozenset(("li",)), frozenset(("ul", "ol", "menu"))), "dt": (frozenset(("dt", "dd")), frozenset(("dl",))),
        "dd": (frozenset(("dt", "dd")), frozenset(("dl",))), "tr": (frozenset(("tr",)), _TABLE),
        "td": (frozenset(("td", "th")), _TABLE), "th": (frozenset(("td", "th")), _TABLE),
        "option": (frozenset(("option",)), frozenset(("select",)))}
_PARAGRAPH = (frozenset(("p",)), frozenset(("td", "th", "table", "button", "caption")))

#: Elements that hold the running text of an article.
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl blockquote pre table figure b i em strong a span br math".split())

#: Parts of a text, a list or a table, which belong where the whole belongs unless their attributes say something else.
PARTS = frozenset("li dt dd tr td th tbody thead tfoot a b i em strong span small code u sub sup mark br caption".split())

TAG_GROUPS = ["nav menu", "header", "footer", "aside", "form input button select textarea label fieldset", "article main",
              "section", "h1", "h2 h3 h4 h5 h6", "p", "ul ol li dl dt dd", "div", "a", "table tbody thead tr td th",
              "blockquote pre figure figcaption", "b i em strong span small code u sub sup mark"]
_GROUP = {tag: i for i, tags in enumerate(TAG_GROUPS) for tag in tags.split()}

#: Beginnings of words in class, id and role, by what they say about an element.
ATTRIBUTE_GROUPS = ["nav menu breadcrumb tabs pager pagination toc skip", "header masthead topbar logo branding",
                    "footer copyright colophon legal", "side aside related widget recommend popular trending rail more",
                    "notice cookie consent banner alert gdpr popup modal overlay toast warning message",
                    "ad ads adv advert advertisement sponsor sponsored promo outbrain taboola dfp",
                    "comment comments reply replies disqus discussion respond feedback",
                    "form search newsletter login signup subscribe subscription contact register",
                    "share social follow tags byline meta author date",
                    "article content post entry story main body text prose page-content"]
_TOKENS = {token: i for i, tokens in enumerate(ATTRIBUTE_GROUPS) for token in tokens.split()}
_SPLIT = re.compile(r"[^a-z]+|(?<=[a-z])(?=[A-Z])")
N_TAGS, N_ATTRIBUTES = len(TAG_GROUPS), len(ATTRIBUTE_GROUPS)
#: What TRAINING_MARK holds is read as a label in made training pages only.
TRAINING_MARK = "data-part"


class Page(HTMLParser):
    """Elements in page order (a parent comes before its children) and the pieces of text between tags."""

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.attributes, self.marks = ["#page"], [-1], [0], [None]
        self.pieces: list[tuple[int, int, str]] = []  # element, block, text
        self.stack, self.block, self.hidden = [0], 0, 0
        self.open: dict[str, list[int]] = {}  # places in the stack of the open elements of each tag
        self.feed(html)
        self.close()

    def _innermost(self, kinds: frozenset[str]) -> int:
        """Place in the stack of the innermost open element of these kinds, or 0."""
        return max((self.open[tag][-1] for tag in kinds if self.open.get(tag)), default=0)

    def _end(self, kinds: frozenset[str], bounds: frozenset[str]) -> None:
        place = self._innermost(kinds)
        if place > self._innermost(bounds):
            self._close_from(place)

    def _close_from(self, i: int) -> None:
        for element in self.stack[i:]:
            self.hidden -= self.tags[element] in HIDDEN
            self.open[self.tags[element]].pop()
        del self.stack[i:]

    def _end_head(self) -> None:
        if self.tags[self.stack[-1]] == "head":
            self._close_from(len(self.stack) - 1)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in _IN_HEAD:
            self._end_head()
        if tag in BLOCKS:
            self._end(*_PARAGRAPH)
            self.block += 1
        if tag in ENDS:
            self._end(*ENDS[tag])
        if tag in VOID:
            if tag == "br" and not self.hidden:
                self.pieces.append((self.stack[-1], self.block, " "))
            return
        groups, mark = 0, None
        for name, value in attrs:
            if value and name in ("class", "id", "role", "aria-label"):
                for token in _SPLIT.split(value.lower()):
                    if token in _TOKENS:
                        groups |= 1 << _TOKENS[token]
            elif name == TRAINING_MARK:
                mark = value
        if tag in WHOLE_PAGE:
            self.attributes[0] |= groups
            self.marks[0] = mark or self.marks[0]
            return
        self.open.setdefault(tag, []).append(len(self.stack))
        self.stack.append(len(self.tags))
        self.parents.append(self.stack[-2])
        self.tags.append(tag)
        self.attributes.append(groups)
        self.marks.append(mark)
        self.hidden += tag in HIDDEN

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # as browsers do, the slash is ignored

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.block += 1
        if self.open.get(tag):
            self._close_from(self.open[tag][-1])

    def handle_data(self, data: str) -> None:
        if self.hidden and not data.isspace():
            self._end_head()
        if not self.hidden:
            self.pieces.append((self.stack[-1], self.block, data))

    def features(self) -> list[list[float]]:
        """One row per element: its tag and attributes, those around it, and the density and place of its text."""
        n = len(self.tags)
        own, linked, blocks = [0] * n, [0] * n, [0] * n
        children, depth, order = [0] * n, [0] * n, [0] * n
        above = [0] * n
        is_link = [t == "a" for t in self.tags]
        last = -1
        for element, block, text in self.pieces:
            size = len(text.strip())
            own[element] += size
            if is_link[element]:
                linked[element] += size
            if size and block != last:
                blocks[element] += 1
                last = block
        for i in range(1, n):
            p = self.parents[i]
            depth[i] = depth[p] + 1
            order[i] = children[p]
            children[p] += 1
            above[i] = above[p] | self.attributes[p] | (1 << (N_ATTRIBUTES + _GROUP.get(self.tags[p], N_TAGS)))
        total, tags = own[:], [1] * n
        flowing, largest = own[:], [0] * n  # text in the element's own paragraphs and headings, and in its largest part
        for i in range(n - 1, 0, -1):
            p = self.parents[i]
            total[p] += total[i]
            largest[p] = max(largest[p], total[i])
            if self.tags[i] in PROSE and not self.attributes[i]:
                flowing[p] += total[i]
            linked[p] += linked[i]
            blocks[p] += blocks[i]
            tags[p] += tags[i]
        page = total[0] + 1
        rows = []
        for i in range(n):
            p = max(self.parents[i], 0)
            row = [0.0] * (N_TAGS + 2 * N_ATTRIBUTES + 6)
            group = _GROUP.get(self.tags[i])
            if group is not None:
                row[group] = 1.0
            for k in range(N_ATTRIBUTES):
                row[N_TAGS + k] = float(self.attributes[i] >> k & 1)
                row[N_TAGS + N_ATTRIBUTES + k] = float(above[i] >> k & 1)
            for k in range(6):  # inside navigation, header, footer, aside, form, article
                row[N_TAGS + 2 * N_ATTRIBUTES + k] = float(above[i] >> (N_ATTRIBUTES + k) & 1)
            size = total[i]
            rows.append(row + [flowing[i] / (size + 1), largest[i] / (size + 1), flowing[p] / (total[p] + 1), depth[i], math.log1p(size), math.log1p(own[i]), linked[i] / (size + 1), tags[i] / (size + 1),
                               size / (blocks[i] + 1), size / page, size / (total[p] + 1), children[i],
                               order[i] / (children[p] + 1), children[p]])
        return rows

    def follows(self) -> list[bool]:
        """Which elements are mere parts of their parent."""
        return [tag in PARTS and not groups for tag, groups in zip(self.tags, self.attributes)]

    def text(self, kept: list[bool]) -> str:
        """Blocks of the kept elements, one line each, with white space inside a block as single spaces."""
        lines: list[str] = []
        parts: list[str] = []
        last = None
        for element, block, text in self.pieces:
            if block != last:
                lines.append("".join(parts))
                parts, last = [], block
            if kept[element]:
                parts.append(text)
        lines.append("".join(parts))
        return "\n".join(line for line in (" ".join(x.split()) for x in lines) if line)
