"""Made web pages with known article parts, to train the page-text classifier on.

Pages vary in layout, in how far tags and attributes tell what a part is, and in
the length of everything.  Each part carries a mark: article or surroundings.
"""

from __future__ import annotations

import random

from chainlens.llm.dom import TRAINING_MARK

_SYLLABLES = "ba con der el fi ga hor in ka lo men nu or pre qui ra sto ti un ver".split()

#: Kinds of surroundings: their own tags, and words for class or id.
SURROUNDINGS = {
    "menu": (["nav", "div", "ul"], ["nav", "menu", "main-menu", "breadcrumb", "navbar"]),
    "header": (["header", "div"], ["header", "masthead", "site-header", "top-bar", "logo"]),
    "footer": (["footer", "div"], ["footer", "site-footer", "copyright", "legal"]),
    "sidebar": (["aside", "div", "section"], ["sidebar", "related", "widget", "popular", "recommended more"]),
    "notice": (["div", "section", "p", "aside"], ["cookie-notice", "notice", "alert banner", "consent", "message"]),
    "advert": (["div", "aside", "p", "section"], ["ad", "ads", "advert", "sponsored", "promo"]),
    "form": (["form", "div"], ["search-form", "newsletter", "login", "subscribe", "contact"]),
    "comments": (["section", "div", "ol"], ["comments", "comment-list", "replies", "discussion"]),
}


class _Maker:
    def __init__(self, seed: int) -> None:
        self.rng = random.Random(seed)

    def words(self, low: int, high: int) -> str:
        r = self.rng
        n = int(low * (high / low) ** r.random())
        return " ".join("".join(r.choices(_SYLLABLES, k=r.randint(1, 4))) for _ in range(n)).capitalize() + r.choice(".. ?!")

    def links(self, n: int) -> str:
        r = self.rng
        items = [f'<a href="/x">{self.words(1, 4)}</a>' for _ in range(n)]
        return "<ul>" + "".join(f"<li>{i}</li>" for i in items) + "</ul>" if r.random() < 0.7 else " | ".join(items)

    def surroundings(self, kind: str) -> str:
        r = self.rng
        tags, names = SURROUNDINGS[kind]
        tag = r.choice(tags)
        named = tag not in ("nav", "header", "footer", "aside", "form") or r.random() < 0.4
        name = f' {r.choice(["class", "id"])}="{r.choice(names)}"' if named else ""
        if kind == "menu":
            inner = self.links(r.randint(3, 12))
        elif kind == "header":
            inner = r.choice([self.words(1, 5), f"<h1>{self.words(1, 5)}</h1>", ""]) + self.links(r.randint(1, 5))
        elif kind == "footer":
            inner = "&copy; " + self.words(2, 30) + r.choice(["", self.links(r.randint(1, 8))])
        elif kind == "form":
            inner = f"<label>{self.words(1, 4)}</label><input><button>{self.words(1, 2)}</button>"
        elif kind == "comments":
            inner = f"<h3>{self.words(1, 3)}</h3>" + "".join(
                f"<{t}><b>{self.words(1, 2)}</b><p>{self.words(3, 80)}</p></{t}>" for t in ["li" if tag == "ol" else "div"]
                for _ in range(r.randint(1, 6)))
        elif kind == "sidebar":
            inner = f"<h3>{self.words(1, 4)}</h3>" + r.choice([self.links(r.randint(2, 8)), f"<p>{self.words(5, 40)}</p>"])
        else:
            inner = self.words(3, 60) + r.choice(["", f' <a href="/y">{self.words(1, 3)}</a>', f"<br>{self.words(3, 20)}"])
        return f'<{tag}{name} {TRAINING_MARK}="0">{inner}</{tag}>'

    def article(self) -> str:
        """What stands in an article, without an element around it."""
        r = self.rng
        parts = [f"<h1>{self.words(2, 14)}</h1>"] if r.random() < 0.85 else []
        loose = r.random() < 0.15  # text that stands in no paragraph
        for _ in range(r.randint(1, 14) if r.random() < 0.75 else 1):
            text, kind = self.words(1, 250), r.random()
            if loose and kind < 0.4:
                parts.append(text + r.choice(["", "<br>", "<br><br>"]))
            elif kind < 0.72:
                end = r.choice(["</p>", "</p>", "</p>", ""])
                link = f' <a href="/z">{self.words(1, 4)}</a> ' if r.random() < 0.2 else ""
                parts.append(f"<p>{r.choice(['', '', '<b>', '<em>'])}{text}{link}{r.choice(['', '', '<br>'])}{end}")
            elif kind < 0.8:
                parts.append(f"<h2>{self.words(1, 10)}</h2>")
            elif kind < 0.87:
                item = r.choice(["{}", "{}", '<a href="/w">{}</a>', '<a href="/w">{}</a>, see there'])
                parts.append("<ul>" + "".join(f"<li>{item.format(self.words(2, 25))}</li>" for _ in range(r.randint(1, 6))) + "</ul>")
            elif kind < 0.92:
                parts.append(f"<blockquote><p>{self.words(5, 60)}</p></blockquote>")
            elif kind < 0.95:
                parts.append("<table>" + "".join(f"<tr><td>{self.words(1, 5)}</td><td>{self.words(1, 5)}</td></tr>"
                                                 for _ in range(r.randint(1, 5))) + "</table>")
            else:
                parts.append(f"<div>{text}</div>")
            if r.random() < 0.05:
                parts.append(self.surroundings(r.choice(["advert", "notice", "form", "sidebar", "menu"])))
        if r.random() < 0.15:
            parts.append(self.surroundings("comments"))
        return "".join(parts)

    def container(self, article: str) -> str:
        """The article in an element of its own, which mostly says what it is."""
        r = self.rng
        tag = r.choice(["article", "article", "main", "div", "section", "div"])
        names = ["content", "article-body", "post", "entry-content", "story", "main-text"]
        named = r.random() < (0.7 if tag in ("div", "section") else 0.3)
        name = f' class="{r.choice(names)}"' if named else ""
        return f'<{tag}{name} {TRAINING_MARK}="1">{article}</{tag}>'

    def page(self) -> str:
        r = self.rng
        if r.random() < 0.04:  # nothing but text, with or without paragraphs
            text = "\n".join(self.words(1, 250) for _ in range(r.randint(1, 5)))
            return f'<body {TRAINING_MARK}="1">{text}'
        busy = r.random() < 0.85
        before = [k for k in ("notice", "header", "menu", "advert", "form") if busy and r.random() < 0.5]
        after = [k for k in ("sidebar", "comments", "advert", "form", "notice") if busy and r.random() < 0.35]
        r.shuffle(before)
        r.shuffle(after)
        bare = r.random() < 0.3  # the article shares its element with its surroundings
        article = self.article() if bare else self.container(self.article())
        middle = "".join(map(self.surroundings, before[2:])) + article + "".join(map(self.surroundings, after))
        wrapped = r.random() < 0.4
        if wrapped:
            name = r.choice(["", *(f' class="{n}"' for n in ("wrapper", "container", "page", "row"))])
            middle = f'<div{name} {TRAINING_MARK}="{int(bare)}">{middle}</div>'
        foot = self.surroundings("footer") if busy and r.random() < 0.9 else ""
        return (f'<!DOCTYPE html><html><head><title>x</title></head><body {TRAINING_MARK}="{int(bare and not wrapped)}">'
                + "".join(map(self.surroundings, before[:2])) + middle + foot + r.choice(["</body></html>", ""]))


def sample_page(seed: int) -> str:
    """The made page of this number; the same number always gives the same page."""
    return _Maker(seed).page()
