"""Made-up web pages with known main text, on which the extraction model is trained.

A page is laid out the way sites do it: navigation, header, notices, an article or
a plain container with headings and paragraphs, side columns, adverts, forms,
reader comments and a footer, each in one of several usual kinds of markup. Every
block element carries a mark that says whether its text belongs to the article.
"""

from __future__ import annotations

import random

#: Usual class and id names of each part of a page.
NAMES = {
    "main": "article content post entry story body text main page news blog prose read".split(),
    "nav": "nav menu navbar navigation breadcrumb breadcrumbs tabs links skip toc pagination pager".split(),
    "header": "header masthead top logo brand banner topbar site".split(),
    "footer": "footer bottom copyright legal colophon credits imprint".split(),
    "side": "sidebar aside related widget rail secondary recommended popular trending more".split(),
    "notice": "cookie consent notice alert gdpr modal popup overlay warning paywall message newsletter subscribe".split(),
    "advert": "ad ads advert advertisement sponsor sponsored promo promotion adsense banner teaser".split(),
    "form": "form search login signup subscribe contact register field".split(),
    "comment": "comment comments discussion replies reply respond disqus reader thread".split(),
    "share": "share social tools buttons tags meta byline actions".split(),
}
_ELEMENTS = {
    "nav": ["nav", "nav", "div", "ul", "menu"],
    "header": ["header", "header", "div"],
    "footer": ["footer", "footer", "div", "section"],
    "side": ["aside", "aside", "div", "section"],
    "notice": ["div", "div", "section", "dialog", "p", "aside"],
    "advert": ["div", "div", "aside", "section", "p"],
    "form": ["form", "form", "div"],
    "comment": ["section", "div", "ol", "ul", "article"],
    "share": ["div", "ul", "p"],
}
KEEP, DROP = "keep", "drop"


class PageMaker:
    """Writes random pages; block elements have the class ``KEEP`` or ``DROP`` as their last name."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def words(self, low: int, high: int) -> str:
        r = self.random
        words = ["".join(r.choice("aeioubcdfglmnprst") for _ in range(r.randint(2, 9))) for _ in range(r.randint(low, high))]
        return " ".join(words).capitalize()

    def prose(self) -> str:
        r = self.random
        sentences = r.choice([1, 1, 2, 3, 5, 9])
        return " ".join(self.words(1 if r.random() < 0.2 else 4, 20) + r.choice([".", ".", ".", "?", ","]) for _ in range(sentences))

    def element(self, tag: str, inside: str, keep: bool, part: str | None = None, named: float = 0.9) -> str:
        r, names = self.random, []
        if part and r.random() < named:
            names = r.sample(NAMES[part], r.choice([1, 1, 2]))
        if r.random() < 0.15:
            names.append(r.choice(["wrap", "container", "col", "row", "inner", "box", "block", "grid", "js", "clearfix"]))
        key = "id" if names and r.random() < 0.25 else "class"
        mark = KEEP if keep else DROP
        attributes = f' id="{"-".join(names)}" class="{mark}"' if key == "id" else f' class="{" ".join([*names, mark])}"'
        return f"<{tag}{attributes}>{inside}</{tag}>"

    def links(self, count: int) -> str:
        r = self.random
        tag = r.choice(["li", "li", "span", "div", "p"])
        made = [f'<a href="/{i}">{self.words(1, 4)}</a>' for i in range(count)]
        made = [f"<span>{x}</span>" if tag == "span" else self.element(tag, x, False) for x in made]
        return self.element("ul", "".join(made), False) if tag == "li" else " ".join(made)

    def aside(self, part: str) -> str:
        """A part of the page that is not the article."""
        r = self.random
        tag = r.choice(_ELEMENTS[part])
        short = lambda: self.element(r.choice(["p", "div", "h4", "span"]), self.words(2, 18) + ".", False)
        if part in ("nav", "share"):
            inside = self.links(r.randint(1, 10))
        elif part == "header":
            inside = self.element(r.choice(["h1", "div", "p"]), self.words(1, 4), False) + (self.links(r.randint(1, 6)) if r.random() < 0.6 else "")
        elif part == "footer":
            inside = r.choice([f"&copy; {self.words(1, 10)}.", short(), self.links(r.randint(2, 8)) + short()])
        elif part == "side":
            inside = self.element(r.choice(["h2", "h3", "h4"]), self.words(1, 4), False) + r.choice([self.links(r.randint(2, 8)), short() + short(), self.element("p", self.prose(), False)])
        elif part == "form":
            inside = "".join(f'<label>{self.words(1, 3)}</label><input name="x">' for _ in range(r.randint(1, 4))) + self.element("button", self.words(1, 2), False)
        elif part == "comment":
            one = lambda: self.element(r.choice(["li", "div", "article"]), self.element("p", self.prose(), False) + (f'<a href="#">{self.words(1, 1)}</a>' if r.random() < 0.5 else ""), False, "comment", 0.7)
            inside = (self.element("h3", self.words(1, 3), False) if r.random() < 0.6 else "") + "".join(one() for _ in range(r.randint(1, 8)))
        else:
            inside = r.choice([self.words(3, 25) + ".", short(), self.element("p", self.prose(), False), short() + self.element("button", self.words(1, 2), False)])
        # What only its name gives away is always named.
        return self.element(tag, inside, False, part, 0.6 if tag in ("nav", "header", "footer", "aside", "form") else 1)

    def paragraphs(self) -> str:
        """Paragraphs alone; some are no longer than a heading."""
        r = self.random
        return "".join(self.element("p", self.words(1, 5) + "." if r.random() < 0.5 else self.prose(), True) for _ in range(r.choice([1, 1, 1, 2, 3])))

    def article(self) -> str:
        r = self.random
        parts = [self.element(r.choice(["h1", "h1", "h2"]), self.words(1, 14), True)] * (r.random() < 0.85)
        if r.random() < 0.25:
            return self.element(r.choice(["article", "article", "main"]), "".join(parts) + self.paragraphs(), True, "main", 0.2)
        if r.random() < 0.2:
            parts = [self.element("header", "".join(parts) + self.element("p", self.words(3, 15) + ".", True), True)]
        for _ in range(r.choice([1, 1, 2, 4, 8, 15, 25])):
            kind = r.random()
            if kind < 0.78:
                text = self.prose()
                if r.random() < 0.15:
                    text += f' <a href="/x">{self.words(1, 6)}</a> {self.words(2, 10)}.'
                parts.append(self.element("p", text, True))
            elif kind < 0.84:
                parts.append(self.element(r.choice(["h2", "h3"]), self.words(1, 8), True))
            elif kind < 0.88:
                parts.append(self.element(r.choice(["ul", "ol"]), "".join(self.element("li", self.words(1, 15), True) for _ in range(r.randint(2, 6))), True))
            elif kind < 0.91:
                parts.append(self.element("blockquote", self.element("p", self.prose(), True), True))
            elif kind < 0.93:
                cells = lambda: "".join(self.element("td", self.words(1, 3), True) for _ in range(3))
                parts.append(self.element("table", "".join(self.element("tr", cells(), True) for _ in range(r.randint(1, 4))), True))
            elif kind < 0.95:
                parts.append(self.element("section", self.element("h2", self.words(1, 6), True) + self.element("p", self.prose(), True), True))
            else:
                parts.append(self.aside(r.choice(["advert", "notice", "share", "side", "form"])))
        if r.random() < 0.15:
            parts.append(self.aside(r.choice(["comment", "share", "footer"])))
        tag = r.choice(["article", "article", "article", "main", "div", "div", "section"])
        made = self.element(tag, "".join(parts), True, "main", 0.3 if tag in ("article", "main") else 0.9)
        for _ in range(r.choice([0, 0, 1, 2])):
            beside = self.aside(r.choice(["side", "comment", "advert"])) if r.random() < 0.4 else ""
            made = self.element(r.choice(["div", "div", "main", "section"]), made + beside, True, "main", 0.3)
        return made

    def page(self) -> str:
        r = self.random
        some = lambda *parts: "".join(self.aside(p) for p in parts if r.random() < 0.45)
        before = some("notice", "header", "nav", "advert", "form", "side")
        if r.random() < 0.08:
            return self.element("h1", self.words(1, 10), True) * (r.random() < 0.5) + self.paragraphs()
        return before + self.article() + some("comment", "side", "advert", "nav", "form", "notice", "footer", "footer")
