"""Page texts by structure, against building random pages whose text is known."""

import random

from changewatch.llm.pages import page_blocks

KEPT = ["has-sidebar", "article-header", "content with-comments", "lead", "no-ads", "searchable", "navy", ""]
DROPPED = ["sidebar", "x comment-list", "site-footer", "share", "cookie-notice", "left-nav menu", "social_links", "ad-slot-3", "post-comments"]


class Page:
    """Writes random elements, leaving out the end tags that HTML does not need, and notes the article's text."""

    def __init__(self, seed):
        self.random = random.Random(seed)
        self.html, self.text, self.words = [], [], 0

    def say(self, kept):
        self.words += 1
        self.html.append(self.random.choice(["w{} ", " <b>w{}</b>", "<i class=x>w{}</i>", "&#119;{}", "<span>w{}</span>\n"]).format(self.words))
        if kept:
            self.text.append(f"w{self.words}")

    def element(self, name, kept, fill, end=True, names=None):
        names = self.random.choice(KEPT if names is None else names)
        quote = self.random.choice("\"'") if " " in names or not names else self.random.choice(["", '"'])
        self.html.append(f"<{name} {self.random.choice(['class', 'id', 'data-a=1 CLASS'])}={quote}{names}{quote}>")
        fill(kept)
        if end or self.random.random() < 0.5:
            self.html.append(f"</{name}>")

    def blocks(self, kept, depth=0):
        for _ in range(self.random.randint(1, 4)):
            dropped = self.random.random() < 0.2
            names, keep = (DROPPED, False) if dropped else (None, kept)
            kind = self.random.choice(["p", "p", "div", "list", "table", "figure", "aside"] if depth < 3 else ["p"])
            if kind == "p":
                self.element("p", keep, self.say, end=False, names=names)
                self.element("h2", kept, self.say)  # ends the paragraph
            elif kind == "list":
                self.element("ul", keep, lambda keep: [self.element("li", keep and not d, self.say, end=False, names=DROPPED if d else None) for d in self.random.choices([0, 1], [4, 1], k=4)], names=names)
            elif kind == "table":
                self.element("table", keep, lambda keep: [self.element("tr", keep, lambda keep: [self.element("td", keep, self.say, end=False) for _ in "ab"], end=False) for _ in "cd"], names=names)
            elif kind == "figure":
                self.element("figure", keep, lambda keep: self.element("figcaption", keep, self.say), names=names)
            else:
                self.element(kind, keep and kind == "div", lambda keep: self.blocks(keep, depth + 1), names=names)


def test_random_pages():
    for seed in range(400):
        page = Page(seed)
        page.html.append("<!doctype html><head><title>t</title><body class='home has-sidebar search'>")
        page.element("nav", False, page.say)
        page.element("div", False, page.blocks)
        page.element("div", True, lambda _: page.element("article", True, lambda _: (page.say(True), page.blocks(True))))
        page.element("footer", False, page.say)
        assert " ".join(page_blocks("".join(page.html))).split() == page.text, "".join(page.html)


def test_articles_in_parts_of_the_site():
    assert page_blocks("<div class=sidebar><article>a long text</article></div><p>short") == ["a long text"]
    assert page_blocks("<div class=related><article>teaser</article></div><p>a longer text") == ["a longer text"]
    assert page_blocks("<main><h1>t</h1><div class=comments><article>said</article></div></main>") == ["t"]


def test_captions_formulas_and_headings_stay():
    page = "<article><header><h1>a</h1></header><div class='article-header'>b</div><figure><figcaption>c</figcaption></figure><math><mi>d</mi></math></article>"
    assert page_blocks(page) == ["a", "b", "c", "d"]


def test_very_long_and_broken_pages():
    assert page_blocks("<article>" + "<b>x<p>y" * 50_000) == ["x", *["yx"] * 49_999, "y"]
    assert page_blocks("</p></b><article></div>x</span></article></article>") == ["x"]
    assert page_blocks("") == [] and page_blocks("a < b") == ["a < b"]
