"""Generate synthetic web pages with known main text, to train an extractor without labelled data.

Each page places an article of filler text in a random layout that uses semantic elements,
descriptive class names, or neither. Boilerplate and article text use different letters. This makes
the labels exact without leaking them to the model, since no feature depends on the letters used.
"""

from __future__ import annotations

import random

from doctriage.llm.dom import HINTS

_MAIN, _OTHER = "m", "x"
_SEMANTIC_TAGS = {
    "navigation": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
}
_SIGNATURES = (
    "<div>{}</div>",
    "<b>{}</b>",
    "<span>{}</span>",
    "<header>{}</header>",
    "<footer>{}</footer>",
)


def example_page(seed: int) -> tuple[str, str]:
    """Generate a page and return its HTML and main text."""
    layout = _Layout(random.Random(seed))
    return layout.page(), " ".join(layout.main_blocks)


class _Layout:
    def __init__(self, draw: random.Random) -> None:
        self.draw = draw
        self.semantic = draw.choice([0, 0, 0.6, 1, 1])
        self.named = draw.choice([0, 0.8, 1, 1])
        self.paragraph_words = draw.choice([6, 25, 50, 100])
        self.variety = draw.choice([0, 0.2, 0.5])
        self.has_opaque_names = self.chance(0.5)
        self.section_tags = draw.choice(["section", "div"]), draw.choice(["h2", "h3"])
        self.main_blocks: list[str] = []

    def page(self) -> str:
        """Render a full HTML page, or occasionally just the article."""
        if self.chance(0.05):
            return self.article()
        column = self.some(0.15, self.menu, self.advert)
        column += self.maybe(1 - 0.05 * (self.named == 1), self.article)
        column += self.some(0.25, self.sharing, self.related, self.advert, self.form)
        column += self.maybe(0.4, self.comments)
        columns = [self.main(column)]
        columns += [self.sidebar() for _ in range(self.draw.choice([0, 0, 1, 2]))]
        self.draw.shuffle(columns)
        if self.chance(0.1):
            middle = f"<table><tr><td>{'</td><td>'.join(columns)}</td></tr></table>"
        else:
            middle = self.wrap("".join(columns))
        top = self.some(0.6, self.header, self.menu) + self.some(
            0.35, self.notice, self.advert
        )
        bottom = self.some(0.15, self.comments, self.advert, self.form, self.teasers)
        bottom += self.maybe(0.9, self.footer)
        body = self.wrap(top + middle + bottom + self.maybe(0.15, self.notice))
        if self.chance(0.04):
            body = f"<form>{body}</form>"
        return f"<html><body{self.misleading_name()}>{body}</body></html>"

    def article(self) -> str:
        """Render the main text, with some boilerplate between its blocks."""
        headline = self.maybe(0.8, self.headline)
        n_blocks = self.draw.choice([1, 1, 2, 3, 5, 8, 12, 20])
        style = self.draw.choices(
            ["p", "div", "br", "wrapped", "titled"], [16, 2, 1, 2, 5]
        )[0]
        blocks = [
            self.block(style) + self.maybe(0.05, self.inset) for _ in range(n_blocks)
        ]
        if n_blocks > 1 and self.chance(0.2):
            if self.chance(0.5):
                blocks[0], headline = headline + blocks[0], ""
            split_at, tag = self.draw.randrange(1, n_blocks), self.draw.choice(
                ["section", "div"]
            )
            sections = (
                f"<{tag}>{''.join(part)}</{tag}>"
                for part in (blocks[:split_at], blocks[split_at:])
            )
            blocks = [self.maybe(0.4, self.advert).join(sections)]
        body = "".join(blocks)
        if self.chance(0.3):
            body = f"<div{self.name('content', 'prose')}>{body}</div>"
        trailer = self.some(0.1, self.sharing, self.related, self.form)
        trailer += self.maybe(0.15 * (self.named == 1), self.comments)
        trailer += self.maybe(0.1 * (self.semantic == 1), self.footer)
        tags = ["article", "article", "main"]
        tag = self.draw.choice(tags) if self.chance(self.semantic) else "div"
        if self.chance(0.2 * (self.named == 1 or self.semantic == 1)):
            return headline + body + trailer
        trailer += self.maybe(
            0.2 * (tag == "article"), lambda: self.comments("article")
        )
        class_attr = self.maybe(0.85, lambda: self.name("content"))
        if self.chance(0.1):
            return f"{headline}<{tag}{class_attr}>{body}{trailer}</{tag}>"
        return f"<{tag}{class_attr}>{headline}{body}{trailer}</{tag}>"

    def headline(self) -> str:
        tag = "h1" if self.chance(0.75) else "h2"
        headline = f"<{tag}{self.maybe(0.3, lambda: self.name('prose'))}>{self.prose(7)}</{tag}>"
        if self.named and self.chance(0.25):
            headline += f"<p class='{self.word('sharing')}'>{self.filler(4)} {self.links(1)}</p>"
        return (
            f"<header>{headline}</header>"
            if self.chance(0.2 * self.semantic)
            else headline
        )

    def block(self, style: str) -> str:
        """Render one content block of the article."""
        random_value = self.draw.random() if self.variety else 1
        n_words = self.paragraph_words
        if style == "titled":
            tag, heading_tag = self.section_tags
            title = f"<{heading_tag}>{self.prose(4)}</{heading_tag}>"
            return f"<{tag}>{title}{self.repeat(1, 3, lambda: f'<p>{self.prose(n_words)}')}</{tag}>"
        if random_value < 0.07:
            return f"<h2>{self.prose(5)}</h2>"
        if random_value < 0.12:
            return f"<ul>{self.repeat(2, 5, lambda: f'<li>{self.prose(8)}</li>')}</ul>"
        if random_value < 0.15:
            rows = self.repeat(
                1, 4, lambda: f"<tr><td>{self.prose(3)}<td>{self.prose(2)}</tr>"
            )
            return f"<table>{rows}</table>"
        if random_value < 0.19:
            return f"<blockquote><p>{self.prose(n_words)}</p></blockquote>"
        if random_value < 0.21:
            return f"<pre>{self.prose(n_words)}</pre>"
        if random_value < 0.22:
            return f"<figure><img><figcaption>{self.prose(8)}</figcaption></figure>"
        text = self.prose(n_words if self.chance(0.85) else 3)
        if self.chance(self.variety):
            split_at = self.draw.randint(1, 25)
            text = f"<a href=/>{text[:split_at]}</a>{text[split_at:]}"
        if style == "wrapped":
            return f"<div><p>{text}</p></div>"
        id_attr = self.maybe(0.1, lambda: f" id=n{self.draw.randrange(1000)}")
        return (
            f"{text}<br><br>"
            if style == "br"
            else f"<{style}{id_attr}>{text}</{style}>"
        )

    def inset(self) -> str:
        """Render boilerplate between paragraphs, always identifiable from its markup."""
        kind = self.draw.choice(
            "advert advert notice hidden form sidebar sharing".split()
        )
        tag = self.draw.choice(["div", "div", "p", "section", "span"])
        return self.draw.choice(
            [
                f"<{tag} class='{self.word(kind)}'>{self.filler(14)}</{tag}>",
                f"<div class='{self.word(kind)}'>{self.paragraphs(2, 20)}</div>",
                f"<aside>{self.paragraphs(2, 20)}</aside>",
                f"<button>{self.filler(2)}</button>",
                self.related(),
            ]
        )

    def header(self) -> str:
        tag = self.draw.choice(["h1", "div", "div", "p"])
        title = (
            f"<{tag}>{self.links(1) if self.chance(0.6) else self.filler(3)}</{tag}>"
        )
        return self.box(
            "header", title + self.some(0.4, lambda: self.paragraphs(1, 8), self.menu)
        )

    def menu(self) -> str:
        return self.box(
            "navigation", self.link_list(1) if self.chance(0.7) else self.links(6)
        )

    def notice(self) -> str:
        button = self.maybe(0.5, lambda: f"<button>{self.filler(2)}</button>")
        return self.box("notice", self.loose_text(22) + button)

    def advert(self) -> str:
        return self.box("advert", self.loose_text(12))

    def sharing(self) -> str:
        return self.box(
            "sharing", self.maybe(0.5, lambda: self.filler(2)) + self.links(4)
        )

    def related(self) -> str:
        return self.box("sidebar", self.maybe(0.7, self.title) + self.link_list(6))

    def teasers(self) -> str:
        tag = self.draw.choice(["div", "article"])
        level = self.draw.randint(2, 4)

        def render_teaser() -> str:
            return f"<{tag}><h{level}>{self.links(1, 6)}</h{level}>{self.paragraphs(1, 20)}</{tag}>"

        return f"<div>{self.repeat(1, 5, render_teaser)}</div>"

    def sidebar(self) -> str:
        renderers = [
            self.related,
            self.advert,
            self.form,
            self.teasers,
            lambda: self.paragraphs(2, 35),
        ]
        inner_html = self.title() + self.repeat(
            1, 3, lambda: self.draw.choice(renderers)()
        )
        return self.box("sidebar", inner_html)

    def form(self) -> str:
        fields = (
            f"<label>{self.filler(3)}</label><input><button>{self.filler(1)}</button>"
        )
        intro = self.maybe(0.6, lambda: self.paragraphs(1, 15))
        if self.chance(0.5):
            return self.box("form", f"{intro}<form>{fields}</form>")
        return f"<form>{intro}{fields}</form>"

    def comments(self, tag: str | None = None) -> str:
        tag = tag or self.draw.choice(
            ["div", "div", "li", "article" if self.semantic else "div"]
        )
        class_attr = self.maybe(0.7, lambda: self.name("comment"))
        has_author = self.named < 1 or self.chance(0.6)
        n_words = self.draw.choice([12, 30, 70])
        author_template = self.draw.choice(_SIGNATURES)
        has_profile = self.chance(0.35)

        def render_comment() -> str:
            profile_link = f"{self.links(1)} " if has_profile else ""
            author = (
                author_template.format(profile_link + self.filler(2))
                if has_author
                else ""
            )
            return f"<{tag}{class_attr}>{author}{self.paragraphs(2, n_words)}</{tag}>"

        return self.box(
            "comment", self.maybe(0.7, self.title) + self.repeat(1, 6, render_comment)
        )

    def footer(self) -> str:
        return self.box(
            "footer", self.maybe(0.4, lambda: self.link_list(2)) + self.loose_text(14)
        )

    def box(self, kind: str, inner_html: str) -> str:
        """Wrap boilerplate of the given kind in its own container element."""
        if kind in _SEMANTIC_TAGS and self.chance(self.semantic):
            tag = _SEMANTIC_TAGS[kind]
            class_attr = self.maybe(0.4, lambda: self.name(kind))
        else:
            tag = self.draw.choice(["div", "div", "div", "section"])
            suffix = self.draw.choice(
                [(), (), (), ("layout",), ("content",), ("prose",)]
            )
            class_attr = self.name(kind, *suffix)
        return f"<{tag}{class_attr}>{self.wrap(inner_html) if self.chance(0.3) else inner_html}</{tag}>"

    def main(self, inner_html: str) -> str:
        if self.chance(0.4 * self.semantic):
            return f"<main>{inner_html}</main>"
        if self.chance(0.25):
            return f"<div{self.name('content')}>{inner_html}</div>"
        return self.wrap(inner_html)

    def wrap(self, inner_html: str) -> str:
        for _ in range(self.draw.choice([0, 0, 0, 1, 1, 3])):
            inner_html = f"<div{self.name('layout')}>{inner_html}</div>"
        return inner_html

    def name(self, *kinds: str) -> str:
        if self.chance(self.named):
            return f" class='{'-'.join(map(self.word, kinds))}'"
        return f" class='c{self.draw.randrange(1000)}'" if self.has_opaque_names else ""

    def misleading_name(self) -> str:
        kind = self.draw.choice(
            ["sidebar", "navigation", "comment", "advert", "content"]
        )
        return self.maybe(0.2, lambda: self.name("layout", kind))

    def word(self, kind: str) -> str:
        return self.draw.choice(HINTS[kind].split())

    def title(self) -> str:
        tag = self.draw.choice(["h2", "h3", "h3", "h4"])
        return f"<{tag}>{self.filler(2)}</{tag}>"

    def loose_text(self, n_words: int) -> str:
        text = self.filler(n_words) + self.maybe(0.4, lambda: " " + self.links(2))
        return f"<p>{text}</p>" if self.chance(0.5) else text

    def paragraphs(self, max_count: int, n_words: int) -> str:
        return self.repeat(1, max_count, lambda: f"<p>{self.filler(n_words)}</p>")

    def link_list(self, n_words: int) -> str:
        return f"<ul>{self.repeat(2, 7, lambda: f'<li>{self.links(1, n_words)}</li>')}</ul>"

    def links(self, max_count: int, n_words: int = 2) -> str:
        links = (
            f"<a href=/>{self.filler(n_words)}</a>"
            for _ in range(self.draw.randint(1, max_count))
        )
        return " | ".join(links)

    def prose(self, n_words: int) -> str:
        self.main_blocks.append(self.filler(n_words, _MAIN))
        return self.main_blocks[-1]

    def filler(self, n_words: int, letter: str = _OTHER) -> str:
        sigma = 1.0 if letter == _MAIN else 0.6
        return letter * max(
            2, round(6 * n_words * self.draw.lognormvariate(-0.2, sigma))
        )

    def repeat(self, min_count: int, max_count: int, render) -> str:
        return "".join(render() for _ in range(self.draw.randint(min_count, max_count)))

    def some(self, probability: float, *renderers) -> str:
        return "".join(self.maybe(probability, render) for render in renderers)

    def maybe(self, probability: float, render) -> str:
        return render() if self.chance(probability) else ""

    def chance(self, probability: float) -> bool:
        return self.draw.random() < probability
