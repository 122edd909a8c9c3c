"""A lenient HTML parser that builds the block tree used for text extraction.

Nodes are block elements, inline elements that may be boilerplate, and the text runs between them.
Other inline markup only contributes its text to the surrounding run.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

ROOT, TEXT = "#root", "#text"

# Element categories defined by the HTML standard.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q ruby s"
    " samp small span strike strong sub sup time tt u var wbr".split()
)
_CONTROL_TAGS = frozenset("button input label select svg".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_NON_RENDERED_TAGS = (
    "script|style|title|textarea|template|noscript|iframe|noembed|noframes"
)
_IGNORED_TAGS = frozenset("base head html input link meta".split())

# These start tags implicitly close an open sibling within the enclosing list or table.
_IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "td": (("td", "th"), ("tr", "table")),
    "th": (("td", "th"), ("tr", "table")),
    "tr": (("tr",), ("table",)),
    "option": (("option",), ("select", "datalist")),
}

# Keywords found in class names, ids and roles, grouped by what they usually indicate.
HINTS = {
    "content": "article articlebody blog content entry hentry main maincontent post prose story",
    "prose": "body copy headline intro lead lede paragraph quote standfirst text title",
    "navigation": "breadcrumb breadcrumbs crumbs menu menubar nav navbar navigation pager"
    " pagination skip submenu tabs toc toolbar topbar topnav",
    "header": "hd hdr head header logo masthead top",
    "footer": "bottom colophon contentinfo copyright credits foot footer ft ftr imprint legal",
    "sidebar": "aside complementary popular rail recommended related side sidebar teaser trending"
    " widget widgets",
    "notice": "alert consent cookie cookies dialog disclaimer gdpr modal notice notification"
    " overlay paywall popup",
    "advert": "ad ads adsbygoogle adslot adv advert advertisement advertising banner promo"
    " promoted promotion sponsor sponsored",
    "form": "form login newsletter search signin signup subscribe subscription",
    "comment": "cmt comment commentlist comments discussion disqus feedback replies reply respond"
    " responses thread",
    "sharing": "author byline dateline follow meta share sharing social tags",
    "layout": "col column container grid inner layout outer page row site wrap wrapper",
    "hidden": "hidden invisible offscreen sr",
}
HINT_BITS = {name: 1 << bit for bit, name in enumerate(HINTS)}
_HINT_BITS_BY_WORD = {
    word: HINT_BITS[name] for name, words in HINTS.items() for word in words.split()
}
_INLINE_BOILERPLATE_MASK = sum(
    HINT_BITS[name] for name in ("advert", "notice", "navigation", "hidden")
)

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_MARKUP = re.compile(
    rf"<(?:!--(?:-?>|.*?(?:--!?>|\Z))"
    rf"|({_NON_RENDERED_TAGS})(?=[\s/>]){_ATTRIBUTES}(?:(?<=/)>|.*?(?:</\1(?=[\s/>])[^>]*+>?|\Z))"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?"
    r"|[!?/][^>]*+>?)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
# Modifiers such as "has-sidebar", "tag-social" or "comments-open" don't indicate an element's role.
_STATE_NAME = re.compile(
    r"(?<![\w-])(?:(?:category|has|no|tag|with|without)[-_][\w-]*+"
    r"|[\w-]*?[-_](?:closed|enabled|free|open)(?![\w-]))"
)
_HINT_ATTRIBUTES = frozenset("class id role itemprop aria-label".split())
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Forest:
    """The DOM trees of several pages as parallel lists, each in document order from its root.

    ``texts`` is empty for elements. ``joins`` indicates whether a text run continues the previous
    one without a break, as it does after an inline element.
    """

    def __init__(self, pages: list[str | None]) -> None:
        self._nodes: list[tuple] = []
        self._hints_of: dict[str, int] = {"": 0}
        for html in pages:
            self._read(html or "")
        columns = zip(*self._nodes)
        (
            self.tags,
            self.parents,
            self.depths,
            self.hints,
            self.attributes,
            *text_columns,
        ) = columns
        self.texts, self.linked, self.joins = text_columns

    def _read(self, html: str) -> None:
        self._open, self._open_tags = [len(self._nodes)], Counter()
        self._nodes.append((ROOT, len(self._nodes), 0, 0, "", "", 0, False))
        self._run, self._linked, self._in_link, self._joins = [], 0, False, False
        self._inline: list[tuple[str, int]] = []
        parts = _MARKUP.split(html)
        self._add_text(parts[0])
        tags = zip(parts[2::5], parts[3::5], parts[4::5], parts[5::5])
        for closing, tag, attributes, text in tags:
            if tag and (tag := tag.lower()) not in _IGNORED_TAGS:
                if tag == "br":
                    self._run.append(" ")
                elif closing:
                    self._end(tag)
                else:
                    self._start(tag, attributes)
            if text:
                self._add_text(text)
        self._end_run(joins=False)

    def _add_text(self, text: str) -> None:
        if "&" in text:
            text = _decode_entities(text)
        self._run.append(text)
        self._linked += self._in_link and len(text.strip())

    def _end_run(self, joins: bool) -> None:
        if text := "".join(self._run):
            if not text.isspace():
                parent, depth = self._open[-1], len(self._open)
                self._nodes.append(
                    (TEXT, parent, depth, 0, "", text, self._linked, self._joins)
                )
            self._run, self._linked, self._joins = [], 0, not text.isspace()
        self._joins &= joins

    def _start(self, tag: str, attributes: str) -> None:
        if (hints := self._hints_of.get(attributes)) is None:
            hints = self._hints_of[attributes] = _parse_hint_bits(attributes)
        if tag == "a":
            self._in_link = "href" in attributes.lower()
        is_empty = (
            tag in _VOID_TAGS
            or attributes.endswith(("'/", '"/', " /"))
            or attributes == "/"
        )
        if tag in _INLINE_TAGS:
            if is_empty:
                return
            if not hints & _INLINE_BOILERPLATE_MASK:
                if self._open_tags[tag]:
                    self._inline.append((tag, self._open[-1]))
                return
        is_inline = tag in _INLINE_TAGS or tag in _CONTROL_TAGS
        self._end_run(joins=is_inline)
        if not is_inline:
            self._end_implied(tag)
        if not is_empty:
            parent, depth = self._open[-1], len(self._open)
            self._nodes.append((tag, parent, depth, hints, attributes, "", 0, False))
            self._open.append(len(self._nodes) - 1)
            self._open_tags[tag] += 1

    def _end_implied(self, tag: str) -> None:
        if self._open_tags["p"]:
            self._close("p")
        if tag in _IMPLIED_END_TAGS:
            siblings, containers = _IMPLIED_END_TAGS[tag]
            if any(self._open_tags[sibling] for sibling in siblings):
                open_tags = (self._nodes[node][0] for node in reversed(self._open))
                if (
                    nearest := next(t for t in open_tags if t in siblings + containers)
                ) in siblings:
                    self._close(nearest)
        elif (
            tag == "p" or tag in _HEADING_TAGS
        ) and self._innermost() in _HEADING_TAGS:
            self._close(self._innermost())

    def _end(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        if self._inline and self._inline[-1] == (tag, self._open[-1]):
            self._inline.pop()
            return
        if tag in _HEADING_TAGS and self._innermost() in _HEADING_TAGS:
            tag = self._innermost()
        if self._open_tags[tag] or tag == "p":
            self._end_run(joins=tag in _INLINE_TAGS or tag in _CONTROL_TAGS)
        if self._open_tags[tag]:
            self._close(tag)

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag`` and any elements still open inside it."""
        closed = None
        while closed != tag:
            closed = self._nodes[self._open.pop()][0]
            self._open_tags[closed] -= 1
        self._in_link &= tag not in ("li", "p", "td", "nav")

    def _innermost(self) -> str:
        return self._nodes[self._open[-1]][0]


def _decode_entities(text: str) -> str:
    # Python's int() rejects strings with thousands of digits, and no code point needs over seven.
    if "&#" in text:
        text = re.sub(r"&#[0-9]{8,};?", "\ufffd", re.sub(r"&#0+(?=[0-9])", "&#", text))
    return unescape(text)


def _parse_hint_bits(attributes: str) -> int:
    """Parse a start tag's attributes into a ``HINT_BITS`` bitmask."""
    hints = 0
    for name, value in _ATTRIBUTE.findall(attributes):
        name = name.lower()
        if name in _HINT_ATTRIBUTES:
            for word in _NAME_WORD.findall(_STATE_NAME.sub("", value)):
                hints |= _HINT_BITS_BY_WORD.get(word.lower(), 0)
        elif (
            name == "hidden"
            or (name == "aria-hidden" and "true" in value)
            or (name == "style" and _HIDDEN_STYLE.search(value))
        ):
            hints |= HINT_BITS["hidden"]
    return hints
