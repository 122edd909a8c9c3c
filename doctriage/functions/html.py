"""Extract link targets from HTML, following the tokenizer rules of the HTML standard.

A single regex scans a page from anchor to anchor, skipping text, comments, scripts and other
tags, so markup inside them is never mistaken for a link. Its quantifiers are possessive, so
matching time is linear in the page size and stack usage stays constant.
"""

from __future__ import annotations

import json
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

from doctriage.functions import text
from doctriage.functions.binding import let

_SPACE = "\t\n\f\r "

# Elements whose content is parsed as text even if it looks like markup.
_RAW_TEXT_ELEMENTS = ("script", "style", "textarea", "title")

_TAG_NAME_END = f"(?=[{_SPACE}/>])"
_ATTRIBUTE_SEPARATOR = f"[{_SPACE}/]*+"
_EQUALS = f"[{_SPACE}]*+=[{_SPACE}]*+"
_VALUE = f"""(?:"[^"]*+"?|'[^']*+'?|[^{_SPACE}>]*+)"""
_CAPTURED_VALUE = f"""["']?+((?<=")[^"]*+|(?<=')[^']*+|[^{_SPACE}>]*+)["']?+"""
_ATTRIBUTE = f"[^{_SPACE}/>][^{_SPACE}/>=]*+(?:{_EQUALS}{_VALUE})?+"
_ATTRIBUTES = f"(?:{_ATTRIBUTE_SEPARATOR}{_ATTRIBUTE})*+{_ATTRIBUTE_SEPARATOR}"
_HREF = f"href(?=[{_SPACE}/>=])"
_ANCHOR_TO_HREF = f"<a{_TAG_NAME_END}(?:{_ATTRIBUTE_SEPARATOR}(?!{_HREF}){_ATTRIBUTE})*+{_ATTRIBUTE_SEPARATOR}{_HREF}"

_NON_LINK_CONTENT = "|".join(
    [
        "[^<]++",
        r"<!--(?:-?>|.*?(?:--!?>|\z))",
        *(
            rf"<{name}{_TAG_NAME_END}{_ATTRIBUTES}.*?(?=</{name}{_TAG_NAME_END}|\z)"
            for name in _RAW_TEXT_ELEMENTS
        ),
        f"(?!{_ANCHOR_TO_HREF})</?[a-z][^{_SPACE}/>]*+{_ATTRIBUTES}>?",
        "<[!?/][^>]*+>?",
        "<(?![a-z])",
    ]
)
_NEXT_LINK = rf"(?is)\G(?>{_NON_LINK_CONTENT})*+{_ANCHOR_TO_HREF}(?:{_EQUALS}{_CAPTURED_VALUE})?+{_ATTRIBUTES}>"

# In an attribute, a name with no semicolon is not an entity when followed by "=": "?a=1&copy=2".
_ENTITY_OR_TEXT = "&#[xX][0-9A-Fa-f]++;?|&#[0-9]++;?|&[A-Za-z0-9]*+[;=]?|[^&]++"
_NAMED_ENTITIES = json.dumps({f"&{name}": value for name, value in html5.items()})


def extract_hrefs(html: Column) -> Column:
    """Return the decoded, trimmed ``href`` of each ``<a>`` start tag, in document order."""
    raw_hrefs = F.regexp_extract_all(html, F.lit(_NEXT_LINK), 1)
    return F.transform(
        raw_hrefs, lambda href: F.btrim(decode_entities(href), F.lit(_SPACE))
    )


def decode_entities(value: Column) -> Column:
    """Decode the named and numeric character entities in an attribute value."""
    tokens = F.regexp_extract_all(value, F.lit(_ENTITY_OR_TEXT), 0)
    decoded = F.array_join(F.transform(tokens, _decode_token), "")
    return F.when(value.contains("&"), decoded).otherwise(value)


def _decode_token(piece: Column) -> Column:
    entity_map = F.from_json(F.lit(_NAMED_ENTITIES), "map<string, string>")
    return (
        F.when(~piece.startswith("&") | piece.endswith("="), piece)
        .when(piece == "&amp;", "&")
        .when(
            piece.startswith("&#"), let(_parse_code_point(piece), _code_point_to_char)
        )
        .otherwise(F.coalesce(F.try_element_at(entity_map, piece), piece))
    )


def _parse_code_point(entity: Column) -> Column:
    """Parse the code point of a numeric entity, or return null if it has too many digits."""
    digits = F.regexp_extract(entity, "&#[xX]?0*([0-9A-Fa-f]+)", 1)
    decimal = F.when(entity.rlike("^&#[xX]"), F.conv(digits, 16, 10)).otherwise(digits)
    return F.when(F.length(digits) <= 7, decimal.cast("long"))


def _code_point_to_char(code: Column) -> Column:
    is_valid = code.between(1, 0x10FFFF) & ~code.between(0xD800, 0xDFFF)
    utf32_with_bom = F.unhex(F.concat(F.lit("0000FEFF"), F.lpad(F.hex(code), 8, "0")))
    character = text.decode_windows_1252(F.decode(utf32_with_bom, "UTF-32"))
    return F.when(is_valid, character).otherwise("\N{REPLACEMENT CHARACTER}")
