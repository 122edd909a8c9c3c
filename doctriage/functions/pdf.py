"""Expressions for parsing PDF dictionary entries, content streams and fonts.

Bytes are decoded as Latin-1, one character per byte, so Spark's regex functions can process them.
This leaves characters outside Latin-1 free to use as sentinels between the strings of a page.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from doctriage.functions import text
from doctriage.functions.binding import let

# Content stream operators that determine a page's text.
SHOW = "Tj"
SET_FONT = "Tf"
DRAW = "Do"
SAVE = "q"
RESTORE = "Q"

UNDECODED = "\uffff"
_LINE_MARK = "\ufdd0"
_GAP_MARK = "\ufdd1"
_OPERATOR_MARK = "\ufdd2"

_BYTE_ENCODING = "ISO-8859-1"
_OBJECT_REFERENCE = r"(?<!\d)(\d{1,18}+)\s++\d++\s++R"
_NAME = r"/[^\s/\[\]()<>%]*+"
_STRING = r"\((?:[^\\)]++|\\.)*+\)?"
_PLAIN_STRING = r"^\([^\\]*+(?<=\))\z"
_HEX_STRING = r"<[0-9A-Fa-f\s]*+>"
_STATE_OPERATOR = rf"{_NAME}\s++(?:[-+.\d]++\s++Tf|Do)|(?<![\w*])[qQ](?!\w)"
_NON_TEXT_CONTENT = (
    rf"%[^\r\n]*+|<<(?:{_STRING}|[^(>]++|>(?!>))*+|\bID\s.*?(?:\sEI\b|\z)|{_NAME}"
)
# A gap of at least 0.15 em between two strings, or a move along the same line, counts as a space.
_WORD_GAP = (
    r"-(?:\d{4,}+|1[5-9]\d|[2-9]\d\d)(?:\.\d*+)?(?=\s*+[(<])|(?<![\d.])0[.0]*+\s++T[dD]"
)
_NEW_LINE = r"(?<![\w/])(?:T[*dDm]|ET)"
_CONTENT_TOKEN = (
    rf"""(?s)((?:{_STRING}|{_HEX_STRING})(?:\s*+['"])?|{_WORD_GAP}|{_NEW_LINE}|{_STATE_OPERATOR})"""
    f"|{_NON_TEXT_CONTENT}"
)

# Unlike character encodings, embedded fonts often number their glyphs from 0 or 1.
_GLYPH_NUMBERS = r"[\x00-\x07\x0b\x0e-\x1f][\x00-\xff]*+"
_CODE = r"<(\p{XDigit}{1,4})>\s*+"
_VALID_UTF16 = (
    r"(?i)^(?:(?!D[89A-F])\p{XDigit}{4}|D[89AB]\p{XDigit}{2}D[C-F]\p{XDigit}{2})*+$"
)


def decode_latin1(data: Column) -> Column:
    """Decode bytes as Latin-1, one character per byte."""
    return F.decode(data, _BYTE_ENCODING)


def is_encrypted(body: Column) -> Column:
    """Check for an ``/Encrypt`` entry, which means the streams are unreadable without a key."""
    has_entry = decode_latin1(body).rlike(rf"/Encrypt\s*+(?:<<|{_OBJECT_REFERENCE})")
    return F.contains(body, F.lit(b"/Encrypt")) & has_entry


def has_name(entries: Column, key: str, *names: str) -> Column:
    """Check whether the value of ``key`` is one of ``names``."""
    return entries.rlike(rf"/{key}\s*+/(?:{'|'.join(names)})\b")


def value(entries: Column, key: str) -> Column:
    """Return the reference, array, name or dictionary (with trailing text) at ``key``, or null."""
    pattern = rf"(?s)/{key}(?!\w)\s*+({_OBJECT_REFERENCE}|\[[^\]]*+|<<.*|/\w++)"
    return F.get(F.regexp_extract_all(entries, F.lit(pattern), 1), 0)


def parse_reference(raw: Column) -> Column:
    """Return the object number of an indirect reference, or null for any other ``value``."""
    return F.get(F.regexp_extract_all(raw, F.lit(f"^{_OBJECT_REFERENCE}"), 1), 0).cast(
        "long"
    )


def parse_references(raw: Column) -> Column:
    """Return the object numbers in an array of references or a single reference, in order."""
    return F.regexp_extract_all(raw, F.lit(_OBJECT_REFERENCE), 1).cast("array<bigint>")


def named_pointers(dictionary: Column) -> Column:
    """Return the ``names`` and object ``numbers`` of a dictionary's indirect references."""
    body = F.regexp_extract(dictionary, r"<<(?:[^<>]++|<<[^<>]*+>>)*+", 0)
    names, numbers = (
        F.regexp_extract_all(body, F.lit(rf"({_NAME})\s++{_OBJECT_REFERENCE}"), group)
        for group in (1, 2)
    )
    return F.struct(
        names.alias("names"), numbers.cast("array<bigint>").alias("numbers")
    )


def lookup_first(keys: Column, values: Column, key: Column) -> Column:
    """Return the value for the first matching ``key``, or null. Unlike a map, allows duplicates."""
    return F.get(values, (F.array_position(keys, key) - 1).cast("int"))


def step(operator: Column, operand: Column, target: Column | None = None) -> Column:
    """Build an instruction struct. ``target`` is the object its operand names, once resolved."""
    target = F.lit(None).cast("long") if target is None else target
    return F.struct(
        operator.alias("operator"), operand.alias("operand"), target.alias("target")
    )


def steps(content: Column) -> Column:
    """Parse the text-related instructions of a content stream.

    Consecutive strings are merged into one ``SHOW`` instruction, still in their font's encoding.
    """

    def parse_step(part: Column, index: Column) -> Column:
        operator = F.regexp_extract(part, r"\w++\z", 0)
        state_step = step(operator, F.regexp_extract(part, _NAME, 0))
        return F.when(index % 2 == 0, step(F.lit(SHOW), part)).otherwise(state_step)

    tokens = F.transform(
        F.regexp_extract_all(content, F.lit(_CONTENT_TOKEN), 1), _token_to_text
    )
    parsed = F.transform(F.split(F.array_join(tokens, ""), _OPERATOR_MARK), parse_step)
    return F.filter(parsed, lambda x: (x.operator != SHOW) | (x.operand != ""))


def parse_to_unicode_cmap(content: Column) -> Column:
    """Parse a ToUnicode CMap into (``code``, ``letters``) structs; empty for any other stream."""

    def extract_entries(kind: str, pattern: str) -> Column:
        sections = F.regexp_extract_all(
            content, F.lit(f"(?s)beginbf{kind}(.*?)endbf{kind}"), 1
        )
        return F.regexp_extract_all(F.array_join(sections, " "), F.lit(pattern), 0)

    def expand_entries(entries: Column, num_bounds: int) -> Column:
        return F.transform(entries, lambda entry: _parse_cmap_entry(entry, num_bounds))

    char_entries = extract_entries("char", _CODE + _HEX_STRING)
    range_entries = extract_entries(
        "range", rf"{_CODE}{_CODE}(?:{_HEX_STRING}|\[[^\]]*+\])"
    )
    cmap = F.flatten(
        F.concat(expand_entries(char_entries, 1), expand_entries(range_entries, 2))
    )
    return F.when(content.contains("beginbf"), cmap).otherwise(F.array())


def decode_text(codes: Column, font: Column) -> Column:
    """Decode the operand of a ``SHOW``, using ``UNDECODED`` for codes the font cannot decode.

    ``font`` has an ``is_wide`` flag for two-byte codes, and a ``map`` of ``codes`` and ``letters``.
    """

    def decode_char(code: Column) -> Column:
        high_byte = F.when(font.is_wide, F.ascii(code)).otherwise(0)
        code_value = high_byte * 256 + F.ascii(F.right(code, F.lit(1)))
        fallback = F.when(font.is_wide | (code < " "), UNDECODED).otherwise(code)
        decoded = F.coalesce(
            lookup_first(font.map.codes, font.map.letters, code_value), fallback
        )
        return F.when(F.ascii(code) > 255, code).otherwise(decoded)

    byte_pairs = F.regexp_extract_all(codes, F.lit(r"(?s)[\x00-\xff]{2}|."), 0)
    chars = F.when(font.is_wide, byte_pairs).otherwise(F.split(codes, ""))
    plain = text.decode_windows_1252(F.regexp_replace(codes, _GLYPH_NUMBERS, UNDECODED))
    use_cmap = font.is_wide | (F.array_size(font.map.codes) > 0)
    return F.when(
        use_cmap, F.array_join(F.transform(chars, decode_char), "")
    ).otherwise(plain)


def lines(shown: Column) -> Column:
    """Format a page's ``decode_text`` output as trimmed, non-empty lines."""
    spaced = F.regexp_replace(shown, f" ?[{_GAP_MARK}{UNDECODED}]++ ?", " ")
    with_newlines = F.regexp_replace(
        spaced, f"(?<! ) *+[\n{_LINE_MARK}][ \n{_LINE_MARK}]*+", "\n"
    )
    return F.btrim(with_newlines, F.lit(" \n"))


def _parse_cmap_entry(entry: Column, num_bounds: int) -> Column:
    """Expand a CMap entry into one mapping per character code.

    ``num_bounds`` is 1 for a single code and 2 for a range. The bounds are followed by either all
    destination strings or only the first, which is incremented for each subsequent code.
    """

    def build_mappings(hex_values: Column) -> Column:
        first, last = (
            F.conv(hex_values[i], 16, 10).cast("int") for i in (0, num_bounds - 1)
        )
        start = F.get(hex_values, num_bounds)
        prefix = F.left(start, F.length(start) - 4)
        last_unit = F.right(start, F.lit(4))

        def map_code(code: Column, offset: Column) -> Column:
            code_unit = F.lpad(
                F.hex(F.conv(last_unit, 16, 10).cast("int") + offset), 4, "0"
            )
            explicit_dest = F.when(
                entry.endswith("]"), F.get(hex_values, num_bounds + offset)
            )
            decoded = let(
                explicit_dest.otherwise(F.concat(prefix, code_unit)), _decode_utf16_hex
            )
            return F.struct(code.alias("code"), decoded.alias("letters"))

        return F.transform(F.sequence(first, F.greatest(first, last)), map_code)

    stripped = F.regexp_replace(entry, r"\s", "")
    return let(
        F.regexp_extract_all(stripped, F.lit(r"<(\p{XDigit}*+)>"), 1), build_mappings
    )


def _decode_utf16_hex(digits: Column) -> Column:
    return F.when(digits.rlike(_VALID_UTF16), F.decode(F.unhex(digits), "UTF-16BE"))


def _token_to_text(piece: Column) -> Column:
    body = F.regexp_extract(piece, r"(?s)^.(.*)[)>]", 1)
    # A hex string with an odd number of digits has an implicit trailing zero.
    digits = F.concat(F.regexp_replace(body, r"\s", ""), F.lit("0"))
    hex_decoded = decode_latin1(F.unhex(F.regexp_extract(digits, "^(?:..)*+", 0)))
    codes = F.when(piece.startswith("("), let(body, _unescape)).otherwise(hex_decoded)
    line_break = F.when(
        piece.endswith("'") | piece.endswith('"'), _LINE_MARK
    ).otherwise("")
    marker = F.lit(_OPERATOR_MARK)
    return (
        F.when(piece.startswith("T") | (piece == "ET"), _LINE_MARK)
        .when(piece.rlike(_PLAIN_STRING), F.substring(piece, 2, F.length(piece) - 2))
        .when(
            piece.startswith("(") | piece.startswith("<"), F.concat(line_break, codes)
        )
        .when(
            piece.startswith("/") | piece.isin(SAVE, RESTORE),
            F.concat(marker, piece, marker),
        )
        .when(piece != "", _GAP_MARK)
    )


def _unescape(string: Column) -> Column:
    def unescape_token(token: Column) -> Column:
        escaped = F.substring(token, 2, 3)
        return (
            F.when(~token.startswith("\\"), token).when(
                escaped.rlike("^[0-7]"), F.char(F.conv(escaped, 8, 10).cast("int"))
            )
            # CR and LF have no replacement characters, so escaped line breaks are dropped.
            .otherwise(F.translate(escaped, "nrtbf\r\n", "\n\r\t\b\f"))
        )

    tokens = F.regexp_extract_all(
        string, F.lit(r"(?s)[^\\]++|\\(?:[0-7]{1,3}|\r\n|.)"), 0
    )
    unescaped = F.array_join(F.transform(tokens, unescape_token), "")
    return F.when(string.contains("\\"), unescaped).otherwise(string)
