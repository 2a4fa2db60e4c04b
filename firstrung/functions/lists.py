"""Helpers for string arrays and their CSV representation as list literals: ``['a', "b's", None]``."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    concat,
    conv,
    format_string,
    from_json,
    lit,
    overlay,
    regexp_extract_all,
    regexp_like,
    replace,
    shiftright,
    sort_array,
    split,
    substring,
    transform,
    translate,
    when,
)

# Characters that are backslash-escaped in list literals. The backslash itself must come first.
_ESCAPES = (("\\", "\\\\"), ("\n", "\\n"), ("\r", "\\r"), ("\t", "\\t"))
_NULL_ELEMENT = "None"
_SEPARATOR = ", "
_ELEMENT_PATTERN = rf"""(?s)'(?:[^'\\]++|\\.)*+'|"(?:[^"\\]++|\\.)*+"|{_NULL_ELEMENT}"""
_LIST_PATTERN = rf"\A\[\s*+(?:(?:{_ELEMENT_PATTERN})\s*+(?:,\s*+|(?=\])))*+\]\z"
_ESCAPE_OR_LITERAL_PATTERN = r"(?s)\\U\p{XDigit}{8}|\\.|[^\\]+"


def distinct_elements(elements: Column | str) -> Column:
    """Return the distinct non-null elements in order of first occurrence, or null for a null array."""
    return array_except(elements, array(lit(None).cast("string")))


def sorted_distinct_elements(elements: Column | str) -> Column:
    """Return the distinct non-null elements in code-point order, so that equal sets compare equal."""
    return sort_array(distinct_elements(elements))


def _quote_element(element: Column) -> Column:
    escaped = element
    for character, escape in _ESCAPES:
        escaped = replace(escaped, lit(character), lit(escape))
    single_quote = lit("'")
    double_quote = lit('"')
    return (
        when(element.isNull(), _NULL_ELEMENT)
        .when(
            element.contains("'") & ~element.contains('"'),
            concat(double_quote, escaped, double_quote),
        )
        .otherwise(
            concat(
                single_quote, replace(escaped, single_quote, lit("\\'")), single_quote
            )
        )
    )


def to_list_text(elements: Column | str) -> Column:
    """Serialize an array as a list literal. Return null for a null array."""
    return concat(
        lit("["), array_join(transform(elements, _quote_element), _SEPARATOR), lit("]")
    )


def _to_json_escape(piece: Column) -> Column:
    r"""Convert two-digit \x and eight-digit \U escapes, which JSON does not support, to \u escapes."""
    supplementary_offset = conv(substring(piece, 3, 8), 16, 10).cast("long") - 0x10000
    surrogates = (
        shiftright(supplementary_offset, 10) + 0xD800,
        supplementary_offset % 0x400 + 0xDC00,
    )
    return (
        when(piece.startswith(r"\x"), overlay(piece, lit(r"\u00"), 1, 2))
        .when(
            piece.startswith(r"\U") & (supplementary_offset >= 0),
            format_string(r"\u%04x\u%04x", *surrogates),
        )
        .otherwise(piece)
    )


def _to_json_element(element: Column) -> Column:
    tokens = transform(
        regexp_extract_all(element, lit(_ESCAPE_OR_LITERAL_PATTERN), 0), _to_json_escape
    )
    return when(element == _NULL_ELEMENT, "null").otherwise(array_join(tokens, ""))


def from_list_text(text: Column | str) -> Column:
    """Parse a list literal losslessly into an array of strings.

    Return null unless the entire input is a list of quoted strings and ``None`` values.
    """
    elements = array_join(
        transform(regexp_extract_all(text, lit(_ELEMENT_PATTERN), 0), _to_json_element),
        ",",
    )
    json_options = {
        "allowBackslashEscapingAnyCharacter": "true",
        "allowUnquotedControlChars": "true",
    }
    parsed = from_json(
        concat(lit("["), elements, lit("]")), "array<string>", json_options
    )
    return when(regexp_like(text, lit(_LIST_PATTERN)), parsed)


def split_list_text(text: Column | str) -> Column:
    """Split a list literal using the legacy rule from CSV-based reports.

    Brackets and single quotes are removed and the rest is split on ", ". This is lossy: ``[]``
    yields one empty element and an element containing ", " is split. Prefer
    :func:`from_list_text` unless results must match those reports.
    """
    return split(translate(text, "[]'", ""), _SEPARATOR)
