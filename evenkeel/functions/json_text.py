"""Split valid JSON into raw text fragments using Spark built-in functions.

Spark's JSON parsers are lossy: they round long numbers and lose unpaired surrogates. These
functions only scan for strings, brackets and commas, so values are preserved verbatim. They run in
linear time regardless of nesting depth and do not validate their input.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat,
    flatten,
    greatest,
    instr,
    length,
    lit,
    ltrim,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    substr,
    substring_index,
    transform,
    trim,
    when,
    zip_with,
)

from evenkeel.functions.binding import bind

_STRING = r'"(?:[^"\\]++|\\.)*+"'
# These are valid inside JSON strings, but some readers treat them as line terminators.
_UNICODE_LINE_ENDS = "\N{NEXT LINE}\N{LINE SEPARATOR}\N{PARAGRAPH SEPARATOR}"


def _nested_brackets_pattern(levels: int) -> str:
    nested = f"|{_nested_brackets_pattern(levels - 1)}" if levels > 1 else ""
    return rf'[\[{{](?:[^"\[\]{{}}]++|{_STRING}{nested})*+[\]}}]'


# Matches a run of text up to the next delimiter (bracket or comma), or a single delimiter. Strings
# and shallowly nested values are consumed whole, so most records are a single token. Brackets of
# deeper values are matched in a later step.
_TOKEN = rf'(?:[^",\[\]{{}}]++|{_STRING}|{_nested_brackets_pattern(levels=5)})++|.'


def key_pattern(key: str) -> str:
    """Build a regex matching a quoted key of ASCII letters, including Unicode-escaped forms."""
    char_patterns = (rf"(?:{char}|\\u(?i:{ord(char):04x}))" for char in key)
    return f'"{"".join(char_patterns)}"'


def to_single_line(document: Column) -> Column:
    """Return equivalent JSON without tabs, line breaks or indentation.

    The other functions in this module require input in this form.
    """
    line = trim(regexp_replace(document, r"[\t\r\n]\s*+", ""))
    for char in _UNICODE_LINE_ENDS:
        line = replace(line, lit(char), lit(f"\\u{ord(char):04x}"))
    return line


def elements(value: Column) -> Column:
    """Return the raw text of each array element, or null if the input is not a JSON array."""
    return bind(value, lambda text: when(text.startswith("["), _split_items(text)))


def member_values(value: Column, key: str) -> Column:
    """Return the raw text of every value for ``key``, or null if the input is not a JSON object."""

    def has_key(member: Column) -> Column:
        return substring_index(member, ":", 1).rlike(f"^{key_pattern(key)} *$")

    def strip_key(member: Column) -> Column:
        return ltrim(substr(member, instr(member, ":") + 1))

    def extract_values(text: Column) -> Column:
        return when(
            text.startswith("{"),
            transform(F.filter(_split_items(text), has_key), strip_key),
        )

    return bind(value, extract_values)


def _split_items(container: Column) -> Column:
    """Split the contents of a JSON array or object on top-level commas."""
    # Pad with sentinels so every item lies between commas and every comma between brackets.
    contents = substr(container, lit(2), length(container) - 2)
    padded = concat(lit("], "), contents, lit(",["))

    def split_tokens(tokens: Column) -> Column:
        def join_tokens(comma_pos: Column, next_comma_pos: Column) -> Column:
            item_tokens = transform(
                sequence(comma_pos + 1, next_comma_pos - 1), lambda i: tokens[i]
            )
            return trim(array_join(item_tokens, ""))

        def extract_items(positions: Column) -> Column:
            return zip_with(
                positions, F.slice(positions, 2, size(positions)), join_tokens
            )

        return F.filter(
            bind(_top_level_comma_positions(tokens), extract_items),
            lambda item: item != "",
        )

    return bind(regexp_extract_all(padded, lit(_TOKEN), 0), split_tokens)


def _top_level_comma_positions(tokens: Column) -> Column:
    """Return the token indices of commas at nesting depth zero.

    The tokens start with an extra closing bracket, so the depth is zero exactly after the ``n``th
    closing bracket and before the ``n``th opening bracket. This avoids a running depth counter.
    """

    def find_positions(start: Column, end: Column, *delimiters: str) -> Column:
        indices = sequence(start, greatest(start, end))
        return F.filter(indices, lambda i: tokens[i].isin(*delimiters))

    def find_commas(start: Column, end: Column) -> Column:
        return find_positions(start, end, ",")

    closing, opening = (
        find_positions(lit(0), size(tokens) - 1, *brackets) for brackets in ("]}", "[{")
    )
    return flatten(zip_with(closing, opening, find_commas))
