"""Unicode-aware string column functions."""

import operator
import re
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    concat,
    create_map,
    initcap,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_replace,
    sha2,
    to_json,
    trim,
    try_element_at,
    unhex,
    when,
)

# All Unicode whitespace characters. The ideographic space U+3000 is the highest code point.
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

WORD_CHARACTER = r"[\p{L}\p{N}_]"
_CASED_LETTER = r"[\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}]"


def strip(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace, unlike ``trim``, which only strips spaces.

    ``btrim`` splits its input into characters, so it only runs on values that may need it.
    """
    trimmed = trim(text)
    last_byte = F.substring(trimmed.cast("binary"), -1, 1)
    has_printable_ends = trimmed.between("!", "~") & last_byte.between(b"!", b"~")
    return when(has_printable_ends, trimmed).otherwise(btrim(text, lit(WHITESPACE)))


def blank_to_null(text: Column) -> Column:
    """Convert empty strings to null."""
    return nullif(text, lit(""))


def json_string(text: Column) -> Column:
    """Encode ``text`` as a quoted JSON string, serializing only values that may need escaping."""
    quote = lit('"')
    escaped = when(text.isNotNull(), btrim(to_json(array(text)), lit("[]")))
    is_plain = text.rlike(r"\A[ !#-\[\]-~]*+\z")
    return when(is_plain, concat(quote, text, quote)).otherwise(escaped)


def fingerprint(text: Column) -> Column:
    """Return a key of at most 32 bytes: the raw bytes of a short string, otherwise its SHA-256."""
    data = text.cast("binary")
    return when(octet_length(text) < 32, data).otherwise(unhex(sha2(data, 256)))


def title_case(text: Column) -> Column:
    """Capitalize every run of cased letters: ``5-fluoro ALFA-2b`` gives ``5-Fluoro Alfa-2B``.

    ``initcap`` starts a word only after a space. That is enough for plain words; other text gets
    a space before each run of letters, which is taken out again afterwards.
    """
    spaced = regexp_replace(text, f"{_CASED_LETTER}+", " $0")
    # U+02BC is the only uncased character that a capitalized letter can start with.
    unspaced = regexp_replace(initcap(spaced), rf" (?=ʼ?{_CASED_LETTER})", "")
    return when(text.rlike(r"\A[A-Za-z ]*+\z"), initcap(text)).otherwise(unspaced)


def contains_any(text: Column, substrings: Iterable[str]) -> Column:
    """Return whether ``text`` contains any of ``substrings``, ignoring word boundaries."""
    return reduce(operator.or_, (text.contains(substring) for substring in substrings))


def build_alternation_pattern(phrases: Iterable[str]) -> str:
    """Build a regex that matches any of the literal ``phrases``, tried in order."""
    return f"(?:{'|'.join(map(re.escape, phrases))})"


def first_matching_case(cases: Iterable[tuple[Column, object]]) -> Column:
    """Return the value of the first matching ``(condition, value)`` pair, or null."""
    case_expr = when(lit(False), None)
    for condition, value in cases:
        case_expr = case_expr.when(condition, value)
    return case_expr


def label_by_phrase(text: Column, rules: Mapping[str, Sequence[str]]) -> Column:
    """Return the first label in ``rules`` with a whole-word phrase match in ``text``."""
    lowered = lower(text)

    def matches_any(phrases: Sequence[str]) -> Column:
        pattern = f"(?<!{WORD_CHARACTER}){build_alternation_pattern(phrases)}(?!{WORD_CHARACTER})"
        # The substring check is much cheaper than the regex and rules out most rows.
        return contains_any(lowered, phrases) & lowered.rlike(pattern)

    return first_matching_case(
        (matches_any(phrases), label) for label, phrases in rules.items()
    )


def translate(code: Column, mapping: Mapping[str, object]) -> Column:
    """Look up ``code`` in a small static ``mapping``, returning null if it is missing."""
    map_col = create_map(*(lit(item) for entry in mapping.items() for item in entry))
    return try_element_at(map_col, code)


def relabel(code: Column, labels: Mapping[str, str]) -> Column:
    """Replace the codes found in ``labels`` and leave all other values unchanged."""
    return coalesce(translate(code, labels), code)
