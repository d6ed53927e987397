"""Per-document text metrics used by the quality rules."""

import string

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from toxledger.llm import arrays
from toxledger.llm.words import Words
from toxledger.llm.workers import with_computed_columns, encode_utf8

# The most common function words in English, German, French and Spanish.
STOP_WORDS = """
    the be to of and that have with a in is it for was on as are this by from
    der die das und ist nicht zu den mit von ein eine sich auf des als für
    le la les de et un une du en est que qui pour dans pas sur avec par
    el los las y por con para una se del no es al
"""
SYMBOLS = "#*$%&|<>"
SENTENCE_TERMINATORS = tuple(mark.encode() for mark in ".!?\"'”»。！？")
BULLETS = tuple(mark.encode() for mark in "-*•·–")

# UTF-8 lead bytes (0xC0 and above) start a non-ASCII character, which is counted as a letter.
_LETTERS = string.ascii_letters.encode() + bytes(range(0xC0, 0x100))
_NON_WORD_BYTES = string.whitespace.encode() + bytes(range(0x80, 0xC0))
_BYTE_CLASSES = {
    "word_chars": bytes(range(256)).translate(None, _NON_WORD_BYTES),
    "n_symbols": SYMBOLS.encode(),
    "n_letters": _LETTERS,
    "n_capitals": string.ascii_uppercase.encode(),
    "n_punctuation": string.punctuation.encode(),
}
_LINE_METRICS = ("n_lines", "n_dup_lines", "n_ended_lines", "n_bullet_lines")
_WORD_METRICS = (
    "n_words",
    "n_repeat_words",
    "n_stop_words",
    "n_letter_words",
    "n_top_word",
)
METRICS = (*_WORD_METRICS, *_BYTE_CLASSES, *_LINE_METRICS)

_REPEAT_WINDOW = 3


def measure(docs: DataFrame) -> DataFrame:
    """Add the ``METRICS`` columns, computed over the full ``text``. All are 0 for a null text.

    Words are split on ASCII whitespace and blank lines are ignored. ``n_repeat_words`` counts words
    covered by a three-word window that occurs more than once, compared by 64-bit hash.
    ``n_dup_lines`` counts duplicates of an earlier line, ``n_letter_words`` counts words starting
    with a letter, and ``n_top_word`` is the count of the most frequent word. Rows are processed
    independently, regardless of ID. Other columns are preserved unless they share a metric's name.
    """
    schema = ", ".join(f"{name} long" for name in METRICS)
    return with_computed_columns(docs, [encode_utf8("text")], _compute_metrics, schema)


def _compute_metrics(texts: list[bytes]) -> dict:
    histograms = np.array(
        [np.bincount(np.frombuffer(t, np.uint8), minlength=256) for t in texts]
    )
    byte_metrics = {
        name: histograms[:, list(members)].sum(axis=1)
        for name, members in _BYTE_CLASSES.items()
    }
    line_metrics = dict(zip(_LINE_METRICS, zip(*map(_compute_line_metrics, texts))))
    return byte_metrics | line_metrics | _compute_word_metrics(Words(texts))


def _compute_line_metrics(text: bytes) -> tuple[int, int, int, int]:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(lines),
        len(lines) - len(set(lines)),
        sum(line.rstrip().endswith(SENTENCE_TERMINATORS) for line in lines),
        sum(line.lstrip().startswith(BULLETS) for line in lines),
    )


def _compute_word_metrics(words: Words) -> dict:
    hashes, offsets = words.hashes(), words.bounds
    text_ids = arrays.offsets_to_segment_ids(offsets).view(np.uint64)

    is_repeated = arrays.full_window_mask(offsets, _REPEAT_WINDOW)
    window_keys = (arrays.window_hashes(hashes, _REPEAT_WINDOW) + text_ids)[is_repeated]
    is_repeated[np.flatnonzero(is_repeated)] = pd.Index(window_keys).duplicated(
        keep=False
    )

    keys, counts = np.unique(text_ids << 44 | hashes >> 20, return_counts=True)
    top_word_counts = np.zeros(len(offsets) - 1, np.int64)
    np.maximum.at(top_word_counts, (keys >> 44).view(np.int64), counts)

    stop_word_hashes = Words(
        [STOP_WORDS.encode(), STOP_WORDS.title().encode()]
    ).hashes()
    is_stop_word = pd.Index(np.unique(stop_word_hashes)).get_indexer(hashes) >= 0
    is_letter = np.isin(range(256), list(_LETTERS))
    return {
        "n_words": words.counts,
        "n_repeat_words": arrays.segment_sums(
            arrays.window_coverage_mask(is_repeated, _REPEAT_WINDOW), offsets
        ),
        "n_stop_words": arrays.segment_sums(is_stop_word, offsets),
        "n_letter_words": arrays.segment_sums(is_letter[words.first_bytes()], offsets),
        "n_top_word": top_word_counts,
    }
