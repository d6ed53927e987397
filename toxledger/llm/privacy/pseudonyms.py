"""Deterministic, key-based pseudonymization of documents without a lookup table."""

import logging
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull

from toxledger.llm.privacy.feistel import Cipher
from toxledger.llm.privacy.formats import PII_PREFILTER_PATTERN, PiiFormat, formats
from toxledger.llm.workers import with_computed_columns, encode_utf8

# Spark redacts configs with "secret" in their name from its logs.
SECRET_KEY_CONF = "spark.toxledger.pseudonym.secret"
_INSECURE_DEFAULT_KEY = "public key for trial runs"

_SCHEMA = "text string, replaced array<struct<kind: string, start: int, end: int>>"


def pseudonymize(docs: DataFrame, key: bytes, day_first: bool = False) -> DataFrame:
    """Pseudonymize PII in the full ``text`` of each row and record the spans in ``replaced``.

    Valid card numbers, IBANs, social security numbers, IP addresses, phone numbers and dates are
    replaced using a format-preserving permutation, as are the ASCII letters and digits in email
    local parts and access tokens of any length. Distinct values never share a pseudonym. Ambiguous
    dates such as 03/04/2001 are parsed month first unless ``day_first`` is set. Spans are character
    offsets into the rewritten text. All other text is unchanged.

    Null and empty texts are preserved, and empty input produces empty output. Rows are processed
    independently, regardless of ID, with no shuffle. Other columns are preserved, but an existing
    ``replaced`` column is overwritten.
    """
    return _rewrite_texts(docs, Cipher(key), day_first)


def depseudonymize(docs: DataFrame, key: bytes, day_first: bool = False) -> DataFrame:
    """Reverse :func:`pseudonymize`. Days and months in numeric dates are restored zero-padded."""
    return _rewrite_texts(docs, Cipher(key, step=-1), day_first)


def require_key(spark: SparkSession) -> None:
    """Exit if no secret key is configured, since anyone could reverse the pseudonyms."""
    if not spark.conf.get(SECRET_KEY_CONF, None):
        raise SystemExit(
            f"Set {SECRET_KEY_CONF}, or pass --trial-key to use a key that is public."
        )


def get_session_key(spark: SparkSession) -> bytes:
    """Return the key in ``SECRET_KEY_CONF``, or warn and fall back to the insecure default."""
    key = spark.conf.get(SECRET_KEY_CONF, None)
    if not key:
        logging.getLogger(__name__).warning(
            "Set %s, or anyone can undo pseudonyms", SECRET_KEY_CONF
        )
    return (key or _INSECURE_DEFAULT_KEY).encode()


def rewrite(
    text: str, cipher: Cipher, day_first: bool = False
) -> tuple[str, list[tuple[str, int, int]]]:
    """Return the pseudonymized text and the ``(kind, start, end)`` span of each replacement."""
    replacements = sorted(_find_replacements(text, cipher, formats(day_first)))
    spans, offset = [], 0
    for start, end, pseudonym, kind in replacements:
        spans.append((kind, start + offset, start + offset + len(pseudonym)))
        offset += len(pseudonym) - (end - start)
    return _spliced(text, replacements), spans


def _find_replacements(
    text: str, cipher: Cipher, pii_formats: Sequence[PiiFormat]
) -> Iterator[tuple[int, int, str, str]]:
    line_end = 0
    while candidate := PII_PREFILTER_PATTERN.search(text, line_end):
        line_start = text.rfind("\n", 0, candidate.start()) + 1
        line_end = text.find("\n", candidate.start()) + 1 or len(text)
        line = text[line_start:line_end]
        for pii_format in pii_formats:
            matches = list(_find_valid_matches(pii_format, line, cipher))
            for start, end, pseudonym in matches:
                yield line_start + start, line_start + end, pseudonym, pii_format.kind
            # Mask the matched spans so lower-priority formats cannot match them again.
            line = _spliced(
                line, [(start, end, "\n" * (end - start)) for start, end, _ in matches]
            )


def _find_valid_matches(
    pii_format: PiiFormat, line: str, cipher: Cipher
) -> Iterator[tuple[int, int, str]]:
    position = 0
    while match := pii_format.pattern.search(line, position):
        position = match.start() + 1
        if pseudonym := pii_format.rewrite(match, cipher):
            position = match.end()
            yield *match.span("value"), pseudonym


def _spliced(text: str, replacements: list[tuple]) -> str:
    parts, position = [], 0
    for start, end, replacement, *_ in replacements:
        parts += [text[position:start], replacement]
        position = end
    return "".join([*parts, text[position:]])


def _rewrite_texts(docs: DataFrame, cipher: Cipher, day_first: bool) -> DataFrame:
    if not cipher.key:
        raise ValueError("The key must not be empty")

    def rewrite_batch(texts: list[bytes], null_mask: list[bool]) -> dict:
        decoded = (text.decode(errors="replace") for text in texts)
        rewritten, spans = zip(*(rewrite(text, cipher, day_first) for text in decoded))
        texts = [
            None if is_null else text for text, is_null in zip(rewritten, null_mask)
        ]
        return {"text": texts, "replaced": spans}

    return with_computed_columns(
        docs, [encode_utf8("text"), isnull("text")], rewrite_batch, _SCHEMA
    )
