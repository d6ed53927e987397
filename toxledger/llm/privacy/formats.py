"""Patterns, validation and format-preserving pseudonymization for each PII type.

A pseudonym passes the same validation as the original value and preserves its punctuation. Equal
values map to equal pseudonyms regardless of punctuation.
"""

import re
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from functools import cache, partial
from string import ascii_lowercase, digits
from typing import NamedTuple

from toxledger.llm.privacy.feistel import Cipher

# Dates are permuted within this inclusive range.
FIRST_DAY = date(1900, 1, 1)
LAST_DAY = date(2099, 12, 31)
MONTHS = (
    "January February March April May June July August September October November December"
).split()

# Country codes from the IBAN registry (ISO 13616), keyed by IBAN length.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}

# Longer values are permuted in chunks of this many characters to keep the runtime linear.
_CHUNK_LENGTH = 256

# Valid values of an IPv4 octet, keyed by digit count.
_OCTET_RANGES = {1: range(10), 2: range(10, 100), 3: range(100, 256)}


class PiiFormat(NamedTuple):
    """A PII format. ``rewrite`` pseudonymizes the ``value`` group, or returns None if invalid."""

    kind: str
    pattern: re.Pattern
    rewrite: Callable[[re.Match, Cipher], str | None]


def compute_luhn_digit(payload: str) -> str:
    """Return the Luhn check digit for a card number payload."""
    weighted = (
        int(digit) * (2 - position % 2)
        for position, digit in enumerate(reversed(payload))
    )
    return str(-sum(sum(divmod(value, 10)) for value in weighted) % 10)


def compute_iban_check_digits(country: str, account: str) -> str:
    """Return the two IBAN check digits for a country code and account number."""
    number = int("".join(str(int(char, 36)) for char in f"{account}{country}00"))
    return f"{98 - number % 97:02d}"


def _extract_digits(text: str) -> str:
    return "".join(char for char in text if char in digits)


def _replace_digits(text: str, new_digits: str) -> str:
    digit_iter = iter(new_digits)
    return "".join(next(digit_iter) if char in digits else char for char in text)


def _permute_chars(
    cipher: Cipher, tweak: str, text: str, char_classes: Sequence[str] = (digits,)
) -> str:
    """Permute characters within their class, preserving case and characters outside all classes."""
    lowered = [char.lower() if char.isascii() else char for char in text]
    alphabets = [
        next((members for members in char_classes if char in members), char)
        for char in lowered
    ]
    permuted = []
    for start in range(0, len(text), _CHUNK_LENGTH):
        chunk = slice(start, start + _CHUNK_LENGTH)
        chunk_tweak = f"{tweak} from {start}" if start else tweak
        permuted += cipher.symbols(chunk_tweak, lowered[chunk], alphabets[chunk])
    return "".join(
        new.upper() if old.isupper() else new for old, new in zip(text, permuted)
    )


def _rewrite_secret(match: re.Match, cipher: Cipher) -> str:
    hex_letters = ascii_lowercase[:6]
    other_letters = ascii_lowercase[6:]
    return _permute_chars(
        cipher, "secret", match["value"], (digits, hex_letters, other_letters)
    )


def _rewrite_email(match: re.Match, cipher: Cipher) -> str:
    local_part, domain = match["value"].split("@")
    local_part = _permute_chars(
        cipher, f"email {domain.lower()}", local_part, (digits, ascii_lowercase)
    )
    return f"{local_part}@{domain}"


def _rewrite_iban(match: re.Match, cipher: Cipher) -> str | None:
    compact = match["value"].replace(" ", "")
    country = compact[:2]
    check_digits = compact[2:4]
    account = compact[4:]
    if len(account) < 11 or check_digits != compute_iban_check_digits(country, account):
        return None
    account = _permute_chars(
        cipher, f"iban {country}", account, (digits, ascii_lowercase)
    )
    char_iter = iter(country + compute_iban_check_digits(country, account) + account)
    return "".join(char if char == " " else next(char_iter) for char in match["value"])


def _rewrite_card(match: re.Match, cipher: Cipher) -> str | None:
    number = _extract_digits(match["value"])
    if number[-1] != compute_luhn_digit(number[:-1]):
        return None
    payload = number[0] + _permute_chars(cipher, f"card {number[0]}", number[1:-1])
    return _replace_digits(match["value"], payload + compute_luhn_digit(payload))


def _is_valid_ssn(number: str) -> bool:
    area, group, serial = number.split("-")
    return "000" < area < "900" and area != "666" and group != "00" and serial != "0000"


def _rewrite_ssn(match: re.Match, cipher: Cipher) -> str | None:
    if not _is_valid_ssn(match["value"]):
        return None
    number = _permute_chars(cipher, "ssn", match["value"])
    while not _is_valid_ssn(number):
        number = _permute_chars(cipher, "ssn", number)
    return number


def _rewrite_ip_address(match: re.Match, cipher: Cipher) -> str | None:
    parts = match["value"].split(".")
    octets = [int(part) for part in parts]
    alphabets = [_OCTET_RANGES[len(part)] for part in parts]
    if any(octet not in alphabet for octet, alphabet in zip(octets, alphabets)):
        return None
    return ".".join(map(str, cipher.symbols("ip", octets, alphabets)))


def _rewrite_phone(match: re.Match, cipher: Cipher) -> str | None:
    number = _extract_digits(match["value"])
    if not 8 <= len(number) <= 15:
        return None
    # Preserve the calling code prefix: one digit for zones 1 and 7, two for all others.
    prefix_len = 0 if match["value"][0] != "+" else 1 if number[0] in "17" else 2
    return _replace_digits(
        match["value"],
        number[:prefix_len] + _permute_chars(cipher, "phone", number[prefix_len:]),
    )


def _permute_date(value: date, cipher: Cipher) -> date:
    n_days = (LAST_DAY - FIRST_DAY).days + 1
    return FIRST_DAY + timedelta(
        cipher.number("date", (value - FIRST_DAY).days, n_days)
    )


def _rewrite_date(match: re.Match, cipher: Cipher, earliest_day: int = 1) -> str | None:
    """Permute a date among the dates whose day of month is at least ``earliest_day``."""
    has_month_name = match["month"] in MONTHS
    month = MONTHS.index(match["month"]) + 1 if has_month_name else int(match["month"])
    try:
        value = date(int(match["year"]), month, int(match["day"]))
    except ValueError:
        return None
    value = _permute_date(value, cipher)
    while value.day < earliest_day:
        value = _permute_date(value, cipher)
    fields = {
        "year": str(value.year),
        "month": MONTHS[value.month - 1] if has_month_name else f"{value.month:02d}",
        "day": str(value.day) if has_month_name else f"{value.day:02d}",
    }
    text = match["value"]
    offset = match.start("value")
    for name in sorted(fields, key=match.start, reverse=True):
        text = (
            text[: match.start(name) - offset]
            + fields[name]
            + text[match.end(name) - offset :]
        )
    return text


def _compile_standalone_pattern(pattern: str) -> re.Pattern:
    """Compile ``pattern`` so that it does not match inside a longer word or number."""
    return re.compile(
        rf"(?<![\w+])(?<!\d[-./])(?P<value>{pattern})(?!\w|[-./]\d)", re.ASCII
    )


_YEAR = r"(?P<year>(?:19|20)\d\d)"
_DAY = r"(?P<day>\d\d?)"
_MONTH = r"(?P<month>\d\d?)"
_MONTH_NAME_PATTERN = f"(?P<month>{'|'.join(MONTHS)})"
_SECRET_NAME_PATTERN = (
    r"""(?i:key|token|secret|password)["']?[ \t]{0,3}[:=][ \t]{0,3}["']?"""
)
_SECRET_PREFIX_PATTERN = "AKIA|eyJ|gh[pousr]_|sk-|xox[abp]-|Bearer "
_SECRET_PATTERN = rf"(?a)(?:{_SECRET_NAME_PATTERN}|\b(?:{_SECRET_PREFIX_PATTERN}))(?P<value>(?:\.?[\w+/-]){{16,}}+)"
_EMAIL_PATTERN = r"(?<![\w.+-])(?P<value>[\w.+-]++@(?:[\w-]++\.)+[A-Za-z]{2,})"
_KNOWN_IBAN_PATTERN = "|".join(
    rf"(?:{countries.replace(' ', '|')})\d\d(?: ?[A-Z\d]){{{length - 4}}}"
    for length, countries in IBAN_COUNTRIES.items()
)
_IBAN_COUNTRY_PATTERN = "|".join(" ".join(IBAN_COUNTRIES.values()).split())
_GENERIC_IBAN_PATTERN = r"[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?\d{1,3})?"
_CARD_PATTERN = r"\d{4}(?:[ -]?\d{4}){3}|3\d{3}[ -]\d{6}[ -]\d{5}|[2-6]\d{12,18}"
_ISO_DATE_PATTERN = (
    rf"(?a)(?<![\w-])(?P<value>{_YEAR}-(?P<month>\d\d)-(?P<day>\d\d))(?!-?\d)"
)

# Every PII value contains or follows a match of this pattern, and never spans multiple lines.
PII_PREFILTER_PATTERN = re.compile(f"[0-9@:=]|{_SECRET_PREFIX_PATTERN}")


@cache
def formats(day_first: bool) -> tuple[PiiFormat, ...]:
    """Return all PII formats in priority order. The earlier format wins if valid matches overlap.

    Slash-separated dates are parsed in the preferred field order when possible. Otherwise the day
    is above 12 in both the date and its pseudonym, so the pseudonym cannot be misread in the
    preferred order. IBANs are matched at their country's length so that a match cannot consume a
    trailing number.
    """
    field_orders = [rf"{_MONTH}/{_DAY}/{_YEAR}", rf"{_DAY}/{_MONTH}/{_YEAR}"]
    preferred_order, fallback_order = field_orders[::-1] if day_first else field_orders
    return (
        PiiFormat("secret", re.compile(_SECRET_PATTERN), _rewrite_secret),
        PiiFormat("email", re.compile(_EMAIL_PATTERN), _rewrite_email),
        PiiFormat(
            "iban",
            _compile_standalone_pattern(rf"(?=[A-Z]{{2}}\d)(?:{_KNOWN_IBAN_PATTERN})"),
            _rewrite_iban,
        ),
        PiiFormat(
            "iban",
            _compile_standalone_pattern(
                rf"(?=[A-Z]{{2}}\d)(?!{_IBAN_COUNTRY_PATTERN}){_GENERIC_IBAN_PATTERN}"
            ),
            _rewrite_iban,
        ),
        PiiFormat(
            "phone",
            _compile_standalone_pattern(
                r"\+1[ .-]?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}"
            ),
            _rewrite_phone,
        ),
        PiiFormat("card", _compile_standalone_pattern(_CARD_PATTERN), _rewrite_card),
        PiiFormat(
            "ssn", _compile_standalone_pattern(r"\d{3}-\d\d-\d{4}"), _rewrite_ssn
        ),
        PiiFormat(
            "ip",
            _compile_standalone_pattern(r"\d{1,3}(?:\.\d{1,3}){3}"),
            _rewrite_ip_address,
        ),
        PiiFormat(
            "phone",
            _compile_standalone_pattern(r"(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}"),
            _rewrite_phone,
        ),
        PiiFormat("date", re.compile(_ISO_DATE_PATTERN), _rewrite_date),
        PiiFormat(
            "date",
            _compile_standalone_pattern(rf"{_DAY}\.{_MONTH}\.{_YEAR}"),
            _rewrite_date,
        ),
        PiiFormat("date", _compile_standalone_pattern(preferred_order), _rewrite_date),
        PiiFormat(
            "date",
            _compile_standalone_pattern(fallback_order),
            partial(_rewrite_date, earliest_day=13),
        ),
        PiiFormat(
            "date",
            _compile_standalone_pattern(rf"{_DAY} {_MONTH_NAME_PATTERN} {_YEAR}"),
            _rewrite_date,
        ),
        PiiFormat(
            "date",
            _compile_standalone_pattern(rf"{_MONTH_NAME_PATTERN} {_DAY}, {_YEAR}"),
            _rewrite_date,
        ),
        PiiFormat(
            "phone",
            _compile_standalone_pattern(r"\+[1-9](?:\)?[ .-]?\(?\d){7,14}"),
            _rewrite_phone,
        ),
    )
