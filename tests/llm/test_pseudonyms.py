"""Tests that pseudonymization preserves format and validity and is deterministic and reversible.

All numbers, addresses, tokens and keys in this module are synthetic test data.
"""

import ipaddress
import random
import re
from datetime import date, timedelta

import pytest

from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, documents, prose
from toxledger.llm.__main__ import main
from toxledger.llm.privacy.feistel import Cipher, FeistelNetwork
from toxledger.llm.privacy.pseudonyms import (
    SECRET_KEY_CONF,
    pseudonymize,
    depseudonymize,
    rewrite,
    get_session_key,
)

KEY = b"made-up key"

PII_SAMPLES = [
    ("card", "4111 1111 1111 1111"),
    ("card", "378282246310005"),
    ("iban", "GB82 WEST 1234 5698 7654 32"),
    ("iban", "MT84 MALT 0110 0001 2345 MTLC AST0 01S"),
    ("iban", "BE68 5390 0754 7034"),
    ("ssn", "123-45-6789"),
    ("ip", "192.0.2.15"),
    ("phone", "+1 (202) 555-0143"),
    ("phone", "+44 20 7946 0958"),
    ("phone", "(202) 555-0143"),
    ("date", "1984-02-29"),
    ("date", "24.12.2001"),
    ("date", "12/24/2001"),
    ("email", "Zoë.Doe77@mail.example.com"),
    ("secret", 'token = "00ff00ff00ff00ff00ff00ff00ff00ff"'),
    ("secret", "AKIA" + "MADEUPFORTHETEST"),
]


def shape(text: str) -> str:
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub(r"\d", "9", text)))


@pytest.mark.parametrize("size", [1, 2, 7, 100, 1_013])
def test_feistel_network_permutes_its_domain(size):
    network = FeistelNetwork(KEY, "tweak", size)
    ciphertexts = [network.encrypt(value) for value in range(size)]
    assert (
        sorted(ciphertexts)
        == [network.decrypt(ciphertext) for ciphertext in ciphertexts]
        == list(range(size))
    )
    assert size == 1 or all(
        Cipher(KEY).number("", value, size) != value for value in range(size)
    )


@pytest.mark.parametrize("kind, value", PII_SAMPLES)
def test_pseudonym_is_different_valid_value_with_same_format(kind, value):
    text = f"See {value}, please."
    pseudonymized, spans = rewrite(text, Cipher(KEY))
    assert [span[0] for span in spans] == [kind]
    assert value not in pseudonymized and shape(pseudonymized) == shape(text)
    assert rewrite(pseudonymized, Cipher(KEY, step=-1)) == (text, spans)
    assert rewrite(text, Cipher(b"another key"))[0] != pseudonymized


@pytest.mark.parametrize(
    "text",
    [
        "4111 1111 1111 1112",
        "GB83 WEST 1234 5698 7654 32",
        "666-45-6789",
        "192.0.2.256 or 1.2.3.4.5",
        "1983-02-29",
        "version 4.0, 12 apples, 3.14159, @home",
    ],
)
def test_invalid_values_are_left_unchanged(text):
    assert rewrite(text, Cipher(KEY)) == (text, [])


def test_adjacent_values_are_detected_separately():
    for first_kind, first_value in PII_SAMPLES:
        for second_kind, second_value in PII_SAMPLES:
            _, spans = rewrite(f"{first_value} {second_value}", Cipher(KEY))
            assert [span[0] for span in spans] == [first_kind, second_kind], (
                first_value,
                second_value,
            )


@pytest.mark.parametrize(
    "before, parts, after",
    [
        (
            "Bearer ",
            ["eyJtYWRlIjoidXAifQ", "bWFkZS11cC1wYXlsb2Fk", "bWFkZS11cC1zaWdu"],
            ". Next",
        ),
        (
            "sent eyJ",
            ["tYWRlIjoidXAifQ", "bWFkZS11cC1wYXlsb2Fk", "bWFkZS11cC1zaWdu"],
            "",
        ),
        ("token=", ["made-up-0123456789" * 280], " end"),
        ("", ["made", "up-mailbox" * 30], "@" + "department." * 12 + "example.com"),
    ],
)
def test_long_or_dotted_values_are_fully_replaced(before, parts, after):
    text = before + ".".join(parts) + after
    pseudonymized, _ = rewrite(text, Cipher(KEY))
    assert (
        pseudonymized.startswith(before)
        and pseudonymized.endswith(after)
        and shape(pseudonymized) == shape(text)
    )
    assert not any(part[-12:] in pseudonymized for part in parts)
    assert rewrite(pseudonymized, Cipher(KEY, step=-1))[0] == text


def test_iban_match_excludes_trailing_year():
    pseudonymized, spans = rewrite("BE68 5390 0754 7034 2019", Cipher(KEY))
    assert spans == [("iban", 0, 19)] and pseudonymized.endswith(" 2019")


@pytest.mark.parametrize("day_first", [False, True])
def test_slash_dates_map_one_to_one_in_either_field_order(day_first):
    days = [date(1900, 1, 1) + timedelta(offset) for offset in range(73_049)]
    date_strings = sorted(
        {
            f"{day:{date_format}}"
            for day in days
            for date_format in ("%m/%d/%Y", "%d/%m/%Y")
        }
    )
    pseudonymized, _ = rewrite(" ".join(date_strings), Cipher(KEY), day_first)
    assert (
        days[-1] == date(2099, 12, 31) and sorted(pseudonymized.split()) == date_strings
    )
    assert not any(map(str.__eq__, pseudonymized.split(), date_strings))
    assert (
        rewrite(pseudonymized, Cipher(KEY, step=-1), day_first)[0].split()
        == date_strings
    )


def reference_pii_type(value: str) -> str | None:
    """Return the PII type of the whole string, or None, without using the library's patterns."""
    for kind, parse in (("ip", ipaddress.IPv4Address), ("date", date.fromisoformat)):
        try:
            if str(parse(value)) == value and (
                kind == "ip" or value[:2] in ("19", "20")
            ):
                return kind
        except ValueError:
            pass
    if shape(value) == "9" * 16:
        luhn_digits = "".join(
            str(int(digit) * (2 - i % 2)) for i, digit in enumerate(value)
        )
        return "card" if sum(map(int, luhn_digits)) % 10 == 0 else None
    if shape(value) == "999-99-9999":
        area, group, serial = map(int, value.split("-"))
        return "ssn" if 0 < area < 900 and area != 666 and group and serial else None
    if value[:2] == "BE" and shape(value[2:]) == "9" * 14:
        return (
            "iban" if int(value[2:4]) == 98 - int(f"{value[4:]}111400") % 97 else None
        )
    return None


def test_pii_detection_matches_brute_force():
    rng = random.Random(1)
    patterns = [
        "#" * 16,
        "#6#-0#-000#",
        "1#.2##.#.#",
        "1.2.3.4.#",
        "19##-0#-##",
        "##00-01-01",
    ]
    patterns += ["BE" + "#" * 14] * 6 + ["word", "#.#", "x###-##-####"]
    text = "".join(rng.choice(patterns) + rng.choice(" \n,;(") for _ in range(2_000))
    text = " " + re.sub("#", lambda _: rng.choice("0123456789"), text)

    delimiter_positions = [i for i, char in enumerate(text) if char in " \n,;("]
    candidate_spans = (
        (a + 1, b)
        for a in delimiter_positions
        for b in delimiter_positions
        if 0 < b - a < 60
    )
    expected = [
        (kind, a, b)
        for a, b in candidate_spans
        if (kind := reference_pii_type(text[a:b]))
    ]
    pseudonymized, spans = rewrite(text, Cipher(KEY))
    assert spans == expected and len({kind for kind, *_ in spans}) == 5
    assert all(reference_pii_type(pseudonymized[a:b]) == kind for kind, a, b in spans)
    pairs = {(text[a:b], pseudonymized[a:b]) for _, a, b in spans}
    assert len(pairs) == len(dict(pairs)) == len({pseudonym for _, pseudonym in pairs})


def test_pseudonyms_are_consistent_across_formats():
    def get_pseudonym_digits(text: str) -> list[str]:
        return re.findall(r"\d+", rewrite(text, Cipher(KEY))[0])

    assert (
        "".join(get_pseudonym_digits("4111-1111-1111-1111"))
        == get_pseudonym_digits("4111111111111111")[0]
    )
    assert get_pseudonym_digits("+1 (202) 555-0143")[1:] == get_pseudonym_digits(
        "202-555-0143"
    )
    assert (
        get_pseudonym_digits("2001-12-24") == get_pseudonym_digits("24.12.2001")[::-1]
    )
    assert (
        get_pseudonym_digits("December 24, 2001")[1]
        == get_pseudonym_digits("2001-12-24")[0]
    )


def test_pseudonymize_is_consistent_across_documents_and_reversible(spark):
    pii_text = "\n".join(value for _, value in PII_SAMPLES)
    long_text = f"{prose(random.Random(0), 90_000)}\n{pii_text}"
    texts = [pii_text, long_text, "On 5 May 1999.", *EDGE_CASE_TEXTS]
    pseudonymized_df = pseudonymize(documents(spark, dict(enumerate(texts))), KEY)
    actual = collect_by_id(pseudonymized_df)
    assert actual[1].text.endswith(actual[0].text) and len(actual[1].replaced) == len(
        PII_SAMPLES
    )
    assert [actual[doc_id].text for doc_id in range(3, len(texts))] == EDGE_CASE_TEXTS
    assert [
        row.text
        for _, row in sorted(
            collect_by_id(depseudonymize(pseudonymized_df, KEY)).items()
        )
    ] == texts


def test_missing_key_logs_warning(spark, caplog):
    assert get_session_key(spark) and SECRET_KEY_CONF in caplog.text
    new_session = spark.newSession()
    new_session.conf.set(SECRET_KEY_CONF, KEY.decode())
    assert get_session_key(new_session) == KEY


def test_cli_requires_opt_in_to_use_trial_key(spark, small_export, tmp_path):
    command = ["pseudonymized_texts", small_export, str(tmp_path / "result")]
    with pytest.raises(SystemExit, match=SECRET_KEY_CONF):
        main(command)
    assert main([*command, "--trial-key"]) == 0
