"""Tests for column expressions against hand-computed cases and equivalent Python functions."""

import json
import random
import sys
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import col, struct
from pyspark.sql.types import DataType

from tests.support import make_df
from toxledger.functions import dosage, drugs, events, numbers, studies, text, times


@pytest.fixture
def check(spark):
    """Return a helper that asserts a column function maps each key of ``cases`` to its value."""

    def assert_cases(column_fn, cases: dict, input_types: str = "string") -> None:
        columns = [f"argument_{i}" for i in range(len(input_types.split()))]
        schema = ", ".join(
            f"{name} {dtype}" for name, dtype in zip(columns, input_types.split())
        )
        inputs = [
            (i, *(key if len(columns) > 1 else [key])) for i, key in enumerate(cases)
        ]
        df = make_df(spark, f"case_no int, {schema}", inputs)
        results = dict(df.select("case_no", column_fn(*map(col, columns))).collect())
        assert {key: results[i] for i, key in enumerate(cases)} == cases

    return assert_cases


def random_texts(alphabet: str) -> list[str]:
    rng = random.Random(0)
    return ["".join(rng.choices(alphabet, k=rng.randrange(9))) for _ in range(3000)]


def test_strip_matches_python(check):
    texts = random_texts("ab\u200b\ufeff" + text.WHITESPACE)
    check(text.strip, {s: s.strip() for s in texts} | {None: None})


def test_strip_matches_python_at_printable_ascii_boundaries(check):
    texts = random_texts("!~a  \x00\x1f\x7f\x85é\u3000")
    check(text.strip, {s: s.strip() for s in texts})


def test_json_string_matches_python(check):
    texts = random_texts('a !#[]~/"\\\n\x01\x7fé😀')
    expected = {s: json.dumps(s, ensure_ascii=False) for s in texts}
    check(text.json_string, expected | {None: None})


def test_title_case_matches_python(check):
    texts = random_texts("aZ  -5'_éÉβΒßǆﬁµªŉʼ注😀\u0301\n")
    check(text.title_case, {s: s.title() for s in texts} | {None: None})


def test_to_number_parses_only_finite_decimals(check):
    valid_cases = {
        "12": 12,
        "+12": 12,
        "12.": 12,
        ".5": 0.5,
        "-12e-1": -1.2,
        " 7\t\n": 7,
    }
    invalid_inputs = [
        "",
        ".",
        "3d",
        "3f",
        "0x1p2",
        "NaN",
        "inf",
        "1e999",
        "1,200",
        "\xa07",
        "7\u2028",
        "٣",
        None,
    ]
    check(numbers.to_number, valid_cases | dict.fromkeys(invalid_inputs))
    check(
        numbers.to_number,
        {0.1: 0.1, 1e300: 1e300, float("inf"): None, float("nan"): None},
        "double",
    )


def test_one_decimal_matches_python(check):
    values = [step / 200 for step in range(20_000)] + [1234567.25, 1e15, 0.049999, 9.95]
    values += [2.0**53 + 2, 1.2345678901234567e17, 123456789012345678901234.0]
    check(numbers.one_decimal, {value: f"{value:.1f}" for value in values}, "double")


def test_whole_part_truncates_toward_zero_without_overflow(check):
    check(
        numbers.whole_part,
        {2.5: 2, -2.5: -2, -0.5: 0, 1e30: 1e30, None: None},
        "double",
    )


def test_whole_digits_are_exact_at_every_magnitude(check):
    rng = random.Random(1)
    values = [
        float(int(rng.uniform(-1, 1) * 2.0**power)) for power in range(0, 1024, 3)
    ]
    values += [2.0**63, -(2.0**63), 2.0**63 - 1024, 1e19, 1e22, sys.float_info.max]
    expected = {value: str(int(value)) for value in values}
    check(numbers.whole_digits, expected | {None: None}, "double")


def test_plain_decimal_avoids_scientific_notation(check):
    cases = {
        3.0: "3.0",
        1e7: "10000000.0",
        -12345678.25: "-12345678.25",
        -5.25e-4: "-0.000525",
    }
    check(
        numbers.plain_decimal,
        cases | {1e-5: "0.00001", 1.05e8: "105000000.0"},
        "double",
    )


def test_month_is_extracted_in_utc(check):
    month_end = datetime(2020, 1, 31, 23, 59, 59, 999_999, UTC)
    check(times.utc_month, {month_end: "2020-01", None: None}, "timestamp")


def test_clean_drug_name(check):
    valid_cases = {
        " aspirin ": "Aspirin",
        "5-fluoro ALFA-2b": "5-Fluoro Alfa-2B",
        "a  b": "A  B",
        " ": "",
    }
    null_cases = dict.fromkeys(["n/a", "PLACEBO ", "nan", "not specified", "NA", None])
    check(
        drugs.clean_drug_name,
        valid_cases | null_cases | {"placebo tablet": "Placebo Tablet"},
    )


@pytest.mark.parametrize(
    ("kind", "any_text_counts", "cases"),
    [
        (
            "string",
            False,
            {"Approved": True, "1": True, "y": False, " yes": False, None: False},
        ),
        ("string", True, {"false": True, " ": True, "": False, None: False}),
        ("bigint", False, {2: True, -1: True, 0: False, None: False}),
        ("double", False, {0.5: True, float("nan"): False}),
        ("boolean", True, {True: True, False: False, None: False}),
    ],
)
def test_approval_flags(check, kind, any_text_counts, cases):
    check(
        lambda flag: drugs.approval_flag(flag, DataType.fromDDL(kind), any_text_counts),
        cases,
        kind,
    )


def test_study_ids(check):
    check(studies.nct_id, {"NCT1": "NCT1", " NCT1": None, "EUCTR1": None})
    check(
        studies.registry_source,
        {"ChiCTR1": "china_registry", "nct1": "other", None: "unknown"},
    )


def test_unknown_codes_pass_through(check):
    check(
        studies.normalize_phase,
        {"PHASE1/PHASE2": "I/II", "NA": "NA", "phase1": "phase1", None: None},
    )
    check(
        studies.normalize_status,
        {"ACTIVE_NOT_RECRUITING": "Active, not recruiting", "": ""},
    )
    check(studies.normalize_sex, {"FEMALE": "Female", "Both": "Both"})


def test_age_range(check):
    cases = {
        ("18 Years", " 65 Years\xa0"): "18 Years - 65 Years",
        ("N/A", "65 Years"): "65 Years",
        (None, ""): None,
    }
    check(studies.age_range, cases, "string string")


def test_clean_event_name(check):
    check(
        events.clean_event_name,
        {" BACK pain": "Back Pain", "NaN ": None, "none": "None", "": "", None: None},
    )


def test_frequency_pct(check):
    cases = {(1, 3): 33.33, (1, 800): 0.12, (12, 10): 100, (-1, 10): -10}
    null_cases = dict.fromkeys([(0, 0), (-1, 0), (None, 10), (1, None)])
    check(events.frequency_pct, cases | null_cases | {(5, 0): 100}, "double double")


def test_serious_flag(check):
    check(
        events.serious_flag,
        {"Y": True, "Serious": True, "1.0": False, " y": False, None: False},
    )
    check(events.serious_flag, {1: True, 2: False}, "bigint")


def test_parses_dose_route_and_schedule(check):
    cases = {
        "Alphamab 200mg IV every 3 weeks": (200, "mg", "IV", "Q3W"),
        "2.5 mg/kg sc once weekly": (2.5, "mg/kg", "Subcutaneous", "Weekly"),
        "50 mg tablet twice daily": (50, "mg", "Oral", "QD (daily)"),
        "10-20 mg po b.i.d.": (20, "mg", "Oral", "BID"),
        "1,000 mg oral then infusion": (0, "mg", "IV", None),
        ".5 UNITS biweekly": (5, "units", None, "Q2W"),
        "5 mcg/kg bi-weekly": (5, "mcg", None, "Weekly"),
        "5 μg or 7\xa0µg": (7, "µg", None, None),
        "take it once": (None, None, "Intrathecal", "Single dose"),
        "10 gélules, 3 groups, tablets": (None, None, None, None),
        "9" * 50_000 + " doses, then 1 g": (1, "g", None, None),
        None: (None, None, None, None),
    }
    parsers = (dosage.dose_amount, dosage.dose_unit, dosage.route, dosage.schedule)
    check(lambda arm: struct(*(parse(arm) for parse in parsers)), cases)


def test_route_accepts_custom_vocabulary(check):
    check(
        lambda arm: dosage.route(arm, {"Nasal": ["spray"]}),
        {"IV or spray": "Nasal", "IV": None},
    )


def test_dose_summary(check):
    cases = {
        (200, "mg", "IV"): "200.0 mg, IV",
        (None, "mg", "IV"): "IV",
        (None, None, None): None,
    }
    check(dosage.dose_summary, cases, "double string string")


def test_dose_range(check):
    cases = {
        (5, 5): "5.0",
        (0, 5): "0.0 - 5.0",
        (0.25, 0.35): "0.2 - 0.3",
        (1.01, 1.02): "1.0 - 1.0",
    }
    check(
        dosage.dose_range, cases | {(0, 0): None, (None, None): None}, "double double"
    )
