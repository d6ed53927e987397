"""Dose, route and schedule, parsed from free text such as ``200mg IV every 3 weeks``."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    when,
    zip_with,
)

from toxledger.functions.numbers import one_decimal
from toxledger.functions.text import (
    WHITESPACE,
    WORD_CHARACTER,
    build_alternation_pattern,
    blank_to_null,
    label_by_phrase,
)
from toxledger.functions.vocabulary import DOSE_UNITS, ROUTE_WORDS, SCHEDULE_PHRASES


def _dose_pattern(units: Sequence[str]) -> str:
    # The lookbehind and possessive quantifiers keep matching linear-time on long digit sequences.
    amount_pattern = r"(?<!\d)(\d++\.?\d*+)"
    return f"{amount_pattern}[{WHITESPACE}]*+({build_alternation_pattern(units)})(?!{WORD_CHARACTER})"


def _extract_dose_group(text: Column, units: Sequence[str], group: int) -> Column:
    return blank_to_null(regexp_extract(lower(text), _dose_pattern(units), group))


def extract_all_doses(text: Column, units: Sequence[str] = DOSE_UNITS) -> Column:
    """Extract all doses, removing thousands separators: ``1,200mg`` becomes ``1200 mg``."""
    normalized = regexp_replace(lower(text), r"(?<=\d),(?=\d{3})", "")
    matches = (
        regexp_extract_all(normalized, lit(_dose_pattern(units)), group)
        for group in (1, 2)
    )
    return zip_with(*matches, lambda amount, unit: concat_ws(" ", amount, unit))


def dose_amount(text: Column, units: Sequence[str] = DOSE_UNITS) -> Column:
    """Extract the first number followed by a unit. Only digits match: ``10-20 mg`` returns 20."""
    return _extract_dose_group(text, units, 1).cast("double")


def dose_unit(text: Column, units: Sequence[str] = DOSE_UNITS) -> Column:
    """Extract the lowercase unit for :func:`dose_amount`, without unit conversion."""
    return _extract_dose_group(text, units, 2)


def route(text: Column, rules: Mapping[str, Sequence[str]] = ROUTE_WORDS) -> Column:
    """Extract the route of administration. Precedence follows rule order, not text position."""
    return label_by_phrase(text, rules)


def schedule(
    text: Column, rules: Mapping[str, Sequence[str]] = SCHEDULE_PHRASES
) -> Column:
    """Extract the dosing schedule. Rules are matched in order, so ``twice daily`` maps to daily."""
    return label_by_phrase(text, rules)


def dose_summary(amount: Column, unit: Column, *details: Column) -> Column:
    """Concatenate the non-null parts, e.g. ``200.0 mg, IV, Q3W``. Return null if there are none."""
    dose = when(amount.isNotNull(), concat_ws(" ", amount.cast("string"), unit))
    return blank_to_null(concat_ws(", ", dose, *details))


def dose_range(least: Column, greatest: Column) -> Column:
    """Format a range such as ``5.0 - 20.0``. Equal bounds return one dose, or null if zero."""
    range_text = concat_ws(" - ", one_decimal(least), one_decimal(greatest))
    return when(least != greatest, range_text).when(least != 0, one_decimal(least))


def combination_flag(drug_arms: Column) -> Column:
    """Flag studies with more than one distinct drug arm as combinations. Null maps to false."""
    return coalesce(drug_arms > 1, lit(False))
