"""Column expressions for adverse event names, frequency and severity."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, lower, when

from toxledger.functions.evaluation import evaluate_once
from toxledger.functions.numbers import percent, round_half_even
from toxledger.functions.text import strip, title_case
from toxledger.functions.vocabulary import SERIOUS_TEXTS

# Minimum grade for severe, life-threatening and fatal events.
HIGH_GRADE_THRESHOLD = 3

_MISSING_NAME = "nan"


def clean_event_name(name: Column) -> Column:
    """Trim and title-case the name. The string ``nan`` becomes null; empty strings are kept."""
    normalized = lower(strip(name))
    return when(evaluate_once(normalized) != _MISSING_NAME, title_case(normalized))


def is_missing_event_name(name: Column) -> Column:
    """Return whether :func:`clean_event_name` would produce null or an empty string."""
    return name.isNull() | lower(strip(name)).isin("", _MISSING_NAME)


def frequency_pct(affected: Column, at_risk: Column) -> Column:
    """Return the percentage of at-risk participants affected, to two decimals and capped at 100.

    If ``at_risk`` is zero, the result is 100 when ``affected`` is positive and null otherwise.
    """
    pct = round_half_even(percent(affected, at_risk), 2)
    exceeds_cap = (pct > 100) | ((at_risk == 0) & (affected > 0))
    return when(exceeds_cap, 100.0).otherwise(pct)


def serious_flag(flag: Column) -> Column:
    """Return whether the flag, cast to a string, marks the event as serious. Null maps to false."""
    return coalesce(lower(flag.cast("string")).isin(*SERIOUS_TEXTS), lit(False))


def is_high_grade(grade: Column) -> Column:
    """Return whether the grade is 3 or higher. Nulls propagate."""
    return grade >= HIGH_GRADE_THRESHOLD
