"""Normalize drug names and approval flags."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, isnan, lit, lower, when
from pyspark.sql.types import BooleanType, DataType, NumericType

from toxledger.functions.evaluation import evaluate_once
from toxledger.functions.text import strip, title_case
from toxledger.functions.vocabulary import APPROVED_TEXTS, NOISE_DRUG_NAMES


def is_drug_name(name: Column, noise: Sequence[str] = NOISE_DRUG_NAMES) -> Column:
    """Return whether the name is not a ``noise`` term such as placebo. Nulls propagate."""
    return ~lower(evaluate_once(strip(name))).isin(*map(str.lower, noise))


def clean_drug_name(name: Column, noise: Sequence[str] = NOISE_DRUG_NAMES) -> Column:
    """Trim and title-case the name. Noise such as placebo becomes null; empty strings are kept."""
    return when(is_drug_name(name, noise), title_case(strip(name)))


def approval_flag(
    flag: Column, data_type: DataType, any_text_counts: bool = False
) -> Column:
    """Convert an approval column of any type to a non-null boolean.

    Numbers are true unless zero or NaN. Strings are true if they match ``APPROVED_TEXTS`` or, with
    ``any_text_counts``, if they are non-empty.
    """
    if isinstance(data_type, BooleanType):
        is_approved = flag
    elif isinstance(data_type, NumericType):
        is_approved = (flag != 0) & ~isnan(flag)
    elif any_text_counts:
        is_approved = flag.cast("string") != ""
    else:
        is_approved = lower(flag.cast("string")).isin(*APPROVED_TEXTS)
    return coalesce(is_approved, lit(False))
