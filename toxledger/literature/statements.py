"""Extract dose-finding results and graded adverse events from tagged sentences."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    count_distinct,
    get,
    inline,
    length,
    lit,
    lower,
    max_by,
    md5,
    regexp_extract_all,
    reverse,
    size,
    split,
    struct,
    unhex,
    when,
)

from toxledger.functions.dosage import extract_all_doses
from toxledger.functions.text import WHITESPACE, contains_any
from toxledger.literature.sentences import SENTENCE_KEY
from toxledger.operators.joins import filter_connected_pairs, lookup
from toxledger.operators.phrases import WORD_CHAR_PATTERN, find_phrases
from toxledger.operators.rows import filter_without_pushdown, drop_null_rows
from toxledger.sources.scratch import materialize

# Trigger terms for each finding type.
TERMS = {
    "dlt": ("dlt", "dlts", "dose limiting"),
    "mtd": ("mtd", "maximum tolerated dose"),
    "rp2d": (
        "rp2d",
        "recommended dose",
        "recommended phase 2 dose",
        "recommended phase ii dose",
    ),
    "pattern": ("dose dependent", "dose related"),
}

# Dose patterns only count if they concern toxicity. Sentences about objectives report no results.
TOXICITY_WORDS = ("toxicity", "toxicities", "adverse")
OBJECTIVE_WORDS = ("endpoint", "objective", "assessed")

# Negation cues that directly precede or follow a term.
PRE_NEGATIONS = ("no", "not", "without")
POST_NEGATIONS = ("not", "was not", "were not")

_WHITESPACE_PATTERN = f"[{WHITESPACE}]++"
_WORD_SEPARATOR_PATTERN = f"[-{WHITESPACE}]"


def mentions_finding() -> Column:
    """Return whether ``sentence`` is a candidate for :func:`findings`."""
    lowered = lower("sentence")
    terms = [term for synonyms in TERMS.values() for term in synonyms]
    # The substring check is much cheaper than the regexes and rules out most sentences.
    first_words = dict.fromkeys(term.split()[0] for term in terms)
    return (
        contains_any(lowered, first_words)
        & lowered.rlike(_words(terms))
        & ~lowered.rlike(_words(OBJECTIVE_WORDS))
    )


def mentions_grade() -> Column:
    """Return whether ``sentence`` is a candidate for :func:`extract_graded_events`."""
    return lower("sentence").contains("grade")


def findings(tagged: DataFrame) -> DataFrame:
    """Return one row per tagged sentence and finding type, based on the leftmost matching term.

    For an affirmed maximum tolerated or recommended dose, ``dose_value`` is the first dose after
    the term, falling back to the last dose before it.
    """
    lowered = lower("sentence")

    def split_on_term(finding_type: str) -> Column:
        is_applicable = (
            lowered.rlike(_words(TOXICITY_WORDS))
            if finding_type == "pattern"
            else lit(True)
        )
        parts = when(is_applicable, split(lowered, _words(TERMS[finding_type]), 2))
        return struct(lit(finding_type).alias("finding_type"), parts.alias("sides"))

    candidates = tagged.where(mentions_finding())
    exploded = candidates.select("*", inline(array(*map(split_on_term, TERMS))))

    before = col("sides")[0]
    after = col("sides")[1]
    parenthetical = rf"(?:{_WORD_SEPARATOR_PATTERN}*+\({WORD_CHAR_PATTERN}++\))?"
    negated_before = before.rlike(
        rf"{_words(PRE_NEGATIONS)}{_WORD_SEPARATOR_PATTERN}++\z"
    )
    affirmed = ~(
        negated_before
        | after.rlike(
            rf"\A{parenthetical}{_WORD_SEPARATOR_PATTERN}++{_words(POST_NEGATIONS)}"
        )
    )
    dose = coalesce(
        get(extract_all_doses(after), 0), get(reverse(extract_all_doses(before)), 0)
    )
    return exploded.where(size("sides") == 2).select(
        *SENTENCE_KEY,
        "drug_name",
        "finding_type",
        affirmed.alias("affirmed"),
        when(affirmed & col("finding_type").isin("mtd", "rp2d"), dose).alias(
            "dose_value"
        ),
        "sentence",
        "row_no",
        "is_linked",
    )


def extract_graded_events(
    tagged: DataFrame, drug_studies: DataFrame, events: DataFrame
) -> DataFrame:
    """Extract graded adverse events, such as ``grade 3 rash``, from a drug's linked publications.

    Mentions are resolved to the longest matching event name in ``events``. ``in_registry`` is true
    if any study of the drug reported that event, regardless of grade.
    """
    event_name = col("ae_name_clean")
    study_events = materialize(
        filter_without_pushdown(
            events.select("study_id", event_name), event_name != ""
        ).distinct()
    )
    vocabulary = study_events.groupBy(lower(event_name).alias("phrase")).agg(
        F.min(event_name).alias("ae_name_clean")
    )
    vocabulary = materialize(vocabulary)
    max_name_length = vocabulary.agg(F.max(length("phrase"))).first()[0] or 0
    mentions = materialize(
        _extract_grade_mentions(tagged.where("is_linked"), max_name_length + 1)
    )

    contexts = mentions.select("rest_id", "rest").distinct()
    prefix_matches = find_phrases(
        materialize(contexts), "rest", vocabulary.select("phrase")
    ).where("start = 0")
    longest_matches = prefix_matches.groupBy("rest_id").agg(
        max_by("phrase", "end").alias("phrase")
    )
    resolved = lookup(
        mentions, lookup(longest_matches, vocabulary, "phrase"), "rest_id", how="inner"
    )
    num_publications = count_distinct("pmid_or_doi").alias("num_publications")
    counts = materialize(
        resolved.groupBy("drug_name", event_name, "grade").agg(num_publications)
    )

    pairs = counts.select("drug_name", event_name).distinct()
    registry_pairs = filter_connected_pairs(
        pairs, drug_studies, drop_null_rows(study_events)
    )
    flagged = counts.join(
        registry_pairs.withColumn("in_registry", lit(True)), pairs.columns, "left"
    )
    return flagged.fillna({"in_registry": False})


def _extract_grade_mentions(tagged: DataFrame, context_chars: int) -> DataFrame:
    """Extract each non-negated ``grade``, with up to ``context_chars`` after it as ``rest``."""
    pattern = lit(
        f"(?s)(?<!{WORD_CHAR_PATTERN})((?:no|without){_WHITESPACE_PATTERN})?grade{_WHITESPACE_PATTERN}"
        f"≥?([1-5])(?:[/-][1-5])?{_WHITESPACE_PATTERN}(?=(.{{0,{context_chars}}}))"
    )
    groups = (
        regexp_extract_all(lower("sentence"), pattern, group_index).alias(name)
        for group_index, name in enumerate(["denial", "grade", "rest"], start=1)
    )
    mentions = tagged.select("drug_name", "pmid_or_doi", inline(arrays_zip(*groups)))
    derived_cols = {"grade": col("grade").cast("int"), "rest_id": unhex(md5("rest"))}
    return mentions.where(col("denial") == "").drop("denial").withColumns(derived_cols)


def _words(phrases: Iterable[str]) -> str:
    """Build a whole-word regex for ``phrases``, allowing hyphens or whitespace between words."""
    alternatives = "|".join(
        f"{_WORD_SEPARATOR_PATTERN}++".join(phrase.split()) for phrase in phrases
    )
    return f"(?<!{WORD_CHAR_PATTERN})(?:{alternatives})(?!{WORD_CHAR_PATTERN})"
