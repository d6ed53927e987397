"""Mapping adverse event names to organ systems by ordered keyword rules."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lower,
    min_by,
    posexplode,
    split,
    struct,
)

from toxledger.functions.evaluation import evaluate_once
from toxledger.functions.text import first_matching_case, strip
from toxledger.operators.joins import lookup, substring_join
from toxledger.operators.ordered import mode_per_group

# Placeholder for events that match no rule, used where an organ system is required.
UNMAPPED = "Unmapped"

# Maximum number of rules compiled into a single fast expression. Larger rule sets use a join.
MAX_COMPILED_RULES = 128


class OrganRules:
    """Keyword classifier built from a table of ``rule_no``, ``organ_system`` and ``keyword``.

    A rule matches if its keyword is a substring of the lowercased name, even inside a word. The
    match with the lowest ``rule_no`` takes precedence.
    """

    def __init__(
        self, rules_df: DataFrame, max_compiled: int = MAX_COMPILED_RULES
    ) -> None:
        self._rules = rules_df.select("rule_no", "organ_system", "keyword")
        self._head = self._rules.orderBy("rule_no").take(max_compiled + 1)
        self.fits_expression = len(self._head) <= max_compiled
        self._compiled = (
            _compile_rules(self._head) if self._head and self.fits_expression else None
        )

    def organ_system(self, event_name: Column) -> Column:
        """Map an event name to its organ system in one expression. Raises if over the rule limit."""
        if not self.fits_expression:
            raise ValueError(
                "These rules are too many for one expression. Use tag() instead."
            )
        lower_name = lower(event_name)
        return first_matching_case(
            (lower_name.contains(r.keyword), r.organ_system) for r in self._head
        )

    def tag(self, df: DataFrame, name_col: str = "ae_name_clean") -> DataFrame:
        """Add the first matching rule's ``organ_system`` and ``keyword``, null if none matches."""
        text_df = df.withColumn("_text", lower(name_col))
        if self._compiled is None:
            tagged_df = lookup(
                text_df, self._winners(text_df.select("_text").distinct()), "_text"
            )
        else:
            tagged_df = text_df.withColumn("_rule", self._compiled)
        return tagged_df.select(*df.columns, "_rule.organ_system", "_rule.keyword")

    def _winners(self, text_df: DataFrame) -> DataFrame:
        first_match = min_by(struct("organ_system", "keyword"), "rule_no")
        matches_df = substring_join(text_df, "_text", self._rules, "keyword")
        return matches_df.groupBy("_text").agg(first_match.alias("_rule"))


def _compile_rules(rules: list[Row]) -> Column:
    """Compile the rules into one CASE expression, hex-encoding values to prevent SQL injection."""

    def to_hex_literal(text: str) -> str:
        return f"string(X'{text.encode().hex()}')"

    branches = " ".join(
        f"WHEN contains(_text, {to_hex_literal(rule.keyword)}) THEN struct("
        f"{to_hex_literal(rule.organ_system)} AS organ_system, {to_hex_literal(rule.keyword)} AS keyword)"
        for rule in rules
    )
    return evaluate_once(expr(f"CASE {branches} END"))


def classify_event_names(events_df: DataFrame, rules: OrganRules) -> DataFrame:
    """Return each distinct event name with its matching rule, row count and minimum ``row_no``."""
    names_df = events_df.groupBy("ae_name_clean").agg(
        count("ae_name_clean").alias("event_rows"), F.min("row_no").alias("row_no")
    )
    return rules.tag(names_df.where(col("event_rows") > 0))


def find_primary_organs(summaries_df: DataFrame, rules: OrganRules) -> DataFrame:
    """Return the most frequent organ system among each study's listed event names.

    Ties go to the system that appears first. Studies with no matching organ system are omitted.
    """
    names_df = summaries_df.select(
        "study_id",
        posexplode(split("adverse_event_names", ";")).alias("position", "piece"),
    )
    tagged_df = rules.tag(names_df.withColumn("piece", strip(col("piece"))), "piece")
    primary_df = mode_per_group(
        tagged_df, ["study_id"], "organ_system", ties="position"
    )
    return primary_df.withColumnRenamed("organ_system", "primary_toxic_organ_system")


def with_primary_organ(summaries_df: DataFrame, rules: OrganRules) -> DataFrame:
    """Left-join the result of :func:`find_primary_organs` onto the study summaries."""
    return summaries_df.join(
        find_primary_organs(summaries_df, rules), "study_id", "left"
    )
