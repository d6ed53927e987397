"""Heuristic labeling functions that vote a document good or bad, or abstain."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import expr, when


class Rule(NamedTuple):
    """A pair of SQL predicates over document metrics. The rule abstains if neither is true."""

    name: str
    bad: str
    good: str = "false"

    def vote(self) -> Column:
        """Return a column with 1 for good, -1 for bad and 0 for abstain."""
        return when(expr(self.bad), -1).when(expr(self.good), 1).otherwise(0)


# The absence of one defect does not imply quality, so only rules that detect prose vote good.
RULES = (
    Rule(
        "stop_words",
        bad="n_words >= 20 AND n_stop_words < 0.02 * n_words",
        good="n_stop_words > 0.1 * n_words AND n_stop_words < 0.7 * n_words",
    ),
    Rule(
        "letters",
        bad="n_letters < 0.75 * word_chars",
        good="n_letters - n_capitals > 0.87 * word_chars",
    ),
    Rule(
        "sentences",
        bad="n_ended_lines < 0.2 * n_lines",
        good="n_ended_lines > 0.8 * n_lines AND n_punctuation < 0.4 * n_words",
    ),
    Rule("word_length", bad="word_chars < 3 * n_words OR word_chars > 10 * n_words"),
    Rule("letter_words", bad="n_letter_words < 0.7 * n_words"),
    Rule("symbols", bad="n_symbols > 0.1 * n_words"),
    Rule("punctuation", bad="n_punctuation > 0.5 * n_words"),
    Rule("capitals", bad="n_capitals > 0.4 * n_letters"),
    Rule("top_word", bad="n_words >= 20 AND n_top_word > 0.25 * n_words"),
    Rule(
        "repetition",
        bad="n_dup_lines > 0.3 * n_lines OR n_repeat_words > 0.3 * n_words",
    ),
    Rule("bullets", bad="n_bullet_lines > 0.9 * n_lines"),
)
