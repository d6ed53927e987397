"""Split publications into sentences and tag each sentence with the drugs it refers to."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    desc,
    isnotnull,
    isnull,
    last,
    lit,
    lower,
    posexplode,
    split,
    struct,
    transform,
    zeroifnull,
)

from toxledger.clinical.drugs import select_drug_study_pairs
from toxledger.clinical.studies import get_study_publications
from toxledger.concurrency import run_concurrently
from toxledger.functions.text import WHITESPACE, strip
from toxledger.operators.joins import filter_connected_pairs, fan_out, lookup
from toxledger.operators.ordered import keep_first_per_group
from toxledger.operators.phrases import find_phrases
from toxledger.operators.rows import union_all, drop_null_rows
from toxledger.sources.scratch import materialize

SENTENCE_KEY = ["pmid_or_doi", "sentence_no"]


def filter_publications_with_text(publications: DataFrame) -> DataFrame:
    """Return the publications with a non-empty ID and non-null text."""
    return publications.where((col("pmid_or_doi") != "") & col("text").isNotNull())


def split_sentences(publications: DataFrame) -> DataFrame:
    """Split the first text of each publication into non-empty sentences, numbered from 1.

    A sentence ends at ``.``, ``;``, ``!`` or ``?`` followed by whitespace.
    """
    deduplicated = keep_first_per_group(
        filter_publications_with_text(publications), ["pmid_or_doi"], ["row_no"]
    )
    parts = transform(split("text", f"(?<=[.;!?])[{WHITESPACE}]"), strip)
    exploded = posexplode(array_remove(parts, "")).alias("sentence_no", "sentence")
    sentences = deduplicated.select("pmid_or_doi", "row_no", exploded)
    return sentences.withColumn("sentence_no", col("sentence_no") + 1)


def tag_sentences(
    publications: DataFrame,
    drugs: DataFrame,
    relations: DataFrame,
    sentence_filter: Column | None = None,
) -> DataFrame:
    """Return one row per sentence and drug that the sentence refers to.

    A sentence refers to the drugs it mentions. If it mentions none, it inherits those of the
    nearest preceding sentence that does. ``is_linked`` is true if a study of the drug cites the
    publication.

    ``sentence_filter`` is a predicate on ``sentence``. It is equivalent to filtering the result,
    but Spark cannot push that filter below the window and would shuffle every sentence twice.
    """
    sentences, drugs = run_concurrently(
        drugs.sparkSession,
        lambda: materialize(split_sentences(publications)),
        lambda: materialize(drugs.select("drug_name_clean", "study_id")),
    )
    mentions = materialize(
        _find_drug_mentions(sentences, drugs.select("drug_name_clean").distinct())
    )

    subject_key = struct(*SENTENCE_KEY).alias("subject")
    markers = mentions.select(*SENTENCE_KEY, subject_key).distinct()
    # Each marker row sorts just before its sentence, so one shuffle forward-fills the subjects.
    window = Window.partitionBy("pmid_or_doi").orderBy("sentence_no", isnull("subject"))
    last_subject = last("subject", True).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    filtered = (
        sentences if sentence_filter is None else sentences.where(sentence_filter)
    )
    forward_filled = union_all([filtered, markers]).withColumn("subject", last_subject)
    is_named = col("subject.sentence_no").eqNullSafe(col("sentence_no"))
    with_subjects = drop_null_rows(forward_filled, "sentence").withColumn(
        "is_named", is_named
    )

    join_keys = ["drug_name", "pmid_or_doi"]
    cited_pairs = filter_connected_pairs(
        mentions.select(*join_keys).distinct(),
        select_drug_study_pairs(drugs),
        get_study_publications(relations),
    )
    mentions = lookup(mentions, cited_pairs.withColumn("cited", lit(True)), *join_keys)
    mentions = materialize(
        mentions.select(subject_key, "drug_name", isnotnull("cited").alias("is_linked"))
    )
    return fan_out(with_subjects, mentions, "subject").select(
        *SENTENCE_KEY, "drug_name", "row_no", "sentence", "is_named", "is_linked"
    )


def _find_drug_mentions(sentences: DataFrame, drug_names: DataFrame) -> DataFrame:
    """Find the drugs mentioned in each sentence, ignoring matches nested in a longer name."""
    drug_names = materialize(
        drug_names.toDF("drug_name").withColumn("phrase", lower("drug_name"))
    )
    lowered = sentences.select(*SENTENCE_KEY, lower("sentence").alias("said"))
    matches = find_phrases(lowered, "said", drug_names.select("phrase"))
    window = Window.partitionBy(*SENTENCE_KEY).orderBy("start", desc("end"))
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    outermost = matches.withColumn("reached", zeroifnull(prev_max_end)).where(
        "end > reached"
    )
    return (
        lookup(outermost, drug_names, "phrase")
        .select(*SENTENCE_KEY, "drug_name")
        .distinct()
    )
