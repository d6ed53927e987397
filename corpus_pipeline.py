"""Clean and tokenize raw documents for language model training.

Each stage takes a SparkSession, the output of the previous stage, and the input table directory.
Every stage except the last preserves the input columns, regardless of their names, and every
stage returns an empty DataFrame for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, size, struct, when

from toxledger.llm import bpe
from toxledger.llm.leaks.decontamination import decontaminate
from toxledger.llm.neardup.groups import drop_near_duplicates
from toxledger.llm.privacy.pseudonyms import pseudonymize, require_key, get_session_key
from toxledger.llm.quality.label_model import score_quality
from toxledger.llm.quality.measures import measure
from toxledger.llm.queries import get_multilingual_ranks_path
from toxledger.session import get_session
from toxledger.sources.scratch import materialize
from toxledger.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail the quality rules, including all rows with null or empty text."""
    metrics_df = materialize(measure(_pack_row(docs)).drop("text"))
    return score_quality(metrics_df).where("kept").select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate group, deduplicating by ID and dropping null IDs."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents covering at least half of a benchmark item, plus duplicate and null IDs."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with pseudonyms. No rows are dropped, and null text stays null."""
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        n_chars = when(size("replaced") > 0, length).otherwise(col("row.n_chars"))
        row = row.withField("n_chars", n_chars)
    pseudonymized_df = pseudonymize(_pack_row(docs), get_session_key(spark))
    return pseudonymized_df.select(row.alias("row")).select("row.*")


def tokenize(
    spark: SparkSession, docs: DataFrame, sf_dir: str, verify: bool = True
) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` to every row.

    With ``verify``, a second pass decodes the tokens and adds ``round_trip``, which is true if
    the result matches the text. These three columns overwrite any existing columns of the same
    name; all other columns are preserved.
    """
    ranks_path = get_multilingual_ranks_path()
    encoded_df = bpe.encode(docs, ranks_path)
    if not verify:
        return encoded_df
    decoded_df = bpe.decode(_pack_row(encoded_df, "token_ids"), ranks_path)
    matches_text = col("decoded") == coalesce("row.text", lit("")).cast("binary")
    return decoded_df.select(
        col("row").withField("round_trip", matches_text).alias("row")
    ).select("row.*")


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", replace_personal_data),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _pack_row(docs: DataFrame, column: str = "text") -> DataFrame:
    """Select ``column`` and a ``row`` struct of all input columns, to avoid name collisions."""
    return docs.select(struct("*").alias("row"), column)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data_dir", help="the folder with documents and benchmark")
    parser.add_argument("output", help="a new folder for the tokenized documents")
    parser.add_argument(
        "--trial-key", action="store_true", help="allow the public pseudonym key"
    )
    args, session = parser.parse_args(), get_session()
    if not args.trial_key:
        require_key(session)
    run(session, args.data_dir).write.parquet(args.output)
