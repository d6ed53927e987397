"""Tests for the jobs against their SQL definitions and on edge-case and empty tables."""

import random
from concurrent.futures import ThreadPoolExecutor
from hashlib import sha256

import duckdb
import pyarrow.parquet as pq
import pytest

from tests.llm.support import EDGE_CASE_TEXTS, prose, write_corpus
from tests.support import assert_same_rows, rows
from toxledger.llm import queries
from toxledger.sql_definitions import build_sql_query

PER_ROW_JOBS = [
    queries.page_texts,
    queries.license_labels,
    queries.quality_verdicts,
    queries.token_round_trip,
    queries.pseudonymized_texts,
]
PER_DOCUMENT_JOBS = [
    queries.benchmark_contamination,
    queries.language_model_scores,
    queries.near_duplicates,
    queries.repeated_bytes,
    queries.repeated_passages,
    queries.embedding_duplicates,
]
CONFLICTING_COLUMNS = "row place count kept score n_words token_ids replaced component key span_ends seeds"
EMPTY_SHA256 = sha256(b"").hexdigest()


def run_all_jobs(spark, corpus_dir: str) -> dict:
    with ThreadPoolExecutor(4) as pool:
        results = pool.map(lambda job: job(spark, corpus_dir).toArrow(), queries.JOBS)
        return dict(zip(queries.JOBS, results))


@pytest.fixture(scope="module")
def sample(spark, small_export, tmp_path_factory) -> tuple[str, dict]:
    texts = pq.read_table(f"{small_export}/documents.parquet")["text"].to_pylist()
    docs = list(
        enumerate(
            [
                *texts,
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS,
                "cc-BY all rights reserved, CC by",
            ],
            -5,
        )
    )
    benchmark_texts = pq.read_table(f"{small_export}/benchmark.parquet")[
        "text"
    ].to_pylist()
    corpus_dir = write_corpus(
        tmp_path_factory.mktemp("sample"),
        docs,
        [*enumerate(benchmark_texts + EDGE_CASE_TEXTS)],
    )
    return corpus_dir, run_all_jobs(spark, corpus_dir)


@pytest.mark.parametrize(
    "job, statement",
    [
        (queries.license_labels, "license_phrases"),
        (queries.quality_verdicts, "quality_counts"),
        (queries.language_model_scores, "word_scores"),
        (queries.near_duplicates, "near_duplicates"),
        (queries.repeated_bytes, "repeated_bytes"),
        (queries.repeated_passages, "repeated_passages"),
        (queries.benchmark_search, "benchmark_search"),
    ],
)
def test_job_matches_sql_definition(sample, job, statement):
    corpus_dir, results = sample
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{corpus_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(
            build_sql_query(statement, [queries.SQL_FOLDER])
        ).to_arrow_table()
    actual = results[job].select(range(expected.num_columns))
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


def test_jobs_handle_edge_case_tables(spark, tmp_path):
    rng = random.Random(6)
    benchmark_text = prose(rng, 30)
    long_text = prose(rng, 150_000)
    docs = [
        (1, None),
        (2, long_text),
        (3, benchmark_text),
        (3, benchmark_text),
        (3, "a lesser text"),
        (None, benchmark_text),
    ]
    results = run_all_jobs(
        spark,
        write_corpus(
            tmp_path, docs, [(None, benchmark_text), (1, None)], CONFLICTING_COLUMNS
        ),
    )
    for job in PER_ROW_JOBS:
        assert [row[0] for row in rows(results[job])] == [None, 1, 2, 3, 3, 3]
    for job in PER_DOCUMENT_JOBS:
        assert [row[0] for row in rows(results[job])] == [1, 2, 3]

    def get_result(doc_id: int, job) -> tuple:
        return next(row[1:] for row in rows(results[job]) if row[0] == doc_id)

    assert get_result(1, queries.page_texts) == (None, "", 0)
    assert get_result(1, queries.license_labels) == (0, 0, None, None, "", "", 0)
    assert get_result(1, queries.quality_verdicts)[:-1] == (0, 0, 0, 0, 0, True, False)
    assert get_result(1, queries.token_round_trip) == (0, EMPTY_SHA256, EMPTY_SHA256)
    assert get_result(1, queries.pseudonymized_texts) == (None, 0, "")
    assert get_result(1, queries.benchmark_contamination) == (False, 0, 0)
    assert get_result(1, queries.near_duplicates) == (0, 1, True)
    assert get_result(1, queries.repeated_bytes) == (0, 0, 0, EMPTY_SHA256)
    assert get_result(1, queries.repeated_passages) == (0, 0, EMPTY_SHA256)
    assert get_result(1, queries.embedding_duplicates) == (0, 1, True)
    # The long text contains most of the benchmark terms many times, so it outranks the exact match.
    expected_ranking = [(None, 1, 2, 4_769_130_912), (None, 2, 3, 3_453_625_735)]
    assert rows(results[queries.benchmark_search]) == expected_ranking
    assert get_result(2, queries.page_texts)[1] == " ".join(long_text.split())
    assert (
        get_result(2, queries.token_round_trip)[2]
        == sha256(long_text.encode()).hexdigest()
    )
    assert get_result(2, queries.language_model_scores)[1] == 150_001
    assert get_result(3, queries.benchmark_contamination) == (True, 1, 1)
    assert get_result(3, queries.repeated_bytes)[:2] == (
        len(benchmark_text.encode()),
        0,
    )


def test_empty_tables_return_empty_results_with_same_schema(spark, sample, tmp_path):
    for job, result in run_all_jobs(spark, write_corpus(tmp_path, [], [])).items():
        assert (len(result), result.schema) == (0, sample[1][job].schema)
