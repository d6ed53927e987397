"""Tests for the pipeline on a corpus with injected defects. All texts and PII are synthetic."""

import random

import corpus_pipeline
from tests.llm.support import collect_by_id, replace_random_words, prose, write_corpus
from tests.support import make_df, rows
from toxledger.sources.scratch import materialize
from toxledger.sources.tables import read_table


def test_each_stage_removes_only_its_target_documents(spark, tmp_path):
    rng = random.Random(11)
    clean_texts = {doc_id: prose(rng, 200) for doc_id in range(12)}
    benchmark_text = prose(rng, 30)
    injected_docs = [
        (20, None),
        (21, "too short"),
        (22, clean_texts[0].upper().replace(" ", "!! ")),
        (30, clean_texts[1]),
        (31, replace_random_words(rng, clean_texts[2], 2)),
        (3, clean_texts[3]),
        (None, prose(rng, 200)),
        (40, f"{prose(rng, 100)} {benchmark_text} {prose(rng, 100)}"),
        (50, f"{prose(rng, 200)} Write to jo.doe@example.com."),
    ]
    conflicting_columns = "row kept n_words quality replaced unwanted_id place n_tokens decoded round_trip"
    corpus_dir = write_corpus(
        tmp_path,
        [*clean_texts.items(), *injected_docs],
        [(0, benchmark_text)],
        conflicting_columns,
    )
    remaining_ids_by_stage = [[None, 3, 30, 31, 40, 50], [40, 50], [50], [50]]

    docs_df = input_df = read_table(spark, corpus_dir, "documents")
    for (_, stage), remaining_ids in zip(
        corpus_pipeline.STAGES, remaining_ids_by_stage
    ):
        docs_df = materialize(stage(spark, docs_df, corpus_dir))
        assert docs_df.dtypes == input_df.dtypes
        assert rows(docs_df.drop("doc_id", "text").distinct()) == [
            tuple(conflicting_columns.split())
        ]
        ids = [row.doc_id for row in docs_df.collect()]
        assert sorted(ids, key=str) == sorted([*clean_texts, *remaining_ids], key=str)

    actual = collect_by_id(corpus_pipeline.tokenize(spark, docs_df, corpus_dir))
    assert {doc_id: actual[doc_id].text for doc_id in clean_texts} == clean_texts
    assert "jo.doe" not in actual[50].text and actual[50].text.endswith("@example.com.")
    assert all(
        row.round_trip and row.n_tokens == len(row.token_ids) > 0
        for row in actual.values()
    )
    assert {(row.decoded, row.round_trip, row.row) for row in actual.values()} == {
        ("decoded", True, "row")
    }


def test_pipeline_processes_long_texts_without_truncation(spark, tmp_path):
    rng = random.Random(12)
    long_text = prose(rng, 100_000)
    benchmark_text = prose(rng, 30)
    short_text = prose(rng, 200)
    docs = [
        (1, f"{long_text} Write to jo.doe@example.com."),
        (2, replace_random_words(rng, long_text, 100)),
        (3, f"{prose(rng, 100_000)} {benchmark_text}"),
        (4, f"{prose(rng, 20_000)}{' spam and more spam' * 20_000}"),
        (5, short_text),
    ]
    actual = collect_by_id(
        corpus_pipeline.run(spark, write_corpus(tmp_path, docs, [(0, benchmark_text)]))
    )
    assert sorted(actual) == [1, 5] and actual[5].text == short_text
    assert actual[1].text.startswith(long_text) and "jo.doe" not in actual[1].text
    assert actual[1].round_trip and actual[1].n_tokens > 100_000


def test_n_chars_is_updated_when_pseudonym_changes_length(spark):
    input_rows = [(f"On {day} May 1999.", 14) for day in range(1, 6)]
    docs_df = make_df(spark, "text string, n_chars long", [*input_rows, (None, None)])
    actual = rows(corpus_pipeline.replace_personal_data(spark, docs_df, ""))
    assert actual[0] == (None, None)
    assert all(len(text) == n_chars for text, n_chars in actual[1:])
    assert {n_chars for _, n_chars in actual[1:]} != {14}


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_corpus(tmp_path, [], []))
    assert result_df.columns == [
        "doc_id",
        "text",
        "token_ids",
        "n_tokens",
        "round_trip",
    ]
    assert result_df.isEmpty()
