"""Tests that skewed studies give exact results and that join sizes grow linearly, not quadratically."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit

from tests.support import make_df, rows
from toxledger.analytics import safety
from toxledger.operators import cooccurrence, joins

EVENTS_SCHEMA = (
    "study_id int, ae_name_clean string, frequency_pct double, severity_grade double"
)


@pytest.fixture(scope="module")
def overlapping() -> tuple[list[tuple], list[tuple]]:
    rng = random.Random(8)
    drugs_by_study = [
        range(24),
        range(20),
        range(4, 20),
        range(12),
        range(12),
        range(18, 30),
    ]
    drugs_by_study += [rng.sample(range(32), rng.randint(1, 3)) for _ in range(30)]
    listings = [
        (f"d{drug}", study)
        for study, drugs in enumerate(drugs_by_study)
        for drug in drugs
    ]
    events = [
        (study, f"e{event}", rng.choice([None, 1.0, 2.0, 3.0]), None)
        for study in range(len(drugs_by_study))
        for event in rng.sample(range(30), 18 if study < 6 else 4)
    ]
    return listings, events


@pytest.mark.parametrize("crowded_size", [0, 5, 100])
def test_top_events_and_signals_match_brute_force(spark, overlapping, crowded_size):
    listings, events = overlapping
    pair_counts, max_frequency = Counter(), Counter()
    for drug, study in listings:
        for _, event, frequency, _ in (row for row in events if row[0] == study):
            pair_counts[drug, event] += 1
            max_frequency[drug, event] = max(max_frequency[drug, event], frequency or 0)
    drug_counts = Counter(d for d, _ in listings)
    event_counts = Counter(row[1] for row in events)

    expected_top = []
    expected_signals = []
    ranks = Counter()
    for drug, event in sorted(
        pair_counts, key=lambda pair: (-pair_counts[pair], -max_frequency[pair], pair)
    ):
        a = pair_counts[drug, event]
        c = event_counts[event] - pair_counts[drug, event]
        ranks[drug] += 1
        if ranks[drug] <= 4:
            expected_top.append(
                (drug, ranks[drug], event, a, max_frequency[drug, event] or None, None)
            )
        if (
            a >= 3
            and c >= 1
            and a * (36 - drug_counts[drug]) >= 2 * c * drug_counts[drug]
        ):
            expected_signals.append((drug, event, a, drug_counts[drug] - a, c))

    input_dfs = make_df(spark, "drug_name string, study_id int", listings), make_df(
        spark, EVENTS_SCHEMA, events
    )
    assert rows(safety.most_reported_events(*input_dfs, 4, crowded_size)) == sorted(
        expected_top
    )
    actual_signals = rows(
        safety.disproportionality_signals(*input_dfs, crowded_size=crowded_size)
    )
    assert expected_signals and [row[:5] for row in actual_signals] == sorted(
        expected_signals
    )


def partner_counts(listings, _):
    return cooccurrence.CoOccurrence(listings).partner_counts()


@pytest.mark.parametrize(
    "module, job",
    [
        (safety, safety.most_reported_events),
        (safety, safety.disproportionality_signals),
        (cooccurrence, partner_counts),
    ],
)
def test_join_output_scales_linearly_with_skewed_study_size(
    spark, monkeypatch, module, job
):
    def count_joined_rows(size: int) -> int:
        joined_dfs = []

        def fan_out_spy(*args):
            joined_dfs.append(joins.fan_out(*args))
            return joined_dfs[-1]

        monkeypatch.setattr(module, "fan_out", fan_out_spy)
        # Three studies share all drugs and events; each block of 100 drugs also has its own study.
        ids_df = spark.range(size)
        block_study_id = (3 + col("id") / 100).cast("int")
        study_id = explode(array(lit(0), lit(1), lit(2), block_study_id)).alias(
            "study_id"
        )
        listings = ids_df.select(F.hex("id").alias("drug_name"), study_id)
        events = listings.selectExpr(
            "study_id",
            "drug_name || (study_id < 3) AS ae_name_clean",
            "1D AS frequency_pct",
            "1D AS severity_grade",
        )
        job(listings, events)
        return sum(df.count() for df in joined_dfs)

    assert count_joined_rows(2_000) <= 2.1 * count_joined_rows(1_000)


def test_substring_candidates_are_proportional_to_matches_for_shared_prefix(spark):
    names_df = spark.range(2_000).selectExpr(
        "1 AS study", "printf('compound-%05d', id) AS name"
    )
    arms_df = names_df.selectExpr("study", "name || ' 10 mg' AS text")
    assert (
        joins.find_substring_candidates(
            arms_df, "text", names_df, "name", ["study"]
        ).count()
        <= 4_000
    )
    assert (
        joins.substring_join(arms_df, "text", names_df, "name", ["study"]).count()
        == 2_000
    )


def test_filter_connected_pairs_matches_inner_join(spark, overlapping):
    listings, events = overlapping
    left_df = make_df(spark, "drug string, study_id int", listings)
    right_df = make_df(spark, EVENTS_SCHEMA, events).select("study_id", "ae_name_clean")
    candidate_pairs = {
        (f"d{drug}", f"e{event}")
        for drug in range(34)
        for event in range(0, 32, drug + 1)
    }
    pairs_df = make_df(spark, "drug string, ae_name_clean string", candidate_pairs)
    expected_df = (
        left_df.join(right_df, "study_id").drop("study_id").intersect(pairs_df)
    )
    assert rows(joins.filter_connected_pairs(pairs_df, left_df, right_df)) == rows(
        expected_df
    )
