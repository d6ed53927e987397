"""Test the generic operators against brute-force Python references on skewed random data."""

import random
import statistics
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta
from itertools import combinations, groupby, product

import numpy as np
import pytest
from pyspark.sql.functions import desc

from tests.support import make_df, rows, settings
from toxledger.operators import itemsets, joins, neighbors, ordered, ranking, sieves
from toxledger.operators.fuzzy import find_fuzzy_matches
from toxledger.operators.periods import build_validity_periods
from toxledger.operators.profiling import profile_columns

KEYS = ["hot"] * 5 + ["a", "b", "c", "", None]
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def rng():
    return random.Random(7)


def group_by_key(pairs) -> dict:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


@pytest.mark.parametrize("thinned_keys", [1, 10_000])
def test_distinct_lists_are_complete_regardless_of_thinned_key_limit(
    spark, rng, monkeypatch, thinned_keys
):
    monkeypatch.setattr(ordered, "_MAX_THINNED_KEYS", thinned_keys)
    keys = [*KEYS * 5, *"uvwxyz"]
    values = [None, *"abcdefgh"]
    data = [(rng.choice(keys), position, rng.choice(values)) for position in range(800)]
    df = make_df(
        spark, "key string, place long, value string", [*data, ("blank", 800, None)]
    )
    specs = {
        "first": ordered.DistinctListSpec("value", 1),
        "some": ordered.DistinctListSpec("value", 5),
    }

    result = ordered.collect_distinct_lists(df, "key", specs, "place").collect()
    groups = group_by_key(
        (key, value) for key, _, value in data if None not in (key, value)
    )
    expected = {
        key: (group[:1], list(dict.fromkeys(group))[:5])
        for key, group in groups.items()
    }
    assert {key: (first, first_five) for key, first, first_five in result} == expected


def test_first_distinct_preserves_order_applies_limit_and_keeps_all_null_groups(
    spark, rng
):
    data = [(rng.choice(KEYS), rng.choice([None, "", *"uvwxyz"]), i) for i in range(60)]
    data.append(("only nulls", None, 60))
    df = make_df(spark, "key string, value string, position int", data)
    result = ordered.collect_first_distinct(
        df, ["key"], "value", "position", 4
    ).collect()

    expected = {}
    for key, values in group_by_key(
        row[:2] for row in data if row[0] is not None
    ).items():
        distinct = [value for value in dict.fromkeys(values) if value is not None]
        expected[key] = (distinct[:4], len(distinct))
    assert {key: (values, count) for key, values, count in result} == expected


def test_first_distinct_concatenates_values_with_separator(spark):
    data = [
        (1, "b", 4),
        (1, None, 1),
        (1, "", 2),
        (1, "b", 3),
        (1, "c", 5),
        (2, None, 6),
    ]
    df = make_df(spark, "key int, value string, position int", data)
    result = ordered.collect_first_distinct(df, ["key"], "value", "position", 2, " | ")
    assert rows(result) == [(1, " | b", 3), (2, "", 0)]


def test_mode_per_group_breaks_ties_by_value_or_given_column(spark):
    data = [(1, "b", 1), (1, "a", 2), (1, None, 3), (1, None, 4), (2, None, 5)]
    df = make_df(spark, "key int, value string, position int", data)
    assert rows(ordered.mode_per_group(df, ["key"], "value")) == [(1, "a")]
    assert rows(ordered.mode_per_group(df, ["key"], "value", ties="position")) == [
        (1, "b")
    ]


def test_full_outer_join_all_and_lookup_are_null_safe(spark):
    left = make_df(spark, "key string, x int", [("a", 1), (None, 2)])
    right = make_df(spark, "key string, y int", [("", 3), (None, 4)])
    keys = make_df(spark, "key string", [(None,), ("",), ("a",), ("a",), ("z",)])
    result = joins.lookup(keys, joins.full_outer_join_all([left, right], "key"), "key")
    assert rows(result) == [
        (None, 2, 4),
        ("", None, 3),
        ("a", 1, None),
        ("a", 1, None),
        ("z", None, None),
    ]


@pytest.mark.parametrize("block_size", [1, 4, 1000])
@pytest.mark.parametrize("split_keys", [1, 10_000])
def test_fan_out_matches_inner_join(spark, rng, monkeypatch, block_size, split_keys):
    monkeypatch.setattr(joins, "_MAX_SPLIT_KEYS", split_keys)
    facts = make_df(
        spark, "key string, fact int", [(rng.choice(KEYS), i % 30) for i in range(40)]
    )
    members = make_df(
        spark, "key string, member int", [(rng.choice(KEYS), i) for i in range(50)]
    )
    joined = joins.fan_out(facts, members, "key", block_size)
    assert rows(joined) == rows(facts.join(members, "key"))


@pytest.mark.parametrize("block_size", [2, 64])
def test_generate_pairs_by_key_emits_each_pair_once(spark, rng, block_size):
    members = [(rng.choice(KEYS), i) for i in range(50)]
    pairs = joins.generate_pairs_by_key(
        make_df(spark, "key string, n int", members), "key", block_size
    )
    expected = [
        (a, b)
        for (x, a), (y, b) in combinations(members, 2)
        if x == y and x is not None
    ]
    assert rows(pairs.select("a.n", "b.n")) == expected


def test_substring_join_matches_patterns_of_any_length_without_duplicates(spark, rng):
    texts = ["".join(rng.choices("a😀\n", k=rng.randrange(40))) for _ in range(40)]
    patterns = {
        text[start : start + size]
        for text in texts[:6]
        for start in (0, 5)
        for size in range(10)
    }
    result = joins.substring_join(
        make_df(spark, "text string", zip([*texts, None])),
        "text",
        make_df(spark, "part string", zip(patterns)),
        "part",
    )
    assert rows(result) == sorted(
        (text, pattern) for text in texts for pattern in patterns if pattern in text
    )


@pytest.mark.parametrize("count", [0, 3, 400])
def test_ranks_are_consecutive_across_partitions(spark, rng, count):
    data = [(rng.randrange(3), i) for i in range(count)]
    df = make_df(spark, "score int, id int", data)
    with settings(spark, NO_COALESCE_CONF):
        ranked = ranking.with_rank(df, [desc("score"), "id"], "rank")

    sorted_rows = sorted(data, key=lambda row: (-row[0], row[1]))
    assert rows(ranked) == sorted(
        (*row, rank) for rank, row in enumerate(sorted_rows, 1)
    )


def test_medians_are_exact(spark, rng):
    values = [
        None,
        0.0,
        5.0,
        5.0001,
        -3.5,
        1e12,
        *(rng.uniform(-9, 9) for _ in range(30)),
    ]
    data = [(rng.choice([*KEYS, *"defghi"]), rng.choice(values)) for _ in range(240)]
    df = make_df(spark, "key string, value double", data)
    result = ranking.compute_exact_summary(df, ["key"], "value").collect()

    non_null_pairs = ((key, value) for key, value in data if value is not None)
    expected = {
        key: [len(group), min(group), statistics.median(group), max(group)]
        for key, group in group_by_key(non_null_pairs).items()
    }
    assert {key: stats for key, *stats in result} == expected


def test_validity_periods_are_merged_across_time_slices(spark, rng):
    start = datetime(2020, 1, 1, tzinfo=UTC)
    data = [
        (
            rng.choice(KEYS[:-1]),
            start + timedelta(minutes=minute),
            rng.choice(["x"] * 6 + ["y", None]),
        )
        for minute in sorted(rng.sample(range(3000), 400))
    ]
    df = make_df(spark, "key string, seen timestamp, status string", data)

    expected = []
    for key, history in group_by_key((key, rest) for key, *rest in data).items():
        period_starts = [
            next(run) for _, run in groupby(history, key=lambda row: row[1])
        ]
        period_ends = [ts for ts, _ in period_starts[1:]] + [None]
        expected += [
            (key, i + 1, status, ts, period_ends[i])
            for i, (ts, status) in enumerate(period_starts)
        ]
    assert rows(build_validity_periods(df, "key", "seen", "status")) == sorted(expected)


def edit_distance(left: str, right: str) -> int:
    prev_row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        row = [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
        prev_row = row
    return prev_row[-1]


def test_fuzzy_matching_finds_all_pairs_within_edit_distance(spark, rng):
    def misspell(word: str) -> str:
        for _ in range(rng.randint(1, 3)):
            pos = rng.randint(0, len(word))
            word = (
                word[:pos]
                + rng.choice(["", "x", "😀"])
                + word[pos + rng.randint(0, 1) :]
            )
        return word

    catalog = {
        "".join(rng.choices("abcdefé", k=size)) for size in range(18) for _ in range(3)
    }
    texts = {misspell(word) for word in sorted(catalog) for _ in range(25)}
    result = find_fuzzy_matches(
        make_df(spark, "text string", zip(texts)),
        make_df(spark, "entry string", zip(catalog)),
    )
    scored_pairs = (
        (text, entry, edit_distance(text, entry))
        for text, entry in product(texts, catalog)
    )
    assert rows(result) == sorted(match for match in scored_pairs if match[2] <= 2)


@pytest.mark.parametrize("exceeded", [None, "_MAX_BITMAP_ITEMS", "_MAX_CANDIDATES"])
def test_frequent_itemset_counts_are_exact(spark, rng, monkeypatch, exceeded):
    if exceeded:
        monkeypatch.setattr(itemsets, exceeded, 2)
    items = [f"item{i:02}" for i in range(25)]
    baskets = [
        set(rng.choices(items, range(25, 0, -1), k=rng.randint(1, 12)))
        for _ in range(150)
    ]
    baskets.append(set(items))
    basket_items = make_df(
        spark,
        "basket int, item string",
        [(i, item) for i, basket in enumerate(baskets) for item in basket],
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "70"}):
        result = itemsets.find_frequent_itemsets(
            basket_items, min_baskets=3, min_percent=6
        ).collect()

    counts = Counter(
        itemset
        for basket in baskets
        for k in (1, 2, 3)
        for itemset in combinations(sorted(basket), k)
    )
    expected = {
        itemset: n for itemset, n in counts.items() if len(itemset) > 1 and n >= 10
    }
    assert {tuple(row["items"]): row.baskets for row in result} == expected
    assert {len(itemset) for itemset in expected} == {2, 3}
    for row in result:
        independent_support = np.prod(
            [counts[(item,)] / len(baskets) for item in row["items"]]
        )
        assert row.lift == pytest.approx(
            row.baskets / len(baskets) / independent_support
        )


@pytest.mark.parametrize("count", [1, 4, 600])
def test_nearest_neighbors_cover_all_points_with_high_recall(spark, monkeypatch, count):
    monkeypatch.setattr(neighbors, "_BLOCK_ROWS", 30)
    vectors = np.random.default_rng(0).dirichlet(np.ones(6), count)
    vectors[: count // 3] = vectors[0]
    points = make_df(spark, "id int, vector array<double>", enumerate(vectors.tolist()))
    result = rows(neighbors.find_nearest_neighbors(points, k=5))

    distances = np.linalg.norm(vectors[:, None] - vectors, axis=2)
    assert [row[:2] for row in result] == list(
        product(range(count), range(1, min(6, count)))
    )
    assert len(
        {(point, other) for point, _, other, _ in result if point != other}
    ) == len(result)
    assert [row[3] for row in result] == pytest.approx(
        [distances[row[0], row[2]] for row in result], abs=1e-12
    )
    sorted_distances = np.sort(distances)
    hits = sum(
        dist <= sorted_distances[point, rank] + 1e-12 for point, rank, _, dist in result
    )
    assert hits >= 0.95 * len(result)


def test_profile_handles_arbitrary_columns_and_empty_tables(spark):
    schema = "position int, `odd.name` string, tags array<int>, seen timestamp"
    data = [
        (2, "é" * 120, [1], None),
        (1, None, [1], datetime(2020, 1, 31, 8, 5, tzinfo=UTC)),
        (3, "", None, None),
    ]
    df = make_df(spark, schema, data)
    profile = profile_columns(
        {"full": df, "empty": df.limit(0)},
        {"full": df.columns[1:], "empty": ["seen"]},
        "position",
    )
    non_null_counts = [
        row.filled_rows for row in profile.orderBy("column_no").collect()
    ]
    assert (non_null_counts[0], non_null_counts[-1]) == (2, 0)
    assert rows(profile.drop("filled_rows")) == [
        (0, "full", "odd.name", 3, 33.3, 2, "string", "é" * 100),
        (1, "full", "tags", 3, 33.3, 1, "array<int>", "[1]"),
        (2, "full", "seen", 3, 66.7, 1, "timestamp", "2020-01-31 08:05:00"),
        (3, "empty", "seen", 0, None, 0, "timestamp", None),
    ]


@pytest.mark.parametrize("word_no_bits, most_rows", [(19, 1_010), (1, 10_000)])
def test_bloom_filter_has_no_false_negatives(
    spark, monkeypatch, word_no_bits, most_rows
):
    monkeypatch.setattr(sieves, "_WORD_NO_BITS", word_no_bits)
    ids = [
        n
        for (n,) in sieves.apply_bloom_filter(
            spark.range(10_000), spark.range(0, 10_000, 10)
        ).collect()
    ]
    assert (
        set(ids) >= set(range(0, 10_000, 10)) and len(set(ids)) == len(ids) <= most_rows
    )
