"""Test time-series and ordered operators against brute force, with a hot key across many tasks."""

import random
import re
from datetime import UTC, date, datetime, timedelta
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    expr,
    lit,
    spark_partition_id,
    timestamp_micros,
)

from tests.support import NO_COALESCE_CONF, make_df, rows, settings
from toxledger.operators import running
from toxledger.operators.asof import as_of_join
from toxledger.operators.intervals import merge_spans, with_overlap_counts
from toxledger.operators.overlaps import IntervalColumns, overlap_join
from toxledger.operators.recurrences import with_states
from toxledger.operators.survival import kaplan_meier
from toxledger.operators.trailing import TrailingWindow, compute_trailing_sums

KEYS = ["hot"] * 6 + ["a", "A", "", None]

# Daylight saving time ends in the session time zone two days after this timestamp.
BASE_TIME = datetime(2024, 4, 4, 14, tzinfo=UTC)


def timestamp_at_hour(hours: int | None) -> datetime | None:
    return None if hours is None else BASE_TIME + timedelta(hours=hours)


@pytest.fixture(autouse=True)
def in_many_slices(spark):
    with settings(spark, NO_COALESCE_CONF):
        yield


@pytest.fixture
def slices(monkeypatch) -> list:
    """Capture the partitioned DataFrames materialized to compute running aggregates."""
    captured, materialize = [], running.materialize
    monkeypatch.setattr(
        running,
        "materialize",
        lambda df: captured.append(materialize(df)) or captured[-1],
    )
    return captured


def max_slice_share(sliced_df) -> float:
    sizes = [row["count"] for row in sliced_df.groupBy("_slice").count().collect()]
    return max(sizes) / sum(sizes)


def test_running_aggregates_carry_across_partitions(spark, slices):
    rng = random.Random(1)
    input_rows = [
        (rng.choice(KEYS), n, rng.choice([None] * 60 + [-5, 2, 9])) for n in range(400)
    ]
    value = col("value")
    aggregates = {
        "total": running.running_sum(value),
        "high": running.max_so_far(value),
        "low": running.min_from_here(value),
    }
    df = make_df(spark, "key string, place long, value long", input_rows)
    result_df = running.with_running_aggregates(
        df, ["key"], [desc("place")], **aggregates
    ).drop("key", "value")

    expected = []
    for key, position, _ in input_rows:
        group = [
            (pos, value)
            for k, pos, value in input_rows
            if k == key and value is not None
        ]
        preceding = [v for pos, v in group if pos >= position]
        following = [v for pos, v in group if pos <= position]
        expected.append(
            (
                position,
                sum(preceding),
                max(preceding, default=None),
                min(following, default=None),
            )
        )
    assert rows(result_df) == expected
    assert max_slice_share(slices[0]) < 0.2


@pytest.mark.parametrize("direction", ["backward", "forward", "nearest"])
@pytest.mark.parametrize("reach", [None, 3])
def test_as_of_join_matches_brute_force(spark, direction, reach):
    rng, hours = random.Random(2), [None, *range(99)]
    left_rows = [(n, rng.choice([*KEYS, "b"]), rng.choice(hours)) for n in range(500)]
    right_rows = [
        (n, rng.choice(KEYS), rng.choice([None, *range(8, 90, 6)])) for n in range(60)
    ]
    matches_direction = {
        "backward": int.__le__,
        "forward": int.__ge__,
        "nearest": lambda *_: True,
    }[direction]

    def find_best_match(key: str | None, left_time: int | None) -> int | None:
        candidates = [
            (abs(right_time - left_time), -right_id)
            for right_id, right_key, right_time in right_rows
            if None not in (key, left_time, right_time)
            and right_key == key
            and matches_direction(right_time, left_time)
        ]
        return (
            -min(candidates)[1]
            if candidates and min(candidates)[0] <= (reach or 99)
            else None
        )

    left_df, right_df = (
        make_df(
            spark,
            "id long, key string, at timestamp",
            [(n, key, timestamp_at_hour(t)) for n, key, t in side],
        )
        for side in (left_rows, right_rows)
    )
    tolerance = reach and timedelta(hours=reach)
    joined_df = as_of_join(
        left_df, "at", right_df, "at", ["key"], [desc("id")], direction, tolerance
    )
    assert rows(joined_df.select("id", "record.id")) == [
        (n, find_best_match(*rest)) for n, *rest in left_rows
    ]


def test_as_of_join_handles_key_skew_on_both_sides(spark, slices, capsys):
    def make_timeline(step: int):
        time = timestamp_micros(col("id") * step).alias("at")
        return spark.range(60_000 // step).select(lit("hot").alias("key"), "id", time)

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = as_of_join(
            make_timeline(1), "at", make_timeline(3), "at", ["key"], ["id"]
        )
        by_partition = joined_df.groupBy(spark_partition_id())
        correct_counts_df = by_partition.agg(count_if(expr("record.id = id div 3")))
        sizes = [size for _, size in correct_counts_df.collect()]
    assert sum(sizes) == 60_000 and max(sizes) < 12_000
    assert max_slice_share(slices[0]) < 0.2
    correct_counts_df.explain()
    assert not re.search("NestedLoop|Cartesian", capsys.readouterr().out)


@pytest.mark.parametrize("most_periods", [1, 6])
def test_overlap_counts_match_brute_force(spark, most_periods):
    rng, periods = random.Random(3), []
    for owner in range(150):
        key, boundaries = rng.choice(KEYS), sorted(
            rng.sample(range(60), 2 * most_periods)
        )
        intervals = list(pairwise([*boundaries, None]))
        sampled = rng.sample(intervals, rng.randint(1, most_periods))
        periods += [(key, owner, *interval) for interval in sampled]

    expected = []
    for key, owner, start, end in periods:
        others = [(o, s, e or 99) for k, o, s, e in periods if k == key and o != owner]
        overlaps = [(o, s) for o, s, e in others if s < (end or 99) and start < e]
        expected.append(
            (
                owner,
                start,
                len({o for o, _ in overlaps}),
                sum(s <= start for _, s in overlaps),
            )
        )
    df = make_df(spark, "key string, owner long, start long, end long", periods)
    result_df = with_overlap_counts(df, ["key"], "owner", "start", "end")
    assert rows(result_df.drop("key", "end")) == sorted(expected)


def test_overlap_counts_avoid_pairwise_expansion_on_hot_key(spark, slices):
    # Half of the owners have two intervals with a gap; the rest have one that spans all the gaps.
    intervals_df = spark.range(5_000).selectExpr(
        "'hot' AS key",
        """stack(3, id, id, id + 5000, id, id + 10000, id + 15000, -1 - id, -1 - id, 99999L)
            AS (owner, start, end)""",
    )
    result_df = with_overlap_counts(intervals_df, ["key"], "owner", "start", "end")
    assert rows(result_df.select("overlapping").distinct()) == [(9_999,)]
    assert all(s.count() < 20 * 15_000 and max_slice_share(s) < 0.2 for s in slices)


@pytest.mark.parametrize("bin_rows", [2, 64])
def test_overlap_join_matches_brute_force(spark, bin_rows):
    rng = random.Random(7)

    def generate_intervals(size: int) -> list[tuple]:
        intervals = []
        for row_id in range(size):
            start = rng.choice([None, *range(40)])
            length = rng.choice([None, -1, 0, 1, 2, 9])
            end = None if length is None else (start or 0) + length
            intervals.append((row_id, rng.choice(KEYS), start, end))
        return intervals + intervals[:5]

    def overlaps(a: tuple, b: tuple) -> bool:
        if (
            None in (*a[1:3], *b[1:3])
            or a[1] != b[1]
            or (a[2] == a[3] and b[2] == b[3])
        ):
            return False
        point_sets = [
            {s} if s == e else set(range(s, 99 if e is None else e))
            for *_, s, e in (a, b)
        ]
        return bool(point_sets[0] & point_sets[1])

    left = generate_intervals(150)
    right = generate_intervals(120)
    interval_cols = IntervalColumns("start", "end")
    dfs = [
        make_df(spark, "id long, key string, start long, end long", s)
        for s in (left, right)
    ]
    joined_df = overlap_join(
        dfs[0], interval_cols, dfs[1], interval_cols, ["key"], bin_rows
    )
    expected = sorted((a[1], a[0], b[0]) for a in left for b in right if overlaps(a, b))
    assert rows(joined_df.select("key", "left.id", "right.id")) == expected


def test_range_join_handles_skew_from_hot_key_and_unbounded_interval(
    spark, slices, capsys
):
    # A third of the points share one value, and the first interval is open-ended.
    points_df = spark.range(60_000).selectExpr("'hot' AS key", "least(id, 40000) AS at")
    intervals_df = spark.range(20_001).selectExpr(
        "'hot' AS key", "2 * id AS start", "IF(id > 0, 2 * id + 2, NULL) AS end"
    )
    joined_df = overlap_join(
        points_df,
        IntervalColumns("at", "at"),
        intervals_df,
        IntervalColumns("start", "end"),
        ["key"],
    )
    correct_count = count_if(expr("right.start IN (0, left.at - left.at % 2)"))
    partition_counts_df = joined_df.groupBy(spark_partition_id()).agg(
        count("*"), correct_count
    )
    _, sizes, correct_counts = zip(*partition_counts_df.collect())
    assert sizes == correct_counts and sum(sizes) == 119_998 and max(sizes) < 24_000
    assert max_slice_share(slices[0]) < 0.2
    partition_counts_df.explain()
    assert not re.search("NestedLoop|Cartesian", capsys.readouterr().out)


def test_kaplan_meier_matches_published_values(spark):
    # Weeks in remission under mercaptopurine (Freireich et al., 1963).
    relapsed = [6, 6, 6, 7, 10, 13, 16, 22, 23]
    censored = [6, 9, 10, 11, 17, 19, 20, 25, 32, 32]
    input_rows = [("treated", week, True) for week in relapsed]
    input_rows += [("treated", week, False) for week in [*censored, 34, 35]]
    input_rows += [("all", 1, True), ("all", 2, True), ("none", 5, False)]
    df = make_df(spark, "arm string, week long, relapsed boolean", input_rows)
    result_df = kaplan_meier(df, ["arm"], "week", "relapsed")
    rounded_df = result_df.withColumns(
        {name: F.round(name, 4) for name in ("survival", "std_error")}
    )
    assert rows(rounded_df) == [
        ("all", 1, 2, 1, 0.5, 0.3536),
        ("all", 2, 1, 1, 0, None),
        ("treated", 6, 21, 3, 0.8571, 0.0764),
        ("treated", 7, 17, 1, 0.8067, 0.0869),
        ("treated", 10, 15, 1, 0.7529, 0.0963),
        ("treated", 13, 12, 1, 0.6902, 0.1068),
        ("treated", 16, 11, 1, 0.6275, 0.1141),
        ("treated", 22, 7, 1, 0.5378, 0.1282),
        ("treated", 23, 6, 1, 0.4482, 0.1346),
    ]


def test_merge_spans_matches_sequential_merge(spark):
    rng, max_gap = random.Random(4), 5
    starts = [(rng.choice(KEYS[:-1]), rng.randrange(-999, 999)) for _ in range(300)]
    spans = [
        (key, start, start + rng.choice([0, 0, 0, 1, 30])) for key, start in starts
    ]
    expected = []
    for key, start, end in sorted(spans):
        if expected and expected[-1][0] == key and start - expected[-1][2] <= max_gap:
            _, start, prev_end, span_count = expected.pop()
            expected.append((key, start, max(end, prev_end), span_count + 1))
        else:
            expected.append((key, start, end, 1))

    input_rows = [
        (key, timestamp_at_hour(start), timestamp_at_hour(end), 1)
        for key, start, end in spans
    ]
    df = make_df(
        spark, "key string, start timestamp, end timestamp, parts long", input_rows
    )
    result_df = merge_spans(df, ["key"], "start", "end", timedelta(hours=max_gap))
    assert rows(result_df) == [
        (key, timestamp_at_hour(start), timestamp_at_hour(end), n)
        for key, start, end, n in expected
    ]


def test_trailing_sums_count_calendar_days_across_gaps(spark):
    rng = random.Random(5)
    days = [*rng.sample(range(-900, 900), 25), 3_000, 3_364, 3_365, 3_729, 3_730]
    input_rows = [
        (rng.choice("ab"), rng.choice(days), rng.randrange(9)) for _ in range(400)
    ]

    def sum_between(key: str, first_day: int, last_day: int) -> int:
        return sum(
            value
            for k, day, value in input_rows
            if k == key and first_day <= day <= last_day
        )

    def to_date_row(key: str, day: int, *rest: int) -> tuple:
        return key, date(1970, 1, 1) + timedelta(day), *rest

    df = make_df(
        spark,
        "key string, day date, value long",
        [to_date_row(*row) for row in input_rows],
    )
    result_df = compute_trailing_sums(
        df,
        ["key"],
        "day",
        year=TrailingWindow(365),
        before=TrailingWindow(365, lag=365),
    )
    assert rows(result_df.select("key", "day", "year.value", "before.value")) == [
        to_date_row(
            key,
            day,
            sum_between(key, day - 364, day),
            sum_between(key, day - 729, day - 365),
        )
        for key, day in sorted({row[:2] for row in input_rows})
    ]


@pytest.mark.parametrize("chunk_rows", [4, 256])
def test_states_match_sequential_scan_per_key(spark, chunk_rows):
    rng = random.Random(6)
    input_rows = []
    expected = []
    for key, size in enumerate([1, 4, 5, 16, 17, 300]):
        initial, inputs = rng.randrange(7), rng.choices(range(5), k=size)
        states = accumulate(
            inputs, lambda state, value: (3 * state + value) % 7, initial=initial
        )
        input_rows += [
            (key, initial, position, value) for position, value in enumerate(inputs, 1)
        ]
        expected += [
            (key, position, state)
            for position, state in zip(range(1, size + 1), states)
        ]

    df = make_df(spark, "key long, initial int, position long, input int", input_rows)
    result_df = with_states(
        df, ["key"], lambda state, value: (3 * state + value) % 7, 7, chunk_rows
    )
    assert rows(result_df.select("key", "position", "state")) == expected
