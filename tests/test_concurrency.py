"""Tests for running Spark actions concurrently."""

import time

import pytest

from toxledger.concurrency import run_concurrently


def test_preserves_result_order_and_inherits_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("team", "safety")
    try:
        results = run_concurrently(
            spark, spark.range(5).count, lambda: sc.getLocalProperty("team")
        )
    finally:
        sc.setLocalProperty("team", None)
    assert results == [5, "safety"]


def test_waits_for_remaining_actions_before_raising(spark):
    completed = []

    def slow_action() -> None:
        time.sleep(0.2)
        completed.append(True)

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0, slow_action)
    assert completed
