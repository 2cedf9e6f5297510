"""Steps that run side by side."""

import threading

import pytest

from screenprep.session import at_once


def test_steps_run_side_by_side_and_their_results_keep_their_order(spark):
    met, got = threading.Barrier(3, timeout=60), []
    step = lambda i: lambda: (met.wait(), spark.range(i).count())[1]
    at_once(spark, [step(i) for i in (3, 1, 2)], got.append)
    assert got == [3, 1, 2]


def test_a_failure_waits_for_the_other_steps(spark):
    ended, failed = [], threading.Event()

    def fails():
        failed.set()
        raise ValueError("this step fails")

    def goes_on():
        failed.wait(60)
        ended.append(spark.range(5).count())

    with pytest.raises(ValueError, match="this step fails"):
        at_once(spark, [fails, goes_on])
    assert ended == [5]
