"""Physical plans: no row-at-a-time Python, no nested-loop joins, filters reach the scan."""

import threading

import pytest

from spokewise.plans import jobs


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_steps_that_need_nothing_of_each_other_run_at_the_same_time():
    meet = threading.Barrier(2, timeout=30)

    def step(name):
        def run(written):
            meet.wait()
            written.append(name)
        return run

    assert jobs._together(step("a"), step("b")) == ["a", "b"]
