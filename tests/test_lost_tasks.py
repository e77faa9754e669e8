"""Tests that retries after a mid-task failure, such as executor loss, neither drop nor duplicate rows."""

from dataclasses import replace

from pyspark import TaskContext

from houselights.operators.feeds import PAYMENT_FEED
from houselights.plans.loads import load_feed
from houselights.scratch import materialize
from tests.support import make_order, rows


def fail_first_attempt(df):
    """Return the same rows, but make each task's first attempt fail after emitting all of its batches."""

    def yield_then_fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("the executor is gone")

    return df.mapInArrow(yield_then_fail_once, df.schema)


def test_load_feed_writes_rows_exactly_once_on_task_retry(make_sources, warehouse):
    orders = [
        make_order("2016-08-01 10:00", account) for account in ("a", "a", "x" * 51)
    ]
    sources = make_sources(pay_order=orders)
    flaky_sources = replace(
        sources, overrides={"pay_order": fail_first_attempt(sources.table("pay_order"))}
    )
    load_feed(PAYMENT_FEED, flaky_sources, warehouse)
    assert rows(warehouse.facts(PAYMENT_FEED).read(), "uuid") == [("a",), ("a",)]
    assert rows(
        warehouse.audit(PAYMENT_FEED).read(), "candidate_rows", "loaded_rows"
    ) == [(3, 2)]


def test_materialize_writes_rows_exactly_once_on_task_retry(spark):
    assert rows(materialize(fail_first_attempt(spark.range(0, 5, 1, 2)))) == [
        (n,) for n in range(5)
    ]
