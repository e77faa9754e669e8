import pytest
from hypothesis import given
from hypothesis import strategies as st

from houselights.days import ALL_DAYS, Days, add_days, find_history_end, previous_day
from tests.support import evaluate_expression


def test_day_arithmetic_crosses_months_and_leap_days():
    assert previous_day(20160301) == 20160229
    assert add_days(20161231, 1) == 20170101


def test_range_iterates_over_its_days():
    assert list(Days.between(20160730, 20160802)) == [
        20160730,
        20160731,
        20160801,
        20160802,
    ]


@pytest.mark.parametrize(
    "first, last", [(20160802, 20160801), (20160230, 20160301), (160801, 2016)]
)
def test_rejects_reversed_range_or_invalid_date(first, last):
    with pytest.raises(ValueError):
        Days.between(first, last)


def test_days_are_grouped_into_contiguous_ranges():
    assert Days.of([20160805, 20160731, 20160801, 20160801]).runs == (
        (20160731, 20160801),
        (20160805, 20160805),
    )


def test_unbounded_range_cannot_be_iterated():
    with pytest.raises(ValueError):
        list(Days.since(20160717))


def test_missing_days_of_unbounded_range_are_gaps_between_observed_days():
    assert (
        str(ALL_DAYS.missing_from({20160730, 20160802, 20161399}))
        == "20160731 to 20160801"
    )
    assert not ALL_DAYS.missing_from(set())
    assert (
        str(Days.between(20160801, 20160803).missing_from({20160802}))
        == "20160801, 20160803"
    )


def test_selection_and_complement_cover_each_day_once(spark):
    selection = Days.of([20160731, 20160801, 20160805])
    days = [20160730, 20160731, 20160801, 20160802, 20160805, 20160806]
    expected = [False, True, True, False, True, False]
    assert (
        evaluate_expression(spark, selection.covers("x"), "int", days)
        == [day in selection for day in days]
        == expected
    )
    assert (
        evaluate_expression(spark, ~selection.others().covers("x"), "int", days)
        == expected
    )
    assert not ALL_DAYS.others()


def test_history_end_ignores_outlier_dates():
    august_counts = dict.fromkeys(range(20160801, 20160821), 500)
    assert (
        find_history_end(
            august_counts | {20160821: 4, 20161399: 900, 20170105: 1, 20300101: 600}
        )
        == 20160820
    )
    assert find_history_end(august_counts | {20160915: 5}) == 20160915
    assert (
        find_history_end({20160801: 1, 20240101: 9}) == 20240101
        and find_history_end({}) is None
    )


@given(*[st.sets(st.integers(20160801, 20160812))] * 2)
def test_intersection_and_union_follow_set_semantics(left, right):
    assert set(Days.of(left) & Days.of(right)) == left & right
    assert set(Days.of(left) | Days.of(right)) == left | right
    assert (
        Days.of(left) & ALL_DAYS == Days.of(left)
        and Days.of(left) | ALL_DAYS == ALL_DAYS
    )
    assert not Days.found([20160731, 20160732, 20160801]) & Days.of(left - {20160801})
