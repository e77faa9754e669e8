"""Tests for replaying quarantined rows after a column is widened."""

import pytest

from houselights.cli import main
from houselights.days import Days
from houselights.operators.feeds import PLAY_FEED
from houselights.plans.loads import load_feed, replay_rejects
from houselights.sources.publishing import Publisher
from tests.support import list_data_files, make_play, rows, stopping_at

D1, D2, D3 = 20160801, 20160802, 20160803
LONG_CHANNEL = "1" * 12
WIDER_FEED = PLAY_FEED.widened(source_id=20)


@pytest.fixture
def plays(make_sources, warehouse):
    lines = [
        make_play("2016-08-01 10:00", "good"),
        *[make_play("2016-08-01 10:00", "wide", lid=LONG_CHANNEL)] * 2,
        make_play("2016-08-02 10:00", "wide", lid=LONG_CHANNEL),
        make_play("2016-08-02 10:00", "wide and bad", lid=LONG_CHANNEL, idx="n/a"),
        make_play("2016-08-03 10:00", "still too wide", lid=LONG_CHANNEL * 2),
    ]
    load_feed(PLAY_FEED, make_sources(play_log=lines), warehouse)
    return warehouse.facts(PLAY_FEED)


def test_replay_loads_newly_valid_rows_and_keeps_invalid_rows_quarantined(
    plays, warehouse, capsys
):
    files_before = list_data_files(f"{plays.root}/outcome=rejected/load_date={D3}")
    main(
        [
            "replay",
            "plays",
            "--width=source_id=20",
            f"--first={D1}",
            f"--last={D3}",
            "--warehouse",
            warehouse.root,
        ]
    )

    assert f"{D1} to {D2}" in capsys.readouterr().out
    assert rows(plays.read(), "load_date", "uuid") == [
        (D1, "good"),
        (D1, "wide"),
        (D1, "wide"),
        (D2, "wide"),
    ]
    bad_value, too_long = rows(plays.rejects())
    assert (
        bad_value[:3] == (D2, "bad_value", "wide and bad")
        and "n/a" in bad_value[3]
        and too_long[:2] == (D3, "too_long")
    )
    assert rows(
        warehouse.audit(PLAY_FEED).read(), "load_date", "candidate_rows", "loaded_rows"
    ) == [
        (D1, 3, 3),
        (D2, 2, 1),
        (D3, 1, 0),
    ]
    assert (
        files_before
        and list_data_files(f"{plays.root}/outcome=rejected/load_date={D3}")
        == files_before
    )


@pytest.mark.parametrize("published", [False, True])
def test_interrupted_replay_does_not_duplicate_rows(plays, warehouse, published):
    with stopping_at(Publisher, "_overwrite_day" if published else "_commit"):
        replay_rejects(WIDER_FEED, warehouse, Days.of([D1]))
    assert (plays.read().count(), plays.rejects(Days.of([D1])).count()) == (
        (3, 0) if published else (1, 2)
    )
    assert replay_rejects(WIDER_FEED, warehouse, Days.of([D1])) == Days.of(
        [] if published else [D1]
    )
    assert not replay_rejects(WIDER_FEED, warehouse, Days.of([D1]))
    assert rows(plays.read(), "uuid") == [("good",), ("wide",), ("wide",)]
    assert rows(warehouse.audit(PLAY_FEED).read(), "load_date", "loaded_rows")[0] == (
        D1,
        3,
    )


def test_replay_fails_when_quarantine_omits_confidential_values(warehouse):
    with pytest.raises(ValueError, match="confidential"):
        warehouse.new_users.replay()
