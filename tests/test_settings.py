"""Tests for the settings file. All passwords and secrets are fake test data."""

from dataclasses import replace
from pathlib import Path

import pytest
from houselights.operators.feeds import PAYMENT_FEED
from houselights.settings import Settings
from tests.support import rows

EXAMPLE_SETTINGS_PATH = str(Path(__file__).parents[1] / "settings.example.toml")
DAY = 20160801


def test_example_settings_read_secrets_from_environment(
    spark, make_sources, monkeypatch
):
    settings = Settings.read(EXAMPLE_SETTINGS_PATH)
    monkeypatch.delenv("SHOP_PASSWORD", raising=False)
    with pytest.raises(LookupError, match="SHOP_PASSWORD"):
        settings.database(spark, "shop")

    monkeypatch.setenv("SHOP_PASSWORD", "made-up-password")
    monkeypatch.setenv("PROFILE_SECRET", "made-up-secret")
    shop_db = settings.database(spark, "shop")
    sources = replace(settings, inputs={}).apply_to(make_sources())
    assert shop_db.properties == {"user": "warehouse", "password": "made-up-password"}
    assert sources.profile_service.caller.secret == "made-up-secret"
    assert sources.profile_service.policy.max_concurrent_calls == 8
    assert sources.platforms.comments.keys() >= {"phone", "studio-app"}
    assert {"点播", "球赛直播"} <= set(settings.all_page_types()["播放页"])
    assert "made-up" not in repr((shop_db, sources))


def test_unknown_input_name_is_rejected():
    with pytest.raises(ValueError, match="pay_orders"):
        Settings(inputs={"pay_orders": {}})
