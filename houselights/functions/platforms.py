"""Map feed-specific client names to platform codes (``bid``)."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# Client name to platform code, for each feed.
PLAY_PLATFORMS = {"aphone": "9", "iphone": "12", "ipad": "11"}
COMMENT_PLATFORMS = {"pcweb": "2", "phone": "13", "pcclient": "8", "max-app": "14"}
GIFT_PLATFORMS = {
    "pcweb": "2",
    "phone": "13",
    "pcclient": "8",
    "liveapp": "14",
    "mainapp": "15",
}
PAYMENT_PLATFORMS = {"1030": "15", "1036": "15", "110": "1", "103": "1", "1032": "14"}
LIVE_APP_PLATFORM = 14


class Platforms(NamedTuple):
    """Platform mappings for all feeds. Override the defaults for services that use different client names."""

    plays: Mapping[str, str] = PLAY_PLATFORMS
    comments: Mapping[str, str] = COMMENT_PLATFORMS
    gifts: Mapping[str, str] = GIFT_PLATFORMS
    payments: Mapping[str, str] = PAYMENT_PLATFORMS


def platform_code(client: str | Column, platforms: Mapping[str, str]) -> Column:
    """Look up the platform code for a client name, or return null if the name is unknown."""
    return F.try_element_at(
        F.create_map(*(F.lit(text) for pair in platforms.items() for text in pair)),
        client,
    )
