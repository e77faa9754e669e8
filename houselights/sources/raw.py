"""The raw inputs of the warehouse and their declared schemas."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from houselights.days import ALL_DAYS, Days
from houselights.defaults import TIME_ZONE
from houselights.functions.platforms import Platforms
from houselights.session import repartition_small_scan
from houselights.sources.logs import scan_logs
from houselights.sources.profile_service import ProfileService

RAW_SCHEMAS = {
    "play_log": "load_date int, file_name string, line string",
    "barrage_audit": (
        "create_time bigint, device string, video_id string, uuid string, barrage_content string, ip string"
    ),
    "live_channel": "activity_id string, channel_id string",
    "gift_eventlist": (
        "load_date int, ctime timestamp_ntz, invoker_source string, gift_type string, from_uid string, "
        "to_uid string, popularity_inc bigint, gid bigint, total_price bigint, ip string"
    ),
    "pay_order": (
        "create_time bigint, platform_id string, product_id bigint, title string, pay_account string, "
        "paid_amount bigint, order_status string"
    ),
    "live_hour_fact": (
        "view_year int, view_month int, view_day int, view_hour int, bid int, uid string, vid string, "
        "liveid string, did string, stream_type int"
    ),
    "live_directory": "id bigint, kind string, uid string, display_name string",
    "profile_response": "response_id bigint, fetched_at timestamp_ntz, body string",
    "page_edge_day": "stat_date int, bid string, ref_url string, url string, pv bigint, uv bigint",
    "page_day": (
        "stat_date int, bid string, url string, pv bigint, uv bigint, entrypagecount bigint, exitpagecount bigint"
    ),
    "video_day": "stat_date int, bid string, vid bigint, vv bigint",
    "media_catalog": "id bigint, kind string, title string, pid bigint, rootid bigint",
    "player_event": "load_date int, play_id bigint, event_ms bigint, act string, did string, source_id string",
}


@dataclass(frozen=True)
class Sources:
    """Configuration of the raw inputs: their locations, time zone and client platform mappings.

    Each input is read from ``<folder>/<name>.parquet`` unless ``overrides`` has a DataFrame for it, such as a JDBC scan.
    If ``log_root`` is set, play log lines are read from the players' text files instead of the ``play_log`` table.
    If ``profile_service`` is set, profiles are fetched from it instead of the ``profile_response`` archive.
    """

    spark: SparkSession
    folder: str
    log_root: str | None = None
    overrides: Mapping[str, DataFrame] = field(default_factory=dict)
    time_zone: str = TIME_ZONE
    platforms: Platforms = Platforms()
    profile_service: ProfileService | None = None

    def table(self, name: str) -> DataFrame:
        """Read a raw input with its declared schema."""
        schema = RAW_SCHEMAS[name]
        if name in self.overrides:
            columns = StructType.fromDDL(schema)
            return self.overrides[name].select(
                *(F.col(c.name).cast(c.dataType).alias(c.name) for c in columns)
            )
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")

    def play_lines(self, days: Days = ALL_DAYS) -> DataFrame:
        """Return ``load_date`` and ``line`` for the given load dates, repartitioned for parallel parsing."""
        if self.log_root:
            return repartition_small_scan(scan_logs(self.spark, self.log_root, days))
        return repartition_small_scan(
            self.table("play_log")
            .filter(days.covers("load_date"))
            .select("load_date", "line")
        )
