"""Build the video catalog and look up video ids by title."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def video_catalog(media: DataFrame) -> DataFrame:
    """Join each video to its collection (``pid``) and class (``cid``), dropping videos that lack either."""
    videos = media.filter("kind = 'video'").selectExpr(
        "id AS vid", "title AS vid_title", "pid", "rootid AS cid"
    )
    collections = media.filter("kind = 'collection'").selectExpr(
        "id AS pid", "title AS pid_title"
    )
    classes = media.filter("kind = 'class'").selectExpr(
        "id AS cid", "title AS cid_title"
    )
    joined = videos.join(collections, "pid").join(classes, "cid")
    return joined.select("vid", "vid_title", "pid", "pid_title", "cid", "cid_title")


def resolve_video_ids(titles: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add the lowest ``vid`` that exactly matches each ``vid_title``. Unmatched titles are dropped."""
    return titles.join(
        catalog.groupBy("vid_title").agg(F.min("vid").alias("vid")), "vid_title"
    )
