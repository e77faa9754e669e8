"""Parse page names (``category`` or ``category||title``) and map categories to page types."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = "||"
LAUNCH_PAGE = ""
LAUNCH_CATEGORY = "启动app"
MEMBERSHIP_PAGE = "开通会员"

# Categories whose page titles are video titles: on-demand and offline playback.
VIDEO_PAGE_CATEGORIES = ("点播", "离线播放")

# Categories by page type: playback, other, utility and channel pages.
PAGE_TYPES = {
    "播放页": ("点播", "演唱会直播", "电视直播", "原生弹幕直播页"),
    "其他页": (
        "播放记录",
        "收藏",
        "评论",
        "会员中心",
        "我的卡券",
        "会员卡兑换",
        "活动",
        "设置",
        "意见反馈",
        "剧集列表",
        "开通会员",
        "我的观影券",
        "我的订单",
        "会员片库",
        "个人资料编辑",
        "关于",
        "片库页面类",
    ),
    "功能页": (
        "搜索",
        "正在缓存页",
        "我的",
        "已经缓存页",
        "启动app",
        "搜索结果页",
        "登陆页",
        "离线播放",
        "微信登陆",
        "腾讯登陆",
        "新浪登陆",
        "缓存空白页",
    ),
    "频道运营页": ("首页频道页", "王牌强档", "频道管理", "专题", "H5页面类"),
}

# Bucket name for pages outside the top N, and the fallback page type for unlisted categories.
OTHER_PAGES = "其他页"
UNLISTED_PAGE_TYPE = "top100以外页面合集"


def split_page(page: Column) -> tuple[Column, Column]:
    """Split a page name into category and title. A missing title becomes ``''``; an empty name means app launch."""
    category, title = (
        F.split_part(page, F.lit(SEPARATOR), F.lit(part_num)) for part_num in (1, 2)
    )
    return F.when(page == LAUNCH_PAGE, LAUNCH_CATEGORY).otherwise(category), title


def page_type(
    category: Column, page_types: Mapping[str, Sequence[str]] = PAGE_TYPES
) -> Column:
    """Map a category to its page type."""
    cases = (
        F.when(category.isin(*categories), name)
        for name, categories in page_types.items()
    )
    return F.coalesce(*cases, F.lit(UNLISTED_PAGE_TYPE))
