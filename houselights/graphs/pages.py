"""Page navigation graph, with app pages as nodes and visitor transitions as edges."""

from __future__ import annotations

from pyspark.sql import DataFrame

from houselights.analytics.traffic import filter_valid_transitions
from houselights.functions.pages import LAUNCH_PAGE, MEMBERSHIP_PAGE
from houselights.graphs.page_rank import page_rank
from houselights.graphs.walks import shortest_path_lengths, reach_probability


def _page_edges(edges: DataFrame) -> DataFrame:
    return filter_valid_transitions(edges).selectExpr(
        "ref_url AS src", "url AS dst", "pv AS weight"
    )


def page_importance(edges: DataFrame) -> DataFrame:
    """Compute the PageRank of each page, i.e. its long-run share of visits."""
    return page_rank(_page_edges(edges)).withColumnRenamed("node", "page")


def page_click_depth(edges: DataFrame, start: str = LAUNCH_PAGE) -> DataFrame:
    """Return the minimum number of clicks from ``start`` to each page, or null if the page is unreachable."""
    return shortest_path_lengths(_page_edges(edges), start).withColumnRenamed(
        "node", "page"
    )


def page_purchase_reach(
    edges: DataFrame, target: str = MEMBERSHIP_PAGE, max_steps: int = 10
) -> DataFrame:
    """Return the probability of reaching ``target`` from each page within ``max_steps`` transitions."""
    return reach_probability(_page_edges(edges), target, max_steps).withColumnRenamed(
        "node", "page"
    )
