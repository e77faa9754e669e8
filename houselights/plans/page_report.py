"""Page-flow report: five detail tables and six summaries for each target page, plus the video catalog."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from houselights.operators import page_flow
from houselights.operators.catalog import video_catalog
from houselights.operators.page_flow import DESTINATION, DIRECTIONS, SOURCE, ReportScope
from houselights.operators.sets import union_by_name
from houselights.session import cached, run_concurrently
from houselights.sources.exports import ReportFolder
from houselights.sources.raw import Sources

TOTALS_SCHEMA = (
    "target string, start_date int, end_date int, inbound_pv bigint, outbound_pv bigint"
)

# Page view breakdowns for each direction: name -> (aggregation function, group-by column).
BREAKDOWNS = {
    "category": (page_flow.flow_by_category, "url_1"),
    "page_type": (page_flow.flow_by_page_type, "url_2"),
}


def build_report_tables(
    flows: DataFrame, catalog: DataFrame, sources: Sources, scope: ReportScope
) -> dict[str, DataFrame]:
    """Build the report tables, keyed by name. Each table contains the rows for all targets."""
    page_days = sources.table("page_day")
    stats = page_flow.page_stats(page_days, scope)
    tables = {
        "page_stats": stats,
        "page_sources": page_flow.flow_details(flows, SOURCE),
        "page_destinations": page_flow.flow_details(flows, DESTINATION),
        "neighbour_video_views": page_flow.neighbour_video_views(
            flows, catalog, sources.table("video_day"), scope
        ),
        "neighbour_page_views": page_flow.neighbour_page_views(flows, page_days, scope),
        "totals": page_flow.flow_totals(flows, scope),
        "exit_rate": page_flow.exit_rate(stats),
    }
    for name, (aggregate, _) in BREAKDOWNS.items():
        for direction in DIRECTIONS:
            direction_flows = flows.filter(F.col("direction") == direction)
            tables[f"{direction}_by_{name}"] = aggregate(direction_flows).drop(
                "direction"
            )
    return tables


def export_page_report(
    sources: Sources, root: str, scope: ReportScope = ReportScope()
) -> ReportFolder:
    """Export the report under ``root``. Page transitions are ranked once and reused across the tables."""
    folder = ReportFolder(
        sources.spark, root, {target: scope.label(target) for target in scope.targets}
    )
    catalog = video_catalog(sources.table("media_catalog"))
    flow_order = ["date", "bid", F.desc("pv"), "ref", "url"]
    sort_orders = {
        "page_sources": flow_order,
        "page_destinations": flow_order,
        "exit_rate": ["date"],
    }
    with cached(page_flow.page_flows(sources.table("page_edge_day"), scope)) as flows:
        # Materialize the cache so Spark knows the flows' size and can join them to the traffic without a shuffle.
        flows.count()
        exports = [
            partial(folder.export, name, table, sort_orders.get(name, ()))
            for name, table in build_report_tables(
                flows, catalog, sources, scope
            ).items()
        ]
        run_concurrently(
            sources.spark,
            [*exports, partial(folder.export_shared, "video_catalog", catalog)],
        )
    return folder


def read_exported_summaries(folder: ReportFolder) -> DataFrame:
    """Read the exported totals, category and page type summaries into one long-format DataFrame."""
    totals = folder.read("totals", TOTALS_SCHEMA).withColumnsRenamed(
        {"inbound_pv": SOURCE, "outbound_pv": DESTINATION}
    )
    summaries = [
        totals.unpivot(
            ["target", "label"], list(DIRECTIONS), "direction", "pv"
        ).withColumns({"report": F.lit("total"), "item": F.lit("")})
    ]
    for name, (_, column) in BREAKDOWNS.items():
        schema = f"target string, {column} string, pv bigint"
        for direction in DIRECTIONS:
            breakdown_df = folder.read(
                f"{direction}_by_{name}", schema
            ).withColumnRenamed(column, "item")
            summaries.append(
                breakdown_df.withColumns(
                    {"report": F.lit(name), "direction": F.lit(direction)}
                )
            )
    return union_by_name(*summaries).select(
        "target", "label", "report", "direction", "item", "pv"
    )
