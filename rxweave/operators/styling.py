"""Data-driven sizes and colours, scaled within each network."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from rxweave.functions.display import (
    EDGE_WIDTH,
    FONT_SIZE,
    NODE_SIZE,
    community_color,
    linear_scale,
    build_style_sheet,
)
from rxweave.operators.groups import with_aggregates


def _min_max_scale(
    df: DataFrame, value_col: str, by: Sequence[str], **output_ranges: tuple[int, int]
) -> DataFrame:
    with_ranges = with_aggregates(
        df, by, lowest=f"min({value_col})", highest=f"max({value_col})"
    )
    scaled_cols = {
        name: linear_scale(value_col, "lowest", "highest", bounds)
        for name, bounds in output_ranges.items()
    }
    return with_ranges.withColumns(scaled_cols).drop("lowest", "highest")


def style_nodes(nodes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add `node_size` and `font_size` scaled by prevalence, and `color` based on community."""
    sized_nodes = _min_max_scale(
        nodes, "support_pct", by, node_size=NODE_SIZE, font_size=FONT_SIZE
    )
    return sized_nodes.withColumn("color", community_color(col("community")))


def style_edges(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add `width` scaled by lift."""
    return _min_max_scale(edges, "lift", by, width=EDGE_WIDTH)


def add_style_sheets(
    networks: DataFrame, nodes: DataFrame, edges: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Add each network's prevalence and lift ranges and its `style` sheet."""
    node_ranges = nodes.groupBy(*by).agg(
        expr("min(support_pct) AS min_support_pct"),
        expr("max(support_pct) AS max_support_pct"),
        expr("sort_array(collect_set(community)) AS communities"),
    )
    edge_ranges = edges.groupBy(*by).agg(
        expr("min(lift) AS min_lift"), expr("max(lift) AS max_lift")
    )
    style = build_style_sheet(
        ("min_support_pct", "max_support_pct"), ("min_lift", "max_lift"), "communities"
    )
    with_ranges = networks.join(node_ranges, list(by), "left").join(
        edge_ranges, list(by), "left"
    )
    return with_ranges.withColumn("style", style).drop("communities")
