"""Network styling: popups, colors, sizes and style sheets."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    format_string,
    get,
    lit,
    map_from_arrays,
    struct,
    to_json,
    transform,
    try_element_at,
    when,
)

from rxweave.functions.herbal import MECHANISM_SECTION, SECTIONS
from rxweave.functions.runs import shortest_decimal

# Minimum and maximum node diameter, font size and edge width, in pixels.
NODE_SIZE = (40, 80)
FONT_SIZE = (12, 20)
EDGE_WIDTH = (1, 12)

# Colors for communities G0 to G20; all other nodes use DEFAULT_COLOR.
PALETTE = {
    "G0": "rgb(229,132,199)",
    "G1": "rgb(215,59,58)",
    "G2": "rgb(182,204,233)",
    "G3": "rgb(65,169,64)",
    "G4": "rgb(247,189,213)",
    "G5": "rgb(255,194,132)",
    "G6": "rgb(133,133,132)",
    "G7": "rgb(202,184,216)",
    "G8": "rgb(167,221,230)",
    "G9": "rgb(113,36,36)",
    "G10": "rgb(61,158,60)",
    "G11": "rgb(158,118,194)",
    "G12": "rgb(46,196,210)",
    "G13": "rgb(162,226,148)",
    "G14": "rgb(206,206,205)",
    "G15": "rgb(53,132,186)",
    "G16": "rgb(34,92,34)",
    "G17": "rgb(151,103,92)",
    "G18": "rgb(255,140,37)",
    "G19": "rgb(163,227,149)",
    "G20": "rgb(202,166,157)",
}
DEFAULT_COLOR = "rgb(151,103,92)"


def community_color(
    community: Column,
    palette: Mapping[str, str] = PALETTE,
    default: str = DEFAULT_COLOR,
) -> Column:
    colors = map_from_arrays(lit(list(palette)), lit(list(palette.values())))
    return coalesce(try_element_at(colors, community), lit(default))


def linear_scale(value: str, low: str, high: str, bounds: tuple[int, int]) -> Column:
    """Min-max scale `value` from `low`..`high` to `bounds`, using the lower bound if low == high."""
    normalized = f"({value} - {low}) / IF({high} > {low}, {high} - {low}, 1)"
    return expr(f"{bounds[0]} + {bounds[1] - bounds[0]} * ({normalized})")


def format_node_popup(
    features: str, mechanisms: str, sections: Mapping[str, Mapping[str, str]] = SECTIONS
) -> Column:
    """Format the properties above 0, then the mechanisms, e.g. `  氣(寒) 味(甘,苦) 作用(allergy)`."""

    def format_section(title: str, entries: Column) -> Column:
        text = concat(lit(f" {title}("), array_join(entries, ","), lit(")"))
        return when(F.size(entries) > 0, text)

    def get_active_labels(labels: list[str], offset: int) -> Column:
        return F.filter(lit(labels), lambda _, index: get(features, index + offset) > 0)

    parts, offset = [], 0
    for title, labels in sections.items():
        parts.append(
            format_section(title, get_active_labels(list(labels.values()), offset))
        )
        offset += len(labels)
    return concat_ws(
        "", lit(" "), *parts, format_section(MECHANISM_SECTION, col(mechanisms))
    )


def build_style_sheet(
    support_range: tuple[str, str], lift_range: tuple[str, str], communities: str
) -> Column:
    """Build a JSON viewer style sheet from a network's support and lift ranges and communities."""

    def build_size_mapping(
        field: str, data_range: tuple[str, str], bounds: tuple[int, int]
    ) -> Column:
        template = f"mapData({field},%s,%s,{bounds[0]},{bounds[1]})"
        scaled = format_string(template, *map(shortest_decimal, data_range))
        return when(col(data_range[1]) > col(data_range[0]), scaled).otherwise(
            str(bounds[0])
        )

    def build_style_rule(selector: Column, css: dict[str, Column]) -> Column:
        values = map_from_arrays(lit(list(css)), array(*css.values()))
        return struct(selector.alias("selector"), values.alias("css"))

    size = build_size_mapping("nodeSupportPercent", support_range, NODE_SIZE)
    node_css = {
        "content": lit("data(label)"),
        "background-color": lit(DEFAULT_COLOR),
        "width": size,
        "height": size,
        "font-size": build_size_mapping("nodeSupportPercent", support_range, FONT_SIZE),
    }
    edge_css = {"width": build_size_mapping("Lift", lift_range, EDGE_WIDTH)}
    color_rules = transform(
        coalesce(communities, array()),
        lambda name: build_style_rule(
            format_string("node[myGroup = '%s']", name),
            {"background-color": community_color(name)},
        ),
    )
    base_rules = array(
        build_style_rule(lit("node"), node_css), build_style_rule(lit("edge"), edge_css)
    )
    return to_json(struct(concat(base_rules, color_rules).alias("style")))
