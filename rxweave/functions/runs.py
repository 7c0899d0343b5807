"""Format and parse run tags, network names and file names."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    call_function,
    format_string,
    get,
    lit,
    nullif,
    regexp_extract,
    split,
    substring_index,
)

from rxweave.functions.names import null_to_empty

# A run tag encodes the support in hundredths of a percent and the confidence in percent.
RUN_TAG_FORMAT = "S%04dp_C%02dp"
RUN_TAG_PATTERN = "S([0-9]{4})p_C([0-9]{2})p"
TAGGED_FILE_PATTERN = rf"(?s)^(.+)({RUN_TAG_PATTERN})\.[^.]*\z"

# Templates for cohort input file names, mined and collected network names, and descriptions.
COHORT_FILE_FORMAT = "tid.%s.csv"
NETWORK_NAME_FORMAT = "%s_(Support=%s%%, Confidence=%s%%)"
COLLECTED_NAME_FORMAT = "%s_(Support=%s%%, Confidence=%s%% (cc))cc"
DESCRIPTION_FORMAT = "<h1>%s</h1><h2>%s</h2>"


def percent_to_proportion(percentage: Column) -> Column:
    """Convert a percentage to an exact decimal proportion, e.g. 0.57 to 0.0057."""
    return percentage.cast("decimal(19, 16)") * lit(Decimal("0.01"))


def shortest_decimal(number: Column | str) -> Column:
    """Format a number in plain notation with as few decimal places as needed, but at least one."""
    return call_function("format_number", number, lit("0.0" + "#" * 40))


def run_tag(min_support: Column, min_confidence: Column) -> Column:
    """Format thresholds as a run tag, rounding half up: 0.0075 and 0.2 give `S0075p_C20p`."""

    def scale_to_int(proportion: Column, factor: int) -> Column:
        return F.round(proportion.cast("decimal(19, 18)") * factor).cast("int")

    return format_string(
        RUN_TAG_FORMAT,
        scale_to_int(min_support, 10_000),
        scale_to_int(min_confidence, 100),
    )


def _extract_or_null(text: Column | str, pattern: str, group: int) -> Column:
    return nullif(regexp_extract(text, pattern, group), lit(""))


def parse_tag_thresholds(tag: Column | str) -> dict[str, Column]:
    """Parse support and confidence percentages from a run tag; both are null if it is invalid."""
    support, confidence = (
        _extract_or_null(tag, rf"^{RUN_TAG_PATTERN}\z", group) for group in (1, 2)
    )
    return {
        "support_pct": support.cast("int") / 100,
        "confidence_pct": confidence.cast("double"),
    }


def parse_tagged_file_name(file_name: Column | str) -> dict[str, Column]:
    """Parse the collection and thresholds from a result file name; null if it has no run tag."""
    collection, tag = (
        _extract_or_null(file_name, TAGGED_FILE_PATTERN, group) for group in (1, 2)
    )
    return {"collection": collection, **parse_tag_thresholds(tag)}


def base_name(path: Column | str) -> Column:
    return substring_index(path, "/", -1)


def format_cohort_file_name(cohort: Column | str) -> Column:
    return format_string(COHORT_FILE_FORMAT, cohort)


def extract_cohort(collection: Column | str) -> Column:
    """Extract the cohort from an input file name, or return null if there is none."""
    return get(split(collection, r"\."), 1)


def network_metadata(
    collection: str,
    title: str,
    support_pct: str,
    confidence_pct: str,
    name_format: str = NETWORK_NAME_FORMAT,
) -> dict[str, Column]:
    """Return the display name, tags and description for a run's network."""
    thresholds = shortest_decimal(support_pct), shortest_decimal(confidence_pct)
    name = format_string(name_format, collection, *thresholds)
    return {
        "name": name,
        "tags": array_compact(array(collection, title)),
        "description": format_string(DESCRIPTION_FORMAT, null_to_empty(title), name),
    }
