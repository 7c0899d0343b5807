"""Patterns across a patient's successive visits."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lead, struct, unix_date

from rxweave.functions.measures import Proportion, meets_threshold
from rxweave.operators.baskets import (
    get_frequent_items,
    build_baskets,
    get_valid_transactions,
)
from rxweave.operators.rules import add_rule_metrics
from rxweave.runtime import cached, materialize, run_concurrently

# Cap end dates so that extreme `supply_days` values cannot overflow the date range.
_MAX_EPOCH_DAY = "unix_date(DATE '9999-12-31')"


def build_patient_visits(
    lines: DataFrame, by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Build one basket per patient `tid` and `visit_date`, limiting patients to one row per day."""
    visit_keys = [*by, "visit_date"]
    return build_baskets(
        get_valid_transactions(lines, visit_keys, tid="patient_id"),
        visit_keys,
        **aggregates,
    )


def build_patient_histories(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per patient `tid`, with `items` listing each visit's drugs in date order."""
    items_by_date = expr(
        "sort_array(collect_list(struct(visit_date, items))).items AS items"
    )
    return build_patient_visits(lines, by).groupBy("tid", *by).agg(items_by_date)


def build_visit_transitions(
    lines: DataFrame, max_days: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return `items` and the next visit's `added` items, for visits at most `max_days` apart."""
    patient_window = Window.partitionBy("tid", *by).orderBy("visit_date")
    return (
        build_patient_visits(lines, by)
        .withColumn("next", lead(struct("visit_date", "items")).over(patient_window))
        .filter(f"datediff(next.visit_date, visit_date) <= {max_days}")
        .selectExpr(*by, "items", "array_except(next.items, items) AS added")
    )


def build_episodes(
    lines: DataFrame, max_gap_days: int, by: Sequence[str] = ()
) -> DataFrame:
    """Sessionize each patient's visits into treatment episodes, with `episode_no` starting at 1.

    A visit covers its longest supply, with a minimum of one day. It starts a new episode if it is
    more than `max_gap_days` after the last day covered so far. `kept_items` holds the items common
    to all visits in the episode.
    """
    patient_window = Window.partitionBy("tid", *by).orderBy("first_day")
    prev_coverage_end = F.max("last_day").over(
        patient_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_count = count_if(col("first_day") - col("reached") > max_gap_days).over(
        patient_window
    )
    newly_covered_days = "greatest(last_day - greatest(first_day - 1, reached), 0)"
    return (
        build_patient_visits(lines, by, supply=expr("greatest(max(supply_days), 1L)"))
        .withColumn("first_day", unix_date("visit_date"))
        .withColumn("last_day", expr("first_day + supply - 1"))
        .withColumn("reached", prev_coverage_end)
        .withColumn("episode_no", (gap_count + 1).cast("int"))
        .groupBy(*by, "tid", "episode_no")
        .agg(
            expr("min(visit_date) AS start_date"),
            expr(
                f"date_from_unix_date(int(least(max(last_day), {_MAX_EPOCH_DAY}))) AS end_date"
            ),
            expr("count(*) AS n_visits"),
            expr(f"sum({newly_covered_days}) AS covered_days"),
            expr("collect_set(items) AS sets"),
        )
        .selectExpr(
            "* EXCEPT (sets)",
            "bigint(size(array_distinct(flatten(sets)))) AS n_items",
            "filter(sets[0], item -> forall(sets, set -> array_contains(set, item))) AS kept_items",
        )
    )


def mine_addition_rules(
    transitions: DataFrame, min_support: Proportion, by: Sequence[str] = ()
) -> DataFrame:
    """Mine frequent rules "`lhs` at one visit, `rhs` added at the next" over visit transitions."""

    def count_frequent_items(column: str, side: str) -> DataFrame:
        items = get_frequent_items(
            transitions.selectExpr(*by, f"{column} AS items"), min_support, by
        )
        columns = [f"item AS {side}", f"freq AS num_{side}", "num_transactions"]
        return materialize(items.selectExpr(*by, *columns))

    with cached(transitions):
        lhs_items, rhs_items = run_concurrently(
            transitions.sparkSession,
            lambda: count_frequent_items("items", "lhs"),
            lambda: count_frequent_items("added", "rhs"),
        )
        candidates = (
            transitions.selectExpr(*by, "explode(items) AS lhs", "added")
            .join(lhs_items, [*by, "lhs"], "left_semi")
            .selectExpr(*by, "lhs", "explode(added) AS rhs")
            .join(rhs_items, [*by, "rhs"], "left_semi")
            .groupBy(*by, "lhs", "rhs")
            .agg(expr("count(*) AS num_both"))
            .join(lhs_items, [*by, "lhs"])
            .join(rhs_items.drop("num_transactions"), [*by, "rhs"])
        )
        return add_rule_metrics(
            materialize(candidates.filter(meets_threshold("num_both", min_support)))
        )
