"""Parameter sweeps that run one analysis at many thresholds, counting the baskets only once."""

from collections.abc import Iterable, Sequence
from dataclasses import replace
from functools import reduce
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rxweave.functions.runs import percent_to_proportion, network_metadata, run_tag
from rxweave.operators.packed import PackedBaskets, count_packed_pairs
from rxweave.operators.rules import (
    DEFAULT_THRESHOLDS,
    PairCounts,
    Thresholds,
    count_pairs,
    add_rule_metrics,
)

# Either (support, confidence) pairs that apply to every group, or a DataFrame of per-group runs
# with the `by` columns, `iteration`, `min_support` and `min_confidence`.
Grid = Sequence[tuple[float, float]] | DataFrame

Baskets = DataFrame | PackedBaskets

_VALID_PERCENT_FILTER = "value > 0 AND value <= 100"


def param_grid(supports: Iterable[float], confidences: Iterable[float]) -> Grid:
    """Return all distinct (support, confidence) pairs, sorted; the list index is the iteration."""
    return list(product(sorted(set(supports)), sorted(set(confidences))))


def replicate_per_run(df: DataFrame, grid: Grid, by: Sequence[str] = ()) -> DataFrame:
    """Replicate aggregated rows for each run of their group, with its iteration and thresholds."""
    if isinstance(grid, DataFrame):
        return df.join(
            grid.select(*by, "iteration", "min_support", "min_confidence"), list(by)
        )
    runs_sql = ", ".join(
        f"({iteration}, {float(support)}D, {float(confidence)}D)"
        for iteration, (support, confidence) in enumerate(grid)
    )
    return df.selectExpr(
        "*", f"inline(array({runs_sql})) AS (iteration, min_support, min_confidence)"
    )


def count_pairs_for_grid(
    baskets: Baskets, grid: Grid, thresholds: Thresholds, by: Sequence[str] = ()
) -> PairCounts:
    """Count pairs at the grid's lowest pair support, so that the counts cover every run."""
    if isinstance(grid, DataFrame):
        min_thresholds = grid.selectExpr(
            "nvl(min(min_support), 1)", "nvl(min(min_confidence), 1)"
        )
        grid = [min_thresholds.first()]
    if not grid:
        raise ValueError("the grid has no runs")
    runs = [replace(thresholds, min_support=s, min_confidence=c) for s, c in grid]
    count_fn = count_packed_pairs if isinstance(baskets, PackedBaskets) else count_pairs
    return count_fn(
        baskets, min(run.pair_support for run in runs), by, thresholds.min_count
    )


def derive_rules_per_run(
    counts: PairCounts, grid: Grid, thresholds: Thresholds, by: Sequence[str] = ()
) -> DataFrame:
    """Return each run's rules. The grid overrides the support and confidence in `thresholds`."""
    return add_rule_metrics(
        replicate_per_run(counts.pairs, grid, by).filter(
            thresholds.accepts(per_row=True)
        )
    )


def threshold_sweep(
    baskets: Baskets,
    grid: Grid,
    by: Sequence[str] = (),
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return the rules for all grid points in one DataFrame, as if each were run separately."""
    return derive_rules_per_run(
        count_pairs_for_grid(baskets, grid, thresholds, by), grid, thresholds, by
    )


def study_runs(studies: DataFrame) -> DataFrame:
    """Expand each study into one numbered, named run per valid pair of percent thresholds."""

    def build_valid_values_sql(column: str) -> str:
        return f"sort_array(array_distinct(filter({column}, value -> {_VALID_PERCENT_FILTER})))"

    grid_sql = f"""flatten(transform({build_valid_values_sql("supports_pct")}, s ->
        transform({build_valid_values_sql("confidences_pct")}, c ->
            named_struct('support_pct', s, 'confidence_pct', c))))"""
    runs = studies.selectExpr("*", f"posexplode({grid_sql}) AS (iteration, run)")
    support = percent_to_proportion(col("support_pct"))
    confidence = percent_to_proportion(col("confidence_pct"))
    return (
        runs.select(*studies.columns, "iteration", "run.*")
        .drop("supports_pct", "confidences_pct")
        .withColumns(
            {
                "min_support": support,
                "min_confidence": confidence,
                "run_tag": run_tag(support, confidence),
                **network_metadata(
                    "collection_name", "title", "support_pct", "confidence_pct"
                ),
            }
        )
    )


def find_invalid_thresholds(studies: DataFrame) -> DataFrame:
    """Return the null and out-of-range thresholds that `study_runs` filters out."""
    unpivot_expr = (
        "stack(2, 'supports_pct', supports_pct, 'confidences_pct', confidences_pct)"
    )
    return (
        studies.selectExpr("cohort", f"{unpivot_expr} AS (setting, listed)")
        .selectExpr("cohort", "setting", "explode(listed) AS value")
        .filter(f"({_VALID_PERCENT_FILTER}) IS NOT TRUE")
    )


def concat_runs(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union per-run DataFrames, adding each one's list index as `iteration`.

    Empty DataFrames are skipped regardless of schema; all others must have the same schema.
    """
    if not dfs:
        raise ValueError("there are no run tables to gather")
    runs = list(enumerate(dfs))
    if any(df.dtypes != dfs[0].dtypes for df in dfs):
        runs = [(iteration, df) for iteration, df in runs if not df.isEmpty()] or runs[
            :1
        ]
    expected_dtypes = runs[0][1].dtypes
    for iteration, df in runs:
        if df.dtypes != expected_dtypes:
            raise ValueError(
                f"run {iteration} has the schema {df.dtypes}, not {expected_dtypes}"
            )
    indexed_dfs = [
        df.selectExpr("*", f"{iteration} AS iteration") for iteration, df in runs
    ]
    return reduce(DataFrame.unionByName, indexed_dfs)
