"""End-to-end analysis: from baskets to an enriched, clustered network per group and run."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from rxweave.functions.measures import meets_threshold
from rxweave.operators.baskets import build_item_dictionary
from rxweave.operators.enrich import NO_METADATA, Metadata
from rxweave.operators.network import (
    build_clustered_nodes,
    summarize_networks,
    attach_item_ids,
    build_rule_edges,
)
from rxweave.operators.rules import DEFAULT_THRESHOLDS, Thresholds
from rxweave.operators.sweep import (
    Baskets,
    Grid,
    count_pairs_for_grid,
    replicate_per_run,
    derive_rules_per_run,
)
from rxweave.runtime import materialize


@dataclass(frozen=True)
class Analysis:
    """The networks of all runs. `keys` identify a run: the `by` columns and `iteration`.

    `runs` has one row per run, with thresholds and `num_transactions`, even if it has no rules.
    """

    keys: list[str]
    runs: DataFrame
    rules: DataFrame
    nodes: DataFrame

    @property
    def edges(self) -> DataFrame:
        return build_rule_edges(self.rules, self.keys)

    @property
    def summary(self) -> DataFrame:
        return self.describe(self.runs)

    def describe(self, runs: DataFrame) -> DataFrame:
        """Add the metrics from `summarize_networks` to any DataFrame with one row per run."""
        return summarize_networks(runs, self.nodes, self.rules, self.keys)


def analyze(
    baskets: Baskets,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    by: Sequence[str] = (),
    grid: Grid | None = None,
    metadata: Metadata = NO_METADATA,
) -> Analysis:
    """Mine association rules, build and cluster their network, and enrich its nodes.

    Without a `grid`, a single run uses `thresholds`. A node's id is its rank in the union of the
    run's frequent items and any infrequent consequents.
    """
    keys = [*by, "iteration"]
    counted_at_run_support = grid is None and thresholds.support_on == "pair"
    if grid is None:
        grid = [(thresholds.min_support, thresholds.min_confidence)]
    counts = count_pairs_for_grid(baskets, grid, thresholds, by)
    rules = derive_rules_per_run(counts, grid, thresholds, by)
    if not counted_at_run_support:
        frequent_items = replicate_per_run(counts.items, grid, by).filter(
            meets_threshold("freq", "min_support")
        )
        items = (
            frequent_items.select(*keys, "item")
            .union(rules.select(*keys, "rhs"))
            .distinct()
        )
        rules = materialize(
            attach_item_ids(rules, build_item_dictionary(items, keys), keys)
        )
    nodes = materialize(metadata.enrich(build_clustered_nodes(rules, keys)))
    return Analysis(keys, replicate_per_run(counts.totals, grid, by), rules, nodes)
