"""Incremental association rule mining over streamed prescription lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, sort_array

from rxweave.functions.measures import meets_threshold
from rxweave.operators.baskets import build_baskets, members, get_valid_transactions
from rxweave.operators.rules import DEFAULT_THRESHOLDS, Thresholds, filter_rules
from rxweave.runtime import materialize, run_concurrently
from rxweave.sources.store import aggregate_by_key
from rxweave.streaming.job import StreamJob, batch_name

_BASKET_KEYS = ["tid", "cohort"]


class CohortRules(StreamJob):
    """Incrementally updates basket, item and pair counts and publishes rules after each batch.

    Pairs are counted only among tracked items: those that have ever been frequent. When an item
    first becomes frequent, its pairs are backfilled with one scan of the stored baskets, shuffling
    only those that contain it. Otherwise a batch touches only its own baskets. The rules always
    match a full recomputation over all lines.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        thresholds: Thresholds = DEFAULT_THRESHOLDS,
    ):
        super().__init__(spark, folder)
        self.thresholds = thresholds
        self.baskets = self.table(
            "baskets",
            "tid BIGINT, cohort STRING, items ARRAY<STRING>",
            aggregate_by_key(_BASKET_KEYS, items="flatten(collect_list(items))"),
            sort_by=["tid"],
        )
        # The row with a null item holds the cohort's total basket count.
        self.item_counts = self.table(
            "item_counts",
            "cohort STRING, item STRING, freq BIGINT",
            aggregate_by_key(["cohort", "item"], freq="sum(freq)"),
        )
        self.tracked = self.table(
            "tracked",
            "cohort STRING, item STRING, since BIGINT",
            aggregate_by_key(["cohort", "item"], since="min(since)"),
        )
        self.pair_counts = self.table(
            "pair_counts",
            "cohort STRING, item_a STRING, item_b STRING, num_both BIGINT",
            aggregate_by_key(["cohort", "item_a", "item_b"], num_both="sum(num_both)"),
        )
        self.rules = self.table(
            "rules",
            """cohort STRING, lhs STRING, rhs STRING, num_transactions BIGINT, num_lhs BIGINT,
            num_rhs BIGINT, num_both BIGINT, confidence DOUBLE, lift DOUBLE""",
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        change_id = batch_name(batch_id)
        updates = materialize(self._grown_baskets(batch))
        item_deltas = updates.selectExpr(
            "cohort",
            "explode(IF(size(held) = 0, array_append(added, NULL), added)) AS item",
            "1L AS freq",
        )
        self.item_counts.upsert(item_deltas, change_id)
        frequent = materialize(self._frequent_items())
        self.tracked.upsert(frequent.withColumn("since", lit(batch_id)), change_id)
        self.pair_counts.upsert(self._new_pairs(updates, batch_id), change_id)
        # Commit baskets last so that retrying a partially applied batch computes the same updates.
        run_concurrently(
            self.spark,
            lambda: self.baskets.upsert(
                updates.withColumnRenamed("added", "items"), change_id
            ),
            lambda: self.rules.replace(self._rules(frequent)),
        )

    def current(self) -> DataFrame:
        return self.rules.read()

    def _grown_baskets(self, batch: DataFrame) -> DataFrame:
        """Return baskets that gain items, with their existing (`held`) and new (`added`) items."""
        lines = get_valid_transactions(batch, ["cohort"])
        existing = self.baskets.lookup(lines)
        return (
            build_baskets(lines, ["cohort"])
            .join(existing.withColumnRenamed("items", "held"), _BASKET_KEYS, "left")
            .withColumn("held", expr("nvl(held, array())"))
            .selectExpr(*_BASKET_KEYS, "held", "array_except(items, held) AS added")
            .filter("size(added) > 0")
        )

    def _frequent_items(self) -> DataFrame:
        counts = self.item_counts.read()
        totals = counts.filter("item IS NULL").selectExpr(
            "cohort", "freq AS num_transactions"
        )
        items = counts.filter("item IS NOT NULL").join(totals, "cohort")
        return items.filter(meets_threshold("freq", self.thresholds.pair_support))

    def _new_pairs(self, updates: DataFrame, batch_id: int) -> DataFrame:
        """Return uncounted pairs of tracked items: those with a newly added or tracked item."""
        tracked = self.tracked.read().withColumn("promoted", col("since") == batch_id)
        affected = updates
        if self.baskets.version() and not tracked.filter("promoted").isEmpty():
            newly_tracked = materialize(
                tracked.filter("promoted").select("cohort", "item")
            )
            backfill_keys = members(self.baskets.unmerged()).join(
                newly_tracked, ["cohort", "item"]
            )
            affected = updates.unionByName(
                self.baskets.lookup(backfill_keys)
                .join(updates, _BASKET_KEYS, "left_anti")
                .selectExpr(*_BASKET_KEYS, "items AS held", "array() AS added")
            )
        # `fresh` items sort last, so pairing each with its predecessors emits every new pair once.
        return (
            affected.selectExpr(
                *_BASKET_KEYS, "held", "posexplode(held || added) AS (position, item)"
            )
            .selectExpr(*_BASKET_KEYS, "item", "position >= size(held) AS arrived")
            .join(tracked, ["cohort", "item"])
            .groupBy(*_BASKET_KEYS)
            .agg(
                expr(
                    "collect_list(struct(arrived OR promoted AS fresh, item)) AS slots"
                )
            )
            .withColumn("slots", sort_array("slots"))
            .selectExpr(
                "cohort", "slots.item AS items", "posexplode(slots) AS (position, slot)"
            )
            .filter("slot.fresh")
            .selectExpr(
                "cohort", "slot.item", "explode(slice(items, 1, position)) AS other"
            )
            .selectExpr(
                "cohort",
                "least(item, other) AS item_a",
                "greatest(item, other) AS item_b",
                "1L AS num_both",
            )
        )

    def _rules(self, frequent: DataFrame) -> DataFrame:
        lhs = frequent.selectExpr(
            "cohort", "item AS lhs", "freq AS num_lhs", "num_transactions"
        )
        rhs = frequent.selectExpr("cohort", "item AS rhs", "freq AS num_rhs")
        pairs = self.pair_counts.read().selectExpr(
            "cohort",
            "stack(2, item_a, item_b, item_b, item_a) AS (lhs, rhs)",
            "num_both",
        )
        candidates = pairs.join(lhs, ["cohort", "lhs"]).join(rhs, ["cohort", "rhs"])
        return filter_rules(candidates, self.thresholds)
