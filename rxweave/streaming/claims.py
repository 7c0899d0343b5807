"""Streaming jobs for claim lines: ingestion, baskets and monthly prevalence."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, trunc

from rxweave.functions.measures import percent
from rxweave.operators.baskets import build_baskets, get_valid_transactions
from rxweave.runtime import cached, materialize
from rxweave.sources.claims import NON_DATA_CONDITION, validate_claim_lines
from rxweave.sources.store import aggregate_by_key
from rxweave.sources.tables import SCHEMAS
from rxweave.streaming.job import StreamJob, batch_name


class ClaimIngest(StreamJob):
    """Validates lines, deduplicates prescription-drug pairs and quarantines invalid lines."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.pairs = self.table(
            "pairs",
            "file_name STRING, tid STRING, drug STRING, first_line_id BIGINT, n_lines BIGINT",
            aggregate_by_key(
                ["tid", "file_name", "drug"],
                first_line_id="min(first_line_id)",
                n_lines="sum(n_lines)",
            ),
        )
        self.quarantine = self.table(
            "quarantine", f"{SCHEMAS['claim_file_lines']}, reason STRING"
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with cached(
            validate_claim_lines(batch)
            .filter(f"NOT {NON_DATA_CONDITION}")
            .drop("fields")
        ) as validated:
            accepted = validated.filter("verdict = 'ok'").selectExpr(
                "file_name",
                "tid",
                "item AS drug",
                "line_id AS first_line_id",
                "1L AS n_lines",
            )
            rejected = validated.filter("verdict <> 'ok'").withColumnRenamed(
                "verdict", "reason"
            )
            self.pairs.upsert(accepted, batch_name(batch_id))
            self.quarantine.upsert(rejected, batch_name(batch_id))

    def current(self) -> DataFrame:
        return self.pairs.read()


class BasketUpserts(StreamJob):
    """Upserts one basket per prescription, merging late and duplicate lines across batches."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.baskets = self.table(
            "baskets",
            """cohort STRING, prescription_id BIGINT, drugs ARRAY<STRING>,
            first_received_at TIMESTAMP_NTZ, last_received_at TIMESTAMP_NTZ""",
            aggregate_by_key(
                ["prescription_id", "cohort"],
                drugs="sort_array(array_distinct(flatten(collect_list(drugs))))",
                first_received_at="min(first_received_at)",
                last_received_at="max(last_received_at)",
            ),
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        batch_baskets = build_baskets(
            get_valid_transactions(batch, ["cohort"]),
            ["cohort"],
            first_received_at=F.min("received_at"),
            last_received_at=F.max("received_at"),
        )
        updates = batch_baskets.withColumnsRenamed(
            {"tid": "prescription_id", "items": "drugs"}
        )
        self.baskets.upsert(updates, batch_name(batch_id))

    def current(self) -> DataFrame:
        return self.baskets.read()


class MonthlyDrugCounts(StreamJob):
    """Counts monthly prescriptions per drug, and those filed over `late_after_days` after a visit.

    `seen` records the prescriptions already counted and their late flags, so each batch applies
    only deltas to the counts. A row with a null item holds the monthly total.
    """

    _CELL = ["cohort", "visit_month", "item"]

    def __init__(self, spark: SparkSession, folder: str, late_after_days: int = 30):
        super().__init__(spark, folder)
        self.late_after_days = late_after_days
        key_ddl = "cohort STRING, visit_month DATE, item STRING"
        merge_fn = aggregate_by_key(["tid", *self._CELL], late="bool_and(late)")
        self.seen = self.table(
            "seen",
            f"{key_ddl}, tid BIGINT, late BOOLEAN",
            merge_fn,
            sort_by=["visit_month", "tid"],
        )
        self.counts = self.table(
            "counts",
            f"{key_ddl}, n_prescriptions BIGINT, n_late BIGINT",
            aggregate_by_key(
                self._CELL, n_prescriptions="sum(n_prescriptions)", n_late="sum(n_late)"
            ),
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        transactions = get_valid_transactions(batch, ["cohort", "visit_date"])
        lines = transactions.withColumn("visit_month", trunc("visit_date", "month"))
        incoming = lines.selectExpr(
            "cohort",
            "tid",
            "visit_month",
            "explode(array(item, NULL)) AS item",
            f"datediff(date(received_at), visit_date) > {self.late_after_days} AS late",
        )
        existing = self.seen.lookup(lines).selectExpr("*", "late AS was_late")
        changes = materialize(
            incoming.unionByName(existing, allowMissingColumns=True)
            .groupBy("tid", *self._CELL)
            .agg(expr("bool_and(late) AS late"), expr("bool_and(was_late) AS was_late"))
            .filter("late IS DISTINCT FROM was_late")
        )
        deltas = changes.selectExpr(
            *self._CELL,
            "bigint(was_late IS NULL) AS n_prescriptions",
            "bigint(late) - bigint(was_late IS TRUE) AS n_late",
        )
        # Commit `seen` last so that retrying a partially applied batch computes the same changes.
        self.counts.upsert(deltas, batch_name(batch_id))
        self.seen.upsert(changes, batch_name(batch_id))

    def current(self) -> DataFrame:
        counts = self.counts.read()
        monthly_totals = counts.filter("item IS NULL").selectExpr(
            "cohort", "visit_month", "n_prescriptions AS n_month"
        )
        return (
            counts.filter("item IS NOT NULL")
            .join(monthly_totals, ["cohort", "visit_month"])
            .withColumn("support_pct", percent("n_prescriptions", "n_month"))
            .withColumnRenamed("item", "drug")
            .drop("n_month")
        )
