"""Maintain a current prescription table from deliveries of new, corrected and duplicate lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from rxweave.operators.baskets import VALID_LINE_FILTER, clean_item_names
from rxweave.operators.groups import get_latest_per_key
from rxweave.runtime import iter_distinct_values, materialize, run_concurrently
from rxweave.sources.store import StoredTable, aggregate_by_key, keep_latest
from rxweave.sources.tables import SCHEMAS

_KEY_COLUMNS = ["prescription_id", "cohort", "drug"]
_PRECEDENCE = ["received_at", "dose_grams", "supply_days"]
_SCHEMA = """cohort STRING, prescription_id BIGINT, drug STRING, received_at TIMESTAMP_NTZ,
    dose_grams DOUBLE, supply_days INT"""


class ClaimStore:
    """Stores the latest line per prescription and drug in `current`; quarantines invalid lines."""

    def __init__(self, spark: SparkSession, folder: str):
        self.current = StoredTable(
            spark, f"{folder}/current", _SCHEMA, keep_latest(_KEY_COLUMNS, _PRECEDENCE)
        )
        line_ddl = SCHEMAS["prescription_lines"]
        deduplicate = aggregate_by_key(
            StructType.fromDDL(line_ddl).names, n_lines="max(n_lines)"
        )
        self.quarantine = StoredTable(
            spark, f"{folder}/quarantine", f"{line_ddl}, n_lines BIGINT", deduplicate
        )

    def merge(self, lines: DataFrame) -> None:
        """Upsert each delivery (the lines received in one calendar quarter) as a separate change.

        The change ID includes the quarter and a checksum of its lines, so a restart skips merged
        deliveries, while a quarter that has since received more lines is merged again.
        """
        spark = lines.sparkSession
        quarter = expr("concat(year(received_at), 'Q', quarter(received_at))")
        incoming = clean_item_names(lines).withColumns(
            {"quarter": quarter, "usable": expr(VALID_LINE_FILTER)}
        )
        checksum = f"hex(bit_xor(xxhash64({', '.join(lines.columns)})))"
        deliveries = materialize(
            incoming.groupBy("quarter", "usable").agg(
                expr(f"concat_ws('-', quarter, count(*), {checksum}) AS change")
            )
        )
        incoming = incoming.join(deliveries, ["quarter", "usable"])
        accepted = incoming.filter("usable").withColumnRenamed("item", "drug")
        latest_lines = get_latest_per_key(
            accepted.select(*_KEY_COLUMNS, *_PRECEDENCE, "change"),
            [*_KEY_COLUMNS, "change"],
            _PRECEDENCE,
        )
        rejected = (
            incoming.filter("NOT usable")
            .groupBy(*lines.columns, "change")
            .agg(expr("count(*) AS n_lines"))
        )

        def get_change_ids(condition: str) -> list[str]:
            return list(iter_distinct_values(deliveries.filter(condition), "change"))

        run_concurrently(
            spark,
            lambda: self.current.upsert_each(latest_lines, get_change_ids("usable")),
            lambda: self.quarantine.upsert_each(rejected, get_change_ids("NOT usable")),
        )
