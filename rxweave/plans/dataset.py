"""Input readers for a dataset folder, and settings shared across analyses."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession

from rxweave.operators.baskets import build_baskets, get_valid_transactions
from rxweave.operators.enrich import Metadata, parse_item_features, parse_item_names
from rxweave.operators.literature import parse_cohort_keywords
from rxweave.operators.rules import Thresholds
from rxweave.operators.sweep import param_grid
from rxweave.sources.documents import list_result_files, parse_documents
from rxweave.sources.tables import read_repartitioned, read_table
from rxweave.workflows.literature import Literature

COHORT_KEY = ["cohort"]

# The lowest and highest default thresholds, and those for reliable rules within a single clinic.
BROAD_THRESHOLDS = Thresholds(min_support=0.005, min_confidence=0.2)
STRONG_THRESHOLDS = Thresholds(min_support=0.01, min_confidence=0.4)
CLINIC_THRESHOLDS = Thresholds(min_support=0.01, min_confidence=0.4, min_count=5)

SUPPORTS = (0.005, 0.0075, 0.01)
CONFIDENCES = (0.2, 0.3, 0.4)
DEFAULT_GRID = param_grid(SUPPORTS, CONFIDENCES)

# Position of the drug name in a claim line, and the landing folder for other sites' results.
DRUG_FIELD = 4
RESULT_FOLDER = "incoming"


@dataclass(frozen=True)
class Dataset:
    """A folder with one `<name>.parquet` per table in `rxweave.sources.tables.SCHEMAS`."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    def lines(self) -> DataFrame:
        return self.table("prescription_lines")

    def baskets(self, by: str = "cohort", **aggregates: Column) -> DataFrame:
        return build_baskets(
            get_valid_transactions(self.lines(), [by]), [by], **aggregates
        )

    def features(self) -> DataFrame:
        return parse_item_features(self.table("drug_features"))

    def names(self) -> DataFrame:
        return parse_item_names(self.table("drug_names"))

    def metadata(self, mechanisms: DataFrame | None = None) -> Metadata:
        return Metadata(self.features(), self.names(), mechanisms)

    def keywords(self) -> DataFrame:
        return parse_cohort_keywords(self.table("mechanism_keywords"))

    def articles(self) -> DataFrame:
        return read_repartitioned(self.spark, self.folder, "abstracts")

    def literature(self) -> Literature:
        return Literature(self.articles(), self.names(), self.keywords())

    def result_files(self) -> DataFrame:
        return read_repartitioned(self.spark, self.folder, "result_files")

    def documents(self, node_columns: list[str], edge_columns: list[str]) -> DataFrame:
        """Parse the given columns from the readable network documents in the result folder."""
        files = list_result_files(self.result_files(), RESULT_FOLDER)
        return parse_documents(files, node_columns, edge_columns).filter("readable")
