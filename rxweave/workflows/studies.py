"""End-to-end pipeline from study CSV files, in any column layout, to published networks."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rxweave.operators.enrich import Metadata
from rxweave.operators.packed import PackedBaskets
from rxweave.runtime import run_concurrently
from rxweave.sources.claims import DEFAULT_COLUMNS
from rxweave.sources.tables import write_report
from rxweave.workflows.claim_files import BY_FILE, prepare_basket_cache
from rxweave.workflows.literature import Literature
from rxweave.workflows.publishing import publish_networks


def analyze_study_files(
    input_path: str,
    studies: DataFrame,
    output: str,
    features: DataFrame,
    literature: Literature,
    columns: tuple[str, str] = DEFAULT_COLUMNS,
    refresh_baskets: bool = False,
    refresh_evidence: bool = False,
) -> DataFrame:
    """Publish every study's networks using antecedent support and return the rules of all runs.

    `columns` names the prescription and drug columns in the file headers. The files are encoded as
    bit vectors in `cache`, from which all runs are mined. The cache and the literature `evidence`
    are reused until refreshed. Documents are written to `networks`. A study whose file or columns
    are missing gets empty networks, with the error recorded in `report`.
    """
    spark = studies.sparkSession
    cache, mechanisms = run_concurrently(
        spark,
        lambda: prepare_basket_cache(
            spark, input_path, f"{output}/cache", refresh_baskets, columns
        ),
        lambda: literature.stored_mechanisms(f"{output}/evidence", refresh_evidence),
    )
    inputs = studies.select("cohort", "file_name")
    error = expr("nvl2(n_lines, error, 'the input file has no lines')")
    write_report(
        inputs.join(cache.files, BY_FILE, "left").withColumn("error", error), output
    )

    vectors, numbering = (
        table.join(inputs, BY_FILE) for table in (cache.vectors, cache.numbering)
    )
    baskets = PackedBaskets(vectors, numbering)
    metadata = Metadata(features, mechanisms=mechanisms)
    index, analysis = publish_networks(
        baskets, studies, f"{output}/networks", metadata, support_on="antecedent"
    )
    runs = index.select(*analysis.keys, "support_pct", "confidence_pct")
    return runs.join(analysis.rules, analysis.keys)
