"""Mine co-prescription networks with Spark."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from rxweave.functions.runs import base_name
from rxweave.operators.enrich import (
    Metadata,
    build_item_catalog,
    parse_item_features,
    parse_item_names,
)
from rxweave.operators.network import COMMUNITY_METHODS
from rxweave.operators.projected import mine_projected_itemsets
from rxweave.operators.rules import DEFAULT_THRESHOLDS, SUPPORT_DEFINITIONS, Thresholds
from rxweave.plans.dataset import COHORT_KEY, CONFIDENCES, SUPPORTS, Dataset
from rxweave.plans.registry import analyses
from rxweave.runtime import build_session, scratch_scope
from rxweave.search.evaluation import search_articles
from rxweave.search.index import add_articles, index_articles, open_index
from rxweave.sources.claims import DEFAULT_COLUMNS
from rxweave.sources.metadata import read_item_features, read_item_names
from rxweave.sources.tables import read_stream, write_report, write_table
from rxweave.sources.textfiles import read_folder, read_lines, read_numbered_lines
from rxweave.streaming.claims import BasketUpserts, ClaimIngest, MonthlyDrugCounts
from rxweave.streaming.indexing import ArticleIndexing
from rxweave.streaming.job import StreamJob
from rxweave.streaming.literature import LiteratureHitsJob
from rxweave.streaming.networks import FolderWatchJob
from rxweave.streaming.rules import CohortRules
from rxweave.workflows import (
    claim_files,
    cohorts,
    file_sweep,
    metadata,
    result_files,
    studies,
)
from rxweave.workflows.archive import export_networks, import_networks
from rxweave.workflows.inventory import update_inventory
from rxweave.workflows.outputs import read_run_tables
from rxweave.workflows.typed_files import load_typed_files

# Streaming jobs that need no extra inputs, each paired with its source table name.
_STREAMS = {
    "claims": (ClaimIngest, "claim_file_lines"),
    "baskets": (BasketUpserts, "prescription_lines"),
    "rules": (CohortRules, "prescription_lines"),
    "months": (MonthlyDrugCounts, "prescription_lines"),
    "index": (ArticleIndexing, "abstracts"),
}
_LOADERS = {"features": metadata.load_drug_features, "names": metadata.load_drug_names}


def _build_thresholds(args: Namespace) -> Thresholds:
    return Thresholds(args.support, args.confidence, args.lift, args.support_on)


def _metadata(spark: SparkSession, args: Namespace) -> Metadata:
    features = parse_item_features(read_item_features(spark, args.features))
    return Metadata(features, parse_item_names(read_item_names(spark, args.names)))


def analyze(spark: SparkSession, args: Namespace) -> None:
    """Generate rule, edge and node files and a network document from prescription files."""
    claim_files.analyze_claim_files(
        spark,
        args.input,
        args.output,
        _metadata(spark, args),
        args.drug_field,
        _build_thresholds(args),
    )


def mine_rules(spark: SparkSession, args: Namespace) -> None:
    """Write only the association rule file for each prescription file."""
    claim_files.mine_rule_files(
        spark, args.input, args.output, args.drug_field, _build_thresholds(args)
    )


def validate(spark: SparkSession, args: Namespace) -> None:
    """Validate every line of prescription CSV files and quarantine invalid lines."""
    report = claim_files.validate_claims(read_lines(spark, args.input), args.output)
    write_report(report.drop("first_line_id"), args.output)


def load_claims(spark: SparkSession, args: Namespace) -> None:
    """Load prescription CSV files into a typed table."""
    claim_files.load_claims(spark, args.input, args.output, args.strict)


def load_csv(spark: SparkSession, args: Namespace) -> None:
    """Load arbitrary CSV files into tables, inferring each schema from all values."""
    load_typed_files(read_numbered_lines(spark, args.input), args.output)


def load_drugs(spark: SparkSession, args: Namespace) -> None:
    """Upsert the property or translation file into a table keyed by drug."""
    _LOADERS[args.kind](spark, args.input, args.output)


def prepare(spark: SparkSession, args: Namespace) -> None:
    """Build the basket cache from CSV files, with one bit vector per prescription."""
    claim_files.prepare_basket_cache(
        spark, args.input, args.output, args.refresh, args.columns
    )


def export_matrix(spark: SparkSession, args: Namespace) -> None:
    """Export one prepared file as a table with a 0/1 column per drug."""
    claim_files.export_matrix(spark, args.input, args.file, args.output, args.rename)


def study(spark: SparkSession, args: Namespace) -> None:
    """Build styled networks from the CSV files of a dataset's studies, using the basket cache."""
    dataset = Dataset(spark, args.dataset)
    rules = studies.analyze_study_files(
        args.input,
        dataset.table("studies"),
        args.output,
        dataset.features(),
        dataset.literature(),
        args.columns or DEFAULT_COLUMNS,
        args.refresh_baskets,
        args.refresh_evidence,
    )
    write_table(rules, f"{args.output}/rules")


def sweep(spark: SparkSession, args: Namespace) -> None:
    """Build networks for a dataset's cohorts at every support and confidence threshold pair."""
    dataset = Dataset(spark, args.dataset)
    cohorts.sweep_cohorts(
        dataset.lines(),
        dataset.literature(),
        args.output,
        args.supports,
        args.confidences,
        cohorts=args.cohorts,
        support_on=args.support_on,
        refresh_baskets=args.refresh_baskets,
        refresh_evidence=args.refresh_evidence,
    )


def sweep_files(spark: SparkSession, args: Namespace) -> None:
    """Run a resumable threshold sweep over the input file of each study in a dataset."""
    dataset = Dataset(spark, args.dataset)
    lines = read_lines(spark, args.input)
    statuses = file_sweep.sweep_claim_files(
        dataset.table("studies"),
        lines,
        args.output,
        dataset.metadata(),
        args.drug_field,
    )
    write_report(statuses, args.output)


def combinations(spark: SparkSession, args: Namespace) -> None:
    """Write the frequent drug itemsets for a dataset's cohorts, even at very low support."""
    baskets = Dataset(spark, args.dataset).baskets()
    itemsets = mine_projected_itemsets(
        baskets, args.support, COHORT_KEY, args.max_size, args.min_count
    )
    write_table(itemsets, args.output)


def index(spark: SparkSession, args: Namespace) -> None:
    """Build a full-text index of a dataset's articles."""
    index_articles(
        Dataset(spark, args.dataset).table("abstracts"), args.output, args.refresh
    )


def extend_index(spark: SparkSession, args: Namespace) -> None:
    """Add a dataset's unindexed articles to an index."""
    add_articles(Dataset(spark, args.dataset).table("abstracts"), args.output)


def search(spark: SparkSession, args: Namespace) -> None:
    """Search an index and write the matching articles and match locations for each query."""
    write_table(
        search_articles(open_index(spark, args.input), args.searches), args.output
    )


def evidence(spark: SparkSession, args: Namespace) -> None:
    """Rebuild literature evidence for a dataset's current drugs and keywords from an index only."""
    dataset = Dataset(spark, args.dataset)
    catalog = build_item_catalog(dataset.names(), dataset.features())
    literature = replace(
        dataset.literature(), catalog=catalog, index=open_index(spark, args.input)
    )
    literature.stored_evidence(args.output, refresh=True)


def stage(spark: SparkSession, args: Namespace) -> None:
    """Upsert a folder's files into a file store, keeping the latest version per file name."""
    result_files.FileStore(spark, args.output).deliver(read_folder(spark, args.input))


def inventory(spark: SparkSession, args: Namespace) -> None:
    """Record which files under a folder are new, modified, deleted or duplicates."""
    update_inventory(spark, args.input, args.output)


def cluster(spark: SparkSession, args: Namespace) -> None:
    """Detect communities and write a node file for each edge file in a folder."""
    files = read_folder(spark, args.input).withColumn(
        "file_path", base_name("file_path")
    )
    result_files.cluster_edge_files(
        files, args.output, _metadata(spark, args), args.method
    )


def attach(spark: SparkSession, args: Namespace) -> None:
    """Enrich nodes in a folder's network documents from a property file with any column count."""
    files = read_folder(spark, args.input)
    properties = {"properties": args.features}
    result_files.attach_property_files(files, args.input, properties, args.output)


def export_documents(spark: SparkSession, args: Namespace) -> None:
    """Export each network in a dataset's archive as a single document, regardless of size."""
    export_networks(Dataset(spark, args.dataset).table("network_edges"), args.output)


def import_documents(spark: SparkSession, args: Namespace) -> None:
    """Import a folder's network documents into node and edge tables, regardless of size."""
    import_networks(spark, args.input, args.output)


def collect(spark: SparkSession, args: Namespace) -> None:
    """Consolidate a folder's network documents into node and edge tables."""
    files = read_folder(spark, args.input)
    literature = Dataset(spark, args.dataset).literature()
    result_files.collect_network_results(
        files, args.input, literature, args.output, args.refresh_evidence
    )


def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish a folder's network documents with titles, styles and popups."""
    files = read_folder(spark, args.input)
    dataset = Dataset(spark, args.dataset)
    reference_data = dataset.table("studies"), dataset.literature()
    result_files.publish_collected_networks(
        files, args.input, *reference_data, args.output, args.refresh_evidence
    )


def gather(spark: SparkSession, args: Namespace) -> None:
    """Union tables from several runs, adding a run number; fail if their columns differ."""
    write_table(read_run_tables(spark, args.tables), args.output)


def _stream(job: StreamJob, source: DataFrame, args: Namespace) -> None:
    trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
    job.start(source, **trigger).awaitTermination()


def stream(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update a table as Parquet files of lines or articles arrive in a folder."""
    job_class, table_name = _STREAMS[args.job]
    _stream(
        job_class(spark, args.output), read_stream(spark, args.input, table_name), args
    )


def stream_articles(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update literature evidence from Parquet files of articles in a folder."""
    dataset = Dataset(spark, args.dataset)
    job = LiteratureHitsJob(spark, args.output, dataset.names(), dataset.keywords())
    _stream(job, read_stream(spark, args.input, "abstracts"), args)


def watch(spark: SparkSession, args: Namespace) -> None:
    """Watch a folder and register incoming network documents."""
    job = FolderWatchJob(spark, args.output, args.input)
    _stream(job, job.arrivals(), args)


def run(spark: SparkSession, args: Namespace) -> None:
    """Run a named analysis on a dataset, writing its table to `result` and any files to `files`."""
    analysis = analyses()[args.analysis]
    accepts_output = "output" in inspect.signature(analysis).parameters
    options = {"output": f"{args.output}/files"} if accepts_output else {}
    write_table(analysis(spark, args.dataset, **options), f"{args.output}/result")


_ARGUMENTS = {
    "input": {"help": "the file or folder to read"},
    "dataset": {"help": "a folder of Parquet tables"},
    "output": {"help": "the folder to write"},
    "file": {"help": "the name of a prepared file"},
    "tables": {"nargs": "+", "help": "the Parquet tables of the runs, in order"},
    "searches": {
        "nargs": "+",
        "help": "quoted phrases joined by AND and OR, with parentheses",
    },
    "kind": {"choices": _LOADERS},
    "job": {"choices": _STREAMS},
    "analysis": {
        "choices": sorted(analyses()),
        "metavar": "analysis",
        "help": "see `list`",
    },
    "--features": {"required": True, "help": "the comma-separated drug property file"},
    "--names": {"required": True, "help": "the tab-separated translation file"},
    "--drug-field": {
        "type": int,
        "default": 1,
        "help": "the drug's field, counted from 0",
    },
    "--support": {"type": float, "default": DEFAULT_THRESHOLDS.min_support},
    "--confidence": {"type": float, "default": DEFAULT_THRESHOLDS.min_confidence},
    "--lift": {"type": float, "default": DEFAULT_THRESHOLDS.min_lift},
    "--support-on": {
        "choices": SUPPORT_DEFINITIONS,
        "default": DEFAULT_THRESHOLDS.support_on,
    },
    "--supports": {"type": float, "nargs": "+", "default": SUPPORTS},
    "--confidences": {"type": float, "nargs": "+", "default": CONFIDENCES},
    "--min-count": {
        "type": int,
        "default": 1,
        "help": "the fewest prescriptions that count",
    },
    "--max-size": {"type": int, "help": "the most drugs in a combination"},
    "--method": {
        "choices": COMMUNITY_METHODS,
        "default": "exact",
        "help": "how to cluster",
    },
    "--cohorts": {"nargs": "+", "help": "only these cohorts"},
    "--columns": {
        "nargs": 2,
        "metavar": ("ID", "DRUG"),
        "help": "find these by their headings",
    },
    "--rename": {
        "nargs": 2,
        "metavar": ("PATTERN", "REPLACEMENT"),
        "default": ("", ""),
    },
    "--strict": {"action": "store_true", "help": "fail on a malformed line"},
    "--refresh": {"action": "store_true", "help": "rebuild the stored table"},
    "--refresh-baskets": {"action": "store_true", "help": "rebuild the stored baskets"},
    "--refresh-evidence": {"action": "store_true", "help": "search the articles again"},
    "--every": {
        "help": "keep running, with a batch at this interval, such as '5 minutes'"
    },
}
_MINING_OPTIONS = "--drug-field --support --confidence --lift --support-on"
_COMMANDS: dict[Callable[[SparkSession, Namespace], None], str] = {
    analyze: f"input output --features --names {_MINING_OPTIONS}",
    mine_rules: f"input output {_MINING_OPTIONS}",
    validate: "input output",
    load_claims: "input output --strict",
    load_csv: "input output",
    load_drugs: "kind input output",
    prepare: "input output --refresh --columns",
    export_matrix: "input file output --rename",
    study: "input dataset output --columns --refresh-baskets --refresh-evidence",
    sweep: "dataset output --supports --confidences --cohorts --support-on"
    " --refresh-baskets --refresh-evidence",
    sweep_files: "input dataset output --drug-field",
    combinations: "dataset output --support --min-count --max-size",
    index: "dataset output --refresh",
    extend_index: "dataset output",
    search: "input output searches",
    evidence: "input dataset output",
    stage: "input output",
    inventory: "input output",
    cluster: "input output --features --names --method",
    attach: "input output --features",
    export_documents: "dataset output",
    import_documents: "input output",
    collect: "input dataset output --refresh-evidence",
    publish: "input dataset output --refresh-evidence",
    gather: "tables output",
    stream: "job input output --every",
    stream_articles: "input dataset output --every",
    watch: "input output --every",
    run: "analysis dataset output",
}


def parse_arguments(argv: Sequence[str] | None = None) -> Namespace:
    """Parse CLI arguments, setting `command` to the subcommand's handler (None for `list`)."""
    parser = ArgumentParser(prog="rxweave", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("list", help="Name and describe the analyses.").set_defaults(
        command=None
    )
    for handler, arguments in _COMMANDS.items():
        name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for argument in arguments.split():
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser.parse_args(argv)


def main(argv: Sequence[str] | None = None) -> None:
    args = parse_arguments(argv)
    if args.command is None:
        for name, analysis in sorted(analyses().items()):
            print(f"{name}: {analysis.__doc__.splitlines()[0]}")
        return
    logging.basicConfig(format="%(message)s")
    logging.getLogger("rxweave").setLevel(logging.INFO)
    with build_session() as spark, scratch_scope(spark):
        args.command(spark, args)
