"""Run a corpus operator on a Parquet table. The output directory must not already exist."""

from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rxweave.llm import quality
from rxweave.llm.byte_repeats import remove_duplicate_bytes
from rxweave.llm.contamination import drop_contaminated, longest_matches
from rxweave.llm.infilling import fill_in_middle
from rxweave.llm.interleaving import assign_shards, write_shards
from rxweave.llm.near_duplicates import drop_near_duplicates
from rxweave.llm.packing import TIERS, assemble_sequences, assign_steps, pack_documents
from rxweave.llm.pii import redact_personal_data
from rxweave.llm.respelling import respell
from rxweave.llm.site_templates import extract_main_text, learn_templates
from rxweave.llm.spelling import count_words, group_variants, extract_word_occurrences
from rxweave.llm.swar import UNITS
from rxweave.llm.token_files import write_token_files
from rxweave.llm.tokens import Encoder
from rxweave.llm.url_rules import VERDICTS, apply_url_rules
from rxweave.llm.word_repeats import remove_repeats
from rxweave.runtime import build_session, scratch_scope
from rxweave.sources.filesystem import Folder

_POLICIES = {
    "base": quality.BASE,
    "standard": quality.STANDARD,
    "strict": quality.STRICT,
}


def _build_encoder(args: Namespace) -> Encoder:
    return Encoder(args.vocabulary, args.end_id, specials_as_text=True)


def filter_urls(pages: DataFrame, args: Namespace) -> None:
    """Keep pages with an allowed URL and record the matching rule."""
    rules = pages.sparkSession.read.parquet(args.rules)
    classified_pages = apply_url_rules(pages, rules, args.default, bare_hosts=True)
    classified_pages.filter("verdict = 'allow'").write.parquet(args.output)


def extract_text(pages: DataFrame, args: Namespace) -> None:
    """Write site templates to `templates`, and pages with main text in place of HTML to `pages`."""
    templates_path = f"{args.output}/templates"
    learn_templates(pages).write.parquet(templates_path)
    extracted_pages = extract_main_text(
        pages, pages.sparkSession.read.parquet(templates_path)
    )
    extracted_pages.drop("html").write.parquet(f"{args.output}/pages")


def filter_quality(docs: DataFrame, args: Namespace) -> None:
    """Keep documents that pass every rule of the selected quality policy."""
    quality.drop_low_quality(docs, _POLICIES[args.policy]).write.parquet(args.output)


def audit_quality(docs: DataFrame, args: Namespace) -> None:
    """Write quality metrics to `ledger` and the effect of each rule to `ablations`."""
    metrics_path = f"{args.output}/ledger"
    quality.with_quality_metrics(docs).drop("text").write.parquet(metrics_path)
    ablations = quality.compute_rule_ablations(
        docs.sparkSession.read.parquet(metrics_path), [*_POLICIES.values()]
    )
    ablations.write.parquet(f"{args.output}/ablations")


def dedup_documents(docs: DataFrame, args: Namespace) -> None:
    """Keep one document from each cluster of exact and near duplicates."""
    drop_near_duplicates(docs, args.similarity).write.parquet(args.output)


def dedup_words(docs: DataFrame, args: Namespace) -> None:
    """Remove repeated word sequences after their first occurrence and record the removed spans."""
    remove_repeats(docs, args.words).write.parquet(args.output)


def dedup_bytes(docs: DataFrame, args: Namespace) -> None:
    """Remove long duplicated substrings and record the removed spans."""
    remove_duplicate_bytes(docs, args.bytes).drop("kept_bytes").write.parquet(
        args.output
    )


def decontaminate(docs: DataFrame, args: Namespace) -> None:
    """Keep documents whose overlap with the benchmark is below the threshold."""
    benchmark = docs.sparkSession.read.parquet(args.benchmark)
    clean_docs = drop_contaminated(
        docs, benchmark, window=args.window, min_percent=args.percent
    )
    clean_docs.write.parquet(args.output)


def audit_benchmark(docs: DataFrame, args: Namespace) -> None:
    """Find each benchmark item's longest verbatim match in the documents."""
    benchmark = docs.sparkSession.read.parquet(args.benchmark)
    longest_matches(docs, benchmark, args.window).write.parquet(args.output)


def redact(docs: DataFrame, args: Namespace) -> None:
    """Replace personally identifiable information (PII) with placeholders."""
    redact_personal_data(docs).write.parquet(args.output)


def group_spellings(docs: DataFrame, args: Namespace) -> None:
    """Write the corpus vocabulary, mapping likely variants to their more frequent spelling."""
    vocabulary = count_words(
        extract_word_occurrences(docs), args.min_length, args.min_count
    )
    group_variants(vocabulary, args.ratio).write.parquet(args.output)


def correct_spellings(docs: DataFrame, args: Namespace) -> None:
    """Replace each spelling variant with the canonical spelling of its group."""
    respell(docs, docs.sparkSession.read.parquet(args.variants)).write.parquet(
        args.output
    )


def infill(docs: DataFrame, args: Namespace) -> None:
    """Convert a percentage of the documents to fill-in-the-middle (FIM) training examples."""
    examples = fill_in_middle(
        docs, args.rate, args.suffix_first, unit=args.unit, seed=args.seed
    )
    examples.write.parquet(args.output)


def shard(docs: DataFrame, args: Namespace) -> None:
    """Write shuffled shards, stratified by source."""
    write_shards(
        assign_shards(docs, args.shards, source=args.source, seed=args.seed),
        args.output,
    )


def pack(docs: DataFrame, args: Namespace) -> None:
    """Write padded training sequences, ordered by step and rank."""
    segments = pack_documents(docs, _build_encoder(args), args.tiers)
    segments_by_step = assign_steps(
        segments, args.ranks, max(args.tiers)
    ).repartitionByRange("step")
    sequences = assemble_sequences(segments_by_step, args.pad_id)
    sequences.sortWithinPartitions("step", "rank", "sequence_id").write.parquet(
        args.output
    )


def tokenize(docs: DataFrame, args: Namespace) -> None:
    """Write bit-packed token files and their manifest."""
    write_token_files(docs, _build_encoder(args), args.output)


_ARGUMENTS = {
    "input": dict(help="the Parquet table to read"),
    "output": dict(help="the folder to make"),
    "--rules": dict(required=True, help="a Parquet table of host, path and verdict"),
    "--default": dict(
        choices=VERDICTS, default="allow", help="the verdict where no rule fits"
    ),
    "--policy": dict(
        choices=_POLICIES, default="standard", help="which rules to enforce"
    ),
    "--similarity": dict(
        type=float, default=0.8, help="the least that links two documents"
    ),
    "--words": dict(type=int, default=20, help="the length of the shortest repeat"),
    "--bytes": dict(type=int, default=400, help="the length of the shortest repeat"),
    "--benchmark": dict(required=True, help="a Parquet table of item_id and text"),
    "--window": dict(type=int, default=13, help="how many words in a row make a match"),
    "--percent": dict(
        type=float, default=5, help="the share of matched words that is too much"
    ),
    "--min-length": dict(type=int, default=5, help="the letters of the shortest word"),
    "--min-count": dict(type=int, default=3, help="the occurrences of the rarest word"),
    "--ratio": dict(
        type=float, default=2, help="how much commoner a form is than its variants"
    ),
    "--variants": dict(required=True, help="a table that group-spellings has written"),
    "--rate": dict(type=int, default=90, help="the percentage of texts to rearrange"),
    "--suffix-first": dict(
        type=int, default=20, help="the percentage of those led by the suffix"
    ),
    "--unit": dict(choices=UNITS, default="char", help="what a cut may not split"),
    "--shards": dict(type=int, required=True, help="how many shards to write"),
    "--source": dict(
        default="source", help="the column whose mixture each shard keeps"
    ),
    "--seed": dict(type=int, default=0, help="which draws to use"),
    "--vocabulary": dict(required=True, help="a file of the tokenizers library"),
    "--end-id": dict(type=int, required=True, help="the id that ends each document"),
    "--pad-id": dict(type=int, default=0, help="the id that fills a short sequence"),
    "--tiers": dict(type=int, nargs="+", default=TIERS, help="the context sizes"),
    "--ranks": dict(type=int, default=8, help="how many trainers share a step"),
}

_COMMANDS = {
    filter_urls: "--rules --default",
    extract_text: "",
    filter_quality: "--policy",
    audit_quality: "",
    dedup_documents: "--similarity",
    dedup_words: "--words",
    dedup_bytes: "--bytes",
    decontaminate: "--benchmark --window --percent",
    audit_benchmark: "--benchmark --window",
    redact: "",
    group_spellings: "--min-length --min-count --ratio",
    correct_spellings: "--variants",
    infill: "--rate --suffix-first --unit --seed",
    shard: "--shards --source --seed",
    pack: "--vocabulary --end-id --pad-id --tiers --ranks",
    tokenize: "--vocabulary --end-id",
}


def parse_arguments(argv: Sequence[str] | None = None) -> Namespace:
    """Parse command-line arguments, storing the subcommand's handler in `command`."""
    parser = ArgumentParser(prog="rxweave.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, options in _COMMANDS.items():
        name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for argument in ("input", "output", *options.split()):
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser.parse_args(argv)


def run(spark: SparkSession, args: Namespace) -> None:
    """Run a command and clean up its intermediate tables. Fail if the output already exists."""
    if Folder(spark, args.output).names("."):
        raise FileExistsError(f"{args.output} already exists")
    with scratch_scope(spark):
        args.command(spark.read.parquet(args.input), args)


def main(argv: Sequence[str] | None = None) -> None:
    args = parse_arguments(argv)
    with build_session() as spark:
        run(spark, args)
