"""Queries that run the corpus operators with production settings on a dataset directory's tables.

Each query returns its operator's full result in compact form, using checksums for long texts and id
sequences. The DuckDB statements are reference implementations that the tests compare against.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    length,
    lit,
    regexp_extract_all,
    sha2,
    transform,
)

from rxweave.llm import quality
from rxweave.llm.byte_repeats import remove_duplicate_bytes
from rxweave.llm.contamination import find_overlaps
from rxweave.llm.corpus import text_or_empty
from rxweave.llm.infilling import fill_in_middle, restore_text
from rxweave.llm.interleaving import assign_shards
from rxweave.llm.near_duplicates import duplicate_classes
from rxweave.llm.packing import assign_steps, pack_documents
from rxweave.llm.pii import find_personal_data
from rxweave.llm.site_templates import extract_main_text
from rxweave.llm.token_files import read_token_files, write_token_files
from rxweave.llm.tokens import Encoder, get_tokenizer_path
from rxweave.llm.url_rules import apply_url_rules
from rxweave.llm.word_repeats import remove_repeats
from rxweave.llm.words import WORD_PATTERN
from rxweave.runtime import new_scratch_path
from rxweave.sources.tables import read_repartitioned, read_table

END_ID = 1
PACKING_VOCABULARY = "byte_bpe_50k.json"
FILE_VOCABULARY = "word_bpe_49k.json"
SHARDS = 16

URL_RULES = """
SELECT * FROM (VALUES
    ('com', '/', 'allow'),
    ('example.com', '/en/', 'block'),
    ('www.example.com', '/en/', 'allow'),
    ('net', '/es/', 'block'),
    ('net', '/fr/', 'block')
) AS rules(host, path, verdict)
"""


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document segment's position in the packed sequences and its training step."""
    encoder = Encoder(get_tokenizer_path(PACKING_VOCABULARY), END_ID)
    segments = pack_documents(read_table(spark, data_dir, "documents"), encoder)
    placement_cols = ["doc_tokens", "sequence_id", "offset", "tier"]
    checksum = crc32("ids").alias("ids_crc32")
    return assign_steps(
        segments.select("doc_id", "start", "length", checksum, *placement_cols)
    )


URL_VERDICTS_SQL = f"""
WITH rules AS ({URL_RULES}),
located AS (
    SELECT row_number() OVER () AS row_no, page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, p.host, p.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM located p
LEFT JOIN rules r ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY length(rule) DESC) = 1
"""


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow/block verdict and matching rule. Unmatched pages are allowed."""
    verdicts = apply_url_rules(
        read_table(spark, data_dir, "pages"), spark.sql(URL_RULES)
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


_WORDS_SQL = f"""
worded AS (
    SELECT doc_id, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '{WORD_PATTERN}') AS words
    FROM documents
),
placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place,
           len(words) AS n_words
    FROM worded
)"""

REPEATED_WORDS_SQL = f"""
WITH {_WORDS_SQL},
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING) AS phrase
    FROM placed QUALIFY place + 19 <= n_words
),
repeated AS (
    FROM windows QUALIFY row_number() OVER (PARTITION BY phrase ORDER BY doc_id, place) > 1
),
removed AS (SELECT doc_id, unnest(range(place, place + 20)) AS place FROM repeated),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept
    FROM placed ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(kept, '')) AS kept_sha256
FROM worded LEFT JOIN kept USING (doc_id)
"""


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after deduplicating 20-word spans, keeping the first occurrence."""
    deduplicated = remove_repeats(read_table(spark, data_dir, "documents"), window=20)
    remaining_words = regexp_extract_all(text_or_empty(), lit(WORD_PATTERN), 0).alias(
        "kept"
    )
    return deduplicated.select("doc_id", "n_removed", remaining_words).selectExpr(
        "doc_id",
        "size(kept) + n_removed AS n_words",
        "n_removed",
        "sha2(array_join(kept, ' '), 256) AS kept_sha256",
    )


QUALITY_MEASUREMENTS_SQL = f"""
WITH {_WORDS_SQL},
phrases AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING) AS phrase
    FROM placed QUALIFY place + 2 <= n_words
),
repeated AS (FROM phrases QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1),
covered AS (SELECT DISTINCT doc_id, unnest(range(place, place + 3)) FROM repeated),
lined AS (
    SELECT *, [l FOR l IN string_split(text, chr(10)) IF regexp_matches(l, '{WORD_PATTERN}')] AS lines
    FROM worded
)
SELECT doc_id, len(words) AS n_words,
       length(text) - length(regexp_replace(text, '{WORD_PATTERN}', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n_covered, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM lined
LEFT JOIN (SELECT doc_id, count(*) AS n_covered FROM covered GROUP BY doc_id) USING (doc_id)
"""


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the standard policy."""
    docs = read_repartitioned(spark, data_dir, "documents").select("doc_id", "text")
    verdicts = quality.apply_policy(quality.with_quality_metrics(docs).drop("text"))
    verdicts = verdicts.withColumn("base_failed", ~quality.BASE.keeps(col("failures")))
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    leading_cols = ["doc_id", *metric_cols, "base_failed", "kept"]
    return verdicts.select(*leading_cols, *verdicts.drop(*leading_cols).columns)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans and the number of `certain` spans of each kind."""

    def format_spans(spans: Column) -> Column:
        span_strings = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(span_strings, ",")

    counts = [
        expr(
            f"bigint(size(filter(pii_spans, s -> s.certain AND s.kind = '{kind}'))) n_{kind}"
        )
        for kind in ("email", "ip", "card", "phone")
    ]
    return find_personal_data(read_repartitioned(spark, data_dir, "documents")).select(
        "doc_id",
        *counts,
        sha2(format_spans(F.filter("pii_spans", lambda span: span.certain)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("pii_spans")).alias("spans"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, at 0.8 similarity on five-word shingles."""
    clusters = duplicate_classes(
        read_repartitioned(spark, data_dir, "documents"), 0.8, shingle_words=5
    )
    return clusters.select("doc_id", "class_id", "class_size", "kept")


def mixture_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards with equal row counts, stratified by source."""
    text_bytes = text_or_empty().cast("binary")
    doc_metadata = read_table(spark, data_dir, "documents").select(
        "doc_id",
        "source",
        (length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
    )
    return assign_shards(
        doc_metadata, SHARDS, identity=["doc_id", "text_crc32"]
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "source",
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip each document's token ids through bit-packed files and return their checksums."""
    path = new_scratch_path(spark, "tokens")
    encoder = Encoder(get_tokenizer_path(FILE_VOCABULARY), END_ID)
    write_token_files(read_table(spark, data_dir, "documents"), encoder, path)
    stored_tokens = read_token_files(spark, path)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def duplicated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document after removing duplicated 400-byte substrings."""
    return remove_duplicate_bytes(
        read_repartitioned(spark, data_dir, "documents"), length=400
    ).selectExpr(
        "doc_id",
        "length(kept_bytes) + n_removed AS n_bytes",
        "n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
        "removed_spans",
        "text",
    )


_FOLDED_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_OVERLAP_SQL = f"""
WITH worded AS (SELECT doc_id, {_FOLDED_WORDS_SQL} AS words FROM documents),
items AS (
    SELECT item_id, {_FOLDED_WORDS_SQL} AS words, least(len(words), 13) AS width FROM benchmark
),
wanted AS (
    SELECT item_id, width, array_to_string(words[place:place + width - 1], ' ') AS phrase
    FROM items, unnest(range(1, len(words) - width + 2)) AS places(place) WHERE width > 0
),
placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded
),
ahead AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS words
    FROM placed
),
windows AS (
    SELECT doc_id, place, width, array_to_string(words[:width], ' ') AS phrase
    FROM ahead JOIN (SELECT DISTINCT width FROM wanted) ON width <= len(words)
),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + width)) AS place
    FROM windows JOIN wanted USING (width, phrase)
)
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT place) AS n_hit,
       count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM worded LEFT JOIN hits USING (doc_id) GROUP BY doc_id
"""


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's 13-gram benchmark overlap: words covered and items matched."""
    docs = read_repartitioned(spark, data_dir, "documents")
    overlaps = find_overlaps(docs, read_table(spark, data_dir, "benchmark"), window=13)
    item_ids_expr = "array_join(sort_array(CAST(item_ids AS ARRAY<STRING>)), ',')"
    return overlaps.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        f"sha2({item_ids_expr}, 256) AS items_sha256",
        "contaminated",
    )


def _random_draw_sql(draw_index: int) -> str:
    return f"('0x' || substr(sha256('1:' || doc_id), {8 * draw_index + 1}, 8))::BIGINT"


INFILLING_EXAMPLES_SQL = f"""
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS t, length(t) AS n,
           least({_random_draw_sql(0)} % (n + 1), {_random_draw_sql(1)} % (n + 1)) AS low,
           greatest({_random_draw_sql(0)} % (n + 1), {_random_draw_sql(1)} % (n + 1)) AS high,
           CASE WHEN n = 0 OR regexp_matches(t, '<[PSM]>') OR {_random_draw_sql(2)} % 100 >= 90
                THEN 'plain' WHEN {_random_draw_sql(3)} % 100 < 20 THEN 'spm' ELSE 'psm' END AS form,
           '<P>' || substr(t, 1, low) AS p, '<S>' || substr(t, high + 1) AS s,
           '<M>' || substr(t, low + 1, high - low) AS m
    FROM documents
)
SELECT doc_id, n, form, if(form = 'plain', NULL, low) AS prefix_chars,
       if(form = 'plain', NULL, high - low) AS middle_chars,
       sha256(CASE form WHEN 'psm' THEN p || s || m WHEN 'spm' THEN s || p || m ELSE t END)
           AS output_sha256,
       sha256(t) AS restored_sha256
FROM drawn
"""


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle split, with output and restored text checksums."""
    examples = fill_in_middle(
        read_repartitioned(spark, data_dir, "documents"), 90, 20, unit="char", seed=1
    )
    return examples.withColumn("text", text_or_empty()).select(
        "doc_id",
        col("n_units").alias("n"),
        "form",
        col("prefix_units").alias("prefix_chars"),
        col("middle_units").alias("middle_chars"),
        sha2("text", 256).alias("output_sha256"),
        sha2(restore_text(), 256).alias("restored_sha256"),
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and the boilerplate characters removed by template or markup."""
    return extract_main_text(read_repartitioned(spark, data_dir, "pages")).selectExpr(
        "page_id",
        "url",
        "text",
        "bigint(length(text)) AS n_chars",
        "n_template_chars",
        "n_furniture_chars",
    )
