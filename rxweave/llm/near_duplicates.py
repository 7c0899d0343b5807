"""Cluster near-duplicate documents by the weighted Jaccard similarity of their word shingles.

Documents with identical shingle bags collapse into one node. LSH banding of BagMinHash signatures
puts similar nodes in shared buckets, and every edge is verified by comparing the two bags exactly.
Column names refer to a cluster as a `class`.

Buckets are never expanded into all their pairs. Each node is first compared with the most central
node of its buckets, which resolves most of them. If a bucket still contains several clusters, an
exact prefix filter selects the cross-cluster pairs that could reach the threshold. When there are
many such pairs, as with templated documents, matching is iterative: each node is compared with a
few candidates, connected clusters are merged, and only unresolved pairs go on to the next round.
"""

import math
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    first,
    greatest,
    least,
    lit,
    mode,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    to_json,
    xxhash64,
)
from xxhash import xxh3_128_digest

from rxweave.llm.arrays import to_list_array
from rxweave.llm.bagminhash import (
    compute_band_keys,
    build_shingle_bags,
    compute_signatures,
)
from rxweave.llm.corpus import (
    KEY,
    Corpus,
    fetch_texts,
    key_columns,
    map_chunks,
    self_cleaning,
    bloom_prefilter,
    join_results,
    anti_join_by_key,
)
from rxweave.operators.components import connected_components
from rxweave.operators.groups import salted_join, get_top_n_per_group
from rxweave.runtime import can_broadcast, materialize

_SIGNED = "doc_id BIGINT, text_hash BIGINT, copies BIGINT, digest BINARY, size INT, buckets ARRAY<BIGINT>"
_CHUNK_BYTES = 1 << 18
_LINKS_PER_TASK = 100_000
_PARTNERS_PER_LOT = 1000
# Candidates per node and shingle in the first round. This is multiplied by the growth factor when
# a round fails to halve the pair count. All remaining pairs are compared once their count is
# within that factor of the round's budget.
_FIRST_PARTNERS = 2
_PARTNER_GROWTH = 4
# Floating-point tolerance, so that a similarity exactly at the threshold still matches.
_ROUNDING = 1e-12


@self_cleaning
def duplicate_classes(
    docs: DataFrame,
    threshold: float = 0.8,
    *,
    shingle_words: int = 5,
    bands: int = 32,
    band_rows: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Assign each document (`doc_id`, `text_hash`) to a cluster of near-duplicates.

    Clusters are connected components, where two documents share an edge if their bags have a
    weighted Jaccard similarity of at least `threshold`. There are no false positives. An edge is
    missed with probability at most (1 - similarity^band_rows)^bands, which by default is 3 in a
    million at the threshold.

    `class_id` is the id of the cluster's first document, which is marked as `kept`. `class_size`
    is the cluster's row count and `copies` is the document's. Texts shorter than a shingle match
    only if their words are equal, so all null and blank texts form one cluster. See the package
    documentation for other edge cases.
    """
    if not 0 < threshold <= 1 or min(shingle_words, bands, band_rows) < 1:
        raise ValueError(
            "the threshold must lie in (0, 1], and the sizes must be positive"
        )
    # A pair meets the threshold when overlap >= overlap_ratio * (size + other size).
    overlap_ratio = threshold / (1 + threshold) - _ROUNDING
    texts = Corpus.of(docs).documents
    signature_fn = partial(
        _compute_chunk_signatures, shingle_words, bands, band_rows, seed
    )
    signatures = materialize(map_chunks(texts, signature_fn, _SIGNED, _CHUNK_BYTES))
    nodes = materialize(
        signatures.groupBy("digest", "size")
        .agg(
            F.expr(
                "min(struct(doc_id IS NULL AS unnamed, doc_id, text_hash)) AS first"
            ),
            F.sum("copies").alias("n_rows"),
            first("buckets").alias("buckets"),
        )
        .withColumn("id", monotonically_increasing_id())
    )
    candidates = _filter_shared_buckets(nodes)
    bags = _build_node_bags(candidates, texts, shingle_words)

    components = _find_connected_components(
        _verify_pairs(
            _find_central_pairs(candidates, overlap_ratio), bags, overlap_ratio
        ),
        "id",
        "other",
    )
    clustered = candidates.join(components, "id", "left").selectExpr(
        "*", "nvl(component, id) AS class"
    )
    mixed_nodes = _filter_mixed_buckets(materialize(clustered))
    unresolved = bloom_prefilter(bags, mixed_nodes, ["id"]).join(mixed_nodes, "id")
    edges = _find_cross_class_edges(
        _select_prefix_shingles(unresolved, overlap_ratio), bags, overlap_ratio
    )
    cluster_mapping = _find_connected_components(edges, "class", "other_class").toDF(
        "star", "merged"
    )

    assignments = materialize(
        nodes.join(components, "id", "left")
        .withColumn("star", coalesce("component", "id"))
        .join(cluster_mapping, "star", "left")
        .selectExpr("id", "digest", "first", "n_rows", "nvl(merged, star) AS class")
    )
    labeled_nodes = materialize(
        _filter_by_group_aggregates(
            assignments, "class", head="min(first)", class_size="sum(n_rows)"
        )
    )
    return salted_join(
        signatures, labeled_nodes, ["digest"], "n_rows", struct(*KEY)
    ).selectExpr(
        *KEY,
        "copies",
        "head.doc_id AS class_id",
        "class_size",
        "doc_id <=> head.doc_id AND text_hash = head.text_hash AS kept",
    )


def mark_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, **options
) -> DataFrame:
    """Add the `class_id`, `class_size` and `kept` columns from `duplicate_classes` to every row."""
    return join_results(
        docs, duplicate_classes(docs, threshold, **options).drop("copies")
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, **options
) -> DataFrame:
    """Keep exactly one row per `duplicate_classes` cluster, with its columns unchanged.

    Ties between rows with the same id and text are broken by the lowest row hash.
    """
    clusters = duplicate_classes(docs, threshold, **options)
    representatives = anti_join_by_key(docs, clusters.filter("NOT kept"))
    if clusters.filter("kept AND copies > 1").isEmpty():
        return representatives
    keyed_rows = representatives.select(struct("*"), *key_columns()).toDF("row", *KEY)
    keyed_rows = keyed_rows.withColumn("draw", xxhash64(to_json("row")))
    return get_top_n_per_group(keyed_rows, KEY, ["draw"], 1).select("row.*")


def _compute_chunk_signatures(
    width: int, bands: int, band_rows: int, seed: int, chunk: pa.RecordBatch
) -> dict:
    bags = build_shingle_bags(chunk["text"], width)
    occurrences, offsets = bags.occurrences()
    band_keys = compute_band_keys(
        compute_signatures(bags, bands * band_rows, seed), bands
    )
    return {
        **{name: chunk[name] for name in (*KEY, "copies")},
        "digest": [
            xxh3_128_digest(bag) for bag in np.split(occurrences, offsets[1:-1])
        ],
        "size": np.diff(offsets),
        "buckets": to_list_array(
            band_keys.ravel(), bands * np.arange(len(band_keys) + 1)
        ),
    }


def _filter_by_group_aggregates(
    df: DataFrame, key: str, having: str = "", **agg_exprs: str
) -> DataFrame:
    """Add per-`key` aggregates to each row and keep the groups that satisfy `having`.

    Hot keys are salted by `id` to spread their rows across tasks.
    """
    columns = [F.expr(f"{expr} AS {name}") for name, expr in agg_exprs.items()]
    aggregates = df.groupBy(key).agg(*columns, F.count("*").alias("weight"))
    aggregates = materialize(aggregates.filter(having or "true"))
    if having and not can_broadcast(aggregates):
        df = bloom_prefilter(df, aggregates, [key])
    return salted_join(df, aggregates, [key], "weight", col("id"))


def _explode_buckets(nodes: DataFrame, *columns: str) -> DataFrame:
    return nodes.select("id", *columns, explode("buckets").alias("bucket"))


def _filter_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return nodes that share `buckets` with others. `centrality` sums those buckets' sizes."""
    members = _explode_buckets(nodes, "size", "first")
    return materialize(
        _filter_by_group_aggregates(members, "bucket", "count > 1", count="count(*)")
        .groupBy("id", "size", "first")
        .agg(
            collect_list("bucket").alias("buckets"), F.sum("count").alias("centrality")
        )
    )


def _build_node_bags(nodes: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    """Build each node's `bag`, represented as a set of shingle occurrences."""

    def build_chunk_bags(chunk: pa.RecordBatch) -> dict:
        occurrences, offsets = build_shingle_bags(chunk["text"], width).occurrences()
        return {"id": chunk["id"], "bag": to_list_array(occurrences, offsets)}

    node_texts = fetch_texts(
        texts, nodes.select("id", "first.doc_id", "first.text_hash")
    )
    schema = "id BIGINT, bag ARRAY<BIGINT>"
    return materialize(
        map_chunks(
            node_texts.select("id", "text"), build_chunk_bags, schema, _CHUNK_BYTES
        )
    )


def _find_central_pairs(nodes: DataFrame, overlap_ratio: float) -> DataFrame:
    """Pair each node with the `other` node that is most often the most central in its buckets.

    A bucket with exactly two nodes also yields that pair, which fully resolves the bucket.
    """
    members = _explode_buckets(nodes, "size", "centrality")
    agg_exprs = {
        "leader": "max(struct(centrality, id, size))",
        "is_pair": "count(*) = 2",
    }
    return (
        _filter_by_group_aggregates(members, "bucket", **agg_exprs)
        .filter("id <> leader.id")
        .filter(f"least(size, leader.size) >= {overlap_ratio}D * (size + leader.size)")
        .groupBy("id")
        .agg(
            mode("leader.id", deterministic=True).alias("usual"),
            F.expr("collect_set(IF(is_pair, leader.id, NULL)) AS paired"),
        )
        .selectExpr("id", "explode(array_union(paired, array(usual))) AS other")
    )


def _filter_mixed_buckets(nodes: DataFrame) -> DataFrame:
    """Return the nodes (`id`, `class`) in buckets with multiple clusters and over two nodes."""
    members = _explode_buckets(nodes, "class")
    is_mixed = "count(*) > 2 AND min(class) <> max(class)"
    mixed_nodes = _filter_by_group_aggregates(
        members, "bucket", "is_mixed", is_mixed=is_mixed
    )
    return materialize(mixed_nodes.select("id", "class").distinct())


def _select_prefix_shingles(nodes: DataFrame, overlap_ratio: float) -> DataFrame:
    """Select each node's prefix shingles that could match it to a node in another cluster.

    With every bag sorted rarest shingle first, the overlap of two bags is bounded by the suffix
    length (`left`) of either one from their first common shingle. That shingle must therefore come
    early in both, which excludes passages shared by many documents (Xiao et al., WWW 2008).
    """
    with_size = nodes.withColumn("size", size("bag"))
    shingles = with_size.selectExpr("id", "class", "size", "explode(bag) AS shingle")
    agg_exprs = {"count": "count(*)", "crosses": "min(class) <> max(class)"}
    suffix_length = row_number().over(
        Window.partitionBy("id").orderBy(desc("count"), "shingle")
    )
    return materialize(
        _filter_by_group_aggregates(shingles, "shingle", "crosses", **agg_exprs)
        .select(*shingles.columns, suffix_length.alias("left"))
        .filter(f"left >= {overlap_ratio}D * (size + left)")
    )


def _find_cross_class_edges(
    prefixes: DataFrame, bags: DataFrame, overlap_ratio: float
) -> DataFrame:
    """Find enough edges (`class`, `other_class`) to connect all clusters with a matching pair.

    Each round rehashes the nodes containing each shingle into cells and compares pairs within each
    cell. A shingle is resolved once it has been processed in one cell or occurs in only one cluster.
    """
    edge_dfs = []
    candidates_per_node = _FIRST_PARTNERS
    prev_n_pairs = math.inf
    for iteration in count():
        postings = _filter_cross_class_shingles(prefixes, overlap_ratio)
        n_postings, n_pairs = postings.selectExpr(
            "count(*)", "nvl(sum(double(outsiders)), 0)"
        ).first()
        if 2 * n_pairs > prev_n_pairs:
            candidates_per_node *= _PARTNER_GROWTH
        is_last = n_pairs <= _PARTNER_GROWTH * candidates_per_node * n_postings
        prev_n_pairs = n_pairs
        n_cells = lit(1) if is_last else ceil(col("outsiders") / candidates_per_node)
        with_cell = postings.withColumn(
            "cell", pmod(xxhash64("id", "shingle", lit(iteration)), n_cells)
        )
        candidates = _find_candidate_pairs_in_cells(
            with_cell.withColumn("count", col("count") / n_cells), overlap_ratio
        )
        edges = materialize(
            _verify_pairs(candidates, bags, overlap_ratio).select(
                "class", "other_class"
            )
        )
        edge_dfs.append(edges)
        if is_last:
            return reduce(DataFrame.unionByName, edge_dfs)
        cluster_mapping = _find_connected_components(
            edges, "class", "other_class"
        ).toDF("class", "merged")
        unresolved = postings.filter(n_cells > 1)
        reassignments = materialize(
            unresolved.select("id", "class").distinct().join(cluster_mapping, "class")
        )
        relabeled = unresolved.join(reassignments.drop("class"), "id", "left")
        prefixes = materialize(
            relabeled.withColumn("class", coalesce("merged", "class")).select(
                prefixes.columns
            )
        )


def _filter_cross_class_shingles(
    prefixes: DataFrame, overlap_ratio: float
) -> DataFrame:
    """Return the postings (shingle, node) of shingles that occur in multiple clusters.

    Each row has the shingle's node `count`, the number of those nodes outside their largest cluster
    (`outsiders`), and whether this node belongs to that cluster (`in_largest`).
    """
    shingle_stats = (
        prefixes.groupBy("shingle", "class")
        .agg(F.count("*").alias("count"), F.min("size").alias("size"))
        .groupBy("shingle")
        .agg(
            F.expr("max(struct(count, class)).class AS largest"),
            F.expr("min(size) AS least_size"),
            F.expr("sum(count) AS count"),
            F.expr("sum(count) - max(count) AS outsiders"),
        )
        .filter("outsiders > 0")
        .withColumn("weight", col("count"))
    )
    return materialize(
        salted_join(
            prefixes, materialize(shingle_stats), ["shingle"], "weight", col("id")
        )
        .filter(f"left >= {overlap_ratio}D * (size + least_size)")
        .selectExpr(
            *prefixes.columns, "count", "outsiders", "class = largest AS in_largest"
        )
    )


def _find_candidate_pairs_in_cells(
    postings: DataFrame, overlap_ratio: float
) -> DataFrame:
    """Return the cross-cluster candidate pairs within each cell of about `count` postings.

    One side of the join excludes the shingle's largest cluster, so pairs within that cluster are
    never enumerated.
    """
    join_keys = ["shingle", "cell"]
    node_columns = ("class", "size", "left")
    minority_postings = postings.filter("NOT in_largest").selectExpr(
        *join_keys,
        "count",
        "id AS other",
        *(f"{name} AS other_{name}" for name in node_columns),
    )
    return (
        salted_join(
            postings.drop("count"), minority_postings, join_keys, "count", col("id")
        )
        .filter("in_largest OR other_class < class")
        .filter(f"least(left, other_left) >= {overlap_ratio}D * (size + other_size)")
        .select("id", "class", "other", "other_class")
        .distinct()
    )


def _verify_pairs(pairs: DataFrame, bags: DataFrame, overlap_ratio: float) -> DataFrame:
    """Return the pairs (`id`, `other`) whose bags meet the similarity threshold."""
    is_similar = f"size(array_intersect(bag, other_bag)) >= {overlap_ratio}D * (size(bag) + size(other_bag))"
    return with_bags(materialize(pairs), bags).filter(is_similar).select(pairs.columns)


def with_bags(pairs: DataFrame, bags: DataFrame) -> DataFrame:
    """Join `bag` and `other_bag` onto materialized pairs (`id`, `other`).

    One node can appear in a third of all pairs, but the rows are too narrow for adaptive query
    execution to detect the skew. Such hot keys are salted, and their bags are replicated per salt.
    """
    endpoints = pairs.selectExpr("explode(array(id, other)) AS id")
    salt_counts = endpoints.groupBy("id").agg(
        ceil(F.count("*") / _PARTNERS_PER_LOT).alias("lots")
    )
    hot_keys = materialize(salt_counts.filter("lots > 1"))
    n_salts = coalesce("lots", lit(1))
    all_salts = explode(sequence(lit(1), n_salts))
    salted_pairs = pairs
    salt = pmod(xxhash64("id", "other"), n_salts) + 1
    replicated_bags = {}
    for id_col, bag_col in (("id", "bag"), ("other", "other_bag")):
        side_hot_keys = hot_keys.toDF(id_col, "lots")
        filtered_bags = bloom_prefilter(bags.toDF(id_col, bag_col), pairs, [id_col])
        salted_pairs = (
            salted_pairs.join(side_hot_keys, id_col, "left")
            .withColumn(f"{id_col}_lot", salt)
            .drop("lots")
        )
        replicated_bags[id_col] = filtered_bags.join(
            side_hot_keys, id_col, "left"
        ).withColumn(f"{id_col}_lot", all_salts)
    for id_col, side_bags in replicated_bags.items():
        salted_pairs = salted_pairs.join(
            side_bags.drop("lots"), [id_col, f"{id_col}_lot"]
        ).drop(f"{id_col}_lot")
    return salted_pairs


def _find_connected_components(edges: DataFrame, *ends: str) -> DataFrame:
    """Return the `component` of every `id` that appears in either endpoint column of `edges`."""
    ordered_edges = edges.select(least(*ends), greatest(*ends)).toDF(
        "low_id", "high_id"
    )
    return materialize(connected_components(ordered_edges, task_edges=_LINKS_PER_TASK))
