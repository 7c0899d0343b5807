"""Generic two-pass frequent pattern mining (SON: Savasere, Omiecinski and Navathe, VLDB 1995).

A group's transactions are hash-partitioned into chunks of bounded size. A pattern that occurs T
times across k chunks occurs at least T / k times in one of them, so mining each chunk at threshold
T / k finds every candidate, and a second pass counts the candidates exactly. Unlike FP-growth or
PrefixSpan, which take one threshold per fit and assign each item to one task, this mines all groups
at once and avoids skew when one item or group dominates.
"""

from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, greatest, lit

from rxweave.functions.measures import Proportion, min_required_count
from rxweave.operators.baskets import count_baskets
from rxweave.operators.groups import (
    repartition_by_group,
    per_cogroup,
    per_group,
    with_group_values,
)
from rxweave.runtime import cached, materialize

# Returns the patterns that occur in at least the given number of a chunk's transactions.
PatternMiner = Callable[[pa.Array, int], Iterable[list]]
# Counts the chunk's transactions that contain each of the given patterns.
SupportCounter = Callable[[pa.Array, pa.Array], Iterable[int]]

# At very low support, chunks grow by up to `_CHUNK_GROWTH` times to keep the local threshold at
# `_MIN_STABLE_COUNT`; below that, random co-occurrences would produce too many candidates.
_CHUNK_GROWTH = 50
_MIN_STABLE_COUNT = 20


def mine_frequent_patterns(
    transactions: DataFrame,
    mine_patterns: PatternMiner,
    count_support: SupportCounter,
    min_support: Proportion,
    by: Sequence[str],
    chunk_size: int,
    min_count: int,
) -> DataFrame:
    """Return each group's frequent patterns with their `freq` and `num_transactions`.

    Transactions and patterns are both stored in an `items` column of the same type.
    """
    base_chunks_expr = f"num_transactions / {chunk_size}"
    n_chunks_expr = f"""ceil(greatest(
        least({base_chunks_expr}, min_count / {_MIN_STABLE_COUNT}), {base_chunks_expr} / {_CHUNK_GROWTH}))"""
    keys = [*by, "chunk"]
    pattern_schema = f"items {dict(transactions.dtypes)['items']}"

    def mine_chunk(chunk: pa.Table) -> dict:
        threshold = chunk["chunk_count"][0].as_py()
        return {
            "items": list(mine_patterns(chunk["items"].combine_chunks(), threshold))
        }

    def count_chunk(chunk: pa.Table, chunk_candidates: pa.Table) -> dict:
        patterns = chunk_candidates["items"].combine_chunks()
        return {
            "items": patterns,
            "freq": list(count_support(chunk["items"].combine_chunks(), patterns)),
        }

    with cached(transactions):
        groups = materialize(
            count_baskets(transactions, by)
            .withColumn(
                "min_count", greatest(min_required_count(min_support), lit(min_count))
            )
            .selectExpr("*", f"{n_chunks_expr} AS n_chunks")
        )
        with_chunk_id = with_group_values(transactions, groups, by).selectExpr(
            *by,
            "pmod(xxhash64(tid), n_chunks) AS chunk",
            "ceil(min_count / n_chunks) AS chunk_count",
            "items",
        )
        with cached(
            repartition_by_group(with_chunk_id, keys).sortWithinPartitions(keys)
        ) as chunked:
            candidates = (
                per_group(chunked, keys, mine_chunk, pattern_schema)
                .drop("chunk")
                .distinct()
            )
            replicated = repartition_by_group(
                _replicate_to_chunks(candidates, groups, by), keys
            )
            partial_counts = per_cogroup(
                chunked, replicated, keys, count_chunk, f"{pattern_schema}, freq BIGINT"
            )
            total_counts = partial_counts.groupBy(*by, "items").agg(
                expr("sum(freq) AS freq")
            )
            frequent = with_group_values(total_counts, groups, by).filter(
                "freq >= min_count"
            )
            return materialize(
                frequent.select(*by, "items", "freq", "num_transactions")
            )


def _replicate_to_chunks(
    candidates: DataFrame, groups: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Replicate the candidates to every chunk of their group.

    Only a few tasks hold the candidates, so the fan-out has two stages: first to relays, then to
    chunks. This prevents any one task from writing a copy for each of millions of chunks.
    """
    n_relays_expr = "ceil(sqrt(n_chunks))"
    relayed = with_group_values(candidates, groups, by).selectExpr(
        *by, "n_chunks", f"explode(sequence(0, {n_relays_expr} - 1)) AS relay", "items"
    )
    return repartition_by_group(relayed, [*by, "relay"]).selectExpr(
        *by,
        f"explode(sequence(relay, n_chunks - 1, {n_relays_expr})) AS chunk",
        "items",
    )


def bitmap(places: np.ndarray) -> int:
    """Return an integer bitmap with the bit positions in `places` set."""
    bits = np.zeros(places.max(initial=0) + 1, dtype=bool)
    bits[places] = True
    return int.from_bytes(np.packbits(bits, bitorder="little").tobytes(), "little")


def build_item_bitmaps(
    items: pa.Array, places: np.ndarray, target_items: pa.Array
) -> dict[str, int]:
    """Build an occurrence bitmap per target item; `places[i]` is the bit position of `items[i]`."""
    codes = pc.index_in(items, target_items).fill_null(-1).to_numpy()
    order = np.argsort(codes, kind="stable")
    _, *positions_per_item = np.split(
        places[order], np.searchsorted(codes[order], np.arange(len(target_items)))
    )
    return dict(
        zip(target_items.to_pylist(), map(bitmap, positions_per_item), strict=True)
    )


def find_frequent_items(items: pa.Array, min_count: int) -> pa.Array:
    distinct_items, counts = pc.value_counts(items).flatten()
    return distinct_items.filter(pc.greater_equal(counts, min_count))
