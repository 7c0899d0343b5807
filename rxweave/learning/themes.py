"""Model overlapping treatment themes with latent Dirichlet allocation (LDA).

Each prescription is a document. Training uses batch variational inference (Blei, Ng and Jordan,
2003): every iteration processes every basket, and all groups are fitted in the same passes.
Hash-based initialization, hash-based chunking and fixed-point sums make the result independent of
partitioning. Each chunk is packed into arrays of item codes once, which avoids per-row processing
in each iteration.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr

from rxweave.operators.baskets import count_baskets
from rxweave.operators.groups import per_cogroup, per_group, with_group_values
from rxweave.runtime import cached, materialize, get_parallelism

CHUNK_BASKETS = 10_000

_CHUNKS_PER_TASK = 64
# Equal-sized baskets are processed in batches of about this many items to fit in the CPU cache.
_ITEMS_PER_BATCH = 4096
_INFERENCE_ITERATIONS = 10
# Expected counts are summed in fixed point, with a pseudocount of 0.01 per item.
_FIXED_POINT_SCALE = 2**20
_SMOOTHING = _FIXED_POINT_SCALE // 100


def learn_themes(
    baskets: DataFrame, by: Sequence[str], k: int, steps: int = 12, seed: int = 1
) -> DataFrame:
    """Fit `k` themes per group and return each `item`'s `weight`, summing to 1 per `theme`."""
    theme_ids = range(k)

    def normalize_counts(counts: DataFrame) -> DataFrame:
        """Normalize the count columns `n0`, `n1`, ... into one `weights` array per item."""
        weight_exprs = (
            col(f"n{t}") / F.sum(f"n{t}").over(Window.partitionBy(*by))
            for t in theme_ids
        )
        return materialize(
            counts.select(*by, "item", array(*weight_exprs).alias("weights"))
        )

    init_exprs = [
        f"1000 + pmod(xxhash64({seed}, item, {t}), 1000) AS n{t}" for t in theme_ids
    ]
    sum_exprs = [expr(f"sum(counts[{t}]) + {_SMOOTHING} AS n{t}") for t in theme_ids]
    with _chunk_baskets(baskets, by) as (items, apply_kernel):
        weights = normalize_counts(
            items.select(*by, "item").distinct().selectExpr("*", *init_exprs)
        )
        for _ in range(steps):
            counts = apply_kernel(
                weights, _compute_expected_counts, "item STRING, counts ARRAY<BIGINT>"
            )
            weights = normalize_counts(counts.groupBy(*by, "item").agg(*sum_exprs))
    exploded = weights.selectExpr("*", "posexplode(weights) AS (theme, weight)")
    return exploded.select(*by, "theme", "item", "weight")


def theme_shares(
    baskets: DataFrame, weights: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Infer theme proportions (`shares`) for baskets in fitted groups, ignoring unknown items."""
    weights_expr = expr(
        "sort_array(collect_list(struct(theme, weight))).weight AS weights"
    )
    eligible_baskets = baskets.join(
        materialize(weights.select(*by).distinct()), list(by), "left_semi"
    )
    with _chunk_baskets(eligible_baskets, by) as (_, apply_kernel):
        schema = f"tid {dict(baskets.dtypes)['tid']}, shares ARRAY<DOUBLE>"
        shares = apply_kernel(
            weights.groupBy(*by, "item").agg(weights_expr),
            _compute_theme_proportions,
            schema,
            "tids",
        )
        return materialize(shares.select(*by, "tid", "shares"))


@contextmanager
def _chunk_baskets(
    baskets: DataFrame, by: Sequence[str]
) -> Iterator[tuple[DataFrame, Callable]]:
    """Pack baskets into cached chunks.

    Yields the items of every chunk and a function that applies a kernel to each chunk and its
    item weights.
    """
    keys = ["chunk", *by]
    chunk_expr = (
        f"pmod(xxhash64(tid), ceil(num_transactions / {CHUNK_BASKETS})) AS chunk"
    )
    basket_counts = materialize(count_baskets(baskets, by))
    n_chunks = (
        basket_counts.agg(F.sum("num_transactions")).first()[0] or 0
    ) // CHUNK_BASKETS
    n_partitions = max(
        get_parallelism(baskets.sparkSession), n_chunks // _CHUNKS_PER_TASK
    )
    chunked = with_group_values(baskets, basket_counts, by).selectExpr(
        *by, chunk_expr, "tid", "items"
    )
    packed_schema = f"""vocabulary ARRAY<STRING>, sizes BINARY, codes BINARY,
        tids ARRAY<{dict(baskets.dtypes)["tid"]}>"""
    packed = per_group(
        chunked.repartition(n_partitions, *keys), keys, _pack_chunk, packed_schema
    )
    with cached(
        packed.repartition(n_partitions, *keys).sortWithinPartitions(keys)
    ) as chunks:
        items = materialize(
            chunks.selectExpr(*keys, "posexplode(vocabulary) AS (code, item)")
        )

        def apply_kernel(
            weights: DataFrame, kernel: Callable, schema: str, *extra_cols: str
        ) -> DataFrame:
            chunk_weights = items.join(weights, [*by, "item"]).select(
                *keys, "code", "weights"
            )
            projected = chunks.select(
                *keys, "vocabulary", "sizes", "codes", *extra_cols
            )
            return per_cogroup(
                projected,
                chunk_weights.repartition(n_partitions, *keys),
                keys,
                kernel,
                schema,
            )

        yield items, apply_kernel


def _pack_chunk(chunk: pa.Table) -> dict:
    """Pack a chunk into one row, with baskets sorted by size and their item codes concatenated."""
    with_sizes = chunk.append_column("size", pc.list_value_length(chunk["items"]))
    chunk = with_sizes.sort_by([("size", "ascending"), ("tid", "ascending")])
    items = chunk["items"].combine_chunks().flatten().dictionary_encode()
    return {
        "vocabulary": pa.ListArray.from_arrays(
            [0, len(items.dictionary)], items.dictionary
        ),
        "sizes": [chunk["size"].to_numpy().astype(np.int32).tobytes()],
        "codes": [items.indices.to_numpy().astype(np.int32).tobytes()],
        "tids": pa.ListArray.from_arrays(
            [0, len(chunk)], chunk["tid"].combine_chunks()
        ),
    }


def _iter_basket_batches(chunk: pa.Table) -> Iterator[np.ndarray]:
    """Yield a packed chunk's item codes in order, as matrices with one column per basket."""
    sizes, codes = (
        np.frombuffer(chunk[name][0].as_py(), np.int32) for name in ("sizes", "codes")
    )
    for size, count in zip(*np.unique(sizes, return_counts=True), strict=True):
        code_matrix = codes[: size * count].reshape(count, size)
        codes = codes[size * count :]
        batch_size = _ITEMS_PER_BATCH // (size + 1) + 1
        for start in range(0, count, batch_size):
            yield np.ascontiguousarray(
                code_matrix[start : start + batch_size].T, np.intp
            )


def _infer_themes(chunk: pa.Table, weights: pa.Table) -> Iterator[tuple]:
    """Run the variational E-step on a chunk.

    For each batch, yields the per-basket Dirichlet parameters (gamma), the per-item theme
    responsibilities (phi) and the item codes.
    """
    known_weights = (
        pc.list_flatten(weights["weights"]).to_numpy().reshape(len(weights), -1)
    )
    weight_matrix = np.zeros((k := known_weights.shape[1], len(chunk["vocabulary"][0])))
    weight_matrix[:, weights["code"].to_numpy()] = known_weights.T
    for codes in _iter_basket_batches(chunk):
        likelihood = weight_matrix.take(codes, axis=1)
        gamma = np.ones((k, codes.shape[1]))
        for _ in range(_INFERENCE_ITERATIONS):
            exp_digamma = _approx_exp_digamma(gamma)
            inv_norm = 1 / np.maximum(
                np.einsum("tib,tb->ib", likelihood, exp_digamma), np.finfo(float).tiny
            )
            gamma = 1 / k + exp_digamma * np.einsum("tib,ib->tb", likelihood, inv_norm)
        yield gamma, likelihood * exp_digamma[:, None] * inv_norm, codes


def _approx_exp_digamma(x: np.ndarray) -> np.ndarray:
    """Approximate exp(digamma(x)) with two recurrence steps and a truncated asymptotic series."""
    return (x + 1.5 + 1 / (24 * (x + 1.5))) * np.exp(-1 / x - 1 / (x + 1))


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per column."""
    return pa.ListArray.from_arrays(
        np.arange(0, matrix.size + 1, len(matrix)), matrix.T.ravel()
    )


def _compute_expected_counts(chunk: pa.Table, weights: pa.Table) -> dict:
    items = chunk["vocabulary"][0].values
    counts = np.zeros((len(weights["weights"][0]), len(items)))
    for _, phi, codes in _infer_themes(chunk, weights):
        for theme_counts, increments in zip(
            counts, np.rint(phi * _FIXED_POINT_SCALE), strict=True
        ):
            np.add.at(theme_counts, codes.ravel(), increments.ravel())
    return {"item": items, "counts": _to_list_array(counts.astype(np.int64))}


def _compute_theme_proportions(chunk: pa.Table, weights: pa.Table) -> dict:
    gamma = np.hstack([gamma for gamma, _, _ in _infer_themes(chunk, weights)])
    return {
        "tid": chunk["tids"][0].values,
        "shares": _to_list_array(gamma / gamma.sum(axis=0)),
    }
