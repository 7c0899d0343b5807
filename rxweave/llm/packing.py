"""Hierarchical multi-length packing of documents into training sequences.

Each document is routed to the shortest context length, or tier, that fits it. Tiers are packed
longest first, and unused space in a tier's windows is filled from the shorter tiers. Sequences with
the same tier and similar attention cost are then grouped into steps to balance load across ranks.
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Sequence
from functools import partial
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    expr,
    lit,
    map_from_entries,
    rpad,
    shiftright,
    sort_array,
    struct,
    transform,
)

from rxweave.llm.arrays import to_binary_array, lengths_to_offsets
from rxweave.llm.corpus import (
    KEY,
    SHARD_BYTES,
    Corpus,
    eager_shuffle_cleanup,
    hash_bucket,
)
from rxweave.llm.tokens import ID_TYPE, TASK_BYTES, Encoder
from rxweave.operators.groups import add_row_index, per_group
from rxweave.runtime import materialize, get_parallelism
from rxweave.sources.buckets import BucketSpec, materialize_in_buckets

TIERS = (256, 512, 1024, 2048)

# Number of low bits in a sequence id that hold its index within the pool. The rest hold the pool.
_SEQUENCE_NUMBER_BITS = 32

_PIECE_SCHEMA = (
    "doc_id BIGINT, start BIGINT, length BIGINT, doc_tokens BIGINT, sequence_id BIGINT,"
    " offset BIGINT, tier INT, ids BINARY"
)


class Piece(NamedTuple):
    length: int
    document: int
    start: int


def pack_documents(
    docs: DataFrame,
    encoder: Encoder,
    tiers: Sequence[int] = TIERS,
    pool_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Tokenize and pack `docs`, returning one row per piece. Every token is in exactly one piece.

    A piece holds `length` tokens from position `start` of document `doc_id`, which has `doc_tokens`
    in total, as little-endian 32-bit `ids`. It is placed at `offset` in sequence `sequence_id`,
    whose context length is `tier`. Documents are hash-partitioned into pools of about `pool_bytes`,
    which mixes the sources and makes the result independent of input partitioning. Only a pool's
    last sequence needs padding.

    A null or empty text encodes to just the end token, and a text longer than the longest tier
    fills whole windows first. Duplicate rows are each packed, null ids are preserved, ties in
    length are broken by id, and other columns are ignored. Empty input produces no pieces.
    """
    tiers = sorted(set(tiers))
    if not tiers or tiers[0] < 1:
        raise ValueError("tiers must be positive, and there must be at least one")
    corpus = Corpus.of(docs)
    pool = hash_bucket(corpus.parts(pool_bytes), *KEY, "copy")
    n_tasks = corpus.tasks(TASK_BYTES)
    pooled_docs = (
        corpus.every_copy().withColumn("pool", pool).repartition(n_tasks, "pool")
    )
    pieces = per_group(
        pooled_docs, ["pool"], partial(_pack_pool, encoder, tiers), _PIECE_SCHEMA
    )
    # `assign_steps` uses the task count as its bucket count, so that it writes one file per task.
    return pieces.drop("pool").withMetadata("sequence_id", {"tasks": n_tasks})


def assign_steps(
    pieces: DataFrame, ranks: int = 8, rank_tokens: int = TIERS[-1]
) -> DataFrame:
    """Add the training `step` and `rank` assigned to each piece's sequence.

    In each step, every rank gets as many windows of one tier as fit in `rank_tokens`, and at least
    one. Sequences are sorted by attention cost, the sum of their pieces' squared lengths, and
    assigned to ranks in snake order. Only a tier's last step can be partial. Steps are numbered by
    tier and cost, so a trainer should read them in shuffled order.

    To avoid a Spark shuffle of the token ids, the pieces are bucketed by pool, steps are computed
    from their lengths alone, and each pool is joined to the steps of its few hundred sequences.
    """
    if ranks < 1:
        raise ValueError("there must be at least one rank")
    spark = pieces.sparkSession
    n_tasks = pieces.schema["sequence_id"].metadata.get("tasks", get_parallelism(spark))
    pool = shiftright("sequence_id", _SEQUENCE_NUMBER_BITS).cast("int").alias("pool")
    pooled_pieces = pieces.drop("step", "rank").select(pool, struct("*").alias("piece"))
    with eager_shuffle_cleanup(spark):
        bucketed_pieces = materialize_in_buckets(
            pooled_pieces, BucketSpec(["pool"], n_tasks)
        )
    lengths = bucketed_pieces.select("piece.tier", "piece.sequence_id", "piece.length")
    costs = lengths.groupBy("tier", "sequence_id").agg(
        expr("-sum(length * length) AS ease")
    )
    sequences = materialize(
        add_row_index(costs, ["tier", "ease", "sequence_id"], "number")
    )
    tier_stats = (
        sequences.groupBy("tier")
        .agg(F.min("number").alias("first"), count("*").alias("size"))
        .selectExpr("*", f"{ranks} * greatest({rank_tokens} DIV tier, 1) AS per_step")
        .selectExpr("*", "(size + per_step - 1) DIV per_step AS steps")
        .selectExpr("*", "sum(steps) OVER (ORDER BY tier) - steps AS first_step")
    )
    steps = (
        sequences.join(materialize(tier_stats), "tier")
        .selectExpr("*", f"(number - first) % per_step % {2 * ranks} AS turn")
        .selectExpr(
            "sequence_id",
            "first_step + (number - first) DIV per_step AS step",
            f"int(least(turn, {2 * ranks - 1} - turn)) AS rank",
        )
    )
    assignment_map = map_from_entries(
        collect_list(struct("sequence_id", struct("step", "rank")))
    )
    pool_assignments = materialize(
        steps.groupBy(pool).agg(assignment_map.alias("places"))
    ).hint("shuffle_hash")
    assigned_pieces = bucketed_pieces.join(pool_assignments, "pool").selectExpr(
        "piece", "places[piece.sequence_id] AS place"
    )
    return assigned_pieces.select("piece.*", "place.*")


def assemble_sequences(pieces: DataFrame, pad_id: int = 0) -> DataFrame:
    """Return one row per training sequence, with `n_tokens` `ids` padded to its tier with `pad_id`.

    The `pieces` column lists each piece's `offset`, `length`, `doc_id` and `start` in order, so a
    trainer can build attention masks and reset position ids. `step` and `rank` from `assign_steps`
    are passed through, and other columns are dropped. Empty input produces no sequences.
    """
    group_keys = [
        name
        for name in ("step", "rank", "sequence_id", "tier")
        if name in pieces.columns
    ]
    sorted_pieces = sort_array(
        collect_list(struct("offset", "length", "doc_id", "start", "ids"))
    )
    sequences = pieces.groupBy(group_keys).agg(
        sorted_pieces.alias("pieces"), expr("sum(length) n_tokens")
    )
    ids = array_join(col("pieces.ids").cast("array<string>"), "").cast("binary")
    padding = lit(np.array(pad_id, ID_TYPE).tobytes())
    return sequences.select(
        *group_keys,
        "n_tokens",
        rpad(ids, col("tier") * ID_TYPE.itemsize, padding).alias("ids"),
        transform("pieces", lambda piece: piece.dropFields("ids")).alias("pieces"),
    )


def plan_sequences(
    lengths: Sequence[int], tiers: Sequence[int]
) -> Iterator[tuple[int, list]]:
    """Yield the tier and pieces of each packed sequence, given the document lengths.

    Remaining space is filled with the longest queued piece that fits. A piece is split only when
    none fits, and the shortest is chosen because it has the least context to lose.
    """
    queues: dict[int, list[Piece]] = {tier: [] for tier in tiers}

    def enqueue(piece: Piece) -> None:
        insort(queues[tiers[bisect_left(tiers, piece.length)]], piece)

    def pop_best_fit(capacity: int) -> Piece | None:
        for queue in reversed(queues.values()):
            if n_fitting := bisect_right(queue, capacity, key=attrgetter("length")):
                return queue.pop(n_fitting - 1)
        if not (queue := next(filter(None, queues.values()), None)):
            return None
        shortest = queue.pop(0)
        enqueue(
            Piece(
                shortest.length - capacity, shortest.document, shortest.start + capacity
            )
        )
        return shortest._replace(length=capacity)

    for doc_index, length in enumerate(lengths):
        for start in range(0, length, tiers[-1]):
            enqueue(Piece(min(tiers[-1], length - start), doc_index, start))
    for tier in reversed(tiers):
        while queues[tier]:
            pieces, remaining = [], tier
            while remaining and (piece := pop_best_fit(remaining)):
                pieces.append(piece)
                remaining -= piece.length
            yield tier, pieces


def _pack_pool(encoder: Encoder, tiers: list[int], pool: pa.Table) -> dict:
    pool = pool.sort_by([(name, "ascending") for name in KEY])
    ids, doc_offsets = encoder.encode(pool["text"])
    doc_tokens = np.diff(doc_offsets)
    placements = []
    for sequence_index, (tier, pieces) in enumerate(
        plan_sequences(doc_tokens.tolist(), tiers)
    ):
        offset = 0
        for piece in pieces:
            placements.append(
                (
                    piece.document,
                    piece.start,
                    piece.length,
                    sequence_index,
                    offset,
                    tier,
                )
            )
            offset += piece.length
    doc_index, start, length, sequence_index, offset, tier = np.array(
        sorted(placements)
    ).T
    return {
        "doc_id": pool["doc_id"].take(doc_index),
        "start": start,
        "length": length,
        "doc_tokens": doc_tokens[doc_index],
        "sequence_id": (pool["pool"][0].as_py() << _SEQUENCE_NUMBER_BITS)
        + sequence_index,
        "offset": offset,
        "tier": tier,
        "ids": to_binary_array(ids, lengths_to_offsets(length)),
    }
