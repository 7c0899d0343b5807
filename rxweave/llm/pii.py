"""PII detection and redaction using weak supervision.

Regex, gazetteer and context labelers vote on every candidate span in the corpus, and Spark counts
each combination of votes and features. From these counts, expectation-maximisation estimates each
labeler's accuracy and produces soft labels for training a span classifier, which is applied in a
second pass. Neither pass shuffles any text.

Well-formed e-mail addresses, IP addresses, card numbers and international phone numbers are marked
`certain`: they serve as known positives and are reported regardless of the classifier's score.
"""

from collections.abc import Iterable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce

from rxweave.llm import arrays
from rxweave.llm.corpus import SHARD_BYTES, iter_chunks, map_chunks, text_or_empty
from rxweave.llm.pii_labelers import (
    FEATURES,
    GIVEN_NAMES,
    KIND_NAMES,
    KINDS,
    LABELERS,
    TRIGGER_PATTERN,
    find_candidates,
)
from rxweave.llm.weak_labels import estimate_accuracies, fit_logistic, log_odds, sigmoid

# There are only len(KINDS) * 2 * 3^4 * 2^6 patterns, so their counts always fit on the driver.
_PATTERN_COLUMNS = ("kind", "certain", *LABELERS, *FEATURES)
_SPANS_TYPE = "ARRAY<STRUCT<kind: STRING, start: BIGINT, end: BIGINT, score: DOUBLE, certain: BOOLEAN>>"

# Relative weight of an extra copy of each training example with its votes masked. This makes the
# classifier learn from surface features too, so it can score spans on which every labeler abstains.
_MASKED_FRACTION = 0.25

# Limit the gazetteer's size because it is serialised with every task.
_MAX_GAZETTEER_CHARS = 32 << 20


class SpanModel(NamedTuple):
    """Labeler `accuracies` and classifier `weights` for each entry in `KINDS`.

    `names` is the gazetteer the labelers used during fitting.
    """

    accuracies: np.ndarray
    weights: np.ndarray
    names: frozenset[str]


def fit_span_model(docs: DataFrame, names: Iterable[str] = GIVEN_NAMES) -> SpanModel:
    """Fit a model on all candidate spans in the `text` column, without deduplicating rows.

    `names` is the gazetteer of given and family names. The default is a short list, so pass names
    for the corpus's languages; more than 32 million characters raises `ValueError`. The model falls
    back to a majority vote for any kind absent from the corpus, including when `docs` is empty.
    """
    names = frozenset(names)
    if sum(map(len, names)) > _MAX_GAZETTEER_CHARS:
        raise ValueError("the gazetteer is too large to send to every task")
    schema = ", ".join(f"{name} TINYINT" for name in _PATTERN_COLUMNS)
    texts = docs.select(text_or_empty().alias("text"))
    candidates = map_chunks(
        texts,
        lambda chunk: _extract_candidates(chunk["text"], names),
        schema,
        SHARD_BYTES,
    )
    counts = candidates.groupBy(*_PATTERN_COLUMNS).count().toArrow()
    counts = counts.sort_by([(name, "ascending") for name in _PATTERN_COLUMNS])
    fitted_params = [
        _fit_kind(counts.filter(pc.field("kind") == kind)) for kind in range(len(KINDS))
    ]
    return SpanModel(*map(np.array, zip(*fitted_params, strict=True)), names)


def find_personal_data(
    docs: DataFrame, model: SpanModel | None = None, min_score: float = 0.6
) -> DataFrame:
    """Add or replace the `pii_spans` column. No rows are dropped or merged.

    Each span has a `kind`, `start` and `end` offsets in code points, a `score` and a `certain`
    flag. Spans are sorted by kind, in `KIND_NAMES` order, then by start; spans of different kinds
    may overlap. Null and empty texts have no spans, and long texts are scanned in full.
    If `model` is omitted, one is fitted on `docs`.
    """
    find_spans = partial(_find_spans, model or fit_span_model(docs), min_score)

    @arrow_udf(_SPANS_TYPE)
    def find_spans_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [find_spans(chunk["text"]) for chunk in _chunk_texts(texts)]
        )

    return docs.withColumn("pii_spans", find_spans_udf(text_or_empty()))


def redact_personal_data(
    docs: DataFrame, model: SpanModel | None = None, min_score: float = 0.6
) -> DataFrame:
    """Replace the spans `find_personal_data` detects in `text` with placeholders such as `[EMAIL]`.

    Overlapping spans are merged and use the first span's placeholder. Null texts, other columns
    and the row count are unchanged.
    """
    find_spans = partial(_find_spans, model or fit_span_model(docs), min_score)

    @arrow_udf("STRING")
    def redact_udf(texts: pa.Array) -> pa.Array:
        """Return redacted texts, with null for unchanged ones to avoid copying them to the JVM."""
        redacted_texts = [
            _redact_spans(text.as_py(), spans) if spans else None
            for chunk in _chunk_texts(texts)
            for text, spans in zip(
                chunk["text"], find_spans(chunk["text"]).to_pylist(), strict=True
            )
        ]
        return pa.array(redacted_texts, pa.string())

    return docs.withColumn("text", coalesce(redact_udf(text_or_empty()), "text"))


def _chunk_texts(texts: pa.Array) -> list[pa.RecordBatch]:
    return list(iter_chunks([pa.record_batch({"text": texts})], SHARD_BYTES))


def _extract_candidates(
    texts: pa.Array, names: frozenset[str]
) -> dict[str, np.ndarray]:
    """Return the `row`, `start`, `end` and pattern columns of every candidate span in `texts`."""
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten()
    first_line_indices = lines_by_text.offsets.to_numpy()
    matched_indices = pc.indices_nonzero(
        pc.match_substring_regex(lines, TRIGGER_PATTERN)
    )
    candidates = [
        (
            index,
            span.start,
            span.end,
            span.kind,
            span.certain,
            *span.votes,
            *span.features,
        )
        for index, line in zip(
            matched_indices.to_pylist(),
            lines.take(matched_indices).to_pylist(),
            strict=True,
        )
        for span in find_candidates(line, names)
    ]
    line_indices, start, end, *pattern = (
        np.array(candidates, np.int64).reshape(-1, 3 + len(_PATTERN_COLUMNS)).T
    )
    line_starts = arrays.lengths_to_offsets(pc.utf8_length(lines).to_numpy() + 1)
    row_indices = arrays.find_sequence_indices(first_line_indices, line_indices)
    offset = line_starts[line_indices] - line_starts[first_line_indices[row_indices]]
    positions = {"row": row_indices, "start": offset + start, "end": offset + end}
    return positions | dict(zip(_PATTERN_COLUMNS, pattern, strict=True))


def _build_feature_matrix(patterns: pa.Table | dict) -> np.ndarray:
    """Build the classifier input from the votes, surface features and an intercept column."""
    columns = [np.asarray(patterns[name], float) for name in (*LABELERS, *FEATURES)]
    return np.column_stack([*columns, np.ones(len(columns[0]))])


def _fit_kind(patterns: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    inputs = _build_feature_matrix(patterns)
    counts = patterns["count"].to_numpy().astype(float)
    votes = inputs[:, : len(LABELERS)]
    is_certain = patterns["certain"].to_numpy() > 0
    accuracies, soft_labels = estimate_accuracies(votes, counts, is_certain)
    labeled_counts = counts * (is_certain | votes.any(axis=1))
    prior = np.zeros(inputs.shape[1])
    masked_inputs = inputs.copy()
    prior[: len(LABELERS)], masked_inputs[:, : len(LABELERS)] = log_odds(accuracies), 0
    sample_weights = np.concatenate([labeled_counts, _MASKED_FRACTION * labeled_counts])
    return accuracies, fit_logistic(
        np.vstack([inputs, masked_inputs]),
        np.tile(soft_labels, 2),
        sample_weights,
        prior,
    )


def _find_spans(model: SpanModel, min_score: float, texts: pa.Array) -> pa.Array:
    candidates = _extract_candidates(texts, model.names)
    is_certain = candidates["certain"] > 0
    scores = sigmoid(
        (_build_feature_matrix(candidates) * model.weights[candidates["kind"]]).sum(
            axis=1
        )
    )
    kind_name_indices = np.array([KIND_NAMES.index(kind.name) for kind in KINDS])[
        candidates["kind"]
    ]
    selected = np.lexsort((candidates["start"], kind_name_indices, candidates["row"]))
    selected = selected[(is_certain | (scores >= min_score))[selected]]
    columns = {
        "kind": pa.array(KIND_NAMES).take(kind_name_indices),
        "start": candidates["start"],
        "end": candidates["end"],
        "score": scores,
        "certain": is_certain,
    }
    spans = pa.record_batch(columns).to_struct_array().take(selected)
    return arrays.to_list_array(
        spans, np.searchsorted(candidates["row"][selected], range(len(texts) + 1))
    )


def _redact_spans(text: str, spans: list[dict]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda s: (s["start"], -s["end"])):
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])
