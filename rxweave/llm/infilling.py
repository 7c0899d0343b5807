"""Generate fill-in-the-middle (FIM) training examples (Bavarian et al., 2022).

Each text is split into a prefix, middle and suffix, and the middle is moved to the end so that an
autoregressive model learns to predict it from the context on both sides. Spark derives each
document's split points and format from a hash of its ID. Tasks convert the split points to byte
offsets with a `UnitIndex`. No shuffle is required.
"""

from functools import partial
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    conv,
    greatest,
    isnull,
    lit,
    sha2,
    substring,
    substring_index,
    when,
)

from rxweave.llm.arrays import to_binary_array, get_bytes_and_offsets
from rxweave.llm.corpus import SHARD_BYTES, text_or_empty, with_computed_columns
from rxweave.llm.swar import UNITS, UnitIndex

_EXAMPLE_SCHEMA = (
    "text STRING, form STRING, n_units BIGINT, prefix_units BIGINT, middle_units BIGINT"
)


class Sentinels(NamedTuple):
    """Sentinel tokens that precede the prefix, suffix and middle segments."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def check(self) -> None:
        """Reject overlapping or nested sentinels, which would make segment boundaries ambiguous."""
        for (i, sentinel), (j, other) in product(enumerate(self), repeat=2):
            overlaps = any(
                other.startswith(sentinel[start:]) for start in range(1, len(sentinel))
            )
            if overlaps or (i != j and sentinel in other):
                raise ValueError(f"the sentinels {sentinel!r} and {other!r} overlap")


DEFAULT_SENTINELS = Sentinels()


def fill_in_middle(
    docs: DataFrame,
    fim_percent: int = 90,
    suffix_first_percent: int = 20,
    *,
    unit: str = "char",
    seed: int = 0,
    sentinels: Sentinels = DEFAULT_SENTINELS,
) -> DataFrame:
    """Apply FIM to the `text` of `fim_percent` of the documents and record the format in `form`.

    The `psm` format is prefix, suffix, middle, each preceded by its sentinel. The `spm` format,
    used for `suffix_first_percent` of the transformed texts, is suffix, prefix, middle. Two split
    points are sampled uniformly over a text's `n_units` (code points, words or lines, depending on
    `unit`). `prefix_units` and `middle_units` hold the segment lengths, and equal split points give
    an empty middle. Other documents keep their text, with format `plain` and both lengths null.

    Texts containing a sentinel stay `plain` so that `restore_text` can always recover the original.
    Empty and null texts also stay `plain`. Sampling depends only on `seed` and `doc_id` (or the text
    if the ID is null), so duplicate rows and task retries give the same result. No rows are dropped.
    See the package documentation for how text length, other columns and empty tables are handled.
    """
    if unit not in UNITS:
        raise ValueError(f"the unit must be one of {list(UNITS)}")
    if not (0 <= fim_percent <= 100 and 0 <= suffix_first_percent <= 100):
        raise ValueError("a percentage must lie between 0 and 100")
    sentinels.check()
    text = text_or_empty()
    sampling_key = coalesce(col("doc_id").cast("string"), sha2(text, 256))
    digest = sha2(concat(lit(f"{seed}:"), sampling_key), 256)
    first_cut, second_cut, sample_hash, format_hash = (
        conv(substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)
    )
    has_sentinel = greatest(*(text.contains(sentinel) for sentinel in sentinels))
    form = (
        when((text == "") | (sample_hash % 100 >= fim_percent) | has_sentinel, "plain")
        .when(format_hash % 100 < suffix_first_percent, "spm")
        .otherwise("psm")
    )
    inputs = {
        "text": text,
        "is_null": isnull("text"),
        "form": form,
        "first_cut": first_cut,
        "second_cut": second_cut,
    }
    return with_computed_columns(
        docs,
        inputs,
        partial(_rearrange_chunk, unit, sentinels),
        _EXAMPLE_SCHEMA,
        SHARD_BYTES,
    )


def restore_text(
    text_col: str = "text",
    form_col: str = "form",
    sentinels: Sentinels = DEFAULT_SENTINELS,
) -> Column:
    """Reconstruct the original text from the output of `fill_in_middle`."""

    def extract_between(opening: str, closing: str) -> Column:
        return substring_index(substring_index(text_col, opening, -1), closing, 1)

    prefix, suffix, middle = sentinels
    middle_text = substring_index(text_col, middle, -1)
    from_psm = concat(
        extract_between(prefix, suffix), middle_text, extract_between(suffix, middle)
    )
    from_spm = concat(
        extract_between(prefix, middle), middle_text, extract_between(suffix, prefix)
    )
    restored = when(col(form_col) == "psm", from_psm).when(
        col(form_col) == "spm", from_spm
    )
    return restored.otherwise(col(text_col))


def _rearrange_chunk(unit: str, sentinels: Sentinels, chunk: pa.RecordBatch) -> dict:
    data, offsets = get_bytes_and_offsets(chunk["text"])
    index = UnitIndex(data, offsets, unit)
    form = chunk["form"].to_numpy(zero_copy_only=False)
    is_plain, is_spm = form == "plain", form == "spm"
    split_points = np.stack([chunk["first_cut"], chunk["second_cut"]]) % (
        index.counts + 1
    )
    # For `plain` rows, treat the whole text as the prefix and use empty sentinels.
    middle_start, middle_end = np.where(
        is_plain, index.counts, np.sort(split_points, axis=0)
    )
    segment_starts = np.column_stack(
        [offsets[:-1], index.offsets(middle_start), index.offsets(middle_end)]
    )
    segments = to_binary_array(data, np.append(segment_starts, len(data)))
    sentinel_tokens = [sentinels.prefix, sentinels.middle, sentinels.suffix, ""]
    sentinel_tokens = pa.array(sentinel_tokens, pa.large_binary())
    output_parts = []
    for segment_idx in (2 * is_spm, 2 * ~is_spm, 1):
        output_parts.append(sentinel_tokens.take(np.where(is_plain, 3, segment_idx)))
        output_parts.append(segments.take(3 * np.arange(len(chunk)) + segment_idx))
    output_text = pc.binary_join_element_wise(*output_parts, sentinel_tokens[3]).view(
        pa.large_string()
    )
    return {
        "text": pc.if_else(chunk["is_null"], None, output_text),
        "form": chunk["form"],
        "n_units": index.counts,
        "prefix_units": pa.array(middle_start, mask=is_plain),
        "middle_units": pa.array(middle_end - middle_start, mask=is_plain),
    }
