"""Operations on document spans, represented as half-open intervals [`start`, `end`)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count_if,
    lit,
    sort_array,
    struct,
    zip_with,
)

from rxweave.llm.corpus import KEY, join_results

SPANS_TYPE = "ARRAY<STRUCT<start: INT, end: INT>>"


def merge_spans(spans: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Merge overlapping or adjacent spans that share a document and the same `group_cols` values."""
    partition_cols = [*KEY, *group_cols]
    window = Window.partitionBy(*partition_cols).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans.repartition(*KEY)
        .withColumn("after_gap", col("start") > prev_max_end)
        .withColumn("run", count_if("after_gap").over(window))
        .groupBy(*partition_cols, "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("run")
    )


def with_removed_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Add each document's merged, sorted `removed_spans` and their total length `n_removed`."""
    sorted_spans = sort_array(collect_list(struct("start", "end"))).alias(
        "removed_spans"
    )
    removed_spans = coalesce("removed_spans", array().cast(SPANS_TYPE))
    total_length = aggregate(
        removed_spans,
        lit(0).cast("long"),
        lambda acc, span: acc + span.end - span.start,
    )
    joined = join_results(docs, merge_spans(spans).groupBy(KEY).agg(sorted_spans))
    return joined.withColumns(
        {"removed_spans": removed_spans, "n_removed": total_length}
    )


def find_span_gaps(spans: Column, size: Column) -> Column:
    """Return the non-empty intervals in [0, `size`) not covered by the sorted, disjoint `spans`."""
    gaps = zip_with(
        array_prepend(spans.end, 0),
        array_append(spans.start, size),
        lambda start, end: struct(start.alias("start"), end.alias("end")),
    )
    return F.filter(gaps, lambda gap: gap.start < gap.end)
