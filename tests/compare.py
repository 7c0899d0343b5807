"""Test helpers to inspect plans and compare Spark and DuckDB results on the same Parquet tables."""

import math
import re
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from typing import NamedTuple

import duckdb
import pytest
from pyspark.sql import DataFrame, DataFrameWriter


def run_sql(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on a folder's Parquet tables and return the column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def iter_plan_nodes(df: DataFrame) -> Iterator:
    """Yield the nodes of the physical plan, including those inside adaptive and cached plans."""
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        yield (node := stack.pop())
        if (name := node.getClass().getSimpleName()) == "AdaptiveSparkPlanExec":
            stack.append(node.initialPlan())
        elif name == "InMemoryTableScanExec":
            stack.append(node.relation().cachedPlan())
        else:
            stack += map(node.children().apply, range(node.children().size()))


def get_shuffled_columns(df: DataFrame) -> list[set[str]]:
    """Return the column names of each shuffle exchange in the plan."""
    exchanges = (node for node in iter_plan_nodes(df) if node.nodeName() == "Exchange")
    return [set(node.schema().fieldNames()) for node in exchanges]


class Step(NamedTuple):
    """A DataFrame's physical plan as text, with the columns of each shuffle exchange.

    `sources` holds each exchange's output partitioning and child operator.
    """

    plan: str
    exchanges: list[set[str]]
    sources: list[tuple[str, str]]

    @classmethod
    def of(cls, df: DataFrame) -> "Step":
        sources = [
            (node.outputPartitioning().toString(), node.child().simpleString(100))
            for node in iter_plan_nodes(df)
            if node.nodeName() == "Exchange"
        ]
        return cls(get_physical_plan(df), get_shuffled_columns(df), sources)


@contextmanager
def stored_steps() -> Iterator[list[Step]]:
    """Yield a list that captures the plan of every Parquet write inside the `with` block."""
    steps = []
    original_write = DataFrameWriter.parquet

    def capture_and_write(writer, *args, **options):
        steps.append(Step.of(writer._df))
        original_write(writer, *args, **options)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", capture_and_write)
        yield steps


def get_broadcast_join_keys(steps: list[Step]) -> list[set[str]]:
    """Return the join key columns of each broadcast hash join in the steps."""
    joins = (
        line for step in steps for line in re.findall("BroadcastHashJoin .*", step.plan)
    )
    return [set(re.findall(r"(\w+)#\d+", join)) for join in joins]


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order."""
    selected = df.select(*columns) if columns else df
    return sorted(map(tuple, selected.collect()), key=_sort_key)


def _sort_key(value) -> tuple:
    if value is None:
        return (0,)
    if isinstance(value, list | tuple):
        return 1, [_sort_key(item) for item in value]
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, round(value, 7))
    return 1, value


def _values_equal(a, b) -> bool:
    if isinstance(a, list | tuple) and isinstance(b, list | tuple):
        return len(a) == len(b) and all(map(_values_equal, a, b))
    if isinstance(a, float) and isinstance(b, int | float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def assert_same_rows(actual: list[tuple], expected) -> None:
    """Assert that `actual`, from `collect_sorted_rows`, matches `expected` in any order.

    Floats are compared with a relative tolerance of 1e-9.
    """
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for row, expected_row in zip(actual, expected_rows, strict=False):
        assert _values_equal(row, expected_row), f"found {row}, expected {expected_row}"
    assert len(actual) == len(
        expected_rows
    ), f"found {len(actual)} rows, expected {len(expected_rows)}"


def assert_rows(df: DataFrame, expected) -> None:
    assert_same_rows(collect_sorted_rows(df), expected)


def assert_matches_sql(df: DataFrame, sql: str, folder: str) -> None:
    columns, expected = run_sql(sql, folder)
    assert df.columns == columns, f"found {df.columns}, expected {columns}"
    assert_rows(df, expected)
