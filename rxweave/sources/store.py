"""Single-writer Parquet tables that are updated or reused across runs."""

import json
import zlib
from collections.abc import Callable, Sequence
from functools import partial, reduce
from itertools import takewhile
from operator import and_, or_
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    expr,
    lit,
    log2,
    percentile_approx,
    signum,
)
from pyspark.sql.types import StructType

from rxweave.operators.groups import get_latest_per_key
from rxweave.runtime import materialize, run_concurrently
from rxweave.sources.buckets import open_table
from rxweave.sources.filesystem import Folder
from rxweave.sources.tables import write_table

# Reduces the rows of each key to one. Must be associative, as its input may be partially merged.
MergeFunction = Callable[[DataFrame], DataFrame]

_COMPLETE = "_COMPLETE"
_MARKERS_PER_FOLDER = 64
# The difference between 64-bit ids is zero or falls in one of 65 log2 bands in either direction.
_BANDS = 131


def keep_latest(keys: Sequence[str], order_by: Sequence[str]) -> MergeFunction:
    """Return a merge function that keeps the row with the greatest `order_by` values per key."""
    return lambda df: get_latest_per_key(df, keys, order_by)


def aggregate_by_key(keys: Sequence[str], **aggregates: str) -> MergeFunction:
    """Return a merge function that groups by `keys` and applies one SQL aggregate per column."""
    agg_exprs = [
        expr(f"{aggregate} AS {name}") for name, aggregate in aggregates.items()
    ]
    return lambda df: df.groupBy(*keys).agg(*agg_exprs)


class _Commit(NamedTuple):
    """A named change or, if `change` is empty, a snapshot superseding commits from version `since`.

    `level` is the number of times its rows have been compacted.
    """

    version: int
    since: int
    level: int = 0
    change: str = ""

    @property
    def folder(self) -> str:
        return (
            f"changes/change={self.change}"
            if self.change
            else f"snapshots/{self.version}"
        )


class StoredTable:
    """A merge-on-read table that applies each named change exactly once.

    Each change is written to its own folder and committed by creating an empty marker file, so an
    interrupted write is never visible. Reads apply `merge` to the rows of all live commits; without
    `merge`, changes are appended. Every `compact_after` commits of the same level are compacted
    into one, so the cost of an upsert scales with the size of the change, not the table's history.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: MergeFunction | None = None,
        sort_by: Sequence[str] = (),
        compact_after: int = 16,
    ):
        self._spark = spark
        self._path = path
        self._folder = Folder(spark, path)
        self._schema = StructType.fromDDL(schema)
        self._merge = merge
        self._sort_by = sort_by
        self._compact_after = max(compact_after, 2)
        self._known: list[_Commit] = []

    def _live(self) -> list[_Commit]:
        """Return the live commits, loading only the markers added since the previous call."""
        while True:
            next_version = self._known[-1].version + 1 if self._known else 0
            page, offset = divmod(next_version, _MARKERS_PER_FOLDER)
            if not (markers := self._folder.names(f"commits/{page}")[offset:]):
                return self._known
            for marker in markers:
                *numeric_fields, change = marker.split("-", 3)
                commit = _Commit(*map(int, numeric_fields), change)
                self._known = [
                    *(prior for prior in self._known if prior.version < commit.since),
                    commit,
                ]

    def _mark(self, commit: _Commit) -> None:
        # Record the names of superseded changes so that they are still recognized as applied.
        for prior in self._live():
            applied_marker = f"absorbed/{prior.change}"
            if (
                prior.change
                and prior.version >= commit.since
                and not self._folder.has(applied_marker)
            ):
                self._folder.touch(applied_marker)
        marker = "{:012d}-{}-{}-{}".format(*commit)
        self._folder.touch(f"commits/{commit.version // _MARKERS_PER_FOLDER}/{marker}")

    def _commit(self, df: DataFrame, commit: _Commit) -> None:
        sorted_df = df.sortWithinPartitions(*self._sort_by) if self._sort_by else df
        sorted_df.write.mode("overwrite").parquet(f"{self._path}/{commit.folder}")
        self._mark(commit)

    def _merged(self, df: DataFrame) -> DataFrame:
        return (self._merge(df) if self._merge else df).to(self._schema)

    def version(self) -> int:
        """Return the number of commits so far."""
        return max((commit.version + 1 for commit in self._live()), default=0)

    def has(self, change: str) -> bool:
        """Return whether a change with this name has already been applied."""
        is_live = any(commit.change == change for commit in self._live())
        return is_live or self._folder.has(f"absorbed/{change}")

    def superseded(self) -> list[str]:
        """Return the folders superseded by later commits, which a retention policy may delete."""
        live_versions = {commit.version for commit in self._live()}
        next_version = self.version()
        snapshot_versions = map(int, self._folder.names("snapshots"))
        obsolete = [
            _Commit(0, 0, change=name) for name in self._folder.names("absorbed")
        ]
        obsolete += [
            _Commit(v, 0)
            for v in snapshot_versions
            if v < next_version and v not in live_versions
        ]
        return [f"{self._path}/{commit.folder}" for commit in obsolete]

    def _rows(self, commits: list[_Commit]) -> DataFrame:
        if not commits:
            return self._spark.createDataFrame([], self._schema).limit(0)
        folders = [f"{self._path}/{commit.folder}" for commit in commits]
        return self._spark.read.schema(self._schema).parquet(*folders)

    def read(self) -> DataFrame:
        """Return the current rows of the table."""
        commits = self._live()
        return (
            self._merged(self._rows(commits))
            if len(commits) > 1
            else self._rows(commits)
        )

    def stored_columns(self) -> list[str]:
        """Return the columns of the latest commit, or an empty list if there are no commits."""
        latest_paths = [f"{self._path}/{commit.folder}" for commit in self._live()[-1:]]
        return self._spark.read.parquet(*latest_paths).columns if latest_paths else []

    def unmerged(self) -> DataFrame:
        """Return the rows of all live commits without merging, which allows column pruning."""
        return self._rows(self._live())

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows matching `keys_df` on `sort_by`, whose last column must be an id.

        The requested ids are grouped into ranges by their log2 distance from the median id, and
        the scan skips Parquet pages outside those ranges. A very late-arriving record therefore
        adds only its own page to the scan, rather than all the history since.
        """
        keys = list(self._sort_by)
        if not self.version():
            return self.read()
        keys_df = materialize(keys_df.select(keys).dropna().distinct())
        median = keys_df.agg(percentile_approx(keys[-1], 0.5, 100)).scalar()
        deviation = col(keys[-1]).cast("double") - median
        banded_df = keys_df.withColumn(
            "band", signum(deviation) * ceil(log2(F.abs(deviation) + 1))
        )
        bounds_df = banded_df.groupBy("band").agg(
            *(array(F.min(key), F.max(key)) for key in keys)
        )
        range_filters = [
            reduce(
                and_,
                (
                    col(key).between(*bounds)
                    for key, bounds in zip(keys, band_bounds, strict=True)
                ),
            )
            for _, *band_bounds in bounds_df.take(_BANDS)
        ]
        candidates_df = self.unmerged().filter(reduce(or_, range_filters, lit(False)))
        return self._merged(candidates_df.join(keys_df, keys, "left_semi"))

    def upsert(self, df: DataFrame, change: str) -> None:
        """Merge `df` into the table, unless a change with this name has already been applied."""
        if self.has(change):
            return
        version = self.version()
        self._commit(self._merged(df), _Commit(version, version, change=change))
        self._compact_if_due()

    def upsert_each(self, df: DataFrame, changes: Sequence[str]) -> None:
        """Upsert several changes in a single pass over `df`, committing each separately.

        `df` must have a `change` column and contain rows for every change, one per key.
        """
        pending = [change for change in changes if not self.has(change)]
        if not pending:
            return
        writer = df.filter(col("change").isin(pending)).write.partitionBy("change")
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            f"{self._path}/changes", mode="overwrite"
        )
        for version, change in enumerate(pending, self.version()):
            self._mark(_Commit(version, version, change=change))
        self._compact_if_due()

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with `df`. Readers see the old rows until the write is committed."""
        self._commit(df.to(self._schema), _Commit(self.version(), since=0))

    def _compact_if_due(self) -> None:
        commits = self._live()
        candidates = list(
            takewhile(
                lambda commit: commit.level == commits[-1].level, reversed(commits)
            )
        )
        if len(candidates) >= self._compact_after:
            commit = _Commit(
                self.version(), candidates[-1].since, candidates[-1].level + 1
            )
            self._commit(self._merged(self._rows(candidates)), commit)
            self._compact_if_due()


def get_or_build_tables(
    spark: SparkSession,
    paths: Sequence[str],
    build: Callable[[], Sequence[DataFrame]],
    refresh: bool = False,
    settings: Sequence[str] = (),
    bucket_by: Sequence[str] = (),
) -> list[DataFrame]:
    """Return related tables, rebuilding them on `refresh` or if incomplete for these `settings`.

    The completion marker is written last and stored in the table that is overwritten first, so a
    partial build is never reused. That first table is bucketed by `bucket_by`.
    """
    first_folder = Folder(spark, paths[0])
    marker = f"{_COMPLETE}-{zlib.crc32(json.dumps(settings).encode()):08x}"
    if not refresh and first_folder.has(marker):
        return [open_table(spark, path) for path in paths]
    writers = [partial(write_table, *args) for args in zip(build(), paths, strict=True)]
    tables = [writers[0](bucket_by=bucket_by), *run_concurrently(spark, *writers[1:])]
    first_folder.touch(marker)
    return tables


def get_or_build_table(
    spark: SparkSession,
    path: str,
    build: Callable[[], DataFrame],
    refresh: bool = False,
    bucket_by: Sequence[str] = (),
) -> DataFrame:
    """Return the table at `path`, building it on `refresh` or if it is missing or incomplete."""
    return get_or_build_tables(
        spark, [path], lambda: [build()], refresh, bucket_by=bucket_by
    )[0]
