"""Test stored tables, caching and scratch space."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from rxweave.runtime import (
    cached,
    iter_distinct_values,
    materialize,
    run_concurrently,
    new_scratch_path,
    scratch_scope,
)
from rxweave.sources.buckets import BucketSpec, materialize_in_buckets, open_table
from rxweave.sources.filesystem import Folder
from rxweave.sources.store import StoredTable, get_or_build_tables, aggregate_by_key
from rxweave.sources.tables import write_table
from tests.compare import get_physical_plan, collect_sorted_rows
from tests.helpers import create_df

COUNT_SCHEMA = "key BIGINT, n BIGINT"


@pytest.fixture
def table(spark, tmp_path):
    merge = aggregate_by_key(["key"], n="sum(n)")
    return StoredTable(
        spark, str(tmp_path), COUNT_SCHEMA, merge, sort_by=["key"], compact_after=3
    )


def create_failing_df(spark):
    return spark.range(0, 4, 1, 4).selectExpr(
        "id AS key", "IF(id < 3, 1L, raise_error('lost')) n"
    )


def test_upsert_is_idempotent_per_change_id(spark, table):
    assert collect_sorted_rows(table.read()) == []
    for change_id in ("first", "second", "first"):
        table.upsert(
            create_df(spark, [(1, 1), (1, 1), (2, 1)], COUNT_SCHEMA), change_id
        )
    assert collect_sorted_rows(table.read()) == [(1, 4), (2, 2)]
    assert collect_sorted_rows(
        table.lookup(create_df(spark, [(2,), (2,), (9,)], "key BIGINT"))
    ) == [(2, 2)]
    assert collect_sorted_rows(table.lookup(create_df(spark, [], "key BIGINT"))) == []


def test_upsert_and_lookup_io_stays_bounded_after_many_commits(
    spark, tmp_path, monkeypatch
):
    session, batch_size = spark.newSession(), 50_000
    session.conf.set("spark.sql.adaptive.enabled", "false")
    table = StoredTable(session, str(tmp_path), COUNT_SCHEMA, sort_by=["key"])

    def upsert_batch(batch_id: int) -> None:
        keys = session.range(
            batch_id * batch_size, (batch_id + 1) * batch_size, numPartitions=1
        )
        table.upsert(keys.selectExpr("id AS key", "1L AS n"), f"batch-{batch_id}")

    for batch_id in range(99):
        upsert_batch(batch_id)
    listed_dirs, list_names = [], Folder.names
    monkeypatch.setattr(
        Folder,
        "names",
        lambda folder, name: listed_dirs.append(name) or list_names(folder, name),
    )
    upsert_batch(99)
    upsert_batch(0)
    assert set(listed_dirs) == {"commits/1"}
    assert len({file.rpartition("/")[0] for file in table.read().inputFiles()}) == 10
    assert (
        StoredTable(session, str(tmp_path), COUNT_SCHEMA).read().count()
        == 100 * batch_size
    )

    recent_and_late_keys = [*range(100 * batch_size - 500, 100 * batch_size), 7]
    matches = table.lookup(create_df(session, zip(recent_and_late_keys), "key BIGINT"))
    assert len(matches.collect()) == 501
    scan = matches._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 2 * batch_size


def test_failed_write_leaves_table_unchanged_and_can_be_retried(spark, table):
    table.upsert(create_df(spark, [(1, 1)], COUNT_SCHEMA), "first")
    with pytest.raises(PySparkException):
        table.upsert(create_failing_df(spark), "second")
    with pytest.raises(PySparkException):
        table.replace(create_failing_df(spark))
    assert collect_sorted_rows(table.read()) == [(1, 1)]
    table.upsert(create_df(spark, [(1, 1)], COUNT_SCHEMA), "second")
    assert collect_sorted_rows(table.read()) == [(1, 2)]


def test_compaction_preserves_rows_and_committed_change_ids(spark, table):
    for change_id in "abcdea":
        table.upsert(create_df(spark, [(1, 1)], COUNT_SCHEMA), change_id)
    assert collect_sorted_rows(table.read()) == [(1, 5)]
    assert len(table.superseded()) == 3
    assert not any(
        old_path in file
        for old_path in table.superseded()
        for file in table.read().inputFiles()
    )


def test_partially_refreshed_tables_are_not_reused(spark, tmp_path):
    paths = [f"{tmp_path}/a", f"{tmp_path}/b"]

    def get_row_counts(n_rows, second_df=None, refresh=False):
        dfs = [
            spark.range(n_rows),
            spark.range(n_rows) if second_df is None else second_df,
        ]
        return [
            table.count()
            for table in get_or_build_tables(spark, paths, lambda: dfs, refresh)
        ]

    assert get_row_counts(1) == [1, 1]
    assert get_row_counts(2) == [1, 1]
    with pytest.raises(PySparkException):
        get_row_counts(3, create_failing_df(spark), refresh=True)
    assert get_row_counts(4) == [4, 4]


def test_write_table_does_not_overwrite_non_table_directory(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        write_table(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_scratch_scope_removes_only_its_own_tables(spark):
    def get_first_file(df):
        return Path(df.inputFiles()[0].removeprefix("file://"))

    unscoped_file = get_first_file(materialize(spark.range(1)))
    with scratch_scope(spark):
        (scoped_file,) = run_concurrently(
            spark, lambda: get_first_file(materialize(spark.range(1)))
        )
        assert scoped_file.exists()
    assert unscoped_file.exists()
    assert not scoped_file.exists()
    assert scoped_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=context), "table")


@pytest.mark.parametrize(("count", "page"), [(0, 3), (6, 3), (7, 3), (25_000, 10_000)])
def test_iter_distinct_values_paginates_without_truncation(spark, count, page):
    values = spark.range(count).selectExpr("explode(array(id, id, NULL)) AS id")
    assert list(iter_distinct_values(values, "id", page)) == list(range(count))


def test_identical_cached_plans_do_not_evict_each_other(spark):
    def build_df():
        return spark.range(9).filter("id > 4")

    first_context = cached(build_df())
    second_context = cached(build_df())
    first_context.__enter__()
    with second_context:
        first_context.__exit__(None, None, None)
        assert build_df().storageLevel.useMemory
    assert not build_df().storageLevel.useMemory

    persisted_df = build_df().persist()
    with cached(build_df()):
        pass
    assert build_df().storageLevel.useMemory
    persisted_df.unpersist()


def test_bucketing_persists_across_sessions_without_catalog_entries(spark, tmp_path):
    path = str(tmp_path / "it's a table")
    keys = spark.range(100).selectExpr("id % 10 AS key")
    write_table(keys.limit(0), path, bucket_by=["key"])
    assert open_table(spark, path).isEmpty()
    write_table(keys, path, bucket_by=["key"])
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.shuffle.partitions", "3")
    counts = open_table(new_session, path).groupBy("key").count()
    assert collect_sorted_rows(counts) == [(key, 10) for key in range(10)]
    assert "Exchange" not in get_physical_plan(counts)
    assert spark.catalog.listTables() == []

    write_table(keys, path)
    assert collect_sorted_rows(open_table(spark, path).groupBy("key").count()) == [
        (n, 10) for n in range(10)
    ]


def test_materialize_in_buckets_allows_shuffle_file_cleanup(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")
    disk_block_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )

    def list_shuffle_blocks() -> set[str]:
        return {
            name
            for name in disk_block_manager.getAllBlocks().mkString(" ").split()
            if "shuffle" in name
        }

    blocks_before = list_shuffle_blocks()
    stored = materialize_in_buckets(
        session.range(100).repartition(3, "id"), BucketSpec(["id"], 3)
    )
    assert list_shuffle_blocks() <= blocks_before
    assert len(stored.inputFiles()) == 3 and len(collect_sorted_rows(stored)) == 100
