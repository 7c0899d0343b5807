"""Utilities for Spark sessions, scratch storage and lineage truncation."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from threading import Lock

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from rxweave.sources.filesystem import Folder

_MAX_CONCURRENT_ACTIONS = 8

_TARGET_PARTITION_BYTES = 16 << 20
_PARTITION_SIZE_CONF_KEYS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)

_scratch_name = ContextVar("scratch_name", default="rxweave")

# One entry per active `cached` context. Spark shares one cache entry across equivalent plans.
_cache_users: list[DataFrame] = []
_cache_lock = Lock()

# Maps (session, config key) to (original value, number of active overrides).
_overrides: dict[tuple[SparkSession, str], tuple[str, int]] = {}
_overrides_lock = Lock()


def build_session(
    master: str | None = None, extra_conf: dict | None = None
) -> SparkSession:
    """Build a session with the web UI disabled. If `master` is omitted, `spark-submit` sets it."""
    default_conf = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        # Recording the Python call site of every expression costs milliseconds per column.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # Streaming and graph iterations reuse more generated classes than the default limit of 100.
        "spark.sql.codegen.cache.maxEntries": "1000",
    }
    builder = SparkSession.builder.appName("rxweave").config(
        map=default_conf | (extra_conf or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def _get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in `spark.checkpoint.dir`; only a local session may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rxweave-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in shared storage."""
    return f"{_get_checkpoint_dir(spark)}/{_scratch_name.get()}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Use a dedicated scratch directory within this context and delete it on exit.

    Results must be written or collected inside the context, as they may read scratch tables.
    """
    checkpoint_dir = Folder(spark, _get_checkpoint_dir(spark))
    scope_name = f"rxweave-{uuid.uuid4().hex}"
    token = _scratch_name.set(scope_name)
    try:
        yield
    finally:
        _scratch_name.reset(token)
        checkpoint_dir.remove(scope_name)


def materialize(frame: DataFrame, row_group_limit: int | None = None) -> DataFrame:
    """Write `frame` to a scratch Parquet table and read it back, truncating its lineage.

    The table survives executor loss. It also gives the planner size statistics, so it is
    broadcast only when under `spark.sql.autoBroadcastJoinThreshold` and shuffled otherwise.

    A task buffers a whole row group when reading or writing. For tables with large rows,
    `row_group_limit` caps the number of rows per row group.
    """
    spark = frame.sparkSession
    path = new_scratch_path(spark, "table")
    options = (
        {"parquet.block.row.count.limit": row_group_limit} if row_group_limit else {}
    )
    frame.write.options(**options).parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache `frame` within this context, preserving its partitioning. Lost blocks are recomputed.

    Equivalent plans share one cache entry, which is unpersisted when the last context using it
    exits, in any thread. A DataFrame already persisted by the caller is left unchanged.
    """
    with _cache_lock:
        in_use = any(map(frame.sameSemantics, _cache_users))
        is_managed = in_use or frame.storageLevel == StorageLevel.NONE
        if is_managed:
            _cache_users.append(frame if in_use else frame.persist())
    try:
        yield frame
    finally:
        if is_managed:
            with _cache_lock:
                _cache_users.remove(frame)
                if not any(map(frame.sameSemantics, _cache_users)):
                    frame.unpersist()


def can_broadcast(df: DataFrame) -> bool:
    """Check whether `df`, read from a stored table, is within the auto-broadcast size threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks to use for CPU-bound stages."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a Spark config, restoring it when the last override in any thread exits."""
    with _overrides_lock:
        original_value, ref_count = _overrides.get((spark, name)) or (
            spark.conf.get(name),
            0,
        )
        _overrides[spark, name] = original_value, ref_count + 1
        spark.conf.set(name, value)
    try:
        yield
    finally:
        with _overrides_lock:
            original_value, ref_count = _overrides.pop((spark, name))
            if ref_count > 1:
                _overrides[spark, name] = original_value, ref_count - 1
            else:
                spark.conf.set(name, original_value)


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """Temporarily reduce scan and coalesced shuffle partition sizes for highly compressible data.

    Spark sizes partitions by compressed bytes. Rows of IDs and repeated names expand tenfold or
    more when sorted or grouped. Smaller sizes already configured on the session are preserved.
    """
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    with ExitStack() as stack:
        for conf_key in _PARTITION_SIZE_CONF_KEYS:
            partition_bytes = min(
                parse_bytes(spark.conf.get(conf_key)), _TARGET_PARTITION_BYTES
            )
            stack.enter_context(setting(spark, conf_key, str(partition_bytes)))
        yield


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def iter_distinct_values(
    frame: DataFrame, column: str, page_size: int = 10_000
) -> Iterator:
    """Yield the sorted, distinct, non-null values of `column`, collecting one page at a time."""
    values = frame.select(column).dropna().distinct()
    remaining = values
    while True:
        page = [row[0] for row in remaining.orderBy(column).take(page_size)]
        yield from page
        if len(page) < page_size:
            return
        remaining = values.filter(values[column] > page[-1])
