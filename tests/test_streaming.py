"""Test that streaming results are independent of micro-batch boundaries and interruptions."""

import random
from datetime import date, datetime
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from rxweave.operators.baskets import build_baskets, get_valid_transactions
from rxweave.operators.rules import Thresholds, mine_rules
from rxweave.sources.listing import scan_folder
from rxweave.sources.store import StoredTable
from rxweave.sources.tables import read_stream
from rxweave.streaming.claims import BasketUpserts, ClaimIngest, MonthlyDrugCounts
from rxweave.streaming.literature import LiteratureHitsJob
from rxweave.streaming.networks import FolderWatchJob, NetworkIngestJob
from rxweave.streaming.rules import CohortRules
from tests.compare import assert_rows, collect_sorted_rows
from tests.helpers import (
    write_sample_files,
    create_df,
    random_baskets,
    make_sample_literature,
)

VISIT_DATE = date(2022, 1, 10)
ON_TIME = datetime(2022, 2, 9, 23)
LATE = datetime(2022, 2, 10)


class SimulatedInterruption(Exception):
    pass


def create_prescription_lines_df(spark, *lines):
    """Create a DataFrame from (prescription_id, drug[, received_at]) tuples."""
    rows = [
        (tid, 1, 1, VISIT_DATE, drug, 1.0, 7, "x", received[0] if received else ON_TIME)
        for tid, drug, *received in lines
    ]
    return create_df(spark, rows, "prescription_lines")


@pytest.fixture
def process_with_stops(monkeypatch):
    """Return a batch runner that interrupts and retries after each newly committed change."""
    original_mark = StoredTable._mark

    def mark_and_interrupt(table, commit):
        original_mark(table, commit)
        if commit.change:
            raise SimulatedInterruption

    def process_with_retries(job, batch_df, batch_id):
        with monkeypatch.context() as patch:
            patch.setattr(StoredTable, "_mark", mark_and_interrupt)
            for num_interruptions in count():
                try:
                    job.process(batch_df, batch_id)
                except SimulatedInterruption:
                    continue
                assert num_interruptions > 0
                return

    return process_with_retries


def test_stream_resumes_from_checkpoint_without_duplicates(spark, tmp_path):
    class InterruptedIngestJob(ClaimIngest):
        def process(self, batch, batch_id):
            assert batch.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true"
            super().process(batch, batch_id)
            if batch_id == 1:
                raise SimulatedInterruption

    input_dir = f"{tmp_path}/arrivals"
    job_dir = f"{tmp_path}/job"
    for first_id in (30, 10, 20):
        texts = ["TID,header", "1,,,,a,,", '1,,,,"",,', "cut off"]
        lines = [(line_id, "f", text) for line_id, text in enumerate(texts, first_id)]
        create_df(spark, lines, "claim_file_lines").coalesce(1).write.mode(
            "append"
        ).parquet(input_dir)
    stream_df = read_stream(spark, input_dir, "claim_file_lines", files_per_batch=1)

    with pytest.raises(StreamingQueryException):
        InterruptedIngestJob(spark, job_dir).catch_up(stream_df)
    job = ClaimIngest(spark, job_dir)
    assert collect_sorted_rows(job.current(), "n_lines") == [(2,)]
    assert collect_sorted_rows(job.catch_up(stream_df)) == [("f", "1", "a", 11, 3)]
    reason_counts_df = job.quarantine.read().groupBy("reason").count()
    assert collect_sorted_rows(reason_counts_df) == [("malformed", 3), ("no_drug", 3)]


def test_backlog_is_split_into_small_partitions(spark, tmp_path):
    session = spark.newSession()
    input_dir = f"{tmp_path}/arrivals"
    partition_counts = []
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    lines_df = session.range(0, 2_500_000, 1, 1).selectExpr(
        "xxhash64(id) AS prescription_id"
    )
    lines_df.write.parquet(input_dir)

    class PartitionCountingJob(MonthlyDrugCounts):
        def process(self, batch, batch_id):
            partition_counts.append(batch.rdd.getNumPartitions())

    job = PartitionCountingJob(session, f"{tmp_path}/job")
    job.catch_up(read_stream(session, input_dir, "prescription_lines"))
    assert partition_counts == [2]
    assert session.read.parquet(input_dir).rdd.getNumPartitions() == 1


def test_upserts_late_and_duplicate_lines_into_baskets(
    spark, tmp_path, process_with_stops
):
    job = BasketUpserts(spark, str(tmp_path))
    job.process(
        create_prescription_lines_df(spark, (1, "b", LATE), (2, "c"), (None, "c")), 0
    )
    process_with_stops(
        job, create_prescription_lines_df(spark, (1, " a"), (1, "b"), (2, " ", LATE)), 1
    )
    assert collect_sorted_rows(job.current()) == [
        ("x", 1, ["a", "b"], ON_TIME, LATE),
        ("x", 2, ["c"], ON_TIME, ON_TIME),
    ]


def test_on_time_line_corrects_late_count(spark, tmp_path, process_with_stops):
    job = MonthlyDrugCounts(spark, str(tmp_path))
    columns = ["drug", "n_prescriptions", "n_late", "support_pct"]
    job.process(create_prescription_lines_df(spark, (1, "a", LATE), (2, "a")), 0)
    assert collect_sorted_rows(job.current(), *columns) == [("a", 2, 1, 100)]
    second_batch_df = create_prescription_lines_df(
        spark, (1, "a"), (2, "a", LATE), (3, "b", LATE), (4, "b"), (2, "b")
    )
    process_with_stops(job, second_batch_df, 1)
    assert collect_sorted_rows(job.current(), *columns) == [
        ("a", 2, 0, 50),
        ("b", 3, 1, 75),
    ]


def test_drops_infrequent_rules_and_backfills_counts_for_newly_frequent_rules(
    spark, tmp_path, process_with_stops
):
    job = CohortRules(spark, str(tmp_path), Thresholds(0.3, 0.5))
    first_batch = [
        (0, "a"),
        (0, "b"),
        (1, "a"),
        (1, "b"),
        (2, "p"),
        (2, "q"),
        (3, "z"),
        (4, "y"),
    ]
    job.process(create_prescription_lines_df(spark, *first_batch), 0)
    assert collect_sorted_rows(job.current(), "lhs", "rhs", "num_both") == [
        ("a", "b", 2),
        ("b", "a", 2),
    ]

    second_batch = [(0, "a"), (3, "p"), (3, "q"), (5, "p"), (5, "q"), (6, "p")]
    process_with_stops(job, create_prescription_lines_df(spark, *second_batch), 1)
    assert collect_sorted_rows(job.current(), "lhs", "rhs", "num_both") == [
        ("p", "q", 3),
        ("q", "p", 3),
    ]

    job.process(create_prescription_lines_df(spark, (6, "q")), 2)
    assert collect_sorted_rows(job.current(), "num_both", "num_transactions") == [
        (4, 7),
        (4, 7),
    ]


def test_streaming_rules_match_batch_rules_for_out_of_order_lines(spark, tmp_path):
    lines = [
        (tid, drug)
        for tid, basket in enumerate(random_baskets(1, 150))
        for drug in basket
    ]
    random.Random(1).shuffle(lines)
    thresholds = Thresholds(0.2, 0.3, support_on="antecedent")
    job = CohortRules(spark, str(tmp_path), thresholds)
    for batch_id, batch in enumerate([lines[:200], [], lines[200:]]):
        job.process(create_prescription_lines_df(spark, *batch), batch_id)
    baskets_df = build_baskets(
        get_valid_transactions(create_prescription_lines_df(spark, *lines)), ["cohort"]
    )
    expected = (
        mine_rules(baskets_df, thresholds, ["cohort"])
        .select(job.current().columns)
        .collect()
    )
    assert expected
    assert_rows(job.current(), expected)


def test_article_update_retracts_stale_hits(spark, tmp_path, process_with_stops):
    literature = make_sample_literature(spark)
    job = LiteratureHitsJob(
        spark, str(tmp_path), literature.catalog, literature.keywords
    )
    first_batch = [
        (1, 0, "beta itch", ON_TIME),
        (2, 0, "jiǎ itch", LATE),
        (3, 0, None, ON_TIME),
    ]
    job.process(create_df(spark, first_batch, "abstracts"), 0)
    assert collect_sorted_rows(job.current()) == [
        ("x", "a", "itch", 1),
        ("x", "b", "itch", 1),
    ]

    second_batch = [
        (1, 0, "beta mast cell", LATE),
        (2, 0, "older", ON_TIME),
        (3, 0, "jiǎ itch", ON_TIME),
    ]
    process_with_stops(job, create_df(spark, second_batch * 2, "abstracts"), 1)
    assert collect_sorted_rows(job.current()) == [
        ("x", "a", "itch", 2),
        ("x", "b", "mast cell", 1),
    ]


def test_folder_watch_registers_files_once_and_matches_table_ingest(
    spark, tmp_path, process_with_stops
):
    watch_dir = tmp_path / "incoming"
    files = write_sample_files(watch_dir)
    job = FolderWatchJob(spark, f"{tmp_path}/job", str(watch_dir))
    process_with_stops(job, scan_folder(spark, str(watch_dir)), 0)
    assert job.catch_up(job.arrivals()).count() == 5

    (watch_dir / "late.json").touch()
    job = FolderWatchJob(spark, f"{tmp_path}/job", str(watch_dir))
    registry_df = job.catch_up(job.arrivals())
    expected_readable = [("ok", None, 0, 0), ("ok", "run", 1, 0)]
    actual = collect_sorted_rows(registry_df, "status", "run_tag", "n_nodes", "n_rules")
    assert actual == expected_readable + [("unreadable", None, None, None)] * 4

    reference_job = NetworkIngestJob(spark, f"{tmp_path}/twin", str(watch_dir))
    reference_job.process(
        create_df(
            spark, [*files, (f"{watch_dir}/late.json", None, "")], "result_files"
        ),
        0,
    )
    for name, table in job.tables.items():
        assert collect_sorted_rows(table.read()) == collect_sorted_rows(
            reference_job.tables[name].read()
        )
