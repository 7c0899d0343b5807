"""Test each analysis that has a reference SQL query against it, using the edge-case dataset."""

from concurrent.futures import ThreadPoolExecutor
from contextvars import ContextVar
from importlib import import_module

import pytest
from pyspark.sql import DataFrameWriter

from rxweave.plans.registry import analyses
from tests.compare import (
    Step,
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
    stored_steps,
)

STATED_IN_SQL = {
    name: sql
    for name, analysis in analyses().items()
    if (sql := getattr(import_module(analysis.__module__), f"{name.upper()}_SQL", None))
}
UNSCALABLE_OPERATORS = [
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
]


@pytest.fixture(scope="module")
def outcomes(spark, odd_data, request):
    """Run the selected analyses concurrently; return futures of (columns, rows, physical plans)."""
    write_plans = ContextVar("written")
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **options):
        write_plans.get().append(get_physical_plan(writer._df))
        original_write(writer, *args, **options)

    def run_analysis(name):
        write_plans.set([])
        result_df = analyses()[name](spark, odd_data)
        return (
            result_df.columns,
            collect_sorted_rows(result_df),
            [*write_plans.get(), get_physical_plan(result_df)],
        )

    selected_tests = (
        item for item in request.session.items if "outcomes" in item.fixturenames
    )
    analysis_names = dict.fromkeys(
        test.callspec.params["name"] for test in selected_tests
    )
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(6) as pool:
        patch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
        return {name: pool.submit(run_analysis, name) for name in analysis_names}


@pytest.mark.parametrize("name", STATED_IN_SQL)
def test_analysis_matches_reference_sql(outcomes, odd_data, name):
    columns, actual, _ = outcomes[name].result()
    expected_columns, expected = run_sql(STATED_IN_SQL[name], odd_data)
    assert columns == expected_columns
    assert expected
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("name", STATED_IN_SQL)
def test_analysis_has_no_nested_loop_joins_or_row_wise_udfs(outcomes, name):
    plans = "\n".join(outcomes[name].result()[2])
    assert [operator for operator in UNSCALABLE_OPERATORS if operator in plans] == []


def test_no_dataframes_remain_cached(spark):
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_baskets_read_three_columns_and_shuffle_once(spark, odd_data):
    plan = get_physical_plan(analyses()["prescription_baskets"](spark, odd_data))
    assert "struct<prescription_id:bigint,drug_name:string,cohort:string>" in plan
    assert "PushedFilters: [IsNotNull(" in plan
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_collect_set" in plan


@pytest.mark.parametrize(
    "name",
    ["prescription_property_profile", "prescription_communities", "rule_suggestions"],
)
def test_per_basket_analyses_reuse_basket_partitioning(spark, odd_data, name):
    with stored_steps() as steps:
        steps.append(Step.of(analyses()[name](spark, odd_data)))
    sources = (source for step in steps for source in step.sources)
    tid_shuffle_inputs = [
        source for keys, source in sources if keys.startswith("hashpartitioning(tid")
    ]
    assert tid_shuffle_inputs and all(
        "partial_collect_set(item" in source for source in tid_shuffle_inputs
    )


def test_file_listing_reads_only_path_column(spark, odd_data):
    plan = get_physical_plan(analyses()["list_network_files"](spark, odd_data))
    assert "ReadSchema: struct<file_path:string>" in plan


@pytest.mark.parametrize(
    "name", ["community_core_drugs", "drug_mechanisms", "closed_itemsets"]
)
def test_results_match_sql_with_auto_broadcast_disabled(spark, odd_data, name):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert_matches_sql(
        analyses()[name](session, odd_data), STATED_IN_SQL[name], odd_data
    )


@pytest.mark.parametrize("name", ["community_core_drugs", "frequent_itemsets"])
def test_results_match_sql_after_losing_shuffle_and_cache_blocks(
    spark, odd_data, monkeypatch, name
):
    env = spark._jvm.org.apache.spark.SparkEnv.get()
    original_write = DataFrameWriter.parquet
    evicted_rdd_ids = []

    def write_and_evict_blocks(writer, *args, **options):
        original_write(writer, *args, **options)
        env.mapOutputTracker().removeOutputsOnExecutor(env.executorId())
        for rdd_id in spark._jsc.getPersistentRDDs():
            env.blockManager().master().removeRdd(rdd_id, True)
            evicted_rdd_ids.append(rdd_id)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_evict_blocks)
    assert_matches_sql(analyses()[name](spark, odd_data), STATED_IN_SQL[name], odd_data)
    assert evicted_rdd_ids
