"""Load CSV files into typed tables using schema inference."""

from collections.abc import Sequence
from functools import partial, reduce
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    count,
    expr,
    get,
    isnotnull,
    lit,
    sort_array,
    struct,
    when,
)

from rxweave.operators.groups import with_group_values
from rxweave.runtime import (
    iter_distinct_values,
    materialize,
    run_concurrently,
    new_scratch_path,
)
from rxweave.sources.inference import (
    infer_column_types,
    find_headers,
    profile_columns,
    split_records,
)
from rxweave.sources.tables import write_report, write_table
from rxweave.sources.textfiles import FILE_COLUMN

_LAYOUTS_PER_BATCH = 64
_WRITE_REPORT_SCHEMA = (
    f"{FILE_COLUMN} STRING, table STRING, n_records BIGINT,"
    " column_pos INT, stored_name STRING, column_type STRING, n_missing BIGINT"
)
# Partition folder name that identifies its file, needs no escaping and is never inferred as a
# number or a date.
_FOLDER_NAME_EXPR = """regexp_replace(left(file_name, 80), '[^A-Za-z0-9.-]', '_')
    || '_' || left(sha2(file_name, 256), 16)"""


def load_typed_files(lines: DataFrame, output: str) -> DataFrame:
    """Write each file with a schema inferred from all its records and return a load report.

    `lines` has `file_name`, `line_text` and a `line_id` that orders the lines of a file. Rejected
    lines go to `quarantine`. The report, which is also stored, has a row per file and header field
    with the columns of `infer_column_types`, the file's `table` path relative to `output`, and the
    `stored_name`, `column_type`, `n_records` and `n_missing` read back from that table.

    Files with the same layout (header and types) are written by one job, as partitions of one
    table, so the number of jobs scales with the number of layouts rather than files.
    """
    spark = lines.sparkSession
    partition_value = expr(_FOLDER_NAME_EXPR)
    headers = find_headers(lines)
    parsed = split_records(
        lines, headers.withColumn(FILE_COLUMN, partition_value), [FILE_COLUMN]
    )
    parsed = parsed.withColumn("line_text", when(isnotnull("fault"), col("line_text")))
    staged = write_table(parsed, new_scratch_path(spark, "records"), [FILE_COLUMN])
    rejected = staged.filter("fault IS NOT NULL").select(*lines.columns, "fault")
    records = staged.filter("fault IS NULL")
    columns, _ = run_concurrently(
        spark,
        lambda: materialize(infer_column_types(headers, profile_columns(records))),
        lambda: write_table(rejected, f"{output}/quarantine"),
    )
    columns = columns.withColumn(FILE_COLUMN, partition_value)
    field = struct("column_pos", "column_name", "column_type")
    files = materialize(
        columns.groupBy(FILE_COLUMN, expr("n_records > 0 AS filled"))
        .agg(sort_array(collect_list(field)).alias("fields"))
        .selectExpr(
            "*", "left(sha2(to_json(struct(filled, fields)), 256), 16) AS layout"
        )
    )
    batch_stats = [spark.createDataFrame([], _WRITE_REPORT_SCHEMA).limit(0)]
    for layouts in batched(iter_distinct_values(files, "layout"), _LAYOUTS_PER_BATCH):
        jobs = [
            partial(_write_layout, records, files, layout, output) for layout in layouts
        ]
        batch_stats.append(
            materialize(reduce(DataFrame.unionByName, run_concurrently(spark, *jobs)))
        )
    write_stats = reduce(DataFrame.unionByName, batch_stats)
    report = columns.drop("column_type", "n_records").join(
        write_stats, [FILE_COLUMN, "column_pos"]
    )
    return write_report(report.drop(FILE_COLUMN), output)


def read_typed_file(spark: SparkSession, output: str, file_name: str) -> DataFrame:
    """Read the table that the latest `load_typed_files` run wrote to `output` for a file."""
    report = spark.read.parquet(f"{output}/report")
    if not (entry := report.filter(col("file_name") == file_name).first()):
        raise FileNotFoundError(f"{output} holds no table of {file_name}")
    return spark.read.parquet(f"{output}/{entry.table}")


def make_unique_column_names(headers: Sequence[str]) -> list[str]:
    """Suffix empty, reserved or duplicate headers (case-insensitive) with their position."""
    names, used_names = [], {"", FILE_COLUMN}
    for position, name in enumerate(headers):
        while name.lower() in used_names:
            name = f"{name}_{position}"
        used_names.add(name.lower())
        names.append(name)
    return names


def _write_layout(
    records: DataFrame, files: DataFrame, layout: str, output: str
) -> DataFrame:
    """Write the files of one layout, read them back and return statistics per file and column."""
    layout_files = files.filter(col("layout") == layout)
    table = f"tables/{layout}"
    has_records, fields = layout_files.select("filled", "fields").first()
    names = make_unique_column_names([field.column_name for field in fields])
    casts = [
        f"CAST(values[{field.column_pos}] AS {field.column_type})" for field in fields
    ]
    # Files without records would get no partitions, so they share one empty table.
    by = [FILE_COLUMN] if has_records else []
    typed = records.join(layout_files, FILE_COLUMN, "left_semi").selectExpr(*casts, *by)
    write_table(typed.toDF(*names, *by), f"{output}/{table}", by)

    stored = records.sparkSession.read.parquet(f"{output}/{table}")
    stored_names, stored_types = map(list, zip(*stored.dtypes, strict=True))
    aliases = [f"c{position}" for position in range(len(names))]
    null_counts = ", ".join(f"count_if({name} IS NULL)" for name in aliases)
    aggs = count("*").alias("n_records"), expr(f"array({null_counts}) AS missing")
    return (
        with_group_values(
            layout_files, stored.toDF(*aliases, *by).groupBy(*by).agg(*aggs), by
        )
        .selectExpr("*", "posexplode(missing) AS (column_pos, n_missing)")
        .select(
            FILE_COLUMN,
            concat_ws(f"/{FILE_COLUMN}=", lit(table), *by).alias("table"),
            "n_records",
            "column_pos",
            get(lit(stored_names), "column_pos").alias("stored_name"),
            get(lit(stored_types), "column_pos").alias("column_type"),
            "n_missing",
        )
    )
