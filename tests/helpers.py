"""Shared test data builders and brute-force reference implementations."""

import os
import random
from collections import Counter
from collections.abc import Iterable
from datetime import UTC, datetime
from itertools import combinations
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rxweave.operators.baskets import build_baskets
from rxweave.operators.enrich import Metadata, parse_item_features, parse_item_names
from rxweave.operators.literature import parse_cohort_keywords
from rxweave.sources.tables import SCHEMAS
from rxweave.workflows.literature import Literature

# Each letter is a drug: a and d are in five baskets, b and e in three, c and f in two, g in one.
TEN_BASKETS = ["abc", "ab", "ab", "ac", "de", "de", "def", "df", "ad", "g"]


def create_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from rows; `schema` is a DDL string or a dataset table name."""
    spark_schema = StructType.fromDDL(SCHEMAS.get(schema, schema))
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def make_transactions_df(
    spark: SparkSession, **cohorts: Iterable[Iterable[str]]
) -> DataFrame:
    rows = [
        (cohort, tid, item)
        for cohort, baskets in cohorts.items()
        for tid, basket in enumerate(baskets)
        for item in basket
    ]
    return create_df(spark, rows, "cohort STRING, tid BIGINT, item STRING")


def make_baskets_df(
    spark: SparkSession, **cohorts: Iterable[Iterable[str]]
) -> DataFrame:
    return build_baskets(make_transactions_df(spark, **cohorts), ["cohort"])


def random_baskets(seed: int, count: int, drugs: str = "abcdefghij") -> list[str]:
    """Generate baskets of Zipf-distributed drugs, with earlier drugs being more frequent."""
    rng = random.Random(seed)
    weights = [1 / rank for rank in range(1, len(drugs) + 1)]
    return [
        "".join(rng.choices(drugs, weights, k=rng.randint(1, 7))) for _ in range(count)
    ]


def count_subsets(
    baskets: Iterable[Iterable[str]], sizes: Iterable[int] = range(1, 9)
) -> Counter:
    return Counter(
        subset
        for basket in baskets
        for size in sizes
        for subset in combinations(sorted(set(basket)), size)
    )


def make_sample_metadata(spark: SparkSession) -> Metadata:
    """Build metadata where drug a has features and names, b only names, and the rest neither."""
    features = create_df(spark, [(1, "a", "1", *["0"] * 20, "0.5")], "drug_features")
    names = [
        (1, "herb", "a", "Alpha root", "jiǎ", None),
        (2, "herb", "b", "", "", "Beta"),
    ]
    return Metadata(
        parse_item_features(features),
        parse_item_names(create_df(spark, names, "drug_names")),
    )


def make_sample_literature(spark: SparkSession, *texts: str) -> Literature:
    """Build one article per text, with names from `make_sample_metadata` and cohort x keywords."""
    articles = create_df(
        spark, [(i, 2000, text, None) for i, text in enumerate(texts)], "abstracts"
    )
    keywords = create_df(
        spark, [(1, "x", "itch"), (2, "x", "mast cell")], "mechanism_keywords"
    )
    return Literature(
        articles, make_sample_metadata(spark).names, parse_cohort_keywords(keywords)
    )


def write_sample_files(directory: Path, year: int = 2020) -> list[tuple]:
    """Write sample empty, hidden, malformed and nested files; return their `result_files` rows."""
    valid_json = (
        '{"data": {"name": "run"}, "elements": {"nodes": [{"data": {"id": 7}}]}}'
    )
    file_contents = {
        "tid.x.csvS0075p_C20p.JSON": valid_json,
        "a b+%41.json": "",
        "_b.json": "{}",
        ".c.json": '{"data": {',
        "reopened.json": valid_json + '],"x":[1',
        "d.log.gz": "藥",
        "v=1/nested.json": "{}",
    }
    modified_at = datetime(year, 1, 1)
    for name, text in file_contents.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_text(text, encoding="utf-8")
        os.utime(directory / name, (0, modified_at.replace(tzinfo=UTC).timestamp()))
    return [
        (f"{directory}/{name}", modified_at, text)
        for name, text in file_contents.items()
    ]
