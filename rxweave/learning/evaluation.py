"""Holdout splits and model evaluation metrics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, size

TEST_FOLDS = 5


def is_held_out(key_col: str) -> Column:
    """Return whether a row is in the test fold. The assignment is stable as new data arrives."""
    return col(key_col) % TEST_FOLDS == 0


def hold_out_one_item(baskets: DataFrame) -> DataFrame:
    """Move one item, chosen by `tid`, from `items` to `hidden` in each multi-item test basket."""
    held_out_item = expr(f"items[int(abs(tid DIV {TEST_FOLDS}) % size(items))]")
    return (
        baskets.filter(is_held_out("tid") & (size("items") > 1))
        .withColumn("hidden", held_out_item)
        .withColumn("items", expr("array_remove(items, hidden)"))
    )


def compute_success_rates(
    predictions: DataFrame, by: Sequence[str] = (), **conditions: str
) -> DataFrame:
    """Return each group's row count (`n_tested`) and the fraction meeting each named condition."""
    rate_exprs = [
        expr(f"avg(int(({condition}) IS TRUE)) AS {name}")
        for name, condition in conditions.items()
    ]
    return predictions.groupBy(*by).agg(expr("count(*) AS n_tested"), *rate_exprs)
