"""Association rule measures and threshold predicates, computed from rule counts.

The counts are `num_transactions` (N), `num_lhs` (l), `num_rhs` (r) and `num_both` (f). Measures
are doubles, but thresholds are compared as decimals: 7 of 100 baskets must meet a support of 0.07,
although 0.07 * 100 is above 7 in floating point.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, signum, try_divide

# A proportion between 0 and 1, or the name of a column that holds one.
Proportion = float | Decimal | str


def _proportion_as_decimal(proportion: Proportion) -> str:
    return f"CAST({proportion} AS DECIMAL(19, 18))"


def _count_as_decimal(column: str) -> str:
    return f"CAST({column} AS DECIMAL(15, 0))"


def min_required_count(
    threshold: Proportion, total: str = "num_transactions"
) -> Column:
    """Return the smallest count that is at least `threshold * total`."""
    return expr(
        f"CAST(ceil({_proportion_as_decimal(threshold)} * {_count_as_decimal(total)}) AS BIGINT)"
    )


def meets_threshold(
    count: str, threshold: Proportion, total: str = "num_transactions"
) -> Column:
    """Check whether `count` is at least `threshold * total`."""
    return expr(
        f"{count} >= {_proportion_as_decimal(threshold)} * {_count_as_decimal(total)}"
    )


def exceeds_threshold(count: str, threshold: Proportion, total: str) -> Column:
    """Check whether `count` is greater than `threshold * total`."""
    return expr(
        f"{count} > {_proportion_as_decimal(threshold)} * {_count_as_decimal(total)}"
    )


def cross_difference(a: str, b: str, c: str, d: str) -> Column:
    """Compute a * b - c * d exactly for four count columns."""
    return expr(
        f"{_count_as_decimal(a)} * {_count_as_decimal(b)} - {_count_as_decimal(c)} * {_count_as_decimal(d)}"
    )


def lift_exceeds(min_lift: float) -> Column:
    """Check whether N * f / (l * r) exceeds `min_lift`, which is rounded to six decimal places."""
    return expr(
        f"{_count_as_decimal('num_transactions')} * {_count_as_decimal('num_both')}"
        f" > CAST({min_lift} AS DECIMAL(15, 6)) * {_count_as_decimal('num_lhs')} * {_count_as_decimal('num_rhs')}"
    )


def rule_measures() -> dict[str, Column]:
    """Return support, confidence, lift and conviction, each null on division by zero."""
    confidence = "try_divide(num_both, num_lhs)"
    return {
        "support": expr("num_both / num_transactions"),
        "confidence": expr(confidence),
        "lift": expr(
            "try_divide(double(num_transactions) * num_both, double(num_lhs) * num_rhs)"
        ),
        "conviction": expr(
            f"try_divide(1 - num_rhs / num_transactions, 1 - {confidence})"
        ),
    }


def independence_measures() -> dict[str, Column]:
    """Return independence statistics for a rule's 2 x 2 contingency table.

    These are the expected count, uncorrected chi-square, odds ratio and direction of association.
    """
    determinant = cross_difference(
        "num_transactions", "num_both", "num_lhs", "num_rhs"
    ).cast("double")
    marginal_product = expr(
        "double(num_lhs) * num_rhs * (num_transactions - num_lhs) * (num_transactions - num_rhs)"
    )
    return {
        "expected": expr("double(num_lhs) * num_rhs / num_transactions"),
        "chi_square": try_divide(
            col("num_transactions") * determinant * determinant, marginal_product
        ),
        "odds_ratio": expr(
            "try_divide(double(num_both) * (num_transactions - num_lhs - num_rhs + num_both),"
            " double(num_lhs - num_both) * (num_rhs - num_both))"
        ),
        "direction": signum(determinant).cast("int"),
    }


def percent(count: str, total: str = "num_transactions") -> Column:
    return expr(f"100D * {count} / {total}")
