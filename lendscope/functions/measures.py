"""Rounding, rate and counting expressions shared by the reports.

Two rounding rules are in use: risk rankings round halves away from zero,
scorecard and loss summaries round halves to even. Both act on the value
times 100, so that they agree with SQL engines that scale before rounding.
Rates are computed in double precision, multiplying before dividing, so
equal ratios compare equal exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def round2_half_away(c: Column) -> Column:
    return F.round(c * 100.0, 0) / 100.0


def round2_half_even(c: Column) -> Column:
    return F.rint(c * 100.0) / 100.0


def pct_rate_or_zero(numerator: Column, denominator: Column) -> Column:
    """100 x numerator / denominator, 0.0 when the denominator is 0."""
    return F.when(denominator > 0, numerator.cast("double") * 100.0 / denominator).otherwise(
        F.lit(0.0)
    )


def pct_rate_or_null(numerator: Column, denominator: Column) -> Column:
    """100 x numerator / denominator, null when the denominator is 0 or null."""
    return F.when(denominator != 0, numerator.cast("double") * 100.0 / denominator)


def count_loans(df: DataFrame, where: Column | None = None) -> Column:
    """The number of loans, all or those of ``where``, in a table of loans or in a summary with a count ``loans``."""
    if "loans" not in df.columns:
        return F.count(F.lit(1)) if where is None else F.count_if(where)
    return F.coalesce(F.sum("loans" if where is None else F.when(where, F.col("loans"))), F.lit(0))


def mean_amount(df: DataFrame) -> Column:
    """The mean loan amount in a table of loans or in a summary, whose amounts are sums."""
    return F.avg("loan_amount") if "loans" not in df.columns else F.sum("loan_amount") / count_loans(df)
