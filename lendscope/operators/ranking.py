"""Default-rate rankings of industries and states.

One grouped, conditional aggregation (partial aggregation on the map side,
so a hot key never lands whole in one task) followed by a dense rank over
the aggregated rows, which are one per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendscope.functions import cleansing as C
from lendscope.functions.measures import count_loans, mean_amount, pct_rate_or_zero, round2_half_away

MEASURES = [
    "total_loans", "defaulted_loans", "resolved_loans", "default_rate_pct",
    "avg_loan_amount", "total_portfolio_amount", "risk_rank",
]


def risk_ranking(loans: DataFrame, key: str) -> DataFrame:
    """Per ``key``: counts, default rate, mean and total amount, dense risk rank.

    The rank is taken on the unrounded rate (highest first); the rate and the
    two amounts are then rounded to 2 decimals, halves away from zero. Rows
    come in rank order, ties by key.
    """
    status = F.col("status")
    grouped = loans.groupBy(key).agg(
        count_loans(loans).alias("total_loans"),
        count_loans(loans, C.is_default(status)).alias("defaulted_loans"),
        count_loans(loans, C.is_resolved(status)).alias("resolved_loans"),
        mean_amount(loans).alias("_avg"),
        F.sum("loan_amount").alias("_sum"),
    )
    rate = pct_rate_or_zero(F.col("defaulted_loans"), F.col("resolved_loans"))
    ranked = grouped.withColumn("_rate", rate).withColumn(
        "risk_rank", F.dense_rank().over(Window.orderBy(F.desc("_rate")))
    )
    return ranked.select(
        key,
        "total_loans",
        "defaulted_loans",
        "resolved_loans",
        round2_half_away(F.col("_rate")).alias("default_rate_pct"),
        round2_half_away(F.col("_avg")).alias("avg_loan_amount"),
        round2_half_away(F.col("_sum")).alias("total_portfolio_amount"),
        F.col("risk_rank").cast("int").alias("risk_rank"),
    ).orderBy("risk_rank", key)


def industry_risk_ranking(loans: DataFrame) -> DataFrame:
    return risk_ranking(loans, "naics_sector")


def state_risk_ranking(loans: DataFrame) -> DataFrame:
    return risk_ranking(loans, "state")


def both_rankings(loans: DataFrame) -> DataFrame:
    """Both rankings in one long result keyed by (dimension, value)."""
    parts = []
    for key in ("naics_sector", "state"):
        parts.append(
            risk_ranking(loans, key).select(
                F.lit(key).alias("dimension"), F.col(key).alias("value"), *MEASURES
            )
        )
    return parts[0].unionByName(parts[1])
