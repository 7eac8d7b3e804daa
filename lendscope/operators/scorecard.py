"""Segment scorecard: expected loss and credit policy per sector x state.

The segment aggregation is one partial-plus-final hash aggregation over the
scored loans. The loss-concentration threshold is an exact, interpolated
quantile over the segment rows (one row per segment, never per loan), taken
in a window over the same evaluated sums the policy compares it with, so a
segment whose loss equals the threshold is flagged reliably.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendscope.functions import cleansing as C
from lendscope.functions.measures import (
    count_loans,
    pct_rate_or_null,
    pct_rate_or_zero,
    round2_half_even,
)
from lendscope.policy import DEFAULT_POLICY, Policy

SEGMENT = ["naics_sector", "state"]
SEGMENT_COLUMNS = [
    "naics_sector", "state", "total_loans", "total_portfolio_amount",
    "total_expected_loss", "defaulted_loans", "resolved_loans",
    "observed_default_rate_pct", "avg_loan_size", "expected_loss_ratio_pct",
]
SCORECARD_COLUMNS = SEGMENT_COLUMNS + ["recommended_action"]
ROUNDED = [
    "observed_default_rate_pct", "expected_loss_ratio_pct",
    "total_portfolio_amount", "total_expected_loss", "avg_loan_size",
]


def require_pd(scored: DataFrame) -> None:
    if "predicted_pd" not in scored.columns:
        raise ValueError("scored loans lack predicted_pd: score the loans with a model first")


def require_losses(scored: DataFrame) -> None:
    if "expected_loss" not in scored.columns:
        raise ValueError("loans lack expected_loss: score them with a model first")


def loan_expected_loss(scored: DataFrame) -> DataFrame:
    """Expected loss per loan at 100% loss given default."""
    require_pd(scored)
    return scored.withColumn("expected_loss", F.col("predicted_pd") * F.col("loan_amount"))


def segment_stats(scored: DataFrame, *by: str) -> DataFrame:
    """Unrounded counts, exposure, expected loss and rates per segment, for each value of the columns ``by``."""
    require_losses(scored)
    status = F.col("status")
    g = scored.groupBy(*by, *SEGMENT).agg(
        count_loans(scored).alias("total_loans"),
        F.sum("loan_amount").alias("total_portfolio_amount"),
        F.sum("expected_loss").alias("total_expected_loss"),
        count_loans(scored, C.is_default(status)).alias("defaulted_loans"),
        count_loans(scored, C.is_resolved(status)).alias("resolved_loans"),
    )
    return g.select(
        *by,
        *SEGMENT,
        "total_loans",
        "total_portfolio_amount",
        "total_expected_loss",
        "defaulted_loans",
        "resolved_loans",
        pct_rate_or_zero(F.col("defaulted_loans"), F.col("resolved_loans")).alias(
            "observed_default_rate_pct"
        ),
        (F.col("total_portfolio_amount") / F.col("total_loans")).alias("avg_loan_size"),
        pct_rate_or_null(F.col("total_expected_loss"), F.col("total_portfolio_amount")).alias(
            "expected_loss_ratio_pct"
        ),
    )


def with_el_threshold(segments: DataFrame, policy: Policy = DEFAULT_POLICY, by: tuple[str, ...] = ()) -> DataFrame:
    """Segments with ``segment_count`` and ``el_threshold`` attached to every row, for each value of the columns ``by``."""
    everything = Window.partitionBy(*by)
    n = F.count(F.lit(1)).over(everything)
    q = F.percentile(F.col("total_expected_loss"), F.lit(policy.el_quantile)).over(everything)
    return segments.withColumn("segment_count", n).withColumn(
        "el_threshold",
        F.when(n <= policy.min_segments_for_quantile, F.lit(policy.el_threshold_without_quantile))
        .otherwise(q.cast("double")),
    )


def el_concentration_threshold(segments: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """One row: number of segments and the loss-concentration threshold."""
    q = F.percentile(F.col("total_expected_loss"), F.lit(policy.el_quantile))
    n = F.count(F.lit(1))
    return segments.agg(n.alias("segment_count"), q.alias("_q")).select(
        "segment_count",
        F.when(
            F.col("segment_count") <= policy.min_segments_for_quantile,
            F.lit(policy.el_threshold_without_quantile),
        )
        .otherwise(F.col("_q").cast("double"))
        .alias("el_threshold"),
    )


def recommended_action(rate, el, threshold, policy: Policy = DEFAULT_POLICY):
    """Tighten on a high rate or a loss concentration, Grow on a low rate, else Maintain."""
    return (
        F.when((rate > policy.tighten_rate_pct) | (el >= threshold), F.lit("Tighten"))
        .when(rate < policy.grow_rate_pct, F.lit("Grow"))
        .otherwise(F.lit("Maintain"))
    )


def segment_scorecard(scored: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Segments with a policy action decided on unrounded values, then rounded."""
    seg = with_el_threshold(segment_stats(scored), policy)
    seg = seg.withColumn(
        "recommended_action",
        recommended_action(
            F.col("observed_default_rate_pct"),
            F.col("total_expected_loss"),
            F.col("el_threshold"),
            policy,
        ),
    )
    return seg.select(
        *[round2_half_even(F.col(c)).alias(c) if c in ROUNDED else F.col(c) for c in SCORECARD_COLUMNS]
    )


def expected_loss_summary(scored: DataFrame) -> DataFrame:
    """Per sector: loans, exposure, expected loss and loss ratio, rounded half to even."""
    require_losses(scored)
    g = scored.groupBy("naics_sector").agg(
        count_loans(scored).alias("total_loans"),
        F.sum("loan_amount").alias("exposure"),
        F.sum("expected_loss").alias("el"),
    )
    return g.select(
        "naics_sector",
        "total_loans",
        round2_half_even(F.col("exposure")).alias("total_portfolio_amount"),
        round2_half_even(F.col("el")).alias("total_expected_loss"),
        round2_half_even(pct_rate_or_null(F.col("el"), F.col("exposure"))).alias(
            "expected_loss_ratio_pct"
        ),
    )
