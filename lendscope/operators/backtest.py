"""What was known of the loans when a year began, and what the credit policy would have been then.

Loans carry ``approved`` and ``closed``, the years of their approval and of their default or repayment.
``closed`` is null for open loans and where the date is unknown; such loans never count as closed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.functions import cleansing as C
from lendscope.functions.measures import pct_rate_or_zero
from lendscope.operators.scorecard import SEGMENT, recommended_action, segment_stats, with_el_threshold
from lendscope.policy import DEFAULT_POLICY, Policy
from lendscope.sources.tables import bounded_rows

#: Calendar years that dates can lie in.
MAX_YEARS = 10_000


def later_years(loans: DataFrame) -> list[int]:
    """The years in which loans were approved, but the first, in ascending order."""
    return sorted(row[0] for row in bounded_rows(loans.select("approved").distinct(), MAX_YEARS, "the list of years"))[1:]


def known_status(year: Column) -> Column:
    """A loan's status as it was known when ``year`` began."""
    return F.when(F.col("closed") < year, F.col("status")).otherwise(C.CURRENT)


def summary(scored: DataFrame) -> DataFrame:
    """Count, amount and expected loss of the loans by segment, status and years: small, whatever the number of loans."""
    return scored.groupBy(*SEGMENT, "status", "approved", "closed").agg(
        F.count("*").alias("loans"), F.sum("loan_amount").alias("loan_amount"), F.sum("expected_loss").alias("expected_loss")
    )


def policy_backtest(loans: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """How each year's loans turned out, by the action that their segment had when the year began.

    ``loans`` is a stored ``summary``. Each year's scorecard comes from the loans of earlier years and what was
    known of them. A segment that it lacks gets 'Maintain'.
    """
    years = F.array(*map(F.lit, later_years(loans))).cast("array<int>")
    earlier = loans.withColumn("year", F.explode(F.filter(years, lambda year: year > F.col("approved"))))
    segments = segment_stats(earlier.withColumn("status", known_status(F.col("year"))), "year")
    action = recommended_action(F.col("observed_default_rate_pct"), F.col("total_expected_loss"), F.col("el_threshold"), policy)
    scorecards = with_el_threshold(segments, policy, by=("year",)).select("year", *SEGMENT, action.alias("action"))

    judged = loans.where(F.array_contains(years, F.col("approved"))).withColumnRenamed("approved", "year").join(
        scorecards, ["year", *SEGMENT], "left"
    )
    resolved, defaulted = C.is_resolved(F.col("status")), C.is_default(F.col("status"))
    sums = judged.groupBy("year", F.coalesce("action", F.lit("Maintain")).alias("action")).agg(
        F.sum("loans").alias("loans"),
        F.sum("loan_amount").alias("loan_amount"),
        F.sum(F.when(resolved, F.col("loans")).otherwise(0)).alias("resolved_loans"),
        F.sum(F.when(defaulted, F.col("loans")).otherwise(0)).alias("defaulted_loans"),
    )
    return sums.withColumn("default_rate_pct", pct_rate_or_zero(F.col("defaulted_loans"), F.col("resolved_loans")))
