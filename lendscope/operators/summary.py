"""A summary of the portfolio from which all rankings, KPIs and trends follow.

It has one row per sector, state, approval year and status, with the number of
loans and the sums of their amounts and expected losses. Sums can be added to
and taken from, so new loans and changed statuses update the summary without
the loans that stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.operators import ranking, reports, scorecard
from lendscope.operators.status_refresh import apply_latest, winner_struct

KEYS = ["naics_sector", "state", "year", "status"]
MEASURES = ["loans", "loan_amount", "expected_loss"]


def summarise(scored: DataFrame) -> DataFrame:
    """The summary of loans with their expected loss."""
    rows = scored.withColumns({"year": F.year("approval_date"), "loans": F.lit(1).cast("long")})
    return rows.groupBy(*KEYS).agg(*[F.sum(x).alias(x) for x in MEASURES])


def combined(*summaries: DataFrame) -> DataFrame:
    """The sum of several summaries, of which some may be negative. Rows without loans left are gone."""
    rows = summaries[0]
    for other in summaries[1:]:
        rows = rows.unionByName(other)
    return rows.groupBy(*KEYS).agg(*[F.sum(x).alias(x) for x in MEASURES]).where("loans > 0")


def newest_statuses(*statuses: DataFrame) -> DataFrame:
    """(loan_id, as_of, severity, status) of each loan's winning status among tables of such winners."""
    rows = statuses[0]
    for other in statuses[1:]:
        rows = rows.unionByName(other)
    best = rows.groupBy("loan_id").agg(F.max(winner_struct(F.col("as_of"), F.col("status"))).alias("best"))
    return best.select("loan_id", "best.*")


def moves(scored: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """What changes in the summary of ``scored`` when loans' newest statuses ``before`` become those ``after``.

    Only loans whose newest status has changed are looked up.
    """
    old = before.select("loan_id", F.col("status").alias("old"))
    changed = after.join(old, "loan_id", "left").where(~F.col("status").eqNullSafe(F.col("old"))).select("loan_id", "status", "old")
    changed = changed.withColumnRenamed("status", "new")
    moved = scored.join(changed, "loan_id").withColumn("old", F.coalesce("old", "status")).where("old != new")
    entered, left = (summarise(moved.withColumn("status", F.col(x))) for x in ("new", "old"))
    return entered.unionByName(left.withColumns({x: -F.col(x) for x in MEASURES}))


def with_statuses(scored: DataFrame, newest: DataFrame) -> DataFrame:
    """Loans with the newest status known of them, also if it came before the loan."""
    return apply_latest(scored, newest)


def reports_of(summary: DataFrame, sector_names: DataFrame) -> dict[str, DataFrame]:
    """Every report that needs no single loans, from the summary alone."""
    return {
        "industry_risk_ranking": ranking.industry_risk_ranking(summary),
        "state_risk_ranking": ranking.state_risk_ranking(summary),
        "portfolio_kpis": reports.portfolio_kpis(summary),
        "industry_exposure": reports.industry_exposure(summary, sector_names),
        "yearly_trend": reports.yearly_trend(summary),
        "top_el_states": reports.top_el_states(summary),
        "expected_loss_summary": scorecard.expected_loss_summary(summary),
        "segment_scorecard": scorecard.segment_scorecard(summary),
    }
