"""Default-rate rankings and their flat-file exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendscope.operators import ranking as R
from lendscope.plans import sqltext as S
from lendscope.plans.ingest import loans
from lendscope.session import output_path
from lendscope.sources.exports import write_csv_export


def industry_risk_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sectors ranked by observed default rate among closed loans."""
    return R.industry_risk_ranking(loans(spark, data_dir))


def state_risk_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """States ranked by observed default rate among closed loans."""
    return R.state_risk_ranking(loans(spark, data_dir))


def export_rankings(loans_df: DataFrame, out_dir: str) -> DataFrame:
    """Write both rankings as headed flat files (rank order) and return them together."""
    write_csv_export(R.industry_risk_ranking(loans_df), f"{out_dir}/industry_risk_ranking",
                     ["risk_rank", "naics_sector"])
    write_csv_export(R.state_risk_ranking(loans_df), f"{out_dir}/state_risk_ranking",
                     ["risk_rank", "state"])
    return R.both_rankings(loans_df)


def risk_ranking_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The analytics step: both rankings, exported for BI tools."""
    return export_rankings(loans(spark, data_dir), output_path(spark, data_dir, "exports"))


def _ranking_sql(key: str, value_alias: str | None = None, dimension: bool = False) -> str:
    head = f"'{key}' AS dimension, {key} AS value" if dimension else key
    return f"""SELECT {head}, total_loans, defaulted_loans, resolved_loans,
  round(rate * 100) / 100 AS default_rate_pct,
  round(avg_amt * 100) / 100 AS avg_loan_amount,
  round(sum_amt * 100) / 100 AS total_portfolio_amount,
  CAST(dense_rank() OVER (ORDER BY rate DESC) AS INTEGER) AS risk_rank
FROM (
  SELECT {key}, count(*) AS total_loans,
    count(*) FILTER (WHERE status = 'default') AS defaulted_loans,
    count(*) FILTER (WHERE status IN ('default', 'paid-in-full')) AS resolved_loans,
    CASE WHEN count(*) FILTER (WHERE status IN ('default', 'paid-in-full')) > 0
      THEN CAST(count(*) FILTER (WHERE status = 'default') AS DOUBLE) * 100.0
           / count(*) FILTER (WHERE status IN ('default', 'paid-in-full'))
      ELSE 0.0 END AS rate,
    avg(loan_amount) AS avg_amt, sum(loan_amount) AS sum_amt
  FROM loans GROUP BY {key}) g"""


INDUSTRY_RISK_RANKING_SQL = S.with_loans(_ranking_sql("naics_sector") + "\nORDER BY risk_rank, naics_sector")
STATE_RISK_RANKING_SQL = S.with_loans(_ranking_sql("state") + "\nORDER BY risk_rank, state")
RISK_RANKING_EXPORTS_SQL = S.with_loans(
    _ranking_sql("naics_sector", dimension=True) + "\nUNION ALL\n" + _ranking_sql("state", dimension=True)
)
