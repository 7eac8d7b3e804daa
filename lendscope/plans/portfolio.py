"""Jobs that answer questions about the whole portfolio."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.functions import cleansing as C
from lendscope.functions.scoring import score_loans
from lendscope.functions.text import parse_decimal, strip
from lendscope.operators import ingest as I
from lendscope.operators import portfolio as P
from lendscope.operators import status_refresh as SR
from lendscope.plans import sqltext as S
from lendscope.plans.backtest import CLOSING_DATES, closing_date
from lendscope.plans.ingest import loans
from lendscope.plans.scoring import published_model, scored_loans
from lendscope.plans.status import MESSAGES, RANKED_MESSAGES_SQL
from lendscope.session import output_path
from lendscope.sources.extract import scan_extract
from lendscope.sources.tables import read_table, replace_table

#: The day whose state the extract shows.
SNAPSHOT = "2026-06-30"

#: The lender of loans whose bank isn't named.
NO_LENDER = "UNKNOWN"


def segment_concentration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much exposure and expected loss the top segments hold, and how many carry half of the loss."""
    return P.concentration(scored_loans(spark, data_dir))


SEGMENT_CONCENTRATION_REPORT_SQL = S.with_scorecard(
    """, ranked AS (SELECT c.*, row_number() OVER w AS k, sum(c.total_portfolio_amount) OVER w AS top_amount,
    sum(c.total_expected_loss) OVER w AS top_loss, s.total_expected_loss AS exact_loss
  FROM scorecard c JOIN segments s ON s.naics_sector = c.naics_sector AND s.state = c.state
  WINDOW w AS (ORDER BY c.total_expected_loss DESC, c.naics_sector, c.state ROWS UNBOUNDED PRECEDING)),
totals AS (SELECT sum(total_portfolio_amount) AS amount, sum(total_expected_loss) AS loss,
    CASE WHEN count(*) <= 10 THEN 1e9 ELSE quantile_cont(exact_loss, 0.9) END AS threshold FROM ranked)
SELECT CAST(k AS INTEGER) AS loss_rank, naics_sector, state, total_portfolio_amount, total_expected_loss,
  100 * total_portfolio_amount / nullif(amount, 0) AS exposure_share_pct,
  100 * total_expected_loss / nullif(loss, 0) AS loss_share_pct,
  100 * top_amount / nullif(amount, 0) AS cumulative_exposure_share_pct,
  100 * top_loss / nullif(loss, 0) AS cumulative_loss_share_pct,
  exact_loss >= threshold AS concentrated,
  CAST(min(CASE WHEN loss > 0 AND 2 * top_loss >= loss THEN k END) OVER () AS INTEGER) AS half_loss_segments
FROM ranked, totals"""
)


def applicant_history_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each application with the loans that its business name and state already have."""
    history = replace_table(P.business_history(loans(spark, data_dir)), output_path(spark, data_dir, "business_history"))
    return P.applicant_history(read_table(spark, data_dir, "loan_applications"), history)


def _name_sql(column: str) -> str:
    return f"upper(regexp_replace({S.strip(column)}, '{S.WHITE_SPACE}+', ' ', 'g'))"


APPLICANT_HISTORY_CHECK_SQL = S.with_loans(
    f""", named AS (SELECT *, {_name_sql('borr_name')} AS name FROM loans WHERE state <> 'Unknown'),
applicants AS (SELECT application_id, any_value({_name_sql('borrower_name')}) AS name, any_value(state) AS state
  FROM loan_applications GROUP BY application_id)
SELECT a.application_id, count(n.name) AS prior_loans, count(*) FILTER (WHERE n.status = 'current') AS open_loans,
  COALESCE(sum(n.loan_amount) FILTER (WHERE n.status = 'current'), 0.0) AS open_amount,
  count(*) FILTER (WHERE n.status = 'default') AS defaulted_loans
FROM applicants a LEFT JOIN named n ON n.name = a.name AND n.state = a.state AND a.name NOT IN ('', 'UNKNOWN BORROWER')
GROUP BY a.application_id"""
)


def _ended_loans(spark: SparkSession, data_dir: str, snapshot: str) -> DataFrame:
    """The loans with ``ended``, the day they closed or, if open, the ``snapshot`` day."""
    last = F.lit(snapshot).cast("date")
    still_open = C.clean_status(F.col("LoanStatus")) == C.CURRENT
    ended = F.when(still_open, last).otherwise(closing_date())
    lines = I.standardize_loans(scan_extract(spark, data_dir, *CLOSING_DATES), ended.alias("ended"))
    return lines.where(F.col("ended") <= last)


def default_timing_curves(spark: SparkSession, data_dir: str, snapshot: str = SNAPSHOT) -> DataFrame:
    """Cumulative default share by months since approval, per sector, as of the extract's ``snapshot`` day."""
    return P.default_timing(_ended_loans(spark, data_dir, snapshot))


DEFAULT_TIMING_CURVES_SQL = f"""WITH lines AS (
  SELECT {S.sector('NaicsCode')} AS naics_sector, {S.date('ApprovalDate')} AS approved, {S.status('LoanStatus')} AS status,
    {S.date('ChargeOffDate')} AS charged_off, {S.date('PaidInFullDate')} AS paid
  FROM (SELECT {', '.join(f'{S.nulled(c)} AS {c}' for c in ('NaicsCode', 'ApprovalDate', 'LoanStatus', 'ChargeOffDate', 'PaidInFullDate'))}
        FROM loan_extract) scan),
ends AS (SELECT *, CASE status WHEN 'default' THEN charged_off WHEN 'paid-in-full' THEN paid ELSE DATE '{SNAPSHOT}' END AS ended FROM lines),
ages AS (SELECT naics_sector, status, 12 * (year(ended) - year(approved)) + month(ended) - month(approved) AS age
  FROM ends WHERE ended >= approved AND ended <= DATE '{SNAPSHOT}'),
grid AS (SELECT naics_sector, unnest(range(0, max(age) + 1)) AS month FROM ages GROUP BY naics_sector),
counts AS (SELECT g.naics_sector, g.month, count(*) AS at_risk, count(*) FILTER (WHERE a.age = g.month AND a.status = 'default') AS defaults
  FROM grid g JOIN ages a ON a.naics_sector = g.naics_sector AND a.age >= g.month GROUP BY ALL)
SELECT naics_sector, CAST(month AS INTEGER) AS month, at_risk, defaults,
  100 * (1 - product(1 - defaults / at_risk) OVER (PARTITION BY naics_sector ORDER BY month)) AS cumulative_default_pct
FROM counts"""


def _loans_with_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loans with ``charged_off``, the amount lost."""
    charged_off = parse_decimal(strip(F.translate("GrossChargeOffAmount", "$,", "")))
    return I.standardize_loans(scan_extract(spark, data_dir, "GrossChargeOffAmount"), charged_off.alias("charged_off"))


def severity_adjusted_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which segments' policy changes when losses given default are those charged off so far."""
    return P.severity_adjusted(score_loans(_loans_with_losses(spark, data_dir), published_model(spark, data_dir)))


_LOST_SQL = f"""lost AS (SELECT {S.sector('NaicsCode')} AS naics_sector, {S.amount('GrossApproval')} AS lent,
    {S.decimal(S.strip("replace(replace(GrossChargeOffAmount, '$', ''), ',', '')"))} AS lost
  FROM (SELECT {', '.join(f'{S.nulled(c)} AS {c}' for c in ('NaicsCode', 'GrossApproval', 'ApprovalDate', 'LoanStatus', 'GrossChargeOffAmount'))}
        FROM loan_extract) scan
  WHERE {S.date('ApprovalDate')} IS NOT NULL AND {S.status('LoanStatus')} = 'default')"""

SEVERITY_ADJUSTED_SCORECARD_SQL = S.with_scorecard(
    f""", {_LOST_SQL},
ratios AS (SELECT naics_sector, sum(lost) / sum(lent) AS ratio FROM lost WHERE lent > 0 AND lost IS NOT NULL GROUP BY naics_sector),
adjusted AS (SELECT s.*, c.recommended_action, greatest(0.0, least(1.0, COALESCE(ratio,
    (SELECT sum(lost) / sum(lent) FROM lost WHERE lent > 0 AND lost IS NOT NULL), 1.0))) AS severity
  FROM segments s JOIN scorecard c ON c.naics_sector = s.naics_sector AND c.state = s.state
  LEFT JOIN ratios r ON r.naics_sector = s.naics_sector),
judged AS (SELECT *, severity * total_expected_loss AS loss,
    CASE WHEN count(*) OVER () <= 10 THEN 1e9 ELSE quantile_cont(severity * total_expected_loss, 0.9) OVER () END AS threshold FROM adjusted)
SELECT naics_sector, state, severity AS loss_severity, total_expected_loss, loss AS adjusted_expected_loss, recommended_action,
  CASE WHEN observed_default_rate_pct > 13 OR loss >= threshold THEN 'Tighten'
       WHEN observed_default_rate_pct < 6 THEN 'Grow' ELSE 'Maintain' END AS adjusted_action
FROM judged"""
)


def open_loan_loss_forecast(spark: SparkSession, data_dir: str, snapshot: str = SNAPSHOT) -> DataFrame:
    """Defaults and losses to expect among open loans in each of the twelve months after ``snapshot``, per sector."""
    severities = P.loss_severities(_loans_with_losses(spark, data_dir))
    return P.loss_forecast(_ended_loans(spark, data_dir, snapshot), severities)


OPEN_LOAN_LOSS_FORECAST_SQL = f"""WITH {_LOST_SQL},
lines AS (SELECT {S.sector('NaicsCode')} AS naics_sector, {S.amount('GrossApproval')} AS amount, {S.date('ApprovalDate')} AS approved,
    {S.status('LoanStatus')} AS status, {S.date('ChargeOffDate')} AS charged_off, {S.date('PaidInFullDate')} AS paid
  FROM (SELECT {', '.join(f'{S.nulled(c)} AS {c}' for c in ('NaicsCode', 'GrossApproval', 'ApprovalDate', 'LoanStatus', 'ChargeOffDate', 'PaidInFullDate'))}
        FROM loan_extract) scan),
ends AS (SELECT *, CASE status WHEN 'default' THEN charged_off WHEN 'paid-in-full' THEN paid ELSE DATE '{SNAPSHOT}' END AS ended FROM lines),
ages AS (SELECT naics_sector, status, amount, 12 * (year(ended) - year(approved)) + month(ended) - month(approved) AS age
  FROM ends WHERE ended >= approved AND ended <= DATE '{SNAPSHOT}'),
opened AS (SELECT naics_sector, age, count(*) AS n, sum(amount) AS amount FROM ages WHERE status = 'current' GROUP BY ALL),
closing AS (SELECT a.naics_sector, a.age, count(*) AS closed, count(*) FILTER (WHERE status = 'default') AS defaults,
    (SELECT count(*) FROM ages b WHERE b.naics_sector = a.naics_sector AND b.age >= a.age) AS at_risk
  FROM ages a WHERE status <> 'current' GROUP BY ALL),
chances AS (SELECT o.naics_sector, o.n, o.amount, ahead, COALESCE(
    (SELECT defaults / at_risk FROM closing c WHERE c.naics_sector = o.naics_sector AND c.age = o.age + ahead), 0.0) * COALESCE(
    (SELECT product(1 - closed / at_risk) FROM closing c WHERE c.naics_sector = o.naics_sector AND c.age > o.age AND c.age < o.age + ahead), 1.0) AS chance
  FROM opened o, range(1, 13) r(ahead)),
severities AS (SELECT DISTINCT l.naics_sector, greatest(0.0, least(1.0, COALESCE(
    (SELECT sum(lost) / sum(lent) FROM lost x WHERE x.naics_sector = l.naics_sector AND lent > 0 AND lost IS NOT NULL),
    (SELECT sum(lost) / sum(lent) FROM lost WHERE lent > 0 AND lost IS NOT NULL), 1.0))) AS severity
  FROM (SELECT DISTINCT naics_sector FROM opened) l)
SELECT naics_sector, CAST(ahead AS INTEGER) AS months_ahead, CAST(sum(n) AS BIGINT) AS open_loans, sum(n * chance) AS expected_defaults,
  sum(amount * chance) AS expected_default_amount, sum(amount * chance) * any_value(severity) AS expected_loss
FROM chances JOIN severities USING (naics_sector) GROUP BY naics_sector, ahead"""


def lender_performance_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which lenders' loans default more often than their mix of industries and states explains."""
    name = P.plain_name(F.col("BankName"))
    lender = F.when(name != "", name).otherwise(NO_LENDER)
    lines = I.standardize_loans(scan_extract(spark, data_dir, "BankName"), lender.alias("lender"))
    resolved = lines.where(C.is_resolved(F.col("status"))).groupBy("naics_sector", "state", "lender").agg(
        F.count("*").alias("loans"), F.count_if(C.is_default(F.col("status"))).alias("defaults")
    )
    return P.lender_performance(replace_table(resolved, output_path(spark, data_dir, "lender_performance")))


LENDER_PERFORMANCE_REVIEW_SQL = f"""WITH lines AS (
  SELECT {S.sector('NaicsCode')} AS naics_sector, {S.state('BorrState')} AS state, {_name_sql('BankName')} AS name,
    CASE {S.status('LoanStatus')} WHEN 'default' THEN 1 WHEN 'paid-in-full' THEN 0 END AS defaulted
  FROM (SELECT {', '.join(f'{S.nulled(c)} AS {c}' for c in ('NaicsCode', 'BorrState', 'BankName', 'LoanStatus', 'ApprovalDate'))}
        FROM loan_extract) scan
  WHERE {S.date('ApprovalDate')} IS NOT NULL),
rated AS (SELECT *, avg(defaulted) OVER (PARTITION BY naics_sector, state) AS rate FROM lines WHERE defaulted IS NOT NULL)
SELECT COALESCE(nullif(name, ''), '{NO_LENDER}') AS lender, count(*) AS resolved_loans, CAST(sum(defaulted) AS BIGINT) AS defaulted_loans,
  100 * avg(defaulted) AS default_rate_pct, sum(rate) AS expected_defaults, sum(defaulted) / nullif(sum(rate), 0) AS default_ratio
FROM rated GROUP BY 1"""


def model_outcome_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the published model's PDs compare with what became of loans that were open at the snapshot."""
    out = output_path(spark, data_dir, "outcome_backtest")
    latest = replace_table(SR.latest_status(read_table(spark, data_dir, MESSAGES)), f"{out}/latest_status")
    closed = latest.where(C.is_resolved(F.col("status"))).select("loan_id", F.col("status").alias("outcome"))
    tested = scored_loans(spark, data_dir).where(F.col("status") == C.CURRENT).join(closed, "loan_id")
    by_pd = tested.groupBy("predicted_pd").agg(
        F.count(F.lit(1)).alias("loans"), F.count_if(C.is_default(F.col("outcome"))).alias("defaults")
    )
    dealt = by_pd.repartitionByRange("predicted_pd").withColumn("part", F.spark_partition_id())
    return P.outcome_bands(replace_table(dealt, f"{out}/outcomes"))


MODEL_OUTCOME_BACKTEST_SQL = S.with_scored(
    f""", {RANKED_MESSAGES_SQL},
tested AS (SELECT s.predicted_pd AS pd, r.status = 'default' AS defaulted,
    count(*) OVER (ORDER BY s.predicted_pd) AS r, count(*) OVER () AS n
  FROM scored s JOIN ranked r ON r.loan_id = s.loan_id AND r.rn = 1
  WHERE s.status = 'current' AND r.status IN ('default', 'paid-in-full')),
bands AS (SELECT CAST((10 * r + n - 1) // n AS INTEGER) AS band, count(*) AS loans, sum(pd) AS expected_defaults,
    count(*) FILTER (WHERE defaulted) AS actual_defaults
  FROM tested GROUP BY band)
SELECT *, 100 * expected_defaults / loans AS mean_pd_pct, 100 * actual_defaults / loans AS default_rate_pct,
  100 * sum(actual_defaults) OVER (ORDER BY band DESC) / nullif(sum(actual_defaults) OVER (), 0) AS captured_defaults_pct
FROM bands"""
)
