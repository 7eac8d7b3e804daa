"""Underwriting jobs over the application feed.

The scorecard and the published model are fixed lookups: the model travels
in the scoring expression, the scorecard and known-value sets are
checkpointed and broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.functions.scoring import ModelParams, score_loans
from lendscope.operators import model as M
from lendscope.operators import scorecard as SC
from lendscope.operators import underwriting as U
from lendscope.plans import sqltext as S
from lendscope.plans.ingest import loans
from lendscope.plans.modeling import labelled
from lendscope.plans.reporting import scored_scorecard
from lendscope.plans.scoring import SCORED_TABLE, published_model
from lendscope.session import output_path
from lendscope.sources.tables import read_table, replace_table

APPLICATIONS = "loan_applications"


def applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct applications of the feed (re-sent copies dropped)."""
    return U.distinct_applications(read_table(spark, data_dir, APPLICATIONS))


def underwritten(spark: SparkSession, data_dir: str) -> DataFrame:
    """All underwriting fields for every distinct application."""
    states, sectors = U.known_values(loans(spark, data_dir))
    return U.underwrite(
        applications(spark, data_dir), states, sectors,
        scored_scorecard(spark, data_dir), published_model(spark, data_dir),
    )


def validate_applications(spark, data_dir):
    """Each distinct application with the form rules it breaks and whether it is valid."""
    states, sectors = U.known_values(loans(spark, data_dir))
    return U.with_violations(applications(spark, data_dir), states, sectors).select(
        "application_id", "violations", "valid"
    )


def score_applications(spark, data_dir):
    """Each distinct application's published-model PD and expected loss."""
    return U.with_scores(applications(spark, data_dir), published_model(spark, data_dir)).select(
        "application_id", "predicted_pd", "expected_loss"
    )


def segment_lookup(spark, data_dir):
    """Each distinct application's segment default rate and policy action."""
    scored = U.with_scores(applications(spark, data_dir), published_model(spark, data_dir))
    return U.with_segment(scored, scored_scorecard(spark, data_dir)).select(
        "application_id", "matched", "segment_default_rate_pct", "segment_action"
    )


def underwriting_decision(spark, data_dir):
    """Grow, Maintain or Tighten per distinct application."""
    scored = U.with_scores(applications(spark, data_dir), published_model(spark, data_dir))
    seg = U.with_segment(scored, scored_scorecard(spark, data_dir))
    return U.with_decision(seg).select("application_id", "decision")


def reason_codes(spark, data_dir):
    """The ordered risk drivers of each distinct application, one row per reason."""
    return U.reason_codes_long(applications(spark, data_dir), published_model(spark, data_dir))


DECISIONS_TABLE = "application_decisions"
REJECTS_TABLE = "rejected_applications"
LOSSES_TABLE = "expected_loss_summary"


def write_decisions(uw: DataFrame, out_dir: str) -> DataFrame:
    """Store the decisions and, separately, invalid applications with their violations."""
    table = replace_table(U.decisions(uw), f"{out_dir}/{DECISIONS_TABLE}")
    replace_table(
        table.where(~F.col("valid")).select("application_id", "violations"),
        f"{out_dir}/{REJECTS_TABLE}",
    )
    return table


def batch_underwriting(spark, data_dir):
    """Validate, score, look up, decide and explain every distinct application."""
    return write_decisions(underwritten(spark, data_dir), output_path(spark, data_dir, "underwriting"))


def underwrite_calibrated(apps: DataFrame, loans_df: DataFrame, params: ModelParams, out_dir: str) -> DataFrame:
    """Decide on applications with PDs brought down to the default rate of the closed loans.

    Writes the scored loans, the expected losses per sector and the decisions to ``out_dir``, and returns the decisions.
    """
    scored = score_loans(loans_df, params)
    factor = M.calibration_factor(M.outcomes_by_pd(labelled(scored)))
    calibrated_pd = M.calibrated(F.col("predicted_pd"), factor).alias("calibrated_pd")
    table = replace_table(
        scored.select("*", calibrated_pd).withColumn("calibrated_expected_loss", F.col("calibrated_pd") * F.col("loan_amount")),
        f"{out_dir}/{SCORED_TABLE}",
    )
    calibrated_losses = table.withColumn("expected_loss", F.col("calibrated_expected_loss"))
    replace_table(SC.expected_loss_summary(calibrated_losses), f"{out_dir}/{LOSSES_TABLE}")
    judged = U.with_decision(U.with_segment(U.with_scores(apps, params), SC.segment_scorecard(table))).select("*", calibrated_pd)
    decisions = judged.select(
        "application_id", "predicted_pd", "calibrated_pd", "segment_action", "decision",
        U.decision(F.col("calibrated_pd"), F.col("segment_action")).alias("calibrated_decision"),
    )
    return replace_table(decisions, f"{out_dir}/{DECISIONS_TABLE}")


def calibrated_underwriting_run(spark, data_dir):
    """Decide on every distinct application with PDs that match observed defaults, beside the published ones."""
    out = output_path(spark, data_dir, "calibrated_underwriting")
    return underwrite_calibrated(applications(spark, data_dir), loans(spark, data_dir), published_model(spark, data_dir), out)


def decision_mix(spark, data_dir):
    """Applications, dollars and expected loss per decision, and how many lacked a segment."""
    return U.decision_mix(underwritten(spark, data_dir))


_APP_PD = S.pd_sql("a.loan_amount", "a.term_months", "a.naics_sector", "a.state")
_SECTOR_COEF = "COALESCE((SELECT coefficient FROM risk_model WHERE feature = 'naics_sector_' || a.naics_sector), 0.0)"
_STATE_COEF = "COALESCE((SELECT coefficient FROM risk_model WHERE feature = 'state_' || a.state), 0.0)"

_UNDERWRITTEN = f"""apps AS (
  SELECT * FROM loan_applications
  QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY received_at) = 1),
checked AS (
  SELECT a.*,
    list_filter([
      CASE WHEN a.loan_amount IS NULL OR a.loan_amount < 5000 OR a.loan_amount > 5000000 THEN 'amount_range' END,
      CASE WHEN a.term_months IS NULL OR a.term_months < 12 OR a.term_months > 360 OR a.term_months % 12 <> 0
           THEN 'term_grid' END,
      CASE WHEN a.state IS NULL OR a.state NOT IN (SELECT state FROM loans) THEN 'state_unknown' END,
      CASE WHEN a.naics_sector IS NULL OR a.naics_sector = 'Unknown'
             OR a.naics_sector NOT IN (SELECT naics_sector FROM loans) THEN 'sector_unknown' END
    ], lambda x: x IS NOT NULL) AS violations,
    CASE WHEN a.loan_amount IS NULL OR a.term_months IS NULL THEN NULL ELSE {_APP_PD} END AS predicted_pd,
    list_filter([
      struct_pack(factor := 'industry', direction := CASE WHEN {_SECTOR_COEF} > 0.3 THEN 'raises'
                  WHEN {_SECTOR_COEF} < -0.3 THEN 'lowers' ELSE 'neutral' END),
      CASE WHEN a.term_months <= 60 THEN struct_pack(factor := 'term', direction := 'raises')
           WHEN a.term_months >= 240 THEN struct_pack(factor := 'term', direction := 'lowers') END,
      CASE WHEN a.loan_amount < 100000 THEN struct_pack(factor := 'amount', direction := 'raises')
           WHEN a.loan_amount > 1000000 THEN struct_pack(factor := 'amount', direction := 'lowers') END,
      CASE WHEN a.state IS NOT NULL AND {_STATE_COEF} > 0.15 THEN struct_pack(factor := 'state', direction := 'raises')
           WHEN a.state IS NOT NULL AND {_STATE_COEF} < -0.15 THEN struct_pack(factor := 'state', direction := 'lowers')
      END
    ], lambda x: x IS NOT NULL) AS reasons
  FROM apps a),
looked AS (
  SELECT c.*, len(c.violations) = 0 AS valid, c.predicted_pd * c.loan_amount AS expected_loss,
    s.state IS NOT NULL AS matched,
    CASE WHEN s.state IS NOT NULL THEN s.observed_default_rate_pct ELSE c.predicted_pd * 100 END
      AS segment_default_rate_pct,
    COALESCE(s.recommended_action, 'Maintain') AS segment_action
  FROM checked c LEFT JOIN scorecard s ON s.state = c.state AND s.naics_sector = c.naics_sector),
decided AS (
  SELECT *, CASE WHEN predicted_pd IS NULL THEN NULL
    WHEN predicted_pd * 100 > 13 OR segment_action = 'Tighten' THEN 'Tighten'
    WHEN predicted_pd * 100 < 6 AND segment_action = 'Grow' THEN 'Grow' ELSE 'Maintain' END AS decision
  FROM looked)"""


def _uw_sql(body: str) -> str:
    return S.with_scorecard(f", {_UNDERWRITTEN}\n{body}")


VALIDATE_APPLICATIONS_SQL = _uw_sql("SELECT application_id, violations, valid FROM decided")
SCORE_APPLICATIONS_SQL = _uw_sql("SELECT application_id, predicted_pd, expected_loss FROM decided")
SEGMENT_LOOKUP_SQL = _uw_sql(
    "SELECT application_id, matched, segment_default_rate_pct, segment_action FROM decided"
)
UNDERWRITING_DECISION_SQL = _uw_sql("SELECT application_id, decision FROM decided")
REASON_CODES_SQL = _uw_sql(
    """SELECT application_id, CAST(generate_subscripts(reasons, 1) AS INTEGER) AS position,
  unnest(reasons).factor AS factor, unnest(reasons).direction AS direction FROM decided"""
)
BATCH_UNDERWRITING_SQL = _uw_sql(
    """SELECT application_id, valid, violations,
  CASE WHEN valid THEN predicted_pd END AS predicted_pd,
  CASE WHEN valid THEN expected_loss END AS expected_loss,
  CASE WHEN valid THEN segment_default_rate_pct END AS segment_default_rate_pct,
  CASE WHEN valid THEN segment_action END AS segment_action,
  CASE WHEN valid THEN decision END AS decision,
  CASE WHEN valid THEN reasons ELSE [] END AS reasons
FROM decided"""
)
DECISION_MIX_SQL = _uw_sql(
    """SELECT decision, count(*) AS applications, count(*) FILTER (WHERE NOT matched) AS unmatched,
  sum(loan_amount) AS requested_amount, sum(expected_loss) AS expected_loss
FROM decided WHERE valid GROUP BY decision"""
)
