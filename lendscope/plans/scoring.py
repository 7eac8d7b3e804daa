"""Jobs that score loans with the published model and build the scorecard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.functions.scoring import ModelParams, score_loans
from lendscope.operators import scorecard as SC
from lendscope.plans import sqltext as S
from lendscope.plans.ingest import LOANS_TABLE, loans
from lendscope.session import output_path
from lendscope.sources.exports import write_csv_export
from lendscope.sources.tables import read_table, replace_table

MODEL_TABLE = "risk_model"


def published_model(spark: SparkSession, data_dir: str) -> ModelParams:
    """The published default model; missing or empty is an error."""
    return ModelParams.from_frame(read_table(spark, data_dir, MODEL_TABLE))


def scored_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans with the published model's PD and expected loss (lazy)."""
    return score_loans(loans(spark, data_dir), published_model(spark, data_dir))


def scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The segment scorecard under the published model (lazy)."""
    return SC.segment_scorecard(scored_loans(spark, data_dir))


def loan_expected_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each loan's published-model PD and expected loss at 100% loss given default."""
    return scored_loans(spark, data_dir).select("loan_id", "loan_amount", "predicted_pd", "expected_loss")


LOAN_EXPECTED_LOSS_SQL = S.with_scored("SELECT loan_id, loan_amount, predicted_pd, expected_loss FROM scored")


def segment_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unrounded counts, exposure, expected loss and rates per sector x state segment."""
    return SC.segment_stats(scored_loans(spark, data_dir))


SEGMENT_STATS_SQL = S.with_scored(f", segments AS ({S.SEGMENT_STATS_SQL_BODY})\nSELECT * FROM segments")


def el_concentration_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of segments and the expected-loss level marking a loss concentration."""
    return SC.el_concentration_threshold(SC.segment_stats(scored_loans(spark, data_dir)))


EL_CONCENTRATION_THRESHOLD_SQL = S.with_scored(
    f", segments AS ({S.SEGMENT_STATS_SQL_BODY})\n"
    "SELECT count(*) AS segment_count, CASE WHEN count(*) <= 10 THEN 1e9 "
    "ELSE quantile_cont(total_expected_loss, 0.9) END AS el_threshold FROM segments"
)


def segment_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grow / Maintain / Tighten policy per segment with its rounded measures."""
    return scorecard(spark, data_dir)


SEGMENT_SCORECARD_SQL = S.with_scorecard("SELECT * FROM scorecard")


def expected_loss_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exposure and expected loss per sector, rounded, for BI export."""
    return SC.expected_loss_summary(scored_loans(spark, data_dir))


EXPECTED_LOSS_SUMMARY_SQL = S.with_scored(
    """SELECT naics_sector, total_loans,
  round_even(exposure * 100, 0) / 100 AS total_portfolio_amount,
  round_even(el * 100, 0) / 100 AS total_expected_loss,
  CASE WHEN exposure <> 0 THEN round_even(el * 100.0 / exposure * 100, 0) / 100 END AS expected_loss_ratio_pct
FROM (SELECT naics_sector, count(*) AS total_loans, sum(loan_amount) AS exposure, sum(expected_loss) AS el
      FROM scored GROUP BY naics_sector) g"""
)

SCORED_TABLE = "scored_loans"
SCORECARD_TABLE = "segment_scorecard"


def write_scorecard_outputs(scored_table: DataFrame, out_dir: str, export_dir: str) -> DataFrame:
    """From a stored scored-loans table: scorecard table and file, loss summary file."""
    card = replace_table(SC.segment_scorecard(scored_table), f"{out_dir}/{SCORECARD_TABLE}")
    write_csv_export(card, f"{export_dir}/segment_scorecard", ["naics_sector", "state"])
    write_csv_export(
        SC.expected_loss_summary(scored_table), f"{export_dir}/expected_loss_summary", ["naics_sector"]
    )
    return card


def run_scorecard(spark: SparkSession, loans_table: DataFrame, params: ModelParams,
                  out_dir: str, export_dir: str) -> DataFrame:
    """The scorecard step: score and store the loans, then the scorecard and its exports."""
    scored = replace_table(score_loans(loans_table, params), f"{out_dir}/{SCORED_TABLE}")
    return write_scorecard_outputs(scored, out_dir, export_dir)


def scorecard_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scorecard step over the stored loans table, with the published model."""
    params = published_model(spark, data_dir)
    out = output_path(spark, data_dir, "scorecard")
    loans_path = output_path(spark, data_dir, "scorecard", "input", LOANS_TABLE)
    loans_table = replace_table(loans(spark, data_dir), loans_path)
    return run_scorecard(spark, loans_table, params, out, out + "/exports")


SCORECARD_RUN_SQL = SEGMENT_SCORECARD_SQL
