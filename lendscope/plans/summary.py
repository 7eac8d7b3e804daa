"""Keeping a stored portfolio summary current, and serving reports from it.

A summary is stored together with the newest status message of each loan, since
a late message must not override a newer one that came in an earlier delivery.
Both change at once, so a step that stops half-way can simply be repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.functions.scoring import score_loans
from lendscope.operators import status_refresh as SR
from lendscope.operators import summary as SU
from lendscope.plans import sqltext as S
from lendscope.plans.ingest import LOANS_TABLE, ingest_loans
from lendscope.plans.scoring import published_model
from lendscope.plans.status import MESSAGES, RANKED_MESSAGES_SQL
from lendscope.session import output_path
from lendscope.sources.tables import read_stored, read_table, replace_table, replace_tables

#: Loans approved from this day on come as a later delivery.
SECOND_DELIVERY = "2026-01-01"

STATUSES = "loan_id long, as_of timestamp_ntz, severity int, status string"


def start_summary(scored: DataFrame, path: str) -> DataFrame:
    """Store the summary of a first delivery of loans, replacing any earlier summary."""
    statuses = scored.sparkSession.createDataFrame([], STATUSES)
    return replace_tables({"summary": SU.summarise(scored), "statuses": statuses}, path)["summary"]


def add_loans(new: DataFrame, path: str) -> DataFrame:
    """Add loans that the stored summary doesn't have yet, with the newest status already known of them."""
    summary, statuses = (read_stored(new.sparkSession, path, name) for name in ("summary", "statuses"))
    added = SU.summarise(SU.with_statuses(new, statuses))
    return replace_tables({"summary": SU.combined(summary, added), "statuses": statuses}, path)["summary"]


def apply_messages(scored: DataFrame, messages: DataFrame, path: str) -> DataFrame:
    """Move loans in the stored summary whose status changes. ``scored`` are all its loans, as they were added.

    Messages that were applied before change nothing. Those for unknown loans wait until the loan is added and are
    also listed in ``<path>/unknown_loan_messages``.
    """
    summary, before = (read_stored(scored.sparkSession, path, name) for name in ("summary", "statuses"))
    replace_table(SR.unknown_loan_messages(messages, scored), f"{path}/unknown_loan_messages")
    # Stored first, so that a loan with very many lines can be split in the join.
    after = replace_table(SU.newest_statuses(before, SR.latest_status(messages)), f"{path}/newest_statuses")
    changed = SU.combined(summary, SU.moves(scored, before, after))
    return replace_tables({"summary": changed, "statuses": after}, path)["summary"]


def write_reports(spark: SparkSession, path: str, sector_names: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """Store every report of the summary at ``path``, without reading any loans."""
    reports = SU.reports_of(read_stored(spark, path, "summary"), sector_names)
    return {name: replace_table(report, f"{out_dir}/{name}") for name, report in reports.items()}


def stored_report_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the stored loans in two deliveries, apply the status messages, and rebuild all reports from the summary."""
    out = output_path(spark, data_dir, "portfolio_summary")
    ingest_loans(spark, data_dir, f"{out}/ingest")
    scored = score_loans(read_stored(spark, f"{out}/ingest/{LOANS_TABLE}"), published_model(spark, data_dir))
    first = F.col("approval_date") < SECOND_DELIVERY
    start_summary(scored.where(first), f"{out}/summary")
    add_loans(scored.where(~first), f"{out}/summary")
    summary = apply_messages(scored, read_table(spark, data_dir, MESSAGES), f"{out}/summary")
    write_reports(spark, f"{out}/summary", read_table(spark, data_dir, "sector_names"), f"{out}/reports")
    return summary.select(*SU.KEYS, *SU.MEASURES)


STORED_REPORT_REFRESH_SQL = S.with_scored(
    f""", {RANKED_MESSAGES_SQL}
SELECT s.naics_sector, s.state, CAST(year(s.approval_date) AS INTEGER) AS year, COALESCE(r.status, s.status) AS status,
  count(*) AS loans, sum(s.loan_amount) AS loan_amount, sum(s.expected_loss) AS expected_loss
FROM scored s LEFT JOIN ranked r ON r.loan_id = s.loan_id AND r.rn = 1 GROUP BY ALL"""
)
