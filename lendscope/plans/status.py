"""Status refresh of the loans table from later status messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendscope.operators import status_refresh as SR
from lendscope.operators.ingest import LOAN_COLUMNS
from lendscope.plans import sqltext as S
from lendscope.plans.ingest import loans
from lendscope.session import output_path
from lendscope.sources.tables import read_table, replace_table

MESSAGES = "status_updates"


def refresh_loans(spark: SparkSession, loans_df: DataFrame, messages: DataFrame, out_dir: str) -> DataFrame:
    """Write the refreshed loans table (replacing it) and the set-aside messages."""
    known = replace_table(loans_df.select("loan_id").distinct(), f"{out_dir}/known_loans")
    replace_table(SR.unknown_loan_messages(messages, known), f"{out_dir}/unknown_loan_messages")
    # Stored first: a join splits a loan with very many lines only if its other side isn't an aggregate.
    latest = replace_table(SR.latest_status(messages), f"{out_dir}/latest_status")
    refreshed = SR.apply_latest(loans_df, latest).select(*LOAN_COLUMNS)
    return replace_table(refreshed, f"{out_dir}/loans_refreshed")


def status_refresh_upsert(spark, data_dir):
    """Each loan carries its newest known status after merging the status messages."""
    out = output_path(spark, data_dir, "status_refresh")
    return refresh_loans(spark, loans(spark, data_dir), read_table(spark, data_dir, MESSAGES), out)


#: The newest status of each loan is the row of ``ranked`` with rn = 1.
RANKED_MESSAGES_SQL = f"""msgs AS (
  SELECT loan_id, as_of, {S.status(S.nulled('LoanStatus'))} AS status FROM status_updates),
ranked AS (
  SELECT loan_id, status, row_number() OVER (PARTITION BY loan_id ORDER BY as_of DESC,
    CASE status WHEN 'default' THEN 2 WHEN 'paid-in-full' THEN 1 ELSE 0 END DESC) AS rn
  FROM msgs)"""

STATUS_REFRESH_UPSERT_SQL = S.with_loans(
    f""", {RANKED_MESSAGES_SQL}
SELECT l.loan_id, l.borr_name, l.program, l.loan_amount, l.naics_sector, l.state, l.term_months,
  l.approval_date, COALESCE(r.status, l.status) AS status
FROM loans l LEFT JOIN ranked r ON r.loan_id = l.loan_id AND r.rn = 1"""
)


def loan_status_history(spark, data_dir):
    """Every status each loan has had, with the time it held; messages for unknown loans are set aside."""
    out = output_path(spark, data_dir, "status_history")
    known = replace_table(loans(spark, data_dir).select("loan_id", "status"), f"{out}/loan_statuses")
    messages = read_table(spark, data_dir, MESSAGES)
    replace_table(SR.unknown_loan_messages(messages, known), f"{out}/unknown_loan_messages")
    return replace_table(SR.status_history(known, messages), f"{out}/history")


_SEVERITY_SQL = "CASE status WHEN 'default' THEN 2 WHEN 'paid-in-full' THEN 1 ELSE 0 END"

LOAN_STATUS_HISTORY_SQL = S.with_loans(
    f""", {RANKED_MESSAGES_SQL},
events AS (
  SELECT loan_id, NULL AS as_of, arg_max(status, {_SEVERITY_SQL}) AS status FROM loans GROUP BY loan_id
  UNION ALL
  SELECT loan_id, as_of, arg_max(status, {_SEVERITY_SQL}) FROM msgs
  WHERE loan_id IN (SELECT loan_id FROM loans) GROUP BY loan_id, as_of),
changes AS (
  SELECT *, lag(status) OVER (PARTITION BY loan_id ORDER BY as_of NULLS FIRST) AS before FROM events)
SELECT loan_id, status, as_of AS valid_from, lead(as_of) OVER (PARTITION BY loan_id ORDER BY as_of NULLS FIRST) AS valid_to
FROM changes WHERE before IS DISTINCT FROM status"""
)
