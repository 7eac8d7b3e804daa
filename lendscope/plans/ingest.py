"""Ingest jobs: scan, cleanse, quarantine, profile and store the loans.

Scan and cleansing fuse into one narrow stage over the extract (only the
nine used columns are read); nothing here shuffles except the quality
profile's distinct-line count.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.functions import cleansing as C
from lendscope.operators import ingest as I
from lendscope.plans import sqltext as S
from lendscope.session import output_path
from lendscope.sources.extract import head_sample, number_lines, scan_extract, scan_unnumbered_csv
from lendscope.sources.tables import read_stored, read_table, replace_table

log = logging.getLogger(__name__)

HEAD_SAMPLE_ROWS = 100_000

LOANS_TABLE = "loans"
REJECTS_TABLE = "rejected_extract_rows"


def loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleansed loans, computed from the extract (lazy)."""
    return I.standardize_loans(scan_extract(spark, data_dir))


def extract_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract lines as text, used columns by name, null tokens nulled."""
    return scan_extract(spark, data_dir)


EXTRACT_SCAN_SQL = S.SCAN_SQL


def extract_head_sample(spark: SparkSession, data_dir: str, n: int = HEAD_SAMPLE_ROWS) -> DataFrame:
    """The first ``n`` extract lines in loan-number order (a bounded trial input)."""
    return head_sample(scan_extract(spark, data_dir), n)


def _one_field(spark: SparkSession, data_dir: str, raw: str, name: str, expr) -> DataFrame:
    scan = scan_extract(spark, data_dir)
    return scan.select("loan_id", raw, expr(F.col(raw)).alias(name))


def clean_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each scanned line with its approved amount in dollars (0.0 when missing or unreadable)."""
    return _one_field(spark, data_dir, "GrossApproval", "loan_amount", C.clean_amount)


def clean_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each scanned line with its two-character industry sector, or Unknown."""
    return _one_field(spark, data_dir, "NaicsCode", "naics_sector", C.clean_sector)


def clean_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each scanned line with its upper-case two-letter state, or Unknown."""
    return _one_field(spark, data_dir, "BorrState", "state", C.clean_state)


def clean_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each scanned line with its approval date parsed from any accepted form, or null."""
    return _one_field(spark, data_dir, "ApprovalDate", "approval_date", C.clean_date)


def clean_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each scanned line with its status mapped to default, paid-in-full or current."""
    return _one_field(spark, data_dir, "LoanStatus", "status", C.clean_status)


def clean_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each scanned line with its term in whole months (60 when missing or unreadable)."""
    return _one_field(spark, data_dir, "TermInMonths", "term_months", C.clean_term)


def fill_text_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each scanned line with borrower name and program, missing ones filled with the defaults."""
    scan = scan_extract(spark, data_dir)
    return scan.select(
        "loan_id",
        C.fill_borrower(F.col("BorrName")).alias("borr_name"),
        C.fill_program(F.col("Program")).alias("program"),
    )


def _field_sql(raw: str, name: str, expr: str) -> str:
    return f"SELECT loan_id, {raw}, {expr} AS {name} FROM ({S.SCAN_SQL}) scan"


CLEAN_AMOUNT_SQL = _field_sql("GrossApproval", "loan_amount", S.amount("GrossApproval"))
CLEAN_SECTOR_SQL = _field_sql("NaicsCode", "naics_sector", S.sector("NaicsCode"))
CLEAN_STATE_SQL = _field_sql("BorrState", "state", S.state("BorrState"))
CLEAN_DATE_SQL = _field_sql("ApprovalDate", "approval_date", S.date("ApprovalDate"))
CLEAN_STATUS_SQL = _field_sql("LoanStatus", "status", S.status("LoanStatus"))
CLEAN_TERM_SQL = _field_sql("TermInMonths", "term_months", S.term("TermInMonths"))
FILL_TEXT_DEFAULTS_SQL = (
    "SELECT loan_id, COALESCE(BorrName, 'Unknown Borrower') AS borr_name, "
    f"COALESCE(Program, '7A') AS program FROM ({S.SCAN_SQL}) scan"
)


def _store(scan: DataFrame, out_dir: str) -> DataFrame:
    """Write the loans and the quarantine of scanned lines, replacing earlier ones, and log their counts."""
    table = replace_table(I.standardize_loans(scan), f"{out_dir}/{LOANS_TABLE}")
    rejects = replace_table(I.rejected_rows(scan), f"{out_dir}/{REJECTS_TABLE}")
    # Both counts come from the written files' own metadata, not from a second pass over the extract.
    kept, dropped = table.count(), rejects.count()
    log.info("ingest: %d extract lines, %d loans kept, %d quarantined", kept + dropped, kept, dropped)
    return table


def ingest_loans(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the loans table (replacing any earlier one) and the quarantine."""
    return _store(scan_extract(spark, data_dir), out_dir)


def load_csv_delivery(spark: SparkSession, path: str, out_dir: str, multiline: bool = True) -> DataFrame:
    """Load a published CSV delivery, which has no loan numbers, into the stored loans table.

    Lines are numbered repeatably (see ``number_lines``); those without a readable approval date go to the
    quarantine under their number. A missing delivery or column is an error. Without line breaks inside quoted
    values, ``multiline=False`` lets Spark split large files without storing their lines first.
    """
    lines = number_lines(scan_unnumbered_csv(spark, path, multiline), f"{out_dir}/numbered_lines")
    return _store(lines, out_dir)


def loan_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleanse the extract into the stored loans table and return it."""
    return ingest_loans(spark, data_dir, output_path(spark, data_dir, "ingest"))


LOAN_INGEST_SQL = S.LOANS_SQL


def loan_table_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the loans as a named, replaceable table and read it back."""
    path = output_path(spark, data_dir, "tables", LOANS_TABLE)
    replace_table(loans(spark, data_dir), path)
    return read_stored(spark, path)


LOAN_TABLE_REPLACE_SQL = S.LOANS_SQL


def rejected_extract_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the extract lines ingest drops, with the reason."""
    path = output_path(spark, data_dir, "quarantine", REJECTS_TABLE)
    return replace_table(I.rejected_rows(scan_extract(spark, data_dir)), path)


REJECTED_EXTRACT_ROWS_SQL = f"""SELECT s.loan_id, s.ApprovalDate,
  CASE WHEN s.ApprovalDate IS NULL THEN 'approval_date_missing' ELSE 'approval_date_unparsed' END AS reason
FROM ({S.SCAN_SQL}) s WHERE {S.date('s.ApprovalDate')} IS NULL"""


def extract_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing and unreadable values per cleansed column, and repeated lines."""
    return I.quality_profile(read_table(spark, data_dir, "loan_extract"))


def _profile_sql() -> str:
    bad = {
        "GrossApproval": S.decimal(S.strip("replace(replace(GrossApproval, '$', ''), ',', '')")) + " IS NULL",
        "NaicsCode": S.sector("NaicsCode") + " = 'Unknown'",
        "BorrState": S.state("BorrState") + " = 'Unknown'",
        "TermInMonths": S.decimal(S.strip("TermInMonths")) + " IS NULL",
        "ApprovalDate": S.date("ApprovalDate") + " IS NULL",
    }
    parts = [
        f"SELECT '{c}' AS column_name, count(*) AS lines, count(*) FILTER (WHERE {c} IS NULL) AS null_lines, "
        f"count(*) FILTER (WHERE {c} IS NOT NULL AND {cond}) AS bad_lines, "
        f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM loan_extract) d) AS repeated_lines "
        f"FROM ({S.SCAN_SQL}) scan"
        for c, cond in bad.items()
    ]
    return "\nUNION ALL\n".join(parts)


EXTRACT_QUALITY_PROFILE_SQL = _profile_sql()


def approval_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each loan with the calendar year of its approval, for trend reports."""
    return I.approval_year(loans(spark, data_dir))


APPROVAL_YEAR_SQL = S.with_loans(
    "SELECT loan_id, approval_date, CAST(year(approval_date) AS INTEGER) AS year FROM loans"
)


def resolved_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed loans labelled 1 (defaulted) or 0 (repaid): the model's training target."""
    return I.resolved_labels(loans(spark, data_dir))


RESOLVED_LABELS_SQL = S.with_loans(
    "SELECT loan_id, status, CASE WHEN status = 'default' THEN 1 ELSE 0 END AS target "
    "FROM loans WHERE status IN ('default', 'paid-in-full')"
)
