"""From the scanned extract to the cleansed loans table, and its side outputs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.functions import cleansing as C
from lendscope.functions.text import null_tokens_to_null, parse_decimal, strip
from lendscope.sources.extract import KEY, USED_COLUMNS

LOAN_COLUMNS = [
    "loan_id", "borr_name", "program", "loan_amount", "naics_sector",
    "state", "term_months", "approval_date", "status",
]


def cleanse_columns(raw: DataFrame, *more: Column) -> DataFrame:
    """Every scanned line with all cleansed columns, and ``more``; approval_date may be null."""
    return raw.select(
        "loan_id",
        C.fill_borrower(F.col("BorrName")).alias("borr_name"),
        C.fill_program(F.col("Program")).alias("program"),
        C.clean_amount(F.col("GrossApproval")).alias("loan_amount"),
        C.clean_sector(F.col("NaicsCode")).alias("naics_sector"),
        C.clean_state(F.col("BorrState")).alias("state"),
        C.clean_term(F.col("TermInMonths")).alias("term_months"),
        C.clean_date(F.col("ApprovalDate")).alias("approval_date"),
        C.clean_status(F.col("LoanStatus")).alias("status"),
        *more,
    )


def standardize_loans(raw: DataFrame, *more: Column) -> DataFrame:
    """The loans: cleansed lines whose approval date parses, with ``more`` columns of the same line.

    Zero and negative amounts, open loans and repeated lines are kept; no
    cleansed column is null.
    """
    return cleanse_columns(raw, *more).where(F.col("approval_date").isNotNull())


def rejected_rows(raw: DataFrame) -> DataFrame:
    """Lines the ingest drops, with the reason, so none vanishes silently."""
    return (
        raw.where(C.clean_date(F.col("ApprovalDate")).isNull())
        .select(
            "loan_id",
            "ApprovalDate",
            F.when(F.col("ApprovalDate").isNull(), F.lit("approval_date_missing"))
            .otherwise(F.lit("approval_date_unparsed"))
            .alias("reason"),
        )
    )


def approval_year(loans: DataFrame) -> DataFrame:
    """Calendar year (not fiscal year) of approval per loan."""
    return loans.select("loan_id", "approval_date", F.year("approval_date").alias("year"))


def resolved_labels(loans: DataFrame) -> DataFrame:
    """Closed loans labelled 1 for a default and 0 for a repayment."""
    return loans.where(C.is_resolved(F.col("status"))).select(
        "loan_id", "status", C.is_default(F.col("status")).cast("int").alias("target")
    )


PROFILED_COLUMNS = ["GrossApproval", "NaicsCode", "BorrState", "TermInMonths", "ApprovalDate"]


def quality_profile(extract: DataFrame) -> DataFrame:
    """Missing and unreadable values per cleansed raw column, plus repeated lines.

    ``extract`` is the extract as delivered (all columns). One aggregation
    computes every counter; the distinct-line count compares whole lines,
    every delivered column included.
    """
    # A digest of the line as JSON, nulls included, is shuffled instead of the line.
    whole = F.to_json(F.struct(*[F.col(f"`{c}`") for c in extract.columns]), {"ignoreNullFields": "false"})
    line = F.unhex(F.sha2(whole, 256))
    raw = extract.select(
        line.alias("_line"),
        F.col(KEY),
        *[null_tokens_to_null(F.col(c).cast("string")).alias(c) for c in USED_COLUMNS],
    )
    bad = {
        "GrossApproval": parse_decimal(strip(F.translate(F.col("GrossApproval"), "$,", ""))).isNull(),
        "NaicsCode": C.clean_sector(F.col("NaicsCode")) == C.UNKNOWN,
        "BorrState": C.clean_state(F.col("BorrState")) == C.UNKNOWN,
        "TermInMonths": parse_decimal(strip(F.col("TermInMonths"))).isNull(),
        "ApprovalDate": C.clean_date(F.col("ApprovalDate")).isNull(),
    }
    aggs = [F.count(F.lit(1)).alias("lines"), F.count_distinct("_line").alias("distinct_lines")]
    for c in PROFILED_COLUMNS:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"{c}__null"))
        aggs.append(F.count_if(F.col(c).isNotNull() & bad[c]).alias(f"{c}__bad"))
    stacked = F.explode(
        F.array(*[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"{c}__null").alias("null_lines"),
                F.col(f"{c}__bad").alias("bad_lines"),
            )
            for c in PROFILED_COLUMNS
        ])
    ).alias("p")
    return raw.agg(*aggs).select(
        "lines", (F.col("lines") - F.col("distinct_lines")).alias("repeated_lines"), stacked
    ).select("p.column_name", "lines", "p.null_lines", "p.bad_lines", "repeated_lines")
