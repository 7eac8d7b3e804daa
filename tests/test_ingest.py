import pytest

from lendscope.plans import ingest as P
from tests.oracle import assert_same, duck

FIELD_QUERIES = [
    ("extract_scan", P.extract_scan, P.EXTRACT_SCAN_SQL),
    ("clean_amount", P.clean_amount, P.CLEAN_AMOUNT_SQL),
    ("clean_sector", P.clean_sector, P.CLEAN_SECTOR_SQL),
    ("clean_state", P.clean_state, P.CLEAN_STATE_SQL),
    ("clean_date", P.clean_date, P.CLEAN_DATE_SQL),
    ("clean_status", P.clean_status, P.CLEAN_STATUS_SQL),
    ("clean_term", P.clean_term, P.CLEAN_TERM_SQL),
    ("fill_text_defaults", P.fill_text_defaults, P.FILL_TEXT_DEFAULTS_SQL),
    ("approval_year", P.approval_year, P.APPROVAL_YEAR_SQL),
    ("resolved_labels", P.resolved_labels, P.RESOLVED_LABELS_SQL),
    ("loan_ingest", P.loan_ingest, P.LOAN_INGEST_SQL),
    ("loan_table_replace", P.loan_table_replace, P.LOAN_TABLE_REPLACE_SQL),
    ("rejected_extract_rows", P.rejected_extract_rows, P.REJECTED_EXTRACT_ROWS_SQL),
]


@pytest.mark.parametrize("name,fn,sql", FIELD_QUERIES, ids=[q[0] for q in FIELD_QUERIES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, name, fn, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(fn(spark, data_dir), duck(data_dir), sql)


def test_ingest_accounts_for_every_line(spark, odd):
    loans = P.loan_ingest(spark, odd).count()
    rejected = P.rejected_extract_rows(spark, odd).count()
    raw = P.extract_scan(spark, odd).count()
    assert loans + rejected == raw


def test_rerun_replaces(spark, sf0001):
    first = P.loan_table_replace(spark, sf0001).count()
    second = P.loan_table_replace(spark, sf0001).count()
    assert first == second == P.loans(spark, sf0001).count()


def test_missing_extract_fails(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        P.extract_scan(spark, str(tmp_path)).count()
