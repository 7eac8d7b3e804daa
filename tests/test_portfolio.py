import pytest

from lendscope.plans import portfolio as P
from lendscope.plans.ingest import REJECTS_TABLE, ingest_loans, load_csv_delivery
from lendscope.plans.runs import EXPORTS, refresh_portfolio
from lendscope.plans.status import STATUS_REFRESH_UPSERT_SQL
from lendscope.sources.tables import read_stored, read_table
from tests.oracle import assert_same, duck

JOBS = [
    (P.segment_concentration_report, P.SEGMENT_CONCENTRATION_REPORT_SQL),
    (P.applicant_history_check, P.APPLICANT_HISTORY_CHECK_SQL),
    (P.default_timing_curves, P.DEFAULT_TIMING_CURVES_SQL),
    (P.severity_adjusted_scorecard, P.SEVERITY_ADJUSTED_SCORECARD_SQL),
    (P.model_outcome_backtest, P.MODEL_OUTCOME_BACKTEST_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[job.__name__ for job, _ in JOBS])
@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), duck(data_dir), sql)


HEADER = "Extra,LoanStatus,ApprovalDate,TermInMonths,BorrState,NaicsCode,GrossApproval,Program,BorrName\n"


def test_csv_delivery_gets_repeatable_numbers(spark, tmp_path):
    # The lines are made up for this test.
    same = 'x,PIF,2021-03-05,120,ca,722511,"$1,000",7A,"Made ""Up""\nBakery"\n'
    lines = [same] * 5 + ["y,,2020-01-02,,TX,11,5,,\n", "y,,never,,TX,11,5,,B\n", "y,,,,TX,11,5,,A\n"]

    def load(order, cut):
        folder = tmp_path / f"delivery-{cut}"
        folder.mkdir()
        for i, part in enumerate((order[:cut], order[cut:])):
            (folder / f"{i}.csv").write_text(HEADER + "".join(part))
        loans = load_csv_delivery(spark, str(folder), str(tmp_path / "out"))
        rejects = read_stored(spark, str(tmp_path / "out" / REJECTS_TABLE))
        return sorted(loans.collect()), sorted((r.loan_id, r.reason) for r in rejects.collect())

    loans, rejects = load(lines, 3)
    assert (loans, rejects) == load(lines[::-1], 6)
    assert sorted([row.loan_id for row in loans] + [number for number, _ in rejects]) == list(range(1, 9))
    assert [row.borr_name for row in loans].count('Made "Up"\nBakery') == 5
    assert sorted(reason for _, reason in rejects) == ["approval_date_missing", "approval_date_unparsed"]
    with pytest.raises(FileNotFoundError):
        load_csv_delivery(spark, str(tmp_path / "none"), str(tmp_path / "out"))


def test_refresh_starts_from_stored_loans_and_settles(spark, sf0001, tmp_path):
    messages = read_table(spark, sf0001, "status_updates")
    loans, out = str(tmp_path / "ingest" / "loans"), str(tmp_path / "out")
    with pytest.raises(FileNotFoundError):
        refresh_portfolio(spark, loans, messages, out)
    ingest_loans(spark, sf0001, str(tmp_path / "ingest"))
    first = refresh_portfolio(spark, loans, messages, out).collect()
    assert_same(read_stored(spark, loans), duck(sf0001), STATUS_REFRESH_UPSERT_SQL)
    assert sum(row.resolved_after for row in first) > sum(row.resolved_before for row in first)
    for name in EXPORTS:
        assert spark.read.option("header", True).csv(f"{out}/exports/{name}").count() > 0
    again = refresh_portfolio(spark, loans, messages, out).collect()
    assert all(row.resolved_before == row.resolved_after for row in again)
    assert all(row.default_rate_before_pct == row.default_rate_after_pct for row in again)
    assert {(r.naics_sector, r.state, r.resolved_after) for r in first} == {(r.naics_sector, r.state, r.resolved_after) for r in again}
