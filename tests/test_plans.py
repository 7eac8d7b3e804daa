"""Shape of the physical plans: what runs where, not what comes out."""

import contextlib
import io

import pytest

from lendscope.plans import analytics, ingest, modeling, reporting, scoring, underwriting


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


JOBS = [
    ingest.loan_ingest, analytics.industry_risk_ranking, scoring.segment_scorecard,
    scoring.loan_expected_loss, reporting.portfolio_kpis, reporting.default_rate_matrix,
    underwriting.batch_underwriting, underwriting.reason_codes, modeling.stratified_split,
    modeling.assemble_features,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_in_plans(spark, sf0001, job):
    p = plan(job(spark, sf0001))
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p and "PythonUDF" not in p


def test_scan_reads_only_used_columns(spark, sf0001):
    p = plan(ingest.loans(spark, sf0001))
    read = [line for line in p.splitlines() if line.startswith("ReadSchema")]
    assert read and all("BorrCity" not in r and "BankName" not in r for r in read)


def test_scorecard_lookup_is_broadcast(spark, sf0001):
    p = plan(underwriting.segment_lookup(spark, sf0001))
    assert "BroadcastHashJoin" in p


def test_scoring_needs_no_join(spark, sf0001):
    p = plan(scoring.loan_expected_loss(spark, sf0001))
    assert "Join" not in p


def test_rank_window_runs_over_aggregated_rows(spark, sf0001):
    p = plan(analytics.industry_risk_ranking(spark, sf0001))
    tree = p.split("\n\n")[0]
    assert tree.index("Window") < tree.index("HashAggregate")


def test_matrix_has_no_cartesian_product(spark, sf0001):
    p = plan(reporting.expected_loss_matrix(spark, sf0001))
    assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p
