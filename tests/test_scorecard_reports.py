import pytest

from lendscope.plans import analytics as A
from lendscope.plans import reporting as RP
from lendscope.plans import scoring as SC
from tests.oracle import assert_same, duck

QUERIES = [
    ("industry_risk_ranking", A.industry_risk_ranking, A.INDUSTRY_RISK_RANKING_SQL, True),
    ("state_risk_ranking", A.state_risk_ranking, A.STATE_RISK_RANKING_SQL, True),
    ("risk_ranking_exports", A.risk_ranking_exports, A.RISK_RANKING_EXPORTS_SQL, False),
    ("loan_expected_loss", SC.loan_expected_loss, SC.LOAN_EXPECTED_LOSS_SQL, False),
    ("segment_stats", SC.segment_stats, SC.SEGMENT_STATS_SQL, False),
    ("el_concentration_threshold", SC.el_concentration_threshold, SC.EL_CONCENTRATION_THRESHOLD_SQL, False),
    ("segment_scorecard", SC.segment_scorecard, SC.SEGMENT_SCORECARD_SQL, False),
    ("expected_loss_summary", SC.expected_loss_summary, SC.EXPECTED_LOSS_SUMMARY_SQL, False),
    ("scorecard_run", SC.scorecard_run, SC.SCORECARD_RUN_SQL, False),
    ("portfolio_kpis", RP.portfolio_kpis, RP.PORTFOLIO_KPIS_SQL, False),
    ("industry_exposure", RP.industry_exposure, RP.INDUSTRY_EXPOSURE_SQL, False),
    ("yearly_trend", RP.yearly_trend, RP.YEARLY_TREND_SQL, True),
    ("sector_name_lookup", RP.sector_name_lookup, RP.SECTOR_NAME_LOOKUP_SQL, False),
    ("top_grow_sectors", RP.top_grow_sectors, RP.TOP_GROW_SECTORS_SQL, True),
    ("top_tighten_sectors", RP.top_tighten_sectors, RP.TOP_TIGHTEN_SECTORS_SQL, True),
    ("top_el_states", RP.top_el_states, RP.TOP_EL_STATES_SQL, True),
    ("default_rate_matrix", RP.default_rate_matrix, RP.DEFAULT_RATE_MATRIX_SQL, False),
    ("expected_loss_matrix", RP.expected_loss_matrix, RP.EXPECTED_LOSS_MATRIX_SQL, False),
    ("scorecard_filter", RP.scorecard_filter, RP.SCORECARD_FILTER_SQL, False),
    ("dimension_values", RP.dimension_values, RP.DIMENSION_VALUES_SQL, False),
]


@pytest.mark.parametrize("name,fn,sql,ordered", QUERIES, ids=[q[0] for q in QUERIES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, name, fn, sql, ordered):
    data_dir = request.getfixturevalue(which)
    assert_same(fn(spark, data_dir), duck(data_dir), sql, ordered=ordered)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_vintage_trend_matches_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_same(RP.vintage_default_trend(spark, data_dir), duck(data_dir), RP.VINTAGE_DEFAULT_TREND_SQL)


def test_vintage_trend_adds_up_to_yearly_trend(spark, sf001):
    from pyspark.sql import functions as F

    by_year = RP.vintage_default_trend(spark, sf001).groupBy("year").agg(
        F.sum("total_loans").alias("n"), F.sum("defaulted_loans").alias("d")
    )
    want = {r["year"]: (r["total_loans"], r["defaulted_loans"]) for r in RP.yearly_trend(spark, sf001).collect()}
    assert {r["year"]: (r["n"], r["d"]) for r in by_year.collect()} == want


def test_scorecard_drift(spark, sf0001):
    from lendscope.plans import runs

    drift = runs.model_scorecard_drift(spark, sf0001)
    card = SC.segment_scorecard(spark, sf0001)
    assert drift.count() == card.count()
    pub = {(r["naics_sector"], r["state"]): (r["total_expected_loss"], r["recommended_action"]) for r in card.collect()}
    for r in drift.collect():
        assert pub[(r["naics_sector"], r["state"])] == (r["published_expected_loss"], r["published_action"])
        assert r["action_changed"] == (r["published_action"] != r["fitted_action"])
