"""Dashboard datasets: KPIs, exposure, trend, top lists, matrices, filters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendscope.operators import reports as RP
from lendscope.operators import scorecard as SC
from lendscope.plans import sqltext as S
from lendscope.plans.ingest import loans
from lendscope.plans.scoring import scored_loans
from lendscope.session import ensure_checkpoint_dir, output_path
from lendscope.sources.tables import read_table, replace_table

NAMES = "sector_names"


def _names(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, NAMES)


def _scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scorecard, checkpointed: several report steps read it."""
    ensure_checkpoint_dir(spark)
    return SC.segment_scorecard(scored_loans(spark, data_dir)).checkpoint()


def portfolio_kpis(spark, data_dir):
    """Headline figures: exposure, loan count, mean loan, default rate, expected loss and its ratio."""
    return RP.portfolio_kpis(scored_loans(spark, data_dir))


PORTFOLIO_KPIS_SQL = S.with_scored(
    """SELECT sum(loan_amount) AS total_portfolio_amount, count(*) AS total_loans,
  avg(loan_amount) AS avg_loan_amount,
  CASE WHEN count(*) FILTER (WHERE status IN ('default', 'paid-in-full')) > 0 THEN
    CAST(count(*) FILTER (WHERE status = 'default') AS DOUBLE) * 100.0
    / count(*) FILTER (WHERE status IN ('default', 'paid-in-full')) END AS default_rate_pct,
  sum(expected_loss) AS total_expected_loss,
  CASE WHEN sum(loan_amount) <> 0 THEN sum(expected_loss) * 100.0 / sum(loan_amount) END
    AS expected_loss_ratio_pct
FROM scored"""
)


def industry_exposure(spark, data_dir):
    """Exposure and expected loss per sector with its display name, for the exposure chart."""
    return RP.industry_exposure(scored_loans(spark, data_dir), _names(spark, data_dir))


INDUSTRY_EXPOSURE_SQL = S.with_scored(
    """SELECT g.naics_sector, portfolio_amt, expected_loss, n.industry_name AS industry
FROM (SELECT naics_sector, sum(loan_amount) AS portfolio_amt, sum(expected_loss) AS expected_loss
      FROM scored GROUP BY naics_sector) g
LEFT JOIN sector_names n ON n.naics_sector = g.naics_sector"""
)


def yearly_trend(spark, data_dir):
    """Lending volume and default performance per calendar year of approval."""
    return RP.yearly_trend(loans(spark, data_dir))


YEARLY_TREND_SQL = S.with_loans(
    """SELECT CAST(year(approval_date) AS INTEGER) AS year, count(*) AS total_loans,
  sum(loan_amount) AS total_portfolio,
  count(*) FILTER (WHERE status = 'default') AS defaulted_loans,
  count(*) FILTER (WHERE status IN ('default', 'paid-in-full')) AS resolved_loans,
  CASE WHEN count(*) FILTER (WHERE status IN ('default', 'paid-in-full')) > 0 THEN
    CAST(count(*) FILTER (WHERE status = 'default') AS DOUBLE) * 100.0
    / count(*) FILTER (WHERE status IN ('default', 'paid-in-full')) ELSE 0.0 END AS default_rate
FROM loans GROUP BY 1 ORDER BY 1"""
)


def sector_name_lookup(spark, data_dir):
    """Display names of the sectors found in the portfolio (null when unnamed)."""
    return RP.sector_name_lookup(loans(spark, data_dir), _names(spark, data_dir))


SECTOR_NAME_LOOKUP_SQL = S.with_loans(
    """SELECT s.naics_sector, n.industry_name
FROM (SELECT DISTINCT naics_sector FROM loans) s LEFT JOIN sector_names n USING (naics_sector)"""
)


def top_grow_sectors(spark, data_dir):
    """The three sectors with the most loans in Grow segments."""
    return RP.top_grow_sectors(scored_scorecard(spark, data_dir), _names(spark, data_dir))


def top_tighten_sectors(spark, data_dir):
    """The three sectors with the largest expected loss in Tighten segments."""
    return RP.top_tighten_sectors(scored_scorecard(spark, data_dir), _names(spark, data_dir))


def scored_scorecard(spark, data_dir):
    """The segment scorecard under the published model (lazy)."""
    return SC.segment_scorecard(scored_loans(spark, data_dir))


def _top_sql(action: str, measure: str, name: str) -> str:
    return S.with_scorecard(
        f"""SELECT CAST(row_number() OVER (ORDER BY {name} DESC, t.naics_sector) AS INTEGER) AS rank,
  t.naics_sector, n.industry_name, {name}
FROM (SELECT naics_sector, sum({measure}) AS {name} FROM scorecard
      WHERE recommended_action = '{action}' GROUP BY naics_sector) t
LEFT JOIN sector_names n ON n.naics_sector = t.naics_sector
QUALIFY rank <= 3 ORDER BY rank"""
    )


TOP_GROW_SECTORS_SQL = _top_sql("Grow", "total_loans", "grow_loans")
TOP_TIGHTEN_SECTORS_SQL = _top_sql("Tighten", "total_expected_loss", "tighten_expected_loss")


def top_el_states(spark, data_dir):
    """The three states carrying the most expected loss."""
    return RP.top_el_states(scored_loans(spark, data_dir))


TOP_EL_STATES_SQL = S.with_scored(
    """SELECT CAST(row_number() OVER (ORDER BY expected_loss DESC, state) AS INTEGER) AS rank, state, expected_loss
FROM (SELECT state, sum(expected_loss) AS expected_loss FROM scored GROUP BY state) t
QUALIFY rank <= 3 ORDER BY rank"""
)


def default_rate_matrix(spark, data_dir):
    """State x sector cells of observed default rate behind the risk heatmap."""
    return RP.default_rate_matrix(_scorecard(spark, data_dir), _names(spark, data_dir))


def expected_loss_matrix(spark, data_dir):
    """State x sector cells of total expected loss behind the loss heatmap."""
    return RP.expected_loss_matrix(_scorecard(spark, data_dir), _names(spark, data_dir))


def _matrix_sql(value: str) -> str:
    return S.with_scorecard(
        f"""SELECT st.state, se.naics_sector,
  se.naics_sector || ' - ' || COALESCE(n.industry_name, '') AS column_label,
  COALESCE(c.{value}, 0.0) AS value
FROM (SELECT DISTINCT state FROM scorecard) st
CROSS JOIN (SELECT DISTINCT naics_sector FROM scorecard) se
LEFT JOIN scorecard c ON c.state = st.state AND c.naics_sector = se.naics_sector
LEFT JOIN sector_names n ON n.naics_sector = se.naics_sector"""
    )


DEFAULT_RATE_MATRIX_SQL = _matrix_sql("observed_default_rate_pct")
EXPECTED_LOSS_MATRIX_SQL = _matrix_sql("total_expected_loss")

FILTER_STATE, FILTER_SECTOR, FILTER_ACTION = "CA", "All", "Tighten"


def scorecard_filter(spark, data_dir, state=FILTER_STATE, naics_sector=FILTER_SECTOR,
                     action=FILTER_ACTION):
    """The analyst's scorecard view; defaults show California's Tighten segments."""
    return RP.scorecard_filter(scored_scorecard(spark, data_dir), _names(spark, data_dir),
                               state, naics_sector, action)


SCORECARD_FILTER_SQL = S.with_scorecard(
    """SELECT c.state, c.naics_sector, n.industry_name, total_loans, total_portfolio_amount,
  total_expected_loss, observed_default_rate_pct, expected_loss_ratio_pct, recommended_action
FROM scorecard c LEFT JOIN sector_names n ON n.naics_sector = c.naics_sector
WHERE c.state = 'CA' AND recommended_action = 'Tighten'"""
)


def dimension_values(spark, data_dir):
    """Sorted choice lists for filters and the application form."""
    return RP.dimension_values(scored_scorecard(spark, data_dir), loans(spark, data_dir))


DIMENSION_VALUES_SQL = S.with_scorecard(
    """SELECT dimension, value,
  CAST(row_number() OVER (PARTITION BY dimension ORDER BY value COLLATE "binary") AS INTEGER) AS position
FROM (SELECT DISTINCT 'state' AS dimension, state AS value FROM scorecard
      UNION SELECT DISTINCT 'naics_sector', naics_sector FROM scorecard
      UNION SELECT DISTINCT 'recommended_action', recommended_action FROM scorecard
      UNION SELECT DISTINCT 'form_sector', naics_sector FROM loans WHERE naics_sector <> 'Unknown') d"""
)


def approx_loan_amount_quantiles(spark, data_dir):
    """Approximate median, 90th and 99th percentile loan size per sector."""
    return RP.approx_amount_quantiles(loans(spark, data_dir))


DASHBOARD_DATASETS = [
    "portfolio_kpis", "industry_exposure", "yearly_trend", "top_grow_sectors",
    "top_tighten_sectors", "top_el_states", "default_rate_matrix", "expected_loss_matrix",
]


def refresh_dashboard(spark: SparkSession, scored_table: DataFrame, scorecard_table: DataFrame,
                      names: DataFrame, out_dir: str) -> DataFrame:
    """Rebuild every dashboard dataset from stored scored loans and scorecard."""
    datasets = {
        "portfolio_kpis": RP.portfolio_kpis(scored_table),
        "industry_exposure": RP.industry_exposure(scored_table, names),
        "yearly_trend": RP.yearly_trend(scored_table),
        "top_grow_sectors": RP.top_grow_sectors(scorecard_table, names),
        "top_tighten_sectors": RP.top_tighten_sectors(scorecard_table, names),
        "top_el_states": RP.top_el_states(scored_table),
        "default_rate_matrix": RP.default_rate_matrix(scorecard_table, names),
        "expected_loss_matrix": RP.expected_loss_matrix(scorecard_table, names),
    }
    counts = []
    for name in DASHBOARD_DATASETS:
        written = replace_table(datasets[name], f"{out_dir}/{name}")
        counts.append((name, written.count()))
    return spark.createDataFrame(counts, "dataset string, row_count bigint")


def dashboard_report_refresh(spark, data_dir):
    """Store scored loans and scorecard once, then rebuild every dashboard dataset."""
    out = output_path(spark, data_dir, "dashboard")
    scored = replace_table(scored_loans(spark, data_dir), f"{out}/scored_loans")
    card = replace_table(SC.segment_scorecard(scored), f"{out}/segment_scorecard")
    return refresh_dashboard(spark, scored, card, _names(spark, data_dir), f"{out}/datasets")



def vintage_default_trend(spark, data_dir):
    """Default performance per approval year and sector."""
    return RP.vintage_default_trend(loans(spark, data_dir))


VINTAGE_DEFAULT_TREND_SQL = S.with_loans(
    """SELECT CAST(year(approval_date) AS INTEGER) AS year, naics_sector, count(*) AS total_loans,
  sum(loan_amount) AS total_portfolio,
  count(*) FILTER (WHERE status = 'default') AS defaulted_loans,
  count(*) FILTER (WHERE status IN ('default', 'paid-in-full')) AS resolved_loans,
  CASE WHEN count(*) FILTER (WHERE status IN ('default', 'paid-in-full')) > 0 THEN
    CAST(count(*) FILTER (WHERE status = 'default') AS DOUBLE) * 100.0
    / count(*) FILTER (WHERE status IN ('default', 'paid-in-full')) ELSE 0.0 END AS default_rate
FROM loans GROUP BY 1, 2 ORDER BY 1, 2"""
)
