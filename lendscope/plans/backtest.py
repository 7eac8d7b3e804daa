"""Jobs that test the credit policy and the default model on the past."""

from __future__ import annotations

from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.functions import cleansing as C
from lendscope.functions.scoring import score_loans
from lendscope.operators import backtest as B
from lendscope.operators import ingest as I
from lendscope.operators import model as M
from lendscope.plans import sqltext as S
from lendscope.plans.scoring import published_model
from lendscope.session import output_path
from lendscope.sources.extract import scan_extract
from lendscope.sources.tables import bounded_rows, replace_table

CLOSING_DATES = ["ChargeOffDate", "PaidInFullDate"]

#: Models that are fitted at once. Each fit runs many short jobs, which leave executors idle.
PARALLEL_FITS = 4


def closing_date() -> Column:
    """When a scanned extract line's loan defaulted or was repaid; null for open loans."""
    status = C.clean_status(F.col("LoanStatus"))
    return F.when(status == C.DEFAULT, C.clean_date(F.col("ChargeOffDate"))).when(status == C.PAID, C.clean_date(F.col("PaidInFullDate")))


def _dated_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loans with the years of their approval and closing."""
    lines = I.standardize_loans(scan_extract(spark, data_dir, *CLOSING_DATES), F.year(closing_date()).alias("closed"))
    return lines.withColumn("approved", F.year("approval_date"))


def policy_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each year's loans turned out under the policy that the scorecard showed when the year began."""
    scored = score_loans(_dated_loans(spark, data_dir), published_model(spark, data_dir))
    return B.policy_backtest(replace_table(B.summary(scored), output_path(spark, data_dir, "policy_backtest", "summary")))


_LINES_SQL = f"""WITH lines AS (SELECT {', '.join(f'{S.nulled(c)} AS {c}' for c in S.SCAN_COLUMNS + CLOSING_DATES)} FROM loan_extract),
l AS (SELECT {S.amount('GrossApproval')} AS loan_amount, {S.sector('NaicsCode')} AS naics_sector, {S.state('BorrState')} AS state,
    {S.term('TermInMonths')} AS term_months, {S.status('LoanStatus')} AS status, year({S.date('ApprovalDate')}) AS approved,
    year({S.date('ChargeOffDate')}) AS charged_off, year({S.date('PaidInFullDate')}) AS paid FROM lines),
loans AS (SELECT *, CASE status WHEN 'default' THEN charged_off WHEN 'paid-in-full' THEN paid END AS closed FROM l WHERE approved IS NOT NULL),
years AS (SELECT DISTINCT approved AS year FROM loans WHERE approved > (SELECT min(approved) FROM loans))"""

POLICY_BACKTEST_SQL = f"""{_LINES_SQL},
scored AS (SELECT *, loan_amount * {S.pd_sql('l.loan_amount', 'l.term_months', 'l.naics_sector', 'l.state')} AS expected_loss FROM loans l),
segments AS (SELECT year, naics_sector, state, sum(expected_loss) AS loss, 100.0 * count(*) FILTER (WHERE closed < year AND status = 'default')
    / nullif(count(*) FILTER (WHERE closed < year), 0) AS rate
  FROM years JOIN scored ON approved < year GROUP BY ALL),
thresholds AS (SELECT year, CASE WHEN count(*) <= 10 THEN 1e9 ELSE quantile_cont(loss, 0.9) END AS threshold FROM segments GROUP BY year),
actions AS (SELECT year, naics_sector, state, CASE WHEN rate > 13 OR loss >= threshold THEN 'Tighten'
    WHEN COALESCE(rate, 0) < 6 THEN 'Grow' ELSE 'Maintain' END AS action FROM segments JOIN thresholds USING (year)),
outcomes AS (SELECT CAST(y.year AS INTEGER) AS year, COALESCE(a.action, 'Maintain') AS action, s.loan_amount, s.status
  FROM scored s JOIN years y ON y.year = s.approved
  LEFT JOIN actions a ON a.year = y.year AND a.naics_sector = s.naics_sector AND a.state = s.state)
SELECT year, action, count(*) AS loans, sum(loan_amount) AS loan_amount, count(*) FILTER (WHERE status <> 'current') AS resolved_loans,
  count(*) FILTER (WHERE status = 'default') AS defaulted_loans,
  COALESCE(100.0 * count(*) FILTER (WHERE status = 'default') / nullif(count(*) FILTER (WHERE status <> 'current'), 0), 0.0) AS default_rate_pct
FROM outcomes GROUP BY year, action"""


def walk_forward(loans: DataFrame) -> list[tuple]:
    """For each year but the first: sizes of training and test, and the area under the ROC curve in that year.

    ``loans`` should be a stored table, since it is read for every year. A year's model learns from the loans that had
    closed when the year began, and is tested on the loans approved in it. The area is None where either lacks a class.
    """
    vocab, scaling = M.Vocabulary.from_loans(loans), M.collect_scaling(M.scaling_statistics(loans))
    closed = loans.where(C.is_resolved(F.col("status"))).withColumn("target", C.is_default(F.col("status")).cast("int"))
    counts = bounded_rows(closed.groupBy("approved", "closed", "target").count(), M.MAX_LEVELS, "years of approval and closing")
    vectors = M.with_feature_vectors(closed, vocab, scaling)

    def test(year: int) -> tuple:
        learnt, tested = [0, 0], [0, 0]
        for row in counts:
            if row["approved"] == year:
                tested[row["target"]] += row["count"]
            elif row["approved"] < year and row["closed"] is not None and row["closed"] < year:
                learnt[row["target"]] += row["count"]
        area = None
        if all(learnt) and all(tested):
            weights = {target: sum(learnt) / (2.0 * n) for target, n in enumerate(learnt)}
            known = vectors.where((F.col("approved") < year) & (F.col("closed") < year))
            model = M.fit_logistic(known, weights, vocab, scaling, tol=1e-8, sum_weights=float(sum(learnt)))
            scored = score_loans(closed.where(F.col("approved") == year), model.params())
            area = M.roc_auc(scored).first()["roc_auc"]
        return year, sum(learnt), learnt[1], sum(tested), tested[1], area

    with ThreadPool(PARALLEL_FITS) as pool:
        return pool.map(inheritable_thread_target(loans.sparkSession)(test), B.later_years(loans))


def walk_forward_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether a model that knows only the past ranks each year's loans well."""
    kept = _dated_loans(spark, data_dir).select("loan_amount", "term_months", "naics_sector", "state", "status", "approved", "closed")
    years = walk_forward(replace_table(kept, output_path(spark, data_dir, "walk_forward", "loans")))
    kinds = "year int, n_train long, train_defaults long, n_test long, test_defaults long, roc_auc double"
    return spark.createDataFrame(years, kinds)


WALK_FORWARD_COUNTS_SQL = f"""{_LINES_SQL},
sides AS (SELECT year, approved < year AS learnt, status FROM years JOIN loans
  ON status <> 'current' AND (approved = year OR approved < year AND closed < year))
SELECT CAST(year AS INTEGER) AS year, count(learnt) FILTER (WHERE learnt) AS n_train,
  count(learnt) FILTER (WHERE learnt AND status = 'default') AS train_defaults, count(learnt) FILTER (WHERE NOT learnt) AS n_test,
  count(learnt) FILTER (WHERE NOT learnt AND status = 'default') AS test_defaults
FROM years LEFT JOIN sides USING (year) GROUP BY year"""
