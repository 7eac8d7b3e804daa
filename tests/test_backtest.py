import math

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from lendscope.functions import cleansing as C
from lendscope.operators import model as M
from lendscope.plans import backtest as B
from lendscope.plans import portfolio as P
from lendscope.plans import underwriting as UW
from lendscope.plans.modeling import labelled
from lendscope.plans.scoring import scored_loans
from lendscope.sources.tables import read_stored
from lendscope.session import output_path
from tests.oracle import assert_same, duck
from tests.test_model import _newton

JOBS = [
    (B.policy_backtest, B.POLICY_BACKTEST_SQL),
    (P.open_loan_loss_forecast, P.OPEN_LOAN_LOSS_FORECAST_SQL),
    (P.lender_performance_review, P.LENDER_PERFORMANCE_REVIEW_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[job.__name__ for job, _ in JOBS])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def test_forecast_never_exceeds_open_loans(spark, sf001):
    sums = P.open_loan_loss_forecast(spark, sf001).groupBy("naics_sector").agg(F.sum("expected_defaults").alias("n"), F.max("open_loans").alias("most"))
    assert sums.where("n > most").count() == 0 < sums.count()


def test_walk_forward_counts_and_areas(spark, sf001):
    found = B.walk_forward_validation(spark, sf001)
    assert_same(found.drop("roc_auc"), duck(sf001), B.WALK_FORWARD_COUNTS_SQL)
    rows = {row.year: row for row in found.collect()}
    assert all((row.roc_auc is None) == (0 in (row.train_defaults, row.n_train - row.train_defaults, row.test_defaults, row.n_test - row.test_defaults))
               for row in rows.values())

    # One year's area from the exact optimum.
    year = max(y for y, row in rows.items() if row.roc_auc is not None)
    loans = B._dated_loans(spark, sf001)
    vectors = M.with_feature_vectors(loans, M.Vocabulary.from_loans(loans), M.collect_scaling(M.scaling_statistics(loans)))
    closed = vectors.where(C.is_resolved(F.col("status"))).select("approved", "closed", "status", vector_to_array("features").alias("x")).toPandas()
    X, y = np.array(closed["x"].tolist()), (closed["status"] == C.DEFAULT).to_numpy().astype(float)
    known = ((closed["approved"] < year) & (closed["closed"] < year)).to_numpy()
    n, n1 = known.sum(), y[known].sum()
    beta, _ = _newton(X[known], y[known], np.where(y[known] == 1, n / (2 * n1), n / (2 * (n - n1))))
    new = (closed["approved"] == year).to_numpy()
    z = (X @ beta)[new]
    difference = z[y[new] == 1][:, None] - z[y[new] == 0]
    assert math.isclose(rows[year].roc_auc, np.mean((difference > 1e-9) + (abs(difference) <= 1e-9) / 2), rel_tol=0.02)


def test_calibrated_pds_sum_to_the_defaults(spark, sf001):
    found = UW.calibrated_underwriting_run(spark, sf001)
    out = output_path(spark, sf001, "calibrated_underwriting")
    loans = read_stored(spark, f"{out}/{UW.SCORED_TABLE}")
    closed = loans.where(C.is_resolved(F.col("status")))
    expected, actual = closed.agg(F.sum("calibrated_pd"), F.count_if(C.is_default(F.col("status")))).first()
    assert actual > 0 and math.isclose(expected, actual, rel_tol=1e-9)
    assert read_stored(spark, f"{out}/{UW.LOSSES_TABLE}").count() == loans.select("naics_sector").distinct().count()
    assert_same(found.select("application_id", "decision"), duck(sf001), UW.UNDERWRITING_DECISION_SQL)
    p, q = F.col("predicted_pd"), F.col("calibrated_pd")
    factors = loans.select((q * (1 - p) / (p * (1 - q))).alias("k")).union(found.where(p.isNotNull()).select(q * (1 - p) / (p * (1 - q))))
    least, most = factors.agg(F.min("k"), F.max("k")).first()
    assert math.isclose(least, most, rel_tol=1e-6) and most < 1
    score = 100 * q
    rule = F.when((score > 13) | (F.col("segment_action") == "Tighten"), "Tighten").when((score < 6) & (F.col("segment_action") == "Grow"), "Grow").otherwise("Maintain")
    assert found.where(~F.col("calibrated_decision").eqNullSafe(F.when(p.isNotNull(), rule))).count() == 0


def test_no_calibration_without_exactly_one_factor(spark, sf0001):
    closed = labelled(scored_loans(spark, sf0001))
    for target in (0, 1):
        assert M.calibration_factor(M.outcomes_by_pd(closed.where(F.col("target") == target))) is None
    assert M.calibration_factor(M.outcomes_by_pd(closed.limit(0))) is None
    certain = spark.createDataFrame([(1.0, 1), (0.0, 0)], "predicted_pd double, target int")
    assert M.calibration_factor(M.outcomes_by_pd(certain)) is None
    far = spark.createDataFrame([(1e-12, 1), (1e-12, 0), (1e-9, 0)], "predicted_pd double, target int")
    factor = M.calibration_factor(M.outcomes_by_pd(far))
    assert math.isclose(sum(factor * p / (factor * p + 1 - p) for p in (1e-12, 1e-12, 1e-9)), 1, rel_tol=1e-9)
