import datetime as dt

import pytest
from pyspark.sql import functions as F

from lendscope.functions import cleansing as C
from lendscope.functions.scoring import ModelParams, score_loans
from lendscope.operators import model as M
from lendscope.operators import ranking as R
from lendscope.operators import scorecard as SC
from lendscope.operators import underwriting as U
from lendscope.policy import Policy


def _one(spark, fn, values, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def test_amount_too_large_for_a_double_is_unreadable(spark):
    assert _one(spark, C.clean_amount, ["1e400", "-1e400", "1e300"]) == [0.0, 0.0, 1e300]


def test_clean_amount(spark):
    got = _one(spark, C.clean_amount,
               ["$1,234.50", " 5000 ", "-$5", "1e3", "(500)", "tbd", "12d", None, "inf", "1_000", " 7　"])
    assert got == [1234.5, 5000.0, -5.0, 1000.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 7.0]


def test_clean_sector(spark):
    got = _one(spark, C.clean_sector,
               ["722511", "722511.0", " 23 ", "abc", "7", "7.25", "0", "012345", None, "9.5"])
    assert got == ["72", "72", "23", "ab", "Unknown", "Unknown", "Unknown", "Unknown", "Unknown", "Unknown"]


def test_clean_state(spark):
    got = _one(spark, C.clean_state, [" ca ", "\ttx", "ZZ", "Texas", "C", None, "ca\t", "U.S."])
    assert got == ["CA", "TX", "ZZ", "Unknown", "Unknown", "Unknown", "CA", "Unknown"]


def test_clean_date(spark):
    d = dt.date(2021, 3, 5)
    values = ["2021-03-05", "3/5/2021", "05-MAR-21", "5-Mar-2021", "05-Mar-68", "05-Mar-69",
              "2021-03-05 10:00:00", "March 5, 2021", "Mar 5, 2021", "2021/03/05", "20210305",
              "25/12/2021", "2021-02-30", "not a date", None, "00/00/0000", "3/05/2021"]
    want = [d, d, d, d, dt.date(2068, 3, 5), dt.date(1969, 3, 5), d, d, d, d, d,
            dt.date(2021, 12, 25), None, None, None, None, d]
    assert _one(spark, C.clean_date, values) == want


def test_clean_status(spark):
    got = _one(spark, C.clean_status,
               ["CHGOFF", "paid after default", "P I F", "pif", "UNPAID", "EXEMPT", "CHARGED OFF", None, "ChgOff "])
    assert got == ["default", "default", "paid-in-full", "paid-in-full", "paid-in-full",
                   "current", "current", "current", "default"]


def test_clean_term(spark):
    assert _one(spark, C.clean_term, ["84", "84.9", "0", "-12", "x", None, "120.0"]) == [84, 84, 0, -12, 60, 60, 120]


def _loans_with_counts(spark, groups):
    """Loans of key k with d defaults and r - d repayments per (k, d, r)."""
    rows = []
    n = 0
    for key, d, r in groups:
        for j in range(max(r, 1)):
            status = "default" if j < d else ("paid-in-full" if j < r else "current")
            rows.append((n, key, key, 100.0, status))
            n += 1
    return spark.createDataFrame(rows, "loan_id bigint, naics_sector string, state string, loan_amount double, status string")


def test_rank_is_dense_on_unrounded_rate(spark):
    loans = _loans_with_counts(spark, [("a", 311, 5166), ("b", 8, 133), ("c", 6, 203), ("d", 6, 203), ("e", 0, 0)])
    got = [(r["naics_sector"], r["default_rate_pct"], r["risk_rank"])
           for r in R.industry_risk_ranking(loans).collect()]
    assert got == [("a", 6.02, 1), ("b", 6.02, 2), ("c", 2.96, 3), ("d", 2.96, 3), ("e", 0.0, 4)]


def test_ranking_rounds_half_away_scorecard_half_even(spark):
    loans = _loans_with_counts(spark, [("a", 1, 32)]).withColumn("predicted_pd", F.lit(0.5))
    scored = loans.withColumn("expected_loss", F.col("predicted_pd") * F.col("loan_amount"))
    assert R.industry_risk_ranking(loans).first()["default_rate_pct"] == 3.13
    assert SC.segment_scorecard(scored).first()["observed_default_rate_pct"] == 3.12


def _segments(spark, els):
    return spark.createDataFrame([(f"s{i}", "XX", float(e)) for i, e in enumerate(els)],
                                 "naics_sector string, state string, total_expected_loss double")


@pytest.mark.parametrize("n,want", [(10, 1e9), (11, 10.0), (12, 10.9)])
def test_el_threshold(spark, n, want):
    got = SC.el_concentration_threshold(_segments(spark, range(1, n + 1))).first()
    assert got["segment_count"] == n
    assert got["el_threshold"] == pytest.approx(want)


def test_policy_boundaries(spark):
    rows = [(5.999, 1.0), (6.0, 1.0), (13.0, 1.0), (13.001, 1.0), (0.0, 1.0), (0.0, 50.0), (3.0, 49.999)]
    df = spark.createDataFrame(rows, "rate double, el double")
    act = SC.recommended_action(F.col("rate"), F.col("el"), F.lit(50.0))
    got = [r[0] for r in df.select(act).collect()]
    assert got == ["Grow", "Maintain", "Maintain", "Tighten", "Grow", "Tighten", "Grow"]


def test_expected_loss_needs_pd(spark):
    loans = _loans_with_counts(spark, [("a", 1, 2)])
    with pytest.raises(ValueError):
        SC.segment_stats(loans)


def test_zero_exposure_gives_null_ratio(spark):
    loans = _loans_with_counts(spark, [("a", 1, 2)]).withColumn("loan_amount", F.lit(0.0))
    scored = loans.withColumn("predicted_pd", F.lit(0.2)).withColumn("expected_loss", F.lit(0.0))
    assert SC.segment_stats(scored).first()["expected_loss_ratio_pct"] is None


def test_metrics_from_counts(spark):
    rows = [(0.9, 1)] * 439 + [(0.9, 0)] * 2768 + [(0.1, 1)] * 154 + [(0.1, 0)] * 5787
    df = spark.createDataFrame(rows, "predicted_pd double, target int")
    m = M.classification_metrics(df).first()
    assert (m["tp"], m["fp"], m["fn"], m["tn"]) == (439, 2768, 154, 5787)
    assert m["accuracy"] == pytest.approx(0.680586, abs=1e-6)
    assert m["precision"] == pytest.approx(0.136888, abs=1e-6)
    assert m["recall"] == pytest.approx(0.740304, abs=1e-6)
    assert m["f1_score"] == pytest.approx(0.231053, abs=1e-6)


def test_metrics_zero_denominators(spark):
    df = spark.createDataFrame([(0.1, 0), (0.2, 0)], "predicted_pd double, target int")
    m = M.classification_metrics(df).first()
    assert (m["precision"], m["recall"], m["f1_score"], m["accuracy"]) == (0.0, 0.0, 0.0, 1.0)


def test_auc_without_both_classes_is_null(spark):
    df = spark.createDataFrame([(0.1, 0), (0.2, 0)], "predicted_pd double, target int")
    assert M.roc_auc(df).first()["roc_auc"] is None


def test_decision_rules(spark):
    rows = [(0.01, "Tighten"), (0.01, "Grow"), (0.01, "Maintain"), (0.10, "Grow"), (0.14, "Grow"), (None, "Grow")]
    df = spark.createDataFrame(rows, "pd double, action string")
    got = [r[0] for r in df.select(U.decision(F.col("pd"), F.col("action"))).collect()]
    assert got == ["Tighten", "Grow", "Maintain", "Maintain", "Tighten", None]


def test_reason_cutoffs(spark):
    params = ModelParams({"naics_sector_11": 0.3, "naics_sector_22": -0.31, "state_AA": 0.15, "state_BB": -0.16})
    rows = [(1, 50_000.0, 60, "11", "AA"), (2, 100_000.0, 240, "22", "BB"),
            (3, 1_000_000.0, 120, None, None), (4, 2_000_000.0, None, "99", "CC")]
    apps = spark.createDataFrame(rows, "application_id bigint, loan_amount double, term_months int, naics_sector string, state string")
    got = {}
    for r in U.reason_codes_long(apps, params).collect():
        got.setdefault(r["application_id"], []).append((r["factor"], r["direction"]))
    assert got[1] == [("industry", "neutral"), ("term", "raises"), ("amount", "raises")]
    assert got[2] == [("industry", "lowers"), ("term", "lowers"), ("state", "lowers")]
    assert got[3] == [("industry", "neutral")]
    assert got[4] == [("industry", "neutral"), ("amount", "lowers")]


def test_validation_codes_in_order(spark):
    loans = spark.createDataFrame([("CA", "72")], "state string, naics_sector string")
    states = loans.select(F.col("state").alias("_known_state")).distinct()
    sectors = loans.select(F.col("naics_sector").alias("_known_sector")).distinct()
    rows = [(1, 5000.0, 12, "72", "CA"), (2, 4999.0, 13, "Unknown", "ca"), (3, None, None, None, None),
            (4, 5_000_000.0, 360, "72", "CA"), (5, 5_000_001.0, 372, "11", "CA")]
    apps = spark.createDataFrame(rows, "application_id bigint, loan_amount double, term_months int, naics_sector string, state string")
    got = {r[0]: (r[1], r[2]) for r in U.with_violations(apps, states, sectors, Policy())
           .select("application_id", "violations", "valid").collect()}
    assert got[1] == ([], True)
    assert got[2] == (["amount_range", "term_grid", "state_unknown", "sector_unknown"], False)
    assert got[3] == (["amount_range", "term_grid", "state_unknown", "sector_unknown"], False)
    assert got[4] == ([], True)
    assert got[5] == (["amount_range", "term_grid", "sector_unknown"], False)


def test_unknown_category_adds_nothing(spark):
    params = ModelParams({"intercept": -1.0, "naics_sector_11": 2.0})
    loans = spark.createDataFrame([(1, 10.0, 12, "99", "ZZ"), (2, 10.0, 12, None, None)],
                                  "loan_id bigint, loan_amount double, term_months int, naics_sector string, state string")
    pds = [r[0] for r in score_loans(loans, params).select("predicted_pd").collect()]
    assert pds == [pytest.approx(1 / (1 + 2.718281828459045))] * 2
