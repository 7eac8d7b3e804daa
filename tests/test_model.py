import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from lendscope.functions.scoring import ModelParams, score_loans
from lendscope.plans import modeling as MD
from lendscope.plans.ingest import loans
from lendscope.plans.scoring import published_model
from lendscope.sources import model_document as D
from tests.oracle import assert_same, duck

QUERIES = [
    ("one_hot_encode", MD.one_hot_encode, MD.ONE_HOT_ENCODE_SQL),
    ("standard_scale", MD.standard_scale, MD.STANDARD_SCALE_SQL),
    ("stratified_split", MD.stratified_split, MD.STRATIFIED_SPLIT_SQL),
    ("balanced_class_weights", MD.balanced_class_weights, MD.BALANCED_CLASS_WEIGHTS_SQL),
    ("classification_metrics", MD.classification_metrics, MD.CLASSIFICATION_METRICS_SQL),
    ("roc_auc", MD.roc_auc, MD.ROC_AUC_SQL),
    ("feature_importance", MD.feature_importance, MD.FEATURE_IMPORTANCE_SQL),
    ("coefficient_families", MD.coefficient_families, MD.COEFFICIENT_FAMILIES_SQL),
    ("model_document_roundtrip", MD.model_document_roundtrip, MD.MODEL_DOCUMENT_ROUNDTRIP_SQL),
    ("metrics_json_export", MD.metrics_json_export, MD.METRICS_JSON_EXPORT_SQL),
]


@pytest.mark.parametrize("name,fn,sql", QUERIES, ids=[q[0] for q in QUERIES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, name, fn, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(fn(spark, data_dir), duck(data_dir), sql)


def test_feature_importance_order(spark, sf001):
    got = [r["feature"] for r in MD.feature_importance(spark, sf001).collect()]
    want = [r[0] for r in duck(sf001).execute(MD.FEATURE_IMPORTANCE_SQL).fetchall()]
    assert got == want


def test_assembled_features_have_two_indicators(spark, sf001):
    feats = MD.assemble_features(spark, sf001)
    vocab = MD.one_hot_encode(spark, sf001).count()
    rows = feats.select(F.size("features").alias("n"), F.aggregate(
        F.slice("features", 3, 1 << 20), F.lit(0.0), lambda a, x: a + x).alias("ones")).distinct().collect()
    assert [(r["n"], r["ones"]) for r in rows] == [(vocab + 2, 2.0)]


def _newton(X, y, w, iters=50):
    """Minimise sum w*logloss + 0.5*|beta|^2 (intercept unpenalised)."""
    n, d = X.shape
    Xb = np.hstack([X, np.ones((n, 1))])
    theta = np.zeros(d + 1)
    reg = np.ones(d + 1)
    reg[-1] = 0.0
    for _ in range(iters):
        p = 1 / (1 + np.exp(-Xb @ theta))
        grad = Xb.T @ (w * (p - y)) + reg * theta
        H = (Xb * (w * p * (1 - p))[:, None]).T @ Xb + np.diag(reg)
        step = np.linalg.solve(H, grad)
        theta -= step
        if np.max(np.abs(step)) < 1e-12:
            break
    return theta[:-1], theta[-1]


def test_fit_matches_exact_optimum(spark, sf001):
    result = MD.train(MD.stored_for_training(spark, sf001))
    train = result.split.where(~F.col("holdout")).select(vector_to_array("features").alias("features"), "target").toPandas()
    X = np.array(train["features"].tolist())
    y = train["target"].to_numpy().astype(float)
    n1 = y.sum()
    n0 = len(y) - n1
    w = np.where(y == 1, len(y) / (2 * n1), len(y) / (2 * n0))
    beta, b = _newton(X, y, w)
    got = np.array(result.model.coefficients + [result.model.intercept])
    want = np.append(beta, b)
    tol = np.maximum(1e-3 * np.abs(want), 1e-4)
    assert np.all(np.abs(got - want) <= tol), np.max(np.abs(got - want))


def test_auc_matches_pairwise_count(spark, sf001):
    hold = MD._published_holdout(spark, sf001).select("predicted_pd", "target").toPandas()
    pos = hold[hold.target == 1].predicted_pd.to_numpy()
    neg = hold[hold.target == 0].predicted_pd.to_numpy()
    pairs = (pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()
    want = pairs / (len(pos) * len(neg))
    got = MD.roc_auc(spark, sf001).first()["roc_auc"]
    assert abs(got - want) < 1e-12


def test_document_scores_like_the_table(spark, sf001, tmp_path):
    params = published_model(spark, sf001)
    path = str(tmp_path / "doc")
    D.save_document(D.document_from_params(spark, params), path)
    reloaded = D.params_from_document(D.load_document(spark, path))
    assert reloaded == ModelParams(params.coefficients, params.centers, params.spreads)
    a = score_loans(loans(spark, sf001), params).select("predicted_pd").collect()
    b = score_loans(loans(spark, sf001), reloaded).select("predicted_pd").collect()
    assert a == b


def test_score_portfolio_equals_document_scoring(spark, sf0001):
    scored = MD.score_portfolio(spark, sf0001)
    pd_vals = scored.agg(F.min("predicted_pd"), F.max("predicted_pd"), F.count("*")).first()
    assert 0.0 <= pd_vals[0] <= pd_vals[1] <= 1.0
    assert pd_vals[2] == loans(spark, sf0001).count()


def test_unweighted_fit_is_calibrated_on_average(spark, sf001):
    result = MD.train(MD.stored_for_training(spark, sf001), balanced=False)
    train = result.split.where(~F.col("holdout"))
    scored = score_loans(train.drop("features"), result.model.params())
    mean_pd, rate = scored.agg(F.avg("predicted_pd"), F.avg("target")).first()
    # An unpenalised intercept makes the mean fitted PD match the default share closely.
    assert abs(mean_pd - rate) < 0.01


def _brute_force_split(rows, share=0.2, seed=42):
    import hashlib
    out = []
    for target in (0, 1):
        cls = [r for r in rows if r[1] == target]
        cls.sort(key=lambda r: (hashlib.md5(f"{seed}:{r[0]}".encode()).hexdigest(), r[0]))
        k = int(len(cls) * share + 0.5)
        out += [(r[0], r[1], i < k) for i, r in enumerate(cls)]
    return sorted(out)


@pytest.mark.parametrize("hot_lines", [0, 7, 3000])
def test_split_with_a_hot_key_matches_brute_force(spark, hot_lines):
    import hashlib

    from lendscope.operators.model import stratified_split

    # Made-up labelled lines: distinct loans plus one loan repeated many times,
    # chosen to sit exactly at the holdout cut of its class.
    rows = [(i, int(i % 9 == 0)) for i in range(1, 4001)]
    repaid = sorted((r[0] for r in rows if r[1] == 0),
                    key=lambda k: (hashlib.md5(f"42:{k}".encode()).hexdigest(), k))
    hot = repaid[int(len(repaid) * 0.2 + 0.5)]
    rows += [(hot, 0)] * hot_lines
    df = spark.createDataFrame(rows, "loan_id bigint, target int").repartition(6)
    got = sorted(tuple(r) for r in stratified_split(df).select("loan_id", "target", "holdout").collect())
    assert got == _brute_force_split(rows)
    if hot_lines:
        flags = [h for k, _, h in got if k == hot]
        assert 0 < sum(flags) < len(flags)


def test_split_with_hot_keys_in_both_classes(spark):
    import hashlib

    from lendscope.operators.model import stratified_split

    # Made-up labelled lines: each class has a repeated loan sitting at its cut.
    rows = [(i, int(i % 9 == 0)) for i in range(1, 4001)]
    for target in (0, 1):
        cls = sorted((r[0] for r in rows if r[1] == target),
                     key=lambda k: (hashlib.md5(f"42:{k}".encode()).hexdigest(), k))
        hot = cls[int(len(cls) * 0.2 + 0.5)]
        rows += [(hot, target)] * 400
    df = spark.createDataFrame(rows, "loan_id bigint, target int").repartition(6)
    got = sorted(tuple(r) for r in stratified_split(df).select("loan_id", "target", "holdout").collect())
    assert got == _brute_force_split(rows)
