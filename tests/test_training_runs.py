import json
import os

import pytest
from pyspark.sql import functions as F

from lendscope.functions.scoring import score_loans
from lendscope.operators import scorecard as SC
from lendscope.plans import modeling as MD
from lendscope.plans import runs
from lendscope.plans.ingest import LOANS_TABLE, REJECTS_TABLE, extract_scan, loans
from lendscope.sources import model_document as D
from lendscope.sources.tables import read_stored


def _csv(spark, path):
    return spark.read.option("header", True).csv(path)


def _document_params(spark, path):
    return D.params_from_document(D.load_document(spark, path))


def test_stopped_run_goes_on_at_the_unfinished_stage(spark, sf0001, tmp_path, monkeypatch):
    out, ingested, fail = str(tmp_path / "run"), [], [True]
    ingest, step = runs.ingest_loans, runs.run_model_step

    def stopping(*args):
        if fail.pop():
            raise RuntimeError("stopped")
        return step(*args)

    monkeypatch.setattr(runs, "ingest_loans", lambda *args: ingested.append(1) or ingest(*args))
    monkeypatch.setattr(runs, "run_model_step", stopping)
    with pytest.raises(RuntimeError):
        runs.risk_run(spark, sf0001, out)
    fail.append(False)
    card = runs.risk_run(spark, sf0001, out)
    assert len(ingested) == 1

    # Every output of the run.
    stored = read_stored(spark, f"{out}/ingest/{LOANS_TABLE}")
    scored = read_stored(spark, f"{out}/model/{MD.SCORED_TABLE}")
    assert stored.count() == scored.count() == loans(spark, sf0001).count()
    assert stored.count() + read_stored(spark, f"{out}/ingest/{REJECTS_TABLE}").count() == extract_scan(spark, sf0001).count()
    params = _document_params(spark, f"{out}/model/model_document")
    again = score_loans(stored, params)
    assert abs(scored.agg(F.sum("expected_loss")).first()[0] / again.agg(F.sum("expected_loss")).first()[0] - 1) < 1e-12
    assert sorted(card.collect()) == sorted(SC.segment_scorecard(scored).collect())
    rows = {name: _csv(spark, f"{out}/exports/{name}").count() for name in runs.EXPORTS}
    sectors, states = (stored.select(x).distinct().count() for x in ("naics_sector", "state"))
    assert rows == {
        "industry_risk_ranking": sectors, "state_risk_ranking": states, "segment_scorecard": card.count(),
        "expected_loss_summary": sectors, "model_feature_importance": sectors + states + 2,
    }
    [part] = [x for x in os.listdir(f"{out}/exports/model_metrics") if x.endswith(".json")]
    with open(f"{out}/exports/model_metrics/{part}") as file:
        assert list(json.load(file)) == MD.METRIC_COLUMNS

    fail.append(False)
    runs.risk_run(spark, sf0001, out)  # a finished run starts anew
    assert len(ingested) == 2


def test_model_step_counts_and_metrics(spark, sf0001):
    row = MD.model_training_run(spark, sf0001).first()
    sizes = [r["count"] for r in MD.labelled(loans(spark, sf0001)).groupBy("target").count().collect()]
    held = sum(int(n * 0.2 + 0.5) for n in sizes)
    assert (row.n_train, row.n_holdout) == (sum(sizes) - held, held)

    result = MD.train(MD.stored_for_training(spark, sf0001))
    pairs = [(r.predicted_pd, r.target) for r in result.holdout_scored.collect()]
    assert len(pairs) == held
    defaults, repaid = ([pd for pd, target in pairs if target == x] for x in (1, 0))
    won = sum((a > b) + (a == b) / 2 for a in defaults for b in repaid)
    right = sum((pd > 0.5) == (target == 1) for pd, target in pairs)
    assert row.roc_auc == pytest.approx(won / (len(defaults) * len(repaid)), abs=1e-6)
    assert row.accuracy == pytest.approx(right / held)


def test_scored_portfolio_has_the_fitted_probabilities(spark, sf0001):
    terms = {r.feature: r.coefficient for r in MD.fit_default_model(spark, sf0001).collect()}
    stats = {r.feature: r for r in MD.standard_scale(spark, sf0001).collect()}
    rows = loans(spark, sf0001)
    z = F.lit(terms["intercept"])
    for name in ("loan_amount", "term_months"):
        z = z + terms[name] * (F.col(name) - stats[name].center) / stats[name].spread
    for name in ("naics_sector", "state"):
        levels = {k.removeprefix(f"{name}_"): v for k, v in terms.items() if k.startswith(f"{name}_")}
        z = z + F.create_map(*[F.lit(x) for item in levels.items() for x in item])[F.col(name)]
    expected = sorted((r.loan_id, r.pd) for r in rows.select("loan_id", (1 / (1 + F.exp(-z))).alias("pd")).collect())
    found = sorted(tuple(r) for r in MD.score_portfolio(spark, sf0001).collect())
    assert [i for i, _ in found] == [i for i, _ in expected]
    assert all(abs(a - b) < 1e-6 for (_, a), (_, b) in zip(found, expected))
