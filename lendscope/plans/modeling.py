"""Default-model jobs: encode, scale, split, weight, fit, evaluate, export, score."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.functions.scoring import ModelParams, score_loans
from lendscope.operators import model as M
from lendscope.plans import sqltext as S
from lendscope.plans.ingest import loans
from lendscope.plans.scoring import MODEL_TABLE, published_model
from lendscope.session import output_path
from lendscope.sources import model_document as D
from lendscope.sources.exports import write_csv_export, write_json_object
from lendscope.sources.tables import read_table, replace_table

SEED = 42
HOLDOUT_SHARE = 0.2
TRAINING_COLUMNS = ["loan_id", "loan_amount", "naics_sector", "state", "term_months", "status"]
METRIC_COLUMNS = ["accuracy", "precision", "recall", "f1_score", "roc_auc"]


def labelled(loans_df: DataFrame) -> DataFrame:
    """Resolved loans with every loan column and the 0/1 target."""
    return loans_df.where(F.col("status").isin("default", "paid-in-full")).withColumn(
        "target", (F.col("status") == "default").cast("int")
    )


def split_resolved(loans_df: DataFrame) -> DataFrame:
    """Resolved loans with their target and the repeatable 80/20 holdout flag."""
    return M.stratified_split(labelled(loans_df), seed=SEED, holdout_share=HOLDOUT_SHARE)


# ------------------------------------------------------------ simple queries

def one_hot_encode(spark, data_dir):
    """The model's category vocabulary: one indicator per sector and state seen in any loan."""
    return M.one_hot_vocabulary(loans(spark, data_dir))


ONE_HOT_ENCODE_SQL = S.with_loans(
    """SELECT feature, CAST(row_number() OVER (ORDER BY kind, code COLLATE "binary") + 1 AS INTEGER) AS position, n AS loans
FROM (SELECT 0 AS kind, naics_sector AS code, 'naics_sector_' || naics_sector AS feature, count(*) AS n
      FROM loans GROUP BY naics_sector
      UNION ALL
      SELECT 1, state, 'state_' || state, count(*) FROM loans GROUP BY state) v"""
)


def standard_scale(spark, data_dir):
    """Center (mean) and spread (population deviation) of loan amount and term over all loans."""
    return M.scaling_statistics(loans(spark, data_dir))


STANDARD_SCALE_SQL = S.with_loans(
    """SELECT 'loan_amount' AS feature, avg(loan_amount) AS center,
  CASE WHEN stddev_pop(loan_amount) = 0 THEN 1.0 ELSE stddev_pop(loan_amount) END AS spread FROM loans
UNION ALL
SELECT 'term_months', avg(term_months),
  CASE WHEN stddev_pop(term_months) = 0 THEN 1.0 ELSE stddev_pop(term_months) END FROM loans"""
)


def _vocab_and_scaling(loans_df: DataFrame) -> tuple[M.Vocabulary, M.Scaling]:
    return M.Vocabulary.from_loans(loans_df), M.collect_scaling(M.scaling_statistics(loans_df))


def assemble_features(spark, data_dir):
    """Each closed loan's feature vector: scaled amount and term, then one indicator per level."""
    loans_df = loans(spark, data_dir)
    vocab, scaling = _vocab_and_scaling(loans_df)
    return labelled(loans_df).select("loan_id", "target", M.feature_array(vocab, scaling).alias("features"))


def stratified_split(spark, data_dir):
    """Closed loans split 80/20 into training and holdout per class, repeatably."""
    return split_resolved(loans(spark, data_dir)).select("loan_id", "target", "holdout")


_LINE_PD = S.pd_sql("l.loan_amount", "l.term_months", "l.naics_sector", "l.state")

SPLIT_SQL_BODY = f"""split AS (
  SELECT loan_id, target, pd,
    row_number() OVER (PARTITION BY target ORDER BY md5('42:' || CAST(loan_id AS VARCHAR)), loan_id)
      <= floor(0.2 * count(*) OVER (PARTITION BY target) + 0.5) AS holdout
  FROM (SELECT loan_id, CASE WHEN status = 'default' THEN 1 ELSE 0 END AS target, {_LINE_PD} AS pd
        FROM loans l WHERE status IN ('default', 'paid-in-full')) r)"""

STRATIFIED_SPLIT_SQL = S.with_loans(f", {SPLIT_SQL_BODY}\nSELECT loan_id, target, holdout FROM split").replace(
    ")\n, split", "),\nsplit", 1
)


def balanced_class_weights(spark, data_dir):
    """Per class, training lines and the weight that makes both classes count equally."""
    return M.class_weights(split_resolved(loans(spark, data_dir)))


BALANCED_CLASS_WEIGHTS_SQL = S.with_loans(
    f", {SPLIT_SQL_BODY}\n"
    """SELECT CAST(target AS INTEGER) AS target, count(*) AS rows,
  sum(count(*)) OVER () / (2.0 * count(*)) AS weight
FROM split WHERE NOT holdout GROUP BY target"""
)


def _published_holdout(spark, data_dir) -> DataFrame:
    split = split_resolved(loans(spark, data_dir))
    return score_loans(split.where(F.col("holdout")), published_model(spark, data_dir))


def classification_metrics(spark, data_dir):
    """Holdout confusion counts, accuracy, precision, recall and F1 of the published model."""
    return M.classification_metrics(_published_holdout(spark, data_dir))


def roc_auc(spark, data_dir):
    """Exact holdout ROC AUC of the published model (ties count half)."""
    return M.roc_auc(_published_holdout(spark, data_dir))


_HOLDOUT_SQL = f", {SPLIT_SQL_BODY},\nhold AS (SELECT target, pd FROM split WHERE holdout)\n"


_METRICS_BODY = """SELECT tp, fp, fn, tn,
  CASE WHEN tp + fp + fn + tn > 0 THEN (tp + tn) / (tp + fp + fn + tn) ELSE 0.0 END AS accuracy,
  CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision,
  CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS recall,
  CASE WHEN tp + fp > 0 AND tp + fn > 0 AND tp > 0
       THEN 2.0 * (tp / (tp + fp)) * (tp / (tp + fn)) / ((tp / (tp + fp)) + (tp / (tp + fn))) ELSE 0.0 END AS f1_score
FROM (SELECT count(*) FILTER (WHERE pd > 0.5 AND target = 1) AS tp,
             count(*) FILTER (WHERE pd > 0.5 AND target = 0) AS fp,
             count(*) FILTER (WHERE pd <= 0.5 AND target = 1) AS fn,
             count(*) FILTER (WHERE pd <= 0.5 AND target = 0) AS tn FROM hold) c"""

_AUC_BODY = """SELECT count(*) FILTER (WHERE target = 1) AS positives, count(*) FILTER (WHERE target = 0) AS negatives,
  CASE WHEN count(*) FILTER (WHERE target = 1) > 0 AND count(*) FILTER (WHERE target = 0) > 0 THEN
    (sum(avg_rank) FILTER (WHERE target = 1)
      - count(*) FILTER (WHERE target = 1) * (count(*) FILTER (WHERE target = 1) + 1) / 2.0)
    / (count(*) FILTER (WHERE target = 1) * count(*) FILTER (WHERE target = 0)) END AS roc_auc
FROM (SELECT target, rank() OVER (ORDER BY pd) + (count(*) OVER (PARTITION BY pd) - 1) / 2.0 AS avg_rank
      FROM hold) r"""

CLASSIFICATION_METRICS_SQL = S.with_loans(_HOLDOUT_SQL + _METRICS_BODY)
ROC_AUC_SQL = S.with_loans(_HOLDOUT_SQL + _AUC_BODY)
METRICS_JSON_EXPORT_SQL = S.with_loans(
    _HOLDOUT_SQL.rstrip("\n")
    + f",\nmetrics AS ({_METRICS_BODY}),\nauc AS ({_AUC_BODY})\n"
    + "SELECT accuracy, precision, recall, f1_score, roc_auc FROM metrics, auc"
)


def _model_table(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, MODEL_TABLE)


def feature_importance(spark, data_dir):
    """The published model's coefficients, strongest first, for interpretation."""
    return M.feature_importance(_model_table(spark, data_dir))


FEATURE_IMPORTANCE_SQL = """SELECT feature, coefficient, abs(coefficient) AS abs_coefficient
FROM risk_model WHERE feature <> 'intercept' ORDER BY abs_coefficient DESC, feature COLLATE "binary" """


def coefficient_families(spark, data_dir):
    """The published model's coefficients grouped into intercept, numeric, industry and state effects."""
    return M.coefficient_families(_model_table(spark, data_dir))


COEFFICIENT_FAMILIES_SQL = """SELECT feature,
  CASE WHEN feature = 'intercept' THEN 'intercept'
       WHEN feature IN ('loan_amount', 'term_months') THEN 'numerical'
       WHEN starts_with(feature, 'naics_sector_') THEN 'industry'
       WHEN starts_with(feature, 'state_') THEN 'state' END AS family,
  CASE WHEN feature = 'intercept' THEN NULL
       WHEN feature IN ('loan_amount', 'term_months') THEN feature
       WHEN starts_with(feature, 'naics_sector_') THEN substr(feature, 14)
       WHEN starts_with(feature, 'state_') THEN substr(feature, 7) END AS level,
  coefficient,
  CASE WHEN feature IN ('loan_amount', 'term_months') THEN center END AS center,
  CASE WHEN feature IN ('loan_amount', 'term_months') THEN spread END AS spread
FROM risk_model"""


def model_document_roundtrip(spark, data_dir):
    """Save the published model as a document, reload it, list its terms."""
    path = output_path(spark, data_dir, "model", "published_model_document")
    D.save_document(D.document_from_table(_model_table(spark, data_dir)), path)
    return D.document_terms(D.load_document(spark, path))


MODEL_DOCUMENT_ROUNDTRIP_SQL = "SELECT feature, coefficient, center, spread FROM risk_model"


def metrics_row(holdout_scored: DataFrame) -> DataFrame:
    """The five holdout metrics as one row."""
    outcomes = M.outcomes_by_pd(holdout_scored)
    return M.metrics_of_outcomes(outcomes).join(M.auc_of_outcomes(outcomes)).select(*METRIC_COLUMNS)  # one row each


def publish_metrics(spark: SparkSession, metrics: DataFrame, path: str) -> DataFrame:
    """Write the metrics as one JSON object and read it back, keys in fixed order."""
    write_json_object(metrics, path)
    schema = ", ".join(f"{c} double" for c in METRIC_COLUMNS)
    return spark.read.schema(schema).json(path).select(*METRIC_COLUMNS)


def metrics_json_export(spark, data_dir):
    """Publish the published model's holdout metrics as one JSON document."""
    path = output_path(spark, data_dir, "exports", "model_metrics")
    return publish_metrics(spark, metrics_row(_published_holdout(spark, data_dir)), path)


# ------------------------------------------------------------------ training

@dataclass
class TrainingResult:
    model: M.FittedModel
    n_train: int
    n_holdout: int
    holdout_scored: DataFrame
    split: DataFrame


def stored_for_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loans of an extract, stored once with the columns that training and scoring read."""
    return replace_table(loans(spark, data_dir).select(*TRAINING_COLUMNS), output_path(spark, data_dir, "training", "loans"))


def train(loans_df: DataFrame, c: float = 1.0, balanced: bool = True) -> TrainingResult:
    """Label, encode, split, weight and fit. ``loans_df`` should be a stored table, since it is read again.

    With ``balanced`` (the default) each class carries half of the total
    weight, which makes defaults count as much as repayments but inflates the
    PD well above observed default rates; ``balanced=False`` fits unweighted
    and gives calibrated probabilities.
    """
    known = M.training_profile(loans_df, SEED)
    split = M.stratified_split(labelled(loans_df), seed=SEED, holdout_share=HOLDOUT_SHARE, counts=known.prefixes)
    sizes = {target: sum(own.values()) for target, own in known.prefixes.items()}
    held = {target: math.floor(n * HOLDOUT_SHARE + 0.5) for target, n in sizes.items()}
    rows = {target: n - held[target] for target, n in sizes.items() if n > held[target]}
    n_train = sum(rows.values())
    weights = {target: (n_train / (2.0 * n) if balanced else 1.0) for target, n in rows.items()}
    vectors = M.with_feature_vectors(split, known.vocab, known.scaling)
    fitted = M.fit_logistic(vectors.where(~F.col("holdout")), weights, known.vocab, known.scaling, c=c,
                            sum_weights=sum(weights[target] * n for target, n in rows.items()))
    holdout_scored = score_loans(split.where(F.col("holdout")), fitted.params())
    return TrainingResult(fitted, n_train, sum(held.values()), holdout_scored, vectors)


def coefficient_frame(spark: SparkSession, fitted: M.FittedModel) -> DataFrame:
    """A fitted model's coefficients as (feature, coefficient) rows, intercept last."""
    return spark.createDataFrame(fitted.rows(), "feature string, coefficient double")


def fit_default_model(spark, data_dir):
    """Fit the weighted L2 logistic default model on the training split; one row per coefficient."""
    return coefficient_frame(spark, train(stored_for_training(spark, data_dir)).model)


def score_portfolio(spark, data_dir):
    """Every loan scored with the freshly fitted model."""
    loans_df = stored_for_training(spark, data_dir)
    return score_loans(loans_df, train(loans_df).model.params()).select("loan_id", "predicted_pd")


SCORED_TABLE = "scored_loans"


def run_model_step(spark: SparkSession, loans_table: DataFrame, out_dir: str,
                   export_dir: str) -> tuple[DataFrame, ModelParams]:
    """The model step over a stored loans table; returns the metrics row and the model."""
    result = train(loans_table)
    metrics = publish_metrics(spark, metrics_row(result.holdout_scored), f"{export_dir}/model_metrics")
    params = result.model.params()
    coefs = coefficient_frame(spark, result.model)
    write_csv_export(M.feature_importance(coefs), f"{export_dir}/model_feature_importance",
                     [F.desc("abs_coefficient"), F.asc("feature")])
    categories = {"naics_sector": result.model.vocab.sectors, "state": result.model.vocab.states}
    D.save_document(D.document_from_params(spark, params, categories), f"{out_dir}/model_document")
    replace_table(score_loans(loans_table, params), f"{out_dir}/{SCORED_TABLE}")
    row = metrics.select(
        F.lit(result.n_train).cast("bigint").alias("n_train"),
        F.lit(result.n_holdout).cast("bigint").alias("n_holdout"),
        *METRIC_COLUMNS,
    )
    return row, params


def model_training_run(spark, data_dir):
    """Model step: fit, evaluate, export metrics, importance and document, score all loans."""
    out = output_path(spark, data_dir, "model")
    loans_table = replace_table(loans(spark, data_dir), f"{out}/input/loans")
    row, _ = run_model_step(spark, loans_table, out, out + "/exports")
    return row

