"""The default model: vocabulary, scaling, features, split, weights, fit, evaluation.

Everything that touches loans is a distributed aggregation or projection;
only model-sized values (the vocabulary, four scaling statistics, two class
counts, the coefficients) reach the driver.

* Vocabulary: one indicator per sector and per state seen in *all* loans,
  in code-point order, none dropped; an unseen level encodes as all zeros.
* Scaling: mean and population standard deviation over all loans (0 -> 1).
* Split: within each class, lines ordered by MD5 of ``'<seed>:<loan_id>'``;
  the first round(0.2 x class size) are holdout (``selection.choose_first``).
* Fit: L2 logistic regression with balanced class weights, solved by
  MLlib. sum_i w_i logloss_i + |beta|^2 / (2C) equals MLlib's objective
  times sum(w) when ``regParam = 1 / (C x sum(w))`` and standardisation is off.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendscope.functions import cleansing as C
from lendscope.functions.scoring import (
    INTERCEPT,
    SECTOR_PREFIX,
    STATE_PREFIX,
    ModelParams,
)
from lendscope.operators.selection import choose_first, first_shift
from lendscope.session import ensure_checkpoint_dir
from lendscope.sources.tables import bounded_rows, broadcast_if_small

NUMERIC = ["loan_amount", "term_months"]
SPLIT_BITS = 60
MAX_LEVELS = 1_000_000
SPLIT_SPAN = (0, (1 << SPLIT_BITS) - 1)


# ---------------------------------------------------------------- vocabulary

def level_counts(loans: DataFrame) -> DataFrame:
    """(kind, code, loans) for every sector and state level of the loans."""
    sectors = loans.groupBy(F.col("naics_sector").alias("code")).agg(F.count(F.lit(1)).alias("loans"))
    states = loans.groupBy(F.col("state").alias("code")).agg(F.count(F.lit(1)).alias("loans"))
    return sectors.select(F.lit(0).alias("kind"), "code", "loans").unionByName(
        states.select(F.lit(1).alias("kind"), "code", "loans")
    )


def one_hot_vocabulary(loans: DataFrame) -> DataFrame:
    """(feature, position, loans): positions 0-1 are numeric, then sectors, then states."""
    levels = level_counts(loans)
    position = F.row_number().over(Window.orderBy("kind", "code")) + 1
    prefix = F.when(F.col("kind") == 0, F.lit(SECTOR_PREFIX)).otherwise(F.lit(STATE_PREFIX))
    return levels.select(
        F.concat(prefix, F.col("code")).alias("feature"),
        position.cast("int").alias("position"),
        "loans",
    )


@dataclass(frozen=True)
class Vocabulary:
    sectors: list[str]
    states: list[str]

    @staticmethod
    def from_loans(loans: DataFrame) -> "Vocabulary":
        rows = level_counts(loans).select("kind", "code").collect()
        sectors = sorted((r.code for r in rows if r.kind == 0), key=_code_point_key)
        states = sorted((r.code for r in rows if r.kind == 1), key=_code_point_key)
        return Vocabulary(sectors, states)

    @property
    def features(self) -> list[str]:
        return NUMERIC + [SECTOR_PREFIX + s for s in self.sectors] + [STATE_PREFIX + s for s in self.states]

    @property
    def size(self) -> int:
        return len(self.sectors) + len(self.states)


def _code_point_key(s: str) -> list[int]:
    return [ord(ch) for ch in s]


# ------------------------------------------------------------------- scaling

@dataclass(frozen=True)
class Scaling:
    center: dict[str, float]
    spread: dict[str, float]


def scaling_statistics(loans: DataFrame) -> DataFrame:
    """(feature, center, spread): mean and population deviation, 0 replaced by 1."""
    aggs = []
    for f in NUMERIC:
        aggs += [F.avg(f).alias(f"{f}__c"), F.stddev_pop(f).alias(f"{f}__s")]
    stats = loans.agg(*aggs)
    rows = F.explode(
        F.array(*[
            F.struct(
                F.lit(f).alias("feature"),
                F.col(f"{f}__c").alias("center"),
                F.when(F.col(f"{f}__s") == 0, F.lit(1.0)).otherwise(F.col(f"{f}__s")).alias("spread"),
            )
            for f in NUMERIC
        ])
    )
    return stats.select(rows.alias("r")).select("r.*")


def collect_scaling(stats: DataFrame) -> Scaling:
    rows = bounded_rows(stats, len(NUMERIC), "scaling statistics")
    return Scaling({r["feature"]: r["center"] for r in rows}, {r["feature"]: r["spread"] for r in rows})


@dataclass(frozen=True)
class TrainingProfile:
    """What training needs to know of the loans before it starts."""

    vocab: "Vocabulary"
    scaling: Scaling
    #: Closed loans by class and by the first bits of the digest that orders the split.
    prefixes: dict[object, dict[int, int]]


def training_profile(loans: DataFrame, seed: int = 42) -> TrainingProfile:
    """Levels, scaling and class sizes by one pass over the loans."""
    prefix = F.shiftright(split_order(seed)[1], first_shift(*SPLIT_SPAN))
    target = F.when(C.is_resolved(F.col("status")), C.is_default(F.col("status")).cast("int"))
    rows = loans.select("naics_sector", "state", target.alias("target"), prefix.alias("prefix"), *NUMERIC)
    levels = ["naics_sector", "state", "target", "prefix"]
    moments = [x for f in NUMERIC for x in (F.avg(f).alias(f"{f}_center"), F.stddev_pop(f).alias(f"{f}_spread"))]
    found = bounded_rows(
        rows.groupingSets([["naics_sector"], ["state"], ["target", "prefix"], []], *levels).agg(
            F.grouping_id(*levels).alias("grouping"), F.count("*").alias("n"), *moments
        ),
        MAX_LEVELS,
        "levels of the loans",
    )
    # One bit a column, set if it isn't grouped by.
    by = {g: [row for row in found if row["grouping"] == g] for g in (0b0111, 0b1011, 0b1100, 0b1111)}
    whole = by[0b1111][0]
    prefixes: dict[object, dict[int, int]] = {}
    for row in by[0b1100]:
        if row["target"] is not None:
            prefixes.setdefault(row["target"], {})[row["prefix"]] = row["n"]
    return TrainingProfile(
        Vocabulary(*(sorted((row[name] for row in by[g]), key=_code_point_key) for name, g in (("naics_sector", 0b0111), ("state", 0b1011)))),
        Scaling({f: whole[f"{f}_center"] for f in NUMERIC}, {f: whole[f"{f}_spread"] or 1.0 for f in NUMERIC}),
        prefixes,
    )


# ------------------------------------------------------------------ features

def feature_array(vocab: Vocabulary, scaling: Scaling) -> Column:
    """Scaled amount and term, then one indicator per vocabulary level."""
    def indicators(codes: list[str], value: Column) -> Column:
        """A 1 at the place of ``value`` among ``codes``, else zeros."""
        if not codes:
            return F.array().cast("array<double>")
        place = F.try_element_at(F.create_map(*[x for i, c in enumerate(codes) for x in (F.lit(c), F.lit(i))]), value)
        one = F.concat(F.array_repeat(F.lit(0.0), place), F.array(F.lit(1.0)), F.array_repeat(F.lit(0.0), len(codes) - 1 - place))
        return F.coalesce(one, F.array_repeat(F.lit(0.0), len(codes)))

    numeric = [
        ((F.col(f) - F.lit(float(scaling.center[f]))) / F.lit(float(scaling.spread[f]))).cast("double")
        for f in NUMERIC
    ]
    return F.concat(F.array(*numeric), indicators(vocab.sectors, F.col("naics_sector")), indicators(vocab.states, F.col("state")))


def with_feature_vectors(loans: DataFrame, vocab: Vocabulary, scaling: Scaling) -> DataFrame:
    """``loans`` plus ``features``: the values of ``feature_array`` as a sparse vector."""
    from pyspark.ml.feature import OneHotEncoder, StringIndexerModel, VectorAssembler

    kinds = ["naics_sector", "state"]
    indexes, indicators = ([f"_{kind}_{what}" for kind in kinds] for what in ("index", "indicators"))
    scaled = {f"_{f}": (F.col(f) - F.lit(float(scaling.center[f]))) / F.lit(float(scaling.spread[f])) for f in NUMERIC}
    indexed = loans.withColumns(scaled)
    for levels, kind, index in zip((vocab.sectors, vocab.states), kinds, indexes):
        indexed = StringIndexerModel.from_labels(levels, kind, index, handleInvalid="keep").transform(indexed)
    # The level that is dropped stands for unseen codes. Its place comes from the indexer's metadata, not from the rows.
    encoded = OneHotEncoder(inputCols=indexes, outputCols=indicators, dropLast=True).fit(indexed).transform(indexed)
    assembled = VectorAssembler(inputCols=[*scaled, *indicators], outputCol="features").transform(encoded)
    return assembled.drop(*scaled, *indexes, *indicators)


# --------------------------------------------------------------------- split

def split_order(seed: int, key: str = "loan_id") -> tuple[Column, Column]:
    """The digest that orders lines for the split, and its first 60 bits as a number."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))
    return digest, F.conv(F.substring(digest, 1, SPLIT_BITS // 4), 16, 10).cast("long")


def stratified_split(labelled: DataFrame, seed: int = 42, holdout_share: float = 0.2, key: str = "loan_id",
                     label: str = "target", counts: dict[object, dict[int, int]] | None = None) -> DataFrame:
    """``labelled`` plus a boolean ``holdout``, exact per class and independent of partitions.

    ``counts``, if known already, are the lines by class and by the first bits of their digest.
    """
    digest, value = split_order(seed, key)
    return choose_first(
        labelled, value, [digest, F.col(key)], lambda size: math.floor(size * holdout_share + 0.5), "holdout",
        group=label, span=SPLIT_SPAN, counts=counts,
    )


def class_weights(split: DataFrame, label: str = "target") -> DataFrame:
    """(target, rows, weight) over training lines: weight = n_train / (2 x rows)."""
    counts = split.where(~F.col("holdout")).groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    n_train = F.sum("rows").over(Window.partitionBy())
    return counts.select(
        F.col(label).cast("int").alias(label), "rows",
        (n_train / (F.lit(2.0) * F.col("rows"))).alias("weight"),
    )


# ----------------------------------------------------------------------- fit

@dataclass(frozen=True)
class FittedModel:
    intercept: float
    coefficients: list[float]
    vocab: Vocabulary
    scaling: Scaling

    def params(self) -> ModelParams:
        coefs = {INTERCEPT: self.intercept}
        coefs.update(dict(zip(self.vocab.features, self.coefficients)))
        return ModelParams(coefs, dict(self.scaling.center), dict(self.scaling.spread))

    def rows(self) -> list[tuple[str, float]]:
        return list(zip(self.vocab.features, self.coefficients)) + [(INTERCEPT, self.intercept)]


def fit_logistic(train: DataFrame, weights: dict[int, float], vocab: Vocabulary, scaling: Scaling,
                 c: float = 1.0, max_iter: int = 1000, tol: float = 1e-10,
                 sum_weights: float | None = None) -> FittedModel:
    """Weighted L2 logistic regression on ``train`` (a ``features`` vector and ``target``).

    ``tol=1e-10`` keeps every coefficient within 1e-3 relative of the exact
    optimum; L-BFGS reaches it in a few dozen passes over the data.
    """
    from pyspark.ml.classification import LogisticRegression

    w = F.lit(0.0)
    for cls, wt in weights.items():
        w = F.when(F.col("target") == cls, F.lit(float(wt))).otherwise(w)
    data = train.select(
        F.col("features").alias("fv"),
        F.col("target").cast("double").alias("label"),
        w.alias("w"),
    )
    sum_w = sum_weights if sum_weights is not None else data.agg(F.sum("w")).first()[0]
    lr = LogisticRegression(
        featuresCol="fv", labelCol="label", weightCol="w", family="binomial",
        regParam=1.0 / (c * sum_w), elasticNetParam=0.0, standardization=False,
        fitIntercept=True, maxIter=max_iter, tol=tol,
    )
    model = lr.fit(data)
    return FittedModel(float(model.intercept), [float(x) for x in model.coefficients], vocab, scaling)


# ---------------------------------------------------------------- evaluation

def outcomes_by_pd(scored: DataFrame, pd_col: str = "predicted_pd", label: str = "target") -> DataFrame:
    """``pd``, ``defaults`` and ``repaid``: the lines of each distinct PD, stored, since all metrics follow from them."""
    ensure_checkpoint_dir(scored.sparkSession)
    pd, y = F.col(pd_col).cast("double"), F.col(label)
    counts = scored.groupBy(pd.alias("pd")).agg(F.count_if(y == 1).alias("defaults"), F.count_if(y == 0).alias("repaid"))
    return counts.repartitionByRange("pd").withColumn("part", F.spark_partition_id()).checkpoint()


def classification_metrics(scored: DataFrame, cutoff: float = 0.5) -> DataFrame:
    """tp, fp, fn, tn and accuracy, precision, recall, F1 of ``predicted_pd > cutoff``."""
    return metrics_of_outcomes(outcomes_by_pd(scored), cutoff)


def metrics_of_outcomes(outcomes: DataFrame, cutoff: float = 0.5) -> DataFrame:
    """tp, fp, fn, tn and accuracy, precision, recall, F1 of ``pd > cutoff``, from ``outcomes_by_pd``."""
    pred = F.col("pd") > cutoff

    def lines(outcome: str, where: Column) -> Column:
        return F.coalesce(F.sum(F.when(where, F.col(outcome))), F.lit(0))

    c = outcomes.agg(
        lines("defaults", pred).alias("tp"), lines("repaid", pred).alias("fp"),
        lines("defaults", ~pred).alias("fn"), lines("repaid", ~pred).alias("tn"),
    )

    def ratio(num: Column, den: Column) -> Column:
        return F.when(den > 0, num.cast("double") / den).otherwise(F.lit(0.0))

    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    precision = ratio(tp, tp + fp)
    recall = ratio(tp, tp + fn)
    return c.select(
        "tp", "fp", "fn", "tn",
        ratio(tp + tn, tp + fp + fn + tn).alias("accuracy"),
        precision.alias("precision"),
        recall.alias("recall"),
        F.when(precision + recall > 0, 2 * precision * recall / (precision + recall))
        .otherwise(F.lit(0.0)).alias("f1_score"),
    )


def roc_auc(scored: DataFrame) -> DataFrame:
    """One row: positives, negatives, roc_auc (null without both classes)."""
    return auc_of_outcomes(outcomes_by_pd(scored))


def auc_of_outcomes(outcomes: DataFrame) -> DataFrame:
    """One row: positives, negatives, roc_auc (null without both classes), from ``outcomes_by_pd``.

    The area is the share of pairs in which the default has the higher PD; ties count half. Repaid lines of lower
    PD are summed within each range of PDs and over the ranges before it, so no task sees all PDs.
    """
    of_part = outcomes.groupBy("part").agg(F.sum("repaid").alias("repaid_of_part"))
    before = F.coalesce(F.sum("repaid_of_part").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = broadcast_if_small(of_part.select("part", before.alias("in_lower_parts")), MAX_LEVELS)
    lower = F.coalesce(F.sum("repaid").over(Window.partitionBy("part").orderBy("pd").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    won = F.col("defaults") * (F.col("in_lower_parts") + F.col("lower") + F.col("repaid") / 2)
    total = outcomes.withColumn("lower", lower).join(parts, "part").agg(
        F.coalesce(F.sum("defaults"), F.lit(0)).alias("positives"),
        F.coalesce(F.sum("repaid"), F.lit(0)).alias("negatives"),
        F.sum(won).alias("won"),
    )
    pairs = F.col("positives").cast("double") * F.col("negatives")
    return total.select("positives", "negatives", F.when(pairs > 0, F.col("won") / pairs).alias("roc_auc"))


# --------------------------------------------------------------- calibration

def calibrated(pd: Column, factor: float | None) -> Column:
    """``pd`` with its odds multiplied by ``factor``; null without a factor."""
    return factor * pd / (factor * pd + 1 - pd) if factor is not None else F.lit(None).cast("double")


def calibration_factor(outcomes: DataFrame) -> float | None:
    """The factor on the odds of default by which PDs sum to the defaults that happened, from ``outcomes_by_pd``.

    None when no factor, or more than one, does that. Newton's method finds its logarithm, with one small aggregation
    a step, and halves the range of possible values where a step would leave it.
    """
    pd, lines = F.col("pd"), F.col("defaults") + F.col("repaid")
    defaults, certain, possible = outcomes.agg(
        F.sum("defaults"), F.sum(F.when(pd == 1, lines).otherwise(0)), F.sum(F.when(pd > 0, lines).otherwise(0))
    ).first()
    if defaults is None or not certain < defaults < possible:
        return None
    low, high, at = -700.0, 700.0, 0.0
    while True:
        p = calibrated(pd, math.exp(at))
        expected, slope = outcomes.agg(F.sum(lines * p), F.sum(lines * p * (1 - p))).first()
        low, high = (at, high) if expected < defaults else (low, at)
        after = at - (expected - defaults) / slope if slope else low
        if not low < after < high:
            after = (low + high) / 2
        if abs(after - at) <= 1e-12 * max(1.0, abs(at)):
            return math.exp(after)
        at = after


# ------------------------------------------------------------ interpretation

def feature_importance(model: DataFrame) -> DataFrame:
    """Coefficients but the intercept, strongest first (ties by feature)."""
    return (
        model.where(F.col("feature") != INTERCEPT)
        .select("feature", "coefficient", F.abs("coefficient").alias("abs_coefficient"))
        .orderBy(F.desc("abs_coefficient"), F.asc("feature"))
    )


def coefficient_families(model: DataFrame) -> DataFrame:
    """Coefficients grouped into intercept, numerical, industry and state effects."""
    f = F.col("feature")
    numeric = f.isin(NUMERIC)
    family = (
        F.when(f == INTERCEPT, F.lit("intercept"))
        .when(numeric, F.lit("numerical"))
        .when(f.startswith(SECTOR_PREFIX), F.lit("industry"))
        .when(f.startswith(STATE_PREFIX), F.lit("state"))
    )
    level = (
        F.when(f == INTERCEPT, F.lit(None).cast("string"))
        .when(numeric, f)
        .when(f.startswith(SECTOR_PREFIX), F.substring(f, len(SECTOR_PREFIX) + 1, 1 << 20))
        .when(f.startswith(STATE_PREFIX), F.substring(f, len(STATE_PREFIX) + 1, 1 << 20))
    )
    return model.select(
        "feature", family.alias("family"), level.alias("level"), "coefficient",
        F.when(numeric, F.col("center")).alias("center"),
        F.when(numeric, F.col("spread")).alias("spread"),
    )
