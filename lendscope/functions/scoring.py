"""Probability-of-default scoring as a plain column expression.

A model is an intercept, one coefficient per feature name and, for the two
numeric inputs, a center and a spread (the value is scaled as
(value - center) / spread). Category features are named ``naics_sector_<code>``
and ``state_<code>``; a code without a coefficient adds nothing. Parameters
are model-sized and travel inside the expression as a literal map, so
scoring a table is a projection: no join, no shuffle, no Python.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


SECTOR_PREFIX = "naics_sector_"
STATE_PREFIX = "state_"
INTERCEPT = "intercept"
NUMERIC_FEATURES = ("loan_amount", "term_months")


@dataclass(frozen=True)
class ModelParams:
    coefficients: dict[str, float]
    centers: dict[str, float] = field(default_factory=dict)
    spreads: dict[str, float] = field(default_factory=dict)

    @property
    def intercept(self) -> float:
        return self.coefficients.get(INTERCEPT, 0.0)

    def coef(self, feature: str) -> float:
        return self.coefficients.get(feature, 0.0)

    @staticmethod
    def from_frame(model: DataFrame) -> "ModelParams":
        """Parameters from a (feature, coefficient, center, spread) table."""
        rows = model.select("feature", "coefficient", "center", "spread").collect()
        if not rows:
            raise ValueError("the model has no terms; no probability of default can be formed")
        coefs, centers, spreads = {}, {}, {}
        for r in rows:
            coefs[r["feature"]] = float(r["coefficient"])
            if r["feature"] in NUMERIC_FEATURES:
                centers[r["feature"]] = r["center"]
                spreads[r["feature"]] = r["spread"]
        return ModelParams(coefs, centers, spreads)

    def to_rows(self) -> list[tuple]:
        out = []
        for f, c in self.coefficients.items():
            out.append((f, c, self.centers.get(f), self.spreads.get(f)))
        return out


def _lookup(coefs: Column, prefix: str, code: Column) -> Column:
    return F.coalesce(F.try_element_at(coefs, F.concat(F.lit(prefix), code)), F.lit(0.0))


def category_coef(params: ModelParams, prefix: str, code: Column) -> Column:
    """Coefficient of category ``code`` under ``prefix``; 0 when absent or null."""
    entries = [
        x
        for k, v in sorted(params.coefficients.items())
        if k.startswith(prefix)
        for x in (F.lit(k), F.lit(float(v)))
    ]
    if not entries:
        return F.lit(0.0)
    return _lookup(F.create_map(*entries), prefix, code)


def _numeric_term(params: ModelParams, feature: str, value: Column) -> Column:
    if feature not in params.coefficients:
        return F.lit(0.0)
    center, spread = params.centers.get(feature), params.spreads.get(feature)
    if center is None or spread is None or spread == 0:
        raise ValueError(f"numeric feature {feature!r} needs a center and a non-zero spread")
    return F.lit(params.coef(feature)) * (value - F.lit(float(center))) / F.lit(float(spread))


def linear_score(params: ModelParams, amount: Column, term: Column, sector: Column, state: Column) -> Column:
    """z = intercept + scaled numeric terms + sector and state coefficients."""
    return (
        F.lit(params.intercept)
        + _numeric_term(params, "loan_amount", amount)
        + _numeric_term(params, "term_months", term)
        + category_coef(params, SECTOR_PREFIX, sector)
        + category_coef(params, STATE_PREFIX, state)
    )


def probability_of_default(
    params: ModelParams, amount: Column, term: Column, sector: Column, state: Column
) -> Column:
    z = linear_score(params, amount, term, sector, state)
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def score_loans(loans: DataFrame, params: ModelParams) -> DataFrame:
    """``loans`` with ``predicted_pd`` and ``expected_loss`` (100% loss given default)."""
    pd_col = probability_of_default(
        params, F.col("loan_amount"), F.col("term_months"), F.col("naics_sector"), F.col("state")
    )
    return loans.withColumn("predicted_pd", pd_col).withColumn(
        "expected_loss", F.col("predicted_pd") * F.col("loan_amount")
    )
