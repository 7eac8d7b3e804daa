"""Batch underwriting of loan applications.

Applications are de-duplicated by id (re-sent copies are identical), checked
against the form's limits and the portfolio's known states and sectors,
scored with a model expression, matched to their segment of the scorecard,
given a decision and an ordered list of risk drivers. The only shuffle is
the de-duplication; the lookups are small, size-checked broadcast joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.functions import cleansing as C
from lendscope.functions.scoring import (
    SECTOR_PREFIX,
    STATE_PREFIX,
    ModelParams,
    category_coef,
    probability_of_default,
)
from lendscope.policy import DEFAULT_POLICY, Policy
from lendscope.sources.tables import materialize_small, small_lookup

# Known states, sectors and scorecard segments number in the hundreds; a
# broadcast is used only up to this many rows.
MAX_LOOKUP_ROWS = 200_000

REASON_TYPE = "array<struct<factor:string,direction:string>>"


def distinct_applications(apps: DataFrame) -> DataFrame:
    """One row per application id; re-sent copies are identical, so any one serves."""
    return apps.dropDuplicates(["application_id"])


def known_values(loans: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The portfolio's states and sectors, stored once as one size-checked lookup."""
    pairs = F.explode(F.array(
        F.struct(F.lit("state").alias("kind"), F.col("state").alias("value")),
        F.struct(F.lit("sector").alias("kind"), F.col("naics_sector").alias("value")),
    ))
    known, small = materialize_small(loans.select(pairs.alias("p")).select("p.*").distinct(), MAX_LOOKUP_ROWS)

    def view(kind: str, name: str) -> DataFrame:
        v = known.where(F.col("kind") == kind).select(F.col("value").alias(name))
        return F.broadcast(v) if small else v

    return view("state", "_known_state"), view("sector", "_known_sector")


def with_violations(apps: DataFrame, states: DataFrame, sectors: DataFrame,
                    policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Adds ``violations`` (ordered codes) and ``valid``."""
    amt, term = F.col("loan_amount"), F.col("term_months")
    joined = apps.join(states, apps["state"] == states["_known_state"], "left").join(
        sectors, apps["naics_sector"] == sectors["_known_sector"], "left"
    )
    violations = F.array_compact(
        F.array(
            F.when(amt.isNull() | (amt < policy.min_amount) | (amt > policy.max_amount),
                   F.lit("amount_range")),
            F.when(term.isNull() | (term < policy.min_term) | (term > policy.max_term)
                   | (term % policy.term_step != 0), F.lit("term_grid")),
            F.when(F.col("_known_state").isNull(), F.lit("state_unknown")),
            F.when(F.col("naics_sector").isNull() | (F.col("naics_sector") == C.UNKNOWN)
                   | F.col("_known_sector").isNull(), F.lit("sector_unknown")),
        )
    )
    return (
        joined.withColumn("violations", violations)
        .withColumn("valid", F.size("violations") == 0)
        .drop("_known_state", "_known_sector")
    )


def with_scores(apps: DataFrame, params: ModelParams) -> DataFrame:
    """Adds ``predicted_pd`` and ``expected_loss``; null without an amount or term."""
    amt, term = F.col("loan_amount"), F.col("term_months")
    pd_col = probability_of_default(params, amt, term, F.col("naics_sector"), F.col("state"))
    pd_col = F.when(amt.isNotNull() & term.isNotNull(), pd_col)
    return apps.withColumn("predicted_pd", pd_col).withColumn(
        "expected_loss", F.col("predicted_pd") * amt
    )


def with_segment(apps: DataFrame, scorecard: DataFrame) -> DataFrame:
    """Adds ``matched``, ``segment_default_rate_pct`` and ``segment_action``.

    ``apps`` must carry ``predicted_pd``. Unmatched segments take the
    application's own PD as the rate and 'Maintain' as the action.
    """
    card = small_lookup(
        scorecard.select(
            F.col("naics_sector").alias("_seg_sector"),
            F.col("state").alias("_seg_state"),
            F.col("observed_default_rate_pct").alias("_seg_rate"),
            F.col("recommended_action").alias("_seg_action"),
        ),
        MAX_LOOKUP_ROWS,
    )
    joined = apps.join(
        card,
        (apps["state"] == card["_seg_state"]) & (apps["naics_sector"] == card["_seg_sector"]),
        "left",
    )
    matched = F.col("_seg_state").isNotNull()
    return (
        joined.withColumn("matched", matched)
        .withColumn(
            "segment_default_rate_pct",
            F.when(matched, F.col("_seg_rate")).otherwise(F.col("predicted_pd") * 100.0),
        )
        .withColumn("segment_action", F.coalesce(F.col("_seg_action"), F.lit("Maintain")))
        .drop("_seg_sector", "_seg_state", "_seg_rate", "_seg_action")
    )


def decision(pd_col, segment_action, policy: Policy = DEFAULT_POLICY):
    p = pd_col * 100.0
    return (
        F.when(pd_col.isNull(), F.lit(None).cast("string"))
        .when((p > policy.tighten_rate_pct) | (segment_action == "Tighten"), F.lit("Tighten"))
        .when((p < policy.grow_rate_pct) & (segment_action == "Grow"), F.lit("Grow"))
        .otherwise(F.lit("Maintain"))
    )


def with_decision(apps: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return apps.withColumn("decision", decision(F.col("predicted_pd"), F.col("segment_action"), policy))


def _reason(factor: str, direction) -> F.Column:
    return F.struct(F.lit(factor).alias("factor"), direction.alias("direction"))


def reasons(params: ModelParams, policy: Policy = DEFAULT_POLICY) -> F.Column:
    """Ordered risk drivers: industry (always), term, amount, state."""
    sector_c = category_coef(params, SECTOR_PREFIX, F.col("naics_sector"))
    state_c = category_coef(params, STATE_PREFIX, F.col("state"))
    term, amt, state = F.col("term_months"), F.col("loan_amount"), F.col("state")
    industry = _reason(
        "industry",
        F.when(sector_c > policy.industry_coef_cut, F.lit("raises"))
        .when(sector_c < -policy.industry_coef_cut, F.lit("lowers"))
        .otherwise(F.lit("neutral")),
    )
    term_r = (
        F.when(term <= policy.short_term_months, _reason("term", F.lit("raises")))
        .when(term >= policy.long_term_months, _reason("term", F.lit("lowers")))
    )
    amount_r = (
        F.when(amt < policy.small_amount, _reason("amount", F.lit("raises")))
        .when(amt > policy.large_amount, _reason("amount", F.lit("lowers")))
    )
    state_r = (
        F.when(state.isNotNull() & (state_c > policy.state_coef_cut), _reason("state", F.lit("raises")))
        .when(state.isNotNull() & (state_c < -policy.state_coef_cut), _reason("state", F.lit("lowers")))
    )
    return F.array_compact(F.array(industry, term_r, amount_r, state_r))


def reason_codes_long(apps: DataFrame, params: ModelParams, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """One row per (application, reason) with its 1-based position."""
    return apps.select("application_id", F.posexplode(reasons(params, policy)).alias("pos", "r")).select(
        "application_id",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("r.factor").alias("factor"),
        F.col("r.direction").alias("direction"),
    )


def underwrite(apps: DataFrame, known_states: DataFrame, known_sectors: DataFrame,
               scorecard: DataFrame, params: ModelParams, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Every step on de-duplicated applications, all intermediate fields kept."""
    df = with_violations(apps, known_states, known_sectors, policy)
    df = with_scores(df, params)
    df = with_segment(df, scorecard)
    df = with_decision(df, policy)
    return df.withColumn("reasons", reasons(params, policy))


DECISION_COLUMNS = [
    "application_id", "valid", "violations", "predicted_pd", "expected_loss",
    "segment_default_rate_pct", "segment_action", "decision", "reasons",
]


def decisions(underwritten: DataFrame) -> DataFrame:
    """The decisions table: model fields only for valid applications."""
    valid = F.col("valid")

    def only_valid(c: str):
        return F.when(valid, F.col(c)).alias(c)

    return underwritten.select(
        "application_id",
        "valid",
        "violations",
        *[only_valid(c) for c in ["predicted_pd", "expected_loss", "segment_default_rate_pct",
                                  "segment_action", "decision"]],
        F.when(valid, F.col("reasons")).otherwise(F.array().cast(REASON_TYPE)).alias("reasons"),
    )


def decision_mix(underwritten: DataFrame) -> DataFrame:
    """Per decision among valid applications: count, unmatched, dollars, expected loss."""
    return (
        underwritten.where(F.col("valid"))
        .groupBy("decision")
        .agg(
            F.count(F.lit(1)).alias("applications"),
            F.count_if(~F.col("matched")).alias("unmatched"),
            F.sum("loan_amount").alias("requested_amount"),
            F.sum("expected_loss").alias("expected_loss"),
        )
    )
