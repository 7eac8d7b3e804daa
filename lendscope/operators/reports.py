"""Dashboard datasets over the scored loans and the scorecard.

All are small aggregates. Top-k lists sort only the per-group rows; the
state x sector matrices gather each state's cells in a map and look every
sector up in it, so codes may hold any characters and no join pairs every
state with every sector.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendscope.functions import cleansing as C
from lendscope.functions.measures import count_loans, mean_amount, pct_rate_or_null, pct_rate_or_zero
from lendscope.sources.tables import broadcast_if_small

MAX_NAME_ROWS = 100_000


def with_sector_names(df: DataFrame, sector_names: DataFrame, name: str = "industry_name") -> DataFrame:
    """Attach the display name of each row's sector (null when unnamed)."""
    names = broadcast_if_small(
        sector_names.select("naics_sector", F.col("industry_name").alias(name)), MAX_NAME_ROWS
    )
    return df.join(names, "naics_sector", "left")


def sector_name_lookup(loans: DataFrame, sector_names: DataFrame) -> DataFrame:
    sectors = loans.select("naics_sector").distinct()
    return with_sector_names(sectors, sector_names).select("naics_sector", "industry_name")


def portfolio_kpis(scored: DataFrame) -> DataFrame:
    status = F.col("status")
    g = scored.agg(
        F.sum("loan_amount").alias("total_portfolio_amount"),
        count_loans(scored).alias("total_loans"),
        mean_amount(scored).alias("avg_loan_amount"),
        count_loans(scored, C.is_default(status)).alias("_d"),
        count_loans(scored, C.is_resolved(status)).alias("_r"),
        F.sum("expected_loss").alias("total_expected_loss"),
    )
    return g.select(
        "total_portfolio_amount",
        "total_loans",
        "avg_loan_amount",
        pct_rate_or_null(F.col("_d"), F.col("_r")).alias("default_rate_pct"),
        "total_expected_loss",
        pct_rate_or_null(F.col("total_expected_loss"), F.col("total_portfolio_amount")).alias(
            "expected_loss_ratio_pct"
        ),
    )


def industry_exposure(scored: DataFrame, sector_names: DataFrame) -> DataFrame:
    g = scored.groupBy("naics_sector").agg(
        F.sum("loan_amount").alias("portfolio_amt"), F.sum("expected_loss").alias("expected_loss")
    )
    return with_sector_names(g, sector_names, "industry").select(
        "naics_sector", "portfolio_amt", "expected_loss", "industry"
    )


def yearly_trend(loans: DataFrame) -> DataFrame:
    status = F.col("status")
    year = F.col("year") if "year" in loans.columns else F.year("approval_date").alias("year")
    g = loans.groupBy(year).agg(
        count_loans(loans).alias("total_loans"),
        F.sum("loan_amount").alias("total_portfolio"),
        count_loans(loans, C.is_default(status)).alias("defaulted_loans"),
        count_loans(loans, C.is_resolved(status)).alias("resolved_loans"),
    )
    return g.withColumn(
        "default_rate", pct_rate_or_zero(F.col("defaulted_loans"), F.col("resolved_loans"))
    ).orderBy("year")


def top_k(df: DataFrame, key: str, measure: str, k: int, measure_name: str) -> DataFrame:
    """The ``k`` keys with the largest ``measure`` sums, ranked, ties by smaller key."""
    g = df.groupBy(key).agg(F.sum(measure).alias(measure_name))
    top = g.orderBy(F.desc(measure_name), F.asc(key)).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc(measure_name), F.asc(key)))
    return top.select(rank.cast("int").alias("rank"), key, measure_name)


def top_action_sectors(scorecard: DataFrame, sector_names: DataFrame, action: str,
                       measure: str, measure_name: str, k: int = 3) -> DataFrame:
    chosen = scorecard.where(F.col("recommended_action") == action)
    top = top_k(chosen, "naics_sector", measure, k, measure_name)
    return with_sector_names(top, sector_names).select(
        "rank", "naics_sector", "industry_name", measure_name
    ).orderBy("rank")


def top_grow_sectors(scorecard: DataFrame, sector_names: DataFrame, k: int = 3) -> DataFrame:
    return top_action_sectors(scorecard, sector_names, "Grow", "total_loans", "grow_loans", k)


def top_tighten_sectors(scorecard: DataFrame, sector_names: DataFrame, k: int = 3) -> DataFrame:
    return top_action_sectors(
        scorecard, sector_names, "Tighten", "total_expected_loss", "tighten_expected_loss", k
    )


def top_el_states(scored: DataFrame, k: int = 3) -> DataFrame:
    return top_k(scored, "state", "expected_loss", k, "expected_loss").orderBy("rank")


def segment_matrix(scorecard: DataFrame, value_col: str, sector_names: DataFrame) -> DataFrame:
    """State x sector cells of ``value_col``; 0.0 where the pair is not a segment."""
    sectors = sorted(r[0] for r in scorecard.select("naics_sector").distinct().collect())
    cells = F.map_from_entries(F.collect_list(F.struct("naics_sector", F.col(value_col).cast("double"))))
    code = F.explode(F.array(*[F.lit(s) for s in sectors]).cast("array<string>")).alias("naics_sector")
    grid = scorecard.groupBy("state").agg(cells.alias("cells")).select("state", "cells", code)
    long = grid.select("state", "naics_sector", F.coalesce(F.try_element_at("cells", "naics_sector"), F.lit(0.0)).alias("value"))
    labelled = with_sector_names(long, sector_names)
    return labelled.select(
        "state",
        "naics_sector",
        F.concat(F.col("naics_sector"), F.lit(" - "), F.coalesce("industry_name", F.lit(""))).alias(
            "column_label"
        ),
        "value",
    )


def default_rate_matrix(scorecard: DataFrame, sector_names: DataFrame) -> DataFrame:
    return segment_matrix(scorecard, "observed_default_rate_pct", sector_names)


def expected_loss_matrix(scorecard: DataFrame, sector_names: DataFrame) -> DataFrame:
    return segment_matrix(scorecard, "total_expected_loss", sector_names)


ALL = "All"


def scorecard_filter(scorecard: DataFrame, sector_names: DataFrame, state: str = ALL,
                     naics_sector: str = ALL, action: str = ALL) -> DataFrame:
    """Scorecard rows matching every active filter (``'All'`` turns one off)."""
    df = scorecard
    if state != ALL:
        df = df.where(F.col("state") == state)
    if naics_sector != ALL:
        df = df.where(F.col("naics_sector") == naics_sector)
    if action != ALL:
        df = df.where(F.col("recommended_action") == action)
    return with_sector_names(df, sector_names).select(
        "state", "naics_sector", "industry_name", "total_loans", "total_portfolio_amount",
        "total_expected_loss", "observed_default_rate_pct", "expected_loss_ratio_pct",
        "recommended_action",
    )


def dimension_values(scorecard: DataFrame, loans: DataFrame) -> DataFrame:
    """Sorted choice lists: scorecard states, sectors, actions; loan sectors but 'Unknown'.

    The scorecard is read once: each segment row yields its three
    (dimension, value) pairs.
    """
    pairs = F.explode(F.array(
        F.struct(F.lit("state").alias("dimension"), F.col("state").alias("value")),
        F.struct(F.lit("naics_sector").alias("dimension"), F.col("naics_sector").alias("value")),
        F.struct(F.lit("recommended_action").alias("dimension"), F.col("recommended_action").alias("value")),
    ))
    from_card = scorecard.select(pairs.alias("p")).select("p.dimension", "p.value")
    form = loans.where(F.col("naics_sector") != C.UNKNOWN).select(
        F.lit("form_sector").alias("dimension"), F.col("naics_sector").alias("value")
    )
    values = from_card.unionByName(form).distinct()
    position = F.row_number().over(Window.partitionBy("dimension").orderBy("value"))
    return values.select("dimension", "value", position.cast("int").alias("position"))


def approx_amount_quantiles(loans: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per sector: exact loan count and approximate 50/90/99th percentile amounts.

    Uses mergeable quantile sketches (partial aggregation), so no sector is
    ever sorted whole; the rank error is at most n / ``accuracy``.
    """
    q = F.percentile_approx("loan_amount", [0.5, 0.9, 0.99], accuracy)
    g = loans.groupBy("naics_sector").agg(F.count(F.lit(1)).alias("loans"), q.alias("_q"))
    return g.select(
        "naics_sector", "loans",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
    )


def vintage_default_trend(loans: DataFrame) -> DataFrame:
    """Per approval year and sector: loans, exposure, defaults, resolved, default rate.

    Shows whether a sector's observed default rate comes from old or recent
    vintages; years without loans in a sector do not appear.
    """
    status = F.col("status")
    g = loans.groupBy(F.year("approval_date").alias("year"), "naics_sector").agg(
        F.count(F.lit(1)).alias("total_loans"),
        F.sum("loan_amount").alias("total_portfolio"),
        count_loans(loans, C.is_default(status)).alias("defaulted_loans"),
        count_loans(loans, C.is_resolved(status)).alias("resolved_loans"),
    )
    return g.withColumn(
        "default_rate", pct_rate_or_zero(F.col("defaulted_loans"), F.col("resolved_loans"))
    ).orderBy("year", "naics_sector")


def scorecard_drift(published: DataFrame, fitted: DataFrame) -> DataFrame:
    """Per segment: expected loss and action under two models, and what changed.

    Both inputs are scorecards over the same loans, so they have the same
    segments; the join is on the segment key and one row per segment results.
    """
    a = published.select(
        "naics_sector", "state", "total_loans",
        F.col("total_expected_loss").alias("published_expected_loss"),
        F.col("recommended_action").alias("published_action"),
    )
    b = fitted.select(
        "naics_sector", "state",
        F.col("total_expected_loss").alias("fitted_expected_loss"),
        F.col("recommended_action").alias("fitted_action"),
    )
    return a.join(b, ["naics_sector", "state"], "full_outer").select(
        "naics_sector", "state", "total_loans", "published_expected_loss", "fitted_expected_loss",
        (F.col("fitted_expected_loss") - F.col("published_expected_loss")).alias("expected_loss_change"),
        "published_action", "fitted_action",
        (~F.col("published_action").eqNullSafe(F.col("fitted_action"))).alias("action_changed"),
    )
