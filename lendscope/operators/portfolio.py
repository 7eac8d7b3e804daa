"""Questions about the whole portfolio: concentration, applicants' history, timing and severity of losses.

Loans are aggregated first; windows run over segments, sectors or months only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendscope.functions import cleansing as C
from lendscope.functions.measures import pct_rate_or_null, pct_rate_or_zero, round2_half_even
from lendscope.functions.text import WHITESPACE, strip
from lendscope.operators.scorecard import SEGMENT, recommended_action, segment_stats, with_el_threshold

NO_NAMES = ["", C.DEFAULT_BORROWER.upper()]


def concentration(scored: DataFrame) -> DataFrame:
    """Segments from the largest expected loss down, with their own and their cumulative shares."""
    segments = with_el_threshold(segment_stats(scored)).select(
        "naics_sector",
        "state",
        round2_half_even(F.col("total_portfolio_amount")).alias("total_portfolio_amount"),
        round2_half_even(F.col("total_expected_loss")).alias("total_expected_loss"),
        (F.col("total_expected_loss") >= F.col("el_threshold")).alias("concentrated"),
    )
    order = Window.orderBy(F.desc("total_expected_loss"), "naics_sector", "state")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    every = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    amount, loss = F.col("total_portfolio_amount"), F.col("total_expected_loss")
    ranked = segments.select(
        "*",
        F.row_number().over(order).alias("loss_rank"),
        F.sum(amount).over(so_far).alias("top_amount"),
        F.sum(amount).over(every).alias("all_amount"),
        F.sum(loss).over(so_far).alias("top_loss"),
        F.sum(loss).over(every).alias("all_loss"),
    )
    half = F.when((F.col("all_loss") > 0) & (F.col("top_loss") * 2 >= F.col("all_loss")), F.col("loss_rank"))
    return ranked.select(
        "loss_rank",
        "naics_sector",
        "state",
        "total_portfolio_amount",
        "total_expected_loss",
        pct_rate_or_null(amount, F.col("all_amount")).alias("exposure_share_pct"),
        pct_rate_or_null(loss, F.col("all_loss")).alias("loss_share_pct"),
        pct_rate_or_null(F.col("top_amount"), F.col("all_amount")).alias("cumulative_exposure_share_pct"),
        pct_rate_or_null(F.col("top_loss"), F.col("all_loss")).alias("cumulative_loss_share_pct"),
        "concentrated",
        F.min(half).over(Window.partitionBy()).alias("half_loss_segments"),
    )


def plain_name(name: Column) -> Column:
    """A name in upper case with single spaces."""
    return F.upper(F.regexp_replace(strip(name), f"[{WHITESPACE}]+", " "))


def business_name(name: Column) -> Column:
    """A name in upper case with single spaces; null when it names nobody."""
    plain = plain_name(name)
    return F.when(~plain.isin(NO_NAMES), plain)


def business_history(loans: DataFrame) -> DataFrame:
    """Loans, open amount and defaults of each business name and state."""
    known = loans.select(business_name(F.col("borr_name")).alias("name"), "state", "loan_amount", "status").where(
        F.col("name").isNotNull() & (F.col("state") != C.UNKNOWN)
    )
    is_open = F.col("status") == C.CURRENT
    return known.groupBy("name", "state").agg(
        F.count(F.lit(1)).alias("prior_loans"),
        F.count_if(is_open).alias("open_loans"),
        F.sum(F.when(is_open, F.col("loan_amount")).otherwise(0.0)).alias("open_amount"),
        F.count_if(C.is_default(F.col("status"))).alias("defaulted_loans"),
    )


def applicant_history(applications: DataFrame, history: DataFrame) -> DataFrame:
    """What each applicant already has in the portfolio; zeros without a match.

    Give ``history`` as a stored table: then a name with very many applications can be split over tasks.
    """
    messages = applications.select("application_id", business_name(F.col("borrower_name")).alias("name"), "state")
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("prior_loans", "open_loans", "open_amount", "defaulted_loans")]
    found = messages.join(history, ["name", "state"], "left").select("application_id", *counts)
    return found.dropDuplicates(["application_id"])


def _by_age(loans: DataFrame) -> DataFrame:
    """Loans of each sector by the months from their approval to ``ended``, without gaps.

    ``at_risk`` are the loans that lasted that long. ``defaults``, ``repaid`` and ``open`` ended, or are still open, at
    that age; ``open_amount`` is what the open ones were approved for.
    """
    status = F.col("status")
    lasted = loans.where(F.col("ended") >= F.col("approval_date")).withColumn(
        "month", 12 * (F.year("ended") - F.year("approval_date")) + F.month("ended") - F.month("approval_date")
    )
    ends = lasted.groupBy("naics_sector", "month").agg(
        F.count_if(C.is_default(status)).alias("defaults"),
        F.count_if(status == C.PAID).alias("repaid"),
        F.count_if(status == C.CURRENT).alias("open"),
        F.sum(F.when(status == C.CURRENT, F.col("loan_amount")).otherwise(0.0)).alias("open_amount"),
    )
    months = ends.groupBy("naics_sector").agg(F.max("month").alias("last"))
    grid = months.select("naics_sector", F.explode(F.sequence(F.lit(0), "last")).alias("month"))
    filled = grid.join(ends, ["naics_sector", "month"], "left").fillna(0)
    later = Window.partitionBy("naics_sector").orderBy("month").rowsBetween(0, Window.unboundedFollowing)
    return filled.withColumn("at_risk", F.sum(F.col("defaults") + F.col("repaid") + F.col("open")).over(later))


def default_timing(loans: DataFrame) -> DataFrame:
    """Cumulative default share per sector and month since approval, from loans with an ``ended`` date.

    In each month only loans that lasted that long count, so open loans lower no rate they can't know yet.
    """
    so_far = Window.partitionBy("naics_sector").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    spared = F.product(1 - F.col("defaults") / F.col("at_risk")).over(so_far)
    return _by_age(loans).select(
        "naics_sector", "month", "at_risk", "defaults", (100 * (1 - spared)).alias("cumulative_default_pct")
    )


def loss_forecast(loans: DataFrame, severities: DataFrame, months: int = 12) -> DataFrame:
    """Defaults and losses to expect among each sector's open loans in each of the next ``months``.

    An open loan is taken to close as loans of its sector did at the same age so far: it defaults in a month at that
    age's default rate if it didn't close before. After the highest age seen, nothing closes. ``loans`` have an
    ``ended`` date, which for open ones is today; ``severities`` come from ``loss_severities``.
    """
    by_month = Window.partitionBy("naics_sector").orderBy("month")
    defaults = F.col("defaults") / F.col("at_risk")
    stays = 1 - (F.col("defaults") + F.col("repaid")) / F.col("at_risk")

    def chance(ahead: int) -> Column:
        then = F.coalesce(F.lead(defaults, ahead).over(by_month), F.lit(0.0))
        if ahead == 1:
            return then
        return then * F.coalesce(F.product(stays).over(by_month.rowsBetween(1, ahead - 1)), F.lit(1.0))

    steps = F.array(*[F.struct(F.lit(h).alias("months_ahead"), chance(h).alias("chance")) for h in range(1, months + 1)])
    ages = _by_age(loans).select("naics_sector", "open", "open_amount", steps.alias("steps")).where("open > 0")
    sums = ages.select("naics_sector", "open", "open_amount", F.inline("steps")).groupBy("naics_sector", "months_ahead").agg(
        F.sum("open").alias("open_loans"),
        F.sum(F.col("open") * F.col("chance")).alias("expected_defaults"),
        F.sum(F.col("open_amount") * F.col("chance")).alias("expected_default_amount"),
    )
    return sums.join(severities, "naics_sector").select(
        *sums.columns, (F.col("expected_default_amount") * F.col("loss_severity")).alias("expected_loss")
    )


def lender_performance(resolved: DataFrame) -> DataFrame:
    """Defaults of each ``lender`` against what its loans' segments would make one expect.

    ``resolved`` has the closed loans counted by segment and lender: ``loans`` and ``defaults``. Give it as a stored
    table, since it is read twice.
    """
    of_segment = resolved.groupBy(*SEGMENT).agg((F.sum("defaults") / F.sum("loans")).alias("rate"))
    lenders = resolved.join(of_segment, SEGMENT).groupBy("lender").agg(
        F.sum("loans").alias("resolved_loans"),
        F.sum("defaults").alias("defaulted_loans"),
        F.sum(F.col("loans") * F.col("rate")).alias("expected_defaults"),
    )
    defaulted, expected = F.col("defaulted_loans"), F.col("expected_defaults")
    return lenders.select(
        "lender",
        "resolved_loans",
        "defaulted_loans",
        pct_rate_or_zero(defaulted, F.col("resolved_loans")).alias("default_rate_pct"),
        "expected_defaults",
        F.when(expected > 0, defaulted / expected).alias("default_ratio"),
    )


def _with_action(segments: DataFrame, loss: str, action: str) -> DataFrame:
    """``segments`` with the policy action that follows when ``loss`` is their expected loss."""
    kept = [c for c in segments.columns if c != "total_expected_loss"]
    judged = with_el_threshold(segments.select(*kept, F.col("total_expected_loss").alias("_full"), F.col(loss).alias("total_expected_loss")))
    decided = recommended_action(F.col("observed_default_rate_pct"), F.col("total_expected_loss"), F.col("el_threshold"))
    return judged.select(*kept, F.col("_full").alias("total_expected_loss"), decided.alias(action))


def loss_severities(loans: DataFrame) -> DataFrame:
    """``loss_severity`` of each sector: the share of their amount that its defaults lost so far, from 0 to 1.

    ``loans`` have ``charged_off``, the amount lost, null where unknown. A sector without known losses takes the
    ratio of all sectors, or 1 when there is none.
    """
    known = C.is_default(F.col("status")) & (F.col("loan_amount") > 0) & F.col("charged_off").isNotNull()
    sectors = loans.groupBy("naics_sector").agg(
        F.sum(F.when(known, F.col("charged_off"))).alias("lost"), F.sum(F.when(known, F.col("loan_amount"))).alias("lent")
    )
    every = Window.partitionBy()
    ratio = F.coalesce(F.col("lost") / F.col("lent"), F.sum("lost").over(every) / F.sum("lent").over(every), F.lit(1.0))
    return sectors.select("naics_sector", ratio.alias("ratio")).select(
        "naics_sector", F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.col("ratio"))).alias("loss_severity")
    )


def severity_adjusted(scored: DataFrame) -> DataFrame:
    """Segments' expected loss and policy when a default loses what its sector's defaults lost so far.

    ``scored`` has ``charged_off``, the amount lost, null where unknown.
    """
    adjusted = segment_stats(scored).join(loss_severities(scored), "naics_sector").withColumn(
        "adjusted_expected_loss", F.col("loss_severity") * F.col("total_expected_loss")
    )
    both = _with_action(_with_action(adjusted, "total_expected_loss", "recommended_action"), "adjusted_expected_loss", "adjusted_action")
    return both.select(
        "naics_sector", "state", "loss_severity", "total_expected_loss", "adjusted_expected_loss", "recommended_action", "adjusted_action"
    )


def outcome_bands(dealt: DataFrame, bands: int = 10) -> DataFrame:
    """Expected and actual defaults in bands of about equal size, from the safest to the riskiest.

    ``dealt`` has one row per ``predicted_pd`` with its ``loans`` and ``defaults``, and the ``part`` of the value
    range that it lies in, numbered in ascending order. Ranks are counted within parts and shifted by the sizes of
    earlier parts, so that no task sorts all rows. Equal PDs share a band. Without defaults the captured share is null.
    """
    sizes = dealt.groupBy("part").agg(F.sum("loans").alias("size"))
    total = F.sum("size").over(Window.partitionBy())
    starts = sizes.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("before"), total.alias("n"))
    rank = F.col("before") + F.sum("loans").over(Window.partitionBy("part").orderBy("predicted_pd"))
    # One row per shuffle partition, whatever the number of loans.
    ranked = dealt.join(F.broadcast(starts), "part").withColumn("rank", rank)
    band = F.expr(f"CAST(({bands} * rank + n - 1) DIV n AS INT)")
    sums = ranked.groupBy(band.alias("band")).agg(
        F.sum("loans").alias("loans"),
        F.sum(F.col("predicted_pd") * F.col("loans")).alias("expected_defaults"),
        F.sum("defaults").alias("actual_defaults"),
    )
    captured = F.sum("actual_defaults").over(Window.orderBy(F.desc("band")))
    defaults = F.sum("actual_defaults").over(Window.partitionBy())
    return sums.select(
        "*",
        (100 * F.col("expected_defaults") / F.col("loans")).alias("mean_pd_pct"),
        (100 * F.col("actual_defaults") / F.col("loans")).alias("default_rate_pct"),
        F.when(defaults > 0, 100 * captured / defaults).alias("captured_defaults_pct"),
    )
