"""Thresholds of the credit policy, in one frozen record.

The defaults are the values the portfolio's risk policy uses; callers may
pass a different ``Policy`` to any operator that applies a threshold.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Policy:
    # Segment policy: observed default rate (percent) limits.
    tighten_rate_pct: float = 13.0
    grow_rate_pct: float = 6.0
    # Loss concentration: quantile of segment expected loss, the segment count
    # at or below which no concentration is flagged, and the threshold then used.
    el_quantile: float = 0.9
    min_segments_for_quantile: int = 10
    el_threshold_without_quantile: float = 1e9
    # Application form limits.
    min_amount: float = 5_000.0
    max_amount: float = 5_000_000.0
    min_term: int = 12
    max_term: int = 360
    term_step: int = 12
    # Reason-code cut-offs.
    industry_coef_cut: float = 0.3
    state_coef_cut: float = 0.15
    short_term_months: int = 60
    long_term_months: int = 240
    small_amount: float = 100_000.0
    large_amount: float = 1_000_000.0
    # Default prediction cut-off on the probability of default.
    default_cutoff: float = 0.5


DEFAULT_POLICY = Policy()
