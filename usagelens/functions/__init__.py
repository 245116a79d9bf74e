"""Scalar column expressions shared by the queries."""

from usagelens.functions.scalar import (
    TEAMS_PER_BATTLE,
    fold_name,
    is_valid_period,
    month_index,
    month_to_period,
    nature_from_spread,
    next_period,
    normalize_move_key,
    normalize_move_name,
    period_from_path,
    period_to_date,
    previous_period,
    ratio_to_percent,
    tidy_name,
)

__all__ = [
    "TEAMS_PER_BATTLE",
    "fold_name",
    "is_valid_period",
    "month_index",
    "month_to_period",
    "nature_from_spread",
    "next_period",
    "normalize_move_key",
    "normalize_move_name",
    "period_from_path",
    "period_to_date",
    "previous_period",
    "ratio_to_percent",
    "tidy_name",
]
