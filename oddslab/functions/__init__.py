"""Column expressions shared by the odds and game jobs."""

from oddslab.functions.odds import (
    binary_label,
    concat_key,
    implied_probability,
    normalize_name,
    outcome_distance,
    parse_timestamp,
    probability_side,
)

__all__ = [
    "binary_label",
    "concat_key",
    "implied_probability",
    "normalize_name",
    "outcome_distance",
    "parse_timestamp",
    "probability_side",
]
