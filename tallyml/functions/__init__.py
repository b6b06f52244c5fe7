"""Column expressions shared by the operators."""

from tallyml.functions.predicates import (
    indicator,
    is_unknown_marker,
    lower_contains,
    ltrim_spaces,
    matches,
)
from tallyml.functions.rounding import round_rate_half_up
from tallyml.functions.labels import income_label, normalized_income
from tallyml.functions.hashing import unit_hash

__all__ = [
    "indicator",
    "is_unknown_marker",
    "lower_contains",
    "ltrim_spaces",
    "matches",
    "round_rate_half_up",
    "income_label",
    "normalized_income",
    "unit_hash",
]
