"""Column-level helpers: exact rounding, clock arithmetic, ranks, text dates."""

from vendorscope.functions.exact_sums import Tally, exact_mean_cents, mean_cents, round_cents
from vendorscope.functions.ranking import average_rank, average_rank_distributed
from vendorscope.functions.time import (
    age_in_months,
    floor_div,
    micros_between,
    parse_date_text,
    recency_days,
    timestamp_literal,
    trunc_div,
)

__all__ = [
    "Tally",
    "exact_mean_cents",
    "mean_cents",
    "round_cents",
    "average_rank",
    "average_rank_distributed",
    "age_in_months",
    "floor_div",
    "micros_between",
    "parse_date_text",
    "recency_days",
    "timestamp_literal",
    "trunc_div",
]
