"""Column expressions shared by the operators."""

from salescope.functions.dates import month_end, month_sin, month_cos, parse_mdy
from salescope.functions.numeric import (
    beta_upper_f_p,
    is_missing,
    money_sum,
    t_test_p_from_r,
)

__all__ = [
    "beta_upper_f_p",
    "is_missing",
    "money_sum",
    "month_cos",
    "month_end",
    "month_sin",
    "parse_mdy",
    "t_test_p_from_r",
]
