"""Column expressions shared by the jobs; all built from Spark's own functions."""

from shopgauge.functions.numeric import exact_mean, exact_sum, money, percent, ratio, round2, share, to_money
from shopgauge.functions.temporal import epoch_seconds_between, month_start, parse_timestamp
from shopgauge.functions.text import brl_money_text, title_case

__all__ = [
    "brl_money_text",
    "epoch_seconds_between",
    "exact_mean",
    "exact_sum",
    "money",
    "month_start",
    "parse_timestamp",
    "percent",
    "ratio",
    "round2",
    "share",
    "title_case",
    "to_money",
]
