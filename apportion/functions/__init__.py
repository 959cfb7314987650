"""Column expressions shared by the jobs: money, dates and statuses."""

from apportion.functions.money import (
    allocation_percent,
    coverage_status,
    entry_status,
    folded_text,
    in_force,
    month_of,
    share_amount,
    to_money_sum,
    utc_date,
)

__all__ = [
    "allocation_percent",
    "coverage_status",
    "entry_status",
    "folded_text",
    "in_force",
    "month_of",
    "share_amount",
    "to_money_sum",
    "utc_date",
]
