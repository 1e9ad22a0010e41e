"""Column expressions shared by the operators: money, calendar, shares, geometry."""

from marketlake.functions.columns import (
    delay_days,
    exact_mean_double,
    haversine_km,
    is_delivered,
    is_late,
    is_sale,
    month_year,
    percentage,
    round_half_even_ratio,
    to_money,
    year_of_month,
)

__all__ = [
    "delay_days",
    "exact_mean_double",
    "haversine_km",
    "is_delivered",
    "is_late",
    "is_sale",
    "month_year",
    "percentage",
    "round_half_even_ratio",
    "to_money",
    "year_of_month",
]
