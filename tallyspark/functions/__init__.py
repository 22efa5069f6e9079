from tallyspark.functions.expressions import (
    add_days,
    coerce_date,
    coerce_number,
    contains_all,
    cut,
    indicator,
    is_decimal_text,
    label_ranges,
    price_midpoint,
    ratio,
    round_half_up,
)
from tallyspark.functions.stats import normal_cdf, normal_quantile, student_t_two_sided_p

__all__ = [
    "add_days",
    "coerce_date",
    "coerce_number",
    "contains_all",
    "cut",
    "indicator",
    "is_decimal_text",
    "label_ranges",
    "price_midpoint",
    "ratio",
    "round_half_up",
    "normal_cdf",
    "normal_quantile",
    "student_t_two_sided_p",
]
