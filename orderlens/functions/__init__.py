"""Column expressions: money arithmetic, label rules and text helpers."""

from orderlens.functions.money import (
    MONEY,
    MONEY_SUM,
    money,
    rounded_ratio,
    weighted,
)
from orderlens.functions.labels import (
    COMPLETED,
    CANONICAL_STATUSES,
    customer_status,
    customer_tier,
    is_completed,
    performance_category,
    profit_margin_percentage,
    status_label,
    value_segment,
)
from orderlens.functions.text import full_name, normalised_email

__all__ = [
    "MONEY",
    "MONEY_SUM",
    "money",
    "rounded_ratio",
    "weighted",
    "COMPLETED",
    "CANONICAL_STATUSES",
    "customer_status",
    "customer_tier",
    "is_completed",
    "performance_category",
    "profit_margin_percentage",
    "status_label",
    "value_segment",
    "full_name",
    "normalised_email",
]
