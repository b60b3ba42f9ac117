"""Column -> Column helpers shared by the operators."""

from loanlens.functions.numeric import coerce_amount, nan_to_null, round_half_away
from loanlens.functions.text import WHITESPACE, normalize_text, status_label, strip_whitespace
from loanlens.functions.time import (
    epoch_seconds,
    hour_bucket,
    hours_between,
    is_valid_created_at,
    seconds_between,
    try_parse_created_at,
    whole_days_between,
)

__all__ = [
    "WHITESPACE",
    "coerce_amount",
    "epoch_seconds",
    "hour_bucket",
    "hours_between",
    "is_valid_created_at",
    "nan_to_null",
    "normalize_text",
    "round_half_away",
    "seconds_between",
    "status_label",
    "strip_whitespace",
    "try_parse_created_at",
    "whole_days_between",
]
