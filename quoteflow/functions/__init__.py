"""Column expressions: time parsing and labels, guarded arithmetic, display text."""

from quoteflow.functions.timefmt import (
    BUCKET_SECONDS,
    bucket_of,
    bucket_start,
    epoch_of_text,
    format_label,
    has_millis,
)
from quoteflow.functions.numeric import (
    direction,
    format_percent,
    or_na,
    pct_change,
    prediction_error,
    safe_div,
    usable_price,
)

__all__ = [
    "BUCKET_SECONDS",
    "bucket_of",
    "bucket_start",
    "epoch_of_text",
    "format_label",
    "has_millis",
    "direction",
    "format_percent",
    "or_na",
    "pct_change",
    "prediction_error",
    "safe_div",
    "usable_price",
]
