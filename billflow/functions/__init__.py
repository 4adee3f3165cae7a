"""Column expressions used by the plans."""

from billflow.functions.calendar import (attributed_date, attribution_month, days_left,
                                         shift_month)
from billflow.functions.numeric import decimal_ratio
from billflow.functions.timing import elapsed_seconds, instant_lit, lookback

__all__ = ["attributed_date", "attribution_month", "days_left", "shift_month",
           "decimal_ratio", "elapsed_seconds",
           "instant_lit", "lookback"]
