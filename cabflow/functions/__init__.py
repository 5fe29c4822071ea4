"""Column -> Column expressions used by the jobs."""

from cabflow.functions.calendar import (epoch_seconds, from_epoch_seconds, hour_of_day,
                                        is_weekend, iso_day_of_week, month_key,
                                        month_keys_between, ntz_literal, time_range)
from cabflow.functions.fingerprint import row_fingerprint, trip_fingerprint
from cabflow.functions.numeric import (as_double, flag, round_half_even, safe_ratio,
                                       sigmoid, tip_label)
from cabflow.functions.text import zone_text

__all__ = [
    "as_double", "epoch_seconds", "flag", "from_epoch_seconds",
    "hour_of_day", "is_weekend", "iso_day_of_week",
    "month_key", "month_keys_between", "ntz_literal", "round_half_even",
    "row_fingerprint", "safe_ratio", "sigmoid", "time_range", "tip_label",
    "trip_fingerprint", "zone_text",
]
