"""Column expressions: each takes column names or Columns and returns a Column."""

from sluice.functions.calendar import calendar_features, daypart, month_start, quarter_label
from sluice.functions.cleaning import (clean_priority, clean_priority_notebook, empty_to_null,
                                       fold_missing, null_out_of_range, out_of_range_flag,
                                       parse_currency, parse_day_month_name_timestamp,
                                       parse_iso_timestamp, parse_mixed_timestamp,
                                       strip_whitespace)
from sluice.functions.numeric import (haversine_distance, round_half_twentieths,
                                      round_ratio_half_up, round_tenths_mean, safe_add,
                                      safe_divide, safe_subtract, width_bucket)
from sluice.functions.sla import (ordinal_encode, resolution_band, sla_met, sla_met_notebook,
                                  sla_ratio)
from sluice.functions.text import (slugify, slugify_text, surrogate_key, url_host,
                                   url_parameter, url_path)

__all__ = [
    "calendar_features", "daypart", "month_start", "quarter_label",
    "clean_priority", "clean_priority_notebook", "empty_to_null", "fold_missing",
    "null_out_of_range", "out_of_range_flag", "parse_currency",
    "parse_day_month_name_timestamp", "parse_iso_timestamp", "parse_mixed_timestamp",
    "strip_whitespace", "haversine_distance", "round_half_twentieths", "round_ratio_half_up",
    "round_tenths_mean", "safe_add", "safe_divide", "safe_subtract", "width_bucket",
    "ordinal_encode", "resolution_band", "sla_met", "sla_met_notebook", "sla_ratio",
    "slugify", "slugify_text", "surrogate_key", "url_host", "url_parameter", "url_path",
]
