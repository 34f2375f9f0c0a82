"""Column -> Column functions. Every helper returns a native Spark expression."""

from civitas.functions.codes import map_values
from civitas.functions.dates import (dmy_is_bad, from_epoch_millis, month_start, parse_dmy,
                                     parse_yyyymmdd, split_period, week_start)
from civitas.functions.numbers import (coerce_count, finite_ratio, parse_amount, parse_coordinate,
                                       parse_decimal, parse_quantity, quantity_status)
from civitas.functions.text import (blank_to_null, digits_only, fold_ascii, is_blank, match_key,
                                    normalize_key, normalize_label, normalize_text, null_if,
                                    replace_text, strip_accents)

__all__ = [
    "blank_to_null", "coerce_count", "digits_only", "dmy_is_bad", "finite_ratio", "fold_ascii",
    "from_epoch_millis", "is_blank", "map_values", "match_key", "month_start", "normalize_key",
    "normalize_label", "normalize_text", "null_if", "parse_amount", "parse_coordinate",
    "parse_decimal", "parse_dmy", "parse_quantity", "parse_yyyymmdd", "quantity_status",
    "replace_text", "split_period", "strip_accents",
    "week_start",
]
