"""Column expressions: lenient parsing, bucketing, labels and JSON access."""

from dealerflow.functions.json import (RECORD_FIELDS, created_timestamp, is_json_object,
                                       json_field, parse_json_text, record_columns)
from dealerflow.functions.labels import (any_flag, bucket_by_edges, bucket_by_width,
                                         decimal_text, round_half_up, signed_label)
from dealerflow.functions.parsing import (calendar_date, flag_readable, impute_weighted,
                                          invert_rate, lenient_double, lenient_int,
                                          listing_year, month_label, parse_flag,
                                          parse_measure)

__all__ = [
    "RECORD_FIELDS", "any_flag", "bucket_by_edges", "bucket_by_width", "calendar_date",
    "created_timestamp", "decimal_text", "flag_readable", "impute_weighted", "invert_rate",
    "is_json_object", "json_field", "lenient_double", "lenient_int", "listing_year",
    "month_label", "parse_flag", "parse_json_text", "parse_measure", "record_columns",
    "round_half_up", "signed_label",
]
