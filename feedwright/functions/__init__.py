"""Column expressions used by the cleansing steps. All are native Spark expressions."""

from feedwright.functions.email import email_flag, mask_email
from feedwright.functions.parsing import (
    decimal_number,
    lenient_date,
    lenient_timestamp,
    strict_date,
    whole_number,
)
from feedwright.functions.text import lower_trim, title_trim, trim_spaces, upper_trim

__all__ = [
    "decimal_number",
    "email_flag",
    "lenient_date",
    "lenient_timestamp",
    "lower_trim",
    "mask_email",
    "strict_date",
    "title_trim",
    "trim_spaces",
    "upper_trim",
    "whole_number",
]
