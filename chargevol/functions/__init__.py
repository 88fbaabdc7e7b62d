"""Column expressions: text cleaning, code building and date handling.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation on the executors.
"""

from chargevol.functions.codes import (
    ALLOWED_MODIFIERS,
    composite_identifier,
    joined_code,
    kept_modifier,
    modifier_suffix,
    prefixed_key,
)
from chargevol.functions.dates import (
    day_label,
    first_ten,
    iso_day,
    month_start_of_label,
    strict_upload_date,
    upload_date,
)
from chargevol.functions.text import (
    WHITESPACE,
    blank_to_null,
    csv_token,
    na_text,
    quoted,
    trim_ws,
)

__all__ = [
    "ALLOWED_MODIFIERS", "WHITESPACE", "blank_to_null", "composite_identifier", "csv_token",
    "day_label", "first_ten", "iso_day", "joined_code", "kept_modifier", "modifier_suffix",
    "month_start_of_label", "na_text", "prefixed_key", "quoted", "strict_upload_date",
    "trim_ws", "upload_date",
]
