"""Column functions and reference data used by the transforms."""

from pitwall.functions.text import (
    join_names,
    title_case,
    is_decimal_text,
    is_integer_text,
    is_iso_date_text,
)
from pitwall.functions.lookup import NATIONALITY_REGIONS, nationality_region

__all__ = [
    "join_names",
    "title_case",
    "is_decimal_text",
    "is_integer_text",
    "is_iso_date_text",
    "NATIONALITY_REGIONS",
    "nationality_region",
]
