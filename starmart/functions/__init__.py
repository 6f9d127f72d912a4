"""Column expressions used by the models and checks.

Every function takes column names or Columns and returns a Column built only
from Spark's built-in functions, so it stays inside whole-stage code
generation and never calls back into Python.
"""

from starmart.functions.text import (WHITESPACE, id_pack, id_unpack, str_display_label, str_length,
                                     str_normalize, str_trim, str_zero_pad)
from starmart.functions.dates import (date_diff_days, date_from_timestamp, date_key,
                                      date_key_year, date_key_month, date_names,
                                      date_parts, date_week_sunday, flag_late)
from starmart.functions.money import money, money_round

__all__ = [
    "WHITESPACE", "str_trim", "str_normalize", "str_zero_pad", "str_display_label",
    "str_length", "date_from_timestamp", "date_diff_days", "date_key", "date_key_year",
    "date_key_month", "date_parts", "date_names", "date_week_sunday", "flag_late",
    "money", "money_round", "id_pack", "id_unpack",
]
