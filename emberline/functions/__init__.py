"""Column functions: typed parsing of exported text, calendar parts and US holidays."""

from emberline.functions.dates import (
    cutoff_text,
    date_names,
    date_parts,
    date_spine,
    incident_day,
    is_weekend,
    lookback_cutoff,
    semester,
    weekday,
    weekday_flags,
)
from emberline.functions.holidays import flag_us_holidays, holiday_flag, us_holidays
from emberline.functions.parsing import (
    PANDAS_NULL_TOKENS,
    apply_schema,
    null_tokens,
    parse_number,
    parse_wall_clock,
    rename_columns,
    typed_value,
)

__all__ = [
    "PANDAS_NULL_TOKENS", "apply_schema", "cutoff_text", "date_names", "date_parts",
    "date_spine", "flag_us_holidays", "holiday_flag", "incident_day", "is_weekend",
    "lookback_cutoff", "null_tokens", "parse_number", "parse_wall_clock", "rename_columns",
    "semester", "typed_value", "us_holidays", "weekday", "weekday_flags",
]
