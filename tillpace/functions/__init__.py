"""Column expressions shared by the jobs: text, numbers, times and HTML."""

from tillpace.functions.html import html_escape
from tillpace.functions.numbers import (
    stable_sum,
    finite_or_null,
    format_mmss,
    mean_of_sum,
    merged_sums,
    parse_plain_number,
    pct_of,
    round_half_even,
    sum_to_double,
)
from tillpace.functions.text import (
    WHITESPACE_CLASS,
    contains_text,
    glob_to_regex,
    matches_nonstop,
    normalize_name,
    trim_ws,
)
from tillpace.functions.times import hour_in, month_start, parse_wallclock, week_start

__all__ = [
    "WHITESPACE_CLASS",
    "contains_text",
    "stable_sum",
    "finite_or_null",
    "format_mmss",
    "glob_to_regex",
    "hour_in",
    "html_escape",
    "matches_nonstop",
    "mean_of_sum",
    "merged_sums",
    "month_start",
    "normalize_name",
    "parse_plain_number",
    "parse_wallclock",
    "pct_of",
    "round_half_even",
    "sum_to_double",
    "trim_ws",
    "week_start",
]
