"""Column expressions shared by the operators: record splitting, token picking and labels."""

from revscope.functions.columns import (
    activity_band,
    band_labels,
    carries_needle,
    first_lines,
    header_tokens,
    is_anonymous,
    without_carriage_return,
    parse_edit_date,
    parse_timestamp,
    record_lines,
    tag_tokens,
    well_formed,
    without_leading_newlines,
)

__all__ = [
    "activity_band",
    "band_labels",
    "carries_needle",
    "first_lines",
    "header_tokens",
    "is_anonymous",
    "without_carriage_return",
    "parse_edit_date",
    "parse_timestamp",
    "record_lines",
    "tag_tokens",
    "well_formed",
    "without_leading_newlines",
]
