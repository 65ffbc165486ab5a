"""Column expressions for parsing positional feed lines."""

from marquee.functions.fields import (
    COMMA,
    HEADER_TOKEN,
    MISSING,
    TAB,
    YEAR_PATTERN,
    field_count,
    first_genre,
    id_list,
    ids_without_marker,
    ids_without_trimmed_marker,
    is_year,
    missing_to_null,
    parse_year,
    split_fields,
)

__all__ = [
    "COMMA",
    "HEADER_TOKEN",
    "MISSING",
    "TAB",
    "YEAR_PATTERN",
    "field_count",
    "first_genre",
    "id_list",
    "ids_without_marker",
    "ids_without_trimmed_marker",
    "is_year",
    "missing_to_null",
    "parse_year",
    "split_fields",
]
