"""Reading the catalog feeds and writing text reports."""

from marquee.sources.feeds import (
    COMPACT_COLUMNS,
    CREDIT_COLUMNS,
    CREW_COLUMNS,
    FEEDS,
    TITLE_COLUMNS,
    Feeds,
    read_lines,
    scan_credits,
    scan_crew,
    scan_titles,
    scan_titles_compact,
)
from marquee.sources.sink import OutputExistsError, write_report

__all__ = [
    "COMPACT_COLUMNS",
    "CREDIT_COLUMNS",
    "CREW_COLUMNS",
    "FEEDS",
    "TITLE_COLUMNS",
    "Feeds",
    "OutputExistsError",
    "read_lines",
    "scan_credits",
    "scan_crew",
    "scan_titles",
    "scan_titles_compact",
    "write_report",
]
