"""marquee: Spark jobs over a film catalog's raw feeds.

The catalog arrives as four delimited text feeds (titles, compact titles,
acting credits and crew), stored one row per line with the line's position.
The library parses those lines by position, cleans and de-duplicates them,
joins titles, credits and crew, and writes reports.  Everything is a
DataFrame-to-DataFrame function built from Spark's own expressions, so
Catalyst plans and the cluster runs it.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
