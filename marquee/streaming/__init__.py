"""Structured Streaming jobs over feeds whose lines keep arriving.

Each job reads a stream of line-table files (``line_pos, line_text``) from a
folder, keeps its progress in a checkpoint folder, and writes to a sink
that commits each micro-batch exactly once, so a job stopped at any point
and started again with the same checkpoint neither loses nor repeats rows.
"""

from marquee.streaming.sources import read_line_stream

__all__ = ["read_line_stream"]
