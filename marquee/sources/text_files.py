"""Delimited text files read into line tables, with the byte position of every line.

A line ends at LF, CR LF or CR, or with the file; no other character ends one.  Files are read in splits, by many tasks
at once, with Hadoop's text input format: it is the reader beneath Spark's text source, which drops the positions that
the input format delivers.  How a file is split changes no line and no position.  A byte order mark at the start of
a file is not part of the text, but its bytes count.  Compressed files (``.gz``) are read whole by one task each, and
positions are those of the uncompressed text.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from marquee.sources.feeds import LINE_SCHEMA

_TEXT_INPUT = "org.apache.hadoop.mapreduce.lib.input.TextInputFormat"
_POSITION, _LINE = "org.apache.hadoop.io.LongWritable", "org.apache.hadoop.io.Text"


def read_text_files(spark: SparkSession, files: Iterable[tuple[str, int]], split_bytes: int | None = None) -> DataFrame:
    """``line_pos, line_text`` of every line in ``files``, given as path and position of the first byte.

    ``split_bytes`` is the most that one task reads; the default is the file system's block size.
    """
    context = spark.sparkContext
    splits = {"mapreduce.input.fileinputformat.split.maxsize": str(split_bytes)} if split_bytes else {}

    def lines_of(path: str, start: int):
        # The setting takes a list of patterns: once more escaped, a path stands for itself.
        pattern = re.sub(r"([\\{}\[\]*?])", r"\\\1", path)
        conf = splits | {"mapreduce.input.fileinputformat.inputdir": re.sub(r"([\\,])", r"\\\1", pattern)}
        read = context.newAPIHadoopRDD(_TEXT_INPUT, _POSITION, _LINE, conf=conf)
        return read.map(lambda line: (start + line[0], line[1]))

    parts = [lines_of(*file) for file in files]
    if not parts:
        return spark.createDataFrame([], LINE_SCHEMA)
    return spark.createDataFrame(context.union(parts), LINE_SCHEMA, verifySchema=False)


def files_end_to_end(spark: SparkSession, pattern: str) -> list[tuple[str, int]]:
    """The files that ``pattern`` matches, by path, each positioned right after the one before.

    Only names and sizes are listed; no file is opened.  For compressed files give positions yourself.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path) or []
    files, start = [], 0
    for name, size in sorted((status.getPath().toString(), status.getLen()) for status in found if status.isFile()):
        files.append((name, start))
        start += size
    return files
