"""Compare a Spark result with DuckDB's answer to a reference SQL statement."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

TABLES = ("title_basics", "title_compact", "title_actors", "title_crew", "title_basics_prior", "feed_files")


# DuckDB column types and the Spark types they stand for.
SPARK_TYPE_OF = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DOUBLE": "double",
    "VARCHAR[]": "array<string>",
}


def duckdb_result(folder: str, sql: str) -> tuple[list[str], list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    types = [SPARK_TYPE_OF.get(str(d[1]), str(d[1])) for d in rel.description]
    return cols, types, rel.fetchall()


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    cols, _, rows = duckdb_result(folder, sql)
    return cols, rows


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same_rows(df, folder: str, sql: str) -> int:
    """The Spark DataFrame and the SQL give the same multiset of rows, columns and column types."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_types, d_rows = duckdb_result(folder, sql)
    assert s_cols == d_cols, (s_cols, d_cols)
    s_types = [f.dataType.simpleString() for f in df.schema.fields]
    assert s_types == d_types, (s_types, d_types)
    s = Counter(tuple(_norm(v) for v in r) for r in s_rows)
    d = Counter(tuple(_norm(v) for v in r) for r in d_rows)
    only_spark = list((s - d).elements())[:5]
    only_sql = list((d - s).elements())[:5]
    assert s == d, f"spark {len(s_rows)} rows, sql {len(d_rows)} rows; only spark {only_spark}; only sql {only_sql}"
    return len(s_rows)
