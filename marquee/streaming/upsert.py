"""Keep the main answer up to date by merging batches of new feed lines.

A store folder holds four tables, bucketed by title id and versioned by batch number:

* ``titles``: the latest eligible movie row per title id;
* ``crew``: the latest crew row with a director list per title id;
* ``credits``: the clean credit keys, to which every batch adds its own;
* ``answer``: the stored result, keyed by ``(title_id, actor_id, actor_name)``.

A batch touches the title ids that occur in its new lines.  Only those
titles are recomputed from the stored state, and the stored answer's rows
for them are replaced by the recomputed ones: new matches are inserted,
changed title or crew rows update their matches, and matches that no longer
hold are deleted.  Only the buckets of touched titles are read and rewritten; the files of
all others are carried over as they are.  A
batch whose answer version exists was applied before and is skipped; state
versions already written for it are reused, so a merge stopped halfway is
finished by running it again.  Each feed's new lines are read and parsed once; later steps use the parsed rows.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.clean import (
    DEFAULT_FIRST_YEAR,
    DEFAULT_LAST_YEAR,
    DEFAULT_TITLE_TYPE,
    TITLE_KEY_FIELDS,
    clean_credits,
    crew_rows,
    last_row_per_key,
    lines_with_type,
    title_rows,
    typed_titles,
)
from marquee.operators.relate import match_acting_directors
from marquee.operators import skew
from marquee.sources.bucketed import BucketedTable

TITLES_SCHEMA = "line_pos bigint, title_id string, title_type string, original_title string, start_year int, genres string"
CREW_SCHEMA = "line_pos bigint, title_id string, directors string"
CREDITS_SCHEMA = "title_id string, actor_id string, actor_name string"
ANSWER_SCHEMA = (
    "title_id string, title_type string, original_title string, start_year int, genres string, "
    "actor_id string, actor_name string"
)


def store_tables(spark: SparkSession, store: str) -> dict[str, BucketedTable]:
    """The store's tables by name."""
    schemas = {"titles": TITLES_SCHEMA, "crew": CREW_SCHEMA, "credits": CREDITS_SCHEMA, "answer": ANSWER_SCHEMA}
    return {name: BucketedTable(spark, f"{store.rstrip('/')}/{name}", schema) for name, schema in schemas.items()}


def answer_table(spark: SparkSession, store: str) -> DataFrame:
    """The stored answer as of the last applied batch."""
    return store_tables(spark, store)["answer"].read()


def _merge_latest(table: BucketedTable, new: DataFrame, batch_no: int) -> None:
    """Keep the latest row per title in ``table``, unless this batch is already in it."""
    if table.version < batch_no:
        buckets = table.touched_by(new)
        stored = table.read(buckets)
        table.replace(last_row_per_key(stored.unionByName(new.select(*stored.columns)), "title_id"), buckets, batch_no)


def merge_feed_batch(
    spark: SparkSession,
    store: str,
    batch_no: int,
    titles_lines: DataFrame,
    credit_lines: DataFrame,
    crew_lines: DataFrame,
    title_type: str = DEFAULT_TITLE_TYPE,
    lo: int = DEFAULT_FIRST_YEAR,
    hi: int = DEFAULT_LAST_YEAR,
) -> bool:
    """Merge one batch of new feed lines (numbered from 1) into the store.

    Returns ``False`` when the batch was applied before and nothing changed.
    """
    tables = store_tables(spark, store)
    if tables["answer"].version >= batch_no:
        return False

    new_titles = typed_titles(title_rows(lines_with_type(titles_lines, title_type)), title_type).where(F.col("start_year").between(lo, hi))
    new_titles = new_titles.select("line_pos", *TITLE_KEY_FIELDS).persist(StorageLevel.DISK_ONLY)
    new_crew = crew_rows(crew_lines).where(F.col("title_id").isNotNull() & F.col("directors").isNotNull()).persist(StorageLevel.DISK_ONLY)
    new_credits = clean_credits(credit_lines).select("title_id", "actor_id", "actor_name").distinct()

    _merge_latest(tables["titles"], new_titles, batch_no)
    _merge_latest(tables["crew"], new_crew, batch_no)
    if tables["credits"].version < batch_no:
        new_credits = tables["credits"].append(new_credits, batch_no)

    touched = (
        new_titles.select("title_id")
        .union(new_crew.select("title_id"))
        .union(new_credits.select("title_id"))
        .distinct()
        .persist(StorageLevel.DISK_ONLY)
    )
    buckets = tables["answer"].touched_by(touched)
    titles, crew, credits, answer = (tables[name].read(buckets) for name in ("titles", "crew", "credits", "answer"))
    titles = titles.join(touched, "title_id", "left_semi")
    # A title with a huge cast holds many stored credit keys; spread them.
    heavy = skew.heavy_keys(credits.select("title_id"), credits.count())
    recomputed = match_acting_directors(
        titles,
        skew.salted_join(credits, titles.select("title_id"), ["title_id"], "left_semi", heavy, "actor_id"),
        crew.join(touched, "title_id", "left_semi"),
    )
    kept = answer.join(touched, "title_id", "left_anti")
    tables["answer"].replace(kept.unionByName(recomputed), buckets, batch_no)
    for rows in (new_titles, new_crew, touched):
        rows.unpersist()
    return True
