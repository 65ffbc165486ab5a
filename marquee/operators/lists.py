"""Director lists and genre lists: splitting, exploding and re-joining them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.fields import first_genre as first_genre_of
from marquee.functions.fields import id_list, ids_without_trimmed_marker, parse_year


def split_id_list(df: DataFrame, column: str = "directors", into: str = "director_ids") -> DataFrame:
    """Replace a comma list by an array: empty elements dropped, order and repeats kept."""
    out = df.withColumn(into, id_list(column))
    return out if into == column else out.drop(column)


def redelimit_id_list(df: DataFrame, column: str = "directors", sep: str = " ") -> DataFrame:
    """Rewrite a comma list with ``sep``: empty elements dropped, repeats kept."""
    return df.withColumn(column, F.array_join(id_list(column), sep))


def explode_directors(crew: DataFrame) -> DataFrame:
    """One row per crew row and director id.

    Elements are numbered 1, 2, ... in written order after empty elements are
    dropped; an element that is the missing marker once spaces are trimmed
    gives no row, the others are kept untrimmed.  ``crew`` needs
    ``line_pos, title_id, directors``.
    """
    numbered = crew.select(
        "line_pos",
        "title_id",
        F.posexplode(id_list("directors")).alias("_i", "director_id"),
    )
    kept = numbered.where(F.trim("director_id") != F.lit("\\N"))
    return kept.select("line_pos", (F.col("_i") + 1).cast("int").alias("position"), "title_id", "director_id")


def director_pairs(crew: DataFrame) -> DataFrame:
    """Distinct ``(title_id, director_id)`` over every crew row given.

    Uses the same element rule as :func:`explode_directors`.
    """
    return (
        crew.select("title_id", F.explode(ids_without_trimmed_marker("directors")).alias("director_id"))
        .where(F.col("title_id").isNotNull())
        .distinct()
    )


def director_list_per_title(pairs: DataFrame, sep: str = " ") -> DataFrame:
    """Per title id, its distinct director ids sorted by code point, joined by ``sep``.

    ``pairs`` has ``title_id, director_id``; duplicates are removed first, so
    each task ships one row per pair before the per-title list is built.
    """
    distinct_pairs = pairs.select("title_id", "director_id").distinct()
    return distinct_pairs.groupBy("title_id").agg(
        F.array_join(F.sort_array(F.collect_list("director_id")), sep).alias("directors")
    )


def actor_set_per_title(credits: DataFrame) -> DataFrame:
    """Per title id, its distinct actor ids sorted by code point, and their number."""
    distinct_pairs = credits.select("title_id", "actor_id").distinct()
    return (
        distinct_pairs.groupBy("title_id")
        .agg(F.sort_array(F.collect_list("actor_id")).alias("actor_ids"))
        .withColumn("n_actors", F.size("actor_ids").cast("bigint"))
    )


def first_genre(compact: DataFrame) -> DataFrame:
    """Reduce compact rows to ``line_pos, title_id, title, genre, year``.

    ``genre`` is the genre list up to its first comma; ``year`` is the parsed
    start year written back as decimal text (``+1935`` gives ``1935``).
    """
    return compact.select(
        "line_pos",
        "title_id",
        "title",
        first_genre_of("genres").alias("genre"),
        parse_year("start_year").cast("string").alias("year"),
    )
