"""Counts, shares and approximate statistics over the cleaned relations.

Distinct counts are computed on de-duplicated pairs first: the pair shuffle is
keyed by both columns, so a title or person holding a large share of the
credits is spread over many tasks, and the per-key counts that follow are
combined inside each task before their own shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.fields import ids_without_marker


def director_ids(crew: DataFrame) -> DataFrame:
    """Distinct ``(title_id, director_id)`` of clean crew rows; exact marker elements are not ids."""
    return crew.select("title_id", F.explode(ids_without_marker("directors")).alias("director_id")).distinct()


def cast_sizes(credits: DataFrame) -> DataFrame:
    """Per title id: ``n_actors`` (distinct actor ids) and ``n_credit_lines``."""
    per_pair = credits.groupBy("title_id", "actor_id").agg(F.count(F.lit(1)).alias("_lines"))
    return per_pair.groupBy("title_id").agg(
        F.count(F.lit(1)).alias("n_actors"), F.sum("_lines").cast("bigint").alias("n_credit_lines")
    )


def titles_per_actor(credits: DataFrame) -> DataFrame:
    """Per actor id, the number of distinct titles credited."""
    pairs = credits.select("title_id", "actor_id").distinct()
    return pairs.groupBy("actor_id").agg(F.count(F.lit(1)).alias("n_titles"))


def actor_credit_counts(credits: DataFrame) -> DataFrame:
    """Per actor: distinct titles, credit lines, and distinct name spellings."""
    by_title = credits.groupBy("actor_id", "title_id").agg(F.count(F.lit(1)).alias("_lines"))
    titles = by_title.groupBy("actor_id").agg(
        F.count(F.lit(1)).alias("n_titles"), F.sum("_lines").cast("bigint").alias("n_lines")
    )
    names = credits.select("actor_id", "actor_name").distinct().groupBy("actor_id").agg(
        F.count(F.lit(1)).alias("n_names")
    )
    return titles.join(names, "actor_id").select("actor_id", "n_titles", "n_lines", "n_names")


def actor_name_variants(credits: DataFrame) -> DataFrame:
    """Actor ids credited under two or more distinct names, with the sorted names."""
    names = credits.select("actor_id", "actor_name").distinct()
    return (
        names.groupBy("actor_id")
        .agg(F.sort_array(F.collect_list("actor_name")).alias("names"))
        .withColumn("n_names", F.size("names").cast("bigint"))
        .where(F.col("n_names") >= 2)
    )


def director_title_counts(credits: DataFrame, crew: DataFrame) -> DataFrame:
    """Per director: titles directed, and how many of those they also act in."""
    directed = director_ids(crew)
    acted = credits.select("title_id", F.col("actor_id").alias("director_id")).distinct()
    flagged = directed.join(acted.withColumn("_acted", F.lit(1)), ["title_id", "director_id"], "left")
    return flagged.groupBy("director_id").agg(
        F.count(F.lit(1)).alias("n_titles"), F.count("_acted").alias("n_acted")
    )


def multi_role_persons(credits: DataFrame, crew: DataFrame) -> DataFrame:
    """Persons who act somewhere and direct somewhere, with titles where they do both."""
    acted = credits.select("title_id", F.col("actor_id").alias("person_id")).distinct().withColumn("_a", F.lit(1))
    directed = director_ids(crew).select("title_id", F.col("director_id").alias("person_id")).withColumn(
        "_d", F.lit(1)
    )
    roles = acted.join(directed, ["title_id", "person_id"], "full")
    counts = roles.groupBy("person_id").agg(
        F.count("_a").alias("n_acted"),
        F.count("_d").alias("n_directed"),
        F.count(F.when(F.col("_a").isNotNull() & F.col("_d").isNotNull(), F.lit(1))).alias("n_both"),
    )
    return counts.where((F.col("n_acted") > 0) & (F.col("n_directed") > 0))


def co_directed_titles(crew: DataFrame) -> DataFrame:
    """Titles with two or more distinct director ids, with the sorted id set."""
    return (
        director_ids(crew)
        .groupBy("title_id")
        .agg(F.sort_array(F.collect_list("director_id")).alias("director_ids"))
        .withColumn("n_directors", F.size("director_ids").cast("bigint"))
        .where(F.col("n_directors") >= 2)
        .select("title_id", "n_directors", "director_ids")
    )


def genre_year_counts(movies: DataFrame) -> DataFrame:
    """Per start year and genre, the number of movies (one row per movie given)."""
    genres = F.explode(F.array_distinct(F.array_remove(F.split("genres", ",", -1), "")))
    return (
        movies.select("title_id", "start_year", genres.alias("genre"))
        .groupBy("start_year", "genre")
        .agg(F.count(F.lit(1)).alias("n_movies"))
    )


def self_directed_share_by_year(movies: DataFrame, matched_ids: DataFrame) -> DataFrame:
    """Per start year: movies, self-directed movies and their share.

    ``movies`` has one row per title id; ``matched_ids`` the distinct title
    ids with an acting director.
    """
    flagged = movies.join(matched_ids.select("title_id").withColumn("_m", F.lit(1)), "title_id", "left")
    return (
        flagged.groupBy("start_year")
        .agg(F.count(F.lit(1)).alias("n_movies"), F.count("_m").alias("n_self_directed"))
        .withColumn("share", F.col("n_self_directed") / F.col("n_movies"))
    )


def self_directed_by_genre(matches: DataFrame) -> DataFrame:
    """Per genre of matched movies: distinct movies and distinct acting directors.

    One aggregation over the (small) matches, so the matching itself runs once.
    """
    genres = F.explode(F.array_distinct(F.array_remove(F.split("genres", ",", -1), "")))
    per_genre = matches.select("title_id", "actor_id", genres.alias("genre"))
    return per_genre.groupBy("genre").agg(
        F.count_distinct("title_id").alias("n_movies"), F.count_distinct("actor_id").alias("n_persons")
    )


def acting_director_summary(matches: DataFrame) -> DataFrame:
    """Per acting director: titles, movies among them, and first and last year."""
    per_title = matches.select("actor_id", "title_id", "title_type", "start_year").distinct()
    return per_title.groupBy("actor_id").agg(
        F.count(F.lit(1)).alias("n_titles"),
        F.count(F.when(F.col("title_type") == F.lit("movie"), F.lit(1))).alias("n_movies"),
        F.min("start_year").alias("first_year"),
        F.max("start_year").alias("last_year"),
    )


def approx_distinct_actors_by_decade(movies: DataFrame, credits: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per release decade: exact movie count and an estimate of distinct actors.

    Each title's actor ids are folded into a HyperLogLog sketch (``2**lg_k``
    buckets, about 0.8% standard error at the default), built partially
    inside each task so a title with a huge cast costs one sketch per task.
    A sketch leaves out empty strings, so ids go in behind a letter.
    The per-title sketches join one-to-one to the movies, and the sketches
    of a decade are unioned, so one pass over each feed answers both counts.
    """
    decade = (F.floor(F.col("start_year") / 10) * 10).cast("int")
    sketches = credits.groupBy("title_id").agg(F.hll_sketch_agg(F.concat(F.lit("a"), "actor_id"), lg_k).alias("_sketch"))
    by_title = movies.select("title_id", decade.alias("decade")).join(sketches, "title_id", "left")
    estimate = F.hll_sketch_estimate(F.hll_union_agg("_sketch"))
    return by_title.groupBy("decade").agg(
        F.count(F.lit(1)).alias("n_movies"),
        F.coalesce(estimate.cast("double"), F.lit(0.0)).alias("n_actors_est"),
    )


def approx_cast_size_quantiles(
    sizes: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99, 0.999), accuracy: int = 10000
) -> DataFrame:
    """Approximate quantiles of ``n_actors``; rank error about ``1 / accuracy``."""
    qs = F.array(*[F.lit(q) for q in quantiles])
    return sizes.agg(F.percentile_approx("n_actors", qs, accuracy).alias("_v")).select(
        F.posexplode("_v").alias("_i", "n_actors")
    ).select(qs[F.col("_i")].alias("q"), F.col("n_actors").cast("bigint").alias("n_actors"))


def top_actors(credits: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` actors credited in the most distinct titles (ties by actor id)."""
    counts = titles_per_actor(credits)
    return counts.orderBy(F.desc("n_titles"), F.asc("actor_id")).limit(k).select(
        "actor_id", F.col("n_titles").cast("bigint").alias("n_titles_est")
    )


def top_cast_titles(sizes: DataFrame, title_rows: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` titles with the largest casts, ranked, with their latest primary title.

    Only ``k`` rows survive the top-k step, so ranking them in one window and
    joining them to the titles costs ``k`` rows whatever the catalog's size.
    """
    top = sizes.orderBy(F.desc("n_actors"), F.asc("title_id")).limit(k).select("title_id", "n_actors")
    titles = title_rows.join(F.broadcast(top.select("title_id")), "title_id", "left_semi")
    latest = titles.groupBy("title_id").agg(F.max_by("primary_title", "line_pos").alias("primary_title"))
    ranked = top.join(latest, "title_id", "left").withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("n_actors"), F.asc("title_id"))).cast("int")
    )
    return ranked.select("rank", "title_id", "n_actors", "primary_title")


def sample_lines(lines: DataFrame, rate: float = 0.01, seed: int = 42) -> DataFrame:
    """Keep each line independently with probability ``rate``.

    The draw is a seeded 64-bit hash of the line's position, so the same seed
    on the same table gives the same sample however the table is split into
    tasks, and no line is favoured by its position or content.
    """
    buckets = 1 << 30
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col("line_pos")), F.lit(buckets))
    return lines.where(draw < F.lit(int(rate * buckets)))
