"""The catalog as a whole: one row per title, who works with whom, and what changed between snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.fields import id_list, parse_year
from marquee.operators.clean import clean_credits, clean_crew, compact_rows, last_row_per_key, title_rows
from marquee.operators.ingest import credits_quarantine, crew_quarantine, titles_quarantine
from marquee.operators.lists import director_pairs
from marquee.operators.skew import heavy_credit_keys, salted_join


def latest_title_rows(titles_lines: DataFrame, *columns: str) -> DataFrame:
    """Per title id its latest title row, whatever its values; with ``columns`` only these besides id and position."""
    rows = title_rows(titles_lines).where(F.col("title_id").isNotNull())
    return last_row_per_key(rows.select("line_pos", "title_id", *columns) if columns else rows, "title_id")


def title_catalog(titles_lines: DataFrame, credit_lines: DataFrame, crew_lines: DataFrame) -> DataFrame:
    """One typed row per title: genres, directors, number of actors, and the directors who also act in it.

    Credits and directors are first reduced to one row per title and person, inside each
    task as far as possible, so only a title's directors are ever gathered in a list.
    """
    role = lambda rows, person, acts: rows.select("title_id", F.col(person).alias("person"), F.lit(acts).alias("acts"))
    roles = role(clean_credits(credit_lines), "actor_id", True).union(
        role(director_pairs(clean_crew(crew_lines)), "director_id", False)
    )
    people = roles.groupBy("title_id", "person").agg(F.bool_or("acts").alias("acts"), F.bool_or(~F.col("acts")).alias("directs"))
    listed = lambda chosen: F.sort_array(F.collect_list(F.when(chosen, F.col("person"))))
    per_title = people.groupBy("title_id").agg(
        listed(F.col("directs")).alias("director_ids"),
        F.count_if("acts").alias("n_actors"),
        listed(F.col("directs") & F.col("acts")).alias("acting_director_ids"),
    )
    none = F.array().cast("array<string>")
    return latest_title_rows(titles_lines).join(per_title, "title_id", "left").select(
        "title_id",
        "title_type",
        "original_title",
        parse_year("start_year").alias("start_year"),
        id_list("genres").alias("genres"),
        F.coalesce("director_ids", none).alias("director_ids"),
        F.coalesce("n_actors", F.lit(0)).cast("bigint").alias("n_actors"),
        F.coalesce("acting_director_ids", none).alias("acting_director_ids"),
    )


def catalog_quarantine(titles_lines: DataFrame, credit_lines: DataFrame, crew_lines: DataFrame) -> DataFrame:
    """``feed, line_pos, line_text, reason`` of every line that the catalog cannot use."""
    titles, credits = titles_quarantine(titles_lines), credits_quarantine(credit_lines)
    tagged = [titles.withColumn("feed", F.lit("title_basics")), credits.withColumn("feed", F.lit("title_actors"))]
    rejected = tagged[0].union(tagged[1]).union(crew_quarantine(crew_lines).withColumn("feed", F.lit("title_crew")))
    return rejected.select("feed", "line_pos", "line_text", "reason")


def director_actor_collaborations(titles_lines: DataFrame, credit_lines: DataFrame, crew_lines: DataFrame) -> DataFrame:
    """Per director and other person acting: the titles they share, and the first and last year of these.

    The cast of a title with very many credits is spread over several tasks.
    """
    years = latest_title_rows(titles_lines).select("title_id", parse_year("start_year").alias("start_year"))
    directing = director_pairs(clean_crew(crew_lines)).join(years, "title_id", "left")
    cast = clean_credits(credit_lines).select("title_id", "actor_id").distinct()
    shared = salted_join(cast, directing, ["title_id"], "inner", heavy_credit_keys(credit_lines, 1), "actor_id")
    return shared.where("actor_id != director_id").groupBy("director_id", "actor_id").agg(
        F.count(F.lit(1)).alias("n_titles"),
        F.min("start_year").alias("first_year"),
        F.max("start_year").alias("last_year"),
    )


def catalog_changes(
    old: tuple[DataFrame, DataFrame, DataFrame], new: tuple[DataFrame, DataFrame, DataFrame]
) -> DataFrame:
    """Titles that differ between two snapshots, each given as title, credit and crew lines.

    ``title_change`` and ``crew_change`` are ``added``, ``removed``, ``changed`` or ``same``; credits are
    counted by distinct actor and name.  Titles without any difference give no row.
    """
    titles = _row_changes(*(latest_title_rows(s[0]).drop("line_pos") for s in (old, new)), "title_change")
    crews = _row_changes(*(clean_crew(s[2]).select("title_id", "directors") for s in (old, new)), "crew_change")
    credit = ["title_id", "actor_id", "actor_name"]
    sides = [clean_credits(s[1]).select(*credit, F.lit(is_new).alias("is_new")) for s, is_new in ((old, False), (new, True))]
    unlike = sides[0].union(sides[1]).groupBy(*credit).agg(F.min("is_new").alias("low"), F.max("is_new").alias("high"))
    credits = unlike.where("low = high").groupBy("title_id").agg(
        F.count_if("low").alias("credits_added"), F.count_if(~F.col("low")).alias("credits_removed")
    )
    same, none = F.lit("same"), F.lit(0).cast("bigint")
    return titles.join(crews, "title_id", "full").join(credits, "title_id", "full").select(
        "title_id",
        F.coalesce("title_change", same).alias("title_change"),
        F.coalesce("crew_change", same).alias("crew_change"),
        F.coalesce("credits_added", none).alias("credits_added"),
        F.coalesce("credits_removed", none).alias("credits_removed"),
    )


def _row_changes(old: DataFrame, new: DataFrame, name: str) -> DataFrame:
    """``title_id`` and the kind of change, for titles whose row is not the same in both."""
    packed = lambda rows, side: rows.select("title_id", F.struct(*[c for c in rows.columns if c != "title_id"]).alias(side))
    both = packed(old, "old").join(packed(new, "new"), "title_id", "full").where(~F.col("old").eqNullSafe(F.col("new")))
    kind = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return both.select("title_id", kind.alias(name))


def person_catalog(titles_lines: DataFrame, credit_lines: DataFrame, crew_lines: DataFrame) -> DataFrame:
    """One typed row per person who acts in or directs a title: name, numbers of titles, active years and genres.

    The name is the one credited in the most titles.  A person's titles are counted and their genres made distinct in each
    task first, so people with very many titles cost one row per task.
    """
    credits = clean_credits(credit_lines).select("title_id", F.col("actor_id").alias("person_id"), "actor_name")
    directing = director_pairs(clean_crew(crew_lines)).select("title_id", F.col("director_id").alias("person_id"))
    spelled = credits.where("actor_name != ''").distinct().groupBy("person_id", "actor_name").agg(F.count(F.lit(1)).alias("n"))
    names = spelled.groupBy("person_id").agg(F.min(F.struct(-F.col("n"), "actor_name"))["actor_name"].alias("name"))
    role = lambda rows, acts: rows.select("title_id", "person_id", F.lit(acts).alias("acts"))
    roles = role(credits, True).union(role(directing, False)).groupBy("title_id", "person_id").agg(
        F.bool_or("acts").alias("acts"), F.bool_or(~F.col("acts")).alias("directs")
    )
    titles = latest_title_rows(titles_lines, "start_year", "genres").select(
        "title_id", parse_year("start_year").alias("year"), id_list("genres").alias("genres")
    )
    known = salted_join(roles, titles, ["title_id"], "left", heavy_credit_keys(credit_lines, 1), "person_id")
    # One row per title and genre; a title counts on the row of its first genre, or on its only row if it has none.
    rows = known.select("person_id", "acts", "directs", "year", F.posexplode_outer("genres").alias("at", "genre"))
    counts = F.coalesce("at", F.lit(0)) == 0
    told = rows.groupBy("person_id").agg(
        F.count_if(counts & F.col("acts")).alias("n_acted"),
        F.count_if(counts & F.col("directs")).alias("n_directed"),
        F.count_if(counts & F.col("acts") & F.col("directs")).alias("n_both"),
        F.min(F.when(F.col("acts"), F.col("year"))).alias("first_acted_year"),
        F.min(F.when(F.col("directs"), F.col("year"))).alias("first_directed_year"),
        F.max("year").alias("last_year"),
        F.sort_array(F.collect_set("genre")).alias("genres"),
    )
    return told.join(names, "person_id", "left").select("person_id", "name", *(c for c in told.columns if c != "person_id"))


def title_feed_differences(titles_lines: DataFrame, compact_lines: DataFrame) -> DataFrame:
    """``title_id, field, basics_value, compact_value`` where the full and the compact title feed disagree.

    A title that only one feed has gives one row with field ``title_id``.  Years are compared as years.
    """
    fields = ["title_type", "title", "start_year", "genres"]
    compact = last_row_per_key(compact_rows(compact_lines).where(F.col("title_id").isNotNull()), "title_id")
    basics = latest_title_rows(titles_lines).withColumnRenamed("original_title", "title")
    side = lambda rows, name: rows.select("title_id", F.struct("title_id", *fields).alias(name))
    both = side(basics, "b").join(side(compact, "c"), "title_id", "full")
    pair = lambda field, differ: F.when(
        differ, F.struct(F.lit(field).alias("field"), F.col(f"b.{field}").alias("basics_value"), F.col(f"c.{field}").alias("compact_value"))
    )
    one_feed = F.col("b").isNull() | F.col("c").isNull()
    stated = lambda name, field: parse_year(f"{name}.{field}") if field == "start_year" else F.col(f"{name}.{field}")
    unlike = [pair(field, ~one_feed & ~stated("b", field).eqNullSafe(stated("c", field))) for field in fields]
    found = F.array_compact(F.array(pair("title_id", one_feed), *unlike))
    return both.select("title_id", F.inline(found))
