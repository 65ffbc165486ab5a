"""Laws the jobs obey whatever the data: order, partitioning, repeats and subsets."""

from pyspark.sql import functions as F

from marquee.operators import clean, relate
from marquee.operators.self_directed import self_directed_last_credit, self_directed_movies
from marquee.plans.relations import actor_director_credits_from
from marquee.sources.feeds import Feeds


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_input_order_and_partitioning_do_not_matter(spark, tiny):
    f = Feeds(spark, tiny)
    base = rows(self_directed_movies(f.titles, f.credits, f.crew))
    shuffled = [df.repartition(7).orderBy(F.rand(3)) for df in (f.titles, f.credits, f.crew)]
    assert rows(self_directed_movies(*shuffled)) == base


def test_repeated_credit_lines_change_nothing(spark, tiny):
    f = Feeds(spark, tiny)
    doubled = f.credits.unionByName(f.credits.withColumn("line_pos", F.col("line_pos") + F.lit(10**12)))
    assert rows(self_directed_movies(f.titles, doubled, f.crew)) == rows(self_directed_movies(f.titles, f.credits, f.crew))
    assert rows(actor_director_credits_from(f.compact, doubled, f.crew)) == rows(
        actor_director_credits_from(f.compact, f.credits, f.crew)
    )


def test_last_credit_rows_are_main_rows(spark, small):
    f = Feeds(spark, small)
    last = set(rows(self_directed_last_credit(f.titles, f.credits, f.crew)))
    main = set(rows(self_directed_movies(f.titles, f.credits, f.crew)))
    assert last and last <= main
    assert len({r[0] for r in last}) == len(last)


def test_join_and_unmatched_partition_all_title_ids(spark, small):
    f = Feeds(spark, small)
    titles, credits, crew = clean.eligible_titles(f.titles), clean.clean_credits(f.credits), clean.clean_crew(f.crew)
    joined = {r[0] for r in relate.join_title_credits_crew(titles, credits, crew).select("title_id").distinct().collect()}
    lost = {r[0] for r in relate.unmatched_titles(titles, credits, crew).select("title_id").collect()}
    every = {r[0] for r in relate.cogroup_by_title(titles, credits, crew).select("title_id").collect()}
    assert joined.isdisjoint(lost)
    assert joined | lost == every
