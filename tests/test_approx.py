"""Approximate and sampled jobs, checked against exact answers within their error bounds."""

import math

from pyspark.sql import functions as F

from marquee.operators import clean, stats
from marquee.plans import stats as plans
from marquee.sources.feeds import Feeds


def exact_cast_sizes(spark, folder):
    credits = clean.clean_credits(Feeds(spark, folder).credits)
    return [r[1] for r in credits.groupBy("title_id").agg(F.countDistinct("actor_id")).collect()]


def test_distinct_actors_by_decade_within_five_percent(spark, small):
    f = Feeds(spark, small)
    movies = clean.latest_titles(f.titles, title_type="movie")
    decades = movies.select("title_id", (F.floor(F.col("start_year") / 10) * 10).cast("int").alias("decade"))
    credits = clean.clean_credits(f.credits)
    exact = {
        r["decade"]: r["n"]
        for r in decades.join(credits, "title_id", "left")
        .groupBy("decade").agg(F.countDistinct("actor_id").alias("n")).collect()
    }
    n_movies = {r["decade"]: r["c"] for r in decades.groupBy("decade").agg(F.count("*").alias("c")).collect()}
    got = plans.approx_distinct_actors_by_decade(spark, small).collect()
    assert {r["decade"] for r in got} == set(exact)
    for r in got:
        assert r["n_movies"] == n_movies[r["decade"]]
        truth = exact[r["decade"]]
        assert abs(r["n_actors_est"] - truth) <= 0.05 * truth, (r, truth)


def test_decade_rounds_down(spark):
    movies = spark.createDataFrame([("t1", 1936), ("t2", -5), ("t3", 1940)], "title_id string, start_year int")
    credits = spark.createDataFrame([("t1", "a")], "title_id string, actor_id string")
    got = {r["decade"]: r["n_actors_est"] for r in stats.approx_distinct_actors_by_decade(movies, credits).collect()}
    assert got == {1930: 1.0, -10: 0.0, 1940: 0.0}


def test_cast_size_quantiles_within_rank_error(spark, small):
    sizes = sorted(exact_cast_sizes(spark, small))
    n = len(sizes)
    for r in plans.approx_cast_size_quantiles(spark, small).collect():
        q, v = r["q"], r["n_actors"]
        assert v in sizes
        assert sum(1 for s in sizes if s <= v) >= (q - 0.01) * n
        assert sum(1 for s in sizes if s < v) <= (q + 0.01) * n


def test_top_actors_are_the_heavy_hitters(spark, small):
    credits = clean.clean_credits(Feeds(spark, small).credits)
    pairs = credits.select("title_id", "actor_id").distinct()
    counts = {r["actor_id"]: r["c"] for r in pairs.groupBy("actor_id").agg(F.count("*").alias("c")).collect()}
    n_pairs = pairs.count()
    c20 = sorted(counts.values(), reverse=True)[19]
    got = {r["actor_id"]: r["n_titles_est"] for r in plans.approx_top_actors(spark, small).collect()}
    assert len(got) == 20
    slack = 0.001 * n_pairs
    for actor, est in got.items():
        assert counts[actor] >= c20 - slack
        assert abs(est - counts[actor]) <= slack
    for actor, c in counts.items():
        if c > c20 + slack:
            assert actor in got


def test_sample_size_and_repeatability(spark, small):
    lines = Feeds(spark, small).credits
    n = lines.count()
    a = plans.sampled_credit_lines(spark, small, seed=7)
    rows = a.collect()
    assert abs(len(rows) - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1
    assert len({r["line_pos"] for r in rows}) == len(rows)
    assert sorted(rows) == sorted(plans.sampled_credit_lines(spark, small, seed=7).collect())
    again = stats.sample_lines(lines.repartition(5), 0.01, 7).collect()
    assert sorted(again) == sorted(rows)
    assert sorted(plans.sampled_credit_lines(spark, small, seed=8).collect()) != sorted(rows)


def test_empty_actor_ids_count_as_one_actor(spark):
    from marquee.operators.stats import approx_distinct_actors_by_decade

    movies = spark.createDataFrame([("t", 1935)], "title_id string, start_year int")
    credits = spark.createDataFrame([("t", ""), ("t", "a"), ("t", "")], "title_id string, actor_id string")
    assert [r["n_actors_est"] for r in approx_distinct_actors_by_decade(movies, credits).collect()] == [2.0]
