"""Spreading heavy keys: same rows as a plain join, bounded key lists."""

import pytest
from pyspark.sql import functions as F

from marquee.operators.skew import heavy_credit_keys, heavy_keys, heavy_line_keys, salted_join
from tests.compare import assert_same_rows
from tests.helpers import line_table, tsv


@pytest.fixture(scope="module")
def sides(spark):
    # A key holding half of the big side, other keys, and null keys.
    big = spark.range(20000).select(
        F.col("id").alias("pos"),
        F.when(F.col("id") % 2 == 0, F.lit("hot")).when(F.col("id") % 97 == 0, F.lit(None)).otherwise(
            (F.col("id") % 300).cast("string")
        ).alias("k"),
    )
    small = spark.createDataFrame([("hot", "H")] + [(str(i), f"v{i}") for i in range(0, 300, 2)] + [(None, "null")], "k string, v string")
    return big, small


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_gives_the_plain_join_rows(spark, sides, how):
    big, small = sides
    heavy = heavy_keys(big.select("k"), big.count())
    assert [r["k"] for r in heavy.collect()] == ["hot"]
    salted = salted_join(big, small, ["k"], how, heavy, "pos")
    plain = big.join(small, ["k"], how)
    assert sorted(map(tuple, salted.collect()), key=str) == sorted(map(tuple, plain.collect()), key=str)


def test_salts_follow_the_rows_of_a_key(spark):
    spark.conf.set("spark.sql.shuffle.partitions", "100")
    try:
        key = F.when(F.col("id") < 40000, "large").when(F.col("id") < 44000, "tenth").otherwise(F.col("id").cast("string"))
        found = heavy_keys(spark.range(100000).select(key.alias("k")), 100000)
        salts = {r["k"]: r["_salts"] for r in found.collect()}
        assert set(salts) == {"large", "tenth"}
        assert 7 < salts["large"] / salts["tenth"] < 13
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_even_keys_are_not_spread(spark):
    assert heavy_keys(spark.range(50000).select((F.col("id") % 500).alias("k")), 50000) is None
    assert heavy_keys(spark.range(0).select("id"), 0) is None


def test_heavy_keys_read_raw_prefixes(spark):
    # Made-up lines: one title dominates, and one repeated credit within it.
    lines = ["tt1,nm1,Ann"] * 1400 + [f"tt1,nm{i},P{i}" for i in range(2, 400)] + [f"tt{i},nm{i},Q" for i in range(2, 3000)]
    table = line_table(spark, lines)
    assert [r["title_id"] for r in heavy_credit_keys(table, 1).collect()] == ["tt1"]
    assert [tuple(r)[:2] for r in heavy_credit_keys(table, 2).collect()] == [("tt1", "nm1")]
    crew = line_table(spark, tsv(*(["tt1|nm1|\\N"] * 300 + [f"tt{i}|nm{i}" for i in range(2, 400)])))
    assert [r["title_id"] for r in heavy_line_keys(crew, "\t", ("title_id",)).collect()] == ["tt1"]


@pytest.mark.parametrize("job", ["self_directed_movies", "self_directed_titles"])
def test_main_match_with_spreading_matches_sql(spark, small, job):
    from marquee.plans import self_directed

    assert_same_rows(getattr(self_directed, job)(spark, small), small, getattr(self_directed, job.upper() + "_SQL"))


def test_three_way_join_and_orphans_with_spreading_match_sql(spark, small):
    from marquee.plans import profiles, relations

    assert_same_rows(relations.join_title_credits_crew(spark, small), small, relations.JOIN_TITLE_CREDITS_CREW_SQL)
    assert_same_rows(relations.credits_by_directors(spark, small), small, relations.CREDITS_BY_DIRECTORS_SQL)
    assert_same_rows(profiles.orphan_credits(spark, small), small, profiles.ORPHAN_CREDITS_SQL)
    assert_same_rows(profiles.crew_without_title(spark, small), small, profiles.CREW_WITHOUT_TITLE_SQL)
